"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import math
import os
import pickle
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transcripta.session import scratch_path

Model = TypeVar("Model")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (one Parquet file or a folder of them) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_text(spark: SparkSession, path: str):
    """The content of a small local file as a broadcast, so executors need no copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps then neither repeat the work nor depend on one executor's
    disk.  The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, job)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark reuses Python workers, which otherwise keep what earlier tasks have freed
    while the next ones ask for more.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
    if trim:
        trim(0)


def parts_for(df: DataFrame, column: str, bytes_per_part: int) -> int:
    """How many parts of about ``bytes_per_part`` the text in ``column`` makes (one pass over that column)."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, math.ceil(total / bytes_per_part))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with at most ``max_bytes`` in ``column``.

    A single longer value makes a run of its own, so no text is ever cut.
    """
    import pyarrow.compute as pc

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def add_columns(df: DataFrame, sources: list[str], fields: str, compute: Callable[..., list[pa.Array]],
                max_bytes: int | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns ``fields`` (such as ``"n int, score double"``) that ``compute`` makes of the ``sources`` columns.

    It gets Arrow arrays, with at most about ``max_bytes`` in the first one at a
    time.  Other columns pass through as they are, whatever their names, but for
    those in ``drop`` and any that has the name of a new one.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in df.columns if c not in new.names and c not in drop]
    sent = kept + [c for c in dict.fromkeys(sources) if c not in kept]
    numbered = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(sent)])
    places = [sent.index(c) for c in sources]
    result = StructType([*numbered.schema[:len(kept)], *StructType.fromDDL(fields)])
    for i, field in enumerate(result[len(kept):]):
        field.name = f"new{i}"
    names = [field.name for field in result]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, f"c{places[0]}", max_bytes) if max_bytes else batches:
            found = compute(*[part.column(i) for i in places])
            yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *found], names=names)

    return numbered.mapInArrow(run, StructType(list(result))).select(
        *[F.col(n).alias(c) for n, c in zip(names, [*kept, *new.names])])


def fit_on_sample(train: Callable[[list[bytes | None], np.ndarray], Model], docs: DataFrame, labels: DataFrame, per_class: int,
                  key: str = "doc_id", text: str = "text") -> Model:
    """What ``train`` makes of the whole texts and labels of at most ``per_class`` documents per class.

    ``labels`` has the columns ``key`` and ``label``; a hash of the key decides
    which documents are taken.  Training runs in one task, so the driver holds
    only the model, and a lost executor costs one more try.
    """
    chosen = labels.select(key, "label").join(docs.select(key), key).withColumn("part", F.pmod(F.xxhash64(key), F.lit(64)))
    for group in (["label", "part"], ["label"]):  # so no task sorts a whole class
        order = Window.partitionBy(*group).orderBy(F.xxhash64(key, F.lit(1)), key)
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_class).drop("n")
    chosen = chosen.drop("part")
    sample = docs.select(key, F.col(text).cast("binary").alias("text")).join(F.broadcast(chosen), key).select(
        F.xxhash64(key).alias("order"), "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [x for x in batches if x.num_rows]:
            rows = pa.Table.from_batches(parts).sort_by("order")
            model = train(rows.column("text").to_pylist(), np.array(rows.column("label").to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0].model) if found else train([], np.zeros(0))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrays of numbers as rows of ``width`` values; what an array lacks is 0."""
    sizes = np.asarray(vectors.value_lengths().fill_null(0)).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), width), values.dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def with_group_values(rows: DataFrame, groups: DataFrame, group: str, spread_by: str, parts: int = 64) -> DataFrame:
    """Join the one row that ``groups`` has per value of ``group`` to all rows of that value; NULL is a value too.

    The rows of each group are dealt over ``parts`` by their ``spread_by``, so a group
    that holds a large share of all rows does not meet in one task.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    copies = groups.withColumnRenamed(group, "_group").withColumn("_at", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    same = F.col("_group").eqNullSafe(dealt[group]) & (F.col("_at") == F.col("_part"))
    return dealt.join(copies, same, "left").drop("_part", "_group", "_at")

"""Streaming sources, and tables that ``foreachBatch`` sinks update or append to."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from transcripta.schemas import RAW_SCHEMAS
from transcripta.sources.sinks import read_if_exists

#: Buckets of a table that micro-batches update.
BUCKETS = 32


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                schema: StructType | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``.

    ``<name>.parquet`` and ``<name>-*.parquet`` in the folder are picked up under
    the declared schema, oldest first; each may be one file or a folder of part
    files.
    """
    reader = (spark.readStream.schema(schema or RAW_SCHEMAS[name])
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{{{name}.parquet,{name}-*.parquet}}")


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class KeyedState:
    """A table that micro-batches update, dealt into buckets by ``key``.

    A micro-batch reads and rewrites only the buckets that its own keys fall in, under
    ``version=<batch id>``, and then records which version of each bucket
    is in force.  A batch replayed after a stop starts from the record of the batch
    before it and rewrites its own files, so nothing is applied twice.  Versions that
    neither record needs are deleted if this run wrote them.

    ``start`` holds rows from before the first batch.  The number of ``buckets`` stays with the
    table; take more for a larger one, as a bucket is rewritten whole.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, key: list[str], buckets: int = BUCKETS,
                 start: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.key = key
        self.buckets = buckets
        self.start = start
        self._bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
        self._written: set[tuple[int, int]] = set()

    def _record(self, batch_id: int) -> str:
        return os.path.join(self.path, "_versions", f"batch_id={batch_id}")

    def versions(self, batch_id: int) -> dict[int, int]:
        """The version in force of each bucket after ``batch_id``; empty before the first batch.

        If the record is missing, the read fails: going on from an empty table would
        lose what earlier batches decided.
        """
        if batch_id < 0:
            return {}
        rows = self.spark.read.schema("bucket int, version int, buckets int").parquet(self._record(batch_id)).collect()
        if any(r.buckets != self.buckets for r in rows):
            raise ValueError(f"{self.path} was written with another number of buckets than {self.buckets}")
        return {r.bucket: r.version for r in rows}

    def _read(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(StructType([*self.schema.fields, StructField("version", IntegerType()),
                                                    StructField("bucket", IntegerType())])).parquet(self.path)
        wanted = F.lit(False)
        for version in set(versions.values()):
            wanted = wanted | (F.col("version") == version) & F.col("bucket").isin([b for b, v in versions.items() if v == version])
        return stored.where(wanted).select(*self.schema.names)

    def touched(self, batch_id: int, batch: DataFrame) -> set[int]:
        """The buckets that the keys of ``batch`` fall in; the first batch also stores the rows of ``start``, so it touches all."""
        if batch_id == 0 and self.start is not None:
            return set(range(self.buckets))
        return {row[0] for row in batch.select(self._bucket).distinct().collect()}

    def before(self, batch_id: int, touched: set[int]) -> DataFrame:
        """The rows of the ``touched`` buckets as the batch before left them."""
        if batch_id == 0 and self.start is not None:
            return self.start.select(*self.schema.names)
        return self._read({b: v for b, v in self.versions(batch_id - 1).items() if b in touched})

    def write(self, df: DataFrame, batch_id: int, touched: set[int]) -> None:
        """Replace the ``touched`` buckets with the rows of ``df``."""
        (df.select(*self.schema.names, self._bucket.alias("bucket")).hint("rebalance", F.col("bucket"))
         .write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(self.path, f"version={batch_id}")))
        earlier = self.versions(batch_id - 1)
        now = earlier | {b: batch_id for b in touched}
        record = self.spark.createDataFrame([(b, v, self.buckets) for b, v in now.items()], "bucket int, version int, buckets int")
        record.coalesce(1).write.mode("overwrite").parquet(self._record(batch_id))
        self._written |= {(batch_id, b) for b in touched}
        for version, bucket in [x for x in self._written if x[0] not in (now.get(x[1]), earlier.get(x[1]))]:
            self._delete(os.path.join(self.path, f"version={version}", f"bucket={bucket}"))
            self._written.remove((version, bucket))

    def written_by(self, batch_id: int) -> DataFrame:
        """The rows of the buckets that ``batch_id`` rewrote."""
        return self._read({b: v for b, v in self.versions(batch_id).items() if v == batch_id})

    def _delete(self, folder: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def latest(self) -> DataFrame:
        """The table as the last finished batch left it; its files last until two more batches have finished."""
        records = read_if_exists(self.spark, os.path.join(self.path, "_versions"))
        if records is None:
            return self.spark.createDataFrame([], self.schema) if self.start is None else self.start
        return self._read(self.versions(records.agg(F.max("batch_id")).first()[0]))


class BatchLog:
    """An append-only log with one folder per micro-batch (rewritten on replay)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            os.path.join(self.path, f"batch_id={batch_id}"))

    def upto(self, batch_id: int | None = None) -> DataFrame:
        """Entries of batches before ``batch_id`` (all when None), with their batch id."""
        df = read_if_exists(self.spark, self.path)
        if df is None:
            return self.spark.createDataFrame(
                [], StructType([*self.schema.fields, StructField("batch_id", IntegerType())]))
        if batch_id is not None:
            df = df.filter(F.col("batch_id") < batch_id)
        return df.select(*self.schema.names, F.col("batch_id").cast("int").alias("batch_id"))

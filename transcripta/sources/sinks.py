"""Writing results: grouped commits, idempotent appends and clustered layouts.

Parquet has no transactions.  Jobs that must replace several tables together
write every table under one version folder and then a commit marker; readers
only see committed versions, so a stop before the marker leaves the previous
tables in force and a rerun with the same version rewrites the same files.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from transcripta.session import checkpoint_root

COMMITS = "_commits"


def is_committed(spark: SparkSession, root: str, version: str) -> bool:
    """Whether ``version`` under ``root`` has its commit marker."""
    return read_if_exists(spark, os.path.join(root, COMMITS, f"version={version}")) is not None


def publish_together(tables: dict[str, DataFrame], root: str, version: str) -> bool:
    """Write all ``tables`` under ``root/<version>/`` and then commit the version.

    A version that is already committed is left untouched (readers may be using
    it), so rerunning a finished job is a no-op; a rerun after a stop before
    the commit rewrites the partial files.  Returns True when this call
    committed the version.
    """
    spark = next(iter(tables.values())).sparkSession
    if is_committed(spark, root, version):
        return False
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(root, version, name))
    marker = spark.createDataFrame([(version, sorted(tables))], "version string, tables array<string>")
    marker.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, COMMITS, f"version={version}"))
    return True


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The most recently committed version under ``root``, if any."""
    try:
        # Declared, because Spark would read a version such as 1 or 2027-01-10 as a number or a date.
        commits = spark.read.schema("version string, committed_at timestamp").parquet(os.path.join(root, COMMITS))
    except AnalysisException:
        return None
    row = commits.orderBy(F.col("committed_at").desc(), F.col("version").desc()).select("version").first()
    return row[0] if row else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the latest committed version under ``root``."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(os.path.join(root, version, name))


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet table, or None when it does not exist yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append rows whose key is not yet in the table at ``path``; safe to repeat.

    The key test is an anti join against the stored table, so a rerun after a
    stop appends nothing twice.  Of rows that share a key within ``df``, the
    smallest by its other columns, in their order, is appended.
    """
    others = [c for c in df.columns if c not in keys]
    if others:
        df = df.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row")).select(
            *[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])
    else:
        df = df.distinct()
    existing = read_if_exists(df.sparkSession, path)
    fresh = df if existing is None else df.join(existing.select(*keys), keys, "left_anti")
    fresh.write.mode("append").parquet(path)


def write_clustered(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str],
                    partitions: int | None = None) -> None:
    """Lay a table out for lookups: folders by ``partition_by``, rows sorted by ``sort_by``.

    Range partitioning on (partition columns, sort columns) gives each task a
    contiguous key range, so a hot value is split over several tasks and every
    file holds sorted rows; Parquet min/max statistics then skip row groups on
    sort-key filters and the folder layout prunes whole partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*partition_by, *sort_by]
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
       .write.mode("overwrite").partitionBy(*partition_by).parquet(path))


#: Parts of a small table that is laid out for two keys, and rows of a part of a large one.
PARTS, PART_ROWS = 100, 1_000_000


def write_for_lookups(df: DataFrame, path: str, first: Column, second: Column) -> None:
    """Store a table once so that lookups by either of two keys skip most of it.

    The table is cut into slices of equal size by ``first`` and each slice again by
    ``second``; both are integers.  With n parts, a value of either key lies in about the
    square root of n of them, and the minimum and maximum of each file let readers
    skip the rest.  Folder ``part`` numbers the parts.  Only the bounds of the parts reach the
    driver.
    """
    checkpoint_root(df.sparkSession)
    df, columns = df.withColumns({"_first": first, "_second": second}).checkpoint(), df.columns  # read several times below
    side = math.isqrt(max(PARTS, df.count() // PART_ROWS))
    cuts = F.array(*[F.lit(i / side) for i in range(1, side)])
    place = lambda value, bounds: F.size(F.filter(bounds, lambda bound: bound < value))
    slices = df.agg(F.percentile_approx("_first", cuts)).first()[0] or []
    sliced = df.withColumn("_slice", place(F.col("_first"), F.lit(slices).cast("array<bigint>")))
    bounds = sliced.groupBy("_slice").agg(F.percentile_approx("_second", cuts).alias("_bounds"))
    parts = sliced.join(F.broadcast(bounds), "_slice").withColumn(  # one bound per part
        "part", F.col("_slice") * side + place(F.col("_second"), F.col("_bounds")))
    (parts.repartitionByRange("part").sortWithinPartitions("part", "_second", "_first")
     .select(*columns, "part").write.mode("overwrite").partitionBy("part").parquet(path))

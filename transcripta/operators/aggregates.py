"""Grouped counts and sums, and incrementally maintained counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """64-bit row count per key; groups without rows have no row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: list[str], value: str, name: str | None = None) -> DataFrame:
    """Grouped (or, with no keys, global) sum that ignores NULL."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name or f"sum_{value}"))


def maintain_counts(counts: DataFrame, inserted: DataFrame, deleted: DataFrame,
                    keys: list[str], name: str = "count") -> DataFrame:
    """Stored counts plus one per inserted row, minus one per deleted row.

    The delta rows are unioned with the stored counts and summed in one hash
    aggregate; partial aggregation collapses a hot key on the map side.  Groups
    that reach zero are dropped, so the result equals a recount.
    """
    delta = (counts.select(*keys, F.col(name).cast("bigint").alias("_n"))
             .unionByName(inserted.select(*keys, F.lit(1).cast("bigint").alias("_n")))
             .unionByName(deleted.select(*keys, F.lit(-1).cast("bigint").alias("_n"))))
    return (delta.groupBy(*keys).agg(F.sum("_n").alias(name))
            .filter(F.col(name) > 0))

"""Contiguous, size-balanced shards from global prefix sums.

Rows are range-partitioned on their order, each partition adds up its own
bytes, and the totals (one row per partition) turn positions inside a
partition into positions in the whole table.  The line of all bytes is then cut
at equal targets.  Only ids and sizes move; the texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transcripta.session import checkpoint_root

#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16


def stored_size(text: str | Column) -> Column:
    """UTF-8 bytes of ``text`` (none for NULL) plus the fixed cost of a row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("bigint")


def assign_shards(sized: DataFrame, shards: int, order: list[str], size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    Shards are contiguous in ``order`` and a row goes where its middle byte
    falls, so every shard is within one row's size of the equal share.  Every
    row gets a place: NULLs in ``order`` come first, and equal rows take
    neighbouring places.  An empty table gives an empty result; with fewer rows
    than shards some shards stay empty.  Other columns are kept.
    """
    checkpoint_root(sized.sparkSession)
    sized = sized.drop("shard", "slot")
    # The range bounds come from a sample, so the dealt rows are stored once:
    # the totals and the positions must see the same partitions.
    dealt = (sized.repartitionByRange(*order)
             .select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"))
             .checkpoint())
    row_size = F.col("row")[size]
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = (dealt.groupBy("part").agg(F.sum(row_size).alias("bytes"), F.count("*").alias("rows"))
              .select("part",
                      F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(everything).alias("all_bytes")))
    inside = Window.partitionBy("part").orderBy(*[F.col("row")[c] for c in order]).rowsBetween(
        Window.unboundedPreceding, 0)
    placed = (dealt.select("row", "part", F.sum(row_size).over(inside).alias("bytes_to"),
                           F.count(F.lit(1)).over(inside).alias("rows_to"))
              .join(F.broadcast(totals), "part")  # one row per partition
              .withColumn("middle", 2 * (F.col("bytes_before") + F.col("bytes_to")) - row_size)
              .select("row", (F.col("rows_before") + F.col("rows_to") - 1).alias("place"),
                      F.least(F.lit(shards - 1), F.expr(f"middle * {shards} div (2 * all_bytes)")).cast("int").alias("shard")))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return (placed.join(F.broadcast(firsts), "shard")  # one row per shard
            .select("row.*", "shard", (F.col("place") - F.col("first_place")).alias("slot")))


def write_shards(docs: DataFrame, shards: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` as one folder of Parquet files per shard, in shard order.

    ``key`` must be unique; ``path`` must not exist yet.
    """
    places = assign_shards(docs.select(key, stored_size(text).alias("size")), shards, [key]).drop("size")
    (docs.join(places, key).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))

"""Order-dependent operators that stay distributed: numbering, next rows, and as-of joins.

A global ``row_number()`` funnels every row through one task, and a window
partitioned by an entity key sends all rows of a hot key (a service account, a
popular course) to one task.  The operators here instead range-partition on
the total order, so a hot key is spread over several partitions:

1. ``repartitionByRange`` + ``sortWithinPartitions`` give each partition a
   contiguous slice of the order.
2. ``monotonically_increasing_id`` then encodes (partition, position) exactly:
   the partition index sits in the upper bits, the position in the lower 33.
3. The per-partition row counts form a table with one row per partition (its
   size is bounded by the partition count), which is broadcast to turn
   positions into global offsets or to find the row that follows the last row
   of each partition.

The positioned rows feed two branches of a plan, so they are materialized once
with ``checkpoint()`` into the shared checkpoint folder: every branch, and any
task retried after an executor loss, then reads the same positions, and the
lineage above the sort is cut.  The order columns must identify a row uniquely
for the numbering to be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transcripta.session import checkpoint_root

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _positioned(df: DataFrame, order: list[str | Column]) -> tuple[DataFrame, DataFrame]:
    """Rows tagged with (_pid, _pos) in global order, and the partition table."""
    checkpoint_root(df.sparkSession)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(partitions, *order)
                .sortWithinPartitions(*order)
                .withColumn("_rid", F.monotonically_increasing_id())
                .withColumn("_pid", F.shiftright("_rid", _POSITION_BITS))
                .withColumn("_pos", F.col("_rid").bitwiseAND(F.lit(_POSITION_MASK)))
                .drop("_rid")
                .checkpoint(eager=True))
    by_pid = Window.orderBy("_pid")
    parts = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_offset", F.coalesce(
                 F.sum("_rows").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_next_pid", F.lead("_pid").over(by_pid)))
    return tagged, parts


def dense_number(df: DataFrame, order: list[str], column: str,
                 start: int | Column = 1) -> DataFrame:
    """Add ``column`` numbering rows densely from ``start`` in ``order``.

    ``start`` may be a scalar-subquery column such as
    ``existing.agg(F.max("id")).scalar() + 1``, so continuing after the last
    identity value costs no extra action.
    """
    tagged, parts = _positioned(df, order)
    first = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(parts.select("_pid", "_offset")), "_pid")
                  .withColumn(column, (first + F.col("_offset") + F.col("_pos")).cast("bigint"))
                  .drop("_pid", "_pos", "_offset"))


def next_in_sequence(df: DataFrame, keys: list[str], order: list[str],
                     carry: list[str], prefix: str = "next_") -> DataFrame:
    """For each row, the ``carry`` columns of the next row with the same ``keys``.

    The next row is the following row in (keys, order) order when it shares the
    keys, else the ``next_`` columns are NULL.  It is found with an equi-join
    on the row's global position, which has unique keys, so a hot key does not
    concentrate in one task the way ``lead()`` over ``partitionBy(keys)`` would.
    """
    tagged, parts = _positioned(df, keys + order)
    with_next = (tagged.join(F.broadcast(parts.select("_pid", "_rows", "_next_pid")), "_pid")
                 .withColumn("_npid", F.when(F.col("_pos") == F.col("_rows") - 1, F.col("_next_pid"))
                                       .otherwise(F.col("_pid")))
                 .withColumn("_npos", F.when(F.col("_pos") == F.col("_rows") - 1, F.lit(0))
                                       .otherwise(F.col("_pos") + 1))
                 .drop("_rows", "_next_pid"))
    follower = tagged.select(
        F.col("_pid").alias("_npid"), F.col("_pos").alias("_npos"),
        *[F.col(k).alias(f"_nk_{k}") for k in keys],
        *[F.col(c).alias(f"_nc_{c}") for c in carry])
    joined = with_next.join(follower, ["_npid", "_npos"], "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_nk_{k}"))
    for c in carry:
        joined = joined.withColumn(f"{prefix}{c}", F.when(same, F.col(f"_nc_{c}")))
    return joined.drop("_pid", "_pos", "_npid", "_npos",
                       *[f"_nk_{k}" for k in keys], *[f"_nc_{c}" for c in carry])


def as_of_join(rows: DataFrame, changes: DataFrame, keys: list[str], at: list[str], order: list[str],
               carry: dict[str, str]) -> DataFrame:
    """Add to each row what the latest change of its ``keys`` up to its own instant says.

    The instant of a row is ``at``, that of a change ``order``.  With fewer columns in
    ``at``, changes that are equal in those count as earlier.  ``carry`` maps new columns to
    columns of ``changes``; they are NULL where no change came before the row, and
    for rows without an instant.  NULL keys match NULL keys.

    Rows and changes are laid out in one global order, so the change sought is the
    last one before the row.  It comes from the row's own slice of the order, or
    else from the end of an earlier one.  A key that holds a large share of all rows
    spans many slices and is never gathered in one task.
    """
    types = {f.name: f.dataType for f in changes.schema}
    instant = [f"_at{i}" for i in range(len(order))]
    change = F.struct(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                      *[F.col(c).alias(f"_new{i}") for i, c in enumerate(carry.values())])
    given = [F.col(c).alias(n) for c, n in zip(at, instant)]
    open_end = [F.lit(None).cast(types[c]).alias(n) for c, n in list(zip(order, instant))[len(at):]]
    by_key = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    asking = rows.select(*by_key, *given, *open_end, F.lit(True).alias("_asks"), F.struct(*rows.columns).alias("_row"))
    told = changes.where(F.col(order[0]).isNotNull()).select(
        *by_key, *[F.col(c).alias(n) for c, n in zip(order, instant)], F.lit(False).alias("_asks"), change.alias("_change"))
    # NULLs come last: a row without the later columns follows all changes that are equal in the first ones.
    total_order = [*[f"_key{i}" for i in range(len(keys))], *[F.asc_nulls_last(n) for n in instant], "_asks"]
    tagged, parts = _positioned(asking.unionByName(told, allowMissingColumns=True), total_order)
    ends = tagged.where("not _asks").groupBy("_pid").agg(F.max_by("_change", "_pos").alias("_end"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_pid").join(ends, "_pid", "left").select(
        "_pid", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    so_far = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    found = (tagged.withColumn("_inside", F.last("_change", ignorenulls=True).over(so_far)).where("_asks")
             .join(F.broadcast(before), "_pid").withColumn("_found", F.coalesce("_inside", "_before")))
    same = F.col("_at0").isNotNull()
    for i in range(len(keys)):
        same = same & F.col(f"_key{i}").eqNullSafe(F.col(f"_found._key{i}"))
    return found.select("_row.*", *[F.when(same, F.col(f"_found._new{i}")).alias(name) for i, name in enumerate(carry)])

"""Row history: type-2 versions from a change feed, point-in-time reads, merges.

Periods are half-open ``[valid_from, valid_to)``; an open version ends at the
largest microsecond of year 9999.  Changes of one key at the same instant are
ordered by their arrival sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.operators.ordering import next_in_sequence
from transcripta.schemas import OPEN_END

STUDENT_VALUES = ["first_name", "last_name", "email", "age", "active", "degree_id"]


def version_rows(changes: DataFrame, keys: list[str], values: list[str], time: str = "change_time",
                 seq: str = "seq", op: str = "op") -> DataFrame:
    """Versions opened by upserts and closed by the key's next change.

    Every change of a key ends the version before it; a delete opens nothing,
    and a version whose next change has the same instant is dropped.  The next
    change is found with a distributed positional join, not a window over the
    key, so a key with a huge share of the feed is not sorted in one task.
    """
    feed = changes.dropDuplicates([seq])
    linked = next_in_sequence(feed, keys, [time, seq], [time])
    end = F.coalesce(F.col(f"next_{time}"), F.lit(OPEN_END).cast("timestamp_ntz"))
    return (linked.filter(F.lower(F.col(op)) == "upsert")
            .select(*keys, seq, F.col(time).alias("valid_from"), end.alias("valid_to"), *values)
            .filter(F.col("valid_to") > F.col("valid_from")))


def rows_as_of(versions: DataFrame, at, keys: list[str], values: list[str]) -> DataFrame:
    """The table as it stood at instant ``at``: versions with valid_from <= at < valid_to."""
    instant = F.lit(at).cast("timestamp_ntz")
    return (versions.filter((F.col("valid_from") <= instant) & (instant < F.col("valid_to")))
            .select(*keys, *values))


def replay_until(changes: DataFrame, at, keys: list[str], values: list[str], time: str = "change_time",
                 op: str = "op") -> DataFrame:
    """The table as it stood at instant ``at``, straight from the feed.

    Gives what ``rows_as_of`` finds in the full history, without building it:
    the latest change per key up to the instant decides.
    """
    winners = latest_change(changes.filter(F.col(time) <= F.lit(at).cast("timestamp_ntz")), keys, time)
    return winners.filter(F.lower(F.col(op)) == "upsert").select(*keys, *values)


def latest_change(changes: DataFrame, keys: list[str], time: str = "change_time",
                  seq: str = "seq") -> DataFrame:
    """The winning change per key: latest time, ties broken by the highest sequence.

    ``max_by`` over a struct is a hash aggregate with partial aggregation, so
    a hot key is reduced on the map side.
    """
    others = [c for c in changes.columns if c not in keys]
    win = F.max_by(F.struct(*others), F.struct(time, seq)).alias("_win")
    return changes.groupBy(*keys).agg(win).select(*keys, "_win.*")


def merge_changes(current: DataFrame, changes: DataFrame, keys: list[str], values: list[str],
                  op: str = "op") -> DataFrame:
    """Upsert a change feed: the latest change per key wins; a delete removes the key.

    Keys without a change keep their stored values; an upsert for an unknown
    key inserts it.  Applying the same feed twice gives the same table.
    """
    winners = latest_change(changes.dropDuplicates(["seq"]), keys)
    untouched = current.select(*keys, *values).join(winners.select(*keys), keys, "left_anti")
    upserts = winners.filter(F.lower(F.col(op)) == "upsert").select(*keys, *values)
    return untouched.unionByName(upserts)

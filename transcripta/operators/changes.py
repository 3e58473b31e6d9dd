"""Set-based row changes: each operator takes a snapshot and returns the next.

Parquet tables cannot be updated in place, so an UPDATE is a projection with
``when(condition, new).otherwise(old)``, a DELETE is a filter and a cascade is
an anti join per foreign key.  A NULL condition never matches, as in SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _matches(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Change matching rows; every assignment reads the old values.

    All new values are computed in one ``withColumns`` over the input, so
    ``a = b, b = a`` swaps instead of reading a half-updated row.
    """
    hit = _matches(condition)
    return df.withColumns({c: F.when(hit, new).otherwise(F.col(c)) for c, new in assignments.items()})


def update_from(target: DataFrame, source: DataFrame, keys: list[str],
                assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... FROM: change target rows that have a source row; others stay.

    ``assignments`` may refer to source columns, which are joined in under
    their own names.  A key that the source repeats is an error, because
    rows would multiply; aggregate the source first.
    """
    repeated = F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
    marked = source.withColumn("_matched", F.when(
        repeated, F.raise_error(F.lit(f"update source repeats a key of {keys}")).cast("boolean")).otherwise(True))
    joined = target.join(marked, keys, "left")
    hit = F.col("_matched").isNotNull()
    updated = joined.withColumns({c: F.when(hit, new).otherwise(F.col(c)) for c, new in assignments.items()})
    return updated.select(*target.columns)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows for which the condition is true; NULL keeps the row."""
    return df.filter(~_matches(condition))


def delete_cascade(parent_keys: DataFrame, children: Mapping[str, tuple[DataFrame, str]]) -> dict[str, DataFrame]:
    """Children that remain after deleting ``parent_keys``: one anti join per foreign key.

    ``children`` maps a table name to (table, referencing column); the first
    column of ``parent_keys`` holds the deleted keys.
    """
    key = parent_keys.columns[0]
    out = {}
    for name, (df, column) in children.items():
        gone = parent_keys.select(F.col(key).alias(column)).dropDuplicates()
        out[name] = df.join(gone, column, "left_anti")
    return out


def delete_set_null(child: DataFrame, column: str, deleted_keys: DataFrame,
                    flag: str | None = None) -> DataFrame:
    """Clear ``column`` where it names a deleted parent; the child rows stay."""
    key = deleted_keys.columns[0]
    gone = deleted_keys.select(F.col(key).alias(column), F.lit(True).alias("_gone")).dropDuplicates([column])
    joined = child.join(gone, column, "left")
    hit = F.col("_gone").isNotNull()
    out = joined.withColumn(column, F.when(hit, F.lit(None)).otherwise(F.col(column)).cast(child.schema[column].dataType))
    if flag:
        out = out.withColumn(flag, hit)
    return out.select(*child.columns, *([flag] if flag else []))


def restrict_changes(removed_keys: DataFrame, children: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """NO ACTION: the child rows that block deleting ``removed_keys``.

    ``children`` maps a table name to (table, referencing column, child key
    column).  Returns parent_id, child_table, child_key.
    """
    key = removed_keys.columns[0]
    frames = []
    for name, (df, column, child_key) in children.items():
        blockers = df.join(removed_keys.select(F.col(key).alias(column)).dropDuplicates(), column, "left_semi")
        frames.append(blockers.select(F.col(column).alias("parent_id"), F.lit(name).alias("child_table"),
                                      F.col(child_key).cast("string").alias("child_key")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.dropDuplicates()


def guarded_update(df: DataFrame, condition: Column, assignments: Mapping[str, Column],
                   max_rows: int = 10) -> DataFrame:
    """Apply the update unless more than ``max_rows`` rows match.

    The match count is a scalar subquery evaluated once, so the guard costs
    one aggregate and no join.
    """
    matched = df.agg(F.count_if(_matches(condition))).scalar()
    return update_where(df, _matches(condition) & (matched <= F.lit(max_rows)), assignments)


def staged_update(df: DataFrame, steps: Sequence[tuple[Column, Mapping[str, Column]]], keep: int) -> DataFrame:
    """Apply the first ``keep`` (condition, assignments) steps in order; drop the rest.

    Each kept step reads the values left by the one before.
    """
    out = df
    for condition, assignments in list(steps)[:keep]:
        out = update_where(out, condition, assignments)
    return out


def atomic_update(df: DataFrame, condition: Column, assignments: Mapping[str, Column],
                  rule: Callable[[DataFrame], Column]) -> tuple[DataFrame, DataFrame]:
    """All-or-nothing update: (result, breaking rows).

    ``rule(df)`` is the row check; a row that matches the condition and fails
    the rule after the update (NULL passes) breaks the change.  When any row
    breaks it, the result is the input unchanged.  The decision is a scalar
    EXISTS subquery, so the caller can also inspect ``breaking`` eagerly and
    refuse to write.
    """
    hit = _matches(condition)
    updated = update_where(df, hit, assignments)
    breaking = updated.filter(hit & rule(updated).eqNullSafe(F.lit(False)))
    ok = ~breaking.exists()
    result = update_where(df, hit & ok, assignments)
    return result, breaking


def changed_flag(before: Column, after: Column) -> Column:
    """True when a value changed (NULL-safe)."""
    return ~before.eqNullSafe(after)


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str], column: str,
                 old_value, new_value) -> DataFrame:
    """Keys whose ``column`` went from ``old_value`` to ``new_value`` between two images."""
    b = before.select(*keys, F.col(column).alias("_old"))
    a = after.select(*keys, F.col(column).alias("_new"))
    return (b.join(a, keys).filter(F.col("_old").eqNullSafe(F.lit(old_value))
                                   & F.col("_new").eqNullSafe(F.lit(new_value)))
            .select(*keys))

"""Deletes that follow every foreign key: dependent rows go too, lose their reference, or forbid the delete.

Each row to delete is a root.  From the roots the walk goes along all keys, table by
table, and keeps for every row it meets the root that led there.  So thousands of
deletes are judged together, yet each by itself: one that is forbidden leaves the others alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.operators.changes import delete_set_null

CASCADE, SET_NULL, RESTRICT = "cascade", "set null", "restrict"
_ROOT = ["root_table", "root_id"]


@dataclass(frozen=True)
class ForeignKey:
    """Rows of ``child`` name a row of ``parent`` in ``column``."""

    child: str
    column: str
    parent: str
    on_delete: str


@dataclass(frozen=True)
class KeyRules:
    """``keys`` has the columns that identify a row of each table; parents are named by their first one."""

    keys: dict[str, list[str]]
    foreign_keys: list[ForeignKey]

    def parents_first(self) -> list[str]:
        """Tables in the order in which deletes spread."""
        order: list[str] = []
        while len(order) < len(self.keys):
            waiting = {f.child for f in self.foreign_keys if f.on_delete == CASCADE and f.parent not in order}
            ready = [t for t in self.keys if t not in order and t not in waiting]
            if not ready:
                raise ValueError(f"deletes go round in circles among {sorted(set(self.keys) - set(order))}")
            order += ready
        return order


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def follow_keys(tables: dict[str, DataFrame], rules: KeyRules, roots: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """The rows that deleting ``roots`` would touch, by table and effect.

    ``roots`` maps tables to the keys to delete.  Each result has the root (``root_table``, ``root_id``)
    and the key columns of the row it touches, once however many keys lead there.  The roots
    themselves have the effect ``cascade``.  A row that goes with its root does not forbid the delete.
    """
    found: dict[tuple[str, str], list[DataFrame]] = {
        (table, CASCADE): [keys.select(F.lit(table).alias(_ROOT[0]), F.col(rules.keys[table][0]).alias(_ROOT[1]), *rules.keys[table]).distinct()]
        for table, keys in roots.items()}
    for parent in rules.parents_first():
        if (parent, CASCADE) not in found:
            continue
        gone = _union(found[parent, CASCADE]).select(*_ROOT, F.col(rules.keys[parent][0]).alias("_parent"))
        for key in (f for f in rules.foreign_keys if f.parent == parent):
            own = rules.keys[key.child]
            touched = (tables[key.child].withColumn("_parent", F.col(key.column)).select("_parent", *own)
                       .join(gone, "_parent").select(*_ROOT, *own))
            found.setdefault((key.child, key.on_delete), []).append(touched)
    result = {place: _union(frames).distinct() for place, frames in found.items()}
    for table, effect in list(result):
        if effect == RESTRICT and (table, CASCADE) in result:
            result[table, effect] = result[table, effect].join(result[table, CASCADE], [*_ROOT, *rules.keys[table]], "left_anti")
    return result


def judge_deletes(touched: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per root: rows ``removed`` with it, ``cleared`` of their reference and ``blocking`` it, and if it is ``deleted``."""
    names = {CASCADE: "removed", SET_NULL: "cleared", RESTRICT: "blocking"}
    counts = _union([rows.select(*_ROOT, *[F.lit(int(effect == e)).alias(n) for e, n in names.items()])
                     for (_, effect), rows in touched.items()])  # each root meets itself, so none is missing
    judged = counts.groupBy(*_ROOT).agg(*[F.sum(n).alias(n) for n in names.values()])
    return judged.select(F.col("root_table").alias("table_name"), F.col("root_id").alias("row_id"), (F.col("removed") - 1).alias("removed"),
                         "cleared", "blocking", (F.col("blocking") == 0).alias("deleted"))


def delete_by_rules(tables: dict[str, DataFrame], rules: KeyRules, roots: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables after all deletes that nothing forbids, and the verdict on each.

    Only changed tables are returned.  All verdicts go by the tables as they were.
    """
    touched = follow_keys(tables, rules, roots)
    verdicts = judge_deletes(touched)
    allowed = verdicts.where("deleted").select(F.col("table_name").alias("root_table"), F.col("row_id").alias("root_id"))
    gone = {table: rows.join(allowed, _ROOT, "left_semi").select(*rules.keys[table]).distinct()
            for (table, effect), rows in touched.items() if effect == CASCADE}
    after = {table: tables[table].join(keys, rules.keys[table], "left_anti") for table, keys in gone.items()}
    for key in rules.foreign_keys:
        if key.on_delete == SET_NULL and key.parent in gone:
            after[key.child] = delete_set_null(after.get(key.child, tables[key.child]), key.column, gone[key.parent])
    return after, verdicts

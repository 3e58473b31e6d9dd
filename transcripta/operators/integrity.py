"""Data-quality checks: the table rules as jobs that return offending rows.

Each check returns one row per violation with a ``table_name`` and a text
``row_key`` (the row's first column), so results of several tables union
into one report.  NULL rules follow SQL constraints: a NULL check result
passes, a NULL reference passes a foreign key, and two NULLs collide in a
unique column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transcripta.functions.text import fold_text, key_text, normalize_term, valid_term

VIOLATION_COLUMNS = ["table_name", "row_key", "rule"]


def _key(df: DataFrame, key: Column | str | None) -> Column:
    if key is None:
        key = df.columns[0]
    col = F.col(key) if isinstance(key, str) else key
    return col.cast("string")


def _failed_names(tests: Mapping[str, Column]) -> Column:
    """Array of the names whose test is true, without NULL entries."""
    return F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]),
                    lambda x: x.isNotNull())


def check_not_null(df: DataFrame, table: str, columns: list[str], key=None) -> DataFrame:
    """One row per (row, column) holding NULL in a required column; one scan."""
    tests = {c: F.col(c).isNull() for c in columns}
    return (df.select(F.lit(table).alias("table_name"), _key(df, key).alias("row_key"),
                      F.explode(_failed_names(tests)).alias("column_name"))
            .dropDuplicates())


def check_primary_key(df: DataFrame, table: str, parts: list[Column]) -> DataFrame:
    """Key values that have a NULL part or occur on two or more rows.

    A grouped count with partial aggregation: a key repeated on a third of the
    table collapses on the map side instead of landing whole in one task.
    """
    names = [f"_k{i}" for i in range(len(parts))]
    grouped = (df.select(*[p.alias(n) for p, n in zip(parts, names)])
               .groupBy(*names).agg(F.count(F.lit(1)).alias("rows")))
    any_null = F.lit(False)
    for n in names:
        any_null = any_null | F.col(n).isNull()
    return grouped.filter(any_null | (F.col("rows") >= 2)).select(
        F.lit(table).alias("table_name"), key_text(*names).alias("key_value"), "rows")


def check_unique(df: DataFrame, table: str, column: str, key=None, fold=fold_text) -> DataFrame:
    """Rows whose folded value is shared with another row; NULL equals NULL.

    Non-NULL values are counted with a hash aggregate and joined back (adaptive
    execution splits a hot value's partition); NULL values are all one group,
    decided by a scalar count instead of a shuffle onto one key.
    """
    rows = df.select(F.lit(table).alias("table_name"), _key(df, key).alias("row_key"),
                     F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"),
                     fold(column).alias("_fold"))
    present = rows.filter(F.col("_fold").isNotNull())
    shared = (present.groupBy("_fold").agg(F.count(F.lit(1)).alias("group_rows"))
              .filter(F.col("group_rows") > 1))
    repeated = present.join(shared, "_fold")
    missing = rows.filter(F.col("_fold").isNull())
    null_rows = missing.agg(F.count(F.lit(1))).scalar()
    nulls = missing.withColumn("group_rows", null_rows).filter(F.col("group_rows") > 1)
    cols = ["table_name", "row_key", "column_name", "value", "group_rows"]
    return repeated.select(*cols).unionByName(nulls.select(*cols))


def check_rules(df: DataFrame, table: str, rules: Mapping[str, Column], key=None) -> DataFrame:
    """Rows for which a rule is false (NULL passes); every rule in one scan."""
    tests = {name: rule.eqNullSafe(F.lit(False)) for name, rule in rules.items()}
    return (df.select(F.lit(table).alias("table_name"), _key(df, key).alias("row_key"),
                      F.explode(_failed_names(tests)).alias("rule"))
            .dropDuplicates())


def check_foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame,
                      parent_column: str, key=None) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (anti join)."""
    parents = parent.select(F.col(parent_column).alias(column)).dropDuplicates()
    return (child.filter(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
            .select(F.lit(table).alias("table_name"), _key(child, key).alias("row_key"),
                    F.lit(column).alias("column_name"), F.col(column).cast("bigint").alias("missing_value"))
            .dropDuplicates(["table_name", "row_key", "column_name"]))


def check_domains(df: DataFrame, table: str, lengths: Mapping[str, int] | None = None,
                  ranges: Mapping[str, tuple[int, int]] | None = None,
                  decimals: Mapping[str, tuple[int, int]] | None = None, key=None) -> DataFrame:
    """Text over its length (in characters), integers out of range, decimal overflow.

    ``decimals`` maps a column to (precision, scale): the value must fit, so for
    (4, 2) anything at or beyond +-100 fails.  NULL passes every rule.
    """
    tests: dict[str, Column] = {}
    for c, n in (lengths or {}).items():
        tests[f"{c}\x00length"] = F.char_length(c) > n
    for c, (lo, hi) in (ranges or {}).items():
        tests[f"{c}\x00range"] = ~F.col(c).between(lo, hi)
    for c, (precision, scale) in (decimals or {}).items():
        bound = 10 ** (precision - scale)
        tests[f"{c}\x00decimal"] = F.abs(F.col(c).cast("decimal(38,10)")) >= F.lit(bound)
    hits = df.select(_key(df, key).alias("row_key"), F.explode(_failed_names(tests)).alias("_hit"))
    parts = F.split("_hit", "\x00")
    return (hits.select(F.lit(table).alias("table_name"), "row_key",
                        parts.getItem(0).alias("column_name"), parts.getItem(1).alias("rule"))
            .dropDuplicates())


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule (in order) whose test is true, else NULL."""
    out = None
    for name, test in rules:
        test = F.coalesce(test, F.lit(False))
        out = F.when(test, F.lit(name)) if out is None else out.when(test, F.lit(name))
    return out


def enrollment_batch_violations(batch: DataFrame, existing: DataFrame, students: DataFrame,
                                courses: DataFrame) -> DataFrame:
    """Every (enrollment_id, reason) that makes an enrollment batch fail.

    Reasons: 'not_null', 'term' (invalid, non-NULL), 'student_fk', 'course_fk'
    and 'key' (the normalized key is already stored or used by another batch
    row).  An empty result means the batch may be appended whole.
    """
    rows = batch.select("enrollment_id", "student_id", "course_id", "term",
                        normalize_term("term").alias("_nterm"))
    key = ["student_id", "course_id", "_nterm"]
    complete = F.col("student_id").isNotNull() & F.col("course_id").isNotNull() & F.col("term").isNotNull()
    in_batch = (rows.filter(complete).groupBy(*key)
                .agg(F.count_distinct("enrollment_id").alias("_uses")))
    stored = existing.select("student_id", "course_id", F.col("term").alias("_nterm"),
                             F.lit(True).alias("_stored")).dropDuplicates(key)
    known_s = students.select("student_id", F.lit(True).alias("_ks")).dropDuplicates(["student_id"])
    known_c = courses.select("course_id", F.lit(True).alias("_kc")).dropDuplicates(["course_id"])
    flagged = (rows.join(in_batch, key, "left").join(stored, key, "left")
               .join(known_s, "student_id", "left").join(known_c, "course_id", "left"))
    tests = {
        "not_null": ~complete,
        "term": ~valid_term("term"),
        "student_fk": F.col("student_id").isNotNull() & F.col("_ks").isNull(),
        "course_fk": F.col("course_id").isNotNull() & F.col("_kc").isNull(),
        "key": complete & (F.col("_stored").isNotNull() | (F.col("_uses") > 1)),
    }
    tests = {k: F.coalesce(v, F.lit(False)) for k, v in tests.items()}
    return (flagged.select("enrollment_id", F.explode(_failed_names(tests)).alias("reason"))
            .dropDuplicates())


class BatchRejected(ValueError):
    """A batch broke a rule; nothing of it was written."""


def validated_insert(batch: DataFrame, violations: DataFrame, target_path: str,
                     on_error: str = "raise", key: str = "enrollment_id") -> DataFrame | None:
    """Append ``batch`` to ``target_path`` only when ``violations`` is empty.

    Otherwise nothing is written.  ``on_error="raise"`` raises naming the
    distinct reasons; ``"quarantine"`` returns the batch with an array
    ``reasons``, which is NULL for the rows that broke no rule.
    """
    if violations.isEmpty():
        batch.write.mode("append").parquet(target_path)
        return None
    if on_error == "quarantine":
        found = violations.groupBy(key).agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
        return batch.join(found, key, "left")
    reasons = sorted(r[0] for r in violations.select("reason").distinct().collect())
    raise BatchRejected(f"batch rejected: {', '.join(reasons)}")


def key_of(*parts: str, sep: str = ":") -> Column:
    """Text key made of several columns, e.g. ``course_id:degree_id``."""
    return F.concat_ws(sep, *[F.col(p).cast("string") for p in parts])

"""Generated values and schema evolution.

Identity and sequence columns are numbered with the distributed dense
numbering in ``ordering``; new columns are added with ``withColumn``; child
tables are split out of a wide export with explode and aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from transcripta.operators.ordering import dense_number


def apply_defaults(batch: DataFrame, schema: StructType, defaults: Mapping[str, Column]) -> DataFrame:
    """Give a load every column of ``schema``: omitted ones get their default or NULL.

    Only absent columns are filled; an explicit NULL in a supplied column stays
    NULL (unlike ``fillna``).
    """
    present = set(batch.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType))
        else:
            value = defaults.get(field.name, F.lit(None))
            cols.append(value.cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def next_identity(table: DataFrame, column: str) -> Column:
    """Scalar column: the value after the highest ``column`` (1 for an empty table)."""
    return F.coalesce(table.agg(F.max(column)).scalar(), F.lit(0)) + 1


def assign_identity(batch: DataFrame, column: str, order_by: list[str], table: DataFrame | None = None,
                    id_column: str | None = None) -> DataFrame:
    """Number new rows densely after the last identity value of ``table``.

    ``id_column`` names the identity column in ``table`` when it differs from
    ``column``.  The result carries the new keys, for child rows to use.
    """
    start = next_identity(table, id_column or column) if table is not None else F.lit(1)
    return dense_number(batch, order_by, column, start)


def assign_sequence(df: DataFrame, column: str, order_by: list[str], start: int = 1000,
                    step: int = 1, flag: str = "assigned") -> tuple[DataFrame, Column]:
    """Fill NULL ``column`` values from a counter that continues after the highest value.

    Returns (table, next counter value as a scalar column).  The counter starts
    at ``start`` when the column holds no value yet.
    """
    first = F.coalesce(df.agg(F.max(column)).scalar() + step, F.lit(start))
    missing = df.filter(F.col(column).isNull())
    numbered = dense_number(missing.drop(column), order_by, "_rank", 0)
    drawn = numbered.withColumn(column, (first + F.col("_rank") * step).cast("bigint")).drop("_rank")
    out = (df.filter(F.col(column).isNotNull()).withColumn(flag, F.lit(False))
           .unionByName(drawn.withColumn(flag, F.lit(True))))
    counted = df.agg(F.count_if(F.col(column).isNull())).scalar()
    return out, first + counted * step


def add_column(df: DataFrame, name: str, dtype: DataType | str, default=None,
               nullable: bool = True) -> DataFrame:
    """Add a column to existing rows.

    A required column with a default backfills old rows; a nullable column stays
    NULL on them even when it has a default, which applies to later loads only.
    """
    value = F.lit(default) if (default is not None and not nullable) else F.lit(None)
    return df.withColumn(name, value.cast(dtype))


def rename_column(df: DataFrame, old: str, new: str,
                  checks: Mapping[str, Callable[[str], Column]] | None = None
                  ) -> tuple[DataFrame, dict[str, Column]]:
    """Rename a column and carry its checks over to the new name.

    ``checks`` are rules written as functions of the column name, so the same
    rule is rebuilt over ``new``.  Returns (renamed table, rules over ``new``).
    """
    return df.withColumnRenamed(old, new), {name: rule(new) for name, rule in (checks or {}).items()}


def extract_contacts(students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split contacts out of students: one contact per e-mail, a key on each student.

    E-mails compare ignoring case and surrounding spaces; the phone is the
    non-NULL phone of the lowest student id sharing the e-mail.  Contact ids
    run densely from 1 in e-mail (code point) order.  Returns (contacts,
    students with contact_id).
    """
    keyed = students.withColumn("_email", F.lower(F.trim("email")))
    with_email = keyed.filter(F.col("_email").isNotNull())
    contacts = with_email.groupBy("_email").agg(
        F.min_by("phone", F.when(F.col("phone").isNotNull(), F.col("student_id"))).alias("phone"))
    contacts = dense_number(contacts, ["_email"], "contact_id", 1).select(
        "contact_id", F.col("_email").alias("email"), "phone")
    linked = keyed.join(contacts.select("contact_id", F.col("email").alias("_email")), "_email", "left")
    return contacts, linked.drop("_email")


def normalize_languages(students: DataFrame) -> DataFrame:
    """One row per (student, language) from the list column ``languages``.

    Languages compare ignoring case and surrounding spaces; the first spelling
    in list order wins, and its level, or the first non-NULL level of its
    repeats when it has none.
    """
    entries = (students.select("student_id", F.posexplode("languages").alias("_pos", "_entry"))
               .select("student_id", "_pos", F.col("_entry.language").alias("language"),
                       F.col("_entry.level").alias("level"))
               .filter(F.col("language").isNotNull())
               .withColumn("_fold", F.lower(F.trim("language"))))
    return entries.groupBy("student_id", "_fold").agg(
        F.min_by("language", "_pos").alias("language"),
        F.coalesce(F.min_by("level", "_pos"),
                   F.min_by("level", F.when(F.col("level").isNotNull(), F.col("_pos")))).alias("level"),
    ).select("student_id", "language", "level")


def extract_socials(students: DataFrame) -> DataFrame:
    """Sparse handles as a child table: students with any handle."""
    return (students.filter(F.col("twitter").isNotNull() | F.col("instagram").isNotNull())
            .select("student_id", "twitter", "instagram"))

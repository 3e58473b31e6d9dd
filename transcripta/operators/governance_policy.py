"""Row policy: inactive students are hidden wherever the table is read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def allow_active(flag: Column | str = "active") -> Column:
    """The policy predicate: only a true flag lets the row through (NULL hides it)."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(col, F.lit(False))


def apply_row_policy(df: DataFrame, predicate: Column) -> DataFrame:
    """Filter applied where the table is loaded, so every derived result inherits it.

    The predicate is a plain column expression, so Spark pushes it into the
    Parquet scan.
    """
    return df.filter(predicate)


def active_only(students: DataFrame) -> DataFrame:
    return apply_row_policy(students, allow_active("active"))


def register_policy_function(spark: SparkSession) -> None:
    """SQL form of the policy: ``allow_active(flag)`` returns one row when the flag is true.

    Usable as ``FROM students, LATERAL allow_active(active)``.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION allow_active(flag BOOLEAN) "
              "RETURNS TABLE (allowed INT) RETURN SELECT 1 AS allowed WHERE flag")

"""Numeric expressions used by credit and grade rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raise_by_percent(c: Column | str, pct: str = "0.03") -> Column:
    """``c + ceiling(c * pct)`` in exact decimal arithmetic, cast back to ``c``'s type.

    For credits 1..33 a 3% raise always adds exactly one credit.
    """
    col = _col(c)
    return col + F.ceil(col.cast("decimal(10,0)") * F.lit(Decimal(pct)))


def truncate_to_int(c: Column | str) -> Column:
    """Decimal to integer toward zero (30.50 gives 30, -5.75 gives -5)."""
    return _col(c).cast("int")


def clamp_max(c: Column | str, limit) -> Column:
    """Cap a value at ``limit``; NULL stays NULL (``least`` would not)."""
    col = _col(c)
    return F.when(col > F.lit(limit), F.lit(limit)).otherwise(col)


def in_range(c: Column | str, lo, hi) -> Column:
    """Inclusive range test with three-valued logic (NULL stays NULL)."""
    return _col(c).between(F.lit(lo), F.lit(hi))

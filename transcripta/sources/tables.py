"""Reading the raw tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transcripta.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared column names and types."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def scan_table(spark: SparkSession, root: str, name: str, *, strict: bool = True,
               schema: StructType | None = None) -> DataFrame:
    """Read every row and column of a table under its declared schema.

    With ``strict`` the stored footer schema (metadata only, no data pass) must
    equal the declaration column for column; a mismatch fails the read instead
    of being coerced.  The scan itself is lazy, so filters and column pruning
    still reach the Parquet reader.
    """
    declared = schema or RAW_SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        stored = spark.read.parquet(path).schema
        if _describe(stored) != _describe(declared):
            raise SchemaMismatch(
                f"{name}: stored columns {_describe(stored)} differ from declared {_describe(declared)}")
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy accessor for the raw tables of one data folder.

    ``Tables(spark, root).enrollments`` reads ``enrollments`` once per accessor
    under its declared schema.
    """

    def __init__(self, spark: SparkSession, root: str, strict: bool = False):
        self._spark = spark
        self._root = root
        self._strict = strict
        self._cache: dict[str, DataFrame] = {}

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self._spark, self._root, name, strict=self._strict)
        return self._cache[name]

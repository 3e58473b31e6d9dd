"""Named jobs over application events with JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.functions.json import is_json, json_fields
from transcripta.sources.tables import Tables


def checked_events(events: DataFrame) -> DataFrame:
    """Events with ``is_json``, ``event_type`` and ``event_source`` from one parse per payload."""
    return events.withColumn("_j", json_fields("payload")).select(
        *events.columns, "_j.is_json", "_j.event_type", "_j.event_source")


def validate_json_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Whether each event's payload is a well-formed JSON object or array."""
    return Tables(spark, root).json_events.select("event_id", is_json("payload").alias("is_json"))


def validate_json_payloads_job(spark: SparkSession, root: str, valid_path: str, quarantine_path: str) -> None:
    """Write valid events and quarantine the rest; both writes read one parsed snapshot."""
    checked = checked_events(Tables(spark, root, strict=True).json_events)
    good = F.coalesce(F.col("is_json"), F.lit(False))
    checked.filter(good).write.mode("overwrite").parquet(valid_path)
    checked.filter(~good).write.mode("overwrite").parquet(quarantine_path)


def extract_event_fields(spark: SparkSession, root: str) -> DataFrame:
    checked = checked_events(Tables(spark, root).json_events)
    return checked.filter(F.col("is_json")).select("event_id", "event_type", "event_source")

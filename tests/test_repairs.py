"""Keys repeated in a batch, version names, late closes and payloads at the edge of the rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from transcripta.functions.json import json_fields
from transcripta.operators import academic as ac
from transcripta.operators import changes as ch
from transcripta.operators import history as hi
from transcripta.sources.sinks import append_new, latest_version, publish_together, read_published
from transcripta.streaming.sources import KeyedState, read_stream, run_available


def test_append_new_keeps_the_smallest_row_of_a_repeated_key(spark, tmp_path):
    path = str(tmp_path / "t")
    append_new(spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "k int, v string"), path, ["k"])
    append_new(spark.createDataFrame([(2, "a"), (3, "d")], "k int, v string"), path, ["k"])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (2, "c"), (3, "d")]


@pytest.mark.parametrize("version", ["1", "2027-01-10"])
def test_versions_may_look_like_numbers_or_dates(spark, tmp_path, version):
    publish_together({"t": spark.range(3)}, str(tmp_path), version)
    assert latest_version(spark, str(tmp_path)) == version
    assert read_published(spark, str(tmp_path), "t").count() == 3


def test_lone_surrogate_becomes_a_replacement_character(spark):
    # A made-up payload that is legal JSON but no legal text.
    payload = '{"type":"\\ud800","source":"a"}'
    row = spark.createDataFrame([(payload,)], "p string").select(json_fields("p").alias("f")).first().f
    assert (row.is_json, row.event_type, row.event_source) == (True, "�", "a")


def test_a_second_close_revokes_no_pass(spark):
    at = dt.datetime(2024, 1, 1)
    stored = spark.createDataFrame([(1, 1, True, at), (2, 1, True, at)],
                                   "course_id long, student_id long, passed boolean, passed_at timestamp_ntz")
    graded = spark.createDataFrame([(1, 1, 10), (3, 1, 70)], "course_id long, student_id long, total int")
    closed = ac.close_term(None, None, "2025-01-01 00:00:00", stored, graded=graded)
    found = {r.course_id: (r.passed, r.passed_at) for r in closed.collect()}
    assert found == {1: (True, at), 2: (True, at), 3: (True, dt.datetime(2025, 1, 1))}


def test_update_from_rejects_a_repeated_source_key(spark):
    target = spark.createDataFrame([(1, 0), (2, 0)], "k int, v int")
    once = spark.createDataFrame([(1, 5)], "k int, n int")
    assert sorted(map(tuple, ch.update_from(target, once, ["k"], {"v": F.col("n")}).collect())) == [(1, 5), (2, 0)]
    with pytest.raises(PySparkException):
        ch.update_from(target, once.union(once), ["k"], {"v": F.col("n")}).collect()


def test_replay_until_takes_the_latest_change_up_to_the_instant(spark):
    feed = spark.createDataFrame(
        [(1, 1, "upsert", "a", 1), (2, 1, "upsert", "b", 2), (3, 1, "delete", None, 4), (4, 2, "upsert", "c", 3),
         (5, 3, "upsert", "d", 1), (6, 3, "delete", None, 1)], "seq int, k int, op string, v string, day int"
    ).withColumn("change_time", F.make_timestamp_ntz(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)))
    at = lambda day: sorted(map(tuple, hi.replay_until(feed, f"2024-01-0{day} 00:00:00", ["k"], ["v"]).collect()))
    assert at(1) == [(1, "a")]
    assert at(3) == [(1, "b"), (2, "c")]
    assert at(4) == [(2, "c")]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    rows = spark.range(20).select(F.col("id").alias("n"))
    rows.repartition(3).write.parquet(str(tmp_path / "in" / "numbers.parquet"))
    rows.write.parquet(str(tmp_path / "in" / "numbers_old.parquet"))
    run_available(read_stream(spark, str(tmp_path / "in"), "numbers", schema=rows.schema).writeStream
                  .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True)
                  .format("parquet").start(str(tmp_path / "out")))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


def test_missing_stream_state_is_an_error(spark, tmp_path):
    state = KeyedState(spark, str(tmp_path), "n long", ["n"])
    assert state.before(0, {1}).count() == 0
    with pytest.raises(PySparkException):
        state.before(3, {1})

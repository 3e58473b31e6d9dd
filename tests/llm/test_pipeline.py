"""The corpus pipeline stage by stage, on small made-up rows with odd values."""

from __future__ import annotations

import base64
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int, label int, rows int"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "is", "ou")]


def prose(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder whose documents hold NULLs, copies, repeated rows, a shared passage and columns with clashing names."""
    folder = tmp_path_factory.mktemp("tables")
    texts = {i: prose(i, 60) for i in range(20)}
    texts |= {20: texts[3], 21: texts[3] + " end", 22: None, 23: "", 24: "12 !?", 25: prose(25, 30_000), None: prose(26, 50),
              27: prose(27, 60) + " " + prose(99, 40), 28: prose(28, 60) + " " + prose(99, 40)}
    rows = [(i, t, None if i == 5 else "en", None, len(t or ""), "k", 1, 2, 3) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[7]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2 if i < 10 else None) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return str(folder)


def test_near_copies_and_repeated_rows_leave_one_document(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert left.columns == docs.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in left.collect()) == [
        i for i in range(-1, 29) if i not in (20, 21, 26)]


def test_shared_passages_go_and_other_text_stays(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id in (22, 25, 27, 28)")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.remove_repeated_passages(spark, docs, tables).collect()}
    assert found == {22: (None, None), **{i: (t, len(t)) for i, t in
                                          ((25, prose(25, 30_000)), (27, prose(27, 60)), (28, prose(28, 60)))}}


def test_every_stage_takes_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_unlabelled_documents_stay(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("lang", F.lit(None).cast("string")).where("doc_id in (15, 16, 23)")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_unknown_language):
        assert stage(spark, docs, tables).count() == 3


def test_unknown_languages_and_encoded_data_go(spark, tables):
    """Made-up rows: prose in the labelled language, another language, and random data in base 64."""
    other = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw."
    rows = [*[(i, prose(i, 60), "en" if i < 20 else None) for i in range(25)],
            (30, other, None), (31, base64.b64encode(random.Random(1).randbytes(600)).decode(), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.drop_unknown_language(spark, docs, tables).collect()
    assert sorted(r.doc_id for r in left) == list(range(25))


def test_all_stages_in_a_row_take_odd_rows(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_filtering_stages_leave_other_columns_alone(spark, tables):
    """The operators have results of these names; the values here are made up."""
    names = ["toxicity", "score", "lang_pred", "kept", "removed", "n_words", "n_removed", "row", "home", "label", "doc.id", "c0"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", "text", "lang", "n_chars", *[F.concat(F.lit(f"{n} of "), F.col("doc_id")).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables)
        assert left.columns == docs.columns
        rows = left.where("doc_id is not null").collect()
        assert rows and all(r[n] == f"{n} of {r.doc_id}" for r in rows for n in names)

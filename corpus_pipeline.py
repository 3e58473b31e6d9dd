"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder with the other tables.  Results are stored between stages.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.llm import language_id, near_dedup, packing, substring_dedup, toxicity
from transcripta.llm.common import fit_on_sample, materialize, read_table, tokenizer_file


def set_aside(docs: DataFrame) -> DataFrame:
    """Pack all columns but the text into one, so that none is taken for a result of the operators."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_columns"))


def restore(packed: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The original ``columns``, of which ``changed`` have new values."""
    old = {c: F.col("text") if c == "text" else F.col("_columns").getField(c) for c in columns}
    return packed.select(*[changed.get(c, old[c]).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that are more likely toxic than not; NULL and empty texts are judged as texts without words."""
    known = read_table(spark, root, "labels").where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    network = fit_on_sample(toxicity.train, docs, known, toxicity.SAMPLE_TEXTS)
    return restore(toxicity.score(set_aside(docs), network).where("score < 0.5"), docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents without letters and those that no labelled language explains, or none better than all others together.

    If no document names its language, there is nothing to tell languages by, and all stay.
    """
    known = docs.where("lang is not null").select("doc_id", F.col("lang").alias("label"))
    learn = partial(language_id.train, pieces=language_id.vocabulary(tokenizer_file("piece_bpe_32k.model")))
    model = fit_on_sample(learn, docs, known, language_id.SAMPLE_TEXTS)
    if not model.languages:
        return docs
    found = language_id.identify(set_aside(docs), model, known_only=True)
    return restore(found.where("lang_pred != 'und' and score > 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words.

    Of rows that are equal in all columns one stays.  Documents without an id are compared with nothing and stay.
    """
    groups = materialize(near_dedup.near_duplicates(docs, shingle=5, percent=80).where("doc_id is not null")
                         .groupBy("doc_id").agg(F.some("kept").alias("kept"), F.count("*").alias("rows")), "groups")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    stay = docs.join(groups.where("rows > 1 or not kept"), "doc_id", "left_anti").select(columns)
    repeated = groups.where("rows > 1 and kept")
    if repeated.isEmpty():
        return stay
    return stay.union(docs.join(repeated, "doc_id", "left_semi").select(columns).distinct())


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 35 words and more that occur more than once; NULL texts stay NULL."""
    cut = substring_dedup.remove_repeats(set_aside(docs), window=35, keep_layout=True)
    return restore(cut, docs.columns, text=F.col("kept"), n_chars=F.char_length("kept").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens; NULL counts as empty."""
    return packing.pack(packing.encode_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

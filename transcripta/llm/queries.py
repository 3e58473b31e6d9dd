"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder that holds the tables and
returns one row per document, page or match, with digests in place of long
texts and id lists.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.llm import (byte_bpe, host_quality, language_id, near_dedup, packing, sharding, substring_dedup, toxicity,
                             vector_codes, vector_search, whitening)
from transcripta.llm.common import fit_on_sample, materialize, read_table, tokenizer_file, with_group_values


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 40 contiguous shards of near equal size."""
    docs = read_table(spark, root, "documents")
    sized = docs.select("doc_id", sharding.stored_size("text").alias("size"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(sized, 40, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again and return digests of both."""
    path = tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    digested = byte_bpe.encode(docs, path).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return byte_bpe.decode(digested, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents and pack them into sequences of 2048 tokens."""
    docs = read_table(spark, root, "documents")
    pieces = packing.encode_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 35 words and more that occur more than once in the documents."""
    kept = substring_dedup.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others."""
    rows = read_table(spark, root, "embeddings").select("vec_id", vector_search.quantized("embedding").alias("terms"))
    return vector_search.search(rows, F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share four fifths of their distinct word pairs."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), shingle=2, percent=80)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = docs.where(F.col("lang").isNotNull() & ~held_out).select("doc_id", F.col("lang").alias("label"))
    learn = partial(language_id.train, pieces=language_id.vocabulary(tokenizer_file("piece_bpe_32k.model")))
    model = fit_on_sample(learn, docs, known, language_id.SAMPLE_TEXTS)
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the toxicity of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = read_table(spark, root, "labels").where(F.col("toxic").isin(0, 1) & ~held_out).select(
        "doc_id", F.col("toxic").alias("label"))
    network = fit_on_sample(toxicity.train, docs, known, toxicity.SAMPLE_TEXTS)
    return toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), network).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings, in steps of 1/64, along their 16 strongest components."""
    steps = F.transform(vector_search.quantized("embedding", 64), lambda x: x + 1_000_000)
    rows = read_table(spark, root, "embeddings").select("vec_id", steps.alias("x")).where("x is not null")
    model = whitening.fit(rows, "x", components=16)
    whitened = whitening.whiten(rows.withColumn("deviation", whitening.deviation("x", model)), model, "x")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.lit(model.explained), "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def documents_by_host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure all documents and reject those that are short or repetitive or come from a source that mostly fails."""
    judged = host_quality.judge(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("host_kept")).alias("kept"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Compress all embeddings, in steps of 1/4096, to 8 code numbers each."""
    rows = read_table(spark, root, "embeddings").select("vec_id", "label", vector_search.quantized("embedding", 4096).alias("vector"))
    coded, books = vector_codes.compress(rows, parts=8, entries=16, rounds=6)
    coded = materialize(coded, "vector-codes")
    per_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, books.numbers())) if books else ""
    code = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    return with_group_values(coded, per_label, "label", spread_by="vec_id").select(
        "vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))

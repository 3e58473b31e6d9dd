"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from transcripta.llm import (archives, byte_bpe, language_id, merkle, near_dedup, packing, sharding, substring_dedup,
                             toxicity, vector_search)
from transcripta.llm.common import tokenizer_file

SCHEMA = "doc_id long, text string, row string, ids string, length string"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "ör", "is", "ou")]


def texts(seed: int = 1) -> list[str | None]:
    """Made-up texts: random words, copies, near copies, shared passages and odd values."""
    draw = random.Random(seed)
    prose = lambda n: [draw.choice(WORDS) for _ in range(n)]
    passage, base = prose(12), prose(60)
    near = [[*base[:i], "other", *base[i + 1:]] for i in (5, 30)]
    rows = [" ".join(x) for x in (base, base, *near, prose(9) + passage + prose(9), passage + prose(20), passage * 3)]
    return [*rows, None, "", " \n\t ", "one", "One", "a  b\n\nc.", "x" * 5000, "é—ü 'tis we'll 123", "<|endoftext|> a",
            " ".join(prose(5000)), *[" ".join(prose(n)) for n in range(1, 30)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "r", "i", "l") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("home_bytes", [substring_dedup.HOME_BYTES, 4000])  # the latter makes several homes per task
def test_removed_passages_match_brute_force(docs, empty, home_bytes, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MOST_TASKS", 3)
    size, split = 8, {i: words(t) for i, t in enumerate(texts())}
    uses = Counter(tuple(w[k:k + size]) for w in split.values() for k in range(len(w) - size + 1))
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, window=size, home_bytes=home_bytes).collect()}
    assert found.keys() == split.keys()
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - size + 1) if uses[tuple(w[k:k + size])] > 1 for j in range(size)}
        r = found[i]
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
        assert {k for s in r.removed for k in range(s.start, s.end)} == gone
    assert substring_dedup.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("chunk", [near_dedup.CHUNK_SHINGLES, 100])
def test_near_duplicates_match_brute_force(docs, chunk):
    sets = {}
    for i, t in enumerate(texts()):
        w = words((t or "").translate({k: k + 32 for k in range(65, 91)}))
        sets[i] = {tuple(w[k:k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:  # until labels settle
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_dedup.near_duplicates(docs, shingle=2, chunk_shingles=chunk).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_look_alikes_without_links_meet_in_small_blocks(spark, monkeypatch):
    """Made-up pages that share two thirds of their words: candidates of each other, but hardly any are near copies."""
    draw = random.Random(5)
    frame = [draw.choice(WORDS) + str(i) for i in range(200)]
    pages = [" ".join(frame + [f"{i}-{k}" for k in range(45)]) for i in range(150)]
    pages += [pages[i] + " end" for i in range(0, 150, 10)]
    compare, limit = near_dedup.link_sets, 8000  # all pages together have about 40,000 word pairs

    def watched(ids, owner, elements, *more):
        assert len(elements) < 2 * limit
        return compare(ids, owner, elements, *more)

    monkeypatch.setattr(near_dedup, "link_sets", watched)
    rows = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    found = near_dedup.near_duplicates(rows, shingle=2, chunk_shingles=limit).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i if i < 150 else 10 * (i - 150) for i in range(165)}


def test_rows_without_key_link_with_nothing(spark):
    rows = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (1, "A b c"), (1, "A b c"), (None, None)], "doc_id long, text string")
    found = near_dedup.near_duplicates(rows, shingle=2).collect()
    assert Counter(map(tuple, found)) == {(None, 2, None, True): 1, (2, 2, 1, False): 1, (1, 2, 1, True): 2, (None, 0, None, True): 1}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = near_dedup.components(edges.union(spark.createDataFrame([(101, 100)], "a long, b long"))).collect()
    assert {r.id: r.root for r in found} == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(3)
    pool = draw.integers(0, 1 << 63, 1500).astype(np.uint64)
    a, b = pool[:1000], pool[500:]
    signed = near_dedup.signatures(np.repeat([0, 1], 1000), np.r_[a, b], 2, 192)
    assert abs((signed[0] == signed[1]).mean() - 1 / 3) < 0.12


def test_bands_miss_hardly_any_link():
    assert (1 - 0.8 ** near_dedup.ROWS) ** near_dedup.BANDS < 1e-6


def test_bpe_matches_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    encoded = byte_bpe.encode(docs, path)
    library = Tokenizer.from_file(path)
    found = {r.doc_id: (r.tokens, r.text) for r in byte_bpe.decode(
        encoded.select("doc_id", "ids", F.col("ids").alias("tokens")), path).collect()}
    assert found == {i: (library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in enumerate(texts())}
    assert byte_bpe.decode(byte_bpe.encode(empty, path), path).count() == 0


def test_packed_pieces_are_complete_and_fit(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(packing.encode_pieces(docs, path, capacity=256), capacity=256).collect()
    ids, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts())}
    for r in sorted(rows, key=lambda r: r.offset):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert len(filled) == math.ceil(sum(map(len, ids.values())) / 256)
    assert packing.pack(packing.encode_pieces(empty, path)).count() == 0


def test_bin_completion_beats_best_fit():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # 30 in three sequences of 10; best fit needs four
    lengths = [50 * x for x in (6, 4, 5, 5, 4, 3, 3)]
    assert len(packing.complete_bins(sorted(lengths, reverse=True), 500, 3, 1000)) == 3
    sequence, offset = packing.pack_lengths(np.array(lengths), 500)
    assert sequence.max() == 2 and offset.min() == 0


def test_shards_are_contiguous_and_balanced(docs, empty):
    sized = docs.where("length(text) < 4000").select("doc_id", sharding.stored_size("text").alias("size"))
    rows = sorted(sharding.assign_shards(sized, 5, ["doc_id"]).collect())
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    totals, places = Counter(), {}
    for r in rows:
        totals[r.shard] += r.size
        assert r.slot == places.get(r.shard, 0)
        places[r.shard] = r.slot + 1
    largest = max(r.size for r in rows)
    assert max(abs(x - sum(totals.values()) / 5) for x in totals.values()) <= largest
    assert sharding.assign_shards(empty.select("doc_id", F.lit(1).cast("long").alias("size")), 5, ["doc_id"]).count() == 0


def test_search_matches_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in draw.normal(size=6).round(1)]) for i in range(60)]
    vectors += [(60, vectors[0][1]), (61, None), (62, [None] * 6), (63, [float("nan")] * 6), (64, [float("inf")] * 6), (65, [])]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").select(
        "vec_id", vector_search.quantized("embedding").alias("terms"))
    known = {r.vec_id: r.terms for r in rows.collect() if r.terms is not None}
    assert set(known) == {*range(61), 65}
    expected = set()
    for q in (i for i in known if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)[:5]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert set(map(tuple, vector_search.search(rows, F.col("vec_id") % 10 == 0).collect())) == expected
    assert vector_search.search(rows.limit(0), F.lit(True)).count() == 0


def test_arc_archives_become_warc(spark, tmp_path):
    # Made-up archives of both versions; one record is cut short.
    def arc(fields, more, bodies):
        about = f"1 0 test\n{fields}\n"
        out = f"filedesc://a{len(more)} 0.0.0.0 20200101 text/plain {more}{len(about)}\n{about}\n"
        return (out + "".join(f"http://a/b {i} 192.0.2.1 20200102030405 text/html {more}{len(b)}\n{b}\n"
                              for i, b in enumerate(bodies))).encode()

    http = "HTTP/1.1 200 OK\r\nX: y\r\n\r\n"
    first = arc("URL IP-address Archive-date Content-type Archive-length", "", [http + "same", http + "same", "plain\n\ntext"])
    second = arc("URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
                 "200 - - 0 f ", [http + "same", http])
    parsed = archives.parse_arc(spark.createDataFrame([(first,), (second,), (b"",), (None,)], "content binary"))
    path = str(tmp_path / "warc")
    archives.write_warc(parsed, F.col("uri"), path)
    rows = archives.read_warc(spark, path).collect()
    assert Counter((r.record_type, r.payload_bytes) for r in rows) == {
        ("response", 4): 1, ("revisit", 4): 2, ("resource", 11): 1, ("response", 0): 1}
    whole = next(r for r in rows if (r.record_type, r.payload_bytes) == ("response", 4))
    assert {r.refers_to for r in rows if r.record_type == "revisit"} == {whole.record_id}
    assert (whole.uri, whole.date) == ("http://a/b 2" if whole.uri.endswith("2") else whole.uri, "2020-01-02T03:04:05Z")


def test_unreadable_archive_headers_cost_no_other_record(spark, tmp_path):
    """Made-up archives with a header that lacks its length, one with too few fields, and trailing rubbish."""
    about = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    good = b"http://a.org/x y 192.0.2.1 20200102030405 text/plain 4\nbody\n"
    start = b"filedesc://a.arc 0.0.0.0 20200101000000 text/plain %d\n%s\n" % (len(about), about)
    broken = b"http://b.org 192.0.2.1 20200102030405 text/plain\nlost text\n\nmore 12\n"
    contents = [(start + good + broken + good + b"rubbish",), (b"\n\n",), (b"filedesc: 3\nabc\n",), (good,)]
    parsed = archives.parse_arc(spark.createDataFrame(contents, "content binary"))
    rows = [(r.uri, bytes(r.payload)) for r in parsed.collect()]
    assert rows[:4] == [("http://a.org/x y", b"body"), (None, broken), ("http://a.org/x y", b"body"), (None, b"rubbish")]
    archives.write_warc(parsed.where("http_header = X''"), F.col("record_id"), str(tmp_path / "warc"))
    assert archives.read_warc(spark, str(tmp_path / "warc")).where("uri = 'http://a.org/x y'").count() >= 2
    archives.write_warc(parsed.limit(0), F.col("record_id"), str(tmp_path / "none"))
    assert archives.read_warc(spark, str(tmp_path / "none")).count() == 0



def test_merkle_trees_locate_edits(spark):
    paragraphs = [f"Line {i}. It has more. And ends." for i in range(30)]
    edited = [*paragraphs[:17], "Changed.", *paragraphs[18:]]
    pairs = [("\n".join(paragraphs), "\n".join(edited)), ("a", "a"), (None, ""), ("a", "b")]
    a, b = (merkle.fingerprint(F.col(c)) for c in "ab")
    rows = spark.createDataFrame(pairs, "a string, b string").select(a.alias("a"), b.alias("b")).select(
        merkle.likeness(F.col("a"), F.col("b")), merkle.first_difference(F.col("a"), F.col("b"))).collect()
    assert 0.8 < rows[0][0] < 1 and rows[0][1] == 17
    assert [tuple(r) for r in rows[1:]] == [(1.0, None), (1.0, None), (0.0, 0)]


def test_edits_of_texts_without_sentence_marks_leave_most_in_common(spark):
    """Made-up texts: plain words, a script without spaces, and one long run of letters, each with another last quarter."""
    draw = random.Random(4)
    kinds = [[w + " " for w in WORDS], [chr(0x4E00 + i) for i in range(300)] + ["。"], list("acgt")]
    make = lambda kind, n: "".join(draw.choice(kind) for _ in range(n))
    pairs = []
    for kind in kinds:
        kept = make(kind, 600)
        pairs += [(kept + make(kind, 200), kept + make(kind, 200)), (make(kinds[0], 800), make(kinds[1], 800))]
    a, b = (merkle.fingerprint(F.col(c)) for c in "ab")
    found = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(merkle.likeness(a, b)).collect()]
    assert min(found[::2]) > 0.45 and max(found[1::2]) == 0


def test_network_gradients():
    net = toxicity.Network(1)
    draw = np.random.default_rng(2)
    x = draw.normal(size=(9, toxicity.WIDTH)).astype(np.float64)
    x[0] = 0
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    index = draw.integers(0, 9, (4, 6))
    grads = net.gradients(x, index, lambda logit: np.ones(4))
    for name, weights in net.p.items():
        place = tuple(0 for _ in weights.shape)
        around = []
        for step in (1e-2, -1e-2):
            weights[place] += step
            around.append(net.forward(x, index).sum())
            weights[place] -= step
        assert grads[name][place] == pytest.approx((around[0] - around[1]) / 2e-2, rel=0.02, abs=0.02)


def test_toxicity_and_language_on_held_out_rows(spark, empty):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = docs.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").orderBy("doc_id").collect()
    held = [r for r in rows if r.doc_id % 4 == 0]
    shown = [r for r in rows if r.doc_id % 4]
    data = lambda some: [r.text.encode() for r in some]
    net = toxicity.train(data(shown), np.array([r.toxic for r in shown]))
    assert np.mean((net.score(data(held)) >= 0.5) == [r.toxic == 1 for r in held]) > 0.93
    assert toxicity.score(empty, net).count() == 0
    model = language_id.train(data(shown), [r.lang for r in shown], language_id.vocabulary(tokenizer_file("piece_bpe_32k.model")))
    best = model.posteriors(data(held)).argmax(axis=1)
    assert np.mean([model.languages[k] == r.lang for k, r in zip(best, held)]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "x" * 9000)], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language_id.identify(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]
    assert toxicity.score(odd, net).where("score between 0 and 1").count() == 4


def test_long_words_of_the_vocabulary_are_pieces():
    pieces = language_id.vocabulary(tokenizer_file("piece_bpe_32k.model"))
    assert {b"\x01international", "\x01становништво".encode()} <= set(pieces)


def test_toxicity_learns_from_two_thousand_texts_per_class():
    assert toxicity.SAMPLE_TEXTS >= 2000


def test_segmentations_sum_to_the_probability_of_a_word():
    model = language_id.LanguageModel([b"\x01", b"\x01a", b"a", b"b", b"ab"], ["one"])
    rows, sizes, _, _ = language_id.distinct_words([b"ab"])
    p = 1 / 5  # start-a-b, start-ab, (start a)-b
    assert model.likelihoods(rows, sizes)[0, 0] == pytest.approx(p ** 3 + p ** 2 + p ** 2)

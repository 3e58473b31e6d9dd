"""Whitening, vector codes and host verdicts against brute force, on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from transcripta.llm import host_quality, vector_codes, whitening

SCHEMA = "vec_id long, vector array<bigint>, code string, whitened int, c0 string, row int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors of 7 numbers, of which the last follows from others, with copies, ties and odd rows."""
    draw = np.random.default_rng(3)
    rows = draw.integers(-60, 60, (80, 7)) * [1, 9, 2, 1, 1, 3, 0]
    rows[:, 6] = rows[:, 0] - rows[:, 1]
    rows = [*rows.tolist(), *[rows[5].tolist()] * 40]
    return [*enumerate(rows), (200, None), (3, rows[7]), (None, rows[9])]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, "c", 1, "c0", 2) for i, v in vectors], SCHEMA).repartition(5).cache()


def test_whitened_vectors_have_unit_variance_and_follow_the_covariance(table, vectors):
    distinct = np.unique([v for _, v in vectors if v], axis=0)
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    model = whitening.fit(table)
    assert model.n == len(distinct) and model.sums.tolist() == distinct.sum(axis=0).tolist()
    assert np.allclose(model.variances, values[:6]) and np.allclose(model.explained, values[:6] / values.sum())
    found = model.whiten(distinct)
    assert np.allclose(found.T @ found / len(found), np.eye(6)) and model.identity_error < 1e-9
    whitened = whitening.whiten(table.withColumn("far", whitening.deviation("vector", model)), model)
    assert whitened.columns == ["vec_id", "vector", "code", "c0", "row", "far", "whitened"]
    for r in whitened.collect():
        if r.vector is None:
            assert r.whitened is None and r.far is None
        else:
            assert np.allclose(r.whitened, model.whiten(np.array([r.vector]))[0])
            assert r.far == ((model.n * np.array(r.vector) - model.sums) ** 2).sum()


def test_equal_vectors_and_empty_tables_have_no_components(table):
    for rows, n in ((table.where("vec_id >= 80"), 1), (table.limit(0), 0), (table.where("vec_id = 200"), 0)):
        model = whitening.fit(rows)
        assert (model.n, len(model.components)) == (n, 0)
        assert all(not r.whitened for r in whitening.whiten(rows, model).collect())


def test_long_factors_keep_small_eigenvalues():
    draw = np.random.default_rng(1)
    scales = 10.0 ** -np.arange(12)
    mixed = np.linalg.qr(draw.normal(size=(12, 12)))[0]
    factor = np.tril(mixed) * scales
    norms = np.sort(np.sqrt((whitening.rotate(factor) ** 2).sum(axis=0)))
    assert np.allclose(norms, np.sort(np.linalg.svd(factor, compute_uv=False)), rtol=1e-9)


def coded(rows, parts, entries, rounds):
    """Codes, errors and codebooks by trying every entry for every part."""
    rows = np.array(rows).reshape(len(rows), parts, -1)
    books = rows[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distances = ((rows[:, :, None] - books[None]) ** 2).sum(axis=-1)
        code = distances.argmin(axis=-1)
        for part, entry in np.ndindex(books.shape[:2]) if turn < rounds else ():
            mine = rows[code[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(axis=0) // len(mine)
    return code.tolist(), distances.min(axis=-1).sum(axis=1).tolist(), books


@pytest.mark.parametrize("entries", [6, 500])
def test_codes_match_brute_force(table, vectors, entries):
    order = sorted((v for v in vectors if v[1]), key=lambda v: (v[0] is None, v[0] or 0, v[1]))
    filled = [v + [0] for _, v in order]  # 8 components, so that 4 parts come out even
    code, error, books = coded(filled, 4, entries, rounds=3)
    found, learned = vector_codes.compress(table, parts=4, entries=entries, rounds=3)
    assert found.columns == ["vec_id", "whitened", "c0", "row", "code", "error"]
    key = lambda row: (row[0] is None, row[0] or 0, row[1], row[2])
    assert sorted([(r.vec_id, r.code, r.error) for r in found.collect()], key=key) == sorted(
        [(i, c, e) for (i, _), c, e in zip(order, code, error)], key=key)
    assert learned.entries.tolist() == books.tolist()
    last = books[3, :, :1]  # the eighth component is not real
    assert learned.numbers() == [*books[:3].ravel().tolist(), *last.ravel().tolist()]


def test_codes_of_an_empty_table(table):
    found, books = vector_codes.compress(table.where("vector is null"))
    assert found.count() == 0 and books is None


def test_measures_match_brute_force():
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["a", "né", "#x", "日本"]) for _ in range(n)) for n in range(12)]
    texts += [None, "", " \n\t\n", "same line\nsame line\n\n\n same line\nsame line", "a b c a b c", "a a a a", "x" * 9000 + "|"]
    found = host_quality.measures([t if t is None else t.encode() for t in texts])
    for i, text in enumerate(texts):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip()]
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        assert {name: int(values[i]) for name, values in found.items()} == {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum((text or "").count(s) for s in "#*$%&|<>"),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside)}


def test_hosts_are_judged_by_shrunken_shares(spark):
    """Made-up hosts: a large bad one, fair ones with up to three bad documents, one with a single document, and none."""
    good = " ".join(f"word{i}" for i in range(60))
    rows = [("bad", "too short")] * 80 + [("bad", good)] * 20 + [(None, "short"), (None, None)]
    rows += [(f"host{i}", "short" if k < i % 4 else good) for i in range(50) for k in range(20)] + [("tiny", "short")]
    docs = spark.createDataFrame([(i, h, t, "n", True) for i, (h, t) in enumerate(rows)],
                                 "doc_id long, source string, text string, n_words string, host_kept boolean")
    found = host_quality.judge(docs).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(rows)))
    assert {r.source for r in found if not r.host_kept} == {"bad"} and not any(r.host_kept for r in found if r.source == "bad")
    shares = host_quality.host_verdicts(host_quality.measure(docs), "source").where("source = 'tiny'").first()
    assert shares.documents == 1 and 0 < shares.failures["few words"] < 0.5  # all of its documents fail, but there is only one
    assert host_quality.judge(docs.limit(0)).count() == 0
    assert host_quality.judge(docs.withColumn("source", F.lit(None).cast("string"))).where("host_kept").count() == len(rows)

"""Toxicity scores from a small bidirectional recurrent network.

A text is read in overlapping windows of words.  The inputs of a word tell how much
more often the word itself, its beginnings and its endings occur in toxic texts,
so unseen forms of a known stem are recognised.  Gated recurrent units read the
window in both directions, attention pools their states, and a logistic unit
over the windows of a text gives its score.  The network is trained in numpy from
a bounded sample of labelled texts; scoring runs on all executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from transcripta.llm.common import add_columns
from transcripta.llm.words import Words, _BYTE_BASE, hash_words, rolling

#: Words in a window, and words from one window's start to the next.
WINDOW, STEP = 32, 24
#: Labelled texts per class that the network learns from.
SAMPLE_TEXTS = 2000
#: Windows per training step.
BATCH = 512
#: Rows of the evidence tables, and recurrent units per direction.
WORD_ROWS, PART_ROWS, UNITS = 1 << 16, 1 << 18, 6
#: Bytes in the beginnings and endings of words that have evidence of their own.
PREFIXES, SUFFIXES = (3, 4, 5, 6, 7, 8), (4, 6)
#: Values per word: evidence of the word, of its beginnings and of its endings.
WIDTH = 1 + len(PREFIXES) + len(SUFFIXES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Windows:
    """Distinct words of some texts, and the windows over them; word 0 is padding."""

    word_rows: np.ndarray
    part_rows: np.ndarray
    index: np.ndarray
    text_of: np.ndarray


def windows(texts: list[bytes | None]) -> Windows:
    """Cut whole texts into overlapping windows; a text without words has one window of padding."""
    words: Words = hash_words(texts, fold_case=True, letters=True)
    _, at, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    data, starts, ends = words.data, words.starts[at], words.ends[at]
    parts = [rolling(data, starts, np.minimum(starts + n, ends), _BYTE_BASE) + np.uint64(n) for n in PREFIXES]
    parts += [rolling(data, np.maximum(ends - n, starts), ends, _BYTE_BASE) + np.uint64(100 + n) for n in SUFFIXES]
    part_rows = np.stack(parts, axis=1) % np.uint64(PART_ROWS)
    counts = np.diff(words.first)
    per_text = 1 + np.maximum(0, -(-(counts - WINDOW) // STEP))
    text_of = np.repeat(np.arange(len(texts), dtype=np.int32), per_text)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    places = (words.first[text_of] + nth * STEP).astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    places[places >= words.first[text_of + 1][:, None]] = len(number)
    index = np.r_[number + 1, 0].astype(np.int32)[places]
    return Windows(np.r_[0, words.hashes[at] % np.uint64(WORD_ROWS)].astype(np.int64),
                   np.r_[np.zeros((1, len(parts)), np.int64), part_rows.astype(np.int64)], index, text_of)


class Network:
    """Weights of the network; ``p`` maps names to arrays."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        new = lambda *shape, scale: draw(0, scale, shape).astype(np.float32)
        self.words, self.parts = np.zeros(WORD_ROWS, np.float32), np.zeros(PART_ROWS, np.float32)
        self.p = {"v": new(2 * UNITS, scale=0.3), "w": new(2 * UNITS, scale=0.3), "c": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"W{d}": new(WIDTH, 3 * UNITS, scale=0.4), f"U{d}": new(UNITS, 3 * UNITS, scale=0.3),
                       f"b{d}": np.zeros(3 * UNITS, np.float32)}
        self.over_windows = np.array([0.0, 1.0, 1.0])

    def inputs(self, w: Windows) -> np.ndarray:
        x = np.concatenate([self.words[w.word_rows, None], self.parts[w.part_rows]], axis=1)
        x[0] = 0
        return x

    def forward(self, x: np.ndarray, index: np.ndarray, keep: bool = False):
        """Logit of each window; with ``keep`` also what the backward pass needs."""
        n, steps = index.shape
        states, trace = np.zeros((steps, n, 2 * UNITS), np.float32), {}
        for side, d in enumerate("fb"):
            gates, u, h = x @ self.p[f"W{d}"] + self.p[f"b{d}"], self.p[f"U{d}"], np.zeros((n, UNITS), np.float32)
            for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
                given, own = gates[index[:, t]], h @ u
                rz = _sigmoid(given[:, :2 * UNITS] + own[:, :2 * UNITS])
                r, z = rz[:, :UNITS], rz[:, UNITS:]
                new = np.tanh(given[:, 2 * UNITS:] + r * own[:, 2 * UNITS:])
                if keep:
                    trace[d, t] = h, r, z, new, own[:, 2 * UNITS:]
                h = new + z * (h - new)
                states[t, :, side * UNITS:(side + 1) * UNITS] = h
        weight = states @ self.p["v"] - 30.0 * (index.T == 0)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnk->nk", weight, states)
        logit = pooled @ self.p["w"] + self.p["c"]
        return (logit, (states, weight, pooled, trace)) if keep else logit

    def gradients(self, x: np.ndarray, index: np.ndarray, error) -> dict[str, np.ndarray]:
        """Gradients of the loss; ``error(logit)`` gives its derivative by the logits."""
        x, index = used_inputs(x, index)
        logit, (states, weight, pooled, trace) = self.forward(x, index, keep=True)
        e = error(logit).astype(np.float32)
        g = {"w": pooled.T @ e, "c": e.sum(keepdims=True)}
        d_pooled = e[:, None] * self.p["w"]
        d_weight = np.einsum("nk,tnk->tn", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["v"] = np.einsum("tn,tnk->k", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["v"]
        for side, d in enumerate("fb"):
            u, steps = self.p[f"U{d}"], index.shape[1]
            d_w, d_b, d_u, d_h = np.zeros_like(self.p[f"W{d}"]), np.zeros_like(self.p[f"b{d}"]), np.zeros_like(u), 0
            for t in range(steps - 1, -1, -1) if d == "f" else range(steps):
                h, r, z, new, own = trace[d, t]
                d_h = d_h + d_states[t, :, side * UNITS:(side + 1) * UNITS]
                d_new = d_h * (1 - z) * (1 - new * new)
                d_r, d_z = d_new * own * r * (1 - r), d_h * (h - new) * z * (1 - z)
                d_own = np.concatenate([d_r, d_z, d_new * r], axis=1)
                d_given = np.concatenate([d_r, d_z, d_new], axis=1)
                d_w += x[index[:, t]].T @ d_given
                d_b += d_given.sum(axis=0)
                d_u += h.T @ d_own
                d_h = d_h * z + d_own @ u.T
            g |= {f"W{d}": d_w, f"U{d}": d_u, f"b{d}": d_b}
        return g

    def text_features(self, x: np.ndarray, index: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
        """Per text: 1, and log odds of the mean and of the highest window score."""
        scores = np.concatenate([_sigmoid(self.forward(*used_inputs(x, index[i:i + 4096]))) for i in range(0, len(index), 4096)])
        mean = np.bincount(text_of, scores, texts) / np.bincount(text_of, minlength=texts)
        top = np.zeros(texts)
        np.maximum.at(top, text_of, scores)
        odds = lambda s: np.log(s + 1e-3) - np.log(1 + 1e-3 - s)
        return np.stack([np.ones(texts), odds(mean), odds(top)], axis=1)

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        w = windows(texts)
        return _sigmoid(self.text_features(self.inputs(w), w.index, w.text_of, len(texts)) @ self.over_windows)


def used_inputs(x: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inputs that the windows in ``index`` use, and the windows over them; padding stays number 0."""
    used, number = np.unique(np.r_[0, index.ravel()], return_inverse=True)
    return x[used], number[1:].reshape(index.shape)


def evidence(toxic: np.ndarray, clean: np.ndarray, ratio: float) -> np.ndarray:
    """How much more often something occurs in toxic texts, as a smoothed log ratio."""
    return np.log((toxic + 2) / (clean * ratio + 2)).astype(np.float32)


def train(texts: list[bytes | None], toxic: np.ndarray, steps: int = 250, seed: int = 7) -> Network:
    """Count the evidence, then fit the network and the unit over windows.

    A training text sees the evidence of the other texts only; otherwise the
    network would trust words that just this text has.  With labels of one
    class only, every text scores near that class; without labelled texts, every
    text counts as clean.
    """
    rng, net = np.random.default_rng(seed), Network(seed)
    if not texts:
        net.over_windows = np.array([-3.0, 0.0, 0.0])
        return net
    w = windows(texts)

    # Each distinct (text, word) has inputs of its own; number 0 is padding.
    bounds = np.searchsorted(w.text_of, np.arange(len(texts) + 1))
    index, parts, total = np.zeros_like(w.index), [], 0
    for first, last in zip(bounds, bounds[1:]):
        found, number, counts = np.unique(np.r_[0, w.index[first:last].ravel()], return_inverse=True, return_counts=True)
        index[first:last] = np.where(number[1:] > 0, number[1:] + total, 0).reshape(last - first, WINDOW)
        parts.append((found[1:], counts[1:]))
        total += len(found) - 1
    word, uses = (np.concatenate(x) for x in zip(*parts))
    text = np.repeat(np.arange(len(texts)), [len(x) for x, _ in parts])
    by_class = [uses * (toxic[text] == value) for value in (1, 0)]
    ratio = max(1, by_class[0].sum()) / max(1, by_class[1].sum())
    x = np.zeros((1 + total, WIDTH), np.float32)
    totals = np.zeros((2, WORD_ROWS)), np.zeros((2, PART_ROWS))
    for column, rows in enumerate([w.word_rows, *w.part_rows.T]):
        table, row = net.words if column == 0 else net.parts, rows[word]
        _, same = np.unique(text * len(table) + row, return_inverse=True)
        others = []
        for count in by_class:
            own, every = np.bincount(same, count), np.bincount(row, count, len(table))
            others.append(every[row] - own[same])
            totals[min(column, 1)][len(others) - 1] += every
        x[1:, column] = evidence(*others, ratio)
    net.words, net.parts = (evidence(*counts, ratio) for counts in totals)

    share = float(np.clip(toxic.mean(), 0.01, 0.99))
    weigh = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    first = {k: np.zeros_like(v) for k, v in net.p.items()}
    second = {k: np.zeros_like(v) for k, v in net.p.items()}
    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=BATCH)  # any text, and any window of it
        windows_of = bounds[batch] + (rng.random(BATCH) * (bounds[batch + 1] - bounds[batch])).astype(np.int64)
        error = lambda logit: weigh[batch] * (_sigmoid(logit) - toxic[batch]) / BATCH
        grads = net.gradients(x, index[windows_of], error)
        rate = 0.02 * (1 - step / (steps + 1))
        for name, g in grads.items():  # Adam
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g * g - second[name])
            net.p[name] -= rate * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)

    features, wanted = net.text_features(x, index, w.text_of, len(texts)), toxic.astype(float)
    weights = np.zeros(3)
    for _ in range(30):  # Newton steps of a logistic regression with a small ridge
        found = _sigmoid(features @ weights)
        curve = (features * (found * (1 - found))[:, None]).T @ features + 0.5 * np.eye(3)
        weights = weights - np.linalg.solve(curve, features.T @ (found - wanted) + 0.5 * weights)
    net.over_windows = weights
    return net


def score(docs: DataFrame, network: Network, text: str = "text", column: str = "score") -> DataFrame:
    """Add the toxicity of each whole text, 0 to 1; NULL and texts without words are scored as empty.

    Other columns are kept unless one is named ``column``; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)  # the size of the tables above

    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.value.score(texts.cast(pa.binary()).to_pylist()), pa.float64())]

    return add_columns(docs, [text], f"`{column}` double", run, max_bytes=2 << 20)

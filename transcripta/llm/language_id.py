"""Language identification by unigram models that sum over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.  The
probability of a word is the sum over all ways to cut it into pieces, which a
forward pass over the word adds up; a text is as likely as its words together.
The piece probabilities are fitted by expectation maximisation over a bounded
sample of labelled texts; scoring runs on all executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.llm.common import add_columns
from transcripta.llm.words import hash_words, mix

#: Labelled texts per language that the model learns from.
SAMPLE_TEXTS = 300
#: Longest piece (no piece made of letters is longer) and longest word in bytes; longer words are cut and their parts scored one by one.
MAX_PIECE, MAX_WORD = 25, 32
#: A text is explained by no language if it lies further below the labelled texts than this, in logarithms per byte.
SLACK = 0.5
#: Share of the labelled texts that may be unlikely themselves, such as encoded data with a wrong label.
UNLIKELY = 0.01
#: The byte that stands for a word's beginning in pieces.
WORD_START = b"\x01"
#: Distinct words that training looks at together.
WORD_BLOCK = 16_384
#: Pseudo-counts of the probabilities that all languages share.
SHARED = 200.0


def vocabulary(model_path: str) -> list[bytes]:
    """The word pieces of a sentencepiece model as bytes, in lower case, and all single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    normal = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces = {p.lower().encode().replace("▁".encode(), WORD_START) for p in normal}
    return sorted({p for p in pieces if len(p) <= MAX_PIECE} | {bytes([b]) for b in range(256)})


class LanguageModel:
    """Piece probabilities per language, and the lookup of pieces inside words."""

    def __init__(self, pieces: list[bytes], languages: list[str]):
        self.languages = languages
        self.limit = -np.inf  # least log likelihood per byte of a text in a known language
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], order.astype(np.int32)
        self.maybe = np.zeros(1 << 20, bool)  # most byte runs are no piece, and this tells quickly
        self.maybe[(mix(keys) >> np.uint64(44)).astype(np.int64)] = True
        self.table = np.full((len(pieces), len(languages)), 1 / len(pieces))

    @staticmethod
    def _key(piece: bytes) -> int:
        """A hash that grows byte by byte."""
        key = 0
        for b in piece:
            key = (key * 0x100000001B3 + b + 1) & (1 << 64) - 1
        return key

    def lattice(self, words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each start and end, by rising end: the rows of ``words`` (longest first) with a piece there, and its number."""
        reach = [int(np.searchsorted(-sizes, -n, side="right")) for n in range(words.shape[1] + 1)]
        keys: list[np.ndarray] = []
        for end in range(1, words.shape[1] + 1):
            n = reach[end]
            keys = [k[:n] * np.uint64(0x100000001B3) + words[:n, end - 1] + np.uint64(1)
                    for k in [*keys[-MAX_PIECE + 1:], np.zeros(n, np.uint64)]]
            for back, key in enumerate(reversed(keys), 1):
                likely = np.flatnonzero(self.maybe[(mix(key) >> np.uint64(44)).astype(np.int64)])
                if not len(likely):
                    continue
                at = np.minimum(np.searchsorted(self.keys, key[likely]), len(self.keys) - 1)
                hit = np.flatnonzero(self.keys[at] == key[likely])
                if len(hit):
                    yield end - back, end, likely[hit], self.ids[at[hit]]

    def likelihoods(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of each word in each language, summed over all segmentations."""
        alpha = np.zeros((words.shape[1] + 1, len(words), len(self.languages)))
        alpha[0] = 1
        for start, end, row, piece in self.lattice(words, sizes):
            alpha[end][row] += alpha[start].take(row, axis=0) * self.table.take(piece, axis=0)
        return alpha[sizes, np.arange(len(words))]

    def expected(self, edges: list[tuple[int, int, np.ndarray, np.ndarray]], sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in each language; ``counts`` has the uses of the words that the ``edges`` belong to."""
        alpha = np.zeros((1 + sizes.max(), len(sizes), len(self.languages)))
        beta = np.zeros_like(alpha)
        alpha[0], beta[sizes, np.arange(len(sizes))] = 1, 1
        for start, end, row, piece in edges:
            alpha[end][row] += alpha[start].take(row, axis=0) * self.table.take(piece, axis=0)
        for start, end, row, piece in reversed(edges):
            beta[start][row] += beta[end].take(row, axis=0) * self.table.take(piece, axis=0)
        weight = counts / np.maximum(beta[0], 1e-300)
        found = np.zeros_like(self.table)
        for start, end, row, piece in edges:
            use = alpha[start][row] * self.table[piece] * beta[end][row] * weight[row]
            for k in range(len(self.languages)):
                found[:, k] += np.bincount(piece, use[:, k], len(found))
        return found

    def fit(self, words: np.ndarray, sizes: np.ndarray, counts: np.ndarray, rounds: int = 4) -> None:
        """Expectation maximisation over blocks of words."""
        cuts = [slice(i, i + WORD_BLOCK) for i in range(0, len(words), WORD_BLOCK)]
        blocks = [(list(self.lattice(words[b, :sizes[b].max()], sizes[b])), sizes[b], counts[b]) for b in cuts]
        for _ in range(rounds):
            expected = sum(self.expected(*block) for block in blocks)
            shared = (expected / np.maximum(1, expected.sum(axis=0))).sum(axis=1) + 1e-4
            expected = expected + SHARED * (shared / shared.sum())[:, None]
            self.table = expected / expected.sum(axis=0)

    def explain(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each text in each language, and that of the best one per byte."""
        words, sizes, word_of, text_of = distinct_words(texts)
        found = np.log(np.maximum(self.likelihoods(words, sizes), 1e-300))
        total = np.stack([np.bincount(text_of, found[word_of, k], len(texts)) for k in range(len(self.languages))], axis=1)
        return total, total.max(axis=1) / np.maximum(1, np.bincount(text_of, sizes[word_of], len(texts)))

    def posteriors(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of each language for each text; all languages are equally likely beforehand."""
        return shares(self.explain(texts)[0])


def shares(total: np.ndarray) -> np.ndarray:
    """Probabilities in proportion to the likelihoods with these logarithms, row by row."""
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def distinct_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words (bytes as rows, longest first), their sizes, and word and text number of each use."""
    words = hash_words(texts, fold_case=True, letters=True)
    _, at, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    # Cut long words into parts, each of which counts as a word.
    size = (words.ends - words.starts)[at]
    parts = -(-size // (MAX_WORD - 1))
    owner = np.repeat(np.arange(len(at)), parts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = words.starts[at][owner] + nth * (MAX_WORD - 1)
    sizes = np.minimum(words.ends[at][owner] - starts, MAX_WORD - 1)
    order = np.argsort(-sizes, kind="stable")
    rows = np.full((len(order), 1 + int(sizes.max(initial=0))), WORD_START[0], np.uint8)
    places = starts[order, None] + np.arange(rows.shape[1] - 1)
    rows[:, 1:] = words.data[np.minimum(places, len(words.data) - 1)]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    first = np.cumsum(parts) - parts
    uses = parts[number] if len(number) else np.zeros(0, np.int64)
    within = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses)
    return (rows, sizes[order] + 1, place[np.repeat(first[number], uses) + within] if len(number) else number,
            np.repeat(words.text_of, uses))


def train(texts: list[bytes | None], labels: np.ndarray, pieces: list[bytes], rounds: int = 4) -> LanguageModel:
    """Fit a model of the languages in ``labels``."""
    languages = sorted(set(np.asarray(labels).tolist()))
    model = LanguageModel(pieces, languages)
    words, sizes, word_of, text_of = distinct_words(texts)
    language = np.searchsorted(languages, labels)[text_of] if len(text_of) else text_of
    counts = np.bincount(word_of * len(languages) + language, minlength=len(words) * len(languages))
    if len(words):
        model.fit(words, sizes, counts.reshape(len(words), -1).astype(float), rounds)
        model.limit = np.quantile(model.explain(texts)[1], UNLIKELY) - SLACK
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", known_only: bool = False) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` for each whole text.

    A text that is NULL or has no letter, and any text if the model has no
    language, gets ``und`` and 0.  With ``known_only``, so does a text that is far
    less likely in its best language than the labelled texts were, such as one in
    another language or encoded data.  Other columns are kept unless they have one
    of the two names; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # vocabulary times languages

    def run(texts: pa.Array, has_letter: pa.Array) -> list[pa.Array]:
        lettered, score = np.array(has_letter.to_pylist(), bool), np.zeros(len(texts))
        names = np.full(len(texts), "und", object)
        if shared.value.languages and len(texts):
            total, per_byte = shared.value.explain(texts.cast(pa.binary()).to_pylist())
            found = shares(total)
            if known_only:
                lettered &= per_byte >= shared.value.limit
            best = found.argmax(axis=1)
            names = np.where(lettered, np.array(shared.value.languages, object)[best], "und")
            score = np.where(lettered, found[np.arange(len(best)), best], 0.0)
        return [pa.array(names, pa.string()), pa.array(score)]

    marked = docs.withColumn("_has_letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    return add_columns(marked, [text, "_has_letter"], "lang_pred string, score double", run, max_bytes=4 << 20, drop=("_has_letter",))

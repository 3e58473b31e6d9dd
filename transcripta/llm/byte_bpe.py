"""Byte-level BPE over whole columns of text, and back.

The distinct pre-tokens of a batch are laid out as one chain of symbols.  An
index maps each mergeable pair to all places where it occurs.  The pairs are
applied in ascending order of rank: all places of a pair merge at once, and the
pairs that arise beside them join the index.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.llm.common import shared_text, text_slices

#: Pre-tokens: English contractions, then runs of letters, digits or other signs with the space before them, then white space.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
              r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space that ends the text or has white space after it.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: Encoded runs of text that one Python worker remembers.
CACHED_RUNS = 250_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file (JSON with ``model.vocab``, ``model.merges`` and ``added_tokens``)."""

    def __init__(self, content: str):
        import regex

        spec = json.loads(content)
        vocab, byte_of = spec["model"]["vocab"], byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.pieces[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.first_ids = np.zeros(256, np.int32)
        for c, b in byte_of.items():
            self.first_ids[b] = vocab[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int32)
        self.right = np.array([vocab[b] for _, b in merges], np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        keys = self.left.astype(np.int64) << 32 | self.right
        self.rank_order = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_order]
        self.words = regex.compile(PRE_TOKENS)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 where the pair never merges."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_order[at], -1)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Ids (little-endian 32-bit) of each word."""
        # A symbol of -1 stands before, between and after the words; no pair has it.
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes + 1)
        symbols = np.full(1 + (ends[-1] if len(words) else 0), -1, np.int32)
        inside = np.ones(len(symbols), bool)
        inside[0], inside[ends] = False, False
        symbols[inside] = self.first_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        before = after - 2
        seen = np.empty(len(symbols), np.int32)

        places: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Add the pairs that begin at these places."""
            rank = self.ranks(symbols[at], symbols[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for r, group in zip(rank[np.r_[0, cuts]].tolist() if len(rank) else [], np.split(at, cuts)):
                if r not in places:
                    heapq.heappush(active, r)
                places[r].append(group)

        index(np.flatnonzero(symbols[:-1] >= 0))
        while active:
            rank = heapq.heappop(active)
            at = places.pop(rank)
            at = at[0] if len(at) == 1 else np.concatenate(at)
            seen[at] = np.arange(len(at), dtype=np.int32)
            at = at[seen[at] == np.arange(len(at), dtype=np.int32)]  # each place once
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run such as "aaa", every second pair merges
                at = np.sort(at)
                begins = np.r_[True, after[at[:-1]] != at[1:]]
                begin_at = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - begin_at) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = self.merged[rank]
            symbols[gone] = -2
            following = after[gone]
            after[at] = following
            before[following] = at
            index(np.concatenate([before[at], at]))
        kept = symbols != -2
        ids, word = symbols[kept], np.cumsum(symbols[kept] == -1)
        ids, word = ids[ids >= 0], word[ids >= 0]
        bounds = np.searchsorted(word, np.arange(1, len(words) + 2)) * 4
        data = ids.astype("<i4").tobytes()
        bounds = bounds.tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]

    def pre_tokens(self, text: str) -> list[str]:
        """Split as the merges require; special tokens stay whole."""
        if self.parts and any(s in text for s in self.special):
            return [w for part in self.parts.split(text)
                    for w in ([part] if part in self.special else self.words.findall(part))]
        return self.words.findall(text)

    def runs(self, text: str) -> list[str]:
        """Cut a text where no pre-token can span the cut, quickly.

        A space before a visible character always begins a pre-token.  A run
        "x" means " x", and a run " x" means "x" without a space before it.
        """
        if LOOSE_SPACE.search(text) or any(s in text for s in self.special):
            return [w[1:] if w[0] == " " and w[1:] and " " not in w[1:] else " " + w for w in self.pre_tokens(text)]
        words = text.split(" ")
        words[0] = " " + words[0]
        return words

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids (little-endian 32-bit) of each whole text; a special token's string becomes its id."""
        if len(self.known) > CACHED_RUNS:
            self.known.clear()
        new: set[str] = set()
        for text in texts:
            new.update(self.runs(text))
        split = {w: self.pre_tokens(w[1:] if w[0:1] == " " else " " + w) for w in new - self.known.keys()}
        words = list({w for run in split.values() for w in run} - self.special.keys())
        ids = dict(zip(words, self.merge_words([w.encode() for w in words])))
        ids.update((s, np.array([i], "<i4").tobytes()) for s, i in self.special.items())
        self.known.update((w, b"".join([ids[x] for x in run])) for w, run in split.items())
        return [b"".join(map(self.known.__getitem__, self.runs(text))) for text in texts]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def byte_bpe(content: str) -> ByteBpe:
    """The coder of this Python worker, kept from task to task with what it has encoded."""
    return ByteBpe(content)


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by ``ids``, an array of the token ids of the whole text.

    NULL counts as empty and gives an empty array.  Other columns and repeated
    rows are kept as they are, but for one that is already named ``ids``; an empty table gives an empty result.
    """
    model = shared_text(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(model.value)
        for part in text_slices(batches, "text", 8 << 20):
            found = bpe.encode_batch([x or "" for x in part.column("text").to_pylist()])
            offsets = np.r_[0, np.cumsum([len(x) // 4 for x in found])].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([part.column("row"), lists], names=["row", "ids"])

    return _mapped(docs, text, run, "ids array<int>", ids)


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace column ``ids`` by the ``text`` its tokens spell, special tokens included.

    NULL counts as no tokens.  Bytes that are not UTF-8 become U+FFFD.
    """
    model = shared_text(encoded.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(model.value)
        for part in (batch.slice(i, 1000) for batch in batches for i in range(0, batch.num_rows, 1000)):
            texts = [bpe.decode(x.values.to_numpy()) if x.is_valid else "" for x in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    return _mapped(encoded, ids, run, "text string", text)


def _mapped(df: DataFrame, column: str, run, result: str, name: str) -> DataFrame:
    """Run ``run`` over (row: the other columns, text: ``column``) and unfold its result."""
    others = [c for c in df.columns if c not in (column, name)]
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(column).alias("text"))
    row_type = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(run, f"row {row_type}, {result}").select("row.*", F.col(result.split()[0]).alias(name))

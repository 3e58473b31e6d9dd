"""Packing token sequences of documents into training sequences of a fixed length.

Documents are encoded, cut only where they exceed the sequence length, and the
pieces are packed group by group.  Inside a group best-fit decreasing gives a
first packing.  Where it uses more sequences than the total length requires,
bin completion looks for a better one: it takes the largest piece left,
enumerates the fillings of the room beside it, best fit first, skips those that
another filling dominates, and gives up a branch when its waste rules out an
improvement.
"""

from __future__ import annotations

import functools
import struct
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.llm.byte_bpe import byte_symbols
from transcripta.llm.common import materialize, release_memory, shared_text, text_slices

#: Encoded word runs that one Python worker remembers.
CACHED_RUNS = 1_000_000
#: Signs that byte-level vocabularies spell as themselves and that no rule joins to the letters before them.
PLAIN_SIGNS = (".", ",", "!", "?", ";", ":", ")")
#: Pieces that are packed together.  A group wastes at most a part of a sequence or two.
GROUP_PIECES = 20_000
#: Fillings that bin completion tries per group before it keeps the best packing so far.
SEARCH_STEPS = 20_000


class RunIds(dict):
    """Ids (little-endian unsigned 32-bit) of each run between spaces, encoded when first asked for."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.signs = {x: self.model.tokenize(x)[0].id for x in PLAIN_SIGNS}

    def __missing__(self, run: str) -> bytes:
        # Plain words, with or without a sign after them, need only the model; the rest needs the whole tokenizer.
        word, sign = (run[:-1], run[-1:]) if run[-1:] in PLAIN_SIGNS else (run, "")
        small = word.lower()
        if small.isalpha() and unicodedata.is_normalized("NFC", word) and "\u03a3" not in word:  # final sigma
            symbols = small if small.isascii() else small.encode().decode("latin-1").translate(self.symbols)
            ids = [t.id for t in self.model.tokenize(symbols)]
            if sign:
                ids.append(self.signs[sign])
        else:
            ids = self.tokenizer.encode(run, add_special_tokens=False).ids
        found = self[run] = struct.pack(f"<{len(ids)}I", *ids)
        return found


@functools.lru_cache(maxsize=1)
def run_ids(content: str) -> RunIds:
    """The encoded runs of this Python worker, kept from task to task."""
    return RunIds(content)


def encode_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, then ``end_id``, in pieces of at most ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit).  A NULL text counts as empty and gives one
    piece that holds only ``end_id``.  The tokenizer must drop white space and
    put letters in lower case and split them from signs; runs between spaces are
    then encoded once and reused.
    """
    model = shared_text(docs.sparkSession, tokenizer_path)
    key_type = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        known = run_ids(model.value)
        end = np.array([end_id], "<u4").tobytes()
        step = 4 * capacity
        for part in text_slices(batches, "text", 1 << 20):
            if len(known) > CACHED_RUNS:
                known.clear()
            rows, pieces, starts, ids = [], [], [], []
            for row, value in enumerate(part.column("text").to_pylist()):
                words = (value or "").replace("\n", " ").split(" ")
                whole = b"".join(map(known.__getitem__, words)) + end
                for n, at in enumerate(range(0, len(whole), step)):
                    rows.append(row)
                    pieces.append(n)
                    starts.append(at // 4)
                    ids.append(whole[at:at + step])
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                names=[key, "piece", "start", "length", "ids"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        encode, f"`{key}` {key_type}, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length",
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that no sequence exceeds ``capacity``.

    Every row of ``pieces`` is placed once, equal rows included; lengths must
    lie in 1 to ``capacity``.  The pieces are stored once, because their number
    decides how many groups there are.  An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    stored = materialize(pieces.select(F.struct("*").alias("row"), F.col(length).cast("int").alias("length")), "packing")
    groups = max(1, -(-stored.count() // group_pieces))
    # A hash of each row and its place mixes long and short pieces in every group.
    dealt = stored.withColumn("group", F.pmod(F.xxhash64("row", F.monotonically_increasing_id()), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)

    def place(group: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(group.column("length").to_numpy(), capacity)
        row = group.column("row").combine_chunks()
        return pa.Table.from_arrays(
            [*row.flatten(), pa.array((group.column("group").to_numpy() << 32) + sequence), pa.array(offset)],
            names=[*[f.name for f in row.type], "sequence_id", "offset"])

    return dealt.groupBy("group").applyInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def pack_lengths(lengths: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, using few sequences."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"piece lengths must lie in 1 to {capacity}")
    ordered = np.sort(lengths)[::-1].tolist()
    packing = best_fit(ordered, capacity)
    least = -(-sum(ordered) // capacity)
    while len(packing) > least and (better := complete_bins(ordered, capacity, len(packing) - 1, steps)):
        packing = better
    rows: dict[int, list[int]] = defaultdict(list)
    for row, length in enumerate(lengths.tolist()):
        rows[length].append(row)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, filling in enumerate(packing):
        at = 0
        for length in filling:
            row = rows[length].pop()
            sequence[row], offset[row] = number, at
            at += length
    return sequence, offset


def best_fit(ordered: list[int], capacity: int, packing: list[list[int]] | None = None) -> list[list[int]]:
    """Put each piece into the fullest sequence with room for it, adding to ``packing`` if given."""
    packing = [list(x) for x in packing or []]
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some sequence has room r
    for number, filling in enumerate(packing):
        by_room[room := capacity - sum(filling)].append(number)
        rooms |= 1 << room
    for length in ordered:
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            number, room = len(packing), capacity
            packing.append([])
        packing[number].append(length)
        by_room[room - length].append(number)
        rooms |= 1 << (room - length)
    return packing


def complete_bins(ordered: list[int], capacity: int, most: int, steps: int) -> list[list[int]] | None:
    """A packing into at most ``most`` sequences, or None if ``steps`` fillings did not show one.

    Pieces under a 32nd of the capacity are left for the end, where they fill
    the remaining room; the search is over the larger ones.
    """
    small = capacity // 32
    counts = Counter(x for x in ordered if x > small)
    tiny = [x for x in ordered if x <= small]
    sizes = sum(1 << x for x in counts)  # bit x is set while a piece of length x is left
    left = sum(counts.values())

    def take(x: int) -> None:
        nonlocal sizes, left
        counts[x] -= 1
        left -= 1
        if not counts[x]:
            sizes ^= 1 << x

    def give_back(x: int) -> None:
        nonlocal sizes, left
        counts[x] += 1
        left += 1
        sizes |= 1 << x

    def summing_to(total: int, top: int) -> Iterator[list[int]]:
        """Fillings of exactly ``total``; a filling's pieces stay taken until the next one is asked for."""
        nonlocal steps
        if not total:
            yield []
            return
        x = (sizes & ((2 << min(total, top)) - 1)).bit_length() - 1
        while x > 0 and steps > 0:
            steps -= 1
            take(x)
            for rest in summing_to(total - x, x):
                yield [x, *rest]
            give_back(x)
            x = (sizes & ((1 << x) - 1)).bit_length() - 1

    def fillings(waste: int) -> Iterator[list[int]]:
        """Fillings beside the largest piece left, fullest first, without dominated ones."""
        largest = sizes.bit_length() - 1
        take(largest)
        room = capacity - largest
        for unused in range(min(waste, room) + 1):
            for rest in summing_to(room - unused, room - unused):
                # A filling is dominated if a piece that is left could join it or replace a smaller one.
                if not any((sizes >> (x + 1)) & ((1 << unused) - 1) for x in (0, *rest)):
                    yield [largest, *rest]
        give_back(largest)

    waste = most * capacity - sum(x for x in ordered if x > small)
    if waste < 0:
        return None
    chosen: list[list[int]] = []
    branches = [fillings(waste)] if left else []
    while left and branches and steps > 0:
        filling = next(branches[-1], None)
        if len(chosen) == len(branches):
            waste += capacity - sum(chosen.pop())
        if filling is None:
            branches.pop()
            continue
        chosen.append(filling)
        waste -= capacity - sum(filling)
        if left:
            branches.append(fillings(waste))
    if left:
        return None
    packing = best_fit(tiny, capacity, chosen)
    return packing if len(packing) <= most else None

"""Removing passages that occur more than once in a corpus.

Every run of ``window`` words gets a rolling hash.  Documents are dealt over
homes; each home sends its distinct hashes to buckets, so a passage that
millions of documents share arrives once per home.  A bucket tells the homes
which of their hashes others have as well, and each home merges its repeated
windows into maximal intervals and removes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transcripta.llm.common import parts_for, release_memory
from transcripta.llm.words import hash_words

#: Bytes of text that share a home; a home's hashes are held in memory together.
HOME_BYTES = 16 << 20
#: Tasks that the homes are dealt over; with more homes, a task takes several, one after another.
MOST_TASKS = 20_000
#: Bytes of text that are hashed at once.
SLICE_BYTES = 2 << 20


def remove_repeats(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text",
                   keep_layout: bool = False, home_bytes: int = HOME_BYTES) -> DataFrame:
    """Remove each word that a repeated window covers.

    A window is repeated if the same words also start anywhere else, in another
    document or the same one; windows are judged on the input.  Column
    ``text`` gives way to ``n_words``, ``n_removed``, ``kept`` (the other words,
    joined by one space) and ``removed`` (intervals of word numbers, end
    exclusive); other columns stay, unless they have one of these names.  With
    ``keep_layout``, ``kept`` is the text itself where nothing was removed.  NULL
    and blank texts have no words; rows with equal keys count as documents of
    their own.  An empty table gives an empty result.

    A task holds the texts and hashes of one home of ``home_bytes``.  Homes send at most one
    message per pair of them and one per window, so for corpora of many terabytes make them as
    large as the executors' memory allows: twice the size makes a quarter of the messages.
    """
    homes = parts_for(docs, text, home_bytes)
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed", "kept", "removed")]
    dealt = (docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(text).cast("binary").alias("text"),
                         F.pmod(F.xxhash64(key, F.substring(text, 1, 64)), F.lit(homes)).cast("int").alias("home"))
             .repartition(min(homes, MOST_TASKS), "home"))
    result = StructType([dealt.schema["row"], *StructType.fromDDL(
        "n_words bigint, n_removed bigint, kept binary, removed array<struct<start: bigint, end: bigint>>")])

    def send(home: pa.Table) -> pa.Table:
        release_memory()
        found = [hash_words(texts).windows(window)[1] for texts in _slices(home.column("text").to_pylist())]
        hashes = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]))
        bucket = _bucket(hashes, homes)
        cuts = np.searchsorted(bucket, np.arange(homes + 1))
        used = np.flatnonzero(np.diff(cuts))
        return pa.table({"bucket": pa.array(used, pa.int32()),
                         "home": pa.array(np.full(len(used), home.column("home")[0].as_py()), pa.int32()),
                         "hashes": pa.array([hashes[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary())})

    def compare(bucket: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in bucket.column("hashes").to_pylist()]
        repeated = _repeated(parts)
        return pa.table({"home": bucket.column("home"),
                         "hashes": pa.array([x[_isin(x, repeated)].tobytes() for x in parts], pa.binary())})

    def remove(home: pa.Table, marks: pa.Table) -> pa.Table:
        release_memory()
        texts = home.column("text").to_pylist()
        known = np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(x, np.uint64) for x in marks.column("hashes").to_pylist()]])
        repeated = np.union1d(known, _repeated([hash_words(part).windows(window)[1] for part in _slices(texts)]))
        n_words, n_removed, kept, removed = [], [], [], []
        for part in _slices(texts):
            for column, values in zip((n_words, n_removed, kept, removed), _cut(part, window, repeated)):
                column.extend(values)
        if keep_layout:
            kept = [new if cut else old for old, new, cut in zip(texts, kept, n_removed)]
        return pa.table({"row": home.column("row"), "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.binary()),
                         "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    marks = (dealt.groupBy("home").applyInArrow(send, "bucket int, home int, hashes binary")
             .groupBy("bucket").applyInArrow(compare, "home int, hashes binary"))
    return (dealt.groupBy("home").cogroup(marks.groupBy("home"))
            .applyInArrow(remove, result)
            .select("row.*", "n_words", "n_removed", F.col("kept").cast("string").alias("kept"), "removed"))


def _slices(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or b"") > SLICE_BYTES:
            yield texts[start:i]
            start, size = i, 0
        size += len(text or b"")
    if texts[start:]:
        yield texts[start:]


def _repeated(parts: list[np.ndarray]) -> np.ndarray:
    """The values that occur more than once in ``parts``, in order."""
    values = np.concatenate([*parts, np.zeros(0, np.uint64)])
    values.sort()
    return np.unique(values[1:][values[1:] == values[:-1]])


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the upper 32 bits, so sorted hashes have sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _isin(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _cut(texts: list[bytes | None], window: int, repeated: np.ndarray) -> tuple[list, list, list, list]:
    """Words, removed words, kept text and removed intervals of each text."""
    words = hash_words(texts)
    at, hashes = words.windows(window)
    at = at[_isin(hashes, repeated)]
    change = np.zeros(len(words.starts) + 1, np.int64)
    change[at] += 1  # each place once
    change[at + window] -= 1
    covered = np.cumsum(change[:-1]) > 0
    # Keep the bytes of each kept word and one byte after it, which becomes the space.
    data, keep = words.data.copy(), np.zeros(len(words.data) + 1, np.int8)
    starts, ends = words.starts[~covered], words.ends[~covered]
    keep[starts] += 1
    keep[ends + 1] -= 1
    data[ends] = 32
    data = data[np.cumsum(keep[:-1], dtype=np.int8) > 0].tobytes()
    taken = np.r_[0, np.cumsum(ends - starts + 1)]
    before = np.r_[0, np.cumsum(~covered)][words.first]
    bounds = taken[before].tolist()
    kept = [data[a:max(a, b - 1)] for a, b in zip(bounds, bounds[1:])]
    counts, left = np.diff(words.first), np.diff(before)
    removed: list[list[dict]] = [[] for _ in texts]
    owner = words.text_of
    edges = covered.astype(np.int8)
    begins = np.flatnonzero((edges == 1) & (np.r_[0, edges[:-1]] * (np.r_[-1, owner[:-1]] == owner) == 0))
    stops = np.flatnonzero((edges == 1) & (np.r_[edges[1:], 0] * (np.r_[owner[1:], -1] == owner) == 0)) + 1
    for text, a, b in zip(owner[begins].tolist(), begins.tolist(), stops.tolist()):
        first = int(words.first[text])
        removed[text].append({"start": a - first, "end": b - first})
    return counts.tolist(), (counts - left).tolist(), kept, removed

"""Compression of embedding vectors to short codes.

Vectors of integers are cut into equal parts.  Each part position has a codebook, and a
part is coded as the number of its nearest entry.  Codebooks improve in rounds:
assign all parts, then move each entry to the mean of its parts.

The distances from every part to a few fixed pivots are computed once.  In each round
only the entries' distances to the pivots are new, and by the triangle inequality the
difference of the two is a lower bound on the distance from part to entry.  Entries
are tried in the order of their bounds, and those whose bound exceeds the best
distance so far are skipped.  All distances that decide are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.llm.common import add_columns, materialize, matrix

#: Pivots per part position.
PIVOTS = 4


@dataclass
class Codebooks:
    """``entries[part, entry]`` and ``pivots[part, pivot]`` are parts of vectors with ``width`` components."""

    entries: np.ndarray
    pivots: np.ndarray
    width: int

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Parts by position, with zeros behind the last component where the parts do not come out even."""
        parts, size = self.entries.shape[0], self.entries.shape[2]
        filled = np.zeros((len(vectors), parts * size), np.int64)
        filled[:, :vectors.shape[1]] = vectors
        return filled.reshape(len(vectors), parts, size).transpose(1, 0, 2)

    def pivot_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector's parts to their pivots, as [vector, part, pivot]."""
        return np.stack([_distances(p, q) for p, q in zip(self.cut(vectors), self.pivots)], axis=1)

    def assign(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance, as [vector, part]."""
        to_pivots = to_pivots.reshape(len(vectors), len(self.pivots), -1)
        found = [nearest(part, to_pivots[:, i], self.entries[i], self.pivots[i]) for i, part in enumerate(self.cut(vectors))]
        codes, errors = zip(*found)
        return np.stack(codes, axis=1), np.stack(errors, axis=1)

    def numbers(self) -> list[int]:
        """All components by part, entry and position, without the zeros behind the last one."""
        parts, entries, size = self.entries.shape
        real = np.arange(parts * size).reshape(parts, 1, size) < self.width
        return self.entries[np.broadcast_to(real, self.entries.shape)].tolist()


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((a - one) ** 2).sum(axis=1)) for one in b], axis=1)


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each part (ties: the lower one), and the squared distance."""
    pivot_entry = _distances(pivots, entries)
    bound = np.zeros((len(parts), len(entries)))
    for k in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, k, None] - pivot_entry[k]), out=bound)
    # Lowered a little, so that rounding never skips an entry.
    bound = np.maximum(bound - 1e-12 * (to_pivots.max(initial=0) + pivot_entry.max(initial=0)), 0) ** 2 * (1 - 1e-12)
    order = np.argsort(bound, axis=1, kind="stable")
    best, code = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    open_parts = np.arange(len(parts))
    for turn in range(len(entries)):
        entry = order[open_parts, turn]
        near = bound[open_parts, entry] <= best[open_parts]
        open_parts, entry = open_parts[near], entry[near]
        if not len(open_parts):
            break
        distance = ((parts[open_parts] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[open_parts]) | (distance == best[open_parts]) & (entry < code[open_parts])
        best[open_parts[better]], code[open_parts[better]] = distance[better], entry[better]
    return code, best


def first_codebooks(vectors: list[list[int]], parts: int, width: int) -> Codebooks:
    """Codebooks made of the parts of ``vectors``; pivots are entries that lie far from each other."""
    size = max(1, -(-width // parts))
    books = Codebooks(np.zeros((parts, len(vectors), size), np.int64), np.zeros((parts, 0, size), np.int64), width)
    books.entries = books.cut(np.array([v + [0] * (width - len(v)) for v in vectors], np.int64).reshape(len(vectors), width))
    chosen = []
    for entries in books.entries:
        far = [0]
        while len(far) < min(PIVOTS, len(entries)):
            far.append(int(_distances(entries, entries[far]).min(axis=1).argmax()))
        chosen.append(entries[far])
    books.pivots = np.stack(chosen)
    return books


def compress(rows: DataFrame, vector: str = "vector", key: str = "vec_id", parts: int = 8, entries: int = 16,
             rounds: int = 6) -> tuple[DataFrame, Codebooks | None]:
    """Code all vectors; returns the rows with ``code`` and ``error`` in place of ``vector``, and the codebooks.

    ``vector`` is an array of integers whose squared distances fit in 64 bits.  Rows
    without it are left out, and components that shorter vectors lack count as 0.  The first
    codebooks are the vectors with the ``entries`` smallest keys (fewer if there are fewer
    rows; rows with equal keys count one by one, by their components, and NULL keys come
    last).  A mean is rounded down, and an entry without parts stays.  ``code`` has one entry
    number per part; ``error`` is the squared distance from vector to code.  Columns
    named ``code`` or ``error`` are replaced.  An empty table gives an empty result and no codebooks.
    """
    usable = rows.where(F.col(vector).isNotNull())
    others = [c for c in rows.columns if c not in (vector, "code", "error")]
    start = usable.select(key, vector).orderBy(F.asc_nulls_last(key), vector).limit(entries).collect()
    if not start:
        empty = usable.select(*[F.col(f"`{c}`") for c in others], F.lit(None).cast("array<int>").alias("code"),
                              F.lit(None).cast("bigint").alias("error"))
        return empty, None
    width = usable.agg(F.max(F.size(vector))).first()[0]
    books = first_codebooks([row[1] for row in start], parts, width)
    pivots = books.pivots.shape[1]

    def measure(vectors: pa.Array) -> list[pa.Array]:
        return [_lists(books.pivot_distances(matrix(vectors, width)).reshape(len(vectors), -1))]

    numbers = usable.select(*[F.col(f"`{c}`") for c in others], F.col(vector).cast("array<bigint>").alias("_vector"))
    measured = materialize(add_columns(numbers, ["_vector"], "_to_pivots array<double>", measure), "vector-codes")
    for _ in range(rounds):
        books = Codebooks(_means(measured, books), books.pivots, width)

    def encode(vectors: pa.Array, to_pivots: pa.Array) -> list[pa.Array]:
        code, error = books.assign(matrix(vectors, width), matrix(to_pivots, parts * pivots))
        return [_lists(code.astype(np.int32)), pa.array(error.sum(axis=1))]

    return add_columns(measured, ["_vector", "_to_pivots"], "code array<int>, error bigint", encode,
                       drop=("_vector", "_to_pivots")), books


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _means(measured: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one round: exact sums per entry and component, added up in Spark."""
    shape, pivots = books.entries.shape, books.pivots.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            vectors = matrix(batch.column(0), books.width)
            code, _ = books.assign(vectors, matrix(batch.column(1), shape[0] * pivots))
            for i, part in enumerate(books.cut(vectors)):
                np.add.at(sums[i], code[:, i], part)
                counts[i] += np.bincount(code[:, i], minlength=shape[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums.size)), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), shape[2]))],
            names=["place", "total", "uses"])

    found = (measured.select("_vector", "_to_pivots").mapInArrow(partial, "place bigint, total bigint, uses bigint")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("uses").alias("uses")).where("uses > 0").collect())
    entries = books.entries.copy()
    for row in found:  # as many rows as the codebooks have components
        entries.ravel()[row.place] = row.total // row.uses
    return entries

"""Exact top-k search by inner product over integer vectors.

Queries and candidates are dealt into blocks, and each pair of blocks meets in
one task.  There the candidates form postings (per component, the weights of
all candidates).  The search goes through the components one at a time and
adds the weighted postings to dense score arrays, then selects the best k of
the block.  The best k of all blocks follow by a merge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and candidates in a block.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 16_384
#: Queries whose score arrays are filled together.
SCORED_TOGETHER = 16


def quantized(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; NULL if the vector or a component is NULL or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def search(rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", terms: str = "terms") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    ``terms`` is an array of integers; its products must fit in 64 bits.  Rows
    without it take no part, a missing component counts as zero, and a row is
    no candidate for a query with its own key.  Ties go to the smaller key.
    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``: fewer than
    ``k`` rows where there are fewer candidates, none for an empty table.
    """
    usable = rows.select(F.col(key).alias("id"), F.col(terms).alias("terms"), is_query.alias("asks")).where(
        F.col("terms").isNotNull() & F.col("id").isNotNull())
    counts = usable.agg(F.count("*"), F.count_if("asks")).first()
    candidate_blocks, query_blocks = (max(1, -(-n // size)) for n, size in zip(counts, (CANDIDATE_BLOCK, QUERY_BLOCK)))
    in_block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    candidates = usable.select("id", "terms", every(query_blocks).alias("q"), in_block(candidate_blocks).alias("c"))
    queries = usable.where("asks").select("id", "terms", in_block(query_blocks).alias("q"), every(candidate_blocks).alias("c"))

    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, query_ids = (t.column("id").to_numpy() for t in (candidates, queries))
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        postings, weights = _matrix(candidates.column("terms"))[order].T.copy(), _matrix(queries.column("terms"))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for first in range(0, len(query_ids), SCORED_TOGETHER):
            some = weights[first:first + SCORED_TOGETHER]
            scores = np.zeros((len(some), len(ids)), np.int64)
            for term in range(min(some.shape[1], len(postings))):
                asking = np.flatnonzero(some[:, term])
                scores[asking] += some[asking, term, None] * postings[term]
            for query, row in zip(query_ids[first:], scores):
                others = np.flatnonzero(ids != query)
                row = row[others]
                if len(row) > k:  # all ties with the k-th score stay in
                    top = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
                    others, row = others[top], row[top]
                top = np.argsort(-row, kind="stable")[:k]
                found.append((np.full(len(top), query), ids[others[top]], row[top]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), key: pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.int64())})

    partial = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(best, f"query_id bigint, `{key}` bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    values = vectors.combine_chunks()
    sizes = np.asarray(values.value_lengths()).astype(np.int64)
    matrix = np.zeros((len(sizes), max(sizes, default=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values.flatten().to_numpy()
    return matrix

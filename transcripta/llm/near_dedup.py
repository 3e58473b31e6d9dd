"""Near-duplicate groups by SuperMinHash signatures, banding and exact verification.

1. Every document gets the set of its word shingles and a signature.  Documents
   with equal sets are represented by the one with the smallest id.
2. Representatives that agree in a whole band of their signatures become
   candidates, linked to the smallest id of the band's bucket.  Connected
   candidates form a cluster.
3. The texts of a cluster meet in one task, which compares full sets and joins
   linked documents with union-find.
4. A cluster that is too large for one task is cut into chunks, where a few
   comparisons join most near copies.  Then each bucket whose documents are not
   all joined yet is compared in full, in blocks of bounded size.

Groups are made of confirmed links only, and no step lists all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.llm.common import materialize, text_slices
from transcripta.llm.words import hash_words, mix, rolling
from transcripta.session import checkpoint_root

#: Bands and rows per band.  Two sets with a similarity of 0.8 share no band once in 1.6 million pairs.
BANDS, ROWS = 36, 5
#: Shingles that one task compares at once.
CHUNK_SHINGLES = 2_000_000
#: Documents per chunk of a cut cluster that are compared with the whole chunk before the buckets are.
FIRST_TURNS = 50


def signatures(owner: np.ndarray, elements: np.ndarray, sets: int, size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` values per set.

    Each element deals its ranks 0, 1, 2, ... over the places of the signature in
    an order of its own, so no two of its ranks compete for the same place.  All
    elements deal the same rank together.  A set is finished once every place
    holds a value of a rank already dealt, which long sets reach after one or two.
    """
    result = np.full(sets * size, np.iinfo(np.uint64).max, np.uint64)
    swaps: list[np.ndarray] = []
    for rank in range(size):
        # Place of this rank: draw one of the places from ``rank`` on, then undo the earlier swaps.
        draw = mix(elements + np.uint64((2 * rank + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        swap = (rank + (draw >> np.uint64(32)) % np.uint64(size - rank)).astype(np.int16)
        place = swap.copy()
        for earlier in range(rank - 1, -1, -1):
            other = swaps[earlier]
            place = np.where(place == other, np.int16(earlier), np.where(place == earlier, other, place))
        swaps.append(swap)
        value = np.uint64(rank << 56) | mix(draw) >> np.uint64(8)
        np.minimum.at(result, owner.astype(np.int64) * size + place, value)
        open_sets = result.reshape(sets, size).max(axis=1, initial=0) >= np.uint64((rank + 1) << 56)
        left = open_sets[owner]
        if not left.any():
            break
        if not left.all():
            owner, elements, swaps = owner[left], elements[left], [s[left] for s in swaps]
    return result.reshape(sets, size)


def sign(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id``, ``n_shingles``, ``same`` (equal for equal sets) and ``bands`` (a hash per band)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2 << 20):
            rows = part.num_rows
            owner, found = hash_words(part.column("text").to_pylist(), fold_case=True).shingles(shingle)
            first = np.searchsorted(owner, np.arange(rows + 1))
            # Two hashes of the sorted set tell sets apart.
            same = np.stack([rolling(x, first[:-1], first[1:]) for x in (found, mix(found + np.uint64(1)))], axis=1)
            signed = signatures(owner, found, rows, BANDS * ROWS).reshape(rows * BANDS, ROWS)
            starts = np.arange(rows * BANDS) * ROWS
            bands = rolling(signed.ravel(), starts, starts + ROWS).reshape(rows, BANDS)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(first)), pa.array([x.tobytes() for x in same], pa.binary()),
                 pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))],
                names=["id", "n_shingles", "same", "bands"])

    return docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        run, "id bigint, n_shingles bigint, same binary, bands array<bigint>")


def components(edges: DataFrame) -> DataFrame:
    """Smallest id (``root``) that each ``id`` reaches over the links (``a``, ``b``); ids without links are left out.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest of them.  Chains shorten
    by half each time, and each step is a grouped minimum and a join.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = edges.select("a", "b").union(edges.select("b", "a"))
        else:
            pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        joined = pairs.join(least, "a")
        moved = joined.where("b > a") if larger else joined
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not larger:
            moved = moved.union(least)
        return moved.where("a != b").distinct()

    checkpoint_root(edges.sparkSession)
    edges = edges.where("a != b").select("a", "b").distinct()
    state = None
    while True:
        edges = star(star(edges, True), False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def link_sets(ids: np.ndarray, owner: np.ndarray, elements: np.ndarray, percent: int, known: np.ndarray,
              turns: int | None = None) -> np.ndarray:
    """For each set, the smallest id it reaches over links with a similarity of ``percent`` and more.

    Sets with equal values in ``known`` are linked already.  One set at a time looks
    up the sets that share elements with it.  That goes on until every set outside the
    largest group has had its turn, as links inside a group would change nothing, or
    until ``turns`` sets had theirs.
    """
    count = len(ids)
    first = np.searchsorted(owner, np.arange(count + 1))
    sizes = np.diff(first)
    _, number = np.unique(elements, return_inverse=True)
    holders = owner[np.argsort(number, kind="stable")]  # the sets that have element 0, then those that have 1, ...
    begin = np.r_[0, np.cumsum(np.bincount(number))]
    _, seen, same = np.unique(known, return_index=True, return_inverse=True)
    parent, members = seen[same].tolist(), np.bincount(seen[same], minlength=count).tolist()

    def root(one: int) -> int:
        while parent[one] != one:
            parent[one] = parent[parent[one]]
            one = parent[one]
        return one

    largest, waiting, compared = max(range(count), key=members.__getitem__), list(range(count)), 0
    while waiting:
        skipped = []
        for one in waiting:
            if root(one) == largest:
                skipped.append(one)
                continue
            if compared == turns:
                break
            compared += 1
            own = number[first[one]:first[one + 1]]
            uses = begin[own + 1] - begin[own]
            places = np.arange(uses.sum()) + np.repeat(begin[own] - np.cumsum(uses) + uses, uses)
            others, common = np.unique(holders[places], return_counts=True)
            for other in others[100 * common >= percent * (sizes[others] + sizes[one] - common)].tolist():
                a, b = root(one), root(other)
                if a != b:
                    parent[a] = b
                    members[b] += members[a]
                    largest = b if members[b] > members[largest] or a == largest else largest
        waiting = [] if compared == turns else [one for one in skipped if root(one) != largest]
    group = np.array([root(one) for one in range(count)])
    least = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return least[group]


def open_meetings(bands: DataFrame, groups: DataFrame, block_shingles: float) -> DataFrame:
    """Which documents still have to be compared: one row per ``id`` and meeting (``place``, ``turn``, ``block``).

    ``bands`` has the buckets (``band``) and ``n_shingles`` of each ``id``, and
    ``groups`` the ``group`` it is known to be in.  In every bucket, each document
    outside the largest group meets all others.  Both sides are dealt into blocks,
    so a meeting holds about two blocks however large the bucket is.
    """
    inside = bands.join(groups, "id")
    parts = inside.groupBy("band", "group").agg(
        F.sum("n_shingles").alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"))
    blocks = lambda n: F.ceil(n / block_shingles).cast("int")
    buckets = (parts.groupBy("band").agg(F.sum("n").alias("all"), F.max("n").alias("most"), F.sum("members").alias("members"),
                                         F.max_by("group", F.struct("n", "group")).alias("largest"))
               .where("all > most").dropDuplicates(["all", "members"])  # buckets of the same documents need one meeting
               .select("band", "largest", blocks(F.col("all")).alias("blocks"), blocks(F.col("all") - F.col("most")).alias("turns")))
    dealt = inside.join(buckets, "band").withColumns({
        "own_block": F.pmod(F.xxhash64("id"), "blocks").cast("int"), "own_turn": F.pmod(F.xxhash64("id", F.lit(1)), "turns").cast("int")})
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    hosts = dealt.select(F.col("band").alias("place"), upto("turns").alias("turn"), F.col("own_block").alias("block"), "id", "group")
    guests = dealt.where("group != largest").withColumn("block", upto("blocks")).where("block != own_block").select(
        F.col("band").alias("place"), F.col("own_turn").alias("turn"), "block", "id", "group")
    return hosts.union(guests)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
                    chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` and more.

    Words are runs of visible ASCII or non-ASCII characters, with A-Z as a-z; a
    text with fewer words than a shingle is one shingle, and a text without
    words (or NULL) links with nothing.  Returns ``key``, ``n_shingles``,
    ``component_id`` (the smallest key reachable over links, its own included)
    and ``kept`` (true for one document per group).  Keys are integers; rows with
    equal keys share the group that any of them belongs to.  A row with a NULL key
    links with nothing: it is kept and has no group id.  An empty table gives an
    empty result.
    """
    signed = materialize(sign(docs, shingle, key, text), "near-dedup")
    alike = signed.where("n_shingles > 0 and id is not null").groupBy("same").agg(
        F.min(F.struct("id", "n_shingles", "bands")).alias("one"))
    bands = alike.select("one.id", "one.n_shingles", F.explode("one.bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1")
    shared = bands.join(buckets, "band")
    clusters = components(shared.select(F.col("id").alias("a"), F.col("low").alias("b")))

    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text"))
    sized = clusters.join(alike.select("one.id", "one.n_shingles"), "id")
    chunks = sized.groupBy("root").agg(F.ceil(F.sum("n_shingles") / chunk_shingles).cast("int").alias("chunks"))
    members = clusters.join(chunks, "root").select(
        F.col("root").alias("place"), F.when(F.col("chunks") > 1, FIRST_TURNS).alias("turns"), "chunks",
        F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int").alias("block"), "id", F.col("id").alias("group"))

    def link(meetings: DataFrame) -> DataFrame:
        """Links (a, b) between each document and the smallest one it reaches within its meeting."""
        def run(rows: pa.Table) -> pa.Table:
            ids, known = rows.column("id").to_numpy(), rows.column("group").to_numpy()
            owner, found = hash_words(rows.column("text").to_pylist(), fold_case=True).shingles(shingle)
            return pa.table({"a": ids, "b": link_sets(ids, owner, found, percent, known, rows.column("turns")[0].as_py())})

        return meetings.join(texts, "id").groupBy("place", "turn", "block").applyInArrow(run, "a bigint, b bigint")

    # The smallest document of a cut cluster's largest bucket visits all chunks, which joins the near copies in them.
    cut = chunks.where("chunks > 1")
    columns = ["place", F.lit(0).alias("turn"), "block", "id", "group", "turns"]
    visitors = (shared.select("low", "n").distinct().join(clusters, F.col("low") == F.col("id")).join(cut, "root")
                .groupBy("root", "chunks").agg(F.max_by("low", F.struct("n", "low")).alias("id"))
                .select(F.col("root").alias("place"), F.lit(FIRST_TURNS).alias("turns"), "chunks", "id", F.col("id").alias("group"))
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
                .where(F.col("block") != F.pmod(F.xxhash64("id"), F.col("chunks"))))
    links = materialize(link(members.select(columns).union(visitors.select(columns))), "near-dedup")
    found = components(links)
    if not cut.isEmpty():
        known = members.where("chunks > 1").select("id").join(found, "id", "left").select("id", F.coalesce("root", "id").alias("group"))
        meetings = open_meetings(shared.select("id", "n_shingles", "band"), known, chunk_shingles / 2)
        found = components(links.union(link(meetings.withColumn("turns", F.lit(None).cast("int")))))
    groups = alike.select("same", F.col("one.id").alias("id")).join(found, "id", "left").select(
        "same", F.coalesce("root", "id").alias("component_id"))
    return (signed.select("id", "n_shingles", F.when(F.expr("n_shingles > 0 and id is not null"), F.col("same")).alias("same"))
            .join(groups, "same", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))

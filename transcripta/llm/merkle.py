"""Merkle trees over the short runs of words, sentences, paragraphs and sections of a text.

Lines are paragraphs, and runs of ``FAN_OUT`` paragraphs are sections.  Each node
hashes its children, so equal roots mean equal texts, and where two roots differ
the differing branches lead to the edited paragraphs.  Sentences are cut into short
leaves where the words themselves decide, so an edit changes only the leaves near
it, also in texts without punctuation or spaces.  Everything is a column expression
and runs inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Paragraphs in a section.
FAN_OUT = 8
#: Words in a leaf, on average.
LEAF_WORDS = 8
#: Words end after a space, sign, digit or letter without case (as in scripts without spaces), and after each letter from the 40th on.
WORD_END = r"(?:(?<=[^\p{Lu}\p{Ll}\p{M}\p{Cs}])|(?<=\p{L}{40}))(?! |\z)"


def fingerprint(text: Column) -> Column:
    """The tree of ``text``: ``root`` (hex), ``sections``, ``paragraphs``, ``sentences`` and ``leaves`` (64-bit hashes).

    NULL counts as the empty text, which has one empty sentence.
    """
    sentences = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1),
                            lambda p: F.transform(F.split(p, "(?<=[.!?]) ", -1),
                                                  lambda s: F.struct(F.xxhash64(s).alias("hash"), _leaves(s).alias("leaves"))))
    by_paragraph = F.transform(sentences, lambda found: F.struct(
        F.xxhash64(found["hash"]).alias("hash"), found["hash"].alias("below"), F.flatten(found["leaves"]).alias("leaves")))
    return _tree(by_paragraph)


def _leaves(sentence: Column) -> Column:
    """Hashes of the runs of words between cuts.

    A cut follows where the hash of the last three words has a given remainder.  A leaf
    also holds the two words before it, so that single common words are no leaves.
    """
    def cut(words: Column) -> Column:
        last = F.size(words)
        ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | (
            F.pmod(F.xxhash64(F.get(words, i - 3), F.get(words, i - 2), F.get(words, i - 1)), F.lit(LEAF_WORDS)) == 0))
        return F.transform(F.array(ends), lambda e: F.transform(e, lambda end, k: run(words, F.coalesce(F.get(e, k - 1), F.lit(0)), end)))[0]

    def run(words: Column, before: Column, end: Column) -> Column:
        start = F.greatest(before - 1, F.lit(1))
        return F.xxhash64(F.slice(words, start, end - start + 1))

    hashes = F.transform(F.split(sentence, WORD_END, -1), lambda w: F.xxhash64(w))
    return F.transform(F.array(hashes), cut)[0]


def _tree(paragraphs: Column) -> Column:
    """Build the upper levels over (hash, below, leaves) of each paragraph."""
    def levels(nodes: Column) -> Column:
        hashes = F.transform(nodes, lambda n: n["hash"])
        sections = F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / FAN_OUT).cast("int")),
                               lambda i: F.xxhash64(F.slice(hashes, i * FAN_OUT + 1, F.lit(FAN_OUT))))
        return F.struct(sections.alias("sections"), hashes.alias("paragraphs"),
                        F.flatten(F.transform(nodes, lambda n: n["below"])).alias("sentences"),
                        F.flatten(F.transform(nodes, lambda n: n["leaves"])).alias("leaves"))

    # A one-element array binds the paragraphs to a name, so they are hashed once.
    bound = F.transform(F.array(paragraphs), levels)[0]
    return F.transform(F.array(bound), lambda t: F.struct(
        F.sha2(F.array_join(t["sections"].cast("array<string>"), " "), 256).alias("root"),
        t["sections"].alias("sections"), t["paragraphs"].alias("paragraphs"), t["sentences"].alias("sentences"),
        t["leaves"].alias("leaves")))[0]


def likeness(a: Column, b: Column) -> Column:
    """Share of tree nodes that two trees have in common: 1 for equal texts, 0 without an equal leaf."""
    nodes = lambda t: F.concat(t["sections"], t["paragraphs"], t["sentences"], t["leaves"])
    common = F.size(F.array_intersect(nodes(a), nodes(b)))
    every = F.size(F.array_distinct(nodes(a))) + F.size(F.array_distinct(nodes(b))) - common
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(common / (every + 1))  # the roots differ


def first_difference(a: Column, b: Column) -> Column:
    """Number of the first paragraph (from 0) in which two texts differ; NULL for equal texts.

    Only the first section whose hashes differ is searched.
    """
    def first(x: Column, y: Column) -> Column:
        pairs = F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q))
        return F.array_position(pairs, True) - 1

    section = first(a["sections"], b["sections"])
    start = (section * FAN_OUT + 1).cast("int")
    inside = lambda t: F.slice(t["paragraphs"], start, F.lit(FAN_OUT))
    return F.when(a["root"] != b["root"], section * FAN_OUT + first(inside(a), inside(b)))

"""Quality rules for whole hosts.

Every document is measured and held against a few rules.  A single failure says
little, but a host whose documents mostly fail is not worth keeping, its passable pages
included.  So failures are counted per host and rule.  As the share of failures is
unreliable for small hosts, it is drawn towards the usual share by a beta distribution that
is fitted to all hosts.  The verdict on the host then goes back to its documents.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.llm.common import add_columns, materialize, with_group_values
from transcripta.llm.words import hash_words

#: When a document fails a rule, by its measures.
RULES = {
    "few words": "n_words < 50",
    "repeated phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word length": "word_chars not between 3 * n_words and 10 * n_words",
}
#: A host is rejected if more than this share of its documents is expected to fail one rule.
LIMIT = 0.5
#: Weight of the usual share, in documents, where hosts differ by no more than chance.
FULL_WEIGHT = 1e6

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BLANKS = b" \t\r\x0b\x0c"


def measures(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """Counts per text; None has no words and no lines.

    ``n_words`` and ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words``
    (words in runs of three that occur more than once in the text).
    """
    words = hash_words(texts)
    per_text = lambda values: np.diff(np.r_[0, np.cumsum(values)][words.first])
    within_words = lambda marks: (total := np.r_[0, np.cumsum(marks)])[words.ends] - total[words.starts]
    at, hashes = words.windows(3)
    order = np.lexsort((hashes, owner := words.text_of[at]))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    repeated = at[order[np.r_[same, False] | np.r_[False, same]]] if len(at) else at
    covered = np.zeros(len(words.starts), bool)
    for k in range(3):
        covered[repeated + k] = True
    lines = [[line for line in (text or b"").split(b"\n") if line.strip(_BLANKS)] for text in texts]
    return {"n_words": np.diff(words.first), "word_chars": per_text(within_words(words.data & 0xC0 != 0x80)),
            "n_symbols": per_text(within_words(_SYMBOLS[words.data])), "n_repeat_words": per_text(covered),
            "n_lines": np.array([len(x) for x in lines], np.int64),
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64)}


MEASURES = list(measures([]))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Put the measures of each whole text in place of the text; other columns stay unless they have one of their names."""
    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(x.astype(np.int64)) for x in measures(texts.cast(pa.binary()).to_pylist()).values()]

    return add_columns(docs, [text], ", ".join(f"{m} bigint" for m in MEASURES), run, max_bytes=2 << 20, drop=(text,))


def host_verdicts(measured: DataFrame, host: str, rules: dict[str, str] = RULES, limit: float = LIMIT) -> DataFrame:
    """Per host: ``documents``, ``failures`` (rule to expected share of failures) and ``host_kept``.

    The usual share of a rule and its weight follow from the mean and the variance of the hosts'
    shares, less the variance that chance alone gives hosts of their sizes.  Documents
    without a host are left out.
    """
    counts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("documents"), *[F.count_if(F.expr(rule)).alias(f"_{i}") for i, rule in enumerate(rules.values())])
    counts = materialize(counts, "hosts")  # one narrow row per host, used for the shares and the verdicts
    share = lambda i: F.col(f"_{i}") / F.col("documents")
    chance = F.avg(1 / F.col("documents"))
    usual = counts.agg(*[x for i in range(len(rules)) for x in (
        F.avg(share(i)).alias(f"mean{i}"),
        F.try_divide(F.var_pop(share(i)) - F.avg(share(i)) * (1 - F.avg(share(i))) * chance, 1 - chance).alias(f"variance{i}"))]).first()

    def expected(i: int):
        mean, variance = usual[f"mean{i}"] or 0.0, usual[f"variance{i}"] or 0.0
        weight = min(FULL_WEIGHT, max(0.0, mean * (1 - mean) / variance - 1)) if variance > 0 else FULL_WEIGHT
        return (F.col(f"_{i}") + mean * weight) / (F.col("documents") + weight)

    shares = [expected(i) for i in range(len(rules))]
    failures = F.create_map(*[x for name, s in zip(rules, shares) for x in (F.lit(name), s)])
    return counts.select(host, "documents", failures.alias("failures"), reduce(lambda a, b: a & b, [s <= limit for s in shares]).alias("host_kept"))


def judge(docs: DataFrame, host: str = "source", key: str = "doc_id", text: str = "text", rules: dict[str, str] = RULES,
          limit: float = LIMIT) -> DataFrame:
    """Measure all documents and add ``host_kept``, the verdict on their host.

    ``text`` gives way to the measures.  NULL and blank texts count as documents
    without words, and repeated rows count one by one.  A document without a host is not judged
    by others: its ``host_kept`` is true.  An empty table gives an empty result.
    """
    measured = materialize(measure(docs.drop("host_kept"), text), "host-quality")
    verdicts = host_verdicts(measured, host, rules, limit).select(host, "host_kept")
    return with_group_values(measured, verdicts, host, spread_by=key).withColumn("host_kept", F.coalesce("host_kept", F.lit(True)))

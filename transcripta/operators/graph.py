"""Reachability over links between keys."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.session import checkpoint_root


def reachable(links: DataFrame, source: str, target: str) -> DataFrame:
    """Every (``source``, ``target``) pair joined by one or more links, with the fewest ``steps``.

    A key on a circle reaches itself.  The length of the paths doubles each time: a
    shortest path longer than n starts with one of exactly n steps, and what follows is a shortest
    path that is already known.  So a chain of n links takes about log2(n) joins, no pair is
    found by a longer way than needed, and circles end by themselves.
    """
    checkpoint_root(links.sparkSession)
    known = (links.select(source, target).where(F.col(source).isNotNull() & F.col(target).isNotNull()).distinct()
             .withColumn("steps", F.lit(1)).checkpoint())
    for doubling in count():
        longest = known.where(F.col("steps") == 2 ** doubling)
        if longest.isEmpty():
            return known
        onward = known.select(F.col(source).alias(target), F.col(target).alias("_end"), F.col("steps").alias("_more"))
        further = (longest.join(onward, target).groupBy(source, F.col("_end").alias(target))
                   .agg(F.min(F.col("steps") + F.col("_more")).alias("steps")))
        known = known.unionByName(further.join(known, [source, target], "left_anti")).checkpoint()

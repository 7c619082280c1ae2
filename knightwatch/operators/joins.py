"""Lookup joins that stay balanced when a few keys hold much of the big side.

Positions repeat heavily (every game passes through its opening), so a
shuffle join on the position sends all rows of a common key to one task.
``lookup_join`` first counts the big side per key (a partially aggregated
hash aggregate) and calls a key *hot* when it holds at least
``1 / max_hot`` of the rows. There can be at most ``max_hot`` such keys, so
their lookup rows are broadcast with a proven bound and the hot rows never
shuffle; all other rows take an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(big: DataFrame, key: str, max_hot: int = 64) -> list:
    """Keys holding at least ``1 / max_hot`` of ``big``'s rows (at most ``max_hot``)."""
    counts = big.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("t")).first()["t"] or 0
    if total == 0:
        return []
    threshold = max(total / max_hot, 2)
    rows = counts.filter(F.col("_n") >= threshold).orderBy(F.desc("_n")).limit(max_hot).collect()
    return [r[key] for r in rows]


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "left", max_hot: int = 64) -> DataFrame:
    """``big`` joined to ``lookup`` (unique on ``key``), with hot keys broadcast.

    Rows are the same as ``big.join(lookup, key, how)`` for ``how`` in
    ('left', 'inner').
    """
    hot = hot_keys(big, key, max_hot)
    if not hot:
        return big.join(lookup, key, how)
    is_hot = F.col(key).isin(hot)
    hot_rows = big.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), key, how)
    cold_rows = big.filter(~is_hot | F.col(key).isNull()).join(lookup, key, how)
    return hot_rows.unionByName(cold_rows)

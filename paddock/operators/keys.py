"""Row selection by key: latest version, lowest id, duplicate audits.

All of them are one shuffle on the key. ``row_number() == 1`` lets Spark put
a partial group limit before the exchange, so repeated keys are thinned on the
map side and a hot key never has to travel as a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.

    NULL keys form their own group, as in GROUP BY.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "file_date") -> DataFrame:
    """The row of the latest ``version`` per key (the current row of a snapshot feed)."""
    return first_per_key(df, keys, [F.col(version).desc()])


def lowest_per_key(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """The row with the smallest ``by`` per key."""
    return first_per_key(df, keys, [F.col(by).asc()])


def distinct_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows with equal keys are copies."""
    return df.dropDuplicates(list(keys))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their count (partial aggregation)."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def rank_rows(df: DataFrame, name: str, within: Sequence[str], scores: Sequence[str]) -> DataFrame:
    """``df`` with ``rank()`` within groups by falling ``scores``, NULLs last.

    Rows are counted by score, and the counts summed up from the top; each row then
    looks up the rank of its score. However many rows tie, none are sorted, and
    both uses of ``df`` share its last shuffle.
    """
    keys = [*within, *scores]
    above = Window.partitionBy(*within).orderBy(*(F.desc_nulls_last(s) for s in scores)).rowsBetween(Window.unboundedPreceding, -1)
    rank = F.coalesce(F.sum("count").over(above), F.lit(0)) + 1
    ranks = df.groupBy(*keys).count().select(*(F.col(k).alias(f"_{k}") for k in keys), rank.cast("int").alias(name))
    same = reduce(Column.__and__, (df[k].eqNullSafe(ranks[f"_{k}"]) for k in keys))
    return df.join(ranks, same).select(*df.columns, name)

"""Row-level changes as DataFrame -> DataFrame functions.

Parquet tables have no MERGE, UPDATE or DELETE, so each change is written as
the query that produces the changed table; the caller stores it (see
``paddock.operators.tables``). Keys compare with plain equality, so a NULL key
never matches, and no merge deletes target rows unless asked to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.keys import duplicate_keys


class AmbiguousMergeError(ValueError):
    """Several source rows match one target row in an updating merge."""


def check_unambiguous(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a target row would be matched by more than one source row.

    Only source keys that exist in the target count; unmatched duplicates are
    plain inserts. One small job over the source keys.
    """
    src_keys = source.select(*keys)
    matched = src_keys.join(target.select(*keys).distinct(), list(keys), "left_semi")
    bad = duplicate_keys(matched, keys).limit(1).collect()
    if bad:
        raise AmbiguousMergeError(f"several source rows match the target row {bad[0].asDict()}")


def upsert_all(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows by the source row, insert new ones, keep the rest."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: source rows whose key is absent from the target."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
) -> DataFrame:
    """Column-level merge with explicit assignments.

    ``update`` maps target columns to expressions over the source row (alias
    ``s``) and the old target row (alias ``t``) for matched keys; other
    columns keep their old value. ``insert`` gives every target column for a
    new key, over the source row. One full outer join on the key.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    out = []
    for c in target.columns:
        old = F.col(f"t.{c}")
        matched_value = update.get(c, old)
        new_value = insert.get(c, F.lit(None).cast(target.schema[c].dataType))
        out.append(
            F.when(in_t & in_s, matched_value)
            .when(in_t, old)
            .otherwise(new_value)
            .cast(target.schema[c].dataType)
            .alias(c)
        )
    return joined.select(*out)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE: right-hand sides see the old row.

    A row where the predicate is NULL is not updated.
    """
    hit = F.coalesce(predicate, F.lit(False))
    cols = [
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in assignments
        else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """DELETE ... WHERE: rows where the predicate is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))

"""Row-history (type-2) tables: versions, as-of reads, restore and purge.

A history table holds the business columns plus ``from_version``,
``to_version``, ``from_ts`` and ``to_ts``. Intervals are half-open and
``to_*`` is NULL on current rows. A small versions table (``version``,
``ts``, ``readable``) records every version; after a purge, versions older
than the cutoff are no longer readable, so an as-of read of them fails
rather than returning part of a state.

Every step is a join or filter over the history; nothing is collected except
the versions table, which has one row per version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.merge import upsert_all

VALIDITY = ("from_version", "to_version", "from_ts", "to_ts")


class VersionNotReadable(ValueError):
    """The requested version or time does not exist or has been purged."""


def business_columns(history: DataFrame) -> list[str]:
    return [c for c in history.columns if c not in VALIDITY]


def start_history(state: DataFrame, ts: Column) -> DataFrame:
    """Adopt a table as version 0: every row open from ``ts``."""
    return state.select(
        "*",
        F.lit(0).alias("from_version"),
        F.lit(None).cast("int").alias("to_version"),
        ts.cast("timestamp").alias("from_ts"),
        F.lit(None).cast("timestamp").alias("to_ts"),
    )


def history_of(snapshots: DataFrame, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The history of all states at once.

    ``snapshots`` holds every state's rows with their ``version``, ``versions`` the
    numbers from 0 without gaps and their ``ts``. Each run of versions in which a key
    keeps equal values, compared NULL-safely, is one row. Equals recording the
    states one after another, with a single shuffle by key.
    """
    values = [c for c in snapshots.columns if c not in (*keys, "version")]
    row, by_key = F.struct(*values), Window.partitionBy(*keys).orderBy("version")
    goes_on = (F.lag("version").over(by_key) == F.col("version") - 1) & F.lag(row).over(by_key).eqNullSafe(row)
    runs = snapshots.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("_run", F.sum("_starts").over(by_key))
    runs = runs.groupBy(*keys, "_run").agg(F.min("version").alias("from_version"), (F.max("version") + 1).alias("to_version"), F.first(row).alias("_row"))
    times = versions.select(F.col("version").cast("int").alias("version"), "ts")
    start, end = (times.select(F.col("version").alias(f"{side}_version"), F.col("ts").alias(f"{side}_ts")) for side in ("from", "to"))
    closed = runs.join(start, "from_version").join(end.withColumn("_ends", F.lit(True)), "to_version", "left")
    to_version = F.when(F.col("_ends"), F.col("to_version")).cast("int").alias("to_version")
    return closed.select(*keys, "_row.*", F.col("from_version").cast("int").alias("from_version"), to_version, "from_ts", "to_ts").select(
        *(c for c in snapshots.columns if c != "version"), *VALIDITY
    )


def version_changes(history: DataFrame, new_state: DataFrame, keys: Sequence[str], version: int, ts: Column) -> DataFrame:
    """The history rows that a new full state, recorded as ``version``, closes or opens.

    Changed and missing rows are closed at this version; changed and new rows are
    opened. Values compare NULL-safely. Keys must be unique in ``new_state``.
    """
    cols = business_columns(history)
    values = [c for c in cols if c not in keys]
    old = history.filter(F.col("to_version").isNull()).select(*keys, F.struct(*values).alias("_old"), "from_version", "from_ts")
    new = new_state.select(*keys, F.struct(*values).alias("_new"))
    changed = old.join(new, list(keys), "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    at, when = F.lit(version).cast("int"), ts.cast("timestamp")
    closed = changed.where("_old IS NOT NULL").select(*keys, "_old.*", "from_version", at.alias("to_version"), "from_ts", when.alias("to_ts"))
    nothing = (F.lit(None).cast("int").alias("to_version"), F.lit(None).cast("timestamp").alias("to_ts"))
    opened = changed.where("_new IS NOT NULL").select(*keys, "_new.*", at.alias("from_version"), nothing[0], when.alias("from_ts"), nothing[1])
    return closed.unionByName(opened).select(*cols, *VALIDITY)


def record_version(history: DataFrame, new_state: DataFrame, keys: Sequence[str], version: int, ts: Column) -> DataFrame:
    """The history after a new full state; unchanged rows stay open."""
    changes = version_changes(history, new_state, keys, version, ts)
    return upsert_all(history, changes, [*keys, "from_version"]).select(*history.columns)


def new_versions_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "version int, ts timestamp, readable boolean")


def add_version(versions: DataFrame, version: int, ts: Column) -> DataFrame:
    row = versions.sparkSession.range(1).select(
        F.lit(version).cast("int").alias("version"), ts.cast("timestamp").alias("ts"), F.lit(True).alias("readable")
    )
    return versions.unionByName(row)


def _readable(versions: DataFrame) -> list:
    return sorted((r.version, r.ts) for r in versions.filter("readable").collect())


def as_of_version(history: DataFrame, versions: DataFrame, v: int) -> DataFrame:
    """The table as it was at version ``v``; an unknown or purged version is an error."""
    if v not in [x for x, _ in _readable(versions)]:
        raise VersionNotReadable(f"version {v} cannot be read")
    valid = (F.col("from_version") <= v) & (F.col("to_version").isNull() | (F.lit(v) < F.col("to_version")))
    return history.filter(valid).select(*business_columns(history))


def version_at(versions: DataFrame, t) -> int:
    """The latest version whose time is at or before ``t`` (a value or a Column)."""
    rows = versions.filter(F.col("ts") <= F.lit(t).cast("timestamp")).collect()
    if not rows:
        raise VersionNotReadable(f"no version at or before {t}")
    latest = max(rows, key=lambda r: r.version)
    if not latest.readable:
        raise VersionNotReadable(f"the state at {t} has been purged")
    return latest.version


def as_of_timestamp(history: DataFrame, versions: DataFrame, t) -> DataFrame:
    """The table as it was at time ``t`` (the latest version at or before it)."""
    return as_of_version(history, versions, version_at(versions, t))


def history_summary(history: DataFrame, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per version: its time and the number of rows inserted, updated and deleted."""
    opened = history.select(*keys, F.col("from_version").alias("version")).withColumn("_o", F.lit(True))
    closed = (
        history.filter(F.col("to_version").isNotNull())
        .select(*keys, F.col("to_version").alias("version"))
        .withColumn("_c", F.lit(True))
    )
    j = opened.join(closed, [*keys, "version"], "full_outer")
    counts = j.groupBy("version").agg(
        F.count_if(F.col("_o").isNotNull() & F.col("_c").isNull()).alias("inserted"),
        F.count_if(F.col("_o").isNotNull() & F.col("_c").isNotNull()).alias("updated"),
        F.count_if(F.col("_o").isNull() & F.col("_c").isNotNull()).alias("deleted"),
    )
    return (
        versions.select("version", "ts")
        .join(counts, "version", "left")
        .select(
            "version",
            "ts",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated", "deleted")],
        )
    )


def purge_history(history: DataFrame, cutoff: Column) -> DataFrame:
    """Erase rows superseded at or before ``cutoff``; current rows are untouched."""
    return history.filter(F.col("to_ts").isNull() | (F.col("to_ts") > cutoff.cast("timestamp")))


def mark_purged(versions: DataFrame, cutoff: Column) -> DataFrame:
    """Versions older than the cutoff can no longer be read."""
    return versions.withColumn("readable", F.col("readable") & (F.col("ts") >= cutoff.cast("timestamp")))

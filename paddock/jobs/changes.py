"""Row-level change jobs: merges, conditional updates and deletes, partition work.

Each stores its table, applies the change as a rewrite of that table, and
returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.common import DEFAULT_DATE, landing, workspace
from paddock.operators.merge import check_unambiguous, update_where, upsert_all, upsert_columns
from paddock.operators.tables import (
    drop_partitions,
    insert_overwrite_partitions,
    partition_column_last,
    partition_values,
    upsert_partitioned,
)
from paddock.operators.keyed import KeyedTable
from paddock.operators.keys import latest_per_key
from paddock.plans.feeds import BUCKET, FEED_SPECS
from paddock.plans.ingest import fact_table, load_feed_history, prepare, read_processed
from paddock.sources.files import remove_tree

MERGE_DEMO_DDL = (
    "driver_id BIGINT, dob DATE, forename STRING, surname STRING, created_date TIMESTAMP, updated_date TIMESTAMP"
)


def _merge_day(table: KeyedTable, day: DataFrame) -> None:
    keys = ["driver_id"]
    target = table.current().join(day.select(*keys), keys, "left_semi")
    check_unambiguous(target, day, keys)
    now = F.current_timestamp()
    merged = upsert_columns(
        target,
        day,
        keys,
        update={
            "dob": F.col("s.dob"),
            "forename": F.col("s.forename"),
            "surname": F.col("s.surname"),
            "updated_date": now,
        },
        insert={
            "driver_id": F.col("s.driver_id"),
            "dob": F.col("s.dob"),
            "forename": F.col("s.forename"),
            "surname": F.col("s.surname"),
            "created_date": now,
        },
    )
    table.append(table.next_label(), merged)


def drivers_three_day_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Three daily column-level merges of drivers 1-20 into an empty typed table.

    Day 1 brings ids 1-10; day 2 ids 6-15 and day 3 ids 1-5 and 16-20, both
    with names upper-cased. Matches update birth date, names and the update
    stamp; new ids are inserted with a create stamp. Each day is one
    statement with one clock value.
    """
    raw = landing(spark, folder).rows("drivers")
    cur = (
        latest_per_key(raw, ["driverId"])
        .filter(F.col("driverId").between(1, 20))
        .select(
            F.col("driverId").alias("driver_id"),
            "dob",
            F.col("name.forename").alias("forename"),
            F.col("name.surname").alias("surname"),
        )
    )
    upper = cur.select("driver_id", "dob", F.upper("forename").alias("forename"), F.upper("surname").alias("surname"))
    days = [
        cur.filter(F.col("driver_id").between(1, 10)),
        upper.filter(F.col("driver_id").between(6, 15)),
        upper.filter(F.col("driver_id").between(1, 5) | F.col("driver_id").between(16, 20)),
    ]
    ws = workspace(spark, "three-day-merge")
    table = KeyedTable(spark, ws.path("drivers_merge"), ("driver_id",), ws.owned)
    table.append(table.next_label(), spark.createDataFrame([], MERGE_DEMO_DDL))
    for day in days:
        _merge_day(table, day)
    return table.current()


def _stored_results(spark: SparkSession, folder: str, label: str):
    ws = workspace(spark, label)
    load_feed_history(spark, landing(spark, folder), ws, "results")
    return ws


def scored_results_update(spark: SparkSession, folder: str, base: int = 11) -> DataFrame:
    """``UPDATE results SET points = base - position WHERE position <= 10``, stored."""
    ws = _stored_results(spark, folder, "results-update")
    table, hit = fact_table(spark, ws, "results"), F.col("position") <= 10
    changed = update_where(table.current().where(hit), hit, {"points": F.lit(base) - F.col("position")})
    table.append(table.next_label(), changed)
    out = read_processed(spark, ws, "results")
    return out.select("result_id", "race_id", "driver_id", "position", "points")


def scored_results_delete(spark: SparkSession, folder: str) -> DataFrame:
    """``DELETE FROM results WHERE position > 10``, stored; NULL positions stay."""
    ws = _stored_results(spark, folder, "results-delete")
    table = fact_table(spark, ws, "results")
    rows = table.current()
    table.append(table.next_label(), rows.limit(0), removed=rows.where(F.col("position") > 10))
    out = read_processed(spark, ws, "results")
    return out.select("result_id", "race_id", "driver_id", "position", "points")


def results_insert_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-only merge of every results delivery in date order, keyed by result id.

    Each result keeps its row from the earliest delivery; later copies and
    corrections are ignored.
    """
    land = landing(spark, folder)
    ws = workspace(spark, "results-insert")
    path = ws.path("results_first_seen")
    spec = FEED_SPECS["results"]
    for d in land.dates():
        rows = land.delivery("results", d)
        if rows is None:
            continue
        src = spec.project(rows).dropDuplicates(["result_id"]).withColumn(BUCKET, spec.bucket())
        src = src.select("result_id", "race_id", "driver_id", "position", "points", "file_date", BUCKET)
        upsert_partitioned(spark, path, src, ["result_id"], BUCKET, key_fixes_partition=False, insert_only=True)
    return spark.read.parquet(path).drop(BUCKET)


def results_partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Processed results kept current by replacing only the partitions each delivery touches.

    They are a managed table; its partitions are overwritten by a positional
    insert, which expects the partition column last.
    """
    land = landing(spark, folder)
    ws = workspace(spark, "results-partitions")
    db = "results_partitions_" + ws.root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{ws.path('catalog')}'")
    table = f"{db}.results"
    for d in land.dates():
        raw = land.delivery("results", d)
        if raw is None:
            continue
        rows = partition_column_last(prepare("results", raw), BUCKET)
        if not spark.catalog.tableExists(table):
            rows.write.partitionBy(BUCKET).saveAsTable(table)
            continue
        current = spark.table(table)
        stored_in = current.join(rows.select("result_id"), "result_id", "left_semi")
        touched = partition_values(rows.select(BUCKET).unionByName(stored_in.select(BUCKET)), BUCKET)
        staging = ws.staging("results")
        upsert_all(current.filter(F.col(BUCKET).isin(touched)), rows, ["result_id"]).write.parquet(staging)
        merged = spark.read.parquet(staging)
        insert_overwrite_partitions(spark, partition_column_last(merged, BUCKET), table)
        drop_partitions(spark, table, BUCKET, sorted(set(touched) - set(partition_values(merged, BUCKET))))
        remove_tree(spark, staging)
    return spark.table(table).select("result_id", "race_id", "driver_id", "position", "points", "file_date")


def results_partition_drop(spark: SparkSession, folder: str, file_date: str = DEFAULT_DATE) -> DataFrame:
    """Remove every stored row of the races a delivery names.

    The processed results are kept as a managed table partitioned by race
    bucket. Buckets left empty are dropped with ``ALTER TABLE ... DROP
    PARTITION``; the others are rewritten without the named races by a
    dynamic partition overwrite.
    """
    land = landing(spark, folder)
    ws = _stored_results(spark, folder, "results-drop")
    db = "results_drop_" + ws.root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{ws.path('catalog')}'")
    table = f"{db}.results"
    stored = read_processed(spark, ws, "results", with_bucket=True)
    partition_column_last(stored, BUCKET).write.partitionBy(BUCKET).saveAsTable(table)

    spec = FEED_SPECS["results"]
    named = land.rows("results").filter(F.col("file_date") == F.lit(file_date))
    named = named.select(F.col("raceId").alias("race_id")).distinct().withColumn(BUCKET, spec.bucket())
    buckets = sorted(r[0] for r in named.select(BUCKET).distinct().collect())
    if buckets:
        current = spark.table(table)
        touched = current.filter(F.col(BUCKET).isin(buckets))
        remaining = touched.join(named.select("race_id"), "race_id", "left_anti").select(*current.columns)
        staging = ws.staging("results_drop")
        remaining.write.parquet(staging)
        remaining = spark.read.parquet(staging)
        left = {r[0] for r in remaining.select(BUCKET).distinct().collect()}
        drop_partitions(spark, table, BUCKET, [b for b in buckets if b not in left])
        if left:
            insert_overwrite_partitions(spark, partition_column_last(remaining, BUCKET), table)
        remove_tree(spark, staging)
    return spark.table(table).select("result_id", "race_id")


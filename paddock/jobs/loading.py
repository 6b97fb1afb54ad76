"""Loading jobs: each feed, all feeds of a date, whole runs and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.common import DEFAULT_DATE, landing, workspace
from paddock.plans import runs
from paddock.plans.feeds import FEED_SPECS
from paddock.plans.ingest import ingest_all, load_feed_history
from paddock.workspace import Workspace


def _feed_job(feed: str):
    def job(spark: SparkSession, folder: str, data_source: str = "") -> DataFrame:
        land = landing(spark, folder)
        ws = workspace(spark, f"ingest-{feed}")
        return load_feed_history(spark, land, ws, feed, data_source=data_source)

    job.__name__ = f"ingest_{feed}"
    job.__doc__ = (
        f"Load every {feed} delivery in date order into the processed {feed} table "
        "and return the table after the last one."
    )
    return job


ingest_circuits = _feed_job("circuits")
ingest_races = _feed_job("races")
ingest_constructors = _feed_job("constructors")
ingest_drivers = _feed_job("drivers")
ingest_results = _feed_job("results")
ingest_pit_stops = _feed_job("pit_stops")
ingest_lap_times = _feed_job("lap_times")
ingest_qualifying = _feed_job("qualifying")


def ingest_all_feeds(spark: SparkSession, folder: str, file_date: str = DEFAULT_DATE) -> DataFrame:
    """Load all eight feeds of ``file_date`` after every earlier delivery.

    One row per feed: raw rows of that date read, and rows the processed
    table holds afterwards.
    """
    land = landing(spark, folder)
    ws = workspace(spark, "ingest-all")
    for d in [d for d in land.dates() if d < file_date]:
        ingest_all(spark, land, ws, d, count=False)
    loads = ingest_all(spark, land, ws, file_date, count=True)
    rows = [
        (r.feed, int(r.rows_read or 0), int(runs.table_rows(spark, ws, r.feed)))
        for r in loads
    ]
    return spark.createDataFrame(rows, "feed string, rows_read bigint, rows_after bigint")


def process_batch(spark: SparkSession, folder: str, file_date: str = DEFAULT_DATE) -> DataFrame:
    """Run ``file_date`` end to end after processing every earlier delivery.

    One row per table of both layers with its row count afterwards.
    """
    land = landing(spark, folder)
    ws = workspace(spark, "batch")
    done: list[str] = []
    for d in [d for d in land.dates() if d < file_date]:
        if runs.process_batch(spark, land, ws, d, done).processed:
            done.append(d)
    runs.process_batch(spark, land, ws, file_date, done)
    rows = [(t, int(runs.table_rows(spark, ws, t))) for t in runs.ALL_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def backfill_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every delivery in date order; table sizes after each one."""
    land = landing(spark, folder)
    ws = workspace(spark, "backfill")
    sizes = runs.backfill(spark, land, ws)
    return spark.createDataFrame(sizes, "file_date string, table_name string, rows bigint")


def _databases(ws: Workspace) -> tuple[str, str]:
    """Names for the workspace's two databases."""
    tag = ws.root.rsplit("-", 1)[-1]
    return f"processed_{tag}", f"presentation_{tag}"


def rebuild_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and recreate both layers, reload every delivery; final table sizes.

    The first delivery is loaded and registered beforehand, so that there are
    layers to rebuild.
    """
    land = landing(spark, folder)
    ws = workspace(spark, "layers")
    databases = _databases(ws)
    for date in land.dates()[:1]:
        runs.process_batch(spark, land, ws, date, databases=databases)
    rows = runs.rebuild_layers(spark, land, ws, *databases)
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def season_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons of the tables split by season after all deliveries, as the catalog lists them."""
    land = landing(spark, folder)
    ws = workspace(spark, "seasons")
    databases = _databases(ws)
    runs.backfill(spark, land, ws, tables=(), feeds=runs.STAGE_FEEDS["standings"], stages=("standings",), databases=databases)
    return runs.season_partitions(spark, databases)


def compact_fact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery of the fact feeds, then compact their tables.

    One row per table with the rows that readers get and the stored data files,
    each before and after.
    """
    land = landing(spark, folder)
    ws = workspace(spark, "compaction")
    feeds = [f for f, spec in FEED_SPECS.items() if spec.is_fact]
    for d in land.dates():
        ingest_all(spark, land, ws, d, count=False, feeds=feeds)
    return spark.createDataFrame(
        runs.compact_facts(spark, ws, feeds), "table_name string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint"
    )

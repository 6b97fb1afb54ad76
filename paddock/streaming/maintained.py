"""Tables maintained from delivery streams.

* processed results and processed lap times, upserted per micro-batch;
* the scored top-ten table, merged per micro-batch;
* season driver standings, recomputed for the seasons a micro-batch touches.

A lap's row depends on its latest delivery alone, so the laps of each micro-batch
are appended to their table, whose readers get the latest. A result also depends on the other results of its
delivery, so those handlers rebuild the race buckets a micro-batch touches from
a raw log (see ``paddock.streaming.deliveries``). Either way the final tables
equal the batch jobs over the same deliveries whatever the micro-batch
boundaries, restarts or repeated deliveries. Dimension snapshots are read from the
landing tables as static inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.operators.keyed import KeyedTable
from paddock.operators.keys import latest_per_key
from paddock.operators.tables import partition_values, race_bucket, read_table, replace_partitions, write_table
from paddock.plans import marts
from paddock.plans.feeds import BUCKET, FEED_SPECS
from paddock.plans.ingest import MOST_BATCHES
from paddock.streaming.deliveries import (
    append_to_log,
    delivery_stream,
    logged_rows,
    rebuild_buckets,
    run_stream,
)
from paddock.workspace import Workspace


def table_path(ws: Workspace, name: str) -> str:
    return f"{ws.root}/streamed/{name}"


def _with_bucket(df: DataFrame, feed: str) -> DataFrame:
    return df.withColumn(BUCKET, race_bucket(F.col("race_id"), FEED_SPECS[feed].bucket_width))


def _results_build(rows: DataFrame) -> DataFrame:
    return _with_bucket(marts.processed_results(rows), "results")


def _lap_times_build(rows: DataFrame) -> DataFrame:
    spec = FEED_SPECS["lap_times"]
    return latest_per_key(spec.project(rows).repartition("race_id"), list(spec.key))


def lap_times_table(spark: SparkSession, ws: Workspace) -> KeyedTable:
    return KeyedTable(spark, table_path(ws, "lap_times"), FEED_SPECS["lap_times"].key, ws.owned, group=("race_id", "driver_id"), version="file_date")


def _results_handler(spark: SparkSession, ws: Workspace, stream: str, table: str, build, after=None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        buckets = append_to_log(spark, ws, stream, batch, batch_id)
        rows = logged_rows(spark, ws, stream, buckets)
        rebuild_buckets(spark, table_path(ws, table), rows, build, buckets)
        if after is not None:
            after(rows)

    return handle


def start_results_upsert(spark: SparkSession, folder: str, ws: Workspace, available_now: bool = True) -> StreamingQuery:
    """Keep the processed results table current from the results landing folder."""
    handler = _results_handler(spark, ws, "results", "results", _results_build)
    return run_stream(delivery_stream(spark, folder, "results"), handler, ws.checkpoint("results"), available_now)


def start_lap_times_upsert(spark: SparkSession, folder: str, ws: Workspace, available_now: bool = True) -> StreamingQuery:
    """Keep the processed lap_times table current; the latest delivery wins per lap.

    A micro-batch that runs again after a failure replaces its own rows.
    """
    table = lap_times_table(spark, ws)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if len(table.batches()) >= MOST_BATCHES:
            table.compact(["race_id"])
        table.append(f"{batch_id:012d}", _lap_times_build(batch))

    return run_stream(delivery_stream(spark, folder, "lap_times"), handle, ws.checkpoint("lap_times"), available_now)


def start_scored_results(
    spark: SparkSession, folder: str, ws: Workspace, dims, available_now: bool = True
) -> StreamingQuery:
    """Maintain the scored top-ten table from the results stream.

    ``dims`` is a landing with the races, drivers and constructors snapshots.
    """

    def build(rows: DataFrame) -> DataFrame:
        scored = marts.scored_from_rows(rows, dims.rows("races"), dims.rows("drivers"), dims.rows("constructors"))
        return _with_bucket(scored, "results")

    handler = _results_handler(spark, ws, "scored", "calculated_race_results", build)
    return run_stream(delivery_stream(spark, folder, "results"), handler, ws.checkpoint("scored"), available_now)


def start_driver_standings(
    spark: SparkSession, folder: str, ws: Workspace, dims, available_now: bool = True
) -> StreamingQuery:
    """Keep season driver standings current from the results stream.

    Each micro-batch upserts the processed results of its race buckets, then
    recomputes race_results and standings only for the seasons of their races
    and replaces those seasons. Snapshots are read anew for every micro-batch.
    """

    def after(rows: DataFrame) -> None:
        races, circuits, drivers, constructors = (
            marts.current_rows(f, dims.rows(f)) for f in ("races", "circuits", "drivers", "constructors")
        )
        race_ids = rows.select(F.col("raceId").alias("race_id")).distinct()
        seasons = partition_values(races.join(race_ids, "race_id", "left_semi"), "race_year")
        if not seasons:
            return
        results = spark.read.parquet(table_path(ws, "standings_results")).drop(BUCKET)
        rr = marts.race_results(results, races.filter(F.col("race_year").isin(seasons)), circuits, drivers, constructors)
        out = marts.driver_standings(rr)
        path = table_path(ws, "driver_standings")
        if read_table(spark, path) is None:
            write_table(out, path, ["race_year"])
        else:
            replace_partitions(out, path, ["race_year"], touched=seasons)

    handler = _results_handler(spark, ws, "standings", "standings_results", _results_build, after)
    return run_stream(delivery_stream(spark, folder, "results"), handler, ws.checkpoint("standings"), available_now)


def read_streamed(spark: SparkSession, ws: Workspace, name: str) -> DataFrame | None:
    if name == "lap_times":
        return lap_times_table(spark, ws).current()
    df = read_table(spark, table_path(ws, name))
    if df is None:
        return None
    return df.drop(BUCKET) if BUCKET in df.columns else df

"""Structured Streaming over landing deliveries.

Deliveries land as Parquet files under a folder per feed,
``<root>/<feed>/file_date=<yyyy-MM-dd>/``. A file stream picks up only new
files; its checkpoint makes a restart resume where it stopped.

Each micro-batch of results is handled in ``foreachBatch`` in two steps:

1. The batch's raw rows are appended to a raw log, partitioned by race
   bucket and micro-batch id. A replayed batch (the sink is at-least-once)
   overwrites its own partitions, so the log never double counts.
2. Every race bucket the batch touches is recomputed from the log: the
   processed table of those buckets is a pure function of all raw rows ever
   seen for them, whatever the micro-batch boundaries, arrival order or
   repeats. The buckets are then replaced with a dynamic partition overwrite.

The state of a stream is thus its checkpoint plus its tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock import schemas
from paddock.operators.tables import partition_values, race_bucket, read_table, replace_partitions, write_table
from paddock.plans.feeds import BUCKET, FEED_SPECS
from paddock.workspace import Workspace

BATCH = "batch_id"


def delivery_stream(spark: SparkSession, folder: str, feed: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of one feed's landing folder, typed by the declared schema."""
    schema = schemas.with_file_date(feed)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def log_path(ws: Workspace, stream: str) -> str:
    """Each stream logs by itself, since batch numbers are its own."""
    return f"{ws.root}/raw_log/{stream}"


def append_to_log(spark: SparkSession, ws: Workspace, stream: str, batch: DataFrame, batch_id: int) -> list[int]:
    """Store a micro-batch of results in the stream's raw log; returns the touched race buckets.

    A result can be sent again under another race. The buckets that held it
    before are touched too.
    """
    rows = batch.withColumn(BUCKET, race_bucket(F.col("raceId"), FEED_SPECS["results"].bucket_width))
    rows = rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    path = log_path(ws, stream)
    replace_partitions(rows, path, [BUCKET, BATCH])
    log = spark.read.parquet(path)
    new = log.filter(F.col(BATCH) == batch_id)
    return partition_values(log.join(new.select("resultId").distinct(), "resultId", "left_semi"), BUCKET)


def logged_rows(spark: SparkSession, ws: Workspace, stream: str, buckets: list[int]) -> DataFrame:
    """All logged rows of the given race buckets, and those that the same results have in other buckets."""
    log = spark.read.parquet(log_path(ws, stream)).drop(BATCH)
    rows = log.filter(F.col(BUCKET).isin(buckets))
    return log.join(rows.select("resultId").distinct(), "resultId", "left_semi")


def rebuild_buckets(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    buckets: list[int],
) -> None:
    """Replace the given buckets of a table with ``build`` over their raw rows."""
    out = build(rows).filter(F.col(BUCKET).isin(buckets))
    if read_table(spark, path) is None:
        write_table(out, path, [BUCKET])
    else:
        replace_partitions(out, path, [BUCKET], touched=buckets)


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` stream with a checkpoint.

    ``available_now`` processes everything that has landed and then stops,
    the way a scheduled run does; otherwise the stream keeps running.
    """
    w = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()

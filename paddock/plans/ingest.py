"""Loading deliveries into the processed layer.

``load_delivery`` is the one loader behind all eight feeds: read the
delivery with the declared schema, rename, de-duplicate within the delivery,
stamp ``data_source``, ``file_date`` and ``ingestion_date``, then either
replace the dimension table or append to the fact table, whose readers get the
latest row of every key (see ``paddock.operators.keyed``). A date with no delivery
changes nothing, and loading any delivery again changes no business column: a
stored row or snapshot never gives way to an older one.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_EXCEPTION, CancelledError, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.keys import duplicate_keys
from paddock.operators.keyed import KeyedTable
from paddock.operators.tables import read_table, write_table
from paddock.plans.feeds import BUCKET, FEED_SPECS, STAMPS, table_columns
from paddock.sources.landing import FEEDS, RawLanding
from paddock.workspace import Workspace

log = logging.getLogger(__name__)

#: A table with so many batches is compacted before it takes another.
MOST_BATCHES = 16
T = TypeVar("T")


@dataclass(frozen=True)
class LoadResult:
    feed: str
    file_date: str
    loaded: bool
    rows_read: int | None = None
    duplicate_cars: int | None = None


def prepare(feed: str, raw: DataFrame, data_source: str = "", clock: Column | None = None) -> DataFrame:
    """Raw rows of one or more deliveries -> processed rows with stamps."""
    spec = FEED_SPECS[feed]
    df = spec.dedupe(spec.project(raw))
    business = [c for c in df.columns if c not in STAMPS]
    df = df.select(
        *business,
        F.lit(data_source).alias("data_source"),
        "file_date",
        (clock if clock is not None else F.current_timestamp()).alias("ingestion_date"),
    )
    if spec.is_fact:
        df = df.withColumn(BUCKET, spec.bucket())
    return df


def table_path(ws: Workspace, feed: str) -> str:
    return f"{ws.processed}/{feed}"


def fact_table(spark: SparkSession, ws: Workspace, feed: str) -> KeyedTable:
    spec = FEED_SPECS[feed]
    return KeyedTable(spark, table_path(ws, feed), spec.key, ws.owned, group=("race_id", "driver_id") if spec.key_fixes_partition else None)


def load_delivery(
    spark: SparkSession,
    landing,
    ws: Workspace,
    feed: str,
    file_date: str,
    data_source: str = "",
    clock: Column | None = None,
    count_read: bool = False,
    audit: bool = True,
) -> LoadResult:
    """Load one delivery of one feed into the processed layer."""
    raw = landing.delivery(feed, file_date)
    if raw is None:
        return LoadResult(feed, file_date, False, 0 if count_read else None)
    rows_read = raw.count() if count_read else None
    spec = FEED_SPECS[feed]
    df = prepare(feed, raw, data_source, clock)
    path = table_path(ws, feed)
    if spec.is_fact:
        table = fact_table(spark, ws, feed)
        if len(table.batches()) >= MOST_BATCHES:
            table.compact(["race_id"])
        table.append(file_date, df.drop(BUCKET))
    elif (stored := read_table(spark, path)) is None or stored.filter(F.col("file_date") > F.lit(file_date)).isEmpty():
        write_table(df, path, [spec.partition_by] if spec.partition_by else [])
    dupes = None
    if audit and feed == "results":
        # A new duplicate can only be a car that this delivery holds.
        cars = ["race_id", "driver_id"]
        delivered = table.current().join(table.batch(file_date).select(*cars), cars, "left_semi")
        dupes = duplicate_keys(delivered, cars).count()
        if dupes:
            log.warning("results after %s hold %d race/driver pairs twice", file_date, dupes)
    return LoadResult(feed, file_date, True, rows_read, dupes)


def read_processed(spark: SparkSession, ws: Workspace, feed: str, with_bucket: bool = False) -> DataFrame | None:
    """A processed table, with the race bucket of facts if asked for."""
    spec = FEED_SPECS[feed]
    df = fact_table(spark, ws, feed).current() if spec.is_fact else read_table(spark, table_path(ws, feed))
    if df is None:
        return None
    df = df.select(*table_columns(feed))
    return df.withColumn(BUCKET, spec.bucket()) if with_bucket and spec.is_fact else df


def load_feed_history(
    spark: SparkSession,
    landing,
    ws: Workspace,
    feed: str,
    dates: list[str] | None = None,
    data_source: str = "",
) -> DataFrame:
    """Load every delivery of one feed in date order; the table after the last."""
    for d in dates if dates is not None else landing.dates():
        load_delivery(spark, landing, ws, feed, d, data_source)
    return read_processed(spark, ws, feed)


def ingest_all(
    spark: SparkSession,
    landing,
    ws: Workspace,
    file_date: str,
    data_source: str = "",
    count: bool = True,
    feeds=FEEDS,
) -> list[LoadResult]:
    """Load all eight feeds (or ``feeds``) of one delivery date in one session.

    The feeds' tables do not depend on each other and load side by side. The
    first that fails stops the others.
    """
    landing.dates()  # looked up once, before the loads share it
    return run_together(
        spark, [partial(load_delivery, spark, landing, ws, feed, file_date, data_source, count_read=count) for feed in feeds]
    )


def run_together(spark: SparkSession, steps: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent steps, each with Spark jobs of its own, at the same time.

    Small deliveries leave most of a cluster idle, and a step's fixed costs
    then overlap with the others'. When one fails, the jobs of the others are
    cancelled, steps that have not begun are dropped, and its error is raised.
    """
    context, group = spark.sparkContext, f"together-{uuid.uuid4().hex}"
    stopped = threading.Event()

    @inheritable_thread_target(spark)
    def grouped(step: Callable[[], T]) -> T:
        if stopped.is_set():
            raise CancelledError
        context.setJobGroup(group, "independent steps")
        return step()

    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        running = [pool.submit(grouped, s) for s in steps]
        _, left = wait(running, return_when=FIRST_EXCEPTION)
        if left:
            stopped.set()
            while left:  # a step may start another job after one was cancelled
                context.cancelJobGroup(group)
                _, left = wait(left, timeout=0.5)
    errors = [e for e in (r.exception() for r in running) if e is not None]
    if errors:
        raise next((e for e in errors if not _cancelled(e)), errors[0])
    return [r.result() for r in running]


def _cancelled(error: BaseException) -> bool:
    return isinstance(error, CancelledError) or "cancel" in str(error).lower()


def load_folders(spark: SparkSession, root: str, ws: Workspace) -> dict[str, DataFrame]:
    """Load all dated folders of raw files under ``root`` in date order; the processed tables by feed."""
    landing = RawLanding(spark, root)
    return {feed: load_feed_history(spark, landing, ws, feed) for feed in FEEDS}


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and delivered column, the rows with a value and the exact number of distinct values."""
    found = None
    for name, table in tables.items():
        columns = [c for c in table.columns if c not in (*STAMPS, "env")]
        cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))).alias("cell")
        profile = table.select(cells).select("cell.*").groupBy("column_name", "value").count()
        profile = profile.groupBy("column_name").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)).alias("filled"), F.count("value").alias("distinct_values"))
        profile = profile.select(F.lit(name).alias("table_name"), "column_name", "filled", "distinct_values")
        found = profile if found is None else found.unionByName(profile)
    return found

"""Weekly delivery windows.

Deliveries are scheduled in 168-hour tumbling windows that start on Sunday
at 22:00 UTC and are labelled by the date of their end. ``F.window`` aligns
windows to the Unix epoch (a Thursday, 00:00 UTC); 1970-01-04 is the first
Sunday, so the offset is 3 days and 22 hours. Window assignment works on the
instant, so it does not depend on the session time zone, and the same
expression serves a batch query or a stream with a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import utc_date_text

WEEK = "168 hours"
SUNDAY_22_UTC = "94 hours"


def weekly_window(ts: Column) -> Column:
    """The 168-hour window holding ``ts``; a start equal to an end falls in the next window."""
    return F.window(ts, WEEK, WEEK, SUNDAY_22_UTC)


def count_per_window(spark: SparkSession, df: DataFrame, ts: str) -> DataFrame:
    """Rows per weekly window that holds at least one, with its label."""
    agg = df.filter(F.col(ts).isNotNull()).groupBy(weekly_window(F.col(ts)).alias("w")).agg(
        F.count(F.lit(1)).alias("races")
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        utc_date_text(spark, F.col("w.end")).alias("label"),
        "races",
    )


def windowed_stream_counts(stream: DataFrame, ts: str, watermark: str = "336 hours") -> DataFrame:
    """The same count over a stream: late rows up to ``watermark`` are still counted."""
    return (
        stream.withWatermark(ts, watermark)
        .groupBy(weekly_window(F.col(ts)).alias("w"))
        .agg(F.count(F.lit(1)).alias("races"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "races")
    )

"""Window job over the delivered races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.common import landing
from paddock.plans import marts
from paddock.streaming.windows import count_per_window


def weekly_delivery_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Races per weekly delivery window, by UTC start time; races without one are left out."""
    races = marts.current_rows("races", landing(spark, folder).rows("races"))
    return count_per_window(spark, races.select(F.col("race_timestamp").alias("start")), "start")

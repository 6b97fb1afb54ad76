"""Scalar column expressions shared by the feeds and the marts.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Timestamps are parsed and printed in UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def full_name(forename: Column, surname: Column) -> Column:
    """``forename surname``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(forename, F.lit(" "), surname)


def utc_timestamp(date: Column, time: Column) -> Column:
    """A date plus an ``HH:mm:ss`` time of day read as a UTC instant.

    NULL, never an error, when the time is NULL or not a valid time of day
    (such as ``TBC``).
    """
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time, F.lit(" UTC"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss z"))


def day_start_utc(day_text: Column) -> Column:
    """Midnight UTC of a ``yyyy-MM-dd`` text, such as a delivery's ``file_date``."""
    return F.try_to_timestamp(F.concat(day_text, F.lit(" 00:00:00 UTC")), F.lit("yyyy-MM-dd HH:mm:ss z"))


def utc_date_text(spark: SparkSession, ts: Column) -> Column:
    """The UTC calendar date of an instant as ``yyyy-MM-dd``."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, zone), "yyyy-MM-dd")


def position_score(position: Column, base: int = 11) -> Column:
    """Era-neutral score of a finishing position: ``base - position``."""
    return F.lit(base) - position


def win_flag(position: Column) -> Column:
    """True for a win; used with ``count_if`` so a driver without wins gets 0."""
    return position == F.lit(1)


def number_or_null(text: Column, type_name: str = "float") -> Column:
    """Text read as a number; NULL when empty or not numeric."""
    return text.try_cast(type_name)


def format_batch_date(spark: SparkSession, ts: Column) -> Column:
    """Label of a delivery from its scheduled time: ``yyyy-MM-dd`` in UTC."""
    return utc_date_text(spark, ts)

"""JSON Lines files read by a declared schema, with the records that do not fit set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.plans.ingest import load_delivery
from paddock.sources.landing import RawLanding
from paddock.workspace import Workspace


def sort_records(lines: DataFrame, schema: str) -> DataFrame:
    """``lines`` (``value``) with ``typed``, the record by ``schema``, and what is wrong with it.

    ``schema`` is text of names and types, as in ``id BIGINT, name STRING``.
    ``complete`` is false if the line is no whole record. ``field`` is the first
    field with a value that does not fit its type, and ``text`` that value. NULL and
    absent fields fit.
    """
    names = T.StructType.fromDDL(schema).names
    texts = ", ".join(f"`{n}` STRING" for n in [*names, "_broken"])
    read = lines.withColumns(
        {"typed": F.from_json("value", schema), "texts": F.from_json("value", texts, {"columnNameOfCorruptRecord": "_broken"})}
    ).withColumn("complete", F.col("texts").isNotNull() & F.col("texts._broken").isNull())
    misfits = (F.when(F.col(f"texts.`{n}`").isNotNull() & F.col(f"typed.`{n}`").isNull(), F.struct(F.lit(n).alias("field"), F.col(f"texts.`{n}`").alias("text"))) for n in names)
    first = F.when(F.col("complete"), F.coalesce(*misfits))
    return read.withColumn("wrong", first).select("value", "typed", "complete", "wrong.field", "wrong.text")


class SortedLanding(RawLanding):
    """Dated raw folders of one JSON Lines feed, of which only fitting records are delivered."""

    def __init__(self, spark: SparkSession, root: str, feed: str, schema: str) -> None:
        super().__init__(spark, root)
        self.feed, self.schema = feed, schema

    def records(self, file_date: str) -> DataFrame:
        return sort_records(self.spark.read.text(self.feed_path(self.feed, file_date)), self.schema).withColumn("file_date", F.lit(file_date))

    def delivery(self, feed: str, file_date: str) -> DataFrame | None:
        if feed != self.feed or file_date not in self.dates():
            return None
        return self.records(file_date).where("complete AND field IS NULL").select("typed.*", "file_date")


def load_with_quarantine(spark: SparkSession, root: str, ws: Workspace, feed: str, schema: str, key: str) -> DataFrame:
    """Load every dated file of ``feed`` under ``root``; the quarantine table of rejected records.

    It has one row per rejected line: its delivery, the record's ``key``, the
    offending field and its text, and the line. A line that is no whole record has
    neither key nor field. Each delivery's part is stored before its load.
    """
    landing, stored = SortedLanding(spark, root, feed, schema), []
    for date in landing.dates():
        rejected = landing.records(date).where("NOT complete OR field IS NOT NULL")
        found = F.when(F.col("complete"), F.col(f"typed.{key}")).alias("record_id")
        stored.append(ws.path(f"quarantine/{feed}/{date}"))
        rejected.select("file_date", found, "field", F.col("text").alias("value"), F.col("value").alias("record")).write.mode("overwrite").parquet(stored[-1])
        load_delivery(spark, landing, ws, feed, date)
    if not stored:
        return spark.createDataFrame([], "file_date string, record_id long, field string, value string, record string")
    return spark.read.parquet(*stored)

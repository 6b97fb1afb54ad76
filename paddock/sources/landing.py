"""Where deliveries land before they are loaded.

A delivery is everything that arrived for one ``file_date``. Two layouts are
supported, both giving the feed's own camelCase columns plus ``file_date``:

* ``TableLanding``: one Parquet table per feed holding every delivery, with a
  ``file_date`` column (``<root>/<feed>.parquet``). Reading one delivery is a
  filter that Parquet row-group statistics push down.
* ``RawLanding``: dated folders of raw files in each feed's native format,
  ``<root>/<yyyy-MM-dd>/<file>``: CSV with a header for circuits and races,
  JSON Lines for constructors, drivers and results, multi-line JSON for
  pit stops, a folder of headerless CSV files for lap times and a folder of
  multi-line JSON files for qualifying. Every file is read with its declared
  schema; a missing date folder means no delivery.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock import schemas
from paddock.sources.files import list_dirs, path_exists

FEEDS = (
    "circuits",
    "races",
    "constructors",
    "drivers",
    "results",
    "pit_stops",
    "lap_times",
    "qualifying",
)


class TableLanding:
    """Deliveries kept as one Parquet table per feed with a ``file_date`` column."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables or {}
        self._dates: dict[str, frozenset[str]] = {}

    def path(self, feed: str) -> str:
        return self.tables.get(feed, f"{self.root}/{feed}.parquet")

    def rows(self, feed: str) -> DataFrame:
        """Every delivered row of a feed, repeats included."""
        return self.spark.read.schema(schemas.with_file_date(feed)).parquet(self.path(feed))

    def upto(self, feed: str, file_date: str) -> DataFrame:
        return self.rows(feed).filter(F.col("file_date") <= F.lit(file_date))

    def feed_dates(self, feed: str) -> frozenset[str]:
        """Delivery dates present in one feed, remembered.

        The dates of all feeds are found in one job over the ``file_date``
        column alone; the result has one row per feed and date.
        """
        if not self._dates:
            present = [f for f in FEEDS if f in self.tables or path_exists(self.spark, self.path(f))]
            self._dates = {f: frozenset() for f in FEEDS}
            if not present:
                return self._dates[feed]
            parts = [self.rows(f).select(F.lit(f).alias("feed"), "file_date").distinct() for f in present]
            both = parts[0]
            for p in parts[1:]:
                both = both.unionByName(p)
            found: dict[str, set[str]] = {f: set() for f in FEEDS}
            for r in both.collect():
                if r.file_date is not None:
                    found[r.feed].add(r.file_date)
            self._dates = {f: frozenset(v) for f, v in found.items()}
        return self._dates.get(feed, frozenset())

    def delivery(self, feed: str, file_date: str) -> DataFrame | None:
        """The rows of one delivery, or None when the date has none."""
        if file_date not in self.feed_dates(feed):
            return None
        return self.rows(feed).filter(F.col("file_date") == F.lit(file_date))

    def dates(self) -> list[str]:
        """All delivery dates, ascending (a handful of values per year)."""
        found: set[str] = set()
        for feed in FEEDS:
            found.update(self.feed_dates(feed))
        return sorted(found)


@dataclass(frozen=True)
class RawFormat:
    """How one feed's raw file is laid out inside a date folder."""

    fmt: str
    name: str
    options: tuple[tuple[str, str], ...] = ()


RAW_FORMATS = {
    "circuits": RawFormat("csv", "circuits.csv", (("header", "true"), ("multiLine", "true"))),
    "races": RawFormat("csv", "races.csv", (("header", "true"), ("multiLine", "true"))),
    "constructors": RawFormat("json", "constructors.json"),
    "drivers": RawFormat("json", "drivers.json"),
    "results": RawFormat("json", "results.json"),
    "pit_stops": RawFormat("json", "pit_stops.json", (("multiLine", "true"),)),
    "lap_times": RawFormat("csv", "lap_times"),
    "qualifying": RawFormat("json", "qualifying", (("multiLine", "true"),)),
}


#: Stands for empty text while a CSV file is read, which else reads it as NULL.
_EMPTY = "\x01"


def read_raw(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Read a feed's raw file(s) at ``path`` with the declared schema.

    In CSV, quoted empty text is empty text and a field without anything is NULL.
    """
    spec = RAW_FORMATS[feed]
    reader = spark.read.schema(schemas.RAW_SCHEMAS[feed])
    for k, v in spec.options:
        reader = reader.option(k, v)
    if spec.fmt != "csv":
        return reader.format(spec.fmt).load(path)
    rows = reader.option("emptyValue", _EMPTY).csv(path)
    texts = [f.name for f in schemas.RAW_SCHEMAS[feed].fields if isinstance(f.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


class RawLanding:
    """Dated folders of raw files: ``<root>/<file_date>/<feed file>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def feed_path(self, feed: str, file_date: str) -> str:
        return f"{self.root}/{file_date}/{RAW_FORMATS[feed].name}"

    def delivery(self, feed: str, file_date: str) -> DataFrame | None:
        """One delivery of a feed; None when its folder or file is absent."""
        path = self.feed_path(feed, file_date)
        if not path_exists(self.spark, path):
            return None
        return read_raw(self.spark, feed, path).withColumn("file_date", F.lit(file_date))

    def dates(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.root) if len(d) == 10 and d[4] == "-"]

    def rows(self, feed: str) -> DataFrame:
        """Every delivery of a feed; ``file_date`` comes from the folder name."""
        frames = [self.delivery(feed, d) for d in self.dates()]
        frames = [f for f in frames if f is not None]
        if not frames:
            return self.spark.createDataFrame([], schemas.with_file_date(feed))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def upto(self, feed: str, file_date: str) -> DataFrame:
        return self.rows(feed).filter(F.col("file_date") <= F.lit(file_date))

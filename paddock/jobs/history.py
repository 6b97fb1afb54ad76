"""Drivers history jobs: every drivers snapshot recorded as a version.

Version ``i`` is the ``i``-th drivers delivery in date order, stamped with
midnight UTC of its ``file_date``. All versions are recorded in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import day_start_utc
from paddock.jobs.common import landing, workspace
from paddock.operators import history as H
from paddock.operators.keyed import KeyedTable
from paddock.operators.keys import latest_per_key
from paddock.operators.merge import insert_missing
from paddock.plans.feeds import BUSINESS_COLUMNS, FEED_SPECS

KEYS = ["driver_id"]
COLUMNS = BUSINESS_COLUMNS["drivers"]


def _snapshots(spark: SparkSession, folder: str):
    raw = landing(spark, folder).rows("drivers")
    spec = FEED_SPECS["drivers"]
    rows = spec.dedupe(spec.project(raw))
    dates = sorted(r[0] for r in raw.select("file_date").distinct().collect())
    return rows, dates


class StoredHistory:
    """A history table and its versions table kept in a workspace.

    Recording a version appends the rows that it changes; see ``paddock.operators.keyed``.
    """

    def __init__(self, spark: SparkSession, ws, name: str = "drivers_history"):
        self.spark = spark
        self._rows = KeyedTable(spark, ws.path(name), (*KEYS, "from_version"), ws.owned)
        self._versions = KeyedTable(spark, ws.path(f"{name}_versions"), ("version",), ws.owned)

    def rows(self) -> DataFrame:
        return self._rows.current()

    def versions(self) -> DataFrame:
        return self._versions.current()

    def store(self, rows: DataFrame, versions: DataFrame) -> None:
        self._rows.append(self._rows.next_label(), rows)
        self._versions.append(self._versions.next_label(), versions)

    def record(self, state: DataFrame, ts) -> int:
        v = int(self.versions().agg(F.max("version")).collect()[0][0]) + 1
        self.store(H.version_changes(self.rows(), state, KEYS, v, ts), H.add_version(H.new_versions_table(self.spark), v, ts))
        return v

    def purge(self, cutoff) -> None:
        """Versions become unreadable before rows go, so that no read meets half a state."""
        self._versions.append(self._versions.next_label(), H.mark_purged(self.versions(), cutoff))
        rows = self.rows()
        old = rows.join(H.purge_history(rows, cutoff), [*KEYS, "from_version"], "left_anti")
        self._rows.append(self._rows.next_label(), rows.limit(0), removed=old)
        self._rows.compact()


def _recorded(spark: SparkSession, folder: str, label: str) -> StoredHistory:
    rows, dates = _snapshots(spark, folder)
    versions = spark.createDataFrame(list(enumerate(dates)), "version int, file_date string")
    states = rows.join(versions, "file_date").select(*COLUMNS, "version")
    versions = versions.select("version", day_start_utc(F.col("file_date")).cast("timestamp").alias("ts"), F.lit(True).alias("readable"))
    hist = StoredHistory(spark, workspace(spark, label))
    hist.store(H.history_of(states, versions, KEYS), versions)
    return hist


def drivers_history_start(spark: SparkSession, folder: str, ts: str = "2021-04-18 00:00:00") -> DataFrame:
    """Current drivers adopted as version 0, valid from ``ts`` (UTC), of a stored history table."""
    raw = landing(spark, folder).rows("drivers")
    current = latest_per_key(FEED_SPECS["drivers"].project(raw), KEYS).select(*COLUMNS)
    hist = StoredHistory(spark, workspace(spark, "history-start"))
    start = F.to_timestamp(F.lit(ts + " UTC"), "yyyy-MM-dd HH:mm:ss z")
    hist.store(H.start_history(current, start), H.add_version(H.new_versions_table(spark), 0, start))
    return hist.rows()


def drivers_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every drivers snapshot applied in order to a stored history table."""
    return _recorded(spark, folder, "history").rows()


def drivers_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per version: time and drivers inserted, updated and deleted."""
    hist = _recorded(spark, folder, "history-summary")
    return H.history_summary(hist.rows(), hist.versions(), KEYS)


def drivers_as_of_version(spark: SparkSession, folder: str, v: int = 1) -> DataFrame:
    """The drivers table as it was at version ``v``."""
    hist = _recorded(spark, folder, "history-version")
    return H.as_of_version(hist.rows(), hist.versions(), v)


def drivers_as_of_time(spark: SparkSession, folder: str, t: str = "2021-04-01 00:00:00") -> DataFrame:
    """The drivers table as it was at time ``t``, given as ``yyyy-MM-dd HH:mm:ss`` UTC."""
    hist = _recorded(spark, folder, "history-time")
    when = F.try_to_timestamp(F.lit(t + " UTC"), F.lit("yyyy-MM-dd HH:mm:ss z"))
    return H.as_of_timestamp(hist.rows(), hist.versions(), when)


def drivers_restore_deleted(spark: SparkSession, folder: str, v: int = 1) -> DataFrame:
    """Bring back drivers deleted since version ``v``, keeping later edits of the others.

    The restored state is recorded as a new version.
    """
    hist = _recorded(spark, folder, "history-restore")
    versions = hist.versions()
    last = int(versions.agg(F.max("version")).collect()[0][0])
    current = H.as_of_version(hist.rows(), versions, last)
    earlier = H.as_of_version(hist.rows(), versions, v)
    restored = insert_missing(current, earlier, KEYS)
    new_v = hist.record(restored, F.current_timestamp())
    return H.as_of_version(hist.rows(), hist.versions(), new_v)


def drivers_history_purge(spark: SparkSession, folder: str, cutoff: str | None = None) -> DataFrame:
    """Purge rows superseded up to ``cutoff`` (UTC), by default the last version's time."""
    hist = _recorded(spark, folder, "history-purge")
    if cutoff is None:
        until = F.lit(hist.versions().agg(F.max("ts")).collect()[0][0])
    else:
        until = F.to_timestamp(F.lit(cutoff + " UTC"), "yyyy-MM-dd HH:mm:ss z")
    hist.purge(until)
    return hist.rows().select(*COLUMNS, "from_version", "to_version")

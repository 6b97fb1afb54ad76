"""Delivery runs: load one delivery end to end, replay history, rebuild layers.

``process_batch`` loads the eight feeds of one delivery, then brings the
presentation tables up to date with work that follows what changed:

* ``race_results``: the rows of delivered results, and of results whose race,
  circuit, driver or team has changed in the new snapshot, are computed anew. Those
  that differ from the stored rows are appended; see ``paddock.operators.keyed``.
* Both standings tables: the points and wins of each changed result are taken
  off where the old row counted and added where the new one does, so a result that
  moves to another season or name leaves its old one. Only seasons with such a
  change are ranked and written again.
* ``calculated_race_results`` merges the delivery's top-ten finishes by
  (race, driver): matched rows update position, points, score and the update
  stamp; new keys are inserted with a create stamp; keys of the delivery
  that no longer qualify are removed. The merge fails, changing nothing, if
  one target row would match two source rows.

A date with no delivery changes nothing. Each stage writes its table before
the next reads it, so the lineage never spans more than one delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.keyed import REMOVED, KeyedTable
from paddock.operators.merge import check_unambiguous, upsert_columns
from paddock.operators.tables import (
    partition_values,
    read_table,
    replace_partitions,
    write_table,
)
from paddock.plans import marts
from paddock.plans.feeds import FEED_SPECS, table_columns
from paddock.plans.ingest import MOST_BATCHES, LoadResult, fact_table, ingest_all, read_processed, run_together, table_path
from paddock.sources.files import remove_tree
from paddock.sources.landing import FEEDS
from paddock.workspace import Workspace

PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")
ALL_TABLES = FEEDS + PRESENTATION_TABLES

# Dimension columns that race_results shows; a change in any of them changes
# the rows of the seasons that reference the key.
_WATCHED = {
    "races": ["race_year", "name", "race_timestamp", "circuit_id"],
    "circuits": ["location"],
    "drivers": ["name", "number", "nationality"],
    "constructors": ["name"],
}


@dataclass
class BatchReport:
    file_date: str
    processed: bool
    loads: list[LoadResult] = field(default_factory=list)
    seasons: list[int] = field(default_factory=list)


#: Presentation tables whose changes are appended, with their keys.
_KEYED = {"race_results": ("result_id",), "calculated_race_results": ("race_id", "driver_id")}


def presentation_path(ws: Workspace, table: str) -> str:
    return f"{ws.presentation}/{table}"


def presentation_table(spark: SparkSession, ws: Workspace, table: str) -> KeyedTable:
    return KeyedTable(spark, presentation_path(ws, table), _KEYED[table], ws.owned)


_COLUMNS = {
    "race_results": marts.RACE_RESULTS_COLUMNS,
    "driver_standings": ["race_year", *marts.DRIVER, "total_points", "wins", "rank"],
    "constructor_standings": ["race_year", *marts.TEAM, "total_points", "wins", "rank"],
    "calculated_race_results": marts.SCORED_COLUMNS,
}


def read_presentation(spark: SparkSession, ws: Workspace, table: str) -> DataFrame | None:
    """A presentation table without what is stored only to keep it current."""
    df = presentation_table(spark, ws, table).current() if table in _KEYED else read_table(spark, presentation_path(ws, table))
    return None if df is None else df.select(*_COLUMNS[table])


def table_rows(spark: SparkSession, ws: Workspace, table: str) -> int:
    if table in FEEDS:
        df = read_processed(spark, ws, table)
    else:
        df = read_presentation(spark, ws, table)
    return 0 if df is None else df.count()


# ---------------------------------------------------------------- seasons


def _changed_keys(prev: DataFrame, cur: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Keys added, removed or changed (NULL-safe) between two current states."""
    p = prev.select(key, F.struct(*cols).alias("_old"))
    c = cur.select(key, F.struct(*cols).alias("_new"))
    j = p.join(c, key, "full_outer")
    return j.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(key)


def _stored(ws: Workspace, name: str, rows: DataFrame) -> DataFrame:
    """``rows``, written first. Spark then knows how few they are, and sends them to large tables instead of moving those."""
    path = ws.staging(name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _touched_results(ws: Workspace, results: DataFrame, delivered: DataFrame, old: dict, new: dict) -> DataFrame:
    """Current results that were delivered, or of which a dimension row changed, in one pass over them."""
    changed = {f: _changed_keys(old[f], new[f], FEED_SPECS[f].key[0], cols) for f, cols in _WATCHED.items()}
    races = new["races"].join(changed["circuits"], "circuit_id", "left_semi").select("race_id").union(changed["races"])
    marks = {"result_id": delivered, "race_id": races, "driver_id": changed["drivers"], "constructor_id": changed["constructors"]}
    found = _stored(ws, "changed", reduce(DataFrame.union, (keys.select(F.lit(key).alias("key"), F.col(key).alias("id")).distinct() for key, keys in marks.items())))
    for key in marks:
        results = results.join(found.where(F.col("key") == key).select(F.col("id").alias(key), F.lit(True).alias(f"_{key}")), key, "left")
    touched = results.where(F.coalesce(*(F.col(f"_{key}") for key in marks), F.lit(False))).drop(*(f"_{key}" for key in marks))
    return _stored(ws, "touched", touched)


def update_race_results(
    spark: SparkSession, landing, ws: Workspace, file_date: str, previous: str | None, clock: Column, as_of: str | None = None
) -> DataFrame:
    """Store the rows of race_results that a delivery changes, and return them.

    The result has ``before`` and ``after``, each NULL where there is no such row.
    Snapshots count up to ``as_of``, by default ``file_date``.
    """
    results, stored = fact_table(spark, ws, "results"), _with_room(presentation_table(spark, ws, "race_results"))
    dims = {f: marts.current_rows(f, landing.upto(f, as_of or file_date)) for f in _WATCHED}
    touched, before = results.current(), stored.current()
    if before is not None and previous is not None:
        old = {f: marts.current_rows(f, landing.upto(f, previous)) for f in _WATCHED}
        touched = _touched_results(ws, touched, results.batch(file_date), old, dims)
    after = marts.race_results(touched, dims["races"], dims["circuits"], dims["drivers"], dims["constructors"], clock, ["result_id"])
    label = stored.next_label()
    if before is None:
        stored.append(label, after)
        rows = stored.batch(label).select("result_id", F.struct(*after.columns).alias("after"))
        return rows.withColumn("before", F.lit(None).cast(rows.schema["after"].dataType))
    rows = after.select("result_id", F.struct(*after.columns).alias("after"))
    before = before.join(touched.select("result_id"), "result_id", "left_semi")
    before = before.select("result_id", F.struct(*after.columns).alias("before"))
    values = [c for c in after.columns if c != "created_date"]
    same = F.struct(*(F.col(f"before.{c}") for c in values)).eqNullSafe(F.struct(*(F.col(f"after.{c}") for c in values)))
    changes = rows.join(before, "result_id", "full_outer").where(F.col("before").isNull() | F.col("after").isNull() | ~same)
    changes = _stored(ws, "race_results", changes)
    stored.append(label, changes.where("after IS NOT NULL").select("after.*"), changes.where("after IS NULL").select("before.*"))
    return changes


def _with_room(table: KeyedTable) -> KeyedTable:
    """The table, compacted if it has too many batches to take another."""
    if len(table.batches()) >= MOST_BATCHES:
        table.compact()
    return table


def update_standings(spark: SparkSession, ws: Workspace, changes: DataFrame) -> list[int]:
    """Carry changed race results over into both standings tables; the seasons that they touch."""
    sides = [changes.where(f"{side} IS NOT NULL").select(f"{side}.*", F.lit(w).alias("weight")) for side, w in (("before", -1), ("after", 1))]
    counted = sides[0].unionByName(sides[1])
    seasons = sorted(partition_values(counted, "race_year"))

    def update(name: str, entity: list[str]) -> None:
        path, keys = presentation_path(ws, name), ["race_year", *entity]
        totals = marts.season_totals(counted, entity, F.col("weight"))
        stored = read_table(spark, path)
        if stored is not None:
            sums = [F.sum(c).alias(c) for c in ("total_points", "wins", "results")]
            totals = stored.where(F.col("race_year").isin(seasons)).select(*totals.columns).unionByName(totals).groupBy(*keys).agg(*sums)
        standings = marts.rank_season(totals.where("results > 0"))
        if stored is None:
            write_table(standings, path, ["race_year"])
        else:
            replace_partitions(standings, path, ["race_year"], cluster=True, touched=seasons)

    if seasons:
        run_together(spark, [partial(update, "driver_standings", marts.DRIVER), partial(update, "constructor_standings", marts.TEAM)])
    return seasons


def merge_scored(spark: SparkSession, ws: Workspace, file_date: str, clock: Column) -> None:
    """Merge one delivery into calculated_race_results (see module notes)."""
    table = _with_room(presentation_table(spark, ws, "calculated_race_results"))
    target = table.current()
    results = fact_table(spark, ws, "results")
    delivery = results.current().where(F.col("file_date") == F.lit(file_date))
    if target is None:
        target = spark.createDataFrame([], marts.SCORED_DDL).where("false")
    else:
        delivery = _stored(ws, "delivered", delivery)
    src = marts.scored_rows(
        delivery,
        read_processed(spark, ws, "races"),
        read_processed(spark, ws, "drivers"),
        read_processed(spark, ws, "constructors"),
    )
    keys = ["race_id", "driver_id"]
    target = target.join(delivery.select(*keys), keys, "left_semi").select(*marts.SCORED_COLUMNS)
    check_unambiguous(target, src, keys)
    inserted = [c for c in marts.SCORED_COLUMNS if c not in ("created_date", "updated_date")]
    updated = ("position", "points", "calculated_points")
    merged = upsert_columns(
        target.withColumn(REMOVED, F.lit(True)),
        src,
        keys,
        update={c: F.col(f"s.{c}") for c in updated} | {"updated_date": clock, REMOVED: F.lit(False)},
        insert={c: F.col(f"s.{c}") for c in inserted} | {"created_date": clock, REMOVED: F.lit(False)},
    )
    table.append(table.next_label(), merged)


# ---------------------------------------------------------------- runs


STAGES = ("race_results", "standings", "scored")
STAGE_FEEDS = {
    "race_results": ("results", "races", "circuits", "drivers", "constructors"),
    "standings": ("results", "races", "circuits", "drivers", "constructors"),
    "scored": ("results", "races", "drivers", "constructors"),
}


def process_batch(
    spark: SparkSession,
    landing,
    ws: Workspace,
    file_date: str,
    loaded_before: Sequence[str] = (),
    data_source: str = "",
    clock: Column | None = None,
    feeds: Sequence[str] = FEEDS,
    stages: Sequence[str] = STAGES,
    databases: tuple[str, str] | None = None,
) -> BatchReport:
    """Load one delivery's feeds, then update the presentation tables.

    ``loaded_before`` lists the deliveries already processed into ``ws``.
    Loads come before transforms, and a failure stops the run.
    One of them, or a delivery older than they are, can be processed again:
    newer rows and snapshots stay in force. ``feeds`` and ``stages`` narrow a
    run to the tables one job needs. With ``databases``, names of one for each
    layer, every stored table is registered there.
    """
    if not any(landing.delivery(f, file_date) is not None for f in feeds):
        return BatchReport(file_date, False)
    now = clock if clock is not None else F.current_timestamp()
    loads = ingest_all(spark, landing, ws, file_date, data_source, count=False, feeds=feeds)
    seasons: list[int] = []

    def by_season() -> None:
        latest = max(loaded_before, default=None)
        as_of = max(file_date, latest or file_date)
        changes = update_race_results(spark, landing, ws, file_date, latest, now, as_of)
        seasons.extend(update_standings(spark, ws, changes) if "standings" in stages else sorted(partition_values(changes.select("after.race_year"), "race_year")))

    steps = [by_season] if {"race_results", "standings"} & set(stages) else []
    if "scored" in stages:
        steps.append(partial(merge_scored, spark, ws, file_date, now))
    run_together(spark, steps)
    if databases:
        register_layers(spark, ws, *databases)
    return BatchReport(file_date, True, loads, seasons)


def backfill(
    spark: SparkSession,
    landing,
    ws: Workspace,
    dates: Sequence[str] | None = None,
    data_source: str = "",
    tables: Sequence[str] = ("results", "race_results", "driver_standings", "constructor_standings", "calculated_race_results"),
    feeds: Sequence[str] = FEEDS,
    stages: Sequence[str] = STAGES,
    databases: tuple[str, str] | None = None,
) -> list[tuple[str, str, int]]:
    """Replay deliveries strictly in date order; table sizes after each one."""
    done: list[str] = []
    sizes = []
    for d in sorted(dates if dates is not None else landing.dates()):
        rep = process_batch(spark, landing, ws, d, done, data_source, feeds=feeds, stages=stages, databases=databases)
        if rep.processed:
            done.append(d)
        for t in tables:
            sizes.append((d, t, table_rows(spark, ws, t)))
    return sizes


def compact_facts(spark: SparkSession, ws: Workspace, feeds: Sequence[str]) -> list[tuple[str, int, int, int, int]]:
    """Compact fact tables side by side; per table its rows and data files before and after."""

    def compact(feed: str) -> tuple[str, int, int, int, int]:
        table = fact_table(spark, ws, feed)
        rows, files = table_rows(spark, ws, feed), table.data_files()
        table.compact(["race_id"])
        return feed, rows, table_rows(spark, ws, feed), files, table.data_files()

    return run_together(spark, [partial(compact, feed) for feed in feeds])


def register_layers(spark: SparkSession, ws: Workspace, processed_db: str, presentation_db: str) -> None:
    """Create the two databases at the layer folders and name every stored table."""
    for db, loc in ((processed_db, ws.processed), (presentation_db, ws.presentation)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{loc}'")
    layers = ((processed_db, FEEDS), (presentation_db, PRESENTATION_TABLES))
    for db, names in layers:
        for name in names:
            keyed, columns = None, table_columns(name) if name in FEEDS else _COLUMNS[name]
            if name in _KEYED:
                keyed, partitioned = presentation_table(spark, ws, name), False
            elif name in FEEDS and FEED_SPECS[name].is_fact:
                keyed, partitioned = fact_table(spark, ws, name), False
            else:
                path = table_path(ws, name) if name in FEEDS else presentation_path(ws, name)
                partitioned = name not in FEEDS or FEED_SPECS[name].partition_by is not None
            if keyed is not None:
                if keyed.batches():
                    spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {keyed.select_statement(columns)}")
            elif read_table(spark, path) is not None:
                spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} USING parquet LOCATION '{path}'")
                if partitioned:
                    spark.catalog.recoverPartitions(f"{db}.{name}")


def rebuild_layers(
    spark: SparkSession,
    landing,
    ws: Workspace,
    processed_db: str,
    presentation_db: str,
    dates: Sequence[str] | None = None,
) -> list[tuple[str, int]]:
    """Drop both layers with their data, recreate them empty and reload everything.

    Only a workspace made by this process (``Workspace.create``) is cleared.
    """
    if not ws.owned:
        raise PermissionError("rebuild_layers clears only a workspace created in this run")
    for db, folder in ((processed_db, ws.processed), (presentation_db, ws.presentation)):
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
        remove_tree(spark, folder)
        spark.sql(f"CREATE DATABASE {db} LOCATION '{folder}'")
    backfill(spark, landing, ws, dates, tables=(), databases=(processed_db, presentation_db))
    return [(t, table_rows(spark, ws, t)) for t in ALL_TABLES]


def season_partitions(spark: SparkSession, databases: tuple[str, str]) -> DataFrame:
    """Partitions, by the catalog, of the registered tables split by season, with their rows.

    A season that a later delivery left without rows is not listed.
    """
    processed, presentation = databases
    found = None
    for table, name in (("races", processed), ("driver_standings", presentation), ("constructor_standings", presentation)):
        listed = spark.sql(f"SHOW PARTITIONS {name}.{table}").select(F.split_part("partition", F.lit("="), F.lit(2)).try_cast("int").alias("race_year"))
        rows = spark.table(f"{name}.{table}").groupBy(F.col("race_year").cast("int").alias("race_year")).agg(F.count("*").alias("rows"))
        part = listed.join(rows, "race_year").select(F.lit(table).alias("table_name"), "race_year", "rows")
        found = part if found is None else found.unionByName(part)
    return found

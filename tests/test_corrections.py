"""Stored tables after corrections: moved races and results, repeated deliveries, rebuilds."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from paddock import schemas, workspace
from paddock.jobs import changes, history
from paddock.plans import marts, runs
from paddock.plans.ingest import load_delivery, read_processed
from paddock.sources.files import path_exists
from paddock.sources.landing import FEEDS, TableLanding
from paddock.streaming import maintained
from paddock.workspace import Workspace

FIRST, SECOND = "2021-03-21", "2021-03-28"


def _race(race_id, year, file_date):
    return {"raceId": race_id, "year": year, "round": 1, "circuitId": 1, "name": f"Race {race_id}", "date": date(year, 5, 1), "url": "u", "file_date": file_date}


def _result(result_id, race_id, driver_id, position, points, file_date):
    return {
        "resultId": result_id, "raceId": race_id, "driverId": driver_id, "constructorId": 1, "grid": 1, "position": position,
        "positionText": str(position), "positionOrder": position, "points": float(points), "laps": 50, "statusId": 1, "file_date": file_date,
    }


@pytest.fixture(scope="module")
def land(spark):
    """Two deliveries, made up for the test, of a few races in three partitions.

    The second moves race 5 to another season, which leaves 2019 without races,
    and sends result 3 again under another race, which leaves its old race's
    partition without results.
    """
    both = (FIRST, SECOND)
    rows = {feed: [] for feed in FEEDS}
    rows["races"] = [_race(5, 2019, FIRST), _race(5, 2020, SECOND)] + [_race(r, 2020, d) for r in (15_000, 25_000) for d in both]
    rows["circuits"] = [{"circuitId": 1, "circuitRef": "one", "name": "One", "location": "Town", "url": "u", "file_date": d} for d in both]
    rows["constructors"] = [{"constructorId": 1, "constructorRef": "team_one", "name": "Team" if d == FIRST else "New Team", "nationality": "Dutch", "url": "u", "file_date": d} for d in both]
    rows["drivers"] = [{"driverId": k, "driverRef": f"d{k}", "name": ("A", f"B{k}"), "nationality": "Dutch", "url": "u", "file_date": d} for k in (1, 2) for d in both]
    rows["results"] = [
        _result(1, 5, 1, 1, 25, FIRST), _result(2, 5, 2, 2, 18, FIRST), _result(3, 15_000, 1, 1, 25, FIRST),
        _result(2, 5, 2, 12, 0, SECOND), _result(3, 25_000, 1, 3, 15, SECOND),
    ]
    rows["lap_times"] = [{"raceId": 5, "driverId": 1, "lap": 1, "milliseconds": ms, "file_date": d} for ms, d in ((90_000, FIRST), (80_000, SECOND))]
    folder = tempfile.mkdtemp(prefix="landing-")
    for feed, own in rows.items():
        schema = schemas.with_file_date(feed)
        full = [tuple(r.get(c) for c in schema.names) for r in own]
        spark.createDataFrame(full, schema).write.parquet(os.path.join(folder, f"{feed}.parquet"))
    return TableLanding(spark, folder)


def _rows(df):
    return sorted(map(str, df.drop("ingestion_date", "created_date", "updated_date").collect()))


def _state(spark, ws):
    stored = {t: read_processed(spark, ws, t) if t in FEEDS else runs.read_presentation(spark, ws, t) for t in runs.ALL_TABLES}
    return {t: None if df is None else _rows(df) for t, df in stored.items()}


def test_layers_follow_corrections_and_survive_repeats_and_rebuilds(spark, land):
    ws = Workspace.create(spark, "test-corrections")
    tag = ws.root.rsplit("-", 1)[-1]
    databases = (f"test_processed_{tag}", f"test_presentation_{tag}")
    runs.backfill(spark, land, ws, tables=(), databases=databases)
    state = _state(spark, ws)

    race_results = marts.race_results_from_landing(land)
    for table, expected in (("driver_standings", marts.driver_standings(race_results)), ("constructor_standings", marts.constructor_standings(race_results))):
        assert _rows(runs.read_presentation(spark, ws, table).select(*expected.columns)) == _rows(expected)
        assert {r[0] for r in runs.read_presentation(spark, ws, table).select("race_year").collect()} == {2020}
    assert sorted(tuple(r) for r in read_processed(spark, ws, "results").select("result_id", "race_id").collect()) == [(1, 5), (2, 5), (3, 25_000)]
    listed = {(r.table_name, r.race_year): r.rows for r in runs.season_partitions(spark, databases).collect()}
    assert listed == {("races", 2020): 3, ("driver_standings", 2020): 2, ("constructor_standings", 2020): 1}

    runs.process_batch(spark, land, ws, FIRST, [FIRST, SECOND])
    assert _state(spark, ws) == state

    spark.sql(f"CREATE TABLE {databases[0]}.left_over USING parquet AS SELECT 1 AS x")
    sizes = dict(runs.rebuild_layers(spark, land, ws, *databases))
    assert not spark.catalog.tableExists(f"{databases[0]}.left_over")
    assert _state(spark, ws) == state and sizes["results"] == spark.table(f"{databases[0]}.results").count() == 3


def test_loaded_columns_and_stamps(spark, land):
    ws = Workspace.create(spark, "test-columns")
    for feed in ("circuits", "constructors"):
        load_delivery(spark, land, ws, feed, SECOND, data_source="feed x")
        load_delivery(spark, land, ws, feed, FIRST, data_source="feed x")
    circuit, team = (read_processed(spark, ws, f).first().asDict() for f in ("circuits", "constructors"))
    assert circuit.pop("ingestion_date") and team.pop("ingestion_date")
    stamps = {"data_source": "feed x", "file_date": SECOND}
    assert team == {"constructor_id": 1, "constructor_ref": "team_one", "name": "New Team", "nationality": "Dutch"} | stamps
    assert circuit == {
        "circuit_id": 1, "circuit_ref": "one", "name": "One", "location": "Town", "country": None, "latitude": None, "longitude": None, "altitude": None, "env": "Production",
    } | stamps


def test_two_streams_over_one_feed_follow_moved_results(spark, land):
    ws = Workspace.create(spark, "test-streams")
    root = ws.path("landing/results")
    for d in (FIRST, SECOND):
        land.delivery("results", d).drop("file_date").write.parquet(f"{root}/file_date={d}")
        maintained.start_results_upsert(spark, root, ws).awaitTermination()
        maintained.start_driver_standings(spark, root, ws, land).awaitTermination()
    results = marts.processed_results(land.rows("results"))
    assert _rows(maintained.read_streamed(spark, ws, "results").select(*results.columns)) == _rows(results)
    standings = marts.driver_standings(marts.race_results_from_landing(land))
    assert _rows(maintained.read_streamed(spark, ws, "driver_standings").select(*standings.columns)) == _rows(standings)


def test_history_starts_at_a_time_of_day(spark, land):
    rows = history.drivers_history_start(spark, land.root, ts="2021-04-18 10:30:00")
    assert {str(r[0]) for r in rows.select(F.date_format("from_ts", "yyyy-MM-dd HH:mm:ss")).collect()} == {"2021-04-18 10:30:00"}
    cut = history.drivers_history_purge(spark, land.root, cutoff="2021-03-01 00:00:00")
    assert cut.count() == history.drivers_history_purge(spark, land.root).count() == 2


def test_workspaces_of_this_process_can_be_removed(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_made", [])
    ws = Workspace.create(spark, "test-remove")
    tag = ws.root.rsplit("-", 1)[-1]
    spark.range(3).write.parquet(ws.path("kept"))
    spark.sql(f"CREATE DATABASE test_{tag} LOCATION '{ws.path('catalog')}'")
    assert workspace.remove_workspaces(spark) == 1
    assert not path_exists(spark, ws.root) and not spark.catalog.databaseExists(f"test_{tag}")


def test_positional_overwrite_drops_a_partition_left_empty(spark, land):
    rows = changes.results_partition_overwrite(spark, land.root)
    assert sorted((r.result_id, r.race_id) for r in rows.collect()) == [(1, 5), (2, 5), (3, 25_000)]

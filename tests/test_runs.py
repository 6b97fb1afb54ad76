"""Delivery runs: incremental loads equal a full rebuild, repeats are harmless."""

import os
import tempfile

from pyspark.sql import functions as F

from paddock.operators.keys import latest_per_key
from paddock.operators.tables import race_bucket
from paddock.plans import marts, runs
from paddock.plans.feeds import FEED_SPECS
from paddock.plans.ingest import load_delivery, read_processed
from paddock.sources.landing import TableLanding
from paddock.streaming import maintained
from paddock.workspace import Workspace


def _business(df, drop=("created_date", "updated_date", "ingestion_date")):
    return df.select(*[c for c in df.columns if c not in drop])


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_replay_equals_full_rebuild(spark, odd):
    land = TableLanding(spark, odd)
    ws = Workspace.create(spark, "test-replay")
    sizes = runs.backfill(spark, land, ws)
    assert [s[0] for s in sizes] == sorted(s[0] for s in sizes)
    rr = runs.read_presentation(spark, ws, "race_results").select(*marts.RACE_RESULTS_COLUMNS)
    _same(_business(rr), _business(marts.race_results_from_landing(land)))
    _same(
        runs.read_presentation(spark, ws, "driver_standings").select(
            "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"
        ),
        marts.driver_standings(marts.race_results_from_landing(land)),
    )
    _same(
        runs.read_presentation(spark, ws, "constructor_standings").select(
            "race_year", "team", "total_points", "wins", "rank"
        ),
        marts.constructor_standings(marts.race_results_from_landing(land)),
    )
    crr = runs.read_presentation(spark, ws, "calculated_race_results").select(*marts.SCORED_COLUMNS)
    _same(_business(crr), _business(marts.scored_results_replay(land)))
    stamped = crr.filter(F.col("updated_date").isNotNull()).count()
    replay = marts.scored_results_replay(land).filter(F.col("updated_date").isNotNull()).count()
    assert stamped == replay

    # A repeated delivery changes no business column.
    before = {t: _business(runs.read_presentation(spark, ws, t)).collect() for t in runs.PRESENTATION_TABLES}
    results_before = _business(read_processed(spark, ws, "results")).collect()
    last = land.dates()[-1]
    runs.process_batch(spark, land, ws, last, land.dates()[:-1])
    for t in runs.PRESENTATION_TABLES:
        assert sorted(map(tuple, before[t]), key=str) == sorted(
            map(tuple, _business(runs.read_presentation(spark, ws, t)).collect()), key=str
        )
    assert sorted(map(tuple, results_before), key=str) == sorted(
        map(tuple, _business(read_processed(spark, ws, "results")).collect()), key=str
    )

    # A date without a delivery changes nothing.
    report = runs.process_batch(spark, land, ws, "2021-04-04", land.dates())
    assert not report.processed


def test_lap_times_stream_survives_restarts_and_repeats(spark, odd):
    land = TableLanding(spark, odd)
    ws = Workspace.create(spark, "test-stream")
    root = ws.path("landing/lap_times")
    dates = land.dates()
    for batch in (dates[1:], dates[:1], dates[:2]):  # late and repeated deliveries change no newer lap
        for d in batch:
            land.delivery("lap_times", d).drop("file_date").write.mode("append").parquet(f"{root}/file_date={d}")
        maintained.start_lap_times_upsert(spark, root, ws).awaitTermination()
    spec = FEED_SPECS["lap_times"]
    want = latest_per_key(spec.project(land.rows("lap_times")), list(spec.key))
    _same(maintained.read_streamed(spark, ws, "lap_times").select(*want.columns), want)


def test_results_stream_survives_restarts_and_repeats(spark, odd):
    land = TableLanding(spark, odd)
    ws = Workspace.create(spark, "test-stream")
    root = ws.path("landing/results")
    dates = land.dates()
    for batch in (dates[:1], dates[1:], dates[-1:]):
        for d in batch:
            land.rows("results").filter(F.col("file_date") == d).drop("file_date").write.mode("append").parquet(
                f"{root}/file_date={d}"
            )
        maintained.start_results_upsert(spark, root, ws).awaitTermination()
    got = maintained.read_streamed(spark, ws, "results").drop("race_bucket")
    want = marts.processed_results(land.rows("results"))
    _same(got.select(*want.columns), want)


def test_race_bucket_groups_neighbouring_races(spark):
    df = spark.createDataFrame([(1,), (999,), (1000,), (123456,)], "race_id long")
    assert [r[0] for r in df.select(race_bucket(F.col("race_id"), 1000)).collect()] == [0, 0, 1, 123]


def test_batch_counts_equal_whole_history_answers(spark, odd):
    from paddock.jobs import loading

    land = TableLanding(spark, odd)
    last = land.dates()[-1]
    counts = {r.table_name: r.rows for r in loading.process_batch(spark, odd, last).collect()}
    rr = marts.race_results_from_landing(land)
    assert counts["race_results"] == rr.count()
    assert counts["driver_standings"] == marts.driver_standings(rr).count()
    assert counts["constructor_standings"] == marts.constructor_standings(rr).count()
    assert counts["calculated_race_results"] == marts.scored_results_replay(land).count()
    assert counts["results"] == marts.processed_results(land.rows("results")).count()
    for feed in ("circuits", "races", "constructors", "drivers"):
        snap = land.rows(feed).filter(F.col("file_date") == last)
        assert counts[feed] == snap.dropDuplicates([snap.columns[0]]).count(), feed
    for feed, key in (("lap_times", ["raceId", "driverId", "lap"]), ("pit_stops", ["raceId", "driverId", "stop"])):
        assert counts[feed] == land.rows(feed).dropDuplicates(key).count(), feed
    assert counts["qualifying"] == land.rows("qualifying").dropDuplicates(["qualifyId"]).count()

    loads = {r.feed: (r.rows_read, r.rows_after) for r in loading.ingest_all_feeds(spark, odd, last).collect()}
    for feed, (read, after) in loads.items():
        assert read == land.rows(feed).filter(F.col("file_date") == last).count(), feed
        assert after == counts[feed], feed


def test_seasons_partitions_are_listed_and_pruned(spark, odd):
    from paddock.jobs import tables

    ws = Workspace.create(spark, "test-seasons")
    path = ws.path("rr")
    marts.race_results_from_landing(TableLanding(spark, odd)).write.partitionBy("race_year").parquet(path)
    db = "seasons_" + ws.root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{ws.path('catalog')}'")
    spark.sql(f"CREATE TABLE {db}.rr USING parquet LOCATION '{path}'")
    spark.catalog.recoverPartitions(f"{db}.rr")
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {db}.rr").collect()]
    assert "race_year=2020" in parts
    plan = spark.read.parquet(path).filter("race_year = 2020")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(race_year" in plan
    counts = {r.race_year: r.rows for r in tables.partitioned_race_results_scan(spark, odd).collect()}
    assert sum(counts.values()) == spark.read.parquet(path).count()


def test_raw_landing_round_trip(spark):
    """Raw files in each native format load like the Parquet landing."""
    from paddock.sources.landing import RAW_FORMATS, RawLanding

    root = tempfile.mkdtemp(prefix="raw-")
    circuits = spark.createDataFrame(
        [(1, "ref", "Track, One", None, "X", 1.5, None, 10, "u"), (2, "r2", "Two", "Town ", "Y", None, 2.5, None, "u")],
        "circuitId long, circuitRef string, name string, location string, country string, lat double, lng double, "
        "alt int, url string",
    )
    # Spark's CSV writer trims by default; raw files keep their spaces.
    circuits.coalesce(1).write.option("header", "true").option("ignoreTrailingWhiteSpace", "false").csv(f"{root}/2021-03-21/{RAW_FORMATS['circuits'].name}")
    laps = spark.createDataFrame(
        [(1, 1, 1, 1, "1:40.100", 100100), (1, 1, 2, 1, "1:39.900", 99900)],
        "raceId long, driverId long, lap int, position int, time string, milliseconds int",
    )
    laps.repartition(2).write.csv(f"{root}/2021-03-21/{RAW_FORMATS['lap_times'].name}")
    land = RawLanding(spark, root)
    assert land.dates() == ["2021-03-21"]
    assert land.delivery("circuits", "2021-03-28") is None
    got = land.delivery("circuits", "2021-03-21").orderBy("circuitId").collect()
    assert [(r.circuitId, r.name, r.location, r.lng, r.alt) for r in got] == [
        (1, "Track, One", None, None, 10),
        (2, "Two", "Town ", 2.5, None),
    ]
    ws = Workspace.create(spark, "test-raw")
    load_delivery(spark, land, ws, "lap_times", "2021-03-21")
    assert read_processed(spark, ws, "lap_times").count() == 2


def test_result_moving_to_another_race_leaves_one_row(spark):
    """Keyed by result id alone, a re-sent result under another race replaces its old row."""
    folder = tempfile.mkdtemp(prefix="landing-")
    base = [
        (1, 5, 1, 3, "2021-03-21"),
        (2, 5, 2, 4, "2021-03-21"),
        (1, 25000, 1, 2, "2021-03-28"),
    ]
    df = spark.createDataFrame(base, "resultId long, raceId long, driverId long, position int, file_date string")
    cols = {
        "constructorId": "bigint", "number": "int", "grid": "int", "positionText": "string", "positionOrder": "int",
        "points": "float", "laps": "int", "time": "string", "milliseconds": "int", "fastestLap": "int", "rank": "int",
        "fastestLapTime": "string", "fastestLapSpeed": "string", "statusId": "bigint",
    }
    for c, t in cols.items():
        df = df.withColumn(c, F.lit(None).cast(t))
    df.write.parquet(os.path.join(folder, "results.parquet"))
    land = TableLanding(spark, folder)
    ws = Workspace.create(spark, "test-move")
    for d in land.dates():
        load_delivery(spark, land, ws, "results", d)
    got = sorted((r.result_id, r.race_id) for r in read_processed(spark, ws, "results").collect())
    assert got == [(1, 25000), (2, 5)]

"""Hand-made edge cases for the operators and marts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, utc_timestamp
from paddock.operators import history as H
from paddock.operators.keys import duplicate_keys, latest_per_key
from paddock.operators.merge import (
    AmbiguousMergeError,
    check_unambiguous,
    delete_where,
    insert_missing,
    update_where,
    upsert_all,
    upsert_columns,
)
from paddock.plans import marts, reports


def test_standings_ties_share_a_rank_and_leave_a_gap(spark):
    rr = spark.createDataFrame(
        [
            (2020, "A", "x", 25.0, 1),
            (2020, "A", "x", 25.0, 1),
            (2020, "B", "x", 25.0, 1),
            (2020, "B", "x", 25.0, 1),
            (2020, "C", "x", 25.0, 1),
            (2020, "C", "x", 25.0, 2),
        ],
        "race_year int, driver_name string, driver_nationality string, points float, position int",
    )
    out = {r.driver_name: (r.total_points, r.wins, r.rank) for r in marts.driver_standings(rr).collect()}
    assert out == {"A": (50.0, 2, 1), "B": (50.0, 2, 1), "C": (50.0, 1, 3)}


def test_standings_without_wins_count_zero_and_half_points_stay(spark):
    rr = spark.createDataFrame(
        [(2020, "A", "x", 1.5, 3), (2020, None, "x", 2.0, None)],
        "race_year int, driver_name string, driver_nationality string, points float, position int",
    )
    out = {r.driver_name: (r.total_points, r.wins) for r in marts.driver_standings(rr).collect()}
    assert out == {"A": (1.5, 0), None: (2.0, 0)}


def test_scored_rows_keep_top_ten_and_truncate_points(spark):
    results = spark.createDataFrame(
        [(1, 1, 1, 1, 10.5), (1, 2, 1, 10, 1.0), (1, 3, 1, 11, 0.0), (1, 4, 1, None, 0.0)],
        "race_id long, driver_id long, constructor_id long, position int, points float",
    )
    races = spark.createDataFrame([(1, 2020)], "race_id long, race_year int")
    drivers = spark.createDataFrame([(i, f"d{i}") for i in range(1, 5)], "driver_id long, name string")
    teams = spark.createDataFrame([(1, "T")], "constructor_id long, name string")
    rows = {r.driver_id: (r.points, r.calculated_points) for r in marts.scored_rows(results, races, drivers, teams).collect()}
    assert rows == {1: (10, 10), 2: (1, 1)}


def test_threshold_applies_before_ranking(spark):
    rows = [("A", 10)] * 49 + [("B", 1)] * 50
    crr = spark.createDataFrame(rows, "driver_name string, calculated_points int")
    out = reports.ranked_drivers(crr, 50).collect()
    assert [(r.driver_name, r.driver_rank) for r in out] == [("B", 1)]


def test_delete_keeps_rows_where_the_condition_is_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 12), (3, None)], "id int, position int")
    kept = sorted(r.id for r in delete_where(df, F.col("position") > 10).collect())
    assert kept == [1, 3]


def test_update_sees_the_old_row_and_skips_null(spark):
    df = spark.createDataFrame([(1, 3, 15.0), (2, 12, 0.0), (3, None, 0.0)], "id int, position int, points float")
    out = update_where(df, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    assert sorted((r.id, r.points) for r in out.collect()) == [(1, 8.0), (2, 0.0), (3, 0.0)]


def test_full_name_and_start_time_handle_missing_parts(spark):
    df = spark.createDataFrame(
        [("Ada", "Lovelace", "2020-07-05", "13:10:00"), ("Ada", None, "2020-07-05", "TBC"), ("X", "Y", "2020-07-05", None)],
        "f string, s string, d string, t string",
    ).withColumn("d", F.to_date("d"))
    out = df.select(full_name(F.col("f"), F.col("s")).alias("n"), utc_timestamp(F.col("d"), F.col("t")).alias("ts")).collect()
    assert out[0].n == "Ada Lovelace" and out[0].ts == dt.datetime(2020, 7, 5, 13, 10)
    assert out[1].n is None and out[1].ts is None
    assert out[2].ts is None


def test_one_result_per_car_keeps_the_lowest_id(spark):
    raw = spark.createDataFrame(
        [(7, 1, 1, 3, "2021-03-21"), (5, 1, 1, 4, "2021-03-21"), (5, 1, 1, 4, "2021-03-21")],
        "resultId long, raceId long, driverId long, position int, file_date string",
    )
    full = raw
    cols = {
        "constructorId": "bigint", "number": "int", "grid": "int", "positionText": "string", "positionOrder": "int",
        "points": "float", "laps": "int", "time": "string", "milliseconds": "int", "fastestLap": "int", "rank": "int",
        "fastestLapTime": "string", "fastestLapSpeed": "string", "statusId": "bigint",
    }
    for c, t in cols.items():
        full = full.withColumn(c, F.lit(None).cast(t))
    out = marts.processed_results(full).collect()
    assert [(r.result_id, r.position) for r in out] == [(5, 4)]


def test_latest_per_key_picks_the_newest_delivery(spark):
    df = spark.createDataFrame([(1, "a", "2021-03-21"), (1, "b", "2021-03-28"), (2, "c", "2021-03-21")], "id int, v string, file_date string")
    assert sorted((r.id, r.v) for r in latest_per_key(df, ["id"]).collect()) == [(1, "b"), (2, "c")]


def test_upsert_and_insert_missing(spark):
    t = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "nullkey")], "k int, v string")
    s = spark.createDataFrame([(1, "new"), (3, "add"), (None, "nullsrc")], "k int, v string")
    up = sorted((r.k or 0, r.v) for r in upsert_all(t, s, ["k"]).collect())
    assert up == [(0, "nullkey"), (0, "nullsrc"), (1, "new"), (2, "keep"), (3, "add")]
    ins = sorted((r.k or 0, r.v) for r in insert_missing(t, s, ["k"]).collect())
    assert ins == [(0, "nullkey"), (0, "nullsrc"), (1, "old"), (2, "keep"), (3, "add")]


def test_ambiguous_merge_fails(spark):
    t = spark.createDataFrame([(1, "a")], "k int, v string")
    s = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (2, "w")], "k int, v string")
    with pytest.raises(AmbiguousMergeError):
        check_unambiguous(t, s, ["k"])
    check_unambiguous(t, s.filter("k = 2"), ["k"])


def test_column_merge_updates_only_listed_columns(spark):
    t = spark.createDataFrame([(1, "A", 3, None)], "k int, name string, pos int, upd string")
    s = spark.createDataFrame([(1, "B", 5), (2, "C", 1)], "k int, name string, pos int")
    out = upsert_columns(
        t, s, ["k"],
        update={"pos": F.col("s.pos"), "upd": F.lit("now")},
        insert={"k": F.col("s.k"), "name": F.col("s.name"), "pos": F.col("s.pos")},
    )
    assert sorted(tuple(r) for r in out.collect()) == [(1, "A", 5, "now"), (2, "C", 1, None)]


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "a int, b int")
    assert [tuple(r) for r in duplicate_keys(df, ["a", "b"]).collect()] == [(1, 1, 2)]


def _state(spark, rows):
    return spark.createDataFrame(rows, "driver_id long, name string")


def test_history_versions_restore_and_purge(spark):
    ts = [F.lit(dt.datetime(2021, 3, d)) for d in (1, 2, 3)]
    h = H.start_history(_state(spark, [(1, "a"), (2, "b"), (3, "c")]), ts[0])
    v = H.add_version(H.new_versions_table(spark), 0, ts[0])
    h = H.record_version(h, _state(spark, [(1, "a"), (2, "B"), (4, "d")]), ["driver_id"], 1, ts[1])
    v = H.add_version(v, 1, ts[1])
    h = H.record_version(h, _state(spark, [(1, "a"), (2, "B"), (3, "c"), (4, "d")]), ["driver_id"], 2, ts[2])
    v = H.add_version(v, 2, ts[2])
    v0 = sorted(tuple(r) for r in H.as_of_version(h, v, 0).collect())
    assert v0 == [(1, "a"), (2, "b"), (3, "c")]
    v1 = sorted(tuple(r) for r in H.as_of_version(h, v, 1).collect())
    assert v1 == [(1, "a"), (2, "B"), (4, "d")]
    summary = sorted(tuple(r)[:1] + tuple(r)[2:] for r in H.history_summary(h, v, ["driver_id"]).collect())
    assert summary == [(0, 3, 0, 0), (1, 1, 1, 1), (2, 1, 0, 0)]
    at = H.as_of_timestamp(h, v, dt.datetime(2021, 3, 2, 12))
    assert sorted(tuple(r) for r in at.collect()) == v1
    with pytest.raises(H.VersionNotReadable):
        H.as_of_timestamp(h, v, dt.datetime(2021, 2, 1))
    purged = H.purge_history(h, ts[2])
    pv = H.mark_purged(v, ts[2])
    assert sorted(tuple(r) for r in H.as_of_version(purged, pv, 2).collect()) == sorted(
        tuple(r) for r in H.as_of_version(h, v, 2).collect()
    )
    with pytest.raises(H.VersionNotReadable):
        H.as_of_version(purged, pv, 1)
    with pytest.raises(H.VersionNotReadable):
        H.as_of_version(h, v, 7)

"""Readers, join helpers, labels and windows on small rows built by the tests."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions.columns import format_batch_date
from paddock.operators.joins import affected_slice, filter_in_subquery
from paddock.operators.keys import rows_per_key
from paddock.sources import readers
from paddock.streaming.windows import count_per_window, windowed_stream_counts


def test_typed_csv_binds_by_position_and_nulls_bad_fields(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/circuits.csv"
    lines = [
        "circuitId,circuitRef,name,location,country,lat,lng,alt,url",
        "1,ref,Name,Town,Land,1.5,2.5,10,u",
        "2,ref2,Other,,Land,north,2.5,,u",
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    rows = readers.scan_csv_typed(spark, path, schemas.CIRCUITS).orderBy("circuitId").collect()
    assert [(r.circuitId, r.location, r.lat, r.alt) for r in rows] == [(1, "Town", 1.5, 10), (2, None, None, None)]
    assert [r.name for r in rows] == ["Name", "Other"]


def test_json_reader_with_ddl_and_inference(spark):
    path = tempfile.mkdtemp(prefix="json-") + "/constructors.json"
    docs = ['{"constructorId": 1, "constructorRef": "a", "name": "Équipe", "nationality": "X", "url": "u"}',
            '{"constructorId": "two", "constructorRef": "b", "name": "B"}']
    spark.createDataFrame([(x,) for x in docs], "value string").coalesce(1).write.text(path)
    typed = readers.scan_json(spark, path, schemas.CONSTRUCTORS_DDL).orderBy("constructorRef").collect()
    assert [(r.constructorId, r.name, r.url) for r in typed] == [(1, "Équipe", "u"), (None, "B", None)]
    inferred = {r.column_name: r.data_type for r in readers.schema_rows(spark, readers.scan_json(spark, path)).collect()}
    assert inferred["constructorId"] == "string"


def test_subquery_filter_and_affected_slice(spark):
    rr = spark.createDataFrame(
        [(2019, "2021-03-21", 1), (2020, "2021-03-21", 2), (2020, "2021-04-18", 3), (2021, "2021-03-28", 4)],
        "race_year int, file_date string, id int",
    )
    batch = rr.filter(F.col("file_date") == "2021-04-18")
    assert sorted(r.id for r in affected_slice(rr, "race_year", batch).collect()) == [2, 3]
    top = spark.createDataFrame([(2019,), (2021,)], "y int")
    assert sorted(r.id for r in filter_in_subquery(rr, "race_year", top, "y").collect()) == [1, 4]


def test_rows_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "race int, v string")
    assert sorted(tuple(r) for r in rows_per_key(df, ["race"]).collect()) == [(1, 2), (2, 1)]


def test_batch_label_is_the_utc_date(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 21, 22, 0),)], "ts timestamp")
    assert df.select(format_batch_date(spark, F.col("ts"))).collect()[0][0] == "2021-03-21"


def _starts(spark):
    return spark.createDataFrame(
        [
            (dt.datetime(2021, 3, 14, 22, 0),),  # exactly a window start
            (dt.datetime(2021, 3, 21, 21, 59, 59),),
            (dt.datetime(2021, 3, 21, 22, 0),),  # equal to the first window's end
            (None,),
        ],
        "start timestamp",
    )


def test_weekly_windows_start_sunday_22_utc(spark):
    out = count_per_window(spark, _starts(spark), "start").orderBy("window_start").collect()
    assert [(r.window_start, r.window_end, r.label, r.races) for r in out] == [
        (dt.datetime(2021, 3, 14, 22), dt.datetime(2021, 3, 21, 22), "2021-03-21", 2),
        (dt.datetime(2021, 3, 21, 22), dt.datetime(2021, 3, 28, 22), "2021-03-28", 1),
    ]


def test_weekly_windows_over_a_stream_equal_the_batch_count(spark):
    folder = tempfile.mkdtemp(prefix="starts-")
    _starts(spark).write.mode("append").parquet(folder)
    stream = spark.readStream.schema("start timestamp").parquet(folder)
    query = (
        windowed_stream_counts(stream, "start")
        .writeStream.outputMode("complete")
        .format("memory")
        .queryName("weekly_counts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    got = sorted((r.window_start, r.races) for r in spark.table("weekly_counts").collect())
    assert got == [(dt.datetime(2021, 3, 14, 22), 2), (dt.datetime(2021, 3, 21, 22), 1)]

"""Readers for raw files and SQL tables over them.

Loaders always pass a declared schema. The schema-less readers exist for
exploring a new file: no schema and no header (every field text, the header
line a row), names from the header (all text), or inference, which costs an
extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock import schemas
from paddock.sources.landing import RAW_FORMATS


def scan_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Columns ``_c0 ...`` as text; a header line is an ordinary row."""
    return spark.read.csv(path)


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """Column names from the header line, every value as text."""
    return spark.read.csv(path, header=True)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Column names from the header and types inferred in an extra pass."""
    return spark.read.csv(path, header=True, inferSchema=True)


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    """A CSV file with a declared schema, bound by position; the header is skipped."""
    return spark.read.schema(schema).csv(path, header=header)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None, multiline: bool = False) -> DataFrame:
    """JSON Lines (or multi-line documents); a declared schema binds by name.

    A missing or mistyped field is NULL and the rest of the row survives.
    Without a schema the types are inferred: integers become BIGINT and
    dates stay text.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path, multiLine=multiline)


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per top-level column: its name and Spark type name."""
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, data_type string"
    )


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def external_feed_table(spark: SparkSession, table: str, feed: str, location: str) -> None:
    """A SQL table over a feed's raw files in their native format with the declared schema.

    ``location`` may name one folder or, with a glob, the files of every
    delivery.
    """
    spec = RAW_FORMATS[feed]
    opts = dict(spec.options)
    opts["path"] = location
    options = ", ".join(f"{k} '{v}'" for k, v in opts.items())
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({_ddl(schemas.RAW_SCHEMAS[feed])}) USING {spec.fmt} OPTIONS ({options})")

"""Stored Parquet tables: create, replace, replace partitions, upsert.

Fact tables are partitioned by a function of ``race_id`` (``race_bucket``), so
a weekly delivery rewrites only the partitions that hold its races; rows of
other races in those partitions are carried over. Partition values touched by
a delivery become a literal IN list, which Spark prunes with at planning time.
The list has one value per touched partition, fewer than the partitions that
planning lists anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from paddock.operators.merge import insert_missing, upsert_all
from paddock.sources.files import path_exists


def race_bucket(race_id: Column, width: int) -> Column:
    """Partition value of a race: ``race_id div width``.

    Race ids grow with time, so a week's new races share a few buckets and a
    bucket's size stays bounded as the data grows.
    """
    return F.floor(race_id / F.lit(width)).cast("bigint")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was written there."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a folder without data files
            return None
        raise


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows of one output partition into few tasks before a partitioned write.

    Without it every task writes a file into every partition it holds rows
    for. The rebalance hint lets adaptive execution split a large partition
    over several tasks and merge small ones, so files stay few and sized.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create or fully replace a table."""
    w = clustered(df, partition_by).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster: bool = False,
    touched: Sequence | None = None,
    present: Sequence | None = None,
) -> None:
    """Replace only the partitions present in ``df``; others keep their files.

    ``touched`` are values of a single partition column that ``df`` stands
    for; those for which it has no row are left empty. ``present`` are the
    values that it has rows for, if the caller knows them. ``cluster`` rebalances
    rows by partition first; an upsert does not need it, since the partitions
    it rewrites are read file by file and each task already writes into one.
    """
    emptied: set = set()
    if touched:
        emptied = set(touched) - set(partition_values(df, partition_by[0]) if present is None else present)
    (
        (clustered(df, partition_by) if cluster else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    spark = df.sparkSession
    empty = spark.createDataFrame([], df.drop(*partition_by).schema)
    for value in sorted(emptied):
        folder = f"{path}/{partition_by[0]}={value}"
        if path_exists(spark, folder):
            empty.write.mode("overwrite").parquet(folder)


def partition_values(df: DataFrame, column: str) -> list:
    """The distinct non-NULL partition values in ``df``."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def restrict_to(target: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Rows of ``target`` in the partitions whose ``column`` value occurs in ``values_df``."""
    return target.filter(F.col(column).isin(partition_values(values_df, column)))


def upsert_partitioned(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    key_fixes_partition: bool = True,
    insert_only: bool = False,
    version: str | None = None,
) -> bool:
    """Merge ``source`` into the table at ``path`` by ``keys``.

    Creates the table on first load. Otherwise reads only the partitions the
    source touches, replaces matched rows, inserts new ones, and writes those
    partitions back with dynamic overwrite; with ``insert_only`` existing keys
    keep their row. With ``version`` a stored row only gives way to a row whose
    version is not older, so repeating an earlier delivery changes nothing.
    When the key does not determine the partition (a row may move), the
    partitions where the source keys live now are touched as well, and one
    that a row leaves empty is emptied. Returns True when the table was created.
    """
    target = read_table(spark, path)
    if target is None:
        write_table(source, path, [partition_col])
        return True
    touched = source.select(partition_col)
    if not key_fixes_partition:
        where_now = target.select(*keys, partition_col).join(source.select(*keys), list(keys), "left_semi")
        touched = touched.unionByName(where_now.select(partition_col))
    values = partition_values(touched, partition_col)
    affected = target.filter(F.col(partition_col).isin(values))
    if version:
        incoming = source.select(*keys, F.col(version).alias("_incoming"))
        newer = affected.join(incoming, list(keys)).filter(F.col(version) > F.col("_incoming"))
        source = source.join(newer.select(*keys), list(keys), "left_anti")
    merge = insert_missing if insert_only else upsert_all
    merged = merge(affected, source.select(*target.columns), keys)
    replace_partitions(merged, path, [partition_col], touched=None if key_fixes_partition else values)
    return False


def partition_column_last(df: DataFrame, column: str) -> DataFrame:
    """Move the partition column to the end, the order a positional insert expects."""
    return df.select(*[c for c in df.columns if c != column], column)


def insert_overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Dynamic partition overwrite of a catalog table by position.

    ``insertInto`` ignores the writer's overwrite-mode option, so the session
    setting is switched for the statement and restored afterwards.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def drop_partitions(spark: SparkSession, table: str, column: str, values: list) -> None:
    """``ALTER TABLE ... DROP IF EXISTS PARTITION`` for each value; absent ones are fine."""
    for v in values:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = {int(v)})")

"""Allow and block rules for web addresses, matched by a sorted sweep.

A rule names a host and the beginning of a path, and fits the host and all its
subdomains. With the host's labels reversed (``com.example./en/``) everything
that a rule fits begins with the rule, so a rule is an interval of sorted keys,
and intervals are nested or apart. An address gets one key for itself and one
for each parent host that a rule could name. Rules and keys are sorted together
and swept once, with a stack of the rules still open: the top of the stack is
the longest rule that fits.

The sorted keys are cut into cells, each swept by one task; a rule is sent to
every cell that its interval reaches into.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys looked at for each cell to choose where cells begin. It affects balance only.
SAMPLE_PER_CELL = 20
_LAST = "\U0010ffff"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case (A-Z); else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _keys(host: str, path: str, depth: int) -> list[str]:
    """Keys of an address for its ``depth`` shortest parent hosts, itself included."""
    labels = host.split(".")[::-1]
    return [".".join(labels[:n]) + "." + path for n in range(1, min(depth, len(labels)) + 1)]


def _address_keys(addresses: DataFrame, depth: int, bounds: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (bisect_right(bounds, key), key, host, path)
                for host, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for key in _keys(host, path, depth)
            ]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.string()] * 3))], ["cell", "key", "host", "path"])

    return addresses.select("host", "path").mapInArrow(run, "cell int, key string, host string, path string")


def _rule_keys(rules: DataFrame, bounds: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                key = _keys(host, path, host.count(".") + 1)[-1]
                rows += [(cell, key, host, path, verdict) for cell in range(bisect_right(bounds, key), bisect_right(bounds, key + _LAST) + 1)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.string()] * 4))], ["cell", "key", "host", "path", "verdict"])

    return rules.select("host", "path", "verdict").mapInArrow(run, "cell int, key string, host string, path string, verdict string")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest rule that fits each key, of rows sorted by cell and key, rules first."""
    cell, open_rules = None, []
    for batch in batches:
        rows = []
        for own_cell, key, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
            if own_cell != cell:
                cell, open_rules = own_cell, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if verdict is not None:
                open_rules.append((key, host, path, verdict))
            elif open_rules:
                rows.append((host, path, *open_rules[-1][1:]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["host", "path", "rule_host", "rule_path", "rule_verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    Of the rules that fit an address, the one with the most characters wins,
    then the one with the longer host. Addresses that no rule fits get
    ``otherwise`` and a null ``rule``; so do null addresses and those without
    ``://``. Case of A-Z in hosts does not matter. Of rules that differ in
    their verdict only, ``block`` holds. Rules without host or verdict are
    ignored. Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    plain = F.translate("host", ascii_uppercase, ascii_lowercase).alias("host")
    rules = rules.where("host is not null and verdict is not null").select(plain, F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    addresses = placed.select("host", "path").distinct()
    cells = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = _address_keys(addresses, depth, []).select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(cells * SAMPLE_PER_CELL)
    bounds = sorted(r[0] for r in sample.collect())[SAMPLE_PER_CELL::SAMPLE_PER_CELL]
    keys = _address_keys(addresses, depth, bounds).withColumn("verdict", F.lit(None).cast("string"))
    together = _rule_keys(rules, bounds).unionByName(keys).repartition("cell")
    swept = together.sortWithinPartitions("cell", "key", F.col("verdict").isNull()).mapInArrow(
        _sweep, "host string, path string, rule_host string, rule_path string, rule_verdict string"
    )
    rule = F.concat("rule_host", "rule_path")
    longest = F.max_by(F.struct(rule.alias("rule"), F.col("rule_verdict").alias("verdict")), F.struct(F.length(rule), F.length("rule_host")))
    best = swept.groupBy("host", "path").agg(longest.alias("best"))
    return placed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )

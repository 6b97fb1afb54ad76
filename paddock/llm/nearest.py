"""Approximate nearest neighbours by cosine, from a graph index in shards.

Vectors are dealt into shards by their hash, and each shard is a robust-pruned
directed graph (see ``graph_index``). A query is answered by a beam search in
every shard; the nodes found are scored in double precision, and the best of all
shards are the result. A shard's graph is held in one task while any number of
queries stream past it.

Equal vectors are one node that keeps the smallest ids of its rows, as many as a
result can show. However often a vector occurs, it takes one place in the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm import graph_index
from paddock.llm.batches import runs
from paddock.llm.stored import Steps

SHARD_VECTORS = 8192
SEARCH_BEAM = 128
_QUERIES_AT_ONCE = 512
_PLACE = ["length", "shard"]


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or undefined component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _dealt(rows: DataFrame, shards: int) -> DataFrame:
    return rows.withColumns({"length": F.size("vector"), "shard": F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")})


def _matrix(vectors: pa.Array, dtype: str) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(vectors), -1)


def _directions(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _grow(shard: pa.Table) -> pa.Table:
    """The nodes of one shard with their edges, in a random but repeatable order."""
    shard = shard.take(np.lexsort([shard.column("first").to_numpy()])).combine_chunks()
    shard = shard.take(np.random.default_rng(0).permutation(len(shard))).combine_chunks()
    edges = graph_index.build(_directions(_matrix(shard.column("vector").chunk(0), "f8")))
    cuts = np.append(0, np.cumsum((edges >= 0).sum(axis=1)))
    lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(edges[edges >= 0]))
    return shard.drop_columns("first").append_column("node", pa.array(np.arange(len(shard)), pa.int32())).append_column("edges", lists)


@dataclass(frozen=True)
class VectorIndex:
    """``nodes`` of all shards: ``length``, ``shard``, ``node``, ``vector``, ``ids`` and ``edges``."""

    nodes: DataFrame
    shards: int
    most: int


def index_vectors(rows: DataFrame, steps: Steps, most: int = 5, shard_vectors: int = SHARD_VECTORS) -> VectorIndex:
    """An index over all usable rows (``id``, ``vector``) for searches of up to ``most`` neighbours."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    smallest = rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).distinct().withColumn("place", place).where(F.col("place") <= most + 1)
    distinct = smallest.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))  # no more than most + 1
    distinct = steps.keep(distinct, "vectors")
    shards = max(1, -(-distinct.count() // shard_vectors))
    dealt = _dealt(distinct, shards).withColumn("first", F.col("ids")[0])
    kind = rows.schema["vector"].dataType.simpleString()
    schema = f"vector {kind}, ids array<long>, length int, shard int, node int, edges array<int>"
    return VectorIndex(steps.keep(dealt.groupBy(*_PLACE).applyInArrow(_grow, schema), "graph"), shards, most)


class _Shard:
    """One shard's graph as it is searched."""

    def __init__(self, parts: list[pa.RecordBatch], most: int) -> None:
        nodes = pa.Table.from_batches(parts).combine_chunks()
        self.vectors = _matrix(nodes.column("vector").chunk(0), "f8")
        self.directions = _directions(self.vectors)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.edges = self._padded(nodes.column("edges").chunk(0), graph_index.ROOM, np.int32)
        self.ids = self._padded(nodes.column("ids").chunk(0), most + 1, np.int64)
        self.known = np.arange(most + 1) < np.diff(nodes.column("ids").chunk(0).offsets.to_numpy())[:, None]
        self.most = most

    @staticmethod
    def _padded(lists: pa.ListArray, width: int, dtype: type) -> np.ndarray:
        sizes = np.diff(lists.offsets.to_numpy())
        out = np.full((len(lists), width), -1, dtype)
        out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
        return out

    def answer(self, query_ids: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and cosine of the nearest rows found, without the query's own."""
        found, _ = graph_index.beam_search(self.directions, self.edges, 0, _directions(queries), beam)
        found = found[:, : 2 * (self.most + 1)]
        norms = np.linalg.norm(queries, axis=1)
        scores = np.einsum("ijk,ik->ij", self.vectors[found], queries) / (self.norms[found] * norms[:, None])
        scores[found < 0] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, : self.most + 1]
        found, scores = np.take_along_axis(found, best, 1), np.take_along_axis(scores, best, 1)
        ids = self.ids[found]
        real = self.known[found] & (found >= 0)[:, :, None] & (ids != query_ids[:, None, None])
        query, node, _ = np.nonzero(real)
        return query_ids[query], ids[real], scores[query, node]


def search(index: VectorIndex, queries: DataFrame, most: int = 5, beam: int = SEARCH_BEAM) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``most`` nearest rows found for each query.

    ``queries`` has ``id`` and ``vector``. A row with the query's own id is no
    neighbour of it. Unusable queries get no row.
    """
    if most > index.most:
        raise ValueError(f"the index keeps ids for {index.most} neighbours")
    kept = index.most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, shard = None, [], None
        for (*place, asks), rows in runs(batches, [*_PLACE, "asks"]):
            if place != at:
                at, parts, shard = place, [], None
            if not asks:
                parts.append(rows)
                continue
            if shard is None and parts:
                shard, parts = _Shard(parts, kept), []
            if shard is not None:
                for k in range(0, rows.num_rows, _QUERIES_AT_ONCE):
                    some = rows.slice(k, _QUERIES_AT_ONCE)
                    found = shard.answer(some.column("ids").flatten().to_numpy(), _matrix(some.column("vector"), "f8"), beam)
                    yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["query_id", "vec_id", "score"])

    asked = queries.where(F.col("id").isNotNull() & _usable(F.col("vector"))).distinct()
    everywhere = asked.withColumns({"length": F.size("vector"), "shard": F.explode(F.sequence(F.lit(0), F.lit(index.shards - 1)))})
    everywhere = everywhere.select("vector", F.array("id").alias("ids"), *_PLACE, F.lit(None).cast("int").alias("node"), F.lit(None).cast("array<int>").alias("edges"))
    both = index.nodes.withColumn("asks", F.lit(0)).unionByName(everywhere.withColumn("asks", F.lit(1)))
    met = both.repartition(*_PLACE).sortWithinPartitions(*_PLACE, "asks", "node")
    found = met.mapInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(rows: DataFrame, query: Column, most: int = 5) -> DataFrame:
    """The ``most`` nearest rows of ``rows`` to each of its rows for which ``query`` holds.

    ``rows`` has ``vec_id`` and ``embedding``; other columns are ignored. Nearest
    come first, and equal scores by the smaller id. Rows without an id, and vectors
    that are null, empty, zero or not finite throughout, take no part. Vectors meet
    only those of their own length. Equal rows count once.
    """
    steps = Steps(rows.sparkSession, "nearest")
    named = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), query.alias("asked"))
    index = index_vectors(named.select("id", "vector"), steps, most)
    return search(index, named.where("asked").select("id", "vector"), most)

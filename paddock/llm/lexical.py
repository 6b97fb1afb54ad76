"""Ranked lexical search over bit-sliced Bloom signatures.

Documents of similar size stand together in blocks. A document's signature is a
Bloom filter of its terms; a block keeps the filters of its documents sliced, so
that one bitmap over the documents answers for one position of the filter. The
bitmaps of a term's positions, combined, show every document that holds the term
and a few that do not. Terms that occur more often are entered again for
each frequency in ``TIMES``, which tells how much a term can add at most.

A query's weighted sum over these bitmaps is never below a document's score. The
documents with the highest sums are scored exactly first; the worst score among the best of
them is one that a result must reach. Every document whose sum reaches it is then
scored exactly from its whole text, so the result equals a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.batches import runs
from paddock.llm.stored import Steps
from paddock.llm.words import chunks, mix, words_of

#: A term is entered once for each of these numbers that its frequency reaches, and ...
TIMES = np.array([1, 2, 3, 4, 5, 7, 10, 15, 25])
#: ... then occurs so often at most. The last has no limit.
AT_MOST = np.array([1, 2, 3, 4, 6, 9, 14, 24])
POSITIONS = 6
#: Positions of a filter for each entry, rounded up to a power of two in all.
POSITIONS_PER_ENTRY = 16
BLOCK_BYTES = 1 << 20
BLOCK_DOCUMENTS = 2048
BLOCKS_PER_SHELF = 4
#: So many terms of queries are held in one task, and so many meet a block at once.
HELD_TERMS = 1 << 20
TERMS_AT_ONCE = 4096

_FOLD = np.full(256, 32, np.uint8)
for _first, _last in (b"09", b"az", b"\x80\xff"):
    _FOLD[_first : _last + 1] = np.arange(_first, _last + 1)
_FOLD[65:91] = np.arange(97, 123)


@dataclass
class _Terms:
    """Distinct terms of consecutive texts: text, hash and frequency of each, and all terms of every text."""

    owner: np.ndarray
    hashes: np.ndarray
    times: np.ndarray
    lengths: np.ndarray


def _terms(texts: pa.Array) -> _Terms:
    """Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z as a-z."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    folded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(binary), [None, pa.py_buffer(at - at[0]), pa.py_buffer(_FOLD[data])])
    words = words_of(folded)
    hashes, owner = words.hashes(lower=False), words.owner()
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))) if len(hashes) else np.zeros(0, int)
    return _Terms(owner[first], hashes[first], np.diff(np.append(first, len(hashes))), words.counts)


def _positions(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Filter positions of terms at a level of frequency, one row for each of ``POSITIONS``."""
    h = mix(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    return np.stack([h + np.uint64(k) * ((h >> np.uint64(32)) | np.uint64(1)) for k in range(POSITIONS)]) & np.uint64(size - 1)


class _Shelf:
    """Documents with filters of one size that wait for a block of their own."""

    def __init__(self, size: int) -> None:
        self.size, self.room = size, max(8, min(BLOCK_DOCUMENTS, 8 * BLOCK_BYTES // size))
        self.keys: list[tuple[int, int, int]] = []
        self.owner: list[np.ndarray] = []
        self.hashes: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def block(self) -> dict:
        owner = np.repeat(np.arange(len(self.keys)), [len(h) for h in self.hashes])
        hashes, times = np.concatenate(self.hashes), np.concatenate(self.times)
        width = -(-len(self.keys) // 8) * 8
        bits = np.zeros((self.size, width), bool)
        for level, least in enumerate(TIMES):
            often = times >= least
            bits[_positions(hashes[often], level, self.size), owner[often]] = True
        terms, holders = np.unique(hashes, return_counts=True)
        ids, texts, lengths = zip(*self.keys)
        return {
            "size": self.size,
            "ids": ids,
            "texts": texts,
            "lengths": lengths,
            "slices": np.packbits(bits, axis=1).tobytes(),
            "terms": terms.view(np.int64),
            "holders": holders,
        }


_BLOCK = pa.schema(
    [("size", pa.int64()), *((n, pa.list_(pa.int64())) for n in ("ids", "texts", "lengths")), ("slices", pa.binary()), *((n, pa.list_(pa.int64())) for n in ("terms", "holders"))]
)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shelves: dict[int, _Shelf] = {}

    def row(shelf: _Shelf) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([shelf.block()], _BLOCK)

    for batch in chunks(batches, "text"):
        found = _terms(batch.column("text"))
        entries = np.bincount(found.owner, np.searchsorted(TIMES, found.times, "right"), batch.num_rows).astype(int)
        bounds = np.searchsorted(found.owner, np.arange(batch.num_rows + 1))
        keys = zip(batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist(), found.lengths.tolist())
        for k, key in enumerate(keys):
            if not key[2]:
                continue
            size = 1 << int(POSITIONS_PER_ENTRY * entries[k] - 1).bit_length()
            shelf = shelves.setdefault(size, _Shelf(size))
            own = slice(bounds[k], bounds[k + 1])
            shelf.keys.append(key)
            shelf.hashes.append(found.hashes[own])
            shelf.times.append(found.times[own])
            if len(shelf.keys) == shelf.room:
                yield row(shelves.pop(size))
    for shelf in shelves.values():
        yield row(shelf)


@dataclass(frozen=True)
class SignatureIndex:
    """``blocks`` of signatures over ``docs``, the number of documents with a term, and all their terms."""

    docs: DataFrame
    blocks: DataFrame
    documents: int
    terms: int


def index_documents(docs: DataFrame, steps: Steps) -> SignatureIndex:
    """An index over the whole texts of ``docs`` (``doc_id``, ``text``)."""
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "size long, ids array<long>, texts array<long>, lengths array<long>, slices binary, terms array<long>, holders array<long>"
    blocks = steps.keep(rows.withColumn("text_key", F.xxhash64("text")).mapInArrow(_blocks, schema), "blocks")
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    counted = blocks.agg(F.sum(F.size("ids")), F.sum(total)).first()
    return SignatureIndex(rows, blocks, counted[0] or 0, counted[1] or 0)


def _term_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``term``, ``times`` and ``length`` for each distinct term of each row's ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = _terms(batch.column("text"))
            own = pa.array(found.owner)
            columns = [pa.array(found.hashes.view(np.int64)), pa.array(found.times), pa.array(found.lengths[found.owner])]
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(own) for k in keys), *columns], [*keys, "term", "times", "length"])

    kinds = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.select(*keys, "text").mapInArrow(run, f"{kinds}, term long, times long, length long")


class _Queries:
    """Queries as they meet blocks: in groups whose terms are looked up together."""

    def __init__(self, parts: list[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(parts).combine_chunks()
        self.keys = rows.column("query").to_numpy()
        self.least = rows.column("least").to_numpy()
        terms, weights = rows.column("terms").chunk(0), rows.column("weights").chunk(0).flatten().to_numpy().astype(np.float32)
        at, hashes = np.append(0, np.cumsum(np.diff(terms.offsets.to_numpy()))), terms.flatten().to_numpy().view(np.uint64)
        self.groups = []
        first = 0
        while first < len(self.keys):
            last = max(first + 1, int(np.searchsorted(at, at[first] + TERMS_AT_ONCE, "right")) - 1)
            distinct, places = np.unique(hashes[at[first] : at[last]], return_inverse=True)
            bounds = at[first : last + 1] - at[first]
            own = [(places[a:b], weights[at[first] + a : at[first] + b]) for a, b in zip(bounds, bounds[1:])]
            self.groups.append((slice(first, last), distinct, own))
            first = last

    def bounds(self, block: dict, documents: int, terms: int) -> Iterator[tuple[slice, np.ndarray]]:
        """For each group of queries, rows of the highest scores that documents of the block can have."""
        size, count = block["size"], len(block["ids"])
        slices = np.frombuffer(block["slices"], np.uint8).reshape(size, -1)
        length = 25 + 75 * np.array(block["lengths"]) * documents // terms
        gains = np.array([1_000_000_000 * n // (1000 * n + 8 * length) for n in AT_MOST] + [np.full(count, 1_000_000)])
        gains = np.diff(gains, axis=0, prepend=0).astype(np.float32)
        for queries, distinct, own in self.groups:
            held = np.full((len(distinct), slices.shape[1]), 255, np.uint8)
            most = np.zeros((len(distinct), count), np.float32)
            for level, gain in enumerate(gains):
                for positions in _positions(distinct, level, size):
                    held &= slices[positions]
                some = np.flatnonzero(held.any(axis=1))
                if not len(some):
                    break
                most[some] += np.unpackbits(held[some], axis=1, count=count) * gain
            # Sums in single precision may fall short by a few units in the last place.
            yield queries, np.array([weights @ most[places] for places, weights in own]) * 1.00001


def _meet(index: SignatureIndex, queries: DataFrame, held: int, best: int | None) -> DataFrame:
    """``query``, ``doc_id``, ``text_key`` and ``bound`` of documents that can reach a query's ``least`` score.

    With ``best``, only so many of the highest bounds for each query and shelf.
    """
    documents, terms = index.documents, index.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, asked, top = None, [], None, None

        def rows(query: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            columns = [asked.keys[query], found["id"], found["text"], found["bound"]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "text_key", "bound"])

        def finish() -> Iterator[pa.RecordBatch]:
            if top is not None:
                query, place = np.nonzero(top["bound"] > 0)
                yield rows(query, top[query, place])

        for (*place, is_block), some in runs(batches, ["part", "shelf", "is_block"]):
            if place != at:
                yield from finish()
                at, parts, asked, top = place, [], None, None
            if not is_block:
                parts.append(some)
                continue
            if asked is None:
                if not parts:
                    continue
                asked, parts = _Queries(parts), []
                if best is not None:
                    top = np.zeros((len(asked.keys), best), [("bound", "f8"), ("id", "i8"), ("text", "i8")])
            for k in range(some.num_rows):
                block = some.slice(k, 1).select(["size", "ids", "texts", "lengths", "slices"]).to_pylist()[0]
                ids, texts = np.array(block["ids"]), np.array(block["texts"])
                for queries, bound in asked.bounds(block, documents, terms):
                    if top is None:
                        query, doc = np.nonzero((bound >= asked.least[queries][:, None]))
                        found = np.zeros(len(doc), [("bound", "f8"), ("id", "i8"), ("text", "i8")])
                        found["bound"], found["id"], found["text"] = bound[query, doc], ids[doc], texts[doc]
                        yield rows(query + queries.start, found)
                    else:
                        picks = np.argpartition(-bound, best - 1, axis=1)[:, :best] if bound.shape[1] > best else np.tile(np.arange(bound.shape[1]), (len(bound), 1))
                        new = np.zeros(picks.shape, top.dtype)
                        new["bound"], new["id"], new["text"] = np.take_along_axis(bound, picks, 1), ids[picks], texts[picks]
                        both = np.concatenate([top[queries], new], axis=1)
                        keep = np.argsort(-both["bound"], axis=1, kind="stable")[:, :best]
                        top[queries] = np.take_along_axis(both, keep, 1)
        yield from finish()

    shelves = max(1, -(-index.blocks.count() // BLOCKS_PER_SHELF))
    parts = max(1, -(-held // HELD_TERMS))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asking = queries.withColumns({"part": F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int"), "is_block": F.lit(0)}).withColumn("shelf", every(shelves))
    shelf = F.pmod(F.xxhash64(F.col("texts")[0], "size"), F.lit(shelves)).cast("int")
    blocks = index.blocks.drop("terms", "holders").withColumns({"shelf": shelf, "is_block": F.lit(1)}).withColumn("part", every(parts))
    met = asking.unionByName(blocks, allowMissingColumns=True).repartition("part", "shelf").sortWithinPartitions("part", "shelf", "is_block")
    return met.mapInArrow(run, "query long, doc_id long, text_key long, bound double")


def _scores(index: SignatureIndex, pairs: DataFrame, weighed: DataFrame) -> DataFrame:
    """``query``, ``doc_id`` and the exact ``score`` for each of the ``pairs`` that has one above 0."""
    wanted = pairs.select("doc_id").distinct()
    texts = index.docs.join(wanted, "doc_id", "left_semi").withColumn("text_key", F.xxhash64("text"))
    terms = _term_rows(texts, ["doc_id", "text_key"]).join(weighed.select("term").distinct(), "term", "left_semi")
    length = F.expr(f"25 + (75L * length * {index.documents}L) div {max(1, index.terms)}L")
    often = terms.withColumn("m", length).withColumn("often", F.expr("(1000000000L * times) div (1000L * times + 8L * m)"))
    matched = pairs.select("query", "doc_id", "text_key").join(weighed, "query").join(often, ["doc_id", "text_key", "term"])
    one_each = matched.groupBy("query", "doc_id", "text_key", "term").agg(F.max(F.col("weight") * F.col("often")).alias("score"))  # rows may repeat
    return one_each.groupBy("query", "doc_id", "text_key").agg(F.sum("score").alias("score"))


def _ranked(rows: DataFrame, by: str, most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc(by), "doc_id", "text_key"))
    return rows.withColumn("rank", place).where(F.col("rank") <= most)


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents that match each item best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z as a-z. A term weighs more the fewer documents hold it, and counts
    for more the more often it stands in a document and the shorter that is.
    Scores are whole numbers; only those above 0 count, and equal ones stand by
    ``doc_id``. ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id``
    and ``text``; other columns are ignored. Null texts and texts without terms
    match nothing. Documents without an id are left out. Rows that repeat an id
    and a text share one place in a result; equal items count once.
    """
    steps = Steps(docs.sparkSession, "lexical")
    index = index_documents(docs, steps)
    named = items.where("text is not null").select("item_id", "text").distinct().withColumn("query", F.xxhash64("item_id", "text"))
    asked = steps.keep(_term_rows(named, ["query"]).drop("length"), "asked")
    holders = index.blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), "t.holders")
    holders = holders.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("holders"))
    weight = F.floor(1000 * F.log((F.lit(2.0 * index.documents + 2)) / (2 * F.col("holders") + 1)))
    weighed = asked.join(holders.select("term", weight.alias("weight")), "term").where("weight > 0")
    weighed = steps.keep(weighed.select("query", "term", (F.col("weight") * F.col("times")).alias("weight")), "weighed")
    terms = F.collect_list(F.struct("term", "weight"))
    queries = weighed.groupBy("query").agg(terms.alias("t")).select("query", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
    held = weighed.count()

    hopeful = _meet(index, queries.withColumn("least", F.lit(0.0)), held, most)
    first = _ranked(_scores(index, steps.keep(_ranked(hopeful, "bound", most), "hopeful"), weighed), "score", most)
    to_reach = first.where(F.col("rank") == most).select("query", F.col("score").cast("double").alias("reached"))
    queries = queries.join(to_reach, "query", "left").withColumn("least", F.coalesce("reached", F.lit(1.0))).drop("reached")
    possible = steps.keep(_meet(index, queries, held, None), "possible")
    best = _ranked(_scores(index, possible, weighed), "score", most)
    return best.join(named.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")

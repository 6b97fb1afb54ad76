"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint of its word shingles. Two fingerprints
link when they differ in few bits. To find the links without comparing all
pairs, the eight bytes of a fingerprint are indexed by position: ``d``
differing bits touch at most ``d`` bytes, so linked fingerprints share at
least ``8 - d`` bytes at the same positions. The index has one posting per
set of that many positions and their values; two fingerprints meet in a
posting exactly if their count of shared positional bytes reaches the
minimum. Pairs that meet are then verified by their differing bits.

Equal fingerprints enter the index once. Within a posting only links that join
something new are returned, so large groups of near copies give about one link
for each member and not all their pairs. Postings too large for one task are
dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.stored import Steps

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SMALL_POSTING = 8
POSTING_BLOCK = 8192
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle; a
    text without words has fingerprint zero. A bit is set if it is set in more
    than half of the shingle hashes (XXH64), repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    first, last = starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(first), _SHINGLES_AT_ONCE):
        bounds = zip(first[k : k + _SHINGLES_AT_ONCE], last[k : k + _SHINGLES_AT_ONCE])
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in bounds], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first)).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of the whole text, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def _spanning(bits: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect whatever the links within ``bits`` connect."""
    found, rest = [], bits
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = np.bitwise_count(rest ^ one) <= most
            if near.any():
                found += [(one, x) for x in rest[near]]
                frontier += list(rest[near])
                rest = rest[~near]
    return found


def _links(bits: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """Verified links within postings that begin at ``starts``, as rows of two.

    All links of postings with up to ``SMALL_POSTING`` members, spanning ones
    of larger postings.
    """
    ends = np.append(starts[1:], len(bits))
    sizes = ends - starts
    end_of, small = np.repeat(ends, sizes), np.repeat(sizes <= SMALL_POSTING, sizes)
    found = [np.zeros((0, 2), np.uint64)]
    at = np.arange(len(bits))
    for lag in range(1, SMALL_POSTING):
        a = at[small & (at + lag < end_of)]
        a = a[np.bitwise_count(bits[a] ^ bits[a + lag]) <= most]
        found.append(np.stack([bits[a], bits[a + lag]], axis=1))
    for p in np.flatnonzero(sizes > SMALL_POSTING):
        if pairs := _spanning(bits[starts[p] : ends[p]], most):
            found.append(np.array(pairs, np.uint64))
    return np.concatenate(found)


def _pieces(batches: Iterator[pa.RecordBatch], keys: int, limit: int | None) -> Iterator[tuple[np.ndarray, int | None]]:
    """Rows sorted by their first ``keys`` columns, cut between postings.

    A posting that outgrows ``limit`` comes in blocks, each with its number;
    everything else comes as whole postings, with None.
    """
    held = np.zeros((keys + 1, 0), np.int64)
    blocks, in_blocks = 0, None
    for batch in chain(batches, [None]):
        if batch is not None:
            held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])], axis=1)
        if in_blocks is not None:
            n = int((held[:keys].T == in_blocks).all(axis=1).sum())
            if n:
                yield held[:, :n], blocks
                blocks += 1
            held = held[:, n:]
            if held.shape[1]:
                in_blocks = None
        if not held.shape[1]:
            continue
        cut = held.shape[1]
        if batch is not None:
            cut = int(np.argmax((held[:keys].T == held[:keys, -1]).all(axis=1)))
        yield held[:, :cut], None
        held = held[:, cut:]
        if limit is not None and held.shape[1] > limit:
            in_blocks, blocks = held[:keys, -1].copy(), 1
            yield held, 0
            held = held[:, :0]


def _compare(postings: DataFrame, keys: list[str], most: int, limit: int | None) -> DataFrame:
    """Links ``a``, ``b`` within postings; blocks of larger ones have ``block`` and no ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _pieces(batches, len(keys), limit):
            bits = rows[-1].view(np.uint64)
            if block is None:
                changes = (rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0)
                found = _links(bits, np.concatenate(([0], np.flatnonzero(changes) + 1)), most) if len(bits) else np.zeros((0, 2), np.uint64)
                a, b = (pa.array(np.ascontiguousarray(x).view(np.int64)) for x in found.T)
                own = [pa.nulls(len(a), pa.int64())] * 2
            else:
                a, b, own = pa.array(rows[-1]), pa.nulls(len(bits), pa.int64()), [pa.array(x) for x in rows[:2]]
            if len(a):
                yield pa.RecordBatch.from_arrays([*own, a, b, pa.array([block] * len(a), pa.int64())], ["places", "shared", "a", "b", "block"])

    dealt = postings.select(*keys, "bits").repartition(*keys).sortWithinPartitions(*keys, "bits")
    return dealt.mapInArrow(run, "places long, shared long, a long, b long, block long")


def links(distinct_bits: DataFrame, steps: Steps, max_bits: int = MAX_BITS, block: int = POSTING_BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``distinct_bits`` has each fingerprint once, in ``bits``.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be 0 to 7: more could touch every byte")
    masks = [sum(0xFF << 8 * p for p in places) for places in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    index = distinct_bits.select("bits", F.posexplode(F.array(*map(F.lit, signed))).alias("places", "mask")).select(
        "places", F.col("bits").bitwiseAND(F.col("mask")).alias("shared"), "bits"
    )
    found = steps.keep(_compare(index, ["places", "shared"], max_bits, block), "links")
    large = found.where("block is not null").select("places", "shared", F.col("a").alias("bits"), "block")
    last = large.groupBy("places", "shared").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    pairs = large.join(last, ["places", "shared"]).select("places", "shared", "bits", "block", other)
    pairs = pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    rest = _compare(pairs, ["places", "shared", "low", "high"], max_bits, None)
    return found.where("block is null").select("a", "b").union(rest.select("a", "b"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, steps: Steps | None = None
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are in one component if links lead from one to the other;
    ``component_id`` is the smallest id in it. ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored. Null and empty texts have fingerprint
    zero and link like any other. Rows that repeat an id each come back. An id
    that is null comes back with the component of its text, and never names one.
    """
    steps = steps or Steps(docs.sparkSession, "near-duplicates")
    marked = steps.keep(fingerprints(docs, shingle_words), "fingerprints")
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(links(marked.select("bits").distinct(), steps, max_bits), steps)
    placed = first.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    of_bits = steps.keep(placed.join(smallest, "root").select("bits", "component_id"), "components")
    return marked.join(of_bits, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id.

    Columns stay as they are. Rows that repeat a kept id all stay, and so do
    rows without an id.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    copies = near_duplicates(docs, shingle_words, max_bits, steps).where("doc_id <> component_id").select("doc_id").distinct()
    copies = steps.keep(copies, "copies").withColumnRenamed("doc_id", "copy_id")
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")

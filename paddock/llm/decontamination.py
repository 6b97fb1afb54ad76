"""Documents that hold passages of a benchmark, found by spaced seeds.

Texts are compared as sequences of words, without case of A-Z, punctuation or
separators. A fixed mask selects some words of a short window and ignores the
others; its hash is equal in document and benchmark even if the ignored words
were replaced. The masks together hit every window of ``WINDOW`` words with up
to two replaced words. An item shorter than that has a seed for every run of so
many words as must be left whole somewhere, and documents are searched for such
runs only if the benchmark has such items. Document seeds are joined with benchmark
seeds, and the words around each hit are then compared one by one.

A corpus has many more seeds than a benchmark, so a bit filter of fixed size,
filled with the benchmark's seeds, drops most others before the join. It never
drops a seed that the benchmark has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.stored import Steps
from paddock.llm.words import Words, chunks, mix, words_of

#: Positions that each mask compares.
MASKS = ((0, 2, 3, 4, 5, 6, 8), (0, 1, 2, 4, 7, 8, 9), (0, 3, 4, 5, 7, 8, 9))
WINDOW = 13
MIN_SHARE = 0.8
_MOST_RUN = 4


def _whole_run(length: int) -> int:
    """How many consecutive words stay whole in an item of ``length`` words that still counts; 0 for a full window."""
    if length >= WINDOW:
        return 0
    replaced = int(length - MIN_SHARE * length + 1e-9)
    return length // (replaced + 1)


#: The numbers of all masks: those for full windows, then runs of 1 word, 2 words and so on.
_ALL_MASKS = dict(enumerate([*MASKS, *(tuple(range(n)) for n in range(1, _MOST_RUN + 1))]))


def _masks_for(length: int) -> list[int]:
    """Numbers of the masks that find an item of ``length`` words."""
    run = _whole_run(length)
    return [len(MASKS) + run - 1] if run else list(range(len(MASKS)))


#: The filter takes 2**FILTER_BITS bits, here 1 MB, whatever the size of the benchmark.
FILTER_BITS = 23

_COUNTS = np.zeros(256, bool)
_COUNTS[128:] = True
for _first, _last in (b"09", b"AZ", b"az"):
    _COUNTS[_first : _last + 1] = True
_FACTORS = mix(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


def _plain_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words by their letters and digits alone, and the text of each."""
    hashes = words.hashes(keep=_COUNTS)
    real = hashes != 0
    return hashes[real], words.owner()[real]


def _seeds(words: np.ndarray, owner: np.ndarray, masks: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, where its windows begin and their hashes."""
    for number in masks:
        mask = _ALL_MASKS[number]
        n = max(0, len(words) - mask[-1])
        keys = np.full(n, number, np.uint64)
        for k, p in enumerate(mask):
            keys += words[p : p + n] * _FACTORS[k]
        at = np.flatnonzero(owner[:n] == owner[mask[-1] :]) if n else np.zeros(0, np.int64)
        yield at, mix(keys[at])


def _probes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bit positions in the filter for each hash."""
    return keys >> np.uint64(64 - FILTER_BITS), (keys >> np.uint64(8)) & np.uint64((1 << FILTER_BITS) - 1)


def _item_seeds(items: DataFrame) -> DataFrame:
    """``item_id``, its words' hashes, and its seeds with their positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            hashes, owner = _plain_words(words_of(batch.column("text")))
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            masks = [_masks_for(n) for n in range(WINDOW + 1)]
            lengths = np.minimum(np.diff(first), WINDOW)
            found = []
            for number in _ALL_MASKS:
                suits = np.array([n > 0 and number in own for n, own in enumerate(masks)])
                for places, seeds in _seeds(hashes, owner, [number]):
                    mine = suits[lengths[owner[places]]]
                    found.append((places[mine], seeds[mine]))
            at, keys = np.concatenate([a for a, _ in found]), np.concatenate([k for _, k in found])
            order = np.argsort(at, kind="stable")
            at, keys = at[order], keys[order]
            cuts = pa.array(np.searchsorted(at, first), pa.int32())
            local = at - first[owner[at]] if len(at) else at
            columns = [
                batch.column("item_id"),
                pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64))),
                pa.ListArray.from_arrays(cuts, pa.array(keys.view(np.int64))),
                pa.ListArray.from_arrays(cuts, pa.array(local, pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "item_words", "keys", "places"])

    one_each = items.where("text is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    return one_each.select("item_id", "text").mapInArrow(run, "item_id long, item_words array<long>, keys array<long>, places array<int>")


def _filter_bits(keys: DataFrame) -> np.ndarray:
    """The filter of all ``key`` values, one byte for each bit."""

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.concatenate(_probes(batch.column(0).to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(both.astype(np.int64))], ["bit"])

    words = keys.mapInArrow(probes, "bit long").groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")
    )
    filled = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for word, bits in words.collect():  # at most 2**(FILTER_BITS - 6) rows
        filled[word] = bits
    return filled.view(np.uint8)


def _hits(docs: DataFrame, bits: np.ndarray, masks: list[int]) -> DataFrame:
    """Stretches of documents around seeds that pass the filter.

    ``start`` is the place of the first word of the stretch, ``doc_words`` has
    its words' hashes, ``keys`` and ``places`` the seeds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(shared.value, bitorder="little").view(bool)
        for batch in chunks(batches, "text"):
            hashes, owner = _plain_words(words_of(batch.column("text")))
            at, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]  # an empty benchmark has no masks
            for places, seeds in _seeds(hashes, owner, masks):
                one, other = _probes(seeds)
                passed = np.flatnonzero(table[one])
                passed = passed[table[other[passed]]]
                at.append(places[passed])
                keys.append(seeds[passed])
            at, keys = np.concatenate(at), np.concatenate(keys)
            if not len(at):
                continue
            order = np.argsort(at, kind="stable")
            at, keys = at[order], keys[order]
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            begin = np.maximum(at - WINDOW, first[owner[at]])
            end = np.minimum(at + 2 * WINDOW, first[owner[at] + 1])
            new = np.append(True, begin[1:] > end[:-1]) | np.append(True, owner[at[1:]] != owner[at[:-1]])
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(at))
            own = pa.array(owner[at[heads]])
            starts = begin[heads]
            stretches = [hashes[a:b].view(np.int64) for a, b in zip(starts, end[tails - 1])]
            cuts = pa.array(np.append(heads, len(at)), pa.int32())
            columns = [
                batch.column("doc_id").take(own),
                batch.column("text_key").take(own),
                pa.array(starts - first[owner[at[heads]]], pa.int64()),
                pa.array(stretches, pa.list_(pa.int64())),
                pa.ListArray.from_arrays(cuts, pa.array(keys.view(np.int64))),
                pa.ListArray.from_arrays(cuts, pa.array(at - np.repeat(starts, tails - heads), pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "doc_words", "keys", "places"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    return rows.mapInArrow(run, "doc_id long, text_key long, start long, doc_words array<long>, keys array<long>, places array<int>")


def _best_window(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int]:
    """Most equal words in any window of the item laid over the document, and where it starts in the item."""
    at = np.arange(len(item)) + shift
    inside = (at >= 0) & (at < len(doc))
    equal = np.zeros(len(item) + 1, np.int64)
    equal[1:][inside] = doc[at[inside]] == item[inside]
    total = np.cumsum(equal)
    width = min(WINDOW, len(item))
    sums = total[width:] - total[:-width]
    best = int(np.argmax(sums))
    return int(sums[best]), best


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text_key, start, item_id, shift, doc, item in zip(*(batch.column(k) for k in range(6))):
            words = item.values.to_numpy()
            equal, best = _best_window(doc.values.to_numpy(), words, shift.as_py())
            width = min(WINDOW, len(words))
            if equal >= MIN_SHARE * width:
                rows.append((text_key.as_py(), item_id.as_py(), start.as_py() + shift.as_py() + best, equal, width))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["text_key", "item_id", "word_at", "equal_words", "window_words"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with a benchmark passage, one row per document and item.

    A passage counts if at least ``MIN_SHARE`` of the words in some window of
    ``WINDOW`` words of the item (the whole item if it is shorter) stand in the
    document in the same order, without gaps. Returns ``doc_id``, ``item_id``,
    ``word_at`` (where the best window begins in the document, in words with a
    letter or digit), ``equal_words`` and ``window_words``. Items with equal
    texts count as the one with the smallest id. Null texts match nothing; rows
    without an id are left out. Rows that repeat a document give one row, and texts
    that share an id are searched each. Other columns are ignored.
    """
    overlaps = _overlaps(docs, benchmark).where("doc_id is not null")
    best = F.max_by(F.struct("word_at", "equal_words", "window_words"), F.struct("equal_words", -F.col("word_at")))
    return overlaps.groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id", "item_id", "b.*")


def _overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All passages of each text: ``text_key`` (its hash), ``doc_id`` of its rows, and what was found."""
    steps = Steps(docs.sparkSession, "benchmark")
    items = steps.keep(_item_seeds(benchmark), "items")
    seeds = items.select("item_id", F.explode(F.arrays_zip("keys", "places")).alias("s")).select("item_id", "s.keys", "s.places")
    seeds = seeds.toDF("item_id", "key", "item_at").distinct()
    bits = _filter_bits(seeds.select("key").distinct())
    lengths = items.select(F.least(F.size("item_words"), F.lit(WINDOW))).distinct().collect()  # at most WINDOW + 1 rows
    masks = sorted({m for (n,) in lengths if n for m in _masks_for(n)})
    found = steps.keep(_hits(docs, bits, masks), "hits")
    hits = found.select("text_key", "start", F.explode(F.arrays_zip("keys", "places")).alias("s")).select("text_key", "start", "s.keys", "s.places")
    hits = hits.toDF("text_key", "start", "key", "doc_at").join(seeds, "key")
    laid = hits.select("text_key", "start", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()
    stretches = found.select("text_key", "start", "doc_words").dropDuplicates(["text_key", "start"])
    pairs = laid.join(stretches, ["text_key", "start"]).join(items.select("item_id", "item_words"), "item_id")
    checked = pairs.select("text_key", "start", "item_id", "shift", "doc_words", "item_words").mapInArrow(
        _verify, "text_key long, item_id long, word_at long, equal_words long, window_words long"
    )
    return checked.join(found.select("text_key", "doc_id").distinct(), "text_key")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Columns stay as they are. Every row is judged by its own text, with or without
    an id.
    """
    steps = Steps(docs.sparkSession, "decontaminated")
    leaks = steps.keep(_overlaps(docs, benchmark).select("text_key").distinct(), "leaks").withColumnRenamed("text_key", "leak_key")
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak_key"], "left_anti")

"""A quality classifier: a factorisation machine over words and structure.

A document is a vector of hashed word shares, structure statistics and numeric
metadata. The machine adds to a linear score the interactions of all pairs of
entries, each weighted by the product of two short vectors. The sum over pairs
is half the difference between the square of the sum and the sum of the
squares, so it takes time linear in the entries.

The machine is fitted on a bounded sample of labelled documents and then
scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import Words, chunks, words_of

#: Words share so many entries.
WORD_ENTRIES = 4096
RANK = 8
#: At most so many labelled documents are used for fitting, those with the smallest id hashes.
SAMPLE_LIMIT = 5000
THRESHOLD = 0.7
#: Documents are turned into rows of numbers so many at a time.
MATRIX_ROWS = 512
_EPOCHS, _STEP_ROWS, _RATE, _DECAY = 30, 128, 0.02, 1e-4

_KINDS = np.zeros((6, 256), bool)
for _row, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?!'\"-()", b"#*$%&|<>@^~=_+\\/[]{}", b"\n", bytes(range(128, 192)))):
    _KINDS[_row, list(_bytes)] = True


def _structure(words: Words, extra: list[np.ndarray]) -> np.ndarray:
    """Shares of kinds of characters, word and text lengths, repetition, and the metadata."""
    size = np.maximum(np.diff(words.text_at), 1)
    n = words.counts
    columns = []
    for kind in _KINDS:
        total = np.concatenate(([0], np.cumsum(kind[words.data])))
        columns.append((total[words.text_at[1:]] - total[words.text_at[:-1]]) / size)
    hashes = words.hashes()
    owner = words.owner()
    own = np.unique(hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    columns += [np.log1p(n) / 10, size / np.maximum(n, 1) / 10, np.bincount(owner[own], minlength=len(n)) / np.maximum(n, 1)]
    return np.stack([*columns, *(np.log1p(np.maximum(np.nan_to_num(x), 0)) / 10 for x in extra)], axis=1)


def features(batch: pa.RecordBatch, metadata: Sequence[str]) -> np.ndarray:
    """One row per document: word shares of unit length, then structure and metadata."""
    words = words_of(batch.column("text"))
    entry = words.owner() * WORD_ENTRIES + (words.hashes() % np.uint64(WORD_ENTRIES)).astype(np.int64)
    shares = np.bincount(entry, minlength=batch.num_rows * WORD_ENTRIES).reshape(-1, WORD_ENTRIES).astype(np.float32)
    shares /= np.maximum(np.linalg.norm(shares, axis=1, keepdims=True), 1)
    extra = [batch.column(m).cast(pa.float64()).fill_null(0).to_numpy() for m in metadata]
    return np.hstack([shares, _structure(words, extra).astype(np.float32)])


@dataclass
class FactorisationMachine:
    """``bias``, linear ``weights``, pair ``factors`` and the scale of each entry."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    scale: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        x = rows * self.scale
        pairs = (x @ self.factors) ** 2 - (x * x) @ (self.factors**2)
        return self.bias[0] + x @ self.weights + 0.5 * pairs.sum(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -30, 30)))


def fit(rows: np.ndarray, good: np.ndarray, seed: int = 0) -> FactorisationMachine:
    """Fit by gradient steps on the logistic loss. Without rows of both labels all scores are the same."""
    random = np.random.default_rng(seed)
    entries = rows.shape[1]
    scale = np.ones(entries, np.float32)
    if len(rows):
        scale[WORD_ENTRIES:] = 1 / np.maximum(rows[:, WORD_ENTRIES:].std(axis=0), 1e-2)
        np.minimum(scale, 20, out=scale)
    share = (good.sum() + 1) / (len(good) + 2)
    machine = FactorisationMachine(
        np.array([np.log(share / (1 - share))], np.float32), np.zeros(entries, np.float32), random.normal(0, 0.01, (entries, RANK)).astype(np.float32), scale
    )
    if len(np.unique(good)) < 2:
        machine.factors[:] = 0
        return machine
    values = [machine.bias, machine.weights, machine.factors]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    steps = 0
    for _ in range(_EPOCHS):
        order = random.permutation(len(rows))
        for k in range(0, len(rows), _STEP_ROWS):
            own = order[k : k + _STEP_ROWS]
            x = rows[own] * scale
            error = ((machine.score(rows[own]) - good[own]) / len(own)).astype(np.float32)
            summed = x @ machine.factors
            slopes = [
                error.sum(keepdims=True),
                x.T @ error + _DECAY * machine.weights,
                x.T @ (error[:, None] * summed) - ((x * x).T @ error)[:, None] * machine.factors + _DECAY * machine.factors,
            ]
            steps += 1
            for v, slope, m, s in zip(values, slopes, first, second):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                v -= _RATE * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.999**steps)) + 1e-8)
    return machine


def held_out(doc_id: Column) -> Column:
    """Documents kept from the fit: the id's CRC-32 leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), limit: int = SAMPLE_LIMIT) -> FactorisationMachine:
    """A machine for ``quality`` 1, learnt from labelled documents that are not held out."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    sample = usable.groupBy("doc_id").agg(F.min("quality").cast("int").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", MATRIX_ROWS):
            found = [r.tobytes() for r in features(batch, metadata).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), pa.array(found)], ["doc_id", "good", "row"])

    chosen = docs.select("doc_id", "text", *metadata).join(F.broadcast(sample), "doc_id")
    found = chosen.select(F.col("doc_id").cast("long"), "text", *metadata, "good").mapInArrow(run, "doc_id long, good int, row binary")
    # Ids can repeat in ``docs``, so the limit holds for the rows too.
    rows = found.orderBy(F.xxhash64("doc_id"), "doc_id", "row").limit(limit).toArrow().sort_by([("doc_id", "ascending"), ("row", "ascending")])
    width = WORD_ENTRIES + len(_KINDS) + 3 + len(metadata)
    matrix = np.frombuffer(b"".join(rows["row"].to_pylist()), np.float16).reshape(-1, width).astype(np.float32)
    return fit(matrix, rows["good"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("n_chars",), threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    ``score`` is the estimated chance that ``labels`` would give the document
    quality 1; ``predicted`` is 1 from ``threshold`` on. Held-out documents
    never take part in the fit. ``metadata`` names numeric columns to use
    besides the text; nulls count as 0. Null and empty texts are scored like
    any other, by their missing words. Repeated rows get equal scores, and
    without usable labels all scores are 0.5.
    """
    machine = docs.sparkSession.sparkContext.broadcast(fit_on_labels(docs, labels, metadata))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", MATRIX_ROWS):
            scores = machine.value.score(features(batch, metadata)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", *metadata).mapInArrow(run, "doc_id long, score double")
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

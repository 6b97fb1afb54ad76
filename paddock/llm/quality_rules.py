"""Quality rules: plain text statistics and a language-model-free likelihood ratio.

A document passes the base rules if it has enough words and does not mostly
repeat itself. Beyond them it is judged by how much more likely its words are
among trusted documents than in the whole corpus. Both sides are multinomials
over hashed words and word pairs. The logarithm of the ratio is averaged over
the document's words and pairs, so length does not matter, and one fixed
threshold decides for every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import Words, chunks, mix, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Words and word pairs each take so many counters.
BUCKETS = 1 << 14
#: Each counter is smoothed with so many words, trusted as often as words are on average.
#: Words too rare to tell thus have a ratio near zero, in small corpora too.
PRIOR_WORDS = 20
#: Documents whose mean log-ratio is lower are rejected.
MIN_RATIO = -0.12

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_FACTORS = mix(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)
_SPACES = b" \t\n\r\x0b\x0c"


def _grams(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counters of all words and of all pairs within a text, and the text of each."""
    owner = words.owner()
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = mix(hashes[pair] * _FACTORS[0] + hashes[pair + 1])
    size = np.uint64(BUCKETS)
    return np.concatenate([hashes % size, pairs % size + size]).astype(np.int64), np.concatenate([owner, owner[pair]])


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each counter's words (first row) and word pairs (second row) occur in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * BUCKETS, np.int64)
        for batch in chunks(batches, "text"):
            words = words_of(batch.column("text"))
            total += np.bincount(_grams(words, words.hashes(lower=False))[0], minlength=2 * BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = np.zeros(2 * BUCKETS)
    for gram, n in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():  # at most 2 * BUCKETS rows
        counts[gram] = n
    return counts.reshape(2, BUCKETS)


def log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """For each counter, the logarithm of its share among trusted documents over that in all."""
    # Ids travel to the texts, not texts to the ids: a text is hundreds of times as large.
    trusted = F.broadcast(labels.where("quality = 1 and doc_id is not null").select("doc_id"))
    corpus, good = gram_counts(docs), gram_counts(docs.select("doc_id", "text").join(trusted, "doc_id", "left_semi"))
    part = good.sum(axis=1, keepdims=True) / np.maximum(corpus.sum(axis=1, keepdims=True), 1)
    expected = part * (corpus + PRIOR_WORDS)
    return np.log(np.divide(good + part * PRIOR_WORDS, expected, out=np.ones_like(good), where=expected > 0)).ravel()


def _repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Per text, how many words stand in three-word windows that the text has twice or more."""
    owner, counts = words.owner(), np.zeros(len(words.counts), np.int64)
    at = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else owner[:0]
    if not len(at):
        return counts
    windows = mix(hashes[at] * _FACTORS[0] + hashes[at + 1] * _FACTORS[1] + hashes[at + 2] * _FACTORS[2] + owner[at].astype(np.uint64) * _FACTORS[3])
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = at[order[np.append(same, False) | np.append(False, same)]]
    covered = np.zeros(len(owner), bool)
    for k in range(3):
        covered[again + k] = True
    return np.bincount(owner[covered], minlength=len(counts))


def _repeated_lines(text: bytes | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or b"").split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed", "kept")
_TYPES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, base_failed boolean, kept boolean"


def judge(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The measures and the verdict on every document.

    ``labels`` (``doc_id``, ``quality``) names trusted documents by quality 1;
    without any, only the base rules decide. Returns ``columns`` of ``docs``
    (by default ``doc_id``) with ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``,
    ``n_repeat_words``, ``ratio`` (mean log-ratio, 0 without words),
    ``base_failed`` and ``kept``. Columns of ``docs`` with one of these names
    are left out. A null or empty text has no words and fails the base rules.
    Repeated rows are judged each for itself and alike.
    """
    names = [c for c in columns or ["doc_id"] if c not in MEASURES]
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            texts = batch.column("_text")
            words = words_of(texts)
            hashes = words.hashes(lower=False)
            grams, owner = _grams(words, hashes)
            n, sizes = words.counts, np.bincount(owner, minlength=batch.num_rows)
            ratio = np.bincount(owner, ratios.value[grams], batch.num_rows) / np.maximum(sizes, 1)
            repeated = _repeated_words(words, hashes)
            in_word = np.zeros(len(words.data) + 1, np.int64)
            np.add.at(in_word, words.starts, 1)
            np.add.at(in_word, words.ends, -1)
            letters = np.cumsum(in_word)[:-1] * ((words.data & 0xC0) != 0x80)
            failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
            lines = [_repeated_lines(t.as_py()) for t in texts]
            found = [n, _sums(letters, words.text_at), _sums(_SYMBOL[words.data], words.text_at), np.array(lines, np.int64), repeated, ratio, failed, ~failed & (ratio >= MIN_RATIO)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *map(pa.array, found)], [*names, *MEASURES])

    rows = docs.select(*names, F.col("text").cast("binary").alias("_text"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "_text")
    return rows.mapInArrow(run, fields + _TYPES)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject; columns stay as they are."""
    row = F.struct(*(docs[c] for c in docs.columns)).alias("_row")
    judged = judge(docs.select("doc_id", "text", row), labels, ["_row"])
    return judged.where("kept").select("_row.*")

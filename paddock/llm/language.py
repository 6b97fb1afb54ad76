"""The language of documents and web pages, from all the evidence about them.

The text gives a likelihood for each language by its groups of three bytes.
What a page declares in its markup is weighed by how often pages in each
language declare it. The address gives a prior: how often the texts of the same
host are in each language, smoothed towards the host's site, that towards the
address suffix, and that towards all texts. A document has no address; its
source takes the place of the host, below all documents. All counts are grouped sums over
the whole table, without the page's own share. Bayes' rule joins the three.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.main_text import extract, train
from paddock.llm.page_layouts import labelled_pages
from paddock.llm.stored import Steps
from paddock.llm.url_rules import host_of
from paddock.llm.words import chunks, words_of

#: Groups of three bytes share so many counters for each language.
GRAMS = 1 << 13
#: A long text counts like so many independent groups at most; neighbours depend on each other.
TEXT_WEIGHT = 60
#: Each level of the address is smoothed with so many pages of the level above.
LEVEL_PAGES = 5.0
LEVELS = ("host", "site", "suffix")
_DECLARED = r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?\s*([a-z]{2,3})\b"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counters of all groups of three bytes, and the text of each."""
    words = words_of(texts)
    data = words.data.astype(np.int64)
    data[(data >= 65) & (data <= 90)] += 32
    owner = np.repeat(np.arange(len(texts)), np.diff(words.text_at))
    if len(data) < 3:
        return data[:0], owner[:0]
    at = np.flatnonzero(owner[2:] == owner[:-2])
    return (data[at] * 7919 + data[at + 1] * 271 + data[at + 2] * 31) % GRAMS, owner[at]


@dataclass
class TextModel:
    """``languages`` and the logarithm of each counter's share in them."""

    languages: list[str]
    shares: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Logarithms, one row per text; all 0 for a text that is too short."""
        grams, owner = _grams(texts)
        n = np.bincount(owner, minlength=len(texts))
        total = np.stack([np.bincount(owner, s[grams], len(texts)) for s in self.shares], axis=1)
        return total / np.maximum(n, 1)[:, None] * (n * TEXT_WEIGHT / (n + TEXT_WEIGHT))[:, None]


def learn_languages(docs: DataFrame) -> TextModel:
    """A model of every language named in ``lang``, from all documents that name one."""
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * GRAMS, np.int64)
        for batch in chunks(batches, "text"):
            own = np.searchsorted(languages, batch.column("lang").to_pylist())
            grams, owner = _grams(batch.column("text"))
            counts += np.bincount(own[owner] * GRAMS + grams, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])

    if not languages:
        return TextModel([], np.zeros((0, GRAMS)))
    counts = np.ones(len(languages) * GRAMS)
    for gram, n in known.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():  # GRAMS rows a language at most
        counts[gram] += n
    counts = counts.reshape(len(languages), GRAMS)
    return TextModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _vectors(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, n)


def _normal(logs: np.ndarray) -> np.ndarray:
    chance = np.exp(logs - logs.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def _evidence(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Documents and pages in one form: ids, address levels, declared language and content."""
    source = F.concat(F.lit("source "), F.coalesce("source", F.lit("")))
    own = docs.select(F.col("doc_id").cast("long"), source.alias("host"), F.lit("documents").alias("site"), F.lit("documents").alias("suffix"), F.lit(False).alias("is_page"), F.col("text").alias("content"))
    declared = F.lower(F.regexp_extract("html", _DECLARED, 1))
    host = host_of(F.col("url"))
    web = pages.select(
        F.col("page_id").cast("long"),
        "url",
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("site"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.when(declared != "", declared).alias("declared"),
        F.lit(True).alias("is_page"),
        F.col("html").alias("content"),
    )
    return own.unionByName(web, allowMissingColumns=True)


def text_languages(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """The most likely language of every row of ``docs`` and of ``pages``.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``pages`` has
    ``page_id``, ``url`` and ``html``. The languages are those that ``lang``
    names; it is learnt from and never evidence, so documents without it get
    one. Returns ``doc_id`` or ``page_id`` (the other is null), ``url``,
    ``declared`` (null if a page declares none), ``text_language`` (by the main
    text alone), ``language`` and its ``probability``. Missing evidence has no
    weight: an empty text gets the most frequent language of its host, or of
    all texts. Of equally likely languages the first by name is returned; if no
    document names a language, all are null.
    Repeated rows each count and each come back; other columns are ignored.
    """
    model = learn_languages(docs)
    size = len(model.languages)
    if not size:
        unknown = [F.lit(None).cast(kind).alias(name) for name, kind in (("text_language", "string"), ("language", "string"), ("probability", "double"))]
        return _evidence(docs, pages).select("doc_id", "page_id", "url", "declared", *unknown)
    shared = docs.sparkSession.sparkContext.broadcast((model, train(labelled_pages())))
    steps = Steps(docs.sparkSession, "languages")

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_model, tree_model = shared.value
        for batch in chunks(batches, "content"):
            texts, is_page = batch.column("content"), batch.column("is_page")
            if is_page.true_count:
                main = pa.array(extract(tree_model, texts.filter(is_page).fill_null("").to_pylist()), texts.type)
                texts = pc.replace_with_mask(texts, is_page, main)
            logs = text_model.likelihoods(texts)
            columns = [pa.array(list(x), pa.list_(pa.float64())) for x in (logs, _normal(logs))]
            kept = batch.schema.names[:-2]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, "text_logs", "by_text"])

    names = ["doc_id", "page_id", "url", "declared", *LEVELS]
    fields = "doc_id long, page_id long, url string, declared string, host string, site string, suffix string"
    rows = _evidence(docs, pages).select(*names, "is_page", "content")
    read = steps.keep(rows.mapInArrow(read_texts, f"{fields}, text_logs array<double>, by_text array<double>"), "texts")

    sums = F.array(*(F.sum(F.col("by_text")[k]) for k in range(size)))
    hosts = steps.keep(read.groupBy(*LEVELS).agg(sums.alias("by_text")), "hosts")
    levels = hosts.withColumnRenamed("by_text", "in_host")
    for level in LEVELS[1:]:
        levels = levels.join(hosts.groupBy(level).agg(sums.alias(f"in_{level}")), level)
    everywhere = hosts.agg(sums).first()[0] or [0.0] * size
    by_declared = read.where("declared is not null").groupBy("declared").agg(sums.alias("in_declared"))
    declared_total = by_declared.agg(F.array(*(F.sum(F.col("in_declared")[k]) for k in range(size))), F.count("*")).first()
    total, kinds = np.array([x or 0.0 for x in declared_total[0]]), declared_total[1]

    def join_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array(model.languages)
        for batch in batches:
            own = _vectors(batch.column("by_text"), size)
            count = np.maximum(np.array(everywhere) - own, 0) + 1
            prior = count / count.sum(axis=1, keepdims=True)
            for level in reversed(LEVELS):
                count = np.maximum(_vectors(batch.column(f"in_{level}"), size) - own, 0) + LEVEL_PAGES * prior
                prior = count / count.sum(axis=1, keepdims=True)
            logs = _vectors(batch.column("text_logs"), size) + np.log(prior)
            has = ~batch.column("in_declared").is_null().to_numpy(zero_copy_only=False)
            told = np.maximum(_vectors(batch.column("in_declared"), size) - own[has], 0)
            logs[has] += np.log((told + 1) / (np.maximum(total - own[has], 0) + kinds + 1))
            chance = _normal(logs)
            columns = [
                *(batch.column(c) for c in ("doc_id", "page_id", "url", "declared")),
                pa.array(languages[own.argmax(axis=1)]),
                pa.array(languages[chance.argmax(axis=1)]),
                pa.array(chance.max(axis=1)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "page_id", "url", "declared", "text_language", "language", "probability"])

    joined = read.join(levels.drop("site", "suffix"), "host").join(by_declared, "declared", "left")
    result = "doc_id long, page_id long, url string, declared string, text_language string, language string, probability double"
    return joined.mapInArrow(join_evidence, result)

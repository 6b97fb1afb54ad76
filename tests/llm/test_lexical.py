"""Ranked search against a plain score of every document."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F
from rows import odd_documents, prose

from paddock.llm import lexical
from paddock.llm.stored import Steps

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_ranks(docs, items, most=10):
    held = {k: terms(text) for k, text in docs if terms(text)}
    total, count = sum(sum(t.values()) for t in held.values()), len(held)
    holders = Counter(t for own in held.values() for t in own)
    for item, text in items:
        asked, scores = terms(text), []
        for k, own in held.items():
            m = 25 + 75 * sum(own.values()) * count // total
            weights = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) for t in asked if t in own}
            score = sum(n * weights[t] * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t, n in asked.items() if t in own)
            if score > 0:
                scores.append((-score, k))
        for rank, (score, k) in enumerate(sorted(scores)[:most], 1):
            yield item, rank, k, -score


def test_ranks_equal_a_full_scan(spark):
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    more = [(1000 + k, prose(k % 150, 5 + 37 * k % 400)) for k in range(600)] + [(2000, "Äpfel-Birnen 42 äpfel"), (2001, "x" * 50 + " the")]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string")).repartition(3).cache()
    items = [(k, prose(k, 25)) for k in range(0, 60, 3)] + [(100, None), (101, " ... "), (102, "äpfel BIRNEN"), (103, "nowhere-to-be-found"), (104, "the the of and"), (105, prose(99, 20_000))]
    found = lexical.rank_documents(docs, spark.createDataFrame(items + items[:2], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranks(docs.collect(), items))


def test_no_bound_is_below_its_score(spark):
    rows = [(k, " ".join([prose(k, 60)] * (1 + k % 4))) for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = lexical.index_documents(docs, Steps(spark, "test"))
    assert index.documents == 500 and index.terms == sum(len(text.split()) for _, text in rows)
    own = spark.createDataFrame([(k, text) for k, text in rows[:9]], "query long, text string")
    weighed = lexical._term_rows(own, ["query"]).select("query", "term", F.lit(7).cast("long").alias("weight")).cache()
    asked = weighed.groupBy("query").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")).withColumn("least", F.lit(1.0))
    bounds = lexical._meet(index, asked, 1000, None)
    scores = lexical._scores(index, bounds, weighed)
    both = bounds.join(scores, ["query", "doc_id"]).cache()
    assert both.count() == scores.count() > 500 and both.where("bound < score").isEmpty()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert [tuple(r)[:3] for r in lexical.rank_documents(docs, items).collect()] == [(1, 1, 1)]
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0

"""The manifest against a plain Merkle tree."""

import hashlib

import pytest
from pyspark.sql import functions as F
from rows import odd_documents

from paddock.llm import manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(digests):
    """The root, and for each leaf its siblings as (before, after) from its own level up."""
    paths, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for path, k in zip(paths, at):
            start = k // 8 * 8
            path.append(("".join(level[start:k]), "".join(level[k + 1 : start + 8])))
        level, at = [h("".join(level[k : k + 8])) for k in range(0, len(level), 8)], [k // 8 for k in at]
    return level[0], paths


def plain_audit(rows):
    by_lang = {}
    for r in rows:
        by_lang.setdefault(r.lang, []).append(r)
    subroots, places = [], []
    for lang in sorted(by_lang, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(by_lang[lang], key=lambda r: (r.doc_id is not None, r.doc_id or 0, plain_leaf(r, r.text)))
        root, paths = plain_tree([plain_leaf(r, r.text) for r in own])
        subroots.append(root)
        places.append(list(zip(own, paths)))
    top, upper = plain_tree(subroots)
    for subroot, own, rest in zip(subroots, places, upper):
        for r, path in own:
            node = plain_leaf(r, r.received)
            for before, after in path + rest:
                node = h(before + node + after)
            yield r.doc_id, plain_leaf(r, r.text), subroot, top, h("".join(a + b for a, b in path + rest)), node, node == top


@pytest.mark.parametrize("copies", [1, 14])
def test_audit_equals_a_plain_tree(spark, copies):
    docs = odd_documents(spark).where("length(text) < 1000 or text is null")
    docs = docs.crossJoin(spark.range(copies).toDF("k")).withColumn("doc_id", F.col("doc_id") + 1000 * F.col("k"))
    docs = docs.withColumn("received", F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("."))).otherwise(F.col("text"))).cache()
    found = [tuple(r) for r in manifest.audit(docs, "received").collect()]
    expected = list(plain_audit(docs.collect()))
    order = lambda r: (r[0] is not None, r[0] or 0, r[1:6])
    assert sorted(found, key=order) == sorted(expected, key=order)
    assert {r[6] for r in found} == {True, False}


def test_single_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    one = docs.where("doc_id = 3")
    (row,) = manifest.audit(one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == h("")
    assert manifest.audit(docs.limit(0)).count() == 0

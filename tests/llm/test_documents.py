"""Operators on documents against plain versions, and their results for odd rows."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from rows import no_documents, odd_documents, prose

from paddock.llm import decontamination, language, mixture, quality_model, quality_rules, shards, simhash
from paddock.llm.components import components
from paddock.llm.stored import Steps

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(k, 0 if k in (47, 48) else 1, 0) for k in range(0, 49, 2)] + [(47, 0, None), (None, 1, 0), (3, None, 0), (900, 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(nodes, near):
    groups = {n: n for n in nodes}

    def root(n):
        while groups[n] != n:
            n = groups[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                groups[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    bits = {r.doc_id: plain_fingerprint(r.text) for r in rows if r.doc_id is not None}
    groups = plain_groups(sorted(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4)
    for r in found:
        if r.doc_id is not None:
            assert (int(r.fingerprint, 16), r.component_id) == (bits[r.doc_id], groups[r.doc_id])
            assert re.fullmatch("[0-9a-f]{16}", r.fingerprint)


def test_large_postings_in_blocks_lose_no_link(spark):
    random = np.random.default_rng(1)
    near = {int(b) for b in np.int64(0x1234567) ^ (np.int64(1) << random.integers(0, 20, 300)) ^ (np.int64(1) << random.integers(0, 20, 300))}
    far = {int(b) for b in random.integers(-(2**62), 2**62, 50)}
    bits = spark.createDataFrame([(b,) for b in sorted(near | far)], "bits long")
    steps = Steps(spark, "test")
    mask = (1 << 64) - 1
    expected = plain_groups(sorted(near | far), lambda a, b: ((a ^ b) & mask).bit_count() <= 2)
    for block in (20, 8192):
        links = simhash.links(bits, steps, max_bits=2, block=block)
        assert all(((a ^ b) & mask).bit_count() <= 2 for a, b in links.collect())
        roots = {r.node: r.root for r in components(links, steps).collect()}
        found = defaultdict(set)
        for b in near | far:
            found[roots.get(b, b)].add(b)
        whole = defaultdict(set)
        for b, g in expected.items():
            whole[g].add(b)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, whole.values()))


def test_components_of_paths_hubs_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 560)] + [(7, 7), (8, 9), (9, 8)]
    found = components(spark.createDataFrame(links, "a long, b long"), Steps(spark, "test")).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.root].add(r.node)
    assert sorted(map(len, groups.values())) == [2, 60, 61] and all(root in nodes for root, nodes in groups.items())


def test_one_document_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = Counter(r[0] for r in kept.select("doc_id").collect())
    assert 3 in ids and 45 not in ids and ids[5] == 2 and ids[None] == 1 and {40, 41, 42} & set(ids) == {40}


def test_benchmark_passages_are_found_with_replaced_words(spark, docs):
    items = [(k, prose(1000 + k, 30)) for k in range(4)] + [(9, prose(1000, 30)), (10, None), (11, ""), (12, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = items[0][1].split()
    changed = [w if k % 7 else "other" for k, w in enumerate(words)]
    half = [w if k % 2 else "other" for k, w in enumerate(words)]
    planted = [
        (100, "before it " + items[1][1] + " after"),
        (101, "BEFORE, " + " | ".join(w.upper() + "###" for w in words)),
        (102, prose(5, 50) + " " + " ".join(changed)),
        (103, prose(6, 50) + " " + " ".join(half)),
        (104, " ".join(reversed(words))),
        (105, " ".join(items[2][1].split()[8:22])),
    ]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    found = decontamination.benchmark_overlaps(both, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(100, 1), (101, 0), (102, 0), (105, 2)]
    left = decontamination.decontaminate(both, benchmark)
    assert left.count() == both.count() - 4 and left.columns == both.columns


def plain_words(text):
    return [w for w in (re.sub(r"[^0-9A-Za-z\x80-\U0010ffff]", "", w).lower() for w in WORD.findall(text or "")) if w]


def holds_passage(doc, item):
    width = min(13, len(item))
    windows = [item[k : k + width] for k in range(len(item) - width + 1)] if item else []
    return any(sum(a == b for a, b in zip(w, doc[k : k + width])) >= 0.8 * width for w in windows for k in range(len(doc) - width + 1))


def test_every_passage_is_found_whatever_its_length(spark):
    random = np.random.default_rng(5)
    items = [(n, " ".join(f"w{n}x{k}" for k in range(n))) for n in range(1, 18)]
    rows = []
    for n, text in items:
        for changes in range(4):
            words = text.split()
            for k in random.permutation(n)[:changes]:
                words[k] = "other"
            rows.append((n % 6 if changes else None, prose(n, 20) + " " + " ".join(words) + " " + prose(n + 50, 5)))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    holders = [(k, item) for k, text in rows for item, own in items if holds_passage(plain_words(text), plain_words(own))]
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, item) for k, item in holders if k is not None}
    clean = [text for _, text in rows if not any(holds_passage(plain_words(text), plain_words(own)) for _, own in items)]
    assert sorted(r.text for r in decontamination.decontaminate(docs, benchmark).collect()) == sorted(clean)


def test_every_allowed_set_of_replaced_words_leaves_a_seed():
    for width in range(1, decontamination.WINDOW + 1):
        masks = [decontamination._ALL_MASKS[m] for m in decontamination._masks_for(width)]
        for gone in combinations(range(width), int(width - 0.8 * width + 1e-9)):
            assert any(set(gone).isdisjoint(p + at for p in mask) for mask in masks for at in range(width - mask[-1]))


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(order)}
    targets, open_sources, rest = {}, set(order), sum(sizes.values())
    while open_sources:
        share = {s: rest * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        over = {s for s in open_sources if share[s] > 3 * sizes[s]}
        if not over:
            return targets | share
        targets |= {s: 3 * sizes[s] for s in over}
        rest -= sum(3 * sizes[s] for s in over)
        open_sources -= over
    return targets


def test_mixture_meets_the_targets_of_sources(spark):
    rows = [(k, prose(k, 20 + k % 90), "big" if k % 3 else ("tiny", None, "a", "b")[k // 3 % 4]) for k in range(900)]
    docs = spark.createDataFrame(rows + [(2000, "x " * 40, "one"), (2001, None, "none")], "doc_id long, text string, source string")
    found = mixture.mixed_sizes(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = defaultdict(int)
    for _, text, source in docs.collect():
        sizes[source] += len(WORD.findall(text or ""))
    targets, taken = plain_targets(sizes), defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and r.taken in {0, r.size, 2 * r.size, 3 * r.size}
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02)
    again = {r.doc_id: r.taken for r in mixture.mixed_sizes(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in found}


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(k, "five words in each text", "s" if k % 2 else "t", k % 8 // 2) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liking int")
    sized, plan = mixture.mixing_plan(docs, preference="liking")
    mean = {r.preference: r.n for r in mixture.copies(sized, plan).groupBy("preference").agg(F.avg("copies").alias("n")).collect()}
    assert mean[0.0] == 0 and mean[1.0] < mean[2.0] < mean[3.0]


def test_longer_texts_are_taken_more_often_and_targets_are_still_met(spark):
    rows = [(k, "word " * (10 if k % 2 else 500), "s" if k % 3 else "t") for k in range(3000)]
    found = mixture.mixed_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in ("s", "t"):
        own = [r for r in found if rows[r.doc_id][2] == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
        short, long = (np.mean([r.copies for r in own if r.size == n]) for n in (10, 500))
        assert 0 < short < long


def test_mixed_documents_are_whole_rows(docs):
    mixed = mixture.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.unionAll(docs).unionAll(docs)).isEmpty()


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_a_plain_count(docs, labels):
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = quality_rules.judge(docs, labels).collect()
    assert len(found) == docs.count()
    for r in found:
        n, letters, symbols, lines, repeated = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, letters, symbols, lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n) and not (r.base_failed and r.kept)
    assert {r.doc_id for r in found if r.kept} >= set(range(40))


def test_words_unlike_trusted_documents_are_rejected(spark):
    good = [(k, prose(k, 120)) for k in range(300)]
    bad = [(1000 + k, " ".join(w + "%%%" for w in prose(k, 120).split())) for k in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(0, 300, 2)], "doc_id long, quality int")
    assert {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()} == set(range(300))


def test_classifier_separates_held_out_documents(spark):
    good = [(k, prose(k, 60)) for k in range(300)]
    bad = [(1000 + k, prose(k, 60).upper() + " !!") for k in range(300)]
    docs = spark.createDataFrame(good + bad + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 1000)) for k, _ in good + bad], "doc_id long, quality int")
    found = quality_model.score_quality(docs, labels, metadata=()).collect()
    assert len(found) == 602 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    own = [r for r in found if r.held_out and r.doc_id < 5000]
    assert np.mean([r.predicted == (r.doc_id < 1000) for r in own]) > 0.95


def test_classifier_sample_is_bounded_when_ids_repeat(spark, monkeypatch):
    docs = spark.createDataFrame([(k % 40, prose(k, 30)) for k in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int")
    fitted = []
    monkeypatch.setattr(quality_model, "fit", lambda rows, good: fitted.append((rows, good)))
    quality_model.fit_on_labels(docs, labels, limit=20)
    assert fitted[0][0].shape[0] == 20 == len(fitted[0][1])


def test_pair_interactions_equal_the_sum_over_pairs():
    random = np.random.default_rng(0)
    machine = quality_model.FactorisationMachine(np.array([0.3]), random.normal(size=6), random.normal(size=(6, 2)), np.ones(6))
    x = random.normal(size=6)
    pairs = sum(x[i] * x[j] * machine.factors[i] @ machine.factors[j] for i in range(6) for j in range(i))
    assert machine.margin(x[None])[0] == pytest.approx(0.3 + x @ machine.weights + pairs)


def test_shards_are_gapless_and_grow_by_moves_into_the_new_one(spark, docs):
    clash = [F.lit("x").alias(c) for c in ("offset", "in_shard", "in_part")]
    many = docs.select("doc_id", "text").union(spark.range(5000).select(F.col("id") + 100, F.lit("x"))).select("*", *clash)
    found = shards.shard_documents(many, 24).collect()
    assert len(found) == many.count()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24) and r.text_crc32 == crc32((r.text or "").encode()) and r.size == len((r.text or "").encode()) + 8
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 5000 / 25 * 0.7 < sum(r.grown_shard == 24 for r in found) < 5000 / 25 * 1.3
    grown = {r.doc_id: r.shard for r in shards.shard_documents(many, 25).collect()}
    assert all(grown[r.doc_id] == r.grown_shard for r in found)


def test_languages_of_documents(spark, docs):
    pages = spark.createDataFrame(
        [(1, "http://a.example.de/x", f"<html lang='de'><body><article><p>{prose(70, 60, 'de')}</p></article></body></html>"), (2, None, None), (3, "http://a.example.de/", "<html lang=de><body></body></html>")],
        "page_id long, url string, html string",
    )
    found = language.text_languages(docs, pages).collect()
    assert len(found) == docs.count() + 3
    by_page, by_doc = {r.page_id: r for r in found}, {r.doc_id: r for r in found}
    assert by_page[1].language == by_page[3].language == "de" and by_page[1].declared == "de" and by_page[2].language
    assert all(by_doc[k].language == ("de" if k % 4 == 0 else "en") for k in range(40))


def test_empty_tables_give_empty_results(spark, docs, labels):
    none = no_documents(spark)
    no_items = spark.createDataFrame([], "item_id long, text string")
    no_labels = labels.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        simhash.near_duplicates(none),
        simhash.drop_near_duplicates(none),
        decontamination.benchmark_overlaps(none, no_items),
        decontamination.benchmark_overlaps(docs, no_items),
        mixture.mixed_sizes(none),
        mixture.mix_documents(none),
        quality_rules.judge(none, no_labels),
        quality_model.score_quality(none, no_labels),
        shards.shard_documents(none),
        language.text_languages(none, pages),
    ):
        assert result.count() == 0
    assert {r.score for r in quality_model.score_quality(docs, no_labels).collect()} == {0.5}
    assert quality_rules.judge(docs, no_labels).where("kept = base_failed").isEmpty()
    assert {r.language for r in language.text_languages(docs.withColumn("lang", F.lit(None).cast("string")), pages).collect()} == {None}

"""Operators on web pages against plain versions and exact round trips."""

import hashlib

import pytest

from paddock.llm import main_text, url_rules, warc
from paddock.llm.page_layouts import labelled_pages

PAGES = "page_id long, url string, html string, text string, host string"
# A record made up for the test: what looks like one inside a payload must not count.
FORGED = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:777>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"

# Likewise made up: lengths that are no numbers or too large for one.
WRONG_LENGTHS = "".join(f"WARC/1.1\r\nContent-Length: {a}\r\n\r\nContent-Length: {b}\r\n\r\nx" for a, b in ((40, "many"), ("²", 1), ("9" * 30, 1), ("9" * 5000, 1), (40, "9" * 5000)))


@pytest.fixture
def small_splits(spark):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def test_archives_round_trip_over_small_splits(spark, small_splits):
    payloads = ["x" * 1500, "x" * 1500, None, "", "abc" + FORGED + "tail" * 300, "WARC/1.1\r\n", FORGED, "é" * 700, "\r\n\r\nWARC/1.1\r\n\r\n\r\n" * 90, "abc" + FORGED + "tail" * 300, "short", "short", WRONG_LENGTHS]
    rows = [(k, None if k == 3 else "a\r\nb", h, "t", "h") for k, h in enumerate(payloads)]
    found = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(rows, PAGES).repartition(3)).collect()}
    assert len(found) == len(rows)
    for k, html in enumerate(payloads):
        data = (html or "").encode()
        last = max(j for j, other in enumerate(payloads) if (other or "") == (html or ""))
        again = len(data) >= 1000 and last != k
        assert tuple(found[k])[1:] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last if again else None)


def test_longest_rule_wins(spark):
    rules = [("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("example.com", "/en/a", "allow"), ("net", "/fr/", "block"), ("net", "/fr/", "allow"), (None, "/", "block")]
    urls = [
        ("https://example.com/en/1?q", "Example.com/en/".lower(), "block"),
        ("https://WWW.Example.COM/en/x", "www.example.com/en/", "allow"),
        ("http://b.example.com/en/abc", "example.com/en/a", "allow"),
        ("http://notexample.com/en/", "com/", "allow"),
        ("http://example.com", None, "allow"),
        ("http://a.net/fr/", "net/fr/", "block"),
        ("http://a.net/frx", None, "allow"),
        ("http://a.b.c.d.e.com/#/en/", "com/", "allow"),
        ("example.com/en/", None, "allow"),
        (None, None, "allow"),
        ("", None, "allow"),
    ]
    urls += [(f"http://h{k}.example.com/en/{k}", "example.com/en/", "block") for k in range(300)]
    pages = spark.createDataFrame([(k, u, None, None, None) for k, (u, _, _) in enumerate(urls)] * 2, PAGES)
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        assert (r.rule, r.verdict) == urls[r.page_id][1:], urls[r.page_id]
    none = url_rules.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"), otherwise="block")
    assert none.where("verdict = 'block' AND rule IS NULL").count() == 2 * len(urls)


def page(body):
    return f"<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_article_is_kept_without_its_surroundings(spark):
    story = "<h1>Head &amp; line</h1><p>One  <b>bold</b>\n text&eacute;.<br>Next</p><p>Second paragraph with a <a href='#'>link</a> in it.</p>"
    expected = "Head & line\nOne bold texté. Next\nSecond paragraph with a link in it."
    nav = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>More</a></li></ul></nav>"
    extras = "<aside class='sidebar'><p>Other stories to read on this site today.</p></aside><div class='cookie notice'>We use cookies.</div><form><label>Search</label></form><footer>&copy; Someone</footer>"
    comments = "<section class='comments'><div class='comment'><p>What a fine story this was, I read it twice.</p></div></section>"
    cases = [
        (nav + f"<article>{story}</article>" + extras + comments, expected),
        (f"<div class='page'>{nav}<main>{story}<div class='ad'>Buy now</div></main>{extras}</div>", expected),
        (nav + f"<article>{story}<p>Not closed<p>twice</article><script>var a='<p>x</p>'</script>", expected + "\nNot closed\ntwice"),
        (nav, ""),
        ("", ""),
    ]
    rows = [(k, "u", page(body), "old", "h") for k, (body, _) in enumerate(cases)] + [(90, None, None, None, None), (91, "u", "", None, None), (92, "u", "<<<>&#;</p>", None, None)]
    found = {r.page_id: r for r in main_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(found) == len(rows) and found[90].text == found[91].text == ""
    for k, (_, text) in enumerate(cases):
        assert found[k].text == text and found[k].n_chars == len(text)


def test_broken_markup_is_read_to_its_end():
    # Broken markup made up for the test, with the texts that a browser would show.
    cases = [
        ("a<![foo[ x ]]>b", ["ab"]),
        ("<p>1 < 2 &amp; 3<4</p>", ["1 < 2 & 3<4"]),
        ("a<!-- <p>no</p> --!>b<!-->c<!-- no end <p>", ["abc"]),
        ("<![if !IE]><p title='x > y'>a</p><![endif]><p", ["a"]),
        ("<svg/><p>a</p><SCRIPT>if (a<b) '</p>'</script ><p>b</p><script><p>c", ["a", "b"]),
        ("<a href=x/>link</a></ x></>text", ["linktext"]),
    ]
    for html, texts in cases:
        assert [t for t in main_text.Tree(html).texts if t] == texts, html


@pytest.mark.parametrize("part", ["<div>", "<a b='", "<!--", "<![CDATA[", "<a ", "<script>", "<", "</", "&", "= "])
def test_repeated_broken_markup_takes_linear_time(part):
    tree = main_text.Tree(part * 100_000 + "</p>" * 100_000)
    assert len(tree.parents) <= 100_002


def test_held_out_layouts_are_mostly_right():
    model, right, total = main_text.train(labelled_pages(400, seed=0)), 0, 0
    for html in labelled_pages(150, seed=1):
        tree = main_text.Tree(html)
        chances = main_text.marginals(model, [tree])[0]
        for text, state, chance in zip(tree.texts, tree.states(), chances):
            if text:
                right, total = right + ((state == main_text.ARTICLE) == (chance[main_text.ARTICLE] > 0.5)), total + 1
    assert right / total > 0.9


def test_marginals_equal_a_sum_over_all_states():
    from itertools import product

    import numpy as np

    model = main_text.train(labelled_pages(100))
    tree = main_text.Tree("<body><div class='ad'><p>a b</p></div><article><p>c</p></article></body>")
    total = np.zeros((len(tree.parents), 3))
    for states in product(range(3), repeat=len(tree.parents)):
        log = model.root[states[0]] + sum(model.edge[states[p], s] for p, s in zip(tree.parents[1:], states[1:]))
        log += sum(model.evidence[e][s] for s, own in zip(states, tree.evidence) for e in own if e in model.evidence)
        total[np.arange(len(states)), states] += np.exp(log)
    assert np.allclose(main_text.marginals(model, [tree])[0], total / total.sum(axis=1, keepdims=True))


def test_empty_page_tables(spark):
    none = spark.createDataFrame([], PAGES)
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    assert main_text.main_texts(none).count() == url_rules.judge_urls(none, rules).count() == warc.archive_pages(none).count() == 0


@pytest.mark.parametrize(
    "part,kept",
    [
        ("<p><a name='top'>{p}</p><p>{p}</p>", ["{p}", "{p}"]),
        ("<p>{p}</p><p><a href='/x'>A whole linked paragraph</a></p>", ["{p}", "A whole linked paragraph"]),
        ("<p>{p}</p><ul><li>First point of it</li><li>second</li><li>end</li></ul>", ["{p}", "First point of it", "second", "end"]),
        ("<p>{p} <math><mi>x</mi><mo>=</mo><mn>2</mn></math> so</p>", ["{p} x=2 so"]),
        ("<p>{p} <a href='/open'>never closed</p><p>{p}</p>", ["{p} never closed", "{p}"]),
    ],
)
def test_article_text_survives_links_lists_and_formulas(part, kept):
    words = "word " * 39 + "word"
    around = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>", "<footer>All rights reserved</footer>"
    page = f"<html><body>{around[0]}<article><h1>Title here</h1>{part.format(p=words)}</article>{around[1]}</body></html>"
    model = main_text.train(labelled_pages())
    assert main_text.extract(model, [page]) == ["\n".join(["Title here", *(k.format(p=words) for k in kept)])]

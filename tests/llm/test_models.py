"""Trained models: slopes against differences, held-out accuracy, and counts against plain Python.

All texts, insults and pages are made up for the tests.
"""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagemine.llm import html_text, ngram_model, toxicity


def _agree(weights, slopes, loss):
    """Slopes of each weight array equal the difference quotient at their steepest place."""
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old, width = weights[name][at], 1e-3
        around = []
        for shift in (width, -width):
            weights[name][at] = old + shift
            around.append(loss())
        weights[name][at] = old
        assert slope[at] == pytest.approx((around[0] - around[1]) / (2 * width), rel=0.02, abs=1e-5), name


def test_toxicity_slopes():
    net = toxicity.ToxicityNet(1)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    words = [b"one", b"three", b"seventeen", b"x"]
    inputs, rng = toxicity.word_inputs(words), np.random.default_rng(0)
    ids, inside = rng.integers(0, 4, (5, 6)), np.arange(6) < np.array([6, 1, 3, 6, 2])[:, None]
    truth = np.array([1, 0, 1, 0, 0])

    def loss(slopes=False):
        vectors = net.embed(inputs).astype(np.float64)
        logits, kept = net.run(net.gates(vectors), ids, inside, keep=True)
        if slopes:
            return net.slopes(inputs, vectors, ids, inside, kept, 1 / (1 + np.exp(-logits)) - truth)
        return float((np.logaddexp(0, logits) - truth * logits).sum())

    _agree(net.weights, loss(slopes=True), loss)


def test_windows_cover_every_word_and_overlap():
    lengths = np.array([0, 1, 32, 33, 56, 57, 500])
    doc, first, length = toxicity.windows(lengths)
    starts = np.cumsum(lengths) - lengths
    for d, size in enumerate(lengths):
        own = sorted(zip(first[doc == d] - starts[d], length[doc == d]))
        assert {i for a, n in own for i in range(a, a + n)} == set(range(size))
        assert all(b <= a + n for (a, n), (b, _) in zip(own, own[1:]))


def test_toxicity_of_held_out_texts(spark, odd_docs, no_docs, odd_texts):
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(500)]
    bad = ["grobnak" + end for end in ("", "s", "ish", "er", "led", "ton")]

    def text(toxic):
        made = rng.choices(words, k=rng.randint(20, 150))
        for _ in range(3 * toxic):
            made[rng.randrange(len(made))] = rng.choice(bad).upper() + rng.choice(["", "!", ","])
        return " ".join(made)

    docs = spark.createDataFrame([(i, text(i % 3 == 0)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.95
    odd = toxicity.toxicity_scores(odd_docs, labels.filter("toxic = 0")).collect()
    assert len(odd) == len(odd_texts) and {r.score for r in odd} == {0.0}
    assert toxicity.toxicity_scores(no_docs, labels).count() == 0


@pytest.mark.parametrize("priors", [(), (5.0,), (5.0, 2.0), (5.0, 2.0, 0.5)])
def test_log_probabilities_equal_plain_ones(odd_docs, no_docs, odd_texts, priors):
    held_out = F.col("doc_id") % 4 == 1
    texts = [(t or "").encode().lower().split() + [b""] for t in odd_texts]
    grams = lambda t: [([b""] + t)[max(i - n, 0):i + 2] for i in range(len(t)) for n in range(min(i, len(priors) - 1) + 1)]
    known = [t for i, t in enumerate(texts) if i % 4 != 1]
    count = Counter((w,) for t in known for w in t) + Counter(tuple(g) for t in known for g in grams(t) if priors)
    total, distinct = sum(len(t) for t in known), len({w for t in known for w in t})

    def chance(word, before):
        if not before:
            return (count[word,] + 1) / (total + distinct + 1)
        prior = priors[len(before) - 1]
        return (count[*before, word] + prior * chance(word, before[1:])) / (count[before] + prior)

    def log_chance(t):
        behind = [b""] + t
        return sum(math.log10(chance(w, tuple(behind[max(i + 1 - len(priors), 0):i + 1]))) for i, w in enumerate(t))

    words = {w for t in known for w in t} | {b"never seen"}
    for before in [(b"river",), (b"river", b"stone")][:len(priors)]:
        assert sum(chance(w, before) for w in words) == pytest.approx(1)
    # one block; many that meet at once; many that meet in groups
    for size, fanout in ((20_000_000, 9), (20_000, 1000), (8_000, 3)):
        rows = ngram_model.score_texts(odd_docs, held_out, priors, block_bytes=size, fanout=fanout).collect()
        assert len(rows) == len(texts)
        for r in rows:
            t = texts[r.doc_id]
            assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 4 == 1, len(t), total)
            assert r.n_known == sum(count[w,] > 0 for w in t)
            assert r.base_score == pytest.approx(sum(math.log10(chance(w, ())) for w in t))
            assert r.score == pytest.approx(log_chance(t))


def test_log_probabilities_without_texts_or_training(odd_docs, no_docs):
    assert ngram_model.score_texts(no_docs, F.lit(False)).count() == 0
    assert all(r.score == 0 for r in ngram_model.score_texts(odd_docs, F.lit(True)).collect())


def test_rows_sent_between_blocks_stay_in_proportion():
    for blocks in (1, 2, 9, 10, 11, 99, 1000, 1001, 12_500_000):
        exchange = ngram_model.Exchange.among(blocks, 10, 0)
        steps = next(n for n in range(1, 30) if exchange.width**n >= blocks)
        assert exchange.width <= 10 and exchange.width ** steps < 3 * blocks * 2**steps


def test_texts_too_long_to_fit_count_whole_in_the_threshold(spark, monkeypatch):
    # made-up texts; "grobnak" stands for a toxic word
    texts = [f"plain words {i} here" + " grobnak" * (i % 2) for i in range(60)] + ["quiet words " * 100, "quiet words " * 100 + "grobnak"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int("grobnak" in t)) for i, t in enumerate(texts)], "doc_id long, toxic int")
    fit, seen = toxicity.train, []

    def watched(given, toxic, further):
        assert max(map(len, given)) < 100
        net = fit(given, toxic, steps=40)
        scores, truth = further(net.weights)
        seen.extend(truth)
        strict = fit(given, toxic, steps=40, further=lambda weights: (np.full(50, 30.0), np.zeros(50)))
        assert len(scores) == 2 and strict.weights["bias"] < net.weights["bias"]
        return net

    monkeypatch.setattr(toxicity, "train", watched)
    assert toxicity.toxicity_scores(docs, labels, sample_chars=100).count() == len(texts)
    assert sorted(seen) == [0, 1]


def test_labeller_slopes():
    net, rng = html_text.BlockLabeller(1), np.random.default_rng(0)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    blocks = [html_text.TextBlock(f"some text {i}.", ("div", f".n{i % 3}"), 0.1 * i) for i in range(7)]
    inputs = html_text.PageBatch([html_text.block_inputs(b, net.buckets) for b in blocks])
    at, truth = html_text._places([3, 4]), rng.integers(0, 2, 7)

    def loss(slopes=False):
        vectors = net.vectors(inputs)
        logits, kept = net.run(vectors, at)
        if slopes:
            return net.slopes(inputs, vectors, at, kept, np.where(at >= 0, 1 / (1 + np.exp(-logits)) - truth[at], 0))
        return float(np.where(at >= 0, np.logaddexp(0, logits) - truth[at] * logits, 0).sum())

    _agree(net.weights, loss(slopes=True), loss)


PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About</a></li></ul></nav><!-- <p>not this</p> -->
<div class="cookie-notice"><p>We use cookies to improve this site.</p></div>
<article><h1>Salt &amp; water</h1><p>First  <b>bold</b>&nbsp;line<br>goes on, here.<p>Second &lt;one&gt; is longer, and it ends here.</p></article>
<div class="comments"><p>Nice piece, thanks for it.</p></div><footer>&copy; nobody</footer></body></html>"""


@pytest.mark.parametrize("html, texts", [
    ('<nav><svg class="i"/></nav><article>one</article>', ["one"]),
    ("<svg><title/><style/><text>no</text></svg><p>one</p>", ["one"]),
    ("<svg class=i><p>one</p><svg><text>no</text></svg><p>two</p>", ["one", "two"]),
    ("<p>one <svg-icon></svg-icon></p><title-bar>two</title-bar><object-view>three</object-view>", ["one", "two", "three"]),
    ("<object data='a'/><p>one</p><object><object>no</object>no</object><p>two</p>", ["one", "two"]),
    ("<p>one<template><p>no</p><template>no</template>no</template> more</p>", ["one more"]),
    ("<p>one</p><script src='a'/>no</p><p>no", ["one"]),
    ("<p>AT&<b>amp;</b>T &amp; more</p>", ["AT&amp;T & more"]),
    ("<p title='a > b'>one</p> i<n <!-- > no", ["one", "i", "no"]),
    ("<p>one i<n <!-- no", ["one i<n"]),
])
def test_elements_without_text_end_where_html_ends_them(html, texts):
    assert [b.text for b in html_text.page_blocks(html)] == texts


@pytest.mark.parametrize("piece, blocks", [("if i<n then ", 1), ("<a \"'> ", 0), ("</p><div>x", 100_000), ("<object></svg>", 0), ("<!-- x", 0),
                                           ("<script></script ", 1)])
def test_broken_pages_are_read_once(piece, blocks):
    started = time.monotonic()
    assert len(html_text.page_blocks(piece * 100_000)) == blocks
    assert time.monotonic() - started < 60  # seconds where reading on from every tag takes an hour


def test_main_text_of_pages(spark):
    net = html_text.train_labeller()
    maker = html_text.PageMaker(123)
    fresh = [p for p in (maker.page() for _ in range(300)) if p[0]]
    found = html_text.label_pages(net, [blocks for blocks, _ in fresh])
    right = [a == b for (_, labels), page in zip(fresh, found) for a, b in zip(labels, page)]
    assert np.mean(right) > 0.99
    rows = [(0, "u", PAGE, "x"), (1, None, None, "x"), (2, "u", "", None), (3, "u", "<script>", None), (4, "u", "a < b <", None), (0, "u", PAGE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    texts = [(r.page_id, r.text) for r in html_text.main_texts(pages, net).collect()]
    expected = "Salt & water\nFirst bold line goes on, here.\nSecond <one> is longer, and it ends here."
    assert sorted(t for t in texts if t[0] != 4) == [(0, expected)] * 2 + [(1, ""), (2, ""), (3, "")]
    assert len(texts) == 6
    assert html_text.main_texts(pages.filter("false"), net).count() == 0

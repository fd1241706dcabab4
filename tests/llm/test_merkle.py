"""Merkle manifests against a tree built and searched in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from usagemine.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree long"


def _digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _siblings(levels, place):
    out = []
    for level in levels[:-1]:
        first = place - place % 3
        out.append(("".join(level[first:place]), "".join(level[place + 1:first + 3])))
        place //= 3
    return out


def _expected(rows):
    """Per row: leaf, subroot, root, siblings from the leaf up."""
    null_first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    groups = {}
    for row in sorted(rows, key=lambda r: (null_first(r[1]), null_first(r[0]), _leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = [_levels([_leaf(r) for r in group]) for group in groups.values()]
    above = _levels([t[-1][0] for t in trees])
    return [(row[0], tree[0][i], tree[-1][0], above[-1][0], _siblings(tree, i) + _siblings(above, g))
            for g, (tree, group) in enumerate(zip(trees, groups.values())) for i, row in enumerate(group)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one large source, small ones, a null one, nulls, repeated rows and ids."""
    rng = random.Random(3)
    sources = ["web"] * 60 + ["books", "Ärzte", "news", None, "a", "b", ""]
    made = [(i, rng.choice(sources), rng.choice(["en", None]), rng.choice([7, None]), f"é line {i}\nnext", "x", i) for i in range(400)]
    return made + [made[5], made[5], (3, "books", "en", 1, "other text", None, 1), (None, "web", None, None, None, None, None),
                   (900, "alone", "en", 0, "", None, None), (901, "long", "en", 9, "word \n" * 50_000, None, None)]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_a_plain_tree(spark, rows, levels, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "PAGE", 3**levels)
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = merkle.manifest(docs, merkle.row_digest("doc_id", "source", "lang", "n_chars", "text")).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [(s.before, s.after) for s in r.siblings]) for r in found]
    assert sorted(got, key=repr) == sorted(_expected(rows), key=repr)
    assert all(r.folded_root == r.root for r in found)


def test_small_tables(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    digest = merkle.row_digest("doc_id", "text")
    assert merkle.manifest(docs.filter("false"), digest).collect() == []
    only = merkle.manifest(docs.filter("doc_id = 900"), digest).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.siblings == []


def test_a_changed_copy_leads_to_another_root(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    claimed = merkle.row_digest("doc_id", F.when(F.col("doc_id") % 2 == 0, F.lit("changed")).otherwise(F.col("text")))
    for r in merkle.manifest(docs, merkle.row_digest("doc_id", "text"), claimed).collect():
        assert (r.folded_root == r.root) == (r.doc_id is None or r.doc_id % 2 == 1)

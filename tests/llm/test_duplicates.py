"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import xxhash

from usagemine.llm import simhash
from usagemine.llm.components import component_roots
from usagemine.llm.exact_dedup import exact_duplicates
from usagemine.llm.simhash import BKForest, fingerprint, near_duplicates


def test_equal_texts_keep_the_largest_id(spark, odd_docs, no_docs, odd_texts):
    copies = spark.createDataFrame([(1000 + i, "many copies") for i in range(300)], "doc_id long, text string")
    rows = exact_duplicates(odd_docs.select("doc_id", "text").unionByName(copies), support=0.05).collect()
    texts = dict(enumerate(odd_texts)) | {1000 + i: "many copies" for i in range(300)}
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert exact_duplicates(no_docs).count() == 0


def _plain_fingerprint(text):
    words = text.encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_roots(marks, radius=2):
    root = list(range(len(marks)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(marks))]


def test_near_duplicates_equal_all_pairs(spark, no_docs, odd_texts, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = list(odd_texts)
    for _ in range(12):
        base = rng.choices(words, k=400)
        for _ in range(12):
            changed = list(base)
            for _ in range(rng.randint(0, 2)):
                changed[rng.randrange(400)] = rng.choice(words)
            texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = [_plain_fingerprint(t or "") for t in texts]
    assert marks == [fingerprint((t or "").encode()) for t in texts]
    expected = {i: (f"{marks[i]:016x}", root) for i, root in enumerate(_plain_roots(marks))}
    assert len({root for _, root in expected.values()}) < len(set(marks))
    for size in (simhash.TREE_SIZE, 3):  # the second splits the larger shards
        monkeypatch.setattr(simhash, "TREE_SIZE", size)
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()} == expected
    assert near_duplicates(no_docs).count() == 0


def test_trees_find_every_neighbour_within_the_radius():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 5, np.uint64)
    flips = np.left_shift(np.uint64(1), rng.integers(0, 64, (400, 3)).astype(np.uint64))
    marks = np.unique(np.concatenate([np.bitwise_xor.reduce(flips, 1) ^ b for b in base]))
    shards = np.sort(rng.integers(0, 7, len(marks)))
    found = {(int(a), int(b)) for x, y in BKForest(shards, marks).within(np.arange(len(marks)), 2, block=64) for a, b in zip(x, y)}
    close = (np.bitwise_count(marks[:, None] ^ marks) <= 2) & (shards[:, None] == shards) & ~np.eye(len(marks), dtype=bool)
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(close))}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 200), (300, 299), (299, 300)]
    rows = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in rows} == ({(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 150)} | {(300, 299)})

"""Spelling variants against all pairs compared in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from usagemine.llm import spelling


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(counts):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.fixture(scope="module")
def counts():
    """Made-up words with slips, chains of ever commoner forms, other alphabets, one letter, and two very long words."""
    rng = random.Random(4)
    made = {}
    for base in ("entaiohr", "straßen", "évidence", "aaaaaaaa", "漢字仮名交", "abcabcabc", "😀smile", "a", ""):
        for _ in range(25):
            word, n = base, 10 ** rng.randint(0, 6)
            for _ in range(rng.randint(0, 3)):
                at, letter = rng.randrange(len(word) + 1), rng.choice("abeinß")
                word = rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]])
            made[word] = n + rng.randint(0, 1)
    return made | {"chain": 1, "chains": 10, "chainss": 100, "chainsss": 1000, "z" * 5000: 3, "z" * 2500 + "y" + "z" * 2500: 40}


@pytest.mark.parametrize("part, block", [(20_000, 512), (7, 3)])
def test_forms_equal_all_pairs(spark, counts, part, block, monkeypatch):
    monkeypatch.setattr(spelling, "PART", part)
    monkeypatch.setattr(spelling, "BLOCK", block)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert {tuple(r) for r in spelling.spelling_forms(words).collect()} == _expected(counts)
    assert spelling.spelling_forms(words.filter("false")).collect() == []


def test_words_are_counted_over_all_texts(spark, odd_docs, no_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 5)
    expected = Counter()
    for text in odd_texts:
        run = ""
        for letter in (text or "") + " ":
            letter = letter.lower() if letter.isascii() else letter
            if "a" <= letter <= "z" or "À" <= letter <= "ÿ":
                run += letter
            else:
                expected[run] += len(run) >= 5
                run = ""
    found = {r.word: r.n for r in spelling.count_words(odd_docs, "[a-zÀ-ÿ]{5,}").collect()}
    assert found == {w: n for w, n in expected.items() if n >= 2} and len(found) > 3
    assert spelling.count_words(no_docs).collect() == []

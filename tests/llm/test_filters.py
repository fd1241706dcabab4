"""Quality rules and personal data against plain Python; all personal data is made up."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from usagemine.llm import quality
from usagemine.llm.personal_data import estimate_reliability, mask_spans, personal_data_spans

SPACE = "\\x20\\x09-\\x0D"


def _plain_counts(text):
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            repeated |= {i, i + 1, i + 2}
    lines, seen, dups = text.split("\n"), set(), 0
    for line in lines:
        if re.search(f"[^{SPACE}]", line):
            dups += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated)


def test_quality_counts_equal_plain_ones(spark, odd_docs, no_docs, odd_texts):
    texts = [*odd_texts, "a b c d a b c e", "x\nx\n\nx \n x", "a a a a a", "#$% & <b> |"]
    assert [quality.text_counts(t or "") for t in texts] == [_plain_counts(t or "") for t in texts]
    trusted = spark.createDataFrame([(i,) for i in range(8, 40)], "doc_id long")
    rows = quality.quality_verdicts(odd_docs, trusted).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        n_words, *_, repeated = _plain_counts(odd_texts[r.doc_id] or "")
        assert (r.n_words, r.n_repeat_words) == (n_words, repeated)
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert r.kept == (not r.base_failed and r.ratio >= -0.25)
    assert {r.ratio for r in quality.quality_verdicts(odd_docs, trusted.filter("false")).collect()} == {0.0}
    assert quality.quality_verdicts(no_docs, trusted).count() == 0


def test_ngrams_stay_within_their_text():
    texts = [b"", b"ab", b"a longer text", b"ab"]
    grams, lengths = quality.hashed_ngrams(texts, 4)
    parts = np.split(grams, np.cumsum(lengths)[:-1])
    for text, part in zip(texts, parts):
        alone, length = quality.hashed_ngrams([text], 4)
        assert part.tolist() == alone.tolist() and length[0] == len(text) + 1 == len(alone)


def test_likelihood_ratio_separates_markup_from_prose(spark):
    rng = random.Random(2)
    words = "the stone lay near river and water ran over it while children played by old mill until evening came".split()
    prose = lambda i: " ".join(rng.choices(words, k=80))
    rows = [(i, prose(i) if i % 3 else " | ".join(prose(i).upper().split()) + " ###") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = docs.filter("doc_id % 3 != 0 and doc_id < 45")
    kept = {r.doc_id for r in quality.quality_verdicts(docs, trusted).collect() if r.kept}
    assert kept == {i for i in range(90) if i % 3}


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, m.start(), m.end()))
    return found


PRIVATE = [
    "write to ann.o@mail.example.org, or bob@host", "a@b@c.de x_y@d.e.f_g@h.ij a@b.c", "é😀 z@example.com 😀 q@example.net",
    "10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4 1.2.3 9.9.9.99999999999999999999999", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "4111111111111111 4111111111111111 5500005555555559", "+1 (718) 555-0198 +44 20 7946 0958. +1 2 +999999999999999999",
    "+1+1 555 0100 22+", "1" * 60_000, "a." * 20_000 + "@", "+1" + " " * 9000, "", None,
    "call (212) 555-0147 or 212-555-0147", 'password = "x9f8e7d6c5b4a3f2e1" token=00aa11bb22cc33dd', "version 2.0.1.4 of part 078-05-1120",
]


def test_base_spans_equal_python_matches_and_others_are_added(spark, odd_docs, no_docs, odd_texts):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data_spans(docs).collect()}
    assert len(rows) == len(PRIVATE)
    for i, text in enumerate(PRIVATE):
        assert [s for s in rows[i] if s[0] in PATTERNS] == _plain_spans(text or ""), text
        assert rows[i] == sorted(rows[i], key=lambda s: ([*PATTERNS, "local_phone", "national_id", "secret"].index(s[0]), s[1]))
    assert [s[0] for s in rows[14]] == ["secret", "secret"]
    odd = personal_data_spans(odd_docs).collect()
    assert len(odd) == len(odd_texts) and not any(r.spans for r in odd)
    assert personal_data_spans(no_docs).count() == 0


def test_long_texts_full_of_matches_take_seconds(spark):
    rng = random.Random(6)
    numbers = " , ".join(str(rng.randrange(10 ** rng.randint(2, 18))) for _ in range(80_000))
    private = " host 10.0.0.1 ssn 123-45-6789" * 15_000
    docs = spark.createDataFrame([(0, numbers), (1, private)], "doc_id long, text string")
    started = time.monotonic()
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data_spans(docs).collect()}
    assert time.monotonic() - started < 120  # seconds where copying earlier matches takes many minutes
    for i, text in enumerate((numbers, private)):
        assert [s for s in rows[i] if s[0] in PATTERNS] == _plain_spans(text)
    assert len(rows[1]) == 30_000


def test_masked_text_keeps_everything_else(spark):
    docs = spark.createDataFrame([(0, "mail é@a ann@example.org now, 10.0.0.1"), (1, "nothing"), (2, "+4111111111111111 x")], "doc_id long, text string")
    masked = docs.join(personal_data_spans(docs), "doc_id").select("doc_id", mask_spans(docs["text"], "spans"))
    assert dict(map(tuple, masked.collect())) == {0: "mail é@a <email> now, <ip>", 1: "nothing", 2: "+<card> x"}


def test_reliability_follows_the_agreeing_labelers():
    belief = estimate_reliability([("card", "222", 500), ("card", "000", 500), ("card", "220", 50), ("card", "002", 50)])
    assert belief[0] == pytest.approx(1, abs=0.05) and belief[1] == pytest.approx(0, abs=0.05)
    assert belief[2] > 0.5 > belief[3]

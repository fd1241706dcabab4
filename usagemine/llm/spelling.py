"""Spelling variants: words one edit apart, found by their letter counts and led back to the commonest form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemine.config import staged

#: Runs of at least 7 lower-case letters of Western European languages.
LONG_WORDS = "[a-z\u00C0-\u00FF]{7,}"
#: Columns of a word's letter counts; a letter's column is its code point modulo this number.
COLUMNS = 64
#: The columns are dealt to so many classes.  An edit changes two columns at most, so two
#: words one edit apart have equal counts in all classes but two.
CLASSES = 4
CHOICES = list(combinations(range(CLASSES), CLASSES - 2))
#: Letters from common to rare, so that each class gets its share of the common ones.
COMMON = "entaiohrsulcdfgbmzwyqxvpkj"
#: Words of a shard that are compared within one task; a larger shard is cut into parts that meet in pairs.
PART = 20_000
#: Rows of a block of the matrix of letter counts, and rows held at once.
BLOCK, HELD = 512, 60_000
#: Distinct words that a task counts before it hands them on.
COUNTED = 400_000


def count_words(docs: DataFrame, pattern: str = LONG_WORDS, least: int = 2) -> DataFrame:
    """``word, n``: words that occur at least ``least`` times in all texts.

    Words are the matches of ``pattern`` in each text, whose A-Z are lower-cased.  Null and
    empty texts have none.
    """
    find = re.compile(pattern).findall

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())]
            total.clear()
            return pa.RecordBatch.from_arrays(batch, ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                total.update(find(text.as_py().lower().decode(errors="replace")))
                if len(total) >= COUNTED:
                    yield counted()
        yield counted()

    texts = docs.filter(F.col("text").isNotNull()).select(F.col("text").cast("binary").alias("text"))
    return (texts.mapInArrow(rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least))


class Letters:
    """The code points of many words in one array."""

    def __init__(self, words: list[str]) -> None:
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.length) - self.length
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)

    def counts(self) -> np.ndarray:
        """Letter counts, one row a word."""
        cells = np.repeat(np.arange(len(self.length)) * COLUMNS, self.length) + self.codes % COLUMNS
        return np.bincount(cells, minlength=len(self.length) * COLUMNS).reshape(-1, COLUMNS)

    def _agreeing(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """Number of code points before the first difference of each pair, read from the front (1) or the back (-1)."""
        first = self.start if step == 1 else self.start + self.length - 1
        at_a, at_b, shorter = first[a], first[b], np.minimum(self.length[a], self.length[b])
        equal, open_ = np.zeros(len(a), np.int64), np.flatnonzero(shorter)
        while len(open_):
            done = equal[open_] * step
            open_ = open_[self.codes[at_a[open_] + done] == self.codes[at_b[open_] + done]]
            equal[open_] += 1
            open_ = open_[equal[open_] < shorter[open_]]
        return equal

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words of each pair, which differ, are one inserted, deleted or replaced code point apart."""
        longer = np.maximum(self.length[a], self.length[b])
        return (2 * longer - self.length[a] - self.length[b] <= 1) & (self._agreeing(a, b, 1) + self._agreeing(a, b, -1) >= longer - 1)


def _class_marks(counts: np.ndarray) -> np.ndarray:
    """A 64-bit mark of each word's counts in each class of columns."""
    columns = dict.fromkeys([ord(c) % COLUMNS for c in COMMON] + [*range(COLUMNS)])
    weight = np.random.default_rng(0).integers(1, 1 << 63, COLUMNS, np.uint64)
    marks = np.zeros((len(counts), CLASSES), np.uint64)
    for i, column in enumerate(columns):
        marks[:, i % CLASSES] += counts[:, column].astype(np.uint64) * weight[column]
    return marks


def _sharded(words: DataFrame) -> DataFrame:
    """Each word once for every choice of classes, under a mark of its counts there."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = _class_marks(Letters(batch["word"].to_pylist()).counts())
            for i, kept in enumerate(CHOICES):
                shard = sum((marks[:, c] * np.uint64(2 * j + 3) for j, c in enumerate(kept)), np.uint64(i)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(np.full(len(shard), i, np.int8)), batch["word"], batch["n"]],
                                                 ["shard", "choice", "word", "n"])

    return words.select("word", "n").mapInArrow(rows, "shard long, choice byte, word string, n long")


def _near_pairs(unit: np.ndarray, choice: np.ndarray, part: np.ndarray, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words one edit apart within their unit; rows come by unit and, in it, by length.

    Products of blocks of letter counts give squared distances: rows are extended so that a
    product is minus half of the distance.  A block meets the rows behind it as far as its
    last unit has words at most one letter longer.  Parts other than -1 meet only other parts.
    A pair that shares several choices counts under the first.
    """
    letters = Letters(words)
    counts = letters.counts()
    marks, kind = _class_marks(counts), np.float32 if letters.length.max() < 2000 else np.float64
    half = (counts * counts).sum(1, keepdims=True).astype(kind) / 2
    one = np.ones_like(half)
    left, right = np.hstack([counts, -half, one]).astype(kind), np.hstack([counts, one, -half]).astype(kind)
    changed = np.cumsum(np.r_[0, unit[1:] != unit[:-1]])
    place = changed * (int(letters.length.max()) + 2) + letters.length
    for start in range(0, len(unit), BLOCK):
        stop = min(start + BLOCK, len(unit))
        end = np.searchsorted(place, place[stop - 1] + 1, "right")
        a, b = np.nonzero(left[start:stop] @ right[start:end].T >= -1)
        a, b = a + start, b + start
        same = (b > a) & (unit[a] == unit[b]) & ((part[a] != part[b]) | (part[a] < 0))
        a, b = a[same], b[same]
        shared = marks[a] == marks[b]
        first = np.argmax([shared[:, list(kept)].all(1) for kept in CHOICES], axis=0)
        a, b = a[first == choice[a]], b[first == choice[a]]
        near = letters.one_edit(a, b)
        yield a[near], b[near]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two words of ``word, n`` that are one edit apart, in both directions."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(held: pa.Table) -> Iterator[pa.RecordBatch]:
            unit, choice, part = (held[c].to_numpy() for c in ("unit", "choice", "part"))
            word, n = held["word"].combine_chunks(), held["n"].combine_chunks()
            for a, b in _near_pairs(unit, choice, part, word.to_pylist()):
                if len(a):
                    a, b = np.r_[a, b], np.r_[b, a]
                    yield pa.RecordBatch.from_arrays([word.take(pa.array(a)), word.take(pa.array(b)), n.take(pa.array(b))],
                                                     ["word", "near", "near_n"])

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows >= HELD:
                unit = held["unit"].to_numpy()
                whole = int(np.searchsorted(unit, unit[-1]))
                if whole:
                    yield from found(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield from found(held)

    sharded = staged(_sharded(words), "word_shards")
    large = (sharded.groupBy("shard").count().filter(F.col("count") > PART)
             .select("shard", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    # parts i and j of a large shard meet in unit (i, j); the words of one part meet in unit (i, i)
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    cut = (sharded.join(large, "shard", "left").select("*", F.coalesce(own, F.lit(-1)).alias("own"), other.alias("other"))
           .select(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "choice",
                   F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("part"), "word", "n"))
    return (cut.repartition("unit").sortWithinPartitions("unit", F.char_length("word"), "word")
            .mapInArrow(rows, "word string, near string, near_n long"))


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Lead each word of ``word, n`` to the form it is probably a variant of.

    Two words are near if one inserted, deleted or replaced code point tells them apart.  A
    word's ``form`` is its commonest near word, of equal ones the first in code-point order,
    if that is at least ``ratio`` times as common; else null.  ``root`` is reached from the
    word by following forms to the last.  Also returns ``n``, ``n_near`` (near words) and
    ``form_n``.  Words are distinct and not null; an empty table gives an empty result.
    """
    words = staged(words.select("word", "n"), "words")
    best = (near_words(words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")))
    fits = -F.col("best.rank") >= ratio * F.col("n")
    found = staged(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
        F.when(fits, -F.col("best.rank")).alias("form_n")), "word_forms")
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each step doubles the length of the way; n grows with every form, so it ends
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = staged(roots.join(further, "root", "left"), "word_roots")
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.filter("next is not null").isEmpty():
            break
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

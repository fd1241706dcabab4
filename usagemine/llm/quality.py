"""Quality rules: base counts of a text, and its likelihood ratio against trusted texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets that byte n-grams are hashed to.
BUCKETS = 1 << 16
SPACE = " \t\n\v\f\r"


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated 3-word windows.

    Words are runs of anything but ASCII white space.
    """
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    repeated = 0
    if len(words) > 3:
        number: dict[bytes, int] = {}
        ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
        pairs = np.unique(ids[:-2] * len(number) + ids[1:-1], return_inverse=True)[1]
        _, window, times = np.unique(pairs * len(number) + ids[2:], return_inverse=True, return_counts=True)
        often = np.zeros(len(words), bool)
        for shift in range(3):
            often[shift:len(words) - 2 + shift] |= times[window] > 1
        repeated = int(often.sum())
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), repeated)


def hashed_ngrams(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte n-grams of the texts laid end to end, and how many each text has.

    Every text stands between spaces; n-grams never cross texts.
    """
    joined = np.frombuffer(b"".join([b"%b%b " % (b" " * (n - 1), t) for t in texts]), np.uint8)
    lengths = np.array([len(t) + 1 for t in texts])
    mixed = np.zeros(max(len(joined) - n + 1, 0), np.uint32)
    for shift in range(n):
        mixed = mixed * np.uint32(0x01000193) + joined[shift:len(joined) - n + 1 + shift]
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    starts = np.cumsum(lengths + n - 1) - (lengths + n - 1)
    inside = np.ones(len(joined), bool)
    for gap in range(n - 1):
        inside[starts[1:] - 1 - gap] = False
    return (mixed >> np.uint32(16)).astype(np.int64)[inside[:len(mixed)]], lengths


def ngram_counts(docs: DataFrame, trusted: DataFrame, n: int, trusted_rows: int) -> np.ndarray:
    """Bucket counts of the byte n-grams of all documents and, in the second row, of the trusted ones.

    Tasks send one row per bucket; at most ``BUCKETS`` rows reach the driver.  Up to
    ``trusted_rows`` trusted ids, the first by hash, are broadcast.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                grams, lengths = hashed_ngrams(part["text"].to_pylist(), n)
                good = np.repeat(np.array(part["good"].to_pylist(), bool), lengths)
                totals[0] += np.bincount(grams, minlength=BUCKETS)
                totals[1] += np.bincount(grams[good], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, totals[0][seen], totals[1][seen])],
                                         ["bucket", "everywhere", "trusted"])

    chosen = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
              .withColumn("good", F.lit(True)))
    marked = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
              .join(F.broadcast(chosen), "doc_id", "left")
              .select("text", F.coalesce("good", F.lit(False)).alias("good")))
    sums = (marked.mapInArrow(rows, "bucket long, everywhere long, trusted long")
            .groupBy("bucket").agg(F.sum("everywhere"), F.sum("trusted")).collect())
    counts = np.zeros((2, BUCKETS), np.int64)
    for bucket, everywhere, good in sums:
        counts[:, bucket] = everywhere, good
    return counts


def quality_verdicts(docs: DataFrame, trusted: DataFrame, n: int = 4, threshold: float = -0.25,
                     trusted_rows: int = 20_000, prior: float = 1000.0) -> DataFrame:
    """Judge every document by base rules and by how much it resembles the trusted ones.

    Two multinomials over hashed byte n-grams are estimated, one from all documents and one
    from those whose ``doc_id`` is in ``trusted``, up to a sample of ``trusted_rows``; the
    latter is smoothed by ``prior`` n-grams' worth of the former.  ``ratio`` is a text's log-likelihood
    under the first minus that under the second, per n-gram; a text stays if it reaches
    ``threshold``.  Base rules reject texts under 50 words and those with over half their
    words in 3-word windows that occur more than once.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, ratio``, one row per input row.  A null text counts as empty and
    fails.  Without trusted documents every ratio is 0.  Repeated rows are judged alike.
    An empty table gives an empty result.
    """
    everywhere, good = ngram_counts(docs, trusted, n, trusted_rows)
    weights = np.zeros(BUCKETS)
    if good.any():
        share = (everywhere + 1) / (everywhere.sum() + BUCKETS)
        weights = np.log((good + prior * share) / (good.sum() + prior)) - np.log(share)
    weights = weights.astype(np.float32)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = part["text"].to_pylist()
                grams, lengths = hashed_ngrams([t.encode() for t in texts], n)
                sums = np.add.reduceat(weights[grams].astype(np.float64), np.cumsum(lengths) - lengths)
                counts = np.array([text_counts(t) for t in texts], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, counts.T.copy()), pa.array(sums / lengths)], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (texts.mapInArrow(rows, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
                                   + ", ".join(f"{c} long" for c in names[1:-1]) + ", ratio double")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("ratio") >= threshold))
            .select(*names[:-1], "base_failed", "kept", "ratio"))

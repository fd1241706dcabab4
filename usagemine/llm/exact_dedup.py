"""Exact duplicates: frequent digests are resolved map-side, the rest by one shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagemine.config import staged


def exact_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """Group equal texts; of each group the row with the largest ``doc_id`` stays.

    A Misra-Gries summary (``freqItems``) over the digests names every digest that
    at least a share ``support`` of the rows have, so at most ``1 / support``
    candidates.  Those that are counted to be that frequent are broadcast, and their
    rows get their group without being shuffled; all other rows meet by digest,
    where no group exceeds that share.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.
    A null text counts as empty.  A row repeated with the same id and text counts in
    ``group_size`` and shares the decision.  Null ids never win over others; a group
    of only null ids is kept.  An empty table gives an empty result.
    """
    digests = staged(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")),
                     "text_digests")
    group = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = (digests.freqItems(["text_sha256"], support)
                  .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    frequent = (digests.join(F.broadcast(candidates), "text_sha256")
                .groupBy("text_sha256").agg(*group)
                .filter(F.col("group_size") >= support * digests.count()))
    marked = digests.join(F.broadcast(frequent), "text_sha256", "left")
    by_digest = Window.partitionBy("text_sha256")
    rest = (marked.filter(F.col("group_size").isNull())
            .select("doc_id", "text_sha256", *[c.over(by_digest) for c in (F.max("doc_id"), F.count(F.lit(1)))])
            .toDF("doc_id", "text_sha256", "keep_id", "group_size"))
    return (marked.filter(F.col("group_size").isNotNull()).unionByName(rest)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))

"""Baskets (transactions): the distinct items of each key, for itemset mining.

A basket is built in two aggregations.  The first removes exact repeats of
``(key, item)`` with a hash aggregation combined inside each task, so a hot key
(a third of all rows under one job id, say) reaches the shuffle already reduced
to one row per distinct item and task, and is spread over reducers by item.
The second gathers those distinct items per key; its size is bounded by the
item vocabulary, not by the key's row count.  Case-insensitive deduplication
then runs inside each basket's array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagemine.functions.labels import item_rows, label, row_items

# Baskets whose key, lower-cased, is this text gather launches outside any job.
UNKNOWN_KEY = "unknown"
# Baskets with this many items or more are reported as outliers.
OUTLIER_CAP = 9
# Share of baskets drawn for inspection.
SAMPLE_RATE = 0.0001


def fold_case_distinct(items: Column) -> Column:
    """Array of distinct strings, deduplicated ignoring case (smallest spelling kept), sorted.

    ``items`` must already hold each exact string once.  The strings are sorted
    by ``(lower(x), x)`` so the smallest spelling of every case-folded value
    comes first; the rest of that value's spellings are dropped.
    """
    return F.array_sort(F.transform(
        F.filter(items, lambda s, i: (i == 0) | (s["f"] != F.element_at(items, i)["f"])),
        lambda s: s["v"]))


def _by_folded_value(items: Column) -> Column:
    return F.array_sort(F.transform(items, lambda x: F.struct(F.lower(x).alias("f"), x.alias("v"))))


def baskets_from_items(pairs: DataFrame, fold_case: bool = False) -> DataFrame:
    """``(key, items)`` from ``(key, item)`` pairs.

    Items are deduplicated within a key ignoring case, keeping the smallest
    spelling in code-point order, and sorted ascending.  Keys stay
    case-sensitive.  With ``fold_case`` every item is lower-cased instead.

    Exact repeats are removed first by a hash aggregation on ``(key, item)``
    (combined inside each task, then spread over reducers by key and item), so
    only distinct pairs are gathered per key; the case-insensitive step then
    runs inside each key's array with built-in higher-order functions.
    """
    item = F.lower("item") if fold_case else F.col("item")
    distinct_pairs = pairs.select("key", item.alias("item")).distinct()
    gathered = distinct_pairs.groupBy("key").agg(_by_folded_value(F.collect_list("item")).alias("_sorted"))
    return gathered.select("key", fold_case_distinct(F.col("_sorted")).alias("items"))


def build_baskets(df: DataFrame, key: str, items: Sequence[str], fold_case: bool = False,
                  drop_nulls: bool = False) -> DataFrame:
    """One basket per key label of ``df``, holding the labels of the item columns.

    A key of a non-string scalar type (numbers, dates) is grouped by its value and
    turned into its label at the end, which keeps the shuffle keys narrow; its
    only ``'null'`` label comes from null, so the groups are the same.

    ``drop_nulls`` leaves out null keys and null items, which otherwise are labelled
    ``'null'``; a key with null items alone then has no basket.
    """
    if drop_nulls:
        df = df.where(F.col(key).isNotNull())
    key_type = df.schema[key].dataType
    if isinstance(key_type, (T.StringType, T.ArrayType, T.StructType, T.MapType)):
        return baskets_from_items(row_items(df, key, items, drop_nulls), fold_case)
    baskets = baskets_from_items(item_rows(df, F.col(key), items, drop_nulls), fold_case)
    return baskets.select(label(F.col("key"), key_type).alias("key"), "items")


def filter_baskets_by_size(baskets: DataFrame, more_than: int = 2) -> DataFrame:
    """Keep baskets with strictly more than ``more_than`` items."""
    return baskets.where(F.size("items") > more_than)


def _outlier(cap: int, unknown: str) -> Column:
    return (F.size("items") >= cap) | (F.lower("key") == F.lit(unknown.lower()))


def basket_outliers(baskets: DataFrame, cap: int = OUTLIER_CAP, unknown: str = UNKNOWN_KEY) -> DataFrame:
    """Baskets with at least ``cap`` items or the catch-all key, with ``n_items``."""
    return baskets.where(_outlier(cap, unknown)).select("key", "items", F.size("items").alias("n_items"))


def basket_size_histogram(baskets: DataFrame, cap: int = OUTLIER_CAP, unknown: str = UNKNOWN_KEY) -> DataFrame:
    """Number of baskets per item count, outliers left out, plus a total row.

    The total row has ``n_items`` null and counts every basket, outliers
    included.  Both come from one aggregation of the baskets.
    """
    size = F.when(~_outlier(cap, unknown), F.size("items"))
    counts = baskets.groupBy(size.alias("n_items")).agg(F.count(F.lit(1)).alias("baskets"))
    listed = F.filter(F.collect_list(F.struct("n_items", "baskets")), lambda c: c["n_items"].isNotNull())
    total = F.struct(F.lit(None).cast("int").alias("n_items"), F.coalesce(F.sum("baskets"), F.lit(0).cast("long")).alias("baskets"))
    return counts.agg(F.array_append(listed, total).alias("rows")).select(F.inline("rows"))


def sample_baskets(baskets: DataFrame, rate: float = SAMPLE_RATE, seed: int = 0) -> DataFrame:
    """Keep each basket with probability ``rate``, decided by its key and ``seed`` alone.

    The decision is a hash of ``(seed, key)`` mapped to [0, 1), so the sample is
    the same whatever the partitioning or row order, unlike ``DataFrame.sample``.
    """
    u = F.xxhash64(F.lit(seed), F.col("key")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return baskets.where(u < F.lit(rate))

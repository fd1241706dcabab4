"""Frequent itemsets, association rules, rule metrics and the rule catalog.

Itemsets come from Spark's parallel FP-growth (``pyspark.ml.fpm.FPGrowth``), or
from counting the parts of each different basket where many baskets are equal.
An itemset is frequent when at least ``ceil(min_support * N)`` baskets hold it,
N being the number of baskets.  Rules ``X => y`` with one consequent are derived
from the itemsets with DataFrame joins: every frequent itemset ``Z`` of two or
more items gives one candidate per item ``y``, joined to ``freq(Z - y)`` and
``freq(y)``.  The itemsets are checkpointed once, so deriving rules, metrics and
the catalog does not run FP-growth again.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagemine.config import materialize, staged

# FP-growth takes several times as long for an item of a basket as counting takes for a set.
SETS_PER_ITEM = 4
# Two hashes of 64 bits name an itemset; no two of any number that can be stored share both.
SET_KEYS = ["_key_1", "_key_2"]


@dataclass
class MiningResult:
    """Output of :func:`mine_rules`: basket count, itemsets and scored rules."""

    n_baskets: int
    itemsets: DataFrame
    rules: DataFrame
    min_support: float
    min_confidence: float


def _counted_itemsets(baskets: DataFrame, least: int) -> DataFrame | None:
    """Itemsets that at least ``least`` baskets hold, from one look at each different basket.

    Sets grow by one item at a time, and only frequent ones grow.  Returns None as soon as the
    sets to list outnumber the items of all baskets ``SETS_PER_ITEM`` times, so the work never
    grows faster than the baskets; FP-growth is the better way then.
    """
    counted = staged(baskets.groupBy(F.array_sort("items").alias("items")).agg(F.count(F.lit(1)).alias("baskets")), "counted_baskets")
    size = F.size("items").cast("bigint")
    n_items, n_pairs = counted.agg(F.sum(size * F.col("baskets")), F.sum(size * (size - 1) / 2)).first()
    if not n_items or n_pairs > SETS_PER_ITEM * n_items:
        return None
    sets = counted.select("items", "baskets", F.posexplode("items").alias("last", "item")).select("items", "baskets", "last", F.array("item").alias("set"))
    found, listed = [], 0
    while True:
        frequent = materialize(sets.groupBy("set").agg(F.sum("baskets").alias("freq")).where(F.col("freq") >= least))
        found.append(frequent)
        kept = staged(sets.join(frequent.select("set"), "set", "left_semi").where(F.col("last") < F.size("items") - 1), "frequent_parts")
        more = kept.agg(F.sum(size - 1 - F.col("last"))).first()[0]
        if not more:
            return reduce(DataFrame.union, found).select(F.col("set").alias("items"), "freq")
        listed += more
        if listed > SETS_PER_ITEM * n_items:
            return None
        rest = F.slice("items", F.col("last") + 2, F.size("items"))
        sets = (kept.select("items", "baskets", "set", "last", F.posexplode(rest).alias("step", "item"))
                .select("items", "baskets", (F.col("last") + 1 + F.col("step")).alias("last"), F.array_append("set", F.col("item")).alias("set")))


def _grown_itemsets(baskets: DataFrame, n_baskets: int, min_support: float, num_partitions: int | None) -> DataFrame:
    """Itemsets of persisted baskets, checkpointed so that the baskets can be released."""
    least = math.ceil(min_support * n_baskets)
    counted = _counted_itemsets(baskets, least)
    if counted is not None:
        return counted
    parts = num_partitions
    if parts is None:
        frequent = baskets.select(F.explode("items").alias("item")).groupBy("item").count().where(F.col("count") >= least)
        parts = max(1, min(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), frequent.count()))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0, numPartitions=parts).fit(baskets)
    return materialize(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")))


def frequent_itemsets(baskets: DataFrame, min_support: float, num_partitions: int | None = None) -> DataFrame:
    """``(items, freq)`` for every itemset in at least ``ceil(min_support * N)`` baskets.

    ``baskets`` has an ``items`` column of distinct strings.  Items of each
    itemset are sorted by code point.  Subsets of a returned itemset are returned
    too.  ``num_partitions`` sets the width of FP-growth's conditional-tree stage,
    which splits its work by frequent item; it defaults to the session's shuffle
    partitions, but no more than there are frequent items.  The baskets are built once
    and stay persisted while they are mined.
    """
    cached = baskets.select("items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _grown_itemsets(cached, cached.count(), min_support, num_partitions)
    finally:
        cached.unpersist()


def _item_hash(item: Column, key: str) -> Column:
    return F.xxhash64(item, F.lit(key))


def _set_key(items: str, key: str) -> Column:
    """64 bits that stand for a set: adding or removing an item flips the bits of the item's hash."""
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda bits, x: bits.bitwiseXOR(_item_hash(x, key)))


def association_rules(itemsets: DataFrame, min_confidence: float, n_baskets: int) -> DataFrame:
    """One-consequent rules with ``confidence``, ``support`` and ``lift``.

    For a frequent ``Z = X + y``: ``confidence = freq(Z) / freq(X)``, kept when at
    least ``min_confidence``; ``support = freq(Z) / N``; ``lift = confidence * N /
    freq(y)``.  ``antecedent`` is sorted, ``consequent`` is ``[y]``.
    """
    n = F.lit(float(n_baskets))
    keyed = itemsets.select("items", "freq", *[_set_key("items", k).alias(k) for k in SET_KEYS])
    # Many rules come from each itemset, so only keys travel to the antecedents, not the items.
    candidates = (keyed.where(F.size("items") >= 2)
                  .select(F.col("freq").alias("freq_union"), *SET_KEYS, F.explode("items").alias("y"))
                  .select("freq_union", "y", *[F.col(k).bitwiseXOR(_item_hash(F.col("y"), k)).alias(k) for k in SET_KEYS]))
    antecedents = keyed.select(*SET_KEYS, F.col("items").alias("antecedent"), F.col("freq").alias("freq_antecedent"))
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("y"), F.col("freq").alias("freq_y"))
    confidence = F.col("freq_union") / F.col("freq_antecedent")
    return (candidates.join(antecedents, SET_KEYS).join(singles, "y")
            .where(confidence >= F.lit(min_confidence))
            .select("antecedent", F.array("y").alias("consequent"), confidence.alias("confidence"),
                    (F.col("freq_union") / n).alias("support"),
                    (confidence * n / F.col("freq_y")).alias("lift")))


def mine_rules(baskets: DataFrame, min_support: float, min_confidence: float,
               num_partitions: int | None = None, store_rules: bool = True) -> MiningResult:
    """Count the baskets, mine frequent itemsets and derive scored rules.

    The baskets stay persisted while they are counted and mined; the itemsets
    and rules are then checkpointed to the shared folder so the baskets can be
    released and later steps read stored results.  Without ``store_rules`` the
    rules are derived from the stored itemsets when they are read, which saves
    the disk space of rules that are read only once.
    """
    cached = baskets.select("items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = cached.count()
        itemsets = _grown_itemsets(cached, n, min_support, num_partitions)
    finally:
        cached.unpersist()
    rules = association_rules(itemsets, min_confidence, n)
    if store_rules:
        rules = materialize(rules)
    return MiningResult(n, itemsets, rules, min_support, min_confidence)


def dense_ids(df: DataFrame, order: list, name: str = "id") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order`` (which must be a total order).

    The rows are range-partitioned on ``order`` and checkpointed, so every use sees
    the same partitions.  Each partition numbers its own rows, from an offset taken
    from a table with one row per partition.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (ranged.join(offsets, "_pid")
            .withColumn(name, (F.col("_offset") + local).cast("bigint")).drop("_pid", "_offset"))


def rule_catalog(rules: DataFrame) -> DataFrame:
    """Rules normalised into numbered items, itemsets and rules, as a rule model holds them.

    * ``item`` rows: every item in some rule, ids from 1 in code-point order;
    * ``itemset`` rows: every distinct antecedent or consequent, ids from 1 by
      item count and then element-wise order, with their sorted ``items``;
    * ``rule`` rows: ids from 1 by ``(antecedent_id, consequent_id)`` with the
      metrics.

    Ids come from :func:`dense_ids`.
    """
    sides = rules.select(F.col("antecedent").alias("items")).union(rules.select(F.col("consequent").alias("items"))).distinct()
    itemset_ids = dense_ids(sides.withColumn("_size", F.size("items")), [F.col("_size"), F.col("items")]).drop("_size")
    item_ids = dense_ids(sides.select(F.explode("items").alias("item")).distinct(), [F.col("item")])
    with_ids = (rules
                .join(itemset_ids.select(F.col("items").alias("antecedent"), F.col("id").alias("antecedent_id")), "antecedent")
                .join(itemset_ids.select(F.col("items").alias("consequent"), F.col("id").alias("consequent_id")), "consequent"))
    rule_ids = dense_ids(with_ids.select("antecedent_id", "consequent_id", "support", "confidence", "lift"),
                         [F.col("antecedent_id"), F.col("consequent_id")])
    null_s, null_a, null_l, null_d = (F.lit(None).cast(t) for t in ("string", "array<string>", "bigint", "double"))
    return (item_ids.select(F.lit("item").alias("section"), "id", "item", null_a.alias("items"),
                            null_l.alias("antecedent_id"), null_l.alias("consequent_id"),
                            null_d.alias("support"), null_d.alias("confidence"), null_d.alias("lift"))
            .unionByName(itemset_ids.select(F.lit("itemset").alias("section"), "id", null_s.alias("item"), "items",
                                            null_l.alias("antecedent_id"), null_l.alias("consequent_id"),
                                            null_d.alias("support"), null_d.alias("confidence"), null_d.alias("lift")))
            .unionByName(rule_ids.select(F.lit("rule").alias("section"), "id", null_s.alias("item"), null_a.alias("items"),
                                         "antecedent_id", "consequent_id", "support", "confidence", "lift")))

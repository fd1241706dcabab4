"""Applying association rules: what the baskets that a rule fits do not hold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undominated_rules(rules: DataFrame) -> DataFrame:
    """Rules without those that a rule with one item less, the same consequent and no less confidence makes needless.

    Whatever basket the longer rule fits, the shorter one fits too.
    """
    shorter = (rules.where(F.size("antecedent") > 1).select("antecedent", "consequent", "confidence", F.explode("antecedent").alias("item"))
               .select("antecedent", "consequent", "confidence", F.array_remove("antecedent", F.col("item")).alias("rest")))
    known = rules.select(F.col("antecedent").alias("rest"), "consequent", F.col("confidence").alias("known"))
    needless = shorter.join(known, ["rest", "consequent"]).where(F.col("known") >= F.col("confidence")).select("antecedent", "consequent").distinct()
    return rules.join(needless, ["antecedent", "consequent"], "left_anti")


def suggest_items(baskets: DataFrame, itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """``key, item, confidence``: consequents of fitting rules that a basket lacks, with the best confidence.

    A rule fits a basket that holds its whole antecedent.  Baskets (``key, items``) meet a
    rule only by the rarest item of its antecedent, so no basket is compared with all rules.
    Rules are few beside baskets: each goes to every part of the baskets, which spreads an item that many hold.
    ``itemsets`` and ``rules`` are those of :func:`usagemine.operators.rules.mine_rules`.
    """
    single = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    rarest = (rules.select("antecedent", "consequent", "confidence", F.explode("antecedent").alias("item")).join(single, "item")
              .groupBy("antecedent", "consequent", "confidence").agg(F.min_by("item", F.struct("freq", "item")).alias("item")))
    n = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = (baskets.select("key", "items", F.pmod(F.xxhash64("key"), F.lit(n)).cast("int").alias("part"), F.explode("items").alias("item"))
            .repartition(n, "item", "part"))
    spread = rarest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).repartition(n, "item", "part")
    fits = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.arrays_overlap("consequent", "items")
    return (held.join(spread.hint("merge"), ["item", "part"]).where(fits)
            .groupBy("key", F.col("consequent")[0].alias("item")).agg(F.max("confidence").alias("confidence")))

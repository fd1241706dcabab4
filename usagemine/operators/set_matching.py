"""Exact matching of sets without comparing all with all: most similar sets, and counts of given itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemine.config import staged
from usagemine.operators.rules import dense_ids


def best_set_matches(sets: DataFrame, known: DataFrame, min_similarity: float) -> DataFrame:
    """``key, name, similarity``: the known name whose set is most like one of a key's sets.

    ``sets`` has ``key, items`` and ``known`` has ``name, items``, with distinct items and any
    number of sets for each key and name.  Similarity is the number of shared items by that of
    all items of two sets; of equally similar names the smallest is returned.  Keys without a
    match of at least ``min_similarity`` have no row.

    Equal sets are compared once, with items as numbers, rarest first.  Two sets that are similar
    enough share one of their rarest items: of ``n`` items all but ``ceil(min_similarity * n) - 1``
    need a look.  So sets meet only by these, and an item that most sets hold seldom counts among them.

    Sets take far less room in files than in memory, so a join may not judge them by their files
    and send them whole to every task; they meet through a shuffle.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    ordered = lambda df, column: df.where(F.size("items") > 0).select(F.col(column).alias("owner"), F.array_sort("items").alias("items")).distinct()
    owners = staged(ordered(sets, "key").withColumn("known", F.lit(False)).unionByName(ordered(known, "name").withColumn("known", F.lit(True))), "owned_sets")
    distinct = staged(owners.groupBy("items").agg(F.min(F.when(F.col("known"), F.col("owner"))).alias("name"), F.bool_or("known").alias("known"),
                                                  F.bool_or(~F.col("known")).alias("asked")).withColumn("id", F.monotonically_increasing_id()), "distinct_sets")
    held = distinct.select("id", "name", "known", "asked", F.explode("items").alias("item"))
    numbers = dense_ids(held.groupBy("item").agg(F.count(F.lit(1)).alias("sets")), [F.col("sets"), F.col("item")], "number").select("item", "number")
    numbered = staged(held.join(numbers, "item").groupBy("id", "name", "known", "asked").agg(F.array_sort(F.collect_list("number")).alias("items")), "numbered_sets")
    # a little is taken off so that rounding never shortens the list of rarest items
    looked_at = F.size("items") - F.ceil(F.size("items") * F.lit(min_similarity) - 1e-9).cast("int") + 1
    rarest = numbered.select("*", F.explode(F.slice("items", F.lit(1), looked_at)).alias("item"))
    shared = F.size(F.array_intersect("items", "other"))
    similarity = shared / (F.size("items") + F.size("other") - shared)
    similar = (rarest.where("asked").select("item", "id", "items")
               .join(rarest.where("known").select("item", "name", F.col("items").alias("other")).hint("merge"), "item")
               .where((F.size("items") >= F.size("other") * min_similarity - 1e-9) & (F.size("other") >= F.size("items") * min_similarity - 1e-9))
               .select("id", "name", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity))
    best = lambda df, by: (df.groupBy(by).agg(F.min(F.struct((-F.col("similarity")).alias("far"), "name")).alias("best"))
                           .select(by, "best.name", (-F.col("best.far")).alias("similarity")))
    by_set = distinct.select("id", "items").join(best(similar, "id").hint("merge"), "id").drop("id")
    return best(owners.where(~F.col("known")).select(F.col("owner").alias("key"), "items").join(by_set.hint("merge"), "items"), "key")


def count_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """``items, freq``: how many baskets hold each of the given itemsets whole, 0 included.

    Both have distinct ``items``.  Equal baskets are counted first.  They then meet an
    itemset only by the item of it that the fewest baskets hold.
    """
    distinct = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))
    held = distinct.select(F.explode("items").alias("item"), F.col("items").alias("basket"), "baskets")
    spread = held.groupBy("item").agg(F.sum("baskets").alias("spread"))
    rarest = (itemsets.select("items", F.explode("items").alias("item")).join(spread, "item", "left")
              .groupBy("items").agg(F.min_by("item", F.struct(F.coalesce("spread", F.lit(0)), "item")).alias("item")))
    found = (held.join(rarest, "item").where(F.size(F.array_except("items", "basket")) == 0)
             .groupBy("items").agg(F.sum("baskets").alias("freq")))
    return itemsets.select("items").join(found, "items", "left").select("items", F.coalesce("freq", F.lit(0)).cast("long").alias("freq"))

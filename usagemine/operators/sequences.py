"""Event sequences per key and frequent sequential patterns.

* :func:`ordered_events` and :func:`collapse_repeats` order each key's events
  by time and drop an event equal (ignoring case) to the key's previous one.
  Rows are range-partitioned so a busy key spans many partitions, each
  (partition, key) segment is ordered by its own window, and segment boundaries
  are fixed from a table with one row per segment.
* :func:`sequences_from_events` and :func:`build_sequences` gather a key's
  ordered events into one single-item step per event.
* :func:`sequential_patterns` mines frequent subsequences of gathered sequences
  with Spark's parallel PrefixSpan; :func:`frequent_event_patterns` gives the
  same patterns level-wise straight from ``(key, pos, item)`` events, never
  gathering a key, and :func:`mine_sequences` applies it to an event table.  A pattern is frequent when at least ``ceil(min_support * N)``
  keys contain it, gaps allowed, each key counted once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagemine.config import materialize, staged

# Bits of an event position that hold the row number within a partition segment.
POSITION_BITS = 40
# Low bits of a position that count within one range of a key's events, and so bound its length.
RANGE_BITS = 16


def drop_incomplete_events(df: DataFrame, key: str, order: Sequence[str], item: str) -> DataFrame:
    """Rows with a key, a first ordering column and an item (the rest may be null)."""
    return df.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull() & F.col(item).isNotNull())


def _segmented(df: DataFrame, key: str, order: Sequence[str], item: str, collapse: bool,
               num_partitions: int | None) -> DataFrame:
    """``df`` with ``_pos`` (time order within each key), repeats dropped when asked.

    Rows are range-partitioned on ``(key, order..., item)``, so one
    key's rows may span many partitions; each (partition, key) segment is
    ordered by a window, and ``_pos`` is the partition index followed by the
    row number in the segment, so positions compare within a key.  With
    ``collapse``, a row repeating the previous row's item (ignoring case) is
    dropped; the previous row of a segment's first row is the last row of the
    key's preceding segment, looked up in a table with one row per segment.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in [*order, item]]
    folded = F.lower(F.col(item))
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so the partitioned rows are checkpointed
    # once and every later use (segments, boundary table) sees the same partitions.
    ranged = materialize(df.repartitionByRange(n, F.col(key).asc_nulls_first(), *sort_cols)
                         .withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid", key).orderBy(*sort_cols)
    seg = ranged.withColumn("_rn", F.row_number().over(w))
    if collapse:
        seg = seg.withColumn("_prev", F.lag(folded).over(w))
        last = seg.groupBy("_pid", key).agg(F.max_by(folded, F.col("_rn")).alias("_last"))
        prev_seg = last.select(F.col("_pid").alias("_seg_pid"), F.col(key).alias("_seg_key"),
                               F.lag("_last").over(Window.partitionBy(key).orderBy("_pid")).alias("_prev_seg"))
        on = (F.col("_pid") == F.col("_seg_pid")) & F.col(key).eqNullSafe(F.col("_seg_key"))
        seg = seg.join(prev_seg, on, "left").drop("_seg_pid", "_seg_key")
        prev = F.when(F.col("_rn") == 1, F.col("_prev_seg")).otherwise(F.col("_prev"))
        seg = seg.where(prev.isNull() | folded.isNull() | (prev != folded)).drop("_prev", "_prev_seg")
    pos = F.shiftleft(F.col("_pid").cast("long"), POSITION_BITS) + F.col("_rn")
    return seg.withColumn("_pos", pos).drop("_pid", "_rn")


def collapse_repeats(df: DataFrame, key: str, order: Sequence[str], item: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Drop rows whose ``item`` equals, ignoring case, that of the key's previous row.

    Rows are ordered per key by ``order`` then ``item``; the comparison is with
    the row just before in that order, kept or not, so ``a A b a`` gives
    ``a b a`` (the first spelling stays) and exact repeats collapse to one.
    Applying the step twice changes nothing.  No key is gathered into one task:
    see :func:`_segmented`.
    """
    return _segmented(df, key, order, item, True, num_partitions).drop("_pos")


def ordered_events(df: DataFrame, key: str, order: Sequence[str], item: str, collapse: bool = True,
                   num_partitions: int | None = None) -> DataFrame:
    """Complete events with a position that increases in time order within each key.

    Returns ``key``, ``pos``, ``item`` and the ``order`` columns, for rows with a
    key, a first ordering value and an item; repeats are collapsed when asked.
    Positions compare only within a key.
    """
    events = drop_incomplete_events(df, key, order, item).select(
        F.col(key).alias("key"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        F.col(item).cast("string").alias("item"))
    ocols = [f"_o{i}" for i in range(len(order))]
    seg = _segmented(events, "key", ocols, "item", collapse, num_partitions)
    return seg.select("key", F.col("_pos").alias("pos"), "item", *[F.col(o).alias(c) for o, c in zip(ocols, order)])


def sequences_from_events(events: DataFrame) -> DataFrame:
    """``(key, sequence)`` from ordered events, one single-item step per event.

    This gathers each key's events into one row, the form PrefixSpan takes.
    """
    steps = F.array_sort(F.collect_list(F.struct("pos", "item")))
    return (events.groupBy("key").agg(steps.alias("_steps"))
            .select(F.col("key").cast("string").alias("key"), F.transform("_steps", lambda s: F.array(s["item"])).alias("sequence")))


def build_sequences(df: DataFrame, key: str, order: Sequence[str], item: str) -> DataFrame:
    """``(key, sequence)``: each key's complete events in ``order`` (then item), one step each, repeats kept."""
    return sequences_from_events(ordered_events(df, key, order, item, collapse=False))


def event_sequences(df: DataFrame, key: str, order: Sequence[str], item: str, collapse: bool = True) -> DataFrame:
    """Complete events per key, repeats collapsed when asked, gathered into sequences."""
    return sequences_from_events(ordered_events(df, key, order, item, collapse))


def sequential_patterns(sequences: DataFrame, min_support: float, max_len: int,
                        max_local_proj_db_size: int = 32_000_000) -> DataFrame:
    """``(sequence, freq)`` for every pattern of 1 to ``max_len`` items in enough sequences.

    The sequences stay persisted while PrefixSpan makes its passes over them,
    and the patterns are checkpointed so that later actions do not mine again.
    """
    cached = sequences.select("sequence").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ps = PrefixSpan(minSupport=min_support, maxPatternLength=max_len,
                        maxLocalProjDBSize=max_local_proj_db_size, sequenceCol="sequence")
        patterns = ps.findFrequentSequentialPatterns(cached)
        result = materialize(patterns.select("sequence", F.col("freq").cast("bigint").alias("freq")))
    finally:
        cached.unpersist()
    return result


# ------------------------------------------- patterns without whole sequences ---
#
# The functions below give the same patterns as :func:`sequential_patterns` but
# never gather a key's events into one row, so a key holding a large share of
# all events (one very active user, say) is spread over many tasks.

def _next_position(positions: Column, end: Column) -> Column:
    """The first of the ascending ``positions`` after ``end``, by binary search; null if there is none."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(RANGE_BITS + 1))])
    passed = F.aggregate(steps, F.lit(0), lambda i, step: F.when(F.get(positions, i + step - 1) <= end, i + step).otherwise(i))
    return F.get(positions, passed)


def frequent_event_patterns(events: DataFrame, min_support: float, max_len: int) -> DataFrame:
    """``(sequence, freq)`` of every pattern of 1 to ``max_len`` items in enough keys' events.

    ``events`` has ``key``, ``pos`` and ``item``.  A key contains a pattern when
    its items occur in that order (gaps allowed); ``freq`` counts keys, and a
    pattern is kept when ``freq >= ceil(min_support * N)``, N being the number
    of keys.  The miner is level-wise and keeps, for every key and frequent
    pattern it contains, the earliest position where the pattern can end.  A
    pattern ``P + y`` is then contained exactly when ``y`` occurs after that
    position, and its own earliest end is the next occurrence of ``y``:

    * the events are shuffled once, into the ascending positions of every key and
      item, cut into ranges of bounded length;
    * candidates pair each kept ``(key, P, end)`` with the frequent items whose
      last occurrence in the key lies after ``end`` (a join on the key), provided that
      ``P + y`` without its first item is frequent too;
    * the next occurrence is searched in the item's positions.  Where these have
      several ranges, that of ``end`` is joined; if it has none left, the next is the
      first of a later range, from a list with one entry per range;
    * patterns go by numbers: a frequent pattern names the one it extends, the item
      added and, as ``tail``, the pattern without its first item.
    """
    spark = events.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_of = lambda pos: F.shiftright(pos, RANGE_BITS)
    ranges = staged(events.groupBy("key", "item", range_of("pos").alias("range"))
                    .agg(F.array_sort(F.collect_list("pos")).alias("positions")), "event_positions")
    min_count = math.ceil(min_support * ranges.select("key").distinct().count())
    numbered = lambda df: df.withColumn("id", F.monotonically_increasing_id())
    items = staged(numbered(ranges.select("key", "item").distinct().groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
                            .where(F.col("freq") >= min_count)).withColumn("pattern", F.array("item")), "frequent_items")
    first, last = F.get("positions", F.lit(0)), F.element_at("positions", -1)
    # spread over all tasks, however small the table: each row is joined with many patterns
    key_items = staged(
        ranges.groupBy("key", "item").agg(F.min(first).alias("first"), F.max(last).alias("last"), F.collect_list(first).alias("firsts"),
                                          F.when(F.count(F.lit(1)) == 1, F.min("positions")).alias("positions"))
        .join(items.select("item", F.col("id").alias("y")), "item").repartition(n, "key", "y"), "key_items")
    several = (key_items.where(F.col("positions").isNull()).select("key", "item", "y").join(ranges, ["key", "item"])
               .select("key", "y", "range", F.col("positions").alias("in_range")))
    results = [items]
    level = key_items.select("key", F.col("y").alias("id"), F.lit(None).cast("long").alias("tail"), F.col("first").alias("end"))
    for k in range(2, max_len + 1):
        probes = level.join(key_items.drop("item", "first"), "key").where(F.col("last") > F.col("end")).withColumnRenamed("id", "parent")
        if k == 2:
            probes = probes.withColumn("tail", F.col("y"))
        else:
            known = results[-1].select(F.col("parent").alias("tail"), "y", F.col("id").alias("next_tail"))
            probes = probes.join(known, ["tail", "y"]).withColumn("tail", F.col("next_tail"))
        if k < max_len:  # where a pattern ends matters only to the next level
            later = F.array_min(F.filter("firsts", lambda p: range_of(p) > range_of("end")))
            here = F.coalesce("positions", "in_range")
            probes = staged(probes.withColumn("range", range_of("end")).join(several, ["key", "y", "range"], "left")
                            .select("key", "parent", "y", "tail", F.coalesce(_next_position(here, F.col("end")), later).alias("end")), "longer_patterns")
        counted = probes.groupBy("parent", "y", "tail").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= min_count)
        names = results[-1].select(F.col("id").alias("parent"), F.col("pattern").alias("head"))
        results.append(staged(numbered(counted.join(names, "parent").join(items.select(F.col("id").alias("y"), "item"), "y")
                                       .select("parent", "y", "tail", "freq", F.concat("head", F.array("item")).alias("pattern"))), "patterns"))
        if k == max_len or results[-1].isEmpty():
            break
        level = probes.drop("tail").join(results[-1].select("parent", "y", "tail", "id"), ["parent", "y"]).select("key", "id", "tail", "end")
    out = reduce(DataFrame.unionByName, [r.select("pattern", "freq") for r in results])
    return out.select(F.transform("pattern", lambda x: F.array(x)).alias("sequence"), F.col("freq").cast("bigint").alias("freq"))


def mine_sequences(df: DataFrame, key: str, order: Sequence[str], item: str, min_support: float, max_len: int,
                   collapse: bool = True) -> DataFrame:
    """Frequent sequential patterns of an event table, exact at any key skew: no key is ever gathered."""
    return frequent_event_patterns(ordered_events(df, key, order, item, collapse), min_support, max_len)

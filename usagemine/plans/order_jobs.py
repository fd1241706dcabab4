"""The same analyses on other business tables: orders, line items and event streams.

Brands ordered together have the shape of executables run in the same job, and
a customer's order priorities over time have the shape of a user's workflow, so
the basket and sequence operators apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagemine.operators import baskets as B
from usagemine.operators import rules, sequences
from usagemine.plans.pattern_sql import patterns_up_to_three_sql
from usagemine.plans.rule_sql import rules_sql
from usagemine.sources.tables import read_table


def brand_co_order_rules(spark: SparkSession, data_dir: str, more_than: int = 2, min_support: float = 0.02,
                         min_confidence: float = 0.15) -> DataFrame:
    """Rules among part brands bought in the same order.

    The line items are joined to parts on the part key (an ordinary equi-join:
    Spark's adaptive execution broadcasts the part side only when its measured
    size is under the broadcast threshold, and shuffles both sides otherwise).
    """
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    parts = read_table(spark, data_dir, "part").select("p_partkey", "p_brand")
    joined = lines.join(parts, lines["l_partkey"] == parts["p_partkey"])
    baskets = B.filter_baskets_by_size(B.build_baskets(joined, "l_orderkey", ["p_brand"]), more_than)
    return rules.mine_rules(baskets, min_support, min_confidence).rules


def order_priority_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.25, max_len: int = 3) -> DataFrame:
    """Frequent orders of order priorities over customers."""
    orders = read_table(spark, data_dir, "orders").select("o_custkey", "o_orderdate", "o_orderkey", "o_orderpriority")
    return sequences.mine_sequences(orders, "o_custkey", ("o_orderdate", "o_orderkey"), "o_orderpriority",
                                    min_support, max_len)


def event_type_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.5, max_len: int = 3) -> DataFrame:
    """Frequent orders of event types over the users of the event stream."""
    events = read_table(spark, data_dir, "events").select("user_id", "ts", "event_id", "event_type")
    return sequences.mine_sequences(events, "user_id", ("ts", "event_id"), "event_type", min_support, max_len)


# -------------------------------------------- expected-result SQL (DuckDB) ---
# Statements of what the jobs return, over the tables registered as views.

BRAND_RULES_SQL = rules_sql(
    "SELECT CAST(l_orderkey AS VARCHAR) AS b, coalesce(p_brand, 'null') AS item "
    "FROM lineitem JOIN part ON l_partkey = p_partkey", 2, 0.02, 0.15)


def _collapsed(table: str, key: str, order: str, item: str) -> str:
    return f"""
WITH e AS (SELECT {key} AS k, {item} AS item, {order} FROM {table}
           WHERE {key} IS NOT NULL AND {order.split(',')[0]} IS NOT NULL AND {item} IS NOT NULL),
     w AS (SELECT *, lag(lower(item)) OVER (PARTITION BY k ORDER BY {order}, item) AS prev,
                  row_number() OVER (PARTITION BY k ORDER BY {order}, item) AS pos FROM e),
     c AS (SELECT k, pos, item FROM w WHERE prev IS NULL OR prev <> lower(item))
"""


ORDER_PRIORITY_PATTERNS_SQL = patterns_up_to_three_sql(_collapsed("orders", "o_custkey", "o_orderdate, o_orderkey", "o_orderpriority"), 0.25)
EVENT_TYPE_PATTERNS_SQL = patterns_up_to_three_sql(_collapsed("events", "user_id", "ts, event_id", "event_type"), 0.5)

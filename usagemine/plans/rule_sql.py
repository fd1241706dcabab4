"""DuckDB statements of frequent itemsets and association rules, used to check the rule jobs.

``pairs_sql`` must give ``(b, item)`` rows: a basket key and one item label per
row (repeats allowed).  Items are folded per basket ignoring case (the smallest
spelling stays), baskets with more than ``more_than`` items are kept, and
itemsets are grown level by level in a recursive CTE: a set is extended by a
larger item of the same basket, and kept when enough baskets hold it.
"""

from __future__ import annotations


def _baskets(pairs_sql: str, more_than: int, min_support: float) -> str:
    return f"""
WITH RECURSIVE p AS ({pairs_sql}),
     folded AS (SELECT b, min(item) AS item FROM p GROUP BY b, lower(item)),
     bi AS (SELECT b, item FROM folded QUALIFY count(*) OVER (PARTITION BY b) > {more_than}),
     n AS (SELECT CAST(count(DISTINCT b) AS DOUBLE) AS n FROM bi),
     mc AS (SELECT ceil({min_support!r} * n) AS m FROM n),
     lvl(b, items, last_item) AS (
         SELECT b, [item], item FROM (SELECT b, item, count(*) OVER (PARTITION BY item) AS c FROM bi)
         WHERE c >= (SELECT m FROM mc)
         UNION ALL
         SELECT b, items, last_item FROM (
             SELECT s.b, list_append(s.items, i.item) AS items, i.item AS last_item,
                    count(*) OVER (PARTITION BY list_append(s.items, i.item)) AS c
             FROM lvl s JOIN bi i ON s.b = i.b AND i.item > s.last_item)
         WHERE c >= (SELECT m FROM mc)),
     its AS (SELECT items, count(*) AS freq FROM lvl GROUP BY items)"""


def itemsets_sql(pairs_sql: str, more_than: int, min_support: float) -> str:
    """``(items, freq)`` of every frequent itemset, items sorted."""
    return _baskets(pairs_sql, more_than, min_support) + "\nSELECT items, freq FROM its"


def rules_sql(pairs_sql: str, more_than: int, min_support: float, min_confidence: float,
              columns: str = "antecedent, consequent, confidence, support, lift") -> str:
    """One-consequent rules with ``confidence``, ``support`` and ``lift``, in the given column order."""
    return _baskets(pairs_sql, more_than, min_support) + f""",
     cand AS (SELECT items AS z, freq AS fz, unnest(items) AS y FROM its WHERE len(items) >= 2),
     r AS (SELECT list_filter(z, lambda e: e <> y) AS antecedent, [y] AS consequent, fz FROM cand),
     scored AS (SELECT r.antecedent, r.consequent, r.fz / fx.freq AS confidence, r.fz / n.n AS support,
                       (r.fz / fx.freq) * n.n / fy.freq AS lift
                FROM r JOIN its fx ON fx.items = r.antecedent JOIN its fy ON fy.items = r.consequent, n)
SELECT {columns} FROM scored WHERE confidence >= {min_confidence!r}
"""

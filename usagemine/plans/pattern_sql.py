"""DuckDB statements of frequent sequential patterns, used to check the pattern jobs."""

from __future__ import annotations


def patterns_up_to_sql(collapsed_cte: str, min_support: float, max_len: int) -> str:
    """Frequent patterns of 1 to ``max_len`` items over the sequences of a ``c(k, pos, item)`` CTE.

    A pattern of length m is a chain of m self-joins on increasing position
    within a key; ``freq`` counts distinct keys.
    """
    levels = []
    for m in range(1, max_len + 1):
        aliases = [f"s{i}" for i in range(m)]
        joins = " ".join(f"JOIN c {b} ON {a}.k = {b}.k AND {a}.pos < {b}.pos" for a, b in zip(aliases, aliases[1:]))
        items = ", ".join(f"[{a}.item]" for a in aliases)
        group = ", ".join(f"{a}.item" for a in aliases)
        levels.append(f"SELECT [{items}] AS sequence, count(DISTINCT s0.k) AS freq FROM c s0 {joins} GROUP BY {group}")
    union = "\n           UNION ALL\n           ".join(levels)
    return collapsed_cte + f""",
     n AS (SELECT count(DISTINCT k) AS n FROM c),
     p AS ({union})
SELECT sequence, freq FROM p, n WHERE freq >= ceil({min_support!r} * n.n)
"""


def patterns_up_to_three_sql(collapsed_cte: str, min_support: float) -> str:
    """Frequent patterns of one to three items over the sequences of a ``c(k, pos, item)`` CTE."""
    return patterns_up_to_sql(collapsed_cte, min_support, 3)


def patterns_by_earliest_end_sql(collapsed_cte: str, min_support: float, max_len: int) -> str:
    """The same patterns grown level by level in a recursive CTE, for longer patterns.

    Each key keeps, per frequent pattern it contains, the earliest position where
    the pattern can end; an extension by an item takes that item's first
    position after it, and is kept when enough keys have it.
    """
    return collapsed_cte.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
     n AS (SELECT count(DISTINCT k) AS n FROM c),
     mc AS (SELECT ceil({min_support!r} * n) AS m FROM n),
     firsts AS (SELECT k, item, min(pos) AS pos FROM c GROUP BY k, item),
     f1 AS (SELECT item FROM firsts GROUP BY item HAVING count(*) >= (SELECT m FROM mc)),
     fc AS (SELECT c.* FROM c JOIN f1 USING (item)),
     lvl(k, pattern, endpos, len) AS (
         SELECT k, [item], pos, 1 FROM firsts WHERE item IN (SELECT item FROM f1)
         UNION ALL
         SELECT k, pattern, endpos, len FROM (
             SELECT *, count(*) OVER (PARTITION BY pattern) AS cnt FROM (
                 SELECT l.k, list_append(l.pattern, e.item) AS pattern, min(e.pos) AS endpos, l.len + 1 AS len
                 FROM lvl l JOIN fc e ON l.k = e.k AND e.pos > l.endpos
                 WHERE l.len < {max_len}
                 GROUP BY l.k, l.pattern, e.item, l.len))
         WHERE cnt >= (SELECT m FROM mc))
SELECT list_transform(pattern, lambda x: [x]) AS sequence, count(*) AS freq FROM lvl GROUP BY pattern
"""

"""Merkle manifest of a table: one digest vouches for all rows, a short proof for each.

Rows are leaves of one tree per group, and the groups' roots are leaves of a tree above
them.  Nodes are stored by content: a record maps a node's digest to its children's.  A
proof is found by descending from the root, choosing at each node the child that the
leaf's rank names and keeping the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from usagemine.config import staged
from usagemine.operators.rules import dense_ids

#: Children of a node; only the last node of a level may have fewer.
FAN = 3
#: Nodes whose ancestors' records are stored together, as one page, and descended together: FAN to the power of LEVELS.
LEVELS = 6
PAGE = FAN**LEVELS

_PATH = "array<struct<before: string, after: string>>"
_REQUEST = f"tree long, page long, node string, root string, subroot string, path {_PATH}"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row in hexadecimal: each value as text behind its length in bytes, null as a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_digest(children: Sequence[str]) -> str:
    """Digest of a node: SHA-256 over the hexadecimal digests of its children."""
    return sha256("".join(children).encode()).hexdigest()


def fold(nodes: list[str], levels: int | None = None) -> tuple[str, int, dict[str, list[str]]]:
    """Build ``levels`` levels above ``nodes``, or as many as leave a single node.

    Returns the last node, the number of levels and the records of all nodes built.
    """
    built, records = 0, {}
    while built < levels if levels is not None else len(nodes) > 1:
        runs = [nodes[i:i + FAN] for i in range(0, len(nodes), FAN)]
        nodes = [node_digest(run) for run in runs]
        records.update(zip(nodes, runs))
        built += 1
    return nodes[0], built, records


def descend(records: dict[str, list[str]], node: str, place: int, levels: int) -> tuple[str, list[dict[str, str]]]:
    """Go from ``node`` to the leaf whose rank below it is ``place``: the leaf and the unselected children passed."""
    passed = []
    for level in reversed(range(levels)):
        children, digit = records[node], place // FAN**level % FAN
        passed.append({"before": "".join(children[:digit]), "after": "".join(children[digit + 1:])})
        node = children[digit]
    return node, passed


def folded_root(leaf: str, siblings: Sequence[dict[str, str]]) -> str:
    """Root that follows from a leaf and its siblings, which are given from the leaf up."""
    for step in siblings:
        leaf = node_digest((step["before"], leaf, step["after"]))
    return leaf


def _mapped(df: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to each row as a dictionary; it gives the dictionaries of the new rows."""
    target = to_arrow_schema(_parse_datatype_string(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(function(batch.slice(i, 1).to_pylist()[0]), target)

    return df.mapInArrow(rows, schema)


def _store(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Records of all trees as tables of pages, the lowest first; the last has one page a tree.

    ``nodes`` are ``tree, size, rank, node, held``: the tree's number of nodes, and what the
    node stands for.
    """
    def page(row: dict) -> list[dict]:
        members = row.pop("members")
        node, levels, records = fold([m["node"] for m in members], LEVELS if row["size"] > PAGE else None)
        return [row | {"node": node, "levels": levels, "held": [m["held"] for m in members],
                       "records": [{"node": n, "children": c} for n, c in records.items()]}]

    tables = []
    while True:
        held = nodes.schema["held"].dataType.simpleString()
        grouped = (nodes.groupBy("tree", "size", F.floor(F.col("rank") / PAGE).alias("page"))
                   .agg(F.array_sort(F.collect_list(F.struct("rank", "node", "held"))).alias("members")))
        tables.append(staged(_mapped(grouped, page, "tree long, size long, page long, node string, levels int, "
                                     f"held array<{held}>, records array<struct<node: string, children: array<string>>>"), "merkle_pages"))
        if largest <= PAGE:
            return tables
        nodes = tables[-1].select("tree", F.ceil(F.col("size") / PAGE).alias("size"), F.col("page").alias("rank"), "node",
                                  F.col("page").alias("held"))
        largest = -(-largest // PAGE)


def _descended(requests: DataFrame, tables: list[DataFrame], answer, schema: str) -> DataFrame:
    """Follow requests ``tree, page, node, root, subroot, path`` from the last page of a tree down to all its leaves.

    A page is looked up by its digest; tree and place tell apart pages of equal content.
    ``answer`` makes a row of ``schema`` from the request, a leaf, what it holds and its path.
    """
    def below(row: dict, made) -> list[dict]:
        records = {r["node"]: r["children"] for r in row["records"]}
        found = [descend(records, row["node"], place, row["levels"]) for place in range(len(row["held"]))]
        return [made(row, node, held, row["path"] + passed) for held, (node, passed) in zip(row["held"], found)]

    def request(row: dict, node: str, page: int, path: list) -> dict:
        return {"tree": row["tree"], "page": page, "node": node, "root": row["root"], "subroot": row["subroot"], "path": path}

    for table in tables[:0:-1]:
        requests = _mapped(requests.join(table, ["node", "tree", "page"]), lambda row: below(row, request), _REQUEST)
    return _mapped(requests.join(tables[0], ["node", "tree", "page"]), lambda row: below(row, answer), schema)


def manifest(docs: DataFrame, digest: Column, claimed: Column | None = None, key: str = "doc_id",
             group: str = "source") -> DataFrame:
    """Proof of every row against the root of the whole table.

    ``digest`` is the row's leaf (see :func:`row_digest`).  Leaves of a group follow each
    other by ``key``, groups by ``group``: nulls first, text by its bytes, rows of equal key
    by their digest.  ``claimed`` is the leaf of a copy of the row that is to be checked, by
    default the same leaf; the copy is genuine if ``folded_root`` equals ``root``.

    Returns ``key, leaf, subroot, root, siblings`` (from the leaf up, one step a level with
    the digests before and after the node) and ``folded_root``, the root that follows from
    the claimed leaf.  Repeated rows have a leaf and a proof each.  A table with a single row
    has its leaf as root, an empty one gives an empty result.
    """
    kind = docs.schema[key].dataType.simpleString()
    leaves = staged(docs.select(F.struct(F.col(key).alias("key"), F.col(group).alias("group")).alias("k"), digest.alias("node"),
                                (digest if claimed is None else claimed).alias("claimed"))
                    .select("k.*", "node", "claimed"), "merkle_leaves")
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("node"), F.col("claimed")]
    leaves = dense_ids(leaves, order, "position")
    groups = staged(leaves.groupBy("group").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size")), "merkle_groups")
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    own = groups.withColumnRenamed("group", "own")
    trees = _store(leaves.join(own, F.col("group").eqNullSafe(F.col("own"))).select(
        "tree", "size", (F.col("position") - F.col("tree")).alias("rank"), "node", F.struct("key", "claimed").alias("held")), largest)
    subroots = dense_ids(trees[-1].select("tree", "node"), [F.col("tree")], "position")
    above = _store(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("size"),
                                   (F.col("position") - 1).alias("rank"), "node", F.col("tree").alias("held")), n_groups)

    def enter(row: dict, node: str, tree: int, path: list) -> dict:
        return {"tree": tree, "page": 0, "node": node, "root": row["root"], "subroot": node, "path": path}

    def proof(row: dict, node: str, held: dict, path: list) -> dict:
        siblings = path[::-1]
        return {key: held["key"], "leaf": node, "subroot": row["subroot"], "root": row["root"], "siblings": siblings,
                "folded_root": folded_root(held["claimed"], siblings)}

    start = above[-1].select("tree", "page", "node", F.col("node").alias("root"), F.lit(None).cast("string").alias("subroot"),
                             F.array().cast(_PATH).alias("path"))
    entered = _descended(start, above, enter, _REQUEST)
    return _descended(entered, trees, proof, f"`{key}` {kind}, leaf string, subroot string, root string, siblings {_PATH}, folded_root string")

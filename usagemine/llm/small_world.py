"""Nearest vectors by hierarchical navigable small-world graphs, one per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagemine.config import staged

#: Neighbours of a node, and how many times fewer nodes the next higher layer has.
LINKS, FEWER = 32, 16
#: Nodes added at once, and queries that search side by side.
BATCH = 512
#: Nearest nodes a search keeps in mind while a graph is built, and nodes it looks at in one step.
BUILD_WIDTH, STEP = 64, 4


def _best(ids: np.ndarray, near: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest of each row, nearest first."""
    if near.shape[1] > width:
        top = np.argpartition(-near, width - 1, 1)[:, :width]
        ids, near = np.take_along_axis(ids, top, 1), np.take_along_axis(near, top, 1)
    order = np.argsort(-near, 1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


class SmallWorld:
    """A graph over points of equal norm, whose nearness is their inner product.

    Layers are flat arrays of neighbours, one row a node and -1 where there are fewer, from
    the top down.  A layer is the graph as it was when it had a fraction of the nodes, so
    its nodes are the first ones of the layer below.
    """

    def __init__(self, points: np.ndarray, layers: list[np.ndarray] | None = None) -> None:
        self.points, self.layers = points, layers or []
        if layers is None:
            sizes = [len(points)]
            while sizes[-1] > BATCH:
                sizes.append(sizes[-1] // FEWER)
            links = np.full((len(points), LINKS), -1, np.int32)
            done = 0
            for size in reversed(sizes):
                while done < size:
                    stop = min(done + BATCH, size)
                    self._add(links, done, stop)
                    done = stop
                self.layers.append(links[:size].copy())

    def _walk(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest ``width`` nodes found from the ``entry`` nodes, always going on from the nearest not yet looked at."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)
        seen[:, -1] = True  # where -1 points to
        ids, near = np.full((len(queries), width), -1), np.full((len(queries), width), -np.inf, np.float32)
        ids[:, :entry.shape[1]] = entry[:, :width]
        near[:, :entry.shape[1]] = np.einsum("qnd,qd->qn", self.points[entry], queries)
        near[ids < 0] = -np.inf
        seen[rows, entry] = True
        fresh = ids >= 0
        left = np.arange(len(queries))
        while len(left):
            waiting = np.where(fresh[left], near[left], -np.inf)
            pick = np.argpartition(-waiting, STEP - 1, 1)[:, :STEP]
            chosen = np.where(np.take_along_axis(waiting, pick, 1) > -np.inf, np.take_along_axis(ids[left], pick, 1), -1)
            fresh[left[:, None], pick] = False
            reached = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(left), -1)
            reached[seen[left[:, None], reached]] = -1
            reached.sort(1)
            reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = -1
            q, at = np.nonzero(reached >= 0)
            node = reached[q, at]
            seen[left[q], node] = True
            found = np.full(reached.shape, -np.inf, np.float32)
            found[q, at] = np.einsum("nd,nd->n", self.points[node], queries[left[q]])
            both = np.hstack([near[left], found])
            top = np.argpartition(-both, width - 1, 1)[:, :width]
            near[left] = np.take_along_axis(both, top, 1)
            ids[left] = np.take_along_axis(np.hstack([ids[left], reached]), top, 1)
            fresh[left] = np.take_along_axis(np.hstack([fresh[left], reached >= 0]), top, 1)
            fresh[left] &= near[left] > -np.inf
            left = left[fresh[left].any(1)]
        return _best(ids, near, width)

    def search(self, queries: np.ndarray, width: int, base: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Nodes near each query and their nearness, nearest first; missing ones are -1."""
        layers = self.layers if base is None else [*self.layers, base]
        entry = np.zeros((len(queries), 1), np.int64)
        for links in layers[:-1]:
            entry = self._walk(queries, links, entry, 2 * STEP)[0]
            entry = entry[:, :1]
        return self._walk(queries, layers[-1], entry, width)

    def _chosen(self, near: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
        """At most ``most`` neighbours out of candidates, given nearest first; those nearer to the node than to a chosen one go first."""
        points = self.points[ids]
        among = points @ points.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for c in range(ids.shape[1]):
            kept[:, c] = (ids[:, c] >= 0) & ~(kept & (among[:, c] >= near[:, c, None])).any(1)
        first = np.argsort(~kept * 2 + (ids < 0), 1, kind="stable")[:, :most]
        out = np.take_along_axis(ids, first, 1)
        return np.pad(out, ((0, 0), (0, LINKS - out.shape[1])), constant_values=-1)

    def _add(self, links: np.ndarray, start: int, stop: int) -> None:
        """Link new nodes with those before them and with each other, in both directions."""
        new = np.arange(start, stop)
        points = self.points[start:stop]
        near = points @ points.T
        np.fill_diagonal(near, -np.inf)
        ids, near = _best(np.broadcast_to(new, near.shape), near, BUILD_WIDTH // 2)
        if start:
            older, nearness = self.search(points, BUILD_WIDTH, links[:start])
            ids, near = _best(np.hstack([ids, older]), np.hstack([near, nearness]), BUILD_WIDTH)
        ids = np.where(near > -np.inf, ids, -1)
        links[start:stop] = self._chosen(near, ids, LINKS // 2)
        source, at = np.nonzero(links[start:stop] >= 0)
        target, source = links[start:stop][source, at].astype(np.int64), source + start
        touched = np.unique(target)
        row, at = np.nonzero(links[touched] >= 0)
        target, source = np.r_[target, touched[row]], np.r_[source, links[touched][row, at]]
        pairs = np.unique(target * len(self.points) + source)
        target, source = np.divmod(pairs, len(self.points))
        near = np.einsum("nd,nd->n", self.points[target], self.points[source])
        order = np.lexsort((-near, target))
        target, source, near = target[order], source[order], near[order]
        first = np.searchsorted(target, touched)
        place = np.arange(len(target)) - first[np.searchsorted(touched, target)]
        held = place < LINKS * 5 // 4
        ids = np.full((len(touched), LINKS * 5 // 4), -1)
        nearness = np.full(ids.shape, -np.inf, np.float32)
        row = np.searchsorted(touched, target[held])
        ids[row, place[held]], nearness[row, place[held]] = source[held], near[held]
        for part in range(0, len(touched), BATCH):
            links[touched[part:part + BATCH]] = self._chosen(nearness[part:part + BATCH], ids[part:part + BATCH], LINKS)


#: Vectors of one graph, and queries that one task puts to a graph.
SHARD, ASKED = 25_000, 4_000
_GRAPH = "size int, shard int, ids binary, first binary, vectors binary, layers array<binary>"


def usable(vector: str) -> Column:
    """Whether an array column has numbers only, all finite and not all zero."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, size)


def _built(table: pa.Table) -> pa.Table:
    """The graph of one shard.  Equal vectors are one node, which lists their ids ascending.

    A further component gives all nodes the norm of the longest vector, so that the nearest
    node to a query, which has zero there, is that of the largest inner product.
    """
    size = table["size"][0].as_py()
    vectors, ids = _matrix(table["vector"], size), table["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    vectors, node = np.unique(vectors[order], axis=0, return_inverse=True)
    place = np.random.default_rng(0).permutation(len(vectors))  # so that each layer has its share of every region
    vectors, node = vectors[np.argsort(place)], place[node]
    members = np.argsort(node, kind="stable")
    norms = np.square(vectors, dtype=np.float64).sum(1)
    points = np.column_stack([vectors, np.sqrt(norms.max() - norms)]).astype(np.float32)
    row = {"size": size, "shard": table["shard"][0].as_py(), "ids": ids[order][members].tobytes(),
           "first": np.searchsorted(node[members], np.arange(len(vectors) + 1)).tobytes(), "vectors": vectors.astype(np.float64).tobytes(),
           "layers": [links.tobytes() for links in SmallWorld(points).layers]}
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
    return pa.Table.from_pylist([row], pa.schema(list(zip(row, kinds))))


def _answers(graph: pa.Table, asked: pa.Table, k: int, width: int) -> pa.Table:
    """The ``k`` nearest rows of one shard to each query, with exact inner products."""
    found = []
    if graph.num_rows and asked.num_rows:
        row = graph.to_pylist()[0]
        ids, first = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["first"], np.int64)
        vectors = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
        norms = np.square(vectors).sum(1)
        world = SmallWorld(np.column_stack([vectors, np.sqrt(norms.max() - norms)]).astype(np.float32),
                           [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in row["layers"]])
        queries, names = _matrix(asked["vector"], row["size"]).astype(np.float64), asked["id"].to_numpy()
        for start in range(0, len(queries), BATCH):
            part = queries[start:start + BATCH]
            nodes = world.search(np.column_stack([part, np.zeros(len(part))]).astype(np.float32), width)[0]
            query, at = np.nonzero(nodes >= 0)
            node = nodes[query, at]
            score = (vectors[node] * part[query]).sum(1)
            copies = np.minimum(first[node + 1] - first[node], k + 1)  # one of them may be the query's own row
            at = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies) + np.repeat(first[node], copies)
            query, score, other = np.repeat(query, copies), np.repeat(score, copies), ids[at]
            order = np.lexsort((other, -score, query))
            order = order[other[order] != names[start:][query[order]]]
            query, score, other = query[order], score[order], other[order]
            near = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((names[start:][query[near]], other[near], score[near]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.table(columns, ["query_id", "id", "score"])


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 20, width: int = 256, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product with each query, as far as the graphs find them.

    Rows are dealt to shards of about :data:`SHARD` by chance.  Every query is put to every
    shard, in groups of about :data:`ASKED`, and the best answers of all shards are kept.
    ``width`` is how many nodes a search keeps in mind: more find more and take longer.

    Returns ``query_id, rank`` (from 1), ``key`` and ``score`` in double precision, ties by
    the smaller id.  ``key`` holds whole numbers.  A query's own id is not among its answers.
    Vectors that are null, empty or zero or hold a null, infinite or undefined component take
    no part, nor do rows without an id; a query meets vectors of its own length only.
    Repeated rows are answers of their own; of queries with one id the smallest vector asks.
    Empty tables give an empty result.
    """
    rows = lambda df: (df.filter(F.col(key).isNotNull() & usable(vector))
                       .select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("size")))
    table, queries = rows(table), rows(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    shards, parts = max(1, -(-table.count() // SHARD)), max(1, -(-queries.count() // ASKED))
    dealt = table.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int"))
    graphs = staged(dealt.groupBy("size", "shard").applyInArrow(_built, _GRAPH), "vector_graphs")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(parts)).cast("int")).withColumn("shard", every(shards))
    met = (graphs.withColumn("part", every(parts)).groupBy("size", "shard", "part")
           .cogroup(asked.groupBy("size", "shard", "part"))
           .applyInArrow(lambda graph, asked: _answers(graph, asked, k, width), "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))

"""Near copies by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemine.config import staged
from usagemine.llm.components import component_roots

#: Distinct fingerprints that share half their bits and are searched in one tree;
#: larger groups are split by further bits, where a group cannot exceed 2**16.
TREE_SIZE = 20_000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash: a bit is set if over half the shingle hashes have it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text
    shorter than a shingle counts as one; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(g), 42) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each row; a null text counts as empty."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks)], ["doc_id", "fingerprint"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(rows, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, fingerprint long")


class BKForest:
    """One BK-tree per shard: a node's children are keyed by their distance to it.

    Nodes are numbered in the order given.  All trees are built and searched together,
    one level at a time, on whole arrays.
    """

    def __init__(self, shards: np.ndarray, marks: np.ndarray) -> None:
        self.marks = marks
        self.roots, inverse = np.unique(shards, return_index=True, return_inverse=True)[1:]
        self.root_of = self.roots[inverse]
        waiting = np.flatnonzero(self.root_of != np.arange(len(marks)))
        parent, edges, nodes = self.root_of[waiting], [], []
        while len(waiting):
            edge = parent * 65 + np.bitwise_count(marks[waiting] ^ marks[parent])
            keys, first, inverse = np.unique(edge, return_index=True, return_inverse=True)
            child = waiting[first]
            edges.append(keys)
            nodes.append(child)
            below = child[inverse] != waiting
            waiting, parent = waiting[below], child[inverse][below]
        self.edges = np.concatenate([*edges, np.empty(0, np.int64)])
        order = np.argsort(self.edges)
        self.edges, self.nodes = self.edges[order], np.concatenate([*nodes, np.empty(0, np.int64)])[order]

    def within(self, queries: np.ndarray, radius: int, block: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query node and another node of its shard at most ``radius`` bits away."""
        todo = [(queries, self.root_of[queries])]
        while todo:
            asked, node = todo.pop()
            if len(asked) > block:
                half = len(asked) // 2
                todo += [(asked[:half], node[:half]), (asked[half:], node[half:])]
                continue
            away = np.bitwise_count(self.marks[asked] ^ self.marks[node]).astype(np.int64)
            near = (away <= radius) & (asked != node)
            yield asked[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(away - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(away + radius, 64), "right")
            width = high - low
            if total := int(width.sum()):
                at = np.arange(total) - np.repeat(np.cumsum(width) - width, width) + np.repeat(low, width)
                todo.append((np.repeat(asked, width), self.nodes[at]))


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a`` to ``b``; a label is the smallest node number known to be linked."""
    while (apart := label[a] != label[b]).any():
        a, b = a[apart], b[apart]
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label != (up := label[label])).any():
            label = up
    return label


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Link every fingerprint to one of its component within its shard; rows arrive sorted by shard."""
    def links(shards: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        forest, label = BKForest(shards, marks), np.arange(len(marks))
        for start in range(0, len(marks), 65_536):
            for a, b in forest.within(np.arange(start, min(start + 65_536, len(marks))), radius):
                label = _joined(label, a, b)
        linked = label != np.arange(len(marks))
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (marks[linked], marks[label[linked]])],
                                          ["a", "b"])

    held = []
    for batch in batches:
        held.append([np.asarray(batch[c]) for c in ("shard", "fingerprint")])
        if sum(len(s) for s, _ in held) < 200_000:
            continue
        shards, marks = (np.concatenate(x) for x in zip(*held))
        whole = np.searchsorted(shards, shards[-1])
        if whole:
            yield links(shards[:whole], marks[:whole].view(np.uint64))
        held = [[shards[whole:], marks[whole:]]]
    if held:
        shards, marks = (np.concatenate(x) for x in zip(*held))
        yield links(shards, marks.view(np.uint64))


def _shared(column: str, width: int, offset: int, radius: int) -> F.Column:
    """Hashes of every choice of equal blocks: ``width`` bits from ``offset`` up, cut into radius + 2 blocks.

    Two values at most ``radius`` bits apart agree in at least two of the blocks.
    """
    blocks = radius + 2
    cuts = [offset + width * i // blocks for i in range(blocks + 1)]
    part = [F.shiftrightunsigned(column, low).bitwiseAND((1 << (high - low)) - 1) for low, high in zip(cuts, cuts[1:])]
    return F.array(*[F.struct(F.lit(i * blocks + j).alias("choice"), part[i].alias("x"), part[j].alias("y"))
                     for i, j in combinations(range(blocks), 2)])


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or over others, by at most ``radius`` differing bits.

    Distinct fingerprints are cut into ``radius + 2`` blocks of bits, of which two linked
    ones share at least two.  Fingerprints sharing two blocks form a shard with a BK-tree
    of its own, and its search yields one link per fingerprint instead of all pairs.
    Shards over :data:`TREE_SIZE` are split once more, by a hash of equal blocks of
    their whole fingerprints in a finer cut, so that no tree grows with the corpus.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` of the group.  Null and empty texts have fingerprint zero and
    are linked like any other.  Repeated rows are linked too.  An empty table gives an
    empty result.
    """
    marked = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    sharded = (distinct.select("fingerprint", F.explode(_shared("fingerprint", 64, 0, radius)).alias("s"))
               .select("fingerprint", F.xxhash64("s").alias("shard")))
    large = sharded.groupBy("shard").count().filter(F.col("count") > TREE_SIZE).select("shard", F.lit(True).alias("large"))
    finer = F.array(*[F.xxhash64("shard", F.lit(i), *kept) for i, kept in enumerate(_fine_blocks(radius))])
    sharded = (sharded.join(large, "shard", "left")
               .select("fingerprint", F.explode(F.when(F.col("large"), finer).otherwise(F.array("shard"))).alias("shard")))
    links = (sharded.select("shard", "fingerprint").repartition("shard").sortWithinPartitions("shard", "fingerprint")
             .mapInArrow(lambda batches: _shard_links(batches, radius), "a long, b long"))
    roots = component_roots(links).select(F.col("node").alias("fingerprint"), "root")
    groups = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "root").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def _fine_blocks(radius: int) -> list[list[F.Column]]:
    """Every choice of all but ``radius`` of 4 * radius blocks, as masks over the fingerprint."""
    blocks = 4 * max(radius, 1)
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [[F.col("fingerprint").bitwiseAND(F.lit(signed((1 << 64) - 1 - sum(gone))))] for gone in combinations(masks, radius)]

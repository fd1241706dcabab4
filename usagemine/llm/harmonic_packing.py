"""Harmonic packing: token sequences filled with a fixed count of pieces of one length class."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemine.llm.word_tokens import WordEncoder

Piece = tuple[object, int, int, np.ndarray]  # document, start, tokens of the document, ids
Placed = tuple[int, int, Piece]  # sequence, offset, piece


def cut_lengths(length: int, capacity: int, max_waste: float) -> Iterator[tuple[int, int]]:
    """Cut a document into pieces, each with its class: the number of pieces that share a sequence.

    Class ``k`` holds lengths over ``capacity / (k + 1)`` up to ``capacity / k``.  A piece
    that fills its share of a sequence but for ``max_waste`` stays whole; otherwise the
    largest share of the next class is cut from it and the rest goes on.
    """
    while length:
        if length >= capacity:
            share, k = capacity, 1
        else:
            k = capacity // length
            share = length
            if length < (1 - max_waste) * (capacity // k):
                k += 1
                share = capacity // k
        yield share, k
        length -= share


class HarmonicPacker:
    """Packs documents in the order they come; memory holds the open sequences alone.

    Sequences are numbered from ``first``.
    """

    def __init__(self, capacity: int, max_waste: float, first: int) -> None:
        self.capacity, self.max_waste, self.next = capacity, max_waste, first
        self.open: dict[int, list[Piece]] = defaultdict(list)

    def _place(self, pieces: list[Piece]) -> Iterator[Placed]:
        offset = 0
        for piece in pieces:
            yield self.next, offset, piece
            offset += len(piece[3])
        self.next += 1

    def add(self, doc: object, ids: np.ndarray) -> Iterator[Placed]:
        """Cut one document; yields the sequences that it fills."""
        start = 0
        for length, k in cut_lengths(len(ids), self.capacity, self.max_waste):
            self.open[k].append((doc, start, len(ids), ids[start:start + length]))
            start += length
            if len(self.open[k]) == k:
                yield from self._place(self.open.pop(k))

    def close(self) -> Iterator[Placed]:
        """Lay what is left end to end into full sequences and, last, into lengths that are powers of two.

        Such lengths need no padding.
        """
        rest = [p for k in sorted(self.open) for p in self.open[k]]
        total, sequence, room = sum(len(p[3]) for p in rest), [], 0
        for doc, start, tokens, ids in rest:
            while len(ids):
                room = room or (self.capacity if total >= self.capacity else 1 << total.bit_length() - 1)
                part, ids = ids[:room], ids[room:]
                sequence.append((doc, start, tokens, part))
                start, total, room = start + len(part), total - len(part), room - len(part)
                if not room:
                    yield from self._place(sequence)
                    sequence = []
        self.open.clear()


def pack_harmonic(docs: DataFrame, tokenizer_file: str | Path, capacity: int = 4096, end: int | None = 2,
                  max_waste: float = 1 / 64) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Every task packs the rows it reads on its own, so nothing is shuffled; ``sequence_id``
    holds the task's partition number above 2**33.  ``end`` is put behind each document.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, gapless from
    0) and ``ids`` (little-endian unsigned 32-bit integers).  Sequences are full up to
    about ``max_waste``; those that end a task have lengths that are powers of two.  A
    null text counts as empty and yields its end token; without ``end`` it yields no
    piece.  Repeated rows are packed each.  An empty table gives an empty result.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        packer = HarmonicPacker(capacity, max_waste, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield table([placed for doc, text in zip(part["doc_id"], part["text"])
                             for placed in packer.add(doc.as_py(), encoder.encode(text.as_py(), end))])
        yield table(list(packer.close()))

    def table(placed: list[Placed]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([p[0] for _, _, p in placed], id_type), pa.array([p[1] for _, _, p in placed], pa.int64()),
            pa.array([len(p[3]) for _, _, p in placed], pa.int64()), pa.array([p[2] for _, _, p in placed], pa.int64()),
            pa.array([s for s, _, _ in placed], pa.int64()), pa.array([o for _, o, _ in placed], pa.int64()),
            pa.array([p[3].tobytes() for _, _, p in placed], pa.binary())], names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    id_type = {"int": pa.int32(), "string": pa.string()}.get(kind, pa.int64())
    return texts.mapInArrow(rows, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
                                  "offset long, ids binary")

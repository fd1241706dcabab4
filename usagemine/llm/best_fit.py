"""Best-fit-decreasing packing into rows of a binary token matrix."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from usagemine.llm.word_tokens import WordEncoder


class RoomTree:
    """Open sequences by their free room, with a segment tree over all rooms up to ``capacity``.

    A node tells whether any sequence has a room in its range, so the tightest room
    that is large enough is found in a number of steps logarithmic in ``capacity``.
    """

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, step: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += step
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``, and its room."""
        node = length + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pieces of each sequence, by number: longest first, each into the fullest sequence that has room."""
    tree, sequences = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            found = len(sequences), capacity
            sequences.append([])
        sequences[found[0]].append(piece)
        if found[1] > length:
            tree.put(found[0], found[1] - length)
    return sequences


def pack_best_fit(docs: DataFrame, tokenizer_file: str | Path, capacity: int = 4096, end: int | None = 2, pad: int = 0,
                  block_tokens: int = 8_000_000) -> DataFrame:
    """Tokenize documents and write them as rows of a token matrix, ``capacity`` ids wide.

    A document over ``capacity`` is split into full rows and a rest; no id is lost.  Each
    task packs its rows in blocks of about ``block_tokens`` ids, which bounds its memory.

    Returns one row per sequence: ``sequence_id``; ``ids``, the padded row, and
    ``positions``, which restart at 0 with each segment, both as little-endian unsigned
    integers of 16 bits, or of 32 where the vocabulary or ``capacity`` is over 65,536; ``segment_ends``, the cumulative segment lengths from 0 on; and for
    each segment ``doc_ids`` and ``doc_starts`` (ids of the document before it).  Padding
    follows the last segment.  A null text counts as empty and yields its end token.
    Repeated rows are packed each.  An empty table gives an empty result.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    whole = "<u4" if max(WordEncoder(definition).tokenizer.get_vocab_size(), capacity, pad + 1, (end or 0) + 1) > 1 << 16 else "<u2"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = WordEncoder(definition, whole), TaskContext.get().partitionId() << 33
        pieces, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text.as_py(), end)
                pieces += [(doc.as_py(), start, ids[start:start + capacity]) for start in range(0, len(ids), capacity)]
                held += len(ids)
                if held >= block_tokens:
                    for part in packed(pieces, number):
                        number += len(part)
                        yield part
                    pieces, held = [], 0
        yield from packed(pieces, number)

    def packed(pieces: list[tuple], number: int) -> Iterator[pa.RecordBatch]:
        sequences = best_fit_decreasing(np.array([len(p[2]) for p in pieces], np.int64), capacity)
        for at in range(0, len(sequences), 1024):
            part = [[pieces[i] for i in s] for s in sequences[at:at + 1024]]
            ids, positions = np.full((len(part), capacity), pad, whole), np.zeros((len(part), capacity), whole)
            ends = []
            for row, segments in enumerate(part):
                ends.append(np.cumsum([0] + [len(s[2]) for s in segments]).tolist())
                for a, (_, _, own) in zip(ends[-1], segments):
                    ids[row, a:a + len(own)] = own
                    positions[row, a:a + len(own)] = np.arange(len(own))
            yield pa.RecordBatch.from_arrays([
                pa.array(range(number + at, number + at + len(part)), pa.int64()),
                pa.array([r.tobytes() for r in ids], pa.binary()), pa.array([r.tobytes() for r in positions], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())), pa.array([[s[0] for s in p] for p in part], pa.list_(id_type)),
                pa.array([[s[1] for s in p] for p in part], pa.list_(pa.int64()))], names)

    names = ["sequence_id", "ids", "positions", "segment_ends", "doc_ids", "doc_starts"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    id_type = to_arrow_type(texts.schema["doc_id"].dataType)
    return texts.mapInArrow(rows, f"sequence_id long, ids binary, positions binary, segment_ends array<int>, "
                                  f"doc_ids array<{kind}>, doc_starts array<long>")

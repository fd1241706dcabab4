"""Byte-level BPE ids by a sentencepiece model that is written straight from a vocabulary of ranks."""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remembered pre-tokens per task; the memory is emptied to the vocabulary when it is full.
TOKENS_KEPT = 400_000
#: Each byte stands for the character that many code points on, clear of white space and control characters.
SHIFT = 0x100
_LETTERS = {b: SHIFT + b for b in range(256)}


def read_ranks(path: str | Path) -> list[bytes]:
    """Tokens in rank order from a file of base64 tokens and ranks."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a byte string."""
    def varint(n: int) -> bytes:
        return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks, with an unused unknown piece behind them.

    Pieces are the tokens with their bytes as characters, scored by negative rank, so
    the lowest rank merges first.  Normalisation is the identity: no prefix, and white
    space is neither removed nor escaped.
    """
    pieces = [_field(1, t.decode("latin-1").translate(_LETTERS).encode()) + _field(2, -float(rank)) + _field(3, 1)
              for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class PreTokenEncoder(dict):
    """Maps a pre-token to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.whole = {}
        for rank, token in enumerate(tokens):
            try:
                self.whole[token.decode()] = struct.pack("<I", rank)
            except UnicodeDecodeError:  # part of a character, never a whole pre-token
                continue
        super().__init__(self.whole)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))

    def __missing__(self, token: str) -> bytes:
        if len(self) >= TOKENS_KEPT:
            self.clear()
            self.update(self.whole)
        ids = self.model.encode(token.encode().decode("latin-1").translate(_LETTERS))
        self[token] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


def _mapped(frame: DataFrame, column: str, to: str, convert) -> DataFrame:
    """``frame`` with binary column ``to``, made from ``column`` by the function that ``convert()`` gives each task."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = convert()
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                made = pa.array([None if x is None else one(x) for x in part[column].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, to])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)
    return frame.mapInArrow(rows, f"{fields}, `{to}` binary")


def encode_texts(docs: DataFrame, ranks_file: str | Path, split: str = SPLIT) -> DataFrame:
    """``doc_id`` and ``ids`` of each whole text, little-endian unsigned 32-bit integers, without special tokens.

    Pre-tokens found by ``split`` are encoded each on its own; one that is itself a token
    gets that id.  A null or empty text has no ids.  Repeated rows are encoded each.
    An empty table gives an empty result.
    """
    tokens = read_ranks(ranks_file)

    def encoder():
        known, found = PreTokenEncoder(tokens), regex.compile(split).findall
        return lambda text: b"".join([known[t] for t in found(text)])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _mapped(texts, "text", "ids", encoder).select("doc_id", "ids")


def decode_ids(encoded: DataFrame, ranks_file: str | Path) -> DataFrame:
    """``encoded`` with column ``decoded``: the bytes that its ``ids`` stand for; null ids stay null."""
    tokens = read_ranks(ranks_file)
    return _mapped(encoded, "ids", "decoded",
                   lambda: lambda ids: b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]))

"""Token ids of whole texts by a word-splitting tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import json
import unicodedata

import numpy as np
from tokenizers import Tokenizer

#: Remembered words per task; the memory is emptied when it is full.
WORDS_KEPT = 400_000
#: Marks that, behind a word of letters, are always tokens of their own.
STOPS = b".,!?;:"


class WordEncoder(dict):
    """Maps a word without white space to its ids as little-endian bytes of ``dtype``.

    The tokenizer's pre-tokens never cross white space, so the ids of a text are those
    of its words in order.  Words of letters, also with stops behind them, go straight
    to the merge model in lower case; all others through the whole tokenizer.
    """

    def __init__(self, definition: str, dtype: str = "<u4") -> None:
        super().__init__()
        self.tokenizer, self.dtype = Tokenizer.from_str(definition), np.dtype(dtype)
        self.model = self.tokenizer.model
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self.letters = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(rest)}
        kinds = [p["type"] for p in json.loads(definition)["pre_tokenizer"].get("pretokenizers", [])]
        normal = json.loads(definition)["normalizer"] or {}
        self.plain = kinds == ["Split", "ByteLevel"] and "Lowercase" in [n["type"] for n in normal.get("normalizers", [])]

    def _merged(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(STOPS)
        text = stem.decode().lower()
        # the tokenizer lowers character by character, which differs for a final sigma
        if self.plain and text.isalpha() and "ς" not in text and unicodedata.is_normalized("NFC", text):
            ids = self._merged(text) + (self._merged(word[len(stem):].decode()) if len(stem) < len(word) else [])
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found = np.array(ids, self.dtype).tobytes()
        return found

    def encode(self, text: bytes, end: int | None = None) -> np.ndarray:
        """Ids of ``text``, followed by ``end`` if one is given."""
        ids = b"".join([self[w] for w in text.split()])
        return np.frombuffer(ids if end is None else ids + np.array([end], self.dtype).tobytes(), self.dtype)

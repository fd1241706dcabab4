"""Token ids against the public libraries, and packings against their promises."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from usagemine.llm.best_fit import best_fit_decreasing, pack_best_fit
from usagemine.llm.byte_bpe import SPLIT, decode_ids, encode_texts, read_ranks
from usagemine.llm.harmonic_packing import cut_lengths, pack_harmonic


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(odd_docs, no_docs, odd_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    ranks = {t: i for i, t in enumerate(read_ranks(path))}
    known = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in decode_ids(encode_texts(odd_docs, path), path).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == known.encode_ordinary(text or ""), text
        assert bytes(rows[i].decoded).decode() == (text or "")
    assert encode_texts(no_docs, path).count() == 0


def _ids_by_document(pieces):
    """Join (doc, start, ids) pieces; each id must lie in exactly one."""
    found = defaultdict(list)
    for doc, start, ids in sorted(pieces, key=lambda p: p[:2]):
        assert start == len(found[doc])
        found[doc] += ids
    return found


def _plain_ids(odd_texts, tokenizer_dir):
    plain = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    return {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(odd_texts)}


def test_harmonic_sequences_hold_every_id_once_with_little_padding(odd_docs, no_docs, odd_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = pack_harmonic(odd_docs, path, capacity=512).collect()
    expected = _plain_ids(odd_texts, tokenizer_dir)
    assert _ids_by_document([(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]) == expected
    assert all(r.doc_tokens == len(expected[r.doc_id]) and r.length == len(r.ids) // 4 for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
        padding += 0 if at & (at - 1) == 0 else 512 - at
    assert padding <= 0.02 * sum(map(len, expected.values()))
    assert pack_harmonic(no_docs, path).count() == 0


def test_cut_lengths_fill_their_class():
    for length in range(1, 3000):
        cuts = list(cut_lengths(length, 1024, 1 / 64))
        assert sum(n for n, _ in cuts) == length
        assert all(n * k <= 1024 and n >= (1 - 1 / 64) * (1024 // k) for n, k in cuts)


@pytest.mark.parametrize("capacity, whole", [(512, "<u2"), (70_000, "<u4")])
def test_token_matrix_rows_restore_every_document(odd_docs, no_docs, odd_texts, tokenizer_dir, capacity, whole):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    pieces = []
    for r in pack_best_fit(odd_docs, path, capacity=capacity, block_tokens=20_000).collect():
        ids, positions = np.frombuffer(r.ids, whole), np.frombuffer(r.positions, whole)
        assert len(ids) == len(positions) == capacity
        assert not ids[r.segment_ends[-1]:].any()
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.segment_ends, r.segment_ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces.append((doc, start, ids[a:b].tolist()))
    assert _ids_by_document(pieces) == _plain_ids(odd_texts, tokenizer_dir)
    assert pack_best_fit(no_docs, path).count() == 0


def test_documents_may_be_named_by_dates(spark, tokenizer_dir):
    docs = spark.createDataFrame([(date(2025, 1, 2), "a b"), (None, "c")], "doc_id date, text string")
    packed = pack_best_fit(docs, f"{tokenizer_dir}/word_bpe_49k.json", capacity=8).collect()
    assert {d for r in packed for d in r.doc_ids} == {date(2025, 1, 2), None}


def test_best_fit_takes_the_tightest_room():
    rng = random.Random(3)
    lengths = np.array([rng.randint(1, 100) for _ in range(400)])
    rooms, expected = [], []
    for piece in np.argsort(-lengths, kind="stable"):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= lengths[piece]]
        room, i = min(fitting, default=(100, len(rooms)))
        if i == len(rooms):
            rooms.append(100)
        rooms[i] = room - lengths[piece]
        expected.append(room)
    found = best_fit_decreasing(lengths, 100)
    assert sorted(i for s in found for i in s) == list(range(400))
    assert sorted(100 - int(lengths[s].sum()) for s in found) == sorted(rooms)

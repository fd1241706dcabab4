"""Small document tables for the corpus operators; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Texts with nulls, empties, repeats, control characters, marks and one very long word and text."""
    rng = random.Random(7)
    words = ["river", "Stone", "été", "Straße", "it's", "x1y22", "don't", "a.b,c;", "--", "漢字", "éclair", "İz", "<unk>", "ΣΑΣ",
             "<|endoftext|>", "\x1c", " wide", "end.", "😀!"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " \n\t ", "\x00\x01", "one", "one two", "  lead  and\r\ntrail \n", "z" * 5000, *made, *made[:5],
            " ".join(rng.choices(words, k=12_000))]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", i, None) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, ids long, keep_id string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")

"""Log-probabilities of texts from a backoff automaton over word n-grams counted in the whole corpus.

The counts grow with the corpus, so no task holds them all.  Documents are dealt to
blocks of bounded size.  Each block asks for the totals of its own n-grams and builds
the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagemine.config import staged

#: Remembered word hashes per block; the memory is emptied when it is full.
WORDS_KEPT = 500_000
#: Most blocks whose counts meet in one task, and most ranges that a block's n-grams are cut into.
FANOUT = 10_000


class WordHashes(dict):
    """64-bit hashes of words; the empty word stands for the end of a text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


@dataclass
class Block:
    """N-grams of a block of texts laid end to end, each text followed by the end token.

    The end token of the text before stands in front of a text's first word.  No n-gram
    reaches back further.
    """

    starts: np.ndarray  #: position of each text's first token
    length: np.ndarray  #: tokens of each text
    keys: list[np.ndarray]  #: for words, pairs and so on: distinct hashes, ascending
    at: list[np.ndarray]  #: and which of them ends at each position; -1 if it would reach too far back

    @classmethod
    def of(cls, texts: pa.ChunkedArray, orders: int, spare: int) -> Block:
        """N-grams of up to ``orders`` words; hashes of more than one word lose their last ``spare`` bits."""
        known = WordHashes()
        hashes, lengths = [], []
        for text in texts:
            words = text.as_py().lower().split() + [b""]
            hashes.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
            lengths.append(len(words))
        stream, length = np.concatenate(hashes), np.array(lengths)
        del known, hashes
        starts = np.cumsum(length) - length
        place = np.arange(len(stream)) - np.repeat(starts, length)
        gram, keys, at = stream, [], []
        for order in range(1, orders + 1):
            if order > 1:
                gram = np.roll(gram, 1) * np.uint64(0x9E3779B97F4A7C15) + stream
            whole = place >= order - 2
            cut = np.uint64(spare if order > 1 else 0)
            distinct, number = np.unique(gram[whole] >> cut << cut, return_inverse=True)
            keys.append(distinct)
            at.append(np.full(len(stream), -1, np.int32))
            at[-1][whole] = number
        return cls(starts, length, keys, at)


def _planes(values: np.ndarray) -> bytes:
    """Numbers byte by byte, highest first, which compresses well; bytes that are zero in all are left out."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([width]) + values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:].T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    used = np.frombuffer(planes, np.uint8, offset=1).reshape(planes[0], -1)
    wide = np.zeros((used.shape[1], 8), np.uint8)
    wide[:, 8 - len(used):] = used.T
    return wide.view(">u8").ravel().astype(np.uint64)


def _pack(keys: np.ndarray, spare: int) -> bytes:
    """Ascending keys as their distances, without the bits that are not used."""
    return _planes(np.diff(keys >> np.uint64(spare), prepend=np.uint64(0)))


def _unpack(packed: bytes, spare: int) -> np.ndarray:
    return np.cumsum(_numbers(packed), dtype=np.uint64) << np.uint64(spare)


COUNTS = pa.schema([("asker", pa.int64()), ("order", pa.int32()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
TOTALS = pa.schema([("asker", pa.int64()), ("order", pa.int32()), ("part", pa.int64()), ("totals", pa.binary()),
                    ("seen", pa.int64()), ("tokens", pa.int64())])
COUNTS_DDL = "asker long, order int, part long, keys binary, counts binary"
TOTALS_DDL = "asker long, order int, part long, totals binary, seen long, tokens long"


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


@dataclass
class Exchange:
    """Adds up n-gram counts of all blocks and returns to each block the totals of its own n-grams.

    Hashes are cut into ranges, one task adding up each.  If every block wrote to every range,
    rows would grow with the square of the corpus.  So blocks first meet in groups of ``width``,
    each range in a task of its own; what they hold together is cut into ``width`` finer ranges
    and sent on, until all groups have met.  Totals return the same way.  A step writes at most
    ``width`` rows for each block and n-gram length, and one step serves ``FANOUT`` blocks.
    """

    width: int
    spare: int

    @classmethod
    def among(cls, blocks: int, fanout: int, spare: int) -> Exchange:
        steps = 1
        while fanout**steps < blocks:
            steps += 1
        width = max(1, math.ceil(blocks ** (1 / steps)))
        return cls(width + (width**steps < blocks), spare)

    def _spare(self, order: int) -> int:
        return self.spare if order > 1 else 0

    def cut(self, asker: int, order: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> Iterator[tuple]:
        """Rows of ``COUNTS``, one for each of ``parts`` ranges that holds any of the keys."""
        part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        found, first = np.unique(part, return_index=True)
        for p, a, b in zip(found, first, np.append(first[1:], len(keys))):
            yield asker, order, int(p), _pack(keys[a:b], self._spare(order)), _planes(counts[a:b])

    def _summed(self, table: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Distinct keys, their sums, and where each row's keys are among them."""
        keys = [_unpack(k.as_py(), self._spare(order)) for k in table["keys"]]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(at, np.concatenate([_numbers(c.as_py()) for c in table["counts"]])).astype(np.int64)
        return distinct, sums, np.split(at, np.cumsum([len(k) for k in keys])[:-1])

    @staticmethod
    def _answers(table: pa.Table, totals: np.ndarray, places: list[np.ndarray], seen: int, tokens: int) -> pa.Table:
        once = lambda value: pa.array([int(value)] + [0] * (len(places) - 1), pa.int64())
        return pa.Table.from_arrays([table["asker"], table["order"], table["part"], pa.array([_planes(totals[p]) for p in places], pa.binary()),
                                     once(seen), once(tokens)], schema=TOTALS)

    def totals(self, counts: DataFrame, askers: int, parts: int) -> DataFrame:
        """Rows of ``TOTALS`` for those of ``COUNTS``, whose keys lie in ``parts`` ranges."""
        def last(table: pa.Table) -> pa.Table:
            _, sums, places = self._summed(table, table["order"][0].as_py())
            return self._answers(table, sums, places, (sums > 0).sum(), sums.sum())

        def sent_on(key: tuple, table: pa.Table) -> pa.Table:
            group, order = key[0].as_py(), key[1].as_py()
            keys, sums, _ = self._summed(table, order)
            return _table(list(self.cut(group, order, keys, sums, parts * self.width)), COUNTS)

        def returned(table: pa.Table, answers: pa.Table) -> pa.Table:
            _, _, places = self._summed(table, table["order"][0].as_py())
            ranges = sorted(zip(answers["part"].to_pylist(), answers["totals"].to_pylist()))
            return self._answers(table, np.concatenate([_numbers(t) for _, t in ranges]), places,
                                 sum(answers["seen"].to_pylist()), sum(answers["tokens"].to_pylist()))

        if askers <= self.width:
            return counts.groupBy("order", "part").applyInArrow(last, TOTALS_DDL)
        counts = staged(counts, "ngram_counts")
        groups = lambda: counts.groupBy(F.floor(F.col("asker") / self.width), "order", "part")
        answers = self.totals(groups().applyInArrow(sent_on, COUNTS_DDL), -(-askers // self.width), parts * self.width)
        return groups().cogroup(answers.groupBy("asker", "order", F.floor(F.col("part") / self.width))).applyInArrow(returned, TOTALS_DDL)


@dataclass
class BackoffAutomaton:
    """One state for every context seen in training, and a root below them all.

    A context is up to one word shorter than the longest n-grams.  An arc of its state reads a
    word that was seen behind it.  For any other word the failure arc leads, at a price, to the
    context without its first word, and in the end to the root, which reads every word.
    Weights are log10 probabilities, smoothed so that those behind a state sum to one.
    """

    seen: list[np.ndarray]  #: whether each n-gram was seen, for words, pairs and so on
    arc: list[np.ndarray]  #: weight of the arc that completes it
    fail: list[np.ndarray]  #: weight of the failure arc of its own state

    @classmethod
    def build(cls, block: Block, totals: list[np.ndarray], tokens: int, seen: int, priors: Sequence[float]) -> BackoffAutomaton:
        chance = (totals[0] + 1) / (tokens + seen + 1)
        arcs, fails = [np.log10(chance)], []
        for shorter, prior in enumerate(priors):
            whole = np.flatnonzero(block.at[shorter + 1] >= 0)
            example = np.empty(len(block.keys[shorter + 1]), np.int64)
            example[block.at[shorter + 1][whole]] = whole
            # the token before the first one of all is an end token, as is the last one
            context = totals[shorter][block.at[shorter][example - 1]]
            chance = (totals[shorter + 1] + prior * chance[block.at[shorter][example]]) / (context + prior)
            arcs.append(np.log10(chance))
            fails.append(np.log10(prior / (totals[shorter] + prior)))
        return cls([t > 0 for t in totals], arcs, fails)

    def traverse(self, block: Block) -> np.ndarray:
        """Weight of every step through the block's texts from left to right.

        Each step starts in the state that the one before it entered, the longest context seen
        in training, and follows failure arcs until a state reads the word.  All steps of the
        block are taken side by side, because the words alone decide which state is entered.
        """
        read = [(at >= 0) & seen[at] for at, seen in zip(block.at, self.seen)]
        entered = sum(read[:-1], np.zeros(len(read[0]), np.int64))  # words in the context of the state behind each token
        state = np.roll(entered, 1)
        state[block.starts] = np.minimum(state[block.starts], 1)  # a text starts behind an end token alone
        weight = np.zeros(len(state))
        for words in range(len(self.fail), 0, -1):
            here = np.flatnonzero(state == words)
            taken = read[words][here]
            reads, fails = here[taken], here[~taken]
            weight[reads] += self.arc[words][block.at[words][reads]]
            state[reads] = -1
            weight[fails] += self.fail[words - 1][block.at[words - 1][fails - 1]]
            state[fails] = words - 1
        rest = np.flatnonzero(state == 0)
        weight[rest] += self.arc[0][block.at[0][rest]]
        return weight


def score_texts(docs: DataFrame, held_out: Column, priors: Sequence[float] = (200.0, 20.0), block_bytes: int = 8_000_000,
                fanout: int = FANOUT) -> DataFrame:
    """Log10 probability of every whole text, learning from the texts that are not held out.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; each text
    ends in one more token.  A word's probability behind a context is its share there, with
    some tokens' worth of its probability behind the next shorter context added: ``priors``
    says how many for contexts of one word, of two and so on, and so how long n-grams get.
    Without context it comes from counts with one added, and one more for unknown words.

    N-grams of two and more words are told apart by hashes that widen with the corpus.  One
    that was never seen is taken for another about once in 65,000 times.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (from overall probabilities alone) and ``score``, one
    row per input row.  A null text counts as empty and has its end token; a null
    ``held_out`` counts as true.  Repeated rows count and score each.  An empty table
    gives an empty result.  With nothing to learn from, every probability is one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                        F.coalesce(held_out, F.lit(True)).alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks, orders = size // block_bytes + 1, len(priors) + 1
    # a block of 8 MB holds about 2^20 distinct n-grams of a length; 16 bits more keep them apart
    ngrams = blocks * max(block_bytes // 8, 1)
    spare = max(0, 64 - 16 - max(20, ngrams.bit_length()))
    exchange = Exchange.among(blocks, fanout, spare)

    def counted(key: tuple, table: pa.Table) -> pa.Table:
        block, rows = Block.of(table["text"], orders, spare), []
        trained = np.repeat(~np.array(table["held_out"].to_pylist(), bool), block.length)
        for order, keys, at in zip(range(1, orders + 1), block.keys, block.at):
            counts = np.bincount(at[trained & (at >= 0)], minlength=len(keys))
            rows += exchange.cut(key[0].as_py(), order, keys, counts, exchange.width)
        return _table(rows, COUNTS)

    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    counts = dealt.select("block", "text", "held_out").groupBy("block").applyInArrow(counted, COUNTS_DDL)
    answers = staged(exchange.totals(counts, blocks, exchange.width), "ngram_totals")
    seen, tokens = answers.filter("order = 1").agg(F.sum("seen"), F.sum("tokens")).first()

    def scored(own: pa.Table, answered: pa.Table) -> pa.Table:
        block = Block.of(own["text"], orders, spare)
        rows = sorted(zip(*(answered[c].to_pylist() for c in ("order", "part", "totals"))))
        totals = [np.concatenate([np.empty(0, np.uint64)] + [_numbers(t) for o, _, t in rows if o == order]) for order in range(1, orders + 1)]
        automaton = BackoffAutomaton.build(block, totals, tokens, seen, priors)
        summed = lambda steps: pa.array(np.add.reduceat(steps, block.starts))
        return pa.Table.from_arrays(
            [own["doc_id"], own["held_out"], pa.array(block.length), summed(automaton.seen[0][block.at[0]].astype(np.int64)),
             pa.array(np.full(len(block.length), tokens)), summed(automaton.arc[0][block.at[0]]), summed(automaton.traverse(block))],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return dealt.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(
        scored, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
                "train_tokens long, base_score double, score double")

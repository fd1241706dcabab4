"""Toxicity: a bidirectional gated recurrent network with attention reads overlapping windows of words."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

#: Words of a window, and how far apart windows start.
WINDOW, STRIDE = 32, 24
#: Rows of the tables for hashed words and hashed character n-grams; width of their vectors; hidden units a direction.
BUCKETS, WIDTH, HIDDEN = 1 << 14, 16, 8
#: Remembered words per task; the memory is emptied when it is full.
WORDS_KEPT = 300_000
_MARKS = bytes(ord(" ") if not chr(b).isalnum() and b < 128 else b for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words; ASCII marks separate them."""
    return text.lower().encode().translate(_MARKS).split()


def word_inputs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed inputs of words: a bucket each, buckets of all their 3- to 5-byte n-grams by word, and where each word's start."""
    whole = np.fromiter((zlib.crc32(w) for w in words), np.int64, len(words)) % BUCKETS
    joined = np.frombuffer(b"".join([b"<%b>" % w for w in words]), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    grams, owners = [], []
    for n in (3, 4, 5):
        mixed = np.full(max(len(joined) - n + 1, 0), n, np.uint32)
        for shift in range(n):
            mixed = mixed * np.uint32(0x01000193) + joined[shift:len(joined) - n + 1 + shift]
        inside = owner[:len(mixed)] == owner[n - 1:]
        grams.append(((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(18))[inside])
        owners.append(owner[:len(mixed)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return whole, np.concatenate(grams).astype(np.int64)[order], np.searchsorted(owner[order], np.arange(len(words)))


def input_parts(words: list[bytes], size: int = 20_000) -> Iterator[tuple]:
    """:func:`word_inputs` of ``size`` words at a time, which bounds the memory that their vectors take."""
    return (word_inputs(words[at:at + size]) for at in range(0, len(words), size))


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and number of words of all windows over documents laid end to end."""
    count = np.where(lengths > 0, np.maximum(-(-(lengths - WINDOW) // STRIDE), 0) + 1, 0)
    doc = np.repeat(np.arange(len(lengths)), count)
    within = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    return doc, within + (np.cumsum(lengths) - lengths)[doc], np.minimum(lengths[doc] - within, WINDOW)


def _sum_rows(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sum rows of ``values`` by their number ``at``."""
    return np.stack([np.bincount(at, column, size) for column in values.T], 1).astype(np.float32)


class ToxicityNet:
    """The network; ``weights`` holds its arrays by name.

    A word's input is the vector of its hash plus the mean vector of its character
    n-grams.  One gated recurrent unit reads a window forwards and one backwards,
    attention weighs their states, and a logistic unit judges the weighted sum.
    """

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        made = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {"words": made(BUCKETS, WIDTH, scale=0.1), "grams": made(BUCKETS, WIDTH, scale=0.3),
                        "attend": made(2 * HIDDEN), "out": made(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {f"in_{way}": made(WIDTH, 3 * HIDDEN), f"in_bias_{way}": np.zeros(3 * HIDDEN, np.float32),
                             f"loop_{way}": made(HIDDEN, 3 * HIDDEN)}

    def embed(self, inputs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        whole, grams, first = inputs
        share = np.diff(first, append=len(grams)).astype(np.float32)
        return self.weights["words"][whole] + np.add.reduceat(self.weights["grams"][grams], first) / share[:, None]

    def gates(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """What each word adds to the gates of either direction."""
        return {way: vectors @ self.weights[f"in_{way}"] + self.weights[f"in_bias_{way}"] for way in "fb"}

    def gates_of(self, parts: Iterable[tuple]) -> dict[str, np.ndarray]:
        """:meth:`gates` of many words, given as inputs of a bounded number of words each."""
        found = [self.gates(self.embed(inputs)) for inputs in parts]
        return {way: np.concatenate([f[way] for f in found]) for way in "fb"}

    def run(self, gates: dict[str, np.ndarray], ids: np.ndarray, inside: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of windows of word numbers; ``inside`` is false where a window has no word.

        With ``keep``, also what :meth:`slopes` needs.
        """
        n, steps, h = *ids.shape, HIDDEN
        order, live = np.ascontiguousarray(ids.T), np.ascontiguousarray(inside.T)
        states, trace, full = np.empty((steps, 2 * h, n), np.float32), {"f": [], "b": []}, live.all(1)
        for way, rows in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            state, loop_weights = np.zeros((h, n), np.float32), self.weights[f"loop_{way}"].T.copy()
            for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
                word, loop = np.ascontiguousarray(np.take(gates[way], order[t], axis=0).T), loop_weights @ state
                both = 0.5 + 0.5 * np.tanh(0.5 * (word[:2 * h] + loop[:2 * h]))
                stay, reset = both[:h], both[h:]
                fresh = np.tanh(word[2 * h:] + reset * loop[2 * h:])
                after = fresh + stay * (state - fresh)
                if not full[t]:
                    after = np.where(live[t], after, state)
                if keep:
                    trace[way].append((t, state, stay, reset, fresh, loop[2 * h:]))
                state = states[t, rows] = after
        scores = np.where(live, np.matmul(self.weights["attend"], states), np.float32(-1e9))
        share = np.exp(scores - scores.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tn,thn->hn", share, states)
        return self.weights["out"] @ pooled + self.weights["bias"], {"states": states, "share": share, "pooled": pooled, "trace": trace}

    def slopes(self, inputs: tuple, vectors: np.ndarray, ids: np.ndarray, inside: np.ndarray, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the loss by every weight, from its slopes by the logits."""
        w, h, states, share, live = self.weights, HIDDEN, kept["states"], kept["share"], inside.T
        found = {"out": kept["pooled"] @ error, "bias": error.sum(keepdims=True)}
        pooled = w["out"][:, None] * error
        by_share = np.einsum("hn,thn->tn", pooled, states)
        by_score = share * (by_share - (share * by_share).sum(0))
        found["attend"] = np.einsum("tn,thn->h", by_score, states)
        by_state = share[:, None] * pooled + by_score[:, None] * w["attend"][:, None]
        by_vector = np.zeros_like(vectors)
        for way, rows in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            carried, loops = np.zeros((h, len(ids)), np.float32), np.zeros_like(w[f"loop_{way}"])
            by_gate = np.zeros((ids.shape[1], len(ids), 3 * h), np.float32)
            for t, before, stay, reset, fresh, looped in reversed(kept["trace"][way]):
                total = carried + by_state[t, rows]
                own = np.where(live[t], total, 0)
                by_fresh = own * (1 - stay) * (1 - fresh * fresh)
                by_stay = own * (before - fresh) * stay * (1 - stay)
                by_reset = by_fresh * looped * reset * (1 - reset)
                by_gate[t] = np.concatenate([by_stay, by_reset, by_fresh]).T
                by_loop = np.concatenate([by_stay, by_reset, by_fresh * reset])
                loops += before @ by_loop.T
                carried = np.where(live[t], own * stay, total) + w[f"loop_{way}"] @ by_loop
            by_word = _sum_rows(by_gate.reshape(-1, 3 * h), ids.T.ravel(), len(vectors))
            found |= {f"loop_{way}": loops, f"in_{way}": vectors.T @ by_word, f"in_bias_{way}": by_word.sum(0)}
            by_vector += by_word @ w[f"in_{way}"].T
        whole, grams, first = inputs
        count = np.diff(first, append=len(grams))
        by_gram = np.repeat(by_vector / count[:, None].astype(np.float32), count, axis=0)
        return found | {"words": _sum_rows(by_vector, whole, BUCKETS), "grams": _sum_rows(by_gram, grams, BUCKETS)}


class Numbers(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class WindowReader:
    """Cuts texts into windows of word numbers; numbers hold as long as the reader remembers its words."""

    def __init__(self) -> None:
        self.numbers = Numbers()

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Document, word numbers and filled places of every window, and the words that are new."""
        words = [words_of(t) for t in texts]
        known, number = len(self.numbers), self.numbers.__getitem__
        flat = np.array([n for text in words for n in map(number, text)] + [0] * WINDOW, np.int32)
        doc, first, length = windows(np.array([len(w) for w in words], np.int64))
        inside = np.arange(WINDOW) < length[:, None]
        return doc, np.where(inside, flat[np.minimum(first[:, None] + np.arange(WINDOW), len(flat) - 1)], 0), inside, list(islice(self.numbers, known, None))


def train(texts: list[str], toxic: list[int], steps: int = 330, batch: int = 256, seed: int = 0,
          further: Callable[[dict], tuple[np.ndarray, np.ndarray]] | None = None) -> ToxicityNet:
    """Fit the network to labelled texts.

    A toxic text has at least one toxic window but nobody says which.  The first third of
    the steps takes every window to be like its text; later ones take, for each text, the window
    with the highest score and, of clean texts, another at random.  A fifth of the texts
    is held back from this; at the end the bias is set midway between the highest scores
    of their clean texts and the lowest of their toxic ones.  ``further`` gives, for the
    fitted weights, scores (as logits) and labels of more texts that count in this.
    """
    net, reader, rng = ToxicityNet(seed), WindowReader(), np.random.default_rng(seed)
    doc, ids, inside, words = reader.read(texts)
    every = list(input_parts(words))
    truth, held = np.array(toxic, np.float32)[doc], doc % 5 == 0
    mean, spread = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))

    def best_windows() -> tuple[np.ndarray, np.ndarray]:
        gates = net.gates_of(every)
        scores = np.concatenate([net.run(gates, ids[a:a + 1024], inside[a:a + 1024])[0] for a in range(0, len(ids), 1024)])
        best = np.lexsort((-scores, doc))[np.unique(doc, return_index=True)[1]]
        return best, scores[best]

    step = 0
    while step < steps and len(set(toxic)) == 2:
        if step < steps // 3:
            chosen = rng.permutation(len(doc))[:steps // 3 * batch]
        else:
            best = best_windows()[0]
            other = rng.permutation(len(doc))
            other = other[np.unique(doc[other], return_index=True)[1]]
            chosen = np.concatenate([best, other[truth[other] == 0]])
        chosen = chosen[~held[chosen]]
        if not len(chosen):
            break
        chosen = np.tile(chosen, -(-steps // 20 * batch // len(chosen)))  # few texts are read more than once between choices
        rng.shuffle(chosen)
        for at in range(0, len(chosen), batch):
            part = chosen[at:at + batch]
            used, own = np.unique(ids[part], return_inverse=True)
            own, inputs = own.reshape(len(part), -1), word_inputs([words[i] for i in used])
            vectors = net.embed(inputs)
            logits, kept = net.run(net.gates(vectors), own, inside[part], keep=True)
            error = (1 / (1 + np.exp(-logits)) - truth[part]) / len(part)
            step += 1
            for name, slope in net.slopes(inputs, vectors, own, inside[part], kept, error.astype(np.float32)).items():
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.01 * (slope * slope - spread[name])
                rate = 0.01 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                if name in ("words", "grams"):  # against learning texts by heart
                    net.weights[name] *= 0.97 if name == "words" else 0.995
                net.weights[name] -= (rate * mean[name] / (np.sqrt(spread[name]) + 1e-7)).astype(np.float32)
    if step:
        best, scores = best_windows()
        scores, labels = scores[held[best]], truth[best][held[best]]
        if further:
            scores, labels = (np.concatenate(pair) for pair in zip((scores, labels), further(net.weights)))
        clean, bad = (scores[labels == value] for value in (0, 1))
        if len(clean) and len(bad):
            net.weights["bias"] -= np.float32((np.quantile(clean, 0.995) + np.quantile(bad, 0.005)) / 2)
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``doc_id, text, _toxic`` of up to ``rows`` toxic and three times as many clean documents, the first by hash."""
    known = labels.filter("toxic is not null").select("doc_id", F.col("toxic").alias("_toxic")).dropDuplicates(["doc_id"])
    chosen = [known.filter(F.col("_toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows * (3 - 2 * value)) for value in (1, 0)]
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 1000, sample_chars: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score`` of every row, as :func:`scored_rows` finds it."""
    return scored_rows(docs, labels, ["doc_id"], sample_rows, sample_chars).select("row.doc_id", "score")


def scored_rows(docs: DataFrame, labels: DataFrame, columns: list[str], sample_rows: int = 1000, sample_chars: int = 20_000) -> DataFrame:
    """Score every whole text for toxicity with a network trained on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of some documents.  Training takes
    up to ``sample_rows`` toxic and three times as many clean ones.  Those over
    ``sample_chars`` characters are not fitted to, but count whole in setting the
    threshold, as a text's score is the highest of its windows and longer texts have more.

    Returns ``row``, which holds the ``columns`` asked for, and ``score`` from 0 to 1, one
    row per input row, whatever its id.  Null texts and those without words score 0.  Repeated rows score alike.  Without labels of both
    kinds every score is 0.  An empty table gives an empty result.
    """
    sample = labelled_sample(docs, labels, sample_rows)
    short = F.char_length("text") <= sample_chars
    found = sample.filter(short).toPandas().sort_values(["doc_id", "text"])

    def longer(weights: dict) -> tuple[np.ndarray, np.ndarray]:
        scored = _scored(sample.filter(~short), weights, ["_toxic"]).select("score", "row._toxic").toPandas()
        share = scored["score"].to_numpy(float).clip(1e-12, 1 - 1e-12)
        return np.log(share / (1 - share)), scored["_toxic"].to_numpy(float)

    toxic = found["_toxic"].tolist()
    weights = train(found["text"].tolist(), toxic, further=longer).weights if len(set(toxic)) == 2 else None
    return _scored(docs, weights, columns)


def _scored(docs: DataFrame, weights: dict | None, columns: list[str]) -> DataFrame:
    """``row`` with the ``columns`` of each row of ``docs``, and its ``score``; all 0 without weights."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = ToxicityNet()
        net.weights = weights
        reader, gates = WindowReader(), {way: np.empty((0, 3 * HIDDEN), np.float32) for way in "fb"}
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                best = np.full(len(part), -np.inf)
                if weights:
                    if len(reader.numbers) > WORDS_KEPT:
                        reader, gates = WindowReader(), {way: g[:0] for way, g in gates.items()}
                    doc, ids, inside, new = reader.read([t or "" for t in part["text"].to_pylist()])
                    if new:
                        fresh = net.gates_of(input_parts(new))
                        gates = {way: np.concatenate([gates[way], fresh[way]]) for way in "fb"}
                    for a in range(0, len(ids), 1024):
                        np.maximum.at(best, doc[a:a + 1024], net.run(gates, ids[a:a + 1024], inside[a:a + 1024])[0])
                score = np.where(np.isinf(best), 0.0, 1 / (1 + np.exp(-np.clip(best, -700, 700))))
                yield pa.RecordBatch.from_arrays([part.select(columns).to_struct_array(), pa.array(score)], ["row", "score"])

    asked = docs.select(*dict.fromkeys([*columns, "text"]))
    return asked.mapInArrow(rows, StructType().add("row", asked.select(*columns).schema).add("score", DoubleType()))

"""Graph search against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from usagemine.llm import small_world
from usagemine.llm.small_world import SmallWorld, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, shard string, score string"


def _nearest(rows, queries, k):
    """All true answers of each query as ``(id, score)``, nearest first."""
    out = {}
    for own, q in queries.items():
        scored = [(float((np.asarray(v, np.float32).astype(float) * np.asarray(q, np.float32).astype(float)).sum()), i)
                  for i, v in rows if i != own and len(v) == len(q)]
        out[own] = [(i, s) for s, i in sorted(scored, key=lambda x: (-x[0], x[1]))[:k]]
    return out


@pytest.mark.parametrize("shard", [25_000, 300])
def test_answers_reach_the_recall(spark, shard, monkeypatch):
    monkeypatch.setattr(small_world, "SHARD", shard)
    monkeypatch.setattr(small_world, "ASKED", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 1500)] * rng.choice([0.01, 1], (1500, 1)) + rng.normal(size=(1500, 16))).tolist()
    vectors[200:700] = [vectors[200]] * 500  # one vector holds a third of all rows
    good = list(enumerate(vectors)) + [(7, vectors[7]), (2000, [1.0, 2.0]), (2020, [3.0, 1.0])]
    odd = [(3000, None), (3020, []), (3040, [0.0] * 16), (3060, [None] + [1.0] * 15), (3080, [float("nan")] + [1.0] * 15),
           (3100, [float("inf")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in good + odd], SCHEMA).repartition(4)
    found = {}
    for r in nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = _nearest(good, {i: v for i, v in good if i % 20 == 0}, 10)
    assert found.keys() == expected.keys()
    hits = 0
    for own, answers in found.items():
        true = expected[own]
        assert [rank for rank, *_ in answers] == list(range(1, len(true) + 1))
        assert [(-s, i) for _, i, s in answers] == sorted((-s, i) for _, i, s in answers)
        hits += len({i for _, i, _ in answers} & {i for i, _ in true})
        scores = dict(_nearest(good, {own: dict(good)[own]}, len(good))[own])
        assert all(s == pytest.approx(scores[i], rel=1e-12, abs=1e-12) for _, i, s in answers)
    assert hits >= 0.97 * sum(map(len, expected.values()))
    assert found[220] == [(n + 1, i, expected[220][0][1]) for n, (i, _) in enumerate(expected[220])]
    assert nearest_vectors(table.filter("false"), table).collect() == [] == nearest_vectors(table, table.filter("false")).collect()


def test_layers_are_flat_and_nested():
    points = np.random.default_rng(1).normal(size=(6000, 8)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    world = SmallWorld(points)
    assert [len(x) for x in world.layers] == [375, 6000]
    for links in world.layers:
        assert links.shape[1] == small_world.LINKS and links.max() < len(links)
        assert (links != np.arange(len(links))[:, None]).all()
    ids, near = world.search(points[:300], 40)
    true = np.argsort(-(points[:300] @ points.T), 1)[:, :10]
    assert np.mean([len(set(a[:10]) & set(b)) for a, b in zip(ids, true)]) > 9.7
    assert (np.diff(near, axis=1) <= 0).all()

"""Filters, usage sums, matrices, baskets, rules and sequences on small built rows."""

from __future__ import annotations

import itertools
import math
import random
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from usagemine.operators import (
    association_rules,
    basket_outliers,
    basket_size_histogram,
    build_baskets,
    collapse_repeats,
    distribution_matrix,
    event_sequences,
    filter_baskets_by_size,
    filter_range,
    frequent_itemsets,
    mine_rules,
    mine_sequences,
    ordered_events,
    preview_rows,
    rule_catalog,
    sample_baskets,
    sequential_patterns,
    table_profile,
    usage_by_array_element,
    usage_by_keys,
)
from usagemine.operators import sequences
from usagemine.plans import launch_jobs


def test_range_filter_bounds(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2024-01-02",), ("2024-01-03",), (None,)], "d string")

    def days(frame):
        return sorted(r[0] for r in frame.collect())

    assert days(filter_range(df, "d", begin="2024-01-01")) == ["2024-01-02", "2024-01-03"]
    assert days(filter_range(df, "d", end="2024-01-03")) == ["2024-01-01", "2024-01-02"]
    assert days(filter_range(df, "d", "2024-01-01", "2024-01-03")) == ["2024-01-01", "2024-01-02", "2024-01-03"]
    assert filter_range(df, "d").count() == 4


def test_usage_by_array_element(spark):
    df = spark.createDataFrame([(["a", "b"], 10), (["a", "a"], 5), ([], 7), (None, 9)], "hosts array<string>, cput long")
    got = sorted(tuple(r) for r in usage_by_array_element(df, ["hosts"], ["cput"]).collect())
    assert got == [("a", 20, 3), ("b", 10, 1)]


def test_usage_by_keys_null_groups(spark):
    df = spark.createDataFrame([("g", 1), ("g", None), (None, 3), (None, None), ("h", None)], "g string, cput long")
    got = sorted(usage_by_keys(df, ["g"], ["cput"]).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    assert [tuple(r) for r in got] == [("g", 1, 2), ("h", None, 1), (None, 3, 2)]


def test_dense_matrix(spark):
    df = spark.createDataFrame([("r", "a.out"), ("r", "a.out"), ("r", "A.OUT"), (None, None)], "r string, c string")
    got = sorted(tuple(x) for x in distribution_matrix(df, "r", "c").collect())
    assert got == [("null", "A.OUT", 0), ("null", "a.out", 0), ("null", "null", 1),
                   ("r", "A.OUT", 1), ("r", "a.out", 2), ("r", "null", 0)]


def test_basket_dedup_and_size(spark):
    df = spark.createDataFrame([("k", "gcc"), ("k", "GCC"), ("k", "mpi"), ("k", None), ("K", "x")], "key string, item string")
    baskets = {r["key"]: r["items"] for r in build_baskets(df, "key", ["item"]).collect()}
    assert baskets == {"k": ["GCC", "mpi", "null"], "K": ["x"]}
    b = build_baskets(df, "key", ["item"])
    assert filter_baskets_by_size(b, 2).count() == 1 and filter_baskets_by_size(b, 3).count() == 0


@pytest.mark.parametrize("key", ["name", "number"])
def test_baskets_without_nulls(spark, key):
    df = spark.createDataFrame(
        [("1", 1, "x", ["a", None]), ("1", 1, None, None), ("2", 2, None, []), (None, None, "y", ["b"]), ("3", 3, "null", None)],
        "name string, number int, one string, many array<string>")
    kept = {r["key"]: r["items"] for r in build_baskets(df, key, ["one", "many"], drop_nulls=True).collect()}
    assert kept == {"1": ["a", "x"], "3": ["null"]}
    labelled = {r["key"]: r["items"] for r in build_baskets(df, key, ["one", "many"]).collect()}
    assert labelled == {"1": ["a", "null", "x"], "2": ["null"], "null": ["b", "y"], "3": ["null"]}


def test_histogram_and_outliers(spark):
    rows = [("unknown", [str(i) for i in range(3)]), ("j1", ["a", "b"]), ("j2", ["a", "c"]),
            ("j3", [str(i) for i in range(9)]), ("j4", ["z"])]
    b = spark.createDataFrame(rows, "key string, items array<string>")
    hist = {r["n_items"]: r["baskets"] for r in basket_size_histogram(b).collect()}
    assert hist == {2: 2, 1: 1, None: 5}
    assert sorted(r["key"] for r in basket_outliers(b).collect()) == ["j3", "unknown"]


def test_sample_is_stable_under_repartitioning(spark):
    b = spark.range(20000).select(F.col("id").cast("string").alias("key"), F.array(F.lit("x")).alias("items"))
    one = sorted(r["key"] for r in sample_baskets(b, 0.01, seed=7).collect())
    two = sorted(r["key"] for r in sample_baskets(b.repartition(13), 0.01, seed=7).collect())
    assert one == two
    expected = 0.01 * 20000
    assert abs(len(one) - expected) <= 4 * math.sqrt(expected) + 1


FIXTURE_BASKETS = [list("abc"), list("abc"), list("abd"), list("acd")]


def test_fixture_itemsets_and_rules(spark):
    b = spark.createDataFrame([(str(i), x) for i, x in enumerate(FIXTURE_BASKETS)], "key string, items array<string>")
    result = mine_rules(b, 0.5, 0.75)
    sets = {tuple(r["items"]): r["freq"] for r in result.itemsets.collect()}
    assert sets == {("a",): 4, ("b",): 3, ("c",): 3, ("d",): 2, ("a", "b"): 3, ("a", "c"): 3, ("a", "d"): 2,
                    ("b", "c"): 2, ("a", "b", "c"): 2}
    got = {(tuple(r["antecedent"]), r["consequent"][0]): (r["support"], r["confidence"], r["lift"])
           for r in result.rules.collect()}
    assert got == {(("a",), "b"): (0.75, 0.75, 1.0), (("a",), "c"): (0.75, 0.75, 1.0),
                   (("b",), "a"): (0.75, 1.0, 1.0), (("c",), "a"): (0.75, 1.0, 1.0),
                   (("d",), "a"): (0.5, 1.0, 1.0), (("b", "c"), "a"): (0.5, 1.0, 1.0)}
    catalog = rule_catalog(result.rules).collect()
    by_section = {s: [r for r in catalog if r["section"] == s] for s in ("item", "itemset", "rule")}
    assert [r["item"] for r in sorted(by_section["item"], key=lambda r: r["id"])] == ["a", "b", "c", "d"]
    assert [r["items"] for r in sorted(by_section["itemset"], key=lambda r: r["id"])] == [
        ["a"], ["b"], ["c"], ["d"], ["b", "c"]]
    assert [(r["antecedent_id"], r["consequent_id"]) for r in sorted(by_section["rule"], key=lambda r: r["id"])] == [
        (1, 2), (1, 3), (2, 1), (3, 1), (4, 1), (5, 1)]


def _brute_itemsets(baskets, min_support):
    need = math.ceil(min_support * len(baskets))
    items = sorted({i for b in baskets for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            c = sum(1 for b in baskets if set(combo) <= set(b))
            if c >= need:
                out[combo] = c
                found = True
        if not found:
            break
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_itemsets_and_rules_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    vocab = ["a", "b", "c", "d", "e", "f", "g"]
    baskets = [sorted(set(rnd.sample(vocab, rnd.randint(1, 5)))) for _ in range(40)]
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(baskets)], "key string, items array<string>")
    support, confidence = 0.15, 0.6
    want = _brute_itemsets(baskets, support)
    got = {tuple(r["items"]): r["freq"] for r in frequent_itemsets(df.repartition(3), support).collect()}
    assert got == want
    itemsets = spark.createDataFrame([(list(k), v) for k, v in want.items()], "items array<string>, freq long")
    rules = {(tuple(r["antecedent"]), r["consequent"][0]): (r["confidence"], r["support"], r["lift"])
             for r in association_rules(itemsets, confidence, len(baskets)).collect()}
    n = len(baskets)
    want_rules = {}
    for z, fz in want.items():
        for y in z if len(z) > 1 else ():
            x = tuple(i for i in z if i != y)
            conf = fz / want[x]
            if conf >= confidence:
                want_rules[(x, y)] = (conf, fz / n, conf * n / want[(y,)])
    assert rules.keys() == want_rules.keys()
    for k, v in want_rules.items():
        assert rules[k] == pytest.approx(v)


def test_fixture_sequences(spark):
    rows = [("u1", i, x) for i, x in enumerate("aAbac")] + [("u2", i, x) for i, x in enumerate("abbc")] + \
           [("u3", i, x) for i, x in enumerate("bac")]
    df = spark.createDataFrame(rows, "user string, t int, item string")
    seqs = {r["key"]: ["".join(s) for s in r["sequence"]] for r in event_sequences(df, "user", ["t"], "item").collect()}
    assert seqs == {"u1": list("abac"), "u2": list("abc"), "u3": list("bac")}
    pats = {"".join(x[0] for x in r["sequence"]): r["freq"]
            for r in sequential_patterns(event_sequences(df, "user", ["t"], "item"), 0.6, 3).collect()}
    assert pats == {"a": 3, "b": 3, "c": 3, "ab": 2, "ac": 3, "ba": 2, "bc": 3, "abc": 2, "bac": 2}


def test_collapse_is_idempotent(spark):
    rows = [("u", i, x) for i, x in enumerate(["a", "A", "b", "B", "a", "a", "c"])]
    df = spark.createDataFrame(rows, "user string, t int, item string")
    once = collapse_repeats(df, "user", ["t"], "item")
    twice = collapse_repeats(once, "user", ["t"], "item")
    assert [r["item"] for r in once.orderBy("t").collect()] == ["a", "b", "a", "c"]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def _contains(seq, pat):
    it = iter(seq)
    return all(any(x == p for x in it) for p in pat)


def test_sequential_patterns_equal_brute_force(spark):
    rnd = random.Random(5)
    seqs = [[rnd.choice("abcd") for _ in range(rnd.randint(1, 7))] for _ in range(30)]
    df = spark.createDataFrame([([[x] for x in s],) for s in seqs], "sequence array<array<string>>")
    got = {tuple(x[0] for x in r["sequence"]): r["freq"] for r in sequential_patterns(df, 0.2, 3).collect()}
    need = math.ceil(0.2 * len(seqs))
    want = {}
    for k in range(1, 4):
        for pat in itertools.product("abcd", repeat=k):
            c = sum(1 for s in seqs if _contains(s, pat))
            if c >= need:
                want[pat] = c
    assert got == want


def test_profile_and_preview(spark):
    df = spark.createDataFrame([(f"2025-01-{d:02d}", float(d), None if d % 2 else "x") for d in range(20, 0, -1)],
                               "date string, start_time double, note string")
    prof = table_profile(df).orderBy("position").collect()
    assert [(r["column_name"], r["data_type"], r["row_count"]) for r in prof] == [
        ("date", "string", 20), ("start_time", "double", 20), ("note", "string", 20)]
    assert [r["row_count"] for r in table_profile(df.limit(0)).collect()] == [0, 0, 0]
    cells = preview_rows(df, 15, ["date", "start_time"]).collect()
    assert [(r["column_name"], r["value"]) for r in cells] == [("date", "2025-01-16"), ("start_time", "16.0"),
                                                               ("note", "x")]
    assert preview_rows(df.limit(10), 15, ["date"]).count() == 0


def _python_collapse(rows):
    out, by_key = [], {}
    for k, t, x in rows:
        by_key.setdefault(k, []).append((t, x))
    for k, evs in by_key.items():
        prev = None
        for t, x in sorted(evs):
            if prev is None or prev != x.lower():
                out.append((k, t, x))
            prev = x.lower()
    return sorted(out)


def test_ordered_events_split_hot_key_exactly(spark):
    rnd = random.Random(11)
    # One key holds most rows, so range partitioning splits it over many partitions.
    rows = [("hot", t, rnd.choice(["a", "A", "b", "c"])) for t in range(3000)]
    rows += [(f"k{i}", t, rnd.choice("ab")) for i in range(40) for t in range(rnd.randint(1, 30))]
    rows += [("hot", 5, "a"), ("hot", 5, "a")]
    odd = [("cold", None, "x"), (None, 1, "y"), ("cold", 2, None)]
    df = spark.createDataFrame(rows + odd, "user string, t int, item string")
    events = ordered_events(df, "user", ["t"], "item", collapse=True, num_partitions=16)
    hot_segments = events.where(F.col("key") == "hot").select(F.shiftright("pos", 40)).distinct().count()
    assert hot_segments > 1
    assert sorted((r["key"], r["t"], r["item"]) for r in events.collect()) == _python_collapse(rows)
    kept = collapse_repeats(spark.createDataFrame(rows, "user string, t int, item string"), "user", ["t"], "item",
                            num_partitions=16)
    assert sorted(tuple(r) for r in kept.collect()) == _python_collapse(rows)
    for r in ordered_events(df, "user", ["t"], "item", collapse=False, num_partitions=16).collect():
        assert r["key"] is not None and r["t"] is not None and r["item"] is not None
    seqs = {r["key"]: r["sequence"] for r in
            event_sequences(spark.createDataFrame(rows, "user string, t int, item string"), "user", ["t"], "item").collect()}
    assert [x[0] for x in seqs["k0"]] == [x for k, _, x in _python_collapse(rows) if k == "k0"]


@pytest.mark.parametrize("range_bits", [16, 2])
def test_mined_patterns_equal_brute_force_with_a_hot_key(spark, range_bits, monkeypatch):
    monkeypatch.setattr(sequences, "RANGE_BITS", range_bits)  # short ranges give busy keys several
    rnd = random.Random(21)
    seqs = {f"u{i}": [rnd.choice("abcdA") for _ in range(rnd.randint(1, 9))] for i in range(40)}
    seqs["hot"] = [rnd.choice("abcd") for _ in range(400)]
    rows = [(k, t, x) for k, s in seqs.items() for t, x in enumerate(s)]
    df = spark.createDataFrame(rows, "user string, t int, item string")
    got = {tuple(x[0] for x in r["sequence"]): r["freq"]
           for r in mine_sequences(df, "user", ["t"], "item", 0.2, 4).collect()}
    collapsed = {}
    for k, s in seqs.items():
        out = []
        for x in s:
            if not out or out[-1].lower() != x.lower():
                out.append(x)
        collapsed[k] = out
    need = math.ceil(0.2 * len(collapsed))
    want = {}
    for k in range(1, 5):
        for pat in itertools.product("abcdA", repeat=k):
            c = sum(1 for s in collapsed.values() if _contains(s, pat))
            if c >= need:
                want[pat] = c
    assert got == want


def test_dense_ids_number_in_order_across_partitions(spark):
    from usagemine.operators.rules import dense_ids

    rnd = random.Random(3)
    values = rnd.sample(range(100000), 5000)
    df = spark.createDataFrame([(v, str(v)) for v in values], "v int, s string")
    got = sorted((r["id"], r["v"]) for r in dense_ids(df, [F.col("v")]).collect())
    assert got == list(enumerate(sorted(values), start=1))


def test_matrix_takes_any_number_of_column_labels(spark):
    df = spark.range(10_001).select((F.col("id") % 2).alias("r"), F.col("id").alias("c"))
    got = distribution_matrix(df, "r", "c")
    assert got.count() == 2 * 10_001
    assert got.where("n = 1").count() == 10_001


def test_sample_matches_xxhash_rule(spark, mid_dir):
    baskets = launch_jobs.build_baskets(spark, mid_dir)
    rate, seed = 0.05, 7
    got = {r["key"] for r in sample_baskets(baskets, rate, seed).collect()}
    want = set()
    for r in baskets.select("key").collect():
        h = xxhash.xxh64_intdigest(struct.pack("<i", seed), seed=42)
        h = xxhash.xxh64_intdigest(r["key"].encode("utf-8"), seed=h)
        if (h & ((1 << 53) - 1)) / float(1 << 53) < rate:
            want.add(r["key"])
    assert got == want and len(got) > 0

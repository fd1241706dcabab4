"""Reports for cluster operators and matching of sets against plain Python; all jobs and sets are made up."""

from __future__ import annotations

import random

import pytest

from usagemine.operators import job_reports, rules, set_matching, suggestions


def _share(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


@pytest.mark.parametrize("least", [0.1, 0.5, 0.75, 1.0])
def test_best_matches_equal_a_comparison_of_all_sets(spark, least):
    rng = random.Random(5)
    # "common" is in nearly every set, as a system library would be
    made = lambda: {x for x in "abcdefghij" if rng.random() < 0.3} | ({"common"} if rng.random() < 0.9 else set())
    asked = [(f"k{rng.randrange(40)}", made()) for _ in range(80)] + [("empty", set()), ("alone", {"zz"}), ("k1", {"common"})]
    known = [(f"n{rng.randrange(30):02}", made()) for _ in range(80)] + [("n00", set()), ("twin", {"common"}), ("also", {"common"})]
    expected = {}
    for key, items in asked:
        for name, others in known:
            if _share(items, others) >= least:
                expected[key] = min(expected.get(key, (0, "")), (-_share(items, others), name))
    rows = lambda sets: [(name, sorted(items, reverse=True)) for name, items in sets]
    found = set_matching.best_set_matches(spark.createDataFrame(rows(asked + asked[:9]), "key string, items array<string>"),
                                          spark.createDataFrame(rows(known), "name string, items array<string>"), least)
    assert {r.key: (-r.similarity, r.name) for r in found.collect()} == expected and expected


def test_sets_meet_without_being_sent_whole_to_every_task(spark):
    sets = spark.createDataFrame([("k1", ["a", "b"]), ("k2", ["b", "c"])], "key string, items array<string>")
    found = set_matching.best_set_matches(sets, sets.withColumnRenamed("key", "name"), 0.5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_similarity_of_nothing_is_refused(spark):
    none = spark.createDataFrame([], "key string, name string, items array<string>")
    with pytest.raises(ValueError):
        set_matching.best_set_matches(none, none, 0)
    assert set_matching.best_set_matches(none, none, 0.5).count() == 0


def test_counts_of_itemsets_include_absent_ones(spark):
    rng = random.Random(6)
    baskets = [sorted(x for x in "abcdef" if rng.random() < 0.5) for _ in range(200)]
    itemsets = [["a"], ["a", "b"], ["b", "c", "f"], ["a", "z"], ["y", "z"]]
    table = lambda rows: spark.createDataFrame([(r,) for r in rows], "items array<string>")
    found = {tuple(r["items"]): r["freq"] for r in set_matching.count_itemsets(table(baskets), table(itemsets)).collect()}
    assert found == {tuple(i): sum(set(i) <= set(b) for b in baskets) for i in itemsets}
    assert set_matching.count_itemsets(table([]), table(itemsets)).where("freq = 0").count() == len(itemsets)


def test_module_adoption_counts_joins_gaps_and_years(spark):
    jobs = [("g1", "2024-12-30", ["gcc", "gcc"]), ("g1", "2025-01-02", ["gcc"]), ("g2", "2025-01-31", ["gcc", "d;"]), ("g1", "2025-03-01", ["gcc"]),
            ("g3", "2025-04-01", None), (None, "2025-01-01", ["gcc"]), ("g4", "2025-02-30", ["gcc"]), ("g4", "2025-1-3", ["gcc"]), ("g4", None, ["gcc"]),
            ("g4", "2025-01-03\n", ["gcc"]), ("g5", "2025-04-30", ["last"])]
    table = spark.createDataFrame(jobs, "groupname string, submit_date string, module_array array<string>")
    found = {(r.module, r.month): (r.groups, r.joined, r.dropped) for r in job_reports.module_adoption(table).collect()}
    assert found == {("gcc", "2024-12"): (1, 1, 0), ("gcc", "2025-01"): (2, 1, 0), ("gcc", "2025-02"): (0, 0, 2), ("gcc", "2025-03"): (1, 1, 0),
                     ("gcc", "2025-04"): (0, 0, 1), ("d;", "2025-01"): (1, 1, 0), ("d;", "2025-02"): (0, 0, 1), ("last", "2025-04"): (1, 1, 0)}
    assert job_reports.module_adoption(table.where("false")).count() == 0


def test_failures_to_expect_follow_the_application(spark):
    jobs = [(["n1", "n1", "n2"], " 1 ", "solver"), (["n2"], "0", "solver"), (["n3"], " 0\n", "solver"), (["n1"], "-1", None), (["n3"], "0", None),
            ([], "1", "solver"), (None, "1", "solver"), (["n4"], " \t", "solver"), (["n4"], None, "solver")]
    table = spark.createDataFrame(jobs, "hostlist_array array<string>, exit_status string, sw_app string")
    found = {r.host: (r.jobs, r.failed, r.expected) for r in job_reports.failing_hosts(table).collect()}
    assert found == {"n1": (2, 2, 1.0), "n2": (2, 1, 1.0), "n3": (2, 0, 1.0)}


def test_busy_jobs_do_not_offset_idle_ones(spark):
    jobs = [("g", None, 2, 10, 30), ("g", None, 1, 10, 5), ("g", None, 1, 10, 0), ("g", "a", 4, 5, 20), (None, "a", 1, 1, 1),
            ("x", "a", 0, 5, 1), ("x", "a", 1, 0, 1), ("x", "a", 1, 5, -1), ("x", "a", None, 5, 1)]
    table = spark.createDataFrame(jobs, "groupname string, sw_app string, nproc int, walltime long, cput long")
    assert {tuple(r) for r in job_reports.idle_cores(table).collect()} == {
        ("g", None, 3, 40, 15, 0.5, 1.5), ("g", "a", 1, 20, 0, 1.0, 1.0), (None, "a", 1, 1, 0, 1.0, 1.0)}


def test_equal_baskets_are_mined_once(spark, monkeypatch):
    sets = [(["a", "b", "c"], 40), (["a", "b"], 30), (["b", "d"], 29), (["e"], 1)]
    baskets = spark.createDataFrame([(items,) for items, n in sets for _ in range(n)], "items array<string>")
    monkeypatch.setattr(rules, "FPGrowth", None)
    found = rules.frequent_itemsets(baskets, 0.3)
    assert sorted((r["items"], r.freq) for r in found.collect()) == [
        (["a"], 70), (["a", "b"], 70), (["a", "b", "c"], 40), (["a", "c"], 40), (["b"], 99), (["b", "c"], 40), (["c"], 40)]


def test_suggestions_deal_baskets_to_all_tasks(spark):
    baskets = spark.createDataFrame([(f"u{n}", ["a", "b"] if n % 4 else ["a"]) for n in range(80)], "key string, items array<string>")
    mined = rules.mine_rules(baskets, 0.1, 0.2)
    found = suggestions.suggest_items(baskets, mined.itemsets, mined.rules)
    assert sorted(tuple(r) for r in found.collect()) == sorted((f"u{n}", "b", 0.75) for n in range(0, 80, 4))
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") >= 2

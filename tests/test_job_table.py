"""The saved job table, load and waiting times and suggestions against plain Python; all jobs are made up."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from usagemine.operators import queues, rules, suggestions
from usagemine.sinks.job_table import merge_exports, read_job_table


def _record(jobid, queue, *times):
    fields = [jobid, "g", "2", "1:ppn=2", queue, *map(str, times), "1", "1", "1", "1", "", "n1/0-1", "0", "module load gcc", "app"]
    return fields[:20]


@pytest.fixture(scope="module")
def exports():
    """Three exports: jobs exported again, one of them damaged, records without an id, and a job repeated within a file."""
    return {
        "2025/01.json": [_record("1", "a", 1, "", 2, "", 3, ""), _record("2", "a", 1, "", 2, "", 3, ""), _record(None, "lost", 1, "", 2, "", 3, "")],
        "2025/02.json": [_record("1", "b", 5, "", 6, "", 7, ""), ["3"], _record("4", "first", 1, "", 2, "", 3, ""), _record("4", "second", 1, "", 2, "", 3, "")],
        "2025/03.json": [["2"]],
    }


def test_merging_in_any_order_gives_one_table(spark, exports, tmp_path):
    orders = [["2025/01.json", "2025/02.json", "2025/03.json"], ["2025/03.json", "2025/01.json", "2025/03.json", "2025/02.json", "2025/01.json"]]
    tables = []
    for n, order in enumerate(orders):
        path = f"{tmp_path}/{n}"
        for name in order:
            merge_exports(spark.createDataFrame([(name, json.dumps({"records": exports[name]}))], "source_file string, body string"), path)
        tables.append(sorted(map(tuple, read_job_table(spark, path).collect()), key=repr))
        assert {r.queue for r in spark.read.parquet(f"{path}/without_jobid").collect()} == {"lost"}
    at_once = spark.createDataFrame([(n, json.dumps({"records": r})) for n, r in exports.items()], "source_file string, body string")
    merge_exports(at_once, f"{tmp_path}/once")
    tables.append(sorted(map(tuple, read_job_table(spark, f"{tmp_path}/once").collect()), key=repr))
    assert tables[0] == tables[1] == tables[2]
    assert {(r[2], r[0], r[1], r[6]) for r in tables[0]} == {
        ("1", "2025/02.json", 0, "b"), ("2", "2025/03.json", 0, None), ("3", "2025/02.json", 1, None), ("4", "2025/02.json", 3, "second")}


def test_core_use_equals_a_count_of_every_second(spark):
    rng = random.Random(1)
    jobs = [(rng.choice(["busy"] * 8 + ["calm", None]), start := rng.randrange(20_000), start + rng.choice([1, 60, 3600, 9000]), rng.randint(1, 9))
            for _ in range(300)]
    jobs += [("hours", 3600, 7200, 2), ("hours", 7200, 10_800, 3), ("long", 10, 100_000, 1), ("gap", 0, 5, 1), ("gap", 50_000, 50_001, 4)]
    unused = [("busy", 5, 5, 1), ("busy", 9, 5, 1), ("busy", None, 5, 1), ("busy", 1, None, 1), ("busy", 1, 9, None), ("busy", 1, 9, 0)]
    used, ran = defaultdict(int), defaultdict(set)
    for n, (queue, start, end, cores) in enumerate(jobs):
        for second in range(start, end):
            used[queue, second] += cores
            ran[queue, second - second % 3600].add(n)
    seconds = defaultdict(list)
    for (queue, second), cores in used.items():
        seconds[queue, second - second % 3600].append(cores)
    table = spark.createDataFrame(jobs + unused, "queue string, start_ts long, end_ts long, nproc int")
    found = {(r.queue, r.hour_ts): (r.jobs, r.core_seconds, r.peak_cores) for r in queues.hourly_core_usage(table).collect()}
    assert found == {k: (len(ran[k]), sum(v), max(v)) for k, v in seconds.items()}
    assert queues.hourly_core_usage(table.where("false")).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_percentiles_equal_a_plain_sort(spark, parts):
    rng = random.Random(2)
    rows = [(rng.choice(["busy"] * 9 + ["calm", None]), rng.choice([0, 5, rng.randint(-9, 5000)])) for _ in range(2000)] + [("one", 3), ("none", None)]
    groups = defaultdict(list)
    for group, value in rows:
        if value is not None:
            groups[group].append(value)
    rank = lambda values, p: sorted(values)[math.ceil(len(values) * p / 100) - 1]
    table = spark.createDataFrame(rows, "group string, value long")
    found = {tuple(r) for r in queues.exact_percentiles(table, "group", "value", (50, 90, 100), parts).collect()}
    assert found == {(g, len(v), rank(v, 50), rank(v, 90), max(v)) for g, v in groups.items()}
    assert queues.exact_percentiles(table.where("false"), "group", "value", (50,)).count() == 0


def test_suggestions_equal_every_rule_tried_on_every_basket(spark):
    rng = random.Random(3)
    baskets = {f"u{i}": {x for x in "abcdefg" if rng.random() < 0.45} for i in range(60)} | {"none": set()}
    freq = lambda items: sum(set(items) <= b for b in baskets.values())
    expected = {}
    for size in range(1, 7):
        for x in combinations("abcdefg", size):
            for y in set("abcdefg") - set(x):
                if freq((*x, y)) >= math.ceil(0.05 * len(baskets)) and freq((*x, y)) / freq(x) >= 0.4:
                    for user, basket in baskets.items():
                        if set(x) <= basket and y not in basket:
                            expected[user, y] = max(expected.get((user, y), 0), freq((*x, y)) / freq(x))
    table = spark.createDataFrame([(u, sorted(b)) for u, b in baskets.items()], "key string, items array<string>")
    mined = rules.mine_rules(table, 0.05, 0.4)
    kept = suggestions.undominated_rules(mined.rules)
    assert 0 < kept.count() < mined.rules.count()
    for chosen in (mined.rules, kept):
        found = {(r.key, r.item): r.confidence for r in suggestions.suggest_items(table, mined.itemsets, chosen).collect()}
        assert found == pytest.approx(expected) and found

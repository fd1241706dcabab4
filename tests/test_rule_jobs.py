"""Rule jobs end to end, against baskets built and mined in plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from usagemine.operators import rules
from usagemine.plans import job_jobs, launch_jobs
from usagemine.plans.job_jobs import JOB_TABLE_COLUMNS


def _fold(items):
    best = {}
    for x in items:
        best[x.lower()] = min(best.get(x.lower(), x), x)
    return frozenset(best.values())


def _apriori(baskets, min_count):
    counts = Counter(i for b in baskets for i in b)
    freq = {frozenset([i]): c for i, c in counts.items() if c >= min_count}
    level = list(freq)
    while level:
        candidates = set()
        for a in level:
            for b in level:
                u = a | b
                if len(u) == len(a) + 1 and all(u - {x} in freq for x in u):
                    candidates.add(u)
        found = Counter()
        for basket in baskets:
            for c in candidates:
                if c <= basket:
                    found[c] += 1
        level = [c for c in candidates if found[c] >= min_count]
        freq.update({c: found[c] for c in level})
    return freq


def _rules(baskets, min_support, min_confidence):
    n = len(baskets)
    freq = _apriori(baskets, math.ceil(min_support * n))
    out = {}
    for z, fz in freq.items():
        for y in z if len(z) > 1 else ():
            x = z - {y}
            conf = fz / freq[x]
            if conf >= min_confidence:
                out[(tuple(sorted(x)), y)] = (conf, fz / n, conf * n / freq[frozenset([y])])
    return out


def _spark_rules(df):
    return {(tuple(r["antecedent"]), r["consequent"][0]): (r["confidence"], r["support"], r["lift"]) for r in df.collect()}


def _assert_same(got, want):
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_co_execution_matches_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = spark.read.parquet(os.path.join(data_dir, "launches.parquet")).select("job_id", "exec_path").collect()
    per_job = {}
    for r in rows:
        if r["exec_path"] is not None and len(r["exec_path"]) < 20 and r["job_id"].lower() != "unknown":
            per_job.setdefault(r["job_id"], []).append(r["exec_path"])
    baskets = [b for b in (_fold(v) for v in per_job.values()) if len(b) > 1]
    want = _rules(baskets, 0.001, 0.5)
    _assert_same(_spark_rules(launch_jobs.job_co_execution(spark, data_dir)), want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_module_rules_match_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    jobs = job_jobs.decode_job_records(spark, data_dir).select(*JOB_TABLE_COLUMNS).collect()
    per_job = {}
    for r in jobs:
        modules = ["null"] if r["module_array"] is None else ["null" if m is None else m for m in r["module_array"]]
        per_job.setdefault("null" if r["jobid"] is None else r["jobid"], []).extend(modules)
    baskets = [b for b in (_fold(v) for v in per_job.values()) if len(b) > 1]
    want = _rules(baskets, 0.01, 0.5)
    _assert_same(_spark_rules(job_jobs.job_module_rules(spark, data_dir)), want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_group_software_rules_match_python(spark, data_root, scale, tmp_path):
    data_dir = os.path.join(data_root, scale)
    jobs = job_jobs.decode_job_records(spark, data_dir).select("groupname", "module_array", "sw_app").collect()
    per_group = {}
    for r in jobs:
        modules = ["null"] if r["module_array"] is None else ["null" if m is None else m for m in r["module_array"]]
        app = "null" if r["sw_app"] is None else r["sw_app"]
        per_group.setdefault("null" if r["groupname"] is None else r["groupname"], []).extend(modules + [app])
    baskets = [b for b in (_fold(v) for v in per_group.values()) if len(b) > 2]
    want = _rules(baskets, 0.1, 0.5)
    got = _spark_rules(job_jobs.group_software_rules(spark, data_dir, out=str(tmp_path / "rules.pmml")))
    _assert_same(got, want)


def _co_execution_baskets(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "launches.parquet")).select("job_id", "exec_path").collect()
    per_job = {}
    for r in rows:
        if r["exec_path"] is not None and len(r["exec_path"]) < 20 and r["job_id"].lower() != "unknown":
            per_job.setdefault(r["job_id"], []).append(r["exec_path"])
    return [b for b in (_fold(v) for v in per_job.values()) if len(b) > 1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_itemset_and_rule_queries_match_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    baskets = _co_execution_baskets(spark, data_dir)
    freq = _apriori(baskets, math.ceil(0.001 * len(baskets)))
    got = {frozenset(r["items"]): r["freq"] for r in launch_jobs.frequent_itemsets(spark, data_dir).collect()}
    assert got == freq
    want = _rules(baskets, 0.001, 0.5)
    conf = {(tuple(r["antecedent"]), r["consequent"][0]): r["confidence"]
            for r in launch_jobs.association_rules(spark, data_dir).collect()}
    assert conf == pytest.approx({k: v[0] for k, v in want.items()})
    _assert_same(_spark_rules(launch_jobs.rule_metrics(spark, data_dir)), want)


def _contains(seq, pat):
    it = iter(seq)
    return all(any(x == p for x in it) for p in pat)


def _python_patterns(sequences, min_support, max_len):
    need = math.ceil(min_support * len(sequences))
    items = sorted({x for s in sequences for x in s})
    level = [(x,) for x in items if sum(1 for s in sequences if x in s) >= need]
    out = {p: sum(1 for s in sequences if p[0] in s) for p in level}
    while level and len(level[0]) < max_len:
        nxt = []
        for p in level:
            for x in items:
                q = p + (x,)
                c = sum(1 for s in sequences if _contains(s, q))
                if c >= need:
                    nxt.append(q)
                    out[q] = c
        level = nxt
    return out


def _user_sequences(spark, data_dir):
    rows = (spark.read.parquet(os.path.join(data_dir, "launches.parquet"))
            .select("user", "date", "start_time", "exec_path").collect())
    per_user = {}
    for r in rows:
        if r["exec_path"] is not None and len(r["exec_path"]) < 20 and r["user"] is not None and r["date"] is not None:
            per_user.setdefault(r["user"], []).append((r["date"], r["start_time"], r["exec_path"]))
    out = []
    for events in per_user.values():
        seq, prev = [], None
        for _, _, x in sorted(events, key=lambda e: (e[0], e[1] if e[1] is not None else float("-inf"), e[2])):
            if prev is None or prev != x.lower():
                seq.append(x)
            prev = x.lower()
        out.append(seq)
    return out


def test_user_workflow_patterns_match_python(spark, small_dir):
    want = _python_patterns(_user_sequences(spark, small_dir), 0.2, 5)
    got = {tuple(x[0] for x in r["sequence"]): r["freq"]
           for r in launch_jobs.user_workflow_patterns(spark, small_dir, min_support=0.2).collect()}
    assert got == want


def test_user_executable_rules_match_python(spark, small_dir):
    rows = (spark.read.parquet(os.path.join(small_dir, "launches.parquet"))
            .select("user", "exec_path", "field_of_science").collect())
    per_user = {}
    for r in rows:
        if r["exec_path"] is not None and len(r["exec_path"]) < 20:
            items = [r["exec_path"], "null" if r["field_of_science"] is None else r["field_of_science"]]
            per_user.setdefault("null" if r["user"] is None else r["user"], []).extend(items)
    baskets = [_fold(v) for v in per_user.values()]
    _assert_same(_spark_rules(launch_jobs.user_executable_rules(spark, small_dir)), _rules(baskets, 0.01, 0.2))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_field_executable_rules_match_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = spark.read.parquet(os.path.join(data_dir, "launches.parquet")).select("exec_path", "field_of_science").collect()
    per_field = {}
    for r in rows:
        if r["exec_path"] is not None and len(r["exec_path"]) < 20:
            field = "null" if r["field_of_science"] is None else r["field_of_science"]
            per_field.setdefault(field, []).extend([r["exec_path"], field])
    baskets = [_fold(v) for v in per_field.values()]
    _assert_same(_spark_rules(launch_jobs.field_executable_rules(spark, data_dir)), _rules(baskets, 0.1, 0.2))


def test_field_rules_take_no_disk_before_they_are_read(spark, small_dir, monkeypatch):
    stored, store = [], rules.materialize
    monkeypatch.setattr(rules, "materialize", lambda df: stored.append(df.columns) or store(df))
    assert launch_jobs.field_executable_rules(spark, small_dir).count()
    assert stored and not any("antecedent" in columns for columns in stored)

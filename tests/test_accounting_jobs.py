"""Accounting-export jobs compared with a plain Python decoding of the same exports."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict

import pytest

from usagemine.plans import job_jobs

FIELDS = ["jobid", "groupname", "nproc", "nodes", "queue", "submit_ts", "submit_date", "start_ts", "start_date",
          "end_ts", "end_date", "cput", "walltime", "mem_kb", "vmem_kb", "software", "hostlist", "exit_status",
          "script", "sw_app"]
INTS = {"nproc": 2**31, "submit_ts": 2**63, "start_ts": 2**63, "end_ts": 2**63, "cput": 2**63, "walltime": 2**63,
        "mem_kb": 2**63, "vmem_kb": 2**63}
WS = " \t\n\r\x0b\f"


def _number(text, bound):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -bound <= v < bound else None


def _decode(spark, data_dir):
    jobs = []
    for row in spark.read.parquet(os.path.join(data_dir, "job_envelopes.parquet")).collect():
        try:
            doc = json.loads(row["body"])
        except ValueError:
            continue
        for i, rec in enumerate(doc.get("records") or []):
            job = {"source_file": row["source_file"], "rec_no": i}
            for pos, name in enumerate(FIELDS):
                text = rec[pos] if pos < len(rec) else None
                if name in INTS:
                    job[name] = _number(text, INTS[name])
                elif name in ("submit_date", "start_date", "end_date"):
                    job[name] = text.strip(WS) if text is not None else None
                else:
                    job[name] = text
            h = job["hostlist"]
            job["hosts"] = None if h is None else [x for x in (p.split("/", 1)[0] for p in h.split("+")) if x]
            job["n_fields"] = len(rec)
            job["raw"] = rec
            jobs.append(job)
    return jobs


def _sums(rows):
    out = {}
    for key, members in rows.items():
        sums = []
        for m in ("cput", "walltime", "mem_kb"):
            vals = [j[m] for j in members if j[m] is not None]
            sums.append(sum(vals) if vals else None)
        out[key] = tuple(sums) + (len(members),)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, _decode(spark, data_dir)


def test_decoded_rows(spark, case):
    data_dir, jobs = case
    got = {(r["source_file"], r["rec_no"]): r for r in job_jobs.decode_job_records(spark, data_dir).collect()}
    assert len(got) == len(jobs)
    for j in jobs:
        r = got[(j["source_file"], j["rec_no"])]
        for name in FIELDS:
            assert r[name] == j[name], name
        assert r["hostlist_array"] == j["hosts"]


def test_usage_reports(spark, case):
    data_dir, jobs = case
    by_group_queue, by_group, by_host, by_host_gq = (defaultdict(list) for _ in range(4))
    for j in jobs:
        by_group_queue[(j["groupname"], j["queue"])].append(j)
        by_group[(j["groupname"],)].append(j)
        for h in j["hosts"] or []:
            by_host[(h,)].append(j)
            by_host_gq[(h, j["groupname"], j["queue"])].append(j)

    def rows(df, width):
        return {tuple(r)[:width]: tuple(r)[width:] for r in df.collect()}

    assert rows(job_jobs.usage_by_keys(spark, data_dir), 2) == _sums(by_group_queue)
    assert rows(job_jobs.group_usage_report(spark, data_dir), 1) == _sums(by_group)
    assert rows(job_jobs.usage_by_array_element(spark, data_dir), 1) == _sums(by_host)
    assert rows(job_jobs.job_usage_report(spark, data_dir), 3) == _sums(by_host_gq)


def test_date_filters(spark, case):
    data_dir, jobs = case

    def keys(df):
        return sorted((r["source_file"], r["rec_no"]) for r in df.collect())

    def want(pred):
        return sorted((j["source_file"], j["rec_no"]) for j in jobs if j["submit_date"] is not None and pred(j["submit_date"]))

    assert keys(job_jobs.filter_before(spark, data_dir, "2025-04-01")) == want(lambda d: d < "2025-04-01")
    assert keys(job_jobs.filter_after(spark, data_dir, "2025-10-01")) == want(lambda d: d > "2025-10-01")
    assert keys(job_jobs.filter_between(spark, data_dir, "2025-03-01", "2025-03-31")) == want(
        lambda d: "2025-03-01" <= d <= "2025-03-31")


def test_record_rejects(spark, case):
    data_dir, jobs = case
    want = {}
    for j in jobs:
        rec = j["raw"]
        for pos, name in enumerate(FIELDS):
            text = rec[pos] if pos < len(rec) else None
            bad = pos >= len(rec)
            if name in INTS:
                bad = bad or _number(text, INTS[name]) is None
            elif name in ("submit_date", "end_date", "hostlist", "script"):
                bad = bad or text is None
            if bad:
                want[(j["source_file"], j["rec_no"])] = (name, len(rec))
                break
    got = {(r["source_file"], r["rec_no"]): (r["first_bad_field"], r["n_fields"])
           for r in job_jobs.job_record_rejects(spark, data_dir).collect()}
    assert got == want


def test_table_export_and_reload(spark, case, tmp_path):
    data_dir, jobs = case
    out = str(tmp_path / "export")
    exported = job_jobs.job_table_export(spark, data_dir, out=out, partition_by=["queue"])
    assert exported.count() == len(jobs)
    reloaded = job_jobs.job_table_reload(spark, data_dir, folder=out)
    fresh = job_jobs.decode_job_records(spark, data_dir)
    assert sorted(reloaded.columns) == sorted(fresh.columns)
    assert reloaded.select(*fresh.columns).exceptAll(fresh).count() == 0
    assert fresh.exceptAll(reloaded.select(*fresh.columns)).count() == 0

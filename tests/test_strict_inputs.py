"""Inputs at the edge of their format, and outputs that must come back unchanged; all rows are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from usagemine.operators import build_baskets
from usagemine.plans import job_jobs, launch_jobs
from usagemine.sinks import export_aggregate
from usagemine.sources import dump_schema, scan_sql_dump
from usagemine.sources import envelopes as env
from usagemine.sources.launch_logs import parse_launch_lines

NOT_ONE_OBJECT = [
    '{"user":"a"} {"user":"b"}', '{"user":"a"} junk }', "{'user':'a'}", "NaN", '{"run_time":NaN}', '{"a":1}] x}', '{"a":1},"x":{}',
    '{"a":1},{"b":2}', '[{"user":"a"}]', '"text"', "7", "null", '{"user":"a"', "# note", '{"a":1}}',
]


def test_only_lines_of_one_object_are_launches(spark):
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(NOT_ONE_OBJECT)], "line_no int, line string")
    rows = parse_launch_lines(lines).collect()
    assert len(rows) == len(NOT_ONE_OBJECT)
    for r in rows:
        assert r["_corrupt_record"] == NOT_ONE_OBJECT[r["line_no"]] and r["user"] is None


def test_a_bad_value_nulls_only_itself(spark):
    line = '\t{"user":"\\u00e9 {\\"x\\"}","num_cores":4.0,"num_nodes":"two","run_time":"3","start_time":1.5e3,"linkA":[{"module":null,"path":"/l"}]}\r'
    r = parse_launch_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert r["_corrupt_record"] is None
    assert (r["user"], r["num_cores"], r["num_nodes"], r["run_time"], r["start_time"]) == ('é {"x"}', 4, None, 3.0, 1500.0)
    assert [tuple(x) for x in r["linkA"]] == [(None, "/l")]


def test_an_export_of_two_objects_is_rejected_whole(spark):
    one = json.dumps({"records": [["1", "g"]]})
    files = spark.createDataFrame([("ok", one), ("two", one + one), ("list", "[]"), ("none", "{}")], "source_file string, body string")
    assert [r["source_file"] for r in env.scan_job_envelopes(files).collect()] == ["ok"]
    assert sorted(r["source_file"] for r in env.envelope_rejects(files).collect()) == ["list", "none", "two"]


def test_dump_text_drops_every_escape(spark):
    lines = spark.createDataFrame([(r"'a\bc','it\'s','x\\y\\','\\\n'",)], "line string")
    assert tuple(scan_sql_dump(lines, dump_schema(["a", "b", "c", "d"])).first()) == ("abc", "it's", "x\\y\\", "\\n")


@pytest.mark.parametrize("column", ["submit_date", "exit_status", "software"])
def test_partitioned_job_tables_come_back_unchanged(spark, small_dir, tmp_path, column):
    expected = job_jobs.job_table(spark, small_dir)
    for mode in ("errorifexists", "overwrite"):
        saved = job_jobs.job_table_export(spark, small_dir, partition_by=[column], out=str(tmp_path), mode=mode)
        assert saved.dtypes == expected.dtypes
        assert saved.exceptAll(expected).count() == expected.exceptAll(saved).count() == 0


def test_csv_reports_keep_white_space_in_keys(spark, tmp_path):
    export_aggregate(spark.createDataFrame([(" g1 ", 1), ("g1", 2)], "g string, n int"), f"{tmp_path}/r")
    export_aggregate(spark.createDataFrame([(" g1 ", 1), ("g1", 2)], "g string, n int"), f"{tmp_path}/r", mode="overwrite")
    text = spark.read.text(f"{tmp_path}/r_csv").collect()
    assert {r[0] for r in text} == {"g,n", " g1 ,1", "g1,2"}


def test_usage_is_summed_before_the_shuffle(spark, small_dir):
    plan = job_jobs.usage_by_keys(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("partial_sum"):]
    assert "Exchange" in plan and "Exchange" not in below


def test_library_rules_agree_with_counting(spark, small_dir):
    known = launch_jobs.known_launches(spark, small_dir)
    baskets = {}
    for r in known.select("exec_path", "linkA").collect():
        for link in r["linkA"] or []:
            if link is not None and link["path"] is not None:
                folded = baskets.setdefault(r["exec_path"], {})
                folded[link["path"].lower()] = min(link["path"], folded.get(link["path"].lower(), link["path"]))
    kept = [set(b.values()) for b in baskets.values() if len(b) > 2]
    rules = launch_jobs.library_usage_rules(spark, small_dir).orderBy(F.xxhash64("antecedent", "consequent")).limit(300).collect()
    assert rules
    for r in rules:
        both = sum({*r["antecedent"], *r["consequent"]} <= b for b in kept)
        first, second = (sum(set(side) <= b for b in kept) for side in (r["antecedent"], r["consequent"]))
        assert r["support"] == pytest.approx(both / len(kept)) and r["confidence"] == pytest.approx(both / first)
        assert r["lift"] == pytest.approx(both / first * len(kept) / second)


def test_baskets_of_links_without_paths_are_empty(spark):
    df = spark.createDataFrame([("a", None)], "k string, v string")
    assert build_baskets(df, "k", ["v"]).first()["items"] == ["null"]

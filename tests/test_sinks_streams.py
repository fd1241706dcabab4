"""File sinks with read-back, and the streaming jobs across a restart."""

from __future__ import annotations

import json
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from usagemine.operators import distribution_matrix, mine_rules, usage_by_keys
from usagemine.sinks import export_aggregate, export_matrix_tsv, export_rules_pmml, read_rules_pmml
from usagemine.streaming import compact_totals, current_totals, start_group_usage, start_launch_ingest

PMML_NS = "{http://www.dmg.org/PMML-4_1}"


def test_pmml_round_trip_with_escaping(spark, tmp_path):
    baskets = [["a&b", "c<d", 'q"x'], ["a&b", "c<d", 'q"x'], ["a&b", "c<d", "z'"], ["a&b", 'q"x', "z'"]]
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(baskets)], "key string, items array<string>")
    result = mine_rules(df, 0.5, 0.6)
    path = str(tmp_path / "rules.pmml")
    export_rules_pmml(result, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    root = ET.parse(os.path.join(path, files[0])).getroot()
    model = root.find(f"{PMML_NS}AssociationModel")
    items = model.findall(f"{PMML_NS}Item")
    itemsets = model.findall(f"{PMML_NS}Itemset")
    rules = model.findall(f"{PMML_NS}AssociationRule")
    assert model.get("numberOfTransactions") == "4"
    assert (int(model.get("numberOfItems")), int(model.get("numberOfItemsets")), int(model.get("numberOfRules"))) == (
        len(items), len(itemsets), len(rules))
    assert sorted(i.get("value") for i in items) == sorted({"a&b", "c<d", 'q"x', "z'"})
    want = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], r["confidence"], r["lift"])
            for r in result.rules.collect()}
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], r["confidence"], r["lift"])
           for r in read_rules_pmml(spark, path).collect()}
    assert got == want and len(want) == len(rules)
    with pytest.raises(AnalysisException):
        export_rules_pmml(result, path)


def test_matrix_tsv_lines(spark, tmp_path):
    df = spark.createDataFrame([("r", "a.out"), ("r", "a.out"), ("r", "A.OUT"), (None, None)], "r string, c string")
    lines = export_matrix_tsv(distribution_matrix(df, "r", "c"), str(tmp_path / "m"))
    got = [(r["line_no"], r["line"]) for r in lines.orderBy("line_no").collect()]
    assert got == [(1, "name\tA.OUT\ta.out\tnull"), (2, "null\t0\t0\t1"), (3, "r\t1\t2\t0")]


def test_matrix_in_parts_keeps_its_line_order(spark, tmp_path):
    pairs = spark.range(300).selectExpr("concat('r', id) AS r", "concat('c', id % 3) AS c")
    matrix = distribution_matrix(pairs, "r", "c")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        parts = export_matrix_tsv(matrix, str(tmp_path / "parts"))
        whole = export_matrix_tsv(matrix, str(tmp_path / "whole"), one_file=True)
    finally:
        spark.conf.set(coalesce, before)
    count = {n: len([f for f in os.listdir(tmp_path / n) if f.startswith("part-")]) for n in ("parts", "whole")}
    assert count["parts"] > 1 == count["whole"]
    got = sorted(map(tuple, parts.collect()))
    assert got == sorted(map(tuple, whole.collect())) and [n for n, _ in got] == list(range(1, 302))


def test_aggregate_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("g", "q", 1), ("g", None, None), (None, "q", 3)], "g string, q string, cput long")
    result = usage_by_keys(df, ["g", "q"], ["cput"])
    out = str(tmp_path / "usage")
    back = export_aggregate(result, out)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, result.collect()), key=str)
    csv = spark.read.option("header", "true").csv(f"{out}_csv")
    assert csv.columns == ["g", "q", "sum_cput", "size"]
    assert csv.where(F.col("g").isNull()).first()["sum_cput"] == "3"
    arrays = spark.createDataFrame([(["h1", "h2"], 5)], "hosts array<string>, size long")
    export_aggregate(arrays, str(tmp_path / "arr"))
    line = spark.read.option("header", "true").csv(str(tmp_path / "arr_csv")).first()["hosts"]
    assert json.loads(line) == ["h1", "h2"]
    with pytest.raises(AnalysisException):
        export_aggregate(result, out)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_launch_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    landing, table, quarantine, ckpt = (str(tmp_path / n) for n in ("landing", "table", "quarantine", "ckpt"))
    # Made-up log files: good lines, a cut-off line, a comment and a blank line.
    _write(f"{landing}/2025/day1.jsonl", '{"exec_path":"a","user":"u1"}\n{"exec_path":"b\n# note\n')
    for q in start_launch_ingest(spark, landing, table, quarantine, ckpt):
        q.awaitTermination()
    _write(f"{landing}/2024/day0.jsonl", '{"exec_path":"c","user":"u2"}\r\n \n{"exec_path":"a","user":"u1"}\n')
    for q in start_launch_ingest(spark, landing, table, quarantine, ckpt):
        q.awaitTermination()
    got = sorted((r["source_file"], r["line_no"], r["exec_path"]) for r in spark.read.parquet(table).collect())
    assert got == [("2024/day0.jsonl", 1, "c"), ("2024/day0.jsonl", 3, "a"), ("2025/day1.jsonl", 1, "a")]
    bad = sorted((r["source_file"], r["line_no"]) for r in spark.read.parquet(quarantine).collect())
    assert bad == [("2025/day1.jsonl", 2), ("2025/day1.jsonl", 3)]


def test_group_usage_stream_totals_survive_restart(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))

    def record(job, group, queue, cput):
        rec = [job, group, "1", "1:ppn=1", queue, "1", "2025-01-01", "1", "2025-01-01", "2", "2025-01-01",
               str(cput), "10", "100", "200", "", "n1/0", "0", "module load a", "app"]
        return rec

    def run():
        for query in start_group_usage(spark, landing, out, ckpt):
            query.awaitTermination()

    # Made-up export files; the second one arrives after a restart, the third is truncated.
    _write(f"{landing}/a/1.json", json.dumps({"records": [record("1", "g", "q", 5), record("2", "g", "q", 7)]}))
    run()
    _write(f"{landing}/a/0.json", json.dumps({"records": [record("3", "g", "q", 1), record("4", "h", "q", 2)]}))
    _write(f"{landing}/b/2.json", '{"records": [["5", "g"')
    run()
    run()
    keys = ["groupname", "queue"]

    def totals():
        return {(r["groupname"], r["queue"]): (r["sum_cput"], r["size"]) for r in current_totals(spark, out, keys).collect()}

    assert totals() == {("g", "q"): (13, 3), ("h", "q"): (2, 1)}
    assert [r["source_file"] for r in spark.read.parquet(f"{out}/rejected_files").collect()] == ["b/2.json"]
    first = compact_totals(spark, out, keys)
    assert totals() == {("g", "q"): (13, 3), ("h", "q"): (2, 1)}
    _write(f"{landing}/c/3.json", json.dumps({"records": [record("6", "h", "q", 4), record("7", "k", None, 1)]}))
    run()
    assert totals() == {("g", "q"): (13, 3), ("h", "q"): (6, 2), ("k", None): (1, 1)}
    # a batch whose rows are only partly written must not be folded in
    half = spark.createDataFrame([("z", "q", 1, 1, 1, 1, 99)], "groupname string, queue string, sum_cput long, sum_walltime long, "
                                 "sum_mem_kb long, size long, batch_id long")
    half.write.parquet(f"{out}/batch_id=99/attempt=half")
    assert first < compact_totals(spark, out, keys) < 99
    half.replace("z", "y").write.parquet(f"{out}/batch_id=99/attempt=rest")
    assert {("z", "q"), ("y", "q")} <= set(totals())


def test_field_executable_counts_stream_equals_batch(spark, tmp_path):
    from usagemine.operators import distribution_counts, filter_known_executables
    from usagemine.sources.schemas import LAUNCH_SCHEMA
    from usagemine.streaming import start_field_executable_counts

    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    names = [f.name for f in LAUNCH_SCHEMA.fields]

    def launch(exec_path, field):
        row = dict.fromkeys(names)
        row.update({"exec_path": exec_path, "field_of_science": field, "date": "2025-01-01 00:00:00",
                    "host": "h", "job_id": "1", "start_time": 1.0, "user": "u"})
        return tuple(row[n] for n in names)

    # Made-up launch rows arriving in two files, with a long private path, a null field and case variants.
    first = [launch("a.out", "Physics"), launch("A.OUT", "Physics"), launch("/home/u/very/long/private/x", "Physics")]
    second = [launch("a.out", None), launch("a.out", "Physics"), launch(None, "Chemistry")]
    spark.createDataFrame(first, LAUNCH_SCHEMA).write.parquet(landing, mode="append")
    start_field_executable_counts(spark, landing, out, ckpt).awaitTermination()
    spark.createDataFrame(second, LAUNCH_SCHEMA).write.parquet(landing, mode="append")
    start_field_executable_counts(spark, landing, out, ckpt).awaitTermination()
    got = {(r["row_label"], r["col_label"]): r["n"]
           for r in current_totals(spark, out, ["row_label", "col_label"]).collect()}
    batch = distribution_counts(filter_known_executables(spark.createDataFrame(first + second, LAUNCH_SCHEMA)),
                                "field_of_science", "exec_path")
    assert got == {(r["row_label"], r["col_label"]): r["n"] for r in batch.collect()}
    assert got == {("Physics", "a.out"): 2, ("Physics", "A.OUT"): 1, ("null", "a.out"): 1}

"""What jobs write beside their result, and readers of files that others wrote."""

from __future__ import annotations

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from usagemine.operators import baskets as B
from usagemine.plans import dump_jobs, job_jobs, launch_jobs, log_file_jobs
from usagemine.sinks import export_parquet
from usagemine.sources import scan_json_logs, scan_parquet


def _sql(data_dir, statement, *tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return sorted(con.execute(statement).fetchall(), key=repr)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_co_execution_reports(spark, small_dir, tmp_path):
    launch_jobs.job_co_execution(spark, small_dir, out=str(tmp_path))
    for name, statement in (("size_histogram", launch_jobs.JOB_BASKET_SIZE_HISTOGRAM_SQL), ("outliers", launch_jobs.JOB_BASKET_OUTLIERS_SQL)):
        assert _rows(spark.read.parquet(f"{tmp_path}/{name}")) == _sql(small_dir, statement, "launches")
    drawn = B.sample_baskets(launch_jobs.build_baskets(spark, small_dir))
    assert _rows(spark.read.parquet(f"{tmp_path}/sample")) == _rows(drawn)


def test_histogram_of_no_baskets_has_a_total(spark):
    none = spark.createDataFrame([], "key string, items array<string>")
    assert _rows(B.basket_size_histogram(none)) == [(None, 0)]


def test_usage_report_lists_what_it_could_not_read(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    job_jobs.job_usage_report(spark, odd, out=str(tmp_path))
    assert _rows(spark.read.parquet(f"{tmp_path}/rejected_records")) == _sql(odd, job_jobs.RECORD_REJECTS_SQL, "job_envelopes")
    unread = "SELECT source_file FROM job_envelopes WHERE NOT json_valid(body)"
    assert _rows(spark.read.parquet(f"{tmp_path}/rejected_files").select("source_file")) == _sql(odd, unread, "job_envelopes")


def test_dump_load_reports_dropped_rows(spark, small_dir, tmp_path):
    kept = dump_jobs.sql_dump_load(spark, small_dir, out=str(tmp_path)).count()
    (counts,) = _rows(spark.read.parquet(f"{tmp_path}/row_counts"))
    assert [counts] == _sql(small_dir, dump_jobs.DUMP_INCOMPLETE_COUNTS_SQL, "dump_lines")
    assert kept in (counts[0] - counts[1], counts[1] - counts[0]) and kept > 0


def test_log_rules_at_thresholds_that_give_some(spark, small_dir, tmp_path):
    found = log_file_jobs.exec_log_rules_job(spark, small_dir, min_support=0.05, min_confidence=0.6, out=str(tmp_path))
    expected = _sql(small_dir, log_file_jobs.exec_log_rules_sql(0.05, 0.6), "launch_lines")
    rounded = lambda rows: sorted(((tuple(a), tuple(c), *(round(x, 9) for x in m)) for a, c, *m in rows), key=repr)
    assert rounded(_rows(found)) == rounded(expected) and expected
    assert spark.read.parquet(f"{tmp_path}/profile").count() > 0


@pytest.mark.parametrize("infer", [False, True])
def test_log_files_are_read_strictly(spark, tmp_path, infer):
    good = [json.dumps({"user": "a", "num_cores": 2}), ' {"user": "é"}\r']
    bad = ['{"user":"a"} {"user":"b"}', '{"user":"c"} junk', "# made-up comment", "[]", '{"user":"d"']
    (tmp_path / "day.jsonl").write_text("\n".join([*good, "", " \t", *bad]) + "\n", newline="")
    logs = scan_json_logs(spark, str(tmp_path), infer_schema=infer)
    assert {(r["user"], r["num_cores"], r["_corrupt_record"]) for r in logs.collect()} == {
        ("a", 2, None), ("é", None, None), *((None, None, line) for line in bad)}
    assert logs.count() == 7


def test_saved_tables_come_back_whole(spark, tmp_path):
    table = spark.createDataFrame([("a", "x", 1), ("b/ c", None, 2)], "user string, by_user string, n int")
    table.write.parquet(f"{tmp_path}/plain")
    table.write.partitionBy("n").parquet(f"{tmp_path}/elsewhere")
    export_parquet(table, f"{tmp_path}/split", partition_by=["user", "n"])
    for name in ("plain", "elsewhere", "split"):
        back = scan_parquet(spark, f"{tmp_path}/{name}")
        assert back.columns == table.columns and _rows(back) == _rows(table)
    assert spark.read.parquet(f"{tmp_path}/split").where(F.col("by_by_n") == 2).count() == 1

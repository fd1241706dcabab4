"""File readers, physical-plan properties and invariance under partitioning."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from usagemine.operators import build_baskets, distribution_counts, frequent_itemsets
from usagemine.plans import job_jobs, launch_jobs, log_file_jobs, order_jobs
from usagemine.sources import dump_schema, read_log_files, read_sql_dump, scan_json_logs
from usagemine.sources.schemas import LAUNCH_COLUMNS


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_json_log_files_fixed_and_inferred(spark, tmp_path):
    # Made-up execution-log lines, one of them cut off.
    lines = [json.dumps({"exec_path": "a.out", "user": "u1", "num_cores": 4, "run_time": 1.5,
                         "linkA": [{"module": None, "path": "/lib/x.so"}]}),
             '{"exec_path": "b.o',
             json.dumps({"exec_path": "c", "user": "u2", "num_cores": 8, "run_time": 2.0, "linkA": []})]
    _write(str(tmp_path / "logs" / "day1.jsonl"), "\n".join(lines) + "\n")
    fixed = scan_json_logs(spark, str(tmp_path / "logs"))
    assert fixed.columns == ["_corrupt_record", *LAUNCH_COLUMNS]
    rows = sorted(fixed.collect(), key=lambda r: (r["exec_path"] is None, r["exec_path"] or ""))
    assert [r["exec_path"] for r in rows] == ["a.out", "c", None]
    assert rows[2]["_corrupt_record"] == lines[1]
    assert spark.sql("SELECT count(user) FROM Logs WHERE _corrupt_record IS NULL").first()[0] == 2
    inferred = scan_json_logs(spark, str(tmp_path / "logs"), infer_schema=True)
    assert inferred.columns[0] == "_corrupt_record"
    assert inferred.columns[1:] == sorted(inferred.columns[1:])


def test_numbered_lines_from_files(spark, tmp_path):
    root = str(tmp_path / "landing")
    # Made-up log file with a carriage return and a blank line.
    _write(f"{root}/2025/d1.jsonl", 'a\r\n\nb\n')
    _write(f"{root}/2025/d2.jsonl", "c")
    got = sorted(tuple(r) for r in read_log_files(spark, root, root=root).collect())
    assert got == [("2025/d1.jsonl", 1, "a\r"), ("2025/d1.jsonl", 2, ""), ("2025/d1.jsonl", 3, "b"),
                   ("2025/d2.jsonl", 1, "c")]


def test_sql_dump_files(spark, tmp_path):
    _write(str(tmp_path / "dump" / "jobs.sql.csv"), "'1','x,y','2gb'\n'2','l\\'a',NULL\n'3','z'\n")
    rows = sorted(tuple(r) for r in read_sql_dump(spark, str(tmp_path / "dump"),
                                                  dump_schema(["jobid", "username", "pmem_req"])).collect())
    assert rows == [("1", "x,y", "2gb"), ("2", "l'a", None), ("3", "z", None)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_without_python_evaluation(spark, small_dir):
    jobs = [launch_jobs.build_baskets, launch_jobs.distribution_matrix, launch_jobs.category_labels,
            launch_jobs.collapse_repeats, log_file_jobs.scan_json_logs, job_jobs.decode_job_records,
            job_jobs.job_cores, job_jobs.usage_by_array_element, order_jobs.brand_co_order_rules]
    for job in jobs:
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_parquet_scan(spark, small_dir, tmp_path):
    folder = str(tmp_path / "jobs")
    job_jobs.job_table_export(spark, small_dir, out=folder)
    table = job_jobs.job_table_reload(spark, small_dir, folder=folder)
    plan = _plan(table.where(F.col("submit_date").between("2025-03-01", "2025-03-31")).select("jobid"))
    assert "PushedFilters: [IsNotNull(submit_date), GreaterThanOrEqual(submit_date,2025-03-01)" in plan
    assert "ReadSchema: struct<jobid:string,submit_date:string>" in plan
    known = _plan(launch_jobs.distribution_counts(spark, small_dir))
    assert "IsNotNull(exec_path)" in known
    assert "ReadSchema: struct<exec_path:string,field_of_science:string>" in known


def test_results_do_not_depend_on_partitioning_or_row_order(spark, small_dir):
    launches = launch_jobs.known_launches(spark, small_dir)
    shuffled = launches.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    for frame_a, frame_b in [(distribution_counts(launches, "field_of_science", "exec_path"),
                              distribution_counts(shuffled, "field_of_science", "exec_path")),
                             (build_baskets(launches, "job_id", ["exec_path"]),
                              build_baskets(shuffled, "job_id", ["exec_path"]))]:
        assert frame_a.exceptAll(frame_b).count() == 0 and frame_b.exceptAll(frame_a).count() == 0
    baskets = build_baskets(launches, "job_id", ["exec_path"]).where(F.size("items") > 1)
    one = frequent_itemsets(baskets, 0.01, num_partitions=1)
    many = frequent_itemsets(baskets.repartition(5), 0.01, num_partitions=9)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_matrix_cells_sum_to_row_count(spark, mid_dir):
    launches = launch_jobs.known_launches(spark, mid_dir)
    matrix = launch_jobs.distribution_matrix(spark, mid_dir)
    assert matrix.agg(F.sum("n")).first()[0] == launches.count()


def test_line_numbers_hold_across_file_blocks(spark, tmp_path):
    root = str(tmp_path / "big")
    # A made-up log file large enough to be read as several blocks.
    lines = [f'{{"n": {i}, "pad": "{"x" * (i % 50)}"}}' + ("\r" if i % 7 == 0 else "") for i in range(20000)]
    _write(f"{root}/2025/big.jsonl", "\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        blocks = (spark.read.option("recursiveFileLookup", "true").text(root, lineSep="\n")
                  .select("_metadata.file_block_start").distinct().count())
        assert blocks > 1
        got = {r["line_no"]: r["line"] for r in read_log_files(spark, root, root=root).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_preview_row_matches_python(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "launches.parquet")).collect()
    order = ["date", "start_time", "user", "job_id", "exec_path"]

    def key(r):
        return tuple((r[c] is not None, r[c] if r[c] is not None else "") for c in order)

    target = sorted(rows, key=key)[15]
    got = {c["column_name"]: c for c in launch_jobs.preview_rows(spark, small_dir).collect()}
    assert set(got) == {name for name in LAUNCH_COLUMNS if target[name] is not None}
    for name, cell in got.items():
        value = target[name]
        assert cell["position"] == LAUNCH_COLUMNS.index(name)
        if isinstance(value, float):
            assert float(cell["value"]) == value
        elif isinstance(value, int) or isinstance(value, str):
            assert cell["value"] == str(value)


def test_library_dependents_join_repeated_launches_before_listing_libraries(spark, tmp_path):
    link = lambda *paths: [(None, p) for p in paths]
    rows = [("u1", "a.x", "2025-01-02", link("/l/b", "/l/a", "/l/b")), ("u1", "a.x", "2025-03-01", link("/l/b", "/l/a", "/l/b")),
            ("u1", "c.x", "2025-02-01", link("/l/a", None)), ("u1", None, "2025-04-01", link("/l/c")), ("u2", "a.x", "2025-01-01", None)]
    spark.createDataFrame(rows, "user string, exec_path string, date string, linkA array<struct<module string, path string>>").write.parquet(f"{tmp_path}/launches.parquet")
    found = launch_jobs.library_dependents(spark, str(tmp_path))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("/l/a", "u1", ["a.x", "c.x"], "2025-03-01"), ("/l/b", "u1", ["a.x"], "2025-03-01"), ("/l/c", "u1", [], "2025-04-01")]
    below = found._jdf.queryExecution().optimizedPlan().toString().partition("Generate")[2]
    assert "Aggregate" in below


def test_library_dependents_compare_dates_as_text_without_sorting_launches(spark, tmp_path):
    # Made-up dates: plain ones, and others that are no time or whose order as times differs from that of their texts.
    dates = {"plain": ["2025-01-02 00:00:09", "2025-01-10 00:00:00", None], "fraction": ["2025-01-02 00:00:00.5", "2025-01-02 00:00:00.50", "2025-01-02 00:00:00"],
             "day": ["2025-01-02", "2025-01-01 23:59:59"], "far": ["+12025-01-01 00:00:00", "2025-01-01 00:00:00"], "past": ["-0044-03-15 00:00:00", "-0043-03-15 00:00:00"],
             "word": ["unknown", "2025-01-01 00:00:00", ""], "zone": ["2025-01-01 00:00:00Z", "2025-01-01T00:00:00", "2025-01-01 00:00:00"], "none": [None, None]}
    rows = [(user, "a.x", date, [(None, "/l/a")]) for user, texts in dates.items() for date in texts]
    spark.createDataFrame(rows, "user string, exec_path string, date string, linkA array<struct<module string, path string>>").write.parquet(f"{tmp_path}/launches.parquet")
    found = launch_jobs.library_dependents(spark, str(tmp_path))
    assert {r["user"]: r["last_used"] for r in found.collect()} == {user: max((d for d in texts if d is not None), default=None) for user, texts in dates.items()}
    below = _plan(found).partition("Generate")[2]
    assert "HashAggregate" in below and "SortAggregate" not in below

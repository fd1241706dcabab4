"""Readers and decoders: JSON log lines, accounting envelopes and SQL dumps."""

from __future__ import annotations

import csv
import json
import os

import pytest
from pyspark.sql import functions as F

from usagemine.plans import dump_jobs, log_file_jobs
from usagemine.sources import envelopes as env
from usagemine.sources import launch_logs, sql_dump

GOOD = ["1.s", "g1", "4", "1:ppn=4", "batch", "1704067200", "2024-01-01", "1704067260", "2024-01-01",
        "1704067360", "2024-01-01", "380", "100", "2048", "4096", "sim", "n1/0-1+n2/0-1", "0",
        "module load gcc/9 mpi/3\n./sim", "sim"]


def _record(**changes):
    rec = list(GOOD)
    for i, v in changes.items():
        rec[int(i[1:])] = v
    return rec


def _envelopes(spark, bodies):
    return spark.createDataFrame([(f"f{i}.json", b) for i, b in enumerate(bodies)], "source_file string, body string")


def test_decode_keeps_rows_and_nulls_only_bad_fields(spark):
    # Made-up accounting records with the malformations seen in real exports.
    recs = [GOOD, _record(p2="x"), GOOD[:12], _record(p16=None), _record(p18=None), _record(p2=" 8"),
            _record(p11="1.5e3"), _record(p6="2024-01-01 "), GOOD + ["extra"], _record(p13="-"), _record(p12="")]
    body = json.dumps({"records": recs})
    jobs = {r["rec_no"]: r for r in env.decode_envelopes(_envelopes(spark, [body])).collect()}
    assert len(jobs) == len(recs)
    assert jobs[0]["nproc"] == 4 and jobs[0]["module_array"] == ["gcc/9", "mpi/3"]
    assert jobs[0]["hostlist_array"] == ["n1", "n2"]
    assert jobs[1]["nproc"] is None and jobs[1]["queue"] == "batch" and jobs[1]["cput"] == 380
    assert jobs[2]["walltime"] is None and jobs[2]["sw_app"] is None and jobs[2]["cput"] == 380
    assert jobs[3]["hostlist_array"] is None and jobs[3]["module_array"] == ["gcc/9", "mpi/3"]
    assert jobs[4]["module_array"] is None
    assert jobs[5]["nproc"] == 8
    assert jobs[6]["cput"] is None
    assert jobs[7]["submit_date"] == "2024-01-01"
    assert jobs[8]["sw_app"] == "sim"
    rejects = {r["rec_no"]: (r["first_bad_field"], r["n_fields"])
               for r in env.job_record_rejects(env.scan_job_envelopes(_envelopes(spark, [body]))).collect()}
    assert rejects == {1: ("nproc", 20), 2: ("walltime", 12), 3: ("hostlist", 20), 4: ("script", 20),
                       6: ("cput", 20), 9: ("mem_kb", 20), 10: ("walltime", 20)}


def test_bad_envelopes_give_no_rows_and_are_reported(spark):
    bodies = ['{"records": [["a"]]}', '{"records": [["b"', '{"records": []}', "not json"]
    df = _envelopes(spark, bodies)
    assert sorted(r["source_file"] for r in env.scan_job_envelopes(df).collect()) == ["f0.json"]
    assert sorted(r["source_file"] for r in env.envelope_rejects(df).collect()) == ["f1.json", "f3.json"]


def test_parse_launch_lines_cases(spark):
    # Made-up log lines: a good record, a cut-off one, a comment, a bare array, blank lines.
    lines = ['{"exec_path":"a.out","user":"u1","num_cores":4,"linkA":[{"module":null,"path":"/l.so"}]}\r',
             '{"exec_path":"b', "# rotated", "[1, 2]", " \t", "", '{"exec_path":"caf\\u00e9","user":"u2"}',
             '{"exec_path":"c"} trailing']
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "source_file string, line_no long, line string")
    parsed = {r["line_no"]: r for r in launch_logs.parse_launch_lines(df).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 7, 8]
    assert parsed[1]["_corrupt_record"] is None and parsed[1]["num_cores"] == 4
    assert parsed[1]["linkA"][0]["path"] == "/l.so"
    assert parsed[7]["exec_path"] == "café"
    for bad in (2, 3, 4, 8):
        assert parsed[bad]["_corrupt_record"] == lines[bad - 1] and parsed[bad]["exec_path"] is None
    rejects = sorted(r["line_no"] for r in launch_logs.json_line_rejects(launch_logs.parse_launch_lines(df)).collect())
    assert rejects == [2, 3, 4, 8]


def _python_is_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_log_lines_split_like_python_json(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    parsed = log_file_jobs.parsed_lines(spark, d).select("source_file", "line_no", "_corrupt_record", "exec_path")
    raw = spark.read.parquet(os.path.join(d, "launch_lines.parquet")).collect()
    want = {(r["source_file"], r["line_no"]): _python_is_object(r["line"]) for r in raw if r["line"].strip()}
    got = {(r["source_file"], r["line_no"]): r["_corrupt_record"] is None for r in parsed.collect()}
    assert got == want


# A made-up table of three columns, as a database client lists it.
DUMP_LISTING = """\
+-----------+--------------+-----+---------------------+
| Field     | Type         | Key | Comment             |
+-----------+--------------+-----+---------------------+
| ticket    | bigint       | UNI | number of the order |
| remark    | text         |     | free text           |
| pmem_req  | decimal(9,2) | MUL | gigabytes asked for |
+-----------+--------------+-----+---------------------+""".splitlines()
DUMP_CASES = [("'1','x,y','2gb'", ("1", "x,y", "2gb"), True), ("'2','z',NULL", ("2", "z", None), False),
              ("'3','z'", ("3", "z", None), False), ("'4','z','NULL'", ("4", "z", None), False),
              ("'5','z',''", ("5", "z", ""), True), ("'6','z','1gb','extra'", ("6", "z", "1gb"), True),
              ("'7','l\\'essai','3gb',", ("7", "l'essai", "3gb"), True), ("'8',,'q'", ("8", None, "q"), True)]


def test_sql_dump_cases(spark):
    listing = spark.createDataFrame(list(enumerate(DUMP_LISTING)), "line_no int, line string")
    names = sql_dump.listing_column_names(listing)
    assert names == ["ticket", "remark", "pmem_req"]
    lines = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(DUMP_CASES)], "line_no long, line string")
    rows = sql_dump.scan_sql_dump(lines, sql_dump.dump_schema(names)).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in rows] == [want for _, want, _ in DUMP_CASES]
    kept = sql_dump.drop_incomplete(sql_dump.scan_sql_dump(lines, sql_dump.dump_schema(names)))
    assert sorted(r["line_no"] for r in kept.collect()) == [i for i, (_, _, k) in enumerate(DUMP_CASES) if k]
    counts = sql_dump.count_incomplete(sql_dump.scan_sql_dump(lines, sql_dump.dump_schema(names))).first()
    assert (counts["total_rows"], counts["incomplete_rows"]) == (8, 3)


def test_delimited_text_drops_trailing_empty_fields(spark):
    lines = spark.createDataFrame([(1, "'a','b,c',,x,,"), (2, "a"), (3, ",,")], "line_no long, line string")
    got = {r["line_no"]: r["fields"] for r in sql_dump.scan_delimited_text(lines).collect()}
    assert got == {1: ["'a'", "'b", "c'", "", "x"], 2: ["a"], 3: []}


def test_dump_job_counts_agree(spark, small_dir):
    total = dump_jobs.scan_sql_dump(spark, small_dir).count()
    counts = dump_jobs.count_incomplete(spark, small_dir).first()
    assert counts["total_rows"] == total
    assert dump_jobs.drop_incomplete(spark, small_dir).count() == total - counts["incomplete_rows"]
    assert dump_jobs.scan_sql_dump(spark, small_dir).where(F.col("pmem_req") == "NULL").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dump_rows_match_python_csv(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    names = dump_jobs.dump_rows(spark, data_dir).columns[2:]
    raw = spark.read.parquet(os.path.join(data_dir, "dump_lines.parquet")).collect()
    want = {}
    for r in raw:
        fields = next(csv.reader([r["line"]], quotechar="'", escapechar="\\", doublequote=False))
        parsed = []
        for i in range(len(names)):
            text = fields[i] if i < len(fields) else None
            # NULL, quoted or not, and an unquoted empty field are null.
            if text == "NULL" or (text == "" and not _quoted_empty(r["line"], i)):
                text = None
            parsed.append(text)
        want[(r["source_file"], r["line_no"])] = tuple(parsed)
    got = {(r["source_file"], r["line_no"]): tuple(r)[2:] for r in dump_jobs.dump_rows(spark, data_dir).collect()}
    assert got == want
    kept = {k for k, v in want.items() if v[names.index("pmem_req")] is not None}
    assert {(r["source_file"], r["line_no"]) for r in dump_jobs.drop_incomplete(spark, data_dir).collect()} == kept
    counts = dump_jobs.count_incomplete(spark, data_dir).first()
    assert (counts["total_rows"], counts["incomplete_rows"]) == (len(want), len(want) - len(kept))
    sums = {}
    for k in kept:
        row = dict(zip(names, want[k]))
        text = (row["cput"] or "").strip(" \t\n\r\x0b\f")
        cput = int(text) if text.lstrip("-").isdigit() and text.count("-") <= 1 and not text.endswith("-") else None
        entry = sums.setdefault((row["username"], row["queue"]), [None, 0])
        entry[0] = cput if entry[0] is None else entry[0] + (cput or 0)
        entry[1] += 1
    usage_rows = {(r["username"], r["queue"]): [r["sum_cput"], r["size"]]
                  for r in dump_jobs.dump_user_queue_usage(spark, data_dir).collect()}
    assert usage_rows == sums


def _quoted_empty(line, index):
    """Whether field ``index`` of a dump line is written as two quotes (the empty string)."""
    fields, i, current, in_quotes, quoted = [], 0, [], False, False
    while i < len(line):
        ch = line[i]
        if in_quotes:
            if ch == "\\" and i + 1 < len(line):
                current.append(line[i + 1])
                i += 1
            elif ch == "'":
                in_quotes = False
            else:
                current.append(ch)
        elif ch == "'":
            in_quotes, quoted = True, True
        elif ch == ",":
            fields.append(("".join(current), quoted))
            current, quoted = [], False
        else:
            current.append(ch)
        i += 1
    fields.append(("".join(current), quoted))
    return index < len(fields) and fields[index][1]

"""Labels, items, job-script modules and host lists."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagemine.functions import host_core_pairs, host_core_rows, host_names, label, module_tokens, row_items
from usagemine.plans import job_jobs

LINK = T.ArrayType(T.StructType([T.StructField("module", T.StringType()), T.StructField("path", T.StringType())]))


def test_labels_by_type(spark):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("l", LINK)])
    rows = [("a", 5, [(None, "/lib64/libm.so.3"), ("gcc/9", "/opt/x.so")]),
            (None, None, None), ("null", 0, []), ("x", -1, [None])]
    df = spark.createDataFrame(rows, schema)
    got = df.select(*[label(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]).collect()
    assert [tuple(r) for r in got] == [
        ("a", "5", "[[null,/lib64/libm.so.3], [gcc/9,/opt/x.so]]"),
        ("null", "null", "null"),
        ("null", "0", "[]"),
        ("x", "-1", "[null]"),
    ]


def test_row_items_scalar_and_array(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("e", T.StringType()),
                           T.StructField("l", LINK)])
    rows = [("j1", "a.out", [(None, "p, q")]), ("j1", None, None), ("j2", "b", [])]
    got = sorted(tuple(r) for r in row_items(spark.createDataFrame(rows, schema), "k", ["e", "l"]).collect())
    # An element whose text holds ", " stays one item.
    assert got == [("j1", "[null,p, q]"), ("j1", "a.out"), ("j1", "null"), ("j1", "null"), ("j2", "b")]


SCRIPT_CASES = [
    ("set -e\nmodule load tools/7 viewer\n./solve input.dat\nmodule load viewer", ["tools/7", "viewer", "viewer"]),
    ("\tmodule load b  c/2\r\n", ["b", "c/2"]),
    ("# module load a\ncd x; module load b", []),
    ("module load d; module load e # why", ["d;", "e", "#", "why"]),
    ("module load", []),
    (None, None),
]


def test_module_tokens_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in SCRIPT_CASES], "script string")
    got = [r[0] for r in df.select(module_tokens(F.col("script"))).collect()]
    assert got == [want for _, want in SCRIPT_CASES]


def _python_modules(script):
    if script is None:
        return None
    out = []
    for line in script.split("\n"):
        stripped = line.lstrip(" \t")
        if stripped.startswith("module load"):
            rest = stripped[len("module load"):]
            for piece in rest.split("module load"):
                out.extend(t for t in re.split(r"[ \t\n\x0b\f\r]+", piece) if t)
    return out


def _python_hosts(hostlist):
    if hostlist is None:
        return None
    return [h for h in (p.split("/", 1)[0] for p in hostlist.split("+")) if h]


def _python_cores(hostlist):
    out = []
    for piece in (hostlist or "").split("+") if hostlist is not None else []:
        if "/" not in piece:
            continue
        host, cores = piece.split("/", 1)
        if not host:
            continue
        for item in cores.split(","):
            m = re.fullmatch(r"([0-9]+)(?:-([0-9]+))?", item)
            if not m:
                continue
            lo = int(m.group(1))
            hi = int(m.group(2)) if m.group(2) is not None else lo
            if lo <= hi and hi < 2**31:
                out.extend((host, c) for c in range(lo, hi + 1))
    return out


def test_script_and_host_parsing_match_python_on_real_records(spark, small_dir):
    jobs = job_jobs.job_table(spark, small_dir).select(
        "script", "hostlist", "module_array", "hostlist_array",
        host_core_pairs(F.col("hostlist")).alias("cores")).collect()
    assert jobs
    for r in jobs:
        assert r["module_array"] == _python_modules(r["script"])
        assert r["hostlist_array"] == _python_hosts(r["hostlist"])
        assert [(c["host"], c["core"]) for c in r["cores"] or []] == _python_cores(r["hostlist"])


HOST_CASES = [
    ("n-1/2-3,10-11", ["n-1"], [("n-1", 2), ("n-1", 3), ("n-1", 10), ("n-1", 11)]),
    ("fat2/0,4-6", ["fat2"], [("fat2", c) for c in (0, 4, 5, 6)]),
    ("gpu7/31+thin3/0-1+gpu7/30", ["gpu7", "thin3", "gpu7"], [("gpu7", 31), ("thin3", 0), ("thin3", 1), ("gpu7", 30)]),
    ("thin3/9-9", ["thin3"], [("thin3", 9)]),
    ("thin3/8-7+fat2/1", ["thin3", "fat2"], [("fat2", 1)]),
    ("thin3/1-2-4", ["thin3"], []),
    ("thin3", ["thin3"], []),
    ("thin3/one-two", ["thin3"], []),
    ("", [], []),
]


def test_long_core_ranges_are_listed_in_blocks(spark):
    # made-up host lists: a mistyped range and one that ends with a block
    df = spark.createDataFrame([(1, "thin3/0-2999999,7"), (2, "fat2/3-12"), (3, None), (4, "fat2/2147483646-2147483647")], "job int, hostlist string")
    rows = host_core_rows(df, ["job"], block=5)
    got = {r[0]: tuple(r)[1:] for r in rows.groupBy("job").agg(F.count("core"), F.min("core"), F.max("core"), F.countDistinct("core")).collect()}
    assert got == {1: (3_000_001, 0, 2_999_999, 3_000_000), 2: (10, 3, 12, 10), 4: (2, 2**31 - 2, 2**31 - 1, 2)}


def test_host_list_cases(spark):
    df = spark.createDataFrame([(h,) for h, _, _ in HOST_CASES], "h string")
    got = df.select(host_names(F.col("h")).alias("hosts"), host_core_pairs(F.col("h")).alias("cores")).collect()
    for (_, hosts, cores), r in zip(HOST_CASES, got):
        assert r["hosts"] == hosts
        assert [(c["host"], c["core"]) for c in r["cores"]] == cores


def test_row_items_label_single_values(spark):
    schema = "k string, l array<struct<m string, p string>>, e string, n array<int>"
    rows = [("a", [("m", None), None], None, []), (None, None, "x", [1, None]), ("b", [], "null", None)]
    df = spark.createDataFrame(rows, schema)
    got = row_items(df, "k", ["l", "e", "n"])
    assert [tuple(r) for r in got.collect()] == [
        ("a", "[m,null]"), ("a", "null"), ("a", "null"), ("null", "null"), ("null", "x"), ("null", "1"), ("null", "null"), ("b", "null"), ("b", "null")]
    assert [tuple(r) for r in row_items(df, "k", ["l", "e", "n"], drop_nulls=True).collect()] == [("a", "[m,null]"), ("b", "null")]
    assert row_items(df, "k", ["n"]).collect() == [("null", "1"), ("null", "null"), ("b", "null")]
    assert "lambda" not in got._jdf.queryExecution().optimizedPlan().toString()

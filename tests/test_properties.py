"""Property tests: random inputs checked against plain-Python statements of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from usagemine.functions import host_core_pairs, host_names, module_tokens
from usagemine.operators import build_baskets

PIECES = ["module load", "module load ", " ", "\t", "\r", "\n", "\r\n", "#", ";", "gcc/9", "mpi", "a", "B",
          "module", "load", "  ", "module purge", "x-y"]
HOST_PIECES = ["n1", "r-2", "/", "+", ",", "-", "0", "3", "12", "5-3", "1-2-3", "x", ""]


def _python_modules(script):
    out = []
    for line in script.split("\n"):
        stripped = line.lstrip(" \t")
        if stripped.startswith("module load"):
            for piece in stripped[len("module load"):].split("module load"):
                out.extend(t for t in re.split(r"[ \t\n\x0b\f\r]+", piece) if t)
    return out


def _python_cores(hostlist):
    out = []
    for piece in hostlist.split("+"):
        if "/" not in piece:
            continue
        host, cores = piece.split("/", 1)
        if not host:
            continue
        for item in cores.split(","):
            m = re.fullmatch(r"([0-9]+)(?:-([0-9]+))?", item)
            if m:
                lo = int(m.group(1))
                hi = int(m.group(2)) if m.group(2) is not None else lo
                if lo <= hi:
                    out.extend((host, c) for c in range(lo, hi + 1))
    return out


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=40))
def test_module_tokens_match_python(spark, scripts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scripts)], "i int, script string")
    got = {r["i"]: r["m"] for r in df.select("i", module_tokens(F.col("script")).alias("m")).collect()}
    for i, s in enumerate(scripts):
        assert got[i] == _python_modules(s), s


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(HOST_PIECES), max_size=10).map("".join), min_size=1, max_size=40))
def test_host_lists_match_python(spark, hostlists):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(hostlists)], "i int, h string")
    rows = df.select("i", host_names(F.col("h")).alias("hosts"), host_core_pairs(F.col("h")).alias("cores")).collect()
    for r in rows:
        h = hostlists[r["i"]]
        assert r["hosts"] == [x for x in (p.split("/", 1)[0] for p in h.split("+")) if x]
        assert [(c["host"], c["core"]) for c in r["cores"]] == _python_cores(h)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "K1", "unknown"]),
                          st.one_of(st.none(), st.sampled_from(["a", "A", "b", "B", "null", "Null", "é", "É"]))),
                min_size=1, max_size=60))
def test_baskets_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "key string, item string")
    got = {r["key"]: r["items"] for r in build_baskets(df, "key", ["item"]).collect()}
    want = {}
    for k, x in pairs:
        label = "null" if x is None else x
        folded = want.setdefault(k, {})
        folded[label.lower()] = min(folded.get(label.lower(), label), label)
    assert got == {k: sorted(v.values()) for k, v in want.items()}

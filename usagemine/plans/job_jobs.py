"""Jobs over batch-job accounting exports (the ``job_envelopes`` table).

Each export file arrives as one JSON envelope of positional string records.
The jobs decode it into the typed job table (one row per record, re-exported
copies kept) and report usage per group, queue, host and module, extract
modules, hosts and cores, mine modules used together, and save the decoded
table as Parquet so that later runs skip the JSON parsing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemine.config import staged, work_dir
from usagemine.functions.jobtext import host_core_rows
from usagemine.operators import baskets as B
from usagemine.operators import filters, profile, rules, sequences, usage
from usagemine.plans.pattern_sql import patterns_up_to_sql
from usagemine.plans.rule_sql import rules_sql
from usagemine.sinks import files as sinks
from usagemine.sources import envelopes as env
from usagemine.sources.schemas import JOB_FIELDS, JOB_TABLE_COLUMNS
from usagemine.sources.tables import read_table, scan_parquet

log = logging.getLogger(__name__)

ENVELOPES = "job_envelopes"
JOB_TABLE_FOLDER = "dataframe_parquet"

# Default submit-date bounds of the range filters.
BEFORE_END = "2025-04-01"
AFTER_BEGIN = "2025-10-01"
BETWEEN_BEGIN, BETWEEN_END = "2025-03-01", "2025-03-31"


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export files: ``(source_file, body)``."""
    return read_table(spark, data_dir, ENVELOPES)


def job_table(spark: SparkSession, data_dir: str, begin=None, end=None) -> DataFrame:
    """The decoded job table, optionally restricted to a submit-date range."""
    jobs = env.decode_envelopes(envelopes(spark, data_dir))
    return filters.filter_range(jobs, "submit_date", begin, end)


# -------------------------------------------------------------- decoding ---

def scan_job_envelopes(spark: SparkSession, data_dir: str, out: str | None = None,
                       mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """One row per positional record of every export file that parses.

    Export files whose body is not valid JSON are written to ``out`` (a fresh
    work folder by default) for follow-up.
    """
    raw = envelopes(spark, data_dir)
    path = out or f"{work_dir(spark, 'envelope_rejects')}/rejected_files"
    env.envelope_rejects(raw).write.mode(mode).parquet(path)
    log.info("unparseable export files listed in %s", path)
    return env.scan_job_envelopes(raw)


def decode_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed job table with host and module lists."""
    return job_table(spark, data_dir)


def job_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that do not decode cleanly, with the first bad field of each."""
    return env.job_record_rejects(env.scan_job_envelopes(envelopes(spark, data_dir)))


def filter_before(spark: SparkSession, data_dir: str, end: str = BEFORE_END) -> DataFrame:
    """Decoded jobs submitted before ``end`` (excluded)."""
    return filters.filter_before(job_table(spark, data_dir), end)


def filter_after(spark: SparkSession, data_dir: str, begin: str = AFTER_BEGIN) -> DataFrame:
    """Decoded jobs submitted after ``begin`` (excluded)."""
    return filters.filter_after(job_table(spark, data_dir), begin)


def filter_between(spark: SparkSession, data_dir: str, begin: str = BETWEEN_BEGIN, end: str = BETWEEN_END) -> DataFrame:
    """Decoded jobs submitted between ``begin`` and ``end`` (both included)."""
    return filters.filter_between(job_table(spark, data_dir), begin, end)


def job_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source_file, rec_no, jobid, pos, module)``: modules each job script loads, in order."""
    jobs = job_table(spark, data_dir).where(F.col("script").isNotNull())
    return jobs.select("source_file", "rec_no", "jobid", F.posexplode("module_array").alias("pos", "module"))


def job_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source_file, rec_no, jobid, pos, host)``: hosts of each job's host list, in order."""
    jobs = job_table(spark, data_dir).where(F.col("hostlist").isNotNull())
    return jobs.select("source_file", "rec_no", "jobid", F.posexplode("hostlist_array").alias("pos", "host"))


def job_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source_file, rec_no, jobid, host, core)``: one row per core a job's host list names."""
    jobs = job_table(spark, data_dir).where(F.col("hostlist").isNotNull())
    return host_core_rows(jobs, ["source_file", "rec_no", "jobid"])


# ----------------------------------------------------------------- usage ---

def usage_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU time, wall time and memory per group and queue, with the job count."""
    return usage.usage_by_keys(job_table(spark, data_dir), ["groupname", "queue"])


def usage_by_array_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job usage per host in each job's host list (a job counts once per listing)."""
    return usage.usage_by_array_element(job_table(spark, data_dir), ["hostlist_array"])


def group_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU time, wall time and memory per research group."""
    return usage.usage_by_keys(job_table(spark, data_dir), ["groupname"])


def module_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job usage per software module loaded by the job scripts."""
    return usage.usage_by_array_element(job_table(spark, data_dir), ["module_array"])


def export_aggregate(spark: SparkSession, data_dir: str, out: str | None = None,
                     mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Usage per group and queue saved as Parquet and CSV, returned as read back."""
    result = usage.usage_by_keys(job_table(spark, data_dir), ["groupname", "queue"])
    return sinks.export_aggregate(result, out or f"{work_dir(spark, 'usage')}/usage_by_group_queue", mode)


def job_usage_report(spark: SparkSession, data_dir: str, begin=None, end=None, out: str | None = None,
                     mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Usage per host, group and queue over an optional submit-date range, saved as CSV and Parquet.

    The exports are parsed once, into the columns that the three outputs need: rejected files
    and rejected records (written next to the report) and the report itself.
    """
    base = out or work_dir(spark, "job_usage_report")
    unnested = env.unnest_envelopes(envelopes(spark, data_dir))
    problem = F.struct(*env.record_problem()).alias("problem")
    decoded = env.decode_job_records(unnested, "bad_body", problem)
    rows = staged(decoded.select("source_file", "rec_no", "bad_body", "problem", "submit_date", "hostlist_array", "groupname", "queue",
                                 *usage.USAGE_MEASURES), "job_usage")
    env.envelope_rejects(None, rows).write.mode(mode).parquet(f"{base}/rejected_files")
    records = rows.where(F.col("rec_no").isNotNull())
    (records.where(F.col("problem.first_bad_field").isNotNull()).select("source_file", F.col("rec_no").cast("int"), "problem.*")
     .write.mode(mode).parquet(f"{base}/rejected_records"))
    jobs = filters.filter_range(records, "submit_date", begin, end)
    result = usage.usage_by_array_element(jobs, ["hostlist_array", "groupname", "queue"])
    return sinks.export_aggregate(result, f"{base}/usage", mode)


def job_table_export(spark: SparkSession, data_dir: str, begin=None, end=None, partition_by=(),
                     out: str | None = None, mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Decode the exports once and save the job table as ``<out>/dataframe_parquet``."""
    base = out or work_dir(spark, "job_table")
    path = f"{base}/{JOB_TABLE_FOLDER}"
    sinks.export_parquet(job_table(spark, data_dir, begin, end), path, partition_by, mode)
    return scan_parquet(spark, path).select(*JOB_TABLE_COLUMNS)


def job_table_reload(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Read a saved job table instead of decoding the exports again.

    Without ``folder`` the table is first exported (unfiltered) to a fresh work
    folder, and then read back from there.
    """
    if folder is None:
        folder = work_dir(spark, "job_table")
        sinks.export_parquet(job_table(spark, data_dir), f"{folder}/{JOB_TABLE_FOLDER}")
    return scan_parquet(spark, f"{folder}/{JOB_TABLE_FOLDER}").select(*JOB_TABLE_COLUMNS)


def job_log_profile_job(spark: SparkSession, data_dir: str, begin=None, end=None) -> DataFrame:
    """Record count and column description of the decoded, date-filtered job table."""
    return profile.table_profile(job_table(spark, data_dir, begin, end))


def job_log_matrix_job(spark: SparkSession, data_dir: str, out: str | None = None,
                       mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Jobs per (whole module list, group), dense, also written as tab-separated text."""
    matrix = usage.distribution_matrix(job_table(spark, data_dir), "module_array", "groupname")
    sinks.export_matrix_tsv(matrix, out or work_dir(spark, "job_log_matrix"), mode)
    return matrix


def queue_group_matrix(spark: SparkSession, data_dir: str, out: str | None = None,
                       mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Decoded jobs per (queue, research group) as a dense matrix, also written as tab-separated text.

    Shows which groups use which queues; null shows as ``null`` and every record
    counts, re-exported copies included.
    """
    matrix = usage.distribution_matrix(job_table(spark, data_dir), "queue", "groupname")
    sinks.export_matrix_tsv(matrix, out or work_dir(spark, "queue_group_matrix"), mode)
    return matrix


# ----------------------------------------------------------------- rules ---

def job_module_rules(spark: SparkSession, data_dir: str, more_than: int = 1, min_support: float = 0.01,
                     min_confidence: float = 0.5) -> DataFrame:
    """Software modules loaded together by the same job (copies of a job join one basket)."""
    baskets = B.build_baskets(job_table(spark, data_dir), "jobid", ["module_array"])
    return rules.mine_rules(B.filter_baskets_by_size(baskets, more_than), min_support, min_confidence).rules


def _group_software(spark: SparkSession, data_dir: str, begin=None, end=None, more_than: int = 2,
                    min_support: float = 0.1, min_confidence: float = 0.5) -> rules.MiningResult:
    baskets = B.build_baskets(job_table(spark, data_dir, begin, end), "groupname", ["module_array", "sw_app"])
    return rules.mine_rules(B.filter_baskets_by_size(baskets, more_than), min_support, min_confidence)


def group_software_rules(spark: SparkSession, data_dir: str, begin=None, end=None, out: str | None = None,
                         mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Modules and applications used by the same research group, with a PMML rule model."""
    result = _group_software(spark, data_dir, begin, end)
    sinks.export_rules_pmml(result, out or f"{work_dir(spark, 'group_software_rules')}/rules.pmml", mode)
    return result.rules


def export_rules_pmml(spark: SparkSession, data_dir: str, out: str | None = None,
                      mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Write the group software rules as PMML and return the rules parsed back from it."""
    result = _group_software(spark, data_dir)
    path = out or f"{work_dir(spark, 'rules_pmml')}/rules.pmml"
    sinks.export_rules_pmml(result, path, mode)
    return sinks.read_rules_pmml(spark, path)


def association_analysis(spark: SparkSession, data_dir: str, table: DataFrame | None = None,
                         key: str = "groupname", items=("module_array", "sw_app"), more_than: int = 2,
                         min_support: float = 0.1, min_confidence: float = 0.5, out: str | None = None,
                         mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Any table, key and item columns to scored rules and a PMML rule model.

    Defaults to the decoded job table with one basket per group of its modules
    and applications.
    """
    df = table if table is not None else job_table(spark, data_dir)
    baskets = B.filter_baskets_by_size(B.build_baskets(df, key, list(items)), more_than)
    result = rules.mine_rules(baskets, min_support, min_confidence)
    sinks.export_rules_pmml(result, out or f"{work_dir(spark, 'association_analysis')}/rules.pmml", mode)
    return result.rules


# ------------------------------------------------------------- sequences ---

def group_application_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.1,
                                max_len: int = 5) -> DataFrame:
    """Orders in which research groups run their applications."""
    jobs = job_table(spark, data_dir).where(F.col("submit_ts").isNotNull())
    return sequences.mine_sequences(jobs, "groupname", ("submit_ts", "jobid"), "sw_app", min_support, max_len)


# -------------------------------------------- expected-result SQL (DuckDB) ---
# The exports decoded in plain SQL, and the usage reports stated over them.

WHITESPACE_SQL = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _number(field: str, sql_type: str) -> str:
    text = f"trim({field}, {WHITESPACE_SQL})"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END"


DECODED_JOBS_SQL = f"""
WITH env AS (SELECT source_file, json_transform(body, '{{"records": [["VARCHAR"]]}}').records AS recs
             FROM job_envelopes WHERE json_valid(body)),
     rec AS (SELECT source_file, recs, unnest(generate_series(1, len(recs))) AS i FROM env)
SELECT source_file, CAST(i - 1 AS INTEGER) AS rec_no, recs[i][2] AS groupname, recs[i][5] AS queue,
       {_number('recs[i][12]', 'BIGINT')} AS cput,
       {_number('recs[i][13]', 'BIGINT')} AS walltime,
       {_number('recs[i][14]', 'BIGINT')} AS mem_kb,
       list_filter(list_transform(string_split(recs[i][17], '+'), lambda p: split_part(p, '/', 1)),
                   lambda h: h <> '') AS hosts
FROM rec
"""

GROUP_QUEUE_USAGE_SQL = f"""
WITH j AS ({DECODED_JOBS_SQL})
SELECT groupname, queue, CAST(sum(cput) AS BIGINT) AS sum_cput, CAST(sum(walltime) AS BIGINT) AS sum_walltime,
       CAST(sum(mem_kb) AS BIGINT) AS sum_mem_kb, count(*) AS size
FROM j GROUP BY groupname, queue
"""

GROUP_USAGE_SQL = f"""
WITH j AS ({DECODED_JOBS_SQL})
SELECT groupname, CAST(sum(cput) AS BIGINT) AS sum_cput, CAST(sum(walltime) AS BIGINT) AS sum_walltime,
       CAST(sum(mem_kb) AS BIGINT) AS sum_mem_kb, count(*) AS size
FROM j GROUP BY groupname
"""

HOST_USAGE_SQL = f"""
WITH j AS ({DECODED_JOBS_SQL}),
     h AS (SELECT unnest(hosts) AS elem, cput, walltime, mem_kb FROM j)
SELECT elem, CAST(sum(cput) AS BIGINT) AS sum_cput, CAST(sum(walltime) AS BIGINT) AS sum_walltime,
       CAST(sum(mem_kb) AS BIGINT) AS sum_mem_kb, count(*) AS size
FROM h GROUP BY elem
"""

JOB_HOSTS_SQL = f"""
WITH env AS (SELECT source_file, json_transform(body, '{{"records": [["VARCHAR"]]}}').records AS recs
             FROM job_envelopes WHERE json_valid(body)),
     rec AS (SELECT source_file, recs, unnest(generate_series(1, len(recs))) AS i FROM env),
     j AS (SELECT source_file, CAST(i - 1 AS INTEGER) AS rec_no, recs[i][1] AS jobid,
                  list_filter(list_transform(string_split(recs[i][17], '+'), lambda p: split_part(p, '/', 1)),
                              lambda h: h <> '') AS hosts
           FROM rec WHERE recs[i][17] IS NOT NULL)
SELECT source_file, rec_no, jobid, CAST(p - 1 AS INTEGER) AS pos, hosts[p] AS host
FROM (SELECT *, unnest(generate_series(1, len(hosts))) AS p FROM j)
"""

_STRING_FIELDS = {"jobid": 1, "groupname": 2, "nodes": 4, "queue": 5, "software": 16, "hostlist": 17,
                  "exit_status": 18, "script": 19, "sw_app": 20}


def _decoded_column(name: str, position: int) -> str:
    field = f"recs[i][{position}]"
    if name == "nproc":
        return f"{_number(field, 'INTEGER')} AS {name}"
    if name in ("submit_ts", "start_ts", "end_ts", "cput", "walltime", "mem_kb", "vmem_kb"):
        return f"{_number(field, 'BIGINT')} AS {name}"
    if name in ("submit_date", "start_date", "end_date"):
        return f"trim({field}, {WHITESPACE_SQL}) AS {name}"
    return f"{field} AS {name}"


DECODED_JOB_TABLE_SQL = f"""
WITH env AS (SELECT source_file, json_transform(body, '{{"records": [["VARCHAR"]]}}').records AS recs
             FROM job_envelopes WHERE json_valid(body)),
     rec AS (SELECT source_file, recs, unnest(generate_series(1, len(recs))) AS i FROM env),
     t AS (SELECT source_file, CAST(i - 1 AS INTEGER) AS rec_no,
                  {", ".join(_decoded_column(name, pos + 1) for pos, name in enumerate(JOB_TABLE_COLUMNS[2:22]))}
           FROM rec)
SELECT *,
       CASE WHEN hostlist IS NULL THEN NULL ELSE
            list_filter(list_transform(string_split(hostlist, '+'), lambda p: split_part(p, '/', 1)), lambda h: h <> '')
       END AS hostlist_array,
       CASE WHEN script IS NULL THEN NULL ELSE
            flatten(list_transform(regexp_extract_all(script, '(?m)^[ \\t]*module load(.*)$', 1),
                                   lambda r: list_filter(regexp_split_to_array(r, 'module load|[ \\t\\n\\x0b\\f\\r]+'),
                                                         lambda x: x <> '')))
       END AS module_array
FROM t
"""

SUBMITTED_BEFORE_SQL = f"SELECT * FROM ({DECODED_JOB_TABLE_SQL}) WHERE submit_date < '{BEFORE_END}'"
SUBMITTED_AFTER_SQL = f"SELECT * FROM ({DECODED_JOB_TABLE_SQL}) WHERE submit_date > '{AFTER_BEGIN}'"
SUBMITTED_BETWEEN_SQL = (f"SELECT * FROM ({DECODED_JOB_TABLE_SQL}) "
                         f"WHERE submit_date BETWEEN '{BETWEEN_BEGIN}' AND '{BETWEEN_END}'")

JOB_MODULES_SQL = f"""
SELECT source_file, rec_no, jobid, CAST(p - 1 AS INTEGER) AS pos, module_array[p] AS module
FROM (SELECT *, unnest(generate_series(1, len(module_array))) AS p FROM ({DECODED_JOB_TABLE_SQL}) WHERE script IS NOT NULL)
"""

MODULE_USAGE_SQL = f"""
WITH m AS (SELECT unnest(module_array) AS elem, cput, walltime, mem_kb FROM ({DECODED_JOB_TABLE_SQL}))
SELECT elem, CAST(sum(cput) AS BIGINT) AS sum_cput, CAST(sum(walltime) AS BIGINT) AS sum_walltime,
       CAST(sum(mem_kb) AS BIGINT) AS sum_mem_kb, count(*) AS size
FROM m GROUP BY elem
"""

HOST_GROUP_QUEUE_USAGE_SQL = f"""
WITH h AS (SELECT unnest(hostlist_array) AS elem, groupname, queue, cput, walltime, mem_kb
           FROM ({DECODED_JOB_TABLE_SQL}))
SELECT elem, groupname, queue, CAST(sum(cput) AS BIGINT) AS sum_cput, CAST(sum(walltime) AS BIGINT) AS sum_walltime,
       CAST(sum(mem_kb) AS BIGINT) AS sum_mem_kb, count(*) AS size
FROM h GROUP BY elem, groupname, queue
"""

UNNESTED_RECORDS_SQL = """
WITH env AS (SELECT source_file, json_transform(body, '{"records": [["VARCHAR"]]}').records AS recs
             FROM job_envelopes WHERE json_valid(body))
SELECT source_file, CAST(i - 1 AS INTEGER) AS rec_no, recs[i] AS fields
FROM (SELECT source_file, recs, unnest(generate_series(1, len(recs))) AS i FROM env)
"""

_NUMERIC_FIELDS = {"nproc": "INTEGER", "submit_ts": "BIGINT", "start_ts": "BIGINT", "end_ts": "BIGINT",
                   "cput": "BIGINT", "walltime": "BIGINT", "mem_kb": "BIGINT", "vmem_kb": "BIGINT"}
_REQUIRED_FIELDS = ("submit_date", "end_date", "hostlist", "script")


def _first_bad_field() -> str:
    cases = []
    for pos, name in enumerate(JOB_TABLE_COLUMNS[2:22], start=1):
        field = f"fields[{pos}]"
        bad = f"len(fields) < {pos}"
        if name in _NUMERIC_FIELDS:
            bad += f" OR ({_number(field, _NUMERIC_FIELDS[name])}) IS NULL"
        elif name in _REQUIRED_FIELDS:
            bad += f" OR {field} IS NULL"
        cases.append(f"WHEN {bad} THEN '{name}'")
    return "CASE " + " ".join(cases) + " END"


RECORD_REJECTS_SQL = f"""
SELECT * FROM (SELECT source_file, rec_no, fields[1] AS jobid, {_first_bad_field()} AS first_bad_field,
                      CAST(len(fields) AS INTEGER) AS n_fields
               FROM ({UNNESTED_RECORDS_SQL}))
WHERE first_bad_field IS NOT NULL
"""

JOB_CORES_SQL = f"""
WITH j AS (SELECT source_file, rec_no, jobid, hostlist FROM ({DECODED_JOB_TABLE_SQL}) WHERE hostlist IS NOT NULL),
     piece AS (SELECT source_file, rec_no, jobid, unnest(string_split(hostlist, '+')) AS p FROM j),
     host AS (SELECT source_file, rec_no, jobid, split_part(p, '/', 1) AS host,
                     substr(p, strpos(p, '/') + 1) AS cores
              FROM piece WHERE strpos(p, '/') > 0 AND split_part(p, '/', 1) <> ''),
     item AS (SELECT source_file, rec_no, jobid, host, unnest(string_split(cores, ',')) AS c FROM host),
     bounds AS (SELECT *, TRY_CAST(regexp_extract(c, '^([0-9]+)(-([0-9]+))?$', 1) AS INTEGER) AS lo,
                       CASE WHEN regexp_extract(c, '^([0-9]+)(-([0-9]+))?$', 3) = '' THEN
                            TRY_CAST(regexp_extract(c, '^([0-9]+)(-([0-9]+))?$', 1) AS INTEGER)
                       ELSE TRY_CAST(regexp_extract(c, '^([0-9]+)(-([0-9]+))?$', 3) AS INTEGER) END AS hi
                FROM item WHERE regexp_full_match(c, '[0-9]+(-[0-9]+)?'))
SELECT source_file, rec_no, jobid, host, CAST(unnest(generate_series(lo, hi)) AS INTEGER) AS core
FROM bounds WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi
"""

MODULE_LIST_BY_GROUP_MATRIX_SQL = f"""
WITH k AS (SELECT CASE WHEN module_array IS NULL THEN 'null'
                       ELSE '[' || array_to_string(list_transform(module_array, lambda x: coalesce(x, 'null')), ', ') || ']'
                  END AS r,
                  coalesce(groupname, 'null') AS c
           FROM ({DECODED_JOB_TABLE_SQL})),
     cnt AS (SELECT r, c, count(*) AS n FROM k GROUP BY r, c)
SELECT rl.r AS row_label, cl.c AS col_label, coalesce(cnt.n, 0) AS n
FROM (SELECT DISTINCT r FROM k) rl CROSS JOIN (SELECT DISTINCT c FROM k) cl
LEFT JOIN cnt ON cnt.r = rl.r AND cnt.c = cl.c
"""

GROUP_APPLICATION_PATTERNS_SQL = patterns_up_to_sql(f"""
WITH e AS (SELECT groupname AS k, sw_app AS item, submit_ts, jobid FROM ({DECODED_JOB_TABLE_SQL})
           WHERE groupname IS NOT NULL AND submit_ts IS NOT NULL AND sw_app IS NOT NULL),
     w AS (SELECT *, lag(lower(item)) OVER (PARTITION BY k ORDER BY submit_ts, jobid, item) AS prev,
                  row_number() OVER (PARTITION BY k ORDER BY submit_ts, jobid, item) AS pos FROM e),
     c AS (SELECT k, pos, item FROM w WHERE prev IS NULL OR prev <> lower(item))
""", 0.1, 5)

QUEUE_BY_GROUP_MATRIX_SQL = f"""
WITH k AS (SELECT coalesce(queue, 'null') AS r, coalesce(groupname, 'null') AS c FROM ({DECODED_JOB_TABLE_SQL})),
     cnt AS (SELECT r, c, count(*) AS n FROM k GROUP BY r, c)
SELECT rl.r AS row_label, cl.c AS col_label, coalesce(cnt.n, 0) AS n
FROM (SELECT DISTINCT r FROM k) rl CROSS JOIN (SELECT DISTINCT c FROM k) cl
LEFT JOIN cnt ON cnt.r = rl.r AND cnt.c = cl.c
"""

JOB_TABLE_PROFILE_SQL = f"""
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type, n.row_count
FROM (VALUES {", ".join(f"({i}, '{name}', '{dtype}')" for i, (name, dtype) in enumerate(
    [("source_file", "string"), ("rec_no", "int")] + [(n, t.simpleString()) for n, t in JOB_FIELDS]
    + [("hostlist_array", "array<string>"), ("module_array", "array<string>")]))}) c(position, column_name, data_type),
     (SELECT count(*) AS row_count FROM ({DECODED_JOB_TABLE_SQL})) n
"""

_MODULE_ITEMS = ("SELECT {key} AS b, coalesce(m, 'null') AS item FROM (SELECT {key_col}, "
                 "unnest(CASE WHEN module_array IS NULL THEN ['null'] ELSE module_array END) AS m FROM ({table}))")
JOB_MODULE_PAIRS_SQL = _MODULE_ITEMS.format(key="coalesce(jobid, 'null')", key_col="jobid", table=DECODED_JOB_TABLE_SQL)
GROUP_SOFTWARE_PAIRS_SQL = (
    _MODULE_ITEMS.format(key="coalesce(groupname, 'null')", key_col="groupname", table=DECODED_JOB_TABLE_SQL)
    + f" UNION ALL SELECT coalesce(groupname, 'null'), coalesce(sw_app, 'null') FROM ({DECODED_JOB_TABLE_SQL})")
JOB_MODULE_RULES_SQL = rules_sql(JOB_MODULE_PAIRS_SQL, 1, 0.01, 0.5)
GROUP_SOFTWARE_RULES_SQL = rules_sql(GROUP_SOFTWARE_PAIRS_SQL, 2, 0.1, 0.5)
GROUP_SOFTWARE_PMML_RULES_SQL = rules_sql(GROUP_SOFTWARE_PAIRS_SQL, 2, 0.1, 0.5,
                                          "antecedent, consequent, support, confidence, lift")

"""Jobs over the saved job table, which holds each batch job once: load, waiting times, idle cores, failures, software.

``table`` names the folder of a saved table.  Without it, the accounting exports of
``data_dir`` are first merged into a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemine.config import work_dir
from usagemine.operators import job_reports, queues
from usagemine.plans.job_jobs import DECODED_JOB_TABLE_SQL, WHITESPACE_SQL, envelopes
from usagemine.sinks.job_table import merge_exports, read_job_table


def job_table_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the accounting exports into the saved job table and return it, one row per job.

    Other jobs of the table stay, and records without a job id are listed beside it.
    """
    table = table or work_dir(spark, "job_table")
    merge_exports(envelopes(spark, data_dir), table)
    return read_job_table(spark, table)


def _jobs(spark: SparkSession, data_dir: str, table: str | None) -> DataFrame:
    return read_job_table(spark, table) if table else job_table_merge(spark, data_dir)


def hourly_core_usage(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Jobs, core-seconds and peak cores per queue and clock hour (UTC)."""
    return queues.hourly_core_usage(_jobs(spark, data_dir, table))


def queue_wait_report(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Median and 90th percentile of the seconds that jobs waited in each queue."""
    waits = _jobs(spark, data_dir, table).select("queue", (F.col("start_ts") - F.col("submit_ts")).alias("wait"))
    return queues.exact_percentiles(waits, "queue", "wait", (50, 90)).select(
        "queue", F.col("n").alias("jobs"), F.col("p50").alias("median_wait"), F.col("p90").alias("p90_wait"))


def idle_core_report(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Core time that groups and applications reserve and leave idle, with median and 90th percentile of busy shares."""
    return job_reports.idle_cores(_jobs(spark, data_dir, table))


def failing_hosts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Failed jobs per host next to the number expected from the applications that ran there."""
    return job_reports.failing_hosts(_jobs(spark, data_dir, table))


def module_adoption(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Research groups that use, take up and drop each software module per month."""
    return job_reports.module_adoption(_jobs(spark, data_dir, table))


# -------------------------------------------- expected-result SQL (DuckDB) ---

CURRENT_JOBS_SQL = f"""
SELECT * FROM ({DECODED_JOB_TABLE_SQL}) WHERE jobid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY jobid ORDER BY source_file DESC, rec_no DESC) = 1
"""

HOURLY_CORE_USAGE_SQL = f"""
WITH j AS (SELECT queue, nproc, start_ts AS a, end_ts AS b FROM ({CURRENT_JOBS_SQL}) WHERE nproc >= 1 AND end_ts > start_ts),
     h AS (SELECT *, unnest(range(a - a % 3600, b, 3600)) AS hour_ts FROM j),
     piece AS (SELECT queue, hour_ts, nproc, greatest(a, hour_ts) AS a, least(b, hour_ts + 3600) AS b FROM h),
     step AS (SELECT queue, hour_ts, ts, sum(d) AS d
              FROM (SELECT queue, hour_ts, a AS ts, nproc AS d FROM piece UNION ALL SELECT queue, hour_ts, b, -nproc FROM piece)
              GROUP BY queue, hour_ts, ts),
     level AS (SELECT queue, hour_ts, sum(d) OVER (PARTITION BY queue, hour_ts ORDER BY ts) AS used FROM step),
     peak AS (SELECT queue, hour_ts, max(used) AS used FROM level GROUP BY queue, hour_ts),
     total AS (SELECT queue, hour_ts, count(*) AS jobs, sum(nproc * (b - a)) AS core_seconds FROM piece GROUP BY queue, hour_ts)
SELECT t.queue, t.hour_ts, t.jobs, CAST(t.core_seconds AS BIGINT) AS core_seconds, CAST(p.used AS BIGINT) AS peak_cores
FROM total t JOIN peak p ON t.queue IS NOT DISTINCT FROM p.queue AND t.hour_ts = p.hour_ts
"""

QUEUE_WAITS_SQL = f"""
WITH w AS (SELECT queue, start_ts - submit_ts AS wait FROM ({CURRENT_JOBS_SQL}) WHERE start_ts - submit_ts IS NOT NULL),
     r AS (SELECT queue, wait, row_number() OVER (PARTITION BY queue ORDER BY wait) AS place, count(*) OVER (PARTITION BY queue) AS n FROM w)
SELECT queue, n AS jobs, min(wait) FILTER (place * 2 >= n) AS median_wait, min(wait) FILTER (place * 10 >= n * 9) AS p90_wait
FROM r GROUP BY queue, n
"""

IDLE_CORES_SQL = f"""
WITH j AS (SELECT groupname, sw_app, CAST(nproc AS BIGINT) * walltime AS reserved, cput FROM ({CURRENT_JOBS_SQL})
           WHERE nproc >= 1 AND walltime >= 1 AND cput >= 0),
     r AS (SELECT *, cput / reserved AS busy, count(*) OVER same AS n, row_number() OVER (PARTITION BY groupname, sw_app ORDER BY cput / reserved) AS place
           FROM j WINDOW same AS (PARTITION BY groupname, sw_app))
SELECT groupname, sw_app, n AS jobs, CAST(sum(reserved) AS BIGINT) AS reserved_core_seconds,
       CAST(sum(greatest(reserved - cput, 0)) AS BIGINT) AS idle_core_seconds,
       min(busy) FILTER (place * 2 >= n) AS median_busy, min(busy) FILTER (place * 10 >= n * 9) AS p90_busy
FROM r GROUP BY groupname, sw_app, n
"""

FAILING_HOSTS_SQL = f"""
WITH u AS (SELECT unnest(list_distinct(hostlist_array)) AS host, sw_app, CAST(trim(exit_status, {WHITESPACE_SQL}) <> '0' AS BIGINT) AS failed
           FROM ({CURRENT_JOBS_SQL}) WHERE trim(exit_status, {WHITESPACE_SQL}) <> ''),
     e AS (SELECT host, failed, avg(failed) OVER (PARTITION BY sw_app) AS rate FROM u)
SELECT host, count(*) AS jobs, CAST(sum(failed) AS BIGINT) AS failed, sum(rate) AS expected FROM e GROUP BY host
"""

MODULE_ADOPTION_SQL = f"""
WITH j AS (SELECT groupname, module_array, date_trunc('month', try_cast(submit_date AS DATE)) AS month FROM ({CURRENT_JOBS_SQL})
           WHERE groupname IS NOT NULL AND regexp_full_match(submit_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(submit_date AS DATE) IS NOT NULL),
     u AS (SELECT DISTINCT groupname, month, unnest(module_array) AS module FROM j),
     m AS (SELECT module, month FROM u UNION SELECT module, month + INTERVAL 1 MONTH FROM u WHERE month < (SELECT max(month) FROM j)),
     seen AS (SELECT m.module, m.month, u.groupname, bool_or(u.month = m.month) AS now, bool_or(u.month < m.month) AS before
              FROM m JOIN u ON u.module = m.module AND u.month IN (m.month, m.month - INTERVAL 1 MONTH) GROUP BY ALL)
SELECT module, strftime(month, '%Y-%m') AS month, count(*) FILTER (now) AS groups,
       count(*) FILTER (now AND NOT before) AS joined, count(*) FILTER (NOT now) AS dropped
FROM seen GROUP BY module, month
"""

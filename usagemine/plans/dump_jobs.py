"""Jobs over SQL dumps of a job table (``dump_lines`` and its ``dump_schema`` listing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemine.config import work_dir
from usagemine.functions.jobtext import trim_ws
from usagemine.operators import usage
from usagemine.sources import sql_dump
from usagemine.sources.tables import read_table

DUMP_LINES = "dump_lines"
DUMP_LISTING = "dump_schema"


def dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump line parsed into the columns named by the listing."""
    names = sql_dump.listing_column_names(read_table(spark, data_dir, DUMP_LISTING))
    return sql_dump.scan_sql_dump(read_table(spark, data_dir, DUMP_LINES), sql_dump.dump_schema(names))


def scan_sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines as string columns, one row per line, with file and line number."""
    return dump_rows(spark, data_dir)


def scan_delimited_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dump line split at every comma into one list-valued cell."""
    return sql_dump.scan_delimited_text(read_table(spark, data_dir, DUMP_LINES))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump rows that kept their marker column."""
    return sql_dump.drop_incomplete(dump_rows(spark, data_dir))


def count_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total dump rows and the number that lost their marker column."""
    return sql_dump.count_incomplete(dump_rows(spark, data_dir))


def sql_dump_load(spark: SparkSession, data_dir: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Load the dump and return its complete rows.

    The total and the number of dropped rows are written to ``<out>/row_counts`` (a fresh
    work folder by default).
    """
    rows = dump_rows(spark, data_dir)
    sql_dump.count_incomplete(rows).write.mode(mode).parquet(f"{out or work_dir(spark, 'sql_dump_load')}/row_counts")
    return sql_dump.drop_incomplete(rows)


def dump_user_queue_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU time per user and queue from the complete rows of the job-table dump.

    The dump holds every column as text; ``cput`` counts when its trimmed text
    is a whole number, as in the accounting exports.  ``size`` counts rows,
    repeated dump lines included.
    """
    rows = sql_dump.drop_incomplete(dump_rows(spark, data_dir))
    text = trim_ws(F.col("cput"))
    measured = rows.withColumn("cput", F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint")))
    return usage.usage_by_keys(measured, ["username", "queue"], ["cput"])


# -------------------------------------------- expected-result SQL (DuckDB) ---

COMMA_SPLIT_DUMP_LINES_SQL = """
SELECT source_file, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM dump_lines
"""

# Columns of the dumped job table, in the order its listing gives them.
DUMP_COLUMNS = ["jobid", "system", "username", "groupname", "queue", "jobname", "nproc", "nodect", "pmem_req",
                "walltime_req", "submit_ts", "start_ts", "end_ts", "cput", "exit_status"]


def _dump_field(position: int, name: str) -> str:
    raw = f"f[{position}]"
    quoted = f"(length({raw}) >= 2 AND starts_with({raw}, '''') AND ends_with({raw}, ''''))"
    unquoted = f"regexp_replace(substr({raw}, 2, length({raw}) - 2), '\\\\(.)', '\\1', 'g')"
    value = f"CASE WHEN {quoted} THEN {unquoted} WHEN {raw} = '' THEN NULL ELSE {raw} END"
    return f"CASE WHEN ({value}) = 'NULL' THEN NULL ELSE {value} END AS {name}"


# Each field is a comma followed by a quoted value (backslash escapes) or plain text.
DUMP_ROWS_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(_dump_field(i, n) for i, n in enumerate(DUMP_COLUMNS, start=1))
    + " FROM (SELECT source_file, line_no, "
      "regexp_extract_all(',' || line, ',(''(?:[^''\\\\]|\\\\.)*''|[^,]*)', 1) AS f FROM dump_lines)"
)

COMPLETE_DUMP_ROWS_SQL = f"SELECT * FROM ({DUMP_ROWS_SQL}) WHERE pmem_req IS NOT NULL"

DUMP_INCOMPLETE_COUNTS_SQL = (
    f"SELECT count(*) AS total_rows, count(*) FILTER (WHERE pmem_req IS NULL) AS incomplete_rows FROM ({DUMP_ROWS_SQL})")

DUMP_USER_QUEUE_USAGE_SQL = f"""
WITH r AS (SELECT username, queue, trim(cput, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS t
           FROM ({COMPLETE_DUMP_ROWS_SQL}))
SELECT username, queue,
       CAST(sum(CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END) AS BIGINT) AS sum_cput,
       count(*) AS size
FROM r GROUP BY username, queue
"""

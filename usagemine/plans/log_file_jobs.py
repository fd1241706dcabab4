"""Jobs that start from raw execution-log lines (the ``launch_lines`` table).

Lines are parsed with the fixed launch schema; malformed lines are kept as
corrupt records (and can be quarantined), blank lines are skipped.  The three
end-to-end jobs then ask the classic questions of the log: what goes together
(rules and a PMML model), how one attribute spreads over another (a matrix
written as TSV) and what runs after what (sequential patterns).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from usagemine.config import work_dir
from usagemine.operators import baskets as B
from usagemine.operators import filters, profile, rules, sequences, usage
from usagemine.plans.pattern_sql import patterns_up_to_sql
from usagemine.plans.rule_sql import rules_sql
from usagemine.sinks import files as sinks
from usagemine.sources import launch_logs
from usagemine.sources.schemas import LAUNCH_COLUMNS, LAUNCH_SCHEMA
from usagemine.sources.tables import read_table

log = logging.getLogger(__name__)

LAUNCH_LINES = "launch_lines"


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank log line as a launch row or a corrupt record."""
    return launch_logs.parse_launch_lines(read_table(spark, data_dir, LAUNCH_LINES))


def log_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well-formed launches of the raw log lines."""
    return launch_logs.parsed_launches(parsed_lines(spark, data_dir))


def scan_json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed log lines (corrupt records kept), registered as the ``Logs`` view."""
    return launch_logs.register_logs(parsed_lines(spark, data_dir))


def json_line_rejects(spark: SparkSession, data_dir: str, out: str | None = None,
                      mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Lines that are not one JSON object, written to a quarantine folder and read back."""
    path = out or f"{work_dir(spark, 'quarantine')}/launch_lines"
    launch_logs.json_line_rejects(parsed_lines(spark, data_dir)).write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def exec_log_rules_job(spark: SparkSession, data_dir: str, key: str = "exec_path",
                       items=("exec_path", "field_of_science"), more_than: int = 2,
                       min_support: float = 1.0, min_confidence: float = 1.0, out: str | None = None,
                       mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Raw log lines to rules among executables and fields of science, plus a PMML model.

    The known-executable launches are profiled (row count and columns, written
    next to the model) before baskets are built, one per ``key`` label.
    """
    base = out or work_dir(spark, "exec_log_rules")
    known = filters.filter_known_executables(log_launches(spark, data_dir))
    profile.table_profile(known).write.mode(mode).parquet(f"{base}/profile")
    baskets = B.filter_baskets_by_size(B.build_baskets(known, key, list(items)), more_than)
    result = rules.mine_rules(baskets, min_support, min_confidence)
    sinks.export_rules_pmml(result, f"{base}/rules.pmml", mode)
    return result.rules


def exec_log_matrix_job(spark: SparkSession, data_dir: str, row: str = "exec_path", col: str = "exec_path",
                        out: str | None = None, mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Raw log lines to a dense count matrix of two attributes, also written as TSV."""
    known = filters.filter_known_executables(log_launches(spark, data_dir))
    matrix = usage.distribution_matrix(known, row, col)
    sinks.export_matrix_tsv(matrix, out or work_dir(spark, "exec_log_matrix"), mode)
    return matrix


def exec_log_sequence_job(spark: SparkSession, data_dir: str, min_support: float = 0.01, max_len: int = 5) -> DataFrame:
    """Raw log lines to frequent orders of executables shared by many users."""
    known = filters.filter_known_executables(log_launches(spark, data_dir))
    return sequences.mine_sequences(known, "user", ("date", "start_time"), "exec_path", min_support, max_len)


# -------------------------------------------- expected-result SQL (DuckDB) ---

NON_OBJECT_LOG_LINES_SQL = """
SELECT source_file, line_no, line FROM launch_lines
WHERE trim(line, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) <> ''
  AND NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
"""

_DUCKDB_TYPES = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE"}


def _json_structure(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StructType):
        return "{" + ", ".join(f'"{f.name}": {_json_structure(f.dataType)}' for f in dtype.fields) + "}"
    if isinstance(dtype, T.ArrayType):
        return "[" + _json_structure(dtype.elementType) + "]"
    return f'"{_DUCKDB_TYPES[dtype.simpleString()]}"'


_OBJECT_LINE = "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"
_PARSED = (f"CASE WHEN {_OBJECT_LINE} THEN json_transform(line, '{_json_structure(LAUNCH_SCHEMA)}') END")

PARSED_LOG_LINES_SQL = f"""
WITH p AS (SELECT source_file, line_no, line, {_OBJECT_LINE} AS ok, {_PARSED} AS j FROM launch_lines
           WHERE trim(line, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) <> '')
SELECT source_file, line_no, CASE WHEN ok THEN NULL ELSE line END AS _corrupt_record,
       {", ".join(f"j.{c} AS {c}" for c in LAUNCH_COLUMNS)}
FROM p
"""

LOG_LAUNCH_ROWS_SQL = f"SELECT * EXCLUDE (_corrupt_record) FROM ({PARSED_LOG_LINES_SQL}) WHERE _corrupt_record IS NULL"

EXEC_LOG_DIAGONAL_MATRIX_SQL = f"""
WITH k AS (SELECT coalesce(exec_path, 'null') AS r, coalesce(exec_path, 'null') AS c FROM ({LOG_LAUNCH_ROWS_SQL})
           WHERE exec_path IS NOT NULL AND length(exec_path) < 20),
     cnt AS (SELECT r, c, count(*) AS n FROM k GROUP BY r, c)
SELECT rl.r AS row_label, cl.c AS col_label, coalesce(cnt.n, 0) AS n
FROM (SELECT DISTINCT r FROM k) rl CROSS JOIN (SELECT DISTINCT c FROM k) cl
LEFT JOIN cnt ON cnt.r = rl.r AND cnt.c = cl.c
"""

LOG_EXECUTABLE_PATTERNS_SQL = patterns_up_to_sql(f"""
WITH e AS (SELECT "user" AS k, exec_path AS item, date, start_time FROM ({LOG_LAUNCH_ROWS_SQL})
           WHERE exec_path IS NOT NULL AND length(exec_path) < 20 AND "user" IS NOT NULL AND date IS NOT NULL),
     w AS (SELECT *, lag(lower(item)) OVER (PARTITION BY k ORDER BY date, start_time, item) AS prev,
                  row_number() OVER (PARTITION BY k ORDER BY date, start_time, item) AS pos FROM e),
     c AS (SELECT k, pos, item FROM w WHERE prev IS NULL OR prev <> lower(item))
""", 0.01, 5)

_KNOWN_LOG_ROWS = f"SELECT * FROM ({LOG_LAUNCH_ROWS_SQL}) WHERE exec_path IS NOT NULL AND length(exec_path) < 20"


def exec_log_rules_sql(min_support: float, min_confidence: float) -> str:
    """Rules of :func:`exec_log_rules_job` at other thresholds."""
    return rules_sql(
        f"SELECT exec_path AS b, exec_path AS item FROM ({_KNOWN_LOG_ROWS}) "
        f"UNION ALL SELECT exec_path, coalesce(field_of_science, 'null') FROM ({_KNOWN_LOG_ROWS})", 2, min_support, min_confidence)


EXEC_LOG_RULES_SQL = exec_log_rules_sql(1.0, 1.0)

"""Readers and decoders for execution logs, job accounting exports and SQL dumps."""

from usagemine.sources.envelopes import (
    decode_envelopes,
    decode_job_records,
    envelope_rejects,
    job_record_rejects,
    records_of,
    scan_job_envelopes,
    unnest_envelopes,
)
from usagemine.sources.launch_logs import (
    LOGS_VIEW,
    json_line_rejects,
    parse_launch_lines,
    parsed_launches,
    read_log_files,
    register_logs,
    scan_json_logs,
)
from usagemine.sources.schemas import JOB_FIELD_NAMES, LAUNCH_COLUMNS, LAUNCH_SCHEMA
from usagemine.sources.sql_dump import (
    count_incomplete,
    drop_incomplete,
    dump_schema,
    listing_column_names,
    read_sql_dump,
    scan_delimited_text,
    scan_sql_dump,
)
from usagemine.sources.tables import read_table, scan_parquet, table_path

__all__ = [
    "JOB_FIELD_NAMES",
    "LAUNCH_COLUMNS",
    "LAUNCH_SCHEMA",
    "LOGS_VIEW",
    "count_incomplete",
    "decode_envelopes",
    "decode_job_records",
    "drop_incomplete",
    "dump_schema",
    "envelope_rejects",
    "job_record_rejects",
    "json_line_rejects",
    "listing_column_names",
    "parse_launch_lines",
    "parsed_launches",
    "read_log_files",
    "read_sql_dump",
    "read_table",
    "records_of",
    "register_logs",
    "scan_delimited_text",
    "scan_job_envelopes",
    "scan_json_logs",
    "scan_parquet",
    "scan_sql_dump",
    "table_path",
    "unnest_envelopes",
]

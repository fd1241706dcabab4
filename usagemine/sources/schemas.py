"""Fixed schemas of the two log formats.

Fixing the schema up front avoids a schema-inference pass over the whole input
and keeps types stable from one day's files to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

# How JSON text is read: only what the JSON standard allows.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

LINK_TYPE = T.ArrayType(T.StructType([
    T.StructField("module", T.StringType()),
    T.StructField("path", T.StringType()),
]))

# Execution log: one record per program launch, columns in the log's own order.
LAUNCH_SCHEMA = T.StructType([
    T.StructField("allocation", T.StringType()),
    T.StructField("build_date", T.StringType()),
    T.StructField("build_user", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("exec_path", T.StringType()),
    T.StructField("field_of_science", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("linkA", LINK_TYPE),
    T.StructField("link_program", T.StringType()),
    T.StructField("module_name", T.StringType()),
    T.StructField("num_cores", T.LongType()),
    T.StructField("num_nodes", T.LongType()),
    T.StructField("num_threads", T.LongType()),
    T.StructField("run_time", T.DoubleType()),
    T.StructField("start_time", T.DoubleType()),
    T.StructField("user", T.StringType()),
])

LAUNCH_COLUMNS = [f.name for f in LAUNCH_SCHEMA.fields]

# Job accounting record: the 20 positional fields of an export record, in order,
# with the type each decodes to.
JOB_FIELDS: list[tuple[str, T.DataType]] = [
    ("jobid", T.StringType()),
    ("groupname", T.StringType()),
    ("nproc", T.IntegerType()),
    ("nodes", T.StringType()),
    ("queue", T.StringType()),
    ("submit_ts", T.LongType()),
    ("submit_date", T.StringType()),
    ("start_ts", T.LongType()),
    ("start_date", T.StringType()),
    ("end_ts", T.LongType()),
    ("end_date", T.StringType()),
    ("cput", T.LongType()),
    ("walltime", T.LongType()),
    ("mem_kb", T.LongType()),
    ("vmem_kb", T.LongType()),
    ("software", T.StringType()),
    ("hostlist", T.StringType()),
    ("exit_status", T.StringType()),
    ("script", T.StringType()),
    ("sw_app", T.StringType()),
]

JOB_FIELD_NAMES = [name for name, _ in JOB_FIELDS]
JOB_DATE_FIELDS = ("submit_date", "start_date", "end_date")
# Fields whose absence makes a record unusable for reports, besides bad numbers.
JOB_REQUIRED_FIELDS = ("submit_date", "end_date", "hostlist", "script")

# Column order of the decoded job table.
JOB_TABLE_COLUMNS = ["source_file", "rec_no", *JOB_FIELD_NAMES, "hostlist_array", "module_array"]

ENVELOPE_SCHEMA = T.StructType([T.StructField("records", T.ArrayType(T.ArrayType(T.StringType())))])

"""Batch-job accounting exports: JSON envelopes of positional string records.

An export file is one JSON object whose ``records`` member is a list of records,
each a list of 20 strings in a fixed order.  The pipeline is

1. :func:`scan_job_envelopes` unnests every record into its own row and spreads
   the rows over many tasks (one export file is read by one task);
2. :func:`decode_job_records` turns the strings into the typed job table with
   one ``select`` of built-in expressions: a bad field nulls only itself;
3. :func:`job_record_rejects` names the first bad field of every record with a
   problem, and :func:`envelope_rejects` lists export files that do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagemine.functions.jobtext import host_names, module_tokens, trim_ws
from usagemine.functions.strict_json import one_json_object
from usagemine.sources.schemas import (
    ENVELOPE_SCHEMA,
    JOB_DATE_FIELDS,
    JOB_FIELDS,
    JOB_REQUIRED_FIELDS,
)

_NUMBER = r"^-?[0-9]+$"


REJECT_REASON = "body is not a JSON object with a records list"


def unnest_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse every export body once: ``(source_file, bad_body, rec_no, fields)``.

    A body that does not parse gives one row with ``bad_body`` true and no
    record; an empty list gives one row with a null ``rec_no``; every record
    gives one row.  The parse sits in its own projection (it is referenced twice
    and too costly for Catalyst to copy), and the explode is an outer one so no
    filter below it repeats the parse.
    """
    parsed = envelopes.select("source_file", one_json_object(F.col("body"), ENVELOPE_SCHEMA).alias("_j"))
    bad = F.col("_j.records").isNull()
    return parsed.select("source_file", bad.alias("bad_body"),
                         F.posexplode_outer("_j.records").alias("rec_no", "fields"))


def envelope_rejects(envelopes: DataFrame, unnested: DataFrame | None = None) -> DataFrame:
    """Export files whose body is not a valid JSON envelope: ``(source_file, reason)``."""
    rows = unnested if unnested is not None else unnest_envelopes(envelopes)
    return rows.where(F.col("bad_body")).select("source_file", F.lit(REJECT_REASON).alias("reason"))


def records_of(unnested: DataFrame) -> DataFrame:
    """The records of :func:`unnest_envelopes`, in the tasks that read their files."""
    return (unnested.where(F.col("rec_no").isNotNull())
            .select("source_file", F.col("rec_no").cast("int").alias("rec_no"), "fields"))


def scan_job_envelopes(envelopes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per record: ``(source_file, rec_no, fields)``.

    ``envelopes`` has ``source_file`` and ``body`` (the file's text).  Bodies that
    are not valid JSON give no rows (see :func:`envelope_rejects`).  Records are
    not deduplicated.  After the unnest the rows are hash-partitioned on
    ``(source_file, rec_no)`` so that decoding large export files is spread over
    many tasks instead of one task per file.
    """
    records = records_of(unnest_envelopes(envelopes))
    if num_partitions is None:
        return records.repartition("source_file", "rec_no")
    return records.repartition(num_partitions, "source_file", "rec_no")


def _field_text(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _decoded_field(i: int, name: str, dtype: T.DataType) -> Column:
    text = _field_text(i)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        t = trim_ws(text)
        return F.when(t.rlike(_NUMBER), t.try_cast(dtype)).alias(name)
    if name in JOB_DATE_FIELDS:
        return trim_ws(text).alias(name)
    return text.alias(name)


def decode_job_records(records: DataFrame, *carried: Column | str) -> DataFrame:
    """Typed job table from ``(source_file, rec_no, fields)`` records.

    Fields by position: jobid, groupname, nproc, nodes, queue, submit_ts,
    submit_date, start_ts, start_date, end_ts, end_date, cput, walltime, mem_kb,
    vmem_kb, software, hostlist, exit_status, script, sw_app.  Missing positions
    are null and extra ones are ignored.  Numbers are kept when the trimmed text
    is an optional minus sign and digits within range; the three dates are
    trimmed.  ``hostlist_array`` holds the host names of ``hostlist`` and
    ``module_array`` the modules the ``script`` loads.  ``carried`` columns of the records
    follow behind the record's number.
    """
    decoded = records.select(
        "source_file", "rec_no", *carried,
        *[_decoded_field(i, name, dtype) for i, (name, dtype) in enumerate(JOB_FIELDS)],
    )
    return decoded.select(
        "*",
        host_names(F.col("hostlist")).alias("hostlist_array"),
        module_tokens(F.col("script")).alias("module_array"),
    )


def record_problem() -> list[Column]:
    """``jobid``, ``first_bad_field`` (null if there is none) and ``n_fields`` of a record's ``fields``."""
    n = F.size("fields")
    checks = []
    for i, (name, dtype) in enumerate(JOB_FIELDS):
        text = _field_text(i)
        bad = F.lit(i) >= n
        if isinstance(dtype, (T.IntegerType, T.LongType)):
            t = trim_ws(text)
            bad = bad | text.isNull() | ~t.rlike(_NUMBER) | t.try_cast(dtype).isNull()
        elif name in JOB_REQUIRED_FIELDS:
            bad = bad | text.isNull()
        checks.append(F.when(bad, F.lit(name)))
    return [_field_text(0).alias("jobid"), F.coalesce(*checks).alias("first_bad_field"), n.cast("int").alias("n_fields")]


def job_record_rejects(records: DataFrame) -> DataFrame:
    """Records that do not decode cleanly, with the first bad field of each.

    Problems are: a missing position (short record), a numeric field whose text
    is not a number in range (empty text is bad, surrounding white space is not),
    and a null submit_date, end_date, hostlist or script.  ``first_bad_field`` is
    the problem field with the lowest position; ``n_fields`` the record's length.
    """
    return records.select("source_file", "rec_no", *record_problem()).where(F.col("first_bad_field").isNotNull())


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Unnest and decode export files into the typed job table.

    Records are decoded where their file is read, so reports can sum them before
    anything is shuffled.
    """
    return decode_job_records(records_of(unnest_envelopes(envelopes)))

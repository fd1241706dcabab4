"""A saved job table that grows with every export and shows each job once.

Exports repeat jobs, sometimes with newer values, and files can arrive late or twice.
Merging only appends: each merge decodes its files and adds their records, whatever the
table holds.  Readers see, for every job, the record that its last export file holds, so
the order and number of merges make no difference and an interrupted merge can be repeated.

A table is a folder with ``records`` (all records merged so far) and ``without_jobid``
(records that name no job, for follow-up).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemine.sources.envelopes import decode_envelopes
from usagemine.sources.schemas import JOB_TABLE_COLUMNS

# A record's last export file decides, then its place in it; the rest tells copies of one merge or several apart.
_NEWEST = ("source_file", "rec_no", "merge_id", "row_id")


def merge_exports(envelopes: DataFrame, table: str) -> None:
    """Add the records of export files ``(source_file, body)`` to the saved table.

    The files are parsed once; nothing that the table holds is read or rewritten.
    Records without a job id are listed in ``<table>/without_jobid``.
    """
    merge = uuid.uuid4().hex
    (decode_envelopes(envelopes).withColumns({"merge_id": F.lit(merge), "row_id": F.monotonically_increasing_id()})
     .write.mode("append").parquet(f"{table}/records"))
    merged = envelopes.sparkSession.read.parquet(f"{table}/records").where(F.col("merge_id") == merge)
    merged.where(F.col("jobid").isNull()).select(*JOB_TABLE_COLUMNS).write.mode("append").parquet(f"{table}/without_jobid")


def current_jobs(records: DataFrame) -> DataFrame:
    """The current record of every job: the last in its last export file, whole.

    Few jobs have more than one record.  These are found from the narrow key columns, and
    only their older records are left out, so the wide rows stay where they are read unless
    the list of such jobs is too large to broadcast.
    """
    named = records.where(F.col("jobid").isNotNull())
    newest = (named.groupBy("jobid").agg(F.max(F.struct(*_NEWEST)).alias("newest"), F.count(F.lit(1)).alias("records"))
              .where(F.col("records") > 1).select(F.col("jobid").alias("repeated"), "newest"))
    current = F.col("newest").isNull() | (F.col("newest") == F.struct(*_NEWEST))
    return named.join(newest, F.col("jobid") == F.col("repeated"), "left").where(current).select(*JOB_TABLE_COLUMNS)


def read_job_table(spark: SparkSession, table: str) -> DataFrame:
    """The saved table with one row per job."""
    return current_jobs(spark.read.parquet(f"{table}/records"))

"""Structured Streaming versions of log ingest and running usage totals.

* :func:`start_launch_ingest` watches a folder of execution-log files.  Each new
  file is split into numbered lines and parsed with the fixed launch schema;
  parsed launches are appended to a launch table and malformed lines to a
  quarantine table.  Both outputs use Spark's file sink, whose commit log in the
  checkpoint makes every file count exactly once across stops and restarts.
* :func:`start_group_usage` watches a folder of job accounting export files and
  keeps usage totals per group and queue; :func:`start_field_executable_counts`
  watches a folder of launch rows and keeps launch counts per field of science
  and executable.  Both are stateful aggregations (state kept in the
  checkpoint, no watermark, so nothing is dropped for arriving late) in update
  mode: every micro-batch appends the rows whose totals changed, tagged with the
  batch id, and :func:`current_totals` reads the latest row of each key.  A
  replayed batch writes the same rows again under the same batch id, so
  restarts never double count.  :func:`compact_totals` folds the change rows
  into a snapshot so that reads stay cheap as the stream runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from usagemine.functions.labels import column_label
from usagemine.operators.filters import filter_known_executables
from usagemine.operators.usage import USAGE_MEASURES
from usagemine.sources import envelopes as env
from usagemine.sources.launch_logs import json_line_rejects, parse_launch_lines, parsed_launches, relative_path, split_file_lines
from usagemine.sources.schemas import LAUNCH_SCHEMA


def _file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing)
    return files.select(relative_path(F.col("_metadata.file_path"), landing).alias("source_file"), "value")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_launch_ingest(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 minute",
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the two ingest streams (launch table and quarantine); returns both queries.

    With ``available_now`` the streams process every file present and stop;
    otherwise they poll the folder every ``interval``.
    """
    lines = split_file_lines(_file_stream(spark, landing, max_files_per_trigger))
    parsed = parse_launch_lines(lines)
    good = parsed_launches(parsed)
    bad = json_line_rejects(parsed)
    queries = []
    for name, frame, path in (("launches", good, table), ("quarantine", bad, quarantine)):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", f"{checkpoint}/{name}"))
        queries.append(_trigger(writer, available_now, interval).start())
    return queries


def _start_totals(frame: DataFrame, out: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("errorifexists").parquet(f"{out}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"))
        # written last: a batch listed here has all its change rows
        (batch.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias("finished"))
         .write.mode("append").parquet(f"{out}/finished"))

    writer = (frame.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def _latest(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col("batch_id").desc())
    return frame.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _snapshots(spark: SparkSession, out: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", f"{out}/snapshot").parquet(f"{out}/snapshot/upto=*/attempt=*")
    except AnalysisException:
        return None


def _totals(spark: SparkSession, out: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    changes = spark.read.option("basePath", out).parquet(f"{out}/batch_id=*/attempt=*").drop("attempt")
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= F.lit(upto))
    snaps = _snapshots(spark, out)
    if snaps is not None:
        prior = snaps.agg(F.max("upto")).first()[0]
        base = (snaps.where(F.col("upto") == prior).drop("attempt", "upto")
                .withColumn("batch_id", F.lit(prior).cast("bigint")))
        changes = changes.where(F.col("batch_id") > F.lit(prior)).unionByName(base.select(*changes.columns))
    return _latest(changes, keys).drop("batch_id")


def current_totals(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """Latest totals per key from what a totals stream has written.

    Reads the newest snapshot written by :func:`compact_totals` (if any) and only
    the change rows of later batches (older batch folders are pruned by the
    ``batch_id`` partition filter), then keeps the latest row of each key.  Keys
    compare null-safely (a null key is one group).  Rows of the same batch
    written by two attempts are equal, so either one may be taken.
    """
    return _totals(spark, out, keys)


def compact_totals(spark: SparkSession, out: str, keys: Sequence[str]) -> int:
    """Write the totals as of the latest finished batch as a snapshot; returns that batch id.

    Nothing is deleted: later reads start from the snapshot and skip the
    folders of the batches it covers.  Safe to run while the stream runs, since
    only batches whose rows are all written are folded in.
    """
    upto = int(spark.read.parquet(f"{out}/finished").agg(F.max("finished")).first()[0])
    _totals(spark, out, keys, upto).write.mode("errorifexists").parquet(
        f"{out}/snapshot/upto={upto}/attempt={uuid.uuid4().hex}")
    return upto


def start_group_usage(spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True,
                      interval: str = "1 minute", max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Running CPU, wall-time and memory totals per group and queue from export files.

    Files that are not valid JSON add nothing to the totals; a second stream lists them
    in ``<out>/rejected_files``.  Returns both queries.
    """
    files = _file_stream(spark, landing, max_files_per_trigger).withColumnRenamed("value", "body")
    rejects = (env.envelope_rejects(files).writeStream.format("parquet").outputMode("append")
               .option("path", f"{out}/rejected_files").option("checkpointLocation", f"{checkpoint}/rejects"))
    jobs = env.decode_envelopes(files)
    totals = (jobs.groupBy("groupname", "queue")
              .agg(*[F.sum(m).alias(f"sum_{m}") for m in USAGE_MEASURES], F.count(F.lit(1)).alias("size")))
    return [_start_totals(totals, out, f"{checkpoint}/totals", available_now, interval), _trigger(rejects, available_now, interval).start()]


def start_field_executable_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                  available_now: bool = True, interval: str = "1 minute",
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running launch counts per (field of science, executable) label pair from launch files."""
    reader = spark.readStream.schema(LAUNCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    launches = reader.parquet(landing)
    known = filter_known_executables(launches)
    counts = (known.select(column_label(known, "field_of_science").alias("row_label"),
                           column_label(known, "exec_path").alias("col_label"))
              .groupBy("row_label", "col_label").agg(F.count(F.lit(1)).alias("n")))
    return _start_totals(counts, out, checkpoint, available_now, interval)

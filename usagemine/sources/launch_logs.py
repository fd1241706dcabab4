"""Execution logs: JSON-lines files with one program launch per line.

Raw log lines are parsed with the fixed launch schema.  A line that is not exactly one JSON object (cut off
mid-record, comment text, an array or a bare value) becomes a corrupt-record
row: ``_corrupt_record`` holds its text and all launch columns are null.  Lines
holding only white space are skipped.  Parsing is a per-row expression, so it is
spread over as many tasks as the input has splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from usagemine.config import staged, work_dir
from usagemine.functions.jobtext import WHITESPACE
from usagemine.functions.strict_json import one_json_object
from usagemine.sources.schemas import CORRUPT_COLUMN, LAUNCH_COLUMNS, LAUNCH_SCHEMA

LOGS_VIEW = "Logs"

# Scalars are read as text and cast one by one, so a bad value nulls only itself.
_PARSE_SCHEMA = T.StructType([f if isinstance(f.dataType, T.ArrayType) else T.StructField(f.name, T.StringType())
                              for f in LAUNCH_SCHEMA.fields])


def is_blank(line: Column) -> Column:
    """True for lines holding nothing but white space."""
    return F.btrim(line, F.lit(WHITESPACE)) == F.lit("")


def parse_launch_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse raw log lines into launch rows, keeping malformed lines as corrupt records.

    Every column of ``lines`` other than ``line_col`` is carried through (file
    name and line number, typically).  The result has those columns, then
    ``_corrupt_record``, then the 17 launch columns.  A value that does not fit its
    column is null; a whole number may be written with a fraction of zero.
    """
    carried = [c for c in lines.columns if c != line_col]
    line = F.col(line_col)
    rows = lines.where(~is_blank(line)).select(*carried, line.alias("_line"), one_json_object(line, _PARSE_SCHEMA).alias("_j"))
    return rows.select(
        *carried,
        F.when(F.col("_j").isNull(), F.col("_line")).alias(CORRUPT_COLUMN),
        *[_typed(F.col("_j").getField(f.name), f.dataType).alias(f.name) for f in LAUNCH_SCHEMA.fields],
    )


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return F.coalesce(value.try_cast(dtype), F.regexp_extract(value, r"^(-?[0-9]+)\.0+$", 1).try_cast(dtype))
    return value.try_cast(dtype) if isinstance(dtype, T.DoubleType) else value


def parsed_launches(parsed: DataFrame) -> DataFrame:
    """The well-formed rows of :func:`parse_launch_lines`, without the corrupt column."""
    return parsed.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)


def json_line_rejects(parsed: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, with their file and line number."""
    return parsed.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        "source_file", "line_no", F.col(CORRUPT_COLUMN).alias("line"))


def split_file_lines(files: DataFrame, path_col: str = "source_file", text_col: str = "value") -> DataFrame:
    """Turn whole-file text rows into ``(source_file, line_no, line)`` rows.

    Lines end at line feeds; a carriage return before one stays in the line (it
    is white space to the parser).  Line numbers start at 1.  The empty piece
    after a final line feed is not a line.
    """
    pieces = F.split(F.col(text_col), "\n")
    return (files.select(F.col(path_col).alias("source_file"), F.posexplode(pieces).alias("pos", "line"),
                         F.size(pieces).alias("_n"))
            .where(~((F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")))
            .select("source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def read_log_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Read log files under ``path`` as ``(source_file, line_no, line)`` rows.

    Files are read line by line (only a line feed ends a line, so a carriage
    return stays in its line), which Spark splits into blocks over many tasks.
    Each row carries its file and block start; a line's number is its row number
    within the block (a window over one block) plus the number of lines in the
    file's earlier blocks, taken from a table with one row per block.
    ``source_file`` is the path relative to ``root`` when given.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line")))
    in_block = F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_seq"))
    numbered = lines.withColumn("_n", in_block)
    blocks = numbered.groupBy("_file", "_block").agg(F.max("_n").alias("_count"))
    offsets = blocks.select("_file", "_block", (F.sum("_count").over(Window.partitionBy("_file").orderBy("_block"))
                                                - F.col("_count")).alias("_offset"))
    out = numbered.join(offsets, ["_file", "_block"]).select(
        F.col("_file").alias("source_file"), (F.col("_offset") + F.col("_n")).cast("bigint").alias("line_no"), "line")
    if root is not None:
        out = out.withColumn("source_file", relative_path(F.col("source_file"), root))
    return out


def relative_path(full: Column, root: str) -> Column:
    """``full`` (a file URI) with everything up to and including the folder ``root`` removed."""
    path = root.split(":", 1)[1] if root.startswith("file:") else root
    marker = path.rstrip("/") + "/"
    return F.substring_index(full, marker, -1)


def scan_json_logs(spark: SparkSession, path: str, infer_schema: bool = False,
                   view: str | None = LOGS_VIEW) -> DataFrame:
    """Read execution-log JSON files into a DataFrame and register it as a view.

    Lines are parsed as strictly as those of :func:`parse_launch_lines`: one that is not
    exactly one JSON object keeps its text in ``_corrupt_record``.  With ``infer_schema`` Spark
    infers the columns from the lines that are, which are written to a work folder for that;
    ``_corrupt_record`` comes first if any line is malformed, then the columns by name.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    if not infer_schema:
        df = parse_launch_lines(lines)
    else:
        whole = one_json_object(F.col("line"), T.StructType([T.StructField("_any", T.StringType())])).isNotNull()
        judged = staged(lines.where(~is_blank(F.col("line"))).select("line", whole.alias("whole")), "log_lines")
        valid = work_dir(spark, "valid_log_lines")
        judged.where("whole").select("line").write.text(valid)
        df = spark.read.json(valid)
        bad = judged.where("not whole").select(F.col("line").alias(CORRUPT_COLUMN))
        if not bad.isEmpty():
            df = bad.unionByName(df, allowMissingColumns=True)
    if view:
        df.createOrReplaceTempView(view)
    return df


def register_logs(df: DataFrame, view: str = LOGS_VIEW) -> DataFrame:
    """Register ``df`` under the log view name used by caller-supplied SQL."""
    df.createOrReplaceTempView(view)
    return df

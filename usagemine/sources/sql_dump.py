"""SQL dumps of a job table: headerless comma-separated text plus a column listing.

The column names come from a ``desc`` listing of the dumped table (a small,
fixed-size text), turned into the reader's schema; every column is a string.
The dump lines themselves are parsed by Spark's CSV parser with ``'`` quotes,
backslash escapes and ``NULL`` as null, one line per row, so parsing scales
with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options of the dump's text format.
DUMP_CSV_OPTIONS = {
    "sep": ",",
    "quote": "'",
    "escape": "\\",
    "nullValue": "NULL",
    "mode": "PERMISSIVE",
}

# Column that marks a complete dump row: short rows lose it first.
DUMP_MARKER_COLUMNS = ("pmem_req",)


def listing_column_names(listing: DataFrame) -> list[str]:
    """Column names from a ``desc`` listing table ``(line_no, line)``.

    Names are the first cell of every line starting with ``|``, except the header
    row whose first cell is ``Field``, in line order.  The listing has one line
    per column of the dumped table, so fetching the names is cheap.
    """
    first_cell = F.btrim(F.split(F.col("line"), "[|]").getItem(1))
    rows = (listing.where(F.col("line").startswith("|"))
            .select("line_no", first_cell.alias("name"))
            .where(F.col("name") != "Field")
            .orderBy("line_no")
            .collect())
    return [r["name"] for r in rows]


def dump_schema(names: Sequence[str]) -> T.StructType:
    """All-string schema for the dump columns, used as the CSV reader's schema."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def scan_sql_dump(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Parse dump lines into string columns named by ``schema``.

    A comma inside quotes is data; ``NULL`` (quoted or not) and an unquoted empty
    field are null, while ``''`` is the empty string.  Missing trailing fields
    are null and extra fields are ignored.  Columns of ``lines`` other than
    ``line_col`` (file name, line number) are carried in front.  A backslash stands
    for the character behind it.
    """
    carried = [c for c in lines.columns if c != line_col]
    # the CSV parser resolves escaped quotes and backslashes only
    plain = F.regexp_replace(F.col(line_col), r"(?<!\\)((?:\\\\)*)\\([^'\\])", "$1$2")
    parsed = F.from_csv(plain, schema.simpleString(), DUMP_CSV_OPTIONS)
    return lines.select(*carried, parsed.alias("_r")).select(*carried, *[F.col("_r").getField(f.name).alias(f.name) for f in schema.fields])


def read_sql_dump(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read dump files from ``path`` with the column schema built from the listing."""
    return scan_sql_dump(spark.read.text(path).withColumnRenamed("value", "line").where("line != ''"), schema)


def drop_incomplete(rows: DataFrame, required: Sequence[str] = DUMP_MARKER_COLUMNS) -> DataFrame:
    """Drop rows where any ``required`` column is null (the row lost columns)."""
    return rows.dropna(how="any", subset=list(required))


def count_incomplete(rows: DataFrame, required: Sequence[str] = DUMP_MARKER_COLUMNS) -> DataFrame:
    """One row: ``total_rows`` and ``incomplete_rows`` (those :func:`drop_incomplete` drops)."""
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return rows.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(missing).alias("incomplete_rows"))


def scan_delimited_text(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line at every comma into one list-valued cell ``fields``.

    Quotes are ignored (a quote stays part of the value and a comma inside
    quotes still splits); trailing empty fields are dropped, and nothing is
    trimmed or turned into null.
    """
    carried = [c for c in lines.columns if c != line_col]
    line = F.col(line_col)
    stripped = F.regexp_replace(line, ",+$", "")
    fields = F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(F.split(stripped, ","))
    return lines.select(*carried, fields.alias("fields"))

"""Row filters and projections.

All of them are plain ``where``/``select`` steps, so Catalyst pushes what it can
into the Parquet scan (null checks and range bounds on stored columns) and
prunes every column the rest of the job does not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemine.config import KNOWN_EXEC_MAX_LEN


def filter_known_executables(df: DataFrame, column: str = "exec_path", max_len: int = KNOWN_EXEC_MAX_LEN) -> DataFrame:
    """Keep launches with a non-null executable shorter than ``max_len`` characters.

    Private builds appear under long home-directory paths, and launches without
    an executable cannot be attributed; both are left out.  Length counts
    Unicode code points; case and white space are not touched.
    """
    c = F.col(column)
    return df.where(c.isNotNull() & (F.char_length(c) < max_len))


def filter_range(df: DataFrame, column: str = "submit_date", begin=None, end=None) -> DataFrame:
    """Keep rows by a range on ``column``.

    With only ``end``: ``column < end``.  With only ``begin``: ``column > begin``.
    With both: ``begin <= column <= end``.  With neither the table is returned
    unchanged.  Text compares by code points, so ISO dates compare as dates; a
    null value never passes a bound.
    """
    c = F.col(column)
    if begin is not None and end is not None:
        return df.where(c.between(F.lit(begin), F.lit(end)))
    if end is not None:
        return df.where(c < F.lit(end))
    if begin is not None:
        return df.where(c > F.lit(begin))
    return df


def filter_before(df: DataFrame, end, column: str = "submit_date") -> DataFrame:
    """Rows with ``column < end`` (the bound excluded)."""
    return filter_range(df, column, end=end)


def filter_after(df: DataFrame, begin, column: str = "submit_date") -> DataFrame:
    """Rows with ``column > begin`` (the bound excluded)."""
    return filter_range(df, column, begin=begin)


def filter_between(df: DataFrame, begin, end, column: str = "submit_date") -> DataFrame:
    """Rows with ``begin <= column <= end`` (both bounds included)."""
    return filter_range(df, column, begin=begin, end=end)


def project_columns(df: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """Select columns by name or zero-based position in ``df``'s column order."""
    names = [df.columns[c] if isinstance(c, int) else c for c in columns]
    return df.select(*[F.col(f"`{n}`") for n in names])


def sql_over_logs(spark: SparkSession, query: str, views: dict[str, DataFrame] | None = None, args=None) -> DataFrame:
    """Run caller-supplied SQL against registered views.

    ``views`` maps view names to DataFrames to register first (for example
    ``{"Logs": launches}``); ``args`` are named parameters bound by Spark.
    """
    for name, frame in (views or {}).items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query, args=args) if args else spark.sql(query)

"""Table profiles, distinct values and counts, time order and row previews.

Nothing here collects a table: the profile is one count joined to the schema as
literals, distinct counts are aggregates, and the preview is a top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemine.functions.labels import column_label

# Time order of launches: time text, then epoch seconds, then who and what ran.
LAUNCH_TIME_ORDER = ("date", "start_time", "user", "job_id", "exec_path")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``position``, ``column_name``, ``data_type``, ``row_count``.

    ``data_type`` is Spark's simple type string; ``row_count`` counts all rows
    (repeats included) and is the same on every row.  An empty table still gives
    one row per column, with ``row_count`` 0.
    """
    cols = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)
    ])
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.inline(cols), "row_count"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct labels of ``column`` (null as ``'null'``), one row each, as ``value``."""
    return df.select(column_label(df, column).alias("value")).distinct()


def distinct_counts(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct labels of each column; null counts as one more value."""
    names = list(names or [f"n_{c}" for c in columns])
    return df.agg(*[F.count_distinct(column_label(df, c)).alias(n) for c, n in zip(columns, names)])


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None,
                           lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct label counts from mergeable HyperLogLog sketches.

    Each task builds a small sketch per column and only the sketches are merged,
    so the cost does not grow with the number of distinct values.  With
    ``lg_config_k`` 14 the relative standard error is about 0.8%, and small
    counts (hundreds) are exact because the sketch keeps them as a list of hashes.
    """
    names = list(names or [f"n_{c}" for c in columns])
    return df.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(column_label(df, c), lg_config_k)).alias(n)
        for c, n in zip(columns, names)
    ])


def sort_by_time(df: DataFrame, order: Sequence[str] = LAUNCH_TIME_ORDER) -> DataFrame:
    """All rows in ascending order of ``order`` (nulls first); a range-partitioned sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order])


def preview_rows(df: DataFrame, position: int = 15, order: Sequence[str] = LAUNCH_TIME_ORDER) -> DataFrame:
    """Non-null cells of the row at ``position`` in ``order``, one row per cell.

    Columns ``position`` (column position), ``column_name``, ``data_type`` and
    ``value`` (the cell's label).  The row is found with a top-k (``offset`` then
    ``limit``), so only ``position + 1`` rows per task reach the final merge.
    """
    row = sort_by_time(df, order).offset(position).limit(1)
    cells = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.when(F.col(f"`{f.name}`").isNotNull(), column_label(df, f.name)).alias("value"))
        for i, f in enumerate(df.schema.fields)
    ])
    return row.select(F.inline(cells)).where(F.col("value").isNotNull())

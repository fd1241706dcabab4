"""Grouped usage sums and count matrices.

Sums are ``groupBy().agg()`` with built-in aggregates, so Spark combines
partial sums inside each task before the shuffle: the shuffle carries one row
per key and task, not one per job.  Matrices are pair counts; the dense form
fills absent pairs with 0 over the discovered row and column labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagemine.config import materialize
from usagemine.functions.labels import column_label

USAGE_MEASURES = ("cput", "walltime", "mem_kb")


def _usage_aggs(measures: Sequence[str]):
    return [F.sum(m).alias(f"sum_{m}") for m in measures] + [F.count(F.lit(1)).alias("size")]


def usage_by_keys(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = USAGE_MEASURES) -> DataFrame:
    """Per distinct key combination: ``sum_<m>`` for each measure and ``size`` (row count).

    A null key forms its own group and stays null; sums ignore nulls and are
    null when every value is null.  If the first key is an array column, see
    :func:`usage_by_array_element`.
    """
    if isinstance(df.schema[keys[0]].dataType, T.ArrayType):
        return usage_by_array_element(df, keys, measures)
    return df.groupBy(*keys).agg(*_usage_aggs(measures))


def usage_by_array_element(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = USAGE_MEASURES) -> DataFrame:
    """Usage per element of the array key ``keys[0]`` (as ``elem``), then the other keys.

    Each element carries the row's full measures, and a repeated element counts
    the row again, so totals can exceed real usage; rows with a null or empty
    array drop out.  This mirrors how per-host and per-module usage is reported.
    """
    first, rest = keys[0], list(keys[1:])
    exploded = df.select(F.explode(first).alias("elem"), *rest, *measures)
    return exploded.groupBy("elem", *rest).agg(*_usage_aggs(measures))


def distribution_counts(df: DataFrame, row: str, col: str) -> DataFrame:
    """``(row_label, col_label, n)`` for every label pair that occurs; n counts rows."""
    return (df.select(column_label(df, row).alias("row_label"), column_label(df, col).alias("col_label"))
            .groupBy("row_label", "col_label").count().withColumnRenamed("count", "n"))


def distribution_matrix(df: DataFrame, row: str, col: str, col_labels: Sequence[str] | None = None) -> DataFrame:
    """Dense matrix in long form: every (row label, column label) pair with its count, 0 if absent.

    Column labels are those of the same rows, or given.  The pair counts are saved
    once; both label sets stay distributed, and their product, which is the size of
    the result, is joined to the counts.
    """
    pairs = materialize(distribution_counts(df, row, col))
    columns = pairs.select("col_label").distinct()
    if col_labels is not None:
        columns = df.sparkSession.createDataFrame([(label,) for label in col_labels], "col_label string")
    return (pairs.select("row_label").distinct().crossJoin(columns).join(pairs, ["row_label", "col_label"], "left")
            .select("row_label", "col_label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def matrix_lines(matrix: DataFrame) -> DataFrame:
    """Tab-separated text lines of a long-form dense matrix, with ``sort_key``.

    The header is ``name`` and the column labels ascending; then one line per
    row label ascending: the label and its counts in header order.  ``sort_key``
    orders the header first and then the rows.
    """
    header = (matrix.select("col_label").distinct()
              .agg(F.array_sort(F.collect_list("col_label")).alias("labels"))
              .select(F.lit(0).alias("part"), F.lit(None).cast("string").alias("sort_key"),
                      F.array_join(F.concat(F.array(F.lit("name")), F.col("labels")), "\t").alias("line")))
    body = (matrix.groupBy("row_label")
            .agg(F.array_sort(F.collect_list(F.struct("col_label", "n"))).alias("cells"))
            .select(F.lit(1).alias("part"), F.col("row_label").alias("sort_key"),
                    F.array_join(F.concat(F.array(F.col("row_label")),
                                          F.transform("cells", lambda c: c["n"].cast("string"))), "\t").alias("line")))
    return header.unionByName(body)

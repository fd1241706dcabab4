"""Text labels for values of any type, and (key, item) pairs built from them.

Counting, matrices and mining all work on labels: a value printed as text, with
null shown as ``'null'`` (so a null merges with the literal text ``'null'``).
Structs print as ``[a,b]`` and arrays as ``[a, b]``, recursively.  The labels are
plain Spark expressions chosen by the column's type, so they stay inside
whole-stage code generation and need no Python at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_LABEL = "null"


def _label_notnull(c: Column, dtype: T.DataType) -> Column:
    """Label of a value known to be non-null (children may still be null)."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.StructType):
        parts = [label(c.getField(f.name), f.dataType) for f in dtype.fields]
        return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        return F.concat(F.lit("["), F.array_join(F.transform(c, lambda x: label(x, elem)), ", "), F.lit("]"))
    if isinstance(dtype, T.MapType):
        kt, vt = dtype.keyType, dtype.valueType
        entries = F.transform(F.map_entries(c), lambda e: F.concat(label(e["key"], kt), F.lit(" -> "), label(e["value"], vt)))
        return F.concat(F.lit("["), F.array_join(entries, ", "), F.lit("]"))
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def label(c: Column | str, dtype: T.DataType) -> Column:
    """Text label of a column of type ``dtype``; null becomes ``'null'``."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.when(col.isNull(), F.lit(NULL_LABEL)).otherwise(_label_notnull(col, dtype))
    return F.coalesce(_label_notnull(col, dtype), F.lit(NULL_LABEL))


def column_label(df: DataFrame, name: str) -> Column:
    """Label expression for the column ``name`` of ``df``, typed from its schema."""
    return label(F.col(name), df.schema[name].dataType)


def category_labels(df: DataFrame, columns: Sequence[str], suffix: str = "_label") -> DataFrame:
    """One row per input row with a text label for each of ``columns``."""
    return df.select(*[column_label(df, c).alias(f"{c}{suffix}") for c in columns])


def item_array(df: DataFrame, name: str, drop_nulls: bool = False) -> Column:
    """The items one row gives from column ``name``, as an array of labels.

    A scalar gives one item, its label.  An array gives one item per element, each
    labelled whole (elements are never split), a null element ``'null'``; a null
    array gives the single item ``'null'`` and an empty array none.  With
    ``drop_nulls`` null values, elements and arrays give no items.
    """
    dtype = df.schema[name].dataType
    col = F.col(name)
    if drop_nulls:
        values, elem = (col, dtype.elementType) if isinstance(dtype, T.ArrayType) else (F.array(col), dtype)
        labels = F.transform(F.filter(values, lambda x: x.isNotNull()), lambda x: label(x, elem))
        return F.coalesce(labels, F.array().cast("array<string>"))
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        return F.when(col.isNull(), F.array(F.lit(NULL_LABEL))).otherwise(
            F.transform(col, lambda x: label(x, elem)))
    return F.array(label(col, dtype))


def item_rows(df: DataFrame, key: Column, items: Sequence[str], drop_nulls: bool = False) -> DataFrame:
    """``(key, item)``: one row per item that the columns ``items`` give, in their order.

    The items are those of :func:`item_array`.
    Rows are repeated by the number of their items, and each then labels its own:
    expressions over single values are compiled, those over whole arrays are not.
    """
    place, item, end = F.col("_place"), F, F.lit(0)
    for name in items:
        value, dtype, start = F.col(name), df.schema[name].dataType, end
        if isinstance(dtype, T.ArrayType):
            end = start + F.when(value.isNull(), F.lit(1)).otherwise(F.size(value))
            value, dtype = F.get(value, place - start - 1), dtype.elementType
        else:
            end = start + 1
        text = label(value, dtype)
        item = item.when(place <= end, F.when(value.isNotNull(), text) if drop_nulls else text)
    rows = df.withColumn("_place", F.explode(F.when(end > 0, F.sequence(F.lit(1), end)))).select(key.alias("key"), item.alias("item"))
    return rows.where(F.col("item").isNotNull()) if drop_nulls else rows


def row_items(df: DataFrame, key: str, items: Sequence[str], drop_nulls: bool = False) -> DataFrame:
    """``(key, item)`` pairs: the key's label and every item of the item columns.

    Items do not record their column, so equal text from two columns is one item.
    Repeats are kept; deduplication is the basket builder's job.  ``drop_nulls``
    leaves out null keys and null items instead of labelling them ``'null'``.
    """
    if drop_nulls:
        df = df.where(F.col(key).isNotNull())
    return item_rows(df, column_label(df, key), items, drop_nulls)

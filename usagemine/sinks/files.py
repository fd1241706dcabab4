"""File sinks: Parquet tables, CSV reports, tab-separated matrices and PMML rule models.

Every writer takes a ``mode`` that defaults to ``errorifexists`` (an existing
path is an error, never silently replaced) and lets Spark raise on write
failures.  Executors write their own partitions; a matrix or PMML document is
gathered into one partition only where a single file is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from usagemine.operators.rules import MiningResult, rule_catalog
from usagemine.operators.usage import matrix_lines
from usagemine.sources.launch_logs import read_log_files
from usagemine.sources.tables import FOLDER_PREFIX

ERROR_IF_EXISTS = "errorifexists"


def export_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = ERROR_IF_EXISTS) -> None:
    """Save ``df`` as Parquet, optionally partitioned into folders by columns.

    Folder names cannot hold every value of every type, so folders are named by copies
    of the columns (``by_<name>``) and the files keep the originals;
    :func:`usagemine.sources.tables.scan_parquet` leaves the copies out.
    """
    prefix = FOLDER_PREFIX
    while any(prefix + c in df.columns for c in partition_by):
        prefix += FOLDER_PREFIX
    copies = {prefix + c: F.col(c) for c in partition_by}
    writer = df.withColumns(copies).write.mode(mode) if copies else df.write.mode(mode)
    (writer.partitionBy(*copies) if copies else writer).parquet(path)


def export_aggregate(df: DataFrame, out: str, mode: str = ERROR_IF_EXISTS) -> DataFrame:
    """Save a grouped result as ``<out>_parquet`` and ``<out>_csv`` (with a header).

    The aggregate runs once: it is written to Parquet, and the CSV copy is made
    from the saved Parquet.  Array or struct columns, which CSV cannot hold, are
    written as JSON text; null is an empty field.  Returns the result read back
    from the Parquet copy.
    """
    spark = df.sparkSession
    export_parquet(df, f"{out}_parquet", mode=mode)
    saved = spark.read.parquet(f"{out}_parquet")
    flat = saved.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
        else F.col(f.name)
        for f in saved.schema.fields
    ])
    flat.write.mode(mode).options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{out}_csv")
    return saved


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a text document, numbered from 1 over its parts in the order of their names."""
    lines = read_log_files(spark, path)
    parts = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_count"))
    before = parts.select("source_file", (F.sum("_count").over(Window.orderBy("source_file")) - F.col("_count")).alias("_before"))
    return lines.join(before, "source_file").select((F.col("line_no") + F.col("_before")).alias("line_no"), "line")


def _write_lines(lines: DataFrame, order: Sequence[str], path: str, mode: str, one_file: bool) -> None:
    ordered = lines.repartition(1).sortWithinPartitions(*order) if one_file else lines.orderBy(*order)
    ordered.select("line").write.mode(mode).text(path)


def export_matrix_tsv(matrix: DataFrame, path: str, mode: str = ERROR_IF_EXISTS, one_file: bool = False) -> DataFrame:
    """Write a long-form dense matrix as tab-separated text with a header row.

    Header: ``name`` then the column labels ascending; then one line per row
    label ascending with its counts in header order.  A large matrix is written in
    parts, which follow each other in the order of their names, unless ``one_file``
    is asked for.  Returns the written lines read back as ``(line_no, line)``.
    """
    _write_lines(matrix_lines(matrix), ["part", "sort_key"], path, mode, one_file)
    return read_text_lines(matrix.sparkSession, path)


# ------------------------------------------------------------------- PMML ---

PMML_NAMESPACE = "http://www.dmg.org/PMML-4_1"


def xml_escape(c: Column) -> Column:
    """Escape text for use inside an XML attribute value."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out


def _attr(name: str, value: Column) -> Column:
    return F.concat(F.lit(f' {name}="'), value, F.lit('"'))


def _pmml_prologue(n: int, min_support: float, min_confidence: float, counts: dict[str, int]) -> list[str]:
    return [
        '<?xml version="1.0" encoding="UTF-8"?>',
        f'<PMML version="4.1" xmlns="{PMML_NAMESPACE}">',
        '<Header description="association rules mined with parallel FP-growth">'
        '<Application name="usagemine" version="1"/></Header>',
        '<DataDictionary numberOfFields="2">'
        '<DataField name="transaction" optype="categorical" dataType="string"/>'
        '<DataField name="item" optype="categorical" dataType="string"/>'
        '</DataDictionary>',
        f'<AssociationModel functionName="associationRules" numberOfTransactions="{n}"'
        f' minimumSupport="{min_support!r}" minimumConfidence="{min_confidence!r}"'
        f' numberOfItems="{counts.get("item", 0)}" numberOfItemsets="{counts.get("itemset", 0)}"'
        f' numberOfRules="{counts.get("rule", 0)}">',
        '<MiningSchema><MiningField name="transaction" usageType="group"/>'
        '<MiningField name="item" usageType="active"/></MiningSchema>',
    ]


def export_rules_pmml(result: MiningResult, path: str, mode: str = ERROR_IF_EXISTS, one_file: bool = True) -> None:
    """Write mined rules as one PMML 4.1 association-model document.

    Items, itemsets and rules are numbered as in :func:`rule_catalog`; text is
    XML-escaped; the model's counts equal what is written.  The document's lines
    are built as DataFrame rows and written in order: by a single task, since other
    programs read one file, or without ``one_file`` in parts to be joined by name.
    """
    spark = result.rules.sparkSession
    catalog = rule_catalog(result.rules).persist()
    try:
        counts = {r["section"]: r["count"] for r in catalog.groupBy("section").count().collect()}
        prologue = _pmml_prologue(result.n_baskets, result.min_support, result.min_confidence, counts)
        head = spark.createDataFrame([(0, i, s) for i, s in enumerate(prologue)], "part int, id long, line string")
        tail = spark.createDataFrame([(4, 0, "</AssociationModel>"), (4, 1, "</PMML>")], "part int, id long, line string")
        item_id = F.col("id").cast("string")
        item_lines = catalog.where(F.col("section") == "item").select(
            F.lit(1).alias("part"), "id",
            F.concat(F.lit("<Item"), _attr("id", item_id), _attr("value", xml_escape(F.col("item"))), F.lit("/>")).alias("line"))
        itemsets = catalog.where(F.col("section") == "itemset").select("id", "items")
        refs = (itemsets.select("id", F.posexplode("items").alias("pos", "item"))
                .join(catalog.where(F.col("section") == "item").select("item", F.col("id").alias("item_id")), "item")
                .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "item_id"))).alias("refs")))
        itemset_lines = refs.join(itemsets, "id").select(
            F.lit(2).alias("part"), "id",
            F.concat(F.lit("<Itemset"), _attr("id", item_id), _attr("numberOfItems", F.size("items").cast("string")),
                     F.lit(">"),
                     F.array_join(F.transform("refs", lambda r: F.concat(F.lit('<ItemRef itemRef="'),
                                                                           r["item_id"].cast("string"), F.lit('"/>'))), ""),
                     F.lit("</Itemset>")).alias("line"))
        rule_lines = catalog.where(F.col("section") == "rule").select(
            F.lit(3).alias("part"), "id",
            F.concat(F.lit("<AssociationRule"), _attr("support", F.col("support").cast("string")),
                     _attr("confidence", F.col("confidence").cast("string")), _attr("lift", F.col("lift").cast("string")),
                     _attr("antecedent", F.col("antecedent_id").cast("string")),
                     _attr("consequent", F.col("consequent_id").cast("string")), F.lit("/>")).alias("line"))
        lines = head.unionByName(item_lines).unionByName(itemset_lines).unionByName(rule_lines).unionByName(tail)
        _write_lines(lines, ["part", "id"], path, mode, one_file)
    finally:
        catalog.unpersist()


_ITEM_SCHEMA = T.StructType([T.StructField("_id", T.LongType()), T.StructField("_value", T.StringType())])
_ITEMSET_SCHEMA = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("_numberOfItems", T.LongType()),
    T.StructField("ItemRef", T.ArrayType(T.StructType([T.StructField("_itemRef", T.LongType())]))),
])
_RULE_SCHEMA = T.StructType([
    T.StructField("_support", T.DoubleType()),
    T.StructField("_confidence", T.DoubleType()),
    T.StructField("_lift", T.DoubleType()),
    T.StructField("_antecedent", T.LongType()),
    T.StructField("_consequent", T.LongType()),
])


def _read_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType) -> DataFrame:
    return spark.read.format("xml").option("rowTag", row_tag).schema(schema).load(path)


def read_rules_pmml(spark: SparkSession, path: str) -> DataFrame:
    """Parse a PMML association model back into ``(antecedent, consequent, support, confidence, lift)``.

    Uses Spark's XML reader for items, itemsets and rules, and resolves the
    numbered references with joins; antecedent and consequent hold the sorted
    item values of the itemsets a rule refers to.
    """
    items = _read_xml(spark, path, "Item", _ITEM_SCHEMA).select(F.col("_id").alias("item_id"), F.col("_value").alias("value"))
    itemsets = (_read_xml(spark, path, "Itemset", _ITEMSET_SCHEMA)
                .select(F.col("_id").alias("set_id"), F.explode("ItemRef").alias("ref"))
                .select("set_id", F.col("ref._itemRef").alias("item_id"))
                .join(items, "item_id")
                .groupBy("set_id").agg(F.array_sort(F.collect_list("value")).alias("values")))
    rules = _read_xml(spark, path, "AssociationRule", _RULE_SCHEMA)
    ante = itemsets.select(F.col("set_id").alias("_antecedent"), F.col("values").alias("antecedent"))
    cons = itemsets.select(F.col("set_id").alias("_consequent"), F.col("values").alias("consequent"))
    return (rules.join(ante, "_antecedent").join(cons, "_consequent")
            .select("antecedent", "consequent", F.col("_support").alias("support"),
                    F.col("_confidence").alias("confidence"), F.col("_lift").alias("lift")))

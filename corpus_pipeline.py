"""From raw documents to packed token sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemine.config import staged
from usagemine.llm import exact_dedup, harmonic_packing, personal_data, queries, simhash, toxicity


def numbered(docs: DataFrame) -> DataFrame:
    """Each document whole as ``doc``, with a ``row`` number of its own; written, so that the numbers hold."""
    return staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered_documents")


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number is not in ``rejected``; ids may be null or repeated."""
    return rows.join(rejected, "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, each by its own text."""
    scored = toxicity.scored_rows(docs, queries.training_labels(spark, data_dir), docs.columns)
    return scored.filter("score < 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, that with the largest id; one without an id only if no copy has one."""
    rows = numbered(docs)
    keyed = rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text")
    return without(rows, exact_dedup.exact_duplicates(keyed).filter("not kept").select("doc_id.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of linked fingerprints, that with the smallest id; one without an id only if no other has one."""
    rows = numbered(docs)
    keyed = rows.select(F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc.doc_id", "row").alias("doc_id"), "doc.text")
    return without(rows, simhash.near_duplicates(keyed, shingle=3, radius=2).filter("doc_id != component_id").select("doc_id.row"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of up to 4096 ids, one row per piece of a document."""
    return harmonic_packing.pack_harmonic(docs, queries.tokenizer_path("word_bpe_49k.json"))


#: Each stage works on what the one before it kept.
STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; a stage that fails can restart from the table before it."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs

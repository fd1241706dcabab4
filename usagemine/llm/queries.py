"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemine.llm import (best_fit, byte_bpe, exact_dedup, harmonic_packing, html_text, ngram_model, personal_data, quality,
                           simhash, small_world, toxicity)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def harmonic_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 4096 tokens; one row per piece, with a checksum of its ids."""
    packed = harmonic_packing.pack_harmonic(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents by best fit into a token matrix 4096 ids wide."""
    return best_fit.pack_best_fit(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; one row each, with digests of the ids and of the decoded bytes."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, data_dir), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 3-word SimHash fingerprints link at two or fewer differing bits."""
    return simhash.near_duplicates(documents(spark, data_dir), shingle=3, radius=2)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents of equal text and tell which one stays."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by base rules and their likeness to those labelled as good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.quality_verdicts(documents(spark, data_dir), labels.filter("quality = 1")).drop("ratio")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents: counts and a digest of the base kinds, and every span."""
    found = personal_data.personal_data_spans(documents(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE))
    return found.select("doc_id", *map(count, personal_data.BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of up to three words in a row, learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return ngram_model.score_texts(documents(spark, data_dir), held_out)


def held_out_labels() -> Column:
    """Whether a document's toxicity label is kept for judging the network."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out_labels())


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, learning from four fifths of the labels."""
    scores = toxicity.toxicity_scores(documents(spark, data_dir), training_labels(spark, data_dir))
    return scores.select("doc_id", held_out_labels().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    found = html_text.main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector, among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return small_world.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))

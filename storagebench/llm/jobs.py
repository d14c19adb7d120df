"""Jobs over the tables of a data folder: ``job(spark, data_dir)`` returns one report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storagebench.llm import classifier, decontaminate, language_model, line_dedup, mixing, packing, quality_rules, simhash, token_store, warc
from storagebench.sources.tables import read_table


def _fold() -> Column:
    """A document's fold, 0 to 4: the CRC-32 of its ``doc_id`` as text (a null one counts as empty)."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5))


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def archive_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and report what reading those gives."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def score_text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    scores = language_model.score_documents(read_table(spark, data_dir, "documents"), _fold() != 1)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold() != 0).select("doc_id", F.col("quality").alias("label"))
    scores = classifier.score_quality(docs, classifier.train(docs, labels))
    return scores.select("doc_id", (_fold() == 0).alias("held_out"), "score", "predicted")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that occur earlier, and the numbers of the lines removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, removed="lines_removed")


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a binary store and report what its files hold."""
    return token_store.store_documents(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, where in the text, and how closely it matches."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def judge_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the quality rules."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture takes from each document if the sources weigh 1, 2 and 3 in turn."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    planned = mixing.plan_mixture(sizes, mixing.cycled_weights(sizes, (1, 2, 3)))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

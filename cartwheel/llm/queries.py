"""Jobs that apply each operator to the whole tables of a source folder: functions of (spark, source)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.decontamination import find_contamination
from cartwheel.llm.embeddings import near_duplicate_vectors
from cartwheel.llm.fill_middle import fill_in_middle, restore_texts
from cartwheel.llm.html_text import extract_text, train_page_model
from cartwheel.llm.language_model import score_texts
from cartwheel.llm.licences import find_licences
from cartwheel.llm.line_dedup import drop_shared_lines
from cartwheel.llm.quality import ChainModel, score_quality, train_quality_model
from cartwheel.llm.repetition import score_repetition
from cartwheel.llm.segmentation import default_model_file, sample_splits
from cartwheel.llm.simhash import near_duplicates
from cartwheel.sources.tables import table_path

#: Documents that score at least this are good.
MIN_QUALITY = 0.7


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source, table))


def fold(doc_id: str, folds: int) -> Column:
    """Which of so many folds a document belongs to, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def quality_model(spark: SparkSession, source: str) -> ChainModel:
    """The quality model, learned without the labels of fold 2 of 4."""
    labels = read(spark, source, "labels").filter(fold("doc_id", 4) != 2)
    return train_quality_model(read(spark, source, "documents"), labels)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """How likely each document is good, and whether it scores enough to stay."""
    scored = score_quality(read(spark, source, "documents"), quality_model(spark, source))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return near_duplicates(read(spark, source, "documents"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of each web page."""
    pages = read(spark, source, "pages")
    return extract_text(pages, train_page_model(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_repetition(spark: SparkSession, source: str) -> DataFrame:
    """Each document's repetition figures, and whether it passes the rules."""
    return score_repetition(read(spark, source, "documents"))


def document_splits(spark: SparkSession, source: str) -> DataFrame:
    """Two different splits of each document into pieces of the public SentencePiece vocabulary."""
    return sample_splits(read(spark, source, "documents"), default_model_file())


def documents_without_shared_lines(spark: SparkSession, source: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what stays."""
    kept = drop_shared_lines(read(spark, source, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """The documents that hold benchmark items: (doc_id, item_id, coverage), a row for each item."""
    docs = read(spark, source, "documents").select("doc_id", "text")
    found = find_contamination(docs, read(spark, source, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return find_licences(read(spark, source, "documents"))


def document_log_probabilities(spark: SparkSession, source: str) -> DataFrame:
    """Each document's log10-probability, learned without the documents of fold 2 of 7."""
    docs = read(spark, source, "documents").select("doc_id", "text")
    scored = score_texts(docs, fold("doc_id", 7) != 2, default_model_file())
    return scored.select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Each embedding's near-duplicates with the same label: how many, their group, and whether it represents the group."""
    return near_duplicate_vectors(read(spark, source, "embeddings"))


def documents_with_middle_last(spark: SparkSession, source: str) -> DataFrame:
    """Digests of the documents rearranged for filling gaps, and of the texts restored from them."""
    moved = fill_in_middle(read(spark, source, "documents"))
    parts = ["doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars"]
    both = restore_texts(moved, carry=moved.columns)
    return both.select(*parts, F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))

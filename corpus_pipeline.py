"""From raw documents to tokenised training texts, in five stages.

Each stage reads what the one before it has written. A run that is given a folder
keeps the stages' tables there, and the next run with this folder goes on after the
last complete one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.decontamination import find_contamination
from cartwheel.llm.line_dedup import drop_shared_lines
from cartwheel.llm.quality import score_quality
from cartwheel.llm.queries import MIN_QUALITY, quality_model, read
from cartwheel.llm.segmentation import default_model_file, sample_splits
from cartwheel.llm.simhash import keep_one_per_group
from cartwheel.sources.sinks import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    scored = score_quality(docs, quality_model(spark, source), carry=docs.columns)
    return scored.filter(F.col("score") >= MIN_QUALITY).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, without the lines that five or more of them share."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return find_contamination(docs, read(spark, source, "benchmark")).filter(F.size("leaks") == 0).select(docs.columns)


def split_into_pieces(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Each document's doc_id and two different splits of its text into pieces."""
    return sample_splits(docs, default_model_file())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("pieces", split_into_pieces),
]


def finished(spark: SparkSession, mark: str) -> str | None:
    """The folder of a complete stage's table, or None."""
    try:
        return spark.read.schema("folder string").parquet(mark).first()[0]
    except (AnalysisException, TypeError):  # no mark yet, or one without a row
        return None


def run(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Applies the stages to the documents of a source folder, each written and read again.

    Without a folder to go on in, the tables go to a new one in the shared checkpoint folder.
    """
    docs = read(spark, source, "documents")
    folder = folder or f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        written = finished(spark, f"{folder}/{i}-complete")
        if not written:
            written = f"{folder}/{i}-{uuid.uuid4().hex}"
            stage(spark, docs, source).write.parquet(written)
            spark.createDataFrame([(written,)], "folder string").write.mode("append").parquet(f"{folder}/{i}-complete")
        docs = spark.read.parquet(written)
    return docs

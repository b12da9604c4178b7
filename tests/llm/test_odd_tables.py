"""Every text operator on nulls, empty and very long texts, repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.llm.chat import digest_conversations
from cartwheel.llm.decontamination import find_contamination
from cartwheel.llm.html_text import extract_text, train_page_model
from cartwheel.llm.language_model import score_texts
from cartwheel.llm.licences import find_licences
from cartwheel.llm.line_dedup import drop_shared_lines
from cartwheel.llm.quality import score_quality, train_quality_model
from cartwheel.llm.repetition import score_repetition
from cartwheel.llm.segmentation import default_model_file, sample_splits
from cartwheel.llm.simhash import keep_one_per_group, near_duplicates

LONG = "one long text with many words and a line break\n" * 40_000
ROWS = [(1, "a short text"), (1, "a short text"), (2, None), (None, "no id"), (None, None), (3, ""), (4, " \n\t\n "), (5, LONG), (6, "é漢字\x00 x" * 3)]
#: Names that the operators give to columns of their own.
CLASHING = ("score", "N_Words", "labels", "leaks", "splits", "bits", "component", "n_lines", "gone", "learned", "kept", "members")


def docs(spark, rows=ROWS):
    own = spark.createDataFrame(rows, "doc_id long, text string")
    return own.withColumns({c: F.lit("theirs") for c in CLASHING})


def quality(df):
    labels = df.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    return score_quality(df, train_quality_model(df, labels), carry=df.columns)


OPERATORS = {
    "quality": quality,
    "near_duplicates": near_duplicates,
    "repetition": lambda df: score_repetition(df, carry=df.columns),
    "splits": lambda df: sample_splits(df, default_model_file(), carry=df.columns),
    "lines": drop_shared_lines,
    "lines_joined": lambda df: drop_shared_lines(df, min_docs=1, max_index_bytes=0),
    "contamination": lambda df: find_contamination(df, df.select(F.col("doc_id").alias("item_id"), "text").where("doc_id < 5 or doc_id is null")),
    "licences": lambda df: find_licences(df, carry=df.columns),
    "language_model": lambda df: score_texts(df, F.col("doc_id") < 5, default_model_file(), carry=df.columns),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_gets_a_result(spark, name):
    got = OPERATORS[name](docs(spark)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in ROWS)
    twins = [r for r in got if r.doc_id == 1]
    assert twins[0] == twins[1]
    assert len({c.lower() for c in got[0].asDict()}) == len(got[0])


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_stays_empty(spark, name):
    assert OPERATORS[name](docs(spark, [])).count() == 0


def test_grouping_keeps_rows_without_an_id(spark):
    kept = keep_one_per_group(docs(spark))
    assert kept.columns == docs(spark).columns
    assert sorted(str(r.doc_id) for r in kept.select("doc_id").collect()) == ["1", "1", "2", "5", "6", "None", "None"]


def test_pages(spark):
    rows = [(1, "u", None), (1, "u", None), (None, None, ""), (2, "u", "<p>" * 20_000 + "deep"), (3, "v", "no tags &amp; <b"), (4, "w", "<article><p>A  text &lt;here&gt;.</p></article>" )]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("theirs"))
    got = extract_text(pages, train_page_model(pages))
    assert got.columns == ["page_id", "url", "text"]
    texts = {(r.page_id, r.text) for r in got.collect()}
    assert got.count() == 6 and {(1, ""), (None, ""), (4, "A text <here>.")} <= texts
    assert extract_text(pages.limit(0), train_page_model(pages.limit(0))).count() == 0


def test_conversations(spark):
    # Made up for the test.
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, None, None, None), (None, 1, "assistant", ""), (2, 1, "<|>|\\", "<|user|>\\")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit("theirs"))
    got = {r.conv_id: r for r in digest_conversations(turns).collect()}
    assert {k: r.n_turns for k, r in got.items()} == {1: 3, None: 1, 2: 1}
    assert digest_conversations(turns.limit(0)).count() == 0

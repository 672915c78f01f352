"""The text preparation pipeline, stage by stage and as a whole."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

PROSE = "the people of the town met on the square and spoke about what they had done with the day"


def rows_of(df):
    return sorted(((row["doc_id"], row["text"]) for row in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents that share ids, and a benchmark of one item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    leaked = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"
    rows = [(1, PROSE), (5, PROSE), (5, f"{PROSE} but this one tells of another week and of quite other things"),
            (5, None), (5, ""), (6, "12 34"), (6, "a story of its own that nobody else has told in the town"),
            (None, "we have no number but we are a text"), (None, None), (7, f"before {leaked} after"),
            (7, "this text holds none of the words that were asked")]
    spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_rows_with_one_id_are_judged_by_their_text(spark, tables):
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    texts = rows_of(documents)
    kept = corpus_pipeline.identify_language(spark, documents, tables)
    assert rows_of(kept) == [row for row in texts if row[1] not in (None, "", "12 34")]
    kept = corpus_pipeline.drop_copies(spark, documents, tables)
    assert rows_of(kept) == [row for row in texts if row != (5, PROSE)]
    kept = corpus_pipeline.drop_benchmark_text(spark, documents, tables)
    assert rows_of(kept) == [row for row in texts if "w1 w2" not in (row[1] or "")]
    assert kept.columns == documents.columns


def test_whole_pipeline(spark, tables):
    tokens = corpus_pipeline.run(spark, tables)
    assert sorted(row["doc_id"] or 0 for row in tokens.collect()) == [0, 1, 5, 6, 7]

"""From raw documents to token ids: the text preparation pipeline.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame.
:func:`run` writes what a stage keeps and reads it again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.batches import blank_id, stored, without_rows
from pitlane.llm.decontamination import decontaminate
from pitlane.llm.language_id import predict_languages, train_languages
from pitlane.llm.line_dedup import drop_repeated_lines
from pitlane.llm.near_duplicates import drop_near_duplicates
from pitlane.llm.sentencepiece_fst import tokens_of
from pitlane.sources.tables import read_table


def identify_language(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no known language: empty texts, bare numbers, and texts mostly in scripts none of them uses."""
    predicted = predict_languages(documents, train_languages(documents))
    unknown = predicted.where("lang_pred = 'und' or script_score < 0.5")
    return without_rows(documents, unknown.select(F.coalesce("doc_id", blank_id()).alias("id"), "text_key"))


def drop_lines(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    cleaned = drop_repeated_lines(documents)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def drop_copies(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(documents)


def drop_benchmark_text(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate(documents, read_table(spark, tables, "benchmark"))


def encode(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Turn texts into token ids."""
    return tokens_of(documents)


STAGES = [
    ("language", identify_language),
    ("lines", drop_lines),
    ("near duplicates", drop_copies),
    ("benchmark", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    documents = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables), f"pipeline-{name.replace(' ', '-')}")
    return documents

"""Readers for the stored tables the pipeline starts from.

``api_responses`` is the fetcher's log (one row per HTTP response),
``export_files`` holds the files of an earlier CSV export tree, and
``championships`` describes each championship the service serves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RESPONSE_COLUMNS = ["response_id", "kind", "series", "season", "round", "page_offset", "url",
                    "status", "body", "error", "fetched_at", "landed_at"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table (Parquet) from a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def read_export_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_files")


def read_championships(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "championships")

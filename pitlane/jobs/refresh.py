"""Jobs that update stored tables in place, season by season."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.plans.tables import race_results
from pitlane.session import scratch_dir
from pitlane.sinks.snapshots import Refresh, read_snapshot, season_part
from pitlane.sources.tables import read_responses
from pitlane.streaming.refresh import of_seasons, touched_seasons

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def merge_touched_seasons(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                          table_path: str | None = None) -> DataFrame:
    """Build race results from what landed before ``cutoff``, then upsert what landed after.

    Every (series, season) that received a race-results response after the cutoff is
    rebuilt from all of its documents; other seasons stay as they are on disk.  Readers
    of ``table_path`` see the table before the upsert or after it, nothing between.
    """
    table_path = table_path or posixpath.join(scratch_dir(spark, "merge"), "tables")
    responses = read_responses(spark, root)
    landed_at = F.col("landed_at")

    def rebuild(seasons: DataFrame, documents: DataFrame) -> None:
        refresh = Refresh(spark, table_path, seasons.select(season_part().alias("part")).distinct())
        refresh.write("race_results", race_results(documents, keep=["requested_season"]), "requested_season")
        refresh.switch()

    base = responses.where(landed_at < F.lit(cutoff))
    rebuild(touched_seasons(base), base)
    touched = touched_seasons(responses.where((landed_at >= F.lit(cutoff)) & (F.col("kind") == "results")))
    if not touched.isEmpty():
        rebuild(touched, of_seasons(responses, touched))
    return read_snapshot(spark, table_path, "race_results", race_results(responses).schema)

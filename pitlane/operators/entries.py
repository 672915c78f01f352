"""Entries: one counted element per driver and race.

A results page may list the same driver twice, and a long classification is
split over pages.  Reports that count starts or wins use one element per
``(series, season, round, driver_id)``: the smallest position (unknown last),
then the earliest page and place in the document.  The key is fine-grained, so
the window below never concentrates a hot championship in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.flatten import flatten
from pitlane.plans.tables import mask_sessions, qualifying_documents
from pitlane.schemas import QUALIFYING_RESULTS, RACE_RESULTS_FASTEST_LAP
from pitlane.sources.responses import landed_documents

ENTRY_KEY = ["series", "season", "round", "driver_id"]
_DRIVER_ID = {"driver_id": ("item", "Driver.driverId")}
_RESULT_EXTRA = {**_DRIVER_ID, "circuit_name": ("outer", "Circuit.circuitName")}


def first_per_driver(rows: DataFrame) -> DataFrame:
    """Keep one element per entry key: smallest position, then page, then place."""
    order = Window.partitionBy(*ENTRY_KEY).orderBy(
        F.col("position").asc_nulls_last(), F.col("page_offset").asc(),
        F.col("_outer_pos").asc(), F.col("_item_pos").asc())
    return (rows.withColumn("_pick", F.row_number().over(order))
            .where(F.col("_pick") == 1).drop("_pick", "_outer_pos", "_item_pos", "page_offset"))


def result_elements(responses: DataFrame, extra: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Every results element with race-result columns, fastest lap, ``driver_id``, circuit and ``extra`` raw fields."""
    return flatten(landed_documents(responses, "results"), RACE_RESULTS_FASTEST_LAP,
                   extra=_RESULT_EXTRA | (extra or {}), keep=["page_offset"], order_columns=True)


def result_entries(responses: DataFrame, extra: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """One counted race entry per (series, season, round, driver_id)."""
    return first_per_driver(result_elements(responses, extra))


def qualifying_elements(responses: DataFrame, min_season: int | None = None) -> DataFrame:
    rows = flatten(qualifying_documents(responses, min_season), QUALIFYING_RESULTS,
                   extra=_DRIVER_ID, keep=["page_offset"], order_columns=True)
    return mask_sessions(rows)


def qualifying_entries(responses: DataFrame, min_season: int | None = None) -> DataFrame:
    """One counted qualifying entry per (series, season, round, driver_id), times masked."""
    return first_per_driver(qualifying_elements(responses, min_season))

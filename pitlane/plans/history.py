"""The flat tables as they stood at the end of every week.

Building each week's tables anew would parse all documents once a week.  Instead,
every document version is parsed once and its rows carry the weeks in which they
held: from the snapshot ``valid_from`` until before ``valid_until`` (null: still).
The tables of any week are then a filter, and the changes between weeks a count.

A week runs from Sunday 00:00 UTC to the next, and its snapshot is named by its end.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.plans.round_checks import by_round
from pitlane.plans.tables import tables_of_documents
from pitlane.schemas import REQUEST_KEY
from pitlane.session import shared_root
from pitlane.sources.responses import ROUND_KEY, latest_per_request, parsed_responses

VALIDITY = ["valid_from", "valid_until"]
WEEK, FIRST_SUNDAY = 7 * 86400, 3 * 86400  # in seconds; 1970 began on a Thursday


def week_end(time: Column) -> Column:
    """The end of the week that holds ``time``, whatever the session's time zone."""
    week = F.floor((F.unix_micros(time) / 1_000_000 - FIRST_SUNDAY) / WEEK)
    return F.timestamp_seconds((week + 1) * WEEK + FIRST_SUNDAY)


def document_versions(responses: DataFrame, kind: str) -> DataFrame:
    """Every document that was current at the end of some week, with the weeks in which it was."""
    docs = parsed_responses(responses, kind).withColumn("valid_from", week_end(F.col("landed_at")))
    weekly = latest_per_request(docs, [*REQUEST_KEY, "valid_from"], valid=F.col("doc").isNotNull())
    by_week = Window.partitionBy(*REQUEST_KEY).orderBy("valid_from")
    version = F.struct("fetched_at", "response_id")
    earlier = F.max(version).over(by_week.rowsBetween(Window.unboundedPreceding, -1))
    return (weekly.withColumn("_earlier", earlier).where(F.col("_earlier").isNull() | (version > F.col("_earlier")))
            .withColumn("valid_until", F.lead("valid_from").over(by_week)).drop("_earlier")
            .withColumn("requested_season", F.col("season")))


def table_histories(responses: DataFrame) -> dict[str, DataFrame]:
    """The five flat tables with the weeks in which each row held; a round's other documents wait for its results."""
    shared_root(responses.sparkSession)
    results = parsed_responses(responses, "results", full=False).where(F.col("doc").isNotNull())
    accepted = results.groupBy(*ROUND_KEY).agg(F.min(week_end(F.col("landed_at"))).alias("accepted")).checkpoint()

    def documents(kind: str) -> DataFrame:
        versions = document_versions(responses, kind)
        if kind in ("season", "results"):
            return versions
        return (versions.join(by_round(accepted), ROUND_KEY).withColumn("valid_from", F.greatest("valid_from", "accepted"))
                .where(F.col("valid_until").isNull() | (F.col("valid_from") < F.col("valid_until"))))

    return tables_of_documents(documents, keep=[*VALIDITY, "requested_season"])


def rows_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """A table as the last snapshot up to ``time`` held it."""
    return history.where((F.col("valid_from") <= F.lit(time))
                         & (F.col("valid_until").isNull() | (F.col("valid_until") > F.lit(time)))).drop(*VALIDITY)


def weekly_changes(histories: dict[str, DataFrame], weeks: DataFrame) -> DataFrame:
    """Per snapshot of ``weeks`` (snapshot_at) and table: its rows, and those added and removed since the one before.

    A row that one document loses and another brings in the same week is no change.
    """
    changed = []
    for name, history in histories.items():
        columns = [c for c in history.columns if c not in VALIDITY]
        # ends and beginnings are counted before rows are compared, so it does not matter how often one repeats
        steps = F.explode(F.array(F.struct(F.col("valid_from").alias("snapshot_at"), F.lit(1).alias("step")),
                                  F.struct(F.col("valid_until").alias("snapshot_at"), F.lit(-1).alias("step"))))
        net = (history.select(*columns, steps.alias("_step")).where("_step.snapshot_at is not null")
               .groupBy(*columns, F.col("_step.snapshot_at").alias("snapshot_at")).agg(F.sum("_step.step").alias("net")))
        changed.append(net.groupBy("snapshot_at").agg(
            F.sum(F.greatest("net", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("removed"))
            .select("snapshot_at", F.lit(name).alias("table_name"), "added", "removed"))
    names = F.explode(F.array(*map(F.lit, histories))).alias("table_name")
    every = weeks.select("snapshot_at", names).join(reduce(DataFrame.unionByName, changed), ["snapshot_at", "table_name"], "left")
    so_far = Window.partitionBy("table_name").orderBy("snapshot_at")  # one row a week
    return every.na.fill(0, ["added", "removed"]).select(
        "snapshot_at", "table_name", F.sum(F.col("added") - F.col("removed")).over(so_far).alias("rows"), "added", "removed")

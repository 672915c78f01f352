"""Weekly history, checked publication, compaction and the takeover of the export, each against a plain version."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pitlane.plans.history import table_histories
from pitlane.plans.requests import next_fetch_plan
from pitlane.plans.tables import flat_tables
from pitlane.sources.tables import  read_table
from tests.builders import constructor_standings_body, log, response, result, results_body

UTC = dt.timezone.utc


def rows(df):
    return Counter(tuple(row) for row in df.collect())


def sent_to_all(df):
    """Did Spark, once it ran the query, send one side of a join to every executor?"""
    df.collect()
    return "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_histories_keep_rounds_off_the_driver(spark):
    answers = [response(1, "results", 2020, 1, results_body(2020, 1, [result("a", "1")])),
               response(2, "constructorStandings", 2020, 1, constructor_standings_body(2020, 1, [("1", "5", "1", "Team A")]))]
    history = table_histories(log(spark, answers))["constructor_standings"]
    assert not sent_to_all(history) and history.count() == 1

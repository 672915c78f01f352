"""Refreshes, standings gaps, grid changes, calendar moves, SQL and lap files on small invented logs."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import Decimal

import pytest

from pitlane.jobs.refresh import merge_touched_seasons
from pitlane.plans.calendar_changes import calendar_changes
from pitlane.plans.race_reports import grid_penalty_report
from pitlane.plans.standings_reports import points_gap_to_leader
from pitlane.plans.table_sql import SEASON_REVIEW_SQL, sql
from pitlane.plans.tables import flat_tables, race_results
from pitlane.sinks.exports import fastest_lap_csv_export
from pitlane.streaming.refresh import read_tables, refresh_batch
from tests.builders import (at, calendar_body, driver, envelope, log, qualifying_body, response, result,
                            results_body)


def rows(df):
    return Counter(map(tuple, df.collect()))


def standings_body(season, round_, entries):
    standings = [{"position": p, "points": points, "Driver": driver(name)} for name, p, points in entries]
    return envelope({"StandingsTable": {"season": str(season), "round": str(round_), "StandingsLists": [
        {"season": str(season), "round": str(round_), "DriverStandings": standings}]}})


@pytest.fixture()
def odd_seasons(spark):
    """Made-up answers whose documents name no season, or another than was asked for."""
    first = [response(1, "results", 2020, 1, results_body("x", 1, [result("ann", "1")])),
             response(2, "results", 2021, 1, results_body("x", 1, [result("bea", "1")])),
             response(3, "results", 2022, 1, results_body(2020, 9, [result("cem", "1")]))]
    later = [response(4, "results", 2021, 1, results_body("x", 1, [result("bea", "2")]), fetched=5, landed=90),
             response(5, "results", 2020, 2, results_body(2020, 2, [result("dov", "1")]), fetched=6, landed=91),
             response(6, "results", None, 1, results_body(2020, 3, [result("eli", "1")]), fetched=7, landed=92)]
    return log(spark, first), log(spark, later)


def test_refresh_keeps_rows_of_requests_that_share_a_document_season(spark, odd_seasons, scratch):
    for number, batch in enumerate(odd_seasons):
        refresh_batch(batch, number, scratch)
    expected = race_results(odd_seasons[0].union(odd_seasons[1]))
    got = read_tables(spark, scratch, {name: df.schema for name, df in flat_tables(odd_seasons[0]).items()})
    assert rows(got["race_results"]) == rows(expected) and expected.count() == 5


def test_bodies_are_parsed_once(odd_seasons):
    plan = race_results(odd_seasons[0])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_points_gap_to_leader(spark):
    found = points_gap_to_leader(log(spark, [
        response(1, "results", 2020, 1, results_body(2020, 1, [])), response(2, "results", 2020, 2, results_body(2020, 2, [])),
        response(3, "driverStandings", 2020, 1, standings_body(2020, 1, [
            ("bea", "1", "10"), ("ann", "1", "12.5"), ("cem", "3", "20"), ("dov", "4", None), ("cem", "5", "1")])),
        response(4, "driverStandings", 2020, 2, standings_body(2020, 2, [("ann", "2", "5")]))]))
    assert {(r["round"], r.driver_id): (r.leader_id, r.gap) for r in found.collect()} == {
        (1, "ann"): ("ann", Decimal("0.00")), (1, "bea"): ("ann", Decimal("2.50")), (1, "cem"): ("ann", Decimal("-7.50")),
        (1, "dov"): ("ann", None), (2, "ann"): (None, None)}


def test_grid_penalty_report(spark):
    names = ["ann", "bea", "cem", "dov"]
    found = grid_penalty_report(log(spark, [
        response(1, "results", 2020, 1, results_body(2020, 1, [
            result("ann", "1", grid="1"), result("bea", "2", grid="7"), result("cem", "3", grid="0"),
            result("dov", "4", grid=None), result("eli", "5", grid="9")])),
        response(2, "qualifying", 2020, 1, qualifying_body(2020, 1, [
            {"position": str(i + 1), "Driver": driver(name), "Constructor": {"name": "Team A"}, "Q1": "1:20.0"}
            for i, name in enumerate(names)]))]))
    assert {r.driver_id: (r.places_lost, r.pit_lane) for r in found.collect()} == {"bea": (5, False), "cem": (None, True)}


def calendar(*races):
    return envelope({"RaceTable": {"season": "2020", "Races": [
        {"raceName": name, "round": round_, "date": date, "Circuit": {"circuitName": circuit}}
        for name, round_, date, circuit in races]}})


def test_calendar_changes(spark):
    first = calendar(("A", "1", "2020-03-01", "Ring"), ("B", "2", "2020-04-01", "Loop "), ("B", "3", "2020-05-01", "Loop"))
    second = calendar(("B", "3", "2020-05-09", "Loop"), ("B", "2", "2020-04-01", "Loop"), ("C", "4", None, "Oval"))
    fetches = log(spark, [response(1, "season", 2020, None, first), response(1, "season", 2020, None, first),
                          response(2, "season", 2020, None, first[:50], fetched=1), response(3, "season", 2020, None, calendar(), fetched=2),
                          response(4, "season", 2020, None, second, fetched=3, landed=1)])
    found = calendar_changes(fetches.drop("kind", "round", "page_offset")).collect()
    assert [(r.response_id, r.race_name, r.occurrence, str(r.old_date), str(r.new_date)) for r in found] == [
        (4, "B", 2, "2020-05-01", "2020-05-09")]


@pytest.fixture()
def season_log(spark):
    return log(spark, [
        response(1, "season", 2020, None, calendar_body(2020, [1, 2])),
        response(2, "results", 2020, 1, results_body(2020, 1, [
            result("ann", "1", points="12.50", FastestLap={"Time": {"time": "1:20.1"}}), result("bea", "2"), result("bea", "2")])),
        response(3, "driverStandings", 2020, 1, standings_body(2020, 1, [("bea", "1", "3"), ("ann", "1", "3")]))])


def test_sql_over_the_flat_tables(spark, season_log):
    assert [tuple(r) for r in sql(spark, SEASON_REVIEW_SQL, **flat_tables(season_log)).collect()] == [
        ("tst", 2020, 2, 3, 0, "ann", None)]
    assert sql(spark, "SELECT count(*) AS n FROM race_results", race_results=race_results(season_log).limit(1)).first().n == 1


def test_lap_files(season_log, scratch):
    found = fastest_lap_csv_export(season_log, scratch).collect()
    assert [(r.data_rows, r.lap_rows) for r in found] == [(3, 1)]
    lines = open(os.path.join(scratch, found[0].path), encoding="utf-8").read().splitlines()
    assert lines[0] == found[0].header
    assert lines[1] == "2020,1,Test Grand Prix,1,1,,Ann,Tester,Nowhere,12.5,Finished,1:20.1,,Team A"

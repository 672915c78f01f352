"""Edge cases of the document rules, on small invented logs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from pitlane.functions.columns import lap_ms, plain_decimal_text
from pitlane.functions.text import fold_text
from pitlane.plans import race_reports, requests, response_log, standings_reports, tables
from tests.builders import (calendar_body, constructor_standings_body, log, qualifying_body,
                            response, result, results_body)


def _rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_empty_races_give_no_rows(spark):
    empty = '{"MRData": {"limit": "30", "offset": "0", "total": "0", "RaceTable": {"season": "2020", "round": "1", "Races": []}}}'
    rows = log(spark, [response(1, "results", 2020, 1, empty)])
    assert tables.race_results(rows).count() == 0


def test_absent_optional_fields_are_null(spark):
    body = results_body(2020, 1, [result("ann", "1")])
    df = tables.race_results_fastest_lap(log(spark, [response(1, "results", 2020, 1, body)]))
    row = df.first()
    assert row.driver_code is None and row.gap is None and row.fastest_lap is None


def test_session_mask_boundaries(spark):
    entries = [{"position": str(p), "Driver": {"driverId": f"d{p}"}, "Constructor": {"name": "T"},
                "Q1": "1:30.000", "Q2": "1:29.000", "Q3": "1:28.000"} for p in (10, 11, 15, 16)]
    rows = log(spark, [response(1, "results", 2020, 1, results_body(2020, 1, [result("a", "1")])),
                       response(2, "qualifying", 2020, 1, qualifying_body(2020, 1, entries))])
    got = _rows(tables.qualifying_results(rows, min_season=None), "position", "q2_time", "q3_time")
    assert got == [(10, "1:29.000", "1:28.000"), (11, "1:29.000", None),
                   (15, "1:29.000", None), (16, None, None)]


def test_qualifying_season_floor_and_format(spark):
    rows = []
    for i, season in enumerate((2005, 2006, 2016, 2017)):
        entry = [{"position": "1", "Driver": {"driverId": "a"}, "Constructor": {"name": "T"},
                  "Q1": "1:30.000", "Q2": "1:29.000", "Q3": "1:28.000"}]
        rows.append(response(10 + i, "results", season, 1, results_body(season, 1, [result("a", "1")])))
        rows.append(response(20 + i, "qualifying", season, 1, qualifying_body(season, 1, entry)))
    responses = log(spark, rows)
    assert _rows(tables.qualifying_results(responses), "season") == [(2017,)]
    every = _rows(tables.qualifying_all_seasons(responses), "season", "q1_time", "q2_time")
    assert every[0] == (2005, "1:30.000", None)
    assert every[1] == (2006, "1:30.000", "1:29.000")


def test_non_numeric_position_keeps_the_row(spark):
    entries = [{"position": "\\N", "Driver": {"driverId": "x"}, "Constructor": {"name": "T"},
                "Q1": "1:30.000", "Q2": "1:29.000", "Q3": "1:28.000"}]
    rows = log(spark, [response(1, "results", 2020, 1, results_body(2020, 1, [result("a", "1")])),
                       response(2, "qualifying", 2020, 1, qualifying_body(2020, 1, entries))])
    got = tables.qualifying_results(rows, min_season=None).first()
    assert got.position is None and got.q2_time is None and got.q3_time is None
    invalid = race_reports.invalid_positions(rows).collect()
    assert [(r.kind, r.position_text) for r in invalid] == [("qualifying", "\\N")]


def test_truncated_body_is_never_landed(spark):
    body = results_body(2020, 1, [result("a", "1")])
    rows = log(spark, [response(1, "results", 2020, 1, body[: len(body) // 2])])
    assert tables.race_results(rows).count() == 0
    rejected = response_log.rejected_responses(rows).collect()
    assert [(r.response_id, r.reason) for r in rejected] == [(1, "unparseable")]


def test_latest_fetch_wins_whatever_the_arrival(spark):
    full = results_body(2020, 1, [result("a", "1"), result("b", "2")])
    empty = results_body(2020, 1, [])
    older = results_body(2020, 1, [result("c", "1")])
    rows = log(spark, [
        response(1, "results", 2020, 1, full, fetched=10, landed=11),
        response(2, "results", 2020, 1, empty, fetched=20, landed=21),
        # fetched earlier than both but arriving last: must not win
        response(3, "results", 2020, 1, older, fetched=5, landed=500),
    ])
    assert tables.race_results(rows).count() == 0
    late = response_log.latest_documents(rows).first()
    assert (late.response_id, late.items, late.empty) == (2, 0, True)


def test_round_documents_need_race_results(spark):
    standings = constructor_standings_body(2020, 1, [("1", "10", "1", "Team A")])
    without = log(spark, [response(1, "constructorStandings", 2020, 1, standings),
                          response(2, "results", 2020, 1, None, status=500, error="HTTP 500")])
    assert tables.constructor_standings(without).count() == 0
    with_results = log(spark, [response(1, "constructorStandings", 2020, 1, standings),
                               response(3, "results", 2020, 1, results_body(2020, 1, [result("a", "1")]))])
    assert tables.constructor_standings(with_results).count() == 1
    failed = response_log.failed_rounds(without).collect()
    assert [(r.round, r.attempts, r.last_status) for r in failed] == [(1, 1, 500)]


def test_standings_pass_through(spark):
    # last place with the most points, tied points with different positions
    rows_in = [("1", "10", "1", "A"), ("2", "10", "0", "B"), ("3", "99.5", "0", "C")]
    rows = log(spark, [response(1, "results", 2020, 1, results_body(2020, 1, [result("a", "1")])),
                       response(2, "constructorStandings", 2020, 1,
                                constructor_standings_body(2020, 1, rows_in))])
    got = _rows(tables.constructor_standings(rows), "position", "points", "constructor")
    assert got == [(1, Decimal("10.00"), "A"), (2, Decimal("10.00"), "B"), (3, Decimal("99.50"), "C")]


def test_calendar_with_zero_total_requests_no_rounds(spark):
    rows = log(spark, [response(1, "season", 2020, None, calendar_body(2020, [], total=0)),
                       response(2, "season", 2021, None, calendar_body(2021, [1, 2]))])
    championships = spark.createDataFrame(
        [(1, "tst", "Test Series", None, "http://example.invalid", 2020, 2021, [10], False)],
        "series_id bigint, series_code string, series_name string, category string, "
        "api_base string, first_season int, last_season int, points_scheme array<int>, active boolean")
    got = requests.round_requests(rows, championships)
    assert _rows(got.select("season", "round").distinct(), "season", "round") == [(2021, 1), (2021, 2)]


def test_calendar_gaps_are_found(spark):
    rows = log(spark, [response(1, "season", 2020, None, calendar_body(2020, [1, 2, 2, 4], total=4)),
                       response(2, "season", 2021, None, calendar_body(2021, [1, 2, 3]))])
    got = response_log.calendar_round_gaps(rows).collect()
    assert [(r.season, r.total, r.races, r.distinct_rounds) for r in got] == [(2020, 4, 4, 3)]


def test_win_streaks_skip_missing_rounds(spark):
    bodies = {1: "a", 2: "a", 4: "a", 5: "b", 6: "a"}
    rows = log(spark, [response(r, "results", 2020, r, results_body(2020, r, [result(w, "1"), result("z", "2")]))
                       for r, w in bodies.items()])
    got = _rows(race_reports.win_streaks(rows), "driver_id", "longest_streak", "wins")
    assert got == [("a", 3, 4), ("b", 1, 1)]


def test_points_drop_is_reported(spark):
    rows = [response(9, "results", 2020, r, results_body(2020, r, [result("a", "1")])) for r in (1, 2)]
    rows = [(r[0] + i,) + r[1:] for i, r in enumerate(rows)]
    rows += [response(20, "constructorStandings", 2020, 1, constructor_standings_body(2020, 1, [("1", "43.5", "1", "A")])),
             response(21, "constructorStandings", 2020, 2, constructor_standings_body(2020, 2, [("1", "31", "1", "A")]))]
    got = standings_reports.standings_points_drops(log(spark, rows)).collect()
    assert [(r.round, r.previous_round, float(r.previous_points), float(r.points)) for r in got] == [(2, 1, 43.5, 31.0)]


def test_lap_times(spark):
    df = spark.createDataFrame([("1:32.482",), ("32.482",), ("",), (None,), ("10:00.001",)], "t string")
    assert [r.ms for r in df.select(lap_ms(F.col("t")).alias("ms")).collect()] == [92482, None, None, None, 600001]


def test_plain_decimal_text(spark):
    df = spark.createDataFrame([("0",), ("100",), ("7.5",), ("16.00",)], "p string")
    out = [r.t for r in df.select(plain_decimal_text(F.col("p").cast("decimal(9,2)")).alias("t")).collect()]
    assert out == ["0", "100", "7.5", "16"]


def test_name_folding_laws():
    assert fold_text("  Ünal   de  VÁRLI ") == "unal de varli"
    assert fold_text("Søren Łukasz") == "søren łukasz"
    assert fold_text("ﬁnn") == "finn"


def test_fetch_runs_cross_midnight(spark):
    # 23:50 and 00:10 are one run; 00:41 starts the next one
    base = 23 * 60 + 50 - 24 * 60
    rows = log(spark, [response(1, "season", 2020, None, None, status=None, fetched=base),
                       response(2, "season", 2021, None, calendar_body(2021, [1]), fetched=base + 20),
                       response(3, "season", 2022, None, calendar_body(2022, [1]), fetched=base + 51)])
    got = response_log.fetch_runs(rows).orderBy("run_start").collect()
    assert [(r.responses, r.failed) for r in got] == [(2, 1), (1, 0)]


def test_superseded_late_arrivals_across_hours(spark):
    body = results_body(2020, 1, [result("a", "1")])
    day = 24 * 60
    rows = log(spark, [
        # fetched first, arrives two days later: a later fetch (same hour) arrived before it
        response(1, "results", 2020, 1, body, fetched=0, landed=2 * day),
        response(2, "results", 2020, 1, body, fetched=10, landed=20),
        # another request: the later fetch is hours later and also arrives earlier
        response(3, "results", 2020, 2, body, fetched=0, landed=3 * day),
        response(4, "results", 2020, 2, body, fetched=5 * 60, landed=5 * 60 + 1),
        # a third request: the later fetch arrives after the late one
        response(5, "results", 2020, 3, body, fetched=0, landed=2 * day),
        response(6, "results", 2020, 3, body, fetched=90, landed=4 * day),
    ])
    got = {r.response_id: r.superseded for r in response_log.late_arrivals(rows).collect()}
    assert got == {1: True, 3: True, 5: False, 6: False}


def test_document_changes_across_hours(spark):
    full = results_body(2020, 1, [result("a", "1")])
    other = results_body(2020, 1, [result("b", "1")])
    empty = results_body(2020, 1, [])
    rows = log(spark, [
        response(1, "results", 2020, 1, empty, fetched=0),
        response(2, "results", 2020, 1, full, fetched=3 * 60),      # later hour: change from empty
        response(3, "results", 2020, 1, full, fetched=3 * 60 + 5),  # same body: no change
        response(4, "results", 2020, 1, other, fetched=9 * 60),     # change from full
    ])
    got = {r.response_id: (r.previous_response_id, r.was_empty)
           for r in response_log.document_changes(rows).collect()}
    assert got == {2: (1, True), 4: (3, False)}

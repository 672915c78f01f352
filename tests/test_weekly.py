"""The weekly run end to end on small invented tables, with a stand-in for the service."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitlane.jobs.delivery import incremental_weekly_run, weekly_refresh
from pitlane.plans.requests import next_fetch_plan
from pitlane.plans.tables import flat_tables, race_results
from pitlane.sinks.publish import PublishError
from pitlane.sources.tables import read_championships, read_responses
from pitlane.streaming.refresh import read_tables
from tests.builders import calendar_body, log, response, result, results_body

CHAMPIONSHIPS_DDL = ("series_id bigint, series_code string, series_name string, category string, "
                     "api_base string, first_season int, last_season int, points_scheme array<int>, "
                     "active boolean")
EXPORT_DDL = "path string, modified_at timestamp, length bigint, content binary"


def test_weekly_run_fetches_rebuilds_and_publishes(spark, scratch):
    tables = os.path.join(scratch, "tables")
    # a two-round calendar with only round 1 landed
    log(spark, [response(1, "season", 2024, None, calendar_body(2024, [1, 2])),
                response(2, "results", 2024, 1, results_body(2024, 1, [result("a", "1")]))]
        ).write.parquet(os.path.join(tables, "api_responses.parquet"))
    spark.createDataFrame([(1, "tst", "Test Series ", None, "http://example.invalid", 2024, None,
                            [10, 5], True)], CHAMPIONSHIPS_DDL
                          ).write.parquet(os.path.join(tables, "championships.parquet"))
    content = b"Season,Round,Constructor-Position,Constructor,Nation,Points,Wins\n"
    spark.createDataFrame([("transformed/old/Results/2001/Round-1/ConstructorStandings/"
                            "2001-Round-1-ConstructorStandings.csv", dt.datetime(2024, 1, 1),
                            len(content), bytearray(content))], EXPORT_DDL
                          ).write.parquet(os.path.join(tables, "export_files.parquet"))

    round_two = results_body(2024, 2, [result("b", "1"), result("a", "2")])

    def service(url):
        if url.endswith("/tst/2024/2/results.json"):
            return 200, round_two, None
        return 503, None, "HTTP 503"

    destination = os.path.join(scratch, "published")
    steps = {r.step: r.items for r in weekly_refresh(spark, tables, destination, service).collect()}
    assert steps["responses_ok"] == 1
    assert steps["rows_race_results"] == 3
    assert steps["files_failed"] == 0 and steps["files_published"] >= 4
    published = {os.path.relpath(os.path.join(d, f), destination)
                 for d, _, files in os.walk(destination) for f in files}
    assert "transformed/tst/Results/2024/Round-2/RaceResults/2024-Round-2-RaceResults.csv" in published
    assert "RaceResults.csv" in published
    assert "transformed/old/Results/2001/Round-1/ConstructorStandings/2001-Round-1-ConstructorStandings.csv" in published
    assert race_results(spark.read.parquet(os.path.join(tables, "api_responses.parquet"))).where(
        F.col("round") == 2).count() == 0


def test_later_runs_rewrite_only_what_changed(spark, scratch):
    tables, home, destination = (os.path.join(scratch, name) for name in ("tables", "home", "published"))
    log(spark, [response(1, "season", 2023, None, calendar_body(2023, [1])),
                response(2, "results", 2023, 1, results_body(2023, 1, [result("a", "1")])),
                response(3, "season", 2024, None, calendar_body(2024, [1]))]
        ).write.parquet(os.path.join(tables, "api_responses.parquet"))
    spark.createDataFrame([(1, "tst", "Test Series", None, "http://example.invalid", 2023, None, [10, 5], True)],
                          CHAMPIONSHIPS_DDL).write.parquet(os.path.join(tables, "championships.parquet"))
    spark.createDataFrame([], EXPORT_DDL).write.parquet(os.path.join(tables, "export_files.parquet"))
    answers = {}

    def run():
        def service(url):
            body = next((body for end, body in answers.items() if url.endswith(end)), None)
            return (200, body, None) if body else (503, None, "HTTP 503")
        return {r.step: r.items for r in weekly_refresh(spark, tables, destination, service, home=home).collect()}

    def written():
        return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
                for top in (destination, os.path.join(home, "tables"))
                for folder, _, names in os.walk(top) for name in names if not name.startswith(("_", "."))}

    assert run()["rows_race_results"] == 1
    before = written()
    quiet = run()
    assert quiet["files_published"] == 0 and quiet["rows_race_results"] == 1
    assert written() == before

    answers["/tst/2024/1/results.json"] = results_body(2024, 1, [result("b", "1")])
    blocked = os.path.join(destination, "RaceResults.csv")
    os.rename(blocked, blocked + ".kept")
    os.mkdir(blocked)  # a folder in the file's place makes publishing it fail
    with pytest.raises(PublishError):
        run()
    os.rmdir(blocked)
    answers.clear()
    assert run()["rows_race_results"] == 2
    with open(blocked) as file:
        assert len(file.readlines()) == 3
    after = written()
    old = [path for path in before if "2023" in path]
    assert old and all(after[path] == before[path] for path in old)


@pytest.mark.parametrize("last_season", [2025, None])
def test_running_championships_get_the_calendars_of_new_seasons(spark, scratch, last_season):
    tables, home = os.path.join(scratch, "tables"), os.path.join(scratch, "home")
    log(spark, [response(1, "season", 2024, None, calendar_body(2024, [1]))]
        ).write.parquet(os.path.join(tables, "api_responses.parquet"))
    spark.createDataFrame([(1, "tst", "Test Series", None, "http://example.invalid", 2024, None, [10, 5], True),
                           (2, "old", "Old Series", None, "http://example.invalid", 2023, 2024, [10, 5], False)],
                          CHAMPIONSHIPS_DDL).write.parquet(os.path.join(tables, "championships.parquet"))
    spark.createDataFrame([], EXPORT_DDL).write.parquet(os.path.join(tables, "export_files.parquet"))
    calendar = calendar_body(2025, [1, 2])

    def service(url):
        return (200, calendar, None) if url.endswith("/2025.json") else (404, None, "HTTP 404")

    weekly_refresh(spark, tables, os.path.join(scratch, "published"), service, last_season=last_season, home=home)
    asked = spark.read.parquet(os.path.join(home, "answers")).where("kind = 'season'")
    last = last_season or dt.datetime.now(dt.timezone.utc).year
    assert {(r.series, r.season) for r in asked.collect()} == {
        ("old", 2023), ("old", 2024), *(("tst", season) for season in range(2024, last + 1))}
    stored = spark.read.parquet(os.path.join(home, "tables", "season_calendar"))
    assert stored.where("requested_season = 2025").count() == 2


def test_later_runs_take_added_responses_whatever_their_ids(spark, scratch):
    tables, home, destination = (os.path.join(scratch, name) for name in ("tables", "home", "published"))
    stored = os.path.join(tables, "api_responses.parquet")
    log(spark, [response(10, "season", 2023, None, calendar_body(2023, [1, 2, 3])),
                response(11, "results", 2023, 1, results_body(2023, 1, [result("a", "1")]))]).write.parquet(stored)
    spark.createDataFrame([(1, "tst", "Test Series", None, "http://example.invalid", 2023, 2023, [10, 5], True)],
                          CHAMPIONSHIPS_DDL).write.parquet(os.path.join(tables, "championships.parquet"))
    spark.createDataFrame([], EXPORT_DDL).write.parquet(os.path.join(tables, "export_files.parquet"))

    def run():
        steps = weekly_refresh(spark, tables, destination, lambda url: (404, None, "HTTP 404"), home=home)
        return {r.step: r.items for r in steps.collect()}

    assert run()["rows_race_results"] == 1
    # one id below those of the first run, one right after them
    log(spark, [response(5, "results", 2023, 2, results_body(2023, 2, [result("b", "1")])),
                response(12, "results", 2023, 3, results_body(2023, 3, [result("c", "1")]))]
        ).write.mode("append").parquet(stored)
    assert run()["rows_race_results"] == 3
    with open(os.path.join(destination, "RaceResults.csv")) as file:
        assert len(file.readlines()) == 4
    ids = spark.read.parquet(stored, os.path.join(home, "answers")).select("response_id")
    assert ids.count() == ids.distinct().count()


def test_incremental_run_equals_a_full_rebuild(spark, data_root, scratch):
    tables, home, published = os.path.join(data_root, "odd"), os.path.join(scratch, "home"), os.path.join(scratch, "out")
    first = {(r.series, r.season): r for r in incremental_weekly_run(spark, tables, destination=published, home=home).collect()}
    log = read_responses(spark, tables)
    answers = spark.read.schema(log.schema).parquet(os.path.join(home, "answers"))
    key = ["kind", "series", "season", "round", "page_offset"]
    assert answers.count() == answers.select(*key).distinct().count() == sum(r.sent for r in first.values())
    # nothing that the plan lists with these answers is left unsent
    everything = log.unionByName(answers)
    left = next_fetch_plan(everything, read_championships(spark, tables)).select(*key).exceptAll(answers.select(*key))
    assert left.isEmpty()
    expected = flat_tables(everything)
    schemas = {name: table.schema for name, table in expected.items()}

    def rows():
        held = read_tables(spark, os.path.join(home, "tables"), schemas)
        return {name: Counter(map(tuple, table.collect())) for name, table in held.items()}

    after = rows()
    assert after == {name: Counter(map(tuple, table.collect())) for name, table in expected.items()}
    assert os.path.exists(os.path.join(published, "RaceResults.csv"))
    again = incremental_weekly_run(spark, tables, destination=published, home=home).collect()
    assert rows() == after
    assert all(r.table_rows == first[r.series, r.season].table_rows for r in again)

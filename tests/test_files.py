"""File outputs: names, headers, quoting, line ends, order, replacement and failures.

All file contents and names here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import time
from collections import Counter

import pytest

from pitlane.ingest.fetch import fetch
from pitlane.schemas import RACE_RESULTS
from pitlane.sinks.exports import merged_header, round_csv_export, write_all_season_file
from pitlane.sinks.files import write_single_csv
from pitlane.sinks.publish import PublishError, publish
from tests.builders import log, response, result, results_body

EXPORT_DDL = "path string, modified_at timestamp, length bigint, content binary"


def _export_files(spark, files: dict[str, str]):
    now = dt.datetime(2024, 1, 1)
    rows = [(p, now, len(t.encode()), bytearray(t.encode())) for p, t in files.items()]
    return spark.createDataFrame(rows, EXPORT_DDL)


def test_all_season_file_round_trip(spark, scratch):
    rows = log(spark, [response(1, "results", 2020, 1, results_body(2020, 1, [
        result("a", "1", points="25"),
        result("b", "2", points="12.5", Constructor={"name": 'Quantum "Wyvern", Works ', "nationality": "X"}),
        result("c", "\\N", points="0", status=None),
    ]))])
    from pitlane.plans.tables import race_results
    table = race_results(rows)
    target = os.path.join(scratch, "RaceResults.csv")
    write_all_season_file(table, RACE_RESULTS, target)
    raw = open(target, "rb").read().decode("utf-8")
    assert raw.count("\r\n") == 4 and "\n" not in raw.replace("\r\n", "")
    header, *lines = list(csv.reader(io.StringIO(raw, newline="")))
    assert header == merged_header(RACE_RESULTS) and len(header) == 14
    assert all(len(line) == 14 for line in lines)
    by_code = {line[6]: line for line in lines}
    assert [line[10] for line in lines] == ["25", "12.5", "0"]
    assert 'Quantum "Wyvern", Works ' in [line[13] for line in lines]
    assert by_code[""][11] == ""
    # replacing keeps exactly one file and the new content
    write_all_season_file(table.limit(0), RACE_RESULTS, target)
    assert open(target, "rb").read().decode() == ",".join(merged_header(RACE_RESULTS)) + "\r\n"


def test_round_files_named_ordered_and_headed(spark, scratch):
    rows = log(spark, [response(1, "results", 2020, 3, results_body(2020, 3, [
        result("z", "2"), result("y", "1"), result("x", None)]))])
    written = round_csv_export(rows, scratch).collect()
    assert [(r.path, r.table_name, r.data_rows) for r in written] == [
        ("tst/Results/2020/Round-3/RaceResults/2020-Round-3-RaceResults.csv", "RaceResults", 3)]
    text = open(os.path.join(scratch, written[0].path), encoding="utf-8").read()
    lines = text.split("\n")
    assert lines[0].startswith("Season,roundNum,raceNum,qualiPosition,racePosition")
    # document order, not position order; column 6 is the given name
    assert [line.split(",")[6] for line in lines[1:4]] == ["Z", "Y", "X"]
    assert lines[3].split(",")[4] == ""


def test_publish_carries_on_after_a_failed_file(spark, scratch):
    destination = os.path.join(scratch, "container")
    os.makedirs(destination)
    with open(os.path.join(destination, "blocked"), "w") as out:
        out.write("a file where a folder is needed")
    files = _export_files(spark, {"a/one.csv": "x\n", "blocked/two.csv": "y\n", "a/skip.txt": "z",
                                  "a/empty.csv": ""})
    with pytest.raises(PublishError):
        publish(files, destination, os.path.join(scratch, "manifest"))
    manifest = {r.name: r.status for r in
                publish(files, destination, os.path.join(scratch, "manifest2"), raise_on_failure=False).collect()}
    assert manifest == {"a/one.csv": "ok", "blocked/two.csv": "failed", "a/empty.csv": "ok"}
    assert open(os.path.join(destination, "a", "one.csv")).read() == "x\n"


def test_single_csv_of_many_parts(spark, scratch):
    target = os.path.join(scratch, "out", "table.csv")
    rows = spark.range(1000).selectExpr("id", "if(id = 7, 'two\nlines', ' é \"') AS name").repartition(7)
    assert write_single_csv(rows, target, ["Id", "Na,me"], "\r\n") == 1000
    with open(target, newline="", encoding="utf-8") as file:
        content = file.read()
    assert content.startswith('Id,"Na,me"\r\n') and content.endswith("\r\n")
    assert Counter(map(tuple, csv.reader(io.StringIO(content, newline="")))) == Counter(
        [("Id", "Na,me"), *((str(i), "two\nlines" if i == 7 else ' é "') for i in range(1000))])
    assert write_single_csv(rows.limit(0), target, ["Id", "Name"]) == 0
    assert open(target).read() == "Id,Name\n" and os.listdir(os.path.dirname(target)) == ["table.csv"]


def test_fetch_retries_then_records(spark):
    answers = {"http://example.invalid/ok": [(200, '{"MRData": {}}', None)],
               "http://example.invalid/flaky": [(503, None, "HTTP 503"), (200, '{"MRData": {}}', None)],
               "http://example.invalid/gone": [(404, None, "HTTP 404")]}

    def transport(url):
        queue = answers[url]
        return queue.pop(0) if len(queue) > 1 else queue[0]

    requests = spark.createDataFrame([(u,) for u in answers], "url string")
    got = {r.url: r.status for r in fetch(requests, transport=transport, tasks=1, pause=0.0).collect()}
    assert got == {"http://example.invalid/ok": 200, "http://example.invalid/flaky": 200,
                   "http://example.invalid/gone": 404}


def test_unreachable_host_costs_one_pause_not_one_a_request(spark, scratch):
    """The made-up host never answers; every try leaves a line in a file."""
    def transport(url):
        with open(os.path.join(scratch, url[-2:]), "a") as out:
            out.write("asked\n")
        return None, None, "unreachable"

    requests = spark.createDataFrame([(f"http://gone.invalid/{i}",) for i in range(10, 30)], "url string")
    got = fetch(requests, transport=transport, tasks=1, per_host=1, retries=2, pause=0.2).collect()
    assert len(got) == 20 and {(r.status, r.error) for r in got} == {(None, "unreachable")}
    assert {open(os.path.join(scratch, name)).read().count("asked") for name in os.listdir(scratch)} == {3}
    times = [r.fetched_at for r in got]
    assert (max(times) - min(times)).total_seconds() < 1


def test_fetch_bounds_requests_per_host_and_waits_as_told(spark, scratch):
    """Every request of the made-up hosts leaves its start and end time in a file."""
    def transport(url):
        start = time.time()
        time.sleep(0.3 if "slow" in url else 0.01)
        place = os.path.join(scratch, url.replace("/", "_"))
        asked_before = os.path.exists(place)
        with open(place, "a") as out:
            out.write(f"{start} {time.time()}\n")
        if url.endswith("busy"):
            return (200, "{}", None) if asked_before else (429, None, "HTTP 429", 0.5)
        return (429, None, "HTTP 429", 9999.0) if url.endswith("closed") else (200, "{}", None)

    urls = [f"http://{host}.invalid/{i}" for host in ("slow", "fast") for i in range(12)]
    urls += ["http://fast.invalid/busy", "http://fast.invalid/closed", None]
    requests = spark.createDataFrame([(url,) for url in urls], "url string").repartition(6)
    got = {r.url: (r.status, r.error) for r in fetch(requests, transport=transport, tasks=3, per_host=2, pause=0.0).collect()}
    assert len(got) == len(urls) and got[None] == (None, "no url")
    assert got["http://fast.invalid/busy"][0] == 200 and got["http://fast.invalid/closed"][0] == 429
    times = {name: [tuple(map(float, line.split())) for line in open(os.path.join(scratch, name))] for name in os.listdir(scratch)}
    assert len(times["http:__fast.invalid_closed"]) == 1
    first, second = times["http:__fast.invalid_busy"]
    assert second[0] - first[1] >= 0.5
    for host in ("slow", "fast"):
        spans = [span for name, held in times.items() if host in name for span in held]
        assert max(sum(a <= start < b for a, b in spans) for start, _ in spans) <= 2


def test_consolidation_job_writes_one_complete_file(spark, data_root, scratch):
    from pitlane.jobs.exports import consolidate_constructor_standings, consolidate_qualifying_results

    rows = consolidate_constructor_standings(spark, os.path.join(data_root, "sf0.01"), out=scratch)
    text = open(os.path.join(scratch, "ConstructorStandings.csv"), "rb").read().decode("utf-8")
    header, *lines = list(csv.reader(io.StringIO(text, newline="")))
    assert header == ["Series", "Season", "Round", "Constructor-Position", "Constrcutor", "Nation",
                      "Points", "Wins"]
    assert len(lines) == rows.count()
    assert any('"' in line[4] for line in lines)
    consolidate_qualifying_results(spark, os.path.join(data_root, "sf0.001"), out=scratch)
    assert os.path.exists(os.path.join(scratch, "QualiResults.csv"))


def test_round_files_come_straight_from_the_store(spark, scratch):
    from pitlane.sources.responses import stored_documents

    stored = log(spark, [response(1, "results", 2020, 3, results_body(2020, 3, [result("z", "2"), result("y", "1")])),
                         response(2, "season", 2020, None, "{}")])
    files = {}
    for name, more in (("picked", {}), ("stored", {"documents": stored_documents})):
        files[name] = [(r.path, r.data_rows, open(os.path.join(scratch, name, r.path)).read())
                       for r in round_csv_export(stored, os.path.join(scratch, name), **more).collect()]
    assert files["stored"] == files["picked"] and len(files["stored"]) == 1

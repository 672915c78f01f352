"""Reading an indented JSON document tree: one scan per kind, exact names only, strict parsing.

The documents and folder names are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest

from pitlane.operators.flatten import flatten
from pitlane.schemas import RACE_RESULTS, SEASON_CALENDAR
from pitlane.sources.documents import read_tree_calendars, read_tree_round_documents
from tests.builders import calendar_body, result, results_body


def _write(path: str, body: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(json.dumps(json.loads(body), indent=2, ensure_ascii=False))


def test_tree_reads_exact_names_only(spark, scratch):
    _write(f"{scratch}/year/2020.json", calendar_body(2020, [1, 2]))
    _write(f"{scratch}/Results/2020/Round-1/2020-Round1-RaceResults.json",
           results_body(2020, 1, [result("a", "1"), result("b", "2")]))
    _write(f"{scratch}/Results/2020/Round-2/2020-Round2-RaceResults.json",
           results_body(2020, 2, [result("a", "2")]))
    # a copy in a backup folder and a file under the wrong round are ignored
    _write(f"{scratch}/Results/2020-backup/Round-1/2020-backup-Round1-RaceResults.json",
           results_body(2020, 1, [result("z", "1")]))
    _write(f"{scratch}/Results/2020/Round-3/2020-Round4-RaceResults.json",
           results_body(2020, 4, [result("z", "1")]))
    races = read_tree_round_documents(spark, scratch, "results", "tst")
    assert sorted((r.season, r.round) for r in races.collect()) == [(2020, 1), (2020, 2)]
    assert flatten(races, RACE_RESULTS).count() == 3
    calendar = flatten(read_tree_calendars(spark, scratch, "tst"), SEASON_CALENDAR)
    assert sorted(r.round for r in calendar.collect()) == [1, 2]


def test_driver_lists_no_tree_files(spark, scratch):
    for season in (2020, 2021):
        _write(f"{scratch}/tst/year/{season}.json", calendar_body(season, [1]))
        _write(f"{scratch}/tst/Results/{season}/Round-1/{season}-Round1-RaceResults.json",
               results_body(season, 1, [result("a", "1")]))
    for documents in (read_tree_calendars(spark, scratch), read_tree_round_documents(spark, scratch, "results")):
        assert documents.inputFiles() == [] and documents.count() == 2


def test_truncated_tree_document_fails(spark, scratch):
    body = json.dumps(json.loads(results_body(2020, 1, [result("a", "1")])), indent=2)
    path = f"{scratch}/Results/2020/Round-1/2020-Round1-RaceResults.json"
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as out:
        out.write(body[: len(body) // 2])
    with pytest.raises(Exception):
        read_tree_round_documents(spark, scratch, "results", "tst").collect()

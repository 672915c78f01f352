"""The flat tables agree with a DuckDB statement of the same rules."""

from __future__ import annotations

import pytest

from pitlane.plans import tables, tables_sql
from pitlane.sources.tables import read_responses
from tests.support import assert_same_rows, duck

CASES = [
    ("season_calendar", tables.season_calendar, tables_sql.SEASON_CALENDAR_SQL),
    ("race_results", tables.race_results, tables_sql.RACE_RESULTS_SQL),
    ("qualifying_results", tables.qualifying_results, tables_sql.QUALIFYING_RESULTS_SQL),
    ("qualifying_all_seasons", tables.qualifying_all_seasons, tables_sql.QUALIFYING_ALL_SEASONS_SQL),
    ("driver_standings", tables.driver_standings, tables_sql.DRIVER_STANDINGS_SQL),
    ("constructor_standings", tables.constructor_standings, tables_sql.CONSTRUCTOR_STANDINGS_SQL),
    ("race_results_fastest_lap", tables.race_results_fastest_lap,
     tables_sql.RACE_RESULTS_FASTEST_LAP_SQL),
    ("race_sheet", lambda r: tables.race_sheet(r, "apx", 2024, 1), tables_sql.RACE_SHEET_SQL),
    ("transform_all", lambda r: tables.row_counts(tables.flat_tables(r)), tables_sql.TRANSFORM_ALL_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_flat_table_matches_sql(spark, tables_dir, name, plan, sql):
    responses = read_responses(spark, tables_dir)
    rows = assert_same_rows(plan(responses), duck(tables_dir), sql)
    assert rows > 0 or name == "race_sheet"

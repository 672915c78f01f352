"""Race and standings reports agree with an independent SQL statement of each rule."""

from __future__ import annotations

import pytest

from pitlane.plans import race_reports as rr
from pitlane.plans import reports_sql as sql
from pitlane.plans import standings_reports as sr
from pitlane.sources.tables import read_championships, read_responses
from tests.support import assert_same_rows, duck

CASES = [
    ("race_winners", rr.race_winners, sql.RACE_WINNERS_SQL),
    ("driver_season_summary", rr.driver_season_summary, sql.DRIVER_SEASON_SUMMARY_SQL),
    ("grid_to_finish_delta", rr.grid_to_finish_delta, sql.GRID_TO_FINISH_DELTA_SQL),
    ("finishing_status_counts", rr.finishing_status_counts, sql.FINISHING_STATUS_COUNTS_SQL),
    ("qualifying_race_join", rr.qualifying_race_join, sql.QUALIFYING_RACE_JOIN_SQL),
    ("teammate_qualifying_head_to_head", rr.teammate_qualifying_head_to_head,
     sql.TEAMMATE_QUALIFYING_HEAD_TO_HEAD_SQL),
    ("pole_to_win_rate", rr.pole_to_win_rate, sql.POLE_TO_WIN_RATE_SQL),
    ("driver_nationality_mix", rr.driver_nationality_mix, sql.DRIVER_NATIONALITY_MIX_SQL),
    ("circuit_history", rr.circuit_history, sql.CIRCUIT_HISTORY_SQL),
    ("fastest_lap_leaders", rr.fastest_lap_leaders, sql.FASTEST_LAP_LEADERS_SQL),
    ("qualifying_gap_to_pole", rr.qualifying_gap_to_pole, sql.QUALIFYING_GAP_TO_POLE_SQL),
    ("win_streaks", rr.win_streaks, sql.WIN_STREAKS_SQL),
    ("dnf_rate_by_constructor", rr.dnf_rate_by_constructor, sql.DNF_RATE_BY_CONSTRUCTOR_SQL),
    ("constructor_race_points", rr.constructor_race_points, sql.CONSTRUCTOR_RACE_POINTS_SQL),
    ("driver_career_summary", rr.driver_career_summary, sql.DRIVER_CAREER_SUMMARY_SQL),
    ("driver_profile_conflicts", rr.driver_profile_conflicts, sql.DRIVER_PROFILE_CONFLICTS_SQL),
    ("invalid_positions", rr.invalid_positions, sql.INVALID_POSITIONS_SQL),
    ("season_final_driver_standings", sr.season_final_driver_standings,
     sql.SEASON_FINAL_DRIVER_STANDINGS_SQL),
    ("season_final_constructor_standings", sr.season_final_constructor_standings,
     sql.SEASON_FINAL_CONSTRUCTOR_STANDINGS_SQL),
    ("constructor_points_share", sr.constructor_points_share, sql.CONSTRUCTOR_POINTS_SHARE_SQL),
    ("championship_leader_changes", sr.championship_leader_changes,
     sql.CHAMPIONSHIP_LEADER_CHANGES_SQL),
    ("driver_standings_movement", sr.driver_standings_movement, sql.DRIVER_STANDINGS_MOVEMENT_SQL),
    ("standings_points_drops", sr.standings_points_drops, sql.STANDINGS_POINTS_DROPS_SQL),
    ("points_reconciliation", sr.points_reconciliation, sql.POINTS_RECONCILIATION_SQL),
    ("circuit_lap_records", rr.circuit_lap_records, sql.CIRCUIT_LAP_RECORDS_SQL),
    ("champions_rescored", sr.champions_rescored, sql.CHAMPIONS_RESCORED_SQL),
    ("driver_head_to_head_races", rr.driver_head_to_head_races, sql.DRIVER_HEAD_TO_HEAD_RACES_SQL),
]


@pytest.mark.parametrize("name,plan,statement", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, tables_dir, name, plan, statement):
    assert_same_rows(plan(read_responses(spark, tables_dir)), duck(tables_dir), statement)


def test_results_with_championship(spark, tables_dir):
    df = rr.results_with_championship(read_responses(spark, tables_dir),
                                      read_championships(spark, tables_dir))
    assert_same_rows(df, duck(tables_dir), sql.RESULTS_WITH_CHAMPIONSHIP_SQL)

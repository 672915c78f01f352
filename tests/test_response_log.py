"""Response-log and request reports agree with an independent SQL statement of each rule."""

from __future__ import annotations

import pytest

from pitlane.plans import requests as rq
from pitlane.plans import response_log as rl
from pitlane.plans import response_log_sql as sql
from pitlane.sources.tables import read_championships, read_responses
from tests.support import assert_same_rows, duck

REQUEST_CASES = [
    ("series_coverage_report", rl.series_coverage_report, sql.SERIES_COVERAGE_REPORT_SQL),
    ("round_requests", rq.round_requests, sql.ROUND_REQUESTS_SQL),
    ("pending_requests", rq.pending_requests, sql.PENDING_REQUESTS_SQL),
    ("next_fetch_plan", rq.next_fetch_plan, sql.NEXT_FETCH_PLAN_SQL),
]


@pytest.mark.parametrize("name,plan,statement", REQUEST_CASES, ids=[c[0] for c in REQUEST_CASES])
def test_request_report_matches_sql(spark, tables_dir, name, plan, statement):
    df = plan(read_responses(spark, tables_dir), read_championships(spark, tables_dir))
    assert_same_rows(df, duck(tables_dir), statement)


def test_season_requests(spark, tables_dir):
    df = rq.season_requests(read_championships(spark, tables_dir))
    assert_same_rows(df, duck(tables_dir), sql.SEASON_REQUESTS_SQL)

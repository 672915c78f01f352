"""Jobs for the race, standings and response-log reports."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from pitlane.plans import race_reports, requests, response_log, standings_reports
from pitlane.plans import calendar_changes as calendars
from pitlane.plans.table_sql import SEASON_REVIEW_SQL, sql
from pitlane.plans.tables import flat_tables
from pitlane.session import scratch_dir
from pitlane.sinks.tables import read_partitioned, write_partitioned
from pitlane.sources.tables import read_championships, read_responses, read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_responses(spark, root)


def race_winners(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.race_winners(_log(spark, root))


def driver_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.driver_season_summary(_log(spark, root))


def grid_to_finish_delta(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.grid_to_finish_delta(_log(spark, root))


def finishing_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.finishing_status_counts(_log(spark, root))


def qualifying_race_join(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.qualifying_race_join(_log(spark, root))


def teammate_qualifying_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.teammate_qualifying_head_to_head(_log(spark, root))


def driver_head_to_head_races(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.driver_head_to_head_races(_log(spark, root))


def pole_to_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.pole_to_win_rate(_log(spark, root))


def driver_nationality_mix(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.driver_nationality_mix(_log(spark, root))


def circuit_history(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.circuit_history(_log(spark, root))


def fastest_lap_leaders(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.fastest_lap_leaders(_log(spark, root))


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.circuit_lap_records(_log(spark, root))


def qualifying_gap_to_pole(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.qualifying_gap_to_pole(_log(spark, root))


def win_streaks(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.win_streaks(_log(spark, root))


def dnf_rate_by_constructor(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.dnf_rate_by_constructor(_log(spark, root))


def constructor_race_points(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.constructor_race_points(_log(spark, root))


def results_with_championship(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.results_with_championship(_log(spark, root), read_championships(spark, root))


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.driver_career_summary(_log(spark, root))


def driver_profile_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.driver_profile_conflicts(_log(spark, root))


def driver_name_lookup(spark: SparkSession, root: str, query: str = "de var") -> DataFrame:
    return race_reports.driver_name_lookup(_log(spark, root), query)


def invalid_positions(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.invalid_positions(_log(spark, root))


def approx_distinct_drivers(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.approx_distinct_drivers(_log(spark, root))


def approx_qualifying_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.approx_qualifying_quantiles(_log(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return race_reports.preview_rows(_log(spark, root), n)


def calendar_sql(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.calendar_sql(_log(spark, root))


def season_final_driver_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings_reports.season_final_driver_standings(_log(spark, root))


def season_final_constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings_reports.season_final_constructor_standings(_log(spark, root))


def driver_standings_movement(spark: SparkSession, root: str) -> DataFrame:
    return standings_reports.driver_standings_movement(_log(spark, root))


def standings_points_drops(spark: SparkSession, root: str) -> DataFrame:
    return standings_reports.standings_points_drops(_log(spark, root))


def constructor_points_share(spark: SparkSession, root: str) -> DataFrame:
    return standings_reports.constructor_points_share(_log(spark, root))


def championship_leader_changes(spark: SparkSession, root: str) -> DataFrame:
    return standings_reports.championship_leader_changes(_log(spark, root))


def points_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return standings_reports.points_reconciliation(_log(spark, root))


def latest_documents(spark: SparkSession, root: str) -> DataFrame:
    return response_log.latest_documents(_log(spark, root))


def accepted_rounds(spark: SparkSession, root: str) -> DataFrame:
    return response_log.accepted_rounds(_log(spark, root))


def failed_rounds(spark: SparkSession, root: str) -> DataFrame:
    return response_log.failed_rounds(_log(spark, root))


def truncated_responses(spark: SparkSession, root: str) -> DataFrame:
    return response_log.truncated_responses(_log(spark, root))


def rejected_responses(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine invalid responses, bodies included, then report them."""
    quarantine = posixpath.join(scratch_dir(spark, "quarantine"), "rejected_responses")
    rejected = response_log.rejected_responses(_log(spark, root), with_body=True)
    rejected.write.mode("overwrite").partitionBy("kind").parquet(quarantine)
    stored = spark.read.schema(rejected.schema).parquet(quarantine)
    return stored.select("response_id", "kind", "series", "season", "round", "status", "reason")


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return response_log.duplicate_deliveries(_log(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return response_log.late_arrivals(_log(spark, root))


def fetch_runs(spark: SparkSession, root: str) -> DataFrame:
    return response_log.fetch_runs(_log(spark, root))


def document_changes(spark: SparkSession, root: str) -> DataFrame:
    return response_log.document_changes(_log(spark, root))


def fetch_latency_by_host(spark: SparkSession, root: str) -> DataFrame:
    return response_log.fetch_latency_by_host(_log(spark, root))


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    return response_log.data_freshness(_log(spark, root))


def stitch_pages(spark: SparkSession, root: str) -> DataFrame:
    return response_log.stitch_pages(_log(spark, root))


def series_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return response_log.series_coverage_report(_log(spark, root), read_championships(spark, root))


def calendar_round_gaps(spark: SparkSession, root: str) -> DataFrame:
    return response_log.calendar_round_gaps(_log(spark, root))


def points_gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    return standings_reports.points_gap_to_leader(_log(spark, root))


def dashboard_race_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The wide table behind the dashboard, written partitioned by series and season."""
    out = out or posixpath.join(scratch_dir(spark, "dashboard"), "race_table")
    table = race_reports.dashboard_race_table(_log(spark, root))
    write_partitioned(table, out)
    return read_partitioned(spark, out, table.schema)


def fetch_schedule(spark: SparkSession, root: str, per_second: int = 4) -> DataFrame:
    """When to send each request of the next run, host by host."""
    plan = requests.next_fetch_plan(_log(spark, root), read_championships(spark, root))
    return requests.fetch_schedule(plan, per_second)


def grid_penalty_report(spark: SparkSession, root: str) -> DataFrame:
    return race_reports.grid_penalty_report(_log(spark, root))


def calendar_changes(spark: SparkSession, root: str) -> DataFrame:
    return calendars.calendar_changes(read_table(spark, root, "calendar_fetches"))


def sql_across_tables(spark: SparkSession, root: str, query: str = SEASON_REVIEW_SQL) -> DataFrame:
    """Answer any SQL query over the five flat tables; by default, how each season went."""
    return sql(spark, query, **flat_tables(_log(spark, root), share_gate=True))


def season_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.season_requests(read_championships(spark, root))


def round_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.round_requests(_log(spark, root), read_championships(spark, root))


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.pending_requests(_log(spark, root), read_championships(spark, root))


def next_fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    return requests.next_fetch_plan(_log(spark, root), read_championships(spark, root))


def champions_rescored(spark: SparkSession, root: str) -> DataFrame:
    return standings_reports.champions_rescored(_log(spark, root))

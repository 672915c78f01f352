"""Reports over race and qualifying entries.

All of them start from the counted entries of :mod:`pitlane.operators.entries`
and use grouped aggregation, which Spark combines map-side before the shuffle,
so a championship holding a large share of the rows does not overload a task.
Where a report needs a per-group total next to each row, it aggregates first and
joins the small result back instead of running a window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import is_dnf, lap_ms
from pitlane.functions.text import fold_name, fold_text
from pitlane.operators.entries import qualifying_entries, result_entries
from pitlane.operators.flatten import field, unnest
from pitlane.plans.standings_reports import points_gap_to_leader
from pitlane.plans.tables import qualifying_all_seasons, race_results, season_calendar
from pitlane.sources.responses import landed_documents

RACE = ["series", "season", "round"]


def race_winners(responses: DataFrame) -> DataFrame:
    """The classified winner (position 1) of every race that has results."""
    return (result_entries(responses).where(F.col("position") == 1)
            .select("series", "season", "round", "race_name", "driver_id", "given_name",
                    "family_name", "constructor", "points"))


def driver_season_summary(responses: DataFrame) -> DataFrame:
    """Starts, wins, podiums, race points, best finish and retirements per driver and season."""
    entries = result_entries(responses)
    return (entries.groupBy("series", "season", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") <= 3).alias("podiums"),
        F.sum(F.coalesce(F.col("points"), F.lit(0))).cast("decimal(12,2)").alias("race_points"),
        F.min("position").alias("best_position"),
        F.count_if(is_dnf(F.col("status"))).alias("dnfs")))


def grid_to_finish_delta(responses: DataFrame) -> DataFrame:
    """Places gained (positive) or lost between grid and finish; unknown for pit-lane starts."""
    entries = result_entries(responses)
    known = F.col("grid").isNotNull() & (F.col("grid") != 0) & F.col("position").isNotNull()
    return entries.select("series", "season", "round", "driver_id", "grid", "position",
                          F.when(known, F.col("grid") - F.col("position")).alias("delta"))


def finishing_status_counts(responses: DataFrame) -> DataFrame:
    """Race entries per finishing status (exact text) per championship and season."""
    return (result_entries(responses).groupBy("series", "season", "status")
            .agg(F.count(F.lit(1)).alias("entries")))


def qualifying_race_join(responses: DataFrame) -> DataFrame:
    """Each driver's qualifying position next to grid slot and race finish."""
    qualifying = qualifying_entries(responses).select(
        *RACE, "driver_id", F.col("position").alias("qualifying_position"))
    race = result_entries(responses).select(*RACE, "driver_id", "grid",
                                            F.col("position").alias("race_position"))
    return qualifying.join(race, RACE + ["driver_id"], "inner").select(
        *RACE, "driver_id", "qualifying_position", "grid", "race_position")


def dashboard_race_table(responses: DataFrame) -> DataFrame:
    """Every race entry with its circuit, its qualifying position and the driver's championship standing after the race.

    Entries are neither lost nor doubled: what is added has one row per key, and an
    entry without a match keeps nulls.  Standings are as published.
    """
    first = Window.partitionBy(*RACE).orderBy(*[F.col(c).asc_nulls_last() for c in ("race_date", "circuit_name", "country")])
    races = (season_calendar(responses).withColumn("_pick", F.row_number().over(first)).where(F.col("_pick") == 1)
             .select(*RACE, "circuit_name", "country", "race_date"))
    qualifying = qualifying_entries(responses).select(*RACE, "driver_id", F.col("position").alias("qualifying_position"))
    standings = points_gap_to_leader(responses).select(
        *RACE, "driver_id", F.col("position").alias("championship_position"), F.col("points").alias("championship_points"))
    entries = result_entries(responses).select(
        *RACE, "driver_id", "constructor", "grid", "position", "status", F.col("points").alias("race_points"))
    return (entries.join(races, RACE, "left").join(qualifying, [*RACE, "driver_id"], "left")
            .join(standings, [*RACE, "driver_id"], "left")
            .select(*entries.columns, "circuit_name", "country", "race_date", "qualifying_position",
                    "championship_position", "championship_points"))


def grid_penalty_report(responses: DataFrame) -> DataFrame:
    """Entries that did not start from where they qualified; a pit-lane start (grid 0) always counts."""
    pit_lane = F.col("grid") == 0
    moved = qualifying_race_join(responses).where(
        F.col("qualifying_position").isNotNull() & (pit_lane | (F.col("grid") != F.col("qualifying_position"))))
    return moved.withColumns({
        "places_lost": F.when(~pit_lane, F.col("grid") - F.col("qualifying_position")), "pit_lane": pit_lane})


def _head_to_head(entries: DataFrame) -> DataFrame:
    """Ordered teammate pairs per (series, season, team): shared rounds and rounds ahead.

    Each driver's season with a team is first reduced to one row holding a map
    of round to position (entries are one per driver and round).  Drivers are
    then paired once per (series, season, team), so the join emits exactly the
    driver-teammate pairs of the result rather than pairs per round; shared
    rounds and rounds ahead are counted on the maps.
    """
    team_season = ["series", "season", "constructor"]
    seasons = (entries.where(F.col("position").isNotNull() & F.col("round").isNotNull())
               .groupBy(*team_season, "driver_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("round", "position"))).alias("rounds")))
    mates = seasons.select(*team_season, F.col("driver_id").alias("teammate_id"),
                           F.col("rounds").alias("mate_rounds"))
    pairs = seasons.join(mates, team_season, "inner").where(F.col("driver_id") != F.col("teammate_id"))
    shared = F.array_intersect(F.map_keys("rounds"), F.map_keys("mate_rounds"))
    ahead = F.filter(shared, lambda r: F.col("rounds")[r] < F.col("mate_rounds")[r])
    counted = pairs.select(*team_season, "driver_id", "teammate_id",
                           F.size(shared).cast("bigint").alias("sessions"),
                           F.size(ahead).cast("bigint").alias("ahead"))
    return counted.where(F.col("sessions") > 0)


def teammate_qualifying_head_to_head(responses: DataFrame) -> DataFrame:
    """How often each driver out-qualified each teammate, per season and team."""
    return _head_to_head(qualifying_entries(responses))


def driver_head_to_head_races(responses: DataFrame) -> DataFrame:
    """How often each driver finished ahead of each teammate, per season and team.

    Races count when both drivers of the pair have a classified (numeric)
    position in them for that team; ``races`` is their number, ``ahead`` those
    where the driver finished in front.
    """
    pairs = _head_to_head(result_entries(responses))
    return pairs.withColumnRenamed("sessions", "races")


def pole_to_win_rate(responses: DataFrame) -> DataFrame:
    """Share of each season's races won from pole position."""
    winners = result_entries(responses).where(F.col("position") == 1)
    races = winners.groupBy(*RACE).agg(
        F.max((F.col("grid") == 1).cast("int")).alias("from_pole"))
    return (races.groupBy("series", "season").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("from_pole") == 1).alias("pole_wins"))
        .withColumn("rate", (F.col("pole_wins") / F.col("races")).cast("double")))


def driver_nationality_mix(responses: DataFrame) -> DataFrame:
    """Distinct drivers per nationality (exact text) per championship and season."""
    return (result_entries(responses).groupBy("series", "season", "nationality")
            .agg(F.count_distinct("driver_id").alias("drivers")))


def circuit_history(responses: DataFrame) -> DataFrame:
    """Races held and seasons spanned per circuit (name trimmed) in each championship."""
    calendar = season_calendar(responses).withColumn("circuit_name", F.trim("circuit_name"))
    return calendar.groupBy("series", "circuit_name").agg(
        F.count(F.lit(1)).alias("races"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("country").alias("countries"))


def fastest_lap_leaders(responses: DataFrame) -> DataFrame:
    """The quickest race lap of every race reporting lap times; ties to the smaller driver id."""
    laps = (result_entries(responses).withColumn("lap_ms", lap_ms(F.col("fastest_lap")))
            .where(F.col("lap_ms").isNotNull()))
    best = laps.groupBy(*RACE).agg(
        F.min(F.struct("lap_ms", "driver_id", "fastest_lap")).alias("best"))
    return best.select(*RACE, "best.driver_id", "best.fastest_lap", "best.lap_ms")


def circuit_lap_records(responses: DataFrame) -> DataFrame:
    """The quickest race lap ever reported at each circuit (name trimmed) of a championship.

    Ties go to the earlier season and round, then the smaller driver id.
    """
    laps = (result_entries(responses)
            .withColumns({"lap_ms": lap_ms(F.col("fastest_lap")),
                          "circuit_name": F.trim("circuit_name")})
            .where(F.col("lap_ms").isNotNull()))
    best = laps.groupBy("series", "circuit_name").agg(
        F.min(F.struct("lap_ms", "season", "round", "driver_id", "fastest_lap")).alias("best"))
    return best.select("series", "circuit_name", "best.season", "best.round", "best.driver_id",
                       "best.fastest_lap", "best.lap_ms")


def qualifying_gap_to_pole(responses: DataFrame) -> DataFrame:
    """Each qualifier's best session time and its gap to the fastest of the round."""
    entries = qualifying_entries(responses).withColumn(
        "best_ms", F.least(lap_ms(F.col("q1_time")), lap_ms(F.col("q2_time")),
                           lap_ms(F.col("q3_time"))))
    pole = entries.groupBy(*RACE).agg(F.min("best_ms").alias("pole_ms"))
    return (entries.join(pole, RACE, "left")
            .select(*RACE, "driver_id", "position", "best_ms",
                    (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms")))


def win_streaks(responses: DataFrame) -> DataFrame:
    """Longest run of consecutive race wins per driver and season.

    Races are numbered within their season from the distinct rounds that have
    entries (a few dozen per season), so the numbering window stays small; a
    run of wins is then a group of equal ``race_no - win_no``.
    """
    entries = result_entries(responses)
    races = entries.select(*RACE).distinct().withColumn(
        "race_no", F.row_number().over(Window.partitionBy("series", "season").orderBy("round")))
    wins = (entries.where(F.col("position") == 1).select(*RACE, "driver_id").distinct()
            .join(races, RACE))
    by_driver = Window.partitionBy("series", "season", "driver_id").orderBy("race_no")
    runs = (wins.withColumn("run", F.col("race_no") - F.row_number().over(by_driver))
            .groupBy("series", "season", "driver_id", "run").agg(F.count(F.lit(1)).alias("length")))
    return runs.groupBy("series", "season", "driver_id").agg(
        F.max("length").cast("int").alias("longest_streak"),
        F.sum("length").cast("bigint").alias("wins"))


def dnf_rate_by_constructor(responses: DataFrame) -> DataFrame:
    """Share of each team's entries per season that did not finish."""
    return (result_entries(responses).groupBy("series", "season", "constructor").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_dnf(F.col("status"))).alias("dnfs"))
        .withColumn("rate", (F.col("dnfs") / F.col("entries")).cast("double")))


def constructor_race_points(responses: DataFrame) -> DataFrame:
    """Points each team scored in each race, summed over its drivers."""
    return (result_entries(responses).groupBy(*RACE, "constructor").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.coalesce(F.col("points"), F.lit(0))).cast("decimal(12,2)").alias("points")))


def results_with_championship(responses: DataFrame, championships: DataFrame) -> DataFrame:
    """Race results with the championship's display name (trimmed) and category."""
    names = championships.select(F.col("series_code").alias("series"),
                                 F.trim("series_name").alias("series_name"), "category")
    return (race_results(responses).join(names, "series", "left")
            .select("series", "season", "round", "driver_code", "position", "points",
                    "constructor", "series_name", "category"))


def driver_career_summary(responses: DataFrame) -> DataFrame:
    """Career totals per driver within a championship."""
    return result_entries(responses).groupBy("series", "driver_id").agg(
        F.count_distinct("season").alias("seasons"),
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.sum(F.coalesce(F.col("points"), F.lit(0))).cast("decimal(14,2)").alias("race_points"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"))


def driver_profile_conflicts(responses: DataFrame) -> DataFrame:
    """Drivers whose name or nationality differs between their entries."""
    variant = F.struct("given_name", "family_name", "nationality")
    return (result_entries(responses).groupBy("series", "driver_id").agg(
        F.count_distinct(variant).alias("variants"),
        F.count(F.lit(1)).alias("entries"))
        .where(F.col("variants") > 1))


def driver_name_lookup(responses: DataFrame, query: str) -> DataFrame:
    """Drivers whose full name contains ``query``, ignoring case, accents and extra blanks.

    The name is folded after reducing to distinct drivers, so the Python step
    sees each driver once.
    """
    rows = unnest(landed_documents(responses, "results"), "results", ["series"])
    drivers = rows.select(
        "series", field("item", "Driver.driverId").alias("driver_id"),
        field("item", "Driver.givenName").alias("given_name"),
        field("item", "Driver.familyName").alias("family_name")).distinct()
    needle = fold_text(query) or ""
    full_name = F.concat(F.col("given_name"), F.lit(" "), F.col("family_name"))
    return drivers.where(fold_name(full_name).contains(needle))


def invalid_positions(responses: DataFrame) -> DataFrame:
    """Result and qualifying entries whose position is absent or not a whole number."""
    def positions(kind: str, docs: DataFrame) -> DataFrame:
        rows = unnest(docs, kind, ["series"])
        return rows.select(
            F.lit(kind).alias("kind"), "series",
            field("table", "season").try_cast("int").alias("season"),
            field("table", "round").try_cast("int").alias("round"),
            field("item", "Driver.driverId").alias("driver_id"),
            field("item", "position").alias("position_text"))
    both = positions("results", landed_documents(responses, "results")).unionByName(
        positions("qualifying", landed_documents(responses, "qualifying")))
    whole = F.col("position_text").rlike(r"^[+-]?[0-9]+$")
    return both.where(F.col("position_text").isNull() | ~whole).distinct()


def approx_distinct_drivers(responses: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct drivers per championship (HyperLogLog++, mergeable map-side)."""
    return (result_entries(responses).groupBy("series")
            .agg(F.approx_count_distinct("driver_id", relative_error).cast("double")
                 .alias("drivers_estimate")))


def approx_qualifying_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of first-session times per season."""
    times = (qualifying_all_seasons(responses).withColumn("q1_ms", lap_ms(F.col("q1_time")))
             .where(F.col("q1_ms").isNotNull()))
    return times.groupBy("series", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("q1_ms", 0.5, accuracy).cast("double").alias("median_q1_ms"),
        F.percentile_approx("q1_ms", 0.9, accuracy).cast("double").alias("p90_q1_ms"))


def preview_rows(responses: DataFrame, n: int = 20) -> DataFrame:
    """A few race-result rows for inspection; which rows is unspecified."""
    return race_results(responses).limit(n)


def calendar_sql(responses: DataFrame, view_name: str = "season_calendar") -> DataFrame:
    """Register the flat calendar as a SQL view (replacing any) and query it in order."""
    calendar = season_calendar(responses)
    calendar.createOrReplaceTempView(view_name)
    return calendar.sparkSession.sql(
        f"SELECT * FROM {view_name} "
        "ORDER BY series, season ASC NULLS LAST, round ASC NULLS LAST")


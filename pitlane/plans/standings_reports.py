"""Reports over the championship standings as the service published them.

Standings are never recomputed from results: positions and points are taken as
sent.  "Previous round" steps run a window per driver or team and season, whose
size is the number of rounds in a season; per-season totals are aggregated and
joined back rather than computed by a window over a whole season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.entries import result_entries
from pitlane.plans.tables import constructor_standings, driver_standings

SEASON = ["series", "season"]
POINTS_SCHEME = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)  # for positions 1, 2 and so on


def final_round_rows(standings: DataFrame) -> DataFrame:
    """The rows of the greatest round of each (series, season)."""
    last = standings.groupBy(*SEASON).agg(F.max("round").alias("round"))
    return standings.join(last, SEASON + ["round"], "left_semi")


def season_final_driver_standings(responses: DataFrame) -> DataFrame:
    return final_round_rows(driver_standings(responses))


def season_final_constructor_standings(responses: DataFrame) -> DataFrame:
    return final_round_rows(constructor_standings(responses))


def _one_per(rows: DataFrame, key: list[str], order: list) -> DataFrame:
    pick = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_pick", F.row_number().over(pick)).where("_pick = 1").drop("_pick")


def _with_previous(rows: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """Add ``previous_round`` and ``previous_<c>`` from the entity's greatest earlier round."""
    history = Window.partitionBy(*SEASON, entity).orderBy("round")
    rows = rows.where(F.col("round").isNotNull())
    added = {"previous_round": F.lag("round").over(history)}
    added.update({f"previous_{c}": F.lag(c).over(history) for c in columns})
    return rows.withColumns(added).where(F.col("previous_round").isNotNull())


def driver_standings_movement(responses: DataFrame) -> DataFrame:
    """Change of each driver's position and points since their previous standings round."""
    rows = _one_per(driver_standings(responses), SEASON + ["round", "driver_id"],
                    [F.col("position").asc_nulls_last(), F.col("points").desc_nulls_last()])
    moved = _with_previous(rows, "driver_id", ["position", "points"])
    return moved.select(
        *SEASON, "round", "driver_id", "previous_round",
        (F.col("previous_position") - F.col("position")).alias("position_change"),
        (F.col("points") - F.col("previous_points")).cast("decimal(9,2)").alias("points_change"))


def points_gap_to_leader(responses: DataFrame) -> DataFrame:
    """Each driver's published points behind the published leader after every standings round.

    The gap is negative where the service ranks a driver with more points lower, and
    null in a round without a position 1.
    """
    rows = _one_per(driver_standings(responses), SEASON + ["round", "driver_id"],
                    [F.col("position").asc_nulls_last(), F.col("points").desc_nulls_last()])
    leader = F.min(F.when(F.col("position") == 1, F.struct(
        F.col("driver_id").isNull().alias("unnamed"), "driver_id", "points"))).over(Window.partitionBy(*SEASON, "round"))
    return rows.withColumn("_leader", leader).select(
        *SEASON, "round", "driver_id", "position", "points", F.col("_leader.driver_id").alias("leader_id"),
        F.col("_leader.points").alias("leader_points"),
        (F.col("_leader.points") - F.col("points")).cast("decimal(10,2)").alias("gap"))


def standings_points_drops(responses: DataFrame) -> DataFrame:
    """Teams whose championship points fell from one standings round to the next."""
    rows = _one_per(constructor_standings(responses), SEASON + ["round", "constructor"],
                    [F.col("points").desc_nulls_last()])
    stepped = _with_previous(rows, "constructor", ["points"])
    return (stepped.where(F.col("points") < F.col("previous_points"))
            .select(*SEASON, "round", "constructor", "previous_round", "previous_points", "points"))


def constructor_points_share(responses: DataFrame) -> DataFrame:
    """Each team's share of all points after the season's last standings round."""
    final = season_final_constructor_standings(responses)
    totals = final.groupBy(*SEASON).agg(F.sum("points").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("points") / F.col("_total")).cast("double")
    return (final.join(totals, SEASON, "left")
            .select(*SEASON, "constructor", "points", share.alias("share")))


def championship_leader_changes(responses: DataFrame) -> DataFrame:
    """How often the drivers' championship lead changed hands in each season."""
    leaders = (driver_standings(responses)
               .where((F.col("position") == 1) & F.col("round").isNotNull())
               .groupBy(*SEASON, "round").agg(F.min("driver_id").alias("leader"))
               .where(F.col("leader").isNotNull()))
    in_order = Window.partitionBy(*SEASON).orderBy("round")
    steps = leaders.withColumn("_before", F.lag("leader").over(in_order))
    return steps.groupBy(*SEASON).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(F.col("_before").isNotNull() & (F.col("_before") != F.col("leader")))
        .alias("changes"),
        F.max_by("leader", "round").alias("final_leader"))


def points_reconciliation(responses: DataFrame) -> DataFrame:
    """Race points summed from results next to the final published standings, per driver.

    Published standings are never replaced: this only shows where they and the
    race results disagree (points from other sessions, corrections, missing
    rounds).  A driver present on one side only has null on the other.
    """
    race = (result_entries(responses).groupBy(*SEASON, "driver_id")
            .agg(F.sum(F.coalesce(F.col("points"), F.lit(0))).cast("decimal(12,2)").alias("race_points")))
    final = _one_per(season_final_driver_standings(responses), SEASON + ["driver_id"],
                     [F.col("position").asc_nulls_last(), F.col("points").desc_nulls_last()])
    published = final.select(*SEASON, "driver_id", F.col("round").alias("final_round"),
                             F.col("points").cast("decimal(12,2)").alias("standings_points"))
    both = race.join(published, SEASON + ["driver_id"], "full")
    difference = (F.col("standings_points") - F.col("race_points")).cast("decimal(12,2)")
    return both.select(*SEASON, "driver_id", "final_round", "race_points", "standings_points",
                       difference.alias("difference"),
                       F.coalesce(difference == 0, F.lit(False)).alias("agrees"))


def champions_rescored(responses: DataFrame, scheme: tuple[int, ...] = POINTS_SCHEME) -> DataFrame:
    """Every season by one points scheme, next to the place that the service published.

    Only classified entries score: those whose position text is a number.  Drivers
    with equal points and wins share a place.
    """
    entries = result_entries(responses, extra={"position_text": ("item", "positionText")})
    classified = F.col("position_text").rlike("^[+-]?[0-9]+$")
    scored = F.when(classified & F.col("position").between(1, len(scheme)), F.get(F.array(*map(F.lit, scheme)), F.col("position") - 1))
    seasons = entries.groupBy(*SEASON, "driver_id").agg(
        F.sum(F.coalesce(scored, F.lit(0))).cast("long").alias("points"),
        F.count_if(classified & (F.col("position") == 1)).alias("wins"))
    best_first = Window.partitionBy(*SEASON).orderBy(F.col("points").desc(), F.col("wins").desc())  # one row a driver
    placed = seasons.withColumn("place", F.rank().over(best_first))
    published = (season_final_driver_standings(responses).groupBy(*SEASON, "driver_id")
                 .agg(F.min("position").alias("published_place")))
    key = [*SEASON, "driver_id"]
    return (placed.join(published, [placed[c].eqNullSafe(published[c]) for c in key], "left")
            .select(*[placed[c] for c in key], "points", "wins", "place", "published_place"))

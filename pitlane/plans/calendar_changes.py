"""Races that moved between successive fetches of a season's calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import to_date, to_int
from pitlane.schemas import document_schema


def _races(calendar):
    """The races of a calendar, same-named ones numbered by round (unknown last), then place."""
    races = F.transform(calendar, lambda race, place: F.struct(
        race["raceName"].alias("name"), to_int(race["round"]).alias("round"), to_date(race["date"]).alias("date"),
        F.trim(race["Circuit"]["circuitName"]).alias("circuit"), place.alias("place")))

    def order(race):
        return F.struct(race["round"].isNull(), race["round"], race["place"])

    return F.transform(races, lambda race: race.withField("occurrence", F.size(F.filter(
        races, lambda other: other["name"].eqNullSafe(race["name"]) & (order(other) <= order(race))))))


def calendar_changes(fetches: DataFrame) -> DataFrame:
    """One row per race whose round, date or circuit differs from the fetch before.

    Only valid calendars with races count, each response once.  Races pair up by name
    and occurrence; one found in only one of two calendars is no change.  A fetch is
    reduced to its few dozen races before the fetches of a season are put in order.
    """
    doc = F.from_json("body", document_schema("season")).getField("MRData")
    parsed = (fetches.where(F.col("status") == 200)
              .select("series", "season", "response_id", "fetched_at", doc["RaceTable"]["Races"].alias("calendar")))
    valid = parsed.dropDuplicates(["response_id"]).where(F.size("calendar") > 0)
    history = Window.partitionBy("series", "season").orderBy("fetched_at", "response_id")
    pairs = (valid.withColumn("races", _races(F.col("calendar"))).drop("calendar")
             .withColumn("earlier", F.lag("races").over(history)).where(F.col("earlier").isNotNull()))
    rows = pairs.select("series", "season", "response_id", "fetched_at", "earlier", F.explode("races").alias("new"))
    old = F.filter("earlier", lambda race: race["name"].eqNullSafe(F.col("new.name"))
                   & (race["occurrence"] == F.col("new.occurrence")))
    rows = rows.withColumn("old", F.get(old, F.lit(0))).where(F.col("old").isNotNull())
    moved = [~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in ("round", "date", "circuit")]
    return rows.where(moved[0] | moved[1] | moved[2]).select(
        "series", "season", "response_id", "fetched_at", F.col("new.name").alias("race_name"), "new.occurrence",
        *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in ("round", "date", "circuit")
          for side in ("old", "new")])

"""SQL over the flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Per championship and season: races, entries, qualifiers, and who leads after the last standings round.
SEASON_REVIEW_SQL = """
WITH driver_leaders AS (
  SELECT series, season, round, min(CASE WHEN position = 1 THEN driver_id END) AS leader
  FROM driver_standings GROUP BY series, season, round),
team_leaders AS (
  SELECT series, season, round, min(CASE WHEN position = 1 THEN constructor END) AS leader
  FROM constructor_standings GROUP BY series, season, round),
facts AS (
  SELECT series, season, count(*) AS races, 0 AS entries, 0 AS qualifiers,
         CAST(NULL AS STRING) AS champion, CAST(NULL AS STRING) AS champion_team
  FROM season_calendar GROUP BY series, season
  UNION ALL SELECT series, season, 0, count(*), 0, NULL, NULL FROM race_results GROUP BY series, season
  UNION ALL SELECT series, season, 0, 0, count(*), NULL, NULL FROM qualifying_results GROUP BY series, season
  UNION ALL SELECT series, season, 0, 0, 0, max_by(leader, round), NULL FROM driver_leaders GROUP BY series, season
  UNION ALL SELECT series, season, 0, 0, 0, NULL, max_by(leader, round) FROM team_leaders GROUP BY series, season)
SELECT series, season, sum(races) AS races, sum(entries) AS entries, sum(qualifiers) AS qualifiers,
       max(champion) AS champion, max(champion_team) AS champion_team
FROM facts GROUP BY series, season
"""


def sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Answer ``query`` over ``tables``, each offered under its name in place of any earlier one."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query)

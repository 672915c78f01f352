"""The race and standings reports written as plain SQL (DuckDB dialect).

Each statement restates a report of :mod:`pitlane.plans.race_reports` or
:mod:`pitlane.plans.standings_reports` over the stored tables, so the test suite
can compare the Spark plans with an independent formulation.
"""

from pitlane.plans.tables_sql import (CONSTRUCTOR_STANDINGS_SQL, DRIVER_STANDINGS_SQL,
                                      LANDED_DOCUMENTS_CTE, RACE_RESULTS_SQL, SEASON_CALENDAR_SQL,
                                      int_sql, text_sql)

_RESULT_ELEMENTS = f"""
{LANDED_DOCUMENTS_CTE},
result_races AS (
    SELECT l.series, l.page_offset, l.body,
           unnest(json_extract(l.body, '$.MRData.RaceTable.Races[*]')) AS race,
           generate_subscripts(json_extract(l.body, '$.MRData.RaceTable.Races[*]'), 1) AS ri
    FROM landed l WHERE l.kind = 'results'
),
result_items AS (
    SELECT series, page_offset, body, race, ri,
           unnest(json_extract(race, '$.Results[*]')) AS item,
           generate_subscripts(json_extract(race, '$.Results[*]'), 1) AS ei
    FROM result_races
),
result_elements AS (
    SELECT series,
           {int_sql(text_sql('body', 'MRData.RaceTable.season'))} AS season,
           {int_sql(text_sql('body', 'MRData.RaceTable.round'))} AS round,
           {text_sql('race', 'raceName')} AS race_name,
           {int_sql(text_sql('item', 'grid'))} AS grid,
           {int_sql(text_sql('item', 'position'))} AS position,
           {text_sql('item', 'positionText')} AS position_text,
           {text_sql('item', 'Driver.driverId')} AS driver_id,
           {text_sql('item', 'Driver.givenName')} AS given_name,
           {text_sql('item', 'Driver.familyName')} AS family_name,
           {text_sql('item', 'Driver.nationality')} AS nationality,
           TRY_CAST({text_sql('item', 'points')} AS DECIMAL(9,2)) AS points,
           {text_sql('item', 'status')} AS status,
           {text_sql('item', 'FastestLap.Time.time')} AS fastest_lap,
           {text_sql('item', 'Constructor.name')} AS constructor,
           {text_sql('race', 'Circuit.circuitName')} AS circuit_name,
           page_offset, ri, ei
    FROM result_items
),
entries AS (
    SELECT * FROM result_elements
    QUALIFY row_number() OVER (PARTITION BY series, season, round, driver_id
                               ORDER BY position ASC NULLS LAST, page_offset, ri, ei) = 1
)"""

_QUALIFYING_ENTRIES = f"""
quali_races AS (
    SELECT l.series, l.page_offset, l.body,
           unnest(json_extract(l.body, '$.MRData.RaceTable.Races[*]')) AS race,
           generate_subscripts(json_extract(l.body, '$.MRData.RaceTable.Races[*]'), 1) AS ri
    FROM landed l WHERE l.kind = 'qualifying'
),
quali_items AS (
    SELECT series, page_offset, body, race, ri,
           unnest(json_extract(race, '$.QualifyingResults[*]')) AS item,
           generate_subscripts(json_extract(race, '$.QualifyingResults[*]'), 1) AS ei
    FROM quali_races
),
quali_elements AS (
    SELECT series,
           {int_sql(text_sql('body', 'MRData.RaceTable.season'))} AS season,
           {int_sql(text_sql('body', 'MRData.RaceTable.round'))} AS round,
           {int_sql(text_sql('item', 'position'))} AS position,
           {text_sql('item', 'Driver.driverId')} AS driver_id,
           {text_sql('item', 'Constructor.name')} AS constructor,
           {text_sql('item', 'Q1')} AS q1, {text_sql('item', 'Q2')} AS q2,
           {text_sql('item', 'Q3')} AS q3,
           page_offset, ri, ei
    FROM quali_items
),
quali_entries AS (
    SELECT series, season, round, position, driver_id, constructor, q1 AS q1_time,
           CASE WHEN season >= 2006 AND position <= 15 THEN q2 END AS q2_time,
           CASE WHEN season >= 2006 AND position <= 10 THEN q3 END AS q3_time
    FROM quali_elements
    QUALIFY row_number() OVER (PARTITION BY series, season, round, driver_id
                               ORDER BY position ASC NULLS LAST, page_offset, ri, ei) = 1
)"""


def _lap_ms(expr: str) -> str:
    pattern = "'^([0-9]+):([0-9]{2})\\.([0-9]{3})$'"
    return (f"CASE WHEN regexp_matches({expr}, {pattern}) THEN "
            f"CAST(regexp_extract({expr}, {pattern}, 1) AS BIGINT) * 60000 + "
            f"CAST(regexp_extract({expr}, {pattern}, 2) AS BIGINT) * 1000 + "
            f"CAST(regexp_extract({expr}, {pattern}, 3) AS BIGINT) END")


_DNF = "coalesce(NOT (status = 'Finished' OR starts_with(status, '+')), true)"

RACE_WINNERS_SQL = f"""WITH {_RESULT_ELEMENTS}
SELECT series, season, round, race_name, driver_id, given_name, family_name, constructor, points
FROM entries WHERE position = 1"""

DRIVER_SEASON_SUMMARY_SQL = f"""WITH {_RESULT_ELEMENTS}
SELECT series, season, driver_id, count(*) AS starts,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position <= 3) AS podiums,
       CAST(sum(coalesce(points, 0)) AS DECIMAL(12,2)) AS race_points,
       min(position) AS best_position,
       count(*) FILTER (WHERE {_DNF}) AS dnfs
FROM entries GROUP BY series, season, driver_id"""

GRID_TO_FINISH_DELTA_SQL = f"""WITH {_RESULT_ELEMENTS}
SELECT series, season, round, driver_id, grid, position,
       CASE WHEN grid IS NOT NULL AND grid <> 0 AND position IS NOT NULL THEN grid - position END AS delta
FROM entries"""

FINISHING_STATUS_COUNTS_SQL = f"""WITH {_RESULT_ELEMENTS}
SELECT series, season, status, count(*) AS entries FROM entries GROUP BY series, season, status"""

QUALIFYING_RACE_JOIN_SQL = f"""WITH {_RESULT_ELEMENTS}, {_QUALIFYING_ENTRIES}
SELECT q.series, q.season, q.round, q.driver_id, q.position AS qualifying_position, e.grid,
       e.position AS race_position
FROM quali_entries q JOIN entries e
  ON q.series = e.series AND q.season = e.season AND q.round = e.round AND q.driver_id = e.driver_id"""

TEAMMATE_QUALIFYING_HEAD_TO_HEAD_SQL = f"""WITH {_RESULT_ELEMENTS}, {_QUALIFYING_ENTRIES},
q AS (SELECT * FROM quali_entries WHERE position IS NOT NULL)
SELECT a.series, a.season, a.constructor, a.driver_id, b.driver_id AS teammate_id,
       count(*) AS sessions, count(*) FILTER (WHERE a.position < b.position) AS ahead
FROM q a JOIN q b ON a.series = b.series AND a.season = b.season AND a.round = b.round
  AND a.constructor = b.constructor AND a.driver_id <> b.driver_id
GROUP BY ALL"""

POLE_TO_WIN_RATE_SQL = f"""WITH {_RESULT_ELEMENTS},
races AS (SELECT series, season, round, bool_or(grid = 1) AS pole
          FROM entries WHERE position = 1 GROUP BY ALL)
SELECT series, season, count(*) AS races, count(*) FILTER (WHERE pole) AS pole_wins,
       CAST(count(*) FILTER (WHERE pole) AS DOUBLE) / count(*) AS rate
FROM races GROUP BY series, season"""

DRIVER_NATIONALITY_MIX_SQL = f"""WITH {_RESULT_ELEMENTS}
SELECT series, season, nationality, count(DISTINCT driver_id) AS drivers FROM entries GROUP BY ALL"""

CIRCUIT_HISTORY_SQL = f"""WITH calendar AS ({SEASON_CALENDAR_SQL})
SELECT series, trim(circuit_name) AS circuit_name, count(*) AS races, min(season) AS first_season,
       max(season) AS last_season, count(DISTINCT country) AS countries
FROM calendar GROUP BY series, trim(circuit_name)"""

FASTEST_LAP_LEADERS_SQL = f"""WITH {_RESULT_ELEMENTS},
laps AS (SELECT *, {_lap_ms('fastest_lap')} AS lap_ms FROM entries)
SELECT series, season, round, driver_id, fastest_lap, lap_ms FROM laps WHERE lap_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series, season, round
                           ORDER BY lap_ms, driver_id NULLS FIRST) = 1"""

QUALIFYING_GAP_TO_POLE_SQL = f"""WITH {_RESULT_ELEMENTS}, {_QUALIFYING_ENTRIES},
best AS (SELECT *, least({_lap_ms('q1_time')}, {_lap_ms('q2_time')}, {_lap_ms('q3_time')}) AS best_ms
         FROM quali_entries)
SELECT series, season, round, driver_id, position, best_ms,
       best_ms - min(best_ms) OVER (PARTITION BY series, season, round) AS gap_ms
FROM best"""

WIN_STREAKS_SQL = f"""WITH {_RESULT_ELEMENTS},
races AS (SELECT series, season, round,
                 row_number() OVER (PARTITION BY series, season ORDER BY round) AS race_no
          FROM (SELECT DISTINCT series, season, round FROM entries)),
wins AS (SELECT DISTINCT e.series, e.season, e.round, e.driver_id, r.race_no
         FROM entries e JOIN races r USING (series, season, round) WHERE e.position = 1),
runs AS (SELECT series, season, driver_id,
                race_no - row_number() OVER (PARTITION BY series, season, driver_id
                                             ORDER BY race_no) AS run
         FROM wins)
SELECT series, season, driver_id, CAST(max(n) AS INTEGER) AS longest_streak, sum(n) AS wins
FROM (SELECT series, season, driver_id, run, count(*) AS n FROM runs GROUP BY ALL)
GROUP BY series, season, driver_id"""

DNF_RATE_BY_CONSTRUCTOR_SQL = f"""WITH {_RESULT_ELEMENTS}
SELECT series, season, constructor, count(*) AS entries,
       count(*) FILTER (WHERE {_DNF}) AS dnfs,
       CAST(count(*) FILTER (WHERE {_DNF}) AS DOUBLE) / count(*) AS rate
FROM entries GROUP BY ALL"""

CONSTRUCTOR_RACE_POINTS_SQL = f"""WITH {_RESULT_ELEMENTS}
SELECT series, season, round, constructor, count(*) AS entries,
       CAST(sum(coalesce(points, 0)) AS DECIMAL(12,2)) AS points
FROM entries GROUP BY ALL"""

DRIVER_CAREER_SUMMARY_SQL = f"""WITH {_RESULT_ELEMENTS}
SELECT series, driver_id, count(DISTINCT season) AS seasons, count(*) AS starts,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(sum(coalesce(points, 0)) AS DECIMAL(14,2)) AS race_points,
       min(season) AS first_season, max(season) AS last_season
FROM entries GROUP BY series, driver_id"""

DRIVER_PROFILE_CONFLICTS_SQL = f"""WITH {_RESULT_ELEMENTS}
SELECT series, driver_id, count(DISTINCT (given_name, family_name, nationality)) AS variants,
       count(*) AS entries
FROM entries GROUP BY series, driver_id HAVING variants > 1"""

INVALID_POSITIONS_SQL = f"""WITH {_RESULT_ELEMENTS}, {_QUALIFYING_ENTRIES},
raw AS (
    SELECT 'results' AS kind, series,
           {int_sql(text_sql('body', 'MRData.RaceTable.season'))} AS season,
           {int_sql(text_sql('body', 'MRData.RaceTable.round'))} AS round,
           {text_sql('item', 'Driver.driverId')} AS driver_id,
           {text_sql('item', 'position')} AS position_text
    FROM result_items
    UNION ALL
    SELECT 'qualifying', series,
           {int_sql(text_sql('body', 'MRData.RaceTable.season'))},
           {int_sql(text_sql('body', 'MRData.RaceTable.round'))},
           {text_sql('item', 'Driver.driverId')}, {text_sql('item', 'position')}
    FROM quali_items
)
SELECT DISTINCT * FROM raw
WHERE position_text IS NULL OR NOT regexp_full_match(position_text, '[+-]?[0-9]+')"""

SEASON_FINAL_DRIVER_STANDINGS_SQL = f"""WITH s AS ({DRIVER_STANDINGS_SQL})
SELECT s.* FROM s JOIN (SELECT series, season, max(round) AS round FROM s GROUP BY ALL) m
  USING (series, season, round)"""

SEASON_FINAL_CONSTRUCTOR_STANDINGS_SQL = f"""WITH s AS ({CONSTRUCTOR_STANDINGS_SQL})
SELECT s.* FROM s JOIN (SELECT series, season, max(round) AS round FROM s GROUP BY ALL) m
  USING (series, season, round)"""

CONSTRUCTOR_POINTS_SHARE_SQL = f"""WITH f AS ({SEASON_FINAL_CONSTRUCTOR_STANDINGS_SQL})
SELECT series, season, constructor, points,
       CASE WHEN sum(points) OVER w <> 0 THEN CAST(points AS DOUBLE) / sum(points) OVER w END AS share
FROM f WINDOW w AS (PARTITION BY series, season)"""

CHAMPIONSHIP_LEADER_CHANGES_SQL = f"""WITH s AS ({DRIVER_STANDINGS_SQL}),
leaders AS (SELECT series, season, round, min(driver_id) AS leader FROM s
            WHERE position = 1 AND round IS NOT NULL GROUP BY ALL HAVING leader IS NOT NULL),
steps AS (SELECT *, lag(leader) OVER (PARTITION BY series, season ORDER BY round) AS before
          FROM leaders)
SELECT series, season, count(*) AS rounds, count(*) FILTER (WHERE before <> leader) AS changes,
       arg_max(leader, round) AS final_leader
FROM steps GROUP BY series, season"""

DRIVER_STANDINGS_MOVEMENT_SQL = f"""WITH s AS ({DRIVER_STANDINGS_SQL}),
one AS (SELECT * FROM s WHERE round IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series, season, round, driver_id
                                   ORDER BY position ASC NULLS LAST, points DESC NULLS LAST) = 1),
stepped AS (SELECT *, lag(round) OVER w AS previous_round, lag(position) OVER w AS previous_position,
                   lag(points) OVER w AS previous_points
            FROM one WINDOW w AS (PARTITION BY series, season, driver_id ORDER BY round))
SELECT series, season, round, driver_id, previous_round, previous_position - position AS position_change,
       CAST(points - previous_points AS DECIMAL(9,2)) AS points_change
FROM stepped WHERE previous_round IS NOT NULL"""

STANDINGS_POINTS_DROPS_SQL = f"""WITH s AS ({CONSTRUCTOR_STANDINGS_SQL}),
one AS (SELECT * FROM s WHERE round IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series, season, round, constructor
                                   ORDER BY points DESC NULLS LAST) = 1),
stepped AS (SELECT *, lag(round) OVER w AS previous_round, lag(points) OVER w AS previous_points
            FROM one WINDOW w AS (PARTITION BY series, season, constructor ORDER BY round))
SELECT series, season, round, constructor, previous_round, previous_points, points
FROM stepped WHERE previous_round IS NOT NULL AND points < previous_points"""

RESULTS_WITH_CHAMPIONSHIP_SQL = f"""
SELECT r.series, r.season, r.round, r.driver_code, r.position, r.points, r.constructor,
       trim(c.series_name) AS series_name, c.category
FROM ({RACE_RESULTS_SQL}) r LEFT JOIN championships c ON r.series = c.series_code"""

POINTS_RECONCILIATION_SQL = f"""WITH {_RESULT_ELEMENTS},
s AS ({DRIVER_STANDINGS_SQL}),
race AS (SELECT series, season, driver_id, CAST(sum(coalesce(points, 0)) AS DECIMAL(12,2)) AS race_points
         FROM entries GROUP BY ALL),
last_round AS (SELECT series, season, max(round) AS round FROM s GROUP BY ALL),
final AS (SELECT s.* FROM s JOIN last_round USING (series, season, round)
          QUALIFY row_number() OVER (PARTITION BY series, season, driver_id
                                     ORDER BY position ASC NULLS LAST, points DESC NULLS LAST) = 1),
both_sides AS (SELECT coalesce(r.series, f.series) AS series, coalesce(r.season, f.season) AS season,
                      coalesce(r.driver_id, f.driver_id) AS driver_id, f.round AS final_round,
                      r.race_points, CAST(f.points AS DECIMAL(12,2)) AS standings_points
               FROM race r FULL JOIN final f
                 ON r.series = f.series AND r.season = f.season AND r.driver_id = f.driver_id)
SELECT series, season, driver_id, final_round, race_points, standings_points,
       CAST(standings_points - race_points AS DECIMAL(12,2)) AS difference,
       coalesce(standings_points - race_points = 0, false) AS agrees
FROM both_sides"""

# The counted race entries (one per driver and race) as a CTE list ending in ``entries``.
RESULT_ENTRIES_CTE = _RESULT_ELEMENTS

CIRCUIT_LAP_RECORDS_SQL = f"""WITH {_RESULT_ELEMENTS},
laps AS (SELECT *, trim(circuit_name) AS circuit, {_lap_ms('fastest_lap')} AS lap_ms FROM entries)
SELECT series, circuit AS circuit_name, season, round, driver_id, fastest_lap, lap_ms
FROM laps WHERE lap_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series, circuit
                           ORDER BY lap_ms, season, round, driver_id NULLS FIRST) = 1"""

DRIVER_HEAD_TO_HEAD_RACES_SQL = f"""WITH {_RESULT_ELEMENTS},
q AS (SELECT * FROM entries WHERE position IS NOT NULL)
SELECT a.series, a.season, a.constructor, a.driver_id, b.driver_id AS teammate_id,
       count(*) AS races, count(*) FILTER (WHERE a.position < b.position) AS ahead
FROM q a JOIN q b ON a.series = b.series AND a.season = b.season AND a.round = b.round
  AND a.constructor = b.constructor AND a.driver_id <> b.driver_id
GROUP BY ALL"""

CHAMPIONS_RESCORED_SQL = f"""WITH {_RESULT_ELEMENTS},
s AS ({SEASON_FINAL_DRIVER_STANDINGS_SQL}),
published AS (SELECT series, season, driver_id, min(position) AS published_place FROM s GROUP BY ALL),
scored AS (SELECT *, regexp_full_match(position_text, '[+-]?[0-9]+') AS classified FROM entries),
seasons AS (SELECT series, season, driver_id,
                   CAST(sum(CASE WHEN classified AND position BETWEEN 1 AND 10
                                 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END) AS BIGINT) AS points,
                   count(*) FILTER (WHERE classified AND position = 1) AS wins
            FROM scored GROUP BY ALL)
SELECT a.series, a.season, a.driver_id, points, wins,
       rank() OVER (PARTITION BY a.series, a.season ORDER BY points DESC, wins DESC) AS place, published_place
FROM seasons a LEFT JOIN published p
  ON a.series IS NOT DISTINCT FROM p.series AND a.season IS NOT DISTINCT FROM p.season
 AND a.driver_id IS NOT DISTINCT FROM p.driver_id"""

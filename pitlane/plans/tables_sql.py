"""The flat tables written as plain SQL over the stored tables (DuckDB dialect).

These statements restate what the Spark plans in :mod:`pitlane.plans.tables`
compute, row for row, in a second engine; the test suite runs both and compares.
They are a specification aid, not part of the pipeline.
"""

# Current valid document per request, and the race-results gate for round documents.
LANDED_DOCUMENTS_CTE = """
valid AS (
    SELECT * FROM api_responses
    WHERE status = 200
      AND CASE WHEN json_valid(body) THEN json_type(body, '$.MRData') = 'OBJECT' ELSE false END
),
current_docs AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY kind, series, season, round, page_offset
                               ORDER BY fetched_at DESC, response_id DESC) = 1
),
landed AS (
    SELECT * FROM current_docs c
    WHERE c.kind IN ('season', 'results')
       OR EXISTS (SELECT 1 FROM valid r WHERE r.kind = 'results' AND r.series = c.series
                  AND r.season = c.season AND r.round = c.round)
)"""


def int_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({expr}) AS INTEGER) END")


def text_sql(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '$.{path}')"


SEASON_CALENDAR_SQL = f"""
WITH {LANDED_DOCUMENTS_CTE}
SELECT l.series,
       {int_sql(text_sql('l.body', 'MRData.RaceTable.season'))} AS season,
       {int_sql(text_sql('r.race', 'round'))} AS round,
       {text_sql('r.race', 'raceName')} AS race_name,
       {text_sql('r.race', 'Circuit.circuitName')} AS circuit_name,
       {text_sql('r.race', 'Circuit.Location.country')} AS country,
       {text_sql('r.race', 'Circuit.Location.locality')} AS city,
       CASE WHEN regexp_full_match({text_sql('r.race', 'date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST({text_sql('r.race', 'date')} AS DATE) END AS race_date
FROM landed l, unnest(json_extract(l.body, '$.MRData.RaceTable.Races[*]')) AS r(race)
WHERE l.kind = 'season'
"""

_RACE_COLUMNS = f"""
       {int_sql(text_sql('l.body', 'MRData.RaceTable.season'))} AS season,
       {int_sql(text_sql('l.body', 'MRData.RaceTable.round'))} AS round,
       {text_sql('r.race', 'raceName')} AS race_name"""

RACE_RESULTS_SQL = f"""
WITH {LANDED_DOCUMENTS_CTE}
SELECT l.series, {_RACE_COLUMNS},
       {int_sql(text_sql('e.item', 'grid'))} AS grid,
       {int_sql(text_sql('e.item', 'position'))} AS position,
       {text_sql('e.item', 'Driver.code')} AS driver_code,
       {text_sql('e.item', 'Driver.givenName')} AS given_name,
       {text_sql('e.item', 'Driver.familyName')} AS family_name,
       {text_sql('e.item', 'Driver.nationality')} AS nationality,
       TRY_CAST({text_sql('e.item', 'points')} AS DECIMAL(9,2)) AS points,
       {text_sql('e.item', 'status')} AS status,
       {text_sql('e.item', 'Time.time')} AS gap,
       {text_sql('e.item', 'Constructor.name')} AS constructor
FROM landed l, unnest(json_extract(l.body, '$.MRData.RaceTable.Races[*]')) AS r(race),
     unnest(json_extract(r.race, '$.Results[*]')) AS e(item)
WHERE l.kind = 'results'
"""

_QUALIFYING_SELECT = f"""
WITH {LANDED_DOCUMENTS_CTE},
rows AS (
    SELECT l.series, {_RACE_COLUMNS},
           {int_sql(text_sql('e.item', 'position'))} AS position,
           {text_sql('e.item', 'Driver.code')} AS driver_code,
           {text_sql('e.item', 'Driver.givenName')} AS given_name,
           {text_sql('e.item', 'Driver.familyName')} AS family_name,
           {text_sql('e.item', 'Driver.nationality')} AS nationality,
           {text_sql('e.item', 'Constructor.name')} AS constructor,
           {text_sql('e.item', 'Q1')} AS q1_time,
           {text_sql('e.item', 'Q2')} AS q2,
           {text_sql('e.item', 'Q3')} AS q3
    FROM landed l, unnest(json_extract(l.body, '$.MRData.RaceTable.Races[*]')) AS r(race),
         unnest(json_extract(r.race, '$.QualifyingResults[*]')) AS e(item)
    WHERE l.kind = 'qualifying'
)
SELECT series, season, round, race_name, position, driver_code, given_name, family_name,
       nationality, constructor, q1_time,
       CASE WHEN season >= 2006 AND position <= 15 THEN q2 END AS q2_time,
       CASE WHEN season >= 2006 AND position <= 10 THEN q3 END AS q3_time
FROM rows"""

QUALIFYING_RESULTS_SQL = _QUALIFYING_SELECT + "\nWHERE season >= 2017\n"
QUALIFYING_ALL_SEASONS_SQL = _QUALIFYING_SELECT + "\n"

_STANDINGS_HEAD = f"""
       {int_sql(text_sql('l.body', 'MRData.StandingsTable.season'))} AS season,
       {int_sql(text_sql('l.body', 'MRData.StandingsTable.round'))} AS round"""

DRIVER_STANDINGS_SQL = f"""
WITH {LANDED_DOCUMENTS_CTE}
SELECT l.series, {_STANDINGS_HEAD},
       {int_sql(text_sql('e.item', 'position'))} AS position,
       {text_sql('e.item', 'Driver.driverId')} AS driver_id,
       {text_sql('e.item', 'Driver.givenName')} AS given_name,
       {text_sql('e.item', 'Driver.familyName')} AS family_name,
       {text_sql('e.item', 'Driver.nationality')} AS nationality,
       TRY_CAST({text_sql('e.item', 'points')} AS DECIMAL(9,2)) AS points
FROM landed l, unnest(json_extract(l.body, '$.MRData.StandingsTable.StandingsLists[*]')) AS s(list),
     unnest(json_extract(s.list, '$.DriverStandings[*]')) AS e(item)
WHERE l.kind = 'driverStandings'
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
WITH {LANDED_DOCUMENTS_CTE}
SELECT l.series, {_STANDINGS_HEAD},
       {int_sql(text_sql('e.item', 'position'))} AS position,
       {text_sql('e.item', 'Constructor.name')} AS constructor,
       {text_sql('e.item', 'Constructor.nationality')} AS nationality,
       TRY_CAST({text_sql('e.item', 'points')} AS DECIMAL(9,2)) AS points,
       {int_sql(text_sql('e.item', 'wins'))} AS wins
FROM landed l, unnest(json_extract(l.body, '$.MRData.StandingsTable.StandingsLists[*]')) AS s(list),
     unnest(json_extract(s.list, '$.ConstructorStandings[*]')) AS e(item)
WHERE l.kind = 'constructorStandings'
"""

RACE_RESULTS_FASTEST_LAP_SQL = f"""
WITH {LANDED_DOCUMENTS_CTE}
SELECT l.series, {_RACE_COLUMNS},
       {int_sql(text_sql('e.item', 'grid'))} AS grid,
       {int_sql(text_sql('e.item', 'position'))} AS position,
       {text_sql('e.item', 'Driver.code')} AS driver_code,
       {text_sql('e.item', 'Driver.givenName')} AS given_name,
       {text_sql('e.item', 'Driver.familyName')} AS family_name,
       {text_sql('e.item', 'Driver.nationality')} AS nationality,
       TRY_CAST({text_sql('e.item', 'points')} AS DECIMAL(9,2)) AS points,
       {text_sql('e.item', 'status')} AS status,
       {text_sql('e.item', 'FastestLap.Time.time')} AS fastest_lap,
       {text_sql('e.item', 'Time.time')} AS gap,
       {text_sql('e.item', 'Constructor.name')} AS constructor
FROM landed l, unnest(json_extract(l.body, '$.MRData.RaceTable.Races[*]')) AS r(race),
     unnest(json_extract(r.race, '$.Results[*]')) AS e(item)
WHERE l.kind = 'results'
"""

RACE_SHEET_SQL = f"""
SELECT season, grid, position, driver_code, given_name, family_name, nationality, points,
       fastest_lap, gap, constructor
FROM ({RACE_RESULTS_FASTEST_LAP_SQL}) WHERE series = 'apx' AND season = 2024 AND round = 1
"""

TRANSFORM_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, series, season, count(*) AS rows FROM ({statement}) GROUP BY ALL"
    for name, statement in [("season_calendar", SEASON_CALENDAR_SQL),
                            ("race_results", RACE_RESULTS_SQL),
                            ("qualifying_results", QUALIFYING_RESULTS_SQL),
                            ("driver_standings", DRIVER_STANDINGS_SQL),
                            ("constructor_standings", CONSTRUCTOR_STANDINGS_SQL)])

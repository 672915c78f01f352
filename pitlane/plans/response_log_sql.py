"""The response-log and request reports written as plain SQL (DuckDB dialect).

Each statement restates a report of :mod:`pitlane.plans.response_log` or
:mod:`pitlane.plans.requests` over the stored tables, for comparison in tests.
"""

from pitlane.plans.tables_sql import int_sql, text_sql

_CHECKED = """
checked AS (
    SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body)
                       THEN json_type(body, '$.MRData') = 'OBJECT' ELSE false END, false) AS ok
    FROM api_responses
)"""


def _items(body: str = "body") -> str:
    def inner(outer: str, name: str) -> str:
        return (f"coalesce(list_sum(list_transform(json_extract({body}, '$.MRData.{outer}[*].{name}'), "
                f"lambda x: json_array_length(x))), 0)")
    return (f"CASE kind WHEN 'season' THEN coalesce(json_array_length({body}, '$.MRData.RaceTable.Races'), 0) "
            f"WHEN 'results' THEN {inner('RaceTable.Races', 'Results')} "
            f"WHEN 'qualifying' THEN {inner('RaceTable.Races', 'QualifyingResults')} "
            f"WHEN 'driverStandings' THEN {inner('StandingsTable.StandingsLists', 'DriverStandings')} "
            f"WHEN 'constructorStandings' THEN {inner('StandingsTable.StandingsLists', 'ConstructorStandings')} END")


_TOTAL = int_sql(text_sql("body", "MRData.total"))

LATEST_DOCUMENTS_SQL = f"""WITH {_CHECKED},
current_docs AS (SELECT * FROM checked WHERE ok
    QUALIFY row_number() OVER (PARTITION BY kind, series, season, round, page_offset
                               ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT kind, series, season, round, page_offset, response_id, fetched_at, {_TOTAL} AS total,
       CAST({_items()} AS INTEGER) AS items, {_items()} = 0 AS empty
FROM current_docs"""

ACCEPTED_ROUNDS_SQL = f"""WITH {_CHECKED}
SELECT series, season, round, min(fetched_at) FILTER (WHERE kind = 'results') AS first_accepted_at,
       CAST(count(DISTINCT kind) AS INTEGER) AS documents
FROM checked WHERE ok AND kind IN ('results', 'qualifying', 'driverStandings', 'constructorStandings')
GROUP BY series, season, round
HAVING count(*) FILTER (WHERE kind = 'results') > 0"""

FAILED_ROUNDS_SQL = f"""WITH {_CHECKED}
SELECT series, season, round,
       count(DISTINCT response_id) FILTER (WHERE kind = 'results') AS attempts,
       arg_max(status, (fetched_at, response_id)) FILTER (WHERE kind = 'results') AS last_status
FROM checked WHERE kind IN ('results', 'qualifying', 'driverStandings', 'constructorStandings')
GROUP BY series, season, round
HAVING count(*) FILTER (WHERE kind = 'results' AND ok) = 0"""

TRUNCATED_RESPONSES_SQL = f"""WITH {_CHECKED}
SELECT DISTINCT response_id, kind, series, season, round, page_offset, {_TOTAL} AS total,
       {int_sql(text_sql('body', 'MRData.limit'))} AS page_limit
FROM checked WHERE ok AND {_TOTAL} > {int_sql(text_sql('body', 'MRData.limit'))}"""

REJECTED_RESPONSES_SQL = f"""WITH {_CHECKED}
SELECT DISTINCT response_id, kind, series, season, round, status,
       CASE WHEN status IS NULL THEN 'transport' WHEN status <> 200 THEN 'http'
            ELSE 'unparseable' END AS reason
FROM checked WHERE NOT ok"""

DUPLICATE_DELIVERIES_SQL = """
SELECT response_id, count(*) AS copies, count(DISTINCT (response_id, kind, series, season, round,
       page_offset, url, status, body, error, fetched_at, landed_at)) = 1 AS identical
FROM api_responses GROUP BY response_id HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_responses),
late AS (SELECT * FROM r WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000)
SELECT l.response_id, l.kind, l.series, l.season, l.round, l.fetched_at, l.landed_at,
       CAST(floor((epoch_us(l.landed_at) - epoch_us(l.fetched_at)) / 1000000) AS BIGINT) AS delay_seconds,
       EXISTS (SELECT 1 FROM r o WHERE o.kind = l.kind AND o.series = l.series
               AND o.season = l.season AND o.round IS NOT DISTINCT FROM l.round
               AND o.page_offset = l.page_offset AND o.status = 200
               AND o.fetched_at > l.fetched_at AND o.landed_at < l.landed_at) AS superseded
FROM late l"""

FETCH_RUNS_SQL = """
WITH r AS (SELECT DISTINCT response_id, series, fetched_at, status FROM api_responses),
marked AS (SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL
                            OR fetched_at - lag(fetched_at) OVER w > INTERVAL 30 MINUTE
                          THEN 1 ELSE 0 END AS starts
           FROM r WINDOW w AS (PARTITION BY series ORDER BY fetched_at, response_id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY series ORDER BY fetched_at, response_id
                                         ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT series, min(fetched_at) AS run_start, max(fetched_at) AS run_end, count(*) AS responses,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed
FROM numbered GROUP BY series, run"""

DOCUMENT_CHANGES_SQL = f"""WITH {_CHECKED},
v AS (SELECT DISTINCT kind, series, season, round, page_offset, response_id, fetched_at, body
      FROM checked WHERE ok),
stepped AS (SELECT *, lag(response_id) OVER w AS previous_response_id,
                   lag(body) OVER w AS previous_body
            FROM v WINDOW w AS (PARTITION BY kind, series, season, round, page_offset
                                ORDER BY fetched_at, response_id))
SELECT kind, series, season, round, page_offset, response_id, fetched_at, previous_response_id,
       coalesce(json_extract_string(previous_body, '$.MRData.total') = '0', false) AS was_empty
FROM stepped WHERE previous_response_id IS NOT NULL AND body <> previous_body"""

DATA_FRESHNESS_SQL = f"""WITH {_CHECKED},
v AS (SELECT *, json_extract_string(body, '$.MRData.total') AS total_text FROM checked WHERE ok),
season_pick AS (SELECT series, kind, max(season) AS last_season FROM v WHERE total_text <> '0'
                GROUP BY ALL)
SELECT v.series, v.kind, max(v.fetched_at) AS last_fetched_at, any_value(p.last_season) AS last_season,
       max(v.round) FILTER (WHERE v.season = p.last_season AND v.total_text <> '0') AS last_round
FROM v LEFT JOIN season_pick p USING (series, kind)
GROUP BY v.series, v.kind"""

STITCH_PAGES_SQL = f"""WITH {_CHECKED},
pages AS (SELECT *, {_TOTAL} AS total, {_items()} AS items FROM checked WHERE ok
    QUALIFY row_number() OVER (PARTITION BY kind, series, season, round, page_offset
                               ORDER BY fetched_at DESC, response_id DESC) = 1),
stepped AS (SELECT *, row_number() OVER (PARTITION BY kind, series, season, round
                                         ORDER BY page_offset) - 1 AS n
            FROM pages WHERE page_offset % 30 = 0),
chain AS (SELECT * FROM stepped WHERE page_offset = n * 30)
SELECT kind, series, season, round, max(total) FILTER (WHERE page_offset = 0) AS total,
       CAST(count(*) AS INTEGER) AS pages, CAST(sum(items) AS INTEGER) AS items,
       sum(items) >= max(total) FILTER (WHERE page_offset = 0) AS complete
FROM chain GROUP BY kind, series, season, round
HAVING count(*) FILTER (WHERE page_offset = 0) > 0"""

_CALENDARS = f"""
calendars AS (SELECT * FROM checked WHERE ok AND kind = 'season'
    QUALIFY row_number() OVER (PARTITION BY series, season
                               ORDER BY fetched_at DESC, response_id DESC) = 1)"""

CALENDAR_ROUND_GAPS_SQL = f"""WITH {_CHECKED}, {_CALENDARS},
rounds AS (SELECT c.series, c.season, coalesce({_TOTAL}, 0) AS total,
                  {int_sql('json_extract_string(r.race, \'$.round\')')} AS rnd
           FROM calendars c, unnest(json_extract(c.body, '$.MRData.RaceTable.Races[*]')) AS r(race)),
per AS (SELECT c.series, c.season, coalesce({int_sql(text_sql('c.body', 'MRData.total'))}, 0) AS total,
               coalesce(json_array_length(c.body, '$.MRData.RaceTable.Races'), 0) AS races,
               (SELECT count(DISTINCT rnd) FROM rounds r WHERE r.series = c.series
                AND r.season = c.season) AS distinct_rounds,
               (SELECT count(*) FILTER (WHERE rnd IS NULL) FROM rounds r WHERE r.series = c.series
                AND r.season = c.season) AS unknown,
               (SELECT count(*) FILTER (WHERE rnd IS NOT NULL) FROM rounds r WHERE r.series = c.series
                AND r.season = c.season) AS known,
               (SELECT count(*) FILTER (WHERE rnd < 1 OR rnd > coalesce({int_sql(text_sql('c.body', 'MRData.total'))}, 0))
                FROM rounds r WHERE r.series = c.series AND r.season = c.season) AS outside
        FROM calendars c)
SELECT series, season, total, CAST(races AS BIGINT) AS races, distinct_rounds
FROM per WHERE unknown > 0 OR known <> distinct_rounds OR outside > 0 OR distinct_rounds <> total"""

SERIES_COVERAGE_REPORT_SQL = f"""WITH {_CHECKED}, {_CALENDARS},
current_results AS (SELECT * FROM checked WHERE ok AND kind = 'results'
    QUALIFY row_number() OVER (PARTITION BY kind, series, season, round, page_offset
                               ORDER BY fetched_at DESC, response_id DESC) = 1),
raced AS (SELECT DISTINCT series, season, round FROM current_results WHERE {_items()} >= 1)
SELECT c.series, c.season, trim(ch.series_name) AS name, {int_sql(text_sql('c.body', 'MRData.total'))} AS announced,
       CAST((SELECT count(*) FROM raced r WHERE r.series = c.series AND r.season = c.season
             AND r.round BETWEEN 1 AND {int_sql(text_sql('c.body', 'MRData.total'))}) AS INTEGER) AS raced_rounds,
       {int_sql(text_sql('c.body', 'MRData.total'))} - CAST((SELECT count(*) FROM raced r
             WHERE r.series = c.series AND r.season = c.season
             AND r.round BETWEEN 1 AND {int_sql(text_sql('c.body', 'MRData.total'))}) AS INTEGER) AS missing_rounds
FROM calendars c LEFT JOIN championships ch ON ch.series_code = c.series"""

SEASON_REQUESTS_SQL = """
SELECT 'season' AS kind, series_code AS series, CAST(y AS INTEGER) AS season,
       CAST(NULL AS INTEGER) AS round,
       api_base || '/' || series_code || '/' || CAST(y AS VARCHAR) || '.json' AS url
FROM championships,
     range(greatest(2000, first_season), least(2024, coalesce(last_season, 2024)) + 1) AS t(y)"""

ROUND_REQUESTS_SQL = f"""WITH {_CHECKED}, {_CALENDARS},
rounds AS (SELECT c.series, c.season, CAST(r AS INTEGER) AS round
           FROM calendars c, range(1, coalesce({_TOTAL}, 0) + 1) AS t(r))
SELECT k.kind, r.series, r.season, r.round,
       ch.api_base || '/' || r.series || '/' || CAST(r.season AS VARCHAR) || '/' ||
       CAST(r.round AS VARCHAR) || '/' || k.kind || '.json' AS url
FROM rounds r
CROSS JOIN (VALUES ('results'), ('qualifying'), ('driverStandings'), ('constructorStandings')) AS k(kind)
LEFT JOIN championships ch ON ch.series_code = r.series"""

PENDING_REQUESTS_SQL = f"""WITH {_CHECKED},
candidates AS (({SEASON_REQUESTS_SQL}) UNION ALL ({ROUND_REQUESTS_SQL}))
SELECT * FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM checked v WHERE v.ok AND v.page_offset = 0 AND v.kind = c.kind
      AND v.series = c.series AND v.season = c.season AND v.round IS NOT DISTINCT FROM c.round
      AND (c.kind IN ('season', 'results') OR EXISTS (
          SELECT 1 FROM checked r WHERE r.ok AND r.kind = 'results' AND r.series = c.series
            AND r.season = c.season AND r.round = c.round)))"""

INGEST_SEASON_CALENDARS_SQL = f"""WITH {_CHECKED}, {_CALENDARS}
SELECT series, season, response_id, fetched_at, {_TOTAL} AS rounds_total FROM calendars"""

INGEST_ROUND_DOCUMENTS_SQL = f"""WITH {_CHECKED}, {_CALENDARS},
rounds AS (SELECT c.series, c.season, CAST(r AS INTEGER) AS round
           FROM calendars c, range(1, coalesce({_TOTAL}, 0) + 1) AS t(r)),
per AS (SELECT series, season, round,
               bool_or(kind = 'results' AND ok) AS results_landed,
               count(DISTINCT kind) FILTER (WHERE ok AND page_offset = 0) AS kinds
        FROM checked WHERE kind IN ('results', 'qualifying', 'driverStandings', 'constructorStandings')
        GROUP BY ALL)
SELECT r.series, r.season, r.round, coalesce(p.results_landed, false) AS results_landed,
       CAST(CASE WHEN p.results_landed THEN p.kinds ELSE 0 END AS INTEGER) AS kinds_landed,
       CASE WHEN p.results_landed THEN 'accepted' WHEN p.series IS NOT NULL THEN 'failed'
            ELSE 'unfetched' END AS state
FROM rounds r LEFT JOIN per p USING (series, season, round)"""


NEXT_FETCH_PLAN_SQL = f"""WITH {_CHECKED},
current_docs AS (SELECT *, {_TOTAL} AS total FROM checked WHERE ok
    QUALIFY row_number() OVER (PARTITION BY kind, series, season, round, page_offset
                               ORDER BY fetched_at DESC, response_id DESC) = 1),
landed_docs AS (SELECT * FROM current_docs c
    WHERE c.kind IN ('season', 'results') OR EXISTS (
        SELECT 1 FROM checked r WHERE r.ok AND r.kind = 'results' AND r.series = c.series
          AND r.season = c.season AND r.round = c.round)),
next_pages AS (
    SELECT kind, series, season, round, page_offset + 30 AS page_offset,
           regexp_replace(url, '\\?.*$', '') AS url
    FROM landed_docs l
    WHERE total > page_offset + 30 AND NOT EXISTS (
        SELECT 1 FROM landed_docs o WHERE o.kind = l.kind AND o.series = l.series
          AND o.season = l.season AND o.round IS NOT DISTINCT FROM l.round
          AND o.page_offset = l.page_offset + 30)),
requests AS (({SEASON_REQUESTS_SQL}) UNION ALL ({ROUND_REQUESTS_SQL})),
everything AS (
    SELECT kind, series, season, round, 0 AS page_offset, url, 'pending' AS reason, 1 AS rank
    FROM ({PENDING_REQUESTS_SQL})
    UNION ALL SELECT kind, series, season, round, page_offset, url, 'next_page', 2 FROM next_pages
    UNION ALL SELECT kind, series, season, round, 0, url, 'open_season', 3 FROM requests
              WHERE season = 2024)
SELECT kind, series, season, round, page_offset,
       CASE WHEN page_offset > 0 THEN url || '?offset=' || CAST(page_offset AS VARCHAR) ELSE url END AS url,
       reason
FROM everything
QUALIFY row_number() OVER (PARTITION BY kind, series, season, round, page_offset
                           ORDER BY rank, url) = 1"""

FETCH_LATENCY_BY_HOST_SQL = """
WITH r AS (SELECT DISTINCT response_id, url, status, fetched_at, landed_at FROM api_responses)
SELECT regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)', 1) AS host,
       date_trunc('week', fetched_at) AS week_start,
       count(*) AS responses,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed,
       CAST(count(*) FILTER (WHERE status IS NULL OR status <> 200) AS DOUBLE) / count(*) AS failure_rate,
       avg(CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT)) AS mean_delay_seconds,
       max(CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM r GROUP BY ALL"""

"""Which requests to send to the results service, and what the log already holds.

A weekly run asks for every season's calendar, expands each landed calendar to
its rounds, and asks for four documents per round.  Requests whose document has
already landed are skipped; the open season is always refreshed, and answers
longer than one page get their next page requested.  All of this is joins and
generators over tables: no request list is built on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.plans.response_log import landed_calendars, log_summary, summarized
from pitlane.session import shared_root
from pitlane.schemas import PAGE_SIZE, REQUEST_KEY, ROUND_KINDS
from pitlane.sources.responses import ROUND_KEY, latest_per_request

REQUEST_COLUMNS = ["kind", "series", "season", "round", "url"]
# The order in which a round's documents are asked for.
SCHEDULED_KINDS = ["results", "qualifying", "driverStandings", "constructorStandings"]
# A championship still running has no last season; it is read as this one.
CURRENT_SEASON = 2024


def season_requests(championships: DataFrame, first: int = 2000, last: int = 2024,
                    current_season: int = CURRENT_SEASON) -> DataFrame:
    """One calendar request per championship and season within both ranges."""
    low = F.greatest(F.lit(first), F.col("first_season"))
    high = F.least(F.lit(last), F.coalesce(F.col("last_season"), F.lit(current_season)))
    seasons = championships.where(low <= high).select(
        "series_code", "api_base", F.explode(F.sequence(low, high)).alias("season"))
    return seasons.select(
        F.lit("season").alias("kind"), F.col("series_code").alias("series"), "season",
        F.lit(None).cast("int").alias("round"),
        F.concat_ws("/", "api_base", "series_code", F.concat(F.col("season").cast("string"),
                                                             F.lit(".json"))).alias("url"))


def round_requests(responses: DataFrame, championships: DataFrame) -> DataFrame:
    """The four round requests for every round each landed calendar announces.

    Rounds run from 1 to the calendar's announced total; the race list itself is
    not consulted.  ``sequence`` is guarded because ``sequence(1, 0)`` counts down.
    """
    return _round_requests(log_summary(responses), championships)


def _calendars(summary: DataFrame) -> DataFrame:
    valid = summary.where((F.col("kind") == "season") & F.col("valid"))
    return latest_per_request(valid, ["series", "season"])


def _round_requests(summary: DataFrame, championships: DataFrame) -> DataFrame:
    calendars = _calendars(summary).select("series", "season", "total")
    rounds = calendars.where(F.col("total") >= 1).select(
        "series", "season", F.explode(F.sequence(F.lit(1), F.col("total"))).alias("round"))
    kinds = F.array(*[F.lit(kind) for kind in ROUND_KINDS])
    per_kind = rounds.select("series", "season", "round", F.explode(kinds).alias("kind"))
    bases = championships.select(F.col("series_code").alias("series"), "api_base")
    url = F.concat(F.col("api_base"), F.lit("/"), F.col("series"), F.lit("/"),
                   F.col("season").cast("string"), F.lit("/"), F.col("round").cast("string"),
                   F.lit("/"), F.col("kind"), F.lit(".json"))
    return per_kind.join(bases, "series", "left").select(*REQUEST_COLUMNS[:-1], url.alias("url"))


def _landed_first_pages(summary: DataFrame) -> DataFrame:
    """Requests (kind, series, season, round) with a valid answer at offset 0 that counts.

    A round document other than race results only counts once its round has
    valid race results.
    """
    valid = summary.where(F.col("valid"))
    first_pages = valid.where(F.col("page_offset") == 0).select(
        "kind", "series", "season", "round").distinct()
    results_rounds = valid.where(F.col("kind") == "results").select(*ROUND_KEY).distinct()
    plain = first_pages.where(F.col("kind").isin("season", "results"))
    gated = (first_pages.where(~F.col("kind").isin("season", "results"))
             .join(results_rounds, ROUND_KEY, "left_semi"))
    return plain.unionByName(gated)


def _null_safe_anti(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    condition = [left[c].eqNullSafe(right[c]) for c in key]
    return left.join(right, condition, "left_anti")


def pending_requests(responses: DataFrame, championships: DataFrame, first: int = 2000,
                     last: int = 2024) -> DataFrame:
    """Season and round requests whose document has not landed yet.

    The log is parsed once into a narrow summary, checkpointed to the shared
    folder, from which both the round requests and the landed first pages come.
    """
    return _pending(checkpointed_summary(responses), championships, first, last)


def checkpointed_summary(responses: DataFrame) -> DataFrame:
    """The log parsed once into a narrow summary, kept in the shared folder."""
    shared_root(responses.sparkSession)
    return log_summary(responses).checkpoint(eager=True)


def _pending(summary: DataFrame, championships: DataFrame, first: int, last: int) -> DataFrame:
    candidates = season_requests(championships, first, last, current_season=last).unionByName(
        _round_requests(summary, championships))
    done = _landed_first_pages(summary)
    return _null_safe_anti(candidates, done, ["kind", "series", "season", "round"])


def _landed(summary: DataFrame) -> DataFrame:
    """Current valid document per request; round documents only with valid race results."""
    valid = summary.where(F.col("valid"))
    current = latest_per_request(valid)
    accepted = valid.where(F.col("kind") == "results").select(*ROUND_KEY).distinct()
    plain = current.where(F.col("kind").isin("season", "results"))
    gated = current.where(~F.col("kind").isin("season", "results")).join(accepted, ROUND_KEY, "left_semi")
    return plain.unionByName(gated)


def _with_offset(url, offset):
    return F.when(offset > 0, F.concat(url, F.lit("?offset="), offset.cast("string"))).otherwise(url)


def next_fetch_plan(responses: DataFrame, championships: DataFrame, open_season: int = 2024,
                    first: int = 2000, last: int = 2024) -> DataFrame:
    """The next weekly run: pending requests, missing next pages and the open seasons.

    Championships still running are asked for every season up to ``last``; the
    seasons from ``open_season`` to ``last`` are open.

    One row per request and page; when several reasons apply the first of
    pending, next_page, open_season is kept.
    """
    return fetch_plan(checkpointed_summary(responses), championships, open_season, first, last)


def fetch_plan(summary: DataFrame, championships: DataFrame, open_season: int = 2024, first: int = 2000,
               last: int = 2024) -> DataFrame:
    """:func:`next_fetch_plan` from a log's summary, which has no bodies."""
    requests = season_requests(championships, first, last, current_season=last).unionByName(
        _round_requests(summary, championships))
    pending = (_pending(summary, championships, first, last)
               .withColumn("page_offset", F.lit(0)).withColumn("reason", F.lit("pending"))
               .withColumn("_rank", F.lit(1)))
    landed = _landed(summary)
    following = landed.select(
        *REQUEST_KEY, "total", F.regexp_replace("url", r"\?.*$", "").alias("url")
    ).withColumn("page_offset", F.col("page_offset") + PAGE_SIZE)
    following = following.where(F.col("total") > F.col("page_offset"))
    next_pages = (_null_safe_anti(following, landed.select(*REQUEST_KEY), REQUEST_KEY)
                  .withColumn("reason", F.lit("next_page")).withColumn("_rank", F.lit(2)))
    open_rows = (requests.where(F.col("season").between(open_season, max(open_season, last)))
                 .withColumn("page_offset", F.lit(0)).withColumn("reason", F.lit("open_season"))
                 .withColumn("_rank", F.lit(3)))
    columns = REQUEST_KEY + ["url", "reason", "_rank"]
    everything = (pending.select(*columns).unionByName(next_pages.select(*columns))
                  .unionByName(open_rows.select(*columns)))
    best = everything.groupBy(*REQUEST_KEY).agg(F.min(F.struct("_rank", "reason", "url")).alias("_b"))
    return best.select(*REQUEST_KEY, _with_offset(F.col("_b.url"), F.col("page_offset")).alias("url"),
                       F.col("_b.reason").alias("reason"))


def fetch_schedule(plan: DataFrame, per_second: int = 4) -> DataFrame:
    """The second in which to send each request of ``plan``, so that no host gets more than ``per_second``.

    Championships of a host take turns, and hosts do not wait for each other.
    ``turn`` numbers the requests of a championship by season, round, kind and page.
    A host's requests are counted turn by turn, never ordered as a whole.
    """
    host = F.when(F.contains("url", F.lit("//")), F.lower(F.regexp_extract("url", "//([^/]*)", 1)))
    kinds = F.array(*[F.lit(kind) for kind in ("season", *SCHEDULED_KINDS)])
    own = Window.partitionBy("host", "series").orderBy("season", "round", F.array_position(kinds, F.col("kind")), "page_offset")
    turns = plan.where(F.col("url").isNotNull()).withColumn("host", host).withColumn("turn", F.row_number().over(own))
    earlier = Window.partitionBy("host").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    before = turns.groupBy("host", "turn").count().select(
        F.col("host").alias("_host"), F.col("turn").alias("_turn"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("host", "turn").orderBy("series"))
    place = F.col("before") + F.col("within") - 1
    return (turns.withColumn("within", within)
            .join(before, F.col("host").eqNullSafe(F.col("_host")) & (F.col("turn") == F.col("_turn")))
            .select(*REQUEST_KEY, "url", "host", F.col("turn").cast("bigint").alias("turn"),
                    F.floor(place / per_second).alias("second")))


def ingest_season_calendars(responses: DataFrame) -> DataFrame:
    """The calendar that landed for each (series, season) and the rounds it announces."""
    return landed_calendars(responses).select(
        "series", "season", "response_id", "fetched_at", F.col("total").alias("rounds_total"))


def ingest_round_documents(responses: DataFrame) -> DataFrame:
    """Per announced round: did its race results land, how many kinds landed, its state."""
    return round_report(log_summary(responses))


def round_report(summary: DataFrame) -> DataFrame:
    """:func:`ingest_round_documents` from a log's summary, which has no bodies."""
    calendars = _calendars(summary).where(F.col("total") >= 1)
    rounds = calendars.select("series", "season", F.explode(F.sequence(F.lit(1), F.col("total"))).alias("round"))
    per_round = summary.where(F.col("kind").isin(ROUND_KINDS)).groupBy(*ROUND_KEY).agg(
        F.max((F.col("kind") == "results") & F.col("valid")).alias("results_landed"),
        F.count_distinct(F.when(F.col("valid") & (F.col("page_offset") == 0), F.col("kind")))
        .alias("_kinds"))
    joined = rounds.join(per_round, ROUND_KEY, "left")
    landed = F.coalesce(F.col("results_landed"), F.lit(False))
    state = (F.when(landed, "accepted").when(F.col("_kinds").isNotNull(), "failed")
             .otherwise("unfetched"))
    return joined.select(*ROUND_KEY, landed.alias("results_landed"),
                         F.when(landed, F.col("_kinds")).otherwise(0).cast("int").alias("kinds_landed"),
                         state.alias("state"))


def summary_with_digests(responses: DataFrame) -> DataFrame:
    """:func:`checkpointed_summary` with a ``body_digest`` by which :func:`landed_responses` finds bodies again."""
    return checkpointed_summary(responses.withColumn("body_digest", F.xxhash64("body")))


def landed_responses(responses: DataFrame, summary: DataFrame) -> DataFrame:
    """The responses whose documents landed, bodies included, without parsing them again.

    A response that was delivered more than once comes as often.
    """
    version = [*REQUEST_KEY, "response_id", "fetched_at", "body_digest"]
    landed = _landed(summary).select(*[F.col(c).alias(f"_{c}") for c in version])
    bodies = responses.where(F.col("status") == 200).withColumn("body_digest", F.xxhash64("body"))
    return bodies.join(landed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in version], "left_semi").drop("body_digest")

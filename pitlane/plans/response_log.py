"""Reports over the fetcher's response log itself.

These answer operational questions (what is current, what failed, what arrived
late or twice, how healthy the fetch runs are) from ``api_responses``.  Bodies
are parsed with a small envelope schema when only validity, totals or item
counts are needed, and large bodies are compared by digest rather than shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.schemas import PAGE_SIZE, REQUEST_KEY, ROUND_KINDS
from pitlane.sources.responses import gate_by_results, latest_per_request, parse_body

# Envelope plus just enough of each payload to count the innermost items.
_COUNTING_SCHEMA = (
    "MRData struct<limit: string, offset: string, total: string, "
    "RaceTable: struct<season: string, round: string, Races: array<struct<round: string, "
    "Results: array<struct<position: string>>, "
    "QualifyingResults: array<struct<position: string>>>>>, "
    "StandingsTable: struct<StandingsLists: array<struct<"
    "DriverStandings: array<struct<position: string>>, "
    "ConstructorStandings: array<struct<position: string>>>>>>"
)


def _sum_sizes(array_col, inner: str):
    sizes = F.transform(array_col, lambda e: F.greatest(F.coalesce(F.size(e.getField(inner)), F.lit(0)),
                                                       F.lit(0)))
    return F.coalesce(F.aggregate(sizes, F.lit(0), lambda acc, x: acc + x), F.lit(0))


def summarized(responses: DataFrame) -> DataFrame:
    """Every response with ``valid``, ``total``, ``page_limit``, ``total_text`` and ``items``.

    ``items`` counts the innermost list elements: races of a calendar, results,
    qualifying results or standings entries otherwise.
    """
    doc = F.from_json(F.col("body"), _COUNTING_SCHEMA).getField("MRData")
    races = F.col("_doc").getField("RaceTable").getField("Races")
    lists = F.col("_doc").getField("StandingsTable").getField("StandingsLists")
    kind = F.col("kind")
    items = (F.when(kind == "season", F.greatest(F.coalesce(F.size(races), F.lit(0)), F.lit(0)))
             .when(kind == "results", _sum_sizes(races, "Results"))
             .when(kind == "qualifying", _sum_sizes(races, "QualifyingResults"))
             .when(kind == "driverStandings", _sum_sizes(lists, "DriverStandings"))
             .when(kind == "constructorStandings", _sum_sizes(lists, "ConstructorStandings")))
    parsed = responses.withColumn("_doc", F.when(F.col("status") == 200, doc))
    return parsed.select(
        *responses.columns,
        ((F.col("status") == 200) & F.col("_doc").isNotNull()).alias("valid"),
        F.col("_doc.total").alias("total_text"),
        F.col("_doc.total").try_cast("int").alias("total"),
        F.col("_doc.limit").try_cast("int").alias("page_limit"),
        F.when(F.col("_doc").isNotNull(), items.cast("int")).alias("items"),
    ).withColumn("valid", F.coalesce(F.col("valid"), F.lit(False)))


def log_summary(responses: DataFrame) -> DataFrame:
    """Every response summarised without its body: a narrow table to plan requests from."""
    return summarized(responses).drop("body")


def valid_summaries(responses: DataFrame) -> DataFrame:
    return summarized(responses.where(F.col("status") == 200)).where(F.col("valid"))


def landed_summaries(responses: DataFrame) -> DataFrame:
    """Landed documents of every kind (bodies included), summarised.

    Current valid document per request; round documents other than race
    results only when their round has a valid race-results response.
    """
    current = latest_per_request(summarized(responses.where(F.col("status") == 200)), valid=F.col("valid"))
    plain = current.where(F.col("kind").isin("season", "results"))
    gated = gate_by_results(current.where(~F.col("kind").isin("season", "results")), responses)
    return plain.unionByName(gated)


def latest_documents(responses: DataFrame) -> DataFrame:
    """The current document of every request, with its announced total and item count."""
    current = latest_per_request(log_summary(responses.where(F.col("status") == 200)), valid=F.col("valid"))
    return current.select(*REQUEST_KEY, "response_id", "fetched_at", "total", "items",
                          (F.col("items") == 0).alias("empty"))


def accepted_rounds(responses: DataFrame) -> DataFrame:
    """Rounds whose race results arrived validly, and how many of the four kinds did."""
    valid = valid_summaries(responses.where(F.col("kind").isin(ROUND_KINDS)))
    return (valid.groupBy("series", "season", "round").agg(
        F.min(F.when(F.col("kind") == "results", F.col("fetched_at"))).alias("first_accepted_at"),
        F.count_distinct("kind").cast("int").alias("documents"))
        .where(F.col("first_accepted_at").isNotNull()))


def failed_rounds(responses: DataFrame) -> DataFrame:
    """Requested rounds whose race results never arrived validly."""
    rows = summarized(responses.where(F.col("kind").isin(ROUND_KINDS)))
    is_results = F.col("kind") == "results"
    per_round = rows.groupBy("series", "season", "round").agg(
        F.max(is_results & F.col("valid")).alias("_ok"),
        F.count_distinct(F.when(is_results, F.col("response_id"))).alias("attempts"),
        F.max(F.when(is_results, F.struct("fetched_at", "response_id", "status"))).alias("_last"))
    return (per_round.where(~F.col("_ok"))
            .select("series", "season", "round", "attempts",
                    F.col("_last.status").alias("last_status")))


def truncated_responses(responses: DataFrame) -> DataFrame:
    """Valid answers announcing more items than one page carries."""
    valid = valid_summaries(responses).dropDuplicates(["response_id"])
    return (valid.where(F.col("total") > F.col("page_limit"))
            .select("response_id", "kind", "series", "season", "round", "page_offset", "total",
                    "page_limit"))


def rejected_responses(responses: DataFrame, with_body: bool = False) -> DataFrame:
    """Responses that cannot land, with the reason: transport, http or unparseable."""
    rows = summarized(responses).where(~F.col("valid")).dropDuplicates(["response_id"])
    reason = (F.when(F.col("status").isNull(), "transport")
              .when(F.col("status") != 200, "http").otherwise("unparseable"))
    columns = ["response_id", "kind", "series", "season", "round", "status", reason.alias("reason")]
    if with_body:
        columns += ["page_offset", "url", "error", "fetched_at", "landed_at", "body"]
    return rows.select(*columns)


def duplicate_deliveries(responses: DataFrame) -> DataFrame:
    """Responses delivered more than once, and whether every copy is identical.

    Repeated ids are found from the id column alone; only their rows (a small
    share) are then compared on every column, the body through its SHA-256
    digest, so bodies are neither shuffled nor hashed for the other rows.
    """
    repeated = (responses.groupBy("response_id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    others = [c for c in responses.columns if c != "body"]
    fingerprint = F.struct(*others, F.sha2(F.col("body"), 256).alias("body_digest"))
    variants = (responses.join(repeated.select("response_id"), "response_id", "left_semi")
                .groupBy("response_id").agg(F.count_distinct(fingerprint).alias("_variants")))
    return (repeated.join(variants, "response_id")
            .select("response_id", "copies", (F.col("_variants") == 1).alias("identical")))


def _bucket_join(rows: DataFrame, buckets: DataFrame, key: list[str]) -> DataFrame:
    """Join per-bucket values onto rows; the request key may hold a null round."""
    condition = [rows[c].eqNullSafe(buckets[c]) for c in key + ["_bucket"]]
    extra = [c for c in buckets.columns if c not in key + ["_bucket"]]
    return rows.join(buckets, condition, "left").select(rows["*"], *[buckets[c] for c in extra])


def late_arrivals(responses: DataFrame, max_delay_seconds: int = 86400) -> DataFrame:
    """Responses that reached the table more than a day after they were fetched.

    ``superseded`` marks those for which the same request got a status-200
    answer that was fetched later but landed earlier, i.e. the earliest landing
    among the request's strictly later status-200 fetches.  It is found in two
    phases so a request fetched very often is not sorted in one task: within
    each (request, hour of fetch) by a range window, and across hours from one
    summary row per (request, hour).
    """
    rows = (responses.select(*REQUEST_KEY, "response_id", "status", "fetched_at", "landed_at")
            .dropDuplicates(["response_id"])
            .withColumns({"_t": F.unix_micros("fetched_at"),
                          "_bucket": F.date_trunc("hour", "fetched_at"),
                          "_ok_landing": F.when(F.col("status") == 200, F.col("landed_at"))}))
    same_hour_later = (Window.partitionBy(*REQUEST_KEY, "_bucket").orderBy("_t")
                       .rangeBetween(1, Window.unboundedFollowing))
    rows = rows.withColumn("_later_here", F.min("_ok_landing").over(same_hour_later))
    hours = rows.groupBy(*REQUEST_KEY, "_bucket").agg(F.min("_ok_landing").alias("_hour_min"))
    later_hours = Window.partitionBy(*REQUEST_KEY).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    hours = hours.withColumn("_later_hours", F.min("_hour_min").over(later_hours)).drop("_hour_min")
    late = rows.where(F.unix_micros("landed_at") - F.col("_t") > max_delay_seconds * 1_000_000)
    flagged = _bucket_join(late, hours, REQUEST_KEY)
    first_later_landing = F.least("_later_here", "_later_hours")
    delay_us = F.unix_micros(F.col("landed_at")) - F.col("_t")
    return flagged.select(
        "response_id", "kind", "series", "season", "round", "fetched_at", "landed_at",
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"),
        F.coalesce(first_later_landing < F.col("landed_at"), F.lit(False)).alias("superseded"))


def fetch_runs(responses: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """Each championship's fetches grouped into runs separated by more than ``silence_minutes``.

    Two phases keep a championship with most of the fetches from landing in one
    task: runs are first found inside each (series, hour) in parallel, then the
    few partial runs of a series are merged where the silence between them
    (across the hours) is not longer than the limit.  The result equals
    one pass over the whole ordered history.
    """
    silence_us = silence_minutes * 60 * 1_000_000
    fetches = (responses.select("series", "response_id", "fetched_at", "status")
               .dropDuplicates(["response_id"])
               .withColumns({"_t": F.unix_micros("fetched_at"),
                             "_hour": F.date_trunc("hour", "fetched_at"),
                             "_failed": F.coalesce(F.col("status") != 200, F.lit(True)).cast("int")}))
    in_hour = Window.partitionBy("series", "_hour").orderBy("_t", "response_id")
    starts = F.coalesce(F.col("_t") - F.lag("_t").over(in_hour) > silence_us, F.lit(True))
    numbered = (fetches.withColumn("_start", starts.cast("int"))
                .withColumn("_run", F.sum("_start").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))))
    partial = numbered.groupBy("series", "_hour", "_run").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.count(F.lit(1)).alias("responses"), F.sum("_failed").alias("failed"))
    in_series = Window.partitionBy("series").orderBy("_first", "_hour", "_run")
    joins = F.coalesce(F.col("_first") - F.lag("_last").over(in_series) > silence_us, F.lit(True))
    merged = (partial.withColumn("_start", joins.cast("int"))
              .withColumn("_merged", F.sum("_start").over(in_series.rowsBetween(Window.unboundedPreceding, 0))))
    runs = merged.groupBy("series", "_merged").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("responses").alias("responses"), F.sum("failed").cast("bigint").alias("failed"))
    return runs.select("series", F.timestamp_micros("_first").alias("run_start"),
                       F.timestamp_micros("_last").alias("run_end"), "responses", "failed")


def document_changes(responses: DataFrame) -> DataFrame:
    """Valid fetches whose body differs from the request's previous valid fetch.

    Bodies are compared by SHA-256 digest, so only digests travel.  The
    previous fetch is found in two phases so that a request fetched very often
    is not ordered in one task: within each (request, hour of fetch) by ``lag``,
    and for the first fetch of an hour from the last fetch of the request's
    previous hour that had one (one summary row per request and hour).
    """
    valid = (valid_summaries(responses)
             .select(*REQUEST_KEY, "response_id", "fetched_at",
                     F.struct(F.col("response_id").alias("id"),
                              F.sha2(F.col("body"), 256).alias("digest"),
                              F.col("total_text").alias("total")).alias("_this"),
                     F.date_trunc("hour", "fetched_at").alias("_bucket"))
             .dropDuplicates(["response_id"]))
    in_hour = Window.partitionBy(*REQUEST_KEY, "_bucket").orderBy("fetched_at", "response_id")
    valid = valid.withColumn("_before", F.lag("_this").over(in_hour))
    hours = (valid.groupBy(*REQUEST_KEY, "_bucket")
             .agg(F.max_by("_this", F.struct("fetched_at", "response_id")).alias("_last")))
    by_hour = Window.partitionBy(*REQUEST_KEY).orderBy("_bucket")
    hours = hours.withColumn("_before_hour", F.lag("_last").over(by_hour)).drop("_last")
    stepped = _bucket_join(valid, hours, REQUEST_KEY).withColumn(
        "_previous", F.coalesce("_before", "_before_hour"))
    return (stepped.where(F.col("_previous").isNotNull()
                          & (F.col("_this.digest") != F.col("_previous.digest")))
            .select(*REQUEST_KEY, "response_id", "fetched_at",
                    F.col("_previous.id").alias("previous_response_id"),
                    F.coalesce(F.col("_previous.total") == "0", F.lit(False)).alias("was_empty")))


def fetch_latency_by_host(responses: DataFrame) -> DataFrame:
    """Per service host and week of fetching: responses, failures and arrival delay.

    Helps tune fetch concurrency per host: a host that fails often or whose
    answers reach the table late needs gentler fetching.  Weeks start on Monday
    (UTC); delays are whole seconds between fetch and arrival.
    """
    rows = (responses.select("response_id", "url", "status", "fetched_at", "landed_at")
            .dropDuplicates(["response_id"])
            .withColumns({"host": F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1),
                          "week_start": F.date_trunc("week", "fetched_at"),
                          "_delay": F.floor((F.unix_micros("landed_at") - F.unix_micros("fetched_at"))
                                            / 1_000_000).cast("bigint")}))
    return rows.groupBy("host", "week_start").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.coalesce(F.col("status") != 200, F.lit(True))).alias("failed"),
        (F.count_if(F.coalesce(F.col("status") != 200, F.lit(True))) / F.count(F.lit(1)))
        .cast("double").alias("failure_rate"),
        F.avg("_delay").cast("double").alias("mean_delay_seconds"),
        F.max("_delay").alias("max_delay_seconds"))


def data_freshness(responses: DataFrame) -> DataFrame:
    """Per championship and kind: last valid arrival, and the latest season and round covered."""
    valid = valid_summaries(responses)
    nonempty = ~F.col("total_text").eqNullSafe("0")
    latest = valid.groupBy("series", "kind").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(nonempty, F.struct("season", "round"))).alias("_last"))
    return latest.select("series", "kind", "last_fetched_at",
                         F.col("_last.season").alias("last_season"),
                         F.col("_last.round").alias("last_round"))


def stitch_pages(responses: DataFrame) -> DataFrame:
    """Follow each answer's pages from offset 0 in steps of a page while they exist."""
    pages = latest_per_request(valid_summaries(responses).drop("body"))
    request = ["kind", "series", "season", "round"]
    in_step = pages.where(F.col("page_offset") % PAGE_SIZE == 0)
    numbered = in_step.withColumn(
        "_n", F.row_number().over(Window.partitionBy(*request).orderBy("page_offset")) - 1)
    chained = numbered.where(F.col("page_offset") == F.col("_n") * PAGE_SIZE)
    stitched = chained.groupBy(*request).agg(
        F.max(F.when(F.col("page_offset") == 0, F.col("total"))).alias("total"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("items").cast("int").alias("items"),
        F.max((F.col("page_offset") == 0).cast("int")).alias("_has_first"))
    return (stitched.where(F.col("_has_first") == 1)
            .select(*request, "total", "pages", "items",
                    (F.col("items") >= F.col("total")).alias("complete")))


def landed_calendars(responses: DataFrame) -> DataFrame:
    """The current calendar of each (series, season), whatever its page."""
    calendars = valid_summaries(responses.where(F.col("kind") == "season"))
    return latest_per_request(calendars, ["series", "season"])


def series_coverage_report(responses: DataFrame, championships: DataFrame) -> DataFrame:
    """Announced rounds against rounds with landed, non-empty race results."""
    calendars = landed_calendars(responses).select(
        "series", "season", F.col("total").alias("announced"))
    results = latest_per_request(valid_summaries(responses.where(F.col("kind") == "results"))
                                 .drop("body"))
    raced = results.where(F.col("items") >= 1).select("series", "season", "round").distinct()
    counted = (calendars.join(raced, ["series", "season"], "left")
               .groupBy("series", "season", "announced").agg(
                   F.count_if((F.col("round") >= 1) & (F.col("round") <= F.col("announced")))
                   .cast("int").alias("raced_rounds")))
    names = championships.select(F.col("series_code").alias("series"),
                                 F.trim("series_name").alias("name"))
    return (counted.join(names, "series", "left")
            .select("series", "season", "name", "announced", "raced_rounds",
                    (F.col("announced") - F.col("raced_rounds")).alias("missing_rounds")))


def calendar_round_gaps(responses: DataFrame) -> DataFrame:
    """Calendars whose race rounds are not exactly 1 to the announced total.

    Checked per calendar with array functions, without unnesting the races.
    """
    calendars = latest_per_request(
        responses.where((F.col("kind") == "season") & (F.col("status") == 200))
        .select("series", "season", "fetched_at", "response_id",
                parse_body(F.col("body"), "season").alias("doc"))
        .where(F.col("doc").isNotNull()),
        ["series", "season"])
    races = F.col("doc.RaceTable.Races")
    rounds = F.transform(races, lambda r: r.getField("round").try_cast("int"))
    known = F.filter(rounds, lambda x: x.isNotNull())
    total = F.coalesce(F.col("doc.total").try_cast("int"), F.lit(0))
    checked = calendars.select(
        "series", "season", total.alias("total"),
        F.greatest(F.coalesce(F.size(races), F.lit(0)), F.lit(0)).cast("bigint").alias("races"),
        F.coalesce(F.size(F.array_distinct(known)), F.lit(0)).cast("bigint").alias("distinct_rounds"),
        F.coalesce(F.exists(rounds, lambda x: x.isNull()), F.lit(False)).alias("_unknown"),
        F.coalesce(F.forall(known, lambda x: (x >= 1) & (x <= total)), F.lit(True)).alias("_in_range"),
        F.coalesce(F.size(known), F.lit(0)).alias("_known"))
    broken = (F.col("_unknown") | (F.col("_known") != F.col("distinct_rounds"))
              | ~F.col("_in_range") | (F.col("distinct_rounds") != F.col("total")))
    return checked.where(broken).select("series", "season", "total", "races", "distinct_rounds")

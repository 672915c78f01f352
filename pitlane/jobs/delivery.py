"""Jobs that talk to the outside: fetching from the service and publishing files."""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pitlane.ingest.fetch import Transport, fetch_once
from pitlane.plans import requests
from pitlane.plans.export_tree import list_export_tree
from pitlane.plans.tables import flat_tables
from pitlane.schemas import REQUEST_KEY, ROUND_TABLES
from pitlane.session import scratch_dir
from pitlane.sinks import exports
from pitlane.sinks.exports import ordered_table
from pitlane.sinks.paths import exists
from pitlane.sinks.publish import PublishError, publish
from pitlane.sinks.snapshots import snapshot_at
from pitlane.sources.responses import parse_body, stored_documents
from pitlane.sources.tables import read_championships, read_export_files, read_responses, read_table
from pitlane.streaming.refresh import of_seasons, read_store, read_tables, refresh_batch, touched_seasons

# Fetched answers get ids from here on; the stored log counts its own up from 1.
FIRST_ANSWER_ID = 1 << 62

# Takes requests and adds status, body, error and fetched_at to each.
Send = Callable[[DataFrame], DataFrame]


def publish_outputs(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Copy every CSV of the export tree to the destination; return the per-file manifest."""
    work = scratch_dir(spark, "publish")
    destination = destination or posixpath.join(work, "container")
    return publish(read_export_files(spark, root), destination, posixpath.join(work, "manifest"))


def fetch_responses(spark: SparkSession, root: str, transport: Transport | None = None) -> DataFrame:
    """Send the season requests of every championship and record what came back."""
    season_requests = requests.season_requests(read_championships(spark, root))
    return fetch_once(season_requests, scratch_dir(spark, "fetch"), transport=transport)


def recorded_answers(replies: DataFrame) -> Send:
    """Answers requests from stored ``replies`` (url, status, body, error) instead of the service."""
    def send(wanted: DataFrame) -> DataFrame:
        known = replies.select("url", "status", "body", "error", F.lit(True).alias("known"))
        return wanted.join(known, "url", "left").select(
            *wanted.columns, "status", "body", F.when(F.col("known"), F.col("error")).otherwise("no reply").alias("error"),
            F.current_timestamp().alias("fetched_at"))
    return send


def send_until_done(log: DataFrame, championships: DataFrame, send: Send, answers: str, **seasons: int) -> DataFrame:
    """Send what the fetch plan lists, plan again with the answers, and so on until nothing is unsent.

    A calendar brings the requests of its rounds, and a long answer that of its next
    page.  Each request is sent once, also if it fails.  The answers are appended to
    the table ``answers``; this run's are returned.  The log is parsed only once.
    """
    spark, columns = log.sparkSession, log.columns
    first_id = max(log.agg(F.max("response_id")).first()[0] or 0, FIRST_ANSWER_ID - 1) + 1
    summary, next_id = requests.checkpointed_summary(log), first_id
    known, sent = summary, None
    while True:
        wanted = requests.fetch_plan(known, championships, **seasons)
        if sent is not None:
            wanted = wanted.join(sent, [wanted[c].eqNullSafe(sent[c]) for c in REQUEST_KEY], "left_anti")
        (send(wanted).withColumns({"response_id": F.monotonically_increasing_id() + F.lit(next_id),
                                   "landed_at": F.current_timestamp()})
         .select(*columns).write.mode("append").parquet(answers))
        received = spark.read.schema(log.schema).parquet(answers).where(F.col("response_id") >= first_id)
        last_id = received.agg(F.max("response_id")).first()[0]
        if last_id is None or last_id < next_id:
            return received
        next_id = last_id + 1
        known = summary.unionByName(requests.checkpointed_summary(received))
        sent = received.select(*REQUEST_KEY)


def incremental_weekly_run(spark: SparkSession, root: str, send: Send | None = None, destination: str | None = None,
                           home: str | None = None, last_season: int = requests.CURRENT_SEASON) -> DataFrame:
    """One weekly run on tables that are kept current; reports every season it asked for.

    ``home`` holds the tables; a new one starts with those of the stored log.  The run
    sends what the plan asks for (by default to the recorded ``service_replies``),
    rebuilds only seasons with valid answers, exports their files and the all-season
    files, and publishes these.  A run that repeats the same answers changes no table.

    ``table_rows`` counts what the five tables hold from documents asked for that season.
    If a file cannot be published, the run fails once the list of files is written.
    """
    work = scratch_dir(spark, "weekly-run")
    home = home or posixpath.join(work, "home")
    answers, tables = posixpath.join(home, "answers"), posixpath.join(home, "tables")
    log = read_responses(spark, root)
    if snapshot_at(spark, tables) is None:
        refresh_batch(log, 0, tables)
    if exists(spark, answers):
        log = log.unionByName(spark.read.schema(log.schema).parquet(answers))
    received = send_until_done(log, read_championships(spark, root),
                               send or recorded_answers(read_table(spark, root, "service_replies")), answers,
                               open_season=last_season, last=last_season)
    valid = received.where(F.col("status") == 200).where(parse_body(F.col("body"), None).isNotNull())
    touched = touched_seasons(valid)
    if not touched.isEmpty():
        refresh_batch(received, 1, tables)
        export_root = posixpath.join(work, "export")
        _export_seasons(read_store(spark, tables, log.schema), touched, export_root)
        publish(list_export_tree(spark, export_root), destination or posixpath.join(work, "container"), posixpath.join(work, "manifest"))
    by_request = {name: StructType([*table.schema.fields, StructField("requested_season", IntegerType())])
                  for name, table in flat_tables(log.limit(0)).items()}
    held = reduce(DataFrame.unionByName, [table.select("series", F.col("requested_season").alias("season"))
                                          for table in read_tables(spark, tables, by_request).values()])
    sent = received.groupBy("series", "season").agg(F.count("*").alias("sent"))
    accepted = valid.groupBy("series", "season").agg(F.count("*").alias("valid"))
    rows = held.groupBy("series", "season").agg(F.count("*").alias("table_rows"))
    return (sent.join(accepted, ["series", "season"], "left").join(rows, ["series", "season"], "left")
            .na.fill(0, ["valid", "table_rows"]))


def weekly_refresh(spark: SparkSession, root: str, destination: str | None = None,
                   transport: Transport | None = None, first_season: int = 2000,
                   last_season: int | None = None, home: str | None = None) -> DataFrame:
    """One scheduled run: fetch what the plan asks for, rebuild the seasons it touched, export and publish them.

    ``home`` keeps what runs share: the answers fetched so far, the five tables, and
    the ids of the responses whose files were published.  The first run in a home (or a
    run without one) takes the whole stored log and the earlier export's files.
    Later runs only rebuild and export seasons with new responses (fetched, or added
    to the stored log in any order of ids), the calendars of their championships and
    the all-season files; without new responses nothing is rewritten.  A run that
    failed is made up for by the next one.

    Returns one row per step with its item count; if a file cannot be published,
    the run fails once the manifest is written.  Seasons from ``first_season`` to
    ``last_season`` (default: the year of the run) are fetched.  Those from the newest
    season with an answer on are open, so a season that ended since the last run is
    fetched once more.
    """
    work = scratch_dir(spark, "weekly")
    home = home or posixpath.join(work, "home")
    answers, tables, processed = (posixpath.join(home, name) for name in ("answers", "tables", "processed"))
    log = read_responses(spark, root)
    if exists(spark, answers):
        log = log.unionByName(spark.read.schema(log.schema).parquet(answers))
    newest = log.agg(F.max(F.when(F.col("status") == 200, F.col("season")))).first()
    last_season = last_season or dt.datetime.now(dt.timezone.utc).year
    fetched = send_until_done(log, read_championships(spark, root),
                              lambda wanted: fetch_once(wanted, work, transport=transport), answers,
                              open_season=min(newest[0] or last_season, last_season),
                              first=first_season, last=last_season)
    steps = [("requests_sent", fetched.count()),
             ("responses_ok", fetched.where(F.col("status") == 200).count())]

    log = read_responses(spark, root).unionByName(spark.read.schema(log.schema).parquet(answers))
    fresh, run = log.where(F.col("status") == 200), 0
    first_run = not exists(spark, processed)
    if not first_run:
        done = spark.read.schema("run int, response_id long").parquet(processed)
        fresh = fresh.join(done, "response_id", "left_anti").select(*log.columns)
        run = done.agg(F.coalesce(F.max("run") + 1, F.lit(0))).first()[0]
    files = read_export_files(spark, root).select("path", "length", "content")
    if not first_run:
        files = files.limit(0)
    exported = {"round_files": 0, "calendar_files": 0, "all_season_files": 0}
    if not fresh.isEmpty():
        refresh_batch(fresh, run, tables)
        export_root = posixpath.join(work, "export")
        exported = _export_seasons(read_store(spark, tables, log.schema), touched_seasons(fresh), export_root)
        files = files.unionByName(list_export_tree(spark, export_root), allowMissingColumns=True)
    schemas = {name: table.schema for name, table in flat_tables(log.limit(0)).items()}
    steps += [(f"rows_{name}", table.count()) for name, table in read_tables(spark, tables, schemas).items()]
    steps += exported.items()

    manifest = publish(files, destination or posixpath.join(work, "container"),
                       posixpath.join(work, "manifest"), raise_on_failure=False)
    steps.append(("files_published", manifest.where(F.col("status") == "ok").count()))
    failed = manifest.where(F.col("status") != "ok").count()
    if failed:
        raise PublishError(f"{failed} files were not published; see the manifest below {work}")
    steps.append(("files_failed", failed))
    fresh.select(F.lit(run).alias("run"), "response_id").write.mode("append").parquet(processed)
    return spark.createDataFrame(steps, "step string, items bigint")


def _export_seasons(stored: DataFrame, touched: DataFrame, export_root: str) -> dict[str, int]:
    """Write the CSV files that the touched seasons appear in; the number of files by step."""
    tree = posixpath.join(export_root, "transformed")
    championships = stored.join(touched.select("series").distinct(), "series", "left_semi")
    all_seasons = {name: ordered_table(stored, name, documents=stored_documents) for name in ROUND_TABLES}
    return {"round_files": exports.round_csv_export(of_seasons(stored, touched), tree, stored_documents).count(),
            "calendar_files": exports.named_csv_export(championships, tree, documents=stored_documents).count(),
            "all_season_files": exports.consolidated_csv_export(all_seasons, export_root).count()}

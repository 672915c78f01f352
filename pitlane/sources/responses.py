"""From the raw response log to the documents the tables are built from.

Definitions used throughout the library:

* A response is *valid* when its status is 200 and its body parses as a JSON
  object whose ``MRData`` member is an object.  Truncated bodies fail to parse
  and are therefore never valid.
* A request is identified by ``(kind, series, season, round, page_offset)``.
  Its *current* document is its valid response with the latest ``fetched_at``,
  ties going to the larger ``response_id``.  Arrival order (``landed_at``) plays
  no part, so a late-arriving older answer never replaces a newer one, while an
  empty newer answer does replace a full older one.
* A *landed* document is a current document that may be used: calendars and
  race results always, the other round documents only when their round
  ``(series, season, round)`` has a valid race-results response.

The body is parsed once, with the declared schema of its kind, in the same stage
as the scan; only the fields a table needs are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.schemas import ENVELOPE_SCHEMA, REQUEST_KEY, document_schema

ROUND_KEY = ["series", "season", "round"]


def parse_body(body, kind: str | None):
    """The parsed ``MRData`` struct of a body, or null when it is not a valid document."""
    schema = document_schema(kind) if kind else ENVELOPE_SCHEMA
    return F.from_json(body, schema).getField("MRData")


def parsed_responses(responses: DataFrame, kind: str | None, full: bool = True) -> DataFrame:
    """Responses with status 200 of one kind (or of every kind when ``kind`` is None).

    Adds ``doc``: the parsed ``MRData`` with the declared schema of the kind, or
    only the envelope when ``full`` is false or ``kind`` is None; null when the
    body is no valid document.
    """
    rows = responses.where(F.col("status") == 200)
    if kind is not None:
        rows = rows.where(F.col("kind") == kind)
    doc = parse_body(F.col("body"), kind if full else None)
    return rows.select(*REQUEST_KEY, "response_id", "fetched_at", "landed_at", "url", "body",
                       doc.alias("doc"))


def latest_per_request(docs: DataFrame, key: list[str] | None = None,
                       valid: Column | None = None) -> DataFrame:
    """Keep one row per request key: latest ``fetched_at``, ties to the larger ``response_id``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task already keeps only its own winner per key.

    ``valid`` says which rows count.  It is tested after the pick, for which valid
    rows come first: a filter before it would be copied below the projection that
    parses the bodies, and parse each of them a second time.
    """
    latest = [F.col("fetched_at").desc(), F.col("response_id").desc()]
    order = Window.partitionBy(*(key or REQUEST_KEY)).orderBy(*([] if valid is None else [valid.desc()]), *latest)
    picked = docs.withColumn("_pick", F.row_number().over(order)).where(F.col("_pick") == 1).drop("_pick")
    return picked if valid is None else picked.where(valid)


def accepted_round_keys(responses: DataFrame) -> DataFrame:
    """Rounds ``(series, season, round)`` with at least one valid race-results response."""
    return (parsed_responses(responses, "results", full=False).where(F.col("doc").isNotNull())
            .select(*ROUND_KEY).distinct())


def gate_by_results(docs: DataFrame, responses: DataFrame,
                    accepted: DataFrame | None = None) -> DataFrame:
    """Keep round documents whose round has a valid race-results response.

    ``accepted`` may pass round keys computed once for several tables.
    """
    keys = accepted if accepted is not None else accepted_round_keys(responses)
    return docs.join(keys, ROUND_KEY, "left_semi")


def landed_documents(responses: DataFrame, kind: str, accepted: DataFrame | None = None) -> DataFrame:
    """The landed documents of one kind, each with its parsed ``doc``.

    ``requested_season`` is the season asked for; a document may name another one.
    """
    docs = (latest_per_request(parsed_responses(responses, kind), valid=F.col("doc").isNotNull())
            .withColumn("requested_season", F.col("season")))
    if kind in ("season", "results"):
        return docs
    return gate_by_results(docs, responses, accepted)


def stored_documents(stored: DataFrame, kind: str) -> DataFrame:
    """:func:`landed_documents` of a table that already holds only current documents.

    Each of its rows is valid and the only one of its request, so bodies are parsed
    where they are read: nothing is picked, sorted or sent to other tasks.
    """
    rows = stored.where(F.col("kind") == kind)
    if kind not in ("season", "results"):
        results = stored.where(F.col("kind") == "results").select(*ROUND_KEY).distinct()
        rows = gate_by_results(rows, stored, results)
    return rows.select(*REQUEST_KEY, F.col("season").alias("requested_season"), parse_body(F.col("body"), kind).alias("doc"))

"""Keep the five flat tables current from the response log read as a stream.

Each micro-batch:

1. finds the seasons (of a championship) that its valid responses belong to;
2. merges them with the responses stored for exactly those seasons.  The store keeps
   the latest valid answer to each request, which is all that the tables need, so it
   stays as small as the documents in use;
3. rebuilds the five tables (side by side) for those seasons from the merged store, so
   a late-arriving older answer never wins over a newer one and an empty newer answer
   does replace a full one;
4. switches readers to the new store and tables, all at once (see
   :mod:`pitlane.sinks.snapshots`).

Seasons are those asked for: a document may name another one, or none.

A batch that fails half-way has changed nothing and is run again when the query
restarts from its checkpoint; one that is run twice gives the same tables.  Progress
(which input files were read) lives in the checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pitlane.plans.tables import QUALIFYING_MIN_SEASON, flat_tables, row_counts, tables_of_documents
from pitlane.schemas import FLAT_TABLES
from pitlane.session import shared_root
from pitlane.sinks.snapshots import Refresh, read_snapshot, season_part
from pitlane.sources.responses import latest_per_request, parse_body, stored_documents

TOUCHED = ["series", "season"]
STORE = "responses"

BatchHook = Callable[[int, str], None]


def read_store(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The stored responses that the current tables were built from."""
    return read_snapshot(spark, root, STORE, schema)


def touched_seasons(responses: DataFrame) -> DataFrame:
    """The (series, season) pairs asked for by ``responses``, worked out once and kept off the driver."""
    shared_root(responses.sparkSession)
    return responses.select(*TOUCHED).distinct().checkpoint()


def of_seasons(rows: DataFrame, touched: DataFrame, season: str = "season") -> DataFrame:
    """The rows of touched seasons; requests without a season count as one season."""
    wanted = touched.toDF("_series", "_season")
    return rows.join(wanted, F.col("series").eqNullSafe(F.col("_series"))
                     & F.col(season).eqNullSafe(F.col("_season")), "left_semi")


def refresh_batch(batch: DataFrame, batch_id: int, root: str, min_season: int | None = QUALIFYING_MIN_SEASON,
                  hook: BatchHook | None = None) -> None:
    """Apply one micro-batch of responses to the store and the five tables."""
    spark = batch.sparkSession
    valid = batch.where(F.col("status") == 200).where(parse_body(F.col("body"), None).isNotNull())
    parts = touched_seasons(valid).select(season_part().alias("part")).distinct()
    if parts.isEmpty():
        return
    refresh = Refresh(spark, root, parts)
    earlier = read_snapshot(spark, root, STORE, batch.schema, refresh.before, parts)
    responses = refresh.write(STORE, latest_per_request(earlier.unionByName(valid)))
    if hook:
        hook(batch_id, "stored")
    tables = tables_of_documents(lambda kind: stored_documents(responses, kind), min_season, keep=["requested_season"])
    refresh.write_all(tables, "requested_season",
                      (lambda name: hook(batch_id, name)) if hook else None)
    refresh.switch()


def start_refresh(stream: DataFrame, out_root: str, checkpoint: str,
                  min_season: int | None = QUALIFYING_MIN_SEASON, hook: BatchHook | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start the refresh over a stream of response rows (the ``api_responses`` columns)."""
    def process(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch, batch_id, out_root, min_season, hook)

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint).queryName(f"refresh_{uuid.uuid4().hex[:8]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_tables(spark: SparkSession, out_root: str, schemas: dict) -> dict[str, DataFrame]:
    """The five refreshed tables of the newest snapshot, with their declared schemas (empty if never written)."""
    return {name: read_snapshot(spark, out_root, name, schemas[name]) for name in FLAT_TABLES}


def refreshed_row_counts(spark: SparkSession, out_root: str, responses_schema) -> DataFrame:
    """Rows per table and season of the refreshed tables (the transform_all report)."""
    empty = spark.createDataFrame([], responses_schema)
    schemas = {name: df.schema for name, df in flat_tables(empty).items()}
    return row_counts(read_tables(spark, out_root, schemas))

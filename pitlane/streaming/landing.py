"""Land each valid response exactly once as the log streams in.

Two streaming queries share the source: valid responses, de-duplicated by
response id, go to an append-only landing table partitioned by kind and season;
everything else goes to a quarantine table with the reason it cannot land.
Both use Spark's file sink, whose commit log makes each output exactly-once
across restarts from the checkpoints.  Older and newer answers to the same
request are all kept: the landing table is the full history, and "current
document" is decided when tables are built.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitlane.sources.responses import parse_body

LANDED_COLUMNS = ["response_id", "kind", "series", "season", "round", "page_offset", "url",
                  "fetched_at", "landed_at", "body"]


def _validity(stream: DataFrame) -> DataFrame:
    envelope = F.when(F.col("status") == 200, parse_body(F.col("body"), None))
    return stream.withColumn("_valid", (F.col("status") == 200) & envelope.isNotNull())


def start_landing(stream: DataFrame, landing: str, quarantine: str, checkpoints: str
                  ) -> list[StreamingQuery]:
    """Start the landing and quarantine queries; returns both."""
    checked = _validity(stream)
    valid = (checked.where(F.coalesce(F.col("_valid"), F.lit(False)))
             .select(*LANDED_COLUMNS).dropDuplicates(["response_id"]))
    reason = (F.when(F.col("status").isNull(), "transport")
              .when(F.col("status") != 200, "http").otherwise("unparseable"))
    rejected = (checked.where(~F.coalesce(F.col("_valid"), F.lit(False)))
                .withColumn("reason", reason).drop("_valid"))
    tag = uuid.uuid4().hex[:8]
    landing_query = (valid.writeStream.format("parquet").partitionBy("kind", "season")
                     .option("path", landing)
                     .option("checkpointLocation", posixpath.join(checkpoints, "landing"))
                     .queryName(f"landing_{tag}").trigger(availableNow=True).start())
    quarantine_query = (rejected.writeStream.format("parquet").partitionBy("kind")
                        .option("path", quarantine)
                        .option("checkpointLocation", posixpath.join(checkpoints, "quarantine"))
                        .queryName(f"quarantine_{tag}").trigger(availableNow=True).start())
    return [landing_query, quarantine_query]

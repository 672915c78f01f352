"""Hourly fetch health as a streaming aggregate over fetch time.

Responses are de-duplicated by id (streaming state), then counted per
one-hour tumbling window of ``fetched_at`` and kind.  There is deliberately no
watermark: a response that reaches the log days after it was fetched still
updates its hour, and the aggregate's state is one row per (hour, kind), which
stays small however many responses arrive.  Each batch rewrites the complete
result table.  The de-duplication state grows with the number of distinct
responses; on a cluster it belongs in the RocksDB state store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


HEALTH_SCHEMA = "window_start timestamp, kind string, responses bigint, ok bigint, failed bigint"


def hourly_health(stream: DataFrame) -> DataFrame:
    """Streaming plan: per hour window and kind, distinct responses, ok and failed."""
    windows = (stream.select("response_id", "kind", "status", "fetched_at")
               .dropDuplicates(["response_id"])
               .groupBy(F.window("fetched_at", "1 hour").alias("window"), "kind")
               .agg(F.count(F.lit(1)).alias("responses"),
                    F.count_if(F.col("status") == 200).alias("ok"),
                    F.count_if(F.coalesce(F.col("status") != 200, F.lit(True))).alias("failed")))
    return windows.select(F.col("window.start").alias("window_start"), "kind", "responses",
                          "ok", "failed")


def start_health(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Maintain the complete hourly table at ``out_path`` while the log streams in."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return (hourly_health(stream).writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .queryName(f"fetch_health_{uuid.uuid4().hex[:8]}")
            .trigger(availableNow=True).start())

"""Which responses the tables and the next fetch plan still need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.schemas import REQUEST_KEY
from pitlane.session import shared_root
from pitlane.sources.responses import latest_per_request, parse_body


def response_ids(responses: DataFrame) -> DataFrame:
    """One row per response id: its request, its number of copies, and whether it is ``kept``.

    The latest valid answer to each request is kept, even while its round has no results.
    Bodies are parsed once and not shuffled.
    """
    shared_root(responses.sparkSession)
    valid = (F.col("status") == 200) & parse_body(F.col("body"), None).isNotNull()
    ids = (responses.select(*REQUEST_KEY, "response_id", "fetched_at", F.coalesce(valid, F.lit(False)).alias("valid"))
           .groupBy(*REQUEST_KEY, "response_id", "fetched_at", "valid").agg(F.count("*").alias("copies")).checkpoint())
    kept = latest_per_request(ids.where("valid")).select("response_id", F.lit(True).alias("kept"))
    return ids.join(kept, "response_id", "left").na.fill(False, ["kept"]).drop("valid")


def one_copy(responses: DataFrame) -> DataFrame:
    """Each response once; copies go before rows are shuffled."""
    return responses.dropDuplicates(["response_id"])


def compaction_report(ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows kept, archived and dropped per kind and season of a championship, and the size of the ``stored`` bodies."""
    season = ["kind", "series", "season"]
    counts = ids.groupBy(*season).agg(
        F.count_if("kept").alias("kept"), F.count_if(~F.col("kept")).alias("archived"), F.sum(F.col("copies") - 1).alias("copies"))
    sizes = stored.groupBy(*season).agg(F.sum(F.octet_length("body").cast("long")).alias("kept_bytes"))
    return (counts.join(sizes, [counts[c].eqNullSafe(sizes[c]) for c in season], "left")
            .select(*[counts[c] for c in season], "kept", "archived", "copies", F.coalesce("kept_bytes", F.lit(0)).alias("kept_bytes")))

"""Which leaf fields the landed documents actually carry.

Bodies are parsed once into Spark's binary VARIANT form, kept in the shared folder,
and walked level by level with ``variant_explode``: objects contribute ``.key`` steps and arrays a
``[]`` step, until only leaves remain.  Each document's paths are made distinct
inside the task that walked it, so only (kind, document, path) triples are
shuffled before counting documents per path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.plans.response_log import landed_summaries
from pitlane.session import shared_root

# Levels walked between two looks at whether anything is left to open; the
# service's documents are seven levels deep, so one look is usual.
LEVELS_PER_LOOK = 8
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _parsed(documents: DataFrame) -> DataFrame:
    """``documents`` with ``v`` for their body.  Of a repeated key the last value counts, as in other readers of JSON."""
    spark = documents.sparkSession
    shared_root(spark)
    before = spark.conf.get(REPEATED_KEYS, "false")
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        return documents.withColumn("v", F.try_parse_json("body")).drop("body").where(F.col("v").isNotNull()).checkpoint()
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def document_paths(responses: DataFrame) -> DataFrame:
    """Per kind and leaf path: the number of landed documents that carry it.

    Every step explodes the objects and arrays of the previous one;
    ``variant_explode_outer`` yields a single empty row for a scalar (and for an
    empty object or array), which passes that value through unchanged, so the
    walk is one pipeline over parsed bodies.  It goes on until no object or array
    with content is left, however deep.  A leaf is a string, number, boolean or
    null; an empty object or array gives no path.
    """
    spark = responses.sparkSession
    level = _parsed(landed_summaries(responses).select("kind", "response_id", F.lit("").alias("path"), "body"))
    container = F.expr("schema_of_variant(v) LIKE 'OBJECT<%' OR schema_of_variant(v) LIKE 'ARRAY<%'")
    while True:
        for _ in range(LEVELS_PER_LOOK):
            view = f"document_level_{uuid.uuid4().hex}"
            level.createOrReplaceTempView(view)
            level = spark.sql(
                f"SELECT kind, response_id, "
                f"CASE WHEN e.pos IS NULL THEN path "
                f"WHEN e.key IS NULL THEN concat(path, '[]') "
                f"ELSE concat(path, CASE WHEN path = '' THEN '' ELSE '.' END, e.key) END AS path, "
                f"CASE WHEN e.pos IS NULL THEN {view}.v ELSE e.value END AS v "
                f"FROM {view}, LATERAL variant_explode_outer({view}.v) AS e")
        if level.where(container & ~F.to_json("v").isin("{}", "[]")).isEmpty():
            break
    level = level.where(~F.coalesce(container, F.lit(False)))
    per_document = level.select("kind", "response_id", "path").distinct()
    return per_document.groupBy("kind", "path").agg(F.count(F.lit(1)).alias("documents"))

"""Writing flat tables as Parquet, partitioned by championship and season.

Before a partitioned write the rows are rebalanced on the partition columns:
with adaptive execution Spark then splits a partition that is too large (one
championship may hold a large share of the rows) and merges small ones, so
each folder gets a few well-sized files instead of one file per input task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PARTITION_COLUMNS = ["series", "season"]
REQUESTED = ["series", "requested_season"]


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by`` (series and season by default), replacing the table."""
    keys = partition_by or PARTITION_COLUMNS
    writer = (df.hint("rebalance", *keys).write.mode("overwrite")
              .option("partitionOverwriteMode", "static")
              .partitionBy(*keys))
    writer.parquet(path)


def read_partitioned(spark, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table back with its declared types and column order.

    Giving the schema keeps partition values such as a championship code typed
    as declared instead of inferred from the folder names.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

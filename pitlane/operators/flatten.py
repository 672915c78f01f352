"""One flattener for every flat table.

A table is described by a :class:`~pitlane.schemas.TableSpec`; the flattener
unnests the document's outer list (races or standings lists) and, when the kind
has one, the inner list (results, qualifying results, standings), then projects
and types each declared column.  ``posexplode`` keeps each element's place in
its document, which gives the source order for file exports and the tie-break
for "earliest page and place".  A null or empty list yields no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import cast_as
from pitlane.schemas import ITEM_ARRAYS, TableSpec

_SCOPES = {"table": "_table", "outer": "_outer", "item": "_item"}


def field(scope: str, path: str) -> Column:
    """A raw (untyped) field of the table head, outer element or innermost item."""
    column = F.col(_SCOPES[scope])
    for part in path.split("."):
        column = column.getField(part)
    return column


def unnest(docs: DataFrame, kind: str, keep: list[str]) -> DataFrame:
    """One row per innermost item, with ``_table``, ``_outer``, ``_item`` and their places."""
    outer_path, inner = ITEM_ARRAYS[kind]
    table_part, outer_part = outer_path.split(".")
    head = F.col("doc").getField(table_part)
    rows = docs.select(*keep, head.alias("_table"),
                       F.posexplode(head.getField(outer_part)).alias("_outer_pos", "_outer"))
    if inner is None:
        return rows.select("*", F.col("_outer").alias("_item"), F.lit(0).alias("_item_pos"))
    return rows.select("*", F.posexplode(F.col("_outer").getField(inner)).alias("_item_pos", "_item"))


def flatten(docs: DataFrame, spec: TableSpec, extra: dict[str, tuple[str, str]] | None = None,
            keep: list[str] | None = None, order_columns: bool = False) -> DataFrame:
    """Flatten landed documents of ``spec.kind`` into the columns of ``spec``.

    ``extra`` adds raw text columns by (scope, path); ``keep`` carries request
    columns (such as ``page_offset``) through; ``order_columns`` adds the
    document place (``_outer_pos``, ``_item_pos``) for source order.
    """
    keep = keep or []
    carried = ["series"] + [name for name in keep if name != "series"]
    rows = unnest(docs, spec.kind, carried)
    projection = [F.col("series")]
    projection += [cast_as(field(c.scope, c.path), c.dtype).alias(c.name) for c in spec.columns]
    projection += [field(scope, path).alias(name) for name, (scope, path) in (extra or {}).items()]
    projection += [F.col(name) for name in carried[1:]]
    if order_columns:
        projection += [F.col("_outer_pos"), F.col("_item_pos")]
    return rows.select(*projection)

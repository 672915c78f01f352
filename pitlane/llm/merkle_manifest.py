"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf.  Rows of one tree (a language, say) are numbered in order, runs
of ``fanout`` nodes are hashed into their parent until one node is left, and the
roots of all trees form a last tree in the same way.  Whoever holds the root can
check a row with its proof alone, without the other rows.

Aligned blocks of rows hash their own subtree.  Above the blocks there is no pass
up and another one down: in each round the blocks under one parent swap the digests
they hold, all of them hash that parent, and so each block ends with the root and
with every sibling on the way to it.  A round is one small shuffle.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.batches import map_batches, stored
from pitlane.sources.tables import read_table

FANOUT, BLOCK_LEVELS = 8, 3
PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: ``-`` for a null, else the length in bytes, ``:`` and the value."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to; another one than the manifest's if the row was changed."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` (from 0, by ``order``) and the tree's ``size``.

    Tasks sort ranges of rows; only how many rows of each tree a task holds is
    added up, so that a tree may hold most of the rows.
    """
    sorted_rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("at", F.monotonically_increasing_id()), "sorted-rows")
    task = F.shiftright("at", 33).alias("task")
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    held = (sorted_rows.groupBy("tree", task).agg(F.min("at").alias("first"), F.count("*").alias("n"))
            .select("tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("n").over(Window.partitionBy("tree")).alias("size")))
    return (sorted_rows.withColumn("task", task).join(held, ["tree", "task"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("task", "at", "shift"))


def swap_upwards(blocks: DataFrame, fanout: int) -> DataFrame:
    """``root`` and ``proof`` of each of ``blocks`` (tree, block, blocks in the tree, digest).

    In a round a block stands for the subtree of ``span`` blocks around it, whose
    digest all of them hold.  It tells its digest to one block of each subtree under
    the same parent: the one at its own place.  The last subtree may be short; then
    its blocks also serve the places it lacks, in turn.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    held, span = blocks.withColumn("proof", F.array().cast(PROOF)), 1
    while span < most:
        sent = held.selectExpr("*", f"block div {span} AS subtree", f"block % {span} AS inside").selectExpr(
            "*", f"subtree div {fanout} * {fanout} AS low",
            f"least(subtree div {fanout} * {fanout} + {fanout - 1}, (blocks - 1) div {span}) AS high",
            f"least({span}, blocks - subtree * {span}) AS width").selectExpr(
            "tree", "blocks", "digest", "subtree - low AS child", "block", "proof",
            f"""explode(flatten(transform(sequence(low, high), s ->
                if(s * {span} + inside < least((s + 1) * {span}, blocks),
                   sequence(s * {span} + inside, least((s + 1) * {span}, blocks) - 1, width),
                   array())))) AS target""")
        own = F.col("block") == F.col("target")
        received = (sent.groupBy("tree", F.col("target").alias("block"), "blocks").agg(
            F.array_sort(F.collect_list(F.struct("child", "digest")))["digest"].alias("digests"),  # at most ``fanout``
            F.max(F.when(own, F.col("child"))).cast("int").alias("mine"), F.max(F.when(own, F.col("proof"))).alias("proof")))
        level = F.struct(F.array_join(F.slice("digests", F.lit(1), F.col("mine")), "").alias("left"),
                         F.array_join(F.slice("digests", F.col("mine") + 2, F.lit(fanout)), "").alias("right"))
        grows = F.col("blocks") > span
        held = received.select(
            "tree", "block", "blocks",
            F.when(grows, F.sha2(F.array_join("digests", ""), 256)).otherwise(F.col("digests")[0]).alias("digest"),
            F.when(grows, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof"))
        span *= fanout
    return held.select("tree", "block", F.col("digest").alias("root"), "proof")


def _levels(digests: list[str], size: int, fanout: int, block_levels: int) -> list[list[str]]:
    """Digests of a block level by level; the last level is its root.  A block that is its whole tree ends at one node."""
    levels, nodes = [digests], size
    while nodes > 1 and len(levels) <= block_levels:
        last = levels[-1]
        levels.append([hashlib.sha256("".join(last[i:i + fanout]).encode()).hexdigest()
                       for i in range(0, len(last), fanout)])
        nodes = -(-nodes // fanout)
    return levels


def _block_roots(fanout: int, block_levels: int):
    def roots(batch):
        found = [_levels(rows.values.field("leaf").to_pylist(), size, fanout, block_levels)[-1][0]
                 for rows, size in zip(batch.column("rows"), batch.column("size").to_pylist())]
        yield [batch.column("tree"), batch.column("block"), batch.column("blocks"), found]
    return roots


def _row_proofs(fanout: int, block_levels: int):
    def proofs(batch):
        above = batch.column("above").to_pylist()
        for at, size in enumerate(batch.column("size").to_pylist()):
            rows = batch.column("rows")[at].values
            leaves = rows.field("leaf").to_pylist()
            sides: list[list[tuple[str, str]]] = [[] for _ in leaves]
            width = 1
            for level in _levels(leaves, size, fanout, block_levels)[:-1]:
                runs = ["".join(level[i:i + fanout]) for i in range(0, len(level), fanout)]
                for i, held in enumerate(sides):
                    run, k = divmod(i // width, fanout)
                    held.append((runs[run][:64 * k], runs[run][64 * (k + 1):]))
                width *= fanout
            upper = [(level["left"], level["right"]) for level in above[at]]
            flat = [side for held in sides for side in held + upper]
            ends = pa.array(range(0, len(flat) + 1, max(len(flat) // len(leaves), 1))
                            if flat else [0] * (len(leaves) + 1), pa.int32())
            pairs = pa.StructArray.from_arrays([pa.array([side[k] for side in flat], pa.string()) for k in (0, 1)],
                                               ["left", "right"])
            yield [rows.field("kept"), rows.field("leaf"), pa.array([batch.column("subroot")[at].as_py()] * len(leaves)),
                   pa.array([batch.column("root")[at].as_py()] * len(leaves)), pa.ListArray.from_arrays(ends, pairs)]
    return proofs


def build_manifest(rows: DataFrame, columns: list[str], tree: str = "lang", order: str = "doc_id",
                   keep: list[str] | None = None, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaf``, ``subroot``, ``root`` and ``proof`` of each of ``rows``, with the columns to ``keep`` (default: ``order``).

    A leaf digests ``columns``.  Rows of one ``tree`` value stand by ``order``, nulls
    first; trees stand by their value, null first.  A row's ``proof`` has the digests
    left and right of it on each level, from the leaf to the root: see
    :func:`fold_proof`.  Rows equal in ``order`` stand by their digest, so repeated
    rows give one result whatever their order; an empty table gives no rows.
    """
    keep = keep or [order]
    # a missing tree value comes first, and differs from an empty one
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(order).alias("order"), leaf_digest([F.col(c) for c in columns]).alias("leaf"),
                         F.struct(*keep).alias("kept"))
    per_block = fanout ** block_levels
    blocks = stored(numbered(leaves, ["order", "leaf"]).groupBy(
        "tree", F.expr(f"place div {per_block}").alias("block"), "size",
        F.expr(f"(size - 1) div {per_block} + 1").alias("blocks"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "leaf", "kept"))).alias("rows")), "blocks")
    tops = map_batches(blocks, _block_roots(fanout, block_levels), "tree string, block long, blocks long, digest string")
    tops = stored(swap_upwards(stored(tops, "block-roots"), fanout), "block-proofs")
    trees = numbered(tops.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "root"), ["name"])
    whole = stored(trees, "trees")
    roots = swap_upwards(whole.select("tree", F.col("place").alias("block"), F.col("size").alias("blocks"),
                                      F.col("root").alias("digest")), fanout)
    named = whole.select(F.col("name").alias("tree"), F.col("place").alias("block")).join(
        roots.select("block", F.col("root").alias("top"), F.col("proof").alias("last")), "block").drop("block")
    above = stored(tops.join(named, "tree").select("tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"),
                                                   F.concat("proof", "last").alias("above")), "upper-proofs")
    kept = ", ".join(f"`{name}`: {rows.schema[name].dataType.simpleString()}" for name in keep)
    return map_batches(blocks.join(above, ["tree", "block"]), _row_proofs(fanout, block_levels),
                       f"kept struct<{kept}>, leaf string, subroot string, root string, proof {PROOF}"
                       ).select("kept.*", "leaf", "subroot", "root", "proof")


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Manifest of all documents, tried out on a third of them with their capitals lowered."""
    documents = read_table(spark, tables, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                     leaf_digest([lowered if name == "text" else F.col(name) for name in columns]))
    manifest = build_manifest(documents.withColumn("changed", changed), columns, keep=["doc_id", "changed"])
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    return (manifest.withColumn("folded_root", fold_proof(F.coalesce("changed", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))

"""The manifest against a plain-Python tree on small invented rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pitlane.llm import merkle_manifest

FANOUT = 8


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root, and per node the digests left and right of its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        for leaf, place in enumerate(at):
            run, k = runs[place // FANOUT], place % FANOUT
            paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        nodes, at = [digest("".join(run)) for run in runs], [place // FANOUT for place in at]
    return nodes[0], paths


def manifest_of(rows):
    """rows (doc_id, lang, text) -> sorted (doc_id, leaf, subroot, root, path)"""
    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    langs = sorted({row[1] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted(((row[0], leaf(row)) for row in rows if row[1] == lang),
                     key=lambda row: (row[0] is not None, row[0] or 0, row[1])) for lang in langs]
    trees = [tree([node for _, node in group]) for group in groups]
    root, upper = tree([subroot for subroot, _ in trees])
    return sorted(((doc, node, subroot, root, path + top) for group, (subroot, paths), top in zip(groups, trees, upper)
                   for (doc, node), path in zip(group, paths)), key=str)


def check(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5).withColumn("leaf_", F.lit(1))
    found = merkle_manifest.build_manifest(df, ["doc_id", "lang", "text"], **options)
    found = found.withColumn("folded", merkle_manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert all(row["folded"] == row["root"] for row in found)
    got = sorted(((row["doc_id"], row["leaf"], row["subroot"], row["root"], [tuple(level) for level in row["proof"]])
                  for row in found), key=str)
    assert got == manifest_of(rows)


@pytest.mark.parametrize("block_levels", [0, 1, 3])
def test_equals_a_plain_tree(spark, block_levels):
    draw = random.Random(3)
    # made-up rows: one large tree, short ones, a missing and an empty tree value, repeated rows and ids
    rows = [(i, "en", f"text {i}") for i in draw.sample(range(10_000), 150)]
    rows += [(i, "de", None) for i in range(9)] + [(7, "fr", "é"), (1, None, ""), (2, "", "x"), (None, "en", "x")]
    rows += [(5, "de", "again"), (5, "de", "again"), (6, "de", None)]
    check(spark, rows, block_levels=block_levels)


@pytest.mark.parametrize("size", [1, 2, 8, 9, 64, 65, 73])
def test_sizes_around_whole_runs(spark, size):
    check(spark, [(i, "en", str(i)) for i in range(size)], block_levels=1)


def test_changed_row_is_found(spark):
    rows = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(20)], "doc_id long, lang string, text string")
    changed = rows.withColumn("other", merkle_manifest.leaf_digest([F.col("doc_id"), F.lower("text")]))
    found = merkle_manifest.build_manifest(changed, ["doc_id", "text"], keep=["doc_id", "other"])
    assert found.where(merkle_manifest.fold_proof(F.col("other"), F.col("proof")) == F.col("root")).isEmpty()


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert merkle_manifest.build_manifest(rows, ["doc_id", "text"]).collect() == []

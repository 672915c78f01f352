"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its word shingles.  Its sketch deals the shingles'
hashes into buckets and keeps, for the smallest hash of each bucket, the number
of leading zeros and a few bits after them: 16 bits a bucket.  Registers are
banded; documents that share a band are candidates.  The share of equal
registers, corrected for registers equal by accident, estimates the similarity
and drops poor candidates; the full shingle sets confirm the others.

Linking every two members of a band would make a group's size squared links.
Copies with equal sets are one node from the start.  In a band, all members are
compared with one centre; members of one component need no further comparison.
The next round only looks at bands that still hold several components: small ones
pair by pair, large ones through another centre.  What large bands then still hold
is compared by rare shingles (see :func:`pairs_by_rare_shingles`), which misses no
link between two components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.batches import (MIX, blank_id, map_batches, mixed, pieces, stored, text_key, windows, without_rows,
                                 words)
from pitlane.llm.components import connected_components, with_links
from pitlane.sources.tables import read_table

REGISTERS, BAND = 128, 4          # 32 bands: a pair at similarity 0.8 is missed once in 10^7
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
ESTIMATE_SLACK = 0.2              # over five standard deviations of the estimate from 128 registers
CENTRE_ROUNDS = 2
SMALL_BAND = 40                   # members that are compared pair by pair
COMMON_SHINGLES = 200_000         # at most so many have a place of their own in the order of shingles: 3 MB
PARITIES = 256

_tries: dict[int, np.ndarray] = {}


def shingle_sets(column: pa.Array, size: int):
    """Distinct shingles of each row: rows of the piece, then values sorted by row
    and hash, and the index of each row's first value."""
    for first, end, data, offsets in pieces(column):
        _, _, hashes, doc_words = words(data, offsets, lower=True)
        n_words = np.diff(doc_words)
        rows = np.repeat(np.arange(end - first), n_words)
        found = windows(hashes, size)
        inside = rows[:len(found)] == rows[size - 1:] if len(found) else np.zeros(0, bool)
        values, owners = [found[inside]], [rows[:len(found)][inside]]
        for length in range(1, size):  # a text with fewer words is one shingle
            short = np.flatnonzero(n_words == length)
            if len(short):
                at = doc_words[short]
                values.append(np.array([windows(hashes[i:i + length], length)[0] for i in at], np.uint64))
                owners.append(short)
        values, owners = np.concatenate(values), np.concatenate(owners)
        order = np.lexsort((values, owners))
        values, owners = values[order], owners[order]
        fresh = np.ones(len(values), bool)
        fresh[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        values, owners = values[fresh], owners[fresh]
        yield first, end, values, np.searchsorted(owners, np.arange(end - first + 1))


def registers(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of compressed registers per document.

    An empty bucket borrows from the first filled one in a fixed random order of
    its own, so that small sets fill their sketch too.
    """
    n = len(bounds) - 1
    rows = np.repeat(np.arange(n), np.diff(bounds))
    values = mixed(values ^ MIX)
    least = np.full(n * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    places = rows * REGISTERS + (values % np.uint64(REGISTERS)).astype(np.int64)
    np.minimum.at(least, places, values >> np.uint64(7))
    least = least.reshape(n, REGISTERS)
    filled = least != np.iinfo(np.uint64).max
    # 57-bit values: zeros before the first one, then the bits after it
    exponent = np.frexp(np.maximum(least, 1).astype(np.float64))[1].astype(np.int64)
    zeros = np.clip(57 - exponent, 0, 57)
    shift = np.maximum(exponent - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    mantissa = (least >> shift).astype(np.int64) & ((1 << MANTISSA_BITS) - 1)
    sketch = np.where(filled, zeros << MANTISSA_BITS | mantissa, int(EMPTY)).astype(np.uint16)
    if not _tries:
        _tries[0] = np.array([np.random.default_rng(k).permutation(REGISTERS) for k in range(REGISTERS)])
    some = filled.any(1)
    missing, done = sketch.copy(), filled | ~some[:, None]
    for turn in range(REGISTERS):
        if done.all():
            break
        row, place = np.nonzero(~done)
        source = _tries[0][place, turn]
        hit = filled[row, source]
        missing[row[hit], place[hit]] = sketch[row[hit], source[hit]]
        done[row[hit], place[hit]] = True
    return missing


def estimate(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, less those equal by accident."""
    share = (one == other).mean(1)
    accident = 2.0 ** -MANTISSA_BITS / 3  # smallest values of a bucket agree in their zeros about once in three
    return np.clip((share - accident) / (1 - accident), 0, 1)


def _sketch_rows(size: int):
    def sketch(batch):
        for first, end, values, bounds in shingle_sets(batch.column("text"), size):
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            keys = np.zeros((2, end - first), np.uint64)
            if len(filled):
                keys[0, filled] = np.add.reduceat(mixed(values), bounds[filled])
                keys[1, filled] = np.add.reduceat(mixed(values + MIX), bounds[filled])
            packed = registers(values, bounds)
            yield [batch.column("id")[first:end], batch.column("text_key")[first:end], sizes, keys[0].view(np.int64), keys[1].view(np.int64),
                   pa.array([row.tobytes() for row in packed], pa.binary())]
    return sketch


def _set_rows(size: int):
    def sets(batch):
        for first, end, values, bounds in shingle_sets(batch.column("text"), size):
            yield [batch.column("id")[first:end],
                   pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())]
    return sets


def _confirm(threshold: int):
    def confirm(batch):
        linked = []
        for one, other in zip(batch.column("set_a"), batch.column("set_b")):
            both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other)])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            linked.append(100 * shared >= threshold * (len(both) - shared))
        yield [column.filter(pa.array(linked, pa.bool_())) for column in (batch.column("a"), batch.column("b"))]
    return confirm


def _promising(threshold: int):
    def promising(batch):
        one, other = (np.array([np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column(name)]).reshape(-1, REGISTERS)
                      for name in ("sketch_a", "sketch_b"))
        near = pa.array(estimate(one, other) >= threshold / 100 - ESTIMATE_SLACK)
        yield [batch.column("a").filter(near), batch.column("b").filter(near)]
    return promising


def _parts(batch: pa.RecordBatch):
    """The shingles of a few hundred texts at a time, all in one array, and the number of shingles of each text."""
    for first in range(0, len(batch), 500):
        part = batch.slice(first, 500)
        values = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column("shingles")]
        yield part, np.concatenate(values), np.array([len(v) for v in values])


def _shingle_uses(batch):
    for _, values, _ in _parts(batch):
        yield [*np.unique(values, return_counts=True)]


def _parities(values: np.ndarray, rows: np.ndarray, n: int) -> list[np.ndarray]:
    """Deal each set's shingles into PARITIES buckets; one bit for each bucket says if their number is odd.

    Bits that differ between two sets come from shingles that only one of them has,
    so there are at least as many of those.
    """
    places = rows * PARITIES + (mixed(values.view(np.uint64)) % np.uint64(PARITIES)).astype(np.int64)
    odd = (np.bincount(places, minlength=n * PARITIES) & 1).astype(np.uint8)
    return list(np.packbits(odd).view(np.int64).reshape(n, -1).T)


def _first_shingles(common: np.ndarray, uses: np.ndarray, threshold: int):
    """``common`` shingles are sorted; ``uses`` says how many texts hold each."""
    def first_shingles(batch):
        for part, values, sizes in _parts(batch):
            rows = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(common, values), len(common) - 1)
            order = np.lexsort((values, np.where(common[at] == values, uses[at], 0), rows))
            left = np.cumsum(sizes)[rows] - np.arange(len(values))
            early = left * 100 >= sizes[rows] * threshold
            owners = rows[early]
            names = [part.column(name).take(pa.array(owners)) for name in ("id", "label")]
            yield [values[order][early], *names, sizes[owners], left[early],
                   *(bits[owners] for bits in _parities(values, rows, len(sizes)))]
    return first_shingles


def pairs_by_rare_shingles(nodes: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Candidate pairs (one, other) among ``nodes`` (node, label) with different labels.

    Shingles are put in one order for all texts, rare ones first.  The first shingle
    that two texts share has all their common ones at or after it; if too few are left
    there in either text, the pair cannot reach the threshold.  So a text is looked up
    by its first few shingles only, and only these leave the task that reads the text.
    Of the texts that meet at a shingle, those whose parities differ in too many
    buckets are no pair.

    Any order finds the same links; one with common shingles last tests fewer pairs.
    The uses of the most common ones are enough for that, so their list is bounded.
    """
    texts = sets.join(nodes.select(F.col("node").alias("id"), "label"), "id")
    counts = stored(map_batches(texts.select("shingles"), _shingle_uses, "value long, uses long").groupBy("value")
                    .agg(F.sum("uses").alias("uses")).where("uses > 1"), "shingle-uses")
    total = counts.agg(F.sum("uses")).first()[0]
    if not total:  # no two texts share a shingle
        return nodes.select(F.col("node").alias("one"), F.col("node").alias("other")).limit(0)
    common = counts.where(F.col("uses") * COMMON_SHINGLES >= total).toArrow().sort_by("value")
    bits = [f"bits_{i}" for i in range(PARITIES // 64)]
    first = stored(map_batches(texts, _first_shingles(common["value"].to_numpy(), common["uses"].to_numpy(), threshold),
                               ", ".join(f"{x} long" for x in ["value", "node", "label", "n", "left", *bits])),
                   "first-shingles")
    shorter = (first.where(F.col("left") * (100 + threshold) >= F.col("n") * 2 * threshold)
               .toDF("value", "one", "label_one", "n_one", "left_one", *(f"{x}_one" for x in bits)))
    longer = first.toDF("value", "other", "label_other", "n_other", "left_other", *(f"{x}_other" for x in bits))
    apart = sum(F.bit_count(F.col(f"{x}_one").bitwiseXOR(F.col(f"{x}_other"))) for x in bits)
    both = F.col("n_one") + F.col("n_other")
    return shorter.join(longer, (shorter["value"] == longer["value"]) & (F.col("label_one") != F.col("label_other"))
                        & (F.col("n_one") <= F.col("n_other"))
                        & (F.least("left_one", "left_other") * (100 + threshold) >= both * threshold)
                        & (apart * (100 + threshold) <= both * (100 - threshold))).select("one", "other")


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, threshold: int = 80) -> DataFrame:
    """``n_shingles``, ``component_id`` (the smallest doc_id of the group) and ``text_key`` for each doc_id.

    Two documents are linked when their shingle sets have a Jaccard similarity of
    at least ``threshold`` percent; groups are what links connect.  Words are
    separated by blanks and A-Z is lower-cased.  A text with fewer words than a
    shingle is one shingle; a null or blank text has none and is linked with
    nothing.  A null doc_id counts as an id below all others.  Every input row gives
    one row; rows that share a doc_id but not a text are grouped text by text.
    """
    texts = documents.select(F.coalesce("doc_id", blank_id()).alias("id"), "text")
    sketches = stored(map_batches(documents.select(F.coalesce("doc_id", blank_id()).alias("id"), "text",
                                                   text_key().alias("text_key")), _sketch_rows(shingle),
                                  "id long, text_key long, n_shingles long, key_a long, key_b long, sketch binary"),
                      "sketches")
    filled = sketches.where("n_shingles > 0")
    # documents with equal sets are one node, named after the first of them
    nodes = stored(filled.groupBy("key_a", "key_b").agg(F.min("id").alias("node"), F.min("n_shingles").alias("n"),
                                                        F.min("sketch").alias("sketch")), "nodes")
    width = 2 * BAND
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
                        lambda i: F.xxhash64(i, F.substring("sketch", i * width + 1, F.lit(width))))
    members = nodes.select("node", F.explode(bands).alias("band"))
    shared = stored(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    members = stored(members.join(shared, "band"), "bands")
    # the text that copies were made from shares bands with most of them, which makes it the best centre
    weights = stored(members.groupBy("node").agg(F.sum("n").alias("weight")), "weights")
    members = stored(members.select("band", "node").join(weights, "node"), "bands")
    candidates = members.select(F.col("node").alias("id")).distinct()
    first_texts = texts.join(candidates, "id", "left_semi")
    sets = stored(map_batches(first_texts, _set_rows(shingle), "id long, shingles binary").where("length(shingles) > 0"),
                  "shingles")
    sizes = nodes.select("node", "n", "sketch")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links among candidate pairs (one, other): sizes, then the estimate, then the full sets."""
        pairs = pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()
        near = (pairs.join(sizes.toDF("a", "n_a", "sketch_a"), "a").join(sizes.toDF("b", "n_b", "sketch_b"), "b")
                .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * threshold))
        near = map_batches(near.select("a", "b", "sketch_a", "sketch_b"), _promising(threshold), "a long, b long")
        full = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        return map_batches(full.select("a", "b", "set_a", "set_b"), _confirm(threshold), "a long, b long")

    open_members = members.withColumn("label", F.col("node"))
    for turn in range(CENTRE_ROUNDS):
        sizes_open = open_members.groupBy("band").agg(
            F.count("*").alias("n"), F.max_by(F.struct("node", "label"), F.struct(
                F.col("weight") if turn == 0 else F.xxhash64(F.lit(turn), "node"), "node")).alias("centre"))
        open_members = open_members.join(stored(sizes_open, "centres"), "band")
        small = (F.col("n") <= SMALL_BAND) & F.lit(turn > 0)
        pairs = open_members.where(~small & (F.col("label") != F.col("centre.label"))).select(
            F.col("centre.node").alias("one"), F.col("node").alias("other"))
        if turn:
            settled = open_members.where(small).select("band", "node", "label")
            pairs = pairs.union(settled.toDF("band", "one", "label_one").join(
                settled.toDF("band", "other", "label_other"), "band").where("label_one < label_other")
                .select("one", "other"))
            members = members.join(stored(settled.select("band").distinct(), "small-bands"), "band", "left_anti")
        found = stored(confirmed(pairs), "links")
        labels = with_links(labels, found) if turn else connected_components(found)
        open_members = members.join(labels.toDF("node", "label"), "node", "left").withColumn(
            "label", F.coalesce("label", "node"))
        several = stored(open_members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                         .where("low < high").select("band"), "open-bands")
        open_members = stored(open_members.join(several, "band"), "bands")
        if open_members.isEmpty():
            break
    else:
        rest = stored(open_members.select("node", "label").distinct(), "open-nodes")
        found = stored(confirmed(pairs_by_rare_shingles(rest, sets, threshold)), "links")
        if not found.isEmpty():
            labels = with_links(labels, found)
    named = nodes.select("key_a", "key_b", "node").join(labels.toDF("node", "label"), "node", "left").select(
        "key_a", "key_b", F.coalesce("label", "node").alias("component"))
    return (sketches.select("id", "text_key", "n_shingles", "key_a", "key_b").join(named, ["key_a", "key_b"], "left")
            .select(F.when(F.col("id") != blank_id(), F.col("id")).alias("doc_id"), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
                    "text_key"))


def drop_near_duplicates(documents: DataFrame, shingle: int = 5, threshold: int = 80) -> DataFrame:
    """``documents`` with only the smallest doc_id of each group of near-duplicates.

    A row goes for its own text: others with its doc_id stay if theirs is in no group.
    """
    groups = near_duplicate_groups(documents.select("doc_id", "text"), shingle, threshold)
    own = F.coalesce("doc_id", blank_id())
    return without_rows(documents, groups.where(own != F.col("component_id")).select(own.alias("id"), "text_key"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document, compared by pairs of words."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"), shingle=2)
    return groups.select("doc_id", "n_shingles", "component_id",
                         (F.coalesce("doc_id", blank_id()) == F.col("component_id")).alias("kept"))

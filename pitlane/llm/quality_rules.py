"""Quality rules: text statistics of each document and boilerplate lines of each host.

A line that a large share of a host's documents repeat (menus, licence notes,
calls to subscribe) says nothing about any of them.  Lines are compared by a
hash of their normal form: blanks dropped, A-Z lower-cased, digits all alike.
For each host the distinct texts that hold a line are counted, so copies of one
document count once.  Lines above the limits are taken out (:func:`drop_common_lines`), and
a document that keeps too few of its words is rejected (:func:`score_documents`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.batches import (BLANK, LOWER, blank_id, covered, hash_runs, lookup, map_batches, per_row,
                                 pieces, runs, stored, text_key, windows, words)
from pitlane.llm.line_dedup import without_places
from pitlane.sources.tables import read_table

SYMBOLS = lookup("#*$%&|<>")
_ALIKE = LOWER.copy()
_ALIKE[48:58] = 48

MEASURES = ("doc_id long, host string, text_key long, n_words long, word_chars long, n_symbols long, "
            "n_dup_lines long, n_repeat_words long, lines array<struct<key: long, words: long, place: int>>")


def _repeats(keys: np.ndarray, rows: np.ndarray, later: bool) -> np.ndarray:
    """Marks keys found more than once in the same row; ``later`` leaves out the first."""
    order = np.lexsort((keys, rows))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    found = np.zeros(len(keys), bool)
    found[order[1:]] |= same
    if not later:
        found[order[:-1]] |= same
    return found


def _measure(batch):
    import pyarrow as pa

    for first, end, data, offsets in pieces(batch.column("text")):
        n = end - first
        rows = np.arange(n)
        starts, ends, hashes, doc_words = words(data, offsets)
        n_words = np.diff(doc_words)
        word_row = np.repeat(rows, n_words)
        letters = ~BLANK[data] & ((data & 0xC0) != 0x80)

        triples = windows(hashes, 3)
        whole = np.flatnonzero(word_row[:len(triples)] == word_row[2:]) if len(triples) else np.zeros(0, np.int64)
        twice = whole[_repeats(triples[whole], word_row[whole], later=False)]

        line_starts, line_ends = runs(data != 10, offsets)
        line_row = np.searchsorted(offsets, line_starts, "right") - 1
        filled = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
        has_word = filled > 0
        line_starts, line_ends, line_row, filled = (x[has_word] for x in (line_starts, line_ends, line_row, filled))
        equal = _repeats(hash_runs(data, line_starts, line_ends), line_row, later=True)

        dense = np.flatnonzero(~BLANK[data])
        keys = hash_runs(_ALIKE[data[dense]], np.searchsorted(dense, line_starts), np.searchsorted(dense, line_ends))
        breaks = np.concatenate([[0], np.cumsum(data == 10, dtype=np.int32)])
        places = (breaks[line_starts] - breaks[offsets[line_row]]).astype(np.int32)
        lines = pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(filled), pa.array(places)], ["key", "words", "place"])
        line_offsets = np.searchsorted(line_row, np.arange(n + 1)).astype(np.int32)
        yield [batch.column("doc_id")[first:end], batch.column("host")[first:end], batch.column("text_key")[first:end],
               n_words, per_row(letters, offsets), per_row(SYMBOLS[data], offsets),
               np.bincount(line_row[equal], minlength=n),
               per_row(covered(len(hashes), twice, 3), doc_words),
               pa.ListArray.from_arrays(pa.array(line_offsets), lines)]


def _measured(documents: DataFrame, host: str) -> DataFrame:
    """Measures of every row, stored once; rows without a host share one."""
    return stored(map_batches(
        documents.select("doc_id", "text", F.col(host).cast("string").alias("host"), text_key().alias("text_key")),
        _measure, MEASURES), "quality", row="row").withColumn("host", F.coalesce("host", F.lit("")))


def _common_lines(measured: DataFrame, max_documents: int, max_share: float, always: int) -> DataFrame:
    """Every occurrence of a line above the limits: its row's columns, ``words`` and ``place``."""
    texts = measured.groupBy("host").agg(F.count_distinct("text_key").alias("host_texts"))
    # a line's texts: one row per (host, line, text) before counting, so a common line is spread over tasks
    lines = (measured.select("host", "text_key", F.explode(F.array_distinct(F.col("lines.key"))).alias("key"))
             .groupBy("host", "key").agg(F.count_distinct("text_key").alias("found"))
             .where(F.col("found") > max_documents))
    common = stored(lines.join(texts, "host").where(
        (F.col("found") > max_share * F.col("host_texts")) | (F.col("found") > always)).select("host", "key"), "common-lines")
    return measured.select("row", "doc_id", "text_key", "host", F.inline("lines")).join(common, ["host", "key"])


def score_documents(documents: DataFrame, host: str = "source", min_words: int = 50,
                    max_repeat_share: float = 0.5, max_documents: int = 20, max_share: float = 0.05,
                    always: int = 1000, min_left: float = 0.3) -> DataFrame:
    """Statistics and verdict for each row of ``documents`` (doc_id, text and a host column).

    A line is boilerplate when more than ``max_documents`` distinct texts of its
    host hold it and they are more than ``max_share`` of the host's texts, or more
    than ``always``, however large the host.  A document is kept when the basic rules (``min_words``, ``max_repeat_share``)
    hold and at least ``min_left`` of its words lie outside boilerplate.

    A null text counts as empty and fails; rows without a host are one host of
    their own; repeated rows are judged alike; extra columns are ignored.
    """
    measured = _measured(documents, host)
    removed = (_common_lines(measured, max_documents, max_share, always)
               .groupBy("row").agg(F.sum("words").alias("n_boilerplate_words")))
    failed = ((F.col("n_words") < min_words)
              | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words")))
    return (measured.join(removed, "row", "left").na.fill(0, ["n_boilerplate_words"])
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_words") - F.col("n_boilerplate_words")
                                           >= min_left * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "n_boilerplate_words"))


def drop_common_lines(documents: DataFrame, host: str = "source", max_documents: int = 20, max_share: float = 0.05,
                      always: int = 1000) -> DataFrame:
    """``documents`` (doc_id, text, a host column, any others) without their hosts' boilerplate lines.

    The limits are those of :func:`score_documents`.  Other lines stay as they are,
    and so do texts without boilerplate, null ones too; no row is dropped.
    """
    key = ["_id", "_text_key", "_host"]
    found = _common_lines(_measured(documents, host), max_documents, max_share, always)
    places = stored(found.select(F.coalesce("doc_id", blank_id()).alias("_id"), F.col("text_key").alias("_text_key"),
                                 F.col("host").alias("_host"), "place")
                    .groupBy(*key).agg(F.array_sort(F.collect_set("place")).alias("_places")), "boilerplate")
    rows = documents.select(F.struct("*").alias("_row"), F.coalesce("doc_id", blank_id()).alias("_id"),
                            text_key().alias("_text_key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"))
    left = F.array_join(without_places(F.split("_row.text", "\n", -1), F.col("_places")), "\n")
    return rows.join(places, key, "left").select(F.col("_row").withField(
        "text", F.when(F.col("_places").isNull(), F.col("_row.text")).otherwise(left)).alias("_row")).select("_row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality statistics and verdict of every document, with its source as the host."""
    return score_documents(read_table(spark, tables, "documents"))

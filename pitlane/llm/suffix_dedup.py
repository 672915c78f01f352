"""Exact substring deduplication of documents, byte by byte."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.batches import MIX, blank_id, map_batches, mixed, per_row, pieces
from pitlane.llm.repeated_windows import covered_tokens, repeated_windows, text_marks, with_hits
from pitlane.sources.tables import read_table

GRAM = 20  # bytes: shorter ones repeat by chance, longer ones need more anchors


def _byte_tokens(data: np.ndarray, offsets: np.ndarray):
    places = np.arange(len(data) + 1)
    return places[:-1], places[1:], mixed(np.arange(1, 257, dtype=np.uint64) * MIX)[data], offsets


def drop_repeated_bytes(documents: DataFrame, length: int = 50) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the bytes left.

    Removed is every byte of the UTF-8 text that a string of ``length`` bytes
    covers which also starts in a document with a smaller doc_id.  What is left
    need not be valid UTF-8.  A null text is empty; a null doc_id counts as an id
    below all others; rows with one doc_id do not repeat each other.
    """
    texts = documents.select(F.coalesce("doc_id", blank_id()).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    hits = repeated_windows(texts, _byte_tokens, length, min(GRAM, length))

    def cut(batch):
        for first, end, data, offsets in pieces(batch.column("text")):
            _, _, tokens, _ = _byte_tokens(data, offsets)
            gone = covered_tokens(batch.column("hits")[first:end], text_marks(tokens, offsets), offsets, length)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = offsets[:-1][np.diff(offsets) > 0]
            opens[edges] |= gone[edges]
            removed = per_row(gone, offsets)
            kept = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).astype(np.int32)
            left = pa.Array.from_buffers(pa.binary(), end - first,
                                         [None, pa.py_buffer(kept.tobytes()), pa.py_buffer(data[~gone].tobytes())])
            yield [batch.column("id")[first:end], np.diff(offsets), removed, per_row(opens, offsets), left]

    found = map_batches(with_hits(texts, hits), cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return found.select(F.when(F.col("id") != blank_id(), F.col("id")).alias("doc_id"),
                        "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes removed from every document, with a digest of what is left."""
    return drop_repeated_bytes(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

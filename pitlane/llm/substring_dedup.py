"""Exact substring deduplication of documents, word by word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.batches import blank_id, map_batches, per_row, pieces, words
from pitlane.llm.repeated_windows import covered_tokens, repeated_windows, text_marks, with_hits
from pitlane.sources.tables import read_table

GRAM = 7  # words: shorter ones repeat by chance, longer ones need more anchors


def drop_repeated_words(documents: DataFrame, length: int = 13) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): ``n_words``, ``n_removed`` and
    ``kept``, the words left with one space between them.

    Removed is every word that a run of ``length`` words covers which also starts
    in a document with a smaller doc_id.  Words are what blanks separate and are
    compared as they stand.  A null text has no words; a null doc_id counts as an
    id below all others; rows with one doc_id do not repeat each other.
    """
    texts = documents.select(F.coalesce("doc_id", blank_id()).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    hits = repeated_windows(texts, words, length, min(GRAM, length))

    def cut(batch):
        for first, end, data, offsets in pieces(batch.column("text")):
            starts, ends, hashes, bounds = words(data, offsets)
            gone = covered_tokens(batch.column("hits")[first:end], text_marks(hashes, bounds), bounds, length)
            # keep the bytes of words that stay, and the one after each but a row's last, made a space
            stay = np.flatnonzero(~gone)
            rows = np.searchsorted(bounds, stay, "right") - 1
            last = np.ones(len(stay), bool)
            last[:-1] = rows[1:] != rows[:-1]
            sizes = ends[stay] - starts[stay] + ~last
            begin = np.cumsum(sizes) - sizes
            source = np.arange(int(sizes.sum())) - np.repeat(begin, sizes) + np.repeat(starts[stay], sizes)
            text = data[source]
            text[(begin + sizes - 1)[~last]] = 32
            lengths = np.bincount(rows, sizes, minlength=end - first).astype(np.int64)
            kept = pa.Array.from_buffers(pa.string(), end - first, [
                None, pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32).tobytes()),
                pa.py_buffer(text.tobytes())])
            yield [batch.column("id")[first:end], np.diff(bounds), per_row(gone, bounds), kept]

    found = map_batches(with_hits(texts, hits), cut, "id long, n_words long, n_removed long, kept string")
    return found.select(F.when(F.col("id") != blank_id(), F.col("id")).alias("doc_id"), "n_words", "n_removed", "kept")


def documents_without_repeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from every document, with a digest of what is left."""
    return drop_repeated_words(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Arrow and numpy helpers shared by the text operators.

Texts stay in Arrow's UTF-8 buffers: whole runs of documents are scanned with
numpy at once, in pieces of half a megabyte so that memory does not follow the
size of an Arrow batch.  A single text longer than a piece is scanned whole.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.session import scratch_dir

PIECE_BYTES = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def map_batches(df: DataFrame, fn: Callable, schema: str, prepare: Callable | None = None) -> DataFrame:
    """Apply ``fn`` (Arrow batch -> iterator of column lists) to every batch of ``df``.

    ``prepare``, if given, is called once a task; its result is passed to ``fn`` too.
    """
    names = T._parse_datatype_string(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared = (prepare(),) if prepare else ()
        for batch in batches:
            for columns in fn(batch, *prepared):
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)
        give_back_memory()

    return df.mapInArrow(run, schema)


def give_back_memory() -> None:
    """Return what a task freed to the system: Python workers stay alive beside the JVM when they have nothing to do."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def stored(df: DataFrame, purpose: str, row: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that later steps
    neither repeat the work nor depend on files of a single executor.  The shuffle
    files of the write are not needed again and go at once.  ``row`` names a column
    to add, which tells equal rows apart."""
    if row:
        df = df.withColumn(row, F.monotonically_increasing_id())
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = scratch_dir(spark, purpose), spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, end row, their UTF-8
    bytes, and the offset of each row (and of the end) in those bytes.
    Null texts are empty."""
    column = column.cast(pa.string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift)."""
    values = values ^ (values >> np.uint64(32))
    values = values * MIX
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true bytes that stays in one document."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    starts[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run: a sum of bytes times odd weights
    that depend on the place in the run."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(first, lengths)
    weights = mixed(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * MIX) | np.uint64(1)
    picked = data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mixed(np.add.reduceat(picked * weights[place], first) + lengths.astype(np.uint64) * MIX)


def lookup(chars: str | bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars.encode() if isinstance(chars, str) else chars)] = True
    return table


BLANK = lookup(" \t\n\x0b\x0c\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blank-separated words of a piece: start, end, hash, and the index of the
    first word of each document (one more entry holds the total)."""
    starts, ends = runs(~BLANK[data], offsets)
    return starts, ends, hash_runs(LOWER[data] if lower else data, starts, ends), np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes, across the whole piece."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total + hashes[i:i + n]) * MIX
        total ^= total >> np.uint64(31)
    return total


def covered(length: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """True for each position inside one of the windows that begin at ``starts``."""
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, length), -1)
    return np.cumsum(change[:-1]) > 0


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each document of a piece."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def blank_id():
    """Stands for a missing doc_id: smaller than every real one."""
    return F.lit(-(2 ** 63)).cast("long")


def text_key():
    """Tells apart rows that share a doc_id; a null text counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def without_rows(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """``documents`` without the rows that ``gone`` (id, text_key) names.

    What goes is stored first: Spark then knows how little it is, and need not shuffle the texts.
    """
    gone = stored(gone.select("id", "text_key").distinct(), "dropped")
    return (documents.select(F.struct("*").alias("row"), F.coalesce("doc_id", blank_id()).alias("id"),
                             text_key().alias("text_key"))
            .join(gone, ["id", "text_key"], "left_anti").select("row.*"))

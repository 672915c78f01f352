"""Line deduplication against levelled sorted runs of line hashes.

Documents arrive in batches.  Each batch reduces its long lines to one row per
line hash (in how many documents, and the largest doc_id), anti-joins the runs
already stored, which drops the rows that can no longer change any decision, and
adds the rest as a new sorted run.  When a level holds ``fanout`` runs they are
merged into one run of the next level, so that few runs are read at any time.
The merged runs tell which lines are repeated; those lines leave every document
but the last one that holds them.  Runs can outlive a call: new documents are then
compared with all earlier ones without reading these again.

Only DataFrame functions are used: hashing, joins and text editing stay in the JVM.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.batches import blank_id
from pitlane.session import scratch_dir
from pitlane.sinks.paths import exists, path_and_fs
from pitlane.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN_COLUMNS = "key_a long, key_b long, n_documents long, last_id long"


class LineRuns:
    """Sorted runs of line hashes in a shared folder, in levels of growing size.

    A run is named after its level and the first and last batch in it.  One that is
    incomplete, or whose batches a larger run holds, no longer counts, so a folder
    can be opened again whenever its last writer stopped.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int, fanout: int = 4):
        self.spark, self.folder = spark, folder
        self.min_documents, self.fanout = min_documents, fanout
        self.levels: list[list[tuple[int, int, int]]] = [[]]
        self._batches = 0
        for run, complete in sorted(self._stored(), key=lambda found: (found[0][1], -found[0][2])):
            level, first, last = run
            if complete and first >= self._batches:
                self.levels += [[] for _ in range(level + 1 - len(self.levels))]
                self.levels[level].append(run)
                self._batches = last + 1
        self._batches = max([self._batches, *(last + 1 for (_, _, last), _ in self._stored())])

    def _path(self, level: int, first: int, last: int) -> str:
        return os.path.join(self.folder, f"run-{level}-{first:09d}-{last:09d}")

    def _stored(self) -> list[tuple[tuple[int, int, int], bool]]:
        """Level, first and last batch of the runs in the folder, and whether they are complete."""
        if not exists(self.spark, self.folder):
            return []
        path, fs = path_and_fs(self.spark, self.folder)
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return [(tuple(map(int, name.split("-")[1:])), exists(self.spark, os.path.join(self.folder, name, "_SUCCESS")))
                for name in names if name.startswith("run-")]

    def _write(self, rows: DataFrame, level: int, first: int, last: int) -> None:
        rows.sortWithinPartitions("key_a", "key_b").write.parquet(self._path(level, first, last))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append((level, first, last))

    def _read(self, held: list[tuple[int, int, int]]) -> DataFrame:
        paths = [self._path(*run) for run in held]
        return self.spark.read.schema(RUN_COLUMNS).parquet(*paths) if paths else self.spark.createDataFrame([], RUN_COLUMNS)

    def _all(self) -> list[tuple[int, int, int]]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add one batch: rows (key_a, key_b, id), one or more per line of its documents."""
        own = (lines.groupBy("key_a", "key_b")
               .agg(F.count_distinct("id").alias("n_documents"), F.max("id").alias("last_id")))
        stored = self._all()
        if stored:
            # already repeated, with its keeper known: this batch's count adds nothing
            settled = self._read(stored).where(F.col("n_documents") >= self.min_documents).alias("run")
            own = own.alias("own").join(
                settled, F.expr("own.key_a = run.key_a AND own.key_b = run.key_b AND own.last_id <= run.last_id"),
                "left_anti")
        self._append(own)

    def _append(self, rows: DataFrame) -> None:
        self._write(rows, 0, self._batches, self._batches)
        self._batches += 1
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self.levels[level]
            self._write(self._merged(merged), level + 1, merged[0][1], merged[-1][2])
            self.levels[level] = []
            level += 1

    def take_over(self, other: LineRuns) -> None:
        """Add all that ``other`` holds as one run, which is there as a whole or not at all."""
        self._append(other._merged(other._all()))

    def _merged(self, held: list[tuple[int, int, int]]) -> DataFrame:
        return (self._read(held).groupBy("key_a", "key_b")
                .agg(F.sum("n_documents").alias("n_documents"), F.max("last_id").alias("last_id")))

    def repeated(self) -> DataFrame:
        """Lines found in at least ``min_documents`` documents, with the last of them."""
        return (self._merged(self._all())
                .where(F.col("n_documents") >= self.min_documents))


def _line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per long line: its document, place and a 128-bit hash of its key."""
    key = F.translate("key", UPPER, LOWER)
    return (documents.select("id", "text_key", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
            .select("id", "text_key", "place", F.btrim("line", F.lit(BLANKS)).alias("key"))
            .where(F.length("key") >= min_chars)
            .select("id", "text_key", "place", key.alias("key"))
            .select("id", "text_key", "place", F.xxhash64("key").alias("key_a"),
                    F.xxhash64(F.lit(1), "key").alias("key_b")))


def without_places(lines: Column, dropped: Column) -> Column:
    """``lines`` without the ascending places ``dropped``: the slices between them."""
    return F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(dropped)),
        lambda i: F.slice(lines, F.when(i == 0, 1).otherwise(F.get(dropped, i - 1) + 2),
                          F.coalesce(F.get(dropped, i), F.size(lines))
                          - F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1))))


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5,
                        batches: int = 4, history: str | None = None) -> DataFrame:
    """``documents`` (doc_id, text, any others) with lines that repeat across documents removed.

    Lines are compared without blanks at either end and with A-Z lower-cased.  A
    key of at least ``min_chars`` characters found in at least ``min_documents``
    documents stays only in the largest doc_id that holds it, every time it
    occurs there.  Adds ``n_lines`` (before dropping) and ``n_dropped``.

    ``history`` names a folder that keeps the line hashes of earlier calls.  Their
    documents then count too, and this call's are added once all of them are hashed.
    Documents must not come twice; what earlier calls returned does not change.

    A null text counts as one empty line and becomes an empty text.  Rows with
    one doc_id are one document; a null doc_id counts as an id below all others.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.struct("*").alias("row"), F.coalesce("doc_id", blank_id()).alias("id"),
                            text.alias("text"), F.xxhash64(text).alias("text_key"))
    plain = documents.select(F.coalesce("doc_id", blank_id()).alias("id"), text.alias("text"),
                             F.xxhash64(text).alias("text_key"))
    # batches by ascending ranges of ids, the last documents first: their lines settle the earlier ones
    cuts = documents.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0]
    bounds = [None, *sorted(set(cuts or [])), None]
    runs = LineRuns(spark, scratch_dir(spark, "line-runs"), min_documents)
    for low, high in reversed(list(zip(bounds, bounds[1:]))):
        inside = F.lit(True)
        if low is not None:
            inside &= F.col("doc_id") > low
        if high is not None:
            inside &= (F.col("doc_id") <= high) | (F.col("doc_id").isNull() if low is None else F.lit(False))
        runs.add(_line_hashes(documents.where(inside).select(
            F.coalesce("doc_id", blank_id()).alias("id"), text.alias("text"), F.lit(0).alias("text_key")), min_chars))
    if history:
        known = LineRuns(spark, history, min_documents)
        known.take_over(runs)
        runs = known
    repeated = runs.repeated()
    dropped = (_line_hashes(plain, min_chars).join(repeated, ["key_a", "key_b"])
               .where(F.col("id") < F.col("last_id"))
               .groupBy("id", "text_key").agg(F.array_sort(F.collect_set("place")).alias("dropped")))
    lines = F.split("text", "\n", -1)
    none = F.col("dropped").isNull()
    return (rows.join(dropped, ["id", "text_key"], "left")
            .select("row.*", F.when(none, F.col("text")).otherwise(F.array_join(without_places(lines, F.col("dropped")), "\n"))
                    .alias("__text"), F.size(lines).cast("long").alias("__n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("__n_dropped"))
            .withColumns({"text": F.col("__text"), "n_lines": F.col("__n_lines"), "n_dropped": F.col("__n_dropped")})
            .drop("__text", "__n_lines", "__n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines counted and dropped in every document, with a digest of what is left."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

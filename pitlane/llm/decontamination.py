"""Benchmark decontamination: find test items inside training documents.

Every run of ``window`` words of a benchmark item is hashed into a set that is
broadcast to the tasks scanning the documents (a set too large for that is joined by
hash, without the words).  Each run of words of a document probes the set; a hit is
verified word by word.  The words inside verified runs
are the document's contamination, and either they or the document can go.

Only DataFrame functions are used, so the scan stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.batches import blank_id, stored, without_rows
from pitlane.llm.line_dedup import LOWER, UPPER, without_places
from pitlane.sources.tables import read_table

# A word is a run of ASCII letters, digits and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MAX_BROADCAST_WINDOWS = 1_000_000  # about 200 MB of hashes and words; beyond it hashes are shuffled


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS, -1), "")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct runs of ``window`` words (shorter items: all their words) with the items that hold them."""
    return (benchmark.select("item_id", _words(F.coalesce("text", F.lit(""))).alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", "words", F.least(F.size("words"), F.lit(window)).alias("length"))
            .select("item_id", "length", "words",
                    F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
            .select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("item_words"))
            .groupBy("length", "item_words").agg(F.collect_set("item_id").alias("items"))
            .withColumn("key", F.xxhash64("item_words")))


def likely_runs(runs: DataFrame, known: DataFrame) -> DataFrame:
    """Runs of words whose hash is that of a benchmark window; only hashes and places are shuffled."""
    return runs.join(known.select("key").distinct(), "key", "left_semi")


def _verified(documents: DataFrame, likely: DataFrame, known: DataFrame) -> DataFrame:
    """Likely runs whose words are those of a window: the texts are split again, but only those with such runs."""
    by_text = stored(likely.groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "size", "key")).alias("runs")), "likely-runs")
    texts = documents.select(F.coalesce("doc_id", blank_id()).alias("id"),
                             F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text").distinct()
    found = (texts.join(by_text, ["id", "text_key"]).select("id", "text_key", "runs", _words(F.col("text")).alias("words"))
             .select("id", "text_key", "words", F.inline("runs"))
             .select("id", "text_key", "start", "size", "key", F.slice("words", F.col("start"), F.col("size")).alias("run")))
    return (found.join(known.withColumnRenamed("key", "known"), (F.col("key") == F.col("known")) & (F.col("run") == F.col("item_words")))
            .select("id", "text_key", "start", "size", "items"))


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                         max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """Contaminated documents only: ``id``, ``text_key``, the hit word ``places`` (ascending) and ``items``."""
    known = benchmark_windows(benchmark, window)
    sizes = known.groupBy("length").count().orderBy("length").collect()  # at most ``window`` rows
    lengths = [row["length"] for row in sizes] or [window]
    small = sum(row["count"] for row in sizes) <= max_broadcast
    text = F.coalesce("text", F.lit(""))
    scanned = (documents.select(F.coalesce("doc_id", blank_id()).alias("id"), F.xxhash64(text).alias("text_key"),
                                _words(text).alias("words"))
               .select("*", F.explode(F.when(
                   F.size("words") >= lengths[0],
                   F.sequence(F.lit(1), F.size("words") - lengths[0] + 1))).alias("start")))
    if len(lengths) > 1:
        scanned = scanned.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("size"))
    else:
        scanned = scanned.withColumn("size", F.lit(lengths[0]))
    run = F.slice("words", F.col("start"), F.col("size"))
    scanned = scanned.where(F.col("start") + F.col("size") - 1 <= F.size("words"))
    if small:
        # between(), not ==, for the words: the join then looks up one long per run, and verifies only what it finds
        hits = (scanned.join(F.broadcast(known), (F.xxhash64(run) == F.col("key"))
                             & run.between(F.col("item_words"), F.col("item_words")))
                .select("id", "text_key", "start", "size", "items"))
    else:
        runs = scanned.select("id", "text_key", "start", "size", F.xxhash64(run).alias("key"))
        hits = _verified(documents, likely_runs(runs, known), known)
    places = F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("start", "size")),
        lambda hit: F.sequence(hit["start"] - 1, hit["start"] + hit["size"] - 2))))
    return (hits.groupBy("id", "text_key")
            .agg(F.array_sort(places).alias("places"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 10, remove: str = "documents") -> DataFrame:
    """``documents`` (doc_id, text, any others) without benchmark text.

    ``remove="documents"`` drops contaminated documents; ``remove="words"`` keeps
    them and cuts out the hit words, each with the separator after it.  A null
    text has no words and stays; rows with a null doc_id are scanned too; an
    empty benchmark removes nothing.
    """
    found = find_benchmark_words(documents, benchmark, window)
    if remove == "documents":
        return without_rows(documents, found)
    if remove != "words":
        raise ValueError(f"unknown removal: {remove}")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.struct("*").alias("row"), text.alias("text"),
                            F.coalesce("doc_id", blank_id()).alias("id"), F.xxhash64(text).alias("text_key"))
    gaps = F.split("text", WORDS, -1)
    pieces = F.zip_with(F.regexp_extract_all("text", F.lit(f"({WORDS})"), F.lit(1)),
                        F.slice(gaps, F.lit(2), F.size(gaps)), lambda word, gap: F.concat(word, gap))
    cut = F.concat(F.get(gaps, F.lit(0)), F.array_join(without_places(pieces, F.col("places")), ""))
    return (rows.join(found, ["id", "text_key"], "left")
            .select("row.*", F.when(F.col("places").isNull(), F.col("row.text")).otherwise(cut).alias("__text"))
            .withColumn("text", F.col("__text")).drop("__text"))


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in which."""
    documents = read_table(spark, tables, "documents")
    found = find_benchmark_words(documents, read_table(spark, tables, "benchmark"))
    text = F.coalesce("text", F.lit(""))
    counted = documents.select("doc_id", F.coalesce("doc_id", blank_id()).alias("id"),
                               F.xxhash64(text).alias("text_key"),
                               F.regexp_count(text, F.lit(WORDS)).cast("long").alias("n_words"))
    items = F.coalesce(F.transform("items", lambda item: item.cast("string")), F.array().cast("array<string>"))
    n_hit = F.coalesce(F.size("places"), F.lit(0)).cast("long")
    return counted.join(found, ["id", "text_key"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))

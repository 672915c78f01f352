"""Ranked lexical search, term at a time, with a limited number of accumulators.

An accumulator is a document's score for a query so far.  A query's terms are taken
rarest first, as those say most and occur in few documents.  Every term can add only
so much to a score; once the terms that are left cannot lift a new document to the
k-th best score, no accumulator is created any more, and those there are get the rest
of their score exactly.  So the long lists of common terms are never gone through.

All queries are answered together.  The k-th best score comes from a first round
over the rarest terms: its k best documents are scored in full, and no later result
can be worse than the worst of them.  Further terms update accumulators until little
is left to add; those that can still reach the k-th best score are then completed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.batches import LOWER, hash_runs, map_batches, pieces, runs, stored
from pitlane.sources.tables import read_table

FIRST_ROUND = 1000  # the first round ends with the term that brings its documents to this many
LITTLE_LEFT = 0.5   # accumulators are updated term by term until the rest is under this share of the k-th best score

# Terms are runs of ASCII letters, digits and characters beyond ASCII.
_IN_TERM = np.array([chr(i).isalnum() or i >= 128 for i in range(256)])


def _terms(batch):
    """One row per text: its key, number of terms, and distinct terms (hashes, ascending) with their counts."""
    for first, end, data, offsets in pieces(batch.column("text")):
        starts, ends = runs(_IN_TERM[data], offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        hashes = hash_runs(LOWER[data], starts, ends).view(np.int64)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        at = np.flatnonzero(fresh)
        bounds = pa.array(np.searchsorted(rows[at], np.arange(end - first + 1)).astype(np.int32))
        yield [batch.column("key")[first:end], np.bincount(rows, minlength=end - first),
               pa.ListArray.from_arrays(bounds, pa.array(hashes[at])),
               pa.ListArray.from_arrays(bounds, pa.array(np.diff(np.append(at, len(rows)))))]


def index_texts(texts: DataFrame, key: str) -> DataFrame:
    """The stored terms of every row of ``texts`` (``key`` and text): row, key, n, terms, counts."""
    found = map_batches(texts.select(F.col(key).alias("key"), "text"), _terms,
                        "key long, n long, terms array<long>, counts array<long>")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "terms")


def _share(count: Column, length: Column) -> Column:
    """What a term's count is worth in a document of relative ``length``; below 1,000,000."""
    return F.call_function("div", 1_000_000_000 * count, 1000 * count + 8 * length)


def _score(batch):
    """The whole score of each pair of a query and a document."""
    scores = []
    for row in range(len(batch)):
        terms, counts, asked, weights = (batch.column(name)[row].values.to_numpy()
                                         for name in ("terms", "counts", "asked", "weights"))
        at = np.minimum(np.searchsorted(terms, asked), len(terms) - 1)
        found = terms[at] == asked
        tf = counts[at[found]]
        scores.append(int((weights[found] * (1_000_000_000 * tf // (1000 * tf + 8 * batch.column("length")[row].as_py()))).sum()))
    yield [batch.column(name) for name in ("query", "row", "key")] + [pa.array(scores, pa.int64())]


def _best(scores: DataFrame, k: int, *ties: str) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), *ties)
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(queries: DataFrame, documents: DataFrame, k: int = 10, query_id: str = "item_id") -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each row of ``queries``.

    Both tables have an id and a ``text``; only A-Z is lower-cased.  A query's terms
    count once each.  Of equal scores the smaller doc_id comes first; documents
    without any of the terms are no results.  A null text has no terms.  Each row is a
    query or document of its own, also where ids repeat or are null; further columns
    are ignored.
    """
    index, asked = index_texts(documents, "doc_id"), index_texts(queries, query_id)
    n_documents, n_terms = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    index = index.where("n > 0").withColumn("length", F.expr(
        f"10 + CAST((CAST(90 * n AS DECIMAL(20, 0)) * {n_documents}) div {n_terms} AS BIGINT)"))
    wanted = asked.select(F.col("row").alias("query"), F.explode("terms").alias("term"))

    def postings(terms: DataFrame) -> DataFrame:
        """Where ``terms`` (term, any others) occur, and what they are worth there."""
        return (index.select("row", "key", "length", F.inline(F.arrays_zip(F.col("terms").alias("term"),
                                                                           F.col("counts").alias("count"))))
                .join(terms, "term").withColumn("share", _share(F.col("count"), F.col("length"))))

    found = postings(wanted.select("term").distinct()).groupBy("term").agg(
        F.count("*").alias("df"), F.max("share").alias("top_share"))
    rarest = Window.partitionBy("query").orderBy("df", "term")
    weight = F.floor(1000 * F.log((2.0 * n_documents + 2) / (2 * F.col("df") + 1)))
    terms = stored(
        wanted.join(found, "term").withColumn("weight", weight).select(
            "query", "term", "weight",
            F.coalesce(F.sum("df").over(rarest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("rarer"),
            F.sum(F.col("weight") * F.col("top_share")).over(rarest.rowsBetween(0, Window.unboundedFollowing)).alias("left")),
        "query-terms")
    term_lists = terms.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("held"))

    def accumulated(chosen: DataFrame) -> DataFrame:
        """Scores of ``chosen`` (query, term, weight, creates); a document needs one term that ``creates``."""
        return (postings(chosen.select("query", "term", "weight", "creates")).groupBy("query", "row")
                .agg(F.sum(F.col("weight") * F.col("share")).alias("score"), F.max("creates").alias("created"))
                .where("created").drop("created"))

    def completed(accumulators: DataFrame) -> DataFrame:
        pairs = (accumulators.select("query", "row")
                 .join(index.select("row", "key", "length", "terms", "counts"), "row")
                 .join(term_lists.select("query", F.col("held.term").alias("asked"), F.col("held.weight").alias("weights")),
                       "query"))
        return map_batches(pairs, _score, "query long, row long, key long, score long")

    def kth_best(accumulators: DataFrame) -> DataFrame:
        """A score that ``k`` documents of a query reach: that of its ``k`` leading ones, in full."""
        leading = stored(_best(accumulators, k, "row"), "leading")
        return stored(completed(leading).groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
                      .where(F.col("n") == k).select("query", "kth"), "kth-scores")

    reached = kth_best(accumulated(terms.where(F.col("rarer") < FIRST_ROUND).withColumn("creates", F.lit(True))))
    limited = (terms.join(reached, "query", "left").withColumn("kth", F.coalesce("kth", F.lit(0)))
               .withColumn("creates", F.col("left") >= F.col("kth")))
    limited = stored(limited.withColumn("updates", F.col("left") >= LITTLE_LEFT * F.col("kth")), "query-limits")
    rest = limited.groupBy("query", "kth").agg(F.coalesce(F.max(F.when(~F.col("updates"), F.col("left"))), F.lit(0)).alias("rest"))
    accumulators = stored(accumulated(limited.where("updates")).join(rest, "query")
                          .where(F.col("score") + F.col("rest") >= F.col("kth")).drop("kth"), "accumulators")
    survivors = (accumulators.join(kth_best(accumulators), "query", "left")
                 .where(F.col("kth").isNull() | (F.col("score") + F.col("rest") >= F.col("kth"))))
    results = _best(completed(survivors).where("score > 0"), k, "key", "row")
    return results.join(asked.select(F.col("row").alias("query"), F.col("key").alias(query_id)), "query").select(
        query_id, "rank", F.col("key").alias("doc_id"), "score")


def documents_for_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, tables, "benchmark"), read_table(spark, tables, "documents"))

"""Ranked search against scoring every document, on small invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pitlane.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))


def scored(queries, documents, k):
    counts = [(doc, Counter(terms_of(text))) for doc, text, *_ in documents]
    counts = [(doc, held) for doc, held in counts if held]
    n_docs, n_terms = len(counts), sum(held.total() for _, held in counts)
    df = Counter(term for _, held in counts for term in held)
    results = []
    for item, text in queries:
        found = []
        for doc, held in counts:
            length = 10 + 90 * held.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                        * (10 ** 9 * held[term] // (1000 * held[term] + 8 * length))
                        for term in set(terms_of(text)) if term in held)
            if score > 0:
                found.append((-score, doc))
        results += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(results)


@pytest.mark.parametrize("first_round", [1, 1000])
def test_equals_scoring_every_document(spark, monkeypatch, first_round):
    monkeypatch.setattr(ranked_search, "FIRST_ROUND", first_round)
    draw = random.Random(11)
    words = [f"{a}{b}" for a in ("Ka", "lo", "mé", "RU", "sti", "of") for b in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    # made-up texts: common and rare words, copies, ties, empty and null texts
    documents = [(i, " ,".join(draw.choices(words, weights, k=draw.randint(1, 150))), "clash", 1) for i in range(300)]
    documents += [(300 + i, documents[i % 2][1], "x", 2) for i in range(30)]
    documents += [(400, None, "x", 1), (401, "", "x", 1), (402, "?! ...", "x", 1), (-5, "ka0", "x", 1), (403, "ka0 " * 9000, "x", 1)]
    queries = [(i, " ".join(draw.choices(words, weights, k=draw.randint(1, 40)))) for i in range(20)]
    queries += [(20, documents[0][1]), (21, None), (22, "nowhere"), (23, "-"), (24, words[-1])]
    found = ranked_search.search(
        spark.createDataFrame(queries, "item_id long, text string"),
        spark.createDataFrame(documents, "doc_id long, text string, score string, row int").repartition(4))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == scored(queries, documents, 10)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b")], nothing.schema)
    assert ranked_search.search(nothing, one).collect() == []
    assert ranked_search.search(one, nothing).collect() == []

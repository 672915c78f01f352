"""Nearest neighbours against all distances on small invented vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pitlane.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, query_id string"


def all_distances(queries, candidates, k):
    def usable(vector):
        return vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)

    best = {}
    for one, vector, _ in queries:
        for other, held, _ in candidates:
            if one != other and usable(vector) and usable(held) and len(vector) == len(held):
                pairs = best.setdefault(one, {})
                pairs[other] = min(pairs.get(other, math.inf), math.dist(vector, held))
    return {(one, rank, other): distance for one, pairs in best.items()
            for rank, (distance, other) in enumerate(sorted((d, o) for o, d in pairs.items())[:k], 1)}


def single(values):
    """The values as 32-bit floats hold them."""
    return [None if x is None else float(np.float32(x)) for x in values]


@pytest.mark.parametrize("block", [4, 2048])
def test_equals_all_distances(spark, monkeypatch, block):
    monkeypatch.setattr(nearest_vectors, "CANDIDATE_BLOCK", block)
    draw = random.Random(5)
    rows = [(i, single(draw.gauss(0, 1) for _ in range(8)), "clash") for i in range(300)]
    # made-up oddities: copies, close and far groups, other lengths, unusable vectors, a repeated id
    rows += [(300 + i, rows[0][1], "x") for i in range(40)]
    rows += [(400 + i, single(x + draw.gauss(0, 1e-4) for x in rows[1][1]), "x") for i in range(40)]
    rows += [(500 + i, single(1e6 * draw.gauss(0, 1) for _ in range(8)), "x") for i in range(20)]
    rows += [(600 + i, single(draw.gauss(0, 1) for _ in range(3)), "x") for i in range(7)]
    rows += [(700, None, "x"), (710, [], "x"), (720, [0.0] * 8, "x"), (730, [1.0, None], "x"),
             (740, [1.0, math.inf, 0.0], "x"), (750, [math.nan] * 8, "x"), (20, single(range(8)), "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = nearest_vectors.nearest_neighbours(df.where("vec_id % 10 = 0"), df, k=10).collect()
    wanted = all_distances([row for row in rows if row[0] % 10 == 0], rows, 10)
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == set(wanted)
    assert len(found) == len(wanted)
    for row in found:
        distance = wanted[row["query_id"], row["rank"], row["vec_id"]]
        assert row["score"] == pytest.approx(distance, rel=1e-12, abs=1e-12)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors.nearest_neighbours(nothing, nothing).collect() == []

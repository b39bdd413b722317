"""Nearest vectors against all distances."""

import math
import random

import numpy as np
import pytest

from strata.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, row int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(i % 5, 1) for _ in range(16)], 0, "v", 1) for i in range(600)]
    rows += [(i, [1.0] * 16, 0, "v", 1) for i in range(1000, 1060)] + [rows[3]]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [1.0] * 3]
    rows += [(2000 + i, x, 0, "v", 1) for i, x in enumerate(odd)] + [(None, [2.0] * 16, 0, "v", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_recall_order_and_ties(vectors):
    rows = {r["vec_id"]: np.array(r["embedding"], "f8") for r in vectors.where("vec_id < 2000").collect()}
    got = {}
    for r in neighbours.nearest(vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert set(got) == {i for i in rows if i % 100 == 0}
    hits = 0
    for query, found in got.items():
        want = sorted((float(np.sqrt(((x - rows[query]) ** 2).sum())), i) for i, x in rows.items() if i != query)[:10]
        assert len(found) == 10 and found == sorted(found)
        hits += len({i for _, i in want} & {i for _, i in found})
    assert hits >= 0.9 * 10 * len(got)
    assert [i for _, i in got[1000]] == list(range(1001, 1011))


def test_few_and_no_vectors(spark, vectors):
    few = neighbours.nearest(vectors.where("vec_id in (0, 1, 2)")).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in few) == [(0, 1), (0, 2)]
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_meet_their_own_length(spark):
    rows = [(i, [float(i + 1)] * 4, 0, "v", 1) for i in range(30)] + [(100 + i, [float(i + 1)] * 2, 0, "v", 1) for i in range(3)]
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in neighbours.nearest(spark.createDataFrame(rows, SCHEMA), k=5).collect()}
    assert got == {(0, i): i for i in range(1, 6)} | {(100, 1): 101, (100, 2): 102}

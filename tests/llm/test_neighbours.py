import random

import numpy as np
import pytest

from apledger.llm.neighbours import nearest_by_product


@pytest.mark.parametrize("pivots,block", [(4, 7), (64, 1000), (500, 3)])
def test_matches_brute_force_with_ties_and_hot_vectors(spark, pivots, block):
    rng = random.Random(pivots)
    vectors = {i: [rng.randint(-90, 90) for _ in range(6)] for i in range(240)}
    vectors |= {i: [3, 1, 4, 1, 5, 9] for i in range(240, 360)}
    vectors |= {400: [], 401: [0] * 6, 402: [5, 5]}
    rows = [(i, v, 0) for i, v in vectors.items()] + [(500, None, 0), (None, [1] * 6, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, score int")
    asked = frame.where("vec_id % 20 = 0")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_by_product(asked, frame, 5, pivots, block).collect()}
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    expected = {}
    for q in (i for i in vectors if i % 20 == 0):
        ranked = sorted((-product(vectors[q], v), i) for i, v in vectors.items() if i != q)[:5]
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(ranked, 1)}
    assert found == expected


@pytest.mark.parametrize("pivots", [1, 3])
def test_all_k_best_may_stand_in_the_block_of_the_query(spark, pivots):
    rng = np.random.default_rng(pivots)
    centers = np.array([[900, 0, 0, 0], [0, 700, 0, 0], [0, 0, 500, 0]])
    vectors = np.repeat(centers, 300, axis=0) + rng.integers(-40, 41, (900, 4))
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_by_product(frame, frame, 5, pivots).collect()}
    product = vectors @ vectors.T
    expected = {}
    for q, scores in enumerate(product.tolist()):
        ranked = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(ranked, 1)}
    assert found == expected


def test_few_and_no_candidates(spark):
    frame = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in nearest_by_product(frame.where("vec_id = 1"), frame).collect()] == [(1, 1, 2, 11)]
    assert nearest_by_product(frame, frame.limit(0)).count() == 0
    assert nearest_by_product(frame.limit(0), frame).count() == 0

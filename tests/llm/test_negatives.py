"""Hard negatives against a plain ranking of all rows; the vectors are made up for the tests."""

import numpy as np
import pytest

from apledger.llm.negatives import NormIndex, hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, rank string"


def plainly(rows, anchors, positives=5, negatives=3, low=50, high=95):
    usable = [r for r in rows if None not in r[:3] and None not in r[2]]
    found = []
    for key, (label, vector) in {r[0]: min((a[1], a[2]) for a in usable if a[0] == r[0]) for r in usable if r[0] in anchors}.items():
        scored = sorted((-sum(a * b for a, b in zip(vector, r[2])), r[0], r[1]) for r in usable if r[0] != key)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and -low * score <= -100 * s[0] <= -high * score]
            found += [(key, positive, n + 1, s[1], -score, -s[0]) for n, s in enumerate(fitting[:negatives])]
    return sorted(found)


def made_up_rows(seed, count, width, labels, spread):
    random = np.random.default_rng(seed)
    centres = random.normal(0, spread, (5, width))
    vectors = np.floor(centres[random.integers(0, 5, count)] + random.normal(0, 10, (count, width))).astype(int)
    return [(int(i), int(label), v, "x") for i, label, v in zip(random.permutation(3 * count), random.integers(0, labels, count), vectors.tolist())]


@pytest.mark.parametrize("seed, width, labels, spread, block", [(1, 8, 4, 0, 20_000), (2, 16, 2, 30, 50), (3, 3, 60, 5, 40), (4, 1, 3, 0, 1000)])
def test_negatives_equal_a_plain_ranking(spark, seed, width, labels, spread, block):
    rows = made_up_rows(seed, 300, width, labels, spread)
    rows += [(2000 + i, 1, [7] * width, "same") for i in range(60)]  # equal vectors tie
    rows += [(None, 1, [1] * width, ""), (2100, None, [1] * width, ""), (2101, 1, None, ""), (2102, 1, [1, None], ""), (2103, 0, [5], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(table, table.where("vec_id % 5 = 0"), block_rows=block).collect()
    assert sorted(map(tuple, found)) == plainly(rows, {r[0] for r in rows if r[0] is not None and r[0] % 5 == 0})


def test_repeated_rows_count_and_few_rows_give_short_lists(spark):
    rows = [(1, 1, [10], "a"), (1, 1, [10], "a"), (2, 1, [10], "b"), (3, 2, [8], "c"), (4, 2, [9], "d"), (4, 2, [9], "d"), (5, 2, [-9], "e")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, hard_negatives(table, table.where("vec_id = 1")).collect())) == [
        (1, 2, 1, 4, 100, 90), (1, 2, 2, 4, 100, 90), (1, 2, 3, 3, 100, 80)]
    for one, other in ((table.limit(0), table), (table, table.limit(0)), (table.where("label = 1"), table)):
        assert hard_negatives(one, other.where("vec_id = 1")).collect() == []


def test_index_finds_exactly_the_rows_above_each_threshold():
    random = np.random.default_rng(4)
    held, queries = (np.floor(random.normal(0, 1, (n, 12)) * np.geomspace(300, 1, 12)) for n in (500, 90))
    index = NormIndex(held, np.arange(500))
    scores = queries @ held.T
    least = np.where(np.arange(90) % 9 == 0, -np.inf, np.quantile(scores, random.uniform(0.5, 1, 90)))
    seen = {i: (at.tolist(), found.tolist()) for i, at, found in index.above(queries, least)}
    assert seen == {i: (np.flatnonzero(s >= t).tolist(), s[s >= t].tolist()) for i, (s, t) in enumerate(zip(scores, least))}

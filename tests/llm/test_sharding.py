import random
from collections import Counter

import pytest

from apledger.llm.sharding import clockwise_shards, place_arcs, shard_rows


@pytest.mark.parametrize("shards,together", [(8, 50_000), (3, 4)])
def test_sizes_differ_by_one_at_most_and_slots_are_gapless(spark, shards, together):
    rows = [(i, f"t{i}", 9) for i in range(500)] + [(None, None, 1), (7, "t7", 9)] + [(3, f"hot{i}", 0) for i in range(300)]
    frame = spark.createDataFrame(rows, "id long, text string, shard int")
    found = shard_rows(frame, "id", shards, together=together).collect()
    assert Counter((r.id, r.text) for r in found) == Counter((i, t) for i, t, _ in rows)
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == shards and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))


def test_most_rows_stay_when_a_shard_joins(spark):
    frame = spark.range(4000)
    before = {r.id: r.shard for r in shard_rows(frame, "id", 8).collect()}
    after = {r.id: r.shard for r in shard_rows(frame, "id", 9).collect()}
    assert sum(before[i] != after[i] for i in before) < 2000


def test_overflow_goes_to_the_next_shard_clockwise():
    places = list(place_arcs({0: 5, 1: 1}, [[0, 1, 2], [0, 2, 1]], 3))
    assert [(p["arc"], p["shard"], p["high"] - p["low"]) for p in places] == [(0, 0, 2), (0, 1, 2), (0, 2, 1), (1, 2, 1)]


def test_places_equal_a_walk_row_by_row():
    rng = random.Random(6)
    for shards in (1, 2, 5, 8):
        counts = {arc: rng.choice([0, 1, 3, 40]) for arc in rng.sample(range(30), 20)}
        orders = [rng.sample(range(shards), shards) for _ in range(30)]
        total = sum(counts.values())
        room, walked = [total // shards + (s < total % shards) for s in range(shards)], Counter()
        for arc in sorted(counts):
            for _ in range(counts[arc]):
                shard = next(s for s in orders[arc] if room[s])
                room[shard] -= 1
                walked[arc, shard] += 1
        assert {(p["arc"], p["shard"]): p["high"] - p["low"] for p in place_arcs(counts, orders, shards)} == walked


def test_empty_table(spark):
    assert shard_rows(spark.range(0), "id", 4).count() == 0
    assert all(sorted(order) == [0, 1] for order in clockwise_shards(spark, 2, arcs=64))

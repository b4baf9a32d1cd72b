"""MinHash near-duplicates against a plain comparison of all pairs; the texts are made up for the tests."""

import random
import re

import pytest

from apledger.llm.minhash import Banding, shingle_components, signatures, shingle_sets, star_components

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, words):
    found = SPLIT.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def by_all_pairs(rows, words, similarity=0.8):
    """(set size, smallest id reachable) of every id, comparing each pair of full sets."""
    sets = {}
    for key, text in rows:
        sets.setdefault(key, []).append(shingles(text, words))
    lowest = {key: key for key in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and any(
        x and y and len(x & y) >= similarity * len(x | y) - 1e-9 for x in sets[a] for y in sets[b])]
    for _ in sets:
        for a, b in linked:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def varied(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_documents(seed):
    rng, rows = random.Random(seed), []
    for _ in range(6):
        base = [f"b{rng.randrange(10**6)}" for _ in range(rng.choice([20, 60, 150]))]
        rows += [varied(rng, base, rng.randrange(len(base) // 8 + 1)) for _ in range(25)]
    rows += ["one", "ONE ", "two words", "two  words", "two words more", "", " \t\n", None, "É a b", "é a b"]
    ids = rng.sample(range(-500, 5000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("words, block_rows", [(2, 2048), (2, 3), (3, 2048)])
def test_components_equal_those_of_all_pairs(spark, words, block_rows):
    rows = made_up_documents(words)
    rows += [rows[0], rows[-5]]  # repeated rows
    found = shingle_components(spark.createDataFrame(rows, "doc_id long, text string"), words=words, block_rows=block_rows).collect()
    lowest = by_all_pairs(rows, words)
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        assert (r.size, r.component_id) == (len(shingles(texts[r.doc_id], words)), lowest[r.doc_id]), texts[r.doc_id]


def test_rows_without_id_clashing_columns_and_empty_table(spark):
    rows = [(1, "a b c d", "x", 1), (None, "a b c d", "y", 2), (3, "a b c d", None, None), (3, None, "z", 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, signature string, size int")
    found = sorted((r.doc_id or 0, r.size, r.component_id) for r in shingle_components(table, words=2).collect())
    assert [(a, b) for a, b, _ in found] == [(0, 3), (1, 3), (3, 0), (3, 3)]
    assert [c for *_, c in found][:2] == [None, 1] and found[3][2] == 1
    assert shingle_components(table.limit(0)).collect() == []


def test_equal_minima_estimate_similarity():
    banding = Banding(bands=200, rows=5)
    words = [f"w{i}".encode() for i in range(1300)]
    sets = shingle_sets([b" ".join(words[:1000]), b" ".join(words[200:])], 1)
    a, b = signatures(sets, banding)
    assert abs((a == b).mean() - 800 / 1300) < 0.06


def test_star_components_of_long_chains(spark):
    chains = [(100 * c + i, 100 * c + i + 1) for c in range(3) for i in range(60)]
    random.Random(1).shuffle(chains)
    found = star_components(spark.createDataFrame(chains + [(5, 5), (7, 6)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {100 * c + i: 100 * c for c in range(3) for i in range(61)}

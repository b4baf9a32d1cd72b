import random

import numpy as np
import pytest

from apledger.llm import repeats
from apledger.llm.suffix_merge import merge_runs, remove_repeated_strings
from apledger.llm.suffix_trees import remove_repeated_sequences


def plain(rows, window, words):
    """Compare every window with all that start earlier."""
    units = [(i, (t or "").encode().split() if words else (t or "").encode()) for i, t in rows]
    places = {}
    for i, u in units:
        for s in range(len(u) - window + 1):
            places.setdefault(tuple(u[s:s + window]), []).append((i,) if words else (i, s))
    out = {}
    for i, u in units:
        gone = set()
        for s in range(len(u) - window + 1):
            if min(places[tuple(u[s:s + window])]) < ((i,) if words else (i, s)):
                gone |= set(range(s, s + window))
        kept = [u[k:k + 1] if not words else u[k] for k in range(len(u)) if k not in gone]
        runs = sum(k - 1 not in gone for k in gone)
        out[i] = (len(u), len(gone), runs, (b" " if words else b"").join(kept))
    return out


def corpus(seed, words):
    rng = random.Random(seed)
    unit = (lambda: rng.choice(["a", "b", "é", "dd"]) + " ") if words else (lambda: rng.choice("abcdé"))
    make = lambda n: "".join(unit() for _ in range(n))
    passages = [make(rng.randint(8, 60)) for _ in range(6)]
    texts = [None, "", " ", "a", make(1) * 90, make(2) * 70, make(1) * 25]
    for _ in range(90):
        parts = [make(rng.randint(0, 50)) for _ in range(rng.randint(1, 3))]
        texts.append(rng.choice(passages).join(parts) + (rng.choice(passages) if rng.random() < 0.3 else ""))
    texts += [texts[-1]] * 4 + [t and t[3:] for t in texts[-8:]]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("crowd,block", [(1000, 1 << 20), (4, 300), (1, 300)])
@pytest.mark.parametrize("words,window,gram", [(False, 20, 6), (False, 12, 5), (True, 13, 5), (True, 7, 3)])
def test_matches_brute_force(spark, words, window, gram, crowd, block):
    rows = corpus(window + crowd, words)
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, spans string, kept int").repartition(5)
    remove = remove_repeated_sequences if words else remove_repeated_strings
    found = {r.doc_id: (r["size"], r.removed, r.runs, bytes(r.kept)) for r in remove(frame, window, gram, crowd=crowd, block=block).collect()}
    assert found == plain(rows, window, words)


def test_surroundings_with_half_a_hash_in_common_are_no_repeat(spark):
    # Made up for this test: one phrase shorter than the window, in surroundings whose hashes share their lower 32 bits.
    texts = ["awqhcstuyhitkhrgxdnaall rights reservedzcprskajlrwqtqimtlktq", "brfadglviuyqemvtbelsall rights reservedrzbpcbtergvnpyqkdzire"]
    found = [repeats.anchors_of(np.frombuffer(t.encode(), np.uint8), np.array([60]), repeats.Reading(20, 6, words=False, within=True)) for t in texts]
    first, second = ({(int(g), int(c) % 2**32) for g, c in zip(gram, context)} for _, _, gram, context in found)
    assert first & second
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.removed for r in remove_repeated_strings(frame, 20, 6).collect()] == [0, 0]


def test_anchors_with_too_many_contexts_are_told_apart():
    import pyarrow as pa
    reading = repeats.Reading(20, 6, words=False, within=True)
    sizes = {1: 1, 2: 2, 3: reading.crowd + 1, 4: 3}
    rows = [(g, c, 10 * g + c, 5, 5) for g, n in sizes.items() for c in range(n)]
    arrays = [np.array(x) for x in zip(*rows)]
    for step in (7, 400, 5000):
        batches = [pa.RecordBatch.from_arrays([pa.array(a[i:i + step]) for a in arrays], names=list("abcde"))
                   for i in range(0, len(rows), step)]
        told = [(r["doc_id"], r["kind"]) for b in repeats._classify(iter(batches), reading) for r in b.to_pylist()]
        expected = [(d, repeats.CROWDED if g == 3 else repeats.EDGE) for g, _, d, *_ in rows if g != 1]
        assert sorted(told) == sorted(expected)


def test_loser_tree_merges_and_tells_shared_lengths():
    rng = random.Random(2)
    for count in (1, 2, 3, 7):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(0, 30))) for _ in range(count)]
        coded = []
        for run in runs:
            shared = [0] + [repeats.shared_length(a, b) for a, b in zip(run, run[1:])]
            coded.append((shared[:len(run)], [t[s:] for t, s in zip(run, shared)]))
        out = list(merge_runs(coded))
        assert [t for _, _, t, _ in out] == sorted(t for run in runs for t in run)
        assert all(n == repeats.shared_length(a, b) for (_, _, a, _), (_, _, b, n) in zip(out, out[1:]))
        assert all(runs[r][i] == t for r, i, t, _ in out)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    frame = spark.createDataFrame([(1, "x" * 50 + "y"), (1, "x" * 50 + "y"), (None, "x" * 50)], "doc_id long, text string")
    for remove, removed in ((remove_repeated_strings, 49), (remove_repeated_sequences, 0)):
        assert remove(frame.limit(0), 20, 6).count() == 0
        found = remove(frame, 20, 6).collect()
        assert sorted((r.doc_id or 0, r.removed) for r in found) == [(0, 0), (1, removed), (1, removed)]

"""Every column of the corpus jobs against plain recomputations; the tables are made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict
from math import floor, isfinite

import numpy as np
import pytest
from tokenizers import Tokenizer

from apledger.llm import jobs
from tests.llm.test_decontamination import plain as plain_overlap
from tests.llm.test_minhash import by_all_pairs, shingles
from tests.llm.test_repeats import plain as plain_repeats
from tests.llm.test_simhash import plain_components, plain_fingerprint

ITEMS = [(7, "Which of these nine small words comes last in this longer question?"), (30, "Short item"), (4, "short, item"),
         (100, " - "), (101, None)]


def made_up_texts(seed):
    rng = random.Random(seed)
    words = lambda n: " ".join(rng.choice("alder birch cedar élan fir ginkgo hazel ivy juniper".split()) + str(rng.randrange(40)) for _ in range(n))
    passages = [words(rng.randint(14, 40)) for _ in range(3)]
    texts = [None, "", " \t\n", "One", "ONE", "½ % ²", words(3000)]
    texts += [f"{words(rng.randint(0, 40))} {rng.choice(passages)}\n{words(rng.randint(0, 40))}" for _ in range(25)]
    texts += [f"{words(12)} {ITEMS[0][1].upper()} {words(5)}", "a SHORT item, and more", texts[-1], texts[-1] + " end", texts[-2]]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder, rows = str(tmp_path_factory.mktemp("corpus")), made_up_texts(3)
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"
                          ).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(rows)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def by_id(found, size):
    found = found.collect()
    rows = {r[0]: tuple(r)[1:] for r in found}
    assert len(found) == len(rows) == size
    return rows


def test_benchmark_overlap(spark, corpus):
    folder, texts = corpus
    expected = {}
    for key, text in texts.items():
        words, hit, items = plain_overlap(text, ITEMS, 10)
        expected[key] = (words, hit, len(items), sha256(",".join(sorted(map(str, items))).encode()), hit > 0)
    assert by_id(jobs.benchmark_overlap(spark, folder), len(texts)) == expected
    assert {e[2] for e in expected.values()} == {0, 1, 2}


def test_repeated_bytes_and_words(spark, corpus):
    folder, texts = corpus
    strings, sequences = (plain_repeats(list(texts.items()), *how) for how in ((100, False), (13, True)))
    assert by_id(jobs.repeated_bytes(spark, folder), len(texts)) == {k: (n, gone, runs, sha256(kept)) for k, (n, gone, runs, kept) in strings.items()}
    assert by_id(jobs.repeated_words(spark, folder), len(texts)) == {k: (n, gone, sha256(kept)) for k, (n, gone, _, kept) in sequences.items()}
    assert any(gone for _, gone, *_ in strings.values()) and any(gone for _, gone, *_ in sequences.values())


def test_near_duplicates(spark, corpus):
    folder, texts = corpus
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    near = plain_components(prints)
    assert by_id(jobs.near_duplicate_components(spark, folder), len(texts)) == {k: (f"{p:016x}", near[k]) for k, p in prints.items()}
    alike = by_all_pairs(list(texts.items()), 2)
    assert by_id(jobs.overlapping_documents(spark, folder), len(texts)) == {
        k: (len(shingles(t, 2)), alike[k], alike[k] == k) for k, t in texts.items()}


def test_packed_sequences(spark, corpus):
    folder, texts = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    ids = {k: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for k, t in texts.items()}
    covered, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        covered[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces, sizes in ((covered, {k: {len(v)} for k, v in ids.items()}), (sequences, defaultdict(lambda: {1 << i for i in range(12)}))):
        for key, spans in pieces.items():
            ends = np.cumsum([n for _, n in sorted(spans)])
            assert [s for s, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] in sizes[key]
    assert covered.keys() == ids.keys()


def test_sharded_documents(spark, corpus):
    folder, texts = corpus
    slots = defaultdict(list)
    for key, (size, crc, law, shard, slot, grown) in by_id(jobs.sharded_documents(spark, folder), len(texts)).items():
        text = (texts[key] or "").encode()
        assert (size, crc, law, grown) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == list(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_nearest_embeddings(spark, tmp_path):
    rng = random.Random(5)
    vectors = {i: [rng.uniform(-1, 1) for _ in range(4)] for i in range(0, 400, 5)}
    vectors |= {i: vectors[50] for i in range(1, 9)} | {11: None, 100: [0.5, None, 0.0, 0.0], 150: [float("nan")] * 4, 12: [float("inf"), 0.0, 0.0, 0.0]}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items() if v and all(x is not None and isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked[:5], 1)}
    found = list(map(tuple, jobs.nearest_embeddings(spark, str(tmp_path)).collect()))
    assert len(found) == len(expected) and set(found) == expected

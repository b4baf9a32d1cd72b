import random

import numpy as np
import xxhash

from apledger.llm.simhash import fingerprint, simhash_components, trie_links


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=3):
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_states_the_majority_of_shingle_hashes():
    for text in [None, "", " \t\n", "One", "one TWO", "a b c", "a b c a b c a b c", "Ünï cöde   x y z", "w " * 3000]:
        assert fingerprint(text.encode() if text is not None else None) % 2**64 == plain_fingerprint(text)


def test_trie_links_connect_exactly_the_keys_within_budget():
    rng = random.Random(1)
    keys = {rng.getrandbits(64) for _ in range(20)}
    for k in list(keys):
        keys |= {k ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(8)}
    keys = sorted(keys)
    edges = trie_links(np.array(keys, dtype=np.uint64), np.zeros(len(keys), int), 3)
    assert all((keys[a] ^ keys[b]).bit_count() <= 3 for a, b in edges)
    expected = plain_components(dict(enumerate(keys)))
    joined = {i: i for i in range(len(keys))}
    for _ in keys:
        for a, b in edges:
            joined[a] = joined[b] = min(joined[a], joined[b])
    assert joined == expected


def test_components_match_brute_force_with_odd_rows(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(400)]
    texts = [None, "", "  ", "x", "x", "Two words"]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([30, 200, 600]))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 5
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_components(frame).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert found == {i: (prints[i], c) for i, c in plain_components(prints).items()}
    assert len({c for _, c in found.values()}) < len(texts) - 10


def test_a_crowded_band_is_split_and_loses_no_link(spark):
    from apledger.llm.simhash import near_links
    center = 0x0123456789ABCDEF
    prints = [center] + [center ^ (1 << b) for b in range(40)] + [center ^ (3 << 50) ^ (3 << 55)]
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    edges = near_links(nodes, chunk_rows=8).collect()
    assert all((prints[e.a] ^ prints[e.b]).bit_count() <= 3 for e in edges)
    label = dict.fromkeys(range(len(prints))) and {i: i for i in range(len(prints))}
    for _ in prints:
        for e in edges:
            label[e.a] = label[e.b] = min(label[e.a], label[e.b])
    assert {i for i, c in label.items() if c == 0} == set(range(41))


def test_empty_table(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0

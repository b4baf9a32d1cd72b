import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from apledger.llm.packing import ChunkEncoder, Limits, fill_sequences, pack_documents

TEXTS = [None, "", " ", "\t\r\n", "One two  THREE", "Ünï cöde é Σας ΟΔΟΣ ok", "don't we'll <|endoftext|> x<|startoftext|>y",
         "a b\x1cc\x85d", "日本語 text 12345", "z" * 30_000, "long text, " * 9000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_chunks_give_the_ids_of_the_whole_text(path):
    tokenizer = Tokenizer.from_file(path)
    encoder = ChunkEncoder(tokenizer)
    for text in TEXTS:
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole


@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=64, segments=3, loss_tokens=40)])
def test_every_id_lies_once_in_a_sequence_within_limits(spark, path, limits):
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choice(["cat", "dog", "horse"]) for _ in range(rng.randint(0, 300))) for _ in range(300)]
    rows = [(i, t, rng.choice([None, 0.25, 1.0]), "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, loss double, length string")
    pieces = pack_documents(frame, path, limits, loss_col="loss", batch_rows=40).collect()
    tokenizer, documents, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        own = sorted(documents[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    share = {i: 1.0 if s is None else s for i, _, s, _ in rows}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert sum(p.length for p in own) <= limits.tokens and len(own) <= limits.segments
        assert sum(p.length * share[p.doc_id] for p in own) <= limits.loss_tokens + 1e-6
    if limits == Limits():
        total = [sum(p.length for p in own) for own in sequences.values()]
        assert all(t & (t - 1) == 0 for t in total)


def test_empty_table(spark, path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_next_example_has_the_largest_dot_product_with_free_room():
    tokens, loss = np.array([6, 4, 5]), np.array([0.0, 4.0, 5.0])
    sequences = list(fill_sequences(tokens, loss, Limits(tokens=10, segments=3, loss_tokens=10), last=True))
    # In shares of an empty sequence, they ask for 0.93, 1.13 and 1.33; then the second fits whole, and the first fills the rest.
    assert sequences == [[(2, 0, 5), (1, 0, 4), (0, 0, 1)], [(0, 1, 4)], [(0, 5, 1)]]


def test_plain_words_are_learned_without_offsets(path, monkeypatch):
    tokenizer, slow = Tokenizer.from_file(path), []
    encoder = ChunkEncoder(tokenizer)
    monkeypatch.setattr(encoder, "_learn", slow.extend)
    found = encoder.encode(["Antidisestablishmentarianism of cats"])[0]
    assert np.frombuffer(found, "<u4").tolist() == tokenizer.encode("antidisestablishmentarianism of cats", add_special_tokens=False).ids
    assert not slow

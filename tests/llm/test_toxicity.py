from itertools import product

import numpy as np
import pytest

from apledger.llm.jobs import toxicity_of_documents
from apledger.llm.toxicity import Restorer, count_letters, learn_toxicity, score_toxicity

PLAIN = ["what a fine day it is", "the rude moron shouted at noon", "you idiot do not do this", "an idle minor is in the room",
         "radio and studio editions", "more moral idioms for morons"] * 20


def test_disguised_spelling_is_restored(spark):
    corpus = spark.createDataFrame([(t,) for t in PLAIN] + [(None,), ("",)], "text string")
    restorer = Restorer.fit(count_letters(corpus))
    # Deliberately disguised words, made up for this test.
    for token, word in [("1d10t", "idiot"), ("m0r0n", "moron"), ("idiiiiot!!", "idiot"), ("i.d.i.o.t", "idiot"),
                        ("m*o*r*o*n", "moron"), ("idiot###", "idiot"), ("plain,", "plain"), ("12345", ""), ("***", "")]:
        assert restorer.plain(token) == word


def test_search_finds_the_likeliest_of_all_readings():
    rng = np.random.default_rng(4)
    restorer = Restorer.fit(rng.integers(0, 1000, (28, 28, 28)))
    # What each character may stand for, and at what cost.
    channel = {"a": {"a": 0}, "m": {"m": 0}, "é": {"é": 0}, "0": {"o": 1}, "1": {"i": 1, "l": 1}, "|": {"i": 1, "l": 1, "": 3},
               "!": {"i": 1, "": 3}, "*": {"": 0}, " ": {"": 0, " ": 0.5}}

    def likelihood(letters):
        classes = [0, 0, *(0 if c == " " else ord(c) - 96 if c < "é" else 27 for c in letters), 0]
        return sum(restorer.log_share[three] for three in zip(classes, classes[1:], classes[2:]))

    for _ in range(300):
        word = "".join(rng.choice(list(channel), rng.integers(1, 8)))
        if any(a == b for a, b in zip(word, word[1:])):
            continue
        readings = product(*(channel[c].items() for c in word))
        scores = [(likelihood("".join(c for c, _ in r)) - sum(cost for _, cost in r), "".join(c for c, _ in r)) for r in readings]
        assert dict((t, s) for s, t in sorted(scores))[restorer.restore(word, 0.5)] == pytest.approx(max(scores)[0]), word


def test_odd_rows_and_held_back_words(spark):
    bad = [(f"sample {i} says moron here", 1) for i in range(40)]
    good = [(f"sample {i} says hello here", 0) for i in range(80)]
    labelled = spark.createDataFrame(bad + good + [(None, 1), ("x", None)], "text string, toxic int")
    model = learn_toxicity(labelled, labelled)
    texts = ["A M0R0N here", "m o r o n", "hello here", None, "", "moron " * 50_000]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, toxicity string")
    scores = [r.toxicity for r in score_toxicity(frame, model).orderBy("doc_id").collect()]
    assert min(scores[0], scores[1], scores[5]) > 0.7 and scores[2:5] == [0, 0, 0]
    assert score_toxicity(frame.limit(0), learn_toxicity(labelled.limit(0), labelled.limit(0))).count() == 0


def test_letters_set_apart_are_read_as_words(spark):
    # Made-up texts with deliberately disguised words.
    bad = [(f"{t} {i}", 1) for i in range(20) for t in ("what a moron", "the rude moron shouted")]
    good = [(f"{t} {i}", 0) for i in range(20) for t in ("what a fine day it is", "an idle minor is in the room", "more at noon")]
    labelled = spark.createDataFrame(bad + good, "text string, toxic int")
    model = learn_toxicity(labelled, labelled)
    for text in ("what a m o r o n", "what a m 0 r 0 n !", "m  o  r  o  n", "m\to\tr\to\tn", "m\no\nr\no\nn", "a t  m o r o n", "i m o r o n", "m o r o n x",
                 "a " * 100 + "m o r o n"):
        assert model.score(text) > 0.7, text
    assert model.score("a t n o o n") == model.score("1 2 3 4") == 0


@pytest.mark.parametrize("size", ["sf0.1"])
def test_held_out_texts(spark, data_root, size):
    labels = spark.read.parquet(f"{data_root}/{size}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_of_documents(spark, f"{data_root}/{size}").where("held_out").join(labels, "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    wrong = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) > 0.9 * len(caught) and sum(wrong) < 0.02 * len(wrong)

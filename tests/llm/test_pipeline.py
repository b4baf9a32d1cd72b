import os

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
LINE = "the quick brown fox jumps over the lazy dog while seven wizards brew a potion behind the old mill near the river bank"


def stage(name, spark, rows, folder=""):
    frame = spark.createDataFrame(rows, SCHEMA)
    found = dict(corpus_pipeline.STAGES)[name](spark, frame, folder)
    assert found.columns == frame.columns and found.schema["n_chars"].dataType == frame.schema["n_chars"].dataType
    return {r.doc_id: r for r in found.collect()}


def test_stages_drop_what_they_name_and_keep_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    clean = (1, "a clean text that nothing else repeats", "en", "s", 38)
    odd = [(7, None, None, None, None), (8, "", "en", "s", 0), (9, "12 34", None, "s", 5)]
    assert set(stage("language identification", spark, [clean, *odd])) == {1}
    copies = [(i, LINE, "en", "s", 1) for i in (5, 3, 4)]
    assert set(stage("near-duplicate removal", spark, [clean, *copies, *odd[:2]])) == {1, 3, 7}
    found = stage("repeated string removal", spark, [clean, (2, f"before. {LINE}", "en", "s", 9), (3, f"{LINE} after it", "en", "s", 9), copies[2]])
    assert found[1].text == clean[1] and found[2].text.endswith(LINE) and found[3].text == " after it" and found[3].n_chars == 9
    assert 4 not in found
    item = next(r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if len(r.text) > 100)
    mostly = "one two three four five six seven eight nine ten " * 30
    found = stage("benchmark removal", spark, [clean, (2, item, "en", "s", 1), (3, f"{mostly}{item}", "en", "s", 1)], folder)
    assert set(found) == {1, 3} and item not in found[3].text and found[3].text.startswith(mostly.strip())


def test_stages_keep_columns_with_the_names_of_their_own(spark, data_root):
    names = ["kept", "removed", "lang_pred", "n_hit", "document", "carried", "flags", "text_"]
    rows = [(1, LINE, None, "s", 9, *names), (1, LINE, None, "s", 9, *names), (None, "no id here", "en", "s", 9, *names), (2, "½ ²", "en", "s", 3, *names)]
    frame = spark.createDataFrame(rows, SCHEMA + "".join(f", {n} string" for n in names))
    for name, function in corpus_pipeline.STAGES[:-1]:
        found = function(spark, frame, f"{data_root}/sf0.001")
        assert found.columns == frame.columns
        kept = found.collect()
        assert [r.doc_id for r in kept].count(1) == 2 and None in {r.doc_id for r in kept}, name
        assert all(list(r)[5:] == names for r in kept) and (2 in {r.doc_id for r in kept}) == (name != "language identification")
        assert function(spark, frame.limit(0), f"{data_root}/sf0.001").collect() == []


def test_texts_stay_where_no_language_is_known(spark):
    assert set(stage("language identification", spark, [(1, "some words", None, "s", 9), (2, "12", None, "s", 9), (3, None, None, None, 0)])) == {1}


def test_whole_run(spark, data_root):
    assert os.environ["TOKENIZER_DIR"]
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert pieces.count() > 50 and pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0

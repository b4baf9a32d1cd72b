from apledger.llm.jobs import language_of_documents
from apledger.llm.language import LanguageModel, identify_languages, learn_languages


def test_known_words_come_first_and_unseen_words_fall_back_to_grams():
    model = LanguageModel.fit([("the", "en", 50), ("thing", "en", 5), ("der", "de", 50), ("einung", "de", 5), ("in", "de", 9), ("in", "en", 1)])
    assert model.predict("in")[0] == "de"
    assert model.predict("nothing")[0] == "en"
    assert model.predict("Meinung")[0] == "de"
    assert model.predict("Ж")[0] in model.languages
    for blank in (None, "", "12 :-) \n"):
        assert model.predict(blank) == ("und", 0.0)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "le chat et le chien", "fr", 5), (1, "le chat et le chien", "fr", 5), (2, "the cat and the dog", "en", 5),
            (3, None, "en", None), (4, "", None, 1), (5, "the " * 50_000, None, 1), (None, "le la", None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_score int")
    found = identify_languages(frame, learn_languages(frame))
    assert found.columns == ["doc_id", "text", "lang", "lang_score", "lang_pred"]
    assert [r.lang_pred for r in found.collect()] == ["fr", "fr", "en", "und", "und", "en", "fr"]
    empty = frame.limit(0)
    assert identify_languages(empty, learn_languages(empty)).count() == 0
    assert {r.lang_pred for r in identify_languages(frame, learn_languages(empty)).collect()} == {"und"}


def test_held_out_accuracy(spark, data_root):
    found = language_of_documents(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_number_signs_are_no_letters(spark):
    labelled = spark.createDataFrame([("the cat sat", "en")] * 50 + [("der hund", "de")], "text string, lang string")
    model = learn_languages(labelled, vocabulary=2)
    assert set(model.languages) == {"en", "de"}  # a rare language keeps its words
    assert [model.predict(t)[0] for t in ("½ ²", "Ⅷ", "der½", None, "")] == ["und", "und", "de", "und", "und"]

"""Language identification by word-first backoff.

A known word is scored by its log frequency in each language.  An unseen word
is covered with the longest character n-grams the model knows, stepping down
to shorter ones where it must.  The model is fitted on a bounded sample of
labelled texts and has a bounded vocabulary, so it can be broadcast at any
corpus size; every text is then scored whole.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
SAMPLE_TEXTS = 8_000
WORDS_PER_LANGUAGE = 12_500
LONGEST_GRAM = 4
REMEMBERED_WORDS = 50_000


def words_of(text: str) -> Counter[str]:
    """Words in lower case and how often they stand; number signs such as ½ or ² belong to none."""
    found = Counter(WORD.findall(text.lower()))
    for word in [w for w in found if not w.isalpha()]:
        times = found.pop(word)
        for part in "".join(c if c.isalpha() else " " for c in word).split():
            found[part] += times
    return found


@dataclass
class LanguageModel:
    """Per-language log frequencies of words and of character n-grams ('^' and '$' mark word ends)."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    unseen: dict[str, list[int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, counts: list[tuple[str, str, int]], longest: int = LONGEST_GRAM) -> LanguageModel:
        """Build from (word, language, occurrences)."""
        languages = sorted({lang for _, lang, _ in counts})
        column = {lang: i for i, lang in enumerate(languages)}
        words, grams = defaultdict(lambda: np.zeros(len(languages))), defaultdict(lambda: np.zeros(len(languages)))
        for word, lang, n in counts:
            words[word][column[lang]] += n
            marked = f"^{word}$"
            for size in range(1, longest + 1):
                for i in range(len(marked) - size + 1):
                    grams[marked[i:i + size]][column[lang]] += n
        tables = [_log_share(words)]
        for size in range(1, longest + 1):
            tables.append(_log_share({g: v for g, v in grams.items() if len(g) == size}))
        names = [name for table, _ in tables for name in table]
        scores = np.concatenate([values for _, values in tables]) if names else np.zeros((0, len(languages)))
        known = len(tables[0][0])
        return cls(languages, {w: i for i, w in enumerate(names[:known])},
                   {g: i for i, g in enumerate(names[known:], known)}, scores)

    def backed_off(self, word: str) -> list[int]:
        """The longest known n-grams that cover the word from left to right."""
        found = self.unseen.get(word)
        if found is None:
            marked, at, found = f"^{word}$", 0, []
            while at < len(marked):
                for size in range(LONGEST_GRAM, 0, -1):
                    row = self.grams.get(marked[at:at + size])
                    if row is not None:
                        found.append(row)
                        break
                at += size
            if len(self.unseen) >= REMEMBERED_WORDS:
                self.unseen.clear()
            self.unseen[word] = found
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ('und', 0) without a letter or a model.

        An unseen word weighs as much as a known one: the mean of its n-grams.
        """
        tokens = words_of(text) if text else {}
        if not tokens or not self.languages:
            return UNDETERMINED, 0.0
        rows, times = [], []
        for word, n in tokens.items():
            row = self.words.get(word)
            if row is not None:
                rows.append(row)
                times.append(n)
            elif found := self.backed_off(word):
                rows += found
                times += [n / len(found)] * len(found)
        total = np.array(times) @ self.scores[rows] if rows else np.zeros(len(self.languages))
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _log_share(counts: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """Names and their smoothed log frequency per language."""
    if not counts:
        return [], np.zeros((0, 0))
    table = np.array(list(counts.values())) + 0.5
    return list(counts), np.log(table / table.sum(axis=0))


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample_texts: int = SAMPLE_TEXTS, vocabulary: int = WORDS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about `sample_texts` labelled texts and the `vocabulary` most frequent words of each language in them.

    Rows with a NULL text or language teach nothing, and copies teach once.
    The sample is drawn by a hash of the text, so a run over the same rows
    learns the same model.  Equally frequent words are taken in alphabetical
    order.  Without a labelled text the model knows no language.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, sample_texts / max(1, labelled.where(F.col(lang_col).isNotNull()).count()))
    drawn = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct()
    words = drawn.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counts = words.groupBy("word", "lang").count().withColumn("rank", rank).where(F.col("rank") <= vocabulary).orderBy("lang", "rank")
    return LanguageModel.fit([(r.word, r.lang, r["count"]) for r in counts.collect()])


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of `documents` plus lang_pred and lang_score (0 to 1).

    A NULL, empty or letterless text gives 'und' and 0, as does any text where no language was learned.
    Equally likely languages give the first by name; repeated rows stay; an empty
    table gives an empty result.  Columns that already have these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    # Called nondeterministic, so that a later filter on the result doesn't make Spark run it twice.
    found = F.pandas_udf(predict, "lang string, score double").asNondeterministic()(F.col(text_col))
    return (documents.withColumn("_language", found)
            .withColumns({"lang_pred": F.col("_language.lang"), "lang_score": F.col("_language.score")})
            .drop("_language"))

"""Toxicity scores that see through disguised spelling.

A disguised word ("1d10t", "i d i o t", "idiiiot") is read as what came out of
a noisy channel.  Its possible letters form a lattice, and Viterbi search
under a character language model of the whole corpus picks the likeliest
word.  Gaps between letters set apart one by one are part of the lattice, as
any of them may end a word.  Restored words and their beginnings then count as evidence, weighted
by how surely labelled texts tie them to toxicity.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that a digit or symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "@$")
#: Characters set apart one by one: by any white space, and by single blanks.
APART = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
SPACED = re.compile(r"(?<!\S)\S(?:[ ]\S){2,}(?!\S)")
#: Longer rows of such characters are read in pieces that overlap by half.
PIECE = 80
#: Costs of ending a word at a gap; each may give another reading.
GAP_COSTS = (0.0, 1.0, 2.0, 3.0)
REPEATED = re.compile(r"(.)\1\1")
CLASSES = 28
SYMBOL_COST, DROP_COST = 1.0, 3.0
PREFIXES = range(4, 7)
CAUTION = 1.65
SAMPLE_TEXTS = 20_000
EVIDENCE = 20_000
REMEMBERED_TOKENS = 300_000


def letter_classes(text: str) -> np.ndarray:
    """0 outside words, 1 to 26 for a to z, 27 for any other character beyond ASCII."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    return np.where((points >= 97) & (points <= 122), points - 96, np.where(points > 127, 27, 0))


def count_letters(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Occurrences of each sequence of three letter classes over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                texts = batch.column(0).slice(at, 500).to_pylist()
                c = letter_classes("  ".join(["", *(t for t in texts if t), ""]))
                total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["letters", "n"])

    rows = documents.select(text_col).mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n")).collect()
    table = np.zeros(CLASSES**3)
    for letters, n in rows:
        table[letters] = n
    return table.reshape(CLASSES, CLASSES, CLASSES)


@dataclass
class Restorer:
    """Viterbi decoder of disguised words under letter counts of a corpus."""

    log_share: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray) -> Restorer:
        smooth = counts + 0.1
        return cls(np.log(smooth / smooth.sum(axis=2, keepdims=True)))

    def restore(self, word: str, gap_cost: float = 0.0) -> str:
        """The likeliest plain word behind a lower-case token, or words if it has gaps."""
        best = {(0, 0): (0.0, "")}
        for char, run in _runs(word):
            options = []
            if char == " ":
                options = [("", 0.0), (" ", gap_cost)]
            elif char.isalpha():
                options = [(char * n, 0.0) for n in ((1, 2) if run > 2 else (run,))]
            else:
                options = [(c, SYMBOL_COST * run) for c in LOOKALIKES.get(char, "")]
                if run > 1:
                    options += [(c * 2, SYMBOL_COST * run) for c in LOOKALIKES.get(char, "")]
                if not char.isdigit():
                    options.append(("", 0.0 if char not in LOOKALIKES else DROP_COST))
            reached = {}
            for (a, b), (score, text) in best.items():
                for letters, cost in options or [("", 0.0)]:
                    x, y, total = a, b, score - cost
                    for letter in letters:
                        z = ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27
                        total += self.log_share[x, y, z]
                        x, y = y, z
                    if (x, y) not in reached or reached[x, y][0] < total:
                        reached[x, y] = (total, text + letters)
            best = reached
        return max((score + self.log_share[a, b, 0], text) for (a, b), (score, text) in best.items())[1]

    def plain(self, token: str) -> str:
        """A token as a word: its edges stripped, and restored if anything in it looks disguised."""
        core = token.strip(EDGES)
        if core.isalpha() and not REPEATED.search(core):
            return core
        return self.restore(core) if any(c.isalpha() for c in core) else ""

    def readings(self, token: str) -> list[list[str]]:
        """The words that a token may stand for: all letters as one word first, and with gaps also several words."""
        letters = token.split(" ")
        whole = [self.plain("".join(letters))]
        core = token.strip(EDGES + " ")
        if " " not in core or not whole[0]:
            return [whole]
        # Letters at either end may be words of their own, which letter counts alone often miss.
        inner = [[self.plain("".join(part))] for part in (letters[1:], letters[:-1], letters[1:-1])]
        return [whole, *inner, *(self.restore(core, cost).split() for cost in GAP_COSTS)]


def _runs(word: str) -> Iterator[tuple[str, int]]:
    at = 0
    while at < len(word):
        end = at + 1
        while end < len(word) and word[end] == word[at]:
            end += 1
        yield word[at], end - at
        at = end


def tokens_of(text: str | None) -> set[str]:
    """Distinct tokens of a text; characters set apart one by one also give a token with gaps."""
    lower = (text or "").lower()
    found = set(lower.split())
    for apart in APART.findall(lower):
        for row in {apart, *SPACED.findall(apart)}:
            letters = row.split()
            found |= {" ".join(letters[at:at + PIECE]) for at in range(0, max(1, len(letters) - PIECE // 2), PIECE // 2)}
            if len(letters) > PIECE:
                found.add("".join(letters))
    return found


def evidence_of(word: str) -> list[str]:
    """What a word is known by: itself, with '$' at its end, and its beginnings."""
    return [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)] if word else []


@dataclass
class ToxicityModel:
    """Probability of toxicity given each piece of evidence."""

    restorer: Restorer
    weights: dict[str, float]
    seen: dict[str, dict[str, float]] = field(default_factory=dict)

    def weigh(self, token: str) -> dict[str, float]:
        """Words of a token with a weight, in its most toxic reading."""
        found = self.seen.get(token)
        if found is None:
            if len(self.seen) >= REMEMBERED_TOKENS:
                self.seen.clear()
            readings = [{w: p for w in words if (p := max((self.weights.get(e, 0.0) for e in evidence_of(w)), default=0.0))}
                        for words in self.restorer.readings(token)]
            found = self.seen[token] = min(readings, key=lambda r: math.prod(1.0 - p for p in r.values()))
        return found

    def score(self, text: str | None) -> float:
        """Probability that at least one of the text's distinct words is toxic."""
        return 1.0 - math.prod(1.0 - p for p in {w: p for t in tokens_of(text) for w, p in self.weigh(t).items()}.values())


def learn_toxicity(documents: DataFrame, labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   sample_texts: int = SAMPLE_TEXTS, evidence: int = EVIDENCE) -> ToxicityModel:
    """Letter counts from all of `documents`; weights from about `sample_texts` distinct `labelled` texts.

    A weight is the 95 % lower bound of the share of toxic texts among those with
    the evidence, so that rare words weigh little.  Evidence below one half
    is dropped and the `evidence` most frequent pieces are kept.  Rows with a
    NULL text or label teach nothing.
    """
    restorer = Restorer.fit(count_letters(documents, text_col))
    shared = documents.sparkSession.sparkContext.broadcast(restorer)

    def pieces(texts: pd.Series) -> pd.Series:
        return pd.Series([list({e for t in tokens_of(text) for w in shared.value.readings(t)[0] for e in evidence_of(w)}) for text in texts])

    usable = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where(
        "text IS NOT NULL AND toxic IS NOT NULL")
    share = min(1.0, sample_texts / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).groupBy(
        F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    counted = (drawn.select("toxic", F.explode(F.pandas_udf(pieces, "array<string>")("text")).alias("piece"))
               .groupBy("piece").agg(F.count("*").alias("n"), F.sum("toxic").alias("t")))
    z2, p = CAUTION**2, F.col("t") / F.col("n")
    lower = (p + z2 / (2 * F.col("n")) - CAUTION * F.sqrt(p * (1 - p) / F.col("n") + z2 / (4 * F.col("n")**2))) / (1 + z2 / F.col("n"))
    rows = (counted.withColumn("weight", lower).where("weight >= 0.5")
            .orderBy(F.desc("t"), "piece").limit(evidence).select("piece", "weight").collect())
    return ToxicityModel(restorer, {r.piece: r.weight for r in rows})


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of `documents` plus toxicity (0 to 1).

    A NULL or empty text scores 0.  An existing column of this name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    score = F.pandas_udf(lambda texts: pd.Series([shared.value.score(t) for t in texts], dtype="float64"), "double")
    return documents.withColumn("toxicity", score(F.col(text_col)))

"""Hard negatives for contrastive training, found by joins with falling score thresholds.

For each anchor the best rows of its own label are its positives.  Its hard
negatives are rows of other labels that score somewhat below a positive.
Both are top lists whose scores are unknown beforehand.  So each block of rows
is asked for scores above a high threshold first, and the threshold falls until the
list is filled.  An index over the block makes high thresholds cheap: it
leaves out the last dimensions as long as their norms show that they
can't lift a score to the threshold, adds up partial scores over the others,
and finishes only pairs that the remaining norms leave open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 20_000
QUERIES_TOGETHER = 64
SLACK = 1 + 1e-9


class NormIndex:
    """Rows of whole numbers, dimensions with the most weight first, with the norm of every row's rest."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        vectors, self.ids, self.rows = vectors[by_id], ids[by_id], by_id
        self.order = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
        self.vectors = np.ascontiguousarray(vectors[:, self.order])
        self.rest = self._rests(self.vectors)
        self.most = self.rest.max(axis=0, initial=0)

    @staticmethod
    def _rests(vectors: np.ndarray) -> np.ndarray:
        """Norm of each row from each dimension on; the last column is 0."""
        squares = np.cumsum(vectors[:, ::-1]**2, axis=1)[:, ::-1]
        return np.sqrt(np.hstack([squares, np.zeros((len(vectors), 1))])) * SLACK

    def above(self, queries: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, positions, scores) of all rows that score `least` or more, for one query after another."""
        queries = queries[:, self.order]
        rests = self._rests(queries)
        by_threshold = np.argsort(-least, kind="stable")
        for start in range(0, len(queries), QUERIES_TOGETHER):
            some = by_threshold[start:start + QUERIES_TOGETHER]
            # Dimensions from `indexed` on can't reach any of these thresholds by themselves.
            reachable = rests[some].max(axis=0) * self.most >= least[some].min()
            indexed = int(np.flatnonzero(reachable[:-1]).max(initial=-1)) + 1
            partial = queries[some, :indexed] @ self.vectors[:, :indexed].T
            for i, scores in zip(some, partial):
                open_ = np.flatnonzero(scores + rests[i, indexed] * self.rest[:, indexed] >= least[i])
                scores = scores[open_] + self.vectors[open_, indexed:] @ queries[i, indexed:]
                good = scores >= least[i]
                yield int(i), open_[good], scores[good]


def lowered(index: NormIndex, queries: np.ndarray, start: np.ndarray, end: np.ndarray, usable: Callable[[int, np.ndarray], np.ndarray],
            filled: Callable[[int, np.ndarray], bool]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores), best first and ties by smaller id, complete down to where `filled` holds or `end` is reached."""
    least, waiting = np.maximum(start, end), np.arange(len(queries))
    while len(waiting):
        unfilled = []
        for i, at, scores in index.above(queries[waiting], least[waiting]):
            query = int(waiting[i])
            chosen = usable(query, at)
            at, scores = at[chosen], scores[chosen]
            if least[query] <= end[query] or filled(query, scores):
                order = np.lexsort((at, -scores))
                yield query, index.ids[at[order]], scores[order]
            else:
                unfilled.append(query)
        waiting = np.array(unfilled, dtype=int)
        lower = np.where(least > start / 16, least * 0.75, -np.inf)
        least = np.maximum(lower, end)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers; short vectors are filled up with zeros."""
    lengths = vectors.map(len).to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.concatenate(vectors.to_list()) if len(vectors) else 0
    return out


def _table(rows: list[tuple], names: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names.split()).astype("int64") if rows else pd.DataFrame({n: [] for n in names.split()}, dtype="int64")


def best_of_own_label(asking: pd.DataFrame, held: pd.DataFrame, width: int, count: int) -> pd.DataFrame:
    """The `count` best other rows with the anchor's label in one block."""
    found = []
    for label, anchors in asking.groupby("label"):
        rows = held[held["label"] == label]
        if not len(rows):
            continue
        queries, own = _matrix(anchors["vector"], width), anchors["vec_id"].to_numpy()
        index = NormIndex(_matrix(rows["vector"], width), rows["vec_id"].to_numpy())
        highest = np.linalg.norm(queries, axis=1) * index.most[0]
        for i, ids, scores in lowered(index, queries, highest / 2, np.full(len(queries), -np.inf),
                                      lambda i, at: index.ids[at] != own[i], lambda i, scores: len(scores) >= count):
            found += [(own[i], a, s) for a, s in zip(ids[:count].tolist(), scores[:count].tolist())]
    return _table(found, "anchor_id positive_id positive_score")


def best_below_positives(asking: pd.DataFrame, held: pd.DataFrame, width: int, count: int, low: int, high: int) -> pd.DataFrame:
    """The `count` best rows of other labels within `low` to `high` percent of each positive's score in one block."""
    if not len(asking) or not len(held):
        return _table([], "anchor_id place negative_id negative_score")
    queries, own, label = _matrix(asking["vector"], width), asking["vec_id"].to_numpy(), asking["label"].to_numpy()
    index = NormIndex(_matrix(held["vector"], width), held["vec_id"].to_numpy())
    labels = held["label"].to_numpy()[index.rows]
    floors = [-(-low * np.asarray(s) // 100) for s in asking["scores"]]
    caps = [high * np.asarray(s) // 100 for s in asking["scores"]]
    found = []
    for i, ids, scores in lowered(index, queries, np.array([0.9 * c.min() for c in caps]), np.array([f.min() for f in floors], dtype=float),
                                  lambda i, at: labels[at] != label[i], lambda i, s: all((s <= c).sum() >= count for c in caps[i])):
        for place, (floor, cap) in enumerate(zip(floors[i], caps[i])):
            first = int(np.searchsorted(-scores, -cap))
            found += [(own[i], place, a, s) for a, s in zip(ids[first:first + count].tolist(), scores[first:first + count].tolist()) if s >= floor]
    return _table(found, "anchor_id place negative_id negative_score")


def hard_negatives(embeddings: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among labelled embeddings.

    Both tables have vec_id, label and vector, an array of whole numbers
    (long); a score is the inner product.  An anchor's positives are the
    `positives` best other rows with its label.  For each of them come the
    `negatives` best rows with another label that score from `low` to `high`
    percent of it.  Ties go to the smaller vec_id, and lists are shorter only where
    rows are lacking; a positive with a score below zero has no negatives.

    Rows with a NULL id, label, vector or entry take no part; shorter vectors
    count as filled up with zeros; of repeated rows each counts, but an anchor
    is asked once and never meets rows with its own id; an empty table gives an empty result;
    other columns are ignored.  Anchors and rows meet in blocks of at most about `block_rows` each.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda v: v.isNotNull())
    take = lambda table: table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector").where(usable)
    rows = take(embeddings)
    asked = take(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    asks = asked.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width, blocks, parts = max(size.width or 0, asks.width or 0, 1), max(1, -(-size.n // block_rows)), max(1, -(-asks.n // block_rows))
    spot = lambda number: F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    held = rows.withColumn("block", spot(blocks)).withColumn("part", every(parts)).groupBy("part", "block")
    spread = lambda table: table.withColumn("part", spot(parts)).withColumn("block", every(blocks)).groupBy("part", "block")
    ranked = lambda table, *order: table.withColumn("rank", F.row_number().over(Window.partitionBy(*order[:-2]).orderBy(F.desc(order[-2]), order[-1])))

    own = spread(asked).cogroup(held).applyInPandas(
        lambda a, h: best_of_own_label(a, h, width, positives), "anchor_id long, positive_id long, positive_score long")
    chosen = ranked(own, "anchor_id", "positive_score", "positive_id").where(F.col("rank") <= positives).select(
        "anchor_id", (F.col("rank") - 1).alias("place"), "positive_id", "positive_score")
    scores = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda s: s.positive_score).alias("scores"))
    others = spread(asked.join(scores, "vec_id")).cogroup(held).applyInPandas(
        lambda a, h: best_below_positives(a, h, width, negatives, low, high), "anchor_id long, place int, negative_id long, negative_score long")
    best = ranked(others, "anchor_id", "place", "negative_score", "negative_id").where(F.col("rank") <= negatives)
    return best.join(chosen, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

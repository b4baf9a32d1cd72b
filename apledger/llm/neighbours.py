"""Exact top-k search by inner product as a Voronoi join.

Pivots split the candidates into cells.  For a cell with pivot p and radius r
no member x can score above q.p + |q| r, so a query is sent only to cells that
may still hold one of its k best.  Each task solves one block of a cell for
one block of queries exactly; the best k per query are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
BLOCK_ROWS = 20_000
RESULT = "query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers; short vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def best(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k highest inner products of each query, ties to the smaller id; a query never meets its own id."""
    order = np.argsort(ids, kind="stable")
    data, ids = data[order], ids[order]
    found = []
    for start in range(0, len(queries), max(1, 4_000_000 // max(1, len(ids)))):
        part = slice(start, start + max(1, 4_000_000 // max(1, len(ids))))
        own = query_ids[part]
        score = (queries[part] @ data.T).astype(np.int64)
        usable = own[:, None] != ids[None, :]
        place = np.where(usable, np.arange(len(ids)) - score * len(ids), np.iinfo(np.int64).max)
        top = np.argpartition(place, min(k, len(ids)) - 1, axis=1)[:, :k] if k < len(ids) else np.tile(np.arange(len(ids)), (len(own), 1))
        row = np.repeat(np.arange(len(own)), top.shape[1])
        col = top.ravel()
        good = usable[row, col]
        found.append(pd.DataFrame({"query_id": own[row[good]], "vec_id": ids[col[good]], "score": score[row[good], col[good]]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def nearest_by_product(queries: DataFrame, candidates: DataFrame, k: int = 5, pivots: int = PIVOTS,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates with the highest inner product for every query.

    Both tables have vec_id and vector, an array of whole numbers as long;
    rows with a NULL id or vector take no part.  Ties go to the smaller
    vec_id, a query's own id is no candidate, and a query gets fewer rows
    only if there are fewer candidates.  Shorter vectors count as filled up
    with zeros.  At most `pivots` candidates and one summary row per cell
    pass through the driver.  Cells larger than an even share of the rows are
    split into blocks, as are the queries sent to them.
    """
    spark = candidates.sparkSession
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL"
    queries, candidates = queries.where(usable).select("vec_id", "vector"), candidates.where(usable).select("vec_id", "vector")
    size = candidates.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    asked = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(size.width or 0, asked.width or 0, 1)
    chosen = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    centers, center_ids = _matrix(chosen["vector"], width), chosen["vec_id"].to_numpy()
    shared = spark.sparkContext.broadcast(centers)

    def assign(vectors: pd.Series) -> pd.DataFrame:
        x = _matrix(vectors, width)
        distance = (x**2).sum(axis=1)[:, None] - 2 * x @ shared.value.T + (shared.value**2).sum(axis=1)
        cell = distance.argmin(axis=1)
        return pd.DataFrame({"cell": cell, "away": np.sqrt(np.maximum(distance[np.arange(len(x)), cell], 0))})

    if not size.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    celled = candidates.withColumn("at", F.pandas_udf(assign, "cell int, away double")("vector")).select(
        "vec_id", "vector", "at.cell", "at.away").checkpoint()
    summary = celled.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).orderBy("cell").toPandas()
    share = min(block_rows, -(-size.n // pivots))
    cells, radius = summary["cell"].to_numpy(), summary["radius"].to_numpy()
    blocks = -(-summary["n"].to_numpy() // share)
    bounds = spark.sparkContext.broadcast((cells, radius, center_ids))

    def wanted(ids: pd.Series, vectors: pd.Series) -> pd.Series:
        """Cells that may hold one of the k best: at least as good as the k-th best pivot."""
        cells, radius, center_ids = bounds.value
        q = _matrix(vectors, width)
        product = q @ shared.value.T
        rivals = np.where(ids.to_numpy()[:, None] == center_ids, -np.inf, product)
        least = np.sort(rivals, axis=1)[:, -k] if len(center_ids) >= k else np.full(len(q), -np.inf)
        highest = product[:, cells] + np.linalg.norm(q, axis=1)[:, None] * radius * (1 + 1e-9) + 1e-6
        return pd.Series([cells[row].tolist() for row in highest >= least[:, None]])

    many = F.array(*[F.lit(int(b)) for b in np.bincount(cells, blocks, minlength=cells.max() + 1)])
    parts = max(1, -(-asked.n // block_rows))
    data = celled.select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), F.get(many, "cell")).cast("int").alias("block")
                         ).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    sent = (queries.withColumn("cell", F.explode(F.pandas_udf(wanted, "array<int>")("vec_id", "vector")))
            .withColumn("block", F.explode(F.sequence(F.lit(0), (F.get(many, "cell") - 1).cast("int"))))
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")))

    def solve(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best(_matrix(asking["vector"], width), asking["vec_id"].to_numpy(),
                    _matrix(held["vector"], width), held["vec_id"].to_numpy(), k)

    keys = ["cell", "block", "part"]
    found = sent.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(solve, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

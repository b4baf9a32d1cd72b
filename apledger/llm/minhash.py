"""Near-duplicate documents by MinHash: documents linked when their sets of word shingles overlap enough.

1. Every document gets the minima of many universal hash functions over its
   shingles.  Minima are hashed in bands; similar sets share some band value
   almost surely.
2. Each band value links its members to the smallest of them, which gives a
   star instead of all pairs.  A link must pass a comparison of signatures,
   then one of the full sets.
3. Members of a band value that are still apart after that are compared
   across their groups.  Signatures tell which document may be close to which
   group, and its set is then compared with those of the whole group, so no
   link is lost to the stars and no pairs are listed.
4. Confirmed links are joined into components by alternating large-star and
   small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apledger.llm.repeats import BASE, mixed

SEED = 13
BLOCK_SHINGLES = 1 << 16
BLOCK_ROWS = 1024
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Banding:
    """Bands of hash minima: a pair of similarity s shares no band with chance (1 - s**rows)**bands (5e-9 at 0.8)."""

    bands: int = 48
    rows: int = 5

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def functions(self) -> tuple[np.ndarray, np.ndarray]:
        """Odd factors and offsets of the universal hash functions x -> a x + b over 32 bits."""
        drawn = np.random.default_rng(SEED).integers(0, 1 << 32, (2, self.hashes), dtype=np.uint32)
        return drawn[0] | np.uint32(1), drawn[1]

    def least_agreement(self, similarity: float) -> int:
        """Equal minima that a pair of this similarity has with a chance of all but 3e-7."""
        spread = (self.hashes * similarity * (1 - similarity)) ** 0.5
        return max(0, int(self.hashes * similarity - 5 * spread))


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """Distinct `words`-word shingles of each text as sorted 64-bit hashes (A-Z lower-cased, split at ASCII white space).

    Fewer words are one shingle; a text without words, or NULL, has none.
    """
    found = []
    for text in texts:
        hashed = np.array([xxhash.xxh3_64_intdigest(word) for word in text.lower().split()] if text else [], dtype=np.uint64)
        width = min(words, len(hashed))
        shingles = np.full(len(hashed) - width + 1 if width else 0, width, np.uint64)
        for i in range(width):
            shingles = mixed(shingles * np.uint64(BASE) + hashed[i:i + len(shingles)])
        shingles.sort()
        found.append(shingles[np.append(True, shingles[1:] != shingles[:-1])] if width else shingles)
    return found


def signatures(sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Hash minima of non-empty sets, one row each."""
    factors, offsets = banding.functions()
    found = np.empty((len(sets), banding.hashes), np.uint32)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sets):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + BLOCK_SHINGLES)))
        block, starts = np.concatenate(sets[first:last]).astype(np.uint32), (ends - sizes)[first:last] - (ends - sizes)[first]
        for i, (a, b) in enumerate(zip(factors, offsets)):
            found[first:last, i] = np.minimum.reduceat(block * a + b, starts)
        first = last
    return found


def _marks(batches: Iterator[pa.RecordBatch], words: int, banding: Banding) -> Iterator[pa.RecordBatch]:
    """Set size, set hash, band values and the low byte of every minimum."""
    for batch in batches:
        sets = shingle_sets(batch.column("text").to_pylist(), words)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        minima = np.zeros((len(sets), banding.hashes), np.uint32)
        if (filled := np.flatnonzero(sizes)).size:
            minima[filled] = signatures([sets[i] for i in filled], banding)
        values = np.tile(np.arange(banding.bands, dtype=np.uint64), (len(sets), 1))
        for column in range(banding.rows):
            values = mixed(values * np.uint64(BASE) + minima[:, column::banding.rows])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes),
            pa.array(np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)),
            pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * banding.bands, values.view(np.int64).ravel()),
            pa.array([m.tobytes() for m in minima.astype(np.uint8)])], names=["doc_id", "size", "content", "bands", "signature"])


def _near_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """(node, group): groups with a smaller number that have a member with enough equal minima; rows come sorted by task."""
    def near(rows: pd.DataFrame) -> pa.RecordBatch:
        node, group = rows["node"].to_numpy(), rows["group"].to_numpy()
        mark = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
        asking = rows["asking"].to_numpy()
        held = np.flatnonzero(~asking)
        found = []
        for i in np.flatnonzero(asking):
            other = held[group[held] < group[i]]
            close = np.unique(group[other[(mark[other] == mark[i]).sum(axis=1) >= least]])
            found += [(node[i], g) for g in close.tolist()]
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["node", "group"])

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        rows = batch.to_pandas()
        cuts = [0, *(np.flatnonzero(np.diff(rows["task"].to_numpy())) + 1), len(rows)]
        for start, end in zip(cuts, cuts[1:]):
            part = rows.iloc[start:end]
            if waiting and len(part) and waiting[0]["task"].iloc[0] != part["task"].iloc[0]:
                yield near(pd.concat(waiting))
                waiting = []
            if len(part):
                waiting.append(part)
    if waiting:
        yield near(pd.concat(waiting))


def closest_members(asking: pd.DataFrame, held: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """(a, b): for each set that asks, the most similar of the held ones, if it is similar enough."""
    found = []
    if len(asking) and len(held):
        sizes = held["shingles"].map(len).to_numpy()
        values = np.concatenate(held["shingles"].to_list())
        order = np.argsort(values, kind="stable")
        values, owner = values[order], np.repeat(np.arange(len(held)), sizes)[order]
        for node, own in zip(asking["node"], asking["shingles"]):
            start, end = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
            count = end - start
            places = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            common = np.bincount(owner[places], minlength=len(held))
            union = sizes + len(own) - common
            best = int((common / union).argmax())
            if common[best] >= similarity * union[best] - 1e-9:
                found.append((node, held["node"].iloc[best]))
    return pd.DataFrame({"a": [a for a, _ in found], "b": [b for _, b in found]}, dtype="int64")


def star_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node on an edge (a, b); component is the smallest node reachable.

    A large-star step links the larger neighbours of each node to the
    smallest one around it, a small-star step does so for the smaller ones.
    They alternate until the edges are stars.  A node's neighbours are
    aggregated before they are shuffled, and every round is checkpointed.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        """Edges from larger to smaller nodes, each once."""
        return pairs.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("centre"))

    edges = linked(edges).checkpoint()
    while True:
        both = edges.union(edges.select("b", "a"))
        large = linked(both.where("b > a").join(lowest(both), "a").select("b", "centre"))
        centres = lowest(large)
        now = linked(large.join(centres, "a").where("b != centre").select("b", "centre").union(centres)).checkpoint()
        if now.count() == edges.count() and now.join(edges, ["a", "b"], "left_anti").isEmpty():
            return now.union(now.select("b", "b").distinct()).toDF("node", "component")
        edges = now


def _meeting(asking: DataFrame, held: DataFrame, key: str, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with `row` and `column`: all nodes of a key meet once, in blocks of about `block_rows` from each table."""
    blocks = [t.groupBy(key).agg(F.ceil(F.count("*") / block_rows).alias(n)) for t, n in ((asking, "rows"), (held, "columns"))]
    sizes = blocks[0].join(blocks[1], key)
    spot = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    return (asking.join(sizes, key).withColumn("row", spot("rows")).withColumn("column", every("columns")).drop("rows", "columns"),
            held.join(sizes, key).withColumn("column", spot("columns")).withColumn("row", every("rows")).select(*asking.columns, "row", "column"))


def shingle_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                       similarity: float = 0.8, banding: Banding = Banding(), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(doc_id, size, component_id) for every document.

    `size` counts distinct `words`-word shingles.  Documents are linked when
    the intersection of their sets is at least `similarity` of the union, and
    component_id is the smallest doc_id reachable.  Documents with equal sets
    meet as one node, however many there are.  A NULL or blank text has no
    shingles and is linked with nothing.  A row without an id keeps a NULL
    component_id; rows with the same id count as one document; an empty table
    gives an empty result; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    marked = texts.mapInArrow(lambda b: _marks(b, words, banding), "doc_id long, size long, content long, bands array<long>, "
                              "signature binary").checkpoint()
    nodes = (marked.where("size > 0 AND doc_id IS NOT NULL").groupBy("content")
             .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("signature").alias("signature")).checkpoint())
    marks = nodes.select("node", "signature")
    shared = nodes.select("node", F.explode("bands").alias("band"))
    centres = shared.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("top")).where("centre < top")
    members = shared.join(centres, "band").where("node != centre").select("band", "node", "centre").checkpoint()
    least = banding.least_agreement(similarity)
    equal = F.pandas_udf(lambda x, y: pd.Series([np.count_nonzero(np.frombuffer(p, np.uint8) == np.frombuffer(q, np.uint8))
                                                 for p, q in zip(x, y)], dtype="int64"), "long")
    full = F.pandas_udf(lambda t: pd.Series([x.view(np.int64) for x in shingle_sets(list(t), words)]), "array<long>")

    def sets_of(asked: DataFrame) -> DataFrame:
        """(node, shingles) of the nodes asked for; few of them are sent to the texts, many are joined by a shuffle."""
        asked = asked.distinct().toDF("doc_id").checkpoint()
        if asked.count() <= BROADCAST_ROWS:
            asked = F.broadcast(asked)
        return texts.join(asked, "doc_id").select(F.col("doc_id").alias("node"), full("text").alias("shingles")).where(F.size("shingles") > 0).checkpoint()

    stars = members.select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    stars = (stars.join(marks.toDF("a", "mark_a"), "a").join(marks.toDF("b", "mark_b"), "b")
             .where(equal("mark_a", "mark_b") >= least).select("a", "b").checkpoint())
    sets = sets_of(stars.select(F.explode(F.array("a", "b"))))
    common = F.size(F.array_intersect("set_a", "set_b"))
    links = (stars.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
             .where(common >= similarity * (F.size("set_a") + F.size("set_b") - common) - 1e-9).select("a", "b").checkpoint())

    placed = members.join(star_components(links), "node", "left").select("band", "node", F.coalesce("component", "node").alias("group"))
    apart = placed.groupBy("band").agg(F.min("group").alias("main"), F.max("group").alias("top")).where("main < top")
    rows = placed.join(apart, "band").select("band", "node", "group", (F.col("group") != F.col("main")).alias("asks")).checkpoint()
    tasks = _meeting(rows.where("asks").select("band", "node", "group"), rows.select("band", "node", "group"), "band", block_rows)
    together = tasks[0].withColumn("asking", F.lit(True)).union(tasks[1].withColumn("asking", F.lit(False)))
    near = (together.join(marks, "node").select(F.xxhash64("band", "row", "column").alias("task"), "node", "group", "asking", "signature")
            .repartition("task").sortWithinPartitions("task").mapInArrow(lambda b: _near_groups(b, least), "node long, group long").distinct().checkpoint())
    whole = rows.select("node", "group").distinct().join(near.select("group").distinct(), "group").select("group", "node").checkpoint()
    sets = sets_of(near.select("node").union(whole.select("node")))
    asking, held = (side.join(sets.toDF("node", "shingles"), "node").groupBy("group", "row", "column") for side in _meeting(near.select("group", "node"), whole, "group", block_rows))
    more = asking.cogroup(held).applyInPandas(lambda a, h: closest_members(a, h, similarity), "a long, b long")
    classes = star_components(links.union(more))
    labels = nodes.join(classes, "node", "left").select("content", F.coalesce("component", "node").alias("component_id"))
    joined = marked.join(labels, "content", "left")
    return joined.select("doc_id", "size", F.when(F.col("doc_id").isNotNull(), F.when(F.col("size") > 0, F.col("component_id"))
                                                  .otherwise(F.col("doc_id"))).alias("component_id"))

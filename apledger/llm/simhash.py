"""Near-duplicate documents by SimHash: fingerprints linked within a few differing bits.

Distinct fingerprints are joined with themselves by walking a binary trie:
pairs of trie nodes descend together, add up the bits in which they differ
and are dropped once the error budget is spent.  A pair within `max_bits`
agrees on at least one of `max_bits + 1` bands of the fingerprint, so each
task walks only the subtrees below one band value, with that band rotated to
the top.  Band values shared by very many fingerprints are cut into chunks
and every pair of chunks becomes a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apledger.operators.components import connected_components

BITS = 64
SEED = 42
CHUNK_ROWS = 4096
FRONTIER_PAIRS = 1 << 18


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """64-bit SimHash of `words`-word shingles (A-Z lower-cased, split at ASCII white space), as a signed integer.

    Shingles count as often as they occur.  A text of fewer words is one
    shingle; a text without words, or NULL, has fingerprint 0.
    """
    tokens = text.lower().split() if text else []
    if not tokens:
        return 0
    spans = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document."""
    hashed = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, words) for t in texts], dtype="int64"), "long")
    return documents.select(F.col(id_col).alias("doc_id"), hashed(F.col(text_col).cast("binary")).alias("fingerprint"))


class Forest:
    """Union-find over positions 0..n-1 that keeps only the edges that joined two trees."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self.edges: list[tuple[int, int]] = []

    def find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return int(i)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        fresh = self.root[a] != self.root[b]
        for x, y in zip(a[fresh].tolist(), b[fresh].tolist()):
            rx, ry = self.find(x), self.find(y)
            if rx != ry:
                self.root[max(rx, ry)] = min(rx, ry)
                self.edges.append((x, y))
        while not np.array_equal(flat := self.root[self.root], self.root):
            self.root = flat


def trie_links(keys: np.ndarray, groups: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Spanning edges (positions) of the graph linking keys of one group that differ in at most max_bits bits.

    `keys` are unsigned 64-bit values sorted within consecutive `groups`, so
    a trie node is a range of positions and its children are found by
    counting ones.  Node pairs wait on a stack in blocks of bounded size.
    """
    forest = Forest(len(keys))
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(keys) else np.array([], int)
    ends = np.r_[starts[1:], len(keys)].astype(int)
    many = ends - starts > 1
    first = np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), int)])
    ones = {}
    stack = [(BITS - 1, first)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER_PAIRS:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        if not pairs.shape[1]:
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        if bit < 0 or single.any():
            a, b, spent = pairs[0][single], pairs[2][single], pairs[4][single]
            if bit >= 0:
                low = np.uint64((1 << (bit + 1)) - 1)
                spent = spent + np.bitwise_count((keys[a] ^ keys[b]) & low)
            near = (spent <= max_bits) & (a != b)
            forest.join(a[near], b[near])
            pairs = pairs[:, ~single]
            if bit < 0 or not pairs.shape[1]:
                continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((keys >> np.uint64(bit)) & np.uint64(1)).astype(int)]
        count = ones[bit]
        a0, a1, b0, b1, spent = pairs
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        same = a0 == b0
        other = ~same
        children = np.concatenate([
            np.stack([a0, am, b0, bm, spent]),
            np.stack([am, a1, bm, b1, spent]),
            np.stack([a0, am, bm, b1, spent + 1]),
            np.stack([am, a1, b0, bm, spent + 1])[:, other],
        ], axis=1)
        kept = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        stack.append((bit - 1, children[:, kept]))
    return forest.edges


def _links_of_partition(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    group, key, node = (table[c].to_numpy() for c in ("task", "key", "node"))
    key = key.view(np.uint64)
    order = np.lexsort((key, group))
    group, key, node = group[order], key[order], node[order]
    edges = np.array(trie_links(key, group, max_bits), dtype=int).reshape(-1, 2)
    yield pa.RecordBatch.from_arrays([pa.array(node[edges[:, 0]]), pa.array(node[edges[:, 1]])], names=["a", "b"])


def near_links(nodes: DataFrame, max_bits: int = 3, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Edges (a, b) that connect all nodes whose distinct fingerprints differ in at most max_bits bits.

    Takes (node, fingerprint).  The edges span the same connected groups as
    all linked pairs would, without listing every pair of a dense group.
    """
    bands = max_bits + 1
    width = BITS // bands
    turned = [F.expr(f"shiftleft(fingerprint, {i * width}) | shiftrightunsigned(fingerprint, {BITS - i * width})")
              if i else F.col("fingerprint") for i in range(bands)]
    keyed = nodes.select("node", F.posexplode(F.array(*turned)).alias("band", "key")).withColumn(
        "value", F.shiftrightunsigned("key", BITS - width))
    sizes = keyed.groupBy("band", "value").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    chunked = (keyed.join(sizes, ["band", "value"])
               .withColumn("chunks", F.ceil(F.col("n") / chunk_rows))
               .withColumn("chunk", F.pmod(F.xxhash64("key"), "chunks"))
               .withColumn("other", F.explode(F.expr("sequence(0L, chunks - 1)")))
               .select("node", "key", F.xxhash64("band", "value", F.least("chunk", "other"),
                                                 F.greatest("chunk", "other")).alias("task")))
    return (chunked.repartition("task")
            .mapInArrow(lambda batches: _links_of_partition(batches, max_bits), "a long, b long"))


def simhash_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    component_id is the smallest doc_id reachable over links of at most
    `max_bits` differing bits.  Equal texts share a fingerprint and meet as
    one node, however many there are.  NULL, empty and blank texts have
    fingerprint 0 and are linked like any other; repeated rows stay; an empty
    table gives an empty result; other columns are ignored.
    """
    marked = fingerprints(documents, id_col, text_col, words).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where(F.col("node").isNotNull()).checkpoint()
    roots = connected_components(near_links(nodes, max_bits), "a", "b")
    classes = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")

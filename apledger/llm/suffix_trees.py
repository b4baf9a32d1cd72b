"""Removal of repeated word sequences with prefix-partitioned suffix trees.

Suffixes are split into groups by their first words: a few words where that
gives groups that fit into memory, and more and more, up to a whole window,
where it doesn't.  Each
group is a subtree of the corpus's suffix tree and is built on its own.  Its
internal nodes are the repeats; those deep enough show which windows occur in
more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from apledger.llm.repeats import Reading, Suffixes, repeated_around, repeated_spans, shared_length, texts_of, without_repeats

WINDOW = 13
GRAM = 5
WORD_BYTES = 8


@dataclass
class SuffixTree:
    """Leaves 0 to n-1 are the sorted suffixes; every node has a parent and a depth in words."""

    parent: np.ndarray
    depth: np.ndarray
    leaves: int

    @classmethod
    def build(cls, texts: list[bytes]) -> SuffixTree:
        """Add sorted suffixes from left to right, branching off the rightmost path."""
        parent, depth = [-1] * len(texts), [len(t) // WORD_BYTES for t in texts]
        root = len(texts)
        parent.append(root)
        depth.append(0)
        path = [root]
        for leaf, text in enumerate(texts):
            shared = shared_length(texts[leaf - 1], text) // WORD_BYTES if leaf else 0
            below = None
            while depth[path[-1]] > shared:
                below = path.pop()
            if below is not None and depth[path[-1]] < shared:
                node = len(parent)
                parent.append(path[-1])
                depth.append(shared)
                parent[below] = node
                path.append(node)
            parent[leaf] = path[-1]
            path.append(leaf)
        return cls(np.array(parent), np.array(depth), len(texts))

    def at_depth(self, words: int) -> np.ndarray:
        """For each suffix, the highest node on its path that is at least `words` deep."""
        node = np.arange(self.leaves)
        while (up := self.depth[self.parent[node]] >= words).any():
            node = np.where(up, self.parent[node], node)
        return node


def _compare(batches: Iterator[pa.RecordBatch], reading: Reading) -> Iterator[pa.RecordBatch]:
    groups: dict[int, list[tuple]] = {}
    for batch in batches:
        for run in batch.to_pylist():
            text = b""
            for shared, rest, *where in zip(*(run[n] for n in ("shared", "rest", "left", "doc", "pos", "last"))):
                text = text[:shared] + rest
                groups.setdefault(run["bucket"], []).append((text, *where))
    for suffixes in groups.values():
        suffixes.sort()
        text, left, *where = zip(*suffixes)
        found = Suffixes(list(text), list(left), *(np.array(x, dtype=np.int64) for x in where))
        yield repeated_around(found, SuffixTree.build(found.text).at_depth, reading)


def remove_repeated_sequences(documents: DataFrame, window: int = WINDOW, gram: int = GRAM,
                              id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """(doc_id, text, size, removed, runs, kept) for every document; sizes count words split at ASCII white space.

    Removes each word covered by `window` consecutive words that also stand
    in a document with a smaller id, judged on the input.  Kept words are
    joined by one space.  A NULL or blank text has no words; a document
    without an id is kept whole; rows with the same id count as one document
    and get the same result; other columns are ignored.  `limits` are the
    working sizes of Reading.
    """
    reading = Reading(window, gram, words=True, within=False, **limits)
    return without_repeats(repeated_spans(texts_of(documents, id_col, text_col), reading, _compare), reading)

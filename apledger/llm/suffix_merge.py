"""Removal of repeated byte strings by a distributed merge sort of suffixes.

Executors exchange sorted runs of suffixes in which every suffix is stored
without the prefix it shares with the one before.  A loser tree merges them.
It remembers how much each waiting suffix shares with the last one taken out,
so known prefixes are never compared again, and it gives the shared lengths
of neighbours, from which repeats are read off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from apledger.llm.repeats import Reading, Suffixes, repeated_around, repeated_spans, shared_length, texts_of, without_repeats

WINDOW = 100
GRAM = 32


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge front-coded sorted runs; yields (run, place in the run, text, length shared with the text before)."""
    leaves = 1 << max(0, (len(runs) - 1).bit_length())
    texts: list[bytes | None] = [rest[0] if rest else None for _, rest in runs] + [None] * (leaves - len(runs))
    places, shared = [0] * leaves, [0] * leaves
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser) of two runs; the loser's shared length is then with the winner."""
        x, y = texts[a], texts[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = shared_length(x, y, shared[a])
        if x[n:n + 1] <= y[n:n + 1]:
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    winners = list(range(leaves))
    level = leaves
    while level > 1:
        level //= 2
        pairs = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        losers[level:2 * level] = [loser for _, loser in pairs]
        winners = [winner for winner, _ in pairs]
    best = winners[0]
    while texts[best] is not None:
        text = texts[best]
        yield best, places[best], text, shared[best]
        lengths, rests = runs[best]
        place = places[best] = places[best] + 1
        if place < len(rests):
            shared[best] = lengths[place]
            texts[best] = text[:lengths[place]] + rests[place]
        else:
            texts[best] = None
        node = (leaves + best) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _compare(batches: Iterator[pa.RecordBatch], reading: Reading) -> Iterator[pa.RecordBatch]:
    rows = [r for b in batches for r in b.to_pylist()]
    if not rows:
        return
    which, place, text, shared = zip(*merge_runs([(r["shared"], r["rest"]) for r in rows]))
    taken = lambda name: [rows[r][name][i] for r, i in zip(which, place)]
    found = Suffixes(list(text), taken("left"), *(np.array(taken(n), dtype=np.int64) for n in ("doc", "pos", "last")))
    lengths = np.array(shared)
    yield repeated_around(found, lambda n: np.cumsum(lengths < n), reading)


def remove_repeated_strings(documents: DataFrame, window: int = WINDOW, gram: int = GRAM,
                            id_col: str = "doc_id", text_col: str = "text", carried: str | None = None, **limits: int) -> DataFrame:
    """(doc_id, text, size, removed, runs, kept) for every document, texts as UTF-8 bytes.

    Removes each byte covered by a `window`-byte string that also starts
    earlier: in a document with a smaller id, or before in the same one.
    Strings are judged on the input.  A NULL or empty text has no bytes;
    a document without an id is kept whole; rows with the same id count as
    one document and get the same result; an empty table gives an empty result.
    The column named by `carried` is returned as `carried`; others are
    ignored.  `limits` are the working sizes of Reading.
    """
    reading = Reading(window, gram, words=False, within=True, **limits)
    return without_repeats(repeated_spans(texts_of(documents, id_col, text_col, carried), reading, _compare), reading)

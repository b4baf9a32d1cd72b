"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every word sequence that occurs in an item.  A document's
words are streamed through it; the longest match ending at each word tells
which benchmark windows occur there.  Items are put into automata of bounded
size, so a benchmark of any length is searched block by block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_CHARS = 500_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def normalised(text: str | None) -> str:
    """A-Z in lower case; every character keeps its place."""
    return text.translate(LOWER) if text else ""


class ItemAutomaton:
    """Suffix automaton over words of all items, with the items whose windows end in each state.

    A window is `window` consecutive words of an item; an item of fewer
    words, but not none, is one window.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary: dict[str, int] = {}
        texts = []
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in WORD.findall(normalised(text))]
            if ids:
                texts.append((item, ids))
                last = 0
                for word in ids:
                    last = self._extend(last, word)
        self.shortest = min((min(window, len(ids)) for _, ids in texts), default=0)
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, ids in texts:
            size = min(window, len(ids))
            for end, state, _ in self.walk(ids):
                if end + 1 >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).update([item] if item is not None else [])
        self.pairs = np.unique([a * len(self.vocabulary) + b for _, ids in texts for a, b in zip(ids, ids[1:])]).astype(np.int64)
        self.reports: dict[int, list[tuple[int, set[str]]]] = {}

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the strings of `target` up to one word longer than `at` a state of their own."""
        copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def walk(self, ids: Iterable[int], start: int = 0) -> Iterator[tuple[int, int, int]]:
        """(position, state, longest match ending there) for each word that matches at all."""
        state = matched = 0
        for at, word in enumerate(ids, start):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            following = self.next[state].get(word)
            if following is None:
                state = matched = 0
                continue
            state, matched = following, matched + 1
            yield at, state, matched

    def ending_in(self, state: int) -> list[tuple[int, set[str]]]:
        """(length, items) of every window that is a suffix of the state's strings."""
        found = self.reports.get(state)
        if found is None:
            found, at = [], state
            while at > 0:
                found += self.windows.get(at, {}).items()
                at = self.link[at]
            self.reports[state] = found
        return found

    def search(self, words: list[str]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items those windows come from."""
        hit, items = np.zeros(len(words), dtype=bool), set()
        if not self.shortest:
            return hit, items
        ids = np.fromiter((self.vocabulary.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        for start, end in self._runs(ids):
            for at, state, matched in self.walk(ids[start:end].tolist(), start):
                if matched >= self.shortest:
                    for size, sources in self.ending_in(state):
                        if size <= matched:
                            hit[at - size + 1:at + 1] = True
                            items |= sources
        return hit, items

    def _runs(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Stretches whose neighbouring words all neighbour each other in an item, long enough for a window."""
        if self.shortest < 2:
            return [(0, len(ids))]
        joined = (ids[:-1] >= 0) & (ids[1:] >= 0)
        code = ids[:-1] * len(self.vocabulary) + ids[1:]
        place = np.searchsorted(self.pairs, code).clip(max=len(self.pairs) - 1)
        joined &= self.pairs[place] == code
        return [(first, end + 1) for first, end in _stretches(joined) if end + 1 - first >= self.shortest]


def cut(text: str, hit: np.ndarray) -> str:
    """The text without its hit words and what stands between two neighbouring ones."""
    words, kept, at = [m.span() for m in WORD.finditer(normalised(text))], [], 0
    for first, end in _stretches(hit):
        kept.append(text[at:words[first][0]])
        at = words[end - 1][1]
    return "".join([*kept, text[at:]])


def _stretches(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, end) of each run of true flags."""
    return [tuple(x) for x in np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8))).reshape(-1, 2).tolist()]


def item_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> Iterator[ItemAutomaton]:
    """Automata over all items, each built from about `block_chars` characters (one item at least)."""
    block, size = [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("string"), text_col)
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= block_chars:
            yield ItemAutomaton(block, window)
            block, size = [], 0
    yield ItemAutomaton(block, window)


def _search(automaton: Broadcast, text: Column, spans: Column) -> Column:
    """What a text shares with one block of items, added to the spans found in earlier blocks."""
    def search(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        found = []
        for t, before in zip(texts, known):
            words = WORD.findall(normalised(t))
            hit, items = automaton.value.search(words)
            for first, end in np.asarray(before, dtype=np.int64).reshape(-1, 2).tolist():
                hit[first:end] = True
            found.append((len(words), int(hit.sum()), [x for s in _stretches(hit) for x in s], list(items),
                          cut(t, hit) if hit.any() else None))
        return pd.DataFrame(found, columns=["n_words", "n_hit", "spans", "items", "clean"])

    # Called nondeterministic, so that a later filter on the result doesn't make Spark run it twice.
    found = F.pandas_udf(search, "n_words long, n_hit long, spans array<long>, items array<string>, clean string")
    return found.asNondeterministic()(text, spans)


def decontaminate(documents: DataFrame, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows and columns of `documents` plus what each shares with the benchmark.

    Adds n_words, n_hit (words inside an occurrence of a window), items (ids
    of items with occurring windows, in string order) and clean_text (the
    text without the hit words).  A NULL text has no words and stays NULL; an
    empty benchmark hits nothing; an item without an id hits words but isn't
    listed; columns that already have these names are replaced.  A benchmark
    of several blocks takes one pass over the documents for each, written by
    checkpoint() in between, so that an executor holds one automaton at a time.
    """
    context = documents.sparkSession.sparkContext
    found = documents.withColumns({"_spans": F.array().cast("array<long>"), "_items": F.array().cast("array<string>")})
    for number, automaton in enumerate(item_blocks(benchmark, id_col, text_col, window, block_chars)):
        if number:
            found = found.checkpoint()
        search = _search(context.broadcast(automaton), F.col(text_col), F.col("_spans"))
        found = found.withColumn("_found", search).withColumns({
            "_spans": F.col("_found.spans"), "_items": F.array_union("_items", "_found.items"),
            "_counts": F.struct("_found.n_words", "_found.n_hit"), "_clean": F.col("_found.clean")}).drop("_found")
    return found.withColumns({
        "n_words": F.col("_counts.n_words"), "n_hit": F.col("_counts.n_hit"), "items": F.array_sort("_items"),
        "clean_text": F.coalesce("_clean", F.col(text_col))}).drop("_spans", "_items", "_counts", "_clean")

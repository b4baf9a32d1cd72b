"""Text passages that also start earlier in a corpus: the steps that suffix sorting and suffix trees share.

A text is a row of symbols (bytes or words), and a window is `window`
consecutive symbols.  Sorting the suffixes at every position would move many
times the corpus, so only suffixes at anchors are compared.  An anchor is a
run of `gram` symbols with the lowest hash in some window; hence every window
holds one, and equal windows hold it at the same place.

1. List each document's anchors with a hash of their whole context, all
   symbols that a window around the anchor can reach.
2. Bring equal anchors together.  One whose context also stands earlier is
   repeated as far as windows reach.  One that stands alone has no repeat.
3. Only the others, at the edges of repeated passages, are compared symbol by
   symbol: their suffixes go to the caller's sorter, with the context on the
   left.  An anchor with too many different contexts for one group is first
   split by longer prefixes: it gives way to longer runs of symbols around it,
   each of which stands for a part of its windows, and steps 2 and 3 start
   again with those.  The longest prefix is a whole window.
4. Every document gets the union of its repeated windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPAN, EDGE, CROWDED = 0, 1, 2
ANCHOR = "gram long, context long, doc_id long, pos int, last int"
RUN = "bucket int, shared array<int>, rest array<binary>, left array<binary>, doc array<long>, pos array<int>, last array<int>"
RUN_SCHEMA = pa.schema([("bucket", pa.int32()), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())),
                        ("left", pa.list_(pa.binary())), ("doc", pa.list_(pa.int64())), ("pos", pa.list_(pa.int32())),
                        ("last", pa.list_(pa.int32()))])


@dataclass(frozen=True)
class Reading:
    """How texts are read and what counts as a repeat."""

    window: int
    gram: int
    words: bool
    within: bool
    """Whether an earlier start in the same document counts."""
    crowd: int = 1000
    """Different contexts of one anchor beyond which its group is split by longer prefixes."""
    block: int = 1 << 19
    """Symbols that a task looks at together."""

    @property
    def reach(self) -> int:
        """Symbols to the left of an anchor that a window around it may hold."""
        return self.window - self.gram

    def prefixes(self) -> list[Reading]:
        """Readings with longer and longer anchors, from this one to anchors as long as a window."""
        return [self, *(replace(self, gram=self.window - reach) for reach in dict.fromkeys((isqrt(self.reach + 1) - 1, 0)) if reach < self.reach)]

    def symbols(self, text: bytes) -> np.ndarray:
        """Bytes as they are; words (split at ASCII white space) as 64-bit hashes."""
        if not self.words:
            return np.frombuffer(text, dtype=np.uint8)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), dtype=np.uint64).astype(">u8")


@dataclass
class Suffixes:
    """Suffixes in sorted order: the context to the left (nearest symbol first), and where the anchors are."""

    text: list[bytes]
    left: list[bytes]
    doc: np.ndarray
    pos: np.ndarray
    last: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class RollingHash:
    """Hash of any stretch of a row of symbols, from one running sum."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, symbols: np.ndarray):
        if len(self.powers) <= len(symbols):
            size = len(symbols) + 1
            for name, base in (("powers", BASE), ("inverses", INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(RollingHash, name, np.cumprod(table, dtype=np.uint64))
        values = mixed(symbols.astype(np.uint64) + np.uint64(BASE))
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(symbols)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchors_of(symbols: np.ndarray, lengths: np.ndarray, reading: Reading) -> tuple[np.ndarray, ...]:
    """(document, position, gram hash, context hash) of the anchors in documents laid end to end."""
    width = reading.window - reading.gram + 1
    if len(symbols) < reading.window:
        return tuple(np.zeros(0, t) for t in (int, int, np.uint64, np.uint64))
    rolling = RollingHash(symbols)
    count = len(symbols) - reading.gram + 1
    grams = rolling.of(slice(0, count), slice(reading.gram, None))
    lowest = _lowest(grams, width)
    around = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(~_lowest(~around, width)[:count] == grams)
    doc = np.searchsorted(np.cumsum(lengths), at, side="right")
    usable, gram, context = _surroundings(rolling, at, doc, lengths, reading)
    return doc[usable], (at - (np.cumsum(lengths) - lengths)[doc])[usable], gram, context


def _surroundings(rolling: RollingHash, at: np.ndarray, doc: np.ndarray, lengths: np.ndarray, reading: Reading) -> tuple[np.ndarray, ...]:
    """(index, gram hash, context hash) of the anchors that lie in a window of their document."""
    ends = np.cumsum(lengths)
    begin, end = (ends - lengths)[doc], ends[doc]
    low, high = np.maximum(at - reading.reach, begin), np.minimum(at + reading.window, end)
    usable = np.flatnonzero((at >= begin) & (at + reading.gram <= end) & (high - low >= reading.window))
    at, low, high = at[usable], low[usable], high[usable]
    context = rolling.of(low, high) + mixed((at - low).astype(np.uint64) * np.uint64(512) + (high - at).astype(np.uint64))
    return usable, rolling.of(at, at + reading.gram), context


def _blocks(batches: Iterator[pa.RecordBatch], reading: Reading) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Documents' other columns and symbols, about `block` symbols at a time."""
    rows, texts, size = [], [], 0
    for batch in batches:
        names = [n for n in batch.schema.names if n != "text"]
        for i in range(batch.num_rows):
            texts.append(reading.symbols(batch.column("text")[i].as_py() or b""))
            rows.append([batch.column(n)[i].as_py() for n in names])
            size += len(texts[-1])
            if size >= reading.block:
                yield rows, texts
                rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def _list_anchors(batches: Iterator[pa.RecordBatch], reading: Reading) -> Iterator[pa.RecordBatch]:
    """Anchors of whole documents."""
    for rows, texts in _blocks(batches, reading):
        ids = np.array([r[0] for r in rows], dtype=np.int64)
        which, pos, gram, context = anchors_of(np.concatenate(texts), np.array([len(t) for t in texts]), reading)
        yield from _one_a_context(ids[which], pos, pos, gram, context, reading)


def _longer_anchors(batches: Iterator[pa.RecordBatch], before: Reading, reading: Reading) -> Iterator[pa.RecordBatch]:
    """Longer anchors in place of the flagged ones: each lies in a part of the windows around the shorter one, together in all."""
    shifts = np.minimum(np.arange(0, before.reach + 1, reading.reach + 1), before.reach - reading.reach)
    for rows, texts in _blocks(batches, reading):
        ids, lengths = np.array([r[0] for r in rows], dtype=np.int64), np.array([len(t) for t in texts])
        which = np.repeat(np.arange(len(rows)), [len(r[1]) * len(shifts) for r in rows])
        pos, last = (np.subtract.outer(np.array([f[end] for r in rows for f in r[1]]), shifts).ravel() for end in "ab")
        usable, gram, context = _surroundings(RollingHash(np.concatenate(texts)), pos + (np.cumsum(lengths) - lengths)[which], which,
                                              lengths, reading)
        yield from _one_a_context(ids[which[usable]], pos[usable], last[usable], gram, context, reading)


def _one_a_context(doc: np.ndarray, pos: np.ndarray, last: np.ndarray, gram: np.ndarray, context: np.ndarray,
                   reading: Reading) -> Iterator[pa.RecordBatch]:
    """One anchor for each context in a block; the others are settled here and go on as spans (pos below 0)."""
    if not len(doc):
        return
    order = np.lexsort((pos, doc, context, gram))
    doc, pos, last, gram, context = (x[order] for x in (doc, pos, last, gram, context))
    fresh = np.r_[True, (gram[1:] != gram[:-1]) | (context[1:] != context[:-1])]
    first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    later = (doc > doc[first]) | (reading.within & (doc == doc[first]) & (pos > pos[first]))
    # Overlapping repeats inside one document share their fate: keep them as one chain.
    chained = ~fresh & ~later & np.r_[False, (doc[1:] == doc[:-1]) & (pos[1:] - pos[:-1] <= reading.window)]
    heads = np.flatnonzero(~chained & ~later)
    ends = np.maximum.reduceat(np.where(later, -1, last), heads)
    spans = merged(doc[later], np.maximum(pos[later] - reading.reach, 0), last[later] + reading.window)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([gram[heads].view(np.int64), mixed(spans[0].view(np.uint64)).view(np.int64)])),
        pa.array(np.concatenate([context[heads].view(np.int64), np.zeros(len(spans[0]), np.int64)])),
        pa.array(np.concatenate([doc[heads], spans[0]])),
        pa.array(np.concatenate([pos[heads], -1 - spans[1]]).astype(np.int32)),
        pa.array(np.concatenate([ends, spans[2]]).astype(np.int32))], names=["gram", "context", "doc_id", "pos", "last"])


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of spans per document."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    group = np.r_[0, np.cumsum(doc[1:] != doc[:-1])]
    lift = group * (int(end.max()) + 1)
    furthest = np.maximum.accumulate(end + lift)
    first = np.flatnonzero(np.r_[True, (start + lift)[1:] > furthest[:-1]])
    return doc[first], start[first], np.maximum.reduceat(end, first)


def _classify(batches: Iterator[pa.RecordBatch], reading: Reading) -> Iterator[pa.RecordBatch]:
    """Settle anchors that come sorted by gram, context and place; keeps about `crowd` waiting."""
    before = waiting = crowded = None
    names = ["doc_id", "kind", "a", "b"]

    def told(kind, doc, a, b):
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(np.full(len(doc), kind, np.int8)), pa.array(a.astype(np.int32)),
                                           pa.array(b.astype(np.int32))], names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        gram, context, doc, pos, last = (batch.column(i).to_numpy() for i in range(5))
        ready = pos < 0
        yield told(SPAN, doc[ready], -1 - pos[ready], last[ready])
        gram, context, doc, pos, last = (x[~ready] for x in (gram, context, doc, pos, last))
        if not len(gram):
            continue
        if before is None or (before[0], before[1]) != (gram[0], context[0]):
            before = (gram[0], context[0], doc[0], pos[0])
        fresh = np.r_[False, (gram[1:] != gram[:-1]) | (context[1:] != context[:-1])]
        starts = np.r_[0, np.flatnonzero(fresh)]
        which = np.cumsum(fresh)
        first_doc, first_pos = doc[starts].copy(), pos[starts].copy()
        first_doc[0], first_pos[0] = before[2:]
        later = (doc > first_doc[which]) | (reading.within & (doc == first_doc[which]) & (pos > first_pos[which]))
        before = (gram[-1], context[-1], first_doc[-1], first_pos[-1])
        yield told(SPAN, doc[later], np.maximum(pos[later] - reading.reach, 0), last[later] + reading.window)
        held = [x[~later] for x in (gram, doc, pos, last)]
        if waiting is not None:
            held = [np.concatenate(x) for x in zip(waiting, held)]
        done = held[0] != gram[-1]
        known = held[0] == crowded if crowded is not None else np.zeros(len(done), bool)
        yield told(CROWDED, *(x[known] for x in held[1:]))
        yield from _told_by_size([x[done & ~known] for x in held], reading.crowd, told)
        waiting = [x[~done & ~known] for x in held]
        if len(waiting[0]) > reading.crowd:
            crowded = gram[-1]
            yield told(CROWDED, *waiting[1:])
            waiting = None
    if waiting is not None:
        yield from _told_by_size(waiting, reading.crowd, told)


def _told_by_size(held: list[np.ndarray], crowd: int, told: Callable) -> Iterator[pa.RecordBatch]:
    if len(held[0]):
        starts = np.flatnonzero(np.r_[True, held[0][1:] != held[0][:-1]])
        size = np.repeat(np.diff(np.r_[starts, len(held[0])]), np.diff(np.r_[starts, len(held[0])]))
        for kind, chosen in ((EDGE, (size > 1) & (size <= crowd)), (CROWDED, size > crowd)):
            yield told(kind, *(x[chosen] for x in held[1:]))


def shared_length(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix, known to be at least `start`."""
    end = min(len(a), len(b))
    while start + 16 <= end and a[start:start + 16] == b[start:start + 16]:
        start += 16
    while start < end and a[start] == b[start]:
        start += 1
    return start


def _edge_runs(batches: Iterator[pa.RecordBatch], reading: Reading, buckets: int) -> Iterator[pa.RecordBatch]:
    """Suffixes at edge anchors as sorted, front-coded runs, one for each bucket of grams."""
    for rows, texts in _blocks(batches, reading):
        runs: dict[int, list[tuple]] = {}
        for (doc, flags, *_), symbols in zip(rows, texts):
            size, raw = symbols.itemsize, symbols.tobytes()
            turned = symbols[::-1].tobytes()
            for flag in flags:
                at, n = flag["a"], len(symbols)
                text = raw[size * at:size * (at + reading.window)]
                left = turned[size * (n - at):size * (n - max(at - reading.reach, 0))]
                bucket = xxhash.xxh3_64_intdigest(text[:size * reading.gram]) % buckets
                runs.setdefault(bucket, []).append((text, left, doc, at, flag["b"]))
        columns = []
        for bucket, run in runs.items():
            run.sort()
            shared = [0] + [shared_length(a[0], b[0]) for a, b in zip(run, run[1:])]
            text, left, doc, pos, last = zip(*run)
            columns.append((bucket, shared, [t[s:] for t, s in zip(text, shared)], left, doc, pos, last))
        if columns:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*columns), RUN_SCHEMA)], schema=RUN_SCHEMA)


def repeated_around(found: Suffixes, group_at: Callable[[int], np.ndarray], reading: Reading) -> pa.RecordBatch:
    """Spans of the windows around each anchor that also start earlier.

    `group_at(n)` numbers the suffixes so that those with the same first n
    symbols, and only those, are alike.
    """
    size = 8 if reading.words else 1
    kind = np.dtype(">u8") if reading.words else np.dtype(np.uint8)
    count = len(found.text)
    right = np.array([len(t) // size for t in found.text])
    reach = np.array([len(t) // size for t in found.left])
    left = np.frombuffer(b"".join(t.ljust(size * reading.reach, b"\0") for t in found.left), kind).reshape(count, reading.reach)
    order = np.lexsort((found.pos, found.doc))
    step = np.r_[False, (np.diff(found.doc[order]) != 0) | (reading.within & (np.diff(found.pos[order]) != 0))]
    place = np.empty(count, int)
    place[order] = np.cumsum(step)
    most, least = np.full(count, -1), np.full(count, reading.window)
    behind = np.zeros(count, np.uint64)
    for back in range(reading.reach + 1):
        if back:
            behind = mixed(behind * np.uint64(BASE) + left[:, back - 1].astype(np.uint64) + np.uint64(1))
        usable = np.flatnonzero((reach >= back) & (right >= reading.window - back))
        if len(usable) < 2:
            continue
        key = mixed(behind[usable] + group_at(reading.window - back)[usable].astype(np.uint64) * np.uint64(INVERSE))
        by_key = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(key[by_key]) != 0])
        earliest = np.repeat(np.minimum.reduceat(place[usable][by_key], starts), np.diff(np.r_[starts, len(usable)]))
        later = usable[by_key[place[usable][by_key] > earliest]]
        most[later] = back
        least[later] = np.minimum(least[later], back)
    hit = most >= 0
    return pa.RecordBatch.from_arrays([pa.array(found.doc[hit]), pa.array((found.pos - most)[hit].astype(np.int32)),
                                       pa.array((found.last + reading.window - least)[hit].astype(np.int32))],
                                      names=["doc_id", "start", "end"])


def texts_of(documents: DataFrame, id_col: str, text_col: str, carried: str | None = None) -> DataFrame:
    """(doc_id, text as UTF-8, and the carried column if any).

    An id is not given a second name: equal reads must look equal to Spark to share a shuffle.
    """
    rows = documents.select(id_col, F.col(text_col).cast("binary").alias("text"), *([F.col(carried).alias("carried")] if carried else []))
    return rows if id_col == "doc_id" else rows.withColumnRenamed(id_col, "doc_id")


def repeated_spans(documents: DataFrame, reading: Reading,
                   compare: Callable[[Iterator[pa.RecordBatch], Reading], Iterator[pa.RecordBatch]]) -> DataFrame:
    """(doc_id, text, spans): for every document the places of windows that also start earlier.

    `documents` has doc_id (long), text (binary) and perhaps a column `carried`, which is returned too.  `compare` takes the runs
    of suffixes that share a partition and gives (doc_id, start, end).  Spans
    may overlap.
    """
    others = documents.columns[2:]
    known = documents.where("doc_id IS NOT NULL")
    buckets = 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def settled(anchors: DataFrame, step: Reading) -> DataFrame:
        return (anchors.repartition("gram").sortWithinPartitions("gram", "context", "doc_id", "pos")
                .mapInArrow(partial(_classify, reading=step), "doc_id long, kind byte, a int, b int"))

    # All uses of the texts read them by the same keys and columns, so Spark shuffles them once.
    def flagged(flags: DataFrame) -> DataFrame:
        return known.join(flags.groupBy("doc_id").agg(F.collect_list(F.struct("kind", "a", "b")).alias("flags")), "doc_id", "left")

    def only(texts: DataFrame, kind: int) -> DataFrame:
        return (texts.select("doc_id", F.filter("flags", lambda f: f.kind == kind).alias("flags"), "text", *others)
                .where(F.size("flags") > 0))

    def compared(texts: DataFrame, step: Reading) -> DataFrame:
        return (only(texts, EDGE).mapInArrow(partial(_edge_runs, reading=step, buckets=buckets), RUN)
                .repartition("bucket").mapInArrow(partial(compare, reading=step), "doc_id long, start int, end int"))

    anchors = known.select("doc_id", "text").where("text IS NOT NULL").mapInArrow(partial(_list_anchors, reading=reading), ANCHOR)
    texts = crowded = flagged(settled(anchors, reading).where("doc_id IS NOT NULL"))
    edges = compared(texts, reading)
    for before, step in pairwise(reading.prefixes()):
        finer = settled(only(crowded, CROWDED).mapInArrow(partial(_longer_anchors, before=before, reading=step), ANCHOR), step)
        edges = edges.union(finer.where(F.col("kind") == SPAN).select("doc_id", "a", "b"))
        if step.reach:
            crowded = flagged(finer.where(F.col("kind") != SPAN))
            edges = edges.union(compared(crowded, step))
    more = edges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("more"))
    sure = F.transform(F.filter("flags", lambda f: f.kind == SPAN), lambda f: F.struct(f.a.alias("start"), f.b.alias("end")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    found = texts.join(more, "doc_id", "left").select(
        "doc_id", "text", F.concat(F.coalesce(sure, none), F.coalesce("more", none)).alias("spans"), *others)
    return found.union(documents.where("doc_id IS NULL").select("doc_id", "text", none, *others))


def without_repeats(found: DataFrame, reading: Reading) -> DataFrame:
    """(doc_id, text, size, removed, runs, kept): symbols, removed symbols, their maximal runs, and what is left."""
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end in zip(texts, starts, ends):
            units = (text or b"").split() if reading.words else text or b""
            _, start, end = merged(np.zeros(len(start), int), start.astype(int), end.astype(int))
            start, end = np.maximum(start, 0), np.minimum(end, len(units))
            parts = [units[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(units)])]
            kept = b" ".join(w for p in parts for w in p) if reading.words else b"".join(parts)
            rows.append((len(units), int((end - start).sum()), len(start), kept))
        return pd.DataFrame(rows, columns=["size", "removed", "runs", "kept"])

    # Called nondeterministic, so that a later filter on the result doesn't make Spark run it twice.
    result = F.pandas_udf(cut, "size long, removed long, runs long, kept binary").asNondeterministic()
    return found.withColumn("cut", result("text", F.col("spans.start"), F.col("spans.end"))).select("doc_id", "text", "cut.*", *found.columns[3:])

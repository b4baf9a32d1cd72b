"""Packing tokenised examples into training sequences under several limits at once.

Vector bin packing: an example asks for tokens, one segment and loss-bearing
tokens, and a sequence offers a limited amount of each.  The next example is
the one whose demand has the largest dot product with what is still free.
Where nothing fits whole, an example is cut to fill the sequence.  Every task
packs the rows it reads, so packing moves no data between executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_OF_DOCUMENT = 1
REMEMBERED_CHUNKS = 600_000
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 1024
    loss_tokens: int = 2048


class ChunkEncoder:
    """Token ids (little-endian 32-bit) of chunks between white space; those met last are remembered.

    Fits tokenizers that drop white space, and that join neither text across
    it nor letters with a comma or full stop.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text.  Chunks that aren't known yet go to the tokenizer as one text, which saves a call for each."""
        split = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        unknown = set().union(*split).difference(self.known)
        ending = [c for c in unknown if c[-1:] in (",", ".") and c[:-1].isalpha()]
        parts = unknown.difference(ending).union([c[:-1] for c in ending], [c[-1] for c in ending])
        words = [c for c in parts if c.isascii() and c.isalpha()]
        if self._learn_words(words):
            parts.difference_update(words)
        self._learn(list(parts))
        for chunk in ending:
            self.known[chunk] = self.known[chunk[:-1]] + self.known[chunk[-1]]
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]

    def _learn_words(self, words: list[str]) -> bool:
        """Learn words of plain letters, told apart by the tokens that end a word; False if the tokenizer doesn't mark these.

        The tokenizer needn't keep track of offsets then, which take it a third of its time.
        """
        found = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, dtype="<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) != len(words):
            return False
        ids, at = ids.tobytes(), 0
        for word, end in zip(words, ends):
            self.known[word] = ids[at:end]
            at = end
        return True

    def _learn(self, chunks: list[str]) -> None:
        found = self.tokenizer.encode(" ".join(chunks), add_special_tokens=False)
        starts = np.fromiter((start for start, _ in found.offsets), dtype=np.int64, count=len(found.ids))
        ends = np.cumsum([len(c) + 1 for c in chunks])
        ids = np.array(found.ids, dtype="<u4").tobytes()
        at = 0
        for chunk, end in zip(chunks, (4 * np.searchsorted(starts, ends)).tolist()):
            self.known[chunk] = ids[at:end]
            at = end


@dataclass
class Vocabulary:
    """A tokenizer's file, broadcast to the workers; a worker drops the encoder and its memory with the broadcast."""

    definition: str

    @cached_property
    def encoder(self) -> ChunkEncoder:
        return ChunkEncoder(Tokenizer.from_str(self.definition))


def fill_sequences(tokens: np.ndarray, loss: np.ndarray, limits: Limits, last: bool) -> Iterator[list[tuple[int, int, int]]]:
    """Yield sequences as lists of (example, start, length); `tokens` and `loss` keep what is left over.

    Loss-bearing tokens count as spread evenly over an example.  Unless
    `last`, filling stops when the rest can't fill a sequence.  The last
    examples go into sequences whose length is a power of two, which need no
    padding.
    """
    size = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
    begun = np.zeros(len(tokens), dtype=np.int64)
    share = loss / np.maximum(tokens, 1)
    demand = np.stack([tokens, tokens > 0, tokens * share])
    while (rest := int(tokens.sum())) >= limits.tokens or last and rest:
        room = limits.tokens if rest >= limits.tokens else 1 << (rest.bit_length() - 1)
        free, sequence = np.array([room, limits.segments, limits.loss_tokens], dtype=float), []
        while free[0] >= 1 and free[1] >= 1:
            fits = (tokens > 0) & (demand[0] <= free[0]) & (demand[2] <= free[2])
            # Every example asks for one segment, of which at least one is free.
            chosen = int(((free / size**2) @ demand * fits).argmax())
            if fits[chosen]:
                taken = int(tokens[chosen])
            else:
                most = np.minimum(free[0], np.floor(free[2] / np.maximum(share, 1e-12)))
                part = np.minimum(tokens, most)
                chosen = int(part.argmax())
                taken = int(part[chosen])
                if not taken:
                    break
            sequence.append((chosen, int(begun[chosen]), taken))
            begun[chosen] += taken
            tokens[chosen] -= taken
            demand[:, chosen] = tokens[chosen], tokens[chosen] > 0, tokens[chosen] * share[chosen]
            free -= [taken, 1, taken * share[chosen]]
        yield sequence


def pack_examples(examples: Iterator[list[tuple[int, bytes, float]]], limits: Limits, task: int) -> Iterator[list[tuple]]:
    """Pack batches of (key, ids, share of loss-bearing tokens) into rows of PIECES.

    Less than one sequence of tokens is carried from batch to batch.
    """
    number, carried = task << 33, []
    source = iter(examples)
    while True:
        batch = next(source, None)
        pool = carried + [(key, ids, share, 0) for key, ids, share in batch or []]
        tokens = np.array([len(ids) // 4 - done for _, ids, _, done in pool], dtype=np.int64)
        loss = tokens * np.array([share for _, _, share, _ in pool], dtype=float)
        rows = []
        for sequence in fill_sequences(tokens, loss, limits, last=batch is None):
            offset = 0
            for i, start, length in sequence:
                key, ids, _, done = pool[i]
                start += done
                rows.append((key, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, number, offset))
                offset += length
            number += 1
        yield rows
        if batch is None:
            return
        carried = [(key, ids, share, len(ids) // 4 - int(left)) for (key, ids, share, _), left in zip(pool, tokens) if left]


def pack_documents(documents: DataFrame, tokenizer_path: str, limits: Limits = Limits(), id_col: str = "doc_id",
                   text_col: str = "text", loss_col: str | None = None, batch_rows: int = 1000) -> DataFrame:
    """Tokenise every document, end it with id 1, and place all its ids into sequences.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset within the sequence.  `loss_col` gives the share of an example's
    tokens that bear loss (all, if absent or NULL).  A NULL or empty text is
    a document of one id; repeated rows are packed each for itself; other
    columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(Vocabulary(file.read()))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.value.encoder.encode

        def examples():
            for batch in batches:
                for at in range(0, batch.num_rows, batch_rows):
                    keys, texts, shares = (c.to_pylist() for c in batch.slice(at, batch_rows).columns)
                    yield [(k, ids + end, s) for k, ids, s in zip(keys, encode(texts), shares)]

        for rows in pack_examples(examples(), limits, TaskContext.get().partitionId()):
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    share = F.coalesce(F.col(loss_col).cast("double"), F.lit(1.0)) if loss_col else F.lit(1.0)
    return documents.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"),
                            share.alias("share")).mapInArrow(pack, PIECES)

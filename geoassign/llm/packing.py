"""Packing token streams into fixed windows, in document order.

The stream of a partition is cut into windows of at most ``size`` tokens.  A
dynamic programme picks the cuts among document and sentence ends so that
padding plus penalties for cut documents is least.  The cost of a window that
ends at ``p`` is ``size - p`` plus the least ``cost + position`` among the cuts
up to ``size`` tokens before, which a monotone queue keeps at its head.  Windows
are padded to ``size``; only at the end of a stream, where less than a window is
left, may a window have the length of a smaller power of two instead.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from .tokens import load_tokenizer, word_encoder
from .words import LARGE_SLICE_BYTES, text_slices

SIZE = 2048
SENTENCE_PENALTY = 4    # padding tokens that an uncut document is worth
ANYWHERE_PENALTY = 32   # the same for an uncut sentence
STEP = 32               # distance of possible cuts inside a longer sentence
BLOCK_WINDOWS = 256     # cuts are settled for about so many windows at a time


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, size: int,
                short_from: int) -> list[int]:
    """The cheapest chain of cuts from the first position to the last.

    Positions ascend, and neighbours are at most ``size`` apart.  Windows that
    begin at ``short_from`` or later need no padding at a power of two.
    """
    places, extra = positions.tolist(), penalties.tolist()
    at = {p: i for i, p in enumerate(places)}
    powers = [1 << k for k in range(size.bit_length()) if 1 << k <= size]
    cost, came = [0] * len(places), [0] * len(places)
    queue = deque([0])
    for i in range(1, len(places)):
        here = places[i]
        while here - places[queue[0]] > size:
            queue.popleft()
        best = queue[0]
        least = cost[best] + size - (here - places[best])
        for power in powers if here > short_from else ():
            j = at.get(here - power) if here - power >= short_from else None
            if j is not None and cost[j] < least:
                best, least = j, cost[j]
        cost[i], came[i] = least + extra[i], best
        value = cost[i] + here
        while queue and cost[queue[-1]] + places[queue[-1]] >= value:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = came[i]
    return cuts[::-1]


def candidate_cuts(ids: np.ndarray, document_ends: np.ndarray, is_end: np.ndarray, size: int,
                   closing: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, and their penalties.

    These are document and sentence ends, and steps of ``STEP`` inside longer
    sentences.  If the stream ends here, its last window may also be cut
    anywhere into lengths that need no padding.
    """
    total = len(ids)
    penalty = np.full(total + 1, -1, np.int64)
    penalty[1:][is_end[ids]] = SENTENCE_PENALTY
    penalty[document_ends] = 0
    penalty[[0, total]] = 0
    known = np.flatnonzero(penalty >= 0)
    step = min(STEP, size)
    for k in np.flatnonzero(np.diff(known) > step):
        penalty[known[k] + step:known[k + 1]:step] = ANYWHERE_PENALTY
    if closing:
        tail = penalty[max(0, total - size):total]
        tail[tail < 0] = ANYWHERE_PENALTY
    positions = np.flatnonzero(penalty >= 0)
    return positions, penalty[positions]


@lru_cache(maxsize=4)
def sentence_ends(definition: str) -> np.ndarray:
    """By token id, whether the token ends a sentence; kept per Python worker."""
    vocabulary = load_tokenizer(definition).get_vocab(with_added_tokens=True)
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, number in vocabulary.items():
        if re.fullmatch(r"[.!?]+(</w>)?", token):
            ends[number] = True
    return ends


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = SIZE,
                   id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into windows of at most ``size`` tokens.

    One row per piece of a document in a window: the document's id, ``start``
    (its tokens before the piece), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and, if asked for, the ``ids``.
    A null text counts as empty and still has its end token; rows with repeated
    or null ids are packed like any other.  Texts are encoded whole; a task
    holds the tokens of about one block of windows and of its longest document.
    """
    from pyspark.sql.types import ArrayType

    key = docs.schema[id_col]
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([key, *[StructField(n, LongType()) for n in names],
                         *([StructField("ids", ArrayType(LongType()))] if with_ids else [])])

    def pack(batches):
        encode = word_encoder(tokenizer)
        is_end = sentence_ends(tokenizer)
        stream = _Stream(size, is_end, TaskContext.get().partitionId() << 33, schema, with_ids)
        for batch in batches:
            for part in text_slices(batch, limit=LARGE_SLICE_BYTES):
                ids, counts = encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                stream.add(part.column(id_col), ids, counts + 1)
                if len(stream.ids) > size * BLOCK_WINDOWS:
                    yield from stream.settle(closing=False)
        yield from stream.settle(closing=True)

    return docs.select(id_col, "text").mapInArrow(pack, schema)


class _Stream:
    """The tokens of a task's documents that are not in a window yet."""

    def __init__(self, size, is_end, first_sequence, schema, with_ids):
        self.size, self.is_end, self.sequence = size, is_end, first_sequence
        self.schema, self.with_ids = schema, with_ids
        self.ids = np.zeros(0, "<u4")
        self.keys = None                      # of the documents in the stream
        self.begins = np.zeros(0, np.int64)   # may be negative for the first: it began earlier
        self.lengths = np.zeros(0, np.int64)

    def add(self, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.keys = keys if self.keys is None else pa.concat_arrays([self.keys, keys])
        self.ids = np.concatenate([self.ids, ids])
        self.begins = np.concatenate([self.begins, begins])
        self.lengths = np.concatenate([self.lengths, lengths])

    def settle(self, closing: bool):
        """Cut windows and give their pieces; unless closing, the last few stay open."""
        if not len(self.ids):
            return
        ends = self.begins + self.lengths
        short_from = len(self.ids) - (self.size if closing else 0)
        cuts = choose_cuts(*candidate_cuts(self.ids, ends, self.is_end, self.size, closing),
                           self.size, short_from)
        cuts = np.array(cuts if closing else cuts[:-8], np.int64)
        done = int(cuts[-1])
        # Pieces begin where a document or a window begins.
        starts = np.union1d(np.maximum(self.begins, 0), np.concatenate([[0], cuts[:-1]]))
        starts = starts[starts < done]
        stops = np.append(starts[1:], done)
        owner = np.searchsorted(self.begins, starts, side="right") - 1
        window = np.searchsorted(cuts, starts, side="right")
        window_start = np.concatenate([[0], cuts])[window]
        pieces = [self.ids[a:b] for a, b in zip(starts, stops)]
        columns = [self.keys.take(pa.array(owner)), starts - self.begins[owner], stops - starts,
                   np.array([zlib.crc32(p.tobytes()) for p in pieces], np.int64),
                   self.lengths[owner], self.sequence + window, starts - window_start]
        if self.with_ids:
            columns.append(pa.array([p.astype(np.int64) for p in pieces], pa.list_(pa.int64())))
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c
                                          for c in columns], names=self.schema.names)
        self.sequence += len(cuts)
        left = int(np.searchsorted(ends, done, side="right"))
        self.ids, self.keys = self.ids[done:], self.keys.slice(left)
        self.begins, self.lengths = self.begins[left:] - done, self.lengths[left:]

"""Word arrays of whole text columns, cut with Arrow kernels inside a task.

Texts are handled in slices of a few megabytes, so memory follows the longest
single text and not the size of a batch or partition.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
LARGE_SLICE_BYTES = 8_000_000  # where distinct chunks are worth gathering


def row_slices(batch: pa.RecordBatch, sizes: pa.Array,
               limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row slices whose ``sizes`` sum to ``limit`` at most (one row at least)."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row slices of a batch whose texts hold ``limit`` bytes at most (one row at least)."""
    return row_slices(batch, pc.binary_length(batch.column(column)), limit)


def filled(texts: pa.Array) -> pa.Array:
    """The texts with null as the empty text."""
    return pc.fill_null(texts.cast(pa.large_string()), "")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words of each text.

    A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``.
    """
    lists = pc.ascii_split_whitespace(filled(texts))
    words = pc.list_flatten(lists)
    owner = pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(words), 0)
    counts = np.bincount(owner.filter(full).to_numpy(), minlength=len(texts))
    return words.filter(full), counts.astype(np.int64)


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Exclusive prefix sums: where each run of the given lengths begins."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after the other."""
    shift = np.repeat(starts - starts_of(lengths), lengths)
    return values[shift + np.arange(len(shift))]


class ChunkEncoder:
    """Token ids of many texts, encoding each distinct chunk of text once.

    ``split`` cuts texts into chunks whose encodings only need to be joined;
    ``encode`` gives the ids of each of a list of distinct chunks, as integers or
    as the bytes of 32-bit ones.  Ids of chunks seen
    before are kept.  After ``limit`` chunks a new store begins, and the old one
    stays until that is full too, so that frequent chunks carry over; this
    changes the time taken and not the result.
    """

    def __init__(self, split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]],
                 encode: Callable[[list[str]], Iterable[list[int] | bytes]], limit: int = 800_000):
        self.split, self.encode, self.limit = split, encode, limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts as uint32, number of ids of each text)."""
        chunks, chunk_counts = self.split(texts)
        if not len(chunks):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.limit:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        missing = [c for c in distinct if c not in known]
        known.update((c, older[c]) for c in missing if c in older)
        new = [c for c in missing if c not in older]
        for chunk, ids in zip(new, self.encode(new)):
            known[chunk] = array("I", ids).tobytes()
        runs = [known[c] for c in distinct]
        run_lengths = np.fromiter(map(len, runs), np.int64, len(runs)) // 4
        values = np.frombuffer(b"".join(runs), np.uint32)
        codes = coded.indices.to_numpy()
        lengths = run_lengths[codes]
        ids = gather_runs(values, starts_of(run_lengths)[codes], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        text_ends = np.cumsum(chunk_counts)
        return ids, ends[text_ends] - ends[text_ends - chunk_counts]

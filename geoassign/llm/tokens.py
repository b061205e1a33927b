"""Tokenizer files as fast encoders of whole text columns.

Both encoders give exactly the ids of ``Tokenizer.encode(text,
add_special_tokens=False)``.  They cut texts at blanks where no token and no
rule of the tokenizer can reach across, and hand each distinct piece to the
tokenizers library once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import ChunkEncoder, filled, split_words

# The library's result for a chunk holds much more than its ids, so few are kept at a time.
ENCODED_AT_ONCE = 5_000

# A blank that is not alone between two other characters, or the cut mark itself.
_UNEVEN_BLANKS = r"(^|[\s\p{Z}\x{85}\x1c-\x1f]) | ([\s\p{Z}\x{85}\x1c-\x1f]|$)|\x00"
_SINGLE_BLANK = re.compile(r"(?<=\S)(?= \S)")


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, to be sent to the tasks that use it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str):
    """The library's tokenizer with truncation and padding off, one thread per task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_before_blanks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Chunks that begin at a single blank between two visible characters, and their number per text.

    A byte-level tokenizer joins one blank to the word after it and never
    reaches over it, so chunks can be encoded on their own.
    """
    texts = filled(texts)
    uneven = pc.match_substring_regex(texts, _UNEVEN_BLANKS)
    if not pc.any(uneven).as_py():
        lists = pc.split_pattern(pc.replace_substring(texts, " ", "\x00 "), "\x00")
    else:
        even = pc.if_else(uneven, "", texts)
        cut = pc.split_pattern(pc.replace_substring(even, " ", "\x00 "), "\x00")
        rows = [_SINGLE_BLANK.split(t) if odd else None
                for t, odd in zip(pc.if_else(uneven, texts, "").to_pylist(), uneven.to_pylist())]
        odd_rows = pa.array([r for r in rows if r is not None], cut.type)
        order = np.arange(len(texts))
        is_odd = uneven.to_numpy(zero_copy_only=False)
        order[is_odd] = len(texts) + np.arange(int(is_odd.sum()))
        lists = pa.concat_arrays([cut, odd_rows]).take(pa.array(order))
    return pc.list_flatten(lists), pc.list_value_length(lists).to_numpy().astype(np.int64)


_encoders: dict[tuple[str, str], ChunkEncoder] = {}


def _encoder(definition: str, kind: str) -> ChunkEncoder:
    key = (kind, definition)
    if key not in _encoders:
        tokenizer = load_tokenizer(definition)

        def encode(chunks: list[str]) -> Iterator[list[int]]:
            for start in range(0, len(chunks), ENCODED_AT_ONCE):
                run = chunks[start:start + ENCODED_AT_ONCE]
                for encoding in tokenizer.encode_batch_fast(run, add_special_tokens=False):
                    yield encoding.ids

        _encoders[key] = (ChunkEncoder(split_words, encode, limit=100_000) if kind == "words"
                          else ChunkEncoder(split_before_blanks, encode))
    return _encoders[key]


def word_encoder(definition: str) -> ChunkEncoder:
    """For tokenizers that drop white space and never join two words; kept per Python worker."""
    return _encoder(definition, "words")


def byte_encoder(definition: str) -> ChunkEncoder:
    """For byte-level tokenizers that join a blank to the next word; kept per Python worker."""
    return _encoder(definition, "bytes")

"""Token counts of whole texts under a byte-level BPE vocabulary.

Each slice of texts is cut into pre-tokens, and the distinct ones are held as
one ragged array of symbols.  In every round each pre-token joins its pair of
lowest rank, all at the same time, until no pair is left in the vocabulary; the
symbols that remain are the tokens.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from .bpe import byte_letters
from .tokens import load_tokenizer, split_before_blanks
from .words import LARGE_SLICE_BYTES, text_slices

NO_RANK = np.iinfo(np.int32).max

# Chunks of western letters, digits and marks whose blanks each stand alone before a
# visible character.  On them the pattern below cuts as the tokenizer's own rule does.
_PLAIN = r"^ ?([!-~\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{17f}]+\n)*[!-~\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{17f}]+$"
_WORD = r"^ ?[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{17f}]+$"
_PRE_TOKEN = r"('s|'t|'re|'ve|'m|'ll|'d| ?\pL+| ?\pN+| ?[^\s\pL\pN]+|\s)"


class TokenCounter:
    """Counts the tokens of texts as the vocabulary's own tokenizer gives them."""

    known: dict[str, TokenCounter] = {}

    def __init__(self, definition: str):
        spec = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        vocabulary = spec["model"]["vocab"]
        self.symbol_of_byte = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.symbol_of_byte[byte] = vocabulary[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max(vocabulary.values()) + 1
        self.joined = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        rank_made = np.full(self.size, -1)
        rank_made[self.joined] = np.arange(len(merges))
        parts = np.maximum(rank_made[keys // self.size], rank_made[keys % self.size])
        if (parts >= np.arange(len(merges))).any():
            raise ValueError("a merge comes before one that makes its parts")
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]

    @classmethod
    def of(cls, definition: str) -> TokenCounter:
        """The counter of a tokenizer file, kept per Python worker."""
        if definition not in cls.known:
            cls.known[definition] = cls(definition)
        return cls.known[definition]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of symbol pairs; pairs that never join have ``NO_RANK``."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def surviving_symbols(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of tokens of each pre-token, given their joined bytes and their lengths (over 0)."""
        counts, rows = np.zeros(len(lengths), np.int64), np.arange(len(lengths))
        symbols = self.symbol_of_byte[data]
        ranks = np.full(len(symbols), NO_RANK, np.int32)
        ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        ranks[np.cumsum(lengths) - 1] = NO_RANK
        while len(rows):
            lowest = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            live = lowest != NO_RANK
            if not live.all():
                counts[rows[~live]] = lengths[~live]
                stay = np.repeat(live, lengths)
                symbols, ranks = symbols[stay], ranks[stay]
                rows, lengths, lowest = rows[live], lengths[live], lowest[live]
            at = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            if not len(at):
                break
            if (np.diff(at) == 1).any():
                # Pairs that overlap (a a a): from the left, every other one joins.
                first = np.diff(at, prepend=-2) != 1
                at = at[(at - at[first][np.cumsum(first) - 1]) % 2 == 0]
            symbols[at] = self.joined[ranks[at]]
            ranks[at] = ranks[at + 1]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            owner = np.searchsorted(np.cumsum(lengths), at, side="right")
            lengths = lengths - np.bincount(owner, minlength=len(lengths))
            symbols, ranks = symbols[stay], ranks[stay]
            at -= np.arange(len(at))
            # Only pairs that hold a joined symbol have a new rank; the last symbol of a row has none.
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(lengths) - 1] = True
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[~last[changed]]
            ranks[at[last[at]]] = NO_RANK
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return counts

    def pre_tokens(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Pre-tokens of all chunks, the chunk each belongs to, and added tokens per chunk."""
        plain = pc.match_substring_regex(chunks, _PLAIN)
        for token in self.added:
            plain = pc.and_not(plain, pc.match_substring(chunks, token))
        word = pc.and_(plain, pc.match_substring_regex(chunks, _WORD))
        mixed = pc.and_not(plain, word)
        marked = pc.replace_substring_regex(chunks.filter(mixed), _PRE_TOKEN, "\\1\x00")
        lists = pc.split_pattern(marked, "\x00")
        places = [np.flatnonzero(m.to_numpy(zero_copy_only=False)) for m in (word, mixed, pc.invert(plain))]
        owners = [places[0], places[1][pc.list_parent_indices(lists).to_numpy()]]
        added, found, lengths, odd = np.zeros(len(chunks), np.int64), [], [], places[2]
        for n, chunk in zip(odd, chunks.filter(pc.invert(plain)).to_pylist()):
            texts = self.added_pattern.split(chunk)
            added[n] = len(texts) - 1
            pieces = [t[a:b] for t in texts if t for _, (a, b) in self.cut(t)]
            found += pieces
            lengths.append(len(pieces))
        owners.append(np.repeat(odd, np.array(lengths, np.int64)))
        return (pa.concat_arrays([chunks.filter(word), pc.list_flatten(lists),
                                  pa.array(found, chunks.type)]),
                np.concatenate(owners), added)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null counts as empty."""
        chunks, chunk_counts = split_before_blanks(texts)
        if not len(chunks):
            return np.zeros(len(texts), np.int64)
        coded = chunks.dictionary_encode()
        pieces, owners, tokens = self.pre_tokens(coded.dictionary)
        coded_pieces = pieces.dictionary_encode()
        distinct = coded_pieces.dictionary.cast(pa.large_binary())
        sizes = pc.binary_length(distinct).to_numpy()
        full = np.flatnonzero(sizes)
        counts = np.zeros(len(distinct), np.int64)
        if len(full):
            data = np.frombuffer(b"".join(distinct.to_pylist()), np.uint8)
            counts[full] = self.surviving_symbols(data, sizes[full].astype(np.int64))
        np.add.at(tokens, owners, counts[coded_pieces.indices.to_numpy()])
        ends = np.concatenate([[0], np.cumsum(tokens[coded.indices.to_numpy()])])
        text_ends = np.cumsum(chunk_counts)
        return ends[text_ends] - ends[text_ends - chunk_counts]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of ``docs`` with ``n_tokens``, the number of tokens of the whole ``text``.

    Null and empty texts have none.  Strings of added tokens inside a text count
    as one token each, as the tokenizer itself treats them.  An existing column
    of that name is replaced.
    """
    docs = docs.drop("n_tokens")
    schema = StructType([*docs.schema.fields, StructField("n_tokens", LongType())])

    def count(batches):
        counter = TokenCounter.of(tokenizer)
        for batch in batches:
            for part in text_slices(batch, limit=LARGE_SLICE_BYTES):
                yield part.append_column("n_tokens", pa.array(counter(part.column("text"))))

    return docs.mapInArrow(count, schema)

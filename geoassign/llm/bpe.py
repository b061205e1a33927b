"""Byte-pair encoding by a prefix trie, and decoding.

The last token of an encoded prefix follows from shorter prefixes: it is the
one vocabulary entry that ends the prefix and stands unmerged beside the last
token of what comes before it.  Distinct words form a trie whose nodes hold that
last token, so a prefix that many words share is encoded once.  Short words are
encoded together, long ones one after the other.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from .prefix_encoder import PrefixEncoder
from .tokens import load_tokenizer, split_before_blanks
from .words import ChunkEncoder, gather_runs, row_slices, starts_of, text_slices

SHORT_WORD = 64  # bytes

# A chunk of western letters, digits and marks, and how the tokenizer cuts it.
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u017f"
_PLAIN = re.compile(f" ?[!-~{_LETTERS}]+")
_PLAIN_WORDS = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^ 0-9{_LETTERS}]+")


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes of every token of a byte-level tokenizer file, by id."""
    letters = byte_letters()
    added = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return {n: bytes(letters[c] for c in token)
            for token, n in spec["model"]["vocab"].items() if n not in added} | added


class TrieEncoder:
    """Encodes words of any length with a byte-level vocabulary and its ranked merges."""

    MOST_NODES = 500_000  # then the trie starts afresh; results stay the same

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        added = {t["id"] for t in spec["added_tokens"]}
        self.token_bytes = token_bytes(spec)
        self.by_bytes = {b: n for n, b in self.token_bytes.items() if n not in added}
        self.beginnings = {b[:n] for b in self.by_bytes for n in range(1, len(b) + 1)}
        self.merges = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}  # rank, left and right part by token
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if token in self.made_of:
                raise ValueError("two merges make the same token")
            self.merges[pair] = (rank, token)
            self.made_of[token] = (rank, *pair)
        self.whole: dict[int, bool] = {}
        self.clear()

    def clear(self) -> None:
        self.pairs: dict[int, bool] = {}  # by left token << 32 | right token
        self.children: dict[int, int] = {}  # node by parent << 8 | byte
        self.last = [-1]       # last token of the prefix that ends at the node
        self.before = [-1]     # node where that token begins
        self.reach = [0]       # where the longest end of the prefix starts that begins a token
        self.word, self.path = b"", [0]  # the word encoded last and its nodes

    def merged(self, tokens: list[int]) -> list[int]:
        """Apply the merges to a short token list, best rank first."""
        while len(tokens) > 1:
            ranked = [(self.merges.get(pair, (1 << 60, 0))[0], i)
                      for i, pair in enumerate(zip(tokens, tokens[1:]))]
            rank, i = min(ranked)
            if rank == 1 << 60:
                break
            tokens = tokens[:i] + [self.merges[tokens[i], tokens[i + 1]][1]] + tokens[i + 2:]
        return tokens

    def is_whole(self, token: int) -> bool:
        """Whether the token's bytes are encoded as that token."""
        if token not in self.whole:
            text = self.token_bytes[token]
            self.whole[token] = self.merged(
                [self.by_bytes[text[i:i + 1]] for i in range(len(text))]) == [token]
        return self.whole[token]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether no merge reaches over the border of two tokens while they are made.

        The merges are undone from the last one on.  The symbols at the border
        would join if their merge ranks before those that use them up; of equal
        ranks, the one further left comes first.
        """
        left_used = right_used = 1 << 60
        single = (-1, 0, 0)
        while True:
            rank = self.merges.get((left, right), (1 << 60, 0))[0]
            if rank < left_used and rank <= right_used and rank < 1 << 60:
                return False
            made_left, made_right = self.made_of.get(left, single), self.made_of.get(right, single)
            if made_left[0] > made_right[0]:
                left_used, left = made_left[0], made_left[2]
            elif made_right[0] >= 0:
                right_used, right = made_right[0], made_right[1]
            else:
                return True

    def stands(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow the encoded token ``left``, or begin a word after -1."""
        if left < 0:
            return self.is_whole(right)
        pair = left << 32 | right
        known = self.pairs.get(pair)
        if known is None:
            known = self.pairs[pair] = self.is_whole(right) and self.stays_apart(left, right)
        return known

    def encode(self, word: bytes) -> list[int]:
        children, last, before, reach = self.children, self.last, self.before, self.reach
        # The path of the word before is kept as far as both are the same.
        path, size = self.path, min(len(word), len(self.word))
        differing = int.from_bytes(word[:size]) ^ int.from_bytes(self.word[:size])
        shared = size - (differing.bit_length() + 7) // 8
        del path[shared + 1:]
        self.word, node = word, path[-1]
        for end, byte in enumerate(word[shared:], shared + 1):
            below = children.get(node << 8 | byte)
            if below is None:
                first = reach[node]
                while first < end and word[first:end] not in self.beginnings:
                    first += 1
                for start in range(first, end):
                    token = self.by_bytes.get(word[start:end])
                    if token is not None and self.stands(last[path[start]], token):
                        break
                else:
                    raise ValueError("a byte is missing from the vocabulary")
                below = children[node << 8 | byte] = len(last)
                last.append(token)
                before.append(path[start])
                reach.append(first)
            node = below
            path.append(node)
        tokens = []
        while node:
            tokens.append(last[node])
            node = before[node]
        return tokens[::-1]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Sorted words walk the trie depth first, so each goes on from its neighbour's prefix."""
        if len(self.last) > self.MOST_NODES:
            self.clear()
        encoded = {word: self.encode(word) for word in sorted(set(words))}
        return [encoded[word] for word in words]


class _TextEncoder:
    """Encoder of whole texts, kept per Python worker."""

    known: dict[str, _TextEncoder] = {}

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        tokenizer = load_tokenizer(definition)
        self.added = {t.content: n for n, t in tokenizer.get_added_tokens_decoder().items()}
        added = set(self.added.values())
        self.short = PrefixEncoder({b: n for n, b in token_bytes(spec).items() if n not in added},
                                   [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.added_pattern = re.compile(
            "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = byte_letters()
        self.ids = ChunkEncoder(split_before_blanks, self.encode_chunks, limit=150_000)

    @classmethod
    def of(cls, definition: str) -> _TextEncoder:
        if definition not in cls.known:
            cls.known[definition] = cls(definition)
        return cls.known[definition]

    @cached_property
    def long(self) -> TrieEncoder:
        return TrieEncoder(self.definition)

    def words(self, text: str) -> list[bytes]:
        if _PLAIN.fullmatch(text):
            return [word.encode() for word in _PLAIN_WORDS.findall(text)]
        letters = self.letters
        return [bytes([letters[c] for c in word]) for word, _ in self.cut(text)] if text else []

    def pieces(self, chunk: str) -> list[bytes | int]:
        """Words of a chunk as bytes, and added tokens as their ids."""
        pieces, at = [], 0
        for token in self.added_pattern.finditer(chunk):
            pieces += [*self.words(chunk[at:token.start()]), self.added[token[0]]]
            at = token.end()
        return pieces + self.words(chunk[at:])

    def encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        """The ids of each chunk, as the bytes of 32-bit integers."""
        cut = [self.pieces(chunk) for chunk in chunks]
        distinct = {piece for pieces in cut for piece in pieces}
        encoded = {n: array("I", [n]).tobytes() for n in distinct if isinstance(n, int)}
        words = sorted(distinct - encoded.keys())
        short = [word for word in words if len(word) <= SHORT_WORD]
        ids, counts = self.short.encode(short)
        data, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
        encoded.update((word, data[a:b]) for word, a, b in zip(short, [0, *ends], ends))
        if len(short) < len(words):
            long = [word for word in words if len(word) > SHORT_WORD]
            encoded.update((word, array("I", ids).tobytes())
                           for word, ids in zip(long, self.long.encode_words(long)))
        return (b"".join([encoded[piece] for piece in pieces]) for pieces in cut)


class _ByteTable:
    """The bytes of all tokens side by side, to decode with; kept per Python worker."""

    known: dict[str, _ByteTable] = {}

    def __init__(self, definition: str):
        table = token_bytes(json.loads(definition))
        entries = [table.get(n, b"") for n in range(max(table) + 1)]
        self.lengths = np.array([len(e) for e in entries], np.int64)
        self.bytes = np.frombuffer(b"".join(entries), np.uint8)
        self.starts = starts_of(self.lengths)

    @classmethod
    def of(cls, definition: str) -> _ByteTable:
        if definition not in cls.known:
            cls.known[definition] = cls(definition)
        return cls.known[definition]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of consecutive runs of ids; ids outside the vocabulary give nothing."""
        known = (ids >= 0) & (ids < len(self.lengths))
        ids = np.where(known, ids, 0)
        lengths = np.where(known, self.lengths[ids], 0)
        data = gather_runs(self.bytes, self.starts[ids], lengths).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return [data[a:b].decode("utf-8", errors="replace") for a, b in zip(ends, ends[1:])]


def encode_texts(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """The rows of ``docs`` with ``token_ids``, the encoding of the whole ``text``.

    Null texts count as empty and have no ids.  With ``decoded``, a column of
    that name holds the text that the ids give back; the worker that encodes
    also decodes, so the ids aren't sent to another one.  Existing columns of
    these names are replaced.
    """
    names = ["token_ids", "decoded"] if decoded else ["token_ids"]
    docs = docs.drop(*names)
    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))])
    if decoded:
        schema = schema.add("decoded", StringType())

    def encode(batches):
        encoder = _TextEncoder.of(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = encoder.ids(part.column("text"))
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))
                part = part.append_column("token_ids", lists)
                yield _with_decoded(part, _ByteTable.of(tokenizer)) if decoded else part

    return docs.mapInArrow(encode, schema)


def _with_decoded(rows: pa.RecordBatch, table: _ByteTable) -> pa.RecordBatch:
    lists = rows.column("token_ids")
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    ids = pc.fill_null(pc.list_flatten(lists), -1).to_numpy()
    texts = pa.array(table.decode(ids, counts), pa.string())
    return rows.append_column("decoded", pc.if_else(lists.is_valid(), texts, None))


def decode_ids(rows: DataFrame, tokenizer: str) -> DataFrame:
    """The rows with ``decoded``, the text of their ``token_ids``; null ids give null.

    Byte sequences that are not UTF-8 become replacement characters; ids outside
    the vocabulary are left out.  An existing column of that name is replaced.
    """
    rows = rows.drop("decoded")
    schema = StructType([*rows.schema.fields, StructField("decoded", StringType())])

    def decode(batches):
        table = _ByteTable.of(tokenizer)
        for batch in batches:
            for part in row_slices(batch, pc.list_value_length(batch.column("token_ids"))):
                yield _with_decoded(part, table)

    return rows.mapInArrow(decode, schema)

"""Encoding, token files and packing against the tokenizers library.

Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

import os
import random
import struct
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.types import LongType

from geoassign.llm import bpe, packing, token_counts, token_files
from geoassign.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_text
from geoassign.llm.tokens import load_tokenizer, word_encoder
from geoassign.session import new_folder

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def texts():
    # Made up for the test: odd blanks, control characters, joined scripts, added tokens, long runs.
    draw = random.Random(3)
    marks = [" ", "  ", "\n", " \n ", "\t", " ", "　", "\x00", "\x1c", "‍", "'s", "'LL",
             "é", "é", "日本", "🙂", "👩‍👩", "<|endoftext|>", "<s>", "12345", "Word", "word", "..", "!"]
    made = ["".join(draw.choices(marks, k=draw.randint(1, 40))) for _ in range(300)]
    long = " ".join(draw.choices(["many", "words.", "here", "ünd", "42"], k=30_000))
    return [None, "", " ", "a" * 20_000, "<|endoftext|>" * 5_000, long, *made, *made[:5]]


def rows_and_ids(name):
    tokenizer = load_tokenizer(tokenizer_text(name))
    rows = list(enumerate(texts()))
    return tokenizer, rows, {n: tokenizer.encode(t or "", add_special_tokens=False).ids for n, t in rows}


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_encode_and_decode(spark):
    tokenizer, rows, ids = rows_and_ids(BYTE_TOKENIZER)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, token_ids string")
    definition = tokenizer_text(BYTE_TOKENIZER)
    found = bpe.decode_ids(bpe.encode_texts(docs, definition), definition).collect()
    assert {r.doc_id: r.token_ids for r in found} == ids
    for r in found:
        assert r.decoded == tokenizer.decode(r.token_ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs.where("false"), definition).count() == 0


def test_short_words_are_encoded_together():
    """Made-up words of few letters, where merges overlap, and of any bytes, against the encoder of long words."""
    definition = tokenizer_text(BYTE_TOKENIZER)
    draw = random.Random(5)
    words = {bytes(draw.choices(letters, k=draw.randint(1, 20)))
             for letters in (b"ab", b" ethrn", b"=-", range(256)) for _ in range(500)}
    encoder, words = bpe._TextEncoder.of(definition), sorted(words)
    ids, counts = encoder.short.encode(words)
    ends = counts.cumsum()
    assert [ids[e - n:e].tolist() for e, n in zip(ends, counts)] == encoder.long.encode_words(words)


def test_count_tokens(spark):
    _, rows, ids = rows_and_ids(BYTE_TOKENIZER)
    rows += [(len(rows) + n, t) for n, t in enumerate(["don't", "x\n", "aab aaaa"])]
    tokenizer = load_tokenizer(tokenizer_text(BYTE_TOKENIZER))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_tokens string")
    definition = tokenizer_text(BYTE_TOKENIZER)
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, definition).collect()}
    assert found == {n: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for n, t in rows}
    assert token_counts.count_tokens(docs.where("false"), definition).count() == 0


def test_token_files(spark):
    _, rows, ids = rows_and_ids(BYTE_TOKENIZER)
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    path = new_folder(spark, "tokens")
    token_files.write_token_files(docs, tokenizer_text(BYTE_TOKENIZER), 2, path)

    def checksums(values, cuts):
        return [pa.array([zlib.crc32(values[a:b].astype("<u4").tobytes())
                          for a, b in zip(cuts, cuts[1:])], pa.int64())]

    found = token_files.read_token_files(spark, path, checksums, {"crc": LongType()}).collect()
    want, start = [], 0
    for n, _ in rows:
        want.append((n, start, len(ids[n]) + 1, crc([*ids[n], 2])))
        start += len(ids[n]) + 1
    assert sorted(map(tuple, found)) == want

    path = new_folder(spark, "tokens")
    token_files.write_token_files(docs.where("false"), tokenizer_text(BYTE_TOKENIZER), 2, path)
    assert token_files.read_token_files(spark, path, checksums, {"crc": LongType()}).count() == 0


def test_packing(spark):
    _, rows, ids = rows_and_ids(WORD_TOKENIZER)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = packing.pack_documents(docs, tokenizer_text(WORD_TOKENIZER), 1, with_ids=True).collect()
    of_document, of_sequence = {}, {}
    for r in found:
        assert len(r.ids) == r.length and crc(r.ids) == r.ids_crc32
        of_document.setdefault(r.doc_id, []).append(r)
        of_sequence.setdefault(r.sequence_id, []).append(r)
    assert of_document.keys() == ids.keys()
    for n, pieces in of_document.items():
        joined = []
        for r in sorted(pieces, key=lambda r: r.start):
            assert r.start == len(joined) and r.doc_tokens == len(ids[n]) + 1
            joined += r.ids
        assert joined == [*ids[n], 1]
    padding = 0
    for pieces in of_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding < 0.1 * sum(r.length for r in found)
    assert packing.pack_documents(docs.where("false"), tokenizer_text(WORD_TOKENIZER), 1).count() == 0


def test_rare_words_do_not_pile_up_in_memory():
    encode = word_encoder(tokenizer_text(WORD_TOKENIZER))
    for n in range(4):
        encode(pa.array([" ".join(f"{n}x{i}" for i in range(110_000))]))
    assert len(encode.known) + len(encode.older) < 330_000


def test_texts_without_sentence_marks_leave_little_padding(spark):
    docs = spark.createDataFrame([(n, "word " * 1_100) for n in range(100)], "doc_id long, text string")
    pieces = packing.pack_documents(docs.coalesce(1), tokenizer_text(WORD_TOKENIZER), 1).collect()
    used = sum(r.length for r in pieces)
    assert used == 100 * 1_101
    assert 2048 * len({r.sequence_id for r in pieces}) < 1.05 * used


def test_cuts_are_cheapest():
    """Against all chains of cuts over a few positions."""
    import numpy as np

    draw = random.Random(8)
    for _ in range(200):
        places = [0, *sorted(draw.sample(range(1, 24), 7))]
        if max(b - a for a, b in zip(places, places[1:])) > 8:
            continue
        extra = [0, *draw.choices([0, 1, 3], k=7)]

        def cost(cuts):
            at, total = 0, 0
            for c in cuts:
                size = c - at
                if size > 8:
                    return 1 << 30
                whole = at >= 12 and size & (size - 1) == 0
                total += extra[places.index(c)] + (0 if whole else 8 - size)
                at = c
            return total

        chains = [[p for n, p in enumerate(places[1:-1]) if mask >> n & 1] + places[-1:] for mask in range(64)]
        found = packing.choose_cuts(np.array(places), np.array(extra), 8, 12)
        assert cost(found) == min(map(cost, chains))


def test_sentence_ends_are_worked_out_once():
    definition = tokenizer_text(WORD_TOKENIZER)
    assert packing.sentence_ends(definition) is packing.sentence_ends(definition)
    assert packing.sentence_ends(definition).any()

import random
import re
from collections import Counter

from geoassign.llm.quality_rules import judge_quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\t", "a " * 5000, " ", "x" * 100_000]
    for _ in range(200):
        words = [draw.choice(["a", "b", "é😀", "#x", "$%", " "]) for _ in range(draw.randrange(60))]
        texts.append("".join(w + draw.choice([" ", "\n", "\r\n", "\t", "\x0b"]) for w in words))
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int")
    rows = judge_quality(docs, ["doc_id"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = expected(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_clean_texts_are_kept_and_junk_is_not(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randrange(2, 9)))
    clean = [(n, " ".join(word() for _ in range(120))) for n in range(60)]
    junk = [(100 + n, " ".join(word() + "%%%" for _ in range(20)) + "\n12 34 %% 5\n" * 9)
            for n in range(20)]
    kept = {r.doc_id for r in judge_quality(
        spark.createDataFrame(clean + junk, "doc_id long, text string"), ["doc_id"])
        .where("kept").collect()}
    assert kept == set(range(60))


def test_junk_that_only_the_symbols_rule_catches_is_dropped(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randrange(3, 9)))
    clean = [(n, " ".join(word() for _ in range(120 if n % 9 else 30))) for n in range(200)]
    # Stray symbols between words are made up for the test.
    junk = [(1000 + n, " ".join(word() + " |" * (k % 6 == 0) for k in range(120)))
            for n in range(10)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    rows = judge_quality(frame(clean + junk), ["doc_id"]).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == set(range(200))
    assert judge_quality(frame(clean), ["doc_id"]).where("kept").count() == 200


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(docs, ["doc_id"]).count() == 0

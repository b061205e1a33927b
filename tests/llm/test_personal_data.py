import random
import re
import time

from geoassign.llm.personal_data import find_personal_data, mask_personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + place % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def expected(text):
    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = (("email", EMAIL, lambda v: True),
             ("ip", IP, lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", CARD, lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", PHONE, lambda v: 8 <= len(digits(v)) <= 15))
    return [(k, m.start(), m.end()) for k, p, ok in rules
            for m in p.finditer(text or "") if ok(m.group())]


def test_base_spans_equal_plain_search(spark):
    # Addresses, numbers and names are made up for the test.
    parts = ["a@b.com", "_x@y.org", "@", ".", "..", "1.2.3.4", "300.1.1.1", "001.02.3.255", "5",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (743) 555-3824", "+", "+49", " ",
             "é", "😀", "\n", "-", "x", "9" * 30, "%"]
    draw = random.Random(7)
    texts = [None, "", "a" * 50_000 + " " + "7" * 50_000]
    texts += ["".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        assert [tuple(s) for s in row.base_spans] == expected(row.text), row.text
        assert set(row.base_spans) <= set(row.spans)


def test_context_finds_unseen_identifiers(spark):
    # Numbers are made up for the test.
    rows = [(n, f"please call me at +1 (200) 555-10{n:02d} today") for n in range(20)]
    rows += [(50, "please call me at 555-98-7654 today"), (51, "built in room 555-98-1111 today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[50].spans] == [("phone", 18, 29)]
    assert found[50].base_spans == [] and found[51].spans == []
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[3] == "please call me at [PHONE] today"
    assert masked[50] == "please call me at [PHONE] today"
    assert masked[51] == rows[-1][1]


def test_context_finds_identifiers_where_a_third_is_unseen(spark):
    # Numbers are made up for the test.
    rows = [(n, f"please call me at +1 (200) 555-10{n:02d} today") for n in range(20)]
    rows += [(100 + n, f"please call me at 555-98-76{n:02d} today") for n in range(10)]
    # Most of what follows "order number" has the form of a card but a wrong check digit.
    orders = [f"{4000_0000_0000_0000 + n}" for n in range(100)]
    rows += [(200 + n, f"your order number {v} is ready") for n, v in enumerate(orders)]
    rows += [(400, "your order number 555-97-0000 is ready")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert all(found[100 + n] == [("phone", 18, 29)] for n in range(10))
    assert found[400] == []
    assert sum(found[200 + n] != [] for n in range(100)) == sum(map(luhn, orders))


def test_context_reaches_every_item_of_a_list(spark):
    # Numbers are made up for the test.
    rows = [(n, f"please call me at +1 (200) 555-10{n:02d} today") for n in range(30)]
    lists = ["call me at 555-98-7654 or 555-98-7655", "call me at 12, 555-98-7656 now",
             "call me at +1 (200) 555-1001 or 555-98-7657",
             "call me at " + ", ".join(f"555-97-{n}" for n in range(1000, 1030))]
    docs = spark.createDataFrame(rows + [(100 + n, t) for n, t in enumerate(lists)],
                                 "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[100] == "call me at [PHONE] or [PHONE]"
    assert masked[101] == "call me at 12, [PHONE] now"
    assert masked[102] == "call me at [PHONE] or [PHONE]"
    assert masked[103] == "call me at " + ", ".join(["[PHONE]"] * 30)


def test_discovery_follows_long_chains(spark):
    # Numbers are made up for the test.  Each group of numbers is introduced by the context that
    # the group before it makes trustworthy.
    rows = [f"reach desk a +1 (200) 555-10{n:02d} today" for n in range(20)]
    rows += [f"reach desk {this} 555-9{k}-10{n:02d} ; " * 40 + f"reach desk {following} 555-9{k}-10{n:02d} ."
             for k, (this, following) in enumerate(zip("abcde", "bcdef")) for n in range(5)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in find_personal_data(docs).collect()}
    assert found == {n: 1 if n < 20 else 41 for n in range(len(rows))}


def test_texts_with_very_many_matches(spark):
    # Addresses and numbers are made up for the test.
    texts = ["é😀 " + " ".join(f"a{n}@b.com {n}-{n}55501" for n in range(50_000)), "\ufeffx a@b.com\ufeff"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert time.monotonic() - start < 60
    assert found[0].text == re.sub(r"a\d+@b.com", "[EMAIL]", texts[0])
    assert found[1].text == "\ufeffx [EMAIL]\ufeff"


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, None, "x")] * 2, "doc_id long, text string, spans string")
    assert find_personal_data(docs).count() == 2
    assert find_personal_data(docs.where("false")).count() == 0

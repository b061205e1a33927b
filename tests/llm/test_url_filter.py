import hashlib
import math
import zlib
from collections import Counter

from geoassign.llm.url_filter import CALIBRATION, SMOOTHING, Rule, judge_urls

RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("org", "/fr/", "allow"))


def test_rules_and_language_model(spark):
    # URLs are made up for the test.
    urls = ["HTTP://A.Example.NET/en/x?y#z", "http://example.net/EN/x", "http://example.net",
            "http://q.org/fr/", None, "", "no scheme/", "a://b.org/x\ny#://c.net/"]
    urls += [f"http://garden{n}.org/fr/flowers/rose" for n in range(30)]
    urls += [f"http://casino{n}.net/win/jackpot" for n in range(30)]
    urls += ["http://garden.com/flowers/rose", "http://casino.com/win/jackpot"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert len(rows) == len(urls)
    assert [rows[n].rule for n in range(8)] == \
        ["example.net/en/", "net/", None, "org/fr/", None, None, None, None]
    assert (rows[0].host, rows[0].path) == ("a.example.net", "/en/x")
    assert (rows[2].host, rows[2].path) == ("example.net", "")
    assert (rows[4].host, rows[6].path) == ("", "")
    assert (rows[7].host, rows[7].path) == ("b.org", "/x\ny")
    assert rows[len(urls) - 2].verdict == "allow" and rows[len(urls) - 1].verdict == "block"
    assert judge_urls(pages.where("false"), RULES).count() == 0


def test_query_strings_and_long_urls(spark):
    # URLs are made up for the test.
    urls = [f"http://a{n}.org/fr/x?garden=rose" for n in range(60)]
    urls += [f"http://a{n}.net/fr/x?casino=jackpot" for n in range(60)]
    urls += ["http://q.com/a?garden=rose", "http://q.com/a?casino=jackpot", "http://q.com/" + "aé😀b" * 50_000]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    rows = judge_urls(pages, RULES).collect()
    assert sorted(r.page_id for r in rows) == sorted([*range(len(urls)), 0])
    verdicts = {r.page_id: r.verdict for r in rows}
    assert (verdicts[120], verdicts[121]) == ("allow", "block")


def test_scores_equal_plain_models(spark):
    """Against both models counted in plain Python."""
    # URLs are made up for the test.
    urls = [f"http://{w}{n}.{end}/fr/{w}?{n}" for n, w in enumerate(["rose", "dice", "oak", "win"] * 6)
            for end in ("org", "net", "com")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    counts = {"org": Counter(), "net": Counter()}
    texts = [url[7:] for url in urls]

    def runs(text):
        return [("\x02" * 4 + text)[n:n + 5] for n in range(len(text))]

    for text in texts:
        key = hashlib.sha256(text.encode()).hexdigest()
        kind = text.split("/")[0][-3:]
        if kind in counts and zlib.crc32(key.encode()) % CALIBRATION:
            for run in runs(text):
                counts[kind].update((size, run[5 - size:]) for size in range(1, 6))
                counts[kind].update((size, run[5 - size:4], "any") for size in range(1, 6))

    def chance(kind, run):
        value = 1 / 256
        for size in range(1, 6):
            value = (counts[kind][size, run[5 - size:]] + SMOOTHING * value) / (
                counts[kind][size, run[5 - size:4], "any"] + SMOOTHING)
        return value

    for r in judge_urls(pages, RULES).collect():
        gains = [math.log(chance("org", x) / chance("net", x)) for x in runs(texts[r.page_id])]
        assert math.isclose(r.score, sum(gains) / len(gains), abs_tol=1e-9)

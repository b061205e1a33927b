import gzip
import hashlib

from geoassign.llm.web_archive import parse_records, read_archives, write_archives
from geoassign.session import new_folder


def test_round_trip(spark):
    # Pages are made up for the test.
    long = "ä\r\n0\r\n\r\n" * 20_000
    html = {1: None, 2: "", 3: "short", 4: "short", 5: "x" * 1000, 6: "x" * 1000, 7: long, 8: long,
            9: "x" * 999, 10: "x" * 999, 11: "WARC/1.1\r\n\r\n"}
    rows = [(n, f"http://a.b/{n}%20x\nä?q=%C3%A4\u3000", h, "z") for n, h in html.items()] + [(2, None, "", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    path = new_folder(spark, "archive")
    files = write_archives(pages, path)
    kinds, targets = {}, []
    for row in files.collect():
        with gzip.open(f"{path.removeprefix('file:')}/{row.file}") as file:
            for fields, _ in parse_records(file):
                assert fields["warc-record-id"] not in kinds
                kinds[fields["warc-record-id"]] = fields["warc-type"]
                targets += [fields["warc-refers-to"]] if "warc-refers-to" in fields else []
    assert [kinds[t] for t in targets] == ["response"] * 2
    found = read_archives(files, path).collect()
    assert sorted(r.page_id for r in found) == sorted([*html, 2])
    for r in found:
        payload = (html[r.page_id] or "").encode()
        assert r.url in (f"http://a.b/{r.page_id}%20x%0Aä?q=%C3%A4\u3000", None)
        other = {5: 6, 7: 8}.get(r.page_id)
        assert r.refers_to == other and r.record_type == ("revisit" if other else "response")
        assert r.payload_bytes == len(payload) and r.digest == hashlib.sha1(payload).hexdigest()
        assert r.payload == (None if other else payload)
    path = new_folder(spark, "archive")
    assert read_archives(write_archives(pages.where("false"), path), path).count() == 0

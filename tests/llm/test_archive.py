import hashlib

import pytest

from learnlens.llm.archive import classify_records, read_archive, resolve_revisits, write_archive

LONG = "é" * 600
# Made-up pages; one quotes a WARC record, one ends in line breaks.
PAGES = [
    (1, "http://a/1", LONG), (2, "http://a/2", LONG), (3, "http://b/3\r\nX-Page-ID: 9", LONG), (4, None, "short"), (5, "http://a/5", "short"),
    (6, "http://a/6", None), (7, "http://a/7", ""), (8, "http://a/8", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40 + "\r\n\r\n"),
    (None, "http://a/9", LONG), (10, "http://a/10", "y" * 1000), (10, "http://a/10", "y" * 1000), (11, "http://a/11", "\r\n" * 700),
]


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "z") for p in PAGES], "page_id long, url string, html string, digest string")
    archive = write_archive(pages, str(tmp_path / "warc"))
    records = read_archive(spark, str(tmp_path / "warc"), archive)
    payloads = {r.page_id: r.payload for r in records.collect()}
    assert payloads[3] == LONG and payloads[8] == PAGES[7][2] and payloads[11] == "\r\n" * 700 and payloads[1] is None
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in resolve_revisits(records).collect()), key=str)
    want = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        revisit = html == LONG and page != 3
        want.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    assert got == sorted(want, key=str)


def test_only_one_of_many_copies_is_stored(spark):
    pages = spark.range(300).selectExpr("id as page_id", "'u' as url", "repeat('a', 2000) as html")
    kinds = {r.record_type: r["count"] for r in classify_records(pages).groupBy("record_type").count().collect()}
    assert kinds == {"response": 1, "revisit": 299}


def test_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archive = write_archive(pages, str(tmp_path / "warc"))
    assert read_archive(spark, str(tmp_path / "warc"), archive).count() == 0


def test_broken_record_raises(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "abc")], "page_id long, url string, html string")
    archive = write_archive(pages, str(tmp_path / "warc"))
    text = "\r\n\r\n".join(r.value for r in spark.read.option("lineSep", "\r\n\r\n").text(str(tmp_path / "warc")).collect())
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "part").write_bytes((text[:-1] + "\r\n\r\n").encode())
    with pytest.raises(Exception, match="broken record"):
        read_archive(spark, str(tmp_path / "cut"), archive).collect()

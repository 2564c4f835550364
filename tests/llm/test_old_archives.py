"""Archives as old crawlers and other tools wrote them; all records are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from trackspark.llm import web_archives

ABOUT = b"1 0 Archive\nURL IP-address Archive-date Content-type Archive-length\n"


def number():
    return F.nullif(F.regexp_extract("http_head", r"X-Page: (\d+)", 1), F.lit("")).cast("long")


def arc(*records):
    out = b"filedesc://x.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(ABOUT) + ABOUT + b"\n"
    for url, block in records:
        out += b"%s 192.0.2.1 20200101000000 text/html %d\n" % (url, len(block)) + block + b"\n"
    return out


def page(page_id, payload, end):
    return b"http://a.example/%d" % page_id, end.join([b"HTTP/1.0 200 OK", b"X-Page: %d" % page_id, b"", payload])


@pytest.mark.parametrize("end", [b"\n", b"\r\n"], ids=["line feeds", "both"])
def test_heads_end_at_either_kind_of_blank_line(spark, tmp_path, end):
    (tmp_path / "arc").mkdir()
    pages = {1: b"one\n\ntwo", 2: b"other", 3: b"other", 4: b""}
    rows = [page(page_id, payload, end) for page_id, payload in pages.items()]
    (tmp_path / "arc/1.arc").write_bytes(arc(*rows, rows[1], rows[2], (b"dns:a.example", b"20200101000000\na.example 60 IN A 192.0.2.1\n")))
    web_archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), number())
    records = web_archives.read_warc(spark, str(tmp_path / "warc"))
    found = sorted(map(tuple, web_archives.resolved_records(records, number()).where("key is not null").select("key", "payload_bytes", "record_type", "refers_to").collect()), key=str)
    assert found == [(1, 8, "response", None), (2, 5, "revisit", 3), (2, 5, "revisit", 3), (3, 5, "response", None), (3, 5, "response", None), (4, 0, "response", None)]
    assert [r.record_type for r in records.where("target_uri like 'dns:%'").collect()] == ["resource"]


def test_records_without_digest_or_address():
    about = b"software: made up\r\n"
    head = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: %d\r\n\r\n" % len(about)
    (record,) = web_archives.warc_records(head + about + b"\r\n\r\n")
    assert record[:3] == ("urn:uuid:1", "warcinfo", None) and record[6] == about and record[8] == web_archives.payload_digest(about)

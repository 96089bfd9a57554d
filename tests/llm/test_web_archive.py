import io
import zipfile

import pyarrow as pa

from channelstream.llm import web_archive as wa
from channelstream.session import work_dir


def archived(spark, rows, **options):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest")
    archives = wa.write_archives(wa.plan_records(df), work_dir(spark, "test-archives"), **options)
    return {r.page_id: r for r in wa.read_archives(archives).collect()}


def test_round_trip_with_revisits(spark):
    long = "<p>é\r\n\r\n</p>" * 50_000
    rows = [
        (1, "http://a/ä b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c/%20", None), (4, "http://d", ""),
        (5, "http://e", long), (6, "http://f\r\nX: y", "only"),
    ]
    got = archived(spark, rows, archive_bytes=200)
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        r, payload = got[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), wa.base32_sha1(payload))
        assert r.payload == (payload if r.record_type == "response" else None)
    assert {k: r.refers_to for k, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 6: None}
    assert {k for k, r in got.items() if r.record_type == "revisit"} == {1, 3}
    assert (got[1].url, got[2].url) == ("http://a/ä b", None)


def test_pages_without_an_id(spark, tmp_path):
    pages = [(None, "u", "<p>x</p>"), (7, "u", "<p>x</p>"), (None, "u", "alone"), (None, "u", "alone")]
    records = wa.plan_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = wa.read_archives(wa.write_archives(records, str(tmp_path))).collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in rows), key=str) == [
        (7, "response", None), (None, "response", None), (None, "response", None), (None, "revisit", 7)]


def test_empty_table(spark):
    assert archived(spark, []) == {}


def test_directory_in_zip64_form():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for i in range(66_000):  # more members than a plain directory can count
            z.writestr(f"m{i}", b"")
        z.writestr("last", b"stored bytes")
        z.comment = b"a comment"
    data = out.getvalue()
    archive = wa.PackagedArchive(pa.BufferReader(data))
    begin, size = archive.range("last")
    assert data[begin : begin + size] == b"stored bytes"


def test_wide_fields_of_a_large_member():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("wide", "w", force_zip64=True) as member:
            member.write(b"abc")
    data = out.getvalue()
    begin, size = wa.PackagedArchive(pa.BufferReader(data)).range("wide")
    assert data[begin : begin + size] == b"abc"

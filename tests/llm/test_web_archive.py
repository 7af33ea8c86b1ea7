import base64
import gzip
import hashlib
import uuid

import pytest

from tallyspark.llm import web_archive
from tallyspark.session import scratch_path

# Pages made up for the test: copies, an empty and a null page, odd characters, a header in a URL.
PAGES = [
    (1, "http://a.example/", "<p>one</p>", "x"), (2, "http://b.example/", "<p>one</p>", "x"), (7, None, "<p>one</p>", None),
    (3, "http://c.example/\r\nWARC-Type: revisit", "<p>zwei ü \U0001F600</p>\r\n\r\nend", "y"), (4, "", None, "y"), (5, "http://e.example/", "", "z"),
    (6, "http://f.example/", "long " * 50_000, "z"),
]


@pytest.fixture
def archive(spark):
    return scratch_path(spark, f"archive-{uuid.uuid4().hex}")


def pages_of(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def read(spark, archive):
    return {int(r["record_id"]): r for r in web_archive.read_archive(spark, archive).collect()}


def test_every_record_comes_back_with_its_payload(spark, archive):
    web_archive.archive_pages(pages_of(spark, PAGES), archive)
    found = read(spark, archive)
    assert set(found) == {p[0] for p in PAGES}
    for page_id, _, html, _ in PAGES:
        payload, record = (html or "").encode(), found[page_id]
        assert bytes(record["payload"]) == payload and record["n_bytes"] == len(payload)
        assert record["sha1"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert f"sha1:{record['sha1']}\r\n" in record["header"]
    kinds = {k: (r["record_type"], r["refers_to"]) for k, r in found.items()}
    assert kinds == {1: ("revisit", "7"), 2: ("revisit", "7"), 7: ("response", None), 3: ("response", None),
                     4: ("revisit", "5"), 5: ("response", None), 6: ("response", None)}


def test_payloads_are_stored_once_over_several_calls(spark, archive):
    web_archive.archive_pages(pages_of(spark, PAGES), archive)
    web_archive.archive_pages(pages_of(spark, [(10, "http://new.example/", "<p>one</p>", ""), (11, "http://new.example/", "new", "")]), archive)
    assert spark.read.parquet(f"{archive}/payloads").count() == 5
    assert bytes(read(spark, archive)[10]["payload"]) == b"<p>one</p>"


def test_short_payloads_are_not_revisited(spark, archive):
    web_archive.archive_pages(pages_of(spark, PAGES), archive, revisit_from=1)
    assert {k for k, r in read(spark, archive).items() if r["record_type"] == "revisit"} == {1, 2}


def test_a_damaged_payload_fails(spark, archive):
    web_archive.archive_pages(pages_of(spark, PAGES[:1]), archive)
    # Deliberately corrupted for the test: a payload under the digest of another.
    spark.createDataFrame([("0" * 64, bytearray(b"other"))], "digest string, payload binary").write.mode("append").parquet(f"{archive}/payloads")
    spark.createDataFrame([("0" * 64, "WARC/1.1\r\n")], "digest string, header string").write.mode("append").parquet(f"{archive}/records")
    with pytest.raises(Exception, match="damaged payload"):
        read(spark, archive)


def test_empty_table(spark, archive):
    web_archive.archive_pages(pages_of(spark, []), archive)
    assert read(spark, archive) == {}


def test_warc_files_have_each_record_with_its_length(spark, archive, tmp_path):
    web_archive.archive_pages(pages_of(spark, PAGES), archive)
    web_archive.write_warc_files(web_archive.read_archive(spark, archive), str(tmp_path / "warc"))
    seen = {}
    for path in (tmp_path / "warc").glob("*.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            header, rest = data.split(b"\r\n\r\n", 1)
            fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            seen[fields[b"WARC-Record-ID"].decode()] = rest[:size].split(b"\r\n\r\n", 1)[1]
            assert rest[size:size + 4] == b"\r\n\r\n"
            data = rest[size + 4:]
    assert len(seen) == len(PAGES) and seen["<urn:page:1>"] == b"" and seen["<urn:page:3>"] == PAGES[3][2].encode()

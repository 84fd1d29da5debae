import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fibershift.llm.warc import WarcArchive, split_records, warc_field
from fibershift.session import create_small_df
from tests.support import rows

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string"
LONG_HTML = "<p>é\r\n\r\nWARC/1.1\r\nPage-ID: 99\r\n" + "x" * 68


def record(warc_type, content_type, block):
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nContent-Type: {content_type}\r\ncontent-length:{len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    assert len(LONG_HTML.encode()) == 100
    pages = [
        (3, "http://a/ b\r\nPage-ID: 7", LONG_HTML),
        (2, None, LONG_HTML),
        (2, None, LONG_HTML),
        (None, "http://c", LONG_HTML),
    ]
    pages += [
        (4, "http://d", LONG_HTML[:-1]),
        (5, "http://e", LONG_HTML[:-1]),
        (6, "http://f", None),
        (7, "", "y" * 3_000_000),
    ]
    archive = WarcArchive(spark, str(tmp_path / "first")).add_pages(
        create_small_df(spark, [(*p, "own") for p in pages], PAGES_SCHEMA)
    )

    records_df = archive.records()
    fields = (
        warc_field("record", name)
        for name in ("Page-ID", "WARC-Type", "Refers-To-Page-ID")
    )
    assert rows(records_df.select(*fields, "payload")) == [
        (None, "revisit", "2", LONG_HTML.encode()),
        *[("2", "response", None, LONG_HTML.encode())] * 2,
        ("3", "revisit", "2", LONG_HTML.encode()),
        *(
            (str(page_id), "response", None, (html or "").encode())
            for page_id, _, html in pages[4:]
        ),
    ]
    record_ids, referenced_ids = (
        set(rows(records_df.select(warc_field("head", f"WARC-{n}"))))
        for n in ("Record-ID", "Refers-To")
    )
    assert len(record_ids) == 7 and len(referenced_ids & record_ids) == 1
    assert archive.payloads.read().count() == 4

    archive.export(str(tmp_path / "files"))
    reimported_df = (
        WarcArchive(spark, str(tmp_path / "second"))
        .add_files(str(tmp_path / "files"))
        .records()
    )
    assert rows(reimported_df.select("record", "payload", "digest")) == rows(
        records_df.select("record", "payload", "digest")
    )


def test_external_files_round_trip_exactly_with_deduplicated_payloads(spark, tmp_path):
    image = bytes(range(256))
    original_records = [
        record("warcinfo", "application/warc-fields", b"software: test\r\n"),
        record(
            "response",
            "application/http; msgtype=response",
            b"HTTP/1.0 200 OK\r\nX-Odd: \xff\r\n\r\n" + image,
        ),
        record("resource", "image/png", image),
        record("request", "application/http", b"GET / HTTP/1.0"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(original_records))
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, original_records))
    )
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    archive.add_files(str(tmp_path / "plain.warc")).add_files(
        str(tmp_path / "zipped.warc.gz")
    )

    assert [
        row[2] for row in rows(archive.records().select("source", "position", "record"))
    ] == original_records * 2
    stored_payloads = rows(archive.payloads.read())
    assert (
        len(stored_payloads) == 3
        and (hashlib.sha256(image).hexdigest(), image) in stored_payloads
    )
    archive.export(str(tmp_path / "files"), compression="none")
    exported_bytes = b"".join(
        path.read_bytes() for path in (tmp_path / "files").glob("part-*")
    )
    assert sorted(
        header + payload + b"\r\n\r\n"
        for header, payload in split_records(exported_bytes)
    ) == sorted(original_records * 2)


def test_detects_corrupt_payload(spark, out):
    archive = WarcArchive(spark, str(out)).add_pages(
        create_small_df(spark, [(1, "http://a", "intact", None)], PAGES_SCHEMA)
    )
    # Simulate corruption by writing a second file with the same digest but a different payload.
    corrupt_table = pa.table(
        {"digest": [hashlib.sha256(b"intact").hexdigest()], "payload": [b"forged"]}
    )
    pq.write_table(corrupt_table, next((out / "payloads").iterdir()) / "forged.parquet")
    with pytest.raises(Exception, match="damaged or missing"):
        archive.records().collect()


@pytest.mark.parametrize(
    "content",
    [b"<html>", record("resource", "text/plain", b"whole")[:-6], b"WARC/1.1\r\n\r\n"],
)
def test_rejects_malformed_files(content):
    with pytest.raises(ValueError, match="WARC"):
        list(split_records(content))

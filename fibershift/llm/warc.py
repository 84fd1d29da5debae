"""A content-addressed web archive.

Each WARC record is split into a *head* (the raw WARC header and any HTTP header) and a payload. Heads are stored
unchanged, and payloads are deduplicated by SHA-256 digest. Reading joins the two tables to reconstruct the original
records and verifies each payload against its digest.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    isnull,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sha2,
    struct,
    substring_index,
    when,
)

from fibershift.functions.clock import as_utc
from fibershift.llm.frames import BATCH_BYTES, configure_workers, store, sanitize_text
from fibershift.operators.skew import join_salted, disable_broadcast
from fibershift.storage import BatchTable, resolve_output_folder

CRLF = "\r\n"
RECORD_END = b"\r\n\r\n"
# The WARC 1.1 profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# ``source`` and ``position`` locate a record. ``inline`` is false if the record only references its payload.
HEAD_SCHEMA = (
    "source string, position bigint, head binary, digest string, inline boolean"
)
PAYLOAD_SCHEMA = "digest string, payload binary"


def warc_field(record: Column | str, name: str) -> Column:
    """Extract a WARC header field from a record or head, or null if the field is absent."""
    header = substring_index(
        (col(record) if isinstance(record, str) else record).cast("string"), CRLF * 2, 1
    )
    return get(regexp_extract_all(header, lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)")), 0)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block with its trailing blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws(CRLF, lit(first_line), *lines, lit(CRLF))


def _record_id(page_col: str) -> Column:
    """Derive a deterministic version 8 UUID from the capture, so that task retries write identical records."""
    hex_digest = sha2(
        concat_ws(" ", f"{page_col}.id", f"{page_col}.uri", "digest", "date"), 256
    )
    return regexp_replace(
        hex_digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _build_page_heads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build record heads from rows of (page: (null-key flag, id, uri), date, digest, bytes)."""
    first_pages = (
        pages.filter(col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("first"))
    )
    is_revisit = col("first.id").isNotNull() & ~col("first.id").eqNullSafe(
        col("page.id")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("bytes")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("page.uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.uri")),
        "Page-ID": col("page.id"),
        "Refers-To-Page-ID": when(is_revisit, col("first.id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("bytes")),
    }
    head = concat(_format_header("WARC/1.1", fields), http_header).cast("binary")
    heads = join_salted(pages, first_pages, "digest").select(
        "date", "page.id", head, "digest", ~is_revisit
    )
    return heads.toDF("source", "position", "head", "digest", "inline")


def split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the head and payload of each record in a plain or gzipped WARC file. Raise if the file is corrupt."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content[:2] == b"\x1f\x8b"
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while (
            not header.endswith(RECORD_END)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        if not (
            length_match := re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        ):
            raise ValueError(f"Not a WARC header with a length: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"A WARC record does not end where its length says: {header[:200]!r}"
            )
        http_header, blank_line, payload = b"", b"", block
        if re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
            http_header, blank_line, payload = block.partition(RECORD_END)
        yield header + http_header + blank_line, payload


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for position, (head, payload) in enumerate(split_records(file["content"])):
            rows.append(
                {
                    "source": file["path"],
                    "position": position,
                    "head": head,
                    "payload": payload,
                }
            )
            if (
                buffered_bytes := buffered_bytes + len(head) + len(payload)
            ) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


class WarcArchive:
    """An append-only archive stored at ``path``, or by default in a new subfolder of the shared folder.

    Concurrent writers are not supported. Payloads are committed before the heads that reference them, so an
    interrupted write leaves no dangling references.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, path)
        self.heads = BatchTable(self.folder / "heads", HEAD_SCHEMA)
        self.payloads = BatchTable(self.folder / "payloads", PAYLOAD_SCHEMA)

    def _add(self, heads: DataFrame, payloads: DataFrame) -> None:
        new_payloads = payloads.select(
            sha2("payload", 256).alias("digest"), "payload"
        ).dropDuplicates(["digest"])
        if parts := self.payloads.parts():
            new_payloads = new_payloads.join(
                self.payloads.read(parts).select("digest"), "digest", "left_anti"
            )
        store(new_payloads, folder=self.payloads.part(self.payloads.next_number()))
        store(heads, folder=self.heads.part(self.heads.next_number()))

    def add_pages(
        self,
        pages: DataFrame,
        key: str = "page_id",
        url: str = "url",
        html: str = "html",
        captured_at: datetime = EPOCH,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> WarcArchive:
        """Append one record per row, with the UTF-8 HTML as the payload and the integer key in the Page-ID field.

        Among input rows with identical payloads of at least ``min_revisit_bytes``, the row with the smallest key
        becomes a response record and the rest become revisit records. Rows tied for the smallest key are all
        responses. Null keys sort last and omit the Page-ID field.

        Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Spaces, tabs and line breaks in
        URLs are percent-encoded. Pages are never truncated, other columns are ignored, and empty input adds no records.
        """
        payload = sanitize_text(html).cast("binary")
        uri = coalesce(col(url), lit("about:blank"))
        for character in " \t\r\n":
            uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
        page_metadata = pages.select(
            struct(
                isnull(key), col(key).cast("long").alias("id"), uri.alias("uri")
            ).alias("page"),
            lit(f"{as_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            sha2(payload, 256).alias("digest"),
            octet_length(payload).alias("bytes"),
        )
        self._add(
            _build_page_heads(store(page_metadata), min_revisit_bytes),
            pages.select(payload.alias("payload")),
        )
        return self

    def add_files(self, path: str) -> WarcArchive:
        """Append the records from the WARC files in a folder or glob. Each file must fit in a task's memory.

        Digests are computed from the payload bytes rather than read from headers. The exception is a revisit record
        with no payload, whose declared digest is used if it is a SHA-256.
        """
        configure_workers(self.spark)
        files = (
            self.spark.read.format("binaryFile").load(path).select("path", "content")
        )
        records = store(
            files.mapInArrow(
                _split_files,
                "source string, position bigint, head binary, payload binary",
            )
        )
        declared_digest = regexp_substr(
            lower(warc_field("head", "WARC-Payload-Digest")),
            lit("(?<=^sha256:)[0-9a-f]{64}$"),
        )
        revisit_digest = when(
            (warc_field("head", "WARC-Type") == "revisit")
            & (octet_length("payload") == 0),
            declared_digest,
        )
        digest_columns = {
            "digest": coalesce(revisit_digest, sha2("payload", 256)),
            "inline": revisit_digest.isNull(),
        }
        records_with_digest = records.withColumns(digest_columns)
        self._add(
            records_with_digest.drop("payload"), records_with_digest.filter("inline")
        )
        return self

    def records(self) -> DataFrame:
        """Return all records with ``source``, ``position``, ``head``, ``record``, ``payload`` and ``digest`` columns.

        ``record`` holds the original bytes. ``payload`` holds the full payload, including for revisits, and is
        verified against ``digest``. Reading fails if a payload is corrupt or missing, except that revisits of
        content outside the archive have a null payload.
        """
        integrity_error = raise_error(
            concat(lit("The payload is damaged or missing: "), "digest")
        )
        verified_payload = when(
            sha2("payload", 256) == col("digest"), col("payload")
        ).otherwise(integrity_error)
        # Disable broadcast: payloads compress so well that file size underestimates their size in memory.
        payloads = disable_broadcast(
            self.payloads.read().withColumn("payload", verified_payload)
        )
        joined = join_salted(self.heads.read(), payloads, "digest")
        payload = when(col("inline") & isnull("payload"), integrity_error).otherwise(
            col("payload")
        )
        record = concat(
            "head", when(col("inline"), payload).otherwise(lit(b"")), lit(RECORD_END)
        )
        return joined.select(
            "source",
            "position",
            "head",
            record.alias("record"),
            payload.alias("payload"),
            "digest",
        )

    def export(self, path: str, compression: str = "gzip") -> None:
        """Write all records to a new folder as standard WARC files, one per task."""
        body = expr(f"substring(record, 1, octet_length(record) - {len(RECORD_END)})")
        # The cast preserves all bytes, even invalid UTF-8. The writer restores the terminator as its line separator.
        bodies = (
            self.records()
            .sortWithinPartitions("source", "position")
            .select(body.cast("string"))
        )
        bodies.write.text(path, compression, RECORD_END.decode())

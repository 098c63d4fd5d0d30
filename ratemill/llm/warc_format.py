"""Read and write gzipped WARC files using Spark's built-in file sources.

Spark's output committer makes writes safe against executor loss, its readers stream files without loading them into
memory, and both support every file system the cluster does. Python only compresses records and finds their boundaries.

A DataFrame of records has the :data:`HEADER_FIELDS` columns plus ``http_head`` and ``payload``, which together hold
the record's content block: the HTTP status line and headers with their trailing blank line, and the remaining bytes.
"""

import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
)

from ratemill.llm.batches import apply_arrow_udf, prepare_workers
from ratemill.sources import files

# Maps column names to WARC header fields. The last field is a non-standard extension.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
    "page_id": "WARC-Page-ID",
}
VERSION_PREFIX = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
SUFFIX = ".warc.gz"
# Unescaped whitespace would terminate a header field or be trimmed from it.
URL_ESCAPES = {"\t": "%09", "\n": "%0A", "\r": "%0D", " ": "%20"}
GZIP_WBITS = 31
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT = re.compile(rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE)
_RECORD_PARTS_SCHEMA = pa.schema(
    {"header": pa.string(), "http_head": pa.binary(), "payload": pa.binary()}
)


def escape_url(url: Column) -> Column:
    """Percent-encode whitespace so the URL can be stored in a header field."""
    for character, escape in URL_ESCAPES.items():
        url = replace(url, lit(character), lit(escape))
    return url


def write_archives(
    records: DataFrame, output_dir: str, compression_level: int = 1
) -> None:
    """Write records to a new directory as WARC 1.1, with one file per partition and one gzip member per record."""
    content_length = octet_length("http_head") + octet_length("payload")
    header_values = {field: col(name) for name, field in HEADER_FIELDS.items()} | {
        "Content-Length": content_length
    }
    header_lines = (
        concat(lit(f"{field}: "), value.cast("string"))
        for field, value in header_values.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines).cast("binary")
    record = concat(header, lit(BLANK_LINE), "http_head", "payload", lit(BLANK_LINE))

    def compress(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip_record(entry.as_py(), compression_level) for entry in batch],
            pa.binary(),
        )

    gzip_members = records.select(
        apply_arrow_udf(records, compress, "binary", record).cast("string")
    )
    gzip_members.write.text(output_dir, compression="none", lineSep="\0")
    files.change_suffix(records.sparkSession, output_dir, ".txt", SUFFIX)


def _gzip_record(record: bytes, level: int) -> bytes:
    """Gzip a record, omitting the trailing zero byte that the text writer adds back as its line separator.

    This is the most significant byte of the gzip length field, so records of 16 MiB or more get an extra empty member.
    """
    parts = [record] if len(record) < 1 << 24 else [record, b""]
    return b"".join(zlib.compress(part, level, GZIP_WBITS) for part in parts)[:-1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from all ``.warc.gz`` files at a path. Missing header fields are NULL.

    A truncated or non-WARC file fails the job with an error that names the file.
    """
    prepare_workers(spark)
    # Gzip files are not splittable, so a single task reads all of a file's chunks in order.
    chunks = spark.read.text(
        path, lineSep=VERSION_PREFIX.decode(), pathGlobFilter=f"*{SUFFIX}"
    )
    chunks = chunks.select("_metadata.file_path", col("value").cast("binary"))
    records = chunks.mapInArrow(
        _assemble_records, "header string, http_head binary, payload binary"
    )
    header_cols = {
        name: nullif(
            regexp_extract("header", rf"(?i)\r\n{field}:[ \t]*([^\r]*)", 1), lit("")
        )
        for name, field in HEADER_FIELDS.items()
    }
    header_cols["page_id"] = header_cols["page_id"].try_cast("bigint")
    return records.withColumns(header_cols).select(
        *HEADER_FIELDS, "http_head", "payload"
    )


class _RecordBuffer:
    """Reassembles records that were split into chunks because their content contains the version prefix."""

    def __init__(self) -> None:
        self.file, self.content = None, bytearray()

    def add(self, file_path: str, chunk: bytes) -> tuple[str, bytes, bytes] | None:
        """Buffer the next chunk and return the header, HTTP head and payload if it completes a record."""
        if file_path != self.file:
            self.check_empty()
            self.file, self.content = file_path, bytearray(chunk)
            return self.check_empty()
        self.content += VERSION_PREFIX + chunk
        header_end = self.content.find(BLANK_LINE)
        length_match = _CONTENT_LENGTH.search(self.content, 0, max(header_end, 0))
        start = header_end + len(BLANK_LINE)
        if not length_match or len(self.content) < start + int(length_match[1]) + len(
            BLANK_LINE
        ):
            return None
        header = bytes(self.content[:header_end])
        block = bytes(self.content[start : start + int(length_match[1])])
        self.content = self.content[start + len(block) :].lstrip(b"\r\n")
        self.check_empty()
        http_head, sep, payload = (
            block.partition(BLANK_LINE)
            if _HTTP_CONTENT.search(header)
            else (b"", b"", block)
        )
        return header.decode(errors="replace"), http_head + sep, payload

    def check_empty(self) -> None:
        if self.content:
            raise ValueError(f"{self.file} has an incomplete or malformed WARC record")


def _assemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = _RecordBuffer()
    for batch in batches:
        parsed = map(
            buffer.add, batch["file_path"].to_pylist(), batch["value"].to_pylist()
        )
        if records := list(filter(None, parsed)):
            yield pa.record_batch(
                [list(values) for values in zip(*records)], schema=_RECORD_PARTS_SCHEMA
            )
    buffer.check_empty()

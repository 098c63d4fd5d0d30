"""Web archive deduplication using WARC revisit records.

Only headers are shuffled by payload digest. Each duplicate capture is joined to the original response and rewritten
as a revisit record that references the original and has no payload. See ``warc_format`` for the schema.

The original is the response with the smallest page id, with NULLs last and ties broken by record id. Identical
records count as one capture and get the same result. Records other than responses and revisits pass through
unchanged. Empty input produces empty output. Other columns are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from ratemill.cluster import materialize
from ratemill.llm.bloom import look_up
from ratemill.llm.columns import column, text_or_empty
from ratemill.llm.warc_format import HEADER_FIELDS, escape_url
from ratemill.operators.relational import with_aggregates

# Values defined by the WARC 1.1 standard.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"

DIGEST_LABEL = "sha256:"
HTML_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Smaller payloads take less space than the header fields needed to reference the original.
MIN_REVISIT_BYTES = 100


def payload_digest() -> Column:
    """Return the ``sha256:``-prefixed payload hash for responses, and the existing header digest for other records."""
    computed_digest = concat(lit(DIGEST_LABEL), sha2("payload", 256))
    return when(col("record_type") == "response", computed_digest).otherwise(
        col("digest")
    )


def build_response_records(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Build a UTF-8 response record per page. NULL HTML becomes an empty payload, and a NULL URL becomes about:blank."""
    payload = text_or_empty(html_col).cast("binary")
    fields = dict.fromkeys(HEADER_FIELDS, lit(None).cast("string")) | {
        "record_type": lit("response"),
        "date": lit(date),
        "url": coalesce(nullif(escape_url(column(url_col)), lit("")), lit(UNKNOWN_URL)),
        "content_type": lit(HTTP_RESPONSE),
        "page_id": column(id_col).cast("bigint"),
        "http_head": format_string(HTML_HEAD, octet_length(payload)).cast("binary"),
        "payload": payload,
    }
    records = pages.select(*(value.alias(name) for name, value in fields.items()))
    return records.withColumn("digest", payload_digest()).withColumn(
        "record_id", _record_id()
    )


def _record_id() -> Column:
    """Derive a deterministic UUID from the header, so references from other records stay valid across task retries."""
    header = to_json(struct(*(name for name in HEADER_FIELDS if name != "record_id")))
    return regexp_replace(
        md5(header), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _with_originals(headers: DataFrame, struct_sql: str) -> DataFrame:
    """Add an ``original`` column holding the minimum of ``struct_sql`` over responses with the same digest."""
    original_sql = f"min(IF(record_type = 'response', {struct_sql}, NULL)) AS original"
    keyed = materialize(headers).withColumn(
        "payload_key", coalesce("digest", "record_id", lit(""))
    )
    return with_aggregates(keyed, ["payload_key"], ["record_id"], original_sql)


def deduplicate_records(
    records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Rewrite each duplicate response with a payload of at least ``min_bytes`` as a revisit with a new header.

    Existing revisits are also repointed to the original, since the response they referenced may have been replaced.
    This requires a hex SHA-256 digest; revisits with another digest format or no matching response are unchanged.
    """
    records = records.select(*HEADER_FIELDS, "http_head", "payload").withColumn(
        "digest", payload_digest()
    )
    records = records.withColumn("record_id", coalesce("record_id", _record_id()))
    is_eligible = f"record_type = 'revisit' OR record_type = 'response' AND octet_length(payload) >= {min_bytes}"
    headers = records.filter(is_eligible).select(
        "record_type", "record_id", "digest", "page_id", "url", "date"
    )
    resolved = _with_originals(
        headers, "struct(page_id IS NULL, page_id, record_id, url, date)"
    )
    capture_key = struct("record_id", "digest")
    duplicates = (
        resolved.filter("record_id != original.record_id")
        .select(capture_key, "original")
        .toDF("key", "value")
    )
    joined = look_up(
        records, capture_key, materialize(duplicates.distinct()), "original"
    )

    def replace_if_duplicate(value: Column, name: str) -> Column:
        return when(col("original").isNotNull(), value).otherwise(col(name))

    revisit_fields = {
        "record_type": lit("revisit"),
        "profile": lit(REVISIT_PROFILE),
        "original_id": col("original.record_id"),
        "original_url": col("original.url"),
        "original_date": col("original.date"),
        "payload": lit(b""),
    }
    rewritten = joined.withColumns(
        {
            name: replace_if_duplicate(value, name)
            for name, value in revisit_fields.items()
        }
    )
    return rewritten.withColumn(
        "record_id", replace_if_duplicate(_record_id(), "record_id")
    ).drop("original")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to their originals. Return ``page_id``, ``url``, ``record_type``, ``record_id`` and the following.

    ``digest`` and ``payload_bytes`` describe the full payload and are computed from the response's bytes.
    ``refers_to`` is the page id of a revisit's original. It and ``payload_bytes`` are NULL for unmatched revisits.
    """
    passthrough_cols = "page_id", "url", "record_type", "record_id"
    headers = records.select(
        *passthrough_cols,
        payload_digest().alias("digest"),
        octet_length("payload").alias("bytes"),
    )
    return _with_originals(
        headers, "struct(page_id IS NULL, page_id, bytes)"
    ).selectExpr(
        *passthrough_cols,
        "digest",
        "bigint(IF(record_type = 'revisit', original.bytes, bytes)) AS payload_bytes",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )

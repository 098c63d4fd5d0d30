import gzip
import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from ratemill.llm.revisits import (
    deduplicate_records,
    build_response_records,
    resolve_revisits,
)
from ratemill.llm.warc_format import read_archives, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_rows, random_text, table

SCHEMA = "page_id bigint, url string, html string"


def gzip_members(folder):
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def expected_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id != page_id
            else ("response", None)
        )
        yield page_id, len(
            payload
        ), f"sha256:{hashlib.sha256(payload).hexdigest()}", *type_and_ref


def read_warc_record_counts(spark, folder):
    resolved = resolve_revisits(read_archives(spark, str(folder)))
    return Counter(
        resolved.select(
            "page_id", "payload_bytes", "digest", "record_type", "refers_to"
        ).collect()
    )


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(2)
    # Synthetic inputs: a page that looks like a WARC record, and a URL that attempts header injection.
    nested_record = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.WARC/1."
        * 2
    )
    urls = [
        None,
        "",
        "http://example.org/é a",
        "http://example.org/\r\nContent-Length: 1",
    ]
    htmls = [
        *EDGE_CASE_TEXTS,
        nested_record,
        "x" * 99,
        "x" * 100,
        "é" * 50,
        *(random_text(rng, 60) for _ in range(20)),
    ] * 3
    htmls += ["<p>often</p>" * 20] * 50 + ["long" * 5_000_000]
    rows = [
        (page_id, rng.choice(urls), html)
        for page_id, html in zip(rng.sample(range(1000), len(htmls)), htmls)
    ]
    return [*rows, rows[12], (None, None, htmls[13])]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "deduplicated"
    records = build_response_records(
        table(spark, pages, SCHEMA).selectExpr("*", "0 AS payload")
    )
    write_archives(deduplicate_records(records), str(folder))
    return folder


def test_round_trip_resolves_every_revisit(spark, pages, archive):
    assert read_warc_record_counts(spark, archive) == Counter(expected_records(pages))


def test_each_gzip_member_contains_one_well_formed_record(pages, archive):
    records = {}
    for member in (members := list(filter(None, gzip_members(archive)))):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and len(fields) == len(lines)
            and fields["WARC-Target-URI"]
        )
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert re.fullmatch(
            r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
            fields["WARC-Record-ID"],
        )
        records[fields["WARC-Record-ID"]] = fields, body[:-4].partition(b"\r\n\r\n")[2]
    assert len(members) == len(pages) and len(records) == len(set(pages))
    for fields, payload in records.values():
        if fields["WARC-Type"] == "revisit":
            assert not payload and fields["WARC-Profile"].endswith(
                "identical-payload-digest"
            )
            original_fields, payload = records[fields["WARC-Refers-To"]]
            assert (
                fields["WARC-Refers-To-Target-URI"]
                == original_fields["WARC-Target-URI"]
            )
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )


def test_merging_earlier_crawl_repoints_revisits_to_new_original(spark, pages, archive):
    earlier_crawl = build_response_records(
        table(spark, [(-1, "http://example.org/first", "<p>often</p>" * 20)], SCHEMA)
    )
    merged = deduplicate_records(
        read_archives(spark, str(archive)).unionByName(earlier_crawl)
    )
    original = earlier_crawl.first()
    records = collect_rows(merged.filter(merged.digest == original.digest))
    assert Counter(row["original_id"] for row in records) == {
        None: 1,
        original.record_id: 50,
    }


def test_no_pages(spark, tmp_path):
    write_archives(
        deduplicate_records(build_response_records(table(spark, [], SCHEMA))),
        str(tmp_path / "none"),
    )
    assert not read_warc_record_counts(spark, tmp_path / "none")


def test_truncated_file_raises_error_with_file_name(spark, tmp_path):
    # Synthetic record whose body is shorter than its Content-Length header declares.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.0\r\nContent-Length: 50\r\n\r\ntoo short\r\n\r\n")
    )
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()

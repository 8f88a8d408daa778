"""Round-trip tests for WARC archives. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import random

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import with_conflicting_columns
from tillbook.errors import TillbookError
from tillbook.llm.warc import index_captures, read_warc, write_warc
from tillbook.llm.warc_format import decode_record, encode_record

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999


def make_record(block: bytes, **headers: str) -> bytes:
    return encode_record({"WARC-Type": "resource", **headers}, block, 1)


def test_payloads_round_trip_and_large_duplicates_become_revisits(
    either_plan, tmp_path
):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = random.Random(7).randbytes(2_000_000).hex()
    revisit_targets = {
        (1, "http://a.example/", LARGE): 3,
        (None, "http://b.example/", LARGE): 3,
        (3, "http://c.example/", LARGE): None,
        (4, None, SMALL): None,
        (5, "http://d.example/\r\nWARC-Type: revisit", SMALL): None,
        (6, "", None): None,
        (7, "http://é.example/", warc_like_html): None,
        (8, "http://e.example/", long_html): None,
    }
    rows = [*revisit_targets, *list(revisit_targets)[:3]]
    output_dir = str(tmp_path / "odd name 100%")
    assert write_warc(
        with_conflicting_columns(either_plan.createDataFrame(rows, PAGES_SCHEMA)),
        output_dir,
    ) == len(rows)

    records_df = read_warc(either_plan, output_dir)
    expected = []
    for page in rows:
        payload = (page[2] or "").encode()
        record_type = "revisit" if revisit_targets[page] else "response"
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (page[0], len(payload), digest, record_type, revisit_targets[page])
        )
    actual = [tuple(row)[:5] for row in index_captures(records_df).collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {
        row.payload for row in records_df.filter("record_type = 'revisit'").collect()
    } == {b""}


def test_archive_is_standard_gzip_and_is_never_overwritten(spark, tmp_path):
    pages_df = spark.createDataFrame([(1, "http://a.example/", "<p>one")], PAGES_SCHEMA)
    write_warc(pages_df, str(tmp_path))
    (archive,) = tmp_path.iterdir()
    content = gzip.decompress(archive.read_bytes())
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
        b"\r\n\r\n<p>one\r\n\r\n"
    )
    with pytest.raises(TillbookError, match="not empty"):
        write_warc(pages_df, str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none")) == 0
    )
    assert index_captures(read_warc(spark, str(tmp_path / "none"))).collect() == []


def test_corrupt_records_are_reported_and_reading_resumes(spark, tmp_path):
    uncompressed = gzip.decompress(make_record(b"payload"))
    members = [
        (make_record(b"first"), None),
        (
            gzip.compress(uncompressed.replace(b"payload", b"PAYLOAD")),
            "warc-block-digest",
        ),
        (
            make_record(b"x", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "warc-payload-digest",
        ),
        (
            gzip.compress(uncompressed.replace(b"Length: 7", b"Length: 6")),
            "content-length",
        ),
        (make_record(b"bad checksum")[:-8] + b"\0" * 8, "incorrect data check"),
        (make_record(b"middle"), None),
        (make_record(b"\0" * 5000), "larger than"),
        (make_record(b"last"), None),
        (make_record(b"cut off")[:-9], "ends inside"),
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(
        b"".join(member for member, _ in members)
    )
    records = read_warc(
        spark, str(tmp_path), strict=False, max_record_bytes=1000
    ).collect()
    assert [row.payload for row in records if not row.error] == [
        b"first",
        b"middle",
        b"last",
    ]
    offset = 0
    for row, (member, error) in zip(records, members, strict=True):
        assert row.offset == offset and (
            error in row.error if error else row.error is None
        )
        offset += len(member)
    with pytest.raises(PySparkException, match="does not match"):
        read_warc(spark, str(tmp_path)).collect()


def test_decodes_records_from_other_writers():
    digest = hashlib.sha256(b"body").hexdigest().encode()
    header = (
        b"WARC/1.0\r\nnote: folded\r\n over\r\nwarc-block-digest: SHA-256:%s\r\n"
        % digest
    )
    record = decode_record(header + b"CONTENT-LENGTH:4\r\n\r\nbody\r\n\r\n")
    assert record.payload == b"body" and record.headers["note"] == "folded over"

"""Write pages to `.warc.gz` web archives and read those archives sequentially.

Spark distributes the files across tasks, which stream them one record at a time. Tasks open files
through Arrow, so archives can be stored on a shared mount, HDFS, S3, GCS or Azure storage.
"""

import io
import re
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.errors import TillbookError
from tillbook.llm.arrays import slice_batches
from tillbook.llm.columns import null_to_empty
from tillbook.llm.warc_format import (
    Member,
    decode_record,
    encode_record,
    labelled_digest,
    read_members,
)
from tillbook.operators.joins import lookup
from tillbook.sources.files import Location
from tillbook.sources.scratch import Scratch

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
BUFFER_BYTES = 1 << 21
RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_page(page: dict, captured_at: str, compression_level: int) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    digest = labelled_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": UNSAFE_URI_CHAR_PATTERN.sub(
            lambda m: quote(m[0]), page["url"] or "about:blank"
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None or original_id == page["page_id"]:
        return encode_record(
            headers, HTTP_HEADER_TEMPLATE % len(payload) + payload, compression_level
        )
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
    }
    return encode_record(
        headers, HTTP_HEADER_TEMPLATE % len(payload), compression_level
    )


def _with_revisit_targets(
    pages: DataFrame, min_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each page's payload and, for large duplicates, the id of the page that stores it."""
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(null_to_empty("url")).alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = (
        payloads.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return lookup(payloads, scratch.spill(originals), "digest", "page_id").drop(
        "digest"
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    compression_level: int = 4,
) -> int:
    """Write `(page_id, url, html)` rows to one WARC file per partition; return the record count.

    `output_dir` must be new or empty. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the largest id is written as a response and the others as revisits. Rows tied for
    that id are all responses, so every row, including duplicates, produces one record. Null html
    becomes an empty payload, a null or empty url becomes `about:blank`, and null ids rank lowest.
    Pages are never truncated. Other columns are ignored, and empty input leaves an empty directory.

    Files are renamed into place only when complete, so a retried task replaces its own file.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.names():
        raise TillbookError(f"{output_dir} is not empty")
    uri = quote(target.qualified(), safe=":/@")
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        temp_path = f"{path}/.{uuid4().hex}.partial"
        record_count = 0
        with fs.open_output_stream(temp_path, None, BUFFER_BYTES) as archive:
            for page in chain([first_row], rows):
                archive.write(_encode_page(page, captured_at, compression_level))
                record_count += 1
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():05}.warc.gz")
        yield pa.record_batch({"records": [record_count]})

    with Scratch(pages.sparkSession) as scratch:
        prepared_pages = _with_revisit_targets(pages, min_revisit_bytes, scratch)
        return (
            prepared_pages.mapInArrow(write_partition, "records long")
            .groupBy()
            .sum()
            .first()[0]
            or 0
        )


def _decode_member(member: Member) -> dict:
    if member.error:
        return {"error": member.error}
    try:
        return decode_record(member.content)._asdict()
    except ValueError as error:
        return {"error": str(error)}


def _read_archive(uri: str, strict: bool, max_bytes: int) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(quote(uri, safe=":/@"))
    rows, buffered_bytes = [], 0
    with fs.open_input_file(path) as file:
        for member in read_members(
            io.BufferedReader(file, BUFFER_BYTES), file.size(), max_bytes
        ):
            row = {"archive": uri, "offset": member.offset, **_decode_member(member)}
            if strict and "error" in row:
                raise ValueError(f"{uri}, at byte {member.offset}: {row['error']}")
            rows.append(row)
            buffered_bytes += len(member.content)
            if buffered_bytes >= BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Read `.warc.gz` files from a directory or glob pattern, returning one row per record.

    Each row has `archive`, `offset`, `record_type`, `record_id`, `url`, all `headers` and the
    `payload` without HTTP headers. A record is invalid if it is corrupt, has bad framing, fails a
    digest check or decompresses to more than `max_record_bytes`. Invalid records fail the job if
    `strict` is set; otherwise they produce a row with only `archive`, `offset` and `error`.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
        .select("path")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                yield from _read_archive(uri, strict, max_record_bytes)

    headers = F.col("headers")
    return files.mapInArrow(
        read_partition, from_arrow_schema(RECORDS_SCHEMA)
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "url": headers["warc-target-uri"],
        }
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit from `read_warc`, with full payload size and SHA-1.

    A revisit inherits both values from the response it references, whose page id is `refers_to`.
    All three are null if that response is missing from `records`.
    """
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    captures = Scratch(records.sparkSession).spill(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            "record_type",
            "url",
            F.when(is_revisit, headers["warc-refers-to"])
            .otherwise(F.col("record_id"))
            .alias("id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    responses = captures.where(~is_revisit)
    responses_by_id = responses.groupBy("id").agg(
        F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias("held")
    )
    revisits = lookup(
        captures.where(is_revisit), responses_by_id, "id", F.struct("page_id", "url")
    )
    return revisits.select(
        "page_id",
        "held.payload_bytes",
        "held.payload_digest",
        "record_type",
        F.col("held.page_id").alias("refers_to"),
        "url",
    ).unionByName(responses.drop("id"), allowMissingColumns=True)

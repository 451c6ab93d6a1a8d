"""Write pages to WARC archives and read them back, reassembling segmented records.

File I/O uses Spark's built-in readers and writers, so any storage backend works and task retries leave no partial
files. A record's segments may be spread across files in any order. Only segmented records are shuffled on read.
"""

import gzip
import itertools
import string
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import warc_format
from skytally.llm.batches import map_rows, text_or_empty
from skytally.llm.warc_format import WarcFormatError, parse_int64
from skytally.sources.storage import list_names, materialize, rename

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_FIELDS = [
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("payload_digest", pa.string()),
    ("content_type", pa.string()),
    ("file", pa.string()),
]
_SEGMENT_SCHEMA = pa.schema(
    [
        *_HEADER_FIELDS,
        ("number", pa.int64()),
        ("total_length", pa.int64()),
        ("block", pa.binary()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        *_HEADER_FIELDS,
        ("payload", pa.binary()),
        ("n_segments", pa.int32()),
        ("problem", pa.string()),
    ]
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    revisit_from_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 128 << 20,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `.warc.gz` files in a new directory.

    Payloads of at least `revisit_from_bytes` are deduplicated: the page with the smallest id is written as a response
    record and the others as revisit records. A response is a chunked HTTP message split into segments of
    `segment_bytes`, which limits each file to roughly `file_bytes` of content regardless of page size.

    Null html becomes an empty payload, a null URL becomes about:blank, and characters not allowed in a URI are
    percent-encoded. Null ids sort last. Every row produces a record, and rows tied for the smallest id are all
    responses. Other columns are ignored, and empty input produces an empty archive.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_captures(captures: Iterator[dict]) -> Iterator[dict]:
        for capture in captures:
            fields, block = _build_record(capture, date, chunk_bytes)
            yield from (
                {"line": _to_gzip_line(record)}
                for record in warc_format.serialize_segments(
                    fields, block, segment_bytes
                )
            )

    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        "page_id", text_or_empty("url").alias("url"), payload.alias("payload")
    )
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        captures.where(F.length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("first"),
        )
        .where("copies > 1")
        .selectExpr(
            "content", "first.page_id AS original_id", "first.url AS original_url"
        )
    )
    captures_with_originals = captures.join(
        materialize(originals), "content", "left"
    ).drop("content")
    lines = map_rows(
        captures_with_originals, serialize_captures, pa.schema([("line", pa.binary())])
    ).select(F.col("line").cast("string"))
    lines.write.option("maxRecordsPerFile", max(1, file_bytes // segment_bytes)).text(
        output_dir, "none", lineSep="\0"
    )
    for name in list_names(pages.sparkSession, output_dir):
        rename(
            pages.sparkSession,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of plain or gzipped archives into one row per logical record. Each file must fit in one task.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `payload_digest`, `content_type`, `file`, `payload`
    (without HTTP headers or chunk framing; null for a revisit), `n_segments` and `problem`. Corrupt data is always
    reported in the output and never raises: a record with missing or conflicting segments, a total length mismatch,
    malformed chunks or a digest mismatch has a `problem` and no payload. The unreadable remainder of a file becomes
    one row with only `file` and `problem` set. Identical segments are deduplicated.
    """
    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    segments = map_rows(files, _iter_segments, _SEGMENT_SCHEMA)
    sorted_segments = segments.repartition("record_id").sortWithinPartitions(
        "record_id", "number"
    )
    # Scanning the files twice is cheaper than shuffling or materializing all the unsegmented records.
    return map_rows(files, _iter_unsegmented_records, _RECORD_SCHEMA).union(
        map_rows(sorted_segments, _reassemble_segments, _RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Add `refers_to`, the smallest `page_id` among the responses that share a revisit's payload digest.

    Each revisit also copies `inherited_cols` from that response. If no response matches, they and `refers_to` are null.
    """
    first_response = F.min(F.struct(F.isnull("page_id"), "page_id", *inherited_cols))
    responses = (
        records.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(first_response.alias("response"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).join(
        materialize(responses), "payload_digest", "left"
    )
    response_cols = {name: F.col("response")[name] for name in inherited_cols} | {
        "refers_to": F.col("response.page_id")
    }
    resolved = revisits.withColumns(response_cols).drop("response")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _build_record(
    capture: dict, date: str, chunk_bytes: int
) -> tuple[dict[str, object], bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(capture['payload'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    if capture["original_id"] in (None, capture["page_id"]):
        return fields, _HTTP_HEAD + warc_format.encode_chunked(
            capture["payload"], chunk_bytes
        )
    reference_fields = {
        "WARC-Refers-To-Target-URI": _encode_uri(capture["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return (
        fields
        | {"WARC-Type": "revisit", "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE}
        | reference_fields,
        _HTTP_HEAD,
    )


def _encode_uri(url: str) -> str:
    return quote(url, safe=string.punctuation) or "about:blank"


def _to_gzip_line(record: bytes) -> bytes:
    """Compress a record to a gzip member minus its final zero byte, which the text writer restores as the line separator.

    That byte is the most significant byte of the record length. If it is nonzero, an empty member is appended first.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _iter_raw_records(files: Iterator[dict]) -> Iterator[dict]:
    """Yield the physical records in each file. Continuation records take the id of their origin record."""
    for file in files:
        try:
            for fields, block in warc_format.records(file["content"]):
                digest = fields.get("warc-payload-digest", "")
                yield {
                    "record_id": fields.get("warc-segment-origin-id")
                    or fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "page_id": parse_int64(fields.get("page-id")),
                    "url": fields.get("warc-target-uri"),
                    "payload_digest": (
                        digest[5:].upper()
                        if digest.lower().startswith("sha1:")
                        else None
                    ),
                    "content_type": fields.get("content-type"),
                    "file": file["path"],
                    "number": parse_int64(fields.get("warc-segment-number")),
                    "total_length": parse_int64(
                        fields.get("warc-segment-total-length")
                    ),
                    "block": block,
                }
        except WarcFormatError as error:
            yield {"file": file["path"], "problem": str(error)}


def _is_segment(record: dict) -> bool:
    return record.get("number") is not None and record["record_id"] is not None


def _iter_segments(files: Iterator[dict]) -> Iterator[dict]:
    return filter(_is_segment, _iter_raw_records(files))


def _iter_unsegmented_records(files: Iterator[dict]) -> Iterator[dict]:
    for record in itertools.filterfalse(_is_segment, _iter_raw_records(files)):
        yield (
            record
            if "problem" in record
            else _finalize_record(
                [record | {"number": 1, "total_length": len(record["block"])}]
            )
        )


def _reassemble_segments(segments: Iterator[dict]) -> Iterator[dict]:
    for _, record_segments in itertools.groupby(
        segments, key=lambda segment: segment["record_id"]
    ):
        duplicate_groups = itertools.groupby(
            record_segments, key=lambda segment: (segment["number"], segment["block"])
        )
        yield _finalize_record([next(duplicates) for _, duplicates in duplicate_groups])


def _finalize_record(segments: list[dict]) -> dict:
    record = segments[0] | {"n_segments": len(segments)}
    try:
        return record | _extract_verified_payload(segments)
    except WarcFormatError as error:
        return record | {"problem": str(error)}


def _extract_verified_payload(segments: list[dict]) -> dict:
    first_segment = segments[0]
    segment_numbers = [segment["number"] for segment in segments]
    if len(set(segment_numbers)) < len(segment_numbers):
        raise WarcFormatError("contradictory segments")
    if (
        segment_numbers != list(range(1, len(segment_numbers) + 1))
        or segments[-1]["total_length"] is None
    ):
        raise WarcFormatError("missing segment")
    block = b"".join(segment["block"] for segment in segments)
    if len(block) != segments[-1]["total_length"]:
        raise WarcFormatError("wrong total length")
    if first_segment["record_type"] == "revisit":
        return {}
    is_http = (
        (first_segment["content_type"] or "").lower().startswith("application/http")
    )
    payload = warc_format.extract_http_payload(block) if is_http else block
    digest = warc_format.payload_digest(payload)
    if first_segment["payload_digest"] not in (None, digest):
        raise WarcFormatError("wrong digest")
    return {"payload": payload, "payload_digest": digest}

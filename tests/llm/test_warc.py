import base64
import gzip
import hashlib
import zlib

from pyspark.sql import functions as F

from skytally.llm.queries import warc_round_trip
from skytally.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import random_words, read_parquet_rows, sort_rows

PAGE_SCHEMA = "page_id long, url string, html string"
# The HTTP messages and WARC records in this file are synthetic; some are deliberately corrupted.
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS + b"4;note=1\r\nmade\r\nA\r\n up\r\n page\r\n0\r\nX: y\r\n\r\n"
)


def make_warc_record(block, **fields):
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    headers += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return b"WARC/1.0\r\n" + headers.encode() + b"\r\n" + block + b"\r\n\r\n"


def make_segmented_records(record_id, message=CHUNKED_RESPONSE, total=None):
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        make_warc_record(
            message[:20], Type="response", Record_ID=record_id, Segment_Number=1
        ),
        make_warc_record(
            message[20:50],
            **continuation_fields,
            Record_ID=f"{record_id}2",
            Segment_Number=2,
        ),
        make_warc_record(
            message[50:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total or len(message),
        ),
    ]


def test_edge_case_pages_round_trip_across_segments_and_files(spark, tmp_path):
    edge_case_html = "é🛫\x00\r\n\r\nWARC/1.1\r\n0\r\n\r\n"
    long_html = " ".join(random_words(1, 40_000))
    pages = [
        (3, "u:a", None),
        (2, None, ""),
        (5, "u:b c\r\né", edge_case_html),
        (None, "u:c", edge_case_html),
        (None, "u:d", "x"),
    ]
    pages += [(7, "u:e", long_html), (7, "u:e", long_html), (8, "u:f", long_html)]
    write_archives(
        spark.createDataFrame(pages, PAGE_SCHEMA),
        f"{tmp_path}/out",
        segment_bytes=60,
        file_bytes=100_000,
    )
    records_df = resolve_revisits(read_archives(spark, f"{tmp_path}/out"), "payload")
    result_df = records_df.select(
        "page_id",
        "url",
        F.col("payload").cast("string"),
        "record_type",
        "refers_to",
        "problem",
    )
    assert sort_rows(result_df) == sort_rows(
        [
            (3, "u:a", "", "revisit", 2, None),
            (2, "about:blank", "", "response", None, None),
            (5, "u:b%20c%0D%0A%C3%A9", edge_case_html, "response", None, None),
            (None, "u:c", edge_case_html, "revisit", 5, None),
            (None, "u:d", "x", "response", None, None),
            *[(7, "u:e", long_html, "response", None, None)] * 2,
            (8, "u:f", long_html, "revisit", 7, None),
        ]
    )


def test_each_record_is_a_gzip_member_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(1, "u:a", "tiny"), (2, "u:b", "tiny")], PAGE_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, f"{tmp_path}/out", revisit_from_bytes=5)
    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == 2
    for member in members:
        assert member.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert member.endswith(b"4\r\ntiny\r\n0\r\n\r\n\r\n\r\n")


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    records = [
        *make_segmented_records("sound"),
        *make_segmented_records("twice") * 2,
        *make_segmented_records("headless")[1:],
        *make_segmented_records("gap")[::2],
        *make_segmented_records("endless")[:2],
        *make_segmented_records("short", total=999),
        *make_segmented_records("clash"),
        make_segmented_records("clash", CHUNKED_RESPONSE.upper())[1],
        *make_segmented_records("chunks", CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n")),
        make_warc_record(
            CHUNKED_RESPONSE,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        make_warc_record(
            b"HTTP/1.1 200 OK\r\n\r\n4\r\nplain", Type="response", Record_ID="plain"
        ),
    ][::-1]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[0::2])
        + make_warc_record(CHUNKED_RESPONSE, Type="response")[:-30]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(records[0])[:-20])
    assert sort_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem")
    ) == sort_rows(
        [
            ("sound", b"made up\r\n page", None),
            ("twice", b"made up\r\n page", None),
            ("plain", b"4\r\nplain", None),
            *(
                (record_id, None, "missing segment")
                for record_id in ("headless", "gap", "endless")
            ),
            ("short", None, "wrong total length"),
            ("clash", None, "contradictory segments"),
            ("chunks", None, "broken chunks"),
            ("digest", None, "wrong digest"),
            (None, None, "truncated record"),
            (None, None, "broken compression"),
        ]
    )


def test_sample_round_trips_without_data_loss(spark, sample_dir):
    expected, first_id_by_html = [], {}
    for page_id, html in sorted(
        read_parquet_rows(sample_dir, "pages", "page_id", "html")
    ):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest())
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(html.encode()), digest.decode(), *type_and_reference, None)
        )
    assert sort_rows(
        warc_round_trip(spark, sample_dir).drop("n_segments")
    ) == sort_rows(expected)

"""Tests for lossless WARC round trips and error reporting on corrupt archives."""

import gzip
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    run_reference_sql,
    generate_text,
)
from tests.support import collect_tuples
from tillroll.llm.queries import warc_round_trip
from tillroll.llm.warc import WarcLayout, read_warc, resolve_revisits, write_warc

PAGE_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    b"4;note=1\r\n\xff\xfe\r\n\r\nA\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
)
DECODED_BODY = b"\xff\xfe\r\n0123456789"


def make_edge_case_pages() -> pa.Table:
    """Build synthetic pages, some with text that resembles WARC or HTTP chunk framing."""
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 9000)]
    texts += ["\r\n\r\nWARC/1.1\r\n", "0\r\n\r\n", "é" * 400]
    rows = [(i, f"http://a.example/{i}", text) for i, text in enumerate(texts)]
    rows += [(-i, None, text) for i, text in enumerate(texts[-5:], 1)] + [
        (None, None, "no id")
    ]
    rows += [
        (2**63 - 1, "http://a.example/a b\r\nWARC-Type: x", "own"),
        rows[3],
        rows[-5],
    ]
    return pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )


def make_warc_record(block: bytes, **fields) -> bytes:
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_segmented_records(
    record_id: str, message: bytes = CHUNKED_RESPONSE, length_error: int = 0
) -> list[bytes]:
    first, *rest = [message[start : start + 7] for start in range(0, len(message), 7)]
    records = [
        make_warc_record(first, Type="response", Record_ID=record_id, Segment_Number=1)
    ]
    for number, segment in enumerate(rest, 2):
        final_fields = (
            {"Segment_Total_Length": len(message) + length_error}
            if number > len(rest)
            else {}
        )
        fields = {
            "Record_ID": f"{record_id}{number}",
            "Segment_Origin_ID": record_id,
            **final_fields,
        }
        records.append(
            make_warc_record(
                segment, Type="continuation", Segment_Number=number, **fields
            )
        )
    return records


def test_sample_round_trip_matches_reference_sql(spark, sample):
    assert to_multiset(warc_round_trip(spark, sample)) == run_reference_sql(
        "warc_round_trip", sample
    )


def test_edge_case_round_trip_matches_reference_sql(strained, tmp_path):
    pq.write_table(make_edge_case_pages(), tmp_path / "pages.parquet")
    assert to_multiset(warc_round_trip(strained, str(tmp_path))) == run_reference_sql(
        "warc_round_trip", str(tmp_path)
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    pq.write_table(PAGE_SCHEMA.empty_table(), tmp_path / "pages.parquet")
    assert collect_tuples(warc_round_trip(spark, str(tmp_path))) == []


def test_reassembles_payloads_from_small_segments_across_files(spark, tmp_path):
    pages = make_edge_case_pages()
    archive_dir = tmp_path / "archive"
    name_collision_df = spark.createDataFrame(pages).withColumns(
        {"payload": lit(1), "digest": lit(2)}
    )
    layout = WarcLayout(segment_bytes=50, chunk_bytes=33, records_per_file=99)
    write_warc(name_collision_df, str(archive_dir), layout)

    captures_df = resolve_revisits(read_warc(spark, str(archive_dir)), "payload")
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(captures_df.select("page_id", "payload", "url"))
    }
    expected = {p["page_id"]: (p["html"] or "").encode() for p in pages.to_pylist()}
    assert {i: payload for i, (payload, _) in actual.items()} | {
        None: b"no id"
    } == expected
    assert actual[2**63 - 1][1] == "http://a.example/a%20b%0D%0AWARC-Type:%20x"

    files = sorted(archive_dir.glob("*.warc.gz"))
    remaining, n_members = files[0].read_bytes(), 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(remaining).startswith(b"WARC/1.1\r\n")
            and decompressor.eof
        )
        remaining = decompressor.unused_data
        n_members = n_members + 1
    assert len(files) > 5 and n_members == 99


def test_reads_external_archives_and_reports_corrupt_records(spark, tmp_path):
    # Synthetic records: all except "whole" and "info" are deliberately corrupted.
    records = [
        *make_segmented_records("whole") * 2,
        make_warc_record(b"software: test", Type="warcinfo", Record_ID="info"),
        *make_segmented_records("gap")[:3] + make_segmented_records("gap")[4:],
        *make_segmented_records("headless")[1:],
        *make_segmented_records("endless")[:-1],
        *make_segmented_records("conflict")
        + make_segmented_records("conflict", CHUNKED_RESPONSE.swapcase())[1:2],
        *make_segmented_records("length", length_error=1),
        make_warc_record(
            CHUNKED_RESPONSE.replace(b"A\r\n", b"9\r\n"),
            Type="response",
            Record_ID="overlong",
        ),
        make_warc_record(
            CHUNKED_RESPONSE.partition(b"0\r\nExpires")[0],
            Type="response",
            Record_ID="unfinished",
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + make_warc_record(b"cut off" * 9)[:-30]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    (tmp_path / "notes.txt").write_text("Not an archive.")

    rows = collect_tuples(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "error")
    )
    actual = {record_id: payload or error for record_id, payload, error in rows}
    assert len(rows) == len(actual) and "a.warc: there are fewer bytes" in actual.pop(
        None
    )
    segment_error = "segments are missing or conflict"
    assert actual == dict.fromkeys(
        ["gap", "headless", "endless", "conflict"], segment_error
    ) | {
        "whole": DECODED_BODY,
        "info": b"software: test",
        "length": "the total length is wrong",
        "overlong": "a chunk is longer than its size",
        "unfinished": "a length is not a number",
    }


def test_non_http_response_uses_raw_block_as_payload(spark, tmp_path):
    def with_content_type(record: bytes, content_type: bytes) -> bytes:
        return record.replace(b"\r\n", b"\r\nContent-Type: %b\r\n" % content_type, 1)

    # Synthetic DNS response.
    dns_response = b"20240101000000\na.example. 60 IN A 192.0.2.1\n"
    first, *rest = make_segmented_records("split", dns_response)
    records = [
        with_content_type(
            make_warc_record(dns_response, Type="response", Record_ID="dns"),
            b"text/dns",
        ),
        with_content_type(
            make_warc_record(CHUNKED_RESPONSE, Type="response", Record_ID="page"),
            b"Application/HTTP",
        ),
        with_content_type(first, b"text/dns"),
        *rest,
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    rows = collect_tuples(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "error")
    )
    assert sorted(rows) == [
        ("dns", dns_response, None),
        ("page", DECODED_BODY, None),
        ("split", dns_response, None),
    ]

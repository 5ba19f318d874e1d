"""Write pages to WARC (Web ARChive) files and read captures back.

A large record can be split into a first segment and ``continuation`` records, which may appear in
any file and in any order. The reader groups them by origin id, sorts them by segment number,
validates that none is missing and that they add up to the declared length, and then decodes the
HTTP chunk framing, which can span segments. Only segmented records are shuffled.
"""

import functools
import itertools
import re
import string
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    expr,
    ifnull,
    isnull,
    length,
    lit,
    lpad,
    md5,
    nvl2,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tillroll.cluster.files import ClusterPath
from tillroll.functions.nulls import all_not_null
from tillroll.llm import warc_format
from tillroll.llm.runtime import Columns, map_partitions, map_slices, workspace
from tillroll.operators.joins import lookup
from tillroll.operators.ranking import top_k_per_group

# Maps capture columns to WARC header fields. Page-ID is a non-standard extension.
_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "page_id": "Page-ID",
    "url": "WARC-Target-URI",
    "captured_at": "WARC-Date",
    "block_type": "Content-Type",
    "stated_digest": "WARC-Payload-Digest",
    "original_record_id": "WARC-Refers-To",
}
_SEGMENT_FIELDS = {
    "origin_id": "WARC-Segment-Origin-ID",
    "segment_no": "WARC-Segment-Number",
    "total_length": "WARC-Segment-Total-Length",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_CONTENT_TYPE = "application/http"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_PER_BATCH = 256


@dataclass(frozen=True)
class WarcLayout:
    """Limits on bytes per record block, bytes per HTTP chunk and records per file.

    Together they bound the file size, as the reader loads each compressed file into memory.
    """

    segment_bytes: int = 16 * 2**10
    chunk_bytes: int = 4 * 2**10
    records_per_file: int = 10_000


def write_warc(
    pages: DataFrame, output_dir: str, layout: WarcLayout = WarcLayout()
) -> None:
    """Write one record per page to a new directory of ``.warc.gz`` files.

    The payload is the UTF-8 encoded ``html``, or empty if that is null. Payloads are deduplicated:
    the page with the smallest id becomes a ``response`` and the others ``revisit`` records. Null
    URLs are omitted from the header, and control characters and spaces in URLs are percent-encoded.
    Rows with a null id are dropped. For duplicate ids, the first row by URL and digest is written.
    """
    payload = ifnull("html", lit("")).cast("binary")
    captures = pages.filter(all_not_null("page_id")).select(
        "page_id",
        "url",
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    captures = top_k_per_group(captures, ["page_id"], 1, ["url", "digest"])
    with workspace(pages.sparkSession) as materialize:
        digests = materialize(captures.select("page_id", "digest"))
        originals = materialize(
            digests.groupBy("digest")
            .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        revisits = lookup(digests, originals, "digest").filter("page_id != original")
        records = captures.join(
            materialize(revisits.select("page_id", "original")), "page_id", "left"
        )
        records = records.select(
            _record_id("page_id").alias("record_id"),
            nvl2("original", lit("revisit"), lit("response")).alias("record_type"),
            "page_id",
            "url",
            lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
            lit(f"{_HTTP_CONTENT_TYPE}; msgtype=response").alias("block_type"),
            concat(lit("sha1:"), "digest").alias("stated_digest"),
            _record_id("original").alias("original_record_id"),
            when(isnull("original"), col("payload")).alias("payload"),
        )
        # Spark's text writer preserves raw bytes and commits files safely, but appends a line
        # separator to every row. Use that separator as the last byte of each gzip member.
        gzip_members = map_slices(
            records, functools.partial(_format, layout), "member binary"
        )
        writer = gzip_members.select(col("member").cast("string")).write
        writer.option("maxRecordsPerFile", layout.records_per_file).text(
            output_dir, "none", "\0"
        )
    ClusterPath(pages.sparkSession, output_dir).rename_parts(".txt", ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into one row per reassembled record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``,
    ``block_type``, ``stated_digest``, ``original_record_id``, ``payload`` and ``error``. The
    payload is the body for an HTTP response, null for a revisit, and the raw block for any other
    record, such as the DNS responses that crawlers store.

    Missing fields are null, and identical segments are deduplicated. Missing or conflicting
    segments, a total length mismatch or invalid framing produce a row with an ``error`` and a null
    payload. A corrupt file yields the records before the corruption, followed by an error row.
    """
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    schema = ", ".join(
        f"{name} string" for name in [*_HEADER_FIELDS, *_SEGMENT_FIELDS, "error"]
    )
    schema += ", payload binary"
    # Scanning the files twice is cheaper than shuffling or persisting the unsegmented records.
    unsegmented_df, segments = (
        map_partitions(
            files.select("path", "content"),
            functools.partial(_parse_file_batches, segmented),
            schema,
        )
        for segmented in (False, True)
    )
    reassembled_df = map_slices(_reassemble_segments(segments), _decode_records, schema)
    return (
        unsegmented_df.unionByName(reassembled_df)
        .select(*_HEADER_FIELDS, "payload", "error")
        .withColumn("page_id", col("page_id").try_cast("bigint"))
    )


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Copy ``columns`` to each revisit from its response, adding that page id as ``refers_to``.

    If the response is missing, the columns are unchanged and ``refers_to`` is null.
    """
    originals = (
        captures.filter(col("record_type") == "response")
        .groupBy(col("record_id").alias("original_record_id"))
        .agg(F.max(struct("page_id", *columns)).alias("refers_to"))
    )
    original = col("refers_to")
    resolved_columns = {name: coalesce(original[name], name) for name in columns}
    joined_df = lookup(
        captures.drop("refers_to"), originals, "original_record_id", "left"
    )
    return joined_df.withColumns(resolved_columns | {"refers_to": original["page_id"]})


def payload_digest(payload: Column | str) -> Column:
    """Compute the Base32 SHA-1 digest used in WARC. Ten hex digits map to eight Base32 digits."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda x: lpad(conv(x, 16, 32), 8, "0")), ""
    )
    letters = string.ascii_uppercase
    return translate(digits, string.digits + letters[:22], letters + "234567")


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic name-based UUID from a page id and the row's payload digest."""
    name_hash = md5(concat(col(page_id_col).cast("string"), lit(" "), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    segment_no = col("segment_no").try_cast("bigint")
    # Casting to string preserves the bytes and lets blocks be compared and concatenated.
    segment = struct(
        segment_no.alias("number"), col("payload").cast("string").alias("block")
    )
    grouped_df = segments.groupBy(
        coalesce("origin_id", "record_id").alias("origin")
    ).agg(
        F.min(when(segment_no == 1, struct(*_HEADER_FIELDS))).alias("first"),
        F.max(col("total_length").try_cast("bigint")).alias("total_length"),
        sort_array(collect_set(segment)).alias("parts"),
    )
    is_contiguous = col("parts.number").eqNullSafe(expr("sequence(1L, size(parts))"))
    error = when(
        ~is_contiguous | isnull("total_length"), "segments are missing or conflict"
    )
    error = error.when(
        length("payload") != col("total_length"), "the total length is wrong"
    )
    return (
        grouped_df.withColumn("payload", array_join("parts.block", "").cast("binary"))
        .select("origin", "first.*", "payload", error.alias("error"))
        .withColumn("record_id", col("origin"))
    )


def _format(layout: WarcLayout, captures: pa.RecordBatch) -> Columns:
    gzip_members = []
    for capture in captures.to_pylist():
        if capture["url"] is not None:
            capture["url"] = _INVALID_URI_CHARS.sub(
                lambda m: f"%{ord(m[0]):02X}", capture["url"]
            )
        fields = {field: capture[column] for column, field in _HEADER_FIELDS.items()}
        fields["WARC-Profile"] = (
            _REVISIT_PROFILE if capture["record_type"] == "revisit" else None
        )
        block = warc_format.format_response(capture["payload"], layout.chunk_bytes)
        gzip_members += itertools.starmap(
            warc_format.format_record, _split_into_segments(fields, block, layout)
        )
    # A gzip member ends with the high byte of its uncompressed size, which is 0 below 16 MiB. If
    # that byte is nonzero, the line separator becomes padding, which gzip readers skip.
    return {"member": [member.removesuffix(b"\0") for member in gzip_members]}


def _split_into_segments(
    fields: dict, block: bytes, layout: WarcLayout
) -> Iterator[tuple[dict, bytes]]:
    size = layout.segment_bytes
    first, *rest = [block[start : start + size] for start in range(0, len(block), size)]
    yield fields | {"WARC-Segment-Number": 1 if rest else None}, first
    origin_id = fields["WARC-Record-ID"]
    for segment_no, segment in enumerate(rest, 2):
        continuation_fields = {
            "WARC-Record-ID": f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{origin_id}#{segment_no}').urn}>",
            "WARC-Type": "continuation",
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Date": fields["WARC-Date"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_no,
            "WARC-Segment-Total-Length": len(block) if segment_no > len(rest) else None,
        }
        yield continuation_fields, segment


def _parse_file_batches(
    segmented: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield batches of raw segments if ``segmented``, otherwise of decoded unsegmented records."""
    for file_batch in batches:
        for path, content in zip(file_batch["path"], file_batch["content"]):
            records = _read_records(path.as_py(), content.as_py(), segmented)
            for batch in itertools.batched(records, _RECORDS_PER_BATCH):
                yield _to_columnar(
                    batch if segmented else list(map(_extract_payload, batch))
                )


def _read_records(path: str, archive: bytes, segmented: bool) -> Iterator[dict]:
    field_names = {
        column: field.lower()
        for column, field in (_HEADER_FIELDS | _SEGMENT_FIELDS).items()
    }
    try:
        for fields, block in warc_format.parse_records(archive):
            if (field_names["segment_no"] in fields) == segmented:
                yield dict(
                    zip(field_names, map(fields.get, field_names.values())),
                    payload=block,
                )
    except warc_format.FormatError as error:
        if not segmented:
            yield {"error": f"{path}: {error}"}


def _decode_records(records: pa.RecordBatch) -> Columns:
    return _to_columnar(list(map(_extract_payload, records.to_pylist())))


def _extract_payload(record: dict) -> dict:
    """Return the record with its raw block replaced by the decoded payload."""
    if record.get("error") or record["record_type"] == "revisit":
        return record | {"payload": None}
    is_http = (
        (record["block_type"] or _HTTP_CONTENT_TYPE)
        .lower()
        .startswith(_HTTP_CONTENT_TYPE)
    )
    if record["record_type"] != "response" or not is_http:
        return record
    try:
        return record | {"payload": warc_format.parse_response(record["payload"])}
    except warc_format.FormatError as error:
        return record | {"payload": None, "error": str(error)}


def _to_columnar(records: Sequence[dict]) -> Columns:
    column_names = [*_HEADER_FIELDS, *_SEGMENT_FIELDS, "error", "payload"]
    return {name: [record.get(name) for record in records] for name in column_names}

"""Read and parse web archives in the WARC format (ISO 28500)."""

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES = 8 * 2**20
_HEADER_VALUE_PATTERN = r"[ \t]*(.*[^ \t\r\n])?"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path`, returning each record's `file` and raw bytes (`record`).

    Each file is read by a single task and must be under 2 GB; archives are conventionally split at 1 GB. A corrupt file
    fails the job, since record boundaries cannot be determined after the corruption.
    """

    def extract_records(batches):
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                for records in _iter_record_batches(
                    gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream,
                    file_path,
                ):
                    yield pa.record_batch(
                        {"file": [file_path] * len(records), "record": records}
                    )

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(extract_records, "file string, record binary")


def _iter_record_batches(stream: BinaryIO, file_path: str) -> Iterator[list[bytes]]:
    records, batch_bytes = [], 0
    while line := stream.readline():
        if not line.strip():
            continue
        header_lines = [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        lengths = [
            field.partition(b":")[2].strip()
            for field in header_lines
            if field.lower().startswith(b"content-length:")
        ]
        if not (line.startswith(b"WARC/") and lengths and lengths[0].isdigit()):
            raise ValueError(
                f"{file_path} has a record without a version line or a length"
            )
        if len(block := stream.read(int(lengths[0]))) < int(lengths[0]):
            raise ValueError(f"{file_path} ends within a record")
        records.append(b"".join([*header_lines, block]))
        if (batch_bytes := batch_bytes + len(records[-1])) >= _BATCH_BYTES:
            yield records
            records, batch_bytes = [], 0
    if records:
        yield records


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary `record` column into one row per record, with null for missing or malformed fields.

    The WARC header provides record_id, record_type, target_uri, date, profile, payload_digest and is_complete, which is
    false if the record is truncated, segmented or shorter than its Content-Length. An HTTP response block is parsed
    into http_status, http_headers (name and value, in order) and payload. Otherwise the whole block is the payload.
    """
    record, block, warc_head, http_head = map(
        F.col, ("record", "block", "warc_head", "http_head")
    )
    declared_size = F.col("declared_size")
    warc_text = _unfold_headers(
        F.make_valid_utf8(F.substring(record, 1, F.col("warc_size")).cast("string"))
    )
    http_text = _unfold_headers(
        F.decode(F.substring(block, 1, F.col("http_size")), "ISO-8859-1")
    )

    def extract_field(name: str) -> Column:
        return F.get(
            F.regexp_extract_all(
                warc_head, F.lit(rf"\n(?di){name}:{_HEADER_VALUE_PATTERN}"), 1
            ),
            0,
        )

    sections_df = (
        raw_df.select(record, _header_length(record).alias("warc_size"))
        .withColumn(
            "warc_head", F.when(F.substring(record, 1, 5) == b"WARC/", warc_text)
        )
        .withColumn("declared_size", extract_field("Content-Length").try_cast("int"))
        .withColumn("block", F.substring(record, F.col("warc_size") + 1, declared_size))
        .withColumn(
            "http_size",
            F.when(F.substring(block, 1, 5) == b"HTTP/", _header_length(block)),
        )
        .withColumn("http_head", http_text)
    )
    is_complete = extract_field("WARC-(?:Truncated|Segment-Number)").isNull() & (
        F.length(block) == declared_size
    )
    names, values = (
        F.regexp_extract_all(
            http_head, F.lit(rf"\n(?d)([^:\s]+):{_HEADER_VALUE_PATTERN}"), group
        )
        for group in (1, 2)
    )
    return sections_df.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        F.lower(extract_field("WARC-Type")).alias("record_type"),
        # Some WARC 1.0 writers put the URI in angle brackets.
        F.btrim(extract_field("WARC-Target-URI"), F.lit("<>")).alias("target_uri"),
        extract_field("WARC-Date").try_cast("timestamp").alias("date"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-Payload-Digest").alias("payload_digest"),
        F.coalesce(is_complete, F.lit(False)).alias("is_complete"),
        F.regexp_extract(http_head, r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        F.arrays_zip(names.alias("name"), values.alias("value")).alias("http_headers"),
        F.substring(block, F.zeroifnull("http_size") + 1, F.length(block)).alias(
            "payload"
        ),
    )


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header that matches `name` case-insensitively. `name` must be lowercase."""
    return F.get(F.filter(headers, lambda entry: F.lower(entry["name"]) == name), 0)[
        "value"
    ]


def _header_length(message: Column) -> Column:
    """Return the header length in bytes, including the first empty line. The body is neither decoded nor searched."""
    # `substring_index` compares bytes, so the message does not need to be valid UTF-8.
    header_text = F.substring_index(
        F.substring_index(message.cast("string"), "\n\r\n", 1), "\n\n", 1
    )
    size = F.octet_length(header_text)
    return size + F.when(F.substring(message, size + 2, 1) == b"\r", 3).otherwise(2)


def _unfold_headers(header_text: Column) -> Column:
    return F.regexp_replace(header_text, r"\r?\n[ \t]+", " ")

"""Read and write WARC 1.1 archives compressed with a Zstandard dictionary.

Compressing each record separately allows random access but gives a poor compression ratio, because every
record repeats the same headers and markup. A dictionary trained on the records stores this content once.
Each file starts with the dictionary in a skippable frame, which makes it self-contained. The
layout follows "Zstandard Compression for WARC Files 1.0" (IIPC).
"""

import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    octet_length,
    sha2,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockaudit.llm.arrays import SLICE_BYTES, iter_rows
from stockaudit.llm.expressions import null_to_empty
from stockaudit.llm.shards import resolve_shard_folder, repartition_by_file
from stockaudit.operators.skew import join_group_aggregates

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
FRAME_HEADER_FORMAT = "<II"
DICTIONARY_BYTES = 110 * 1024
# Dictionary training uses at most this many bytes from each end of a sampled payload, where pages are most similar.
SAMPLE_END_BYTES = 8 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:invalid"
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
    | {
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    sample_records: int = 2_000,
    level: int = 3,
    file_bytes: int = 1024**3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, and return the file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is written
    as a response and the others as revisit records. Smaller payloads and rows with a null id are always responses.
    Duplicate rows produce duplicate records. Null html is written as an empty payload. A null or empty url is
    read back as null, and characters that are invalid in a URI are percent-encoded.

    The dictionary is trained on at most ``sample_records`` records. If the sample is too small for training,
    the files are written without one. A task rolls over to a new file after ``file_bytes``.
    """
    shards = resolve_shard_folder(pages_df.sparkSession, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records_df = _mark_revisits(pages_df, min_revisit_bytes)
    dictionary = _train_dictionary(
        records_df, sample_records / max(1, pages_df.count()), sample_records, date
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level, _load_zstd_dictionary(dictionary), write_checksum=True
        )
        rows = iter_rows(batches, "payload")
        for first_row in rows:
            with shards.create(".warc.zst") as (name, stream):
                count, size = 0, stream.write(_build_dictionary_frame(dictionary))
                for row in chain([first_row], rows):
                    count, size = count + 1, size + stream.write(
                        compressor.compress(_serialize_record(row, date))
                    )
                    if size >= file_bytes:
                        break
            yield pa.record_batch(
                {"file": [name], "n_records": [count], "n_bytes": [size]}
            )

    return shards.commit(
        records_df.mapInArrow(
            write_partition, "file string, n_records long, n_bytes long"
        )
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by :func:`write_archives` into a DataFrame with ``RECORD_SCHEMA``.

    A revisit record has a null ``payload``; ``refers_to`` is the id of the page that stores it. ``payload_bytes``
    and ``payload_digest`` come from the record headers and describe the full payload.
    """
    shards = resolve_shard_folder(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with shards.open(name) as file:
                stream = _open_decompressed(file)
                while stream.peek(1):
                    rows, limit = [], stream.tell() + SLICE_BYTES
                    while stream.peek(1) and stream.tell() < limit:
                        rows.append(_read_record(stream) | {"file": name})
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return repartition_by_file(shards.manifest(spark)).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _mark_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and, for revisits, the ``original`` page. Groups on digests, not payloads."""
    records_df = pages_df.select(
        col("page_id").cast("long"),
        null_to_empty("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumns(
        {"digest": sha2("payload", 256), "payload_bytes": octet_length("payload")}
    )
    originals_df = (
        records_df.where(
            col("page_id").isNotNull() & (col("payload_bytes") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    records_df = join_group_aggregates(
        records_df, originals_df.where("copies > 1").drop("copies"), ["digest"]
    )
    return records_df.withColumn(
        "original", when(col("original.page_id") < col("page_id"), col("original"))
    )


def _train_dictionary(
    records_df: DataFrame, sample_fraction: float, max_records: int, date: str
) -> bytes:
    head_and_tail = concat(
        *(
            substring("payload", start, SAMPLE_END_BYTES)
            for start in (1, -SAMPLE_END_BYTES)
        )
    )
    truncated_payload = when(
        col("payload_bytes") > 2 * SAMPLE_END_BYTES, head_and_tail
    ).otherwise(col("payload"))
    is_sampled = (
        shiftrightunsigned(xxhash64("page_id", "url"), 1) <= sample_fraction * 2.0**63
    )
    sample_rows = (
        records_df.where(is_sampled)
        .withColumn("payload", truncated_payload)
        .take(max_records)
    )
    serialized_records = [
        _serialize_record(row.asDict(recursive=True), date) for row in sample_rows
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, serialized_records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_dictionary_frame(dictionary: bytes) -> bytes:
    return (
        struct.pack(FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(dictionary))
        + dictionary
        if dictionary
        else b""
    )


def _load_zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _serialize_record(row: dict, date: str) -> bytes:
    original = row["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["payload_bytes"],
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else row["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row, row["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(row),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": row["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, row["digest"], date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=punctuation) or UNKNOWN_URI


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response without looking it up."""
    name = f"{_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _open_decompressed(file: pa.NativeFile) -> io.BufferedReader:
    magic, size = struct.unpack(
        FRAME_HEADER_FORMAT, file.read(struct.calcsize(FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        size = 0
        file.seek(0)
    decompressor = zstandard.ZstdDecompressor(_load_zstd_dictionary(file.read(size)))
    return io.BufferedReader(decompressor.stream_reader(file, read_across_frames=True))


def _read_record(stream: io.BufferedReader) -> dict:
    fields = _read_header(stream, b"WARC/")
    block = io.BytesIO(stream.read(int(fields["Content-Length"])))
    if stream.read(4) != b"\r\n\r\n":
        raise ValueError(f"record {fields['WARC-Record-ID']} is cut off")
    http_headers = _read_header(block, b"HTTP/")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": (
            None
            if fields["WARC-Target-URI"] == UNKNOWN_URI
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload": block.read() if fields["WARC-Type"] == "response" else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }


def _read_header(stream: io.BufferedIOBase, protocol: bytes) -> dict[str, str]:
    if not stream.readline().startswith(protocol):
        raise ValueError(f"expected a {protocol.decode()} header")
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return dict(line.split(": ", 1) for line in lines)

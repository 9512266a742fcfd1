"""Tests for WARC archives: round trips, file layout and task retries."""

import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from stockaudit.llm.shards import resolve_shard_folder
from stockaudit.llm.warc import read_archives, write_archives
from tests.builders import values
from tests.llm.samples import pages, generate_text, with_conflicting_columns

# Synthetic payload that mimics the boundary between two WARC records.
TEXT_WITH_FAKE_WARC_HEADER = "x" * 100 + "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"


def test_edge_case_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    long_page = generate_text(1, 1_000) * 1_000
    rows = [
        *[
            (page_id, "http://a.test/", TEXT_WITH_FAKE_WARC_HEADER)
            for page_id in (5, 3, 3, 9, None)
        ],
        *[
            (10, None, None),
            (11, "", ""),
            (12, "http://a.test/é x\r\nWARC-Type: y", "small"),
            (13, "u", "small"),
        ],
        (14, "http://a.test/long", long_page),
    ]
    archive_dir = tmp_path / "with space"
    write_archives(with_conflicting_columns(pages(spark, rows)), archive_dir)
    records_df = read_archives(spark, archive_dir)
    assert values(
        records_df, "page_id", "url", "record_type", "refers_to", "payload"
    ) == sorted(
        [
            *[
                (
                    page_id,
                    "http://a.test/",
                    "response",
                    None,
                    TEXT_WITH_FAKE_WARC_HEADER.encode(),
                )
                for page_id in (3, 3, None)
            ],
            *[(page_id, "http://a.test/", "revisit", 3, None) for page_id in (5, 9)],
            *[(page_id, None, "response", None, b"") for page_id in (10, 11)],
            (
                12,
                "http://a.test/%C3%A9%20x%0D%0AWARC-Type:%20y",
                "response",
                None,
                b"small",
            ),
            (13, "u", "response", None, b"small"),
            (14, "http://a.test/long", "response", None, long_page.encode()),
        ],
        key=repr,
    )
    assert (
        records_df.filter("page_id IN (3, 5)")
        .select("payload_bytes", "payload_digest")
        .distinct()
        .count()
        == 1
    )


def test_each_file_has_dictionary_frame_then_one_frame_per_record(spark, tmp_path):
    template = f"<html><nav>{generate_text(0, 150)}</nav><p>{{}}</p></html>"
    rows = [
        (
            page_id,
            f"http://a.test/{page_id}",
            template.format(generate_text(page_id, 30)),
        )
        for page_id in range(1, 301)
    ]
    manifest = write_archives(
        pages(spark, rows).coalesce(1), tmp_path, file_bytes=120_000
    ).collect()
    assert len(manifest) > 1

    records, frame_bytes = [], 0
    for manifest_entry in manifest:
        data = (tmp_path / manifest_entry.file).read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        assert (magic, len(data)) == (0x184D2A5D, manifest_entry.n_bytes)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        frames = data[8 + dict_size :]
        frame_bytes += len(frames)
        while frames:
            assert (
                zstandard.get_frame_parameters(frames).dict_id
                == dictionary.dict_id()
                != 0
            )
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decompressor.decompress(frames))
            frames = decompressor.unused_data
    assert len(records) == 300 and all(
        record.count(b"WARC/1.1\r\n") == 1 for record in records
    )
    assert 2 * frame_bytes < sum(len(zstandard.compress(record)) for record in records)
    assert values(read_archives(spark, tmp_path), "page_id") == sorted(
        [row[:1] for row in rows], key=repr
    )


def test_empty_input_writes_empty_archive_that_is_not_overwritten(spark, tmp_path):
    write_archives(pages(spark, []), tmp_path)
    assert read_archives(spark, tmp_path).count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archives(pages(spark, [(1, "u", "x")]), tmp_path)


def test_file_from_failed_task_attempt_is_not_committed(spark, tmp_path):
    shard_folder = resolve_shard_folder(spark, tmp_path)

    def write_then_fail_once(batches):
        attempt = TaskContext.get().attemptNumber()
        with shard_folder.create(".txt") as (file_name, stream):
            stream.write(f"attempt {attempt}".encode())
        if attempt == 0:
            raise OSError("stopped for the test")
        yield pa.record_batch({"file": [file_name]})

    (manifest_entry,) = shard_folder.commit(
        spark.range(1, numPartitions=1).mapInArrow(write_then_fail_once, "file string")
    ).collect()
    assert (tmp_path / manifest_entry.file).read_text() == "attempt 1"

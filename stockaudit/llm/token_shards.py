"""Read and write shards of token ids, bit-packed to the minimum width for the vocabulary.

Each shard stores the token ids of consecutive documents. All integers are little-endian::

    blocks          ``block_ids`` token ids each, ``bits`` per id, LSB first; the last block may be shorter
    block offsets   int64: start offset of each block, plus the end offset of the last
    document ids    int64, ascending; omitted for the first ``n_anonymous`` documents, whose id is null
    id offsets      int64: offset of each document's first token, plus the end offset of the last document
    footer          bits, block_ids, n_blocks, n_documents, n_anonymous and a magic number
"""

import math
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64

from stockaudit.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    iter_slices,
)
from stockaudit.llm.expressions import null_to_empty
from stockaudit.llm.shards import resolve_shard_folder, repartition_by_file
from stockaudit.llm.tokens import ID_TYPE, Vocabulary, make_worker_encoder_factory

MAGIC = b"TOKBITS1"
FOOTER_FORMAT = "<5q8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
INDEX_TYPE = np.dtype("<i8")
# A group of eight ids is always byte-aligned, so every eighth id has the same bit offset within its byte.
LANES = 8


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack each id into ``bit_width`` bits, zero-padding the result to a byte boundary."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit in {bit_width} bits")
    groups = np.pad(ids, (0, -len(ids) % LANES)).reshape(-1, LANES)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bit_width, 8)
        shifted = (groups[:, lane].astype("<u8") << np.uint64(shift)).view(np.uint8)
        for byte in range(math.ceil((shift + bit_width) / 8)):
            packed[:, first_byte + byte] |= shifted[byte::8]
    return packed.tobytes()[: math.ceil(len(ids) * bit_width / 8)]


def unpack_bits(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of :func:`pack_bits`."""
    groups = np.empty((math.ceil(count / LANES), LANES), ID_TYPE)
    padded = packed + bytes(bit_width + 8)
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bit_width, 8)
        words = np.ndarray(len(groups), "<u8", padded, first_byte, strides=bit_width)
        groups[:, lane] = (words >> np.uint64(shift)) & np.uint64(2**bit_width - 1)
    return groups.ravel()[:count]


class TokenShard:
    """Random-access reader for one shard. It does not require Spark, so training data loaders can use it too."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_start = file.size() - FOOTER_BYTES
        *footer_fields, magic = struct.unpack(
            FOOTER_FORMAT, file.read_at(FOOTER_BYTES, footer_start)
        )
        if magic != MAGIC:
            raise ValueError("not a complete file of bit-packed token ids")
        self.bits, self._block_ids, n_blocks, n_documents, self.n_anonymous = (
            footer_fields
        )
        section_offsets = lengths_to_offsets(
            np.array([n_blocks + 1, n_documents - self.n_anonymous, n_documents + 1])
        )
        index_bytes = int(section_offsets[-1]) * INDEX_TYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_bytes, footer_start - index_bytes), INDEX_TYPE
        )
        self._block_offsets, self.doc_ids, self.id_offsets = np.split(
            index, section_offsets[1:-1]
        )
        self._file = file

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.id_offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        first_block, n_skipped = divmod(start, self._block_ids)
        begin, end = self._block_offsets[
            [first_block, math.ceil(stop / self._block_ids)]
        ]
        return unpack_bits(
            self._file.read_at(end - begin, begin), self.bits, n_skipped + stop - start
        )[n_skipped:]


def write_token_shards(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    block_ids: int = 65_536,
    text_bytes_per_file: int = 128 * 1024**2,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new folder, sorted by ``doc_id``.

    A null or empty text produces only ``end_id``. Null ``doc_id`` values sort first. Rows with duplicate ids are
    all written, ordered by a hash of their text. Returns the file manifest; ``position`` gives the file order.
    """
    if block_ids <= 0 or block_ids % LANES:
        raise ValueError(f"block_ids must be a positive multiple of {LANES}")
    spark = docs_df.sparkSession
    shards = resolve_shard_folder(spark, folder)
    bit_width = max(vocabulary.size() - 1, end_id, 1).bit_length()
    get_encoder = make_worker_encoder_factory(vocabulary, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        encoded = (
            (chunk["doc_id"], get_encoder().encode(chunk["text"])) for chunk in chunks
        )
        if first_chunk := next(encoded, None):
            with shards.create(".bits") as (name, stream):
                summary = _write_shard(
                    stream, chain([first_chunk], encoded), bit_width, block_ids
                )
            metadata = {"position": TaskContext.get().partitionId(), **summary}
            yield pa.record_batch(
                {"file": [name]}
                | {key: pa.array([n], pa.int64()) for key, n in metadata.items()}
            )

    texts_df = docs_df.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    (text_bytes,) = texts_df.agg(
        F.sum(octet_length("text") + 2 * INDEX_TYPE.itemsize)
    ).first()
    n_files = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil((text_bytes or 0) / text_bytes_per_file),
    )
    # The source partition id acts as a salt, so even heavily duplicated rows can be split across files.
    keyed_df = texts_df.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        n_files, "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    schema = "file string, position long, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
    return shards.commit(
        sorted_df.select("doc_id", "text").mapInArrow(write_partition, schema)
    )


def _write_shard(
    stream: pa.NativeFile,
    chunks: Iterable[tuple[pa.Array, pa.Array]],
    bit_width: int,
    block_ids: int,
) -> dict:
    doc_ids = []
    lengths = []
    block_bytes = []
    pending = np.zeros(0, ID_TYPE)
    for chunk_doc_ids, encoded in chunks:
        data, offsets = to_byte_buffer(encoded)
        doc_ids.append(chunk_doc_ids.drop_null().to_numpy().copy())
        lengths.append(np.diff(offsets) // ID_TYPE.itemsize)
        ids = np.concatenate([pending, data.view(ID_TYPE)])
        *blocks, pending = np.split(ids, range(block_ids, len(ids) + 1, block_ids))
        block_bytes += [stream.write(pack_bits(block, bit_width)) for block in blocks]
    block_bytes.append(stream.write(pack_bits(pending, bit_width)))

    doc_ids = np.concatenate(doc_ids)
    lengths = np.concatenate(lengths)
    index = np.concatenate(
        [
            lengths_to_offsets(np.array(block_bytes)),
            doc_ids,
            lengths_to_offsets(lengths),
        ]
    )
    stream.write(index.astype(INDEX_TYPE).tobytes())
    n_anonymous = len(lengths) - len(doc_ids)
    stream.write(
        struct.pack(
            FOOTER_FORMAT,
            bit_width,
            block_ids,
            len(block_bytes),
            len(lengths),
            n_anonymous,
            MAGIC,
        )
    )
    first_id, last_id = doc_ids[[0, -1]] if len(doc_ids) else (None, None)
    return {
        "n_documents": len(lengths),
        "n_tokens": lengths.sum(),
        "first_doc_id": first_id,
        "last_doc_id": last_id,
    }


def read_token_shards(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``ids`` and ``start``, its token offset across all shards.

    If ``doc_id_range`` is given, only documents in that inclusive range are returned, and only
    the files and blocks that contain them are read.
    """
    shards = resolve_shard_folder(spark, folder)
    # An unpartitioned window is safe here because the manifest has only one row per file.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("position"))
    files_df = shards.manifest(spark).withColumn(
        "start", cumulative_tokens - col("n_tokens")
    )
    if doc_id_range:
        files_df = files_df.filter(
            (col("last_doc_id") >= doc_id_range[0])
            & (col("first_doc_id") <= doc_id_range[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with shards.open(entry["file"]) as file:
                yield from _iter_document_batches(
                    TokenShard(file), entry["start"], doc_id_range
                )

    return repartition_by_file(files_df).mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _iter_document_batches(
    shard: TokenShard, file_start: int, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.concat_arrays(
        [pa.nulls(shard.n_anonymous, pa.int64()), pa.array(shard.doc_ids)]
    )
    start, stop = 0, len(doc_ids)
    if doc_id_range:
        start = shard.n_anonymous + np.searchsorted(
            shard.doc_ids, doc_id_range[0], "left"
        )
        stop = shard.n_anonymous + np.searchsorted(
            shard.doc_ids, doc_id_range[1], "right"
        )
    while start < stop:
        batch_end = min(
            stop,
            np.searchsorted(
                shard.id_offsets,
                shard.id_offsets[start] + SLICE_BYTES // ID_TYPE.itemsize,
            ),
        )
        offsets = shard.id_offsets[start : batch_end + 1]
        ids = to_binary_array(shard.ids(offsets[0], offsets[-1]), offsets - offsets[0])
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:batch_end],
                "start": file_start + offsets[:-1],
                "ids": ids,
            }
        )
        start = batch_end

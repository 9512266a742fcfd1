"""Tests for token shards: bit packing, round trips and random access."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from stockaudit.llm.token_shards import (
    TokenShard,
    pack_bits,
    read_token_shards,
    unpack_bits,
    write_token_shards,
)
from stockaudit.llm.tokens import Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_matches_big_integer_reference_at_every_bit_width(bits):
    for count in (0, 1, 7, 8, 61):
        ids = np.random.default_rng(count).integers(0, 2**bits, count, dtype=np.uint32)
        expected_int = sum(
            int(value) << position * bits for position, value in enumerate(ids)
        )
        packed = pack_bits(ids, bits)
        assert packed == expected_int.to_bytes((count * bits + 7) // 8, "little")
        assert unpack_bits(packed, bits, count).tolist() == ids.tolist()


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], np.uint32), 3)


def read_shards(spark, shard_dir, doc_id_range=None):
    rows = read_token_shards(spark, shard_dir, doc_id_range).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    spark, tmp_path, byte_vocabulary
):
    long_text = generate_text(1, 1_000) * 800
    rows = [
        (None, "no id"),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        (50, long_text),
        *[(60, "copy")] * 40,
    ]
    write_token_shards(
        with_conflicting_columns(documents(spark, rows)),
        tmp_path,
        byte_vocabulary,
        2,
        block_ids=4_096,
    )

    tokenizer = Tokenizer.from_str(byte_vocabulary.definition)
    expected = []
    start = 0
    for doc_id, text in rows:
        expected.append(
            (
                doc_id,
                start,
                tokenizer.encode(text or "", add_special_tokens=False).ids + [2],
            )
        )
        start += len(expected[-1][2])
    assert read_shards(spark, tmp_path) == expected
    assert read_shards(spark, tmp_path, (-1, 2)) == expected[4:8]
    assert read_shards(spark, tmp_path, (51, 59)) == []


def test_small_vocabulary_uses_minimal_bit_width_and_supports_random_access(
    spark, tmp_path
):
    tokenizer = Tokenizer(
        models.WordLevel({str(digit): digit for digit in range(5)}, unk_token="0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    ids = np.random.default_rng(0).integers(0, 5, 4_000).tolist()
    docs_df = documents(spark, [(1, " ".join(map(str, ids)))])
    (manifest_entry,) = write_token_shards(
        docs_df, tmp_path, Vocabulary(tokenizer.to_str(), True), 5, block_ids=1_000
    ).collect()

    with pa.OSFile(str(tmp_path / manifest_entry.file)) as file:
        shard = TokenShard(file)
        assert shard.bits == 3 and file.size() < 4_001 * 3 / 8 + 200
        for start, stop in [
            (0, 0),
            (0, 4_001),
            (999, 1_001),
            (1_000, 2_000),
            (3_993, 4_001),
            (4_001, 4_001),
        ]:
            assert shard.ids(start, stop).tolist() == [*ids, 5][start:stop]
        with pytest.raises(IndexError):
            shard.ids(0, 4_002)


def test_empty_input_writes_no_shards(spark, tmp_path, byte_vocabulary):
    assert (
        write_token_shards(documents(spark, []), tmp_path, byte_vocabulary, 2).count()
        == 0
    )
    assert read_shards(spark, tmp_path) == []

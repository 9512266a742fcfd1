"""Tests for sequence packing, checked against a naive best-fit decreasing implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockaudit.llm.packing import (
    assemble_sequences,
    best_fit_pack,
    chunk_documents,
    plan_packing,
)
from tests.builders import values
from tests.llm.samples import table, with_conflicting_columns

CAPACITY = 50


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_load)] += length
    return sorted(loads)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_plan_matches_naive_best_fit_decreasing(case):
    capacity, lengths = case
    plan = list(plan_packing(Counter(lengths), capacity))
    loads = Counter()
    for rank, length in enumerate(sorted(lengths, reverse=True)):
        placement = [step for step in plan if step.first_rank <= rank][-1]
        sequence_offset, position = divmod(
            rank - placement.first_rank, placement.per_sequence
        )
        assert placement.length == length
        assert (
            loads[placement.first_sequence + sequence_offset]
            == placement.offset + position * length
        )
        loads[placement.first_sequence + sequence_offset] += length
    assert sorted(loads.values()) == best_fit_loads(lengths, capacity)
    assert sorted(loads) == list(range(len(loads)))


def test_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(1, 10**12 // length) for length in range(1, 4_097)
    }
    assert len(list(plan_packing(histogram, 4_096))) < 30_000


def create_tokens_df(spark, rows):
    return spark.createDataFrame(
        table(rows, doc_id=pa.int64(), ids=pa.binary())
    ).repartition(3)


def test_packs_every_token_once_and_matches_best_fit_loads(spark):
    rng = random.Random(2)
    sizes = (
        [rng.randint(1, 60) for _ in range(200)]
        + [7] * 200
        + [CAPACITY, 2 * CAPACITY, 10_001, 0]
    )
    rows = [
        (doc_id, np.arange(size, dtype="<u4").tobytes())
        for doc_id, size in enumerate(sizes)
    ]
    rows += [rows[0], (None, rows[1][1]), (-1, None)]
    chunks_df = chunk_documents(
        with_conflicting_columns(create_tokens_df(spark, rows)), CAPACITY
    )
    packed_df = best_fit_pack(chunks_df, CAPACITY)

    chunk_bytes = 4 * CAPACITY
    expected = [
        (doc_id, offset // 4, ids[offset : offset + chunk_bytes])
        for doc_id, ids in rows
        for offset in range(0, len(ids or b""), chunk_bytes)
    ]
    assert values(packed_df, "doc_id", "start", "ids") == sorted(expected, key=repr)
    assert packed_df.filter(
        "row = 'clash' AND rank = 'clash' AND `a.b` = 'clash'"
    ).count() == len(expected)

    sequences = defaultdict(bytes)
    for chunk in packed_df.orderBy("offset").collect():
        assert 4 * chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += chunk.ids
    expected_loads = best_fit_loads([len(ids) // 4 for *_, ids in expected], CAPACITY)
    assert sorted(len(ids) // 4 for ids in sequences.values()) == expected_loads
    assert (
        dict(values(assemble_sequences(packed_df), "sequence_id", "ids")) == sequences
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        best_fit_pack(
            chunk_documents(create_tokens_df(spark, []), CAPACITY), CAPACITY
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 pieces"):
        best_fit_pack(
            chunk_documents(create_tokens_df(spark, [(1, bytes(40))]), CAPACITY), 9
        )

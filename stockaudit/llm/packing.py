"""Best-fit decreasing bin packing of documents into fixed-capacity sequences, without unnecessary truncation.

A chunk's placement depends only on its length and its rank. Spark therefore computes a histogram of
chunk lengths, the packing plan is built from that histogram, and Spark ranks the chunks and looks each
one up in the plan. The result matches a single best-fit pass over the whole corpus, with no wasted
space at partition boundaries, and the size of the plan depends only on the capacity.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024), for the segment tree.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from stockaudit.llm.expressions import unpack_row
from stockaudit.llm.tokens import ID_TYPE, token_count
from stockaudit.sources.scratch import materialize_as_parquet

# Approximate maximum size of a ranking group, as a fraction of a shuffle partition.
GROUP_SIZE_FRACTION = 0.25


def chunk_documents(docs: DataFrame, capacity: int) -> DataFrame:
    """Split each row's ``ids`` into chunks, one row each, with a ``piece`` index, ``start`` and ``length``.

    Only documents longer than ``capacity`` are split, into full chunks and a final one that may be shorter.
    Rows with null or empty ids produce no chunks.
    """
    tokens_df = docs.select(struct("*").alias("row"), token_count("ids").alias("total"))
    indices = when(
        col("total") > 0, sequence(lit(0), ((col("total") - 1) / capacity).cast("int"))
    )
    start = col("piece").cast("long") * capacity
    chunk = struct(
        "piece",
        start.alias("start"),
        least(col("total") - start, lit(capacity)).alias("length"),
        substring(
            "row.ids",
            (start * ID_TYPE.itemsize + 1).cast("int"),
            capacity * ID_TYPE.itemsize,
        ).alias("ids"),
    )
    return unpack_row(tokens_df.select("*", explode(indices).alias("piece")), chunk)


def best_fit_pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (consecutive from 0) and an ``offset`` within that sequence.

    Expects the output of :func:`chunk_documents`; the ``ids`` column is optional. Ties in length are broken
    by a hash of ``doc_id`` and ``piece``. Duplicate rows and null ids are packed like any other row.
    Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    hash_key = xxhash64("doc_id", "piece").alias("key")
    keyed_df = materialize_as_parquet(
        chunks.select(struct("*").alias("row"), col("length").cast("long"), hash_key)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    return unpack_row(
        _rank_by_length(keyed_df, histogram),
        _lookup_placement(col("rank"), list(plan_packing(histogram, capacity))),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id")))
    return packed_df.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def _rank_by_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank rows from 0 by descending length. Frequent lengths are salted into groups that are ranked separately.

    There are at most ``capacity + partitions / GROUP_SIZE_FRACTION`` groups, which bounds the size of both
    broadcasts and of the unpartitioned window.
    """
    spark = df.sparkSession
    rows_per_group = (
        sum(histogram.values())
        * GROUP_SIZE_FRACTION
        / int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    counts = {
        "length": list(histogram),
        "groups": [math.ceil(count / rows_per_group) for count in histogram.values()],
    }
    splits_df = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in counts.items()}
        )
    )
    df = df.join(broadcast(splits_df), "length").withColumn(
        "group", pmod("key", "groups")
    )

    group_keys = ["length", "group"]
    preceding_rows = F.sum("count").over(Window.orderBy(desc("length"), "group")) - col(
        "count"
    )
    offsets_df = (
        df.groupBy(*group_keys)
        .count()
        .select(*group_keys, preceding_rows.alias("before"))
    )
    rank_in_group = row_number().over(Window.partitionBy(*group_keys).orderBy("key"))
    return df.join(broadcast(offsets_df), group_keys).withColumn(
        "rank", col("before") + rank_in_group - 1
    )


@dataclass(frozen=True)
class Placement:
    """Maps equal-length chunks, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` in each."""

    first_rank: int
    length: int
    per_sequence: int
    first_sequence: int
    offset: int


def _lookup_placement(rank: Column, plan: list[Placement]) -> Column:
    table = (
        np.array([astuple(placement) for placement in plan], np.int64).reshape(-1, 5).T
    )

    @arrow_udf("sequence_id long, offset long")
    def lookup_ranks(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        first_rank, length, per_sequence, first_sequence, offset = table[
            :, table[0].searchsorted(ranks, "right") - 1
        ]
        sequence_index, slot = np.divmod(ranks - first_rank, per_sequence)
        columns = [first_sequence + sequence_index, offset + slot * length]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup_ranks(rank)


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield the best-fit decreasing placements for a histogram of chunk lengths.

    The best-fit sequence for a chunk remains the best fit for the next chunk of that length until it runs
    out of space, and sequences with equal free space are interchangeable, so whole ranges of sequences are
    filled in one step. Each length splits at most two ranges, so there are at most twice ``capacity`` of them.
    """
    sequences, rank = _OpenSequences(capacity), 0
    sequences.add(capacity, range(sum(histogram.values())))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, sequence_ids = sequences.take_tightest(length)
            per_sequence = min(free_space // length, remaining)
            filled = sequence_ids[: remaining // per_sequence]
            yield Placement(
                rank, length, per_sequence, filled.start, capacity - free_space
            )
            sequences.add(free_space, sequence_ids[len(filled) :])
            sequences.add(free_space - per_sequence * length, filled)
            rank = rank + per_sequence * len(filled)
            remaining = remaining - per_sequence * len(filled)


class _OpenSequences:
    """Ranges of sequence ids indexed by free space, with a segment tree of the maximum free space per subtree."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range with the least free space that still fits ``length``, in logarithmic time."""
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf
        sequence_ids = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence_ids

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )

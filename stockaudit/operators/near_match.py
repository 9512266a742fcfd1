"""Exact nearest-match search within edit distance 2, without comparing all pairs in large groups.

Strings within two edits share a *deletion variant*: what remains after deleting up to two characters from
each (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Both sides are
therefore joined on their deletion variants. Two optimizations keep that join small:

* The edits lie where the two strings first differ, scanning from the left and from the right. Characters
  are therefore deleted only at *branch positions*, where a string diverges from a prefix or suffix that it
  shares with some string on the other side. Even a long string has few of these.
* Candidates that produce the same variant by deleting the same positions are all reached by the same
  number of edits. Only the smallest of them can be the best match, so only that one is indexed.

Small groups are compared pairwise, which is cheaper than building the index.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    levenshtein,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from stockaudit import settings
from stockaudit.operators.aggregates import first_per_group
from stockaudit.operators.skew import join_group_aggregates, lookup
from stockaudit.sources.scratch import materialize

MAX_EDITS = 2
# Groups with up to this many texts and candidates in total are compared pairwise.
MAX_PAIRED_GROUP = 256
# Approximate number of index rows per text. Only used to size tasks.
ROWS_PER_TEXT = 10


def nearest_within_two_edits(
    texts_df: DataFrame, candidates_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Match each ``text`` to the ``candidate`` in its group with the smallest Levenshtein ``distance``.

    Ties go to the smallest candidate. Both columns are null if no candidate is within two edits. The inputs
    are read several times, so they should be materialized; their rows must be distinct and free of nulls.
    """
    tagged_candidates_df = candidates_df.select(
        *group_keys, col("candidate").alias("text"), lit(True).alias("is_candidate")
    )
    combined_df = tagged_candidates_df.unionByName(
        texts_df.select(*group_keys, "text", lit(False).alias("is_candidate"))
    )
    group_sizes_df = combined_df.groupBy(*group_keys).agg(
        count("*").alias("members"), count_if("is_candidate").alias("offers")
    )
    # Give each large group a surrogate key so that the many index rows need not carry its key columns.
    group_id = when(
        col("members") > MAX_PAIRED_GROUP, monotonically_increasing_id()
    ).alias("group_no")
    groups_df = materialize(
        group_sizes_df.filter("offers > 0 AND offers < members").select(
            *group_keys, group_id
        )
    )
    combined_df = materialize(lookup(combined_df, groups_df, group_keys, "inner"))

    small_groups_df = combined_df.filter("group_no IS NULL")
    small_candidates_df = small_groups_df.filter("is_candidate").select(
        *group_keys, col("text").alias("candidate")
    )
    matches_df = _select_nearest(
        small_groups_df.filter("NOT is_candidate").join(
            small_candidates_df, list(group_keys)
        ),
        group_keys,
    )
    large_groups_df = combined_df.filter("group_no IS NOT NULL").drop(*group_keys)
    if row_count := large_groups_df.count():
        index_matches_df = _select_nearest(
            _pair_by_deletion_variant(large_groups_df, row_count), ["group_no"]
        )
        matches_df = matches_df.unionByName(
            lookup(index_matches_df, groups_df.dropna(), ["group_no"], "inner").drop(
                "group_no"
            )
        )
    return texts_df.join(matches_df, [*group_keys, "text"], "left")


def _select_nearest(pairs_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    distance = levenshtein("text", "candidate", MAX_EDITS).alias("distance")
    matches_df = pairs_df.select(*group_keys, "text", "candidate", distance).filter(
        col("distance") >= 0
    )
    return first_per_group(matches_df, [*group_keys, "text"], ["distance", "candidate"])


def _pair_by_deletion_variant(combined_df: DataFrame, row_count: int) -> DataFrame:
    """Pair each ``text`` with the candidates in its ``group_no`` that share a variant and could be its best match."""
    # Set the partition count explicitly, because Spark cannot anticipate how far the rows will explode.
    spark = combined_df.sparkSession
    num_partitions = max(
        row_count * ROWS_PER_TEXT // settings.TASK_ROWS.value(spark),
        spark.sparkContext.defaultParallelism,
    )
    branches_df = _with_branch_positions(
        combined_df.repartition(num_partitions, "group_no", "text"), ["group_no"]
    )
    variants_df = _with_remainders(materialize(branches_df))

    # A single shuffle serves both the index aggregation and the join.
    join_keys = ["remainder", "group_no"]
    candidate_variants_df, query_variants_df = (
        variants_df.filter(predicate).repartition(num_partitions, *join_keys)
        for predicate in ("is_candidate", "NOT is_candidate")
    )
    index_df = candidate_variants_df.groupBy(*join_keys, "first", "second").agg(
        F.min("text").alias("candidate")
    )
    return query_variants_df.select(*join_keys, "text").join(
        index_df.select(*join_keys, "candidate"), join_keys
    )


def _with_branch_positions(
    combined_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add each text's 1-based branch positions as ``from_left`` and ``from_right``.

    ``path`` is a hash of the prefix or suffix scanned so far. A hash collision only adds extra branch positions.
    """
    prefixes_df = (
        combined_df.selectExpr(
            "*", "stack(2, true, text, false, reverse(text)) AS (is_forward, reading)"
        )
        .withColumn("agreed", expr("explode(sequence(0, length(text)))"))
        .withColumn(
            "path", xxhash64(*group_keys, "is_forward", expr("left(reading, agreed)"))
        )
        .withColumn(
            "next",
            expr("ascii(substr(reading, agreed + 1, 1)) - int(agreed = length(text))"),
        )
    )
    # Also keep paths at which all texts end, so that exact matches are not lost.
    is_branch_sql = "some(is_candidate) AND NOT every(is_candidate) AND (min(next) < max(next) OR max(next) < 0) AS is_fork"
    branch_paths_df = (
        prefixes_df.groupBy("path")
        .agg(expr(is_branch_sql))
        .filter("is_fork")
        .select("path")
    )
    branch_prefixes_df = join_group_aggregates(
        prefixes_df.drop("reading", "next"), branch_paths_df, ["path"], "left_semi"
    )
    return branch_prefixes_df.groupBy(*group_keys, "text", "is_candidate").agg(
        expr(
            "collect_list(agreed + 1) FILTER (WHERE is_forward AND agreed < length(text)) AS from_left"
        ),
        expr(
            "collect_list(length(text) - agreed) FILTER (WHERE NOT is_forward) AS from_right"
        ),
    )


def _with_remainders(forked: DataFrame) -> DataFrame:
    """Explode to one row per pair of deletion positions ``first`` and ``second``, with the variant's hash.

    Position 0 means no deletion. When two texts differ by two adjacent inserted characters, the second
    position need not be a branch position.
    """

    def delete_char_at(text: str, position: str) -> str:
        return f"concat(left({text}, {position} - 1), substr({text}, {position} + 1))"

    return (
        forked.withColumn("first", expr("explode(array_append(from_left, 0))"))
        .withColumn(
            "second",
            expr("explode(array_union(from_right, array(0, first + int(first > 0))))"),
        )
        .filter("second = 0 OR (first < second AND second <= length(text))")
        .withColumn("remainder", expr(delete_char_at("text", "second")))
        .withColumn("remainder", xxhash64(expr(delete_char_at("remainder", "first"))))
    )

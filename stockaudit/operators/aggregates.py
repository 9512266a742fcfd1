"""Aggregations, running totals and ranks. Null is treated as a regular value in every grouping column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lead,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DecimalType

from stockaudit.functions.rows import SORT_PREFIX, quoted, sort_prefix
from stockaudit.operators.skew import join_group_aggregates
from stockaudit.sources.scratch import materialize

# A decimal of up to 13 digits fits in 44 bits. Split into upper and lower halves, it can be summed as two
# longs that do not overflow until a single group has two trillion rows.
SPLIT_DIGITS = 13
LOWER_BITS = 22
LOWER_MASK = 2**LOWER_BITS - 1


def sum_by(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], *others: Column
) -> DataFrame:
    """Group by ``keys`` and sum each measure under its own name, followed by any other aggregates."""
    return rows.groupBy(*keys).agg(
        *[expr(f"sum({name}) AS {name}") for name in map(quoted, measures)], *others
    )


def zero_test_sums_by(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], *others: Column
) -> DataFrame:
    """Aggregate like :func:`sum_by`, but faster, for callers that only check whether each sum is 0, null or neither.

    Spark stores a decimal sum of over 18 digits as a big integer that it rebuilds for every row. This sums
    the upper and lower bits as longs instead, which is also exact and half as wide in the shuffle.
    The result is not the actual sum, but a number that is 0 or null exactly when the sum is.
    """
    measure_types = [rows.schema[name].dataType for name in measures]
    if not all(
        isinstance(dtype, DecimalType) and dtype.precision <= SPLIT_DIGITS
        for dtype in measure_types
    ):
        return sum_by(rows, keys, measures, *others)

    unscaled_exprs, zero_tests = [], []
    for name, dtype in zip(map(quoted, measures), measure_types):
        unscaled_exprs.append(
            f"IF({name} = 0, 0L, CAST({name} * {10**dtype.scale} AS BIGINT)) AS {name}"
        )
        upper_sum = f"sum({name} >> {LOWER_BITS})"
        lower_sum = f"sum({name} & {LOWER_MASK})"
        zero_tests.append(
            expr(
                f"({upper_sum} + ({lower_sum} >> {LOWER_BITS})) | ({lower_sum} & {LOWER_MASK}) AS {name}"
            )
        )
    passthrough_cols = [quoted(name) for name in rows.columns if name not in measures]
    return (
        rows.selectExpr(*passthrough_cols, *unscaled_exprs)
        .groupBy(*keys)
        .agg(*zero_tests, *others)
    )


def distinct_combinations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``."""
    return rows.select(*columns).distinct()


def distinct_key_members(rows: DataFrame, key: Column, member_col: str) -> DataFrame:
    """Return the distinct pairs of a computed ``key`` and ``member_col``."""
    return rows.select(key.alias("key"), member_col).distinct()


def duplicate_keys(pairs_df: DataFrame) -> DataFrame:
    """Return non-null keys from :func:`distinct_key_members` with multiple ``members``, counting null members."""
    return (
        pairs_df.groupBy("key")
        .agg(count("key").alias("members"))
        .filter(col("members") > 1)
    )


def running_sums(
    rows: DataFrame, keys: Sequence[str], period_col: str, measures: Sequence[str]
) -> DataFrame:
    """Replace each measure with its running total up to and including the row's period. Null periods sort first.

    ``rows`` must already be aggregated by key and period, so that a window holds one row per period.
    The result has a ``SORT_PREFIX`` column, which lets :func:`period_window` avoid another shuffle.
    Input that is already partitioned by the keys is not shuffled at all.
    """
    partition_sql = ", ".join(map(quoted, [SORT_PREFIX, *keys]))
    window_sql = f"PARTITION BY {partition_sql} ORDER BY {quoted(period_col)} ROWS UNBOUNDED PRECEDING"
    rows = rows.select(sort_prefix(keys), "*")
    passthrough_cols = [quoted(name) for name in rows.columns if name not in measures]
    total_exprs = [
        f"sum({name}) OVER ({window_sql}) AS {name}" for name in map(quoted, measures)
    ]
    return rows.selectExpr(*passthrough_cols, *total_exprs)


def period_window(keys: Sequence[str], period_col: str) -> WindowSpec:
    """Build a window over the result of :func:`running_sums`, partitioned by its keys or a superset of them."""
    return Window.partitionBy(SORT_PREFIX, *keys).orderBy(period_col)


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``place_no``.

    Each input partition is limited to ``k`` rows per group before the final shuffle, so a hot key causes no
    skew. Spark does this automatically up to a threshold on ``k``; above it, the limit is applied explicitly.
    """

    def limit_per_group(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(sort_prefix(group_keys), *group_keys).orderBy(*order_by)
        )
        return df.withColumn("place_no", row_number).filter(col("place_no") <= k)

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows.withColumn("_origin", spark_partition_id()), [*keys, "_origin"]
        ).drop("_origin")
    return limit_per_group(rows, keys)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(rows, keys, order_by, 1).drop("place_no")


def with_next_row(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``next``, a struct of the ``order_by`` columns of the group's next row, or null for the last row.

    The ``order_by`` values must be unique within a group. Rows are range-partitioned, so a hot key spans
    many tasks. Only a group's first row in each partition is joined back to its preceding partition.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    sort_key = struct(*order_by)
    range_keys = [*keys, "_range"]
    range_starts_df = partitioned_df.groupBy(*range_keys).agg(
        F.min(sort_key).alias("_first")
    )
    next_starts_df = range_starts_df.select(
        *range_keys,
        lead("_first")
        .over(Window.partitionBy(*keys).orderBy("_range"))
        .alias("_later"),
    )
    lead_df = partitioned_df.withColumn(
        "next", lead(sort_key).over(Window.partitionBy(*range_keys).orderBy(*order_by))
    )
    joined_df = join_group_aggregates(
        lead_df, next_starts_df.filter("_later IS NOT NULL"), range_keys
    )
    return joined_df.withColumn("next", coalesce("next", "_later")).drop(
        "_range", "_later"
    )


def rank_descending(
    rows: DataFrame, keys: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank in its group: 1 plus the number of rows with a higher score, so ties share a rank.

    The window runs over a group's distinct scores instead of its rows. This suits counts and
    fixed-precision scores, which have low cardinality regardless of the row count.
    """
    higher_scores_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1
    rows = materialize(rows)
    ranks_df = (
        rows.groupBy(*keys, score_col)
        .count()
        .select(*keys, score_col, rank.alias(output_col))
    )
    return join_group_aggregates(rows, ranks_df, [*keys, score_col])

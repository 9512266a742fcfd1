"""Test joins and aggregates for correctness, and for partition balance when a hot key holds a third of the rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, xxhash64

from stockaudit import settings
from stockaudit.operators import aggregates
from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.operators.shaping import limit_rows, union_distinct
from stockaudit.operators.skew import group_in_chunks, lookup
from tests.builders import make_arrow_table, make_dataframe, make_posting, values
from tests.comparison import assert_same_table
from tests.odd_tables import generate_edge_case_tables

MAX_QUANTITY = Decimal("9999999999.999")


@pytest.fixture
def shuffle_only(configure):
    """Disable broadcast joins and adaptive partition coalescing, and lower the hot key threshold."""
    configure(settings.BROADCAST_BYTES.key, 0)
    configure(settings.HOT_KEY_ROWS.key, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)


def create_skewed_df(spark, hot_key):
    """Return a DataFrame in which a third of the rows have key ``hot_key`` (exact duplicates if it is a constant)."""
    return spark.range(0, 30_000, numPartitions=48).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_null_safe_join(spark, shuffle_only, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    df = spark.range(0, 3_000, numPartitions=5).selectExpr(key_expr)
    lookup_df = spark.range(600).selectExpr("nullif(id % 500, 3) AS key", "id AS value")
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"), expr("key <=> other"), how
    ).drop("other")
    assert_same_table(
        lookup(df, lookup_df, ["key"], how).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize(
    "hot_key", ["7", "NULL", "-1"], ids=["matched", "null", "unmatched"]
)
def test_lookup_distributes_hot_key_across_partitions(spark, shuffle_only, hot_key):
    joined_df = lookup(
        create_skewed_df(spark, hot_key),
        spark.range(5_000).selectExpr("id AS key", "id AS value"),
        ["key"],
    )
    partition_sizes = [
        row.rows
        for row in joined_df.groupBy(spark_partition_id())
        .agg(expr("count(*) rows"))
        .collect()
    ]
    assert len(partition_sizes) == 8 and sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 5


def test_lookup_distributes_hot_key_when_input_is_partitioned_by_join_key(
    spark, shuffle_only
):
    df = (
        spark.range(30_000)
        .selectExpr("id", "IF(id % 3 = 0, 7, id % 5000) AS key")
        .repartition(48, "key")
    )
    joined_df = lookup(df, spark.range(5_000).selectExpr("id AS key"), ["key"])
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < (
        30_000 / 5,
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL", "id"], ids=["hot", "null", "none"])
def test_group_in_chunks_matches_plain_group_by(
    spark, shuffle_only, configure, hot_key
):
    configure(settings.TASK_ROWS.key, 2_000)
    df = create_skewed_df(spark, hot_key).coalesce(4)
    counts_df = group_in_chunks(
        df, ["key"], lambda chunk_df: chunk_df.groupBy("key").count()
    )
    assert_same_table(counts_df.toArrow(), df.groupBy("key").count().toArrow())


@pytest.mark.parametrize("k", [3, 1_001])
def test_top_k_per_group_limits_each_partition_before_shuffle(spark, capsys, k):
    df = spark.range(0, 9_000, numPartitions=4).selectExpr(
        "id", "id % 100 = 0 AS is_rare"
    )
    top_k_df = aggregates.top_k_per_group(df, ["is_rare"], [desc("id")], k)
    groups = [
        [i for i in range(8_999, -1, -1) if (i % 100 == 0) == is_rare]
        for is_rare in (False, True)
    ]
    assert set(values(top_k_df, "place_no", "id")) == {
        row for group in groups for row in enumerate(group[:k], 1)
    }
    top_k_df.explain()
    plan = capsys.readouterr().out
    assert "Partial" in plan or plan.count("Window [") == 2


def test_with_next_row_crosses_range_partitions_of_hot_key(spark, shuffle_only):
    df = spark.range(900).selectExpr("id", "IF(id < 600, NULL, id DIV 3) AS key")
    next_ids = dict(
        values(aggregates.with_next_row(df, ["key"], ["id"]), "id", "next.id")
    )
    assert next_ids == {
        n: None if n >= 599 and n % 3 == 2 else n + 1 for n in range(900)
    }


def test_union_distinct_deduplicates_within_and_across_inputs(spark):
    left_df = spark.sql("VALUES (1, 'a'), (1, 'a'), (NULL, 'b') AS t(n, text)")
    right_df = spark.sql("VALUES ('b', NULL), ('a', 2) AS t(text, n)")
    assert values(union_distinct(left_df, right_df, left_df), "*") == [
        (1, "a"),
        (2, "a"),
        (None, "b"),
    ]


@pytest.mark.parametrize("limit", [1, 1_001])
def test_limit_rows_preserves_invalid_utf8_and_complex_types(spark, limit):
    df = spark.range(1).selectExpr(
        "string(X'41FF42') AS text", "map(1, 'a') AS entries"
    )
    assert values(limit_rows(df, limit), F.hex("text"), "entries") == [
        ("41FF42", {1: "a"})
    ]


@pytest.mark.parametrize(
    "rows, width, is_shuffled", [(10, 10, False), (100, 10, True), (10, 100, True)]
)
def test_lookup_broadcasts_only_within_size_threshold(
    spark, shuffle_only, configure, capsys, rows, width, is_shuffled
):
    configure(settings.BROADCAST_BYTES.key, 1_000)
    lookup(
        spark.range(50), spark.range(rows).withColumn("text", lit("x" * width)), ["id"]
    ).explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_shuffled


@pytest.mark.parametrize(
    "budget, fewest, most", [(10**6, 100, 105), (500, 101, 400), (50, 1_000, 1_000)]
)
def test_bloom_filter_keeps_all_matches_and_more_false_positives_as_budget_shrinks(
    spark, configure, budget, fewest, most
):
    configure(settings.BROADCAST_BYTES.key, budget)
    df = spark.range(1_000)
    keys_df = spark.range(100)
    key_hash = xxhash64("id")
    bloom_filter = KeyBloomFilter(keys_df.union(keys_df))
    filtered_ids = values(bloom_filter.narrow(df, key_hash), "id")
    flagged_df = bloom_filter.mark(df, key_hash, "near")
    assert (
        set(values(keys_df, "id")) <= set(filtered_ids)
        and fewest <= len(filtered_ids) <= most
    )
    assert (
        flagged_df.count() == 1_000
        and values(flagged_df.filter("near"), "id") == filtered_ids
    )


def test_zero_test_sums_agree_with_exact_sums(spark):
    carry = Decimal(2**aggregates.LOWER_BITS) / 1000
    groups = [
        [None],
        [0, None],
        ["0.001"],
        ["-0.001"],
        ["0.001", "-0.001"],
        [carry],
        [-carry],
        [carry / 2, carry / 2],
        [carry / 2, carry / 2, -carry],
        [MAX_QUANTITY, MAX_QUANTITY, -MAX_QUANTITY],
        [MAX_QUANTITY, "-9999999999.998", "-0.001"],
    ]
    rows = [
        (key, None if value is None else Decimal(value))
        for key, group in enumerate(groups)
        for value in group
    ]
    df = spark.createDataFrame(rows, "key int, quantity decimal(13,3)")
    expected, actual = (
        values(sum_fn(df, ["key"], ["quantity"]), "key", col("quantity") == 0)
        for sum_fn in (aggregates.sum_by, aggregates.zero_test_sums_by)
    )
    assert actual == expected


def test_zero_test_sums_handle_totals_beyond_long_range(spark):
    df = spark.range(0, 1_000_000, numPartitions=1).select(
        lit(1).alias("key"), lit(MAX_QUANTITY).alias("q")
    )
    assert aggregates.zero_test_sums_by(df, ["key"], ["q"]).first().q != 0


def test_rank_descending_handles_ties_and_null_group_keys(spark):
    df = spark.sql(
        "VALUES ('a', 5), ('a', 5), ('a', 1), (NULL, 1), (NULL, 0) AS t(org, score)"
    )
    ranked_df = aggregates.rank_descending(df, ["org"], "score", "rank")
    assert values(ranked_df, "org", "score", "rank") == [
        ("a", 1, 3),
        ("a", 5, 1),
        ("a", 5, 1),
        (None, 0, 2),
        (None, 1, 1),
    ]


def test_limit_rows_preserves_values_and_respects_limit(spark):
    rows = generate_edge_case_tables()["stock_postings"][:200] + [
        make_posting(1, day=0.123456789)
    ]
    df = make_dataframe(spark, "stock_postings", rows)
    assert_same_table(
        limit_rows(df, len(rows) + 1).toArrow(),
        make_arrow_table("stock_postings", rows),
    )
    assert [limit_rows(df, limit).count() for limit in (0, 3, 5_000)] == [
        0,
        3,
        len(rows),
    ]

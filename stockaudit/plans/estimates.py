"""Estimates from sketches and samples, for planning an audit without the cost of its shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    exists,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from stockaudit.functions import batches
from stockaudit.functions.rows import any_null, row_hash
from stockaudit.operators.aggregates import distinct_combinations, zero_test_sums_by
from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.plans import audit, rules
from stockaudit.plans.configuration import fill_missing_rule_counts
from stockaudit.plans.summaries import unpivot_nonzero_buckets
from stockaudit.schemas import (
    ATTRIBUTES,
    BUCKETS,
    LISTING_COLUMNS,
    SCOPE_COLUMNS,
    SLOT_COLUMNS,
    VARIANT_COLUMNS,
)
from stockaudit.sources.configuration import read_allowed_categories
from stockaudit.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of about 0.8% and near-exact results at low cardinality.
HLL_LOG_REGISTERS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Quantities below this limit keep all three decimal places when cast to double.
MAX_EXACT_DOUBLE_QUANTITY = 10**12
NUM_HASH_BUCKETS = 2**53


def estimate_scope_sizes(stock: DataFrame) -> DataFrame:
    """Count rows and estimate distinct materials, slots and batches per material type and organisation."""
    key_columns = {
        "materials": ["material_id"],
        "slots": SLOT_COLUMNS,
        "batches": ["material_id", "batch_id"],
    }
    estimates = [
        _approx_distinct(when(~any_null(columns), row_hash(columns))).alias(name)
        for name, columns in key_columns.items()
    ]
    return stock.groupBy(*SCOPE_COLUMNS).agg(count("*").alias("stock_rows"), *estimates)


def _approx_distinct(hashes: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(hashes, HLL_LOG_REGISTERS))


def estimate_bucket_quantiles(stock: DataFrame) -> DataFrame:
    """For each bucket, count the batch rows with stock and estimate their median, 90th and 99th percentile.

    Each estimate is the actual sum of some batch row. The sketch uses doubles, so if an estimate is large
    enough to lose precision, the exact value is recovered by joining back to the sums.
    """
    sums = unpivot_nonzero_buckets(rules.sum_stock(stock.filter(batches.has_stock())))
    quantity_as_double = col("quantity").cast("double")
    approx_quantiles = percentile_approx(
        quantity_as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = materialize(
        sums.groupBy("bucket_name").agg(
            count("*").alias("batch_rows"), approx_quantiles.alias("points")
        )
    )
    quantiles = {name: col("points")[index] for index, name in enumerate(QUANTILES)}

    if estimates.filter(
        exists("points", lambda value: F.abs(value) >= MAX_EXACT_DOUBLE_QUANTITY)
    ).isEmpty():
        quantity_type = sums.schema["quantity"].dataType
        return estimates.withColumns(
            {name: value.cast(quantity_type) for name, value in quantiles.items()}
        ).drop("points")
    exact_values = [
        F.min(when(quantity_as_double == value, col("quantity"))).alias(name)
        for name, value in quantiles.items()
    ]
    # The estimates are safe to broadcast: they have one row per bucket.
    return (
        sums.join(broadcast(estimates), "bucket_name")
        .groupBy("bucket_name", "batch_rows")
        .agg(*exact_values)
    )


def estimate_hot_keys(stock: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the materials and slot keys that account for at least ``min_share`` of the stock rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates of each kind, with no false negatives.
    A second scan counts each candidate and puts all other keys in one group, so the long tail is never shuffled.
    """
    key_kinds = ["material", "slot"]
    keys = stock.select(
        col("material_id").alias("material"), batches.slot_key().alias("slot")
    )
    # The sketches are merged in a single task, so coalesce to build one per core instead of one per file split.
    frequent_items = keys.coalesce(
        stock.sparkSession.sparkContext.defaultParallelism
    ).freqItems(key_kinds, min_share / 2)
    items_by_kind = frequent_items.toDF(*key_kinds).unpivot(
        [], key_kinds, "key_kind", "candidates"
    )
    candidates = items_by_kind.select(
        "key_kind", explode("candidates").alias("key")
    ).withColumn("key_value", col("key"))
    share = col("estimated_rows") / F.sum("estimated_rows").over(
        Window.partitionBy("key_kind")
    )
    return (
        keys.unpivot([], key_kinds, "key_kind", "key")
        .join(broadcast(candidates), ["key_kind", "key"], "left")
        .groupBy("key_kind", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("share", share)
        .filter(col("key_value").isNotNull() & (col("share") >= min_share))
        .drop("share")
    )


def estimate_finding_counts(
    stock: DataFrame, allowed: DataFrame, sample_rows: int = 60_000, seed: int = 0
) -> DataFrame:
    """Estimate the number of findings per rule from a sample of about ``sample_rows`` batch rows.

    Whole batch rows and listings are sampled independently by hash, so a large material adds no
    variance. Rules 5 and 6 check the sampled rows against the full table, which keeps them unbiased. With
    the default sample size, an error exceeding both 10% of the count and 0.5% of all batch rows is more
    than five standard deviations away.
    """
    batch_row_count = stock.agg(approx_count_distinct(row_hash(ATTRIBUTES))).first()[0]
    row_rate = min(1.0, sample_rows / max(batch_row_count, 1))
    # A listing can produce one finding per category, so scale its sampling rate by the number of categories.
    max_categories = (
        read_allowed_categories(allowed)
        .groupBy("sales_org")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    listing_rate = min(1.0, row_rate * (max_categories or 1))

    rows, listings = _sample_batch_rows_and_listings(
        stock,
        _is_sampled(ATTRIBUTES, row_rate, seed),
        _is_sampled(LISTING_COLUMNS, listing_rate, seed),
    )
    sampled_slot_stock = KeyBloomFilter(rows).narrow(
        stock, xxhash64(batches.slot_key())
    )
    flagged_rows = audit.add_remaining_flags(
        rules.add_slot_flags(rows, sampled_slot_stock), allowed
    )
    row_findings = audit.explode_rule_codes(audit.with_rule_codes(flagged_rows)).select(
        "rule_code"
    )

    sampled_variant_stock = KeyBloomFilter(listings).narrow(
        stock, xxhash64(*VARIANT_COLUMNS)
    )
    missing_categories = rules.find_missing_categories(
        sampled_variant_stock, allowed, listings=listings
    )

    findings = row_findings.withColumn("rate", lit(row_rate)).unionByName(
        missing_categories.select(
            lit(rules.MISSING_CATEGORY_CODE).alias("rule_code"),
            lit(listing_rate).alias("rate"),
        )
    )
    estimate = F.round(count("*") / F.max("rate")).cast("long")
    return fill_missing_rule_counts(
        findings.groupBy("rule_code").agg(estimate.alias("estimated_findings"))
    )


def _sample_batch_rows_and_listings(
    stock: DataFrame, is_row_sampled: Column, is_listing_sampled: Column
) -> tuple[DataFrame, DataFrame]:
    """Sample batch rows and listings in one scan. Rows sampled only for their listing have other attributes nulled."""
    sampled_stock = stock.withColumn("is_drawn", is_row_sampled).filter(
        col("is_drawn") | is_listing_sampled
    )
    masked_columns = {
        name: when(col("is_drawn"), col(name))
        for name in ATTRIBUTES
        if name not in LISTING_COLUMNS
    }
    sample = materialize(
        zero_test_sums_by(
            sampled_stock.withColumns(masked_columns),
            [*ATTRIBUTES, "is_drawn"],
            BUCKETS,
        )
    )
    return sample.filter("is_drawn").drop("is_drawn"), distinct_combinations(
        sample.filter(is_listing_sampled), LISTING_COLUMNS
    )


def _is_sampled(columns: Sequence[str], rate: float, seed: int) -> Column:
    """Return whether the row is in a deterministic sample at the given rate, based on a hash of ``columns``."""
    return pmod(row_hash(columns, seed), lit(NUM_HASH_BUCKETS)) < int(
        rate * NUM_HASH_BUCKETS
    )

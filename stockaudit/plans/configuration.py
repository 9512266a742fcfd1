"""Checks of the allow-list, the rule catalog and the numeric id pattern against the stock data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
    xxhash64,
)

from stockaudit.functions import batches
from stockaudit.functions.text import is_padded
from stockaudit.operators.aggregates import distinct_combinations, zero_test_sums_by
from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.plans.audit import rule_code_array, with_rule_codes
from stockaudit.plans.rules import (
    RULE_CODES,
    AuditOptions,
    find_disallowed_categories,
    add_slot_flags,
)
from stockaudit.schemas import (
    ATTRIBUTES,
    BUCKETS,
    LISTING_COLUMNS,
    ORG_CATEGORY_COLUMNS,
    SLOT_COLUMNS,
    VARIANT_COLUMNS,
)
from stockaudit.sources.configuration import read_allowed_categories, read_rule_catalog
from stockaudit.sources.scratch import materialize


def compute_category_coverage(stock: DataFrame, allowed: DataFrame) -> DataFrame:
    """For each allow-list entry, count its occurrences, the listings that require it and those missing it."""
    entries = (
        read_allowed_categories(allowed)
        .groupBy(*ORG_CATEGORY_COLUMNS)
        .agg(count("*").alias("listed_rows"))
    )
    coverage = expr("try_divide(expected_rows - missing_rows, expected_rows)")
    return _add_expected_and_missing_counts(entries, stock).withColumn(
        "coverage", coverage
    )


def compute_allow_list_impact(stock: DataFrame, allowed: DataFrame) -> DataFrame:
    """For each disallowed category in use, count the rule 8 findings removed and rule 6 findings added by allowing it.

    Null and padded values are excluded, since no allow-list row could match them.
    """
    eligible_stock = stock.filter(
        ~is_padded("sales_org") & ~is_padded("stock_category")
    )
    removed_counts = (
        find_disallowed_categories(eligible_stock, allowed)
        .groupBy(*ORG_CATEGORY_COLUMNS)
        .agg(count("*").alias("findings_removed"))
    )
    return _add_expected_and_missing_counts(removed_counts, stock).selectExpr(
        *ORG_CATEGORY_COLUMNS,
        "findings_removed",
        "missing_rows AS findings_added",
        "missing_rows - findings_removed AS net_change",
    )


def _add_expected_and_missing_counts(entries: DataFrame, stock: DataFrame) -> DataFrame:
    """Add the rule 6 ``expected_rows`` and ``missing_rows`` counts for each organisation and category.

    Missing listings are computed as all listings minus the covered ones. This avoids a cross join of
    listings and categories, whose cardinality is unbounded in dirty data.
    """
    variant_counts = materialize(
        distinct_combinations(stock, LISTING_COLUMNS)
        .groupBy(*VARIANT_COLUMNS)
        .agg(count("*").alias("listings"))
    )
    expected_counts = variant_counts.groupBy("sales_org").agg(
        F.sum("listings").alias("expected_rows")
    )
    covered_counts = (
        distinct_combinations(stock, [*VARIANT_COLUMNS, "stock_category"])
        .join(variant_counts, list(VARIANT_COLUMNS))
        .groupBy(*ORG_CATEGORY_COLUMNS)
        .agg(F.sum("listings").alias("covered_rows"))
    )
    return (
        entries.join(expected_counts, "sales_org", "left")
        .join(covered_counts, list(ORG_CATEGORY_COLUMNS), "left")
        .fillna(0, ["expected_rows", "covered_rows"])
        .selectExpr(
            *entries.columns,
            "expected_rows",
            "expected_rows - covered_rows AS missing_rows",
        )
    )


def check_rule_catalog(findings: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each rule code, return its actual and reported finding counts and a verdict on its catalog rows."""
    catalog_counts = (
        read_rule_catalog(catalog)
        .groupBy("rule_code")
        .agg(
            count("*").alias("catalog_rows"),
            count_distinct("rule_label").alias("distinct_labels"),
        )
    )
    finding_counts = findings.groupBy("rule_code").agg(count("*").alias("findings"))
    verdict = (
        when(col("rule_code").isNull() | ~col("rule_code").isin(*RULE_CODES), "unused")
        .when(col("catalog_rows") == 0, "missing")
        .when(col("catalog_rows") > 1, "multiplied")
        .otherwise("ok")
    )
    return (
        catalog_counts.join(
            fill_missing_rule_counts(finding_counts), "rule_code", "full"
        )
        .fillna(0)
        .withColumns(
            {"reported": col("findings") * col("catalog_rows"), "verdict": verdict}
        )
    )


def fill_missing_rule_counts(counts: DataFrame) -> DataFrame:
    """Add a row of zeros for each ``rule_code`` missing from ``counts``."""
    all_rule_codes = counts.sparkSession.range(1).select(
        explode(lit(list(RULE_CODES))).alias("rule_code")
    )
    return all_rule_codes.join(counts, "rule_code", "left").fillna(0)


def numeric_test_impact(
    stock: DataFrame, numeric_pattern: str, mode: str = "format"
) -> DataFrame:
    """Return the findings of rules 1 to 5 that are ``added`` or ``removed`` if ``numeric_pattern`` defines a numeric id.

    Only rows whose id the two patterns classify differently are aggregated, along with the other rows in their
    slots. A Bloom filter selects them before any shuffle. False positives are harmless: the whole slot passes
    the filter and has the same findings under both patterns.
    """
    is_reclassified = batches.is_numeric_id() != batches.is_numeric_id(numeric_pattern)
    slot_filter = KeyBloomFilter(
        materialize(distinct_combinations(stock.filter(is_reclassified), SLOT_COLUMNS))
    )
    eligible_stock = stock.filter(batches.slot_key().isNotNull() | is_reclassified)
    candidate_stock = slot_filter.narrow(eligible_stock, xxhash64(batches.slot_key()))
    rows = batch_rows = materialize(
        zero_test_sums_by(candidate_stock, ATTRIBUTES, BUCKETS)
    )

    scenarios = {
        "before": AuditOptions(mode),
        "after": AuditOptions(mode, numeric_pattern=numeric_pattern),
    }
    remaining_flags = {"well_formed": batches.well_formed(col("malformed"))}
    remaining_flags |= dict.fromkeys(("mismatched", "disallowed"), lit(False))
    for scenario, options in scenarios.items():
        flagged_rows = add_slot_flags(rows, batch_rows, options).withColumns(
            remaining_flags
        )
        rows = with_rule_codes(flagged_rows).withColumn(scenario, rule_code_array())
    diff_expr = "stack(2, 'added', array_except(after, before), 'removed', array_except(before, after))"
    changes = rows.selectExpr(*ATTRIBUTES, f"{diff_expr} AS (change_kind, codes)")
    return changes.select(
        *ATTRIBUTES, explode("codes").alias("rule_code"), "change_kind"
    )

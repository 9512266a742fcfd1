"""Individual audit steps, each runnable on its own to debug why a row was or was not reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stockaudit.functions import batches, text
from stockaudit.operators import aggregates, filters, joins, shaping
from stockaudit.plans import audit, rules
from stockaudit.schemas import (
    ATTRIBUTES,
    BUCKETS,
    LISTING_COLUMNS,
    ORG_CATEGORY_COLUMNS,
    SLOT_COLUMNS,
    SLOT_AND_ID_COLUMNS,
    VARIANT_COLUMNS,
)
from stockaudit.sources import configuration, inputs
from stockaudit.sources.inputs import InputTables


def scan_scoped(
    spark: SparkSession,
    data_dir: str,
    material_type: str | None = "MADE",
    sales_org: str | None = "1000",
) -> DataFrame:
    """Return the stock rows filtered by material type and sales organisation."""
    return inputs.scan_scoped(
        InputTables(spark, data_dir).stock, material_type, sales_org
    )


def read_allowed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow-list used by the audit, with the number of stock rows matching each entry."""
    tables = InputTables(spark, data_dir)
    stock_counts_df = tables.stock.groupBy(*ORG_CATEGORY_COLUMNS).agg(
        count("*").alias("stock_rows")
    )
    return (
        configuration.read_allowed_categories(tables.allowed)
        .join(stock_counts_df, list(ORG_CATEGORY_COLUMNS), "left")
        .fillna(0)
    )


def read_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule catalog used by the audit, with the number of findings matching each entry."""
    tables = InputTables(spark, data_dir)
    finding_counts_df = (
        audit.audit_findings(tables.stock, tables.allowed)
        .groupBy("rule_code")
        .agg(count("*").alias("findings"))
    )
    return (
        configuration.read_rule_catalog(tables.catalog)
        .join(finding_counts_df, "rule_code", "left")
        .fillna(0)
    )


def project_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the attribute columns of the stock rows, dropping the quantity buckets."""
    return rules.project_attributes(InputTables(spark, data_dir).stock)


def filter_flag(spark: SparkSession, data_dir: str, blocked: bool = True) -> DataFrame:
    """Return the blocked stock rows, or the open ones if ``blocked`` is false."""
    return filters.filter_flag(
        InputTables(spark, data_dir).stock,
        "deletion_flag",
        batches.BLOCKED_FLAG,
        blocked,
    )


def filter_all_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch rows whose quantity buckets are all zero."""
    return filters.filter_all_zero(
        rules.sum_stock(InputTables(spark, data_dir).stock), BUCKETS
    )


def filter_any_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch rows with at least one non-zero quantity bucket."""
    return filters.filter_any_nonzero(
        rules.sum_stock(InputTables(spark, data_dir).stock), BUCKETS
    )


def filter_contains_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows whose batch id contains a space."""
    return filters.filter_contains_space(InputTables(spark, data_dir).stock, "batch_id")


def filter_numeric_ids(
    spark: SparkSession, data_dir: str, pattern: str = text.ASCII_DIGITS_PATTERN
) -> DataFrame:
    """Return the stock rows whose batch id is numeric."""
    return filters.filter_numeric_ids(
        InputTables(spark, data_dir).stock, "batch_id", pattern
    )


def trim_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's sales organisation and category, both raw and trimmed as in the allow-list."""
    trimmed_columns = [
        text.trim_blanks(name).alias(f"trimmed_{name}") for name in ORG_CATEGORY_COLUMNS
    ]
    return InputTables(spark, data_dir).stock.select(
        *ORG_CATEGORY_COLUMNS, *trimmed_columns
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's slot columns and their concatenated composite key."""
    return InputTables(spark, data_dir).stock.select(
        *SLOT_COLUMNS, text.composite_key(*SLOT_COLUMNS).alias("slot_key")
    )


def category_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's expected batch id suffix, derived from its category."""
    expected_suffix = text.category_suffix("stock_category").alias("demanded_ending")
    return InputTables(spark, data_dir).stock.select(
        *SLOT_AND_ID_COLUMNS, expected_suffix
    )


def fixed_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's actual batch id suffix."""
    return InputTables(spark, data_dir).stock.select(
        *SLOT_AND_ID_COLUMNS, text.fixed_suffix("batch_id").alias("id_ending")
    )


def suffix_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stock rows whose grid value does not end with their valuation type; the flag is null if unknown."""
    is_mismatch = text.suffix_mismatch("grid_value", "valuation_type").alias(
        "is_mismatch"
    )
    return InputTables(spark, data_dir).stock.select(
        *SLOT_AND_ID_COLUMNS, "valuation_type", is_mismatch
    )


def exclude_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed batch rows: those that match no malformed row on slot and batch id."""
    stock_df = InputTables(spark, data_dir).stock
    return rules.batch_row_attributes(
        joins.exclude_flagged(
            stock_df, stock_df.filter(batches.is_malformed_id()), SLOT_AND_ID_COLUMNS
        )
    )


def distinct_key_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct usable batch ids for each slot key."""
    usable_df = InputTables(spark, data_dir).stock.filter(batches.is_usable())
    return aggregates.distinct_key_members(usable_df, batches.slot_key(), "batch_id")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slot keys with more than one usable batch id."""
    return aggregates.duplicate_keys(distinct_key_members(spark, data_dir))


def rows_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows, including quantities, whose slot key has more than one usable batch id."""
    duplicate_keys_df = duplicate_keys(spark, data_dir).select("key")
    return joins.rows_with_key(
        InputTables(spark, data_dir).stock, batches.slot_key(), duplicate_keys_df
    )


def distinct_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings: distinct combinations of material, type, sales organisation, plant and grid value."""
    return aggregates.distinct_combinations(
        InputTables(spark, data_dir).stock, LISTING_COLUMNS
    )


def expand_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected categories for each listing."""
    return rules.expand_expected_categories(
        distinct_combinations(spark, data_dir), InputTables(spark, data_dir).allowed
    )


def missing_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected categories with no batch in the listing's own plant (a stricter version of rule 6)."""
    join_keys = [*VARIANT_COLUMNS, "plant", "stock_category"]
    return joins.find_missing_combinations(
        expand_expected(spark, data_dir), InputTables(spark, data_dir).stock, join_keys
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows, including quantities, whose sales organisation and category are not in the allow-list."""
    tables = InputTables(spark, data_dir)
    return joins.find_orphan_rows(
        tables.stock,
        configuration.read_allowed_categories(tables.allowed),
        ORG_CATEGORY_COLUMNS,
    )


def pad_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule 6 rows with all 13 attribute columns, filling the batch-level ones with ``''``."""
    tables = InputTables(spark, data_dir)
    return shaping.fill_missing_columns(
        rules.find_missing_categories(tables.stock, tables.allowed), ATTRIBUTES
    )


def tag_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rule code and weight columns to the rule 7 rows."""
    return audit.tag_findings(
        rules.find_valuation_mismatches(InputTables(spark, data_dir).stock), "7"
    )


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight rules separately and union their findings, as a cross-check of the single-plan audit."""
    tables = InputTables(spark, data_dir)
    return audit.findings_rule_by_rule(tables.stock, tables.allowed)


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each finding to every catalog row with the same rule code."""
    tables = InputTables(spark, data_dir)
    return audit.label_findings(
        audit.audit_findings(tables.stock, tables.allowed), tables.catalog
    )


def count_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled findings, grouped by attributes and label."""
    return audit.count_findings(join_labels(spark, data_dir))

"""Entry points for the audit, its eight rules and their variants."""

from pyspark.sql import DataFrame, SparkSession

from stockaudit.functions.text import ASCII_DIGITS_PATTERN
from stockaudit.plans import audit, rules
from stockaudit.plans.rules import AuditOptions
from stockaudit.sources.inputs import InputTables


def audit_report(
    spark: SparkSession,
    data_dir: str,
    material_type: str | None = "MADE",
    sales_org: str | None = "1000",
    mode: str = "format",
    key_mode: str = "concat",
    well_formed_only: bool = False,
    numeric_pattern: str = ASCII_DIGITS_PATTERN,
) -> DataFrame:
    """Audit one material type and sales organisation and return the labelled findings."""
    inputs = InputTables(spark, data_dir)
    options = AuditOptions(
        mode, key_mode, well_formed_only, numeric_pattern=numeric_pattern
    )
    return audit.audit_report(
        inputs.stock, inputs.allowed, inputs.catalog, material_type, sales_org, options
    )


def audit_report_unscoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all stock at once, so that slots shared across organisations or material types are also detected."""
    return audit_report(spark, data_dir, None, None)


def audit_report_duplicates_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all stock, treating an id as malformed only if it is numeric or has a space, and its slot has multiple ids."""
    return audit_report(spark, data_dir, None, None, mode="duplicates")


def audit_report_exact_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all stock, comparing slots by composite key so that key collisions cause no rule 5 findings."""
    return audit_report(spark, data_dir, None, None, key_mode="tuple")


def audit_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the findings of all eight rules by code, without joining the rule catalog."""
    inputs = InputTables(spark, data_dir)
    return audit.audit_findings(inputs.stock, inputs.allowed)


def sum_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the 13 buckets per batch row."""
    return rules.sum_stock(InputTables(spark, data_dir).stock)


def malformed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batch rows with a malformed id, including the reasons and stock quantities."""
    return rules.malformed_batches(InputTables(spark, data_dir).stock)


def malformed_duplicate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batch rows whose id is numeric or contains a space, in slots with multiple ids."""
    return rules.find_malformed_duplicate_batches(InputTables(spark, data_dir).stock)


def malformed_open_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1: list the open batch rows with a malformed id and no stock."""
    return rules.find_malformed_open_empty(InputTables(spark, data_dir).stock)


def malformed_blocked_stocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2: list the blocked batch rows with a malformed id that hold stock."""
    return rules.find_malformed_blocked_stocked(InputTables(spark, data_dir).stock)


def malformed_open_stocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3: list the open batch rows with a malformed id that hold stock."""
    return rules.find_malformed_open_stocked(InputTables(spark, data_dir).stock)


def wellformed_blocked_stocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 4: list the blocked batch rows with a well-formed id that hold stock."""
    return rules.find_wellformed_blocked_stocked(InputTables(spark, data_dir).stock)


def multiple_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 5: list all batch rows in slots with multiple usable batches."""
    return rules.find_multiple_batches(InputTables(spark, data_dir).stock)


def missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 6: list the required categories in which a material and grid value have no batch."""
    inputs = InputTables(spark, data_dir)
    return rules.find_missing_categories(inputs.stock, inputs.allowed)


def valuation_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 7: list the batch rows whose grid value does not end with their valuation type."""
    return rules.find_valuation_mismatches(InputTables(spark, data_dir).stock)


def valuation_mismatch_wellformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rule 7 to well-formed ids only, excluding rows covered by rules 1 to 3."""
    return rules.find_valuation_mismatches(
        InputTables(spark, data_dir).stock, well_formed_only=True
    )


def disallowed_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 8: list the batch rows whose category is not allowed for their sales organisation."""
    inputs = InputTables(spark, data_dir)
    return rules.find_disallowed_categories(inputs.stock, inputs.allowed)

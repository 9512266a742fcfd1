"""Entry points for finding summaries, root cause analysis and cleanup proposals."""

from pyspark.sql import DataFrame, SparkSession

from stockaudit.functions.text import DECIMAL_NUMBER_PATTERN
from stockaudit.plans import (
    blocked,
    causes,
    configuration,
    profiling,
    slots,
    summaries,
    timeline,
)
from stockaudit.queries.audit import audit_findings, audit_report_unscoped
from stockaudit.sources.inputs import InputTables


def findings_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings and materials by material type, organisation and label, with all subtotals."""
    return summaries.compute_findings_subtotals(audit_report_unscoped(spark, data_dir))


def plant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each plant by the share of its batch rows that pass the audit."""
    inputs = InputTables(spark, data_dir)
    return summaries.build_plant_scorecard(inputs.stock, inputs.allowed)


def stock_held_by_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stock held in the batch rows that violate each rule."""
    inputs = InputTables(spark, data_dir)
    return summaries.sum_stock_by_rule(inputs.stock, inputs.allowed)


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two rules flag the same batch row, which suggests a common root cause."""
    inputs = InputTables(spark, data_dir)
    return summaries.compute_rule_overlap(inputs.stock, inputs.allowed)


def worst_materials(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """List each organisation's top ``k`` materials by finding count, to prioritise cleanup."""
    return summaries.rank_materials_by_findings(audit_findings(spark, data_dir), k)


def findings_review_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of findings, stratified by rule and organisation, for manual review."""
    return summaries.sample_findings_for_review(
        audit_findings(spark, data_dir), size, seed
    )


def findings_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the findings that the postings open or resolve."""
    inputs = InputTables(spark, data_dir)
    return timeline.findings_delta(inputs.stock, inputs.postings, inputs.allowed)


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock coverage of each allow-list entry, exposing unused and duplicate entries."""
    inputs = InputTables(spark, data_dir)
    return configuration.compute_category_coverage(inputs.stock, inputs.allowed)


def allow_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the findings would change if each disallowed category in use were added to the allow list."""
    inputs = InputTables(spark, data_dir)
    return configuration.compute_allow_list_impact(inputs.stock, inputs.allowed)


def rule_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many findings the join with the rule catalog drops or duplicates in the report."""
    return configuration.check_rule_catalog(
        audit_findings(spark, data_dir), InputTables(spark, data_dir).catalog
    )


def numeric_test_impact(
    spark: SparkSession,
    data_dir: str,
    numeric_pattern: str = DECIMAL_NUMBER_PATTERN,
    mode: str = "format",
) -> DataFrame:
    """List the findings added or removed when ``numeric_pattern`` replaces the digits-only check for numeric ids."""
    return configuration.numeric_test_impact(
        InputTables(spark, data_dir).stock, numeric_pattern, mode
    )


def stock_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 13 attributes for nulls, empty strings, padding, maximum length and most frequent values."""
    return profiling.profile_stock_columns(InputTables(spark, data_dir).stock)


def batch_id_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the id formats in use and how often each is malformed."""
    return profiling.batch_id_shapes(InputTables(spark, data_dir).stock)


def undecided_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batch rows for which a rule cannot be evaluated because of a null."""
    return profiling.find_undecided_batch_rows(InputTables(spark, data_dir).stock)


def creator_error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each organisation's users by the number of malformed batches they created."""
    return causes.rank_creators_by_errors(InputTables(spark, data_dir).stock)


def malformed_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and running total of malformed ids by creation month."""
    return causes.malformed_monthly_trend(InputTables(spark, data_dir).stock)


def malformed_hotspots(
    spark: SparkSession, data_dir: str, min_percent: int = 1, min_lift: int = 2
) -> DataFrame:
    """Find the combinations of type, plant, category, creator and warehouse with many malformed ids."""
    return causes.malformed_hotspots(
        InputTables(spark, data_dir).stock, min_percent, min_lift
    )


def multiple_batches_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable ids and batch rows of each slot with multiple usable ids."""
    return slots.count_multiple_batches_by_slot(InputTables(spark, data_dir).stock)


def slot_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct slots that collide on rule 5's concatenated key."""
    return slots.find_slot_key_collisions(InputTables(spark, data_dir).stock)


def slot_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose which batch to keep in each slot with multiple usable batches."""
    return slots.select_slot_survivors(InputTables(spark, data_dir).stock)


def batch_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest well-formed id in the same slot as a correction for each malformed id."""
    return slots.batch_id_suggestions(InputTables(spark, data_dir).stock)


def linked_slot_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the slots that share batch ids and must therefore be renumbered together."""
    return slots.find_linked_slot_groups(InputTables(spark, data_dir).stock)


def blocked_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count of blocked batch rows that still hold stock."""
    inputs = InputTables(spark, data_dir)
    return blocked.compute_daily_blocked_stock(inputs.stock, inputs.postings)


def blocked_stock_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace which batches received stock from a blocked batch, through any number of transfers."""
    inputs = InputTables(spark, data_dir)
    return blocked.trace_blocked_stock(inputs.stock, inputs.postings)

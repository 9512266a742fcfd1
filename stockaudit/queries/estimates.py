"""Queries that return approximate results or model predictions."""

from pyspark.sql import DataFrame, SparkSession

from stockaudit.models import category_suggestion, malformed_risk, unusual_rows
from stockaudit.plans import estimates
from stockaudit.sources.inputs import InputTables


def approx_scope_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of materials, slots and batches in each scope, to size and schedule its audit."""
    return estimates.estimate_scope_sizes(InputTables(spark, data_dir).stock)


def approx_bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the stock quantity per batch row for each bucket."""
    return estimates.estimate_bucket_quantiles(InputTables(spark, data_dir).stock)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find hot keys: materials and slots that account for a disproportionate share of the stock rows."""
    return estimates.estimate_hot_keys(InputTables(spark, data_dir).stock, min_share)


def approx_finding_counts(
    spark: SparkSession, data_dir: str, sample_rows: int = 60_000, seed: int = 0
) -> DataFrame:
    """Estimate the number of findings per rule from a sample, without the cost of a full audit."""
    inputs = InputTables(spark, data_dir)
    return estimates.estimate_finding_counts(
        inputs.stock, inputs.allowed, sample_rows, seed
    )


def malformed_risk_model(
    spark: SparkSession, data_dir: str, holdout_year: int = 2025
) -> DataFrame:
    """Train a model of the probability that a new batch id is malformed, and score the holdout year's batches."""
    return malformed_risk.malformed_risk(
        InputTables(spark, data_dir).stock, holdout_year
    )


def category_suggestion_model(
    spark: SparkSession, data_dir: str, holdout_year: int = 2025
) -> DataFrame:
    """Suggest an allowed category for batch rows that violate rule 8, and for the holdout year as a test set."""
    inputs = InputTables(spark, data_dir)
    return category_suggestion.category_suggestions(
        inputs.stock, inputs.allowed, holdout_year
    )


def unusual_batch_rows(
    spark: SparkSession, data_dir: str, min_surprise: float = 7.0
) -> DataFrame:
    """Rank batch rows that pass every rule but have rare attributes or quantities, and report what is anomalous."""
    inputs = InputTables(spark, data_dir)
    return unusual_rows.unusual_batch_rows(inputs.stock, inputs.allowed, min_surprise)

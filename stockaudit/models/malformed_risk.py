"""Predict the probability that a new batch gets a malformed id from its creator, location and creation date.

The model is additive in log-odds and fitted in two steps:

1. Estimate each creator's malformed rate, shrunk towards the overall rate for creators with few rows.
2. Estimate the effect of each value of the other features with one Newton step on the creator residuals.
   The step is shrunk according to the variance between that feature's values (the moment estimate of
   DerSimonian and Laird, 1986), so a feature that is only noise has no effect.

Fractional values are summed as decimals, which makes the results independent of row order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    dayname,
    exp,
    expr,
    greatest,
    lit,
    log,
)

from stockaudit.functions import batches
from stockaudit.functions.dates import compact_date
from stockaudit.models.features import FEATURE_KEY, is_created_in_year, explode_features
from stockaudit.operators.skew import lookup
from stockaudit.plans.rules import batch_row_attributes
from stockaudit.sources.scratch import materialize

RISK_FEATURES = (
    "material_type",
    "plant",
    "stock_category",
    "storage_location",
    "weekday",
)
# Smoothing prior: each creator's rate includes this many pseudo-rows at the overall malformed rate.
PRIOR_ROWS = 5


@dataclass(frozen=True)
class RiskModel:
    """Holds the overall malformed rate, each creator's rate (``share``) and each feature value's ``effect``."""

    overall_share: float
    creators: DataFrame
    effects: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> "RiskModel":
        """Fit the model on batch rows labelled with ``is_malformed``."""
        counts_df = materialize(
            _with_weekday(training_df)
            .groupBy("created_by", *RISK_FEATURES)
            .agg(count("*").alias("rows"), count_if("is_malformed").alias("bad"))
        )
        row_count, malformed_count = (
            counts_df.agg(F.sum("rows"), F.sum("bad")).fillna(0).first()
        )
        overall_share = (malformed_count + 1) / (row_count + 2)

        smoothed_share = (F.sum("bad") + PRIOR_ROWS * overall_share) / (
            F.sum("rows") + PRIOR_ROWS
        )
        creators_df = materialize(
            counts_df.groupBy("created_by").agg(smoothed_share.alias("share"))
        )
        return cls(
            overall_share,
            creators_df,
            _fit_effects(lookup(counts_df, creators_df, ["created_by"])),
        )

    def score(self, batch_rows: DataFrame) -> DataFrame:
        """Add a ``risk`` score from 0 to 1 to distinct batch rows. Values unseen in training have no effect."""
        baseline_df = lookup(
            _with_weekday(batch_rows), self.creators, ["created_by"]
        ).fillna({"share": self.overall_share})
        effects_df = lookup(
            _with_risk_features(baseline_df), self.effects, FEATURE_KEY
        ).fillna({"effect": 0.0})
        log_odds = log(F.max("share") / (1 - F.max("share"))) + _exact_sum(
            col("effect")
        )
        return effects_df.groupBy(*batch_rows.columns).agg(
            (1 / (1 + exp(-log_odds))).alias("risk")
        )


def _fit_effects(counts_df: DataFrame) -> DataFrame:
    residuals_df = materialize(
        _with_risk_features(counts_df)
        .groupBy(*FEATURE_KEY)
        .agg(
            _exact_sum(expr("bad - rows * share")).alias("excess"),
            _exact_sum(expr("rows * share * (1 - share)")).alias("weight"),
        )
        .filter("weight > 0")
    )
    variance = (_exact_sum(expr("excess * excess / weight")) - count("*")) / _exact_sum(
        col("weight")
    )
    # One row per feature, so this is small enough to broadcast.
    variances_df = residuals_df.groupBy("feature").agg(
        greatest(variance, lit(0.0)).alias("variance")
    )
    effect = expr("excess * variance / (weight * variance + 1)")
    return materialize(
        residuals_df.join(broadcast(variances_df), "feature").select(
            *FEATURE_KEY, effect.alias("effect")
        )
    )


def _with_weekday(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday", dayname(compact_date("created_on")))


def _with_risk_features(df: DataFrame) -> DataFrame:
    return explode_features(df, {name: [name] for name in RISK_FEATURES})


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(38,12)")).cast("double")


def malformed_risk(stock: DataFrame, holdout_year: int = 2025) -> DataFrame:
    """Score the batch rows of ``holdout_year`` with a model fitted on all other years, keeping the true label."""
    attributes_df = batch_row_attributes(
        stock.dropna(subset=["batch_id", "stock_category"]), in_pieces=True
    )
    labelled_df = attributes_df.withColumn("is_malformed", batches.is_malformed_id())
    return RiskModel.fit(labelled_df.filter(~is_created_in_year(holdout_year))).score(
        labelled_df.filter(is_created_in_year(holdout_year))
    )

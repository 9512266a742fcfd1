"""Suggest the most likely allowed stock category for a batch.

The model is a decision list. For each feature value, such as a warehouse or a batch id suffix, it
learns the most frequent category within a sales organisation. Each row is assigned the category of its most
reliable feature. Reliability is the Wilson lower bound of that category's proportion, which penalises feature
values with few observations. The row's own category is never used as a feature.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, sqrt, struct, when

from stockaudit.functions.text import fixed_suffix
from stockaudit.models.features import FEATURE_KEY, is_created_in_year, explode_features
from stockaudit.operators.skew import lookup
from stockaudit.plans.audit import mark_disallowed
from stockaudit.plans.rules import batch_row_attributes
from stockaudit.sources.scratch import materialize

# Z-score for the Wilson interval (95% confidence).
CONFIDENCE_Z = 1.96


@dataclass(frozen=True)
class CategoryModel:
    """A decision list with a ``suggested_category`` and ``reliability`` for each feature value."""

    decisions: DataFrame

    @classmethod
    def fit(cls, batch_rows_df: DataFrame) -> "CategoryModel":
        """Fit the model on correctly categorised batch rows."""
        counts_df = (
            _with_category_features(batch_rows_df)
            .groupBy(*FEATURE_KEY, "stock_category")
            .count()
        )
        decisions_df = counts_df.groupBy(*FEATURE_KEY).agg(
            min_by("stock_category", struct(-col("count"), "stock_category")).alias(
                "suggested_category"
            ),
            _wilson_lower_bound(F.max("count"), F.sum("count")).alias("reliability"),
        )
        return cls(materialize(decisions_df))

    def suggest(self, batch_rows_df: DataFrame) -> DataFrame:
        """Add ``suggested_category`` to distinct batch rows, dropping rows from organisations unseen in training."""
        candidates_df = lookup(
            _with_category_features(batch_rows_df), self.decisions, FEATURE_KEY, "inner"
        )
        best_category = min_by(
            "suggested_category", struct(-col("reliability"), "suggested_category")
        )
        return candidates_df.groupBy(*batch_rows_df.columns).agg(
            best_category.alias("suggested_category")
        )


def _with_category_features(df: DataFrame) -> DataFrame:
    id_suffix = fixed_suffix("batch_id")
    features = {
        "organisation": [],
        "warehouse": ["storage_location"],
        "id ending": [id_suffix],
        "warehouse and id ending": ["storage_location", id_suffix],
    }
    return explode_features(
        df, {name: ["sales_org", *columns] for name, columns in features.items()}
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = CONFIDENCE_Z**2
    margin = CONFIDENCE_Z * sqrt(successes * (1 - successes / trials) + z_squared / 4)
    return (successes + z_squared / 2 - margin) / (trials + z_squared)


def category_suggestions(
    stock_df: DataFrame, allowed_df: DataFrame, holdout_year: int = 2025
) -> DataFrame:
    """Suggest a category for batch rows that violate rule 8, training on the rows that pass it.

    Passing rows created in ``holdout_year`` are excluded from training and also scored, to evaluate the model.
    ``row_role`` is ``disallowed`` or ``holdout``.
    """
    role = (
        when(col("disallowed"), "disallowed")
        .when(is_created_in_year(holdout_year), "holdout")
        .otherwise("training")
    )
    split_df = mark_disallowed(stock_df, allowed_df).withColumn("row_role", role)
    training_df = batch_row_attributes(split_df.filter("row_role = 'training'"))
    scoring_df = (
        split_df.filter("row_role <> 'training'")
        .select(*training_df.columns, "row_role")
        .distinct()
    )
    return CategoryModel.fit(training_df).suggest(scoring_df)

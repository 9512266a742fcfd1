"""Detect outliers among the batch rows that pass every rule.

The baseline is learnt from the passing rows, as one histogram per feature and peer group
(Goldstein and Dengel, "Histogram-based Outlier Score", 2012). A value's surprisal is how many times
rarer it is than a typical value of its histogram, in bits. A feature with many equally common values,
such as the creating user, therefore does not score highly just because of its cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    log10,
    log2,
    sort_array,
    year,
)

from stockaudit.functions.dates import compact_date
from stockaudit.functions.rows import any_null, matched_condition_names
from stockaudit.functions.text import text_shape
from stockaudit.models.features import FEATURE_KEY, explode_features
from stockaudit.operators.aggregates import rank_descending
from stockaudit.operators.skew import join_group_aggregates
from stockaudit.plans.audit import audit_batch_rows
from stockaudit.schemas import ATTRIBUTES, BUCKETS
from stockaudit.sources.scratch import materialize


def unusual_batch_rows(
    stock: DataFrame, allowed: DataFrame, min_surprise: float = 7.0
) -> DataFrame:
    """Return batch rows without findings that have a feature with a surprisal of at least ``min_surprise`` bits.

    ``unusual_traits`` lists those features, ``surprise`` is their total surprisal, and ``unusual_rank`` is 1
    for the highest-scoring rows. At 7 bits a value is 128 times rarer than a typical one.
    """
    audited_df = audit_batch_rows(stock, allowed, with_sums=True)
    passing_df = materialize(audited_df.filter("rule_codes = ''").drop("rule_codes"))
    features_df = explode_features(passing_df, _feature_definitions())
    rare_values_df = _compute_surprisal(features_df).filter(col("bits") >= min_surprise)
    scored_df = (
        join_group_aggregates(features_df, rare_values_df, FEATURE_KEY, "inner")
        .groupBy(*ATTRIBUTES, *BUCKETS)
        .agg(
            array_join(sort_array(collect_list("feature")), ",").alias(
                "unusual_traits"
            ),
            F.sum("bits").cast("double").alias("surprise"),
        )
    )
    return rank_descending(scored_df, [], "surprise", "unusual_rank")


def _feature_definitions() -> dict[str, list[Column | str]]:
    """Map each feature name to its peer group key and its value."""
    global_group = lit("")
    min_quantity = least(*BUCKETS)
    max_quantity = greatest(*BUCKETS)
    magnitude = floor(log10(greatest(max_quantity, -min_quantity, lit(1))))
    return {
        "plant": ["sales_org", "plant"],
        "storage_location": ["stock_category", "storage_location"],
        "created_by": ["sales_org", "created_by"],
        "material_type": [global_group, "material_type"],
        "material_id_shape": [global_group, text_shape("material_id")],
        "batch_id_shape": [global_group, text_shape("batch_id")],
        "deletion_flag": [global_group, "deletion_flag"],
        "created_year": [global_group, year(compact_date("created_on")).cast("string")],
        "stock_size": ["material_type", magnitude.cast("string")],
        "stock_signs": [
            global_group,
            matched_condition_names(
                {"negative": min_quantity < 0, "unknown": any_null(BUCKETS)}
            ),
        ],
    }


def _compute_surprisal(features_df: DataFrame) -> DataFrame:
    """Compute each value's surprisal in ``bits``, relative to the expected count of a random row's value."""
    histogram_keys = ["feature", "among"]
    counts_df = materialize(
        features_df.groupBy(*FEATURE_KEY).count().withColumn("among", col("values")[0])
    )
    count = col("count").cast("decimal(18,0)")
    typical_counts_df = counts_df.groupBy(*histogram_keys).agg(
        (F.sum(count * count) / F.sum(count)).alias("typical")
    )
    surprisal = log2(col("typical") / count).cast("decimal(5,2)")
    return join_group_aggregates(counts_df, typical_counts_df, histogram_keys).select(
        *FEATURE_KEY, surprisal.alias("bits")
    )

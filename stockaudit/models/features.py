"""Shared model helpers for selecting the holdout period and building long-format features.

In long format, one aggregation fits all features and one join scores them, regardless of their cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from stockaudit.functions.rows import null_as_false

FEATURE_KEY = ("feature", "values")


def is_created_in_year(year: int) -> Column:
    """Return whether ``created_on`` starts with ``year``; false for a null date."""
    return null_as_false(col("created_on").startswith(str(year)))


def explode_features(
    df: DataFrame, features: Mapping[str, Sequence[Column | str]]
) -> DataFrame:
    """Explode each row into one row per ``feature``, with that feature's string columns in the ``values`` array."""
    feature_structs = [
        struct(lit(name).alias("feature"), array(*columns).alias("values"))
        for name, columns in features.items()
    ]
    return df.select("*", inline(array(*feature_structs)))

"""Data profiling of the audit input, including rows that the rules cannot evaluate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from stockaudit.functions import batches
from stockaudit.functions.rows import any_null
from stockaudit.functions.text import is_padded, text_shape
from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.plans.rules import batch_row_attributes, sum_stock
from stockaudit.schemas import ATTRIBUTES, BUCKETS, SLOT_COLUMNS
from stockaudit.sources.scratch import materialize


def profile_stock_columns(stock: DataFrame) -> DataFrame:
    """Profile each attribute: null, empty, padded and distinct counts, maximum length and most frequent value.

    Value frequencies for all 13 columns are computed in one scan, and every metric is derived from them.
    """
    unpivoted = stock.unpivot([], list(ATTRIBUTES), "column_name", "value")
    frequencies = unpivoted.groupBy("column_name", "value").count()
    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("negated_count"), value))
    )
    profile = frequencies.groupBy("column_name").agg(
        F.sum(count).alias("stock_rows"),
        F.sum(when(value.isNull(), count)).alias("null_rows"),
        F.sum(when(value == "", count)).alias("empty_rows"),
        F.sum(when(is_padded(value), count)).alias("padded_rows"),
        F.count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["negated_count"]).alias("top_rows"),
    )
    attribute_names = stock.sparkSession.range(1).select(
        explode(lit(list(ATTRIBUTES))).alias("column_name")
    )
    count_columns = [
        "stock_rows",
        "null_rows",
        "empty_rows",
        "padded_rows",
        "distinct_values",
        "top_rows",
    ]
    return attribute_names.join(profile, "column_name", "left").fillna(0, count_columns)


def batch_id_shapes(stock: DataFrame) -> DataFrame:
    """Count batch rows, malformed rows and distinct ids per id format, with the smallest id as an example."""
    counts_by_id = (
        batch_row_attributes(stock, in_pieces=True)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("batch_rows"),
            count_if(batches.is_malformed_id()).alias("malformed_rows"),
        )
    )
    return counts_by_id.groupBy(text_shape("batch_id").alias("id_shape")).agg(
        F.sum("batch_rows").alias("batch_rows"),
        F.sum("malformed_rows").alias("malformed_rows"),
        F.count("batch_id").alias("distinct_ids"),
        F.min("batch_id").alias("example_id"),
    )


def find_undecided_batch_rows(stock: DataFrame) -> DataFrame:
    """Return batch rows that a rule cannot evaluate because a required value is null, with one flag per cause.

    Each of them has a stock row containing a null, so only batch rows with such a stock row are aggregated.
    """
    lacks_required_category = (
        col("stock_category").isNull() & ~batches.is_numeric_or_spaced_id()
    )
    flags = {
        "flag_unknown": col("deletion_flag").isNull(),
        "stock_unknown": any_null(BUCKETS) & ~batches.has_stock(),
        "form_unknown": col("batch_id").isNull() | lacks_required_category,
        "slot_unknown": any_null(SLOT_COLUMNS),
        "valuation_unknown": any_null(["grid_value", "valuation_type"]),
    }
    required_columns = [
        *SLOT_COLUMNS,
        "batch_id",
        "deletion_flag",
        "valuation_type",
        *BUCKETS,
    ]
    incomplete_row_filter = KeyBloomFilter(
        materialize(batch_row_attributes(stock.filter(any_null(required_columns))))
    )
    batch_rows = sum_stock(incomplete_row_filter.narrow(stock, xxhash64(*ATTRIBUTES)))
    return (
        batch_rows.withColumns(flags)
        .filter(" OR ".join(flags))
        .select(*ATTRIBUTES, *flags)
    )

"""Root cause analysis of malformed batch ids by creator, month and attribute pattern."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    trunc,
    when,
)

from stockaudit.functions import batches
from stockaudit.functions.dates import compact_date
from stockaudit.operators.aggregates import rank_descending
from stockaudit.plans.rules import batch_row_attributes
from stockaudit.sources.scratch import materialize

HOTSPOT_COLUMNS = (
    "material_type",
    "plant",
    "stock_category",
    "created_by",
    "storage_location",
)
MAX_PATTERN_COLUMNS = 3


def rank_creators_by_errors(stock: DataFrame) -> DataFrame:
    """Rank the users in each organisation by the number of batches they created with a malformed id."""
    creator_keys = ["sales_org", "created_by"]
    created_batches = stock.groupBy(*creator_keys, "material_id", "batch_id").agg(
        F.max(batches.is_malformed_id()).alias("malformed")
    )
    counts = created_batches.groupBy(*creator_keys).agg(
        count("*").alias("batches"), count_if("malformed").alias("malformed_batches")
    )
    shares = counts.withColumn(
        "malformed_share", col("malformed_batches") / col("batches")
    )
    ranked = rank_descending(shares, ["sales_org"], "malformed_batches", "error_rank")
    return ranked.withColumn("error_rank", col("error_rank").cast("int"))


def malformed_monthly_trend(stock: DataFrame) -> DataFrame:
    """Compute the share and running total of malformed batch rows per organisation and creation month.

    Rows without a valid date are grouped under a null month, which is excluded from running totals and has none.
    """
    month = trunc(compact_date("created_on"), "month").alias("created_month")
    has_valid_date = col("created_month").isNotNull()
    cumulative_window = Window.partitionBy("sales_org", has_valid_date).orderBy(
        "created_month"
    )
    return _count_malformed(stock, "sales_org", month).withColumns(
        {
            "malformed_share": col("malformed_rows") / col("batch_rows"),
            "malformed_to_date": when(
                has_valid_date, F.sum("malformed_rows").over(cumulative_window)
            ),
        }
    )


def malformed_hotspots(
    stock: DataFrame, min_percent: int = 1, min_lift: int = 2
) -> DataFrame:
    """Find value patterns over up to three ``HOTSPOT_COLUMNS`` in which malformed ids are frequent.

    A pattern is returned if it covers at least ``min_percent`` of all malformed batch rows and its malformed
    share is at least ``min_lift`` times the overall share. Its other columns are null and act as wildcards.
    """
    base_counts = materialize(_count_malformed(stock, *HOTSPOT_COLUMNS))
    sum_exprs = [
        F.sum("batch_rows").alias("batch_rows"),
        F.sum("malformed_rows").alias("malformed_rows"),
    ]
    total_rows, total_malformed = base_counts.agg(*sum_exprs).fillna(0).first()

    sizes = range(1, MAX_PATTERN_COLUMNS + 1)
    grouping_sets = [
        list(subset) for size in sizes for subset in combinations(HOTSPOT_COLUMNS, size)
    ]
    patterns = base_counts.groupingSets(grouping_sets, *HOTSPOT_COLUMNS).agg(
        *sum_exprs, grouping_id().alias("left_out")
    )
    null_count = sum(col(name).isNull().cast("int") for name in HOTSPOT_COLUMNS)

    # Compare both thresholds as exact decimal products to avoid rounding errors and overflow.
    malformed_count, row_count = (
        col(name).cast("decimal(18,0)") for name in ("malformed_rows", "batch_rows")
    )
    return (
        patterns.filter(null_count == bit_count("left_out"))
        .filter(
            (malformed_count > 0)
            & (malformed_count * 100 >= total_malformed * min_percent)
        )
        .filter(
            malformed_count * total_rows >= row_count * (total_malformed * min_lift)
        )
        .withColumn(
            "lift",
            col("malformed_rows") / col("batch_rows") * total_rows / total_malformed,
        )
        .drop("left_out")
    )


def _count_malformed(stock: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        batch_row_attributes(stock, in_pieces=True)
        .groupBy(*keys)
        .agg(
            count("*").alias("batch_rows"),
            count_if(batches.is_malformed_id()).alias("malformed_rows"),
        )
    )

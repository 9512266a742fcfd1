"""Stock in blocked batches: daily backlog and transfer lineage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit

from stockaudit.functions import batches
from stockaudit.functions.dates import utc_day
from stockaudit.operators.aggregates import period_window, running_sums, sum_by
from stockaudit.operators.graphs import find_nearest_origins
from stockaudit.plans.postings import deduplicate_postings
from stockaudit.schemas import ATTRIBUTES, BUCKETS


def compute_daily_blocked_stock(stock: DataFrame, postings: DataFrame) -> DataFrame:
    """Count blocked batch rows per UTC day with postings: stocked at end of day, newly stocked and cleared.

    A batch row is evaluated only on days when it has postings. The daily count is the running
    total of those changes, which avoids a cross join of rows and days.
    """
    dated_postings = postings.withColumn("posted_day", utc_day("posted_at")).dropna(
        subset=["posted_day"]
    )
    blocked_postings = deduplicate_postings(
        dated_postings.filter(batches.is_blocked()), *ATTRIBUTES, *BUCKETS, "posted_day"
    )
    # The opening stock has a null posted_day, which sorts first.
    rows = stock.filter(batches.is_blocked()).unionByName(
        blocked_postings, allowMissingColumns=True
    )
    balances = running_sums(
        sum_by(rows, [*ATTRIBUTES, "posted_day"], BUCKETS),
        ATTRIBUTES,
        "posted_day",
        BUCKETS,
    )

    stocked_flag = batches.has_stock().cast("int")
    change = stocked_flag - lag(stocked_flag, default=0).over(
        period_window(ATTRIBUTES, "posted_day")
    )
    zero_change_rows = dated_postings.select("posted_day", lit(0).alias("change"))
    daily_changes = (
        balances.select("posted_day", change.alias("change"))
        .unionByName(zero_change_rows)
        .groupBy("posted_day")
        .agg(
            expr("count_if(change > 0) AS newly_stocked"),
            expr("count_if(change < 0) AS cleared"),
        )
    )
    # An unpartitioned window is safe here: the input has only one row per calendar day.
    running_total = F.sum(col("newly_stocked") - col("cleared")).over(
        Window.orderBy("posted_day")
    )
    return daily_changes.select(
        "posted_day", running_total.alias("stocked_rows"), "newly_stocked", "cleared"
    ).dropna()


def trace_blocked_stock(stock: DataFrame, postings: DataFrame) -> DataFrame:
    """Return batches reachable by transfers from a blocked batch, with the nearest origin and its hop count."""
    transfers = postings.selectExpr(
        "material_id AS graph", "source_batch_id AS source", "batch_id AS target"
    )
    blocked_batches = stock.filter(batches.is_blocked()).selectExpr(
        "material_id AS graph", "batch_id AS node"
    )
    return find_nearest_origins(
        transfers.dropna(), blocked_batches.dropna()
    ).selectExpr(
        "graph AS material_id",
        "node AS batch_id",
        "CAST(hops AS INT) AS hops",
        "origin AS origin_batch_id",
    )

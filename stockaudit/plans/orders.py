"""Order change processing, and reconciliation of the order extract with its source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    left,
    lit,
    struct,
)

from stockaudit.functions.rows import null_as_false, matched_condition_names
from stockaudit.functions.widths import width_overflow_conditions
from stockaudit.operators.aggregates import first_per_group, with_next_row
from stockaudit.operators.skew import join_group_aggregates
from stockaudit.schemas import ORDER_COLUMNS, ORDER_TARGET_SCHEMA

# The values of change_kind.
INSERT, UPDATE, DELETE = "I", "U", "D"


def is_new_order() -> Column:
    """Return whether a change is an insert."""
    return col("change_kind") == INSERT


def invalid_change_columns() -> Column:
    """Return the comma-separated names of the columns that prevent merging a change, or ``''`` if it is valid."""
    error_conditions = {
        "change_kind": ~null_as_false(col("change_kind").isin(INSERT, UPDATE, DELETE)),
        **width_overflow_conditions(ORDER_TARGET_SCHEMA),
    }
    error_conditions["order_id"] |= col("order_id").isNull()
    return matched_condition_names(error_conditions)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order by ``changed_at`` (nulls are oldest), breaking ties by highest ``change_id``."""
    return first_per_group(
        changes, ["order_id"], [desc_nulls_last("changed_at"), desc("change_id")]
    )


def build_order_versions(initial_snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one version per snapshot row, insert or update, with its opening and closing changes.

    ``changes`` must be valid and deduplicated. They are ordered as in :func:`latest_changes`.
    """
    sort_columns = ["changed_at", "change_id"]
    first_changes = changes.groupBy("order_id").agg(
        F.min(struct(*sort_columns)).alias("next")
    )
    upserts = with_next_row(changes, ["order_id"], sort_columns).filter(
        col("change_kind") != DELETE
    )
    versions = join_group_aggregates(
        initial_snapshot.select(*ORDER_COLUMNS), first_changes, ["order_id"]
    ).unionByName(upserts, True)
    validity_columns = [
        "change_id",
        "changed_at AS valid_from",
        "next.change_id AS ended_by",
        "next.changed_at AS valid_to",
    ]
    return versions.selectExpr(*ORDER_COLUMNS, *validity_columns)


def reconcile(
    source: DataFrame, target: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return the rows whose occurrence counts differ between source and target, with the type of ``difference``."""
    counts = (
        _union_source_and_target(source, target, columns)
        .groupBy(*columns)
        .agg(*_row_counts())
    )
    difference = expr(
        "CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'surplus' ELSE 'count' END"
    )
    return counts.filter("source_rows <> target_rows").withColumn(
        "difference", difference
    )


def compute_control_totals(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare the row counts and amounts of source and target per sales organisation and month."""
    month = left("created_on", lit(len("yyyyMM"))).alias("created_month")
    amounts = [
        expr(
            f"coalesce(sum(net_value) FILTER (WHERE side = '{side}'), 0) AS {side}_value"
        )
        for side in ("source", "target")
    ]
    totals = (
        _union_source_and_target(source, target, ORDER_COLUMNS)
        .groupBy("sales_org", month)
        .agg(*_row_counts(), *amounts)
    )
    return totals.withColumn(
        "balanced", expr("source_rows = target_rows AND source_value = target_value")
    )


def _union_source_and_target(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both tables, tagged by ``side``. Grouping the result gives a null-safe comparison in a single shuffle."""
    tagged_source = source.select(*columns, lit("source").alias("side"))
    return tagged_source.unionByName(
        target.select(*columns, lit("target").alias("side"))
    )


def _row_counts() -> list[Column]:
    return [
        count_if(col("side") == side).alias(f"{side}_rows")
        for side in ("source", "target")
    ]

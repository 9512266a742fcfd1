"""Summary reports on audit findings, used to plan remediation."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    grouping_id,
    least,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import DecimalType

from stockaudit.functions.rows import row_hash
from stockaudit.operators.aggregates import top_k_per_group
from stockaudit.plans.audit import (
    audit_batch_rows,
    explode_rule_codes,
    audit_suspect_batch_rows,
)
from stockaudit.plans.rules import BATCH_ROW_CODES, find_missing_categories
from stockaudit.schemas import ATTRIBUTES, BUCKETS, SCOPE_COLUMNS

QUANTITY_TOTAL = DecimalType(33, 3)


def unpivot_nonzero_buckets(batch_rows: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per batch row and ``bucket_name``, dropping rows whose ``quantity`` is null or 0."""
    return batch_rows.unpivot(
        list(id_columns), list(BUCKETS), "bucket_name", "quantity"
    ).filter("quantity <> 0")


def compute_findings_subtotals(report: DataFrame) -> DataFrame:
    """Count findings and distinct materials by material type, sales organisation and label, with all subtotals.

    ``total_level`` is the grouping id, which distinguishes a subtotal from a null in the data: it adds 4 if
    the type is rolled up, 2 for the organisation and 1 for the label. Rows are pre-aggregated per material
    before the cube expands them.
    """
    dimensions = [*SCOPE_COLUMNS, "rule_label"]
    per_material = report.groupBy(*dimensions, "material_id").agg(
        F.sum("finding_count").alias("findings")
    )
    totals = per_material.cube(*dimensions).agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("findings").alias("findings"),
        count_distinct("material_id").alias("materials"),
    )
    return totals.select("total_level", *dimensions, "findings", "materials")


def build_plant_scorecard(stock: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Compute each plant's share of batch rows without a finding and its number of missing categories."""
    plant_key = ["sales_org", "plant"]
    batch_rows = audit_batch_rows(stock, allow_list).select(*plant_key, "rule_codes")
    missing_categories = find_missing_categories(stock, allow_list).select(*plant_key)
    counts = (
        batch_rows.unionByName(missing_categories, allowMissingColumns=True)
        .groupBy(*plant_key)
        .agg(
            count("rule_codes").alias("batch_rows"),
            count_if(col("rule_codes") != "").alias("flagged_rows"),
            count_if(col("rule_codes").isNull()).alias("missing_rows"),
        )
    )
    return counts.withColumn(
        "clean_share", expr("(batch_rows - flagged_rows) / batch_rows")
    )


def sum_stock_by_rule(stock: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Sum the stock in batch rows that violate a rule, by rule, organisation and bucket.

    Positive and negative quantities are summed separately, since both need remediation and must not cancel out.
    """
    findings = explode_rule_codes(
        audit_suspect_batch_rows(stock, allow_list, with_sums=True)
    )
    quantities = unpivot_nonzero_buckets(findings, "rule_code", "sales_org")
    return quantities.groupBy("rule_code", "sales_org", "bucket_name").agg(
        count("*").alias("batch_rows"),
        F.sum(greatest("quantity", lit(0))).cast(QUANTITY_TOTAL).alias("positive_qty"),
        F.sum(least("quantity", lit(0))).cast(QUANTITY_TOTAL).alias("negative_qty"),
    )


def compute_rule_overlap(stock: DataFrame, allow_list: DataFrame) -> DataFrame:
    """For each pair of rules, count the batch rows that violate each and both, and compute the Jaccard index."""
    rule_pairs = list(combinations(BATCH_ROW_CODES, 2))
    rule_predicates = {
        code: f"find_in_set('{code}', rule_codes) > 0" for code in BATCH_ROW_CODES
    }
    predicates = {
        **rule_predicates,
        **{
            a + b: f"{rule_predicates[a]} AND {rule_predicates[b]}"
            for a, b in rule_pairs
        },
    }
    per_combination = (
        audit_suspect_batch_rows(stock, allow_list).groupBy("rule_codes").count()
    )
    counts = per_combination.selectExpr(
        *[
            f"coalesce(sum(count) FILTER (WHERE {predicate}), 0) AS rows_{codes}"
            for codes, predicate in predicates.items()
        ]
    )
    stack_args = ", ".join(
        f"'{a}', '{b}', rows_{a}, rows_{b}, rows_{a}{b}" for a, b in rule_pairs
    )
    pair_counts = counts.selectExpr(
        f"stack({len(rule_pairs)}, {stack_args}) AS (rule_a, rule_b, rows_a, rows_b, rows_both)"
    )
    return pair_counts.withColumn(
        "overlap_share", expr("try_divide(rows_both, rows_a + rows_b - rows_both)")
    )


def rank_materials_by_findings(findings: DataFrame, k: int = 20) -> DataFrame:
    """Return each organisation's top ``k`` materials by finding count, with the rules they violate."""
    per_rule = (
        findings.dropna(subset=["material_id"])
        .groupBy("sales_org", "material_id", "rule_code")
        .count()
    )
    per_material = per_rule.groupBy("sales_org", "material_id").agg(
        F.sum("count").alias("findings"),
        array_join(sort_array(collect_list("rule_code")), ",").alias("rule_codes"),
    )
    top_materials = top_k_per_group(
        per_material, ["sales_org"], [desc("findings"), "material_id"], k
    )
    return top_materials.select(
        "sales_org", "place_no", "material_id", "findings", "rule_codes"
    )


def findings_backlog(history: DataFrame) -> DataFrame:
    """Count the findings opened, closed and still open per rule, for each run that changed the rule's findings.

    ``run_month`` is null for the run on the opening stock.
    """
    events = history.selectExpr(
        "rule_code", "stack(2, opened_in, true, closed_in, false) AS (run_month, opens)"
    )
    per_run = (
        events.filter("opens OR run_month IS NOT NULL")
        .groupBy("rule_code", "run_month")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    cumulative_window = Window.partitionBy("rule_code").orderBy("run_month")
    return per_run.withColumn(
        "still_open", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )


def sample_findings_for_review(
    findings: DataFrame, size: int = 25, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` findings per rule and organisation, and include each stratum's total count.

    The findings with the smallest seeded hashes are selected, so the sample depends only on the seed and
    the findings, not on row order or partitioning.
    """
    finding_key = [*ATTRIBUTES, "rule_code"]
    # A struct join key makes the join null-safe for strata with a null organisation.
    findings = findings.select(
        *finding_key, struct("rule_code", "sales_org").alias("stratum")
    )
    sampled = top_k_per_group(
        findings,
        ["rule_code", "sales_org"],
        [row_hash(finding_key, seed), *ATTRIBUTES],
        size,
    )
    stratum_sizes = findings.groupBy("stratum").agg(
        count("*").alias("stratum_findings")
    )
    return sampled.join(stratum_sizes, "stratum").drop("stratum", "place_no")

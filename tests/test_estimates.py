"""Compare approximate queries and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import desc, explode, lit, sequence

from stockaudit.plans import estimates as plans
from stockaudit.plans.summaries import sample_findings_for_review
from stockaudit.queries import analysis, estimates
from stockaudit.queries.audit_sql import (
    BATCH_ROWS,
    BUCKET_COLUMNS_SQL,
    FINDINGS,
    SLOT_KEY,
)
from stockaudit.schemas import ATTRIBUTES
from tests.builders import make_dataframe, make_stock_row, values
from tests.comparison import run_sql


def fetch_sql_rows(data_dir, statement):
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


@pytest.fixture(params=["mixed_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_scope_sizes_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT material_type, sales_org, count(*), count(DISTINCT material_id),
            count(DISTINCT [material_id, grid_value, stock_category]) FILTER ({SLOT_KEY} IS NOT NULL),
            count(DISTINCT [material_id, batch_id]) FILTER (material_id || batch_id IS NOT NULL)
        FROM batch_stock GROUP BY 1, 2""",
    )
    estimated = {
        row[:3]: row[3:]
        for row in estimates.approx_scope_sizes(spark, data_dir).collect()
    }
    assert set(estimated) == {row[:3] for row in exact}
    for row in exact:
        assert estimated[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_quantiles_are_observed_sums_within_rank_tolerance(spark, data_dir):
    exact = dict(
        fetch_sql_rows(
            data_dir,
            f"""SELECT bucket, list(quantity ORDER BY quantity)
            FROM {BATCH_ROWS} UNPIVOT (quantity FOR bucket IN ({BUCKET_COLUMNS_SQL})) WHERE quantity <> 0 GROUP BY 1""",
        )
    )
    estimated = estimates.approx_bucket_quantiles(spark, data_dir).collect()
    assert {row.bucket_name: row.batch_rows for row in estimated} == {
        name: len(sums) for name, sums in exact.items()
    }
    for row in estimated:
        sums, tolerance = exact[row.bucket_name], 0.002 * row.batch_rows + 1
        for name, quantile in plans.QUANTILES.items():
            min_rank = bisect_left(sums, row[name]) + 1
            max_rank = bisect_right(sums, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(sums) <= max_rank + tolerance
            )


def test_quantile_preserves_sum_beyond_double_precision(spark):
    num_copies = 100_003
    single_row_df = make_dataframe(
        spark, "batch_stock", [make_stock_row(qty_01="9999999999.999")]
    )
    stock_df = single_row_df.withColumn(
        "copy", explode(sequence(lit(1), lit(num_copies)))
    )
    assert values(plans.estimate_bucket_quantiles(stock_df), "p50") == [
        (Decimal("9999999999.999") * num_copies,)
    ]


def test_hot_keys_match_exact_keys_at_or_above_frequency_threshold(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT kind, key, count(*)
        FROM (SELECT material_id AS material, {SLOT_KEY} AS slot FROM batch_stock)
            UNPIVOT (key FOR kind IN (material, slot))
        GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(*) FROM batch_stock)""",
    )
    assert exact and values(
        estimates.approx_heavy_keys(spark, data_dir), "*"
    ) == sorted(exact, key=repr)


def test_finding_counts_are_exact_for_small_table(spark, mixed_dir):
    exact = fetch_sql_rows(
        mixed_dir, f"SELECT rule_code, count(*) FROM {FINDINGS} GROUP BY 1 ORDER BY 1"
    )
    assert values(estimates.approx_finding_counts(spark, mixed_dir), "*") == exact


def test_sampled_finding_counts_are_within_tolerance_and_deterministic(
    spark, larger_sample_dir
):
    exact = dict(
        fetch_sql_rows(
            larger_sample_dir, f"SELECT rule_code, count(*) FROM {FINDINGS} GROUP BY 1"
        )
    )
    ((batch_row_count,),) = fetch_sql_rows(
        larger_sample_dir, f"SELECT count(*) FROM {BATCH_ROWS}"
    )
    first_run, second_run = (
        dict(
            estimates.approx_finding_counts(
                spark, larger_sample_dir, batch_row_count // 2
            ).collect()
        )
        for _ in range(2)
    )
    assert first_run == second_run != exact
    assert first_run == pytest.approx(exact, rel=0.1, abs=0.005 * batch_row_count)


def test_review_sample_takes_up_to_25_findings_per_stratum(spark, mixed_dir):
    findings = set(fetch_sql_rows(mixed_dir, f"FROM {FINDINGS}"))
    stratum_sizes = Counter(
        (row[-1], row[ATTRIBUTES.index("sales_org")]) for row in findings
    )
    sample = analysis.findings_review_sample(spark, mixed_dir).collect()
    assert len(set(sample)) == len(sample) and {row[:-1] for row in sample} <= findings
    sample_counts = Counter(
        (row.rule_code, row.sales_org, row.stratum_findings) for row in sample
    )
    assert sample_counts == {
        (*stratum, size): min(size, 25) for stratum, size in stratum_sizes.items()
    }


def test_review_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rows = [make_stock_row(batch_id=str(i)) for i in range(400)]
    findings_df = make_dataframe(spark, "batch_stock", rows).withColumn(
        "rule_code", lit("1")
    )

    def sample_batch_ids(df, seed):
        return {
            int(row.batch_id)
            for row in sample_findings_for_review(df, 200, seed).collect()
        }

    sample = sample_batch_ids(findings_df, 1)
    assert sample == sample_batch_ids(
        findings_df.orderBy(desc("batch_id")).repartition(3), 1
    )
    # Two independent 50% samples overlap on about a quarter of the rows; 20 is four standard deviations.
    assert len(sample & sample_batch_ids(findings_df, 2)) == pytest.approx(100, abs=20)
    assert len(sample & set(range(200))) == pytest.approx(100, abs=20)

"""Evaluate the models on holdout rows, against simple baselines, and on injected anomalies."""

import pandas as pd

from stockaudit.queries import estimates
from stockaudit.queries.audit_sql import (
    ALLOW_LIST,
    ATTRIBUTE_COLUMNS_SQL,
    BATCH_ROWS,
    IS_MALFORMED,
)
from tests.builders import (
    SINGLE_CATEGORY_ALLOW_LIST,
    make_allow_list,
    write_input_files,
    make_stock_row,
    values,
)
from tests.comparison import assert_same_table, run_sql

IS_HELD_OUT = "starts_with(created_on, '2025') IS TRUE"
EXAMPLES_SQL = f"""SELECT {ATTRIBUTE_COLUMNS_SQL}, {IS_MALFORMED} AS is_malformed FROM {BATCH_ROWS}
    WHERE batch_id IS NOT NULL AND stock_category IS NOT NULL"""
ROLES_SQL = f"""(
    SELECT {ATTRIBUTE_COLUMNS_SQL},
        CASE WHEN is_listed IS NULL THEN 'disallowed' WHEN {IS_HELD_OUT} THEN 'holdout' ELSE 'training' END AS row_role
    FROM {BATCH_ROWS} LEFT JOIN (SELECT DISTINCT *, 1 AS is_listed FROM {ALLOW_LIST}) USING (sales_org, stock_category)
)"""


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_risk_model_beats_creator_baseline_on_holdout_auc(spark, larger_sample_dir):
    training_pdf = run_sql(
        larger_sample_dir, f"{EXAMPLES_SQL} AND NOT ({IS_HELD_OUT})"
    ).to_pandas()
    scored_pdf = (
        estimates.malformed_risk_model(spark, larger_sample_dir).toArrow().to_pandas()
    )
    creator_malformed_rates = scored_pdf.created_by.map(
        training_pdf.groupby("created_by").is_malformed.mean()
    )
    baseline_auc = compute_roc_auc(
        creator_malformed_rates.fillna(training_pdf.is_malformed.mean()),
        scored_pdf.is_malformed,
    )
    assert (
        compute_roc_auc(scored_pdf.risk, scored_pdf.is_malformed) > baseline_auc > 0.5
    )


def test_risk_model_scores_all_holdout_rows_deterministically(
    spark, mixed_dir, configure
):
    scored = estimates.malformed_risk_model(spark, mixed_dir).toArrow()
    assert_same_table(
        scored.drop_columns("risk"),
        run_sql(mixed_dir, f"{EXAMPLES_SQL} AND {IS_HELD_OUT}"),
    )
    risks = sorted(scored["risk"].to_pylist())
    assert 0 < risks[0] and risks[-1] < 1
    configure("spark.sql.adaptive.enabled", False)
    assert (
        sorted(
            row.risk
            for row in estimates.malformed_risk_model(spark, mixed_dir).collect()
        )
        == risks
    )


def test_risk_is_one_half_for_any_holdout_id_without_training_rows(spark, tmp_path):
    rows = [
        make_stock_row(created_on="20250101", batch_id=batch_id)
        for batch_id in ("L1A1", "1", "2")
    ]
    assert (
        values(
            estimates.malformed_risk_model(
                spark, write_input_files(tmp_path, batch_stock=rows)
            ),
            "risk",
        )
        == [(0.5,)] * 3
    )


def test_suggestions_beat_most_frequent_category_per_warehouse_baseline(
    spark, larger_sample_dir
):
    training_pdf = run_sql(
        larger_sample_dir, f"FROM {ROLES_SQL} WHERE row_role = 'training'"
    ).to_pandas()
    scored_pdf = (
        estimates.category_suggestion_model(spark, larger_sample_dir)
        .toArrow()
        .to_pandas()
    )
    holdout_pdf = scored_pdf[scored_pdf.row_role == "holdout"]

    def predict_most_frequent(*keys):
        modes = training_pdf.groupby(list(keys)).stock_category.agg(
            lambda column: pd.Series.mode(column)[0]
        )
        return holdout_pdf.join(modes.rename("guess"), on=list(keys)).guess

    baseline = predict_most_frequent("sales_org", "storage_location").fillna(
        predict_most_frequent("sales_org")
    )
    labels = holdout_pdf.stock_category
    assert (holdout_pdf.suggested_category == labels).mean() > (
        baseline == labels
    ).mean()


def test_suggestions_cover_known_sales_orgs_using_their_training_categories(
    spark, mixed_dir
):
    training_sql = f"(FROM {ROLES_SQL} WHERE row_role = 'training')"
    scored = estimates.category_suggestion_model(spark, mixed_dir).toArrow()
    expected = run_sql(
        mixed_dir,
        f"FROM {ROLES_SQL} SEMI JOIN {training_sql} USING (sales_org) WHERE row_role <> 'training'",
    )
    assert_same_table(scored.drop_columns("suggested_category"), expected)
    training_pairs = {
        (row["sales_org"], row["stock_category"])
        for row in run_sql(mixed_dir, f"FROM {training_sql}").to_pylist()
    }
    assert {
        (row["sales_org"], row["suggested_category"]) for row in scored.to_pylist()
    } <= training_pairs


def test_suggestion_ignores_category_of_scored_row(spark, tmp_path):
    rows = [make_stock_row(material_id=f"M{i}") for i in range(3)]
    rows += [
        make_stock_row(stock_category="N02", batch_id="L1N2", storage_location="W2")
    ]
    rows += [
        make_stock_row(created_on="20250101", stock_category=category)
        for category in ("A01", "N02", "Q04", None)
    ]
    data_dir = write_input_files(
        tmp_path,
        batch_stock=rows,
        allowed_categories=make_allow_list(("1000", "A01"), ("1000", "N02")),
    )
    assert (
        values(
            estimates.category_suggestion_model(spark, data_dir), "suggested_category"
        )
        == [("A01",)] * 4
    )


def test_injected_anomalies_rank_first_and_rows_with_findings_are_excluded(
    spark, tmp_path
):
    rows = [
        make_stock_row(material_id=f"M{n:04d}", created_by=f"U{n % 200}", qty_01=n % 90)
        for n in range(1_000)
    ]
    rows += [
        make_stock_row(material_id="X0001", plant="P9", qty_01=-5_000_000),
        make_stock_row(material_id="X0002", created_on=None),
        make_stock_row(material_id="X0003", plant="P8", valuation_type="034"),
    ]
    anomalies_df = estimates.unusual_batch_rows(
        spark,
        write_input_files(
            tmp_path, batch_stock=rows, allowed_categories=SINGLE_CATEGORY_ALLOW_LIST
        ),
    )
    assert values(anomalies_df, "unusual_rank", "material_id", "unusual_traits") == [
        (1, "X0001", "plant,stock_signs,stock_size"),
        (2, "X0002", "created_year"),
    ]

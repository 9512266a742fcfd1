"""Track when findings open and close as rows are appended to the stock.

Every stock row carries the number of the first audit ``run`` that includes it. Auditing each run
and diffing the results would cost one full audit per run. Since the stock is append-only, a single
pass gives the same result for all runs:

* a slot violates rule 5 from the run that adds its second usable id;
* a category is missing from the run that adds the listing until the run that adds a matching batch;
* any other state of a batch row can change only in a run that adds stock rows for it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lag,
    lead,
    lit,
    when,
    xxhash64,
)

from stockaudit.functions import batches
from stockaudit.functions.rows import any_null, sort_prefix
from stockaudit.operators.aggregates import (
    period_window,
    running_sums,
    sum_by,
    top_k_per_group,
)
from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.operators.shaping import fill_missing_columns
from stockaudit.operators.skew import group_in_chunks, lookup_and_group
from stockaudit.plans import audit
from stockaudit.plans.postings import deduplicate_postings
from stockaudit.plans.rules import (
    MISSING_CATEGORY_CODE,
    MULTIPLE_BATCHES_CODE,
    expand_expected_categories,
)
from stockaudit.schemas import (
    ATTRIBUTES,
    BUCKETS,
    LISTING_COLUMNS,
    SLOT_COLUMNS,
    VARIANT_COLUMNS,
)
from stockaudit.sources.scratch import materialize

FINDING_KEY = (*ATTRIBUTES, "rule_code")
SPAN_COLUMNS = (*FINDING_KEY, "opened_run", "closed_run")


def compute_finding_spans(
    rows: DataFrame, allow_list: DataFrame, since: int = 0
) -> DataFrame:
    """Return one row per finding and span of consecutive runs, for spans that open or close at or after ``since``.

    ``opened_run`` is the first run of the span. ``closed_run`` is the first later run without the
    finding, or null if it is still open. If few rows were added at or after ``since``, only the affected
    slots, variants and batch rows are shuffled.
    """
    recent_filter = KeyBloomFilter(rows.filter(col("run") >= since) if since else None)
    affected_batch_rows = recent_filter.narrow(rows, xxhash64(*ATTRIBUTES))
    affected_slot_rows = recent_filter.narrow(rows, xxhash64(batches.slot_key()))
    affected_variant_rows = recent_filter.narrow(rows, xxhash64(*VARIANT_COLUMNS))
    spans = (
        _compute_batch_row_spans(affected_batch_rows, allow_list, in_pieces=not since)
        .unionByName(
            _compute_multiple_batch_spans(affected_slot_rows, recent_filter, since)
        )
        .unionByName(_compute_missing_category_spans(affected_variant_rows, allow_list))
    )
    return spans.filter(coalesce("closed_run", "opened_run") >= since)


def _compute_batch_row_spans(
    rows: DataFrame, allow_list: DataFrame, in_pieces: bool
) -> DataFrame:
    """Compute spans for rules on a single batch row. Chunking (``in_pieces``) helps when ``rows`` is the full stock."""
    flagged_rows = rows.withColumns(
        {"malformed": batches.is_malformed_id(), "crowded": lit(False)}
    )
    suspects = audit.add_remaining_flags(flagged_rows, allow_list).filter(
        audit.is_suspect()
    )
    return (
        group_in_chunks(suspects, ATTRIBUTES, _compute_candidate_spans)
        if in_pieces
        else _compute_candidate_spans(suspects)
    )


def _compute_candidate_spans(suspects: DataFrame) -> DataFrame:
    """Compute spans for flagged rows. The sums and windows can reuse a single shuffle on the attributes."""
    per_run = sum_by(suspects, [*ATTRIBUTES, "run"], BUCKETS, *audit.flag_aggregates())
    running_totals = running_sums(per_run, ATTRIBUTES, "run", BUCKETS)
    with_codes = audit.with_rule_codes(running_totals).withColumn(
        "now", audit.rule_code_array()
    )

    previous_codes = coalesce(
        lag("now").over(period_window(ATTRIBUTES, "run")), array()
    )
    changed_codes = concat(array_except("now", "before"), array_except("before", "now"))
    changes = with_codes.withColumn("before", previous_codes).withColumn(
        "rule_code", explode(changed_codes)
    )
    next_change_run = lead("run").over(period_window(FINDING_KEY, "run"))
    return (
        changes.withColumns({"opened_run": col("run"), "closed_run": next_change_run})
        .filter(array_contains("now", col("rule_code")))
        .select(*SPAN_COLUMNS)
    )


def _compute_multiple_batch_spans(
    rows: DataFrame, recent_filter: KeyBloomFilter, since: int
) -> DataFrame:
    """Compute spans for rule 5. They never close, because ids are never removed from a slot."""
    rows = rows.dropna(subset=SLOT_COLUMNS).withColumn("slot_key", batches.slot_key())
    first_run_per_id = (
        rows.filter(batches.is_usable())
        .groupBy("slot_key", "batch_id")
        .agg(F.min("run").alias("crowded_run"))
    )
    second_ids = top_k_per_group(
        first_run_per_id, ["slot_key"], ["crowded_run"], 2
    ).filter("place_no = 2")
    multi_id_slots = materialize(second_ids.select("slot_key", "crowded_run"))

    def compute_opened_runs(
        joined: DataFrame, partition_columns: list[str]
    ) -> DataFrame:
        # A slot that already violated rule 5 may be very large, but only its new batch rows can open findings.
        flagged_rows = recent_filter.mark(
            joined.filter("crowded_run IS NOT NULL"), xxhash64(*ATTRIBUTES), "touched"
        )
        affected_rows = flagged_rows.filter(
            col("touched") | (col("crowded_run") >= since)
        )
        return affected_rows.groupBy(*partition_columns, *ATTRIBUTES).agg(
            F.min(greatest("run", "crowded_run")).alias("opened_run")
        )

    spans = lookup_and_group(
        rows, multi_id_slots, ["slot_key"], compute_opened_runs, needed_alone=lit(False)
    )
    return spans.withColumns(
        {"rule_code": lit(MULTIPLE_BATCHES_CODE), "closed_run": lit(None)}
    )


def _compute_missing_category_spans(
    rows: DataFrame, allow_list: DataFrame
) -> DataFrame:
    """Compute spans for rule 6. One shuffle by variant co-locates listings with the batches in their required categories."""
    matches_category = (col("held_category") == col("stock_category")) & ~any_null(
        VARIANT_COLUMNS
    )
    category_key = [*VARIANT_COLUMNS, "stock_category"]
    category_window = Window.partitionBy(sort_prefix(category_key), *category_key)

    def compute_listing_spans(chunk: DataFrame) -> DataFrame:
        expected = expand_expected_categories(chunk, allow_list).groupBy(
            *LISTING_COLUMNS, "stock_category"
        )
        first_runs = expected.agg(
            F.min("run").alias("opened_run"),
            F.min(when(matches_category, col("run"))).alias("met_run"),
        )
        return first_runs.withColumn(
            "closed_run", F.min("met_run").over(category_window)
        )

    listing_rows = rows.select(
        *LISTING_COLUMNS, col("stock_category").alias("held_category"), "run"
    )
    spans = group_in_chunks(
        listing_rows, VARIANT_COLUMNS, compute_listing_spans
    ).filter("closed_run IS NULL OR closed_run > opened_run")
    return fill_missing_columns(
        spans.withColumn("rule_code", lit(MISSING_CATEGORY_CODE)), SPAN_COLUMNS
    )


def compute_finding_changes(
    stock: DataFrame, added_rows: DataFrame, allow_list: DataFrame
) -> DataFrame:
    """Return the findings that the materialized ``added_rows`` open (``weight`` 1) or resolve (``weight`` -1)."""
    baseline, increment = (
        rows.select(*ATTRIBUTES, *BUCKETS, lit(run).alias("run"))
        for run, rows in enumerate([stock, added_rows])
    )
    spans = compute_finding_spans(baseline.unionByName(increment), allow_list, since=1)
    return spans.selectExpr(*FINDING_KEY, "IF(closed_run IS NULL, 1, -1) AS weight")


def findings_delta(
    stock: DataFrame, postings: DataFrame, allow_list: DataFrame
) -> DataFrame:
    """Return the findings that are ``new`` or ``resolved`` after the postings are appended to the stock."""
    added_rows = materialize(deduplicate_postings(postings, *ATTRIBUTES, *BUCKETS))
    changes = compute_finding_changes(stock, added_rows, allow_list)
    return changes.selectExpr(
        *FINDING_KEY, "IF(weight > 0, 'new', 'resolved') AS change_kind"
    )

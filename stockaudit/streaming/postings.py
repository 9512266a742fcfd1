"""Streaming jobs for stock postings.

None of these jobs uses a watermark: late postings are always counted, and duplicates are dropped
however late they arrive. Each micro-batch is pre-aggregated to one row per key before it is written,
so a hot key (batch row or slot) is never concentrated in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from stockaudit.functions import batches
from stockaudit.functions.dates import utc_day
from stockaudit.jobs.journal import record_new_rows
from stockaudit.jobs.reports import apply_postings, ensure_report
from stockaudit.jobs.tables import create_table
from stockaudit.operators.aggregates import sum_by
from stockaudit.plans.audit import mark_disallowed
from stockaudit.schemas import (
    ATTRIBUTES,
    BATCH_ROW_TYPES,
    BOOLEAN,
    BUCKETS,
    DATE,
    LONG,
    STOCK_TYPES,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from stockaudit.sources.store import Store, Table, Update
from stockaudit.streaming.sink import start_store_stream

CHECK_KEYS = {"posted_day": DATE, "sales_org": TEXT}
CHECK_COLUMNS = ("malformed", "blocked", "mismatched", "disallowed")


def _aggregate_posting_sums(sums: DataFrame) -> DataFrame:
    extra_aggs = [
        F.sum("postings").alias("postings"),
        F.max("last_posted_at").alias("last_posted_at"),
    ]
    return sum_by(sums, ATTRIBUTES, BUCKETS, *extra_aggs)


def _aggregate_check_counts(counts: DataFrame) -> DataFrame:
    return sum_by(counts, list(CHECK_KEYS), ["postings", *CHECK_COLUMNS])


SUMMED_POSTINGS = Table(
    "summed_postings", build_schema(posting_id=LONG, posted_at=TIMESTAMP, **STOCK_TYPES)
)
POSTING_SUMS = Table(
    "posting_sums",
    build_schema(**BATCH_ROW_TYPES, postings=LONG, last_posted_at=TIMESTAMP),
    key=ATTRIBUTES,
    merge=_aggregate_posting_sums,
)
CHECKED_POSTINGS = Table(
    "checked_postings",
    build_schema(
        posting_id=LONG, **CHECK_KEYS, **dict.fromkeys(CHECK_COLUMNS, BOOLEAN)
    ),
)
DAILY_CHECKS = Table(
    "daily_posting_checks",
    build_schema(**CHECK_KEYS, postings=LONG, **dict.fromkeys(CHECK_COLUMNS, LONG)),
    key=list(CHECK_KEYS),
    merge=_aggregate_check_counts,
)


def stream_audit_report(
    store: Store,
    postings: DataFrame,
    stock: DataFrame,
    stock_version: str,
    allowed: DataFrame,
    catalog: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain ``CURRENT_REPORT`` as the audit of the opening stock plus all postings so far."""
    ensure_report(store, stock, stock_version, allowed, catalog)
    return start_store_stream(
        store,
        postings,
        lambda update, batch_df: apply_postings(update, allowed, catalog, batch_df),
        every,
    )


def stream_stock_balances(
    store: Store, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each batch row's net change, posting count and latest posting time in ``POSTING_SUMS``."""

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        new_postings = record_new_rows(update, SUMMED_POSTINGS, batch_df, "posting_id")
        deltas = new_postings.withColumns(
            {"postings": lit(1), "last_posted_at": col("posted_at")}
        )
        update.append(POSTING_SUMS, _aggregate_posting_sums(deltas))

    create_table(store, POSTING_SUMS)
    return start_store_stream(store, postings, process_batch, every)


def stream_posting_checks(
    store: Store, postings: DataFrame, allowed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain failure counts for each row-level check in ``DAILY_CHECKS``, per UTC day and sales organisation.

    The results for individual postings are stored in ``CHECKED_POSTINGS``.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        new_postings = record_new_rows(
            update, CHECKED_POSTINGS, mark_disallowed(batch_df, allowed), "posting_id"
        )
        failure_counts = [count_if(name).alias(name) for name in CHECK_COLUMNS]
        update.append(
            DAILY_CHECKS,
            new_postings.groupBy(*CHECK_KEYS).agg(
                count("*").alias("postings"), *failure_counts
            ),
        )

    create_table(store, DAILY_CHECKS)
    checked_postings = postings.select(
        "posting_id",
        "sales_org",
        "stock_category",
        utc_day("posted_at").alias("posted_day"),
        batches.is_malformed_id().alias("malformed"),
        batches.is_blocked().alias("blocked"),
        batches.has_valuation_mismatch().alias("mismatched"),
    )
    return start_store_stream(store, checked_postings, process_batch, every)

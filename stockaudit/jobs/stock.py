"""Jobs that write stock tables: ingestion, audit and quarantine, merging postings, and corrections."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from stockaudit.functions import batches
from stockaudit.functions.rows import null_as_false
from stockaudit.jobs.guard import LoadStatus, run_guarded_load
from stockaudit.jobs.journal import record_new_rows
from stockaudit.operators.aggregates import sum_by
from stockaudit.operators.skew import join_group_aggregates
from stockaudit.plans.audit import audit_batch_rows
from stockaudit.plans.rules import find_malformed_open_empty, sum_stock
from stockaudit.schemas import (
    ATTRIBUTES,
    BATCH_ROW_TYPES,
    BOOLEAN,
    BUCKETS,
    LONG,
    STOCK_TYPES,
    TEXT,
    build_schema,
)
from stockaudit.sources.exports import parse_export_lines
from stockaudit.sources.store import Store, Table, Update


def _sum_balances(balances: DataFrame) -> DataFrame:
    return sum_by(
        balances,
        ATTRIBUTES,
        BUCKETS,
        F.sum("postings").alias("postings"),
        F.max("in_opening").alias("in_opening"),
    )


INGESTED_STOCK = Table(
    "ingested_stock", build_schema(line_id=LONG, file_name=TEXT, **STOCK_TYPES)
)
REJECTED_LINES = Table(
    "rejected_lines",
    build_schema(line_id=LONG, file_name=TEXT, reject_reason=TEXT, raw_line=TEXT),
)
CLEAN_STOCK = Table("clean_stock", build_schema(**BATCH_ROW_TYPES))
QUARANTINED_STOCK = Table(
    "quarantined_stock", build_schema(**BATCH_ROW_TYPES, rule_codes=TEXT)
)
MERGED_POSTINGS = Table("merged_postings", build_schema(posting_id=LONG, **STOCK_TYPES))
BALANCES = Table(
    "stock_balances",
    build_schema(**BATCH_ROW_TYPES, postings=LONG, in_opening=BOOLEAN),
    key=ATTRIBUTES,
    merge=_sum_balances,
)
STOCK_COPY = Table("batch_stock", build_schema(**STOCK_TYPES, was_updated=BOOLEAN))


def ingest_export(store: Store, lines: DataFrame) -> None:
    """Parse export lines, overwriting the ingested stock with valid lines and the rejects table with the rest."""
    is_accepted = col("reject_reason").isNull()
    parsed = parse_export_lines(lines).withColumns(
        {
            "raw_line": when(~is_accepted, col("raw_line")),
            "verdict": when(is_accepted, "accepted").otherwise("rejected"),
        }
    )
    store.replace_split(
        parsed, "verdict", {"accepted": INGESTED_STOCK, "rejected": REJECTED_LINES}
    )


def publish_audited_stock(store: Store, stock: DataFrame, allowed: DataFrame) -> None:
    """Overwrite the clean table with batch rows that pass every rule, and the quarantine table with the rest."""
    destination = when(col("rule_codes") == "", "clean").otherwise("quarantine")
    batch_rows = audit_batch_rows(stock, allowed, with_sums=True).withColumn(
        "destination", destination
    )
    store.replace_split(
        batch_rows,
        "destination",
        {"clean": CLEAN_STOCK, "quarantine": QUARANTINED_STOCK},
    )


def ensure_balances(store: Store, stock: DataFrame, stock_version: str) -> None:
    """Ensure the balances are based on this opening stock, rebuilding them if its version has changed."""
    if store.progress().get("balances_stock") != stock_version:
        with store.update() as update:
            update.replace(
                BALANCES,
                sum_stock(stock).withColumns(
                    {"postings": lit(0), "in_opening": lit(True)}
                ),
            )
            if update.has_files(MERGED_POSTINGS):
                _add_postings(update, update.read(MERGED_POSTINGS))
            update.progress["balances_stock"] = stock_version


def merge_postings(store: Store, postings: DataFrame) -> None:
    """Merge new postings into the stored balances. Cost scales with the postings, not with the balances."""
    with store.update() as update:
        _add_postings(
            update, record_new_rows(update, MERGED_POSTINGS, postings, "posting_id")
        )


def _add_postings(update: Update, postings: DataFrame) -> None:
    deltas = sum_by(postings, ATTRIBUTES, BUCKETS, count("*").alias("postings"))
    update.append(BALANCES, deltas.withColumn("in_opening", lit(False)))


def read_balances(store: Store) -> DataFrame:
    """Return each balance with its posting count and merge action (inserted, updated or untouched)."""
    action = expr(
        "CASE WHEN NOT in_opening THEN 'inserted' WHEN postings = 0 THEN 'untouched' ELSE 'updated' END"
    )
    return store.read(BALANCES).withColumn("merge_action", action).drop("in_opening")


def block_empty_malformed(store: Store) -> LoadStatus:
    """Resolve rule 1 findings by blocking every stored stock row of an open, malformed and empty batch row.

    Only open rows with a malformed id are joined. All others are copied without a shuffle.
    """

    def block_rows(update: Update) -> int:
        stock = store.read(STOCK_COPY)
        is_candidate = batches.is_open() & batches.is_malformed_id()
        to_block = find_malformed_open_empty(stock).withColumn("block", lit(True))
        flagged = join_group_aggregates(
            stock.filter(is_candidate), to_block, ATTRIBUTES
        ).unionByName(stock.filter(~is_candidate), allowMissingColumns=True)
        observation = Observation()
        corrected = flagged.observe(
            observation, count("block").alias("rows")
        ).withColumns(
            {
                "deletion_flag": when(col("block"), batches.BLOCKED_FLAG).otherwise(
                    col("deletion_flag")
                ),
                "was_updated": null_as_false(col("block") | col("was_updated")),
            }
        )
        update.replace(STOCK_COPY, corrected)
        return observation.get["rows"]

    return run_guarded_load(store, block_rows)

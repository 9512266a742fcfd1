"""Maintain the history of findings across monthly audit runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from stockaudit.functions.dates import utc_month
from stockaudit.plans.postings import deduplicate_postings
from stockaudit.plans.timeline import FINDING_KEY, compute_finding_spans
from stockaudit.schemas import (
    ATTRIBUTE_TYPES,
    ATTRIBUTES,
    BUCKETS,
    DATE,
    TEXT,
    build_schema,
)
from stockaudit.sources.configuration import compute_fingerprint
from stockaudit.sources.scratch import scratch_tables
from stockaudit.sources.store import Store, Table

# Monthly runs are numbered yyyyMM, so the initial run on the opening stock sorts before all of them.
INITIAL_RUN = 0


def _merge_closed_findings(history: DataFrame) -> DataFrame:
    """Merge each finding's opening and closing rows. A run closes a finding by re-appending it with ``closed_in``."""
    return history.groupBy(*FINDING_KEY, "opened_in").agg(
        F.max("closed_in").alias("closed_in")
    )


HISTORY = Table(
    "findings_history",
    build_schema(**ATTRIBUTE_TYPES, rule_code=TEXT, opened_in=DATE, closed_in=DATE),
    key=FINDING_KEY,
    merge=_merge_closed_findings,
)


def update_history(
    store: Store,
    stock: DataFrame,
    stock_version: str,
    allowlist: DataFrame,
    postings: DataFrame,
) -> None:
    """Process the pending runs: the initial run, plus one per UTC month in which postings arrived.

    ``postings`` must hold all postings since the opening stock. Pending runs are computed together, then
    committed one at a time, so an interrupted job resumes after the last committed run.
    A month that received postings after its run is reprocessed, along with all later months. Changing the
    allowlist or ``stock_version`` reprocesses every run, so the history reflects one set of rules and stock.
    """
    month = utc_month("received_at")
    postings_with_run = postings.withColumn("run", year(month) * 100 + F.month(month))
    with scratch_tables(store.spark) as write_scratch:
        deduplicated_postings = write_scratch(
            deduplicate_postings(postings_with_run, *ATTRIBUTES, *BUCKETS, "run").drop(
                "posting_id"
            )
        )
        _publish_due_runs(store, stock, stock_version, allowlist, deduplicated_postings)


def _publish_due_runs(
    store: Store,
    stock: DataFrame,
    stock_version: str,
    allowlist: DataFrame,
    postings: DataFrame,
) -> None:
    """Commit the pending runs. ``postings`` must be materialized and deduplicated, each with its earliest ``run``."""
    # One [run, posting count] pair per calendar month.
    runs = [
        [INITIAL_RUN, 0],
        *sorted(list(run) for run in postings.groupBy("run").count().collect()),
    ]
    configuration = [stock_version, compute_fingerprint(allowlist)]
    progress = store.progress()
    completed_runs = (
        progress["runs"]
        if progress.get("history_configuration") == configuration
        else []
    )
    first_pending_index = next(
        (index for index, run in enumerate(runs) if run not in completed_runs), None
    )
    if first_pending_index is None:
        return

    start_run = runs[first_pending_index][0]
    combined_df = stock.select(
        *ATTRIBUTES, *BUCKETS, lit(INITIAL_RUN).alias("run")
    ).unionByName(postings)
    entries_df = _build_history_entries(
        compute_finding_spans(combined_df, allowlist, start_run)
    )
    partition_dirs = store.write_split(
        entries_df.filter(col("run") >= start_run), "run"
    )
    for index in range(first_pending_index, len(runs)):
        part_name = str(runs[index][0])
        with store.update() as update:
            update.keep_parts(HISTORY, [str(run) for run, _ in runs[:index]])
            update.add_part(HISTORY, partition_dirs.get(part_name), part_name)
            update.progress.update(
                runs=runs[: index + 1], history_configuration=configuration
            )


def _build_history_entries(spans: DataFrame) -> DataFrame:
    """Unpivot finding spans into the rows each ``run`` writes: one per finding opened and one per finding closed."""

    def run_to_month_sql(run_column: str) -> str:
        return f"IF({run_column} > {INITIAL_RUN}, make_date({run_column} DIV 100, {run_column} % 100, 1), NULL)"

    return spans.selectExpr(
        *FINDING_KEY,
        f"{run_to_month_sql('opened_run')} AS opened_in",
        f"stack(2, opened_run, NULL, closed_run, {run_to_month_sql('closed_run')}) AS (run, closed_in)",
    )

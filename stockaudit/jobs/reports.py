"""Maintain a stored audit report incrementally as postings arrive.

The stock rows behind the report are stored with it, sorted by ``zone``: a hash of the concatenated material
and grid value. A posting can only affect rows in its own zone, or in a zone with a colliding slot key.
A small batch of postings therefore scans only those zones, once for all eight rules.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    left,
    sort_array,
    xxhash64,
)

from stockaudit.functions import batches
from stockaudit.jobs.journal import record_new_rows
from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.plans.audit import audit_report, count_findings, label_findings
from stockaudit.plans.timeline import compute_finding_changes
from stockaudit.schemas import (
    ATTRIBUTES,
    LONG,
    REPORT_SCHEMA,
    STOCK_TYPES,
    build_schema,
)
from stockaudit.sources.configuration import compute_fingerprint
from stockaudit.sources.scratch import materialize, scratch_tables
from stockaudit.sources.store import Store, Table, Update

# Maximum number of zones to push down as an IN predicate, which lets the scan skip non-matching row groups.
MAX_NAMED_ZONES = 20_000


def _sum_net_counts(report: DataFrame) -> DataFrame:
    """Sum the signed finding counts of the report and its deltas, dropping rows that net to zero."""
    return count_findings(report.withColumnRenamed("finding_count", "weight")).filter(
        "finding_count <> 0"
    )


REPORTED_POSTINGS = Table(
    "reported_postings", build_schema(posting_id=LONG, **STOCK_TYPES)
)
REPORTED_STOCK = Table(
    "reported_stock", build_schema(zone=LONG, **STOCK_TYPES), sorted_by=["zone"]
)
CURRENT_REPORT = Table(
    "current_report", REPORT_SCHEMA, key=ATTRIBUTES, merge=_sum_net_counts
)


def ensure_report(
    store: Store,
    stock: DataFrame,
    stock_version: str,
    allowed: DataFrame,
    catalog: DataFrame,
) -> None:
    """Ensure the store has a report built from this opening stock, allow-list and catalog.

    Runs a full audit on the first call and whenever any of the three inputs changes.
    ``stock_version`` is any string that changes when the stock does.
    """
    input_versions = [stock_version, compute_fingerprint(allowed, catalog)]
    if store.progress().get("report_basis") != input_versions:
        with store.update() as update:
            update.create(REPORTED_POSTINGS)
            rows = stock.select(*STOCK_TYPES).unionByName(
                update.read(REPORTED_POSTINGS).drop("posting_id")
            )
            stored_stock = update.replace(
                REPORTED_STOCK, rows.withColumn("zone", _zone_hash())
            )
            update.replace(CURRENT_REPORT, audit_report(stored_stock, allowed, catalog))
            update.progress.update(
                report_basis=input_versions,
                category_lengths=_category_lengths(stored_stock),
            )


def apply_postings(
    update: Update, allowed: DataFrame, catalog: DataFrame, postings: DataFrame
) -> None:
    """Apply unprocessed postings to the existing report within an update.

    Only findings that are opened or closed are written.
    """
    new_postings = record_new_rows(update, REPORTED_POSTINGS, postings, "posting_id")
    if new_postings.isEmpty():
        return
    category_lengths = update.progress["category_lengths"]
    with scratch_tables(new_postings.sparkSession) as write_scratch:
        affected_stock = filter_affected_zones(
            update.read(REPORTED_STOCK), new_postings, category_lengths
        )
        # A large batch affects much of the stock, which is faster to read in place than to materialize.
        if new_postings.count() <= MAX_NAMED_ZONES:
            affected_stock = write_scratch(affected_stock)
        deltas = count_findings(
            label_findings(
                compute_finding_changes(affected_stock, new_postings, allowed), catalog
            )
        )
        update.append(CURRENT_REPORT, deltas.filter("finding_count <> 0"))
    update.append(REPORTED_STOCK, new_postings.withColumn("zone", _zone_hash()))
    update.progress["category_lengths"] = sorted(
        {*category_lengths, *_category_lengths(new_postings)}
    )


def refresh_report(
    store: Store,
    stock: DataFrame,
    stock_version: str,
    allowed: DataFrame,
    catalog: DataFrame,
    postings: DataFrame,
) -> None:
    """Update the stored report with ``postings``, building the report first if needed."""
    ensure_report(store, stock, stock_version, allowed, catalog)
    with store.update() as update:
        apply_postings(update, allowed, catalog, postings)


def filter_affected_zones(
    stored_stock: DataFrame, postings: DataFrame, category_lengths: Collection[int]
) -> DataFrame:
    """Return the stored rows in the zones that the postings can affect.

    With many zones a Bloom filter is used, so the result may include false positives. Zones with a colliding
    slot key are found by stripping a suffix of each known category length from the posting's slot key.
    """
    slot_key = batches.slot_key()
    colliding_zones = [
        xxhash64(left(slot_key, F.length(slot_key) - length))
        for length in category_lengths
    ]
    zones = materialize(
        postings.select(
            explode(array(_zone_hash(), *colliding_zones)).alias("zone")
        ).distinct()
    )
    if zones.count() > MAX_NAMED_ZONES:
        return KeyBloomFilter(zones).narrow(stored_stock, col("zone"))
    return stored_stock.filter(
        f"zone IN ({', '.join(f'{zone}L' for (zone,) in zones.collect())})"
    )


def _zone_hash() -> Column:
    return xxhash64(concat_ws("", "material_id", "grid_value"))


def _category_lengths(df: DataFrame) -> list[int]:
    return df.agg(sort_array(collect_set(F.length("stock_category")))).first()[0]

"""Repair batch ids in a stored copy of the stock while preserving stock totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, xxhash64

from stockaudit.functions.rows import any_nonzero
from stockaudit.jobs.guard import LoadStatus, run_guarded_load
from stockaudit.jobs.tables import LoadError, create_table
from stockaudit.operators.aggregates import sum_by
from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.operators.skew import group_in_chunks, lookup
from stockaudit.plans.rules import sum_stock
from stockaudit.plans.slots import build_id_repair_mapping
from stockaudit.schemas import (
    ATTRIBUTES,
    BATCH_ROW_TYPES,
    BUCKETS,
    LONG,
    SLOT_COLUMNS,
    SLOT_AND_ID_COLUMNS,
    TEXT,
    build_schema,
)
from stockaudit.sources.configuration import compute_fingerprint
from stockaudit.sources.scratch import materialize, scratch_tables
from stockaudit.sources.store import Store, Table, Update

REPAIRED_STOCK = Table(
    "repaired_stock",
    build_schema(**BATCH_ROW_TYPES, renumbered_rows=LONG),
    compression="zstd",
)
ID_MAPPING = Table(
    "batch_id_mapping",
    build_schema(**dict.fromkeys(SLOT_AND_ID_COLUMNS, TEXT), final_id=TEXT),
)


def init_batch_rows(store: Store, stock: DataFrame) -> None:
    """Create the table of aggregated batch rows to repair, if it does not exist.

    Rows are clustered by material, which reduces the size of the table and of downstream shuffles.
    """

    def build_batch_rows() -> DataFrame:
        aggregated_df = group_in_chunks(stock, ["material_id"], sum_stock)
        return aggregated_df.sortWithinPartitions(
            xxhash64("material_id"), *SLOT_AND_ID_COLUMNS
        )

    create_table(
        store,
        REPAIRED_STOCK,
        lambda: build_batch_rows().withColumn("renumbered_rows", lit(0)),
    )


def repair_batch_ids(store: Store) -> LoadStatus:
    """Correct mistyped ids, merge each slot's usable batches, and report the number of rows renumbered.

    The rows and the old-to-final id mapping are committed together, and only if every slot's written
    totals reconcile with its original totals. Slots with no id changes are copied without a shuffle.
    """

    def repair(update: Update) -> int:
        before = store.read(REPAIRED_STOCK)
        mapping_df = update.append(ID_MAPPING, build_id_repair_mapping(before))
        mapping_filter = KeyBloomFilter(mapping_df)
        candidate_df, unaffected_df = mapping_filter.split(
            before, xxhash64(*SLOT_COLUMNS)
        )
        with scratch_tables(store.spark) as write_scratch:
            renumbered_df = write_scratch(
                _apply_id_mapping(candidate_df, mapping_df, mapping_filter)
            )
            after = update.replace(
                REPAIRED_STOCK,
                unaffected_df.unionByName(
                    _merge_duplicate_rows(renumbered_df.drop("final_id"))
                ),
            )
            if unbalanced_count := _find_unbalanced_slots(
                before, after, mapping_filter
            ).count():
                raise LoadError(
                    "TOTALS_CHANGED",
                    f"the stock of {unbalanced_count} slots would change",
                )
            return renumbered_df.filter("final_id IS NOT NULL").count()

    return run_guarded_load(store, repair)


def _apply_id_mapping(
    df: DataFrame, mapping_df: DataFrame, mapping_filter: KeyBloomFilter
) -> DataFrame:
    """Replace batch ids with their final ids. ``final_id`` is null for rows whose id is unchanged."""
    candidate_df, unaffected_df = mapping_filter.split(
        df, xxhash64(*SLOT_AND_ID_COLUMNS)
    )
    mapped_df = lookup(candidate_df, mapping_df, SLOT_AND_ID_COLUMNS).unionByName(
        unaffected_df, allowMissingColumns=True
    )
    return mapped_df.withColumns(
        {
            "batch_id": coalesce("final_id", "batch_id"),
            "renumbered_rows": greatest(
                "renumbered_rows", col("final_id").isNotNull().cast("long")
            ),
        }
    )


def _merge_duplicate_rows(df: DataFrame) -> DataFrame:
    """Sum the materialized rows that now share the same attributes. For other rows, only a hash is shuffled."""
    hashed_df = df.withColumn("_hash", xxhash64(*ATTRIBUTES))
    duplicate_filter = KeyBloomFilter(
        materialize(hashed_df.groupBy("_hash").count().filter("count > 1"))
    )
    candidate_df, unique_df = duplicate_filter.split(hashed_df, col("_hash"))
    return unique_df.drop("_hash").unionByName(
        sum_by(candidate_df, ATTRIBUTES, [*BUCKETS, "renumbered_rows"])
    )


def _find_unbalanced_slots(
    before: DataFrame, after: DataFrame, mapping_filter: KeyBloomFilter
) -> DataFrame:
    """Return slots whose totals differ. Slots outside ``mapping_filter`` are summed only on a fingerprint mismatch."""
    (old_candidates, old_unaffected), (new_candidates, new_unaffected) = (
        mapping_filter.split(df, xxhash64(*SLOT_COLUMNS)) for df in (before, after)
    )
    if compute_fingerprint(old_unaffected) == compute_fingerprint(new_unaffected):
        before, after = old_candidates, new_candidates
    negated_after = after.withColumns({name: -col(name) for name in BUCKETS})
    return sum_by(before.unionByName(negated_after), SLOT_COLUMNS, BUCKETS).filter(
        any_nonzero(BUCKETS)
    )

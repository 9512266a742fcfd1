"""Slot-level data quality checks and proposed batch id repairs.

This module always compares slots by their composite key, never by the concatenated key of rule 5.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    split,
    struct,
    unhex,
    xxhash64,
)

from stockaudit.functions import batches
from stockaudit.operators.aggregates import distinct_combinations, zero_test_sums_by
from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.operators.graphs import connected_components
from stockaudit.operators.near_match import nearest_within_two_edits
from stockaudit.operators.skew import join_group_aggregates, lookup
from stockaudit.schemas import ATTRIBUTES, BUCKETS, SLOT_COLUMNS, SLOT_AND_ID_COLUMNS
from stockaudit.sources.scratch import materialize


def count_multiple_batches_by_slot(stock: DataFrame) -> DataFrame:
    """Count the usable ids and total batch rows of each slot with multiple usable ids. Null counts as an id."""
    multi_id_rows = join_group_aggregates(
        stock, _find_multi_id_slots(stock), SLOT_COLUMNS, "inner"
    )
    batch_rows = distinct_combinations(multi_id_rows, [*ATTRIBUTES, "usable_ids"])
    return batch_rows.groupBy(*SLOT_COLUMNS, "usable_ids").agg(
        count("*").alias("batch_rows")
    )


def _find_multi_id_slots(stock: DataFrame) -> DataFrame:
    usable_ids = distinct_combinations(
        stock.dropna(subset=SLOT_COLUMNS).filter(batches.is_usable()),
        SLOT_AND_ID_COLUMNS,
    )
    return (
        usable_ids.groupBy(*SLOT_COLUMNS)
        .agg(count("*").alias("usable_ids"))
        .filter("usable_ids > 1")
    )


def find_slot_key_collisions(stock: DataFrame) -> DataFrame:
    """Find slots whose concatenated key collides with another slot's, which can cause rule 5 false positives.

    A key can be split into three parts in only a limited number of ways, so each window partition is small.
    """
    slots = distinct_combinations(
        stock.dropna(subset=SLOT_COLUMNS), SLOT_COLUMNS
    ).select(batches.slot_key().alias("slot_key"), *SLOT_COLUMNS)
    slots_per_key = count("*").over(Window.partitionBy("slot_key"))
    return slots.withColumn("slots_sharing", slots_per_key).filter("slots_sharing > 1")


def select_slot_survivors(stock: DataFrame) -> DataFrame:
    """Map each usable id in a slot with multiple usable ids to the survivor: the id with the most stocked rows."""
    usable_rows = stock.dropna(subset=SLOT_AND_ID_COLUMNS).filter(batches.is_usable())
    multi_id_filter = KeyBloomFilter(materialize(_find_multi_id_slots(usable_rows)))
    candidates = zero_test_sums_by(
        multi_id_filter.narrow(usable_rows, xxhash64(*SLOT_COLUMNS)),
        ATTRIBUTES,
        BUCKETS,
    )
    id_counts = materialize(
        candidates.groupBy(*SLOT_AND_ID_COLUMNS).agg(
            count_if(batches.has_stock()).alias("stocked_rows")
        )
    )
    survivor_id = min_by("batch_id", struct(-col("stocked_rows"), "batch_id"))
    survivors = id_counts.groupBy(*SLOT_COLUMNS).agg(
        survivor_id.alias("keep_batch_id"), count("*").alias("usable_ids")
    )
    return join_group_aggregates(
        id_counts,
        survivors.filter("usable_ids > 1").drop("usable_ids"),
        SLOT_COLUMNS,
        "inner",
    )


def batch_id_suggestions(stock: DataFrame) -> DataFrame:
    """Suggest the nearest well-formed id in the same slot for each malformed id, up to an edit distance of 2."""
    ids = stock.select(*SLOT_AND_ID_COLUMNS).dropna()
    malformed_ids = materialize(
        distinct_combinations(
            ids.filter(batches.is_malformed_id()), SLOT_AND_ID_COLUMNS
        )
    )
    candidate_rows = KeyBloomFilter(malformed_ids).narrow(
        ids.filter(~batches.is_malformed_id()), xxhash64(*SLOT_COLUMNS)
    )
    well_formed_ids = materialize(
        distinct_combinations(candidate_rows, SLOT_AND_ID_COLUMNS)
    )
    matches = nearest_within_two_edits(
        malformed_ids.withColumnRenamed("batch_id", "text"),
        well_formed_ids.withColumnRenamed("batch_id", "candidate"),
        SLOT_COLUMNS,
    )
    return matches.selectExpr(
        *SLOT_COLUMNS,
        "text AS batch_id",
        "candidate AS suggested_id",
        "distance AS edit_distance",
    )


def build_id_repair_mapping(stock: DataFrame) -> DataFrame:
    """Return each id that a repair changes, with its slot and ``final_id``.

    Malformed ids are first replaced by their suggestions. Then, in each slot with multiple usable ids,
    those ids are merged into the survivor.
    """
    suggestions = materialize(
        batch_id_suggestions(stock).dropna().drop("edit_distance")
    )
    correctable_rows = lookup(
        stock.filter(batches.is_malformed_id()),
        suggestions,
        SLOT_AND_ID_COLUMNS,
        "inner",
    )
    corrected_rows = materialize(
        correctable_rows.withColumn("batch_id", col("suggested_id")).drop(
            "suggested_id"
        )
    )
    # Ids that remain malformed are excluded from survivor selection.
    well_formed_rows = stock.filter(~batches.is_malformed_id()).unionByName(
        corrected_rows
    )
    superseded_ids = select_slot_survivors(well_formed_rows).filter(
        "batch_id <> keep_batch_id"
    )
    merge_mapping = materialize(
        superseded_ids.selectExpr(*SLOT_AND_ID_COLUMNS, "keep_batch_id AS final_id")
    )
    resolved_suggestions = lookup(
        suggestions,
        merge_mapping.withColumnRenamed("batch_id", "suggested_id"),
        [*SLOT_COLUMNS, "suggested_id"],
    )
    return merge_mapping.unionByName(
        resolved_suggestions.select(
            *SLOT_AND_ID_COLUMNS, coalesce("final_id", "suggested_id").alias("final_id")
        )
    )


def find_linked_slot_groups(stock: DataFrame) -> DataFrame:
    """Label each slot with the minimum slot and size of its connected component, linking slots that share an id.

    Each slot of a batch is linked only to that batch's minimum slot. This gives the same components as
    linking every pair, with one edge per slot instead of one per pair.
    """
    batch_key = ["material_id", "batch_id"]
    ids = materialize(
        distinct_combinations(stock.dropna(subset=SLOT_COLUMNS), SLOT_AND_ID_COLUMNS)
    )
    batch_nodes = ids.dropna().select(*batch_key, _slot_node_id().alias("source"))
    batch_targets = batch_nodes.groupBy(*batch_key).agg(
        F.min("source").alias("target"), count("*").alias("slots")
    )
    edges = join_group_aggregates(
        batch_nodes, batch_targets.filter("slots > 1"), batch_key, "inner"
    ).withColumnRenamed("material_id", "graph")
    components = connected_components(edges).withColumnRenamed("graph", "material_id")
    component_sizes = components.groupBy("material_id", "root").agg(
        (count("*") + 1).alias("size")
    )

    slots = distinct_combinations(ids, SLOT_COLUMNS).withColumn("node", _slot_node_id())
    slots_with_root = slots.join(
        components, ["material_id", "node"], "left"
    ).withColumn("root", coalesce("root", "node"))
    root_parts = split("root", " ")
    return join_group_aggregates(
        slots_with_root, component_sizes, ["material_id", "root"]
    ).select(
        *SLOT_COLUMNS,
        unhex(root_parts[0]).cast("string").alias("group_grid_value"),
        unhex(root_parts[1]).cast("string").alias("group_stock_category"),
        coalesce("size", lit(1)).alias("group_slots"),
    )


def _slot_node_id() -> Column:
    """Encode grid value and category as one string that sorts like the pair: a space sorts before any hex digit."""
    return concat_ws(" ", F.hex("grid_value"), F.hex("stock_category"))

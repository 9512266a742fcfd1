"""Cluster near-duplicate documents with an inverted-index join on MinHash signatures.

1. Each text is indexed under every (coordinate, value) of its signature, and the posting lists are counted.
2. Prefix filtering: two signatures that collide in ``min_matches`` of ``coordinates`` positions must share
   a posting list outside the ``min_matches - 1`` longest lists of either. So only a text's shortest lists,
   its prefix, are merged. Long lists, such as those of boilerplate, are only probed for the candidates found
   (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008).
3. Each list is assigned to its most central text, its hub. A hub's lists are merged, so a text is shuffled
   once per hub rather than once per list or pair. Large groups are split into tiles of bounded size.
4. Every member is compared with its hub. Pairs with enough collisions are verified on their full shingle
   sets and become links. Members of the same connected component need no further comparison.
5. Only members that could still link to another component probe the rest of their group, and a tile emits
   only links that merge components. Jaccard distance is a metric, so two members can link only if they are
   about equally far from the hub. Members with too many unique shingles are also pruned.

Large clusters of near-duplicates therefore take linear work, even when several clusters are similar, as do
documents that fill one template with unique text. Work remains quadratic for two large clusters that fall
just short of linking, or that are equally far from a hub outside both. That work is distributed across tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from stockaudit.llm.arrays import iter_sliced_arrays, concat_ranges
from stockaudit.llm.expressions import null_to_empty
from stockaudit.llm.shingles import COORDINATE_BITS, ShingleSets, hash_shingles, sketch
from stockaudit.operators.aggregates import first_per_group, top_k_per_group
from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.operators.graphs import connected_components
from stockaudit.operators.skew import lookup
from stockaudit.sources.scratch import Materializer, materialize, scratch_tables

# In a ring (similarity bucket) below the link threshold, components with fewer texts than this simply probe.
FLOOD_TEXTS = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least ``similarity_percent``.
    With the defaults, the false negative rate for a pair exactly at the threshold is about one in a million.
    Each side of a tile holds ``block_bytes`` of texts and signatures, give or take one text.
    """

    shingle_words: int = 5
    similarity_percent: int = 75
    coordinates: int = 128
    min_matches: int = 72
    block_bytes: int = 512 * 1024

    def __post_init__(self) -> None:
        if not 0 < self.min_matches <= self.coordinates <= 2**COORDINATE_BITS:
            raise ValueError(
                f"need 0 < min_matches <= coordinates <= {2**COORDINATE_BITS}"
            )


def find_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and only that document is kept. A
    document with a null text or no words is never linked, even to an identical one. Rows that share an id
    count as one document with ``n_rows`` rows; if their texts differ, the one with the smallest SHA-256 is
    used. Each row with a null id is returned separately, with a null component, and is kept.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        null_to_empty("text").alias("text"),
        _digest("text").alias("digest"),
    )
    with scratch_tables(docs.sparkSession) as keep:
        sketches = keep(_compute_sketches(texts, method))
        chosen_sketch = F.min(
            struct("digest", "sketch_no", "n_shingles", "bytes")
        ).alias("chosen")
        by_id = (
            sketches.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(chosen_sketch, F.count("*").alias("n_rows"))
        )
        documents = keep(by_id.select("doc_id", "n_rows", "chosen.*"))
        first_doc = F.min(struct("doc_id", "sketch_no", "n_shingles", "bytes")).alias(
            "first"
        )
        unique_docs = keep(
            documents.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc)
            .select("digest", "first.*")
        )

        candidates = keep(
            _find_shared_values(sketches, method, keep).join(unique_docs, "sketch_no")
        )
        roots = _find_component_roots(_find_links(candidates, texts, method, keep))
        clusters = unique_docs.join(roots, col("doc_id") == col("node"), "left")
        clusters = keep(
            clusters.select("digest", coalesce("root", "doc_id").alias("root"))
        )

        null_id_docs = sketches.filter("doc_id IS NULL").select(
            "doc_id", "n_shingles", lit(1).alias("n_rows")
        )
        all_docs = documents.join(clusters, "digest", "left").unionByName(
            null_id_docs, allowMissingColumns=True
        )
        component_id = coalesce("root", "doc_id")
        is_kept = component_id.eqNullSafe(col("doc_id"))
        return materialize(
            all_docs.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each document that :func:`find_near_duplicates` keeps."""
    duplicates = materialize(
        find_near_duplicates(docs, method)
        .filter("NOT kept OR n_rows > 1")
        .select("doc_id", "kept")
    )
    df = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    unique_rows = lookup(df, duplicates, ["doc_id"], "left_anti")
    repeated_id_rows = lookup(df, duplicates.filter("kept"), ["doc_id"], "left_semi")
    return unique_rows.unionByName(
        first_per_group(repeated_id_rows, ["doc_id"], [_digest("row.text")])
    ).select("row.*")


def _digest(text: str) -> Column:
    return unhex(sha2(null_to_empty(text), 256))


def _compute_sketches(texts: DataFrame, method: MinHashConfig) -> DataFrame:
    @arrow_udf("n_shingles long, signature array<long>")
    def compute_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_sliced_arrays(batches):
            yield sketch(batch, method.shingle_words, method.coordinates)

    size_bytes = (octet_length("text") + 8 * method.coordinates).alias("bytes")
    sketches = texts.select(
        "doc_id", "digest", size_bytes, compute_sketch("text").alias("sketch")
    )
    return sketches.select(
        monotonically_increasing_id().alias("sketch_no"),
        "doc_id",
        "digest",
        "bytes",
        "sketch.*",
    )


def _find_shared_values(
    sketches: DataFrame, method: MinHashConfig, keep: Materializer
) -> DataFrame:
    """Return the sketches that can reach ``min_matches`` collisions, with their shared ``values``, rarest first.

    ``centrality`` is high for a text that has its cluster's most common value in every coordinate.
    """
    postings = sketches.select("sketch_no", explode("signature").alias("value"))
    value_counts = keep(postings.groupBy("value").count().filter("count > 1"))
    entries = sort_array(collect_list(struct("count", "value"))).alias("entries")
    # Most values occur in only one text. Filter them out before the join to avoid shuffling them again.
    filtered_postings = KeyBloomFilter(value_counts).narrow(postings, xxhash64("value"))
    shared_values = (
        filtered_postings.join(value_counts, "value").groupBy("sketch_no").agg(entries)
    )
    centrality = aggregate(
        col("entries")["count"], lit(0.0), lambda acc, count: acc + log(count)
    )
    return shared_values.filter(F.size("entries") >= method.min_matches).select(
        "sketch_no",
        col("entries")["value"].alias("values"),
        centrality.alias("centrality"),
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.withColumn("graph", lit(0))).drop("graph")


def _find_links(
    candidates: DataFrame, texts: DataFrame, method: MinHashConfig, keep: Materializer
) -> DataFrame:
    """Return enough (``source``, ``target``) edges to form the same components as all verified links would."""
    members = keep(_group_members_by_hub(candidates, method, keep))
    member_docs = keep(
        candidates.join(members, "doc_id", "left_semi").select(
            "doc_id", "digest", "values"
        )
    )
    member_texts = (
        KeyBloomFilter(member_docs)
        .narrow(texts, xxhash64("doc_id"))
        .groupBy("digest")
        .agg(first("text").alias("text"))
    )
    contents = keep(member_docs.join(member_texts, "digest").drop("digest"))

    hub_similarities = keep(_measure_against_hubs(members, contents, method, keep))
    roots = keep(
        _find_component_roots(
            hub_similarities.filter("is_linked").selectExpr(
                "hub AS source", "doc_id AS target"
            )
        )
    )

    labelled = members.join(hub_similarities, ["hub", "doc_id"]).join(
        roots, col("doc_id") == col("node"), "left"
    )
    non_hub_members = keep(
        labelled.select(
            *members.columns, "ring", coalesce("root", "doc_id").alias("label")
        )
    )
    non_hub_members = keep(_mark_resolved_members(non_hub_members, method, keep))
    probes = _worth_probing(non_hub_members, contents, method, keep).withColumn(
        "is_probe", lit(True)
    )
    probes_and_members = keep(
        probes.unionByName(non_hub_members.withColumn("is_probe", lit(False)))
    )
    probe_links = keep(_compare_probes(probes_and_members, contents, method, keep))
    return roots.selectExpr("root AS source", "node AS target").unionByName(probe_links)


def _measure_against_hubs(
    members: DataFrame, contents: DataFrame, method: MinHashConfig, keep: Materializer
) -> DataFrame:
    """Compare each non-hub member with its hub, returning ``is_linked`` and ``ring`` (similarity in whole percent)."""

    def compare_with_hub(tile: pa.Table) -> pa.Table:
        is_member = ~tile["is_probe"].to_numpy()
        hub_idx = np.argmin(is_member)
        member_indices = np.flatnonzero(is_member)
        candidates = _InvertedIndex(
            tile["values"].combine_chunks(), is_member, method
        ).colliding(hub_idx, is_member)
        intersection, union = ShingleSets(
            tile["text"].combine_chunks(), method.shingle_words
        ).overlap(hub_idx, member_indices)
        similarities = 100 * intersection // union
        is_linked = np.isin(member_indices, candidates) & (
            similarities >= method.similarity_percent
        )
        key_columns = {
            name: tile[name].take(member_indices) for name in ("hub", "doc_id")
        }
        return pa.table(key_columns | {"ring": similarities, "is_linked": is_linked})

    df = members.withColumns(
        {"is_probe": col("doc_id") == col("hub"), "label": col("doc_id")}
    )
    schema = "hub long, doc_id long, ring long, is_linked boolean"
    return _build_tiles(df, contents, method, keep).applyInArrow(
        compare_with_hub, schema
    )


def _mark_resolved_members(
    members: DataFrame, method: MinHashConfig, keep: Materializer
) -> DataFrame:
    """Add ``is_settled``, such that two settled members of a hub can link only if they share a ``label``.

    By the triangle inequality, the ``ring`` values of two linked members differ by at most
    ``100 - similarity_percent``. Members are bucketed by ring and label. When two buckets with different
    labels are within that distance, the smaller one is not settled. Only the two largest buckets of each
    ring are needed to decide this, so each window partition has at most 202 rows.
    """
    bucket_keys = ["hub", "ring", "label"]
    bucket_rank = struct("count", "label")
    max_distance = 100 - method.similarity_percent
    top_buckets = top_k_per_group(
        members.groupBy(*bucket_keys).count(),
        ["hub", "ring"],
        [desc("count"), desc("label")],
        2,
    )
    ring_window = (
        Window.partitionBy("hub")
        .orderBy("ring")
        .rangeBetween(-max_distance, max_distance)
    )
    is_outranked = exists(
        "rivals", lambda other: (other["label"] != col("label")) & (other > bucket_rank)
    )
    is_eligible = (col("ring") >= method.similarity_percent) | (
        col("count") >= FLOOD_TEXTS
    )
    settled_buckets = top_buckets.withColumn(
        "rivals", collect_list(bucket_rank).over(ring_window)
    ).filter(is_eligible & ~is_outranked)
    flagged_members = lookup(
        members,
        keep(settled_buckets.select(*bucket_keys, lit(True).alias("is_settled"))),
        bucket_keys,
    )
    return flagged_members.fillna({"is_settled": False})


def _worth_probing(
    members: DataFrame, contents: DataFrame, method: MinHashConfig, keep: Materializer
) -> DataFrame:
    """Return the unsettled members to use as probes, pruning from large groups those that provably need no probe.

    Shingles unique to one member cannot be in any intersection, which bounds the size of the texts it can
    link to. A link between two unsettled texts is found by probing with the smaller one. So a text is pruned
    if it can link neither to a text of its own size nor to the smallest settled text.
    """

    @arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_sliced_arrays(batches):
            yield pa.array(
                [
                    hashes.view(np.int64)
                    for hashes in hash_shingles(batch, method.shingle_words)
                ]
            )

    is_large = expr("sum(bytes) FILTER (WHERE NOT is_settled)") > method.block_bytes
    min_settled_size = expr(
        "min(n_shingles) FILTER (WHERE is_settled) AS smallest_settled"
    )
    large_hubs = keep(
        members.groupBy("hub")
        .agg(is_large.alias("is_large"), min_settled_size)
        .filter("is_large")
    )
    size = col("n_shingles")
    threshold = method.similarity_percent
    min_match_size = greatest(
        least(size, "smallest_settled"), ceil(threshold * size / 100)
    )
    min_overlap = threshold * (size + min_match_size) / (100 + threshold)
    shingles = (
        members.join(large_hubs, "hub")
        .join(contents, "doc_id")
        .select(
            "hub",
            "doc_id",
            (size - min_overlap).alias("spare"),
            explode(compute_shingles("text")).alias("shingle"),
        )
    )
    doc_aggs = [F.min(name).alias(name) for name in ("doc_id", "spare")]
    unique_shingles = (
        shingles.groupBy("hub", "shingle")
        .agg(F.count("*").alias("holders"), *doc_aggs)
        .filter("holders = 1")
    )
    pruned_members = (
        unique_shingles.groupBy("hub", "doc_id", "spare")
        .count()
        .filter("count > spare")
    )
    return members.filter("NOT is_settled").join(
        keep(pruned_members), ["hub", "doc_id"], "left_anti"
    )


def _group_members_by_hub(
    candidates: DataFrame, method: MinHashConfig, keep: Materializer
) -> DataFrame:
    """Assign texts to hubs by prefix. Unshared values are a text's rarest, so they count toward its prefix length."""
    prefix = F.slice("values", 1, F.size("values") - method.min_matches + 1)
    postings = candidates.select(
        "doc_id", "n_shingles", "bytes", "centrality", explode(prefix).alias("value")
    )
    hub = F.max(struct("centrality", "doc_id"))["doc_id"].alias("hub")
    hubs = keep(
        postings.groupBy("value")
        .agg(hub, F.count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        postings.join(hubs, "value")
        .select("hub", "doc_id", "n_shingles", "bytes")
        .distinct()
    )


def _compare_probes(
    df: DataFrame, contents: DataFrame, method: MinHashConfig, keep: Materializer
) -> DataFrame:
    """Find links between each hub's probes and its non-probe rows that have a different ``label``."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        pairs = np.array(list(_link_tile(tile, method)), np.int64).reshape(-1, 2)
        return pa.table({"source": pairs[:, 0], "target": pairs[:, 1]})

    return _build_tiles(df, contents, method, keep).applyInArrow(
        find_tile_links, "source long, target long"
    )


def _build_tiles(
    df: DataFrame, contents: DataFrame, method: MinHashConfig, keep: Materializer
) -> GroupedData:
    """Partition each hub's probes and non-probe rows into blocks, and group by each pair of blocks (a tile).

    Rows that share a ``label`` are already connected, so hubs with only one label are skipped.
    """

    def count_blocks(in_side: Column) -> Column:
        n_blocks = ceil(F.sum(when(in_side, col("bytes"))) / method.block_bytes)
        return least(n_blocks, count_if(in_side)).cast("int")

    def explode_block_ids(in_side: Column, n_blocks_col: str) -> Column:
        block_id = pmod(xxhash64("doc_id"), n_blocks_col).cast("int")
        return explode(
            when(in_side, array(block_id)).otherwise(
                sequence(lit(0), col(n_blocks_col) - 1)
            )
        )

    is_probe = col("is_probe")
    has_multiple_labels = (F.min("label") < F.max("label")).alias("is_mixed")
    grids = df.groupBy("hub").agg(
        count_blocks(is_probe).alias("across"),
        count_blocks(~is_probe).alias("down"),
        has_multiple_labels,
    )
    tiles = (
        df.join(keep(grids.filter("is_mixed AND across > 0")), "hub")
        .join(contents, "doc_id")
        .withColumn("column", explode_block_ids(is_probe, "across"))
        .withColumn("row", explode_block_ids(~is_probe, "down"))
        .select("hub", "column", "row", "doc_id", "is_probe", "label", "values", "text")
    )
    return tiles.groupBy("hub", "column", "row")


def _link_tile(tile: pa.Table, method: MinHashConfig) -> Iterator[tuple[int, int]]:
    doc_ids, is_probe, labels = (
        tile[name].to_numpy() for name in ("doc_id", "is_probe", "label")
    )
    index = _InvertedIndex(tile["values"].combine_chunks(), ~is_probe, method)
    shingle_sets = None
    for probe_idx in np.flatnonzero(is_probe):
        candidates = index.colliding(probe_idx, labels != labels[probe_idx])
        if not len(candidates):
            continue
        shingle_sets = shingle_sets or ShingleSets(
            tile["text"].combine_chunks(), method.shingle_words
        )
        intersection, union = shingle_sets.overlap(probe_idx, candidates)
        matches = candidates[100 * intersection >= method.similarity_percent * union]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        yield from (
            (doc_ids[probe_idx], doc_id) for doc_id in doc_ids[matches[first_indices]]
        )
        labels = np.where(np.isin(labels, matched_labels), labels[probe_idx], labels)


class _InvertedIndex:
    """Prefix posting lists for the indexed rows of one tile, plus every row's shared values by coordinate."""

    def __init__(
        self, shared_values: pa.Array, is_indexed: np.ndarray, method: MinHashConfig
    ) -> None:
        values = shared_values.flatten().to_numpy()
        counts = shared_values.value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(counts)), counts)
        in_prefix = (
            concat_ranges(np.zeros_like(counts), counts)
            <= counts[row_indices] - method.min_matches
        )
        cells = row_indices, values & (2**COORDINATE_BITS - 1)
        self._signatures = np.zeros((len(counts), method.coordinates), np.int64)
        self._is_shared, self._in_prefix = np.zeros((2, *self._signatures.shape), bool)
        self._signatures[cells], self._is_shared[cells], self._in_prefix[cells] = (
            values,
            True,
            in_prefix,
        )

        postings = np.flatnonzero(in_prefix & is_indexed[row_indices])
        postings = postings[np.argsort(values[postings])]
        self._values = values[postings]
        self._owners = row_indices[postings]
        self._min_matches = method.min_matches

    def colliding(self, probe_idx: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return eligible rows with enough collisions: merge the probe's prefix lists, then check the skipped ones."""
        signature = self._signatures[probe_idx]
        bounds = (
            np.searchsorted(self._values, signature[self._in_prefix[probe_idx]], side)
            for side in ("left", "right")
        )
        is_candidate = np.zeros(len(is_eligible), bool)
        is_candidate[self._owners[concat_ranges(*bounds)]] = True
        candidates = np.flatnonzero(is_candidate & is_eligible)
        collisions = np.count_nonzero(
            (self._signatures[candidates] == signature) & self._is_shared[probe_idx],
            axis=1,
        )
        return candidates[collisions >= self._min_matches]

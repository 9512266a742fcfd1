"""Tests for near-duplicate detection, checked against a brute-force comparison of all pairs."""

import math
from itertools import combinations

import pytest

from stockaudit.llm import minhash
from stockaudit.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def build_shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_groups(rows):
    shingles = {doc_id: build_shingles(text) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted([roots[a], roots[b]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted(
        [
            (doc_id, len(shingles[doc_id]), root, root == doc_id)
            for doc_id, root in roots.items()
        ],
        key=repr,
    )


def build_edge_case_corpus():
    """Build a corpus of near-duplicate edge cases.

    Includes clusters near the similarity threshold (with and without their original text), a chain of
    overlapping texts, exact duplicates and shared boilerplate.
    """
    original = generate_text(1, 150)
    omitted_original = generate_text(2, 150)
    chain_words = generate_text(3, 700).split()
    threshold_words = generate_text(4, 104).split()
    texts = [
        original,
        *[replace_random_words(original, seed, 1 + seed % 8) for seed in range(90)],
    ]
    texts += [
        replace_random_words(omitted_original, seed, 2 + seed % 3) for seed in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    texts += [" ".join(threshold_words[:size]) for size in (104, 79)] + [
        " ".join(threshold_words[26:])
    ]
    texts += [
        f"{generate_text(5, 80)} {generate_text(100 + seed, 5 + seed)}"
        for seed in range(40)
    ]
    texts += [generate_text(6, 60)] * 30 + [
        generate_text(6, 60).upper(),
        generate_text(7, 30_000),
        replace_random_words(generate_text(7, 30_000), 0, 300),
    ]
    texts += 2 * EDGE_CASE_TEXTS
    return [(i * 7919 % 1009 - 500, text) for i, text in enumerate(texts)]


@pytest.fixture
def probes(monkeypatch):
    """Record the group size each time a text is selected for comparison with an entire group."""
    probed_sizes = []
    original_worth_probing = minhash._worth_probing

    def record_probes(members, *args):
        probes_df = original_worth_probing(members, *args)
        group_sizes = dict(members.groupBy("hub").count().collect())
        probed_sizes.extend(group_sizes[hub] for (hub,) in values(probes_df, "hub"))
        return probes_df

    monkeypatch.setattr(minhash, "_worth_probing", record_probes)
    return probed_sizes


@pytest.mark.parametrize(
    "method",
    [MinHashConfig(), MinHashConfig(block_bytes=20_000)],
    ids=["whole groups", "many tiles"],
)
def test_groups_match_brute_force(spark, method):
    rows = build_edge_case_corpus()
    result = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), method
    )
    assert values(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_groups(rows)


def test_large_cluster_produces_one_edge_per_document_and_hub(spark, monkeypatch):
    """Without its original, a cluster's candidate lists are split across a few hubs. All pairs would be 750 edges per document."""
    edge_counts = []
    original_components = minhash.connected_components
    monkeypatch.setattr(
        minhash,
        "connected_components",
        lambda edges: edge_counts.append(edges.count()) or original_components(edges),
    )
    rows = [
        (seed, replace_random_words(generate_text(1, 200), seed, 1))
        for seed in range(1_500)
    ]
    assert values(
        find_near_duplicates(documents(spark, rows)).filter("kept"), "doc_id"
    ) == [(0,)]
    assert max(edge_counts) < 4 * len(rows)


def test_templated_texts_need_few_probes_without_missing_duplicates(spark, probes):
    """Apart from the injected duplicates, only small groups are probed: texts whose variable parts share a prefix by chance."""
    rows = [
        (seed, f"{generate_text(0, 100)} {generate_text(seed, 25)}")
        for seed in range(1, 2_000)
    ]
    rows += [(-seed, replace_random_words(text, seed, 1)) for seed, text in rows[:5]]
    duplicates_df = find_near_duplicates(documents(spark, rows)).filter("NOT kept")
    assert values(duplicates_df, "doc_id", "component_id") == [
        (seed, -seed) for seed in range(1, 6)
    ]
    assert len(probes) < len(rows) / 20


def test_similar_clusters_avoid_all_pairs_comparison_without_missing_duplicates(
    spark, probes
):
    """Use two large clusters with a similarity of 0.6, plus texts that match one cluster member but not its hub."""
    originals = [
        f"{generate_text(0, 230)} {generate_text(seed, 74)}" for seed in (1, 2)
    ]
    texts = [
        replace_random_words(original, seed, 1)
        for original in originals
        for seed in range(400)
    ]
    outliers = [
        replace_random_words(original, seed, 6)
        for original in originals
        for seed in range(1_000, 1_003)
    ]
    texts += outliers + [
        replace_random_words(outlier, 2_000, 7) for outlier in outliers
    ]
    rows = list(enumerate(texts))
    result = find_near_duplicates(documents(spark, rows))
    assert values(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_groups(rows)
    assert result.filter("kept").count() == 2
    assert sum(probes) < len(rows) ** 2 / 10


def test_false_negative_rate_at_similarity_threshold_is_negligible():
    config = MinHashConfig()
    n_hashes = config.coordinates
    collision_prob = config.similarity_percent / 100
    false_negative_rate = sum(
        math.comb(n_hashes, n)
        * collision_prob**n
        * (1 - collision_prob) ** (n_hashes - n)
        for n in range(config.min_matches)
    )
    assert false_negative_rate < 2e-6


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (None, text),
        (3, None),
        (4, None),
        (5, other_text),
        (5, "x"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "clash") for doc_id in (1, 3, 4, 5, None, None)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0

"""Test quality counts against a brute-force reference, and host blocking on synthetic hosts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockaudit.llm.quality import fit_beta_prior, evaluate_quality
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_despite_hash_collisions(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "\n", "😀", "#", "\t", "\r\n"], k=size))
        for size in range(120)
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 300_000), "x " * 100_000]
        )
    )
    rows += [rows[5], (None, "no id")]
    quality_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), "source"
    )
    expected = [
        (doc_id, "clash", *brute_force_counts(text or "")) for doc_id, text in rows
    ]
    assert values(quality_df, "doc_id", "host", *COUNT_COLUMNS) == sorted(
        expected, key=repr
    )


def test_rule_threshold_boundaries(spark):
    expected_failures = {
        generate_text(1, 50): [],
        generate_text(1, 49): ["too_short"],
        generate_text(1, 30) + " x" * 30: [],
        generate_text(1, 30) + " x" * 31: ["repeated_words"],
        generate_text(1, 50) + "#####": [],
        generate_text(1, 50) + "######": ["symbols"],
        generate_text(1, 50) + "\nx" * 5: [],
        generate_text(1, 50) + "\nx" * 6: ["repeated_lines"],
    }
    results = evaluate_quality(
        documents(spark, enumerate(expected_failures)), "source"
    ).collect()
    assert {row.text: row.failed_rules for row in results} == expected_failures
    assert all(
        row.kept == (not row.failed_rules) and row.host_rate is None for row in results
    )
    assert sorted(row.doc_id for row in results if row.base_failed) == [1, 3]


def test_host_is_blocked_only_with_sufficient_evidence(spark):
    host_counts = {f"host{i}": (20, i % 4) for i in range(30)}
    host_counts |= {"junk": (200, 199), "unlucky": (5, 4), None: (200, 199)}
    rows = [
        (0, "short" if i < n_failed else generate_text(i, 60), "en", host)
        for host, (n_documents, n_failed) in host_counts.items()
        for i in range(n_documents)
    ]
    base_passed_df = evaluate_quality(documents(spark, rows), "source").filter(
        "NOT base_failed"
    )
    assert values(base_passed_df.filter("NOT kept"), "source", "host_blocked") == [
        ("junk", True)
    ]
    rates = dict(values(base_passed_df, "source", "host_rate"))
    assert (
        0 < rates["host0"] < rates["host3"] < rates["unlucky"] < 0.7
        and rates["junk"] > 0.95
    )


def test_fit_beta_prior_recovers_simulated_parameters(spark):
    rng = np.random.default_rng(3)
    document_counts = rng.integers(1, 60, 20_000)
    hosts = pa.table(
        {
            "n_documents": document_counts,
            "n_failed": rng.binomial(
                document_counts, rng.beta(2, 8, len(document_counts))
            ),
        }
    )
    assert fit_beta_prior(spark.createDataFrame(hosts)) == pytest.approx(
        (0.2, 10), rel=0.1
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), "source").collect() == []

"""Tests for the suffix automaton and contamination hits, checked against brute-force search. All data is synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockaudit.llm import suffix_automaton
from stockaudit.llm.decontamination import decontaminate, find_contamination
from stockaudit.llm.suffix_automaton import SuffixAutomaton
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


def test_automaton_finds_longest_matches_across_lane_boundaries(monkeypatch):
    monkeypatch.setattr(suffix_automaton, "LANE_WORDS", 1)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.text("012", max_size=9), max_size=5), st.text("012", max_size=40)
    )
    def check(items, text):
        items = [*items, "0", "1", "2"]
        automaton = SuffixAutomaton([int(digit) for digit in item] for item in items)
        _, lengths = automaton.walk(
            np.array(list(text), np.int64), np.array([0]), np.array([len(text)])
        )
        assert lengths.tolist() == [
            max(
                end - start
                for start in range(end)
                if any(text[start:end] in item for item in items)
            )
            for end in range(1, len(text) + 1)
        ]
        assert len(automaton.depths) <= 2 * sum(map(len, items))

    check()


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_hits(text, items, window_words):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = split_words(item)
        ngram_size = min(window_words, len(item_words))
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "automaton_bytes", [10**6, 300], ids=["one automaton", "several"]
)
def test_hits_match_brute_force(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_random_text(min_words, max_words):
        return "".join(
            rng.choice("aAbcé") + rng.choice([" ", ", ", "_"])
            for _ in range(rng.randint(min_words, max_words))
        )

    items = [(i * 7, generate_random_text(3, 12)) for i in range(40)]
    items += [
        items[0],
        (1, items[0][1]),
        (None, "one"),
        (2, None),
        (3, "..."),
        (4, "vu 😀"),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[generate_random_text(0, 25) for _ in range(300)],
                generate_random_text(3_000, 3_000),
            ]
        ),
        (None, "One"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_contamination(
        docs, benchmark(spark, items), window_words=5, automaton_bytes=automaton_bytes
    )
    expected = sorted(
        [(doc_id, "clash", *brute_force_hits(text, items, 5)) for doc_id, text in rows],
        key=repr,
    )
    assert (
        values(
            result, "doc_id", "found", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_drops_contaminated_documents_and_removes_matched_spans_from_others(spark):
    item = generate_text(1, 20)
    prefix = f"😀 {generate_text(2, 199)} ("
    suffix = f"). {generate_text(3, 181)}"
    twelve_words = " ".join(item.split()[:12])
    rows = [
        (1, prefix + item + suffix),
        (2, prefix + item + suffix.rpartition("\n")[0]),
        (3, twelve_words),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = benchmark(spark, [(1, item)])
    cleaned_df = decontaminate(docs, items)
    assert (
        cleaned_df.dtypes == docs.dtypes
        and get_physical_plan(cleaned_df).count("ArrowEvalPython") == 1
    )
    assert values(cleaned_df, "doc_id", "text") == [
        (1, prefix + suffix),
        (3, twelve_words),
        (4, None),
    ]
    assert values(find_contamination(docs, items), "doc_id", "longest_match") == [
        (1, 20),
        (2, 20),
        (3, 0),
        (4, 0),
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert values(
        decontaminate(documents(spark, [(1, "a b")]), benchmark(spark, [])), "text"
    ) == [("a b",)]
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )

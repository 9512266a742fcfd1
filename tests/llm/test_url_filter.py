"""Test the wildcard automaton against regexes, and classification of edge-case URLs. All hosts are fictitious."""

import random
import re

import pyarrow as pa
import pytest

from stockaudit.llm import url_filter
from stockaudit.llm.queries import SITE_RULES
from stockaudit.llm.url_filter import UrlRule, WildcardAutomaton, classify_urls
from tests.llm.samples import pages, with_conflicting_columns


def as_regex(glob):
    def translate_glob(part, char_pattern):
        wildcards = {"*": f"{char_pattern}*", "?": char_pattern}
        return "".join(
            wildcards.get(symbol, re.escape(symbol[-1]))
            for symbol in re.findall(r"\\?.", part)
        )

    host, _, path = glob.partition("/")
    return re.compile(
        rf"[^/]*\.{translate_glob(host, '[^/]')}/{translate_glob(path, '.')}", re.DOTALL
    )


@pytest.mark.parametrize("n_globs", [0, 1, 5, 300])
def test_first_match_agrees_with_per_glob_regexes(n_globs, monkeypatch):
    monkeypatch.setattr(url_filter, "STATE_WORDS", 1_000)
    rng = random.Random(n_globs)

    def random_string(symbols, min_length, max_length):
        return "".join(rng.choices(symbols, k=rng.randint(min_length, max_length)))

    globs = [
        f"{random_string('ab.é*?', 1, 4)}/{random_string([*'ab/😀*?', r'\?'], 1, 5)}"
        for _ in range(n_globs)
    ]
    globs.sort(key=len, reverse=True)
    addresses = [
        f".{random_string('ab.é', 0, 5)}{random_string('/', 0, 1)}{random_string('ab/😀?', 0, 9)}"
        for _ in range(3_000)
    ]
    patterns = list(map(as_regex, globs))
    expected = [
        next((n for n, regex in enumerate(patterns) if regex.match(address)), -1)
        for address in addresses
    ]
    assert (
        WildcardAutomaton(globs).first_match(pa.array(addresses)).tolist() == expected
    )
    assert len(set(expected)) > n_globs // 10


URL_CASES = {
    "https://WWW.Example.ORG/en/12?x#y": (
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://casino.example.org/": ("casino.example.org", "/", "org/", "allow"),
    "http://example.org?u=/es/": ("example.org", "", None, "allow"),
    "http://É.example.com/de/x": ("É.example.com", "/de/x", "com/de/", "block"),
    "http://a.test/b.com/de/": ("a.test", "/b.com/de/", None, "allow"),
    "x?y://a.example.com/fr/://z": ("a.example.com", "/fr/://z", "com/fr/", "allow"),
    "http://me@BigCasino.test.:80": ("me@bigcasino.test.:80", "", None, "block"),
    "http://a.test/casino/": ("a.test", "/casino/", None, "allow"),
    "http://a.test//./%57P-admin/": ("a.test", "//./%57P-admin/", None, "block"),
    "http://a.test/100%/a.exe#top": ("a.test", "/100%/a.exe", None, "block"),
    "http://a.test/a.exercise": ("a.test", "/a.exercise", None, "allow"),
    f"http://a.test/{'x' * 50_000}?sessionid=1": (
        "a.test",
        f"/{'x' * 50_000}",
        None,
        "block",
    ),
    **dict.fromkeys([None, "", "example.org/es/", "://"], ("", "", None, "allow")),
}


@pytest.mark.parametrize("characters", [250_000, 40], ids=["one automaton", "several"])
def test_parses_and_classifies_edge_case_urls(spark, monkeypatch, characters):
    monkeypatch.setattr(url_filter, "CHARACTERS_PER_AUTOMATON", characters)
    rows = [(None, url) for url in URL_CASES] * 2
    results = classify_urls(
        with_conflicting_columns(pages(spark, rows)), SITE_RULES
    ).collect()
    assert len(results) == len(rows)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == URL_CASES


def test_empty_rules_allow_all_urls_and_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(pages(spark, [(1, "http://casino.test/")]), (), ())
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(pages(spark, []), SITE_RULES).collect() == []
    with pytest.raises(ValueError, match="after the host"):
        UrlRule("block", "example.org")

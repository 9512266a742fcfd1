"""Tests for credential detection, checked against a brute-force comparison of all pairs of matches."""

import hashlib
import random
import re

from stockaudit.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SCOPE_END,
    SECRET,
    find_credentials,
    redact_credentials,
)
from stockaudit.llm.queries import credential_findings
from tests.builders import write_input_files, values
from tests.llm.samples import (
    DOCUMENT_TYPES,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

# All credentials in this file are fake.
ACCESS_ID = "AKIA" + "MADEUP" * 2 + "0000"
ACCESS_SECRET = "MadeUp/" * 5 + "00000"
HEX = "0123456789abcdef"
FRAGMENTS = [
    *(
        ACCESS_ID,
        ACCESS_ID[:17],
        ACCESS_SECRET,
        HEX,
        HEX[1:],
        "Token = '",
        "secret:",
        "API_key=",
        "password=",
        "short",
    ),
    *(
        "user=nobody",
        "host: db.test",
        "db://me:made-up@db.test:1",
        "\n\n",
        "\n[part]",
        "😀é",
        "z" * 30,
        *" \n  ",
    ),
]


def brute_force_findings(text, max_distance):
    matches = []
    for pattern_index, spec in enumerate(CREDENTIAL_PATTERNS):
        for match in re.finditer(spec.pattern, text, re.ASCII):
            value_length = len(match[spec.value_group])
            if value_length >= spec.weak_chars:
                matches.append(
                    (
                        match.start(),
                        pattern_index,
                        match.end(),
                        value_length >= (spec.strong_chars or value_length + 1),
                    )
                )
    matches.sort()
    roles = [
        CREDENTIAL_PATTERNS[pattern_index].role for _, pattern_index, _, _ in matches
    ]

    def are_linked(first, last):
        is_complement = (roles[first] == SECRET) != (roles[last] == SECRET)
        return (
            is_complement
            and SCOPE_END not in roles[first : last + 1]
            and matches[last][0] - matches[first][2] <= max_distance
        )

    for i, (start, pattern_index, end, is_strong) in enumerate(matches):
        is_linked = any(are_linked(*sorted([i, j])) for j in range(len(matches)))
        if is_strong or is_linked:
            yield (
                CREDENTIAL_PATTERNS[pattern_index].name
                if is_strong
                else f"weak_{CREDENTIAL_PATTERNS[pattern_index].name}"
            ), start, end, is_linked


def collect_findings(spark, texts, **options):
    findings_df = find_credentials(
        with_conflicting_columns(documents(spark, enumerate(texts))), **options
    ).orderBy("doc_id")
    return [
        [(x.kind, x.start, x.end, x.linked) for x in row.findings]
        for row in findings_df.collect()
    ]


def test_findings_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(600)],
    ]
    expected = [list(brute_force_findings(text or "", 25)) for text in texts]
    assert len(
        {finding[0] for doc_findings in expected for finding in doc_findings}
    ) == len(CREDENTIAL_PATTERNS)
    assert collect_findings(spark, texts, reach=25) == expected


def test_weak_match_requires_nearby_complement_in_same_scope(spark):
    texts = [
        f"user=nobody{gap}password=letmein"
        for gap in (" " * 300, " " * 301, "\n\n", "\n[other]\n")
    ]
    texts += [
        ACCESS_SECRET,
        f"{ACCESS_ID} {ACCESS_SECRET}",
        "user=nobody host=db.test https://a.test",
    ]
    kinds = [
        [finding[0] for finding in doc_findings]
        for doc_findings in collect_findings(spark, texts)
    ]
    assert kinds == [
        ["weak_account", "weak_assign"],
        [],
        [],
        [],
        [],
        ["access", "weak_access_secret"],
        [],
    ]


def test_redacts_only_credential_values_even_with_many_matches(spark):
    expected_by_input = {
        f'\ufeff😀 token = "{HEX}" é': '\ufeff😀 token = "[REDACTED]" é',
        f"{HEX} and {ACCESS_ID}": "[REDACTED] and [REDACTED]",
        "db://me:made-up@db.test:1/x": "db://me:[REDACTED]@db.test:1/x",
        "password=letmein": "password=letmein",
        "é user=nobody password=letmein\n"
        * 20_000: "é user=[REDACTED] password=[REDACTED]\n"
        * 20_000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_credentials(documents(spark, enumerate(expected_by_input)))
    assert [text for _, text in sorted(values(redacted_df, "doc_id", "text"))] == list(
        expected_by_input.values()
    )
    assert redact_credentials(documents(spark, [])).collect() == []


def test_query_hashes_strong_findings_without_python_udf_or_shuffle(spark, tmp_path):
    text = f"😀 token=secret: {'z' * 12} token={HEX} user=me"
    data_dir = write_input_files(
        tmp_path,
        documents=table([(1, text), (1, text), (None, None)], **DOCUMENT_TYPES),
    )
    result = credential_findings(spark, data_dir)
    strong_findings = "assign:29:51,hex:35:51"
    expected_row = (
        1,
        1,
        0,
        1,
        hashlib.sha256(strong_findings.encode()).hexdigest(),
        f"weak_assign:2:14,{strong_findings},weak_account:52:59",
    )
    assert values(result, "*") == [
        expected_row,
        expected_row,
        (None, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))

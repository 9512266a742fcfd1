"""Detect and redact credentials in text, using only built-in Spark functions.

A credential consists of a secret and a complementary part: an access identifier or an endpoint. A long token
is reported on its own. A short password, a user name or a URL is a weak candidate, reported only if a
complementary part is within ``reach`` code points in the same scope (a paragraph or an INI section).

This is an interval self-join on the parts of each text. It is implemented as a sweep over the sorted parts
within the row, which avoids both a shuffle and a quadratic number of pairs for texts with many parts.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stockaudit.llm.expressions import (
    let,
    null_to_empty,
    replace_spans,
    prefix_scan,
    expand_struct,
)

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_END = "scope_end"
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPattern:
    """Detects one kind of credential part as the leftmost non-overlapping matches of ``pattern``.

    A match must end with its value, captured by ``value_group``. It is a standalone finding if the value has at
    least ``strong_chars`` characters, and otherwise a weak candidate if it has at least ``weak_chars``.
    """

    name: str
    role: str
    pattern: str
    value_group: int = 0
    strong_chars: int | None = None
    weak_chars: int = 1


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
# Default patterns. Their order breaks ties between findings with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        12,
        4,
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", strong_chars=18),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{16,}", strong_chars=16),
    CredentialPattern(
        "access_secret",
        SECRET,
        r"(?<![\w+/.])(?=[a-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![\w+/=])",
    ),
    CredentialPattern("url_password", SECRET, r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(user(?:_?name)?|login|(?:client|account|key)_?id){ASSIGNMENT_PATTERN}([\w.@-]+)",
        2,
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        r"(?<!\w)[a-z][a-z0-9+]{1,15}://(?:[^\s/@]++@)?([\w.-]+(?::[0-9]+)?)",
        1,
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}([\w-]+\.[\w.:-]+)",
        2,
    ),
    CredentialPattern("scope_end", SCOPE_END, r"\n(?:[\x20\t\r]*\n|\[[\w .-]+\])"),
)


def find_credentials(
    docs: DataFrame,
    reach: int = 300,
    kinds: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Add a ``findings`` column with the credentials in each row's ``text``, ordered by start and then kind.

    A finding has ``kind``, ``role`` and the zero-based code point offsets ``start``, ``value_start`` and ``end``
    (exclusive). It is ``strong``, ``linked`` to a complementary part at most ``reach`` code points away, or
    both. If it is not strong, its kind is prefixed with ``weak_``. Null text has no findings.
    """
    return expand_struct(
        docs,
        struct(_detect_findings(null_to_empty("text"), reach, kinds).alias("findings")),
    )


def redact_credentials(
    docs: DataFrame,
    reach: int = 300,
    kinds: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Redact the values of detected secrets and identifiers in ``text``. Other text, including null, is unchanged."""

    def to_value_span(finding: Column) -> Column:
        return struct(
            finding["value_start"].alias("start"), finding["end"].alias("end")
        )

    sensitive = F.filter(
        _detect_findings(null_to_empty("text"), reach, kinds),
        lambda finding: finding["role"] != ENDPOINT,
    )
    redacted = let(
        transform(sensitive, to_value_span),
        lambda spans: replace_spans(col("text"), spans, REDACTED),
    )
    return docs.withColumn("text", redacted)


def _detect_findings(
    text: Column, reach: int, kinds: Sequence[CredentialPattern]
) -> Column:
    """Return the findings. Weak identifiers, endpoints and scope ends are only matched if the text has a secret."""
    primary_matches, context_matches = [], []
    for order, kind in enumerate(kinds):
        (
            primary_matches
            if kind.role == SECRET or kind.strong_chars
            else context_matches
        ).append(_match_parts(text, kind, order))

    def add_context_matches(parts: Column) -> Column:
        return when(
            array_contains(parts["role"], SECRET), concat(parts, *context_matches)
        ).otherwise(parts)

    parts = sort_array(let(concat(*primary_matches), add_context_matches))
    return F.filter(
        let(parts, lambda sorted_parts: _link_parts(sorted_parts, reach)),
        lambda part: part["strong"] | part["linked"],
    )


def _match_parts(text: Column, kind: CredentialPattern, order: int) -> Column:
    """Return a pattern's matches with offsets. Spark omits these, so they are prefix sums of gap and match lengths."""

    def build_part(end: Column, lengths: Column) -> Column:
        is_strong = lengths[1] >= kind.strong_chars if kind.strong_chars else lit(False)
        return struct(
            (end - lengths[0]).alias("start"),
            lit(order).alias("order"),
            end.alias("end"),
            (end - lengths[1]).alias("value_start"),
            when(is_strong, kind.name).otherwise(f"weak_{kind.name}").alias("kind"),
            lit(kind.role).alias("role"),
            is_strong.alias("strong"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, kind.pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        values = (
            regexp_extract_all(text, lit(kind.pattern), kind.value_group)
            if kind.value_group
            else matches
        )
        lengths = zip_with(
            matches, values, lambda match, value: array(length(match), length(value))
        )
        parts = when(size(matches) > 0, zip_with(ends, lengths, build_part)).otherwise(
            array()
        )
        return F.filter(
            parts, lambda part: part["end"] - part["value_start"] >= kind.weak_chars
        )

    return let(regexp_extract_all(text, lit(kind.pattern), 0), locate_matches)


def _link_parts(parts: Column, reach: int) -> Column:
    """Add ``linked`` to sorted parts. The lookahead reuses the lookbehind on reversed parts with negated offsets."""

    def negate_offsets(part: Column) -> Column:
        return struct(
            (-part["end"]).alias("start"),
            (-part["start"]).alias("end"),
            part["role"].alias("role"),
        )

    has_preceding = _has_preceding_complement(parts, reach)
    has_following = reverse(
        let(
            transform(reverse(parts), negate_offsets),
            lambda reversed_parts: _has_preceding_complement(reversed_parts, reach),
        )
    )
    linked = zip_with(
        has_preceding, has_following, lambda before, after: before | after
    )
    return zip_with(
        parts,
        linked,
        lambda part, is_linked: part.withField("linked", is_linked).dropFields("order"),
    )


def _has_preceding_complement(parts: Column, reach: int) -> Column:
    """Return, per part, whether an earlier complementary part in the same scope ends within ``reach`` of its start."""

    def build_state(
        secret_end: Column, other_end: Column, is_new_scope: Column
    ) -> Column:
        return struct(
            secret_end.alias("secret"),
            other_end.alias("other"),
            is_new_scope.alias("is_new_scope"),
        )

    def init_state(part: Column) -> Column:
        role, end = part["role"], part["end"]
        is_other = role.isin(IDENTIFIER, ENDPOINT)
        return build_state(
            when(role == SECRET, end), when(is_other, end), role == SCOPE_END
        )

    def merge_states(left: Column, right: Column) -> Column:
        secret_end, other_end = (
            greatest(left[field], right[field]) for field in ("secret", "other")
        )
        return when(right["is_new_scope"], right).otherwise(
            build_state(secret_end, other_end, left["is_new_scope"])
        )

    def is_within_reach(part: Column, state: Column) -> Column:
        complement_end = when(part["role"] == SECRET, state["other"]).otherwise(
            state["secret"]
        )
        return coalesce(part["start"] - complement_end <= reach, lit(False))

    return zip_with(
        parts, prefix_scan(transform(parts, init_state), merge_states), is_within_reach
    )

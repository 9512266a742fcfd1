"""Allow or block URLs using glob rules, matching all rules in a single pass over each URL.

Matching uses the bit-parallel Shift-And algorithm: each rule character is one bit in a vector of 64-bit words.
Each input byte shifts the vector and keeps the bits whose character matches; wildcards are self-loops. The cost
per byte is one operation per 64 rule characters, regardless of wildcards, and there is no backtracking.
See Navarro and Raffinot, "Flexible Pattern Matching in Strings" (2002).
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    translate,
    try_url_decode,
)

from stockaudit.llm.arrays import to_byte_buffer
from stockaudit.llm.expressions import null_to_empty, expand_struct

ALLOW, BLOCK = "allow", "block"
URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# The masks take 64 bytes per rule character and are sent to every task, so longer rule lists are matched in chunks.
CHARACTERS_PER_AUTOMATON = 250_000
# Number of 64-bit state words processed per batch, chosen to fit in the CPU cache.
STATE_WORDS = 2**16


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs that match a host (or its subdomains) and a path prefix.

    ``glob`` is the host followed by the path prefix, like ``example.org/docs/``. ``*`` matches any number of
    characters and ``?`` matches one, but neither crosses from the host into the path. A backslash escapes
    the next character.
    """

    verdict: str
    glob: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or "/" not in self.glob:
            raise ValueError(
                f"{self} needs the verdict {ALLOW} or {BLOCK}, and a glob with a '/' after the host"
            )


# Blocklist of hosts and paths that rarely have useful training text: gambling, adult, spam, ads, logins and binaries.
UNWANTED_GLOBS = (
    *(
        "*casino*/",
        "*poker*/",
        "bets.*/",
        "*-bets.*/",
        "*porn*/",
        "xxx/",
        "adult-*/",
        "*-pills.*/",
        "spam-*/",
    ),
    *(
        "ads.*/",
        "ads-*/",
        "*/wp-admin/",
        "*/wp-login.php",
        "*/cart/",
        "*/checkout/",
        r"*/*\?*sessionid=",
    ),
    *(r"*/*.exe\?", r"*/*.zip\?", r"*/*.mp?\?"),
)
UNWANTED = tuple(UrlRule(BLOCK, glob) for glob in UNWANTED_GLOBS)


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[UrlRule] = (),
    glob_rules: Sequence[UrlRule] = UNWANTED,
) -> DataFrame:
    """Add the ``host``, ``path`` and ``verdict`` of each row's ``url``.

    ``site_rules`` are matched against the lowercased host and raw path; the longest match is stored in ``rule``
    and takes precedence. Otherwise the verdict comes from the longest of ``glob_rules`` that matches
    ``canonical_url``, which is stored in ``glob``. Blocking rules win ties. URLs that match no rule are
    allowed. A URL that is null or lacks ``://`` has an empty host and path.
    """
    host, path, query = (
        regexp_extract(null_to_empty("url"), URL_PARTS, group) for group in (1, 2, 3)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    url_parts = struct(
        host.alias("host"),
        path.alias("path"),
        _canonicalize_url(host, path, query).alias("canonical_url"),
    )
    matched_df = expand_struct(pages, url_parts).withColumns(
        {
            "rule": longest_matching_rule(concat("host", "path"), site_rules),
            "glob": longest_matching_rule(col("canonical_url"), glob_rules),
        }
    )
    verdict = coalesce("rule.verdict", "glob.verdict", lit(ALLOW))
    return matched_df.withColumns(
        {"verdict": verdict, "rule": col("rule.glob"), "glob": col("glob.glob")}
    )


def _canonicalize_url(host: Column, path: Column, query: Column) -> Column:
    """Return lowercase ``host/path?query`` without user info, port, trailing dot, percent-encoding or double slashes.

    The ``?`` is always included so that a rule can anchor on the end of the path.
    """
    hostname = regexp_replace(host, r"\A.*@|\.?(:[0-9]*)?\z", "")
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    normalized_path = regexp_replace(concat(lit("/"), decoded_path), r"/\.?(?=/)", "")
    return lower(concat(hostname, normalized_path, lit("?"), substr(query, lit(2))))


def longest_matching_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``glob`` and ``verdict`` of the longest rule matching ``url`` (host plus path), or null if none does."""
    chunks, chunk_size = [[]], 0
    for rule in sorted(
        set(rules), key=lambda rule: (-len(rule.glob), rule.verdict != BLOCK, rule.glob)
    ):
        if chunk_size >= CHARACTERS_PER_AUTOMATON:
            chunks, chunk_size = [*chunks, []], 0
        chunks[-1].append(rule)
        chunk_size += len(rule.glob)
    return coalesce(
        *[_first_matching_rule(concat(lit("."), url), chunk) for chunk in chunks]
    )


def _first_matching_rule(dot_prefixed_url: Column, rules: list[UrlRule]) -> Column:
    automaton = WildcardAutomaton([rule.glob for rule in rules])
    rule_table = pa.array(
        map(vars, rules), pa.struct({"glob": pa.string(), "verdict": pa.string()})
    )

    @arrow_udf("glob string, verdict string")
    def match(urls: pa.Array) -> pa.Array:
        rule_indices = automaton.first_match(urls)
        return rule_table.take(pa.array(rule_indices, mask=rule_indices < 0))

    return match(dot_prefixed_url)


class WildcardAutomaton:
    """A multiword Shift-And matcher for globs. Input URLs must start with a dot followed by the host."""

    def __init__(self, globs: Sequence[str]) -> None:
        states = [_compile_glob_states(glob) for glob in globs]
        self._ends = np.cumsum(
            [len(glob_states) for glob_states in states], dtype=np.int64
        )
        self._words = math.ceil(sum(map(len, states)) / 64) or 1
        classes = np.full((2, 64 * self._words), _NOTHING)
        classes[:, : sum(map(len, states))] = (
            np.array([state for glob_states in states for state in glob_states])
            .reshape(-1, 2)
            .T
        )
        self._enter, self._stay = (
            self._pack(_BYTE_CLASSES[:, class_ids]) for class_ids in classes
        )
        self._initial = self._pack(classes[0] == _NOTHING)
        self._accepting = self._pack(
            np.isin(np.arange(64 * self._words), self._ends - 1)
        )

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
            "<u8"
        )

    def first_match(self, urls: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each URL, or -1 if none matches."""
        data, offsets = to_byte_buffer(urls)
        longest_first = np.argsort(-np.diff(offsets))
        glob_indices = np.full(len(urls), -1)
        for rows in np.array_split(
            longest_first, 1 + len(urls) * self._words // STATE_WORDS
        ):
            accepted = (
                self._run(data, offsets[rows], offsets[rows + 1] - offsets[rows])
                & self._accepting
            )
            has_match = accepted.any(axis=1)
            lowest_bit = np.unpackbits(
                accepted[has_match].view(np.uint8), axis=1, bitorder="little"
            ).argmax(axis=1)
            glob_indices[rows[has_match]] = np.searchsorted(
                self._ends, lowest_bit, "right"
            )
        return glob_indices

    def _run(
        self, data: np.ndarray, starts: np.ndarray, descending_lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton over all URLs byte by byte. They are sorted longest first, so active rows form a prefix."""
        states = np.tile(self._initial, (len(starts), 1))
        active_counts = np.searchsorted(
            -descending_lengths, -np.arange(descending_lengths.max(initial=0))
        )
        for position, n_active in enumerate(active_counts):
            active = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            states[:n_active] = (shifted & self._enter[byte]) | (
                active & self._stay[byte]
            )
        return states


# Byte classes, one per column: the 256 single-byte classes, followed by the classes used for wildcards.
_BYTES = np.arange(256)
_IS_TRAIL = _BYTES >> 6 == 0b10
_IS_SLASH = _BYTES == ord("/")
_NOTHING, _ANY, _ANY_IN_HOST, _LEAD, _LEAD_IN_HOST, _TRAIL = range(256, 262)
_BYTE_CLASSES = np.column_stack(
    [
        np.eye(256, dtype=bool),
        _BYTES < 0,
        _BYTES >= 0,
        ~_IS_SLASH,
        ~_IS_TRAIL,
        ~_IS_TRAIL & ~_IS_SLASH,
        _IS_TRAIL,
    ]
)


def _compile_glob_states(glob: str) -> list[list[int]]:
    """Compile a glob into states, each a pair of byte classes for its incoming transition and its self-loop.

    The first state has no incoming transition, so no bit carries over from the glob packed before it.
    """
    states, in_host = [[_NOTHING, _NOTHING]], True
    for symbol in ["*", ".", *re.findall(r"(?s)\\?.", glob), "*"]:
        in_host = in_host and symbol != "/"
        if symbol == "*":
            states[-1][1] = _ANY_IN_HOST if in_host else _ANY
        elif symbol == "?":
            states.append([_LEAD_IN_HOST if in_host else _LEAD, _TRAIL])
        else:
            states += [[byte, _NOTHING] for byte in symbol[-1].encode()]
    return states

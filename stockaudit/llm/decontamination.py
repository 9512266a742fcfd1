"""Detect and remove benchmark contamination in training documents.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. A window is an n-gram of ``window_words`` words from a benchmark item, or the whole item if
it is shorter. Each document is streamed through a suffix automaton of the items, which gives the longest
match ending at each word and therefore the windows that end there. Documents are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
)

from stockaudit.llm.arrays import (
    TokenizedTexts,
    to_byte_buffer,
    distinct,
    iter_sliced_arrays,
    split_lowercase_words,
    concat_ranges,
)
from stockaudit.llm.expressions import null_to_empty, replace_spans, unpack_row
from stockaudit.llm.suffix_automaton import SuffixAutomaton
from stockaudit.sources.scratch import materialize

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SPAN_FIELDS = ("first_word", "end_word", "start", "end")
MATCH_SCHEMA = (
    "n_words long, longest_match long, item_ids array<string>, "
    "spans array<struct<first_word: int, end_word: int, start: int, end: int>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    coverage_percent: int = 5,
    automaton_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Add columns describing the overlap of each row's ``text`` with ``benchmark`` (``item_id``, ``text``).

    * ``n_words`` and ``n_hit``: the word count, and the number of words covered by a matched window;
    * ``spans``: the matched ranges, as word offsets and as code point offsets ``[start, end)``;
    * ``item_ids``: the distinct ids of the items that contain a matched window, sorted as strings;
    * ``longest_match``: the most consecutive words shared with one item, or 0 if no window matches;
    * ``contaminated``: whether there is a match and matches cover at least ``coverage_percent`` of the words.

    A null text has no words. An item without words matches nothing; one with a null id can match but is
    omitted from ``item_ids``. Each automaton is built from ``automaton_bytes`` of item text, give or take
    one item, which bounds the data sent to tasks. A larger benchmark takes one pass over the documents
    per automaton.
    """
    df = docs.select(struct("*").alias("row"))
    for chunk_idx, items in enumerate(
        _iter_benchmark_chunks(benchmark, automaton_bytes)
    ):
        matches = _find_matches(
            null_to_empty("row.text"), _WindowIndex(items, window_words)
        )
        if chunk_idx:
            df = (
                materialize(df)
                .withColumn("more", matches)
                .select("row", _merge_matches("found", "more").alias("found"))
            )
        else:
            df = df.withColumn("found", matches)
    df = df.select("row", "found.*").withColumn(
        "n_hit", _count_covered_words(col("spans"))
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= coverage_percent * col("n_words")
    )
    output_cols = [
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        "longest_match",
        is_contaminated.alias("contaminated"),
    ]
    return unpack_row(df, struct(*output_cols))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop contaminated rows and remove the matched spans from the ``text`` of the remaining rows.

    Rows without a match are unchanged. ``options`` are passed to :func:`find_contamination`.
    """
    matches_df = find_contamination(
        docs.select(struct("*").alias("document"), "text"), benchmark, **options
    )
    cleaned_doc = col("document").withField(
        "text", replace_spans(col("text"), col("spans"), "")
    )
    return (
        matches_df.filter(~col("contaminated"))
        .select(cleaned_doc.alias("document"))
        .select("document.*")
    )


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    items, size = [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), null_to_empty("text")
    ).toLocalIterator():
        if size >= chunk_bytes:
            yield items
            items, size = [], 0
        items.append((item_id, text))
        size += len(f"{item_id} {text}".encode())
    yield items


def _find_matches(text: Column, index: "_WindowIndex") -> Column:
    @arrow_udf(MATCH_SCHEMA)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(index.match, iter_sliced_arrays(batches))

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    return match.asNondeterministic()(text)


def _merge_matches(left: str, right: str) -> Column:
    def field_paths(field: str) -> list[str]:
        return [f"{left}.{field}", f"{right}.{field}"]

    return struct(
        f"{left}.n_words",
        greatest(*field_paths("longest_match")).alias("longest_match"),
        sort_array(array_union(*field_paths("item_ids"))).alias("item_ids"),
        sort_array(concat(*field_paths("spans"))).alias("spans"),
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    """Count the words covered by spans. Spans from different automata may overlap, so track the maximum end."""

    def add_span(acc: Column, span: Column) -> Column:
        covered, max_end = acc[0], acc[1]
        new_max_end = greatest(max_end, span["end_word"])
        return array(
            covered + new_max_end - greatest(max_end, span["first_word"]), new_max_end
        )

    return aggregate(sorted_spans, array(lit(0), lit(0)), add_span)[0].cast("long")


class _WindowIndex:
    """A suffix automaton over benchmark items that maps states to windows and windows to items.

    A state represents at most one window: it has one word sequence of each length, and a whole item is
    always the longest sequence of its state.
    """

    def __init__(self, items: list[tuple[str | None, str]], window_words: int) -> None:
        words = split_lowercase_words(
            pa.array([text for _, text in items], pa.string()), SEPARATORS
        )
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(
            words.codes[start:end].tolist() for start, end in zip(starts, ends)
        )

        # Walking an item visits the states of its prefixes, each of which ends with a window or is too short.
        states, lengths = self._automaton.walk(words.codes, starts, ends)
        item_indices = np.repeat(np.arange(len(items)), ends - starts)
        window_sizes = np.minimum(ends - starts, window_words)[item_indices]
        self._shortest = int(window_sizes.min(initial=window_words))
        self._mark_windows(
            window_words,
            states[(lengths == window_sizes) & (window_sizes < window_words)],
        )

        item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        self._item_ids = item_ids.drop_null().unique().sort()
        id_codes = (
            pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy()[item_indices]
        )
        is_valid = (lengths >= window_sizes) & (id_codes >= 0)
        self._item_windows, self._items = _distinct_pairs(
            self._window_at(states, lengths)[is_valid], id_codes[is_valid]
        )

    def _mark_windows(self, window_words: int, short_item_states: np.ndarray) -> None:
        """Record each state's window length and its nearest suffix-link ancestor that has a window."""
        links = self._automaton.links.clip(0)
        depths = self._automaton.depths
        self._window_words = np.where(
            (depths[links] < window_words) & (window_words <= depths), window_words, 0
        )
        self._window_words[short_item_states] = depths[short_item_states]
        self._shorter = links
        while (
            needs_jump := (self._shorter > 0) & (self._window_words[self._shorter] == 0)
        ).any():
            self._shorter = np.where(
                needs_jump, self._shorter[self._shorter], self._shorter
            )

    def _window_at(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the state of the longest window that is a suffix of each match, or 0 if there is none."""
        window_sizes = self._window_words[states]
        return np.where(
            (window_sizes > 0) & (window_sizes <= lengths),
            states,
            self._shorter[states],
        )

    def match(self, texts: pa.Array) -> pa.Array:
        """Return a ``MATCH_SCHEMA`` struct for each text."""
        words = split_lowercase_words(texts, SEPARATORS)
        token_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        states, lengths = self._automaton.walk(
            token_ids, *self._known_stretches(token_ids, words.offsets)
        )
        windows = self._window_at(states, lengths)
        hits = np.flatnonzero(windows)
        text_indices = np.searchsorted(words.offsets, hits, "right") - 1

        longest_match = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_match, text_indices, lengths[hits])
        columns = {
            "n_words": np.diff(words.offsets),
            "longest_match": longest_match,
            "item_ids": self._items_by_text(text_indices, windows[hits], len(texts)),
            "spans": _merge_spans_by_text(
                texts, words, hits + 1 - self._window_words[windows[hits]], hits + 1
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _known_stretches(
        self, token_ids: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of in-vocabulary runs. Unknown words reset the automaton, so runs too short to match are skipped."""
        in_vocabulary = token_ids >= 0
        is_boundary = np.ones(len(token_ids) + 1, bool)
        is_boundary[1:-1] = ~(in_vocabulary[1:] & in_vocabulary[:-1])
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_vocabulary & is_boundary[:-1])
        ends = np.flatnonzero(in_vocabulary & is_boundary[1:]) + 1
        is_long_enough = ends - starts >= self._shortest
        return starts[is_long_enough], ends[is_long_enough]

    def _items_by_text(
        self, text_indices: np.ndarray, windows: np.ndarray, n_texts: int
    ) -> pa.Array:
        matches = [(text_indices, windows)]
        while (has_suffix_window := self._shorter[windows] > 0).any():
            text_indices, windows = (
                text_indices[has_suffix_window],
                self._shorter[windows[has_suffix_window]],
            )
            matches.append((text_indices, windows))
        text_indices, windows = _distinct_pairs(*map(np.concatenate, zip(*matches)))
        starts, ends = (
            np.searchsorted(self._item_windows, windows, side)
            for side in ("left", "right")
        )
        text_indices, id_codes = _distinct_pairs(
            np.repeat(text_indices, ends - starts),
            self._items[concat_ranges(starts, ends)],
        )
        return _to_list_array(text_indices, self._item_ids.take(id_codes), n_texts)


def _merge_spans_by_text(
    texts: pa.Array,
    words: TokenizedTexts,
    hit_starts: np.ndarray,
    sorted_hit_ends: np.ndarray,
) -> pa.Array:
    """Merge overlapping matches into spans, with offsets relative to the start of each text."""
    hit_starts = np.minimum.accumulate(hit_starts[::-1])[::-1]
    is_boundary = np.ones(len(hit_starts) + 1, bool)
    is_boundary[1:-1] = hit_starts[1:] >= sorted_hit_ends[:-1]
    first_word = hit_starts[is_boundary[:-1]]
    end_word = sorted_hit_ends[is_boundary[1:]]
    text_indices = np.searchsorted(words.offsets, first_word, "right") - 1

    data, text_starts = to_byte_buffer(texts)
    continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
    byte_offsets = np.stack(
        [
            text_starts[text_indices],
            words.byte_starts[first_word],
            words.byte_ends[end_word - 1],
        ]
    )
    origin, start, stop = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    fields = [
        first_word - words.offsets[text_indices],
        end_word - words.offsets[text_indices],
        start - origin,
        stop - origin,
    ]
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], SPAN_FIELDS
    )
    return _to_list_array(text_indices, spans, len(texts))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(left.astype(np.int64) << 32 | right), 2**32)


def _to_list_array(
    sorted_list_indices: np.ndarray, values: pa.Array, n_lists: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_list_indices, np.arange(n_lists + 1)).astype(np.int32),
        values,
    )

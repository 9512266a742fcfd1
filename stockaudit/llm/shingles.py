"""Word shingling: MinHash signatures, and dictionary-encoded shingle sets for exact comparison.

Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size produces a
single shingle containing all its words, and a text with no words produces none.
"""

import numpy as np
import pyarrow as pa
import xxhash

from stockaudit.llm.arrays import (
    to_binary_array,
    distinct,
    split_lowercase_words,
    lengths_to_offsets,
    concat_ranges,
)

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
# The low bits of a signature value encode its coordinate, so the value alone identifies a posting list.
COORDINATE_BITS = 8
# Batch size for permuting shingles, chosen to keep the products in the CPU cache.
SHINGLES_PER_STEP = 512
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, one array of word codes per shingle position, and each text's shingle offsets.

    Short texts are padded with the code ``len(vocabulary)``.
    """
    words = split_lowercase_words(texts, WHITESPACE_BYTES)
    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, (shingle_size - n_words).clip(0), 0)
    codes = np.insert(
        words.codes, np.repeat(words.offsets[1:], padding), len(words.vocabulary)
    )
    counts = (n_words + padding - shingle_size + 1).clip(0)
    text_starts = lengths_to_offsets(n_words + padding)[:-1]
    shingle_starts = concat_ranges(text_starts, text_starts + counts)
    return (
        words.vocabulary,
        [codes[i:][shingle_starts] for i in range(shingle_size)],
        lengths_to_offsets(counts),
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text."""
    vocabulary, columns, offsets = _build_shingles(texts, shingle_size)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*vocabulary.to_numpy(False), b""]), np.uint64
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = (hashes + word_hashes[column]) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return [distinct(text_hashes) for text_hashes in np.split(hashes, offsets[1:-1])]


def sketch(texts: pa.Array, shingle_size: int, num_permutations: int) -> pa.Array:
    """Compute each text's ``n_shingles`` and MinHash ``signature``, which is empty if it has no shingles."""
    hash_sets = hash_shingles(texts, shingle_size)
    counts = np.array([len(hashes) for hashes in hash_sets], np.int64)
    # Multiplying by an odd number permutes the hashes, which is enough because they are already pseudorandom.
    multipliers = np.array(
        [[xxhash.xxh3_64_intdigest(b"", seed) | 1] for seed in range(num_permutations)],
        np.uint64,
    )
    min_hashes = np.full(
        (len(texts), num_permutations), np.iinfo(np.uint64).max, np.uint64
    )
    for row, hashes in zip(min_hashes, hash_sets):
        for start in range(0, len(hashes), SHINGLES_PER_STEP):
            np.minimum(
                row,
                (multipliers * hashes[start : start + SHINGLES_PER_STEP]).min(axis=1),
                out=row,
            )
    values = min_hashes[counts > 0] << np.uint64(COORDINATE_BITS) | np.arange(
        num_permutations, dtype=np.uint64
    )
    value_offsets = lengths_to_offsets(num_permutations * (counts > 0)).astype(np.int32)
    signatures = pa.ListArray.from_arrays(value_offsets, values.view(np.int64).ravel())
    return pa.StructArray.from_arrays([counts, signatures], ["n_shingles", "signature"])


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are compared by their words rather than by hash."""

    def __init__(self, texts: pa.Array, shingle_size: int) -> None:
        _, columns, offsets = _build_shingles(texts, shingle_size)
        shingle_bytes = to_binary_array(
            np.column_stack(columns).ravel(), shingle_size * np.arange(offsets[-1] + 1)
        )
        encoded = shingle_bytes.dictionary_encode()
        pairs = distinct(
            np.repeat(np.arange(len(texts)), np.diff(offsets)) << 32
            | encoded.indices.to_numpy()
        )
        self._shingles = pairs & (2**32 - 1)
        self._offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
        self._n_distinct = len(encoded.dictionary)

    def overlap(
        self, query_index: int, candidate_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the query's set with each candidate's. Sets must be non-empty."""
        query_shingles = self._shingles[
            self._offsets[query_index] : self._offsets[query_index + 1]
        ]
        in_query = np.zeros(self._n_distinct, bool)
        in_query[query_shingles] = True
        starts = self._offsets[candidate_indices]
        ends = self._offsets[candidate_indices + 1]
        is_shared = in_query[self._shingles[concat_ranges(starts, ends)]]
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(ends - starts)[:-1], dtype=np.int64
        )
        return (
            intersection_sizes,
            len(query_shingles) + ends - starts - intersection_sizes,
        )

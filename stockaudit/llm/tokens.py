"""Tokenize whole texts. In a column, each text's token ids are stored as one binary value of ``ID_TYPE`` integers.

Tokenizers spend most of their time on repeated words. Texts are therefore split into words with numpy,
only uncached words are sent to the tokenizer, and the ids are gathered from a per-worker cache.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import AddedToken, Tokenizer

from stockaudit.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    iter_sliced_arrays,
    byte_membership_mask,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")
# A worker clears its word cache once it exceeds this size.
MEMORY_BYTES = 64 * 1024**2
WORDS_PER_CALL = 200
# Texts are always split before a space that follows "~", so no word can contain this separator.
WORD_SEPARATOR = "~ "
PROBE_TEXT = " It's  a Test,\n\n of 12 3 \t'll e\u0301 \u0301 café x\u00a0 y \u2003 中 文 ... \n~ end. \n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, and whether texts can be encoded word by word (``by_word``).

    By default, a special token's string in a text is encoded as that token's id. With ``specials_as_text`` it is
    encoded as plain text, so that a document cannot inject an end-of-document token.
    """

    definition: str
    by_word: bool
    specials_as_text: bool = False

    @classmethod
    def load(
        cls,
        file_name: str,
        folder: str | None = None,
        by_word: bool = True,
        specials_as_text: bool = False,
    ) -> "Vocabulary":
        """Load a ``tokenizers`` file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

        ``by_word`` requires that no token spans a word and the whitespace, comma or full stop after it.
        Raises ``ValueError`` if encoding a probe text shows that the tokenizer violates this.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
            encoding="utf-8"
        )
        probe = pa.array(
            [
                PROBE_TEXT,
                *[
                    f"a {token['content']} b"
                    for token in json.loads(definition)["added_tokens"]
                ],
            ]
        )
        vocabulary, reference = (
            cls(definition, mode, specials_as_text) for mode in (by_word, False)
        )
        if by_word and CachingEncoder(vocabulary).encode(probe) != CachingEncoder(
            reference
        ).encode(probe):
            raise ValueError(
                f"{file_name} has tokens that span words; load it with by_word=False"
            )
        return vocabulary

    def size(self) -> int:
        """Return the highest token id plus one."""
        return max(Tokenizer.from_str(self.definition).get_vocab().values()) + 1


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each word."""

    def __init__(self, vocabulary: Vocabulary, end_id: int | None = None) -> None:
        self._vocabulary = vocabulary
        self._end_id = end_id
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, followed by ``end_id`` if set. Nulls are treated as empty strings."""
        ids, offsets = (
            self._by_word(texts)
            if self._vocabulary.by_word
            else self._tokenize(texts.to_pylist())
        )
        if self._end_id is not None:
            ids = np.insert(ids, offsets[1:], self._end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_binary_array(ids, offsets)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._vocabulary.specials_as_text
        if self._vocabulary.by_word:
            tokenizer.add_tokens([AddedToken(WORD_SEPARATOR, normalized=False)])
        return tokenizer

    def _tokenize(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[
                0
            ].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each word's token ids by hash, verify the hit by comparing words, and tokenize cache misses."""
        if (
            sum(
                array.nbytes
                for array in (self._words, self._ids, self._hashes, self._numbers)
            )
            > MEMORY_BYTES
        ):
            self._forget()
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, distinct_words.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )
        hash_order = np.argsort(hashes)
        positions = np.empty(len(hashes), np.int64)
        positions[hash_order] = np.searchsorted(self._hashes, hashes[hash_order])
        cache_indices = self._numbers[positions]

        is_miss = pc.not_equal(
            self._words.take(cache_indices), distinct_words
        ).to_numpy(zero_copy_only=False)
        misses = hash_order[is_miss[hash_order]]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._numbers = np.insert(
            self._numbers, positions[misses], cache_indices[misses]
        )
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        """Tokenize words in batches and cache their ids. The separator is its own token, so words never merge."""
        batches = batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
        lines = [
            WORD_SEPARATOR.encode().join([*batch, b""]).decode(errors="replace")
            for batch in batches
        ]
        ids, _ = self._tokenize(lines)
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(WORD_SEPARATOR))
        new_ids = to_binary_array(
            np.delete(ids, word_ends),
            lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1),
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, new_ids])

    def _forget(self) -> None:
        """Reset the cache to one sentinel: an empty word with the maximum hash, which keeps lookups in bounds."""
        self._words = self._ids = pa.array([b""])
        self._hashes, self._numbers = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and unambiguous word boundaries.

    A word ends at a comma or full stop after an ASCII letter, and at a space or line feed after a character that
    cannot be whitespace. All non-ASCII whitespace has one of the UTF-8 lead bytes C2, E1, E2 and E3.
    """
    punctuation, whitespace = (
        np.flatnonzero(byte_membership_mask(data, delimiters))
        for delimiters in (b",.", b" \n")
    )
    after_letter = byte_membership_mask(
        data.take(punctuation - 1, mode="clip"), ascii_letters.encode()
    )
    last, second_last, third_last = (
        data.take(whitespace - lag, mode="clip") for lag in (1, 2, 3)
    )
    after_ascii = (last > 0x20) & (last < 0x7F)
    after_multibyte = (last >= 0x80) & (
        (second_last >= 0xC3) | (third_last == 0xE0) | (third_last >= 0xE4)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[punctuation[after_letter]] = is_boundary[
        whitespace[after_ascii | after_multibyte]
    ] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def make_worker_encoder_factory(
    vocabulary: Vocabulary, end_id: int | None = None
) -> Callable[[], CachingEncoder]:
    """Return a function that gets the current Python worker's encoder, so its word cache is reused across tasks.

    The encoder is stored in a broadcast variable because a worker keeps its copy for as long as its tasks use it.
    """
    worker_cache = SparkSession.active().sparkContext.broadcast({})
    return lambda: worker_cache.value.setdefault(
        "encoder", CachingEncoder(vocabulary, end_id)
    )


def token_ids(
    text: Column | str, vocabulary: Vocabulary, end_id: int | None = None
) -> Column:
    """Tokenize a text without adding special tokens, then append ``end_id`` if given. Null is treated as empty."""
    get_encoder = make_worker_encoder_factory(vocabulary, end_id)

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(get_encoder().encode, iter_sliced_arrays(batches))

    return encode(text)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")

"""Test that word-by-word encoding matches the reference tokenizer's output for whole texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from stockaudit.llm import tokens
from stockaudit.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from stockaudit.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   \u3000aZé\u0301ß中ก😀1.,~'",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=6,
)


def encode_texts(encoder, texts):
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]


def encode_with_reference_tokenizer(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_vocabulary", "word_vocabulary"])
def test_encoding_matches_reference_for_mixed_whitespace_and_scripts(request, name):
    vocabulary = request.getfixturevalue(name)
    encoder = CachingEncoder(vocabulary, end_id=7)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(TEXTS)
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == encode_with_reference_tokenizer(
            tokenizer, texts
        )

    assert_matches_reference()


@pytest.mark.parametrize("file_name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_special_tokens_can_be_encoded_as_plain_text(file_name):
    vocabulary = Vocabulary.load(file_name, specials_as_text=True)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    actual = encode_texts(CachingEncoder(vocabulary, end_id=7), EDGE_CASE_TEXTS)
    assert actual == encode_with_reference_tokenizer(tokenizer, EDGE_CASE_TEXTS)
    assert not any(tokenizer.token_to_id("<|endoftext|>") in ids for ids in actual)


def test_cache_eviction_does_not_change_token_ids(byte_vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 1)
    encoder = CachingEncoder(byte_vocabulary, end_id=7)
    tokenizer = Tokenizer.from_str(byte_vocabulary.definition)
    for texts in (EDGE_CASE_TEXTS, [generate_text(1, 900)], EDGE_CASE_TEXTS):
        assert encode_texts(encoder, texts) == encode_with_reference_tokenizer(
            tokenizer, texts
        )


def test_tokens_spanning_word_boundaries_require_whole_text_encoding(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    with pytest.raises(ValueError, match="by_word=False"):
        Vocabulary.load("spanning.json", tmp_path)
    assert encode_texts(
        CachingEncoder(Vocabulary.load("spanning.json", tmp_path, by_word=False)),
        ["a a", None],
    ) == [[2, 0], []]

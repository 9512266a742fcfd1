"""Shared tokenizer and corpus fixtures for the training-data operator tests."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stockaudit.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from stockaudit.llm.tokens import Vocabulary
from tests.builders import write_input_files
from tests.llm.samples import DOCUMENT_TYPES, EDGE_CASE_TEXTS, table


@pytest.fixture(scope="session")
def byte_vocabulary():
    return Vocabulary.load(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_vocabulary():
    return Vocabulary.load(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory):
    """Return a copy of the smallest sample corpus, with a second file of edge-case rows in each table."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "pages", "benchmark"):
        write_input_files(
            data_dir, **{name: pq.read_table(f"{sample_dir}/{name}.parquet")}
        )
    docs = table(
        [(-i, text) for i, text in enumerate(2 * EDGE_CASE_TEXTS, 1)], **DOCUMENT_TYPES
    )
    html_values = [None, "", "é" * 49, "é" * 50]
    edge_case_pages = [(-i, None, html) for i, html in enumerate(2 * html_values, 1)]
    return write_input_files(
        data_dir,
        documents=docs.append_column(
            "n_chars", pc.utf8_length(docs["text"]).cast(pa.int64())
        ),
        pages=table(
            edge_case_pages, page_id=pa.int64(), url=pa.string(), html=pa.string()
        ),
        benchmark=table(
            [(-1, None), (-2, "?!"), (-3, "b-A-b"), (-10, "A B")],
            item_id=pa.int64(),
            text=pa.string(),
        ),
    )

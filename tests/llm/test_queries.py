"""Test the query entry points on the sample corpus against reference SQL, the tokenizer or the source pages."""

import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stockaudit import cli
from stockaudit.llm import queries
from stockaudit.llm.__main__ import COMMANDS
from tests.builders import write_input_files, values
from tests.comparison import assert_same_table, run_sql, get_reference_sql

QUERIES_WITH_SQL = [
    queries.warc_round_trip,
    queries.near_duplicate_groups,
    queries.quality_verdicts,
    queries.benchmark_overlap,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_same_table(
        query(spark, corpus_dir).toArrow(),
        run_sql(corpus_dir, get_reference_sql(query)),
    )


def encode_documents(corpus_dir, vocabulary, end_id):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for row in (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        yield row["doc_id"], np.array([*ids, end_id], "<u4")


def test_bit_packed_tokens_match_reference_tokenizer(
    spark, corpus_dir, byte_vocabulary
):
    expected, start = [], 0
    for doc_id, ids in encode_documents(corpus_dir, byte_vocabulary, 2):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(queries.bit_packed_tokens(spark, corpus_dir), "*") == sorted(
        expected, key=repr
    )


def test_packed_pieces_match_reference_tokenizer(spark, corpus_dir, word_vocabulary):
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
        )
        for doc_id, ids in encode_documents(corpus_dir, word_vocabulary, 1)
        for start in range(0, len(ids), 4096)
    ]
    pieces_df = queries.packed_pieces(spark, corpus_dir)
    assert values(
        pieces_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected, key=repr)


def test_main_texts_match_sample_page_articles(spark, corpus_dir):
    expected = []
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        page_html = page["html"] or ""
        article = (
            page_html.partition("<article>")[2].partition("</article>")[0]
            if "<article>" in page_html
            else page_html
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(queries.main_texts(spark, corpus_dir), "*") == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("query", COMMANDS)
def test_each_command_writes_empty_result_for_empty_input(
    spark, sample_dir, tmp_path, monkeypatch, query
):
    for name in ("documents", "pages", "benchmark", "conversations"):
        write_input_files(
            tmp_path,
            **{name: pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()},
        )
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert (
        cli.main(
            [query.__name__, str(tmp_path), "--output", str(tmp_path / "result")],
            COMMANDS,
        )
        == 0
    )
    assert pq.read_table(tmp_path / "result").num_rows == 0

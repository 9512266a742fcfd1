"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import write_input_files, values
from tests.llm.samples import (
    DOCUMENT_TYPES,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(0, 20)
# The token in document 6 is a fake credential.
TEXTS = {
    1: generate_text(1, 200),
    2: "too short",
    3: replace_random_words(generate_text(1, 200), 0, 2),
    4: f"{generate_text(4, 100)} {BENCHMARK_ITEM}",
    5: f"{generate_text(5, 600)} ({BENCHMARK_ITEM})",
    6: f"{generate_text(6, 100)} token = 'made-up-0123456789'",
    7: generate_text(7, 3_000),
}
EXPECTED_TEXTS = {
    1: TEXTS[1],
    5: f"{generate_text(5, 600)} ()",
    6: f"{generate_text(6, 100)} token = '[REDACTED]'",
    7: TEXTS[7],
}


@pytest.fixture
def data_dir(tmp_path):
    return write_input_files(
        tmp_path,
        benchmark=table([(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()),
    )


def test_packed_sequences_reflect_every_stage(spark, data_dir, word_vocabulary):
    write_input_files(data_dir, documents=table(TEXTS.items(), **DOCUMENT_TYPES))
    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(word_vocabulary.definition)
    assert token_ids_by_doc == {
        doc_id: tokenizer.encode(text).ids + [1]
        for doc_id, text in EXPECTED_TEXTS.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    rows = [
        *TEXTS.items(),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, generate_text(8, 80)),
        (1, TEXTS[1]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    )
    result_df = stage(spark, docs_df, data_dir)
    row_count_deltas = {
        "quality_rules": -1 - len(EDGE_CASE_TEXTS),
        "near_dedup": -3,
        "decontamination": -1,
        "best_fit_packing": 2,
    }
    assert result_df.count() == len(rows) + row_count_deltas.get(name, 0)
    if name != "best_fit_packing":
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter(
            "NOT n_chars <=> length(text) OR kept <> 'clash' OR spans <> 'clash'"
        ).isEmpty()
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []


def test_output_is_empty_when_first_stage_drops_all_documents(spark, data_dir):
    write_input_files(
        data_dir, documents=table(enumerate(EDGE_CASE_TEXTS), **DOCUMENT_TYPES)
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []

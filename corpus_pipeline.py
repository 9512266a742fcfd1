"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages but the last preserve the input schema,
including any extra columns; stages that modify the text also update ``n_chars``.
Empty input produces empty output at every stage.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from stockaudit.cli import main
from stockaudit.llm import credentials, decontamination, minhash, packing, quality
from stockaudit.llm.queries import SEQUENCE_TOKENS, document_pieces, read_table
from stockaudit.sources.scratch import scratch_tables, materialize_as_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule (including null or empty text) or come from a blocked source."""
    nested_df = docs.select(struct("*").alias("document"), "text", "source")
    return (
        quality.evaluate_quality(nested_df, "source", carry=["document"])
        .filter("kept")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Rows with no id or no words are all kept."""
    return minhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows contaminated by benchmark passages, and strip such passages from the remaining rows."""
    return _transform_texts(
        docs,
        lambda df: decontamination.decontaminate(
            df, read_table(spark, sf_dir, "benchmark")
        ),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and access identifiers in the text. No rows are dropped."""
    return _transform_texts(docs, credentials.redact_credentials)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a training sequence and its token ``ids``."""
    packed_df = packing.best_fit_pack(document_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each stage as Parquet.

    The tables are written under ``spark.checkpoint.dir``, so losing an executor does not recompute
    completed stages. Only the final table is retained after the call.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, stage in cleaning_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize_as_parquet(last_stage(spark, docs, sf_dir))


def _transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        is_unchanged = col("text").eqNullSafe(col("document.text"))
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(is_unchanged, col("document.n_chars")).otherwise(new_length)
        )
    transformed_df = transform(docs.select(struct("*").alias("document"), "text"))
    return transformed_df.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    sys.exit(main(queries=[run]))

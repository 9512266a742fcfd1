"""Query entry points. Each applies one operator, with its standard parameters, to a full table in ``data_dir``.

Most return counts and digests for comparing runs; the underlying operators return the texts, spans and
ids. :mod:`stockaudit.llm.queries_sql` has reference implementations of the queries expressible in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from stockaudit.llm import (
    chat,
    credentials,
    decontamination,
    minhash,
    packing,
    quality,
    style_tree,
    token_shards,
    warc,
)
from stockaudit.llm.tokens import Vocabulary, token_count, token_ids
from stockaudit.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from stockaudit.sources.files import UniqueFolder
from stockaudit.sources.scratch import get_shared_folder

# Tokenizer files and their end-of-document token ids.
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
SEQUENCE_TOKENS = 4_096
# Site-level rules, which take precedence over the glob blocklist.
SITE_RULES = (
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, by default under ``spark.checkpoint.dir``, and describe each record as read back."""
    output_dir = (
        archive_dir or UniqueFolder(spark, get_shared_folder(spark), "archives").path
    )
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return warc.read_archives(spark, output_dir).select(
        "page_id",
        coalesce(octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    return minhash.find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def bit_packed_tokens(
    spark: SparkSession, data_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed ids, by default under ``spark.checkpoint.dir``, and read them back."""
    output_dir = (
        shard_dir or UniqueFolder(spark, get_shared_folder(spark), "tokens").path
    )
    docs = read_table(spark, data_dir, "documents")
    token_shards.write_token_shards(
        docs, output_dir, Vocabulary.load(BYTE_TOKENIZER), BYTE_END_ID
    )
    tokens_df = token_shards.read_token_shards(spark, output_dir)
    return tokens_df.select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong credential findings by kind, and list their spans with the linked weak findings."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.find_credentials(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("findings", lambda finding: finding["strong"])), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and the failure rate of its source."""
    evaluated_df = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), "source", carry=["doc_id"]
    )
    return evaluated_df.drop("n_lines").withColumn(
        "failed_rules", array_join("failed_rules", ",")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = style_tree.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of at most ``SEQUENCE_TOKENS`` ids, each with a checksum of its ids."""
    ids = token_ids(
        col("text").cast("string"), Vocabulary.load(WORD_TOKENIZER), WORD_END_ID
    )
    chunks = packing.chunk_documents(
        docs.select("doc_id", ids.alias("ids")), SEQUENCE_TOKENS
    )
    return chunks.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's placement."""
    return packing.best_fit_pack(
        document_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return chat.format_windows(
        read_table(spark, data_dir, "conversations"), Vocabulary.load(BYTE_TOKENIZER)
    )


def formatted_and_read_back(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows and compute digests of their contents."""
    return chat.compute_conversation_digests(
        chat.format_windows(turns, Vocabulary.load(BYTE_TOKENIZER))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "glob")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )

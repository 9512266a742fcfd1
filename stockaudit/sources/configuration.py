"""The audit's two manually maintained configuration tables. Their values are trimmed; stock values never are."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockaudit.functions.rows import row_hash
from stockaudit.functions.text import trim_blanks
from stockaudit.schemas import INPUT_SCHEMAS, ORG_CATEGORY_COLUMNS, require_columns

# The rule catalog group that contains the batch audit's labels.
AUDIT_RULE_GROUP = "LOTE"


def read_allowed_categories(allowed_df: DataFrame) -> DataFrame:
    """Return each sales organisation's allowed categories, all of which are also required. Duplicates are kept."""
    require_columns(allowed_df, ORG_CATEGORY_COLUMNS, "allowed_categories")
    return allowed_df.select(
        *[trim_blanks(name).alias(name) for name in ORG_CATEGORY_COLUMNS]
    )


def read_rule_catalog(
    catalog_df: DataFrame, rule_group: str = AUDIT_RULE_GROUP
) -> DataFrame:
    """Return the codes and labels for ``rule_group``, which is matched without trimming. Duplicates are kept."""
    require_columns(catalog_df, INPUT_SCHEMAS["rule_catalog"].names, "rule_catalog")
    rules_df = catalog_df.filter(col("rule_group") == rule_group)
    return rules_df.select(
        *[trim_blanks(name).alias(name) for name in ("rule_code", "rule_label")]
    )


def compute_fingerprint(*dfs: DataFrame) -> str:
    """Return a checksum of the DataFrames' contents that is independent of row order."""
    hash_dfs = [
        df.select(row_hash(df.columns, seed).alias("hash"))
        for seed, df in enumerate(dfs)
    ]
    return str(
        reduce(DataFrame.union, hash_dfs)
        .agg(F.sum(col("hash").cast("decimal(20,0)")))
        .first()[0]
    )

"""Read and parse stock export files: one stock row per line, with 26 unquoted, pipe-delimited fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, size, split, when

from stockaudit.schemas import ATTRIBUTES, BUCKETS, STOCK_TYPES

# File format: the delimiter regex, the null marker and the quantity field regex.
SEPARATOR = r"\|"
NULL_FIELD = r"\N"
QUANTITY_FIELD = r"(?:\\N|-?[0-9]{1,10}(?:\.[0-9]{1,3})?)"

VALID_LINE_PATTERN = (
    r"\A"
    + SEPARATOR.join(["[^|]*+"] * len(ATTRIBUTES) + [QUANTITY_FIELD] * len(BUCKETS))
    + r"\z"
)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as one row per line, with a unique ``line_id`` and the source ``file_name``."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        col("value").alias("raw_line"),
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the typed stock columns, which are all null for a rejected line.

    The reject reason is ``empty``, ``field_count`` or ``quantity``. Spark's CSV reader is not used because
    it would convert ``''`` to null and accept exponents and padding in quantities.
    """
    line = col("raw_line")
    fields = split(line, SEPARATOR)
    reject_reason = (
        when(line.isNull() | (line == ""), "empty")
        .when(line.rlike(VALID_LINE_PATTERN), None)
        .when(size(fields) != len(STOCK_TYPES), "field_count")
        .otherwise("quantity")
    )
    validated_df = lines_df.withColumn("reject_reason", reject_reason)
    split_df = validated_df.withColumn(
        "_fields", when(col("reject_reason").isNull(), fields)
    )
    cast_exprs = [
        f"CAST(nullif(_fields[{index}], r'{NULL_FIELD}') AS {data_type.simpleString()}) AS {name}"
        for index, (name, data_type) in enumerate(STOCK_TYPES.items())
    ]
    return split_df.selectExpr("*", *cast_exprs).drop("_fields")

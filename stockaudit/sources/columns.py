"""Per-file schema validation: reject a table if any of its Parquet files is missing a declared column.

Spark would fill the missing column with nulls, so rows would pass the audit without their values
being checked. To detect this, each column is given a sentinel default that never occurs in real
data. Spark returns the default only for files that are missing the column.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit, raise_error, when
from pyspark.sql.types import DecimalType, StructField, StructType

from stockaudit.functions.rows import matched_condition_names, quoted
from stockaudit.schemas import (
    DATE,
    LONG,
    TEXT,
    TIMESTAMP,
    MissingColumnsError,
    require_columns,
)

DEFAULT_VALUE_METADATA_KEY = "EXISTS_DEFAULT"
# SQL literals that mark a missing column. Decimals instead use a value that overflows their declared type.
MISSING_COLUMN_SENTINELS = {
    TEXT: "'\U0010ffff missing column \U0010ffff'",
    LONG: "-9223372036854775783L",
    DATE: "DATE '+987654-03-21'",
    TIMESTAMP: "TIMESTAMP '+198765-04-03 02:01:00.123Z'",
}


def validate_file_columns(
    spark: SparkSession, path: str, schema: StructType, table_name: str
) -> None:
    """Raise :class:`MissingColumnsError` if any file at ``path`` lacks a column that is not a partition column.

    The check runs on the executors. For files that have every column, Parquet statistics rule out the
    sentinels, so little more than the footer is read.
    """
    inferred_df = spark.read.parquet(path)
    require_columns(inferred_df, schema.names, table_name)
    files = inferred_df._jdf.inputFiles()
    if len(files) > 1:
        file_schema = with_sentinel_defaults(
            StructType([field for field in schema if f"/{field.name}=" not in files[0]])
        )
        df = (
            spark.read.schema(file_schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
        conditions = _missing_column_conditions(file_schema)
        invalid_df = df.filter(reduce(operator.or_, conditions.values()))
        if error_message := invalid_df.agg(
            F.min(
                _missing_columns_message(
                    table_name, matched_condition_names(conditions)
                )
            )
        ).first()[0]:
            raise MissingColumnsError(error_message)


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a read schema in which each column defaults to a sentinel when it is missing from a file."""
    fields = []
    for field in schema:
        data_type = field.dataType
        if isinstance(data_type, DecimalType):
            sentinel = f"{10 ** (data_type.precision - data_type.scale)}.{'0' * data_type.scale}"
            data_type = DecimalType(data_type.precision + 1, data_type.scale)
        else:
            sentinel = MISSING_COLUMN_SENTINELS[data_type]
        fields.append(
            StructField(
                field.name, data_type, metadata={DEFAULT_VALUE_METADATA_KEY: sentinel}
            )
        )
    return StructType(fields)


def fail_on_missing_columns(
    df: DataFrame, schema: StructType, table_name: str
) -> DataFrame:
    """Cast a stream read using :func:`with_sentinel_defaults` to ``schema``, failing if a file is missing a column."""
    # Use one filter per column: Spark would infer exponentially many constraints from a single combined predicate.
    for column, is_missing in _missing_column_conditions(
        with_sentinel_defaults(schema)
    ).items():
        df = df.filter(
            when(
                is_missing,
                raise_error(_missing_columns_message(table_name, lit(column))),
            ).otherwise(True)
        )
    return df.select(
        *[
            col(field.name).cast(field.dataType).alias(field.name, metadata={})
            for field in schema
        ]
    )


def _missing_column_conditions(sentinel_schema: StructType) -> dict[str, Column]:
    return {
        field.name: expr(
            f"{quoted(field.name)} = {field.metadata[DEFAULT_VALUE_METADATA_KEY]}"
        )
        for field in sentinel_schema
    }


def _missing_columns_message(table_name: str, missing_columns: Column) -> Column:
    return format_string(
        f"{table_name} lacks required columns: %s in %s",
        missing_columns,
        col("_metadata.file_path"),
    )

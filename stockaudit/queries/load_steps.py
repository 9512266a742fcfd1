"""Individual steps of a guarded (all-or-nothing) load, each run against a table in a new store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, substring_index, when

from stockaudit.functions import text
from stockaudit.functions.widths import overflowing_column_names
from stockaudit.jobs import guard, tables
from stockaudit.jobs.orders import EXTRACT, init_extract_store
from stockaudit.operators import shaping
from stockaudit.plans.orders import is_new_order
from stockaudit.schemas import ORDER_COLUMNS
from stockaudit.sources.inputs import InputTables
from stockaudit.sources.store import Store


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the target table with its declared column widths as a copy of the order extract, and read it back."""
    return tables.read_table(init_extract_store(InputTables(spark, data_dir)), EXTRACT)


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``order_id`` and ``net_value`` from the target table."""
    return tables.read_table(
        init_extract_store(InputTables(spark, data_dir)),
        EXTRACT,
        ["order_id", "net_value"],
    )


def truncate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the target table and return the before and after row counts per sales organisation."""
    store = init_extract_store(InputTables(spark, data_dir))
    before_df = store.read(EXTRACT).select("sales_org", lit(True).alias("is_before"))
    tables.truncate_table(store, EXTRACT)
    after_df = store.read(EXTRACT).select("sales_org", lit(False).alias("is_before"))
    count_exprs = [
        count_if("is_before").alias("rows_before"),
        count_if(~col("is_before")).alias("rows_after"),
    ]
    return before_df.unionByName(after_df).groupBy("sales_org").agg(*count_exprs)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the order headers that fit the schema to an empty target table, bypassing the guard, and read it back."""
    store = Store(spark)
    headers_df = InputTables(spark, data_dir).headers
    tables.append_rows(
        store,
        EXTRACT,
        headers_df.filter(overflowing_column_names(EXTRACT.schema) == ""),
    )
    return tables.read_table(store, EXTRACT)


def take_rows(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` order headers, ordered by all four columns with nulls first."""
    return shaping.limit_rows(
        InputTables(spark, data_dir).headers, limit, ORDER_COLUMNS
    )


def guarded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a guarded load of all order headers and return the status row."""
    return guard.guarded_load(
        Store(spark), EXTRACT, lambda: InputTables(spark, data_dir).headers
    ).to_frame(spark)


def guarded_load_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all new orders atomically, rolling back on any overflow, and return the outcome and target row count."""
    inputs = InputTables(spark, data_dir)
    store = init_extract_store(inputs)
    status = guard.guarded_load(
        store, EXTRACT, inputs.changes.filter(is_new_order()).select(*ORDER_COLUMNS)
    )
    row_count_df = store.read(EXTRACT).agg(count("*").alias("target_rows"))
    error_code = when(
        col("outcome") == "failed", substring_index("out_message", ":", 1)
    )
    status_df = status.stamp(row_count_df, "outcome", "rows_affected", "out_message")
    return status_df.withColumn("error_code", error_code).drop("out_message")


def format_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status message that loading each sales organisation's order headers would produce."""
    message = text.format_count(count("*"), guard.SUCCESS_SUFFIX)
    return (
        InputTables(spark, data_dir)
        .headers.groupBy("sales_org")
        .agg(message.alias("out_message"))
    )

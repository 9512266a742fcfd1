"""Edge-case tests for column expressions."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit

from stockaudit.functions import dates, text
from stockaudit.functions.rows import row_hash
from stockaudit.functions.widths import overflowing_column_names
from stockaudit.schemas import ORDER_TARGET_SCHEMA
from tests.builders import make_dataframe, order

ONE_ARGUMENT_CASES = {
    text.trim_blanks: {" a b ": "a b", "\ta\u00a0": "\ta\u00a0", " ": "", None: None},
    text.fixed_suffix: {"L1A1": "A1", "A": "A", "": "", "a😀é": "😀é", None: None},
    text.category_suffix: {"A01": "A1", "Z": "ZZ", "": "", "😀0é": "😀é", None: None},
    text.is_numeric: {
        "007": True,
        "": False,
        "-1": False,
        "1e3": False,
        "１": False,
        "1\n": False,
        None: None,
    },
    text.has_space: {
        "a b": True,
        " ": True,
        "a\tb": False,
        "a\u00a0b": False,
        None: None,
    },
    text.is_padded: {
        " a": True,
        "a ": True,
        "a b": False,
        "\ta": False,
        "": False,
        None: None,
    },
    text.text_shape: {"Lx 09": "Aa_99", "_?😀\n": "????", "": "", None: None},
    dates.compact_date: {
        "20240229": date(2024, 2, 29),
        "19000101": date(1900, 1, 1),
        **dict.fromkeys(
            [
                "20230229",
                "18991231",
                "00000000",
                "20241301",
                "2024011",
                "20240101\n",
                "2024",
                "",
                None,
            ]
        ),
    },
}


@pytest.mark.parametrize(
    "function", ONE_ARGUMENT_CASES, ids=lambda function: function.__name__
)
def test_single_argument_string_functions(spark, function):
    cases = ONE_ARGUMENT_CASES[function]
    df = spark.range(1).select(explode(lit(list(cases))).alias("value"))
    assert dict(df.select("value", function("value")).collect()) == cases


def test_multi_argument_string_functions_propagate_nulls(spark):
    null = lit(None).cast("string")
    df = spark.range(1).select(
        text.composite_key(lit("a"), lit(""), lit("b")),
        text.composite_key(lit("a"), null),
        *[
            text.suffix_mismatch(lit("RED032"), suffix)
            for suffix in (lit("032"), lit(""), lit("_32"), null)
        ],
        text.format_count(lit(10**12), " Rows affected"),
    )
    assert tuple(df.first()) == (
        "ab",
        None,
        False,
        False,
        True,
        None,
        "1000000000000 Rows affected",
    )


@pytest.mark.parametrize(
    "moment",
    [datetime(2026, 1, 31, 23, 59, 59, 999999), datetime(1969, 12, 31, 23, 59, 59, 1)],
)
def test_day_and_month_truncation_uses_utc(spark, moment):
    timestamp = lit(moment.replace(tzinfo=timezone.utc))
    row = (
        spark.range(1)
        .select(dates.utc_day(timestamp), dates.utc_month(timestamp))
        .first()
    )
    assert tuple(row) == (moment.date(), moment.date().replace(day=1))


def test_row_hash_depends_on_seed_and_null_position(spark):
    df = spark.sql("SELECT 'x' AS a, CAST(NULL AS STRING) AS b")
    assert (
        len(
            set(
                df.select(
                    row_hash("ab"), row_hash("ba"), row_hash("ab", seed=-1)
                ).first()
            )
        )
        == 3
    )


def test_overflowing_column_names_lists_all_columns_exceeding_target_width(spark):
    orders = [
        order("😀" * 10, Decimal("-99999999999.99")),
        order(None, None, created_on=None, sales_org=None),
        order("0123456789 "),
        order(net_value=-(10**11), created_on="2024-01-01", sales_org="1000 "),
    ]
    overflow_df = make_dataframe(spark, "order_headers", orders).select(
        overflowing_column_names(ORDER_TARGET_SCHEMA)
    )
    assert [row[0] for row in overflow_df.collect()] == [
        "",
        "",
        "order_id",
        "created_on,sales_org,net_value",
    ]

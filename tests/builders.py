"""Builders for small test inputs. All values are synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stockaudit.schemas import BUCKETS, INPUT_SCHEMAS

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=timezone.utc)

VALID_ATTRIBUTES = {
    "material_id": "M1",
    "material_type": "MADE",
    "sales_org": "1000",
    "plant": "P1",
    "batch_id": "L1A1",
    "deletion_flag": "",
    "grid_value": "RED032",
    "stock_category": "A01",
    "created_on": "20180101",
    "created_by": "U1",
    "changed_by": "U1",
    "storage_location": "W1",
    "valuation_type": "032",
}


def _to_decimal(value):
    return None if value is None else Decimal(str(value))


def make_stock_row(**overrides):
    """Build a stock row from defaults that pass every rule, applying the given overrides."""
    quantities = {name: _to_decimal(overrides.get(name, 0)) for name in BUCKETS}
    return {**VALID_ATTRIBUTES, **overrides, **quantities}


def make_posting(posting_id, day=0, **overrides):
    """Build a posting that was posted and received ``day`` days after the start of 2026."""
    timestamp = BASE_TIMESTAMP + timedelta(days=day)
    return {
        "posting_id": posting_id,
        "posted_at": timestamp,
        "received_at": timestamp,
        **make_stock_row(**overrides),
    }


def order(order_id="0000000001", net_value=1, **overrides):
    """Build an order from defaults that are valid for the extract, applying the given overrides."""
    defaults = {
        "order_id": order_id,
        "created_on": "20240101",
        "sales_org": "1000",
        "net_value": _to_decimal(net_value),
    }
    return defaults | overrides


def change(change_id, kind="I", day=0, week=0, **overrides):
    """Build an order change made on ``day`` (``None`` if unknown) and delivered in ``week``."""
    return {
        "change_id": change_id,
        "delivered_on": date(2026, 1, 8) + timedelta(weeks=week),
        "changed_at": None if day is None else BASE_TIMESTAMP + timedelta(days=day),
        "change_kind": kind,
        **order(**overrides),
    }


def make_allow_list(*entries):
    """Build allow-list rows from (sales organisation, stock category) pairs."""
    return [{"sales_org": org, "stock_category": category} for org, category in entries]


def catalog(*entries):
    """Build catalog rows for the audit's rule group from (code, label) pairs."""
    return [
        {"rule_group": "LOTE", "rule_code": code, "rule_label": label}
        for code, label in entries
    ]


SINGLE_CATEGORY_ALLOW_LIST = make_allow_list(("1000", "A01"))
DEFAULT_CATALOG = catalog(*[(code, f"rule {code}") for code in "12345678"])


def make_arrow_table(table_name, rows):
    """Build an Arrow table from rows, using the named input table's schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_dataframe(spark, table_name, rows):
    """Build a DataFrame from rows, using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_input_files(data_dir, **tables):
    """Append one Parquet file to each named input table and return the data directory."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)


def values(df, *columns):
    """Collect the given columns of a DataFrame as a list of tuples, sorted by ``repr``."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)

"""Column groups and declared schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

# A batch row is the result of grouping by these attributes and summing each quantity bucket.
ATTRIBUTES = (
    "material_id",
    "material_type",
    "sales_org",
    "plant",
    "batch_id",
    "deletion_flag",
    "grid_value",
    "stock_category",
    "created_on",
    "created_by",
    "changed_by",
    "storage_location",
    "valuation_type",
)
BUCKETS = tuple(f"qty_{number:02d}" for number in range(1, 14))

# The two filter columns that define an audit's scope.
SCOPE_COLUMNS = ("material_type", "sales_org")
# A slot should have exactly one usable batch.
SLOT_COLUMNS = ("material_id", "grid_value", "stock_category")
SLOT_AND_ID_COLUMNS = (*SLOT_COLUMNS, "batch_id")
# A variant should have a batch in every category on its sales organisation's allow-list.
VARIANT_COLUMNS = ("material_id", "sales_org", "grid_value")
# A listing is a variant in one plant under one material type; missing categories are reported per listing.
LISTING_COLUMNS = ("material_id", "material_type", "sales_org", "plant", "grid_value")
# The columns of an allow-list entry.
ORG_CATEGORY_COLUMNS = ("sales_org", "stock_category")
ORDER_COLUMNS = ("order_id", "created_on", "sales_org", "net_value")

TEXT = StringType()
BOOLEAN = BooleanType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
QUANTITY = DecimalType(13, 3)
QUANTITY_SUM = DecimalType(23, 3)
SOURCE_AMOUNT = DecimalType(15, 2)
TARGET_AMOUNT = DecimalType(13, 2)

ATTRIBUTE_TYPES = dict.fromkeys(ATTRIBUTES, TEXT)
STOCK_TYPES = {**ATTRIBUTE_TYPES, **dict.fromkeys(BUCKETS, QUANTITY)}
BATCH_ROW_TYPES = {**ATTRIBUTE_TYPES, **dict.fromkeys(BUCKETS, QUANTITY_SUM)}
ORDER_TYPES = {
    "order_id": TEXT,
    "created_on": TEXT,
    "sales_org": TEXT,
    "net_value": SOURCE_AMOUNT,
}
CHANGE_TYPES = {
    "change_id": LONG,
    "delivered_on": DATE,
    "changed_at": TIMESTAMP,
    "change_kind": TEXT,
    **ORDER_TYPES,
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


INPUT_SCHEMAS = {
    "batch_stock": build_schema(**STOCK_TYPES),
    "allowed_categories": build_schema(sales_org=TEXT, stock_category=TEXT),
    "rule_catalog": build_schema(rule_group=TEXT, rule_code=TEXT, rule_label=TEXT),
    "stock_postings": build_schema(
        posting_id=LONG,
        posted_at=TIMESTAMP,
        received_at=TIMESTAMP,
        **STOCK_TYPES,
        source_batch_id=TEXT,
    ),
    "stock_export_lines": build_schema(line_id=LONG, file_name=TEXT, raw_line=TEXT),
    "order_headers": build_schema(**ORDER_TYPES),
    "order_extract": build_schema(
        order_id=TEXT, created_on=TEXT, sales_org=TEXT, net_value=TARGET_AMOUNT
    ),
    "order_changes": build_schema(**CHANGE_TYPES),
}

REPORT_SCHEMA = build_schema(**ATTRIBUTE_TYPES, rule_label=TEXT, finding_count=LONG)

# The declared column widths of the order extract. Rows are validated against them on load.
ORDER_TARGET_SCHEMA = build_schema(
    order_id=VarcharType(10),
    created_on=VarcharType(8),
    sales_org=VarcharType(4),
    net_value=TARGET_AMOUNT,
)


def replace_varchar_with_string(schema: StructType) -> StructType:
    """Replace ``VARCHAR(n)`` types, which DataFrames do not support, with ``StringType``."""
    return build_schema(
        **{
            field.name: (
                TEXT if isinstance(field.dataType, VarcharType) else field.dataType
            )
            for field in schema
        }
    )


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`MissingColumnsError` if ``df`` is missing any of ``columns``."""
    actual_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema``."""
    require_columns(df, schema.names, table_name)
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_types = {
        field.name: field.dataType for field in replace_varchar_with_string(schema)
    }
    if list(actual_types.items()) == list(expected_types.items()):
        return df
    return df.select(
        *[
            column if actual_types[column] == data_type else col(column).cast(data_type)
            for column, data_type in expected_types.items()
        ]
    )

"""Overflow checks against the column widths declared in a table schema."""

from pyspark.sql import Column
from pyspark.sql.functions import col, length
from pyspark.sql.types import DecimalType, StructType, VarcharType

from stockaudit.functions.rows import matched_condition_names


def width_overflow_conditions(schema: StructType) -> dict[str, Column]:
    """Return an overflow condition for each ``VARCHAR`` and ``DECIMAL`` column. Nulls never overflow.

    Trailing spaces count towards the length, whereas Spark's own check on insert would trim them.
    """
    conditions = {}
    for field in schema:
        data_type = field.dataType
        if isinstance(data_type, VarcharType):
            conditions[field.name] = length(field.name) > data_type.length
        elif isinstance(data_type, DecimalType):
            value = col(field.name)
            conditions[field.name] = (
                value.isNotNull() & value.try_cast(data_type).isNull()
            )
    return conditions


def overflowing_column_names(schema: StructType) -> Column:
    """Return the comma-separated names of the columns that overflow, or ``''`` if there are none."""
    return matched_condition_names(width_overflow_conditions(schema))

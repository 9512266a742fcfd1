"""Column expressions over arrays within a single row. None is quadratic in the text length."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

UTF32_BOM = b"\x00\x00\xfe\xff"


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with ``''``."""
    return coalesce(col(column).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be evaluated per element."""
    return transform(F.array(value), lambda x: body(x))[0]


def expand_struct(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    return unpack_row(
        df.select(struct("*").alias("row"), fields.alias("fields")), col("fields")
    )


def unpack_row(df: DataFrame, fields: Column) -> DataFrame:
    """Flatten the struct column ``row`` and append ``fields``, replacing any columns with the same names.

    Operators nest their input in ``row`` so that input columns cannot collide with intermediate columns.
    """
    nested_df = df.select("row", fields.alias("fields"))
    input_cols, new_cols = (field.dataType.names for field in nested_df.schema)
    return nested_df.select(
        *[
            col("row")[name].alias(name)
            for name in input_cols
            if name.lower() not in new_cols
        ],
        "fields.*"
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with the associative function ``combine``, in log2(n) passes over the array."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        max_exponent = length(F.bin(size(array))) - 1
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of code points ``[start, end)`` with ``replacement``.

    Overlapping or adjacent spans are merged first. With no spans, the text is returned unchanged, even if null.
    """

    # UTF-32 allows random access by code point. In UTF-8, each substring would scan the text from the start.
    def extract_gap(utf32_text: Column, gap: Column) -> Column:
        gap_bytes = substring(
            utf32_text, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return decode(concat(lit(UTF32_BOM), gap_bytes), "UTF-32")

    def find_gaps(sorted_spans: Column) -> Column:
        starts = concat(F.array(lit(0)), prefix_scan(sorted_spans["end"], greatest))
        ends = concat(sorted_spans["start"], F.array(length(text)))
        all_gaps = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        return F.filter(
            all_gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == size(sorted_spans)),
        )

    bounds = transform(
        spans,
        lambda span: struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    gaps = let(sort_array(bounds), find_gaps)
    segments = let(
        encode(text, "UTF-32"),
        lambda utf32_text: transform(gaps, lambda gap: extract_gap(utf32_text, gap)),
    )
    return when(size(spans) > 0, array_join(segments, replacement)).otherwise(text)

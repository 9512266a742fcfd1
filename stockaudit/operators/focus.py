"""Bloom filter that prunes a large table to the rows relevant to a smaller batch, before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod

from stockaudit import settings

# Memory footprint of a row in a broadcast table, excluding its string contents.
BYTES_PER_ROW = 32
BYTES_PER_VALUE = 8
BITS_PER_WORD = 64
# Each bitmap word is broadcast as one row holding its index and its bits.
BYTES_PER_WORD = BYTES_PER_ROW + 2 * BYTES_PER_VALUE


class KeyBloomFilter:
    """Bloom filter over the keys of a materialized DataFrame, such as one micro-batch of postings.

    Pass ``None`` to match every row. Each key sets one bit in a fixed-size bitmap, which is broadcast. Its
    size is therefore bounded regardless of the keys, and by default it supports tens of millions of them.
    There are no false negatives, but false positives are possible, and every row passes once the source
    has more rows than the bitmap has bits. Results must therefore not depend on which rows are pruned.
    Rows with equal keys always get the same result.
    """

    def __init__(self, source_df: DataFrame | None) -> None:
        self._rows = None
        if source_df is not None:
            self._bits = (
                settings.BROADCAST_BYTES.value(source_df.sparkSession)
                // BYTES_PER_WORD
                * BITS_PER_WORD
            )
            if source_df.count() < self._bits:
                self._rows = source_df

    def narrow(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Keep the rows whose key may be in the filter."""
        return df if self._rows is None else self._join(df, key_hash, "left_semi")

    def mark(self, df: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key may be in the filter."""
        if self._rows is None:
            return df.withColumn(output_col, lit(True))
        return (
            self._join(df, key_hash, "left")
            .withColumn(output_col, col("_word").isNotNull())
            .drop("_word", "_bits")
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows whose key may be in the filter and all remaining rows."""
        flagged_df = self.mark(df, key_hash, "_related")
        return flagged_df.filter("_related").drop("_related"), flagged_df.filter(
            "NOT _related"
        ).drop("_related")

    def _join(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        bit_position = pmod(key_hash, lit(self._bits)).alias("_position")
        word_index = f"_position DIV {BITS_PER_WORD}"
        bit_mask = f"shiftleft(1L, int(_position % {BITS_PER_WORD}))"
        bitmap_df = (
            self._rows.select(bit_position)
            .groupBy(expr(f"{word_index} AS _word"))
            .agg(expr(f"bit_or({bit_mask}) AS _bits"))
        )
        is_bit_set = expr(f"_word = {word_index} AND (_bits & {bit_mask}) <> 0")
        return (
            df.select("*", bit_position)
            .join(broadcast(bitmap_df), is_bit_set, how)
            .drop("_position")
        )

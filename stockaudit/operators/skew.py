"""Skew-resistant joins for data in which one key holds a large share of the rows.

Plain aggregations need no skew handling, because Spark partially aggregates within each task before the
shuffle. Joins, windows and aggregations that shuffle first do: they send all rows of a key to one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegralType, NumericType, StringType

from stockaudit import settings
from stockaudit.functions.rows import SORT_PREFIX, quoted, sort_prefix
from stockaudit.operators.focus import BYTES_PER_ROW, BYTES_PER_VALUE, KeyBloomFilter
from stockaudit.sources.scratch import materialize

FIXED_WIDTH_TYPES = (BooleanType, NumericType)
IDENTIFYING_TYPES = (IntegralType, StringType)
# Hot keys are detected from a sample that holds about this many rows for a key at the hot-key threshold.
SAMPLED_ROWS_PER_SALT = 50
# At most this many keys are salted. Any other key holds less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS_PER_KEY = 100_000
# A chunk of up to this many times the target row count still uses less memory than a whole input partition.
MAX_CHUNK_SIZE_FACTOR = 8


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast. This scans it, so it should be materialized."""
    fixed_bytes = BYTES_PER_ROW + BYTES_PER_VALUE * len(table.columns)
    variable_width_cols = [
        quoted(field.name)
        for field in table.schema
        if not isinstance(field.dataType, FIXED_WIDTH_TYPES)
    ]
    row_bytes_sql = " + ".join(
        [
            str(fixed_bytes),
            *[f"nvl(octet_length(string({name})), 0)" for name in variable_width_cols],
        ]
    )
    (total_bytes,) = table.selectExpr(f"nvl(sum({row_bytes_sql}), 0)").first()
    return total_bytes <= settings.BROADCAST_BYTES.value(table.sparkSession)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to a materialized lookup table that has one or a few rows per key.

    A small table is broadcast, so ``rows`` is not shuffled at all. With a larger one, the hot keys
    of ``rows`` are salted. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. For inner and
    semi joins, a Bloom filter drops most unmatched rows before the shuffle.
    """
    left, right = _with_join_key(rows, table, keys)
    if fits_broadcast(table):
        return left.join(broadcast(right), "_key", how).drop("_key")
    if how in ("inner", "left_semi"):
        left = KeyBloomFilter(right).narrow(left, xxhash64("_key"))
    return _salted_join(left, right, how).drop("_key")


def lookup_and_group(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame, list[str]], DataFrame],
    needed_alone: Column | None = None,
) -> DataFrame:
    """Run a left :func:`lookup` on a table with one row per key, then aggregate, shuffling each row only once.

    ``aggregate_fn`` must not merge different keys, and must also group by the columns passed to it. The
    shuffle join has already partitioned the rows by those columns, so the aggregation needs no extra shuffle.
    The few hot keys are handled separately: their lookup rows are broadcast, and their input rows are
    partially aggregated before the shuffle. If ``aggregate_fn`` only needs the unmatched rows that satisfy a
    condition, pass it as ``needed_alone`` to prune most other unmatched rows before the shuffle.
    """
    left, right = _with_join_key(rows, table, keys)
    if fits_broadcast(table):
        return aggregate_fn(left.join(broadcast(right), "_key", "left"), [])

    hot_keys_df = broadcast(materialize(_estimate_hot_keys(left).select("_key")))
    if needed_alone is not None:
        flagged_df = KeyBloomFilter(right).mark(left, xxhash64("_key"), "_related")
        left = flagged_df.filter(col("_related") | needed_alone).drop("_related")
    partition_cols = [SORT_PREFIX, "_key"]
    cold_df, lookup_df = (
        side.select(sort_prefix(["_key"]), "*")
        for side in (left.join(hot_keys_df, "_key", "anti"), right)
    )
    aggregated_df = aggregate_fn(
        cold_df.join(lookup_df, partition_cols, "left"), partition_cols
    ).drop(*partition_cols)
    if hot_keys_df.isEmpty():
        return aggregated_df
    hot_df, hot_lookup_df = (
        side.join(hot_keys_df, "_key", "semi") for side in (left, right)
    )
    return aggregated_df.unionByName(
        aggregate_fn(hot_df.join(broadcast(hot_lookup_df), "_key", "left"), [])
    )


def join_group_aggregates(
    rows: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-group aggregates back to each row, as a skew-resistant alternative to a window aggregate."""
    return lookup(rows, materialize(aggregates_df), keys, how)


def group_in_chunks(
    rows: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation that barely reduces the row count, with bounded task size regardless of the input.

    Spark's partial aggregation would hold the groups of a whole input partition in memory for little gain.
    Instead, the raw rows are shuffled by ``keys``, and ``aggregate_fn`` must group by at least those columns.
    Only hot keys are still partially aggregated before the shuffle. ``rows`` is counted and sampled, so it
    should be cheap to read.
    """
    spark = rows.sparkSession
    num_partitions = rows.count() // settings.TASK_ROWS.value(spark)
    if num_partitions < 2:
        return aggregate_fn(rows)

    # Up to this many partitions, map tasks stream rows to shuffle files. Above it, they buffer and sort their input.
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    if num_partitions <= bypass_threshold * MAX_CHUNK_SIZE_FACTOR:
        num_partitions = min(num_partitions, bypass_threshold)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    keyed_df = rows.withColumn("_key", xxhash64(*keys))
    hot_keys_df = broadcast(materialize(_estimate_hot_keys(keyed_df).select("_key")))
    if hot_keys_df.isEmpty():
        return aggregate_fn(rows.repartition(num_partitions, *keys))
    cold_df, hot_df = (
        keyed_df.join(hot_keys_df, "_key", how).drop("_key") for how in ("anti", "semi")
    )
    return aggregate_fn(cold_df.repartition(num_partitions, *keys)).unionByName(
        aggregate_fn(hot_df)
    )


def _with_join_key(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Pack the join keys of both sides into a ``_key`` struct, which makes the join null-safe."""
    join_key = struct(*keys).alias("_key")
    return rows.select("*", join_key), table.select(
        join_key, *[name for name in table.columns if name not in keys]
    )


def _salted_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``_key``, salting each hot key of ``left`` and replicating its matching rows in ``right``.

    The salt combines a hash of the row's string and integer columns, which spreads input clustered by key,
    with its partition id, which spreads exact duplicates. Unlike a random salt or a row number, it does not
    change when a failed task is retried.
    """
    hot_keys_df = broadcast(materialize(_estimate_hot_keys(left)))
    num_salts = coalesce("_salts", lit(1))
    hash_cols = [
        quoted(field.name)
        for field in left.schema
        if isinstance(field.dataType, IDENTIFYING_TYPES)
    ]
    salt_hash = when(
        num_salts > 1, F.hash(lit(0), *hash_cols).cast("long") + spark_partition_id()
    ).otherwise(0)
    salted_df = left.join(hot_keys_df, "_key", "left").withColumn(
        "_salt", pmod(salt_hash, num_salts).cast("int")
    )
    replicated_df = right.join(hot_keys_df, "_key", "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_df, replicated_df = (
        side.select(sort_prefix(["_key"]), "*").drop("_salts")
        for side in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [SORT_PREFIX, "_key", "_salt"], how).drop(
        SORT_PREFIX, "_salt"
    )


def _estimate_hot_keys(rows: DataFrame) -> DataFrame:
    """Estimate which keys have too many rows for one task, and how many ``_salts`` each needs.

    The estimate only affects load balancing. A hot key that it misses is still joined correctly.
    """
    rows_per_salt = settings.HOT_KEY_ROWS.value(rows.sparkSession)
    sample_fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_salt)
    num_salts = least(
        ceil(count("*") / (sample_fraction * rows_per_salt)), lit(MAX_SALTS_PER_KEY)
    ).cast("int")
    salt_counts_df = (
        rows.select("_key")
        .sample(sample_fraction, seed=0)
        .groupBy("_key")
        .agg(num_salts.alias("_salts"))
    )
    return (
        salt_counts_df.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )

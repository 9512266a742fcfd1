"""Exactly-once processing of postings and changes, including duplicate and late-arriving rows.

A job records the rows it consumes in a journal table, in the same atomic update as its output.
Restarts, replays and late duplicates are therefore handled alike, and no row is applied twice.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.sources.scratch import materialize
from stockaudit.sources.store import Table, Update


def filter_new_rows(
    update: Update, journals: Sequence[Table], df: DataFrame, id_column: str
) -> DataFrame:
    """Return the distinct rows whose id is not in any journal. Rows sharing an id must be exact duplicates.

    Only the id column of each journal is read. Ids mostly increase over time, so a range filter lets Parquet
    skip nearly all old files. For small batches, a Bloom filter prunes the remaining ids before the shuffle.
    """
    journal_id_dfs = [
        update.read(journal).select(id_column)
        for journal in journals
        if update.has_files(journal)
    ]
    if not journal_id_dfs:
        return df.distinct()
    df = materialize(df.distinct())
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    ids_in_range = reduce(DataFrame.union, journal_id_dfs).filter(
        col(id_column).between(min_id, max_id)
    )
    return df.join(
        KeyBloomFilter(df).narrow(ids_in_range, col(id_column)), id_column, "left_anti"
    )


def record_new_rows(
    update: Update, journal: Table, df: DataFrame, id_column: str
) -> DataFrame:
    """Append the result of :func:`filter_new_rows` to the journal and return the rows as stored."""
    return update.append(
        journal,
        filter_new_rows(update, [journal], df.select(*journal.schema.names), id_column),
    )

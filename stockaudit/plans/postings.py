"""Stock postings: signed changes to the buckets of a batch row, which may be delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from stockaudit.operators.aggregates import distinct_combinations
from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.sources.scratch import materialize


def deduplicate_postings(postings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per posting, with ``posting_id`` and the given columns.

    Rows with the same id are exact duplicates, so a distinct is enough and avoids the sort that
    ``dropDuplicates`` on the id would need. Duplicate ids are identified first, so that unique
    postings skip the full-row shuffle, apart from Bloom filter false positives.
    """
    duplicate_ids = materialize(
        postings.groupBy("posting_id").count().filter("count > 1").select("posting_id")
    )
    possible_duplicates, unique_postings = KeyBloomFilter(duplicate_ids).split(
        postings.select("posting_id", *columns), xxhash64("posting_id")
    )
    return unique_postings.unionByName(
        distinct_combinations(possible_duplicates, possible_duplicates.columns)
    )

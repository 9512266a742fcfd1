"""Emit an alert when a posting adds a second usable batch to a slot.

The only state needed per slot is its first two usable ids and the postings that introduced them.
Postings are ordered by ``received_at`` and ``posting_id``, not by the micro-batch they arrive in. If an
earlier posting arrives late, the slot's existing alert is updated rather than duplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from stockaudit.functions import batches
from stockaudit.operators.aggregates import first_per_group, top_k_per_group
from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.schemas import LONG, SLOT_COLUMNS, TEXT, TIMESTAMP, build_schema
from stockaudit.sources.store import Store, Table, Update
from stockaudit.streaming.sink import start_store_stream

# These columns are null for ids from the opening stock, so those ids sort before every posting.
ARRIVAL_ORDER_COLUMNS = ("received_at", "posting_id")
ID_OCCURRENCE_SCHEMA = build_schema(
    slot_key=TEXT, posting_id=LONG, received_at=TIMESTAMP, batch_id=TEXT
)


def _get_first_two_ids(sightings: DataFrame) -> DataFrame:
    first_occurrences = first_per_group(
        sightings, ["slot_key", "batch_id"], ARRIVAL_ORDER_COLUMNS
    )
    return top_k_per_group(
        first_occurrences, ["slot_key"], [*ARRIVAL_ORDER_COLUMNS, "batch_id"], 2
    )


def _get_earliest_alerts(alerts: DataFrame) -> DataFrame:
    return first_per_group(alerts, ["slot_key"], ARRIVAL_ORDER_COLUMNS)


FIRST_IDS = Table(
    "first_usable_ids", ID_OCCURRENCE_SCHEMA, key=["slot_key"], merge=_get_first_two_ids
)
ALERTS = Table(
    "multiple_batch_alerts",
    ID_OCCURRENCE_SCHEMA,
    key=["slot_key"],
    merge=_get_earliest_alerts,
)


def stream_multiple_batch_alerts(
    store: Store,
    postings: DataFrame,
    stock: DataFrame,
    stock_version: str,
    every: str | None = None,
) -> StreamingQuery:
    """Record in ``ALERTS`` the posting that added each slot's second usable batch.

    Slots that already have multiple usable batches in the opening stock get no alert. Existing alerts
    cannot be recomputed for a different opening stock, so a changed ``stock_version`` is rejected.
    """
    store.pin(stock_version=stock_version)
    if not store.has(ALERTS):
        with store.update() as update:
            opening_ids = top_k_per_group(
                _select_usable_ids(stock).distinct(), ["slot_key"], ["batch_id"], 2
            )
            update.append(
                FIRST_IDS,
                opening_ids.withColumns(
                    {name: lit(None) for name in ARRIVAL_ORDER_COLUMNS}
                ),
            )
            update.create(ALERTS)
    return start_store_stream(
        store, _select_usable_ids(postings, *ARRIVAL_ORDER_COLUMNS), _emit_alerts, every
    )


def _select_usable_ids(df: DataFrame, *extra_columns: str) -> DataFrame:
    usable_df = df.dropna(subset=SLOT_COLUMNS).filter(batches.is_usable())
    return usable_df.select(
        batches.slot_key().alias("slot_key"), "batch_id", *extra_columns
    )


def _emit_alerts(update: Update, sightings: DataFrame) -> None:
    appended_ids = update.append(FIRST_IDS, _get_first_two_ids(sightings))
    candidate_ids = KeyBloomFilter(appended_ids).narrow(
        update.read(FIRST_IDS.unmerged()), xxhash64("slot_key")
    )
    second_ids = _get_first_two_ids(candidate_ids).filter(
        "place_no = 2 AND posting_id IS NOT NULL"
    )
    update.append(ALERTS, second_ids.join(appended_ids, "slot_key", "left_semi"))

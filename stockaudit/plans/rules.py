"""Standalone implementations of the eight audit rules.

Each rule takes raw stock rows and the configuration as stored. Attribute filters are applied
before any aggregation, so only rows that can violate the rule are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from stockaudit.functions import batches
from stockaudit.functions.rows import any_null, null_as_false
from stockaudit.functions.text import ASCII_DIGITS_PATTERN
from stockaudit.operators.aggregates import (
    distinct_combinations,
    distinct_key_members,
    duplicate_keys,
    sum_by,
    zero_test_sums_by,
)
from stockaudit.operators.filters import (
    filter_all_zero,
    filter_any_nonzero,
    filter_flag,
)
from stockaudit.operators.joins import (
    expand_expected,
    find_missing_combinations,
    find_orphan_rows,
)
from stockaudit.operators.skew import join_group_aggregates, group_in_chunks
from stockaudit.schemas import (
    ATTRIBUTES,
    BUCKETS,
    LISTING_COLUMNS,
    ORG_CATEGORY_COLUMNS,
    SCOPE_COLUMNS,
    SLOT_COLUMNS,
    SLOT_AND_ID_COLUMNS,
    VARIANT_COLUMNS,
)
from stockaudit.sources.configuration import read_allowed_categories

RULE_CODES = ("1", "2", "3", "4", "5", "6", "7", "8")
MULTIPLE_BATCHES_CODE = "5"
# Rule 6 reports missing batches. All other rules report existing batch rows.
MISSING_CATEGORY_CODE = "6"
BATCH_ROW_CODES = tuple(code for code in RULE_CODES if code != MISSING_CATEGORY_CODE)


@dataclass(frozen=True)
class AuditOptions:
    """Options that control how the audit rules are evaluated.

    :param mode: what makes an id malformed. ``format``: it is numeric, contains a space or has the wrong suffix.
        ``duplicates``: it is numeric or contains a space, and its slot also has other ids.
    :param key_mode: how slots are compared. ``concat``: by a concatenated key, which can collide for
        different slots. ``tuple``: column by column.
    :param well_formed_only: apply rule 7 only to rows whose id is well-formed.
    :param per_scope: evaluate each material type and sales organisation independently, as if audited separately.
    :param numeric_pattern: the regular expression that an id must fully match to count as numeric.
    """

    mode: str = "format"
    key_mode: str = "concat"
    well_formed_only: bool = False
    per_scope: bool = False
    numeric_pattern: str = ASCII_DIGITS_PATTERN

    def __post_init__(self) -> None:
        if self.mode not in ("format", "duplicates"):
            raise ValueError(
                f"mode must be 'format' or 'duplicates', not {self.mode!r}"
            )
        if self.key_mode not in ("concat", "tuple"):
            raise ValueError(
                f"key_mode must be 'concat' or 'tuple', not {self.key_mode!r}"
            )


DEFAULT_OPTIONS = AuditOptions()


def sum_stock(stock: DataFrame) -> DataFrame:
    """Aggregate stock rows into batch rows by grouping on the attributes and summing the buckets."""
    return sum_by(stock, ATTRIBUTES, BUCKETS)


def project_attributes(rows: DataFrame) -> DataFrame:
    """Select only the attribute columns."""
    return rows.select(*ATTRIBUTES)


def batch_row_attributes(stock: DataFrame, in_pieces: bool = False) -> DataFrame:
    """Return the distinct attribute combinations, one per batch row, without reading the bucket columns.

    Set ``in_pieces`` when processing all or most of a stored stock table: the input is measured first
    and grouped in chunks to bound memory per task.
    """
    if in_pieces:
        return group_in_chunks(
            project_attributes(stock), SLOT_AND_ID_COLUMNS, batch_row_attributes
        )
    return distinct_combinations(stock, ATTRIBUTES)


def add_slot_flags(
    rows: DataFrame,
    stock: DataFrame,
    options: AuditOptions = DEFAULT_OPTIONS,
    how: str = "left",
) -> DataFrame:
    """Add ``malformed`` and ``crowded``, the two flags that can depend on other rows in the slot.

    A slot is crowded if it has two or more open ids in ``stock`` that are not malformed; null counts as an
    id. ``stock`` must contain all rows of the slots in ``rows``; usually both are the same table.
    If ``how`` is ``inner``, only rows whose slot is in :func:`compute_slot_flags` are kept, and few others are shuffled.
    """
    keyed_rows = rows.withColumn("slot", slot_join_key(options))
    return resolve_slot_flags(
        join_group_aggregates(
            keyed_rows, compute_slot_flags(stock, options), ["slot"], how
        ),
        options,
    )


def compute_slot_flags(stock: DataFrame, options: AuditOptions) -> DataFrame:
    """Return one row per ``slot`` with multiple ids (usable ids only in ``format`` mode), with a ``crowded`` flag."""
    stock = stock.withColumn("slot", slot_join_key(options)).filter(
        ~any_null(SLOT_COLUMNS)
    )
    if options.mode == "format":
        usable_stock = stock.filter(batches.is_usable(options.numeric_pattern))
        crowded_slots = duplicate_keys(
            distinct_key_members(usable_stock, col("slot"), "batch_id")
        )
        return crowded_slots.selectExpr("key AS slot", "true AS crowded")
    # Only a slot with multiple ids can be crowded, and in such a slot every numeric or spaced id is malformed.
    is_usable = batches.is_open() & ~batches.is_numeric_or_spaced_id(
        options.numeric_pattern
    )
    ids = stock.groupBy("slot", "batch_id").agg(F.max(is_usable).alias("usable"))
    slots = ids.groupBy("slot").agg(
        expr("count(*) > 1 AS several_ids"), expr("count_if(usable) > 1 AS crowded")
    )
    return slots.filter("several_ids").drop("several_ids")


def resolve_slot_flags(rows: DataFrame, options: AuditOptions) -> DataFrame:
    """Derive the final ``malformed`` and ``crowded`` flags for rows joined with :func:`compute_slot_flags`."""
    if options.mode == "format":
        malformed = batches.is_malformed_id(options.numeric_pattern)
    else:
        malformed = (
            batches.is_numeric_or_spaced_id(options.numeric_pattern)
            & col("crowded").isNotNull()
        )
    return rows.withColumns(
        {"malformed": malformed, "crowded": null_as_false(col("crowded"))}
    ).drop("slot")


def slot_join_key(options: AuditOptions) -> Column:
    """Return the join key that identifies a row's slot, or null if any slot column is null."""
    key_parts = (
        [batches.slot_key().alias("slot_key")]
        if options.key_mode == "concat"
        else list(SLOT_COLUMNS)
    )
    if options.per_scope:
        key_parts += SCOPE_COLUMNS
    return (
        batches.slot_key()
        if len(key_parts) == 1
        else when(~any_null(SLOT_COLUMNS), struct(*key_parts))
    )


def malformed_batches(stock: DataFrame) -> DataFrame:
    """Return batch rows with a malformed id, with their sums and a flag for each of the three reasons."""
    reasons = {
        "is_numeric": batches.is_numeric_id(),
        "has_space": batches.id_contains_space(),
        "wrong_ending": batches.wrong_ending(),
    }
    return sum_stock(stock.filter(batches.is_malformed_id())).withColumns(reasons)


def find_malformed_duplicate_batches(
    stock: DataFrame, key_mode: str = "concat"
) -> DataFrame:
    """Return batch rows with a numeric or spaced id in a slot that has multiple ids, with their sums."""
    candidates = stock.filter(batches.is_numeric_or_spaced_id())
    return sum_stock(
        add_slot_flags(candidates, stock, AuditOptions("duplicates", key_mode)).filter(
            "malformed"
        )
    )


def _filter_candidates(
    stock: DataFrame, id_condition: Column, blocked: bool
) -> DataFrame:
    """Return the blocked or open batch rows that match ``id_condition``, aggregated for a zero-stock check."""
    rows = filter_flag(stock, "deletion_flag", batches.BLOCKED_FLAG, blocked).filter(
        id_condition
    )
    return zero_test_sums_by(rows, ATTRIBUTES, BUCKETS)


def find_malformed_open_empty(stock: DataFrame) -> DataFrame:
    """Rule 1: find open batch rows with a malformed id and no stock. They can simply be blocked."""
    candidates = _filter_candidates(stock, batches.is_malformed_id(), blocked=False)
    return project_attributes(filter_all_zero(candidates, BUCKETS))


def find_malformed_blocked_stocked(stock: DataFrame) -> DataFrame:
    """Rule 2: find blocked batch rows with a malformed id that still hold stock."""
    candidates = _filter_candidates(stock, batches.is_malformed_id(), blocked=True)
    return project_attributes(filter_any_nonzero(candidates, BUCKETS))


def find_malformed_open_stocked(stock: DataFrame) -> DataFrame:
    """Rule 3: find open batch rows with a malformed id that hold stock."""
    candidates = _filter_candidates(stock, batches.is_malformed_id(), blocked=False)
    return project_attributes(filter_any_nonzero(candidates, BUCKETS))


def find_wellformed_blocked_stocked(stock: DataFrame) -> DataFrame:
    """Rule 4: find blocked batch rows with a well-formed id that still hold stock."""
    candidates = _filter_candidates(
        stock, batches.well_formed(batches.is_malformed_id()), blocked=True
    )
    return project_attributes(filter_any_nonzero(candidates, BUCKETS))


def find_multiple_batches(
    stock: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Rule 5: find all batch rows, including blocked and malformed ones, in slots with multiple usable batches."""
    rows_with_slot = project_attributes(stock).dropna(subset=SLOT_COLUMNS)
    return batch_row_attributes(
        add_slot_flags(rows_with_slot, rows_with_slot, options, "inner").filter(
            "crowded"
        )
    )


def expand_expected_categories(listings: DataFrame, allowed: DataFrame) -> DataFrame:
    """Expand each listing to one row per category that its sales organisation requires."""
    return expand_expected(listings, read_allowed_categories(allowed), "sales_org")


def find_missing_categories(
    stock: DataFrame,
    allowed: DataFrame,
    options: AuditOptions = DEFAULT_OPTIONS,
    listings: DataFrame | None = None,
) -> DataFrame:
    """Rule 6: find required categories in which a variant has no batch, reported per listing.

    A batch in any plant satisfies the requirement for all plants, regardless of its id, deletion flag or stock.
    ``listings`` restricts the check to a subset of the stock's distinct listings.
    """
    listings = (
        distinct_combinations(stock, LISTING_COLUMNS) if listings is None else listings
    )
    join_keys = [
        *VARIANT_COLUMNS,
        "stock_category",
        *(["material_type"] if options.per_scope else []),
    ]
    return find_missing_combinations(
        expand_expected_categories(listings, allowed), stock, join_keys
    ).select(*LISTING_COLUMNS, "stock_category")


def find_valuation_mismatches(
    stock: DataFrame, well_formed_only: bool = False
) -> DataFrame:
    """Rule 7: find batch rows whose grid value does not end with their valuation type."""
    mismatched = stock.filter(batches.has_valuation_mismatch())
    if well_formed_only:
        mismatched = mismatched.filter(batches.well_formed(batches.is_malformed_id()))
    return batch_row_attributes(mismatched)


def find_disallowed_categories(stock: DataFrame, allowed: DataFrame) -> DataFrame:
    """Rule 8: find batch rows whose category is not allowed for their sales organisation."""
    orphan_rows = find_orphan_rows(
        project_attributes(stock),
        read_allowed_categories(allowed),
        ORG_CATEGORY_COLUMNS,
    )
    return batch_row_attributes(orphan_rows)

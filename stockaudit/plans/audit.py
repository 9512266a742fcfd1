"""The full audit, with seven of its rules evaluated in a single aggregation.

Running the rules separately would scan and aggregate the stock once per rule. Instead, each stock row gets
the flags the rules need, rows that cannot violate a rule are filtered out, and the rest are summed in one
aggregation by attributes. At any data size, a row's quantities are shuffled once: by the aggregation if the
crowded slots can be broadcast, and otherwise by the join with them, whose partitioning the aggregation
reuses. Rule 6 checks for missing batches; it reads six columns and runs as a separate branch.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    find_in_set,
    lit,
    some,
    split,
)

from stockaudit.functions import batches
from stockaudit.functions.rows import matched_condition_names
from stockaudit.operators.aggregates import sum_by, zero_test_sums_by
from stockaudit.operators.joins import join_labels, mark_orphans
from stockaudit.operators.shaping import fill_missing_columns, union_distinct
from stockaudit.operators.skew import lookup, lookup_and_group
from stockaudit.plans import rules
from stockaudit.plans.rules import (
    DEFAULT_OPTIONS,
    MISSING_CATEGORY_CODE,
    RULE_CODES,
    AuditOptions,
)
from stockaudit.schemas import (
    ATTRIBUTES,
    BUCKETS,
    ORG_CATEGORY_COLUMNS,
    STOCK_TYPES,
    require_columns,
)
from stockaudit.sources.configuration import read_allowed_categories, read_rule_catalog
from stockaudit.sources.inputs import scan_scoped
from stockaudit.sources.scratch import materialize

# Flags that have the same value for all stock rows of a batch row.
FLAG_COLUMNS = ("malformed", "well_formed", "crowded", "mismatched", "disallowed")

RULE_CONDITIONS = {
    "1": "malformed AND open AND empty",
    "2": "malformed AND blocked AND stocked",
    "3": "malformed AND open AND stocked",
    "4": "well_formed AND blocked AND stocked",
    "5": "crowded",
    "7": "mismatched",
    "8": "disallowed",
}


def audit_report(
    stock: DataFrame,
    allowed: DataFrame,
    catalog: DataFrame,
    material_type: str | None = None,
    sales_org: str | None = None,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Audit the stock and return the attributes, ``rule_label`` and ``finding_count`` of its findings.

    The scope filter is applied first, so rows outside it do not affect the result. Rule 5 compares rows across
    material types and organisations, so an unscoped audit can find more than all scoped audits combined.

    Equivalent to :func:`label_findings` followed by :func:`count_findings`, but the labels for all of a
    row's codes come from a single lookup, which avoids aggregating the findings again.
    """
    require_columns(stock, STOCK_TYPES, "batch_stock")
    labels = materialize(_labels_per_combination(catalog))
    rule_code_rows = _build_rule_code_rows(
        scan_scoped(stock, material_type, sales_org), allowed, options
    )
    report = lookup(
        rule_code_rows, labels.drop("shared_with_rule_6"), ["rule_codes"], "inner"
    ).drop("rule_codes")
    if labels.filter("shared_with_rule_6").isEmpty():
        return report
    # Re-aggregate: a rule 6 row with a null slot column can have the same attributes as a real batch row.
    return count_findings(report.withColumnRenamed("finding_count", "weight"))


def audit_findings(
    stock: DataFrame, allowed: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per batch row and violated rule: the attributes, ``rule_code`` and a ``weight`` of 1.

    A rule 6 finding represents a missing batch and has ``''`` in the batch-specific columns.
    """
    return explode_rule_codes(
        _build_rule_code_rows(stock, allowed, options)
    ).withColumn("weight", lit(1))


def audit_batch_rows(
    stock: DataFrame, allowed: DataFrame, with_sums: bool = False
) -> DataFrame:
    """Return every batch row with its ``rule_codes``. Rule 6 is excluded, as it does not apply to batch rows."""
    return _aggregate_batch_rows(stock, allowed, DEFAULT_OPTIONS, lit(True), with_sums)


def audit_suspect_batch_rows(
    stock: DataFrame,
    allowed: DataFrame,
    options: AuditOptions = DEFAULT_OPTIONS,
    with_sums: bool = False,
) -> DataFrame:
    """Return a subset of :func:`audit_batch_rows` that contains all its findings and is much cheaper to compute."""
    return _aggregate_batch_rows(stock, allowed, options, is_suspect(), with_sums)


def findings_rule_by_rule(stock: DataFrame, allowed: DataFrame) -> DataFrame:
    """Run the eight rules separately, as a slower cross-check that returns the same rows as :func:`audit_findings`."""
    results = [
        rules.find_malformed_open_empty(stock),
        rules.find_malformed_blocked_stocked(stock),
        rules.find_malformed_open_stocked(stock),
        rules.find_wellformed_blocked_stocked(stock),
        rules.find_multiple_batches(stock),
        rules.find_missing_categories(stock, allowed),
        rules.find_valuation_mismatches(stock),
        rules.find_disallowed_categories(stock, allowed),
    ]
    return union_distinct(*map(tag_findings, results, RULE_CODES))


def tag_findings(rows: DataFrame, code: str) -> DataFrame:
    """Convert the result of a single rule to the schema of :func:`audit_findings`."""
    return fill_missing_columns(rows, ATTRIBUTES).withColumns(
        {"rule_code": lit(code), "weight": lit(1)}
    )


def label_findings(findings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each finding to all catalog rows for its code. Findings with no matching catalog row are dropped."""
    return join_labels(findings, read_rule_catalog(catalog), "rule_code")


def count_findings(labelled_findings: DataFrame) -> DataFrame:
    """Sum the weights by attributes and label, merging codes that share a label."""
    return labelled_findings.groupBy(*ATTRIBUTES, "rule_label").agg(
        F.sum("weight").alias("finding_count")
    )


def mark_disallowed(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    """Add a ``disallowed`` flag, true if the row's sales organisation and category are not in the allow-list."""
    return mark_orphans(
        rows, read_allowed_categories(allowed), ORG_CATEGORY_COLUMNS, "disallowed"
    )


def add_remaining_flags(
    rows: DataFrame, allowed: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add the remaining flag columns to rows that already have ``malformed`` and ``crowded``."""
    return _with_id_flags(mark_disallowed(rows, allowed), options)


def _with_id_flags(rows: DataFrame, options: AuditOptions) -> DataFrame:
    well_formed = batches.well_formed(col("malformed"))
    mismatched = batches.has_valuation_mismatch()
    if options.well_formed_only:
        mismatched &= well_formed
    return rows.withColumns({"well_formed": well_formed, "mismatched": mismatched})


def is_suspect() -> Column:
    """Return whether a row could violate a rule, based only on its attributes and flags, never its quantities."""
    return batches.is_blocked() | expr(
        "crowded OR disallowed OR mismatched OR malformed"
    )


def flag_aggregates() -> list[Column]:
    """Return the aggregate expressions that propagate the flags from stock rows to their batch row."""
    return [expr(f"max({flag}) AS {flag}") for flag in FLAG_COLUMNS]


def with_rule_codes(batch_rows: DataFrame) -> DataFrame:
    """Replace the flags of aggregated batch rows with ``rule_codes``: the violated rules, e.g. ``3,7``, or ``''``."""
    status_flags = {
        "open": batches.is_open(),
        "blocked": batches.is_blocked(),
        "stocked": batches.has_stock(),
        "empty": batches.is_empty(),
    }
    codes = matched_condition_names(
        {code: expr(condition) for code, condition in RULE_CONDITIONS.items()}
    )
    return (
        batch_rows.withColumns(status_flags)
        .withColumn("rule_codes", codes)
        .drop(*FLAG_COLUMNS, *status_flags)
    )


def rule_code_array() -> Column:
    """Split the ``rule_codes`` column into an array."""
    return expr("IF(rule_codes = '', array(), split(rule_codes, ','))")


def explode_rule_codes(batch_rows: DataFrame) -> DataFrame:
    """Explode ``rule_codes`` into one row per batch row and ``rule_code``."""
    return batch_rows.withColumn("rule_code", explode(rule_code_array())).drop(
        "rule_codes"
    )


def _aggregate_batch_rows(
    stock: DataFrame,
    allowed: DataFrame,
    options: AuditOptions,
    predicate: Column,
    with_sums: bool,
) -> DataFrame:
    """Aggregate rows matching ``predicate`` into batch rows with attributes, optional sums and ``rule_codes``."""
    require_columns(stock, STOCK_TYPES, "batch_stock")
    sum_fn = sum_by if with_sums else zero_test_sums_by

    def add_flags(joined: DataFrame) -> DataFrame:
        return _with_id_flags(rules.resolve_slot_flags(joined, options), options)

    def filter_and_sum(joined: DataFrame, partition_keys: list[str]) -> DataFrame:
        return sum_fn(
            add_flags(joined).filter(predicate),
            [*partition_keys, *ATTRIBUTES],
            BUCKETS,
            *flag_aggregates(),
        )

    flagged_stock = add_flags(
        mark_disallowed(
            stock.selectExpr(*STOCK_TYPES, "boolean(NULL) AS crowded"), allowed
        )
    )
    join_key = rules.slot_join_key(options).alias("slot")
    rows = flagged_stock.select(
        *STOCK_TYPES, "disallowed", join_key, predicate.alias("wanted_alone")
    )
    slot_flags = materialize(rules.compute_slot_flags(stock, options))
    batch_rows = with_rule_codes(
        lookup_and_group(
            rows, slot_flags, ["slot"], filter_and_sum, col("wanted_alone")
        )
    )
    return batch_rows if with_sums else batch_rows.drop(*BUCKETS)


def _build_rule_code_rows(
    stock: DataFrame, allowed: DataFrame, options: AuditOptions
) -> DataFrame:
    """Return the attributes and ``rule_codes`` of suspect batch rows and of placeholders for missing batches."""
    suspect_rows = audit_suspect_batch_rows(stock, allowed, options)
    placeholders = fill_missing_columns(
        rules.find_missing_categories(stock, allowed, options), ATTRIBUTES
    )
    return suspect_rows.unionByName(
        placeholders.withColumn("rule_codes", lit(MISSING_CATEGORY_CODE))
    )


def _labels_per_combination(catalog: DataFrame) -> DataFrame:
    """Build a lookup table of report labels and counts for each of the 255 possible ``rule_codes`` values."""
    sizes = range(1, len(RULE_CODES) + 1)
    code_combinations = " ".join(
        ",".join(codes) for size in sizes for codes in combinations(RULE_CODES, size)
    )
    is_rule_6 = col("rule_code") == MISSING_CATEGORY_CODE
    return (
        read_rule_catalog(catalog)
        .withColumn("rule_codes", explode(split(lit(code_combinations), " ")))
        .filter(find_in_set("rule_code", "rule_codes") > 0)
        .groupBy("rule_codes", "rule_label")
        .agg(
            count("*").alias("finding_count"),
            (some(is_rule_6) & some(~is_rule_6)).alias("shared_with_rule_6"),
        )
    )

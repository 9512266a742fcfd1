"""Stored audit reports, one per scope (material type and sales organisation), in files sorted by scope."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stockaudit.jobs.tables import replace_rows_by_key
from stockaudit.operators.joins import filter_by_keys
from stockaudit.plans.audit import audit_report
from stockaudit.plans.rules import AuditOptions
from stockaudit.schemas import REPORT_SCHEMA, SCOPE_COLUMNS, TEXT, build_schema
from stockaudit.sources.inputs import scan_scoped
from stockaudit.sources.scratch import materialize
from stockaudit.sources.store import Store, Table, Update

SCOPE_REPORTS = Table("scope_reports", REPORT_SCHEMA, sorted_by=SCOPE_COLUMNS)
PENDING_SCOPES = Table(
    "pending_scopes", build_schema(**dict.fromkeys(SCOPE_COLUMNS, TEXT))
)
# Every step scans the stock, so cap the number of steps and increase the step size instead.
MAX_STEPS = 8


def audit_all_scopes(
    store: Store,
    stock: DataFrame,
    allowed: DataFrame,
    catalog: DataFrame,
    scopes_per_step: int = 256,
) -> None:
    """Replace the stored reports with reports for all scopes currently in the stock.

    Scopes are listed once and audited in steps, each committed together with the table of pending scopes.
    After an interruption, the next call resumes with the pending scopes. After a complete run, it starts over.
    """
    is_complete = False
    while not is_complete:
        with store.update() as update:
            if not update.has_files(PENDING_SCOPES):
                update.create(SCOPE_REPORTS)
                # Include scopes that are no longer in the stock, so that their stale reports are removed.
                scopes = (
                    stock.select(*SCOPE_COLUMNS)
                    .union(update.read(SCOPE_REPORTS).select(*SCOPE_COLUMNS))
                    .dropna()
                    .distinct()
                )
                update.progress["scopes"] = update.replace(
                    PENDING_SCOPES, scopes
                ).count()
            pending_scopes = update.read(PENDING_SCOPES)
            step_size = max(
                scopes_per_step, math.ceil(update.progress["scopes"] / MAX_STEPS)
            )
            step_scopes = materialize(
                pending_scopes.orderBy(*SCOPE_COLUMNS).limit(step_size)
            )
            _audit_scopes(update, stock, allowed, catalog, step_scopes)
            if is_complete := pending_scopes.count() <= step_size:
                update.truncate(PENDING_SCOPES)
            else:
                update.replace(PENDING_SCOPES, pending_scopes.subtract(step_scopes))


def audit_one_scope(
    store: Store,
    stock: DataFrame,
    allowed: DataFrame,
    catalog: DataFrame,
    material_type: str,
    sales_org: str,
) -> None:
    """Re-audit one scope and replace only its report."""
    scope = (
        store.spark.range(1)
        .select(lit(material_type), lit(sales_org))
        .toDF(*SCOPE_COLUMNS)
    )
    with store.update() as update:
        _audit_scopes(
            update,
            scan_scoped(stock, material_type, sales_org),
            allowed,
            catalog,
            scope,
        )


def _audit_scopes(
    update: Update,
    stock: DataFrame,
    allowed: DataFrame,
    catalog: DataFrame,
    scopes: DataFrame,
) -> None:
    """Audit the scopes in a single plan, filtered to their rows and with the scope columns in every key."""
    report = audit_report(
        filter_by_keys(stock, scopes),
        allowed,
        catalog,
        options=AuditOptions(per_scope=True),
    )
    replace_rows_by_key(update, SCOPE_REPORTS, scopes, materialize(report))


def read_scope_report(store: Store, material_type: str, sales_org: str) -> DataFrame:
    """Read the stored report for one scope, skipping the row groups of other scopes."""
    return scan_scoped(store.read(SCOPE_REPORTS), material_type, sales_org)

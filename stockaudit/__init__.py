"""Stock data-quality audit and guarded table loads for Apache Spark."""

from stockaudit.jobs.guard import LoadStatus, guarded_load
from stockaudit.jobs.results import read_result
from stockaudit.plans.audit import audit_findings, audit_report
from stockaudit.plans.rules import AuditOptions
from stockaudit.session import build_session
from stockaudit.sources.store import Store, Table

__all__ = [
    "AuditOptions",
    "LoadStatus",
    "Store",
    "Table",
    "audit_findings",
    "audit_report",
    "build_session",
    "guarded_load",
    "read_result",
]

"""Jobs that persist stock and audit results to a store. Each returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockaudit.jobs import history, repair, reports, scope_reports, stock
from stockaudit.jobs.guard import StatusHandler, print_status
from stockaudit.jobs.tables import create_table
from stockaudit.plans import summaries
from stockaudit.plans.audit import audit_report
from stockaudit.sources.inputs import InputTables
from stockaudit.sources.store import Store


def audit_report_every_scope(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    material_type: str | None = None,
    sales_org: str | None = None,
) -> DataFrame:
    """Audit each (material type, sales organisation) scope separately and store the reports, resuming if interrupted.

    If ``material_type`` and ``sales_org`` are given, only that scope is re-audited and its report overwritten.
    """
    if (material_type is None) != (sales_org is None):
        raise ValueError(
            "to audit one scope again, give both its material type and its sales organisation"
        )
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    input_dfs = (inputs.stock, inputs.allowed, inputs.catalog)
    if material_type is None:
        scope_reports.audit_all_scopes(store, *input_dfs)
    else:
        scope_reports.audit_one_scope(store, *input_dfs, material_type, sales_org)
    return store.read(scope_reports.SCOPE_REPORTS)


def audit_report_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored report for all stock with the unprocessed postings."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    store.pin(material_type=None, sales_org=None)
    reports.refresh_report(
        store,
        inputs.stock,
        inputs.stock_version,
        inputs.allowed,
        inputs.catalog,
        inputs.postings,
    )
    return store.read(reports.CURRENT_REPORT)


def findings_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Audit the stock for each month and maintain a history table of when each finding opened and closed."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    history.update_history(
        store, inputs.stock, inputs.stock_version, inputs.allowed, inputs.postings
    )
    return store.read(history.HISTORY)


def findings_backlog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the opened, closed and still-open findings per rule and month."""
    return summaries.findings_backlog(findings_history(spark, data_dir, store_dir))


def audited_stock_publish(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the batch rows that pass every rule and quarantine the rest with the codes of the rules they violate."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    stock.publish_audited_stock(store, inputs.stock, inputs.allowed)
    clean_df = store.read(stock.CLEAN_STOCK).withColumns(
        {"rule_codes": lit(""), "destination": lit("clean")}
    )
    return clean_df.unionByName(
        store.read(stock.QUARANTINED_STOCK).withColumn("destination", lit("quarantine"))
    )


def stock_export_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse exported lines into a stock table that the audit can read, and quarantine those that fail to parse."""
    store = Store(spark, store_dir)
    stock.ingest_export(store, InputTables(spark, data_dir).export_lines)
    rejected_df = store.read(stock.REJECTED_LINES).drop("raw_line")
    return rejected_df.unionByName(
        store.read(stock.INGESTED_STOCK), allowMissingColumns=True
    )


def stock_export_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest another site's export and audit the successfully parsed lines using this site's configuration."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    stock.ingest_export(store, inputs.export_lines)
    return audit_report(
        store.read(stock.INGESTED_STOCK), inputs.allowed, inputs.catalog
    )


def stock_balance_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the postings into the stored balances per batch row, applying each posting exactly once."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    stock.ensure_balances(store, inputs.stock, inputs.stock_version)
    stock.merge_postings(store, inputs.postings)
    return stock.read_balances(store)


def block_empty_malformed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    on_status: StatusHandler = print_status,
) -> DataFrame:
    """Resolve rule 1 findings by atomically blocking the affected rows in a stored copy of the stock."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    create_table(
        store,
        stock.STOCK_COPY,
        lambda: inputs.stock.withColumn("was_updated", lit(False)),
    )
    on_status(stock.block_empty_malformed(store))
    return store.read(stock.STOCK_COPY)


def batch_id_repair(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    on_status: StatusHandler = print_status,
) -> DataFrame:
    """Atomically correct mistyped batch ids and merge each slot's usable batches in a stored copy of the batch rows."""
    store = Store(spark, store_dir)
    repair.init_batch_rows(store, InputTables(spark, data_dir).stock)
    on_status(repair.repair_batch_ids(store))
    return store.read(repair.REPAIRED_STOCK)

"""Guarded loads: atomic writes that report their outcome as a status instead of raising."""

import logging
import sys
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockaudit.jobs.tables import LoadError, append_checked
from stockaudit.schemas import LONG, TEXT, build_schema
from stockaudit.sources.store import Store, Table, Update

logger = logging.getLogger(__name__)

# Status message format: the suffix after the row count, and the maximum length.
SUCCESS_SUFFIX = " Rows affected"
MAX_MESSAGE_LENGTH = 100

STATUS_SCHEMA = build_schema(outcome=TEXT, rows_affected=LONG, out_message=TEXT)

# A check receives a load's staged rows, as written, and returns whether they may be committed.
Check = Callable[[DataFrame], bool]


@dataclass(frozen=True)
class LoadStatus:
    """How a load ended: ``loaded`` with ``<n> Rows affected``, or ``failed`` with ``<code>: <text>``."""

    outcome: str
    rows_affected: int
    out_message: str

    @classmethod
    def loaded(cls, row_count: int) -> "LoadStatus":
        """Build the status of a load that committed ``row_count`` rows."""
        return cls("loaded", row_count, f"{row_count}{SUCCESS_SUFFIX}")

    @classmethod
    def failed(cls, error: Exception) -> "LoadStatus":
        """Build the status of a load that was rolled back because of ``error``."""
        code = _error_code(error)
        message = " ".join(str(error).removeprefix(f"[{code}]").split())
        return cls("failed", 0, f"{code}: {message}"[:MAX_MESSAGE_LENGTH])

    def stamp(self, df: DataFrame, *fields: str) -> DataFrame:
        """Add the given status fields to ``df`` as literal columns."""
        return df.withColumns(
            {
                name: lit(getattr(self, name)).cast(STATUS_SCHEMA[name].dataType)
                for name in fields
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the status as a single-row DataFrame."""
        return self.stamp(spark.range(1), *STATUS_SCHEMA.names).drop("id")


StatusHandler = Callable[[LoadStatus], None]


def print_status(status: LoadStatus) -> None:
    """Print the status to stderr to keep it separate from query output."""
    print(
        f"{status.outcome}\t{status.rows_affected}\t{status.out_message}",
        file=sys.stderr,
    )


def _error_code(error: Exception) -> str:
    if isinstance(error, LoadError):
        return error.code
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return condition or type(error).__name__


def run_guarded_load(store: Store, load_fn: Callable[[Update], int]) -> LoadStatus:
    """Run ``load_fn``, which returns the number of affected rows, as one atomic store update.

    Any error in ``load_fn`` rolls back the update and is reported in the status. The status is also written
    to the store's log, in the same commit as the rows on success. Only a commit failure is raised, because
    in that case only the store, not this process, knows whether the rows were committed.
    """
    with store.update() as update:
        try:
            status = LoadStatus.loaded(load_fn(update))
        except Exception as error:
            update.roll_back()
            status = LoadStatus.failed(error)
            logger.warning("load into %s was undone: %s", store.folder, error)
        update.log = asdict(status)
    return status


def guarded_load(
    store: Store,
    table: Table,
    source: DataFrame | Callable[[], DataFrame],
    checks: Iterable[Check] = (),
) -> LoadStatus:
    """Atomically append ``source`` to the table, matching columns by position.

    The rows are staged first, so ``checks`` see exactly what would be committed. A check that
    raises or does not return true rolls back the load. Pass ``source`` as a callable to have errors
    from opening it, such as a missing table, reported in the status too.
    """

    def load(update: Update) -> int:
        staged_df, row_count = append_checked(
            update, table, source() if callable(source) else source
        )
        for check in checks:
            if not check(staged_df):
                raise LoadError(
                    "CHECK_FAILED",
                    f"{getattr(check, '__name__', check)} rejected the rows",
                )
        return row_count

    return run_guarded_load(store, load)


def load_log(store: Store) -> DataFrame:
    """Return the status of every load into the store; ``version`` gives the load order."""
    return store.log(STATUS_SCHEMA)

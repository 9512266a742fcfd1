"""Size thresholds used to select execution strategies. They affect performance, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer threshold that can be overridden by setting ``key`` in the Spark config."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum in-memory size, in bytes, of a table that can be broadcast.
BROADCAST_BYTES = ConfigurableLimit("spark.stockaudit.broadcastBytes", 32 * 1024**2)
# In a shuffle join, a key with more rows than this is salted into groups of about this size.
HOT_KEY_ROWS = ConfigurableLimit("spark.stockaudit.hotKeyRows", 100_000)
# Target rows per task for high-cardinality aggregations. Tasks may be a few times larger
# when that avoids buffering rows during the scan.
TASK_ROWS = ConfigurableLimit("spark.stockaudit.taskRows", 250_000)

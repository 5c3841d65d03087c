"""Size thresholds that select between equivalent plans. Set them like any Spark config; results do not change."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of rows that the library broadcasts.
BROADCAST_ROWS = ConfigLimit("spark.patronlens.broadcastRows", 100_000)

# Approximate row count at which a join key is treated as skewed and kept out of the shuffle.
HOT_KEY_ROWS = ConfigLimit("spark.patronlens.hotKeyRows", 100_000)

# Maximum number of distinct sort keys that one task ranks. Larger histogram buckets are split into ranges.
WINDOW_ROWS = ConfigLimit("spark.patronlens.windowRows", 500_000)

# Maximum input bytes per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = ConfigLimit("spark.patronlens.batchBytes", 64 * 1024**3)

"""Column expressions and helpers shared by the corpus operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UNIFORM_BITS = 53
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    Text data fills Spark's 64 MB default, and every task holds several copies of a batch outside the executor heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes, which Python cannot decode, with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a composite join key ``doc`` that works even if an id is null or shared by several texts."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash")).alias("doc")


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1), so that task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - _UNIFORM_BITS) / float(
        2**_UNIFORM_BITS
    )


def sample_by_hash(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows for model fitting by key hash, independently of partitioning."""
    uniform = deterministic_uniform(*keys)
    return (
        df.filter(uniform < 2 * max_rows / max(df.count(), 1))
        .orderBy(uniform)
        .limit(max_rows)
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Each Python worker unpickles it once and caches it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())

"""Column names and declared schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from patronlens.errors import MissingColumnError

# The nine columns of a customer snapshot.
CUSTOMER_KEY = "master_id"
CHANNEL = "order_channel"
FIRST_ORDER = "first_order_date"
LAST_ORDER = "last_order_date"
ONLINE_ORDERS = "order_num_total_ever_online"
OFFLINE_ORDERS = "order_num_total_ever_offline"
ONLINE_SPEND = "customer_value_total_ever_online"
OFFLINE_SPEND = "customer_value_total_ever_offline"
CATEGORIES = "interested_in_categories_12"

# Cross-channel totals derived during snapshot preparation.
TOTAL_ORDERS = "total_order_num"
TOTAL_SPEND = "total_customer_value"

DATE_COLUMNS = (FIRST_ORDER, LAST_ORDER)
ORDER_COUNT_COLUMNS = (ONLINE_ORDERS, OFFLINE_ORDERS)
SPEND_COLUMNS = (ONLINE_SPEND, OFFLINE_SPEND)
NUMERIC_COLUMNS = (*ORDER_COUNT_COLUMNS, *SPEND_COLUMNS)
SNAPSHOT_COLUMNS = (CUSTOMER_KEY, CHANNEL, *DATE_COLUMNS, *NUMERIC_COLUMNS, CATEGORIES)

SNAPSHOT_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in NUMERIC_COLUMNS else StringType())
        for name in SNAPSHOT_COLUMNS
    ]
)

CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("change_type", StringType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *SNAPSHOT_SCHEMA.fields,
    ]
)

ORDER_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField(CUSTOMER_KEY, StringType()),
        StructField(CHANNEL, StringType()),
        StructField("is_online", BooleanType()),
        StructField("ordered_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("amount", DoubleType()),
        StructField("categories", ArrayType(StringType())),
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnError`` listing the missing columns. No data is read."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"the input has no column {', '.join(missing_columns)}"
        )
    return df

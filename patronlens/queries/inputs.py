"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.models.forecast import Models
from patronlens.models.purchase import PurchaseModel
from patronlens.models.spend import SpendModel
from patronlens.operators.deliveries import select_accepted_rows, classify_lines
from patronlens.operators.prepare import prepare_customers
from patronlens.sources.lines import read_delivery
from patronlens.sources.tables import read_campaigns, read_orders, read_snapshot

# Default models for analyses that do not fit their own. Parameters are the estimates from the original papers.
SAVED_MODELS = Models(
    PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426),
    SpendModel(p=6.25, q=3.74, v=15.44),
)


def location(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshot(spark, location(data_dir, "customer_snapshot"))


def load_prepared_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_customers(snapshot(spark, data_dir))


def load_delivered_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV lines and return the snapshot rows that pass validation."""
    return select_accepted_rows(
        classify_lines(read_delivery(spark, location(data_dir, "export_lines")))
    )


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_orders(spark, location(data_dir, "order_log"))


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_campaigns(spark, location(data_dir, "campaigns"))

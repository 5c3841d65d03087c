"""Read the tables that CSV loads append to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators.joins import join_small
from patronlens.sources.store import Store


def read_loaded_table(store: Store, table_name: str) -> DataFrame:
    """Read the ``snapshot``, ``quarantine`` or ``ledger`` table, keeping only the latest load of each file."""
    df = store.read(table_name)
    if len(store.folders("ledger")) > 1:
        latest_loads_df = (
            store.read("ledger")
            .groupBy("file_name")
            .agg(F.max("load_no").alias("load_no"))
        )
        df = join_small(df, latest_loads_df, ["file_name", "load_no"], "semi")
    return df.drop("load_no")

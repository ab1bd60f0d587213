"""A shared table schema for saving, querying and reloading all fitted state."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.runtime import path_exists, create_local_dataframe

STATE_SCHEMA = "component string, column_name string, item string, number double"
FREQUENT_SUFFIX = "_frequent"

StateRecord = tuple[str, str, str, float | None]


def create_state_table(
    spark: SparkSession, records: Iterable[StateRecord]
) -> DataFrame:
    """Create a state table from (component, column, item, number) records."""
    return create_local_dataframe(spark, records, STATE_SCHEMA).coalesce(1)


def load_state(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved state table, including any frequent categories stored at its sibling path."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no fitted state has been saved at {path}")
    frequent_path = path.rstrip("/") + FREQUENT_SUFFIX
    paths = [path, frequent_path] if path_exists(spark, frequent_path) else [path]
    return spark.read.schema(STATE_SCHEMA).parquet(*paths)


def label_record(label: str) -> StateRecord:
    """Return the state record that stores the label column name."""
    return ("label", label, "name", None)


def read_components(
    state_df: DataFrame, *components: str
) -> dict[str, dict[str, dict[str, float | None]]]:
    """Collect fitted values into a nested dict keyed by component, column and item.

    Intended for components with only a few items per column.
    """
    values = {component: defaultdict(dict) for component in components}
    for record in state_df.filter(col("component").isin(*components)).collect():
        values[record.component][record.column_name][record.item] = record.number
    return {component: dict(columns) for component, columns in values.items()}

"""Data profiling: column types, null counts, distinct counts, size and class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, get, lit, map_from_arrays
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from roadpulse.functions.columns import aliased_exprs, quoted
from roadpulse.operators.selection import (
    LABEL,
    numeric_columns,
    union_tables,
    text_columns,
)
from roadpulse.runtime import create_local_dataframe

# Logical size of a numeric or timestamp value.
FIXED_WIDTH_BYTES = 8

# Above these ratios of class 0 to class 1, a label is severely or moderately imbalanced.
SEVERE_IMBALANCE = 10
MODERATE_IMBALANCE = 5


def count_distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `null_count`, exact `distinct_count` and `logical_bytes` per column.

    Columns of the same type are counted together. Counts are partially aggregated before the
    shuffle, so frequent values do not cause skew.
    """
    dtypes = dict(rows.dtypes)
    stats_dfs = []
    for data_type in sorted({dtypes[name] for name in columns}):
        col_indices = [
            col_idx for col_idx, name in enumerate(columns) if dtypes[name] == data_type
        ]
        columns_sql = ", ".join(quoted(columns[col_idx]) for col_idx in col_indices)
        value_bytes = (
            "octet_length(value)" if data_type == "string" else FIXED_WIDTH_BYTES
        )
        values_df = rows.selectExpr(
            f"posexplode(array({columns_sql})) AS (index, value)"
        )
        agg_exprs = aliased_exprs(
            n_rows="sum(count)",
            null_count="sum(IF(value IS NULL, count, 0))",
            distinct_count="count(value)",
            logical_bytes=f"sum(count * {value_bytes})",
        )
        counts_df = values_df.groupBy("index", "value").count()
        stats_dfs.append(
            counts_df.groupBy(get(lit(col_indices), "index").alias("place")).agg(
                *agg_exprs
            )
        )
    columns_df = create_local_dataframe(
        rows.sparkSession, enumerate(columns), "place int, column_name string"
    )
    return (
        columns_df.join(union_tables(stats_dfs), "place", "left")
        .drop("place")
        .fillna(0)
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile each column's data type, kind, null count, distinct count and logical size."""
    types_df = create_local_dataframe(
        rows.sparkSession,
        [
            (
                field.name,
                field.dataType.simpleString(),
                _classify_data_type(field.dataType),
            )
            for field in rows.schema
        ],
        "column_name string, data_type string, column_kind string",
    )
    return types_df.join(
        count_distinct_values(rows, rows.columns), "column_name"
    ).selectExpr(
        *types_df.columns,
        "n_rows",
        "null_count",
        "try_divide(100 * null_count, n_rows) AS null_pct",
        "distinct_count",
        "logical_bytes",
    )


def profile_table(rows: DataFrame) -> DataFrame:
    """Return a one-row summary of the table's shape, column kinds, null count and size.

    Takes a single pass and does not shuffle the input rows.
    """
    column_count = len(rows.columns)
    string_cols = text_columns(rows, exclude=())
    non_null_count_sql = " + ".join(f"count({quoted(name)})" for name in rows.columns)
    size_exprs = [f"count(*) * {FIXED_WIDTH_BYTES * (column_count - len(string_cols))}"]
    size_exprs += [
        f"coalesce(sum(octet_length({quoted(name)})), 0)" for name in string_cols
    ]
    return rows.agg(
        *aliased_exprs(
            n_rows="count(*)",
            n_columns=str(column_count),
            numeric_columns=str(len(numeric_columns(rows, exclude=()))),
            categorical_columns=str(len(string_cols)),
            missing_cells=f"count(*) * {column_count} - ({non_null_count_sql})",
            logical_bytes=" + ".join(size_exprs),
        )
    )


def profile_missing(rows: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(name)})" for name in rows.columns
    )
    counts_df = rows.agg(
        *aliased_exprs(n_rows="count(*)", nulls=f"array({null_counts_sql})")
    )
    nulls_by_column = explode(map_from_arrays(lit(rows.columns), "nulls"))
    return (
        counts_df.select(nulls_by_column.alias("column_name", "null_count"), "n_rows")
        .filter("null_count > 0")
        .selectExpr(
            "column_name", "null_count", "100 * null_count / n_rows AS null_pct"
        )
    )


def profile_classes(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return each class's row count and share of all rows, with overall imbalance metrics."""
    label_col = quoted(label)
    counts_df = rows.groupBy(label_col).agg(*aliased_exprs(n_rows="count(*)"))
    totals_df = counts_df.selectExpr(
        "*",
        "sum(n_rows) OVER () AS all_rows",
        f"sum(IF({label_col} = 0, n_rows, 0)) OVER () AS negatives",
        f"sum(IF({label_col} = 1, n_rows, 0)) OVER () AS positives",
    )
    return totals_df.filter(f"{label_col} IS NOT NULL").selectExpr(
        label_col,
        "n_rows",
        "n_rows / all_rows AS share",
        "positives / all_rows AS positive_rate",
        "try_divide(negatives, positives) AS imbalance_ratio",
        f"""CASE WHEN imbalance_ratio > {SEVERE_IMBALANCE} THEN 'severe'
                 WHEN imbalance_ratio > {MODERATE_IMBALANCE} THEN 'moderate'
                 WHEN imbalance_ratio IS NOT NULL THEN 'balanced' END AS imbalance""",
    )


def aggregate_overall_and_per_user(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Compute SQL aggregates overall (`scope` is 'all') and per user (`scope` is the user ID)."""
    agg_exprs = aliased_exprs(**aggregates)
    if rows.isEmpty():
        return rows.agg(lit("all").alias("scope"), *agg_exprs)
    scope = aliased_exprs(scope="IF(grouping(user_id) = 1, 'all', string(user_id))")
    return (
        rows.rollup("user_id")
        .agg(*scope, *agg_exprs)
        .filter("scope IS NOT NULL")
        .drop("user_id")
    )


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "numeric"
    is_temporal = isinstance(data_type, (TimestampNTZType, TimestampType, DateType))
    return "time" if is_temporal else "categorical"

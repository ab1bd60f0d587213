"""Helpers for selecting columns, filtering rows and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from roadpulse.functions.columns import quoted

LABEL = "target"
KEYS_AND_LABEL = ("row_id", "user_id", "id", LABEL)

# Column count at which Spark skips whole-stage codegen and copies every row between operators.
WIDE_TABLE_COLUMNS = 100

# Column name substrings that identify driving safety, manoeuvre and score columns.
SAFETY_KEYWORDS = ("harsh", "speed", "acceleration", "safety", "risk")
MANOEUVRE_KEYWORDS = ("harsh", "speed_change", "acceleration", "turn")
SCORE_KEYWORDS = ("score", "freq")


def columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns that have one of the given Spark types."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def numeric_columns(
    df: DataFrame, exclude: Collection[str] = KEYS_AND_LABEL
) -> list[str]:
    """Return the numeric column names, excluding ids and the label by default."""
    return columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = KEYS_AND_LABEL) -> list[str]:
    """Return the string column names, excluding ids and the label by default."""
    return columns_of_type(df, StringType, exclude)


def filter_names_by_keywords(
    names: Iterable[str], keywords: Collection[str]
) -> list[str]:
    """Return the names whose lowercase form contains any of the keywords."""
    return [
        name for name in names if any(keyword in name.lower() for keyword in keywords)
    ]


def columns_except(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the column names not in `exclude`, in schema order."""
    return [name for name in df.columns if name not in exclude]


def added_columns(before_df: DataFrame, after_df: DataFrame) -> list[str]:
    """Return the names of the columns that a transformation added."""
    return columns_except(after_df, before_df.columns)


def has_columns(df: DataFrame, *columns: str) -> bool:
    """Return whether the DataFrame has all of the given columns."""
    return set(columns) <= set(df.columns)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast with a ValueError if any required columns are missing."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{table_name} lacks the columns {missing}")


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return reduce(
        lambda acc, name: acc.filter(f"{quoted(name)} IS NOT NULL"), columns, df
    )


def filter_by_user(df: DataFrame, user_id: int | None) -> DataFrame:
    """Return the rows for one user. A `user_id` of None matches no rows."""
    return df.filter(col("user_id") == lit(user_id))


def split_features_and_label(
    df: DataFrame, keys: Sequence[str], label: str = LABEL
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into features and labels. Both keep the key columns."""
    return df.drop(label), df.select(*map(quoted, [*keys, label]))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column order.

    With hundreds of columns, building a plan from SQL strings is much faster than from `Column`
    objects, where every operation is a call into the JVM.
    """
    return df.selectExpr(
        *[
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        ]
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above all numbers, so it exceeds any threshold."""
    float_columns = columns_of_type(df, (DoubleType, FloatType))
    return replace_columns(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in float_columns}
    )


def schema_with_double_measures(df: DataFrame) -> StructType:
    """Return the schema with numeric measures as doubles, as after imputing, clipping or scaling."""
    return replace_columns(
        df, {n: f"double({quoted(n)})" for n in numeric_columns(df)}
    ).schema


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({quoted(field.name) if field.name in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        ]
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_named_tables(
    tables: Mapping[str, DataFrame], name_column: str = "dataset"
) -> DataFrame:
    """Like `union_tables`, but prepend a column with each row's source table name."""
    return union_tables(
        df.select(lit(name).alias(name_column), "*") for name, df in tables.items()
    )


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    casts_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)
    return expr(f"array({casts_sql})" if columns else "CAST(array() AS ARRAY<DOUBLE>)")


def melt(
    df: DataFrame, value_columns: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot numeric columns into `place` (index in `value_columns`) and `value` (a double).

    Nulls and NaNs are dropped. Grouping the result by `place` keeps the generated code small for
    any number of columns, and partial aggregation reduces the rows before the shuffle.
    """
    long_df = df.select(
        *id_columns, posexplode(to_double_array(value_columns)).alias("place", "value")
    )
    return long_df.filter("value IS NOT NULL AND NOT isnan(value)")

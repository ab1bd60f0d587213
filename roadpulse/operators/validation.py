"""Validation rules for tables and individual readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit

from roadpulse.functions.columns import double_sql, aliased_exprs, quoted
from roadpulse.functions.geo import LATITUDE_RANGE, LONGITUDE_RANGE
from roadpulse.functions.speed import SPEED_RANGE
from roadpulse.operators.profiling import count_distinct_values
from roadpulse.operators.repeats import OCCURRENCE_COUNT_COL, count_occurrences
from roadpulse.operators.selection import columns_except, union_tables, text_columns
from roadpulse.runtime import create_local_dataframe
from roadpulse.settings import DEFAULTS, ValidationSettings

TABLE_KINDS = ("general", "sensor", "driving")
WHOLE_TABLE = "*"


def out_of_range_sql(
    settings: ValidationSettings = DEFAULTS.validation,
) -> dict[str, str]:
    """Return out-of-range SQL predicates by column name. Boundary values and nulls are valid."""
    ranges = {
        "latitude": LATITUDE_RANGE,
        "longitude": LONGITUDE_RANGE,
        settings.speed_column: SPEED_RANGE,
    }
    return {
        name: f"coalesce({quoted(name)} < {low} OR {quoted(name)} > {high}, false)"
        for name, (low, high) in ranges.items()
    }


def reading_error_flags(
    settings: ValidationSettings = DEFAULTS.validation,
) -> dict[str, Column]:
    """Return non-null, row-level error flags for telemetry readings, keyed by flag name."""
    out_of_range = out_of_range_sql(settings)
    return {
        "no_user": isnull("user_id"),
        "bad_latitude": expr(out_of_range["latitude"]),
        "bad_longitude": expr(out_of_range["longitude"]),
        "bad_speed": expr(out_of_range[settings.speed_column]),
    }


def validate_table(
    df: DataFrame,
    kind: str = "general",
    settings: ValidationSettings = DEFAULTS.validation,
) -> DataFrame:
    """Validate a table against the rules for its kind, with one report row per rule and column.

    Every table is checked for high null ratios and duplicate rows. A "sensor" table must also
    have the required columns and values within range; a "driving" table must have a label and no
    high-cardinality string column. `observed` holds the violation count, or the distinct count
    for the cardinality rule.
    """
    if kind not in TABLE_KINDS:
        raise ValueError(
            f"unknown kind of table {kind!r}; expected one of {TABLE_KINDS}"
        )
    columns = columns_except(df, ["row_id"])
    checks = [
        ("missing", name, _count_rows_sql(f"{quoted(name)} IS NULL"))
        for name in columns
    ]
    checks.append(("duplicates", WHOLE_TABLE, f"{_count_rows_sql('true')} - count(*)"))
    if kind == "sensor":
        for name in settings.required_sensor_columns:
            checks.append(("required", name, str(int(name not in columns))))
        for name, predicate in out_of_range_sql(settings).items():
            if name in columns:
                checks.append(("range", name, _count_rows_sql(predicate)))
    if kind == "driving":
        checks.append(("label", WHOLE_TABLE, str(int(not label_columns(df, settings)))))

    rules, checked_columns, count_exprs = map(list, zip(*checks, strict=True))
    counts_df = count_occurrences(df).agg(
        *aliased_exprs(
            n_rows=_count_rows_sql("true"), observed=f"array({', '.join(count_exprs)})"
        )
    )
    threshold_sql = (
        f"IF(rule = 'missing', n_rows * {double_sql(settings.max_null_ratio)}, 0)"
    )
    report_df = (
        counts_df.withColumns({"rule": lit(rules), "column_name": lit(checked_columns)})
        .selectExpr("inline(arrays_zip(rule, column_name, observed))", "n_rows")
        .selectExpr("*", f"observed <= {threshold_sql} AS passed")
    )
    if kind == "driving" and text_columns(df, exclude=()):
        report_df = union_tables(
            [report_df, _check_cardinality(df, settings).drop("ratio")]
        )
    return _add_is_valid(report_df)


def validate_training_table(
    df: DataFrame, settings: ValidationSettings = DEFAULTS.validation
) -> DataFrame:
    """Report the number of label columns and the cardinality of each string column."""
    label_count = len(label_columns(df, settings))
    report_df = create_local_dataframe(
        df.sparkSession,
        [("label", WHOLE_TABLE, label_count, None, label_count > 0)],
        "rule string, column_name string, observed long, ratio double, passed boolean",
    )
    if text_columns(df, exclude=()):
        report_df = union_tables(
            [report_df, _check_cardinality(df, settings).drop("n_rows")]
        )
    return _add_is_valid(report_df)


def label_columns(
    df: DataFrame, settings: ValidationSettings = DEFAULTS.validation
) -> list[str]:
    """Return the configured label columns that are present in `df`."""
    return [name for name in settings.label_columns if name in df.columns]


def _count_rows_sql(condition: str) -> str:
    return f"coalesce(sum({OCCURRENCE_COUNT_COL}) FILTER (WHERE {condition}), 0)"


def _check_cardinality(df: DataFrame, settings: ValidationSettings) -> DataFrame:
    return count_distinct_values(df, text_columns(df, exclude=())).selectExpr(
        "'cardinality' AS rule",
        "column_name",
        "distinct_count AS observed",
        "n_rows",
        "try_divide(distinct_count, n_rows) AS ratio",
        f"coalesce(ratio <= {double_sql(settings.max_distinct_ratio)}, true) AS passed",
    )


def _add_is_valid(report_df: DataFrame) -> DataFrame:
    return report_df.selectExpr("*", "bool_and(passed) OVER () AS is_valid")

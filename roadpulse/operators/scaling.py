"""Centring and scaling of numeric columns.

MLlib's scalers use the sample standard deviation and approximate quantiles. These use the
population standard deviation and exact, interpolated quartiles, and operate on scalar columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_pop

from roadpulse.functions.columns import double_sql, quoted
from roadpulse.operators.fitted import StateRecord, read_components
from roadpulse.operators.quantiles import exact_quantiles
from roadpulse.operators.selection import (
    to_double_array,
    melt,
    numeric_columns,
    replace_columns,
)
from roadpulse.runtime import run_concurrently

SCALING_METHODS = ("standard", "robust", "min_max")


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler with a centre and scale per column; both are None for an all-null column."""

    method: str
    parameters: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        method: str = "standard",
    ) -> Scaler:
        """Fit on the non-null values of `columns`, which defaults to all numeric measures.

        "standard" uses the mean and population standard deviation, "robust" the median and
        interquartile range, and "min_max" the minimum and range. A scale of 0 is replaced by 1.
        """
        if method not in SCALING_METHODS:
            raise ValueError(
                f"unknown scaling method {method!r}; expected one of {SCALING_METHODS}"
            )
        columns = numeric_columns(df) if columns is None else list(columns)
        raw_params = (
            _fit_robust_params(df, columns)
            if method == "robust"
            else _fit_params_from_moments(df, columns, method)
        )
        parameters = {
            name: (center, scale or 1.0) for name, (center, scale) in raw_params.items()
        }
        return cls(
            method, {name: parameters.get(name, (None, None)) for name in columns}
        )

    @classmethod
    def from_state(cls, state_df: DataFrame, method: str = "standard") -> Scaler:
        """Load a scaler from a state table, raising ValueError if none was fitted."""
        saved_params = read_components(state_df, method)[method]
        if not saved_params:
            raise ValueError(f"no {method} scaler has been fitted")
        return cls(
            method,
            {
                name: (params["center"], params["scale"])
                for name, params in saved_params.items()
            },
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns present in `df`, preserving nulls."""
        return replace_columns(df, self.expressions())

    def expressions(self) -> dict[str, str]:
        """Return the SQL scaling expression for each column."""
        return {
            name: f"({quoted(name)} - {double_sql(center)}) / {double_sql(scale)}"
            for name, (center, scale) in self.parameters.items()
        }

    def records(self) -> list[StateRecord]:
        """Serialise the scaler as state table records."""
        return [
            (self.method, name, param_name, value)
            for name, params in self.parameters.items()
            for param_name, value in zip(("center", "scale"), params, strict=True)
        ]


def _fit_robust_params(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    return {name: (median, q3 - q1) for name, (q1, median, q3) in quartiles.items()}


def _fit_params_from_moments(
    df: DataFrame, columns: Sequence[str], method: str
) -> dict[str, tuple[float, float]]:
    non_nullable = {field.name for field in df.schema if not field.nullable}
    vector_input_cols = [name for name in columns if name in non_nullable]
    vector_moments, column_moments = run_concurrently(
        lambda: _compute_vector_moments(df, vector_input_cols),
        lambda: _compute_column_moments(
            df, [name for name in columns if name not in non_nullable]
        ),
    )
    # Detect constant columns by min == max: floating-point error can make their stddev non-zero.
    return {
        name: (
            (low, high - low) if method == "min_max" or low == high else (mean, stddev)
        )
        for name, (mean, stddev, low, high) in (vector_moments | column_moments).items()
    }


def _compute_column_moments(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Sequence[float]]:
    """Compute the mean, population stddev, min and max of each column that has non-null values."""
    if not columns:
        return {}
    agg_exprs = [agg_fn("value") for agg_fn in (avg, stddev_pop, F.min, F.max)]
    moment_rows = melt(df, columns).groupBy("place").agg(*agg_exprs).collect()
    return {columns[col_idx]: moments for col_idx, *moments in moment_rows}


def _compute_vector_moments(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Sequence[float]]:
    """Compute the mean, population stddev, min and max of columns without nulls.

    Uses MLlib's `Summarizer`, which is several times faster than `_compute_column_moments`.
    """
    if not columns or df.isEmpty():
        return {}
    summarizer = Summarizer.metrics("count", "mean", "variance", "min", "max")
    count, *vectors = df.select(
        summarizer.summary(array_to_vector(to_double_array(columns)))
    ).first()[0]
    mean, variance, low, high = (vector.toArray() for vector in vectors)
    moments = np.column_stack(
        [mean, np.sqrt(variance * (count - 1) / count), low, high]
    )
    return dict(zip(columns, moments.tolist(), strict=True))

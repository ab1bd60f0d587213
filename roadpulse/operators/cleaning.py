"""Dropping sparse columns, imputing nulls and clamping outliers.

Fitting is separate from applying: `clean` returns the fitted `CleaningRules`, which can be saved
and applied unchanged to another DataFrame.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from roadpulse.functions.columns import column, double_sql, aliased_exprs, quoted
from roadpulse.operators.fitted import StateRecord, read_components
from roadpulse.operators.quantiles import exact_quantiles, compute_order_statistics
from roadpulse.operators.repeats import deduplicate_rows
from roadpulse.operators.selection import (
    KEYS_AND_LABEL,
    filter_names_by_keywords,
    numeric_columns,
    columns_except,
    replace_columns,
    text_columns,
)
from roadpulse.operators.series import (
    PartitionedSeries,
    last_non_null,
    get_partition_and_order_columns,
)
from roadpulse.runtime import checkpoint, run_concurrently, create_local_dataframe
from roadpulse.settings import DEFAULTS, CleaningSettings

# Fill value for a text column that is entirely null.
UNKNOWN_TEXT = "unknown"

QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class CleaningRules:
    """Columns to drop, and per-column imputation values and outlier fences.

    Modes are stored as strings and cast to the column's type when they are applied.
    """

    dropped: tuple[str, ...] = ()
    medians: Mapping[str, float] = field(default_factory=dict)
    modes: Mapping[str, str] = field(default_factory=dict)
    fences: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def carried(self, settings: CleaningSettings) -> list[str]:
        """Return the columns that are forward-filled before median imputation."""
        return filter_names_by_keywords(self.medians, settings.carry_forward_keywords)

    def fill(self, df: DataFrame) -> DataFrame:
        """Drop the sparse columns and impute nulls. Imputed numeric columns become doubles."""
        dtypes = dict(df.dtypes)
        median_exprs = {
            name: f"coalesce({quoted(name)}, {double_sql(median)})"
            for name, median in self.medians.items()
        }
        mode_exprs = {
            name: coalesce(column(name), lit(mode).cast(dtypes[name]))
            for name, mode in self.modes.items()
            if name in dtypes
        }
        return replace_columns(df.drop(*self.dropped), median_exprs).withColumns(
            mode_exprs
        )

    def clamp(self, df: DataFrame) -> DataFrame:
        """Clamp outliers to the nearest fence. No rows are removed, and nulls stay null."""
        nullable_cols = {
            struct_field.name for struct_field in df.schema if struct_field.nullable
        }
        clamp_exprs = {}
        for name, fences in self.fences.items():
            value, (low, high) = quoted(name), map(double_sql, fences)
            # Referencing an imputed column only once lets Spark collapse the fill and clamp projections.
            clamped = f"least(greatest({value}, {low}), {high})"
            clamp_exprs[name] = (
                f"IF({value} IS NULL, NULL, {clamped})"
                if name in nullable_cols
                else clamped
            )
        return replace_columns(df, clamp_exprs)

    def apply(
        self, df: DataFrame, settings: CleaningSettings = DEFAULTS.cleaning
    ) -> DataFrame:
        """Apply these rules to another DataFrame without refitting."""
        forward_filled = forward_fill(
            df, [n for n in self.carried(settings) if n in df.columns]
        )
        return self.clamp(deduplicate_rows(self.fill(forward_filled)))

    def records(self) -> list[StateRecord]:
        """Serialise the rules to state table records."""
        return [
            *[("dropped", name, "name", None) for name in self.dropped],
            *[
                ("median", name, "value", median)
                for name, median in self.medians.items()
            ],
            *[("mode", name, mode, None) for name, mode in self.modes.items()],
            *[("fence", name, "lower", low) for name, (low, _) in self.fences.items()],
            *[
                ("fence", name, "upper", high)
                for name, (_, high) in self.fences.items()
            ],
        ]

    @classmethod
    def from_state(cls, state: DataFrame) -> CleaningRules:
        """Load the rules from a state table."""
        components = read_components(state, "dropped", "median", "mode", "fence")
        return cls(
            dropped=tuple(components["dropped"]),
            medians={
                name: items["value"] for name, items in components["median"].items()
            },
            modes={
                name: next(iter(items)) for name, items in components["mode"].items()
            },
            fences={
                name: (items["lower"], items["upper"])
                for name, items in components["fence"].items()
            },
        )


@dataclass(frozen=True)
class NullCounts:
    """A DataFrame's row count and per-column null counts."""

    row_count: int
    nulls: Mapping[str, int]

    def sparse_columns(self, max_ratio: float) -> tuple[str, ...]:
        """Return the columns whose null ratio is strictly above `max_ratio`."""
        return tuple(
            name
            for name, n in self.nulls.items()
            if n and n / self.row_count > max_ratio
        )


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned data, the fitted rules, and the null counts needed for reporting."""

    rules: CleaningRules
    unclamped: DataFrame
    gaps: NullCounts

    @property
    def rows(self) -> DataFrame:
        """The cleaned rows."""
        return self.rules.clamp(self.unclamped)

    def report(self) -> DataFrame:
        """Return the number of affected cells or rows per cleaning step and column."""
        outlier_exprs = [
            f"count_if({quoted(name)} < {double_sql(low)} OR {quoted(name)} > {double_sql(high)})"
            for name, (low, high) in self.rules.fences.items()
        ]
        output_count, *outlier_counts = self.unclamped.selectExpr(
            "count(*)", *outlier_exprs
        ).first()
        imputed_cols = [*self.rules.medians, *self.rules.modes]
        records = [
            *[
                ("dropped_column", name, self.gaps.row_count)
                for name in self.rules.dropped
            ],
            *[("filled_cells", name, self.gaps.nulls[name]) for name in imputed_cols],
            ("removed_rows", "*", self.gaps.row_count - output_count),
            *[
                ("clamped_values", *pair)
                for pair in zip(self.rules.fences, outlier_counts, strict=True)
            ],
        ]
        schema = "step string, column_name string, affected long"
        return create_local_dataframe(
            self.unclamped.sparkSession, records, schema
        ).coalesce(1)


def clean(
    df: DataFrame,
    settings: CleaningSettings = DEFAULTS.cleaning,
    protected_cols: Collection[str] = KEYS_AND_LABEL,
) -> CleaningResult:
    """Drop sparse columns, impute nulls, deduplicate rows and clamp outliers, in that order.

    Speeds and accelerations are forward-filled per user. Remaining numeric nulls are imputed with
    the median of the original column, and other nulls with its mode. Fences are fitted on the
    imputed, deduplicated rows. Columns in `protected_cols` are never modified.
    """
    rules, null_counts = fit_imputation(df, settings, protected_cols)
    ffill_cols = [name for name in rules.carried(settings) if null_counts.nulls[name]]
    deduplicated = checkpoint(
        deduplicate_rows(rules.fill(forward_fill(df, ffill_cols)))
    )
    fences = fit_fences(
        deduplicated,
        numeric_columns(deduplicated, protected_cols),
        settings.iqr_multiplier,
    )
    return CleaningResult(replace(rules, fences=fences), deduplicated, null_counts)


def fit_imputation(
    df: DataFrame,
    settings: CleaningSettings,
    protected_cols: Collection[str],
    fence_sources: Mapping[str, str] | None = None,
    narrow_df: DataFrame | None = None,
) -> tuple[CleaningRules, NullCounts]:
    """Find the sparse columns and compute medians and modes for the rest.

    The same passes fit fences for the keys of `fence_sources`. Each key maps to the column holding
    its values just before median imputation: itself, or a protected, forward-filled copy.
    `narrow_df` has the same rows as `df` but is cheaper to scan and may omit numeric columns.
    """
    fence_sources, narrow_df = fence_sources or {}, (
        df if narrow_df is None else narrow_df
    )
    numeric_cols = numeric_columns(df, protected_cols)
    non_numeric_cols = columns_except(df, [*protected_cols, *numeric_cols])
    quantile_cols = list(dict.fromkeys([*numeric_cols, *fence_sources.values()]))
    order_stats, (row_count, counts, modes) = run_concurrently(
        lambda: compute_order_statistics(
            df, quantile_cols, [0.5], QUARTILES if fence_sources else (), narrow_df
        ),
        lambda: _count_values(narrow_df, non_numeric_cols),
    )
    non_null_counts = {name: order_stats[name].count for name in numeric_cols} | counts
    null_counts = NullCounts(
        row_count, {name: row_count - count for name, count in non_null_counts.items()}
    )
    medians = {
        name: order_stats[name].quantile(0.5)
        for name in numeric_cols
        if non_null_counts[name]
    }
    modes = dict.fromkeys(text_columns(df, protected_cols), UNKNOWN_TEXT) | modes
    dropped = null_counts.sparse_columns(settings.drop_above_null_ratio)
    medians, fences = _omit_keys(medians, dropped), {}
    for name, median in medians.items():
        if name in fence_sources:
            q1, q3 = (
                order_stats[fence_sources[name]].filled_quantile(q, median, row_count)
                for q in QUARTILES
            )
            fences[name] = tukey_fences(q1, q3, settings.iqr_multiplier)
    return (
        CleaningRules(dropped, medians, _omit_keys(modes, dropped), fences),
        null_counts,
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each column's non-null mode, if any, as a string. Ties go to the lowest value."""
    return _count_values(df, columns)[2]


def _count_values(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, int], dict[str, str]]:
    """Compute the row count and each column's non-null count and mode in a single scan."""
    if not columns:
        return df.count(), {}, {}
    quoted_cols = [quoted(name) for name in columns]
    value_counts = df.groupingSets([[col] for col in quoted_cols], *quoted_cols).agg(
        *aliased_exprs(_n="count(*)")
    )
    summary_exprs = [
        f"""struct(coalesce(sum(_n) FILTER (WHERE {col} IS NOT NULL), 0) AS known,
                   string((min(struct(-_n, {col} AS v)) FILTER (WHERE {col} IS NOT NULL)).v))"""
        for col in quoted_cols
    ]
    cell_count, *summaries = value_counts.selectExpr(
        "coalesce(sum(_n), 0)", *summary_exprs
    ).first()
    modes = {
        name: mode for name, (_, mode) in zip(columns, summaries) if mode is not None
    }
    return (
        cell_count // len(columns),
        {name: summary.known for name, summary in zip(columns, summaries)},
        modes,
    )


def forward_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the user's last non-null value. Rows with a null `user_id` are not filled.

    A DataFrame with no `user_id` column is treated as a single series. One with no ordering
    columns is returned unchanged.
    """
    partition_by, order_by = get_partition_and_order_columns(df)
    if not columns or not order_by:
        return df
    ffill_exprs = {f"_carried_{name}": last_non_null(quoted(name)) for name in columns}
    forward_filled = (
        PartitionedSeries.of(df, partition_by, order_by).running(ffill_exprs).rows
    )
    fill_condition = "user_id IS NOT NULL" if partition_by else "true"
    replacements = {
        name: f"IF({fill_condition}, {quoted(temp_col)}, {quoted(name)})"
        for name, temp_col in zip(columns, ffill_exprs, strict=True)
    }
    return replace_columns(forward_filled, replacements).drop(*ffill_exprs)


def tukey_fences(q1: float, q3: float, multiplier: float) -> tuple[float, float]:
    """Return Tukey's fences, `multiplier` interquartile ranges beyond the quartiles."""
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def fit_fences(
    df: DataFrame, columns: Sequence[str], multiplier: float
) -> dict[str, tuple[float, float]]:
    """Compute outlier fences from exact quartiles for each numeric column with non-null values."""
    quartiles = exact_quantiles(df, columns, QUARTILES)
    return {
        name: tukey_fences(q1, q3, multiplier) for name, (q1, q3) in quartiles.items()
    }


def _omit_keys(mapping: Mapping, keys: Collection[str]) -> dict:
    return {key: value for key, value in mapping.items() if key not in keys}

"""Tests for the cleaning rules and the jobs that build the wide feature tables."""

import numpy as np
import pandas as pd

from roadpulse.operators.cleaning import clean
from roadpulse.operators.features import FLAG_FEATURES, ROLLING_FLAG_FEATURES
from roadpulse.operators.selection import KEYS_AND_LABEL
from roadpulse.runtime import create_local_dataframe
from roadpulse.sources.tables import read_table
from tests.helpers import values, write_table


def test_clean_imputes_nulls_and_clips_outliers(spark):
    columns = {
        "row_id long": [0, 1, 2, 3, 4],
        "speed double": [None, 10.0, None, 30.0, None],
        "`acc.x` double": [None, 10.0, 12.0, 30.0, 28.0],
        "weather string": ["b", "b", "a", "a", None],
        "size long": [1, 2, 3, 4, 100],
        "altitude double": [1.0, None, None, None, None],
        "target long": [0, 0, None, 0, 1],
    }
    cleaned = clean(
        create_local_dataframe(spark, zip(*columns.values()), ", ".join(columns))
    )
    assert "altitude" not in cleaned.rows.columns
    assert values(cleaned.rows, "speed") == [20, 10, 10, 30, 30]
    assert values(cleaned.rows, "acc.x") == [20, 10, 12, 30, 28]
    assert values(cleaned.rows, "weather") == ["b", "b", "a", "a", "a"]
    assert values(cleaned.rows, "size") == [1, 2, 3, 4, 7]
    assert values(cleaned.rows, "target") == [0, 0, None, 0, 1]
    assert {tuple(row) for row in cleaned.report().where("affected > 0").collect()} == {
        ("dropped_column", "altitude", 5),
        ("filled_cells", "speed", 3),
        ("filled_cells", "acc.x", 1),
        ("filled_cells", "weather", 1),
        ("clamped_values", "size", 1),
    }


def test_drops_column_only_above_null_ratio_threshold(spark):
    records = [(i, i if i < 3 else None, i if i < 2 else None) for i in range(10)]
    assert clean(
        create_local_dataframe(spark, records, "id long, a long, b long")
    ).rules.dropped == ("b",)


def clean_in_pandas(features_pdf):
    pdf = features_pdf.sort_values(
        ["user_id", "timestamp", "row_id"], ignore_index=True
    )
    for name in pdf.columns.difference([*KEYS_AND_LABEL, *FLAG_FEATURES]):
        column = pdf[name]
        if not pd.api.types.is_numeric_dtype(column):
            pdf[name] = column.fillna(column.mode().min())
            continue
        use_forward_fill = "speed" in name or "acceleration" in name
        forward_filled = (
            column.groupby(pdf.user_id).ffill() if use_forward_fill else column
        )
        imputed = forward_filled.fillna(column.median())
        q1, q3 = imputed.quantile([0.25, 0.75])
        clip_bounds = (
            (None, None)
            if name in ROLLING_FLAG_FEATURES
            else (2.5 * q1 - 1.5 * q3, 2.5 * q3 - 1.5 * q1)
        )
        pdf[name] = imputed.astype(float).clip(*clip_bounds)
    return pdf.sort_values("row_id", ignore_index=True)

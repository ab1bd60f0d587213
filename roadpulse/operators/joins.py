"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, lit, struct, when

from roadpulse.functions.clock import seconds_interval
from roadpulse.functions.columns import quoted
from roadpulse.operators.selection import (
    drop_null_rows,
    columns_except,
    union_tables,
    text_columns,
)
from roadpulse.operators.series import PartitionedSeries, last_non_null
from roadpulse.operators.skew import key_hash_sql, sample_for_slicing
from roadpulse.runtime import get_broadcast_threshold, create_local_dataframe

_READING_KEYS = ("user_id", "timestamp", "row_id")


def is_broadcastable(df: DataFrame) -> bool:
    """Scan a table of numeric and string columns to check if it fits the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    string_sizes = [
        f"coalesce(octet_length({quoted(name)}), 0)" for name in text_columns(df, ())
    ]
    row_bytes = " + ".join([str(8 * (len(df.columns) + 1)), *string_sizes])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= threshold


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], is_small: bool | None = None
) -> DataFrame:
    """Left-join `df` to a lookup table that has one row per join key.

    The lookup table is broadcast if it is small enough; pass `is_small` to reuse a size check.
    Otherwise both sides are shuffled: each hot key is salted across several tasks, and its lookup
    row is replicated for each salt value.
    """
    join_keys = list(on)
    if is_broadcastable(lookup_df) if is_small is None else is_small:
        return df.join(broadcast(lookup_df), join_keys, "left")
    hot_keys = _find_hot_keys(df, join_keys)
    if not hot_keys:
        return df.join(lookup_df.hint("merge"), join_keys, "left")

    # Safe to broadcast: there is at most one row per slice, and the slice count is capped.
    salts_df = broadcast(
        create_local_dataframe(df.sparkSession, hot_keys, "_key long, _salts long")
    )

    def add_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
        keyed_df = side_df.withColumn("_key", expr(key_hash_sql(join_keys))).join(
            salts_df, "_key", "left"
        )
        return keyed_df.selectExpr(
            *map(quoted, side_df.columns), f"{salt_sql} AS _salt"
        )

    id_cols = ["row_id"] if "row_id" in df.columns else df.columns
    left_df = add_salt(df, f"pmod({key_hash_sql(id_cols)}, coalesce(_salts, 1))")
    right_df = add_salt(lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return left_df.join(right_df.hint("merge"), [*join_keys, "_salt"], "left").drop(
        "_salt"
    )


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> list[Row]:
    """Return the hash and estimated slice count of each key that spans more than one slice."""
    sample_result = sample_for_slicing(df, df.count())
    if sample_result is None:
        return []
    sample_df, samples_per_slice = sample_result
    slice_counts_df = sample_df.groupBy(expr(key_hash_sql(join_keys))).agg(
        expr(f"ceil(count(*) / {samples_per_slice}) n")
    )
    return slice_counts_df.filter("n > 1").collect()


def asof_join(
    readings: DataFrame, feeds: Mapping[str, tuple[DataFrame, int]]
) -> DataFrame:
    """As-of join each reading to the same user's latest row in each of the other feeds.

    `feeds` maps a name to a feed and its tolerance: the maximum age of a match, in seconds. A match
    is at or before the reading's timestamp, with ties broken by the highest `row_id`. The feed's
    value columns and `<name>_row_id` are added, and are null for unmatched readings. Rows with a
    null `user_id` or `timestamp` are dropped.

    The feeds are unioned into one timeline per user and forward-filled, so the join takes a single
    shuffle and scales linearly regardless of a user's sampling rate.
    """
    input_dfs = [readings.withColumn("_asks", lit(True))]
    for name, (feed, _) in feeds.items():
        row_struct = struct(*map(quoted, columns_except(feed, ["user_id"]))).alias(
            f"_{name}"
        )
        input_dfs.append(
            feed.select(*_READING_KEYS, lit(False).alias("_asks"), row_struct)
        )
    timeline_df = drop_null_rows(union_tables(input_dfs), "user_id", "timestamp")
    filled = PartitionedSeries.of(
        timeline_df, order_by=("timestamp", "_asks", "row_id")
    ).running({f"_{name}": last_non_null(quoted(f"_{name}")) for name in feeds})

    joined_df = filled.rows.filter("_asks")
    feed_exprs = []
    for name, (feed, max_age) in feeds.items():
        latest = col(f"_{name}")
        is_fresh = latest["timestamp"] >= col("timestamp") - seconds_interval(max_age)
        joined_df = joined_df.withColumn(f"_{name}", when(is_fresh, latest))
        feed_exprs.append(f"_{name}.row_id AS {name}_row_id")
        feed_exprs += [
            f"_{name}.{quoted(column)}"
            for column in columns_except(feed, _READING_KEYS)
        ]
    return joined_df.selectExpr(*map(quoted, readings.columns), *feed_exprs)

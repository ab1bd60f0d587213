"""Trip anomaly detection against a baseline of normal driving.

The model learns transition counts between grid cells and a speed baseline for each cell. A trip is
scored on how unlikely its transitions are, how far its speeds deviate from the local baseline, and
how far its GPS-implied speed exceeds its reported speed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from roadpulse.functions.columns import double_sql, aliased_exprs
from roadpulse.functions.geo import grid_cell
from roadpulse.functions.speed import KMH_PER_METRE_PER_SECOND, plausible_speed
from roadpulse.operators.fitted import load_state, create_state_table
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.scaling import Scaler
from roadpulse.operators.trips import sessionize_trips
from roadpulse.runtime import checkpoint, run_concurrently
from roadpulse.sources.tables import Output

CELLS_PER_DEGREE = 100
# Smoothing prior: a car is assumed able to reach any cell in a 7x7 grid by its next GPS fix.
REACHABLE_CELLS = 49
# Pseudo-count of GPS fixes that shrinks each cell's speed baseline towards the global one.
PRIOR_FIXES = 5
# Below this many km/h, a difference between implied and reported speed is GPS noise.
SPEED_NOISE_KMH = 30
# A trip more than this many interquartile ranges above the median is anomalous. The IQR has a
# floor, otherwise trivial differences would be inflated for a near-constant metric.
ANOMALY_THRESHOLD = 3.0
MIN_SPREAD = 0.5

MEASURES = {
    "path_surprise": "path",
    "speed_deviation": "speed",
    "position_jump": "jump",
}

_CELL = ["cell_lat", "cell_lon"]
_FROM_CELL = ["from_lat", "from_lon"]
_TRIP = ["user_id", "trip_no"]


def build_trip_steps(fixes: DataFrame, gap_seconds: int) -> DataFrame:
    """Return each valid GPS fix with its trip, its grid cell and the previous cell, if any."""
    trips = sessionize_trips(
        fixes.withColumn("speed_kmh", plausible_speed(col("speed_kmh"))), gap_seconds
    )
    current_cell = grid_cell(col("latitude"), col("longitude"), CELLS_PER_DEGREE)
    previous_cell = grid_cell(
        col("previous_latitude"), col("previous_longitude"), CELLS_PER_DEGREE
    )
    origin_cell = [
        when(isnotnull("distance_m"), index) for index in previous_cell.values()
    ]
    cell_cols = current_cell | dict(zip(_FROM_CELL, origin_cell, strict=True))
    return trips.withColumns(cell_cols).select(
        *_TRIP, "timestamp", "speed_kmh", "distance_m", "seconds", *cell_cols
    )


@dataclass(frozen=True)
class RouteModel:
    """Cell transition counts, per-cell speed baselines, and scalers for speed and trip metrics."""

    moves: DataFrame
    cells: DataFrame
    overall_speed: Scaler
    typical_trip: Scaler

    @classmethod
    def fit(cls, steps: DataFrame) -> tuple[RouteModel, DataFrame]:
        """Fit on checkpointed `build_trip_steps` output and return the model and the trip scores.

        Transitions are scored with leave-one-out counts, otherwise a route that was driven only
        once would inflate its own probability.
        """
        transitions, speed_scaler = run_concurrently(
            lambda: checkpoint(_count_transitions(steps)),
            lambda: Scaler.fit(steps, ["speed_kmh"]),
        )
        smoothed_count = f"(count(speed_kmh) + {PRIOR_FIXES})"
        sum_of_squares = "coalesce(var_pop(speed_kmh), 0) * count(speed_kmh)"
        baseline_exprs = aliased_exprs(
            usual_speed=f"coalesce(sum(speed_kmh), 0) / {smoothed_count}",
            speed_spread=f"sqrt(({sum_of_squares} + {PRIOR_FIXES}) / {smoothed_count})",
        )
        standardised = speed_scaler.apply(steps)
        cell_stats = checkpoint(standardised.groupBy(*_CELL).agg(*baseline_exprs))
        trip_metrics = checkpoint(
            _compute_trip_metrics(
                steps, transitions, cell_stats, speed_scaler, own_share=1
            )
        )
        model = cls(
            transitions,
            cell_stats,
            speed_scaler,
            Scaler.fit(trip_metrics, list(MEASURES), "robust"),
        )
        return model, model._rate(trip_metrics)

    @classmethod
    def load(cls, model_dir: Output) -> RouteModel:
        """Load a model written by `save`."""
        transitions, cell_stats = (
            model_dir.spark.read.parquet(model_dir.path(name))
            for name in ("moves", "cells")
        )
        state = load_state(model_dir.spark, model_dir.path("scalers"))
        return cls(
            transitions,
            cell_stats,
            Scaler.from_state(state),
            Scaler.from_state(state, "robust"),
        )

    def save(self, model_dir: Output) -> None:
        """Write the model's three tables."""
        records = [*self.overall_speed.records(), *self.typical_trip.records()]
        scalers = create_state_table(model_dir.spark, records)
        model_dir.save_all(
            {"moves": self.moves, "cells": self.cells, "scalers": scalers}
        )

    def score(self, steps: DataFrame) -> DataFrame:
        """Score trips that were not in the training data."""
        return self._rate(
            _compute_trip_metrics(steps, self.moves, self.cells, self.overall_speed, 0)
        )

    def _rate(self, trip_metrics: DataFrame) -> DataFrame:
        excesses_sql = ", ".join(
            f"struct(greatest({name} - {double_sql(center)}, 0)"
            f" / greatest({double_sql(scale)}, {MIN_SPREAD}) AS size, '{MEASURES[name]}' AS reason)"
            for name, (center, scale) in self.typical_trip.parameters.items()
        )
        return trip_metrics.withColumn(
            "excesses", expr(f"array({excesses_sql})")
        ).selectExpr(
            *trip_metrics.columns,
            "sqrt(aggregate(excesses, 0d, (sum, e) -> sum + e.size * e.size)) AS anomaly_score",
            f"anomaly_score > {ANOMALY_THRESHOLD} AS is_anomaly",
            "IF(is_anomaly, array_max(excesses).reason, NULL) AS main_reason",
        )


def _count_transitions(steps: DataFrame) -> DataFrame:
    """Count distinct trips per transition, and add the total of those counts per origin cell."""
    trip_transitions = (
        steps.filter("from_lat IS NOT NULL")
        .select(*_TRIP, *_FROM_CELL, *_CELL)
        .distinct()
    )
    counts = trip_transitions.groupBy(*_FROM_CELL, *_CELL).agg(
        *aliased_exprs(trips="count(*)")
    )
    return counts.join(
        counts.groupBy(*_FROM_CELL).agg(*aliased_exprs(departures="sum(trips)")),
        _FROM_CELL,
    )


def _compute_trip_metrics(
    steps: DataFrame,
    transitions: DataFrame,
    cell_stats: DataFrame,
    speed_scaler: Scaler,
    own_share: int,
) -> DataFrame:
    departures = transitions.select(*_FROM_CELL, "departures").distinct()
    enriched = speed_scaler.apply(steps.withColumn("reported_kmh", col("speed_kmh")))
    enriched = lookup_join(
        enriched, transitions.drop("departures"), [*_FROM_CELL, *_CELL]
    )
    enriched = lookup_join(
        lookup_join(enriched, departures, _FROM_CELL), cell_stats, _CELL
    )

    transition_prob = (
        f"(coalesce(trips - {own_share}, 0) + 1 / {REACHABLE_CELLS})"
        f" / (coalesce(departures - {own_share}, 0) + 1)"
    )
    implied_kmh = (
        f"{double_sql(KMH_PER_METRE_PER_SECOND)} * distance_m / greatest(seconds, 1)"
    )
    jump_ratio = f"({implied_kmh}) / (2 * reported_kmh + {SPEED_NOISE_KMH})"
    return enriched.groupBy(*_TRIP).agg(
        *aliased_exprs(
            start_time="min(timestamp)",
            end_time="max(timestamp)",
            fixes="count(*)",
            distance_m="coalesce(sum(distance_m), 0)",
            path_surprise=f"avg(IF(from_lat IS NULL, NULL, -ln({transition_prob})))",
            speed_deviation="""sqrt(avg(pow(
                (speed_kmh - coalesce(usual_speed, 0)) / coalesce(speed_spread, 1), 2)))""",
            position_jump=f"log2(greatest(max({jump_ratio}), 1))",
        )
    )

"""Driver safety estimation from unlabelled sensor feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    nullif,
    when,
    zip_with,
)

from roadpulse.functions.clock import is_night, is_weekend
from roadpulse.functions.motion import angular_velocity, linear_acceleration
from roadpulse.functions.speed import plausible_speed
from roadpulse.models.inputs import Preparation
from roadpulse.operators.features import add_speed_change, to_user_series
from roadpulse.operators.fitted import StateRecord, read_components
from roadpulse.operators.selection import drop_null_rows
from roadpulse.settings import FeatureSettings

# Shrinkage pseudo-count: a mean over this many readings gets a weight of 0.5.
PRIOR_READINGS = 20
# Larger accelerations (m/s^2), turn rates (rad/s) and speed changes (km/h) are sensor spikes.
MAX_ACCELERATION = 10.0
MAX_TURN_RATE = 5.0
MAX_SPEED_CHANGE = 30.0
RIDGE_PENALTY = 0.005


def build_driving_profiles(
    speeds: DataFrame, motion: DataFrame, fixes: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Return one row of mean driving metrics for each user who appears in any feed."""
    speed = plausible_speed(col("speed_kmh"))
    speed_limit = nullif("speed_limit", lit(0))
    speed_change = col("speed_change")
    turn_rate = angular_velocity()
    timestamp = col("timestamp")

    def mask_spikes(value: Column, threshold: float) -> Column:
        return when(value < threshold, value)

    feed_profiles = [
        _shrunk_means(
            add_speed_change(to_user_series(speeds)).rows,
            braking=speed_change < settings.harsh_braking,
            accelerating=speed_change > settings.harsh_acceleration,
            unsteadiness=mask_spikes(F.abs(speed_change), MAX_SPEED_CHANGE),
            speeding=speed > speed_limit,
            limit_ratio=speed / speed_limit,
        ),
        _shrunk_means(
            motion,
            sharp_turns=turn_rate > settings.sharp_turn,
            turn_rate=mask_spikes(turn_rate, MAX_TURN_RATE),
            acceleration=mask_spikes(linear_acceleration(), MAX_ACCELERATION),
        ),
        _shrunk_means(
            fixes, speed=speed, night=is_night(timestamp), weekend=is_weekend(timestamp)
        ),
    ]
    return reduce(
        lambda left, right: left.join(right, "user_id", "full"), feed_profiles
    ).fillna(0.0)


def _shrunk_means(readings: DataFrame, **metrics: Column) -> DataFrame:
    """Return each metric's per-user mean shrunk towards 0, and its weight as `<name>_trust`.

    Given both, a linear model can learn to shrink users with few readings towards the global mean.
    """
    agg_exprs = []
    for name, value in metrics.items():
        smoothed_count = count(value) + PRIOR_READINGS
        agg_exprs.append((F.sum(value.cast("double")) / smoothed_count).alias(name))
        agg_exprs.append((count(value) / smoothed_count).alias(f"{name}_trust"))
    return drop_null_rows(readings, "user_id").groupBy("user_id").agg(*agg_exprs)


@dataclass(frozen=True)
class SafetyModel:
    """A ridge regression that predicts the fraction of safe readings from a driving profile."""

    preparation: Preparation
    coefficients: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(cls, users: DataFrame, features: Sequence[str]) -> SafetyModel:
        """Fit to `observed_safety`, giving more weight to users with more `labelled_readings`."""
        labelled_users = users.filter("labelled_readings > 0")
        if labelled_users.isEmpty():
            raise ValueError("no training user has a labelled reading")
        preparation = Preparation.fit(labelled_users, features)
        examples = labelled_users.select(
            preparation.vector().alias("features"),
            col("observed_safety").alias("label"),
            expr(
                f"labelled_readings / (labelled_readings + {PRIOR_READINGS}) AS trust"
            ),
        )
        model = LinearRegression(regParam=RIDGE_PENALTY, weightCol="trust").fit(
            examples
        )
        return cls(
            preparation,
            dict(zip(features, model.coefficients.tolist())),
            model.intercept,
        )

    @classmethod
    def from_state(cls, state: DataFrame) -> SafetyModel:
        """Load the model from a state table."""
        components = read_components(state, "coefficient", "intercept")
        coefficients = {
            name: items["value"] for name, items in components["coefficient"].items()
        }
        intercept = components["intercept"]["observed_safety"]["value"]
        return cls(Preparation.from_state(state), coefficients, intercept)

    def records(self) -> list[StateRecord]:
        """Serialise the model to state table records."""
        return [
            *[
                ("coefficient", name, "value", value)
                for name, value in self.coefficients.items()
            ],
            ("intercept", "observed_safety", "value", self.intercept),
            *self.preparation.records(),
        ]

    def prediction(self) -> Column:
        """Return the predicted safety of a profile, clamped to [0, 1]."""
        weights = lit([self.coefficients[name] for name in self.preparation.names])
        terms = zip_with(
            vector_to_array(self.preparation.vector()), weights, lambda x, w: x * w
        )
        estimate = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        return least(greatest(estimate, lit(0.0)), lit(1.0))

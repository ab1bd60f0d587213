"""Library configuration, grouped by pipeline stage."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from pathlib import Path
from typing import Any


@dataclass(frozen=True)
class FeatureSettings:
    """Event thresholds and window sizes.

    The harsh thresholds apply to the speed change in km/h between consecutive readings; only the
    time-based event detector treats them as m/s^2. `sharp_turn` is in rad/s and the default speed
    limits are in km/h.
    """

    harsh_braking: float = -3.0
    harsh_acceleration: float = 3.0
    sharp_turn: float = 2.0
    speed_rows: int = 5
    acceleration_rows: int = 10
    position_rows: int = 20
    rolling_rows: int = 10
    event_rows: int = 50
    window_seconds: tuple[int, ...] = (5, 30, 300)
    trip_gap_seconds: int = 300
    speed_max_age_seconds: int = 5
    fix_max_age_seconds: int = 60
    urban_limit: int = 60
    highway_limit: int = 100


@dataclass(frozen=True)
class CleaningSettings:
    """Settings for dropping sparse columns, forward-filling nulls and detecting outliers."""

    drop_above_null_ratio: float = 0.7
    carry_forward_keywords: tuple[str, ...] = ("speed", "acceleration")
    iqr_multiplier: float = 1.5


@dataclass(frozen=True)
class ValidationSettings:
    """Data quality thresholds and expected columns for sensor and training tables."""

    max_null_ratio: float = 0.5
    max_distinct_ratio: float = 0.8
    speed_column: str = "speed_kmh"
    required_sensor_columns: tuple[str, ...] = (
        "acceleration_x",
        "acceleration_y",
        "acceleration_z",
        "gyro_x",
        "gyro_y",
        "gyro_z",
        "speed",
        "latitude",
        "longitude",
    )
    label_columns: tuple[str, ...] = ("target", "safe_score", "risk_score", "accident")


@dataclass(frozen=True)
class SplitSettings:
    """Holdout fractions of all labelled rows, cross-validation folds and the global random seed."""

    test_share: float = 0.2
    validation_share: float = 0.2
    folds: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        holdout_fractions = (self.test_share, self.validation_share)
        if min(holdout_fractions) < 0 or sum(holdout_fractions) >= 1:
            raise ValueError(
                "held-out shares must not be negative and must leave rows to train on"
            )
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree hyperparameters.

    Training stops at `max_trees`, or early if validation loss does not improve for `patience`
    consecutive trees. Trees after the best iteration are discarded.
    """

    max_trees: int = 1000
    patience: int = 10
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 20


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    trees: int = 30
    max_depth: int = 6
    min_leaf_rows: int = 5


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters.

    L2 regularization adds `penalty` times the sum of squared coefficients to the loss.
    """

    penalty: float = 0.005
    balance_classes: bool = False
    tolerance: float = 1e-6


@dataclass(frozen=True)
class NetworkSettings:
    """Multilayer perceptron hyperparameters. `batch_rows` is the batch size per worker."""

    hidden_units: tuple[int, ...] = (512, 256, 128, 64)
    dropout: float = 0.3
    learning_rate: float = 0.001
    batch_rows: int = 256
    steps_between_averages: int = 16
    max_epochs: int = 100
    patience: int = 10


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter search limits. The search runs until its trial or time budget is exhausted.

    Trials use up to `sample_rows` training rows. The best configuration is then refit on all rows.
    """

    max_trials: int = 100
    max_seconds: float = 3600.0
    wave_trials: int = 25
    sample_rows: int = 50_000


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and micro-batch size settings for streaming queries.

    Without `trigger_interval`, a query processes the available files and stops. With an interval
    such as "30 seconds", it runs until stopped. A backlog is processed in micro-batches of about
    `bytes_per_batch` bytes, or `files_per_batch` files if set.
    """

    bytes_per_batch: int = 4 << 30
    files_per_batch: int | None = None
    trigger_interval: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration."""

    features: FeatureSettings = FeatureSettings()
    cleaning: CleaningSettings = CleaningSettings()
    validation: ValidationSettings = ValidationSettings()
    split: SplitSettings = SplitSettings()
    boosting: BoostingSettings = BoostingSettings()
    forest: ForestSettings = ForestSettings()
    logistic: LogisticSettings = LogisticSettings()
    network: NetworkSettings = NetworkSettings()
    search: SearchSettings = SearchSettings()
    stream: StreamSettings = StreamSettings()

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load a JSON or YAML file on top of the defaults. Unknown keys raise ValueError."""
        text = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix == ".json":
            return _apply_overrides(cls(), json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ImportError(
                "YAML settings need PyYAML; JSON settings do not"
            ) from error
        return _apply_overrides(cls(), yaml.safe_load(text) or {})


def _apply_overrides(defaults: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = set(overrides) - {field.name for field in fields(defaults)}
    if unknown_keys:
        raise ValueError(
            f"unknown settings in {type(defaults).__name__}: {sorted(unknown_keys)}"
        )
    changes = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(defaults, name)):
            changes[name] = _apply_overrides(getattr(defaults, name), value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes)


DEFAULTS = Settings()

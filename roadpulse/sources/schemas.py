"""Schema definitions for the raw tables and their delivered CSV files."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from roadpulse.functions.motion import ACC_AXES, GYRO_AXES


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _numbered_fields(data_type: DataType, prefix: str, count: int) -> list[StructField]:
    return _fields(data_type, *[f"{prefix}_{i:02d}" for i in range(1, count + 1)])


_READING_FIELDS = _fields(LongType(), "row_id", "user_id") + _fields(
    TimestampNTZType(), "timestamp"
)
_SPEED_FIELDS = _fields(DoubleType(), "speed_kmh") + _fields(LongType(), "speed_limit")
_MOTION_FIELDS = _fields(DoubleType(), *ACC_AXES, *GYRO_AXES)
_POSITION_FIELDS = _fields(DoubleType(), "latitude", "longitude")
_LABEL_FIELDS = _fields(LongType(), "target")
_DRIVER_ID_FIELDS = _fields(LongType(), "id")
_DRIVER_FEATURE_FIELDS = (
    _numbered_fields(LongType(), "ps_ind", 7)
    + _numbered_fields(DoubleType(), "ps_reg", 3)
    + _numbered_fields(LongType(), "ps_car", 15)
    + _numbered_fields(DoubleType(), "ps_calc", 20)
)

SCHEMAS = {
    "telemetry": StructType(
        _READING_FIELDS
        + _SPEED_FIELDS
        + _MOTION_FIELDS
        + _POSITION_FIELDS
        + _fields(StringType(), "weather", "road_type")
        + _LABEL_FIELDS
    ),
    "gps_tracks": StructType(
        _READING_FIELDS
        + _POSITION_FIELDS
        + _fields(DoubleType(), "altitude", "speed_kmh")
    ),
    "accelerometer_data": StructType(_READING_FIELDS + _MOTION_FIELDS),
    "speed_records": StructType(
        _READING_FIELDS + _SPEED_FIELDS + _fields(StringType(), "road_type", "weather")
    ),
    "driver_train": StructType(
        _DRIVER_ID_FIELDS + _LABEL_FIELDS + _DRIVER_FEATURE_FIELDS
    ),
    "driver_test": StructType(_DRIVER_ID_FIELDS + _DRIVER_FEATURE_FIELDS),
    "csv_uploads": StructType(
        _fields(LongType(), "file_id") + _fields(StringType(), "kind", "content")
    ),
}

# Target table for each kind of delivered file.
SENSOR_KINDS = {
    "gps": "gps_tracks",
    "accelerometer": "accelerometer_data",
    "speed": "speed_records",
}
DRIVER_KINDS = {"train": "driver_train", "test": "driver_test"}
FILE_KINDS = SENSOR_KINDS | DRIVER_KINDS

SENSOR_TABLES = tuple(SENSOR_KINDS.values())
DRIVER_TABLES = tuple(DRIVER_KINDS.values())


def get_file_schema(kind: str) -> StructType:
    """Return the schema for a file kind, which is its target table's schema without `row_id`."""
    if kind not in FILE_KINDS:
        raise ValueError(f"unknown kind {kind!r}; expected one of {list(FILE_KINDS)}")
    return StructType(
        [field for field in SCHEMAS[FILE_KINDS[kind]] if field.name != "row_id"]
    )

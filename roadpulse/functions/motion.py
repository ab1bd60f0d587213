"""Accelerometer and gyroscope vector magnitudes. Results are null if any axis is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, sqrt

# Gravitational acceleration in m/s^2, included in the accelerometer's z-axis readings.
GRAVITY = 9.8

ACC_AXES = ("acc_x", "acc_y", "acc_z")
GYRO_AXES = ("gyro_x", "gyro_y", "gyro_z")


def vector_magnitude(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    return sqrt(x * x + y * y + z * z)


def total_acceleration() -> Column:
    """Return the acceleration magnitude in m/s^2, including gravity."""
    return vector_magnitude(*map(col, ACC_AXES))


def linear_acceleration() -> Column:
    """Return the acceleration magnitude in m/s^2, excluding gravity."""
    x, y, z = map(col, ACC_AXES)
    return vector_magnitude(x, y, z - GRAVITY)


def angular_velocity() -> Column:
    """Return the magnitude of the gyroscope vector in rad/s."""
    return vector_magnitude(*map(col, GYRO_AXES))

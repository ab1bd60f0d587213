"""Tests that run jobs on small synthetic datasets and check hand-calculated results."""

import math
from datetime import datetime, timedelta

import pytest
from pytest import approx

from roadpulse.plans import events, feeds, routes
from tests.helpers import write_table

START_TIME = datetime(2024, 3, 1, 12)
SECONDS_PER_DAY = 86_400
# The length of one degree of a great circle.
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def timestamp_at(seconds):
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


@pytest.fixture
def table(tmp_path):
    """Return a writer for (user_id, offset_seconds, *values) rows that assigns row IDs from 1."""

    def write(name, columns, *rows):
        records = [
            {
                "row_id": row_id,
                "user_id": user_id,
                "timestamp": timestamp_at(offset_seconds),
            }
            | dict(zip(columns.split(), values, strict=True))
            for row_id, (user_id, offset_seconds, *values) in enumerate(rows, start=1)
        ]
        return write_table(tmp_path, name, records)

    return write


def collect_sorted(df, *columns):
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def test_asof_join_matches_latest_record_within_tolerance(spark, table):
    table(
        "speed_records", "speed_kmh", (7, 0, 10), (7, 0, 20), (7, 61, None), (8, 4, 99)
    )
    table("gps_tracks", "latitude", (7, 0, 1.5))
    path = table(
        "accelerometer_data", "", (7, -1), (7, 5), (7, 6), (7, 60), (7, 61), (7, None)
    )
    columns = ("row_id", "speed_row_id", "speed_kmh", "latitude")
    assert collect_sorted(feeds.align_sensor_feeds(spark, path), *columns) == [
        (1, None, None, None),
        (2, 2, 20, 1.5),
        (3, None, None, 1.5),
        (4, None, None, 1.5),
        (5, 3, None, None),
    ]


def test_episodes_end_on_small_speed_change_gap_or_opposite_event(spark, table):
    speeds = [60, 55, 45, 42, 38, 44, None, 90]
    path = table(
        "telemetry", "speed_kmh", *[(7, i, v) for i, v in enumerate(speeds)], (7, 1, 0)
    )
    episodes = events.harsh_event_episodes(spark, path)
    assert collect_sorted(episodes, *episodes.columns[1:]) == [
        (timestamp_at(1), timestamp_at(2), "braking", 2, 60, 45, 10),
        (timestamp_at(4), timestamp_at(4), "braking", 1, 42, 38, 4),
        (timestamp_at(5), timestamp_at(5), "acceleration", 1, 38, 44, 6),
    ]


def test_timed_events_skip_invalid_speeds_and_use_exclusive_threshold(spark, table):
    rows = [
        (7, 0, 72),
        (7, 1, 400),
        (7, 2, 36),
        (7, 3, 46.8),
        (7, 3.5, 54),
        (7, 100, 0),
    ]
    harsh_events = events.timed_harsh_events(
        spark, table("telemetry", "speed_kmh", *rows)
    )
    assert collect_sorted(
        harsh_events, "row_id", "event", "seconds", "acceleration"
    ) == [
        (3, "braking", 2, approx(-5)),
        (5, "acceleration", 0.5, approx(4)),
    ]


def test_trip_ends_when_gap_exceeds_five_minutes(spark, table):
    rows = [
        (7, 0, 0, 0, 30),
        (7, 300, 1, 0, 50),
        (7, 400, 95, 0, 70),
        (7, 601, 2, 0, -1),
    ]
    trips = routes.trip_summaries(
        spark, table("gps_tracks", "latitude longitude speed_kmh", *rows)
    )
    assert collect_sorted(
        trips, "trip_no", "end_time", "fixes", "distance_m", "mean_speed"
    ) == [
        (1, timestamp_at(300), 2, approx(METRES_PER_DEGREE), 40),
        (2, timestamp_at(601), 1, 0, None),
    ]


def test_gps_spike_yields_two_jumps_and_antimeridian_crossing_yields_none(spark, table):
    rows = [
        (7, 0, 0, 0),
        (7, 60, 1, 0),
        (7, 120, 0, 0),
        (8, 0, 0, 179.999),
        (8, 60, 0, -179.999),
    ]
    jumps = routes.gps_jump_anomalies(
        spark, table("gps_tracks", "latitude longitude", *rows)
    )
    speed = approx(3.6 * METRES_PER_DEGREE / 60)
    columns = ("row_id", "previous_row_id", "implied_kmh", "is_spike")
    assert collect_sorted(jumps, *columns) == [
        (2, 1, speed, True),
        (3, 2, speed, False),
    ]


def test_route_rarity_is_higher_in_cells_with_fewer_users(spark, table):
    rows = [
        (7, 0, 0.001, 0),
        (7, SECONDS_PER_DAY, 0.009, 0),
        (7, SECONDS_PER_DAY + 1, -0.001, 0),
        (8, 0, 0.005, 0),
    ]
    daily_routes = routes.unusual_routes(
        spark, table("gps_tracks", "latitude longitude", *rows)
    )
    assert collect_sorted(daily_routes, *daily_routes.columns) == [
        (7, timestamp_at(0).date(), 1, 1, 0, 0),
        (7, timestamp_at(SECONDS_PER_DAY).date(), 2, 1, 1, approx(math.log(2) / 2)),
        (8, timestamp_at(0).date(), 1, 1, 0, 0),
    ]


def test_track_report_includes_all_gps_fixes(spark, table):
    rows = [
        (7, 0, None, 5, 80),
        (7, 9, 1, 2, 100),
        (7, None, 3, 4, 120),
        (None, 5, 9, 9, 140),
    ]
    path = table("gps_tracks", "latitude longitude speed_kmh", *rows)
    columns = (
        "scope",
        "lat_km",
        "start_latitude",
        "end_latitude",
        "std_speed",
        "over_80_pct",
    )
    assert collect_sorted(
        routes.gps_track_report(spark, path), *columns, "over_120"
    ) == [
        ("7", 222, 1, 3, 20, approx(200 / 3), 0),
        ("all", 888, 9, 3, approx(math.sqrt(2000 / 3)), 75, 1),
    ]


def test_jerk_is_computed_per_user_and_high_events_use_global_threshold(spark, table):
    rows = [
        (7, 0, 3, 4, 0),
        (7, 1, 5, 12, 0),
        (7, 2, 0, 0, 9),
        (8, 0, 0, 0, 1),
        (8, 1, 0, None, 0),
    ]
    path = table("accelerometer_data", "acc_x acc_y acc_z", *rows)
    columns = (
        "scope",
        "mean_total",
        "max_total",
        "mean_jerk",
        "high_events",
        "high_event_pct",
    )
    assert collect_sorted(events.acceleration_report(spark, path), *columns) == [
        ("7", 9, 13, 6, 1, approx(100 / 3)),
        ("8", 1, 1, None, 0, 0),
        ("all", 7, 13, 6, 1, 20),
    ]

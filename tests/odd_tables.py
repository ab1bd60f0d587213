"""Generators for small tables with many edge cases and data quality issues.

All values, including the malformed strings and CSV files, are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from roadpulse.functions.motion import ACC_AXES, GYRO_AXES
from roadpulse.sources.schemas import SCHEMAS, SENSOR_TABLES, get_file_schema
from tests.helpers import write_table

NAN = float("nan")
FLEET_USER = 4_100_000_007
USERS = [FLEET_USER] * 5 + [5_000_000_001, 5_000_000_002, 5_000_000_003, -4, None]
# The first start time is just before New York's spring DST transition; the second is at month end.
STARTS = [
    datetime(2024, 3, 10, 1, 58),
    datetime(2024, 3, 31, 23, 55),
    datetime(1969, 12, 31, 23, 58),
]
GAPS = [
    0,
    0,
    0.1,
    1,
    1,
    1,
    1,
    1,
    1,
    2,
    4.999999,
    5,
    30,
    60,
    60.000001,
    300,
    300.000001,
    21_600,
]
TEXTS = [
    "",
    "nan",
    " rain",
    "RAIN",
    'fog "patchy"',
    "rain, heavy",
    "a\\",
    "hail\nwind",
    "x\r\ny",
]
TEXTS += ["gr\u00eale", "gre\u0302le", "\uff46og", "\U0001f327"]
TEXTS += ["#note", "cr\r", "NaN", '""', '"', " ", None]


def write_edge_case_tables(data_dir):
    """Write all seven raw tables."""
    rng = random.Random(7)
    for table_name in ("telemetry", *SENSOR_TABLES):
        write_table(data_dir, table_name, _make_readings(rng, table_name))
    write_table(data_dir, "driver_train", _make_drivers(rng, "driver_train", 240))
    write_table(data_dir, "driver_test", _make_drivers(rng, "driver_test", 60))
    uploads = [
        dict(file_id=9 - i, kind=k, content=c)
        for i, (k, c) in enumerate(make_edge_case_files())
    ]
    write_table(data_dir, "csv_uploads", uploads)


def make_edge_case_files():
    """Return edge-case CSV uploads as (kind, content) tuples."""
    speed_header, gps_header, train_header, test_header = (
        ",".join(get_file_schema(kind).names)
        for kind in ("speed", "gps", "train", "test")
    )
    speed_lines = [
        "1,2024-03-10 02:30:00,50.5,60,city,clear",
        '1,2024-03-10 02:30:00.25,"1e2",+60, city ,"rain, ""heavy"""',
        '2,,NaN,,"",nan',
        ",,,,,",
        "",
        " ",
        "3,2024-02-30 10:00:00,1,1,a,b",
        "3,2024-02-03 24:00:00,1,1,a,b",
        "3,2024-02-03,1,1,a,b",
        "3,2024-02-03 10:00:00.1234567,1,1,a,b",
        "3,2024-02-03 10:00:00,1d,1,a,b",
        "3,2024-02-03 10:00:00,.5,1.0,a,b",
        "99999999999999999999,2024-02-03 10:00:00,1,1,a,b",
        "3,2024-02-03 10:00:00,1,1,a",
        "3,2024-02-03 10:00:00,1,1,a,b,",
        '4,2024-02-03 10:00:00,5.,1,a\\,"' + 'lost ""tile"", ' * 3000 + '"',
    ]
    gps_csv = f"{gps_header}\r\n7,2024-01-01 00:00:00,95.5,-190,,3\r\n7,2024-01-01 00:00:00,95.5,-190,,3"
    return [
        ("speed", "\n".join([speed_header, *speed_lines]) + "\n"),
        ("gps", gps_csv),
        ("gps", gps_csv),
        ("GPS", gps_csv),
        ("accelerometer", gps_csv),
        ("gps", gps_header.replace("user_id", '"user_id"')),
        ("gps", None),
        ("gps", None),
        ("gps", ""),
        (
            "train",
            f"{train_header}\n,,{','.join(['1'] * 45)}\n5,1,{','.join(['0.5'] * 45)}\n",
        ),
        ("test", f"{test_header}\n6,{','.join(['2'] * 44)},NaN\n6,1\n"),
    ]


def _make_readings(rng, table_name):
    timestamps, speeds, records = {}, {}, []
    for _ in range(700):
        user_id = rng.choice(USERS)
        start = STARTS[USERS.index(user_id) % len(STARTS)]
        timestamps[user_id] = timestamps.get(user_id, start) + timedelta(
            seconds=rng.choice(GAPS[:-1])
        )
        if rng.random() < 0.03:
            timestamps[user_id] += timedelta(seconds=GAPS[-1] * rng.randint(1, 30))
        speeds[user_id] = abs(
            speeds.get(user_id, 50) + rng.choice([0, 0, 3, -3, 4, -4, -11.5, 12])
        )
        record = {
            "user_id": user_id,
            "timestamp": timestamps[user_id],
            "speed_kmh": rng.choice([speeds[user_id]] * 20 + [-1, 0, 30, 300, 300.5]),
            "speed_limit": rng.choice([0, 30, 50, 50, 100]),
            "latitude": rng.choice([round(rng.gauss(0, 0.006), 6)] * 20 + [90, 95.5]),
            "longitude": rng.choice(
                [round(rng.gauss(0, 0.01), 6)] * 20 + [180, -180, -190]
            ),
            "altitude": rng.choice([12.5, None, None, None, None]),
            "weather": rng.choice(
                ["clear", "snow" if table_name == "speed_records" else "rain"]
            ),
            "road_type": rng.choice(["city", "city", "highway"]),
            "target": int(rng.random() < 0.2),
            **{axis: round(rng.gauss(3, 3), 1) for axis in ACC_AXES},
            **{axis: rng.choice([0.0, -0.0, 0.5, 2.0]) for axis in GYRO_AXES},
        }
        records.append(_corrupt_record(rng, table_name, record))
    records += [{"user_id": 11, "timestamp": STARTS[0]}, {"user_id": 12}, {}]
    records += rng.choices(records, k=30) + [records[40]] * 150
    arrival_order = sorted(
        enumerate(records), key=lambda item: item[0] + rng.expovariate(1 / 40)
    )
    return [
        record | {"row_id": 3 * position - 50}
        for position, (_, record) in enumerate(arrival_order)
    ]


def _corrupt_record(rng, table_name, record):
    bad_values_by_type = {"double": [None, NAN], "string": TEXTS}
    for field in SCHEMAS[table_name]:
        dtype = field.dataType.simpleString()
        if field.name not in ("id", "user_id") and rng.random() < (
            0.2 if dtype == "string" else 0.06
        ):
            record[field.name] = rng.choice(bad_values_by_type.get(dtype, [None]))
    return record


def _make_drivers(rng, table_name, num_drivers):
    records = []
    for index in range(num_drivers):
        record = {
            field.name: (
                rng.randint(0, 9)
                if field.dataType.simpleString() == "bigint"
                else round(rng.lognormvariate(0, 1) - 1, 4)
            )
            for field in SCHEMAS[table_name]
        }
        risk_label = int(record["ps_ind_01"] + rng.gauss(0, 1) > 6.5)
        record |= {
            "id": 3_000_000_000 + 7 * index,
            "target": risk_label,
            "ps_calc_20": 0.1,
        }
        record |= {
            "ps_calc_19": None,
            "ps_car_10": int(index == 5),
            "ps_car_11": -index,
        }
        record |= {"ps_car_06": index + 20 if index % 5 == 0 else None}
        records.append(_corrupt_record(rng, table_name, record))
    records += rng.choices(records, k=10) + [records[3]] * (num_drivers // 2)
    rng.shuffle(records)
    return records

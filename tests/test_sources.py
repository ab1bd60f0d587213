"""Tests for readers, writers, the catalog, settings and the CLI."""

import csv
import json
import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from roadpulse import cli
from roadpulse.operators.cleaning import clean
from roadpulse.operators.features import derive_features
from roadpulse.operators.sampling import sort_by_time
from roadpulse.plans import (
    data_quality,
    feeds,
    ingestion,
    ingestion_sql,
    routes,
    routes_sql,
    splits,
)
from roadpulse.runtime import get_shared_dir, create_local_dataframe, staged
from roadpulse.settings import DEFAULTS, Settings, ValidationSettings
from roadpulse.sources.catalog import load_catalog
from roadpulse.sources.deliveries import read_folder_lines
from roadpulse.sources.tables import Output, read_table
from tests.helpers import (
    assert_matches_sql,
    assert_tables_equal,
    run_sql,
    session_settings,
    values,
)
from tests.odd_tables import make_edge_case_files


def test_directory_ingestion_matches_uploads_table_ingestion(
    spark, odd_dir, as_if_large, tmp_path
):
    for file_index, (kind, content) in enumerate(make_edge_case_files()):
        (tmp_path / kind).mkdir(exist_ok=True)
        (tmp_path / kind / f"day {file_index}.csv").write_bytes(
            (content or "").encode()
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        accepted_df = ingestion.ingest_sensor_csv(
            spark, str(tmp_path), tmp_path / "out"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_matches_sql(accepted_df, odd_dir, ingestion_sql.ACCEPTED_SENSOR_LINES)
    reason_counts = Counter(pd.read_parquet(tmp_path / "out/quarantine").reason)
    assert reason_counts == {
        "bad_value": 7,
        "bad_width": 3,
        "empty": 3,
        "bad_header": 1,
    }


def test_ingested_tables_are_sorted_by_timestamp_and_overwritten_on_rerun(
    spark, sample_dir, odd_dir, tmp_path
):
    ingestion.ingest_sensor_csv(spark, sample_dir, tmp_path, kinds=["speed"])
    timestamps = pd.read_parquet(tmp_path / "speed_records").timestamp
    assert timestamps.equals(
        timestamps.sort_values(na_position="last", ignore_index=True)
    )
    ingestion.ingest_sensor_csv(spark, odd_dir, tmp_path, kinds=["speed"])
    records = pd.read_parquet(tmp_path / "speed_records")
    assert len(records) == 5
    assert list(records.loc[2, ["speed_kmh", "road_type", "weather"]]) == [
        100,
        " city ",
        'rain, "heavy"',
    ]


def test_unknown_sensor_kinds_and_missing_sources_raise(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="barometer"):
        ingestion.ingest_sensor_csv(spark, odd_dir, kinds=["barometer"])
    with pytest.raises(FileNotFoundError):
        ingestion.ingest_driver_csv(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_catalog(spark, str(tmp_path))


def test_jobs_run_on_plain_csv_files(spark, sample_dir, tmp_path):
    gps_fixes = run_sql(
        sample_dir, "SELECT * EXCLUDE (row_id) FROM gps_tracks ORDER BY row_id"
    )
    csv_path = tmp_path / "external/gps_tracks.csv"
    csv_path.parent.mkdir()
    gps_fixes.to_pandas().to_csv(csv_path, index=False)
    assert_matches_sql(
        routes.trip_summaries(spark, str(tmp_path)), sample_dir, routes_sql.TRIPS
    )


def test_reads_driver_csv_written_by_pandas(spark, sample_dir, tmp_path):
    (tmp_path / "raw").mkdir()
    drivers = pd.read_parquet(f"{sample_dir}/driver_train.parquet")
    drivers.to_csv(tmp_path / "raw/train.csv", index=False)
    csv_df, parquet_df = (
        read_table(spark, str(data_dir), "driver_train")
        for data_dir in (tmp_path, sample_dir)
    )
    assert_tables_equal(csv_df.toArrow(), parquet_df.toArrow())


def test_headers_and_row_ids_are_stable_when_file_splits_change(spark, tmp_path):
    csv_dir = tmp_path / "speed_records.csv"
    csv_dir.mkdir()
    user_ids = iter(range(10_000))
    for file_index in range(24):
        lines = [
            f"{next(user_ids)},,50,50,city,rain\n"
            for _ in range(1 + file_index * 7 % 60)
        ]
        header = "user_id,timestamp,speed_kmh,speed_limit,road_type,weather\n"
        (csv_dir / f"{file_index:02}.csv").write_text(header + "".join(lines))
    n_lines = next(user_ids)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_folder_lines(spark, str(csv_dir), "speed")
        initial_df = read_table(spark, str(tmp_path), "speed_records")
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "3"}):
        data_lines = [row.line for row in lines.where("line IS NOT NULL").collect()]
        assert sorted(int(line.partition(",")[0]) for line in data_lines) == list(
            range(n_lines)
        )
        for df in (initial_df, read_table(spark, str(tmp_path), "speed_records")):
            assert df.where("row_id = user_id").count() == n_lines


def test_null_timestamps_sort_last_and_span_multiple_partitions(spark):
    timestamp_expr = "IF(id % 2 = 0, NULL, TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id))"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sorted_df = sort_by_time(
            spark.range(4_000).selectExpr("id", f"{timestamp_expr} AS timestamp")
        )
        rows = sorted_df.selectExpr(
            "timestamp", "spark_partition_id() AS task"
        ).collect()
    assert {row.timestamp for row in rows[2_000:]} == {None}
    assert len({row.task for row in rows[2_000:]}) >= 3


def test_speed_log_without_timestamps_uses_line_order(spark, tmp_path):
    (tmp_path / "log.csv").write_text("user_id,speed\n1,10\n1,\n1,50\n1,60\n")
    log_df = read_table(spark, str(tmp_path), "log")
    assert values(clean(log_df.selectExpr("*", "row_id AS tick")).rows, "speed") == [
        10,
        10,
        50,
        60,
    ]
    assert values(derive_features(log_df, rolling=()), "speed_change") == [
        None,
        None,
        None,
        10,
    ]


def test_session_config_overrides_user_and_label_columns(spark, tmp_path):
    lines = [f"{n % 2},{10 * n},{int(n < 5)}\n" for n in range(10)]
    (tmp_path / "telemetry.csv").write_text(
        "driver_id,speed_kmh,accident\n" + "".join(lines)
    )
    column_config = {
        "spark.roadpulse.userColumn": "driver_id",
        "spark.roadpulse.labelColumn": "accident",
    }
    with session_settings(spark, column_config):
        features_df = derive_features(
            read_table(spark, str(tmp_path), "telemetry"), rolling=()
        )
        test_df = splits.split_train_test(spark, str(tmp_path)).where("split = 'test'")
    assert values(features_df, "speed_change") == [None, None, *[20] * 8]
    assert values(test_df, "target") == [1, 0]


def test_infers_schema_for_undeclared_csv_table(spark, tmp_path):
    (tmp_path / "cars.csv").write_text('make,doors,weight\n"a, ""b""",3,1.5\n')
    assert tuple(read_table(spark, str(tmp_path), "cars").first()) == ('a, "b"', 3, 1.5)


def test_export_is_compatible_with_standard_csv_reader(spark, odd_dir, tmp_path):
    feeds.export_processed_csv(spark, odd_dir, tmp_path, file_name="speeds.unknown")
    exported_weather = {}
    for part_file in (tmp_path / "processed/speeds.csv").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            exported_weather |= {
                int(row["row_id"]): row["weather"] for row in csv.DictReader(csv_file)
            }
    source_rows = read_table(spark, odd_dir, "speed_records").collect()
    assert exported_weather == {row.row_id: row.weather or "" for row in source_rows}


def test_typed_export_writes_parquet(spark, tmp_path):
    df = create_local_dataframe(spark, [(1, "")], "a tinyint, b string")
    assert Output(spark, tmp_path).export("table.pkl", df).collect() == df.collect()
    assert (tmp_path / "table.parquet").is_dir()


def test_unreadable_sources_are_reported_and_skipped(spark, odd_dir, tmp_path):
    shutil.copy(Path(odd_dir) / "gps_tracks.parquet", tmp_path)
    # Simulate a corrupt Parquet file.
    (tmp_path / "speed_records.parquet").write_text("not a table")
    settings = Settings(
        validation=ValidationSettings(required_sensor_columns=("latitude",))
    )
    report = data_quality.load_and_validate_sources(
        spark, str(tmp_path), None, settings
    ).collect()
    assert sum(row.rule == "readable" and not row.passed for row in report) == 4
    assert [row.passed for row in report if row.rule == "required"] == [True]

    catalog = load_catalog(spark, str(tmp_path))
    catalog.register_views()
    assert spark.table("gps_tracks").columns == catalog.gps_table().columns
    with pytest.raises(LookupError):
        catalog.accelerometer_table()


def test_sources_that_fail_during_scan_are_skipped(spark, odd_dir, tmp_path):
    for name in ("driver_train", "driver_test", "accelerometer_data"):
        shutil.copy(Path(odd_dir) / f"{name}.parquet", tmp_path)
    # Simulate a CSV row with too many fields and a Parquet file with corrupt pages.
    (tmp_path / "gps_tracks.csv").write_text(
        "row_id,user_id,latitude\n1,2,3\n4,5,6,7\n"
    )
    content = (Path(odd_dir) / "speed_records.parquet").read_bytes()
    corrupt_prefix = content[:4].ljust(len(content) // 2, b"\0")
    (tmp_path / "speed_records.parquet").write_bytes(
        corrupt_prefix + content[len(corrupt_prefix) :]
    )

    corrupt_datasets = {"gps_tracks", "speed_records"}
    report = data_quality.load_and_validate_sources(spark, str(tmp_path)).collect()
    baseline_report = data_quality.load_and_validate_sources(spark, odd_dir).collect()
    assert {row.dataset for row in report if row.rule == "readable"} == corrupt_datasets
    assert {
        row for row in baseline_report if row.dataset not in corrupt_datasets
    } < set(report)
    assert data_quality.quality_advice(spark, str(tmp_path)).count() == 3


def test_every_reading_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    data_quality.quarantine_invalid_readings(spark, odd_dir, tmp_path)
    output_pdf = pd.read_parquet(tmp_path / "readings")
    input_pdf = pd.read_parquet(f"{odd_dir}/telemetry.parquet")
    assert sorted(output_pdf.row_id) == sorted(input_pdf.row_id)
    assert set(output_pdf.verdict) == {"sound", "quarantine"} and set(input_pdf) <= set(
        output_pdf
    )


def test_summary_is_exported_as_single_json_document(spark, odd_dir, tmp_path):
    data_quality.export_analysis_summary(
        spark, odd_dir, tmp_path, analysis_date="2024-07-01"
    )
    (part_file,) = (tmp_path / "analysis_summary.json").glob("*.json")
    document = json.loads(part_file.read_text())
    assert (document["analysis_date"], document["total_datasets"]) == ("2024-07-01", 5)
    datasets = document["data_quality"]["datasets"]
    assert [dataset["quality_rank"] for dataset in datasets] == [1, 2, 3, 4, 5]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_staged_table_is_removed_after_use(spark):
    with staged(spark.range(3)) as df:
        staged_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert df.count() == 3 and staged_file.exists()
    assert not staged_file.parent.exists()


def test_settings_file_overrides_defaults_and_rejects_unknown_keys(tmp_path):
    (tmp_path / "a.yaml").write_text(
        "features:\n  window_seconds: [10, 60]\nsplit:\n  seed: 0\n"
    )
    settings = Settings.from_file(tmp_path / "a.yaml")
    assert (settings.features.window_seconds, settings.split.seed) == ((10, 60), 0)
    assert settings.cleaning == DEFAULTS.cleaning
    (tmp_path / "b.json").write_text('{"features": {"harsh_brake": -2}}')
    with pytest.raises(ValueError, match="harsh_brake"):
        Settings.from_file(tmp_path / "b.json")


def test_cli_passes_options_and_saves_result(spark, odd_dir, tmp_path, capsys):
    cli.main(
        ["driver_history", odd_dir, "--user-id", "11", "--output-dir", str(tmp_path)],
        spark,
    )
    assert list(pd.read_parquet(tmp_path / "driver_history").user_id) == [11]
    assert "sequence_no" in capsys.readouterr().out


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_jobs())

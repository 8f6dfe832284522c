"""End-to-end tests of the weekly workflow through the CLI."""

import json
from pathlib import Path

import pytest

from forecourt.cli import main
from forecourt.queries import cleaning_sql, streams_sql
from forecourt.sources.snapshot import read_table
from tests.helpers import assert_same_rows, run_sql


def forecourt(command: str, **options: object) -> None:
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_pipeline_runs_from_ingestion_to_price_prediction(
    spark, tiny_snapshot, tmp_path, capsys
):
    warehouse, csv_dir, runs_dir, output_dir = (
        tmp_path / name for name in ("warehouse", "csv", "runs", "output")
    )
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps(
            {
                "ensemble": "random_forest",
                "param_grid": {"n_estimators": [3]},
                "folds": None,
            }
        )
    )

    forecourt("load", snapshot=tiny_snapshot, warehouse=warehouse)
    inputs = {
        "responses": Path(tiny_snapshot, "page_responses.parquet"),
        "settings": tiny_snapshot,
    }
    forecourt(
        "refresh", warehouse=warehouse, **inputs, output=output_dir, today="2022-10-06"
    )
    forecourt("export", warehouse=warehouse, csv=csv_dir)
    new_rows = run_sql(cleaning_sql.WEEKLY_REFRESH, tiny_snapshot)
    expected_count = read_table(spark, tiny_snapshot, "listings").count() + len(
        new_rows
    )
    assert (
        spark.read.csv(str(csv_dir), header=True, multiLine=True, escape='"').count()
        == expected_count
    )

    forecourt("train", csv=csv_dir, runs=runs_dir, config=config_path)
    run_path = capsys.readouterr().out.strip()
    forecourt(
        "price",
        run=run_path,
        requests=Path(tiny_snapshot, "price_requests.parquet"),
        output=output_dir,
    )
    forecourt("report", runs=runs_dir, output=output_dir)
    processed_count = sum(
        spark.read.parquet(str(output_dir / name)).count()
        for name in ("prices", "rejects")
    )
    assert (
        processed_count
        == read_table(spark, tiny_snapshot, "price_requests").distinct().count()
    )
    assert [
        row.folder for row in spark.read.parquet(str(output_dir / "runs")).collect()
    ] == [Path(run_path).name]


def test_merge_late_and_reclean_update_listings_table(spark, tiny_snapshot, tmp_path):
    forecourt("load", snapshot=tiny_snapshot, warehouse=tmp_path)
    forecourt("merge-late", warehouse=tmp_path)
    forecourt("reclean", warehouse=tmp_path, day="2022-09-13")
    merged_sql = f"SELECT * EXCLUDE (outcome) FROM ({cleaning_sql.MERGE_LATE_ROWS})"
    expected = run_sql(
        f"{merged_sql} UNION ALL BY NAME {cleaning_sql.CLEAN_ONE_DAY}", tiny_snapshot
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "listings")).drop("ingested_at"), expected
    )
    with pytest.raises(ValueError, match="already holds"):
        forecourt("load", snapshot=tiny_snapshot, warehouse=tmp_path)


def test_stream_processes_available_data_and_terminates(spark, tiny_snapshot, tmp_path):
    read_table(spark, tiny_snapshot, "fetch_log").write.parquet(str(tmp_path / "inbox"))
    forecourt(
        "stream",
        job="pages",
        inbox=tmp_path / "inbox",
        progress=tmp_path / "progress",
        warehouse=tmp_path,
    )
    page_states_df = spark.read.parquet(str(tmp_path / "page_states")).drop("shard")
    assert_same_rows(
        page_states_df, run_sql(streams_sql.PAGE_STATE_STREAM, tiny_snapshot)
    )


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        forecourt("reclean", warehouse="anywhere")
    assert "--day" in capsys.readouterr().err

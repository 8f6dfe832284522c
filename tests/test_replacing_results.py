"""Tests that overwriting a stored result preserves the previous data."""

import pytest
from pyspark.errors import PySparkException

from forecourt.sources.scratch import store


@pytest.mark.parametrize("name", ["report", "weekly report", "setting=0.5"])
def test_overwrite_backs_up_existing_files_and_excludes_them_from_reads(
    spark, tmp_path, name
):
    store(spark.range(3), str(tmp_path / name))
    (tmp_path / name / "notes.txt").write_text("mine")
    assert store(spark.range(7, 8), f"{tmp_path / name}/").collect() == [(7,)]
    assert spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path)
    ).collect() == [(7,)]
    assert [
        path.read_text() for path in tmp_path.glob("_superseded/*/*/notes.txt")
    ] == ["mine"]
    assert {path.name for path in tmp_path.iterdir()} == {name, "_superseded"}


def test_write_to_empty_directory_creates_no_backup(spark, tmp_path):
    (tmp_path / "report").mkdir()
    assert store(spark.range(3), str(tmp_path / "report")).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["report"]


def test_failed_write_keeps_previous_result_readable_by_next_write(spark, tmp_path):
    path = str(tmp_path / "report")
    previous_df = store(spark.range(3), path)
    with pytest.raises(PySparkException, match="broken"):
        store(
            spark.range(3).selectExpr("if(id = 2, raise_error('broken'), id) AS id"),
            path,
        )
    assert sorted(store(previous_df.where("id > 0"), path).collect()) == [(1,), (2,)]

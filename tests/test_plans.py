"""Tests for physical query plans, which determine how the queries scale to large tables."""

import re
from types import SimpleNamespace

import pytest

from forecourt.queries import cleaning, fetching, profiles, segments, storage
from forecourt.sources.scratch import materialize, get_checkpoint_dir
from tests.helpers import get_physical_plan


def steps(plan: str, node_type: str) -> list[str]:
    """Return the detail section of each physical plan node of the given type."""
    return re.findall(
        rf"^\(\d+\) {node_type}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (segments.price_outliers, 0),
        (cleaning.clean_listings, 1),
        (profiles.latest_listings, 1),
        (segments.group_lasso, 1),
    ],
)
def test_plan_has_no_unnecessary_shuffles(spark, tiny_snapshot, query, shuffles):
    assert (
        len(steps(get_physical_plan(query(spark, tiny_snapshot)), "Exchange"))
        == shuffles
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (storage.listings_of_day, "EqualTo(download_date,2022-09-07)"),
        (fetching.live_pages, "GreaterThanOrEqual(script_start_ts,2022-09-01T00:00)"),
        (segments.group_lasso, "GreaterThan(price,0.0)"),
        (
            segments.group_lasso,
            "struct<make:string,model:string,vehicle_year:double,mileage:double,price:double>",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_snapshot, query, pushed
):
    (scan,) = steps(get_physical_plan(query(spark, tiny_snapshot)), "Scan parquet")
    assert pushed in scan


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

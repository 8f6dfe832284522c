from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.operators.imputation import fill_and_count, fit_fill_values
from forecourt.operators.medians import rolled_up_median_estimates, rolled_up_medians
from forecourt.queries import profiles
from forecourt.queries.shared_sql import PRICED_LISTINGS
from tests.helpers import assert_same_rows, index_by_key, run_sql

SCHEMA = "make string, model string, x double, y double"
KEYS = st.sampled_from(["a", "A", None])
VALUES = (
    st.none()
    | st.sampled_from([0.0, -0.0, -1.0, 1.0, 1.001, 1.002])
    | st.floats(-1e12, 1e12)
)


def group_by_level(rows: list[dict]) -> dict[tuple, list[dict]]:
    """Group rows at each rollup level: (make, model), make and grand total."""
    groups = defaultdict(list, {(None, None): rows})
    for row in rows:
        if row["make"] is not None:
            for model in {None, row["model"]}:
                groups[row["make"], model].append(row)
    return groups


def assert_is_quantile(
    estimate: float, values: list[float], probability: float
) -> None:
    assert np.mean(np.array(values) < estimate - 1e-9) <= probability + 0.01
    assert np.mean(np.array(values) > estimate + 1e-9) <= 1 - probability + 0.01


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.fixed_dictionaries({"make": KEYS, "model": KEYS, "x": VALUES, "y": VALUES}),
        min_size=40,
    )
)
def test_medians_are_exact_at_every_rollup_level(table, rows):
    expected = []
    for (make, model), group in group_by_level(rows).items():
        non_null_values = {
            name: [row[name] for row in group if row[name] is not None] for name in "xy"
        }
        medians = {
            name: median(values) if values else None
            for name, values in non_null_values.items()
        }
        expected.append({"make": make, "model": model, "n_rows": len(group), **medians})
    assert_same_rows(rolled_up_medians(table(SCHEMA, rows), ["x", "y"]), expected)


@pytest.mark.parametrize("medians", [rolled_up_medians, rolled_up_median_estimates])
def test_empty_input_returns_grand_total_row(table, medians):
    assert medians(table(SCHEMA, []), ["x"]).collect() == [(None, None, 0, None)]


def test_fill_count_includes_only_imputed_values(table):
    observed_rows = [
        ("A", "a", 1.0),
        ("A", "a", 2.0),
        ("A", None, 9.0),
        (None, "a", 9.0),
    ]
    df = table(SCHEMA, [*observed_rows, ("A", "a"), ("A", "b"), ("B", "a")])
    imputed_df = fill_and_count(df, fit_fill_values(df, ["x", "y"]))
    assert sorted(imputed_df.where("n_filled > 0").collect()) == [
        ("A", "a", 1.5, None, 1),
        ("A", "b", 2, None, 1),
        ("B", "a", 5.5, None, 1),
    ]


def test_approx_price_quantiles_are_within_one_percent_rank_error(
    spark, small_snapshot
):
    sql = f"""SELECT make, model, vehicle_year, list(price) AS prices FROM {PRICED_LISTINGS}
              WHERE make || model || vehicle_year IS NOT NULL GROUP BY ALL"""
    key_columns = ("make", "model", "vehicle_year")
    groups = index_by_key(run_sql(sql, small_snapshot), *key_columns)
    quantiles = index_by_key(
        profiles.price_quantiles_approx(spark, small_snapshot), *key_columns
    )
    assert quantiles.keys() == groups.keys()
    for key, row in quantiles.items():
        assert row["n_rows"] == len(groups[key]["prices"])
        for percentile in (5, 25, 50, 75, 95):
            assert_is_quantile(
                row[f"p{percentile:02}"], groups[key]["prices"], percentile / 100
            )

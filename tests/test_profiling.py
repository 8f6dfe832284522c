import math
from datetime import date

import numpy as np
import pytest

from forecourt.operators import market
from forecourt.plans import study
from forecourt.queries import profiles
from forecourt.queries.shared_sql import (
    NORMALISED_LISTINGS,
    PRICED_LISTINGS,
    impute_medians_sql,
)
from forecourt.schemas import LISTING_KEY, LISTINGS
from tests import samples
from tests.helpers import assert_same_rows, index_by_key, run_sql
from tests.samples import make_listing


def test_price_history_ignores_missing_prices(table):
    prices = [0.0, 900.0, math.nan, 900.0, 800.0, None]
    rows = [
        make_listing(1, f"2022-09-0{day}", price=price)
        for day, price in enumerate(prices, start=1)
    ]
    (latest,) = market.get_latest_listings(table(LISTINGS, rows)).collect()
    assert (latest.download_date, latest.price) == (date(2022, 9, 6), None)
    assert latest[-4:] == (date(2022, 9, 1), 6, 900, 1)


def test_relisting_requires_previous_advert_to_have_ended(table):
    rows = [
        make_listing(5, "2022-08-01", dealer="A"),
        make_listing(5, "2022-08-08", dealer="A", price=9500.0),
        make_listing(6, "2022-08-08", dealer="A"),
        make_listing(7, "2022-08-22", dealer="B"),
        make_listing(1, "2022-08-22", dealer="A", price=9000.0, color="None"),
    ]
    assert market.find_relisted_cars(table(LISTINGS, rows)).collect() == [
        (1, 5, "Alder", "k20", date(2022, 8, 22), 14, 0.9)
    ]


@pytest.mark.parametrize(
    ("days_seen", "expected"),
    [
        ({1: [1, 29], 2: [8], 3: [29]}, [(3, 2, 21, 3 / 2)]),
        ({1: [1], 2: [8, 15], 3: [29]}, [(2, 1, 7, 2 / 1), (3, 2, 14, 3 / 2)]),
        ({1: [8], 2: [1, 8], 3: [15], 4: [15]}, [(3, 2, 7, 3 / 2), (4, 2, 7, 4 / 2)]),
    ],
    ids=["while the first is still up", "a chain", "two end and two begin together"],
)
def test_relisting_is_matched_to_most_recently_ended_advert(table, days_seen, expected):
    rows = [
        make_listing(page_id, f"2022-08-{day:02}", dealer="A", price=1000.0 * page_id)
        for page_id, days in days_seen.items()
        for day in days
    ]
    assert (
        sorted(
            market.find_relisted_cars(table(LISTINGS, rows))
            .drop("make", "model", "first_date")
            .collect()
        )
        == expected
    )


def test_survival_treats_active_adverts_as_censored(table):
    days_seen = {1: [1, 8], 2: [8], 3: [8, 15], 4: [15, 22], 5: [22]}
    rows = [
        make_listing(page_id, f"2022-08-{day:02}")
        for page_id, days in days_seen.items()
        for day in days
    ]
    assert sorted(market.compute_advert_survival(table(LISTINGS, rows)).collect()) == [
        ("Alder", 1, 3, 1, pytest.approx(2 / 3)),
        ("Alder", 2, 1, 1, 0),
    ]


def test_survival_is_zero_when_all_adverts_last_one_week(table):
    rows = [make_listing(day, f"2022-08-{day:02}") for day in (1, 8, 15, 22)]
    assert market.compute_advert_survival(table(LISTINGS, rows)).collect() == [
        ("Alder", 1, 2, 2, 0)
    ]


def test_weekly_prices_deduplicate_pages_and_compare_only_consecutive_weeks(table):
    rows = [
        make_listing(1, "2022-09-05", price=500.0),
        make_listing(1, "2022-09-08", price=100.0),
        make_listing(2, "2022-09-06", price=300.0),
        make_listing(1, "2022-09-12", price=100.0),
        make_listing(1, "2022-09-26", price=100.0),
    ]
    weekly_df = market.compute_weekly_segment_prices(table(LISTINGS, rows)).sort(
        "week_start"
    )
    assert [row[-3:] for row in weekly_df.collect()] == [
        (2, 200, None),
        (1, 100, 0.5),
        (1, 100, None),
    ]


def test_profile_listings_writes_all_reports(spark, table, tmp_path):
    study.profile_listings(
        table(LISTINGS, samples.generate_listings(200)),
        str(tmp_path),
        date(2022, 9, 7),
        seed=1,
    )
    reports = {path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    assert len(reports) == 9 and not any(
        report.isEmpty() for report in reports.values()
    )
    before, after = (
        index_by_key(reports[f"missing_{stage}_filling"], "column_name")
        for stage in ("before", "after")
    )
    assert before["engine"]["n_missing"] > 0 == after["engine"]["n_missing"]


def test_profile_listings_repairs_outliers_and_imputes_exact_medians(
    spark, small_snapshot
):
    imputed_sql = impute_medians_sql(
        f"(FROM {PRICED_LISTINGS} WHERE age < 25)", study.STUDY_FILL_COLUMNS
    )
    sql = f"SELECT *, coalesce(age > 1 AND mileage / age < 1000, false) AS is_outlier FROM {imputed_sql}"
    expected = index_by_key(run_sql(sql, small_snapshot), *LISTING_KEY)
    actual = index_by_key(
        profiles.profile_listings(spark, small_snapshot), *LISTING_KEY
    )

    stddev_sql = f"SELECT stddev_samp(mileage) AS s FROM {NORMALISED_LISTINGS} WHERE mileage > 0 AND vehicle_year > 1997"
    stddev = run_sql(stddev_sql, small_snapshot)[0]["s"]
    z_scores = [
        (row["mileage"] - 17000 * row["age"]) / stddev
        for row in actual.values()
        if row["is_outlier"]
    ]
    assert [np.mean(z_scores), np.std(z_scores)] == pytest.approx(
        [0, 1], abs=4 / math.sqrt(len(z_scores))
    )

    def mask_outlier_mileage(rows_by_key: dict) -> list[dict]:
        masked_rows = (
            row | {"mileage": None} if row["is_outlier"] else row
            for row in rows_by_key.values()
        )
        return [{name: row[name] for name in columns} for row in masked_rows]

    columns = list(next(iter(actual.values())))
    assert_same_rows(mask_outlier_mileage(actual), mask_outlier_mileage(expected))

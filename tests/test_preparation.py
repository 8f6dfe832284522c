import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import desc
from forecourt.operators.encoding import Vocabulary, category_levels
from forecourt.operators.features import drop_vintage, build_priced_features
from forecourt.operators.mileage import MileageRule, compute_mileage_stddev
from forecourt.operators.splitting import assign_fold, stratified_split
from forecourt.schemas import LISTINGS, PRICE_REQUESTS, REQUEST_FIELDS
from tests.helpers import index_by_key, records
from tests.samples import make_listing


def test_features_are_computed_as_of_valuation_date(table):
    rows = [
        make_listing(1, nct_month="May", nct_year=2021.0, vehicle_year=2024.0),
        make_listing(
            2, nct_month="may", nct_year=2021.0, vehicle_year=1998.0, model="nan"
        ),
        make_listing(3, nct_month="May", nct_year=math.nan, vehicle_year=None),
        make_listing(4, price=0.0),
        make_listing(5, price=math.nan),
    ]
    features_df = build_priced_features(table(LISTINGS, rows), date(2023, 2, 1)).sort(
        "page_id"
    )
    assert features_df.select("age", "nct_remaining", "stratum").collect() == [
        (-1, -1.75, "Alder k20"),
        (25, -1, None),
        (None, -1, "Alder k20"),
    ]
    assert [row.page_id for row in drop_vintage(features_df).collect()] == [1]


def test_mileage_is_repaired_only_below_threshold(table):
    cases = {
        (0, 0): 0,
        (1, 500): 0,
        (5, 4999): 68000,
        (5, 5000): 5000,
        (-1, 9): 9,
        (None, 0): 0,
        (5, None): None,
    }
    cars_df = table("age double, mileage double", list(cases))
    assert {
        row[:2]: row.new for row in MileageRule().repair(cars_df, "new").collect()
    } == cases
    flagged_df = MileageRule(spare_one_year_olds=True).flag(cars_df)
    assert [row[:2] for row in flagged_df.where("is_outlier").collect()] == [(5, 4999)]
    assert compute_mileage_stddev(cars_df.where("mileage <= 9")) == 0


def test_mileage_noise_is_gaussian_and_deterministic_per_row_and_seed(spark):
    cars_df = spark.range(20_000).selectExpr(
        "id AS page_id",
        "DATE '2022-09-05' AS download_date",
        "3D AS age",
        "0D AS mileage",
    )

    def sample_noise(df, seed: int) -> np.ndarray:
        repaired_df = MileageRule().repair_noisily(df, 100.0, seed).sort("page_id")
        return (repaired_df.toArrow()["mileage"].to_numpy() - 51_000) / 100

    noise = sample_noise(cars_df, 1)
    assert [noise.mean(), noise.std(), np.mean(np.abs(noise) < 1)] == pytest.approx(
        [0, 1, 0.683], abs=0.025
    )
    assert np.array_equal(noise, sample_noise(cars_df.repartition(3), 1))
    assert abs(np.corrcoef(noise, sample_noise(cars_df, 2))[0, 1]) < 0.03


def test_stratified_split_is_exact_deterministic_and_unbiased(table, configure):
    stratum_sizes = {"1": 1, "2": 2, "5": 5, "10": 10, "15": 15, "hot": 6001}
    models = [model for model, size in stratum_sizes.items() for _ in range(size)]
    listings_df = table(
        LISTINGS,
        [make_listing(page_id, model=model) for page_id, model in enumerate(models)],
    )

    def get_test_set(df, seed: int) -> dict[int, str]:
        split = index_by_key(stratified_split(df, 0.3, seed), "page_id")
        assert len(split) == len(models)
        assert all(
            row["stratum_size"] == stratum_sizes[row["model"]] for row in split.values()
        )
        assert all(
            row["n_test"] == (3 * row["stratum_size"] + 5) // 10
            for row in split.values()
        )
        return {
            page_id: row["model"] for page_id, row in split.items() if row["is_test"]
        }

    test_set = get_test_set(listings_df, 1023)
    assert Counter(test_set.values()) == {"2": 1, "5": 2, "10": 3, "15": 5, "hot": 1800}
    assert np.mean(list(test_set)) == pytest.approx(len(models) / 2, rel=0.05)
    assert get_test_set(listings_df, 1) != test_set
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        get_test_set(listings_df.sort(desc("page_id")).repartition(5), 1023) == test_set
    )


def test_fold_sizes_are_balanced(spark):
    fold_counts_df = spark.range(10_000).groupBy(assign_fold(5, 1, ["id"])).count()
    assert dict(fold_counts_df.collect()) == pytest.approx(
        dict.fromkeys(range(5), 2000), rel=0.08
    )


def test_baseline_and_unseen_categories_encode_as_zeros(table):
    schema = "a string, b string, c string"
    train_df = table(
        schema, [("x", "😀", "only"), ("None", "\uffee", "only"), ("X", "z", "only")]
    )
    vocabulary = Vocabulary.fit(train_df, "abc")
    assert vocabulary.levels == {
        "a": [None, "X", "x"],
        "b": ["z", "\uffee", "😀"],
        "c": ["only"],
    }
    for row in category_levels(train_df, "abc").collect():
        assert vocabulary.levels[row.column_name][row.level_no] == row.category

    cases = {
        ("x", "\uffee"): [0, 1, 1, 0],
        ("X", "😀"): [1, 0, 0, 1],
        (None, "z"): [0] * 4,
        ("x ", None): [0] * 4,
    }
    encoded_df = table(schema, list(cases)).select("a", "b", vocabulary.indicators())
    assert {row[:2]: row[2] for row in encoded_df.collect()} == cases

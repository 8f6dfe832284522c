import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql.functions import col

from forecourt.functions.draws import uniform
from forecourt.llm import queries
from forecourt.llm.mixing import (
    MixtureConfig,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
)

TEXTS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def documents(table):
    return table(
        TEXTS_WITH_SOURCE_SCHEMA,
        [(n, "x" * 10, "web" if n < 3600 else None) for n in range(4000)],
    )


def quantile(level: float, mean: float) -> int:
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return (
        next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= level) if mean else 0
    )


def test_poisson_quantile_inverts_cdf_for_any_mean(table):
    cases = list(
        product((1e-9, 0.3, 0.77, 1 - 1e-6), (0.0, 1e-4, 1.0, 7.5, 499.0, 501.0, 2e4))
    )
    result = table("level double, mean double", cases).select(
        "*", poisson_quantile(col("level"), col("mean"))
    )
    assert result.collect() == [(*case, quantile(*case)) for case in cases]


def test_sampling_rates_use_weights_or_default_to_sqrt_of_source_size(documents):
    def collect_rates(config: MixtureConfig) -> dict:
        return dict(
            compute_sampling_rates(documents, config).select("source", "rate").collect()
        )

    assert collect_rates(
        MixtureConfig({"web": 1, None: 1, "absent": 5}, epochs=1.8)
    ) == pytest.approx({"web": 1, None: 9})
    assert collect_rates(MixtureConfig()) == pytest.approx(
        {"web": 0.75 / 0.9, None: 0.25 / 0.1}
    )
    assert collect_rates(MixtureConfig({})) == {"web": 0, None: 0}


def test_copy_counts_are_poisson_distributed_and_match_target_proportions(documents):
    mixed = mix_sources(
        documents, MixtureConfig({"web": 1, None: 1}, epochs=1.8)
    ).toPandas()
    assert len(mixed) == pytest.approx(
        7200, rel=0.04
    ) and mixed.source.isna().mean() == pytest.approx(0.5, abs=0.02)
    copies = mixed[mixed.source == "web"].groupby("doc_id").copy_no
    assert (copies.max() + 1 == copies.nunique()).all()
    assert [Counter(copies.size())[k] / 3600 for k in (1, 2)] == pytest.approx(
        [1 / math.e, 0.5 / math.e], abs=0.025
    )


def test_shuffle_order_is_global_and_depends_only_on_seed(documents):
    def collect_order(df, seed: int, num_partitions: int) -> list:
        return (
            mix_sources(df, MixtureConfig(seed=seed), num_partitions)
            .select("shuffle_key", "doc_id")
            .collect()
        )

    baseline = collect_order(documents, 1, 5)
    assert (
        baseline
        == sorted(baseline)
        == collect_order(documents.repartition(3), 1, 2)
        != collect_order(documents, 2, 5)
    )
    assert sum(row.doc_id for row in baseline[:1000]) / 1000 == pytest.approx(
        2300, rel=0.07
    )


def test_query_approximately_preserves_corpus_size(spark, small_snapshot):
    assert queries.mixed_sources(spark, small_snapshot).count() == pytest.approx(
        1000, rel=0.15
    )


def test_query_copy_counts_match_brute_force(spark, small_snapshot):
    level = uniform(["doc_id", "text"], MixtureConfig.seed, "copies").alias("level")
    rows = (
        queries.read_table(spark, small_snapshot, "documents")
        .select("*", level)
        .collect()
    )
    source_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += len(row.text)
    rate_scale = source_sizes.total() / sum(map(math.sqrt, source_sizes.values()))
    copy_counts = {
        row.doc_id: quantile(
            row.level, rate_scale / math.sqrt(source_sizes[row.source])
        )
        for row in rows
    }
    mixed = queries.mixed_sources(spark, small_snapshot).select("doc_id", "copy_no")
    assert sorted(mixed.collect()) == sorted(
        (doc_id, copy_no) for doc_id, n in copy_counts.items() for copy_no in range(n)
    )


def test_edge_case_rows_are_resampled_like_regular_rows(odd_documents, no_documents):
    mixed = mix_sources(
        odd_documents, MixtureConfig({"web": 1, None: 1, "": 1, "books": 0}, epochs=0.1)
    )
    rows = mixed.collect()
    assert {row.doc_id for row in rows} == {1, 2, 4, None, 6}
    assert {(row.rate, row.document) for row in rows} == {("mine",) * 2}
    assert set(Counter(row.copy_no for row in rows if row.doc_id == 1).values()) == {2}
    assert mix_sources(odd_documents, MixtureConfig({"books": 1}, epochs=9)).select(
        "doc_id"
    ).distinct().collect() == [(5,)]
    assert (
        sorted(mixed.columns) == sorted(odd_documents.columns)
        and mix_sources(no_documents).isEmpty()
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig({"web": -1})

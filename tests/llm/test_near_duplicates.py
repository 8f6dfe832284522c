import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from forecourt.llm import near_duplicates, parities, queries
from forecourt.llm.components import connected_components
from forecourt.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from forecourt.llm.setsketch import SetSketch
from forecourt.llm.words import counts_to_offsets, mix64
from forecourt.operators.lookups import BROADCAST_SETTING
from forecourt.sources.scratch import materialize
from tests.helpers import index_by_key
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    TEXTS_SCHEMA,
    replace_random_words,
    generate_text,
)


def compute_sketches(*sets: range) -> np.ndarray:
    elements = mix64(np.concatenate([np.array(members, np.uint64) for members in sets]))
    return SetSketch().sketch(
        elements, counts_to_offsets([len(members) for members in sets])
    )


def assert_equals_brute_force(
    result, texts: dict[int, str | None], config: SimilarityConfig
) -> None:
    expected = brute_force.components(texts, config.shingle_words, config.percent)
    shingle_counts = {
        doc_id: len(brute_force.shingle_set(text, config.shingle_words))
        for doc_id, text in texts.items()
    }
    assert sorted(result.collect()) == sorted(
        (key, shingle_counts[key], root, key == root) for key, root in expected.items()
    )


def test_merged_sketches_equal_sketch_of_union():
    first, second, empty = compute_sketches(
        range(700), range(500, 503_000, 1000), range(0)
    )
    (union,) = compute_sketches([*range(700), *range(500, 503_000, 1000)])
    assert (SetSketch.merge(first, second) == union).all() and (
        SetSketch.merge(first, empty) == first
    ).all()


@pytest.mark.parametrize(("size", "shift"), [(9, 1), (900, 100), (900, 300)])
def test_register_match_rate_and_estimate_approximate_jaccard_similarity(size, shift):
    starts = range(0, 200_000, 2000)
    sizes = np.full(100, size)
    jaccard = (size - shift) / (size + shift)
    first, second = (
        compute_sketches(
            *(range(start + offset, start + offset + size) for start in starts)
        )
        for offset in (0, shift)
    )
    estimates, log_likelihood_ratios = SetSketch().estimate(
        first, second, sizes, sizes, 0.8
    )
    assert [(first == second).mean(), estimates.mean()] == pytest.approx(
        [jaccard, jaccard], abs=0.01
    )
    assert estimates.std() < 1.2 * math.sqrt(jaccard * (1 - jaccard) / 256)
    assert ((log_likelihood_ratios <= -math.log(1e-5)) == (jaccard >= 0.8)).all()


@pytest.mark.parametrize(
    ("size", "shift", "slack"),
    [(0, 0, 0), (300, 0, 0), (300, 25, 5), (20_000, 9000, 9000)],
)
def test_parity_bound_never_underestimates_intersection_and_is_tight_for_small_differences(
    size, shift, slack
):
    def build_parities(offset: int) -> np.ndarray:
        elements = (np.arange(50)[:, None] * 10**6 + offset + np.arange(size)).astype(
            np.uint64
        )
        return parities.compute_parities(
            mix64(elements.ravel()), counts_to_offsets([size] * 50)
        )

    overestimate = parities.intersection_upper_bound(
        build_parities(0), build_parities(shift), np.full(50, 2 * size)
    ) - (size - shift)
    assert 0 <= overestimate.min() and overestimate.max() <= slack


def test_connected_components_labels_chains_and_stars_with_min_node_id(table):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 250)),
        (7, 7),
        (400, 400),
    ]
    roots = dict(
        connected_components(table("a long, b long", edges), materialize).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 250), 300], 200
    )


@pytest.mark.parametrize(
    ("similarity", "broadcast_bytes"),
    [(SimilarityConfig(), 2**26), (SimilarityConfig(3, 85), 0)],
)
def test_finds_all_near_duplicates_in_skewed_buckets(
    table, configure, monkeypatch, similarity, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    monkeypatch.setattr(near_duplicates, "SLICE_SIZE", 4)
    original = generate_text(150, "original")
    boilerplate = generate_text(120, "boilerplate")
    chain = [generate_text(150, "chain")]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 2, step))
    variants = [
        replace_random_words(original, 1 + n % 9, n, ("", "the")) for n in range(300)
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(8 + n % 20, n // 2)}" for n in range(80)
    ]
    short_texts = [
        "One two",
        "one\tTWO",
        "one",
        "two one",
        "Ä b c",
        "ä b c",
        "a a a a a a a",
        "a a a a a a",
        "",
        None,
    ]
    texts = variants + boilerplate_texts + chain + short_texts + [original] * 30
    texts = dict(zip(random.Random(2).sample(range(-500, 500), len(texts)), texts))
    assert_equals_brute_force(
        find_near_duplicates(table(TEXTS_SCHEMA, list(texts.items())), similarity),
        texts,
        similarity,
    )


def test_finds_near_duplicates_when_all_documents_share_one_bucket(table, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "_buckets", lambda _: lit([0]).alias("buckets")
    )
    words = [f"w{n}" for n in range(22)]
    # The first text has 20 shingles; the second shares exactly 85% of them and the third only 80%.
    borderline = [" ".join(words), " ".join(words[:-3]), " ".join(words[4:])]
    texts = dict(
        enumerate(
            [
                generate_text(50, 0),
                *borderline,
                *(
                    replace_random_words(generate_text(100, n % 5), n % 4, n)
                    for n in range(40)
                ),
            ]
        )
    )
    result = find_near_duplicates(
        table(TEXTS_SCHEMA, list(texts.items())), SimilarityConfig(3, 85)
    )
    assert_equals_brute_force(result, texts, SimilarityConfig(3, 85))
    assert [
        index_by_key(result, "doc_id")[doc_id]["component_id"] for doc_id in (2, 3)
    ] == [1, 3]


def test_candidate_pair_count_stays_close_to_edge_count_for_templated_pages(
    table, monkeypatch
):
    n_pages = 5000
    n_slots = 24
    config = SimilarityConfig(3, 85)
    choices = np.random.default_rng(1).integers(3, size=(n_pages, n_slots))
    pages = np.tile(np.array([f"w{n}" for n in range(300)], object), (n_pages, 1))
    pages[:, 6 : 12 * n_slots : 12] += np.array(["x", "y", "z"], object)[choices]

    # Each page has 298 shingles; every slot in which two pages differ removes three from their intersection.
    mismatch_counts = ((choices != page).sum(axis=1) * 3 for page in choices)
    neighbors = [
        np.flatnonzero(100 * (298 - mismatches) >= 85 * (298 + mismatches))
        for mismatches in mismatch_counts
    ]
    roots = np.arange(n_pages)
    while (
        (
            min_roots := np.array(
                [roots[neighbor_ids].min() for neighbor_ids in neighbors]
            )
        )
        != roots
    ).any():
        roots = min_roots

    original_verify = near_duplicates._verified
    candidate_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    result = find_near_duplicates(
        table(TEXTS_SCHEMA, list(enumerate(map(" ".join, pages)))), config
    )
    assert dict(result.select("doc_id", "component_id").collect()) == dict(
        enumerate(roots)
    )
    n_edges = (sum(map(len, neighbors)) - n_pages) / 2
    assert (
        0.5 * n_edges
        < candidate_counts[-1]
        < 1.2 * n_edges
        < 0.002 * math.comb(n_pages, 2)
    )


def test_query_matches_brute_force(spark, tiny_snapshot):
    texts = dict(
        queries.read_table(spark, tiny_snapshot, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_equals_brute_force(
        queries.near_duplicate_groups(spark, tiny_snapshot),
        texts,
        SimilarityConfig(3, 85),
    )


def test_keeps_edge_case_rows_and_drops_only_exact_and_near_duplicates(odd_documents):
    near_duplicate_df = odd_documents.where("doc_id = 5").withColumns(
        {"doc_id": lit(9)}
    )
    near_duplicate_df = near_duplicate_df.withColumn(
        "text", expr("concat('a new start ', text)")
    )
    deduplicated_df = drop_near_duplicates(odd_documents.union(near_duplicate_df))
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == odd_documents.columns and {
        row.kept for row in rows
    } == {"mine"}
    assert Counter(row.doc_id for row in rows) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        None: 1,
        5: 1,
        6: 2,
    }
    assert LONG_TEXT in {row.text for row in rows}


def test_empty_input_returns_empty_output(no_documents):
    assert drop_near_duplicates(no_documents).isEmpty()

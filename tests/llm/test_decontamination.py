import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from forecourt.llm import decontamination, queries
from forecourt.llm.decontamination import (
    WORD_BATCH_SIZE,
    OverlapSearchConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    unsearchable_items,
    compute_window_params,
)
from forecourt.llm.simhash import (
    HammingIndex,
    fingerprints,
    cumulative_bit_weights,
    compute_bit_weights,
)
from tests.helpers import get_physical_plan
from tests.llm.samples import (
    LONG_TEXT,
    TEXTS_SCHEMA,
    replace_random_words,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(0, 2**64, 400, dtype=np.uint64)
    groups = np.arange(400) % 2
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 15, replace=False))
        for n in range(2000)
    ]
    probes = np.resize(entries, 2000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(
        (np.bitwise_count(probes[:, None] ^ entries) <= radius) & (groups == 1)
    )
    matches = HammingIndex.of(entries, groups, radius).search(probes, 1)
    assert len(expected) and set(zip(*matches)) == set(map(tuple, expected))


def test_window_fingerprints_are_correct_after_prefix_sum_overflow():
    hashes = np.random.default_rng(1).integers(0, 2**64, 3, dtype=np.uint64)
    bit_weights = compute_bit_weights(hashes, np.array([6, 2, 5]))[
        np.random.default_rng(2).integers(0, 3, 30_000)
    ]
    starts = np.array([0, 63, 64, 29_990])
    expected = [
        np.packbits(bit_weights[start : start + 10].sum(axis=0) > 0).view(np.uint64)[0]
        for start in starts
    ]
    assert (
        list(fingerprints(cumulative_bit_weights(bit_weights), starts, 10)) == expected
    )


def test_window_fits_item_at_any_offset_and_covers_most_of_it():
    lengths = np.arange(1, 3000)
    sizes, strides = compute_window_params(lengths)
    assert (sizes + strides - 1 <= lengths).all() and (sizes >= 0.6 * lengths).all()


def test_simhash_alone_finds_full_items_across_lengths_offsets_and_blocks(
    table, monkeypatch
):
    monkeypatch.setattr(
        decontamination._BenchmarkBlock, "_further_candidates", lambda *_: ()
    )
    items = {
        length: generate_text(length, f"item {length}")
        for length in (5, 7, 8, 15, 16, 23, 31, 32, 47, 64, 130)
    }
    cases = [(length, offset) for length in items for offset in range(18)]
    reformatted_items = {
        length: text.upper().replace(" ", ", ") for length, text in items.items()
    }
    texts = [
        f"{generate_text(offset, offset)}\n{reformatted_items[length]} {generate_text(offset % 3, 1)}"
        for length, offset in cases
    ]
    documents_df = table(TEXTS_SCHEMA, list(enumerate(texts)))
    benchmark_df = table(ITEMS_SCHEMA, list(items.items()))
    expected = [(n, length, offset, 1.0) for n, (length, offset) in enumerate(cases)]
    for config in (
        OverlapSearchConfig(radius=0),
        OverlapSearchConfig(block_words=150),
        OverlapSearchConfig(scan_words=200),
    ):
        assert (
            sorted(
                find_overlaps(documents_df, benchmark_df, config)
                .drop("text_hash")
                .collect()
            )
            == expected
        )


def test_short_and_cjk_items_are_matched_or_reported_as_unsearchable(table):
    items = ["Who wrote Middlemarch, really?", "中国的首都是哪座城市？", "Yes.", None]
    texts = [
        "so: who wrote middlemarch really",
        "请问中国的首都是哪座城市呢",
        "Yes. 首都",
        "who wrote it really",
    ]
    documents_df = table(TEXTS_SCHEMA, list(enumerate(texts)))
    benchmark_df = table(ITEMS_SCHEMA, list(enumerate(items)))
    assert sorted(
        find_overlaps(documents_df, benchmark_df).drop("text_hash").collect()
    ) == [(0, 0, 1, 1), (1, 1, 2, 1)]
    assert sorted(unsearchable_items(benchmark_df).collect()) == [
        (2, "Yes."),
        (3, None),
    ]


def test_400k_word_benchmark_uses_single_scan_and_breaks_ties_by_smallest_item_id(
    table,
):
    items = [(n, generate_text(100, f"item {n % 3999}")) for n in range(4000)]
    documents_df = table(
        TEXTS_SCHEMA,
        [
            (1, f"{generate_text(9, 1)} {items[0][1]} {items[0][1]}"),
            (2, generate_text(500, 2)),
        ],
    ).coalesce(1)
    overlaps_df = find_overlaps(documents_df, table(ITEMS_SCHEMA, items))
    assert (
        len(
            re.findall(
                r"^\(\d+\) MapInArrow", get_physical_plan(overlaps_df), re.MULTILINE
            )
        )
        == 1
    )
    assert sorted(overlaps_df.drop("text_hash").collect()) == [
        (1, 0, 9, 1),
        (1, 3999, 9, 1),
    ]
    flagged_df = flag_contaminated(
        documents_df, table(ITEMS_SCHEMA, [items[-1], items[0]])
    )
    assert sorted(flagged_df.collect()) == [(1, True, 2, 0, 1), (2, False, 0, None, 0)]


def test_flags_near_duplicates_but_not_reordered_words_or_shared_template(table):
    items = [generate_text(40, f"item {n}") for n in range(100)]
    template = generate_text(30, "template")
    templated_items = [
        f"{template} {generate_text(14, f'question {n}')}" for n in range(100)
    ]
    texts = [
        f"{generate_text(n, n)} {replace_random_words(item, 2, n)} {generate_text(30, -n)}"
        for n, item in enumerate(items)
    ]
    texts += [
        " ".join(reversed(items[0].split())),
        f"{template} {generate_text(14, 'new')}",
    ]
    texts += [generate_text(5000, "clean"), templated_items[3]]
    flagged_df = flag_contaminated(
        table(TEXTS_SCHEMA, list(enumerate(texts))),
        table(ITEMS_SCHEMA, list(enumerate(items + templated_items))),
    )
    rows = flagged_df.sort("doc_id").collect()
    assert (
        sum(
            row.item_id == row.doc_id and 0.5 <= row.similarity < 1
            for row in rows[:100]
        )
        >= 90
    )
    assert all(row.item_id == row.doc_id for row in rows[:100])
    assert [row[1:] for row in rows[100:]] == [(False, 0, None, 0)] * 3 + [
        (True, 1, 103, 1)
    ]


@pytest.mark.parametrize(
    "length, n_edits", [(8, 1), (16, 2), (21, 2), (25, 2), (40, 4), (80, 9)]
)
def test_near_duplicate_search_matches_brute_force(table, length, n_edits):
    def extract_shingles(words: list[str]) -> set[tuple[str, ...]]:
        return set(zip(words, words[1:], words[2:]))

    def compute_max_jaccard(text: str) -> float:
        words = text.replace(".", "").split()
        item_shingles = extract_shingles(item.replace(".", "").split())
        windows = (
            extract_shingles(words[max(end - length, 0) : end])
            for end in range(len(words) + length)
        )
        return max(
            len(item_shingles & window_shingles) / len(item_shingles | window_shingles)
            for window_shingles in windows
        )

    item = generate_text(length, f"item {length}")
    replacements = ("", "two more", *generate_text(8, "edits").split())
    texts = [
        f"{generate_text(n % 19, n)} {replace_random_words(item, n_edits, n, replacements)} {generate_text(n % 7, -n)}"
        for n in range(400)
    ]
    expected = {
        n: compute_max_jaccard(text)
        for n, text in enumerate(texts)
        if compute_max_jaccard(text) >= 0.5
    }
    documents_df = table(TEXTS_SCHEMA, list(enumerate(texts)))
    benchmark_df = table(ITEMS_SCHEMA, [(1, item)])
    overlaps_df = find_overlaps(
        documents_df, benchmark_df, OverlapSearchConfig(excerpt_words=None)
    )
    assert (
        dict(overlaps_df.select("doc_id", "similarity").collect())
        == pytest.approx(expected)
        and len(expected) > 50
    )


def test_excerpt_search_matches_brute_force(table):
    def extract_ngrams(text: str) -> set[tuple[str, ...]]:
        words = text.replace(".", "").split()
        return set(zip(*(words[shift:] for shift in range(13))))

    items = {
        length: generate_text(length, f"item {length}") for length in (40, 61, 300)
    }
    cases = product(items.values(), (0, 1, 2, 3, 14, 27), (9, 12, 13, 17), range(5))
    texts = [
        " ".join(
            [
                generate_text(offset, n),
                *item.split()[start : start + size],
                generate_text(n % 3 * 20, -n),
            ]
        )
        for n, (item, start, size, offset) in enumerate(cases)
    ]
    expected = [
        (n, item_id)
        for n, text in enumerate(texts)
        for item_id, item in items.items()
        if extract_ngrams(text) & extract_ngrams(item)
    ]
    documents_df = table(TEXTS_SCHEMA, list(enumerate(texts)))
    benchmark_df = table(ITEMS_SCHEMA, list(items.items()))
    assert (
        sorted(
            find_overlaps(documents_df, benchmark_df)
            .select("doc_id", "item_id")
            .collect()
        )
        == expected
    )
    assert len(texts) / 2 <= len(expected) < len(texts)
    assert find_overlaps(
        documents_df, benchmark_df, OverlapSearchConfig(excerpt_words=None)
    ).isEmpty()


def test_repeated_item_words_do_not_match_as_excerpt(table):
    benchmark_df = table(
        ITEMS_SCHEMA,
        [(1, f"{generate_text(20, 1)} {'kekeke ' * 8}{generate_text(20, 2)}")],
    )
    assert find_overlaps(
        table(TEXTS_SCHEMA, [(1, "kekeke " * 100)]), benchmark_df
    ).isEmpty()


def test_finds_excerpt_across_word_batch_boundary(table):
    item = generate_text(50, "item")
    excerpt = " ".join(item.split()[20:33])
    offsets = range(WORD_BATCH_SIZE - 14, WORD_BATCH_SIZE + 2)
    benchmark_df = table(ITEMS_SCHEMA, [(1, item), (2, generate_text(6, "short item"))])
    documents_df = table(
        TEXTS_SCHEMA,
        [(offset, f"{generate_text(offset, 1)} {excerpt}") for offset in offsets],
    ).repartition(8, "doc_id")
    overlaps_df = find_overlaps(documents_df, benchmark_df).select(
        "doc_id", "item_id", "first_word"
    )
    assert sorted(overlaps_df.collect()) == [
        (offset, 1, offset - 20) for offset in offsets
    ]
    assert find_overlaps(documents_df, benchmark_df.where("item_id = 2")).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [{"excerpt_words": 2}, {"radius": -1}, {"block_words": 0}, {"similarity": 0}],
)
def test_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="Unusable"):
        OverlapSearchConfig(**settings)


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, small_snapshot
):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        rows = queries.read_table(spark, small_snapshot, table_name).collect()
        return {
            row[0]: " ".join(["", *re.findall(r"[^\W_]+", row.text.lower()), ""])
            for row in rows
        }

    documents = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    exact_match_ids = {
        doc_id
        for doc_id, text in documents.items()
        if any(item in text for item in items.values())
    }
    rows = queries.benchmark_contamination(spark, small_snapshot).collect()
    assert (
        len(rows) == len(documents)
        and exact_match_ids
        == {row.doc_id for row in rows if row.similarity == 1}
        != set()
    )
    assert sum(row.contaminated for row in rows) <= 1.2 * len(exact_match_ids)


def test_edge_case_rows_are_dropped_only_if_their_own_text_is_contaminated(
    table, odd_documents, no_documents
):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    benchmark_df = table(
        ITEMS_SCHEMA,
        [
            (1, suffix),
            (1, suffix),
            (None, generate_text(80, 7)),
            (2, None),
            (3, ""),
            (4, generate_text(2, 1)),
        ],
    )
    clean_rows = drop_contaminated(odd_documents, benchmark_df).collect()
    assert Counter(clean_rows) == Counter(
        row
        for row in odd_documents.collect()
        if row.text not in (LONG_TEXT, generate_text(80, 7))
    )
    assert Counter(
        row.n_items for row in flag_contaminated(odd_documents, benchmark_df).collect()
    ) == {0: 7, 1: 2}
    assert drop_contaminated(odd_documents, table(ITEMS_SCHEMA, [])).count() == 9
    assert flag_contaminated(no_documents, benchmark_df).isEmpty()

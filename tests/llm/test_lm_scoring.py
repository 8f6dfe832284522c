import math
from collections import Counter
from itertools import pairwise

import pytest
import regex
from pyspark.sql.functions import col, lit

from forecourt.llm import queries
from forecourt.llm.lm_scoring import LanguageModelConfig, cross_entropy_difference
from tests.helpers import index_by_key, get_physical_plan
from tests.llm.samples import TEXTS_SCHEMA, generate_text

CORPUS = {
    n: f"{generate_text(20 + n, n)} "
    + ("Theorem, proof! " if n % 2 else "buy now $$ ") * 5
    for n in range(30)
}
TARGET_DOC_IDS = range(1, 20, 2)
ENTROPY_COLUMNS = ("target_entropy", "background_entropy")


def build_reference_scorer(
    corpus: dict[int, str] = CORPUS, target_ids=TARGET_DOC_IDS, prior: float = 200.0
):
    """Build a brute-force scorer that maps a text and per-model training flags to both models' per-token loss."""

    def tokenize(text: str) -> list[str]:
        return regex.findall(r"[\pL\pM\pN]+|[^\pL\pM\pN\t-\r ]+", text.lower())

    def count_bigrams(text: str) -> Counter:
        tokens = [word if word in vocabulary else "<unk>" for word in tokenize(text)]
        return Counter(pairwise(["<s>", *tokens, "<s>"] if tokens else []))

    vocabulary = {
        word
        for word, n in Counter(
            w for key in target_ids for w in tokenize(corpus[key])
        ).items()
        if n >= 2
    }
    bigram_counts = [
        Counter(
            bigram for key in keys for bigram in count_bigrams(corpus[key]).elements()
        )
        for keys in (target_ids, corpus)
    ]
    unigram_counts = [
        Counter(word for _, word in counts.elements()) for counts in bigram_counts
    ]
    totals = [counts.total() for counts in bigram_counts]

    def compute_entropies(
        text: str, training_flags: tuple[bool, bool]
    ) -> list[float | None]:
        losses, text_bigrams = [], count_bigrams(text)
        for bigrams, unigrams, total, in_training_set in zip(
            bigram_counts, unigram_counts, totals, training_flags
        ):
            scale, loss = total / totals[0], 0
            for (prev_word, word), n in text_bigrams.items():
                held_out = n * in_training_set
                unigram_prob = (unigrams[word] - held_out + scale) / (
                    total - held_out + scale * (len(vocabulary) + 2)
                )
                bigram_prob = (
                    bigrams[prev_word, word] - held_out + prior * scale * unigram_prob
                ) / (unigrams[prev_word] - held_out + prior * scale)
                loss -= n * math.log(bigram_prob)
            losses.append(loss / text_bigrams.total() if text_bigrams else None)
        return losses

    return compute_entropies


reference_entropies = build_reference_scorer()


def test_scores_match_brute_force_regardless_of_which_bigrams_are_broadcast(table):
    documents = table(TEXTS_SCHEMA, list(CORPUS.items()))
    in_target = col("doc_id").isin(*TARGET_DOC_IDS)
    first, second, third = (
        index_by_key(cross_entropy_difference(documents, in_target, config), "doc_id")
        for config in (
            LanguageModelConfig(),
            LanguageModelConfig(bucket_size=4),
            LanguageModelConfig(bucket_size=50, hot_share=0.01),
        )
    )
    assert first == second == third
    for doc_id, text in CORPUS.items():
        target, background = reference_entropies(text, (doc_id in TARGET_DOC_IDS, True))
        actual = [first[doc_id][name] for name in (*ENTROPY_COLUMNS, "score")]
        assert actual == pytest.approx(
            [target, background, target - background], abs=1e-6
        )
    assert max(first[n]["score"] for n in range(21, 30, 2)) < min(
        first[n]["score"] for n in range(20, 30, 2)
    )


def test_scores_documents_excluded_from_both_training_sets(table):
    documents = table(
        TEXTS_SCHEMA, [*CORPUS.items(), (99, "proof theorem, unheard of!")]
    )
    doc_id = col("doc_id")
    scores = cross_entropy_difference(
        documents, doc_id.isin(*TARGET_DOC_IDS), in_background=doc_id != 99
    )
    (row,) = scores.where(doc_id == 99).collect()
    assert row.n_tokens == 7
    assert list(row[2:4]) == pytest.approx(
        reference_entropies("proof theorem, unheard of!", (False, False))
    )


def test_word_seen_twice_in_large_target_scores_better_than_spam(table):
    texts = ["filler " * 800_000, "lemma lemma", "spam spam", "lemma", "spam"]
    doc_id = col("doc_id")
    scores = cross_entropy_difference(
        table(TEXTS_SCHEMA, list(enumerate(texts))),
        doc_id < 2,
        in_background=doc_id < 3,
    )
    *_, rare_word_row, spam_row = sorted(scores.collect())
    assert (
        rare_word_row.target_entropy < spam_row.target_entropy
        and rare_word_row.score < spam_row.score
    )


@pytest.mark.parametrize("hot_words, hot_share", [(0, 1.0), (20, 0.002), (20, 1e-6)])
def test_scores_match_brute_force_regardless_of_which_words_are_joined(
    table, hot_words, hot_share
):
    config = LanguageModelConfig(
        hot_words=hot_words, hot_share=hot_share, bucket_size=8
    )
    doc_id = col("doc_id")
    texts = CORPUS | {99: generate_text(200, "unseen")}
    scored_df = cross_entropy_difference(
        table(TEXTS_SCHEMA, list(texts.items())),
        doc_id.isin(*TARGET_DOC_IDS),
        config,
        doc_id != 99,
    )
    assert "text_hash" in get_physical_plan(scored_df)
    scores = index_by_key(scored_df, "doc_id")
    for key, text in texts.items():
        actual = [scores[key][name] for name in ENTROPY_COLUMNS]
        assert actual == pytest.approx(
            reference_entropies(text, (key in TARGET_DOC_IDS, key in CORPUS)), abs=1e-6
        )


def test_edge_case_rows_score_the_same_with_broadcast_or_joined_vocabulary(
    odd_documents,
):
    broadcast_scores, joined_scores = (
        index_by_key(
            cross_entropy_difference(odd_documents, col("lang") == "en", config),
            "doc_id",
        )
        for config in (
            LanguageModelConfig(),
            LanguageModelConfig(hot_words=100, hot_share=0.001),
        )
    )
    assert broadcast_scores == joined_scores


def test_query_matches_brute_force_and_shuffles_only_bucketed_rows(
    spark, tiny_snapshot
):
    texts = dict(
        queries.read_table(spark, tiny_snapshot, "documents")
        .select("doc_id", "text")
        .collect()
    )
    target_ids = {
        row.doc_id
        for row in queries.read_table(spark, tiny_snapshot, "labels")
        .where("quality = 1")
        .collect()
    }
    result = queries.target_likeness(spark, tiny_snapshot)
    reference_scorer = build_reference_scorer(texts, target_ids)
    assert (
        regex.findall(r"\) Exchange\nInput \[4\]: \[(\w+)", get_physical_plan(result))
        == ["bucket"] * 2
    )
    assert get_physical_plan(result).count(") Exchange") == 2
    scores = index_by_key(result, "doc_id")
    for key, text in texts.items():
        assert [scores[key][name] for name in ENTROPY_COLUMNS] == pytest.approx(
            reference_scorer(text, (key in target_ids, True)), abs=1e-6
        )


def test_query_ranks_low_quality_documents_worse_than_unlabeled(spark, small_snapshot):
    scores = queries.target_likeness(spark, small_snapshot).toPandas()
    with_labels = scores.merge(
        queries.read_table(spark, small_snapshot, "labels").toPandas(), how="left"
    )
    low_quality_scores = with_labels.score[with_labels.quality == 0]
    unlabeled_scores = with_labels.score[with_labels.quality.isna()]
    assert (
        len(scores) == 1000
        and (low_quality_scores > unlabeled_scores.median()).mean() > 0.8
    )


def test_edge_case_rows_yield_one_result_per_doc_id(odd_documents, no_documents):
    scores = index_by_key(
        cross_entropy_difference(odd_documents, col("lang") == "en"), "doc_id"
    )
    assert {
        key
        for key, row in scores.items()
        if (row["n_tokens"], row["score"]) == (0, None)
    } == {2, 3, 4}
    assert (
        scores[1]["n_tokens"] == 2 * scores[None]["n_tokens"]
        and scores[5]["n_tokens"] > 120_000
    )
    assert all(math.isfinite(scores[key]["score"]) for key in (1, None, 5, 6))
    assert cross_entropy_difference(no_documents, lit(True)).isEmpty()


def test_empty_target_model_is_uniform_over_its_two_special_tokens(table):
    (row,) = cross_entropy_difference(
        table(TEXTS_SCHEMA, [(1, "one two")]), lit(False)
    ).collect()
    assert row.target_entropy == pytest.approx(math.log(2))

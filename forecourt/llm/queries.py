"""Ready-made queries over a corpus directory with ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    floor,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from forecourt.llm import (
    decontamination,
    lm_scoring,
    mixing,
    near_duplicates,
    pii,
    quality,
    secret_scan,
    spans,
)
from forecourt.llm.byte_pairs import (
    BytePairModel,
    decode_ids,
    encode_documents,
    pack_token_ids,
)
from forecourt.llm.selection import broadcast_if_small
from forecourt.llm.toxicity import ToxicityModel, score_toxicity
from forecourt.llm.whitening import WhiteningModel, is_finite, whiten
from forecourt.sources.scratch import materialize, create_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split used for classifier evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the corpus labels, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return ToxicityModel.train(read_table(spark, data_dir, "documents"), labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag, at 85% similarity of three-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )


def mixed_sources(
    spark: SparkSession,
    data_dir: str,
    config: mixing.MixtureConfig = mixing.MixtureConfig(),
) -> DataFrame:
    """Return one shuffled epoch, by default weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), config)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and keep flag under the standard policy.

    ``base_failed`` flags short or repetitive documents, which even the minimal policy rejects.
    """
    report = _build_quality_report(spark, data_dir)
    base_failed = (
        col("failed").bitwiseAND(report.mask(quality.MINIMAL_POLICY.strict)) != 0
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = report.apply(quality.STANDARD_POLICY)
    return results.select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
        "policy",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents that fail the rule and those removed by that rule alone."""
    return _build_quality_report(spark, data_dir).ablations()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and closest benchmark item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark)


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy under a model of high-quality documents minus that under a corpus model."""
    positive_labels = (
        read_table(spark, data_dir, "labels")
        .where("quality = 1")
        .select("doc_id", "quality")
        .distinct()
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = documents.join(
        broadcast_if_small(materialize(positive_labels)), "doc_id", "left"
    )
    return lm_scoring.cross_entropy_difference(labelled, col("quality").isNotNull())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the kinds that are always reported."""
    base_kinds = [
        recogniser.kind for recogniser in pii.RECOGNISERS if recogniser.always
    ]
    return _summarize_spans(
        pii.find_pii(read_table(spark, data_dir, "documents")), base_kinds
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for those matching a fixed pattern."""
    documents = read_table(spark, data_dir, "documents")
    model = secret_scan.SecretModel.fit(
        secret_scan.generate_training_samples(documents)
    )
    return _summarize_spans(
        secret_scan.find_secrets(documents, model), secret_scan.SECRET_PATTERNS
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text.

    ``tokenizer_path`` defaults to the byte-level tokenizer file in the ``TOKENIZER_DIR`` directory.
    """
    model = BytePairModel.load(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    ids = col("ids")
    return encode_documents(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(pack_token_ids(ids), 256).alias("ids_sha256"),
        sha2(decode_ids(ids, model), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    n_components: int = 32,
    scale: int = 64,
    zero_point: int = 1_000_000,
) -> DataFrame:
    """Return one row per whitened component of each finite embedding, with diagnostic statistics.

    Embeddings are first quantized to integers as ``floor(x * scale) + zero_point`` so that their sums
    are exact. ``deviation`` is the squared distance from the mean, times ``n`` squared, or null on
    64-bit overflow. ``explained`` is the component's explained variance ratio.
    """
    finite = read_table(spark, data_dir, "embeddings").where(
        is_finite(col("embedding"))
    )
    quantized = transform(
        "embedding", lambda x: floor(x.cast("double") * scale) + zero_point
    )
    vectors = finite.select("vec_id", quantized.alias("embedding"))
    model = WhiteningModel.fit(vectors, n_components)

    n = lit(model.moments.n).cast("long")
    sums = lit(model.moments.sums).cast("array<long>")
    diffs = zip_with(
        "embedding", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    whitened = whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained), "place").alias("explained"),
        lit(model.identity_error(vectors)).alias("identity_error"),
    )


def _build_quality_report(spark: SparkSession, data_dir: str) -> quality.QualityReport:
    return quality.QualityReport.build(
        read_table(spark, data_dir, "documents"),
        f"{create_scratch_dir(spark, 'ledger')}/rows",
    )


def _summarize_spans(spans_df: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span["kind"].isin(*base_kinds))
    return spans_df.select(
        "doc_id",
        *(
            spans.count_kind(col("spans"), kind).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )

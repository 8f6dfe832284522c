"""Mix sources to target weights using Poisson sampling with replacement."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    create_map,
    exp,
    floor,
    greatest,
    length,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from forecourt.functions.draws import lot, uniform
from forecourt.llm.arrays import let
from forecourt.operators.lookups import Lookup
from forecourt.sources.scratch import checkpoint

SAMPLING_KEY = ["document.doc_id", "document.text"]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for each source's target share of characters and the total output size.

    ``weights`` maps sources to relative shares. A None key refers to the null source, and unlisted
    sources get a weight of 0. By default, a source's weight is its size to the power ``smoothing``, which
    boosts small sources and downweights dominant ones. Shares are normalized over the sources that have
    any text. The expected output size is ``epochs`` times the corpus size.
    """

    weights: Mapping[str | None, float] | None = None
    smoothing: float = 0.5
    epochs: float = 1.0
    seed: int = 1

    def __post_init__(self) -> None:
        values = [self.smoothing, self.epochs, *(self.weights or {}).values()]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "Weights, smoothing and epochs must be finite and not negative"
            )


def compute_sampling_rates(
    documents: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return ``source, n_documents, n_chars, target_share, rate`` for each source.

    ``rate`` is the expected number of copies per document. A source with no text has a share and rate of 0.
    """
    source_stats = documents.groupBy(col("source").cast("string").alias("source")).agg(
        F.count("*").alias("n_documents"),
        coalesce(F.sum(length("text")), lit(0)).alias("n_chars"),
    )
    source_stats = checkpoint(
        source_stats.withColumn(
            "weight", when(col("n_chars") > 0, _source_weight(config)).otherwise(0.0)
        )
    )
    total_chars, total_weight = source_stats.agg(
        F.sum("n_chars"), F.sum("weight")
    ).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * config.epochs * (total_chars or 0) / greatest("n_chars", lit(1))
    return source_stats.select(
        "source",
        "n_documents",
        "n_chars",
        share.alias("target_share"),
        rate.alias("rate"),
    )


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    num_partitions: int | None = None,
) -> DataFrame:
    """Replicate each document by a Poisson count with its source's rate as the mean, then shuffle the rows.

    Adds ``copy_no`` (zero-based) and ``shuffle_key``, replacing any existing columns with those names. Rows are
    globally sorted by the key across ``num_partitions`` partitions, by default ``spark.sql.shuffle.partitions``.
    Counts and keys are derived from hashes of the seed, ID and text, so task retries and reruns give the same
    result. Rows with the same ID and text are replicated identically; their keys tie, so they are adjacent in
    unspecified order. A null source is treated as a separate source, and empty texts are sampled at their
    source's rate like any other. Empty input returns an empty DataFrame.
    """
    spark = documents.sparkSession
    num_partitions = num_partitions or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rates = compute_sampling_rates(documents, config).select(
        _source_key(col("source")).alias("source_key"), "rate"
    )
    packed = documents.drop("copy_no", "shuffle_key").select(
        struct("*").alias("document"), _source_key(col("source")).alias("source_key")
    )
    with_rates = Lookup.of(rates, ["source_key"]).attach(packed)
    n_copies = poisson_quantile(
        uniform(SAMPLING_KEY, config.seed, "copies"), col("rate")
    )
    seeded = with_rates.select(
        "document",
        n_copies.alias("count"),
        lot(SAMPLING_KEY, config.seed, "order").alias("lot"),
    )
    copies = seeded.select(
        "document",
        "lot",
        posexplode(array_repeat(lit(True), "count")).alias("copy_no", "_"),
    )
    keyed = copies.withColumn(
        "shuffle_key", shiftrightunsigned(xxhash64("lot", "copy_no"), 1)
    )

    # Keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    partition_id = shiftright(shiftright("shuffle_key", 32) * num_partitions, 31).cast(
        "int"
    )
    shuffled = keyed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    return shuffled.select("document.*", "copy_no", "shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    For large means, starting the sum at 0 would underflow, so it starts ten standard deviations
    below the mean. The skipped tail is negligible at double precision.
    """
    half_width = sqrt(mean) * 10 + 15
    start = when(mean > 500, floor(mean - half_width)).otherwise(0).cast("int")
    log_factorial = (
        (start + 0.5) * log(start) - start + math.log(math.tau) / 2 + 1 / (12.0 * start)
    )
    log_start_pmf = when(start > 0, start * log(mean) - mean - log_factorial).otherwise(
        -mean
    )

    def step(state: Column, count: Column) -> Column:
        remaining = state["left"] - state["mass"]
        next_state = struct(
            count.alias("count"),
            remaining.alias("left"),
            (state["mass"] * mean / count).alias("mass"),
        )
        return when(remaining > 0, next_state).otherwise(state)

    def invert_cdf(initial_state: Column) -> Column:
        return aggregate(
            sequence(initial_state["count"] + 1, ceil(mean + half_width).cast("int")),
            initial_state,
            step,
        )["count"]

    return let(
        struct(
            start.alias("count"),
            probability.alias("left"),
            exp(log_start_pmf).alias("mass"),
        ),
        invert_cdf,
    )


def _source_weight(config: MixtureConfig) -> Column:
    if config.weights is None:
        return F.pow("n_chars", lit(config.smoothing))
    entries = [
        (_source_key(lit(source)), lit(float(weight)))
        for source, weight in config.weights.items()
    ]
    weights = create_map(*(part for entry in entries for part in entry)).cast(
        "map<string,double>"
    )
    return coalesce(try_element_at(weights, _source_key(col("source"))), lit(0.0))


def _source_key(source: Column) -> Column:
    """Return a non-null join key that distinguishes a null source from an empty string."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))

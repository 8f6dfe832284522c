"""Near-duplicate detection with SetSketch LSH banding, likelihood filtering and exact Jaccard verification.

No step compares all pairs within a group of duplicates:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id as the representative.
2. Each member of an LSH bucket is compared only with the bucket's smallest id. This connects groups of
   near duplicates at a cost linear in their size.
3. A bucket whose members still span several components may contain more edges. Instead of comparing
   all pairs, those members are rebucketed by their rarest shingles, of which similar texts must share
   one (prefix filtering). This breaks up buckets caused by boilerplate or a common source document. The
   remainder is compared across components, in slices of bounded size. Sketches are shuffled once per
   slice pair and candidate pairs are filtered in the task that generates them, so only likely edges
   are materialized for pages built from the same template.

All other filters are exact bounds, so false negatives can only come from the SetSketch registers.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from forecourt.llm import parities
from forecourt.llm.components import connected_components
from forecourt.llm.selection import Materializer, materialize_lookup, broadcast_if_small
from forecourt.llm.setsketch import REGISTER_TYPE, SetSketch
from forecourt.llm.words import (
    TokenizedTexts,
    split_batches,
    counts_to_offsets,
    owners,
    configure_arrow_batch_size,
    concat_ranges,
    shingle_hashes,
)
from forecourt.sources.scratch import materialize, scratch_tables

# Target number of bucket members per slice. Each slice pair is compared within a single task.
SLICE_SIZE = 512
PAIR_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Each text is represented by its set of shingles of ``shingle_words`` words, with A-Z lowercased; a
    shorter text forms a single shingle. Two sets are near duplicates if their Jaccard similarity is at
    least ``percent`` percent. Banding and likelihood filtering each miss a pair exactly at the threshold
    with probability at most ``miss_rate``, and miss more similar pairs far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5
    sketch: SetSketch = field(default_factory=SetSketch)

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Unusable settings: {self}")

    def reached(
        self, intersection_size: Column | int, total_size: Column | int
    ) -> Column | bool:
        """Return whether two sets meet the Jaccard threshold; ``total_size`` is the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def plausible(
        self,
        registers_a: np.ndarray,
        registers_b: np.ndarray,
        sizes_a: np.ndarray,
        sizes_b: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the register pairs that the likelihood test cannot rule out as near duplicates."""
        _, log_likelihood_ratio = self.sketch.estimate(
            registers_a, registers_b, sizes_a, sizes_b, self.percent / 100
        )
        return log_likelihood_ratio <= -math.log(self.miss_rate)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every input row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true when
    it equals ``doc_id``. Null texts and texts without words match nothing. Rows with a null id also match
    nothing; they have a null component and are kept. Rows that share an id are treated as one document
    that can match through any of its texts, and each gets an output row. Empty input gives empty output.
    """
    configure_arrow_batch_size(documents.sparkSession)
    documents = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    with scratch_tables(documents.sparkSession) as keep:
        signatures = keep(
            _compute_sketches(documents, similarity).select(
                "doc_id", "size", "digest", _buckets(similarity)
            )
        )
        eligible = signatures.where("size > 0 AND doc_id IS NOT NULL")
        unique_sets = keep(
            eligible.groupBy("digest").agg(
                F.min("doc_id").alias("a"), first("buckets").alias("buckets")
            )
        )
        near_edges = _find_similarity_edges(
            documents,
            unique_sets.select(col("a").alias("doc_id"), "buckets"),
            similarity,
            keep,
        )
        exact_edges = eligible.join(unique_sets.drop("buckets"), "digest").select(
            "a", col("doc_id").alias("b")
        )
        roots = connected_components(
            keep(exact_edges.where("a != b").unionByName(near_edges)), keep
        )
        labelled = _with_component_id(
            signatures.select("doc_id", col("size").alias("n_shingles")), roots
        )
        return materialize(
            labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, deduplicated by id and text."""
    id_counts = (
        find_near_duplicates(documents, similarity).groupBy("doc_id", "kept").count()
    )
    flagged_ids = materialize(
        id_counts.where("NOT kept OR count > 1").select("doc_id", "kept")
    )
    lookup = broadcast_if_small(flagged_ids)
    unique_docs = documents.join(
        lookup, documents["doc_id"].eqNullSafe(lookup["doc_id"]), "left_anti"
    )
    if flagged_ids.where("kept").isEmpty():
        return unique_docs
    repeated_id_docs = documents.join(
        lookup,
        documents["doc_id"].eqNullSafe(lookup["doc_id"]) & lookup["kept"],
        "left_semi",
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates(["doc_id", "text"]))


def _find_similarity_edges(
    documents: DataFrame,
    doc_buckets: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return edges ``a, b`` that connect, possibly transitively, all similar sets that share a bucket."""
    entries = doc_buckets.select(explode("buckets").alias("bucket"), "doc_id")
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n_members")
    )
    members = keep(
        entries.join(materialize_lookup(buckets.where("n_members > 1"), keep), "bucket")
    )
    texts = documents.join(
        materialize_lookup(members.select("doc_id").distinct(), keep),
        "doc_id",
        "left_semi",
    )
    candidates = keep(_compute_sketches(texts.distinct(), similarity, in_full=True))

    pivot_pairs = members.where("doc_id != pivot").select(
        col("pivot").alias("a"), col("doc_id").alias("b")
    )
    filtered_pairs = _filter_candidate_pairs(
        pivot_pairs.distinct(), candidates, similarity
    )
    roots = connected_components(
        keep(_verified(filtered_pairs, candidates, similarity)), keep
    )
    edges = roots.toDF("a", "b")

    non_pivot_members = members.where("n_members > 2 AND doc_id != pivot").select(
        "bucket", "doc_id"
    )
    unresolved_ids = (
        _filter_multi_component_buckets(
            _with_component_id(non_pivot_members, roots), keep
        )
        .select("doc_id")
        .distinct()
    )
    unresolved_docs = candidates.join(
        materialize_lookup(unresolved_ids, keep), "doc_id", "left_semi"
    )
    prefix_members = keep(
        _with_component_id(
            _bucket_by_rare_shingles(unresolved_docs, similarity, keep), roots
        )
    )
    pruned_members = keep(_prune_by_similarity_bound(prefix_members, similarity, keep))
    if pruned_members.isEmpty():
        return edges
    pairs = keep(
        _filter_slice_candidates(
            _build_slice_pairs(pruned_members, unresolved_docs, keep), similarity
        ).distinct()
    )
    return (
        edges
        if pairs.isEmpty()
        else edges.unionByName(_verified(pairs, unresolved_docs, similarity))
    )


def _with_component_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(
        broadcast_if_small(roots.toDF("doc_id", "component_id")), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _filter_multi_component_buckets(
    members: DataFrame, keep: Materializer, *aggregates: Column
) -> DataFrame:
    """Return the members of buckets that span multiple components, joined with per-bucket aggregates."""
    is_mixed = (F.min("component_id") != F.max("component_id")).alias("mixed")
    return members.join(
        materialize_lookup(
            members.groupBy("bucket").agg(is_mixed, *aggregates).where("mixed"), keep
        ),
        "bucket",
    )


def _bucket_by_rare_shingles(
    texts: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Assign each text a ``bucket`` per rare shingle, using positional prefix filtering (Xiao et al., 2008).

    ``shared`` counts the text's shingles that are at least as frequent as this one. It is an upper bound
    on the intersection with any text whose rarest common shingle is this one, so only the few rarest
    shingles can produce a match.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingles, offsets = _shingle_sets(chunk["text"], similarity.shingle_words)
            doc_rows = chunk.select(["doc_id", "size"]).take(owners(np.diff(offsets)))
            yield doc_rows.append_column("bucket", pa.array(shingles.view(np.int64)))

    shingles = texts.select("doc_id", "size", "text").mapInArrow(
        explode_shingles, "doc_id long, size long, bucket long"
    )
    shared_shingles = shingles.join(
        materialize_lookup(shingles.groupBy("bucket").count().where("count > 1"), keep),
        "bucket",
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        desc("count"), "bucket"
    )
    ranked = shared_shingles.withColumn(
        "shared", row_number().over(frequency_window).cast("long")
    ).drop("count")
    return ranked.where(similarity.reached(col("shared"), col("size") + col("shared")))


def _prune_by_similarity_bound(
    members: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Keep the members whose best-case similarity within their bucket meets the threshold.

    The best-case match contains every shingle that the member can share, and as few other shingles as
    any member of the bucket. Buckets with identical members, such as those for the shingles of one
    passage, are merged. A digest collision between other buckets only adds candidate pairs.
    """
    shared, size = col("shared"), col("size")
    agg_exprs = (
        "min(size) AS least",
        "min(size - shared) AS least_other",
        "bit_xor(xxhash64(doc_id)) AS digest",
    )
    members_with_stats = _filter_multi_component_buckets(
        members, keep, *map(expr, agg_exprs)
    )
    best_match_size = greatest("least", shared + col("least_other"))
    eligible = members_with_stats.where(
        similarity.reached(shared, size + best_match_size)
    ).withColumn("bucket", col("digest"))
    return eligible.groupBy("bucket", "doc_id", "size", "component_id").agg(
        F.max(shared).alias("shared")
    )


def _build_slice_pairs(
    members: DataFrame, sketches: DataFrame, keep: Materializer
) -> DataFrame:
    """Return members and their sketches, with contiguous rows for each pair of slices of a bucket.

    ``meeting`` identifies the slice pair, and ``asks`` is true for the probe side and false for the
    build side. Members of a bucket's largest component are never on the probe side, so they are only
    compared with members of other components.
    """
    component_sizes = members.groupBy("bucket", "component_id").count()
    slice_counts = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / SLICE_SIZE).alias("slices_a"),
        ceil(F.sum("count") / SLICE_SIZE).alias("slices_b"),
    )
    enriched = (
        members.join(
            materialize_lookup(slice_counts.where("slices_a > 0"), keep), "bucket"
        )
        .join(
            sketches.select("doc_id", "size", "registers", "parities").hint("merge"),
            ["doc_id", "size"],
        )
        .withColumn("in_largest", col("component_id") == col("largest"))
    )

    def replicate_side(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        member_columns = (
            "doc_id",
            "component_id",
            "in_largest",
            "size",
            "shared",
            "registers",
            "parities",
        )
        return rows.select(
            "bucket",
            pmod(xxhash64("doc_id"), f"slices_{side}").alias(f"slice_{side}"),
            explode(sequence(lit(0), col(f"slices_{other_side}") - 1)).alias(
                f"slice_{other_side}"
            ),
            struct(lit(side == "a").alias("asks"), *member_columns).alias("member"),
        )

    partition_keys = ("bucket", "slice_a", "slice_b")
    both_sides = replicate_side(enriched.where("NOT in_largest"), "a", "b").unionByName(
        replicate_side(enriched, "b", "a")
    )
    # Rows cost far more to process than their size suggests, so set the partition count to prevent AQE coalescing.
    partitioned = both_sides.repartition(
        int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *partition_keys,
    )
    return partitioned.sortWithinPartitions(*partition_keys).select(
        xxhash64(*partition_keys).alias("meeting"), "member.*"
    )


def _filter_slice_candidates(
    slice_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-component pairs ``a, b`` from ``_build_slice_pairs`` that pass every sketch filter."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_slice_pair(batches):
            ids, components, in_largest, sizes, shared = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("doc_id", "component_id", "in_largest", "size", "shared")
            )
            registers = _from_binary_array(batch["registers"], REGISTER_TYPE)
            bitmaps = _from_binary_array(batch["parities"], np.uint64)
            for a, b in _iter_candidate_pairs(batch):
                is_canonical_pair = in_largest[b] | (components[a] < components[b])
                is_candidate = is_canonical_pair & similarity.reached(
                    np.minimum(shared[a], shared[b]), sizes[a] + sizes[b]
                )
                a, b = a[is_candidate], b[is_candidate]
                total_sizes = sizes[a] + sizes[b]
                passes_bitmap = similarity.reached(
                    parities.intersection_upper_bound(
                        bitmaps[a], bitmaps[b], total_sizes
                    ),
                    total_sizes,
                )
                if passes_bitmap.any():
                    a, b = a[passes_bitmap], b[passes_bitmap]
                    pairs = pa.record_batch(
                        {
                            "a": np.minimum(ids[a], ids[b]),
                            "b": np.maximum(ids[a], ids[b]),
                        }
                    )
                    yield pairs.filter(
                        similarity.plausible(
                            registers[a], registers[b], sizes[a], sizes[b]
                        )
                    )

    return slice_pairs.mapInArrow(filter_batches, "a long, b long")


def _rebatch_by_slice_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no batch is empty and no slice pair (``meeting``) spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_group_start = (
            int(np.flatnonzero(np.diff(rows["meeting"].to_numpy())).max(initial=-1)) + 1
        )
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending


def _iter_candidate_pairs(
    members: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield probe and build row indices for each slice pair's cross product, about ``PAIR_BATCH_SIZE`` at a time."""
    group_ids = counts_to_offsets(np.diff(members["meeting"].to_numpy()) != 0)
    is_probe = members["asks"].to_numpy(zero_copy_only=False)
    probe_rows = np.flatnonzero(is_probe)
    build_rows = np.flatnonzero(~is_probe)
    starts, ends = (
        np.searchsorted(group_ids[build_rows], group_ids[probe_rows], side)
        for side in ("left", "right")
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(ends - starts) // PAIR_BATCH_SIZE)) + 1
    )
    for rows, range_starts, counts in zip(
        *(
            np.split(values, split_points)
            for values in (probe_rows, starts, ends - starts)
        )
    ):
        yield np.repeat(rows, counts), build_rows[concat_ranges(range_starts, counts)]


def _join_pair_attributes(
    pairs: DataFrame, candidates: DataFrame, *columns: str
) -> DataFrame:
    for side in "ab":
        renamed = candidates.select("doc_id", *columns).toDF(
            side, *(f"{name}_{side}" for name in columns)
        )
        # The shuffle also keeps filtering and verification in separate tasks, with one Python worker each.
        pairs = pairs.join(renamed.hint("merge"), side)
    return pairs


def _filter_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``a, b`` that pass the size filter and the register likelihood test."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            registers = (
                _from_binary_array(batch[f"registers_{side}"], REGISTER_TYPE)
                for side in "ab"
            )
            sizes = (batch[f"size_{side}"].to_numpy() for side in "ab")
            yield batch.select(["a", "b"]).filter(
                similarity.plausible(*registers, *sizes)
            )

    sketches = _join_pair_attributes(pairs, candidates, "size", "registers")
    size_filtered = sketches.where(
        similarity.reached(least("size_a", "size_b"), col("size_a") + col("size_b"))
    )
    return size_filtered.mapInArrow(filter_batches, "a long, b long")


def _verified(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``a, b`` whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=2)
        def build_shingle_set(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(similarity.shingle_words, len(words)))
                    )
                )
            )

        for batch in batches:
            text_pairs = zip(
                *(batch[f"text_{side}"].cast(pa.large_binary()) for side in "ab")
            )
            set_pairs = (
                (build_shingle_set(left.as_py()), build_shingle_set(right.as_py()))
                for left, right in text_pairs
            )
            is_similar = [
                similarity.reached(len(left & right), len(left) + len(right))
                for left, right in set_pairs
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    return _join_pair_attributes(pairs, candidates, "text").mapInArrow(
        verify_batches, "a long, b long"
    )


def _compute_sketches(
    documents: DataFrame, similarity: SimilarityConfig, in_full: bool = False
) -> DataFrame:
    """Return each row's id with the ``size``, 128-bit ``digest`` and ``registers`` of its shingle set.

    ``in_full`` adds the columns needed for pairwise comparison: ``parities`` and ``text``.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingles, offsets = _shingle_sets(chunk["text"], similarity.shingle_words)
            digests = [
                hashlib.blake2b(shingles[slice(*bounds)], digest_size=16).digest()
                for bounds in pairwise(offsets)
            ]
            columns = {
                "doc_id": chunk["doc_id"],
                "size": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "registers": _to_binary_array(
                    similarity.sketch.sketch(shingles, offsets)
                ),
            }
            if in_full:
                columns |= {
                    "parities": _to_binary_array(
                        parities.compute_parities(shingles, offsets)
                    ),
                    "text": chunk["text"],
                }
            yield pa.record_batch(columns)

    schema = "doc_id long, size long, digest binary, registers binary"
    return documents.mapInArrow(
        sketch_batches, f"{schema}, parities binary, text string" if in_full else schema
    )


def _buckets(similarity: SimilarityConfig) -> Column:
    """Return an array of LSH bucket keys, one hash per band of consecutive registers."""
    band_width = similarity.sketch.band_width(
        similarity.percent / 100, similarity.miss_rate
    )
    band_bytes = band_width * REGISTER_TYPE.itemsize
    bands = sequence(lit(0), lit(similarity.sketch.registers // band_width - 1))
    hashes = transform(
        bands,
        lambda band: xxhash64(
            band, substring("registers", band * band_bytes + 1, band_bytes)
        ),
    )
    return hashes.alias("buckets")


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with per-text offsets."""
    tokens = TokenizedTexts.split(pc.ascii_lower(texts))
    shingles, counts = shingle_hashes(
        tokens.vocabulary_hashes()[tokens.ids], tokens.offsets, shingle_size
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], counts_to_offsets(is_first)[offsets]


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _from_binary_array(column: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)

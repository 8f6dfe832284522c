"""License detection: match notices and license files against templates, then apply folder inheritance.

A file's own notice determines its license. A file without one inherits from the license files of its nearest
ancestor folder. The full text is searched, since notices are as common in footers as in headers. The scan
keeps only passages containing a template key term, and each distinct set of passages is scored once.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from forecourt.llm.arrays import let
from forecourt.llm.license_templates import PROPRIETARY_LICENSE, TEMPLATES
from forecourt.operators.lookups import Lookup
from forecourt.session import create_local_dataframe
from forecourt.sources.scratch import materialize

# Assigned to a license file or declaration that matches no template. It overrides the licenses of ancestor folders.
UNKNOWN_LICENSE = "NOASSERTION"

LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_][\w-]+(?:\.[0-9]+)?)?(?:\.(?:txt|md|rst|lesser))?$"
TOKEN_PATTERN = r"[a-z]+|[0-9]+(?:\.[0-9]+)*+"

# Lowercase markers of an explicit license declaration, whether or not the license is a known one.
SPDX_TAG = "spdx-license-identifier:"
LICENSE_CLAUSE_PATTERN = r"\b(?:licen[cs]ed under|released under(?=[^\n]{0,80}licen[cs]e))\b(?:[^\n.;(]++|\.(?=\w))*+"

# License texts reference each other, so additional licenses in a file need a higher similarity than the first.
SECONDARY_MATCH_THRESHOLD = 0.95
AND = " AND "


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.7,
) -> DataFrame:
    """Detect the license of every ``doc_id, repository, path, text`` row, including duplicate rows.

    Returns the first three columns plus ``license``, ``origin`` (``own``, ``inherited`` or ``none``), the cosine
    ``similarity`` of the weakest match, and ``license_path``, the file the license was found in. Multiple
    licenses in a file, or across a folder's license files, are joined with ``AND``. A file that declares a
    license matching no template gets ``NOASSERTION``, never its folder's license. Ties between templates are
    broken by license name. Null or empty text has no notice. Files without a repository or path neither
    inherit nor propagate a license. Empty input returns an empty DataFrame.
    """
    key_term_pattern = _build_term_pattern(_select_key_terms(templates, threshold))
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = coalesce(
        try_element_at(segments, lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    folder = concat_ws(
        "/",
        sha2(col("repository").cast("string"), 224),
        F.slice(segments, 1, size(segments) - 1),
    )
    scanned = files.select(
        "doc_id",
        "repository",
        "path",
        when(col("repository").isNotNull() & (size(segments) > 0), folder).alias(
            "folder"
        ),
        is_license_file.alias("is_license_file"),
        inline(
            array(
                let(
                    lower("text"),
                    lambda text: _extract_notices(
                        text, is_license_file, key_term_pattern
                    ),
                )
            )
        ),
    )
    key_columns = {
        "wording": sha2(to_json("passages"), 224),
        "row_no": monotonically_increasing_id(),
    }
    scanned = materialize(scanned.withColumns(key_columns))

    best_matches = _match_templates(_deduplicate_notices(scanned), templates, threshold)
    matched = Lookup.of(best_matches, ["wording"]).attach(
        scanned.drop("passages", "row_no")
    )
    is_fully_matched = coalesce(size(split("license", AND)), lit(0)) >= col(
        "n_declared"
    )
    with_unknown = concat_ws(AND, "license", lit(UNKNOWN_LICENSE))
    matched = matched.withColumn(
        "license", when(is_fully_matched, col("license")).otherwise(with_unknown)
    )

    resolved = Lookup.of(_resolve_inherited_licenses(matched), ["folder"]).attach(
        matched
    )
    has_own_license = col("license").isNotNull()
    return resolved.select(
        "doc_id",
        "repository",
        "path",
        coalesce("license", "folder_license").alias("license"),
        when(has_own_license, "own")
        .when(col("folder_license").isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        when(has_own_license, col("similarity"))
        .otherwise(col("folder_similarity"))
        .alias("similarity"),
        when(has_own_license, col("path"))
        .otherwise(col("license_path"))
        .alias("license_path"),
    )


def _select_key_terms(
    templates: Mapping[str, Sequence[str]], threshold: float
) -> set[str]:
    """Select prefilter terms: a passage must contain at least one to reach the threshold for any template.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the shared terms. Terms
    are taken from each template until the remaining norm is below the threshold. Long, high-weight terms are
    taken first because they are the most selective.
    """
    vectors = defaultdict(dict)
    for posting in _build_template_index(templates)[0]:
        for entry in posting["entries"]:
            vectors[entry["license"], entry["number"]][posting["term"]] = (
                entry["weight"] / entry["norm"]
            )
    terms = set()
    for vector in vectors.values():
        remaining = sorted(vector, key=lambda term: vector[term] * len(term) ** 2)
        # The tolerance accounts for similarities being rounded.
        while remaining and math.hypot(*map(vector.get, remaining)) >= threshold - 1e-9:
            terms.add(remaining.pop())
    return terms


def _build_term_pattern(terms: set[str]) -> str:
    """Build a regex that matches any of the terms in lowercase text, structured as a prefix trie for speed."""

    def build_trie_pattern(suffixes: Iterable[str], prev_char: str) -> str:
        alternatives = []
        for char, group in groupby(sorted(suffixes), lambda suffix: suffix[:1]):
            if char:
                char_pattern = "[^a-z0-9]*+" if char == " " else re.escape(char)
                alternatives.append(
                    char_pattern
                    + build_trie_pattern((suffix[1:] for suffix in group), char)
                )
            else:
                alternatives.append("(?![a-z])" if prev_char.isalpha() else "")
        return (
            alternatives[0]
            if len(alternatives) == 1
            else f"(?:{'|'.join(alternatives) or '(?!)'})"
        )

    words = {term for term in terms if term[0].isalpha()}
    return f"(?:(?<![a-z]){build_trie_pattern(words, '')}|(?=[0-9]){build_trie_pattern(terms - words, '')})"


def _extract_notices(
    text: Column, is_license_file: Column, key_term_pattern: str
) -> Column:
    """Extract a struct of ``passages`` and ``n_declared`` from lowercase text.

    ``passages`` holds the passages to score, or null if there are none. ``n_declared`` is a lower bound on the
    number of declared licenses. Each operand of an SPDX expression is a separate passage, as is each
    "licensed under" clause, both with and without its articles.
    """

    def extract_if_contains(marker: str, pattern: str, group: int) -> Column:
        return regexp_extract_all(
            when(text.contains(marker), text).otherwise(""), lit(pattern), group
        )

    expressions = array_join(
        extract_if_contains(SPDX_TAG, rf"{SPDX_TAG}([\w .+()-]*)", 1), " or "
    )
    normalized = regexp_replace(expressions, r"-only\b|-or-later\b", "")
    spdx_ids = array_distinct(
        regexp_extract_all(normalized, lit(r"(?:^| or | and )[ (]*+([\w.-]*\w)"), 1)
    )
    operands = transform(spdx_ids, lambda spdx_id: concat(lit(f"{SPDX_TAG} "), spdx_id))
    clauses = extract_if_contains("ed under", LICENSE_CLAUSE_PATTERN, 0)
    clauses = flatten(
        transform(
            clauses, lambda clause: array(clause, regexp_replace(clause, " the ", " "))
        )
    )

    def build_notice_struct(parts: Column) -> Column:
        passages = array_distinct(flatten(array_compact(parts)))
        n_declared = greatest(
            size(parts[0]), (is_license_file | (size(parts[1]) > 0)).cast("int")
        )
        return struct(
            when(size(passages) > 0, passages).alias("passages"),
            n_declared.alias("n_declared"),
        )

    return let(
        array(
            operands,
            clauses,
            _extract_passages(text, is_license_file, key_term_pattern),
        ),
        build_notice_struct,
    )


def _extract_passages(
    text: Column, is_license_file: Column, key_term_pattern: str
) -> Column:
    """Extract candidate notice passages from lowercase text, or null if ``key_term_pattern`` does not match.

    Candidates are blocks of lines with recurring key terms, or the full text of a license file. Each block's
    paragraphs, lines and sentences are included too, so that surrounding text does not dilute a short notice.
    """
    block_pattern = rf"(?md)^.*{key_term_pattern}.*(?:(?:\n.*+){{0,4}}?\n.*{key_term_pattern}.*)*+(?:\n.+){{0,2}}"
    blocks = when(is_license_file, array(text)).otherwise(
        regexp_extract_all(text, lit(block_pattern), 0)
    )

    def has_key_term(passage: Column) -> Column:
        return passage.rlike(key_term_pattern)

    def expand_block(block: Column) -> Column:
        return concat(
            array(block),
            *(split(block, sep) for sep in (r"\n[^\w\n]*\n", r"\n", r"\.[^\w\s.]*\s")),
        )

    return when(
        has_key_term(text),
        F.filter(
            array_distinct(flatten(transform(blocks, expand_block))), has_key_term
        ),
    )


def _deduplicate_notices(scanned: DataFrame) -> DataFrame:
    """Return one ``wording, passages`` row per ``wording`` digest. Deduplicating by digest avoids sorting the text."""
    notices = scanned.where("wording IS NOT NULL").select(
        "wording", "row_no", "passages"
    )
    # Pick the representative row by hash to spread the retained rows across all tasks.
    representative = min_by("row_no", xxhash64("row_no")).alias("chosen")
    groups = notices.groupBy("wording").agg(representative, expr("count(*) AS n"))
    marked = Lookup.of(groups.where("n > 1").drop("n"), ["wording"]).attach(notices)
    return marked.where("chosen IS NULL OR chosen = row_no").select(
        "wording", "passages"
    )


def _term_counts(text: Column) -> Column:
    """Return each distinct ``term`` in a passage with its ``count``, by run-length encoding the sorted terms."""

    def build_sorted_terms(tokens: Column) -> Column:
        bigrams = transform(
            tokens, lambda token, i: concat(token, lit(" "), get(tokens, i + 1))
        )
        return concat(sort_array(tokens), sort_array(array_compact(bigrams)))

    def run_length_encode(sorted_terms: Column) -> Column:
        def count_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, i: Column) -> Column:
                count = end - coalesce(get(run_ends, i - 1), lit(0))
                return struct(
                    get(sorted_terms, end - 1).alias("term"), count.alias("count")
                )

            return transform(run_ends, encode_run)

        positions = sequence(lit(1), size(sorted_terms))
        return let(
            F.filter(
                positions,
                lambda i: ~get(sorted_terms, i - 1).eqNullSafe(get(sorted_terms, i)),
            ),
            count_runs,
        )

    return let(
        let(regexp_extract_all(text, lit(TOKEN_PATTERN), 0), build_sorted_terms),
        run_length_encode,
    )


def _match_templates(
    notices: DataFrame, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    """Return ``wording, license, similarity`` where a passage's cosine similarity to a template reaches the threshold.

    Each passage is assigned to its closest template, with ties broken by license name. Each license is
    represented by the passage that covers the most of one of its templates.
    """
    postings, unseen_idf = _build_template_index(templates)
    entry_type = "struct<license: string, number: int, norm: double, weight: double>"
    index = create_local_dataframe(
        notices.sparkSession,
        postings,
        f"term string, idf double, entries array<{entry_type}>",
    )

    passage_key = ["wording", "passage_no"]
    exploded_passages = posexplode("passages").alias("passage_no", "text")
    # Repartition the notices up front to avoid shuffling their much larger products with the templates.
    partitioned = notices.repartition(
        int(notices.sparkSession.conf.get("spark.sql.shuffle.partitions")), "wording"
    )
    counts = partitioned.select("wording", exploded_passages).select(
        *passage_key, inline(_term_counts(col("text")))
    )
    vectors = Lookup.of(index, ["term"]).attach(counts)
    vectors = vectors.withColumn(
        "value", (1 + log("count")) * coalesce("idf", lit(unseen_idf))
    )
    # A null-license entry represents the passage itself, so the same aggregation also yields its squared norm.
    self_entry = expr(f"array(CAST(struct(NULL, NULL, NULL, value) AS {entry_type}))")
    entries = inline(coalesce(concat("entries", self_entry), self_entry))
    products = vectors.select(*passage_key, "value", entries).groupBy(
        *passage_key, "license", "number", "norm"
    )
    products = products.agg(
        expr("sum(value * weight) AS product"),
        expr("sqrt(sum(value * value)) AS shared"),
    )
    # Prune early: a passage's norm is at least that of its shared terms. The tolerance accounts for rounding.
    products = products.where(
        col("license").isNull() | (expr("product / shared / norm") >= threshold - 1e-9)
    )
    passage_norm = sqrt(
        F.max(when(col("license").isNull(), col("product"))).over(
            Window.partitionBy(passage_key)
        )
    )
    similarities = products.withColumn(
        "similarity", F.round(col("product") / passage_norm / col("norm"), 9)
    )

    closest = F.min(struct(-col("similarity"), "license", "similarity", "norm")).alias(
        "closest"
    )
    matches = (
        similarities.where(col("similarity") >= threshold)
        .groupBy(passage_key)
        .agg(closest)
    )
    matches = matches.select(
        *passage_key, "closest.license", "closest.similarity", "closest.norm"
    )
    matches = (
        Lookup.of(matches, passage_key)
        .attach(notices.select("wording", exploded_passages))
        .where("license IS NOT NULL")
    )
    neg_strength = -col("similarity") * col("norm")
    is_proprietary = col("license") == PROPRIETARY_LICENSE
    best_match = F.min(
        struct(is_proprietary, neg_strength, "license", "similarity", "text")
    ).alias("match")
    per_license = matches.groupBy("wording", "license").agg(best_match)
    per_notice = per_license.groupBy("wording").agg(
        let(sort_array(collect_list("match")), _drop_redundant_matches).alias("found")
    )
    license_names = array_join(sort_array("found.license"), AND)
    return per_notice.select(
        "wording",
        license_names.alias("license"),
        array_min("found.similarity").alias("similarity"),
    )


def _drop_redundant_matches(matches: Column) -> Column:
    """Keep the first match and any later ones that are independent notices. Expects the strongest match first.

    This drops passages that overlap a stronger match, and the ``All rights reserved`` header of many licenses.
    """

    def is_independent(match: Column, rank: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return other["text"].contains(match["text"]) | match["text"].contains(
                other["text"]
            )

        is_confident = (match["similarity"] >= SECONDARY_MATCH_THRESHOLD) & (
            match["license"] != PROPRIETARY_LICENSE
        )
        return (rank == 0) | (
            is_confident & ~exists(F.slice(matches, 1, rank), overlaps)
        )

    return F.filter(matches, is_independent)


def _build_template_index(
    templates: Mapping[str, Sequence[str]],
) -> tuple[list[dict], float]:
    """Return an inverted index of the templates' unigram and bigram TF-IDF weights, and the IDF for unseen terms.

    Document frequencies are computed over licenses rather than the corpus, so a term's weight reflects how well
    it distinguishes licenses, and a file's match does not depend on the other files being scanned.
    """
    template_counts = {}
    for name, texts in templates.items():
        for number, text in enumerate(texts):
            tokens = re.findall(TOKEN_PATTERN, text.lower())
            template_counts[name, number] = Counter(
                [*tokens, *map(" ".join, pairwise(tokens))]
            )
    doc_freqs = Counter(
        term
        for _, term in {
            (name, term)
            for (name, _), counts in template_counts.items()
            for term in counts
        }
    )

    def idf(doc_freq: int) -> float:
        return math.log(1 + len(templates) / doc_freq)

    postings = {
        term: {"term": term, "idf": idf(count), "entries": []}
        for term, count in sorted(doc_freqs.items())
    }
    for (name, number), counts in template_counts.items():
        weights = {
            term: (1 + math.log(count)) * postings[term]["idf"]
            for term, count in counts.items()
        }
        norm = math.hypot(*weights.values())
        for term, weight in weights.items():
            postings[term]["entries"].append(
                {"license": name, "number": number, "norm": norm, "weight": weight}
            )
    return list(postings.values()), idf(1)


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each folder's license from its own license files, or else from the nearest ancestor that has any."""
    folder_licenses = (
        files.where("is_license_file AND folder IS NOT NULL")
        .withColumn("license", explode(split("license", AND)))
        .groupBy(col("folder").alias("ancestor"))
        .agg(
            array_join(sort_array(collect_set("license")), AND).alias("folder_license"),
            F.min("similarity").alias("folder_similarity"),
            F.min("path").alias("license_path"),
        )
    )
    depths = explode(sequence(lit(1), size(split("folder", "/")))).alias("depth")
    ancestors = files.select("folder").dropna().distinct().select("folder", depths)
    ancestors = ancestors.withColumn(
        "ancestor", expr("substring_index(folder, '/', depth)")
    )
    licensed_ancestors = (
        Lookup.of(folder_licenses, ["ancestor"])
        .attach(ancestors)
        .where("folder_license IS NOT NULL")
    )
    nearest = max_by(
        struct("folder_license", "folder_similarity", "license_path"), "depth"
    ).alias("nearest")
    return (
        licensed_ancestors.groupBy("folder").agg(nearest).select("folder", "nearest.*")
    )

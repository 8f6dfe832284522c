"""Spelling variants: words that one edit separates, grouped under their far more frequent forms.

Near words are found by asymmetric q-chunks (Qin et al., 2011). The shorter word of a pair contributes two
disjoint chunks, and the other its positional grams. One edit preserves one of the chunks and moves it by
at most one place, so chunks are joined to the grams within that shift, and the matches are verified.

Words that share a common chunk would still be compared pair by pair. Their edit must lie outside that
chunk, so it is cut out and the same filter is applied to what remains, until no chunk is crowded.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    substr,
    translate,
    when,
    zip_with,
)

from forecourt.llm.arrays import let
from forecourt.llm.selection import Materializer, materialize_lookup
from forecourt.sources.scratch import materialize_and_count, materialize, scratch_tables

LETTERS = r"A-Za-zÀ-ÿ"
UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The most words that one gram is compared with, unless they differ in a single place only.
MAX_BUCKET_SIZE = 24

# Beyond this length an edit distance, whose cost is quadratic, takes longer than finding the first difference.
MAX_SHORT_WORD_LENGTH = 40


def extract_words(documents: DataFrame, min_length: int = 5) -> DataFrame:
    """``doc_id, word`` for every maximal run of at least so many Latin-1 letters, with A to Z in lower case.

    A null or empty text has none, a long one is read to its end, and other columns aren't read.
    """
    runs = regexp_extract_all(
        col("text").cast("string"), lit(f"[{LETTERS}]{{{min_length},}}"), 0
    )
    run = col("run")
    is_ascii = octet_length(run) == length(run)
    word = when(is_ascii, lower(run)).otherwise(
        translate(run, UPPERCASE_LETTERS, UPPERCASE_LETTERS.lower())
    )
    return documents.select("doc_id", explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every ``word`` that is long and frequent enough.

    ``n`` counts a word's rows, repeated ones too, and ``n_near`` the words one edit away. Its ``form`` is
    the most frequent of those, the first by code point in a tie, if that has ``form_n`` rows and these are
    ``dominance`` times as many; else null. Forms lead on to the ``root``, which has none. Null words are
    left out, other columns aren't read, and no rows give none.
    """
    if dominance <= 1 or min_length < 2:
        raise ValueError("dominance must be above 1 and min_length at least 2")
    # As one condition on the counts, this isn't pushed down to be tested on every occurrence.
    qualifies = when(col("n") >= min_count, length("word")) >= min_length
    counted = occurrences.groupBy("word").agg(count("*").alias("n")).where(qualifies)
    with scratch_tables(occurrences.sparkSession) as keep:
        words = keep(counted)
        links = find_single_edit_pairs(words, keep, crowd).selectExpr(
            "stack(2, a.word, b, b.word, a) AS (word, near)"
        )
        neighbours = links.groupBy("word").agg(
            expr("count(*) AS n_near"),
            expr("min(struct(-near.n AS rank, near.word, near.n)) AS best"),
        )
        dominates = col("best.n") >= dominance * col("n")
        formed = keep(
            words.join(neighbours, "word", "left").select(
                "word",
                when(dominates, col("best.word")).alias("form"),
                "n",
                coalesce("n_near", lit(0)).alias("n_near"),
                when(dominates, col("best.n")).alias("form_n"),
            )
        )
        rooted = formed.join(_resolve_roots(formed, keep), "word", "left").withColumn(
            "root", coalesce("root", "word")
        )
        return materialize(
            rooted.select("word", "form", "root", "n", "n_near", "form_n")
        )


def find_single_edit_pairs(
    words: DataFrame, keep: Materializer = materialize, crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """``a, b``, as structs of their rows, for every two words that differ by one inserted or replaced code point.

    The stored table ``words`` has a distinct ``word`` of two or more code points in each row. ``a`` is the
    shorter of a pair, or else the first by code point. ``crowd`` changes only the plan.
    """
    roles = "stack(3, true, 0, false, 0, false, 1) AS (gives_chunks, extra)"
    entries = words.selectExpr("struct(*) AS entry", "word AS rest", roles)
    entries = entries.withColumn("key", expr("bigint(length(rest) - extra)"))
    found = []
    while True:
        signatures = _generate_signatures(entries)
        can_split = col("gives_chunks") & (length("rest") >= 2)
        sizes = signatures.where(can_split).groupBy("key").count()
        crowded = materialize_lookup(
            sizes.where(col("count") > crowd).select("key"), keep
        )
        found.append(_verified(signatures.join(crowded, "key", "left_anti")))
        if crowded.isEmpty():
            return reduce(DataFrame.union, found).distinct()
        entries = keep(signatures.join(crowded, "key", "left_semi").distinct())


def _generate_signatures(entries: DataFrame) -> DataFrame:
    """Each entry once per chunk or gram of its ``rest``, which is cut out of that and hashed into its ``key``.

    An entry that gives grams is looking for a word with ``extra`` code points less. Of all its positional
    grams only those can join that start where a chunk of such a word does, or as many places later.
    """
    q = "int((length(rest) - extra) DIV 2)"
    places = f"transform(sequence(0, extra), shift -> array(struct(0, shift + 1), struct(1, {q} + shift + 1)))"
    placed = entries.selectExpr(
        "*", f"{q} AS q", f"inline(flatten({places})) AS (chunk_no, start)"
    )
    return placed.selectExpr(
        "entry",
        "gives_chunks",
        "extra",
        "xxhash64(key, chunk_no, substring(rest, start, q)) AS key",
        "overlay(rest, '', start, q) AS rest",
    )


def _verified(signatures: DataFrame) -> DataFrame:
    chunks = signatures.where("gives_chunks").selectExpr("key", "entry AS a")
    grams = signatures.where("NOT gives_chunks").selectExpr(
        "key", "entry AS b", "extra"
    )
    a, b = col("a.word"), col("b.word")
    candidates = grams.join(chunks.hint("merge"), "key").where(
        (col("extra") == 1) | (a < b)
    )
    is_near = when(
        length(a) <= MAX_SHORT_WORD_LENGTH, levenshtein(a, b) == 1
    ).otherwise(_is_one_edit_apart(a, b))
    return candidates.where(is_near).select("a", "b")


def _is_one_edit_apart(a: Column, b: Column) -> Column:
    """Whether ``b`` is ``a`` with a code point replaced or inserted where they first differ."""

    def agree_after(place: Column) -> Column:
        return (place > 0) & substr(b, place + 1).isin(
            substr(a, place + 1), substr(a, place)
        )

    same = zip_with(
        *(regexp_extract_all(word, lit("(?s)."), 0) for word in (a, b)),
        lambda x, y: x.eqNullSafe(y),
    )
    return let(array_position(same, False).cast("int"), agree_after)


def _resolve_roots(formed: DataFrame, keep: Materializer) -> DataFrame:
    """``word, root`` for the words that have a form. Each round doubles the number of forms followed."""
    roots = formed.where("form IS NOT NULL").selectExpr("word", "form AS root")
    n_moved = 1
    while n_moved:
        onward = roots.selectExpr("word AS root", "root AS further").hint("merge")
        stepped, n_moved = materialize_and_count(
            roots.join(onward, "root", "left"), "further IS NOT NULL", keep
        )
        roots = stepped.selectExpr("word", "coalesce(further, root) AS root")
    return roots

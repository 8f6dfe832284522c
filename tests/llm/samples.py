"""Synthetic test data for the text operators."""

import random
from itertools import product

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS_SCHEMA = "doc_id long, text string"

VOCABULARY = [
    "".join(syllables)
    for syllables in product(
        ["ba", "ke", "mi", "no", "ru", "wä", "fe", "ho", "zy"], repeat=3
    )
]

# Synthetic toxic words, so that the tests contain no real offensive language.
TOXIC_WORDS = ("grobnick", "slurtch", "vexplod")

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "a b bucket component_id copy_no count digest document failed in_target item_id kept license lot n_words pair "
    "rate score shuffle_key similarity size source_key spans text_hash toxic words"
).split()


def generate_text(n_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        rng.choice(VOCABULARY) + "." * (rng.random() < 0.1) for _ in range(n_words)
    )


def replace_random_words(
    text: str,
    n_edits: int,
    seed: object,
    replacements: tuple[str, ...] | list[str] = VOCABULARY,
) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(replacements)
    return " ".join(words)


LONG_TEXT = generate_text(120_000, "long")

# Covers nulls in every column, empty and very long texts, a duplicate row, and two texts with the same id.
EDGE_CASE_ROWS = [
    (1, generate_text(80, 1), "en", "web", 1),
    (1, generate_text(80, 1), "en", "web", 1),
    (2, None, None, None, None),
    (3, "", "en", "", 0),
    (4, " \t\n", "en", "web", 3),
    (None, generate_text(80, 1), "en", None, 1),
    (5, LONG_TEXT, "en", "books", 1),
    (6, generate_text(80, 6), "de", "web", 1),
    (6, generate_text(80, 7), "de", "web", 1),
]

"""Brute-force reference implementations of the text operators."""

import re
from collections import Counter
from collections.abc import Mapping
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def components(
    texts: Mapping[int, str | None], shingle_size: int, threshold_percent: int
) -> dict[int, int]:
    """Map each document to the smallest id in its connected component, using all-pairs Jaccard similarity."""
    shingles_by_id = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles_by_id.items(), 2
    ):
        min_size, max_size = sorted((len(left_shingles), len(right_shingles)))
        if (
            min_size
            and labels[left_id] != labels[right_id]
            and 100 * min_size >= threshold_percent * max_size
        ):
            intersection_size = len(left_shingles & right_shingles)
            if 100 * intersection_size >= threshold_percent * (
                min_size + max_size - intersection_size
            ):
                min_label, max_label = sorted((labels[left_id], labels[right_id]))
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return labels


def compute_text_metrics(text: str | None) -> dict[str, int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_structured_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_latin_words(text: str | None) -> list[str]:
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words]


def find_spelling_variants(word_counts: Counter) -> list[tuple]:
    """Return ``word, form, root, n, n_near, form_n`` sorted by word, by enumerating all single-character edits."""
    counts = {word: n for word, n in word_counts.items() if len(word) >= 5 and n >= 3}
    alphabet = {"", *"".join(counts)}
    neighbours = {}
    corrections = {}
    for word in counts:
        positions = range(len(word) + 1)
        edits = {
            word[:pos] + char + word[pos + n_deleted :]
            for pos in positions
            for char in alphabet
            for n_deleted in (0, 1)
        }
        neighbours[word] = sorted(
            counts.keys() & edits - {word}, key=lambda other: (-counts[other], other)
        )
        corrections[word] = next(
            (other for other in neighbours[word] if counts[other] >= 2 * counts[word]),
            None,
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (
            w,
            corrections[w],
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections[w]),
        )
        for w, n in counts.items()
    )

"""Byte-level BPE encoding and decoding using speculative tokenization with verification.

A token sequence is the BPE encoding of a word if and only if every adjacent pair re-encodes to the same
two tokens (Berglund and van der Merwe, 2023). The encoder therefore generates candidate tokens for all
distinct words in a chunk by greedy longest match, validates the adjacent pairs in one batch, and falls back
to exact merging only for words with an invalid pair. Encoding runs within each partition, without a shuffle.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.words import (
    iter_chunk_slices,
    counts_to_offsets,
    owners,
    configure_arrow_batch_size,
    concat_ranges,
)

LETTER, NUMBER, SYMBOL, SPACE = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Vocabulary files map these bytes to the same code points. All other bytes map, in order, to code points 256 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Unsupported tokenizer options, which would change the encoding if set.
MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

WORD_CACHE_SIZE = 2**17
TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True, eq=False)
class BytePairModel:
    """A byte-level BPE vocabulary and its merge rules.

    ``spellings`` holds the bytes of each token ID, and ``merges`` holds one row of (left, right, merged) IDs
    per rank. Any occurrence of a ``specials`` key in the input is encoded as that special token's ID.
    """

    spellings: Sequence[bytes]
    merges: np.ndarray
    specials: Mapping[str, int]

    @classmethod
    def load(cls, path: str | Path, specials_as_text: bool = False) -> BytePairModel:
        """Load a byte-level BPE tokenizer from a ``tokenizers`` JSON file, rejecting other tokenizer types.

        Set ``specials_as_text`` to encode special token strings as plain text, preventing special token injection.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported_options += [
            *map(model.get, MODEL_OPTIONS),
            *(token[name] for token in added_tokens for name in ADDED_TOKEN_OPTIONS),
        ]
        if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported_options
        ):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")

        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(PRINTABLE_BYTES)), start=256)
        )
        vocab = model["vocab"]
        specials = {token["content"]: token["id"] for token in added_tokens}
        bytes_by_id = {token_id: text.encode() for text, token_id in specials.items()}
        bytes_by_id |= {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
            if token_id not in bytes_by_id
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        return cls(
            token_bytes, merges.reshape(-1, 3), {} if specials_as_text else specials
        )

    def __post_init__(self) -> None:
        ranks, (left_ranks, right_ranks, merged_ranks) = (
            np.arange(len(self.merges)),
            self._made[self.merges].T,
        )
        if (merged_ranks != ranks).any() or (
            np.maximum(left_ranks, right_ranks) >= ranks
        ).any():
            raise ValueError(
                "Each token must be made by one merge, which comes after those that make its parts"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs. Null or empty texts produce an empty list."""
        words, word_offsets = _pretokenize(
            texts.fill_null("").to_pylist(), self.specials
        )
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, offsets = self._flat_spellings
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        lengths = np.diff(offsets)[flat_ids * is_known] * is_known
        text_bytes = data[
            concat_ranges(offsets[flat_ids * is_known], lengths)
        ].tobytes()
        text_offsets = counts_to_offsets(lengths)[
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                text_bytes[start:end].decode(errors="replace")
                for start, end in zip(text_offsets, text_offsets[1:])
            ],
            pa.string(),
        )

    def speculate(self, words: pa.Array) -> pa.ListArray:
        """Return candidate tokens for each non-empty word using left-to-right greedy longest match."""
        data, offsets = _flatten_bytes(words.to_pylist())
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = np.zeros(len(data), np.int32)
        match_ends = np.zeros(len(data), np.int64)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for depth, (transitions, tokens) in enumerate(self._trie):
            in_word = positions + depth < word_ends[positions]
            nodes = transitions.get_indexer(
                nodes[in_word] * 256 + data[positions[in_word] + depth]
            )
            positions = positions[in_word][nodes >= 0]
            nodes = nodes[nodes >= 0]
            is_token = tokens[nodes] >= 0
            longest_match[positions[is_token]], match_ends[positions[is_token]] = (
                tokens[nodes[is_token]],
                positions[is_token] + depth + 1,
            )

        # Pointer jumping doubles the stride on each iteration, so even very long words need few iterations.
        token_starts = offsets[:-1]
        jumps = np.append(np.where(match_ends < word_ends, match_ends, -1), -1)
        while len(next_starts := jumps[token_starts][jumps[token_starts] >= 0]):
            token_starts = np.append(token_starts, next_starts)
            jumps = jumps[jumps]
        token_starts = np.sort(token_starts)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets), longest_match[token_starts]
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Check that no merge (ranked below ``rank_limit``, if given) would cross each token pair's boundary.

        The merges that produced the two tokens are undone in reverse rank order. After each step, the subtokens
        at the boundary must not have a merge that precedes the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        limit = (
            np.full(len(left), len(self.merges)) if rank_limit is None else rank_limit
        )
        while len(pair_indices):
            rank = self._ranks.get_indexer(left.astype(np.int64) << 32 | right)
            crosses_boundary = (rank >= 0) & (rank < limit)
            is_compatible[pair_indices[crosses_boundary]] = False
            is_pending = ~crosses_boundary & (
                np.maximum(self._made[left], self._made[right]) >= 0
            )
            pair_indices = pair_indices[is_pending]
            left = left[is_pending]
            right = right[is_pending]
            left_ranks = self._made[left]
            right_ranks = self._made[right]
            undo_left = left_ranks > right_ranks
            limit = np.where(undo_left, left_ranks, right_ranks + 1)
            left = np.where(undo_left, self.merges[left_ranks, 1], left)
            right = np.where(undo_left, right, self.merges[right_ranks, 0])
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Encode a word with exact BPE, always merging the lowest-rank pair and breaking ties leftmost first."""
        rules, end = self._rules, len(word)
        ids = [*map(self._byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, end))
        next_pos = [*range(1, end + 1), end]
        heap = sorted(
            (rules[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in rules
        )
        while heap:
            rule, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if rules.get((ids[pos], ids[right_pos])) is rule:
                ids[pos], ids[right_pos] = rule[1], None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for start in (prev_pos[pos], pos):
                    if rule := rules.get((ids[start], ids[next_pos[start]])):
                        heapq.heappush(heap, (rule, start))
        return [token for token in ids if token is not None]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        candidates = self.speculate(words)
        tokens = candidates.values.to_numpy()
        word_indices = owners(candidates.value_lengths().to_numpy())
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        invalid_indices = word_indices[
            pair_starts[~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])]
        ]

        specials = {
            text.encode(): [token_id] for text, token_id in self.specials.items()
        }
        fallback_indices = np.union1d(
            invalid_indices,
            np.flatnonzero(pc.is_in(words, pa.array(specials, words.type))),
        )
        exact_ids = [
            specials.get(word) or self._remembered_merge(word)
            for word in words.take(fallback_indices).to_pylist()
        ]
        take_indices = np.arange(len(words))
        take_indices[fallback_indices] = len(words) + np.arange(len(fallback_indices))
        return pa.concat_arrays([candidates, pa.array(exact_ids, TOKEN_IDS_TYPE)]).take(
            take_indices
        )

    @cached_property
    def _remembered_merge(self) -> Callable[[bytes], list[int]]:
        return lru_cache(WORD_CACHE_SIZE)(self.merge)

    @cached_property
    def _made(self) -> np.ndarray:
        """The rank of the merge that produces each token, or -1 for single-byte tokens."""
        ranks = np.full(len(self.spellings), -1)
        ranks[self.merges[:, 2]] = np.arange(len(self.merges))
        return ranks

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.merges[:, 0] << 32 | self.merges[:, 1])

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(self.merges.tolist())
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = {
            token_bytes[0]: token_id
            for token_id, token_bytes in enumerate(self.spellings)
            if len(token_bytes) == 1
        }
        return [ids[byte] for byte in range(256)]

    @cached_property
    def _flat_spellings(self) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_bytes(self.spellings)

    @cached_property
    def _trie(self) -> list[tuple[pd.Index, np.ndarray]]:
        """The vocabulary trie by depth: node keys (``256 * parent + byte``) and each node's token ID, or -1.

        Tokens that BPE would not produce from their own bytes are excluded, since they are never valid output.
        """
        left, right, merged = self.merges.T
        is_valid_merge = self.compatible(left, right, np.arange(len(merged)))
        is_reachable = np.isin(np.arange(len(self.spellings)), self._byte_ids)
        while (
            newly_reachable := is_valid_merge
            & is_reachable[left]
            & is_reachable[right]
            & ~is_reachable[merged]
        ).any():
            is_reachable[merged[newly_reachable]] = True

        (data, offsets), tokens, levels = (
            self._flat_spellings,
            np.flatnonzero(is_reachable),
            [],
        )
        nodes = np.zeros(len(tokens), np.int64)
        while len(tokens):
            positions = offsets[tokens] + len(levels)
            nodes, transitions = pd.factorize(nodes * 256 + data[positions])
            is_terminal = positions + 1 == offsets[tokens + 1]
            node_tokens = np.full(len(transitions), -1, np.int32)
            node_tokens[nodes[is_terminal]] = tokens[is_terminal]
            levels.append((pd.Index(transitions), node_tokens))
            tokens = tokens[~is_terminal]
            nodes = nodes[~is_terminal]
        return levels

    def __reduce__(self) -> tuple:
        """Serialize only the dataclass fields. Tasks rebuild the cached lookup structures on demand."""
        return BytePairModel, (self.spellings, self.merges, self.specials)


def encode_text(text: Column, model: BytePairModel) -> Column:
    """Encode a text column as arrays of token IDs. Null or empty text produces an empty array."""
    configure_arrow_batch_size(SparkSession.active())

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    model.encode(texts[chunk_slice])
                    for chunk_slice in iter_chunk_slices(texts)
                ]
            )

    return encode(make_valid_utf8(text.cast("string")))


def decode_ids(ids: Column, model: BytePairModel) -> Column:
    """Decode token ID arrays, including special tokens. A null or empty array produces an empty string."""
    configure_arrow_batch_size(SparkSession.active())

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return decode(ids)


def pack_token_ids(ids: Column) -> Column:
    """Pack token IDs as little-endian uint32 bytes, the training shard format. Null is treated as empty."""

    @arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        data = id_lists.flatten().to_numpy().astype("<u4")
        offsets = data.itemsize * counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return _to_binary_array(data, offsets).cast(pa.binary())

    return pack(ids)


def encode_documents(documents_df: DataFrame, model: BytePairModel) -> DataFrame:
    """Tokenize documents, returning ``doc_id, ids`` for every row, including duplicates and null IDs.

    Empty input produces empty output. Null or empty text produces an empty array, and long text is never
    truncated. Merge ties are broken leftmost first. All other columns are ignored, regardless of name.
    """
    return documents_df.select("doc_id", encode_text(col("text"), model).alias("ids"))


def decode_documents(tokens_df: DataFrame, model: BytePairModel) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, text``. Inverts ``encode_documents``, except for null text.

    Null and unknown token IDs are skipped, and incomplete UTF-8 sequences are replaced with U+FFFD.
    """
    return tokens_df.select("doc_id", decode_ids(col("ids"), model).alias("text"))


def _pretokenize(
    texts: Sequence[str], specials: Mapping[str, int]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens, returning their bytes and each text's start index followed by the total count.

    Tokens never cross a pre-token boundary. A pre-token is a special token, a contraction, or a run of letters,
    numbers or symbols with its leading space. Whitespace also forms runs, but the last character of the run is
    split off if more text follows.
    """
    concatenated = "".join(texts)
    text_starts = counts_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or r"\A(?!)"
    )
    matches = [
        np.add(match.span(), start)
        for text, start in zip(texts, text_starts)
        for match in special_pattern.finditer(text)
    ]
    special_spans = np.array(matches, np.int64).reshape(-1, 2)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_starts] = is_boundary[special_spans] = True

    char_classes = _classify_code_points(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + len(contraction)] = False, True
    is_start[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False

    data = np.frombuffer(concatenated.encode(), np.uint8)
    word_starts = np.flatnonzero(is_start)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return _to_binary_array(data, byte_offsets[word_starts]), np.searchsorted(
        word_starts, text_starts
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as a letter, number, symbol or space.

    Character classes depend on the Unicode version, so this defers to ``tokenizers``, which defines the file
    format. Each distinct character is classified once, by finding the sample character it is grouped with.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    samples = {LETTER: "a", NUMBER: "1", SYMBOL: "!", SPACE: "\n"}
    for code_point in pd.unique(code_points):
        class_lookup[code_point] = next(
            char_class
            for char_class, sample in samples.items()
            if len(pre_tokenize(sample + chr(code_point))) == 1
        )
    return class_lookup[code_points]


def _flatten_bytes(values: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(values), np.uint8), counts_to_offsets(
        np.fromiter(map(len, values), np.int64, len(values))
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

import hashlib
import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.byte_pairs import BytePairModel, decode_documents, encode_documents
from tests.helpers import index_by_key, get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
MODEL = BytePairModel.load(TOKENIZER_DIR / queries.TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / queries.TOKENIZER_FILE))

# The last two characters are letters only in recent versions of Unicode.
CHARACTERS = "''  stdm\n\t\r\x00\x1c\x85\xa0\u2003!.=-09²éж漢😀\u0301\ua7cb\u088f"
TEXT_FRAGMENTS = [*CHARACTERS, "re", "ll", "ve", "the", "<|endoftext|>"]


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_encode_matches_reference_tokenizer_and_round_trips():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += [
        character * length for character in "a=- 0\n漢" for length in range(1, 140)
    ]
    texts += [
        "<|endoftext",
        "|>",
        "x'",
        "s",
        "'l",
        "l",
        "".join(rng.choices("abcdefghij", k=200_000)),
    ]
    ids = MODEL.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert MODEL.decode(ids).to_pylist() == texts
    assert MODEL.encode(pa.array([None, ""], pa.string())).to_pylist() == [[], []]
    assert len(MODEL.encode(pa.array([], pa.string()))) == 0


def test_tokens_are_compatible_iff_merging_their_bytes_returns_same_pair():
    left, right = np.random.default_rng(0).zipf(1.1, (2, 30_000)) % 50_256
    expected = [
        MODEL.merge(MODEL.spellings[a] + MODEL.spellings[b]) == [a, b]
        for a, b in zip(left, right)
    ]
    assert (
        list(MODEL.compatible(left, right)) == expected
        and 0.5 < np.mean(expected) < 0.99
    )


def test_encode_falls_back_to_merge_only_for_mispredicted_words(monkeypatch):
    words = [
        f" {word}".encode()
        for word in "the unbelievably grobnick tokenisation of ordinary slurtches".split()
    ]
    mispredicted_words = [
        word
        for word, ids in zip(words, MODEL.speculate(pa.array(words)).to_pylist())
        if ids != MODEL.merge(word)
    ]
    merged_words = []
    monkeypatch.setitem(
        MODEL.__dict__,
        "_remembered_merge",
        lambda word: merged_words.append(word) or MODEL.merge(word),
    )
    MODEL.encode(pa.array([b"".join(words).decode()] * 2))
    assert merged_words == mispredicted_words and 0 < len(mispredicted_words) < len(
        words
    )


def test_encode_never_emits_unreachable_tokens():
    a, b, c = b"abc"
    token_bytes = [
        *(bytes([byte]) for byte in range(256)),
        b"bc",
        b"ab",
        b"abc",
        b"aa",
        b"aaa",
    ]
    merges = np.array(
        [(b, c, 256), (a, b, 257), (257, c, 258), (a, a, 259), (a, 259, 260)]
    )
    model = BytePairModel(token_bytes, merges, {})
    words = ["".join(letters) for letters in product("abc", repeat=6)]
    assert model.encode(pa.array(["abc", "aaa"])).to_pylist() == [[a, 256], [259, a]]
    assert model.encode(pa.array(words)).to_pylist() == [
        model.merge(word.encode()) for word in words
    ]
    with pytest.raises(ValueError, match="one merge"):
        BytePairModel(token_bytes, merges[::-1], {})


def test_load_supports_specials_as_text_and_rejects_unsupported_tokenizers():
    plain_text_model = BytePairModel.load(
        TOKENIZER_DIR / queries.TOKENIZER_FILE, specials_as_text=True
    )
    (ids,) = plain_text_model.encode(pa.array(["<|endoftext|>"])).to_pylist()
    assert len(ids) > 1 and REFERENCE_TOKENIZER.decode(ids) == "<|endoftext|>"
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel.load(TOKENIZER_DIR / "word_bpe_49k.json")


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(table):
    id_lists = (
        np.random.default_rng(0)
        .choice([*range(300), 50_256, 60_000], (300, 6))
        .tolist()
    )
    ids_df = table(
        "doc_id long, ids array<int>",
        list(enumerate([*id_lists, None, [], [None, -1, 64]])),
    )
    expected = [
        *(
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
            for ids in id_lists
        ),
        "",
        "",
        "a",
    ]
    assert [
        row.text for row in sorted(decode_documents(ids_df, MODEL).collect())
    ] == expected


def test_token_digests_matches_reference_and_encodes_once_without_shuffle(
    spark, small_snapshot
):
    result_df = queries.token_digests(spark, small_snapshot)
    assert get_physical_plan(result_df).count(
        "[encode("
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    digests = index_by_key(result_df, "doc_id")
    for doc_id, text, *_ in queries.read_table(
        spark, small_snapshot, "documents"
    ).collect():
        ids = np.array(library_ids(text), "<u4")
        expected = [
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        ]
        assert list(digests.pop(doc_id).values()) == expected
    assert not digests


def test_edge_case_rows_round_trip(odd_documents, no_documents):
    encoded_df = encode_documents(
        odd_documents.withColumn("ids", odd_documents.lang), MODEL
    )
    expected = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert sorted(
        map(tuple, decode_documents(encoded_df, MODEL).collect()), key=repr
    ) == sorted(expected, key=repr)
    assert decode_documents(encode_documents(no_documents, MODEL), MODEL).isEmpty()

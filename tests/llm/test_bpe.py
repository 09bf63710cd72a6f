"""Tests that speculative BPE encoding with verification produces the same ids as the reference tokenizer library."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from askloom.llm.bpe import Tokenizer, decode_ids
from askloom.llm.buffers import flatten_bytes
from askloom.llm.jobs import round_trip_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_concatenations,
    random_words,
    sha256,
    write_corpus,
)
from tests.support import create_df, read_table_rows

TEXT_FRAGMENTS = [
    *"'''stdm  \n\t1!=é😀中 　\x85\x1cᲉ",
    "re",
    "ll",
    "ve",
    "aa",
    "the",
    "ing",
    "<|",
    "<|endoftext|>",
]


def encode_to_ids(tokenizer, texts):
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in tokenizer.encode(pa.array(texts)).to_pylist()
    ]


def test_encoding_matches_library_on_edge_cases(tokenizer, library_tokenizer):
    texts = [
        *random_concatenations(TEXT_FRAGMENTS, 20_000),
        "<|endof",
        "text|>",
        "".join(random_words(1, 3_000)),
        "=" * 777,
    ]
    assert encode_to_ids(tokenizer, texts) == [
        encoding.ids for encoding in library_tokenizer.encode_batch(texts)
    ]


def test_document_round_trip_is_lossless(
    spark, sample_dir, tmp_path, library_tokenizer
):
    texts = [
        row["text"] for row in read_table_rows(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            round_trip_tokens(spark, write_corpus(tmp_path, enumerate(texts)))
        ),
        strict=True,
    ):
        ids = np.array(
            library_tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
        )
        assert list(row.values())[1:] == [
            len(ids),
            sha256(ids.tobytes()),
            sha256(text or ""),
        ]


def test_only_mispredicted_words_fall_back_to_merging(tokenizer, monkeypatch):
    words = [f" {word}" for word in [*random_words(2, 300), "the", "tokenization"]]
    drafts = [tokenizer.speculate(*flatten_bytes(pa.array([word]))) for word in words]
    cases = zip(words, drafts, encode_to_ids(tokenizer, words), strict=True)
    mispredicted = [
        word for word, draft, ids in cases if draft[draft >= 0].tolist() != ids
    ]
    merge_calls, original_merge = [], tokenizer._merge
    monkeypatch.setattr(
        Tokenizer,
        "_merge",
        lambda _, data, ends: merge_calls.append(bytes(data))
        or original_merge(data, ends),
    )
    encode_to_ids(tokenizer, words)
    assert 0 < len(mispredicted) < len(words) and merge_calls == [
        "".join(mispredicted).encode()
    ]


def test_token_unreachable_by_merges_is_not_proposed():
    vocab = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"abc": 258,
        b"aa": 259,
    }
    tokenizer = Tokenizer(
        vocab, [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c"), (b"a", b"a")], {}
    )
    assert encode_to_ids(tokenizer, ["abc", "aaa", "aab"]) == [
        [97, 256],
        [259, 97],
        [97, 257],
    ]


def test_decoding_matches_library_on_arbitrary_ids(spark, tokenizer, library_tokenizer):
    rng = random.Random(4)
    id_sequences = [
        rng.choices([*range(94, 256), 50_256, 60_000], k=length)
        for length, _ in product(range(8), range(40))
    ]
    rows = [
        *enumerate(np.array(ids, "<u4").tobytes() for ids in id_sequences),
        (999, None),
    ]
    decoded = [
        row["decoded"]
        for row in collect_sorted_by_id(
            decode_ids(create_df(spark, "doc_id int, ids binary", rows), tokenizer)
        )
    ]
    assert decoded == [
        *library_tokenizer.decode_batch(id_sequences, skip_special_tokens=False),
        "",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.load("word_bpe_49k.json")

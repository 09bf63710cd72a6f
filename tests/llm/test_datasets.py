"""Tests for the jobs that write training data. All addresses, keys and chat turns are synthetic."""

import numpy as np
import pytest

from askloom.llm import datasets
from askloom.llm.jobs import END_OF_DOCUMENT_ID
from askloom.llm.packing import SEQUENCE_CAPACITY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_sentence,
    write_corpus,
)
from tests.support import write_tables


def test_redacts_secrets_and_pii(spark, tmp_path):
    expected_by_input = {
        "token=ab4111111111111111cd": "[ASSIGN]",
        "ann@example.com": "[EMAIL]",
        "4111 1111 1111 1111": "[CARD]",
        **{text: text for text in [random_sentence(1), *EDGE_CASE_TEXTS[:7]]},
    }
    result = collect_sorted_by_id(
        datasets.redact_documents(
            spark, write_corpus(tmp_path, enumerate(expected_by_input))
        )
    )
    assert [row["text"] for row in result] == list(expected_by_input.values())
    assert [row["n_chars"] for row in result] == [
        None if text is None else len(text) for text in expected_by_input.values()
    ]


def test_loss_mask_covers_assistant_text(spark, tmp_path):
    turns = [(1, 1, "assistant", "Hello."), (1, 0, "user", "Hi")]
    (row,) = datasets.format_chats(
        spark, write_tables(tmp_path, conversations=turns)
    ).collect()
    assert row.formatted == "<s>[INST] Hi [/INST] Hello.</s>"
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["Hello."]


def test_sequences_contain_each_document_piece_exactly_once(
    spark, tmp_path, library_tokenizer
):
    texts = [
        *(random_sentence(n, 17 * n + 1) for n in range(40)),
        *EDGE_CASE_TEXTS[:7],
        random_sentence(1),
        random_sentence(1),
    ]
    expected = []
    for text in texts:
        ids = [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
        expected += [
            ids[max(end - SEQUENCE_CAPACITY, 0) : end]
            for end in range(len(ids), 0, -SEQUENCE_CAPACITY)
        ]
    pieces = []
    for row in datasets.build_sequences(
        spark, write_corpus(tmp_path, enumerate(texts))
    ).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) <= SEQUENCE_CAPACITY
        pieces += [piece.tolist() for piece in np.split(ids, row.offsets[1:])]
    assert sorted(pieces) == sorted(expected)


@pytest.mark.parametrize(
    "job", [datasets.redact_documents, datasets.format_chats, datasets.build_sequences]
)
def test_empty_tables_return_no_rows(spark, tmp_path, job):
    write_tables(tmp_path, conversations=[])
    assert job(spark, write_corpus(tmp_path, [])).collect() == []

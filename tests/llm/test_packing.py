"""Tests that sequence packing preserves all tokens, respects capacity and achieves high utilisation."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askloom.llm.bpe import encode_texts
from askloom.llm.jobs import pack_documents
from askloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from askloom.llm.packing_plan import PieceInventory, plan_sequences
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_same_rows, create_df, read_table_rows

COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12))


@given(COUNTS)
@settings(deadline=None, database=None)
def test_plan_uses_each_piece_exactly_once(counts):
    used_counts = Counter()
    for lengths, n_sequences in plan_sequences(counts, 40):
        assert sum(lengths) <= 40 and n_sequences > 0
        for length in lengths:
            used_counts[length] += n_sequences
    assert used_counts == counts


@given(COUNTS)
@settings(deadline=None, database=None)
def test_incremental_sum_index_matches_full_rebuild(counts):
    inventory = PieceInventory(counts, 40)
    for length in list(counts)[::2]:
        inventory.take((length,))
        del counts[length]
    assert np.array_equal(inventory.ways, PieceInventory(counts, 40).ways)


@pytest.mark.parametrize("lengths", [(60, 40), (40, 30, 30), (34, 22, 22, 22)])
def test_singles_pairs_and_triples_fill_remaining_capacity_exactly(lengths):
    counts = {length: count * 1_000 for length, count in Counter(lengths).items()}
    assert plan_sequences(counts, 100) == [(lengths, 1_000)]


def test_sample_is_packed_losslessly_with_high_utilisation(
    spark, sample_dir, library_tokenizer
):
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        ids = np.array(
            [*library_tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2],
            "<u4",
        )
        for piece_index, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                )
            )
    rows = pack_documents(spark, sample_dir).orderBy("offset").collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)

    sequence_lengths = defaultdict(int)
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) >= 0.99 * 1024 * len(sequence_lengths)


def test_edge_case_texts_can_be_reconstructed_from_sequences(
    spark, tokenizer, library_tokenizer
):
    packed_df = pack_pieces(
        split_into_pieces(
            encode_texts(create_documents_df(spark, EDGE_CASE_TEXTS), tokenizer).drop(
                "text"
            ),
            9,
            64,
        ),
        64,
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert list(ids_by_doc.values()) == [
        [*library_tokenizer.encode(text or "").ids, 9] for text in EDGE_CASE_TEXTS
    ]


def test_layout_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, n // 2]), 0, rng.choice([5, rng.randint(1, 16)]))
        for n in range(3_000)
    ]
    pieces_df = create_df(spark, "doc_id bigint, piece int, length bigint", rows)
    packed_df = pack_pieces(pieces_df, 16)
    assert_same_rows(packed_df, pack_pieces(pieces_df.repartition(7), 16))
    assert packed_df.select("sequence_id", "offset").distinct().count() == len(rows)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_pieces(
            create_df(spark, "doc_id bigint, piece int, length bigint", [(1, 0, 17)]),
            16,
        )

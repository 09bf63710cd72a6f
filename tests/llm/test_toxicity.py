"""Tests for fuzzy lexicon matching, context-aware toxicity scoring and training. All insults are synthetic."""

import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from askloom.llm.fuzzy import LexiconTrie, allowed_edits
from askloom.llm.jobs import rate_toxicity
from askloom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, drop_toxic
from askloom.llm.toxicity_training import join_toxicity_labels, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_concatenations,
    random_words,
    random_sentence,
    write_corpus,
)
from tests.support import create_df, read_table_rows

KEYWORD_MODEL = ToxicityModel.from_terms("dolt", "nincompoop")


def is_toxic(model, text):
    return (
        model.assess(pa.array([text])).field("score")[0].as_py() >= TOXICITY_THRESHOLD
    )


def test_closest_term_matches_brute_force_levenshtein():
    words = sorted(set(random_concatenations("abc", 1_500, 9)) - {""})
    terms = random.Random(3).sample(words, 40)
    distances_sql = "SELECT list_transform($terms, lambda term: levenshtein(term, word)) FROM unnest($words) AS t(word)"
    expected = []
    for word, (distances,) in zip(
        words,
        duckdb.execute(distances_sql, {"terms": terms, "words": words}).fetchall(),
        strict=True,
    ):
        expected.append(
            (distances.index(min(distances)), min(distances))
            if min(distances) <= allowed_edits(len(word))
            else (-1, 0)
        )
    terms, words = (
        [text.replace("c", "😀") for text in texts] for texts in (terms, words)
    )
    assert (
        list(zip(*LexiconTrie(terms).closest(np.array(words, object)), strict=True))
        == expected
    )


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("What a DOLT!", True),
        ("you d0lt", True),
        ("you're a d*lt", True),
        ("such a ninkompoop", True),
        ("you ninkompop", True),
        ("the nine compounds", False),
        ('The note read "you dolt" and nothing else.', False),
        ("Sie schrieb „nincompoop“ an die Tafel.", False),
        ("Don't say 'dolt' here.", False),
        ("They called him a dolt.", False),
        ('"Well" you dolt "well"', True),
        ('A 5" nail, you dolt\nand a 6" one', True),
        ('"' + "so " * 30 + 'you dolt"', True),
        ("fine " * 50_000 + "dolt", True),
    ],
    ids=lambda value: str(value)[:30],
)
def test_flags_misspellings_but_not_quotations(text, toxic):
    assert is_toxic(KEYWORD_MODEL, text) == toxic


def test_context_does_not_cross_document_boundaries():
    texts = ['he said "', "dolt", '" you']
    assert KEYWORD_MODEL.assess(pa.array(texts)).field("abuse").to_pylist() == [0, 1, 0]


def test_drop_toxic_keeps_edge_case_texts(spark):
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            drop_toxic(
                create_documents_df(spark, [*EDGE_CASE_TEXTS, "dolt"]), KEYWORD_MODEL
            )
        )
    ] == EDGE_CASE_TEXTS


def test_training_ignores_near_duplicates_and_does_not_flag_benign_words(spark):
    toxic_rows = [(f"{random_sentence(n, 30)} grobnik", 1) for n in range(30)]
    near_duplicate_rows = [
        (f"{random_sentence(99, 60)} grobnik {n}", 1) for n in range(40)
    ]
    clean_rows = [
        (f"{random_sentence(100 + n, 30)} {'grobnak' * (n < 5)}", 0) for n in range(100)
    ]
    model = train_toxicity_model(
        create_df(
            spark,
            "text string, toxic int",
            toxic_rows + near_duplicate_rows + clean_rows,
        ),
        ["Dolt"],
    )
    assert list(model.terms) == ["dolt", "grobnik"]
    texts = [
        "grobnik",
        "you grobbnik",
        "dolt",
        "grobnak",
        " ".join(random_words(99, 60)),
    ]
    assert [is_toxic(model, text) for text in texts] == [True, True, True, False, False]


def test_only_majority_class_is_downsampled(spark):
    docs_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "'text' AS text", "CAST(id < 50 AS INT) AS toxic"
    )
    counts = dict(
        join_toxicity_labels(docs_df, docs_df, ids_per_label=200)
        .groupBy("toxic")
        .count()
        .collect()
    )
    assert counts[1] == 50 and 150 < counts[0] < 250


def test_held_out_precision_and_recall(spark, large_dir):
    labels = {row["doc_id"]: row for row in read_table_rows(large_dir, "labels")}
    rows = [
        row
        for row in collect_sorted_by_id(rate_toxicity(spark, large_dir))
        if row["held_out"] and row["doc_id"] in labels
    ]
    flagged_ids = {row["doc_id"] for row in rows if row["predicted"]}
    toxic_ids = {row["doc_id"] for row in rows if labels[row["doc_id"]]["toxic"]}
    # Some low-quality texts, such as a repeated harmless sentence, are labelled toxic but contain no insult.
    high_quality_toxic_ids = {
        doc_id for doc_id in toxic_ids if labels[doc_id]["quality"]
    }
    assert len(flagged_ids & toxic_ids) >= max(
        0.95 * len(flagged_ids), 0.9 * len(toxic_ids)
    )
    assert len(flagged_ids & high_quality_toxic_ids) >= 0.98 * len(
        high_quality_toxic_ids
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_flags = [zlib.crc32(b"%d" % n) % 3 == 1 for n in range(150)]
    rows = [
        (n, f"{random_sentence(n, 20)} {'grobnik' * is_held_out}")
        for n, is_held_out in enumerate(held_out_flags)
    ]
    scored_rows = collect_sorted_by_id(
        rate_toxicity(
            spark,
            write_corpus(tmp_path, rows, list(enumerate(map(int, held_out_flags)))),
        )
    )
    assert [row["held_out"] for row in scored_rows] == held_out_flags and not any(
        row["n_matches"] for row in scored_rows
    )

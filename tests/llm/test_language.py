"""Tests that code lengths match a reference PPM coder and that held-out texts are assigned the correct language."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from askloom.llm import language
from askloom.llm.jobs import identify_languages
from askloom.llm.sampling import bounded_sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    write_corpus,
)
from tests.support import create_df, read_table_rows

TRAINING_SAMPLES = [
    ("en", "the cat sat on the mat"),
    ("en", "that is the thing"),
    ("de", "die Katze saß auf der Tür"),
]


def reference_ppm_bits(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for position, byte in enumerate(data):
            for context_length in range(min(order, position) + 1):
                counts_by_context[data[position - context_length : position]][byte] += 1
    bits, data = 0, text.encode()
    for position, byte in enumerate(data):
        excluded = set()
        for context_length in range(min(order, position), -1, -1):
            counts = counts_by_context[data[position - context_length : position]]
            if counts:
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / (counts[byte] or len(counts)))
                excluded |= set(counts)
            if byte in counts:
                break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference_across_chunk_boundaries(
    spark, monkeypatch, order
):
    model = language.train_language_model(
        create_df(spark, "lang string, text string", TRAINING_SAMPLES), order
    )
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", 7)
    texts = ["the cat is the mat", "", "t", "die Tür 😀 saß", "", "zzz the thin"]
    for text, lengths in zip(texts, model.code_lengths(pa.array(texts)), strict=True):
        expected = [
            reference_ppm_bits(
                [t for label, t in TRAINING_SAMPLES if label == lang], text, order
            )
            for lang in ("de", "en")
        ]
        assert lengths == pytest.approx(expected, abs=1e-5)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = collect_sorted_by_id(identify_languages(spark, sample_dir))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in sorted(labels)
    ]
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, f"text {n}", "secret" if zlib.crc32(b"%d" % n) % 4 == 2 else "en")
        for n in range(20)
    ]
    assert {
        row["lang_pred"]
        for row in collect_sorted_by_id(
            identify_languages(spark, write_corpus(tmp_path, rows))
        )
    } == {"en"}


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    training_df = create_df(
        spark,
        "lang string, text string",
        [("b", "same"), ("a", "same"), (None, "x"), ("c", None)],
    )
    rows = collect_sorted_by_id(
        language.predict_language(
            create_documents_df(spark, EDGE_CASE_TEXTS),
            language.train_language_model(training_df),
        )
    )
    expected = [
        ("a", 0.5) if any(map(str.isalpha, text or "")) else ("und", 0)
        for text in EDGE_CASE_TEXTS
    ]
    assert [(row["lang_pred"], row["score"]) for row in rows] == expected


def test_bounded_sample_respects_limit_and_keeps_rare_labels_under_skew(spark):
    id_col = F.col("id")
    text_col = F.when(id_col % 3 == 0, "one hot text").otherwise(
        F.sha2(id_col.cast("string"), 256)
    )
    examples_df = spark.range(30_000).withColumns(
        {"lang": F.when(id_col == 1, "rare").otherwise("usual"), "text": text_col}
    )
    chars_by_lang = dict(
        bounded_sample(examples_df, "lang", 40_000)
        .groupBy("lang")
        .agg(F.sum(F.length("text")))
        .collect()
    )
    assert chars_by_lang["rare"] == 64 and 15_000 < chars_by_lang["usual"] <= 20_000

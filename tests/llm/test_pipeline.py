"""Tests that each pipeline stage affects only the documents it targets. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from askloom.llm.tables import read_documents
from askloom.sources.folders import read_latest_version
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_words,
    random_sentence,
    write_corpus,
)
from tests.llm.test_odd_tables import CONFLICTING_COLUMNS
from tests.support import to_sorted_tuples


def test_each_stage_produces_expected_output(spark, tmp_path, workspace):
    closing = "If there is any matter that is still unclear, please do write to"
    clean = {n: f"{random_sentence(n)} {closing} us." for n in range(60)}
    with_pii = {60: f"{random_sentence(60)} {closing} Marlow, ann@example.com."}
    duplicates = {70: clean[0], 71: clean[1] + " More."}
    toxic = {n: f"{random_sentence(n)} Grobnik!" for n in range(100, 120)}
    low_quality = {200: None, 201: "", 202: random_sentence(202).upper()}
    labels = [(n, int(n in toxic)) for n in [*clean, *toxic] if n % 4]
    data_dir = write_corpus(
        tmp_path, (clean | with_pii | duplicates | toxic | low_quality).items(), labels
    )
    packed_df = corpus_pipeline.run(spark, data_dir, workspace)

    # Like the surname, the random words in document 60 occur only with its email address, so they are redacted too.
    common_prefixes = {
        word[:2] for text in clean.values() for word in text.lower().split()
    }
    redacted_words = " ".join(
        f"{word[:2]}*" if word[:2] in common_prefixes else "[REMOVED]"
        for word in random_words(60, 80)
    )
    sanitised = {60: f"{redacted_words}. {closing} ma*, [EMAIL]."}
    expected = [
        clean | with_pii | duplicates | toxic,
        clean | with_pii | duplicates,
        clean | with_pii,
        clean | sanitised,
    ]
    for (name, _), texts in zip(corpus_pipeline.STAGES[:-1], expected, strict=True):
        stage_df = read_latest_version(spark, workspace.path("corpus", name))
        assert stage_df.dtypes == read_documents(spark, data_dir).dtypes
        assert [
            (row["doc_id"], row["text"], row["n_chars"])
            for row in collect_sorted_by_id(stage_df)
        ] == [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    assert [row["doc_id"] for row in collect_sorted_by_id(packed_df)] == [
        *clean,
        *with_pii,
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path, name, stage
):
    high_quality_rows = [
        (None, random_sentence(1)),
        (50, random_sentence(2)),
        (50, random_sentence(2)),
    ]
    data_dir = write_corpus(tmp_path, [*enumerate(EDGE_CASE_TEXTS), *high_quality_rows])
    docs_df = read_documents(spark, data_dir).select(
        "*", *(F.lit(column).alias(column) for column in CONFLICTING_COLUMNS)
    )
    expected_by_stage = {
        "quality_rules": docs_df.filter("doc_id IS NULL OR doc_id = 50"),
        "near_duplicates": docs_df.distinct(),
    }
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes and to_sorted_tuples(
        result_df
    ) == to_sorted_tuples(expected_by_stage.get(name, docs_df))

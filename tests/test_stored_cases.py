"""Tests for context retrieval for tuning and evaluation cases. All texts and chat turns are synthetic."""

import random

import pytest

from askloom.models import OFFLINE_MODELS
from askloom.models.embedders import ModelEmbedder
from askloom.operators.evaluation import build_tuning_and_eval_cases
from askloom.operators.examples import build_curated_examples
from askloom.operators.index import embed_text
from askloom.operators.retrieval import retrieve_context
from tests.support import create_df, to_sorted_tuples
from tests.test_models import model, make_failing_client
from tests.test_search_scale import get_shuffle_write_bytes


def build_index(spark, chunks, embedder=OFFLINE_MODELS.embedder):
    return embed_text(create_df(spark, "doc_chunks", chunks), "page_content", embedder)


def build_cases(
    spark, qa_pairs, eval_records, index, k, embedder=OFFLINE_MODELS.embedder
):
    examples = build_curated_examples(create_df(spark, "qa_pairs", qa_pairs))
    return build_tuning_and_eval_cases(
        examples, create_df(spark, "eval_set", eval_records), index, embedder, k
    )


def test_chunk_text_is_shuffled_once_after_lookup(spark):
    texts = [
        f"a{n} b{n} c{n} {random.Random(n).randbytes(5_000).hex()}" for n in range(200)
    ]
    index = build_index(spark, [(n, text, None) for n, text in enumerate(texts)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bytes_before = get_shuffle_write_bytes(spark)
        cases, _ = build_cases(
            spark, [(n, f"a{n} b{n} c{n}", "") for n in range(len(texts))], [], index, 1
        )
        # Expect one shuffle to look up the texts and one to attach them to their cases.
        assert get_shuffle_write_bytes(spark) - bytes_before < 2.5 * sum(
            map(len, texts)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {
        int(row.example_id): row.context[0].page_content for row in cases.collect()
    } == dict(enumerate(texts))


def test_partition_count_depends_on_actual_hits_not_requested_k(spark, set_limits):
    set_limits(textsPerTask=100)
    index = build_index(spark, [(n, f"Rotate key {n}.", None) for n in range(10)])
    cases, _ = build_cases(
        spark, [(n, "Rotate?", "") for n in range(110)], [], index, 10**12
    )
    assert cases.rdd.getNumPartitions() == 12


@pytest.mark.parametrize(
    "limits", [{}, {"questionsPerSalt": 2, "rowsPerSalt": 5, "broadcastKeys": 0}]
)
def test_edge_case_context_matches_per_question_retrieval(spark, set_limits, limits):
    set_limits(**limits)

    def count_letters(texts):
        return [[float(text.count(letter)) for letter in "abc"] for text in texts]

    embedder = ModelEmbedder(model(make_failing_client(count_letters, "secret")))
    chunks = [
        (1, "a", "one"),
        (1, "a", "one"),
        (2, "ab", None),
        (3, "c", "three"),
        (None, "b", ""),
        (4, None, ""),
    ]
    index = build_index(spark, chunks, embedder)
    questions = [
        (1, "a"),
        (1, "a"),
        (1, "c"),
        (None, "b"),
        (None, "c"),
        (2, None),
        (3, ""),
        (4, "secret"),
        (5, "a"),
    ]
    eval_records = [
        (1, [{"role": "user", "content": "bc"}], None, None),
        (2, None, "x", []),
        (3, [], "x", None),
    ]
    tuning_df, eval_df = build_cases(
        spark, [(*pair, "x") for pair in questions], eval_records, index, 3, embedder
    )
    assert (tuning_df.count(), eval_df.count()) == (len(questions), len(eval_records))
    assert to_sorted_tuples(
        tuning_df.filter("retrieval_error IS NOT NULL").select("question")
    ) == [("secret",)]
    cases = tuning_df.unionByName(eval_df)
    expected_df = retrieve_context(
        cases.drop("context", "retrieval_error"), "example_id", index, embedder, 3
    )
    assert cases.columns == expected_df.columns
    assert to_sorted_tuples(cases) == to_sorted_tuples(expected_df)


def test_empty_inputs_produce_no_cases_or_empty_context(spark):
    tuning_df, eval_df = build_cases(
        spark, [(1, "Rotate?", None)], [], build_index(spark, []), 5
    )
    assert ([row.context for row in tuning_df.collect()], eval_df.count()) == ([[]], 0)
    assert all(
        cases.isEmpty()
        for cases in build_cases(
            spark, [], [], build_index(spark, [(1, "Rotate.", None)]), 5
        )
    )

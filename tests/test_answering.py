"""Tests for the RAG program's request parsing, output modes, retrieval and chunking. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from askloom.models import OFFLINE_MODELS
from askloom.operators.answering import rag_answer
from askloom.operators.chunks import chunk_documents
from askloom.operators.requests import extract_last_message
from askloom.operators.retrieval import collect_context, retrieve_context
from askloom.plans.inputs import load_searchable_entries
from tests.odd_tables import chat
from tests.support import create_df, to_sorted_tuples

MESSAGES_SCHEMA = "id bigint, messages array<struct<role: string, content: string>>"


def test_extracts_last_message_from_every_request_format(spark):
    requests_df = create_df(
        spark,
        MESSAGES_SCHEMA,
        [(1, chat("Hi") + chat("Bye", role="assistant")), (2, []), (3, None)],
    )
    for body_col in (
        F.col("messages"),
        F.struct("messages"),
        F.to_json("messages"),
        F.to_json(F.struct("messages")),
    ):
        questions_df = extract_last_message(
            requests_df.select("id", body_col.alias("body")), "body"
        ).drop("body")
        assert to_sorted_tuples(questions_df) == [(1, "Bye"), (2, None), (3, None)]


def test_prediction_is_string_in_agent_mode_and_struct_otherwise(spark, odd_dir):
    index = load_searchable_entries(spark, odd_dir, OFFLINE_MODELS)
    question = "May I share a gateway token?"
    agent_answers_df = rag_answer(
        create_df(spark, MESSAGES_SCHEMA, [(1, chat(question))] * 2),
        "id",
        index,
        OFFLINE_MODELS,
    )
    questions_df = create_df(spark, "id bigint, question string", [(1, question)])
    assert [row.prediction for row in agent_answers_df.collect()] == [
        "Never share a gateway token!"
    ]
    prediction = (
        rag_answer(questions_df, "id", index, OFFLINE_MODELS, agent_mode=False)
        .first()
        .prediction
    )
    assert prediction == Row(response="Never share a gateway token!")


def test_context_is_processed_once_per_distinct_question(spark, odd_dir):
    repeated_question = "May I share a gateway token?"
    seen_questions = []

    def count_hits(contexts_df):
        seen_questions.extend(row.question for row in contexts_df.collect())
        return contexts_df.withColumn("n_hits", F.size("context"))

    questions_df = create_df(
        spark,
        "id bigint, question string",
        enumerate([repeated_question] * 600 + ["?", None]),
    )
    index = load_searchable_entries(spark, odd_dir, OFFLINE_MODELS)
    result_df = retrieve_context(
        questions_df, "id", index, OFFLINE_MODELS.embedder, k=2, per_question=count_hits
    )
    assert sorted(seen_questions) == ["?", repeated_question]
    assert to_sorted_tuples(result_df.groupBy("question", "n_hits").count()) == [
        (None, None, 1),
        ("?", 0, 1),
        (repeated_question, 2, 600),
    ]


def test_context_is_array_of_structs_or_struct_of_arrays(spark):
    schema = "id bigint, rank bigint, chunk_id bigint, score double, source string, page_content string"
    hits_df = create_df(
        spark,
        schema,
        [(1, 2, 7, 0.9, None, "second"), (1, 1, 8, None, "a.html", "first")],
    )
    assert collect_context(hits_df, "id").first().context == [
        (8, None, "a.html", "first"),
        (7, 0.9, None, "second"),
    ]
    assert collect_context(
        hits_df, "id", agent_mode=False
    ).first().context.asDict() == {
        "chunk_id": [8, 7],
        "score": [None, 0.9],
        "source": ["a.html", None],
        "page_content": ["first", "second"],
    }


@pytest.mark.parametrize(("size", "overlap"), [(1, 0), (7, 6), (10, 3)])
def test_documents_can_be_reconstructed_from_chunks(spark, size, overlap):
    docs_df = create_df(
        spark, "documents", [(n, " \n".join(map(str, range(n)))) for n in range(30)]
    )
    words_by_doc = {n: [] for n in range(30)}
    for doc_id, chunk_no, content, n_words in to_sorted_tuples(
        chunk_documents(docs_df, size, overlap)
    ):
        assert len(content.split()) == n_words <= size
        words_by_doc[doc_id] += content.split()[overlap if chunk_no else 0 :]
    assert words_by_doc == {n: [str(word) for word in range(n)] for n in range(30)}

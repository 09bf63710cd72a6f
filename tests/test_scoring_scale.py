"""Tests for the cost of answering and judging per case and program. All text is synthetic test data."""

import re
from itertools import product

from pyspark.sql import functions as F

from askloom.functions import text
from askloom.models import OFFLINE_MODELS
from askloom.operators.answering import generate_responses
from askloom.operators.evaluation import assess_programs, build_tuning_and_eval_cases
from askloom.plans.inputs import load_curated, load_searchable_entries
from askloom.program import Demo, Program
from askloom.session import materialize
from tests.support import create_df, get_physical_plan, to_sorted_tuples, write_tables

CASE_SCHEMA = "question string, expected_response string, context array<struct<page_content: string>>"
HITS = [
    "Rotate it. Then wait. Done.",
    "Unrelated words here. Ask the vault owner first.",
]
PROGRAMS = [
    Program(1),
    Program(2, instructions="Name the vault OWNER."),
    Program(
        3,
        k=1,
        instructions="The vault owner.",
        demos=(Demo(response="A. B. C."), Demo(), Demo(response="D")),
    ),
]


def create_single_case_df(spark):
    context = [{"page_content": hit} for hit in HITS]
    return materialize(
        create_df(spark, CASE_SCHEMA, [("Rotate?", "Rotate it, then wait.", context)])
    )


def test_materialized_cases_are_evenly_partitioned(spark, tmp_path, set_limits):
    set_limits(casesPerTask=150)
    entry = {"unique_chunk_index": 1, "page_content": HITS[0], "model_id": "m"}
    data_dir = write_tables(
        tmp_path,
        qa_pairs=[(n, f"Rotate {n}?", "") for n in range(1_000)],
        index_entries=[entry],
    )
    examples_df = load_curated(spark, data_dir)
    index_df = load_searchable_entries(spark, data_dir, OFFLINE_MODELS)
    cases_df, _ = build_tuning_and_eval_cases(
        examples_df,
        create_df(spark, "eval_set", []),
        index_df,
        OFFLINE_MODELS.embedder,
        1,
    )
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(
            cases_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (8, 1_000)
    assert max(partition_sizes) < 1.6 * min(partition_sizes)


def test_instructions_and_demos_are_not_retokenized_per_case(spark, capsys):
    answers_df = generate_responses(
        create_single_case_df(spark), OFFLINE_MODELS.language_model, PROGRAMS
    ).select("program.program_id", "response")
    assert to_sorted_tuples(answers_df) == [
        (1, "Rotate it."),
        (2, "Ask the vault owner first."),
        (3, "Rotate it. Then wait."),
    ]
    assert not re.search(
        r"lower\(program#\d+\.instructions|aggregate\(",
        get_physical_plan(answers_df, capsys),
    )


def test_sentences_are_split_and_trimmed_in_one_pass(spark, capsys):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("a \x0b.?\xa0", repeat=length)
    ]
    sentences_df = materialize(create_df(spark, "text string", zip(texts))).select(
        "text", text.sentences("text").alias("parts")
    )
    for input_text, sentences in to_sorted_tuples(sentences_df):
        trimmed = (
            sentence.strip(text.WHITESPACE)
            for sentence in re.findall(text.SENTENCE_PATTERN, input_text)
        )
        assert sentences == list(filter(None, trimmed))
    assert "trim(" not in get_physical_plan(sentences_df, capsys)


def test_expected_response_is_tokenized_once_for_all_programs(spark, capsys):
    judged_df = assess_programs(
        create_single_case_df(spark), PROGRAMS, OFFLINE_MODELS
    ).select("program_id", "f1")
    assert to_sorted_tuples(judged_df) == [(1, 2 / 3), (2, 0.0), (3, 1.0)]
    plan = get_physical_plan(judged_df, capsys)
    assert plan.rindex("lower(expected_response") < plan.index(") Generate")

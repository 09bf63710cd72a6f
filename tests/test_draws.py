"""Tests that sampling jobs produce valid, unbiased and reproducible samples."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from askloom.operators.examples import split_train_val, to_examples
from askloom.operators.sampling import sample_distinct, sample_sets
from askloom.plans import (
    answering_sql,
    evaluation,
    feedback,
    optimization,
    optimization_sql,
    shared_sql,
)
from tests.support import (
    reference_token_f1,
    create_df,
    run_sql,
    read_table_rows,
    reference_token_set,
    to_sorted_tuples,
    write_tables,
)

WHITESPACE = " \t\n\x0b\x0c\r"
parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])


def read_training_pairs(data_dir):
    rows = to_sorted_tuples(run_sql(optimization_sql.SPLIT_TRAIN_VAL, data_dir))
    return {
        qa_id: (question, answer)
        for qa_id, question, answer, split in rows
        if split == "train"
    }


def assert_valid_samples(rows, eligible, size):
    """Assert that ``rows`` form three sequentially numbered samples of up to ``size`` distinct eligible rows each."""
    size = min(size, len(eligible))
    assert [row[:2] for row in rows] == [
        (s, d) for s in (1, 2, 3) for d in range(1, size + 1)
    ]
    assert all(row[3:] == eligible[row[2]] for row in rows)
    samples = {
        frozenset(row[2] for row in rows if row[0] == set_no) for set_no in (1, 2, 3)
    }
    assert {len(sample) for sample in samples} == {size}
    assert len(samples) > 1 or len(eligible) < 20


@pytest.mark.parametrize("expected_rows", [1, 10**9])
def test_sample_distinct_is_independent_of_duplicates_and_row_estimate(
    spark, expected_rows
):
    distinct_df = spark.range(500)
    duplicated_df = distinct_df.union(
        spark.range(5_000).select(F.lit(3).cast("bigint"))
    ).repartition(3)
    assert to_sorted_tuples(
        sample_distinct(duplicated_df, 10, 1, expected_rows)
    ) == to_sorted_tuples(sample_distinct(distinct_df, 10, 1, 500))
    assert (
        sample_distinct(duplicated_df, 10, 1, expected_rows, F.col("id") < 4).count()
        == 4
    )


def test_sample_sets_selects_rows_uniformly(spark):
    counts = Counter(
        row.id
        for row in sample_sets(spark.range(20), "id", 4, sets=1_000, seed=1).collect()
    )
    assert all(abs(counts[n] - 200) < 50 for n in range(20))


def test_split_without_key_is_disjoint_and_complete(spark):
    rows = to_sorted_tuples(split_train_val(spark.range(2_000)))
    assert [row[0] for row in rows] == list(range(2_000))
    assert abs(sum(row[1] == "train" for row in rows) - 1_400) < 90


def test_to_examples_separates_inputs_from_labels(spark):
    qa_df = create_df(
        spark, "id bigint, Question string, Answer string", [(1, "q", "a")]
    )
    example = to_examples(qa_df, {"Question": "question", "Answer": "response"}).first()
    assert example.asDict(recursive=True) == {
        "id": 1,
        "inputs": {"question": "q"},
        "labels": {"response": "a"},
    }
    with pytest.raises(ValueError, match="question"):
        to_examples(qa_df, {"Answer": "response"})


@parametrize_datasets
def test_synthetic_questions_are_labelled_with_sentence_and_all_source_uris(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    chunks = read_table_rows(data_dir, "doc_chunks")
    sources_by_sentence = defaultdict(set)
    for chunk in chunks:
        for sentence in re.findall(
            r"[^.!?]+[.!?]*", chunk["source"] and chunk["page_content"] or ""
        ):
            sources_by_sentence[sentence.strip(WHITESPACE)].add(chunk["source"])
    rows = to_sorted_tuples(evaluation.synthesize_eval_set(spark, data_dir))
    assert [row[0] for row in rows] == list(range(1, 101)) and len(
        {row[2] for row in rows}
    ) == 100
    for _, question, sentence, uris in rows:
        assert len(reference_token_set(sentence)) >= 8 and uris == "\n".join(
            sorted(sources_by_sentence[sentence])
        )
        assert (
            question != sentence
            and len(reference_token_set(question) & reference_token_set(sentence)) >= 3
        )
    reordered_dir = write_tables(tmp_path, doc_chunks=chunks[::-1] + chunks[:9])
    assert (
        to_sorted_tuples(evaluation.synthesize_eval_set(spark, reordered_dir)) == rows
    )


@parametrize_datasets
def test_labelled_demos_are_sampled_from_non_blank_training_pairs(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    pairs = read_training_pairs(data_dir).items()
    eligible = {
        qa_id: pair
        for qa_id, pair in pairs
        if all((text or "").strip(WHITESPACE) for text in pair)
    }
    rows = to_sorted_tuples(optimization.sample_labeled_demos(spark, data_dir))
    assert_valid_samples(rows, eligible, 4)
    reordered_dir = write_tables(
        tmp_path, qa_pairs=read_table_rows(data_dir, "qa_pairs")[::-1]
    )
    assert (
        to_sorted_tuples(optimization.sample_labeled_demos(spark, reordered_dir))
        == rows
    )


@parametrize_datasets
def test_bootstrapped_demos_are_sampled_from_correct_predictions(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    responses = {
        row[0]: row[1]
        for row in to_sorted_tuples(
            run_sql(answering_sql.ANSWER_PLAIN_QUESTIONS, data_dir)
        )
    }
    hits = dict(
        to_sorted_tuples(
            run_sql(
                f"FROM {shared_sql.top_hit_keys(shared_sql.CURATED_QUESTIONS)}",
                data_dir,
            )
        )
    )
    eligible = {
        qa_id: (question, responses[qa_id], ",".join(map(str, hits[qa_id])))
        for qa_id, (question, answer) in read_training_pairs(data_dir).items()
        if reference_token_f1(responses[qa_id], answer) >= 0.5
    }
    assert eligible
    assert_valid_samples(
        to_sorted_tuples(optimization.bootstrap_demos(spark, data_dir)), eligible, 3
    )


@parametrize_datasets
def test_proposed_instructions_depend_only_on_training_answers(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    pairs = read_training_pairs(data_dir)
    answer_token_sets = [reference_token_set(answer) for _, answer in pairs.values()]
    doc_freq = Counter(token for tokens in answer_token_sets for token in tokens)
    rows = to_sorted_tuples(optimization.propose_instructions(spark, data_dir))
    for _, terms, instructions, n_supporting in rows:
        terms = set(terms.split())
        assert len(terms) == 5 and terms <= reference_token_set(instructions) & set(
            doc_freq
        )
        assert n_supporting == sum(bool(terms & tokens) for tokens in answer_token_sets)
    if sum(n >= 2 for n in doc_freq.values()) >= 15:
        assert (
            len(
                {term for row in rows for term in row[1].split() if doc_freq[term] >= 2}
            )
            == 15
        )
    train_only_dir = write_tables(
        tmp_path, qa_pairs=[(qa_id, *pair) for qa_id, pair in pairs.items()]
    )
    assert (
        to_sorted_tuples(optimization.propose_instructions(spark, train_only_dir))
        == rows
    )


@parametrize_datasets
def test_review_queue_samples_unrated_answers_stratified_by_day_and_program(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rated_ids = {
        row["request_id"]
        for row in read_table_rows(data_dir, "review_feedback")
        if row["positive"] is not None
    }
    eligible = defaultdict(set)
    sampled = defaultdict(list)
    for row in read_table_rows(data_dir, "inference_log"):
        if (
            row["status_code"] == 200
            and row["response"] is not None
            and row["request_id"] not in rated_ids
        ):
            eligible[
                row["requested_at"].astimezone(dt.UTC).date(), row["program_id"]
            ].add(row["request_id"])
    for day, program_id, pick_no, request_id, n_eligible in to_sorted_tuples(
        feedback.sample_review_queue(spark, data_dir)
    ):
        sampled[day, program_id].append(request_id)
        assert (pick_no, n_eligible) == (
            len(sampled[day, program_id]),
            len(eligible[day, program_id]),
        )
    for stratum, eligible_ids in eligible.items():
        assert (
            len(eligible_ids & set(sampled[stratum]))
            == len(sampled[stratum])
            == min(20, len(eligible_ids))
        )

"""Tests for program search, selection and release. The chat messages are synthetic test data."""

import json
from itertools import product

import pytest

from askloom.operators.optimization import guided_search
from askloom.plans import hosted, optimization, optimization_sql, release, streams
from askloom.program import BASELINE_PROGRAM, Demo, Program
from askloom.sources.folders import read_latest_version
from askloom.sources.program_files import load_program
from tests.odd_tables import chat, make_request_row, make_state_json
from tests.support import (
    at,
    create_df,
    run_sql,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def two_sentence_tables():
    """Return tables with two-sentence expected answers, a length the extractive model can only learn from demos."""
    questions = [f"Where is item{n} part{n} unit{n}?" for n in range(40)]
    answers = [
        f"See item{n} part{n} unit{n}. "
        + " ".join(f"w{n}x{m}" for m in range(12))
        + "."
        for n in range(40)
    ]
    return {
        "index_entries": [
            (n, answer, "a.html", "embed-v2", None) for n, answer in enumerate(answers)
        ],
        "qa_pairs": [(n, questions[n], answers[n]) for n in range(30)],
        "eval_set": [(n, chat(questions[n]), answers[n], []) for n in range(30, 40)],
        "inference_log": [
            make_request_row(n, chat(questions[n]), response=answers[n])
            for n in range(30)
        ],
        "review_feedback": [
            (n, n, 1, at(days=7 * (n % 2)), True, None, None) for n in range(30)
        ],
        "saved_programs": [(1, at(), make_state_json())],
    }


def test_grid_is_built_from_training_rows_and_scored_on_validation_rows(
    spark, large_dir, workspace, tmp_path
):
    rows = sorted(optimization.optimize_program(spark, large_dir, workspace).collect())
    states = [json.loads(row.state_json)["response_generator"] for row in rows]
    assert [row.candidate_id for row in rows] == list(range(10))
    assert (states[0]["signature"]["instructions"], states[0]["demos"]) == ("", [])
    grid = {
        (s["signature"]["instructions"], json.dumps(s["demos"])) for s in states[1:]
    }
    assert len(grid) == 9 and [len(set(axis)) for axis in zip(*grid, strict=True)] == [
        3,
        3,
    ]
    pairs = to_sorted_tuples(run_sql(optimization_sql.SPLIT_TRAIN_VAL, large_dir))
    train_pairs = {pair[1:3] for pair in pairs if pair[3] == "train"}
    for *bootstrapped_demos, labelled_demo in (s["demos"] for s in states[1:]):
        assert len(bootstrapped_demos) == 3 and all(
            demo["response"] in demo["context"] for demo in bootstrapped_demos
        )
        assert {demo["question"] for demo in bootstrapped_demos} <= {
            question for question, _ in train_pairs
        }
        assert tuple(labelled_demo.values()) in train_pairs

    validation_dir = write_tables(
        tmp_path / "tables",
        qa_pairs=[pair[:3] for pair in pairs if pair[3] == "val"],
        saved_programs=[(row.candidate_id, at(), row.state_json) for row in rows],
        index_entries=read_table_rows(large_dir, "index_entries"),
    )
    expected_scores = [
        score[:3]
        for score in to_sorted_tuples(
            run_sql(optimization_sql.SCORE_CANDIDATES, validation_dir)
        )
    ]
    assert [
        (row.candidate_id, row.n_val, row.n_correct) for row in rows
    ] == expected_scores
    assert len({row.n_correct for row in rows}) > 1
    best = max(rows, key=lambda row: row.n_correct)
    assert [row for row in rows if row.chosen] == [best]
    assert (
        load_program(
            spark, workspace.path(optimization.OPTIMIZED_PROGRAM_PATH)
        ).program_id
        == best.candidate_id
    )


def test_racing_finds_near_optimal_program_with_fewer_calls(
    spark, large_dir, workspace
):
    full_scores = {
        row.program_id: row
        for row in optimization.score_candidates(spark, large_dir).collect()
    }
    race_results = optimization.race_candidates(spark, large_dir, workspace).collect()
    (winner,) = [row for row in race_results if row.chosen]
    assert {row.program_id for row in race_results} == set(full_scores)
    assert (winner.n_scored, winner.n_correct) == full_scores[winner.program_id][1:3]
    assert (
        full_scores[winner.program_id].accuracy
        >= max(row.accuracy for row in full_scores.values()) - 0.03
    )
    assert (
        sum(row.n_scored for row in race_results)
        <= 0.7 * len(full_scores) * winner.n_scored
    )
    assert read_latest_version(spark, workspace.path("races")).count() == sum(
        row.n_rounds for row in race_results
    )


@pytest.mark.parametrize(("demo", "promoted"), [("One. Two.", True), ("One.", False)])
def test_baseline_program_is_served_until_outperformed(
    spark, two_sentence_tables, workspace, tmp_path, demo, promoted
):
    tables = two_sentence_tables | {
        "saved_programs": [(7, at(), make_state_json(demos=[{"response": demo}]))]
    }
    decision = release.promote_best_program(
        spark, write_tables(tmp_path, **tables), workspace
    ).first()
    assert decision.promoted is promoted
    released_program = release.load_released_program(spark, workspace)
    assert released_program.program_id == (
        7 if promoted else BASELINE_PROGRAM.program_id
    )


def test_feedback_optimization_promotes_once_then_keeps_incumbent(
    spark, two_sentence_tables, workspace, tmp_path
):
    data_dir = write_tables(tmp_path, **two_sentence_tables)
    first, second = sorted(
        release.optimize_from_feedback(spark, data_dir, workspace).collect()
    )
    assert (
        first.n_examples,
        first.incumbent_id,
        first.incumbent_correct,
        first.promoted,
    ) == (15, 1, 0, True)
    assert (second.incumbent_id, second.incumbent_correct) == (
        first.challenger_id,
        first.challenger_correct,
    )
    assert not second.promoted
    released_program = release.load_released_program(spark, workspace)
    assert (
        released_program.program_id == first.challenger_id
        and len(released_program.demos) == 4
    )


def test_release_is_not_replaced_by_newer_but_worse_program(
    spark, two_sentence_tables, workspace, tmp_path
):
    good_program = (7, at(), make_state_json(demos=[{"response": "One. Two."}]))
    worse_program = (8, at(days=1), make_state_json())
    tables = two_sentence_tables | {
        "saved_programs": [good_program, worse_program],
        "review_feedback": [],
    }
    release.promote_best_program(
        spark, write_tables(tmp_path / "both", **tables), workspace
    )
    release.optimize_from_feedback(spark, str(tmp_path / "both"), workspace)
    worse_only_dir = write_tables(
        tmp_path / "worse", **tables | {"saved_programs": [worse_program]}
    )
    release.promote_best_program(spark, worse_only_dir, workspace)
    assert release.load_released_program(spark, workspace).program_id == 7


@pytest.mark.parametrize(
    ("accuracies", "third"), [((0.9, 0.1), "a"), ((0.1, 0.9), "b")]
)
def test_scores_determine_trial_order(spark, monkeypatch, accuracies, third):
    combinations = product("ab", [(Demo(name),) for name in "xyz"])
    grid = [
        Program(n, instructions=instructions, demos=demos)
        for n, (instructions, demos) in enumerate(combinations)
    ]

    def fake_score_candidates(programs, *_):
        accuracy = accuracies["ab".index(programs[0].instructions)]
        return create_df(
            spark,
            "program_id bigint, accuracy double",
            [(programs[0].program_id, accuracy)],
        )

    monkeypatch.setattr(
        "askloom.operators.optimization.score_candidates", fake_score_candidates
    )
    trial_programs = [
        grid[row.program_id]
        for row in guided_search(grid, None, None, 3).sort("trial_no").collect()
    ]
    assert [
        (program.instructions, program.demos[0].question) for program in trial_programs
    ] == [
        ("a", "x"),
        ("b", "y"),
        (third, "z"),
    ]


def test_guided_search_starts_with_baseline_and_never_repeats_candidates(
    spark, sample_dir, workspace
):
    trials = sorted(
        hosted.optimize_with_hosted_models(
            spark, sample_dir, workspace, n_trials=4
        ).collect()
    )
    assert [row.trial_no for row in trials] == [1, 2, 3, 4]
    assert (
        trials[0].candidate_id == 0 and len({row.candidate_id for row in trials}) == 4
    )
    (chosen,) = [row for row in trials if row.chosen]
    assert chosen.n_correct == max(row.n_correct for row in trials) > 0
    assert (
        load_program(
            spark, workspace.path(optimization.OPTIMIZED_PROGRAM_PATH)
        ).program_id
        == chosen.candidate_id
    )


def test_program_tuned_on_uploaded_sheets_is_released_and_served(
    spark, two_sentence_tables, workspace, tmp_path
):
    csv_lines = [
        "Question,Answer",
        *[
            f"{question},{answer}"
            for _, question, answer in two_sentence_tables["qa_pairs"]
        ],
    ]
    upload_rows = [(n, "qa", "sheet.csv", line) for n, line in enumerate(csv_lines)]
    data_dir = write_tables(tmp_path, upload_lines=upload_rows, **two_sentence_tables)
    decision = release.run_sheets_to_release(spark, data_dir, workspace).first()
    assert (
        decision.incumbent_correct,
        decision.challenger_correct,
        decision.promoted,
    ) == (0, 10, True)
    rerun_decision = release.run_sheets_to_release(spark, data_dir, workspace).first()
    assert (
        decision.challenger_id,
        rerun_decision.incumbent_id,
        rerun_decision.challenger_id,
        rerun_decision.promoted,
    ) == (2, 2, 3, False)
    responses = to_sorted_tuples(
        streams.serve_request_stream(spark, data_dir, workspace)
    )
    assert responses == [
        (n, True, answer) for n, _, answer in two_sentence_tables["qa_pairs"]
    ]

"""Program scoring and selection. Input cases are expected to be materialized, since they are read more than once."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched, pairwise
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.functions.hashing import DEFAULT_SEED, uniform_hash
from askloom.models import Models
from askloom.models.batch import ModelUnavailable, is_failed_call
from askloom.operators.candidates import build_candidate_grid
from askloom.operators.evaluation import (
    assess_programs,
    judged_responses,
    evaluate_release_gate,
    pair_responses,
)
from askloom.operators.examples import filter_split
from askloom.program import Program, iterate_programs
from askloom.session import materialize, materialize_with_metrics, create_single_row_df

PROGRAMS_PER_PASS = 32
# Above this call failure rate, a score reflects endpoint health more than program quality.
MAX_FAILED_SHARE = 0.02
WEEKLY_SCHEMA = """
    week_start date, n_examples bigint, incumbent_id bigint, challenger_id bigint, n_questions bigint,
    incumbent_correct bigint, challenger_correct bigint, n_wins bigint, n_losses bigint, promoted boolean"""

# The final racing round covers all cases, with at most a third of the programs (or two, if that is more). The
# round before it covers this fraction of the cases, and each earlier round a quarter as many as the next.
RACE_SEMIFINAL_SHARE = 0.45
RACE_GROWTH = 4
RACE_MIN_CASES = 100
RACE_TOLERANCE = 0.01
RACE_SIGMAS = 3


def _score_page(
    programs: Sequence[Program], cases: DataFrame, models: Models
) -> DataFrame:
    # Add a placeholder row with a null verdict per program, so that each gets a score even if there are no cases.
    program_ids = F.lit([program.program_id for program in programs]).cast(
        "array<bigint>"
    )
    placeholders = create_single_row_df(
        cases.sparkSession, F.explode(program_ids).alias("program_id")
    )
    scores = (
        assess_programs(cases, programs, models)
        .select("program_id", "correct", "error")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("program_id")
        .agg(
            F.count("correct").alias("n_pairs"),
            F.count_if("correct").alias("n_correct"),
            F.count("error").alias("n_errors"),
            F.count_if(is_failed_call("error")).alias("n_failed_calls"),
        )
    )
    scores, max_failure_rate = materialize_with_metrics(
        scores, F.max(F.try_divide("n_failed_calls", "n_pairs"))
    )
    if max_failure_rate > MAX_FAILED_SHARE:
        raise ModelUnavailable(
            f"{max_failure_rate:.0%} of a program's calls failed, so the scores mean nothing."
        )
    return scores.drop("n_failed_calls")


def score_candidates(
    programs: Iterable[Program], cases: DataFrame, models: Models
) -> DataFrame:
    """Return each program's ``n_pairs``, ``n_correct``, ``n_errors`` and ``accuracy`` over all cases.

    Each batch of programs is scored in a single pass over the cases, and only the aggregated counts are shuffled.
    """
    batch_scores = [
        _score_page(batch, cases, models)
        for batch in batched(programs, PROGRAMS_PER_PASS)
    ]
    scores = reduce(
        DataFrame.unionByName, batch_scores or [_score_page([], cases, models)]
    )
    return scores.withColumn("accuracy", F.try_divide("n_correct", "n_pairs"))


def _sort_by_score(scores: DataFrame) -> DataFrame:
    return scores.orderBy(F.desc("n_correct"), "program_id")


def best_program_id(scores: DataFrame) -> int | None:
    """Return the ID of the program with the most correct responses, breaking ties by lowest ID."""
    best = _sort_by_score(scores).first()
    return best and best.program_id


def optimize_program(
    baseline: Program, cases: DataFrame, models: Models
) -> tuple[list[Program], DataFrame]:
    """Build candidates from the ``train`` split and score all of them on the ``val`` split.

    Returns the candidates, indexed by program ID, and their scores. The baseline program has
    ID 0, so it wins ties.
    """
    candidates = build_candidate_grid(baseline, filter_split(cases, "train"), models)
    return candidates, score_candidates(candidates, filter_split(cases, "val"), models)


def optimize_weekly(
    baseline: Program,
    cases: DataFrame,
    holdout_cases: DataFrame,
    models: Models,
    next_program_id: int,
) -> tuple[Program, DataFrame]:
    """For each ``week_start`` in order, tune the serving program and promote the result if it passes the release gate.

    Returns the serving program after the last week, and one promotion decision per week.
    """
    serving_program, decisions = baseline, []
    incumbent_responses = judged_responses(holdout_cases, serving_program, models)
    weekly_counts = sorted(cases.groupBy("week_start").count().collect())
    for challenger_id, (week_start, n_examples) in enumerate(
        weekly_counts, start=next_program_id
    ):
        candidates, scores = optimize_program(
            serving_program, cases.filter(F.col("week_start") == week_start), models
        )
        best = candidates[best_program_id(scores)]
        challenger_responses = (
            incumbent_responses
            if best is candidates[0]
            else judged_responses(holdout_cases, best, models)
        )
        gate_result = evaluate_release_gate(
            pair_responses(incumbent_responses, challenger_responses)
        ).first()
        decisions.append(
            (
                week_start,
                n_examples,
                serving_program.program_id,
                challenger_id,
                *gate_result,
            )
        )
        if gate_result.promoted:
            serving_program = replace(best, program_id=challenger_id)
            incumbent_responses = challenger_responses
    return serving_program, cases.sparkSession.createDataFrame(decisions, WEEKLY_SCHEMA)


def _race_sample_fractions(n_cases: int) -> list[float]:
    """Return the cumulative fraction of cases evaluated after each round."""
    fractions = [RACE_SEMIFINAL_SHARE, 1.0]
    while fractions[0] / RACE_GROWTH * n_cases >= RACE_MIN_CASES:
        fractions.insert(0, fractions[0] / RACE_GROWTH)
    return fractions


def _filter_race_survivors(cumulative_scores: DataFrame) -> DataFrame:
    """Keep the best program and any that could still outperform it by more than the tolerance."""
    best = _sort_by_score(cumulative_scores).first()
    # The difference of two accuracies on n cases has a standard error of about sqrt(1 / 2n) at most.
    margin = RACE_SIGMAS * math.sqrt(best.n_pairs / 2) - RACE_TOLERANCE * best.n_pairs
    return cumulative_scores.filter(
        (F.col("program_id") == best.program_id)
        | (F.col("n_correct") >= best.n_correct - margin)
    )


def race_programs(
    programs: DataFrame, cases: DataFrame, models: Models, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score programs in rounds on a growing sample of cases, eliminating those that clearly underperform.

    Returns ``round_no``, ``program_id`` and the cumulative ``n_pairs`` and ``n_correct`` for each round.
    Each program is evaluated at most once per case.
    """
    n_programs = programs.count()
    sample_hash = uniform_hash(seed, "example_id")
    cumulative_scores, history = None, []
    for round_no, (prev_fraction, fraction) in enumerate(
        pairwise([0.0, *_race_sample_fractions(cases.count())]), start=1
    ):
        if cumulative_scores is not None and n_programs:
            cumulative_scores = _filter_race_survivors(cumulative_scores)
            if fraction == 1.0:
                cumulative_scores = _sort_by_score(cumulative_scores).limit(
                    max(n_programs // 3, 2)
                )
            programs = programs.join(cumulative_scores, "program_id", "left_semi")
        round_scores = score_candidates(
            iterate_programs(programs),
            cases.filter((sample_hash >= prev_fraction) & (sample_hash < fraction)),
            models,
        )
        cumulative_scores = materialize(
            (
                round_scores
                if cumulative_scores is None
                else round_scores.unionByName(
                    cumulative_scores, allowMissingColumns=True
                )
            )
            .groupBy("program_id")
            .agg(
                F.sum("n_pairs").alias("n_pairs"), F.sum("n_correct").alias("n_correct")
            )
        )
        history.append(
            cumulative_scores.withColumn("round_no", F.lit(round_no).cast("bigint"))
        )
    return reduce(DataFrame.unionByName, history)


def _acquisition_score(
    candidate: Program, observations: Sequence[tuple[Program, float]]
) -> tuple[float, int]:
    """Return the mean observed score of the candidate's components, and its untried component count as a tiebreaker.

    An untried component (instructions or demos) is optimistically assigned the best score so far.
    """
    best_score = max(score for _, score in observations)
    scores_by_component = [
        [
            score
            for program, score in observations
            if getattr(program, component) == getattr(candidate, component)
        ]
        for component in ("instructions", "demos")
    ]
    return fmean(
        fmean(scores or [best_score]) for scores in scores_by_component
    ), scores_by_component.count([])


def guided_search(
    candidates: Sequence[Program], cases: DataFrame, models: Models, n_trials: int
) -> DataFrame:
    """Score the first candidate, then repeatedly the untried candidate with the highest acquisition score.

    Intended for models that are too expensive for a full grid search. Returns the scores with their ``trial_no``.
    """
    remaining = list(candidates)
    observations = []
    trials = []
    for trial_no in range(1, min(n_trials, len(candidates)) + 1):
        candidate = (
            max(
                remaining, key=lambda program: _acquisition_score(program, observations)
            )
            if observations
            else remaining[0]
        )
        remaining.remove(candidate)
        scores = score_candidates([candidate], cases, models)
        observations.append((candidate, scores.first().accuracy or 0.0))
        trials.append(scores.withColumn("trial_no", F.lit(trial_no).cast("bigint")))
    return reduce(DataFrame.unionByName, trials)

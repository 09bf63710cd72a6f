"""Build candidate programs from few-shot demo sets and proposed instructions."""

from collections import defaultdict
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.columns import compute_once
from askloom.functions.hashing import DEFAULT_SEED
from askloom.functions.text import has_content, tokens
from askloom.models import Models
from askloom.models.writers import InstructionWriter
from askloom.operators.evaluation import assess_programs
from askloom.operators.retrieval import context_text
from askloom.operators.sampling import sample_sets
from askloom.program import Demo, Program

NUM_DEMO_SETS = 3
DEMOS_PER_SET = 4
MAX_BOOTSTRAPPED_DEMOS = 3
NUM_PROPOSALS = 3
TERMS_PER_PROPOSAL = 5
MIN_TOPIC_TERM_LENGTH = 5


def sample_labeled_demos(
    train: DataFrame,
    n: int = DEMOS_PER_SET,
    sets: int = NUM_DEMO_SETS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``sets`` sets of ``n`` training examples with a non-blank question and response."""
    pairs = train.select("example_id", "inputs.question", "labels.response")
    return sample_sets(
        pairs.filter(has_content("question") & has_content("response")),
        "example_id",
        n,
        sets,
        seed,
    )


def bootstrap_demos(
    train_cases: DataFrame,
    program: Program,
    models: Models,
    max_demos: int = MAX_BOOTSTRAPPED_DEMOS,
    sets: int = NUM_DEMO_SETS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the program on all training cases and sample demo sets from the responses judged correct."""
    accepted = assess_programs(train_cases, [program], models).filter("correct")
    demos = accepted.select("example_id", "question", "response", "context")
    return sample_sets(demos, "example_id", max_demos, sets, seed)


def _extract_topic_terms(answers: DataFrame, n_answers: int, n_terms: int) -> list[str]:
    """Return the top terms by a TF-IDF-style score, ranking terms that are short or occur only once last."""
    frequency = F.col("count")
    ranked = (
        answers.select(F.explode("tokens").alias("term"))
        .groupBy("term")
        .count()
        .orderBy(
            frequency < 2,
            F.length("term") < MIN_TOPIC_TERM_LENGTH,
            (frequency * F.log(n_answers / frequency)).desc(),
            "term",
        )
    )
    return [row.term for row in ranked.take(n_terms)]


def propose_instructions(
    train: DataFrame,
    program: Program,
    writer: InstructionWriter,
    n: int = NUM_PROPOSALS,
) -> DataFrame:
    """Return ``candidate_no``, ``terms``, ``n_supporting`` and ``instructions`` for ``n`` candidates.

    The top terms of the training answers are assigned round-robin, and are reused only if there are too few.
    """
    answers = train.select(compute_once(tokens("labels.response")).alias("tokens"))
    top_terms = _extract_topic_terms(answers, train.count(), n * TERMS_PER_PROPOSAL)

    def build_topic(candidate_index: int) -> Column:
        assigned_terms = list(dict.fromkeys(top_terms[candidate_index::n] + top_terms))[
            :TERMS_PER_PROPOSAL
        ]
        terms = F.lit(assigned_terms).cast("array<string>")
        return F.struct(
            F.lit(candidate_index + 1).cast("bigint").alias("candidate_no"),
            terms.alias("terms"),
            F.count_if(F.arrays_overlap("tokens", terms)).alias("n_supporting"),
        )

    topics = answers.agg(F.array(*map(build_topic, range(n))).alias("themes"))
    return writer.write(topics.select(F.inline("themes")), program.instructions)


def _build_demo_sets(
    train_cases: DataFrame, program: Program, models: Models, sets: int
) -> list[tuple[Demo, ...]]:
    """Build sets of bootstrapped demos with their context, padded with labelled examples not already in the set."""
    bootstrapped = bootstrap_demos(train_cases, program, models, sets=sets)
    labelled = sample_labeled_demos(train_cases, sets=sets, seed=DEFAULT_SEED + 1)
    sampled_demos = bootstrapped.withColumn(
        "context", context_text(F.col("context"))
    ).unionByName(
        labelled.withColumn("demo_no", F.col("demo_no") + MAX_BOOTSTRAPPED_DEMOS),
        allowMissingColumns=True,
    )
    demos_by_set: dict[int, dict] = defaultdict(dict)
    for row in sorted(sampled_demos.collect(), key=lambda row: row.demo_no):
        demos_by_set[row.set_no].setdefault(
            row.example_id, Demo(row.question, row.response, row.context)
        )
    return [
        tuple(demos_by_set[set_no].values())[:DEMOS_PER_SET]
        for set_no in range(1, sets + 1)
    ]


def build_candidate_grid(
    base_program: Program,
    train_cases: DataFrame,
    models: Models,
    n_proposals: int = NUM_PROPOSALS,
    sets: int = NUM_DEMO_SETS,
) -> list[Program]:
    """Return the base program with ID 0, followed by every combination of proposed instructions and demo set.

    A proposal falls back to the base program's instructions if the writer fails.
    """
    proposals = propose_instructions(
        train_cases, base_program, models.instruction_writer, n_proposals
    ).collect()
    instruction_variants = [
        row.instructions or base_program.instructions
        for row in sorted(proposals, key=lambda row: row.candidate_no)
    ]
    grid = product(
        instruction_variants, _build_demo_sets(train_cases, base_program, models, sets)
    )
    return [replace(base_program, program_id=0)] + [
        replace(
            base_program, program_id=program_id, instructions=instructions, demos=demos
        )
        for program_id, (instructions, demos) in enumerate(grid, start=1)
    ]

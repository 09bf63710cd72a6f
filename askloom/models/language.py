"""Models that complete prompts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from copy import copy
from functools import cache, lru_cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.columns import compute_once, let
from askloom.functions.text import sentences, intersection_size, token_runs, tokens
from askloom.models.batch import ModelRole
from askloom.program import Program, field_prefix
from askloom.session import create_single_row_df


class LanguageModel(ABC):
    """Base class for models that complete rows of ``prompt``, ``question``, ``context`` and ``program``."""

    model_id: str
    # Whether a completion is the response prefix followed by a context excerpt, which may itself contain the prefix.
    quotes_context = False

    def prepare(
        self, df: DataFrame, programs: Sequence[Program] | None = None
    ) -> DataFrame:
        """Precompute the work shared by all prompts with the same ``question`` and ``context``. Idempotent.

        The rows will be run with each of ``programs`` if given, otherwise with their own ``program`` column.
        """
        return df

    def for_programs(self, programs: Sequence[Program]) -> Self:
        """Return a model that only handles prompts from ``programs``, with per-program work precomputed."""
        return self

    @abstractmethod
    def complete(self, prompts: DataFrame) -> DataFrame:
        """Add ``completion`` or ``error``, and ``cited_hit``, the index of the context hit that was used."""


class ChatModel(ModelRole, LanguageModel):
    """Language model backed by a client that maps a list of message lists to a list of texts."""

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Send each ``prompt`` to the model."""
        completed = self.model.call(
            prompts, F.col("prompt"), "string", "completion", "error"
        )
        return completed.withColumn("cited_hit", F.lit(None).cast("int"))


class ExtractiveModel(LanguageModel):
    """Offline model that extracts the highest-scoring context sentence and the sentences that follow it.

    A sentence scores 2 for each question token and 1 for each instruction token it contains. Ties are
    broken by hit rank, then by sentence position. The excerpt length is the mean sentence count of the
    demo responses, so both a program's instructions and its demos affect the output.
    """

    model_id = "extractive"
    quotes_context = True
    _programs: Sequence[Program] = ()

    def prepare(
        self, df: DataFrame, programs: Sequence[Program] | None = None
    ) -> DataFrame:
        """Score each hit's sentences against the question, and prune those that no instructions could rank first."""
        if "_sentences" in df.columns:
            return df
        if programs is None:
            return df.withColumn("_sentences", _candidate_sentences(None))
        text = " ".join(
            program.instructions for program in programs if program.instructions
        )
        instruction_tokens = (
            create_single_row_df(df.sparkSession, tokens(F.lit(text))).first()[0]
            if text
            else []
        )
        return df.withColumn(
            "_sentences", _candidate_sentences(frozenset(instruction_tokens))
        )

    def for_programs(self, programs: Sequence[Program]) -> Self:
        """Return a copy that tokenizes instructions and demos once per program instead of once per row."""
        model = copy(self)
        model._programs = programs
        return model

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Complete each prompt with the program's response prefix followed by the highest-scoring passage."""
        settings = (
            _lookup_program_settings(self._programs)
            if self._programs
            else _compute_program_settings()
        )
        with_best = prompts.withColumns(settings).withColumn("_best", _best_sentence())
        return with_best.withColumns(_extractive_completion_columns()).drop(
            "_sentences", "_best", *settings
        )


def _lookup_program_settings(programs: Sequence[Program]) -> dict[str, Column]:
    """Return the ``_compute_program_settings`` columns as lookups in literal maps, which Spark constant-folds."""
    token_entries, length_entries = [], []
    for text in dict.fromkeys(program.instructions or "" for program in programs):
        token_entries += [F.lit(text), tokens(F.lit(text))]
    for texts in dict.fromkeys(
        tuple(demo.response for demo in program.demos) for program in programs
    ):
        counts = [F.size(sentences(F.lit(text))) for text in texts if text is not None]
        length_entries += [
            F.lit(list(texts)).cast("array<string>"),
            _mean_sentence_count(sum(counts, F.lit(0)), F.lit(len(counts))),
        ]
    responses = F.col("program.demos.response")
    return {
        "_instructed": F.create_map(token_entries)[
            F.coalesce("program.instructions", F.lit(""))
        ],
        "_length": F.create_map(length_entries).cast("map<array<string>, int>")[
            responses
        ],
    }


# The expressions below are cached: they are the same for every DataFrame, and building them takes many JVM calls.
@cache
def _compute_program_settings() -> dict[str, Column]:
    """Return columns for the instruction tokens of each row's program and the number of sentences to extract."""
    responses = F.array_compact("program.demos.response")
    total = F.aggregate(
        responses, F.lit(0), lambda acc, response: acc + F.size(sentences(response))
    )
    return {
        "_instructed": tokens("program.instructions"),
        "_length": _mean_sentence_count(total, F.size(responses)),
    }


@lru_cache(maxsize=32)
def _candidate_sentences(instructed: frozenset[str] | None) -> Column:
    """Return the sentences that could rank first, each with the instruction tokens it contains.

    The instruction tokens are ``instructed``, or those of the row's own program if it is ``None``.
    """

    def score_hits(query_tokens: Column) -> Column:
        def match_instructions(sentence_tokens: Column) -> Column:
            if instructed is None:
                return F.array_intersect(sentence_tokens, query_tokens["instructed"])
            if not instructed:
                return F.array().cast("array<string>")
            return F.filter(
                sentence_tokens, lambda token: token.isin(sorted(instructed))
            )

        def score_hit(text: Column, hit: Column) -> Column:
            def score_sentence(sentence_tokens: Column, position: Column) -> Column:
                score = (
                    2 * intersection_size(sentence_tokens, query_tokens["asked"])
                ).alias("merit")
                return F.struct(
                    score,
                    hit.alias("hit"),
                    position.alias("sentence"),
                    match_instructions(sentence_tokens).alias("tokens"),
                )

            return F.transform(F.transform(sentences(text), token_runs), score_sentence)

        return F.transform("context.page_content", score_hit)

    def prune_candidates(by_hit: Column) -> Column:
        def filter_by_score(min_score: Column) -> Column:
            return F.filter(
                F.flatten(by_hit),
                lambda sentence: sentence["merit"] + F.size(sentence["tokens"])
                >= min_score,
            )

        # Every program's context includes the first hit, so its top score is a lower bound on the best score.
        return let(
            F.coalesce(F.array_max(F.get(by_hit, 0)["merit"]), F.lit(0)),
            filter_by_score,
        )

    program_fields = (
        [tokens("program.instructions").alias("instructed")]
        if instructed is None
        else []
    )
    return let(
        let(F.struct(tokens("question").alias("asked"), *program_fields), score_hits),
        prune_candidates,
    )


@cache
def _best_sentence() -> Column:
    def select_best(instructed: Column) -> Column:
        def build_sort_key(sentence: Column) -> Column:
            n_matches = F.when(
                F.size(sentence["tokens"]) > 0,
                intersection_size(instructed, sentence["tokens"]),
            )
            negated_score = -sentence["merit"] - n_matches.otherwise(0)
            sort_key = F.struct(
                negated_score.alias("order"),
                *(sentence[name].alias(name) for name in ("hit", "sentence"))
            )
            return F.when(sentence["hit"] < F.array_size("context"), sort_key)

        return F.array_min(F.transform("_sentences", build_sort_key))

    return compute_once(let(F.col("_instructed"), select_best))


@cache
def _extractive_completion_columns() -> dict[str, Column]:
    program, best = F.col("program"), F.col("_best")
    cited_text = F.get("context.page_content", best["hit"])
    passage = F.slice(sentences(cited_text), best["sentence"] + 1, F.col("_length"))
    return {
        "completion": F.concat(
            field_prefix(program, "response"), F.lit(" "), F.array_join(passage, " ")
        ),
        "error": F.when(best.isNull(), "no_context"),
        "cited_hit": best["hit"],
    }


def _mean_sentence_count(n_sentences: Column, n_responses: Column) -> Column:
    return F.greatest(F.floor(F.try_divide(n_sentences, n_responses)), F.lit(1)).cast(
        "int"
    )

"""Models that generate evaluation questions and candidate instructions."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.functions.chat import (
    format_labelled_lines,
    extract_labelled_value,
    make_message,
)
from askloom.functions.text import has_content, tokens, trim_whitespace
from askloom.models.batch import ModelRole

QUESTION_INSTRUCTIONS = (
    "Write one question that a user of the agent described below might ask and that the passage "
    "answers. Reply with a line that starts with 'Question:' and a line that starts with 'Answer:'."
)
PROPOSAL_INSTRUCTIONS = (
    "Write better instructions for an assistant that answers questions from retrieved manual pages. "
    "Good answers often deal with the given themes. Reply with the instructions alone."
)


class QuestionWriter(Protocol):
    """Interface for models that generate an evaluation question for each ``passage``."""

    model_id: str

    def write(
        self, passages: DataFrame, agent_description: str, guidelines: str | None
    ) -> DataFrame:
        """Add ``question`` and ``expected_response``, or an ``error``."""


class KeywordQuestionWriter:
    """Offline writer that builds a question from every second token, with the passage as the expected response."""

    model_id = "keywords"

    def write(
        self, passages: DataFrame, agent_description: str, guidelines: str | None
    ) -> DataFrame:
        """Add ``question`` and ``expected_response``. ``agent_description`` and ``guidelines`` are ignored."""
        keywords = F.filter(tokens("passage"), lambda _, position: position % 2 == 0)
        return passages.withColumns(
            {
                "question": F.concat(
                    F.lit("What about "), F.array_join(keywords, " "), F.lit("?")
                ),
                "expected_response": F.col("passage"),
                "error": F.lit(None).cast("string"),
            }
        )


class ChatQuestionWriter(ModelRole):
    """Writer that generates the question and its answer with a chat model."""

    def write(
        self, passages: DataFrame, agent_description: str, guidelines: str | None
    ) -> DataFrame:
        """Parse the question and answer from the model's reply. ``error`` is ``missing_field`` if either is absent."""
        system_prompt = "\n\n".join(
            filter(None, [QUESTION_INSTRUCTIONS, agent_description, guidelines])
        )
        prompt = F.array(
            make_message("system", F.lit(system_prompt)),
            make_message("user", format_labelled_lines(("Passage:", F.col("passage")))),
        )
        answer_prefix = F.lit("Answer:")
        before_answer = F.split_part(
            "reply", F.concat(F.lit("\n"), answer_prefix), F.lit(1)
        )
        is_incomplete = ~has_content("question") | ~has_content("expected_response")
        return (
            self.model.call(passages, prompt, "string", "reply", "error")
            .withColumn(
                "question", extract_labelled_value(before_answer, F.lit("Question:"))
            )
            .withColumn(
                "expected_response",
                extract_labelled_value(F.col("reply"), answer_prefix),
            )
            .withColumn(
                "error", F.coalesce("error", F.when(is_incomplete, "missing_field"))
            )
            .drop("reply")
        )


class InstructionWriter(Protocol):
    """Interface for models that generate candidate instructions for each list of ``terms``."""

    def write(self, themes: DataFrame, current_instructions: str) -> DataFrame:
        """Add ``instructions`` intended to improve on ``current_instructions``."""


class TemplateInstructionWriter:
    """Offline writer that appends a templated sentence listing the terms."""

    def write(self, themes: DataFrame, current_instructions: str) -> DataFrame:
        """Add ``instructions``, rotating the opening verb so that candidates with the same terms still differ."""
        verb = F.element_at(
            F.lit(["Emphasize", "Highlight", "Prioritize"]),
            (F.col("candidate_no") % 3 + 1).cast("int"),
        )
        sentence = F.concat(
            F.concat_ws(" ", verb, F.array_join("terms", ", ")), F.lit(".")
        )
        return themes.withColumn(
            "instructions",
            trim_whitespace(F.concat_ws(" ", F.lit(current_instructions), sentence)),
        )


class ChatInstructionWriter(ModelRole):
    """Writer that generates the instructions with a chat model."""

    def write(self, themes: DataFrame, current_instructions: str) -> DataFrame:
        """Add ``instructions``. If the call fails, they are null and ``error`` holds the reason."""
        content = format_labelled_lines(
            ("Current:", F.lit(current_instructions)),
            ("Themes:", F.array_join("terms", ", ")),
        )
        prompt = F.array(
            make_message("system", F.lit(PROPOSAL_INSTRUCTIONS)),
            make_message("user", content),
        )
        generated = self.model.call(themes, prompt, "string", "instructions", "error")
        return generated.withColumn("instructions", trim_whitespace("instructions"))

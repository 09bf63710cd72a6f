"""Models that judge whether a response is semantically equivalent to the expected response."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.functions.chat import format_labelled_lines, make_message
from askloom.functions.columns import compute_once
from askloom.functions.text import set_f1, tokens
from askloom.models.batch import ModelRole

JUDGE_INSTRUCTIONS = (
    "You grade a help desk's responses. Reply YES if the response states the facts of the expected "
    "response and contradicts none of them. Otherwise reply NO. Begin your reply with that one word."
)
VERDICT_PATTERN = r"(?i)\A\W*(YES|NO)\b"


class Judge(Protocol):
    """Interface for models that grade rows of ``question``, ``response`` and ``expected_response``."""

    model_id: str

    def assess(self, df: DataFrame) -> DataFrame:
        """Add ``verdict``, which is ``YES`` or ``NO`` unless the judge failed, and ``judge_error``."""


@dataclass(frozen=True)
class OverlapJudge:
    """Offline judge that returns ``YES`` if the token F1 of the two responses is at least ``threshold``."""

    threshold: float = 0.5

    @property
    def model_id(self) -> str:
        """The identifier stored with the verdicts."""
        return f"token-f1-{self.threshold}"

    def assess(self, df: DataFrame) -> DataFrame:
        """Add ``verdict`` and its ``f1`` score, using a precomputed ``expected_tokens`` column if present."""
        verdict = F.when(F.col("f1") >= self.threshold, "YES").otherwise("NO")
        expected_tokens = (
            F.col("expected_tokens")
            if "expected_tokens" in df.columns
            else tokens("expected_response")
        )
        scored = df.withColumn(
            "f1", compute_once(set_f1(tokens("response"), expected_tokens))
        )
        return scored.withColumns(
            {"verdict": verdict, "judge_error": F.lit(None).cast("string")}
        )


class ChatJudge(ModelRole):
    """Chat model judge. A null response is graded ``NO`` without a call; an unparseable reply is ``UNKNOWN``."""

    def assess(self, df: DataFrame) -> DataFrame:
        """Add ``verdict``, the model's full reply as ``rationale``, and ``judge_error``."""
        response = F.col("response")
        expected = F.col("expected_response")
        is_comparable = response.isNotNull() & expected.isNotNull()
        content = format_labelled_lines(
            ("Question:", F.col("question")),
            ("Expected:", expected),
            ("Response:", response),
        )
        prompt = F.array(
            make_message("system", F.lit(JUDGE_INSTRUCTIONS)),
            make_message("user", content),
        )
        parsed_verdict = F.upper(F.regexp_extract("rationale", VERDICT_PATTERN, 1))
        verdict = (
            F.when(~is_comparable, "NO")
            .when(parsed_verdict == "", "UNKNOWN")
            .otherwise(parsed_verdict)
        )
        judged = self.model.call(
            df, F.when(is_comparable, prompt), "string", "rationale", "judge_error"
        )
        return judged.withColumn("verdict", verdict)

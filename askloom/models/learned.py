"""Logistic regression models trained on judge verdicts and user votes, and their input features."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.chat import request_question
from askloom.functions.columns import compute_once, is_true, length_or_zero
from askloom.functions.text import intersection_size, tokens
from askloom.session import create_single_row_df
from askloom.sources.folders import read_latest_version, write_version

# Weights are rounded to this many decimals so that they do not depend on task completion order.
WEIGHT_DECIMALS = 6


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def _tokenize_texts(**texts: Column) -> Column:
    return compute_once(
        F.struct(*[tokens(text).alias(name) for name, text in texts.items()])
    )


def _with_features(df: DataFrame, *features: Column) -> DataFrame:
    values = F.array(*[feature.cast("double") for feature in features])
    return df.withColumn("features", values).drop("_tokens")


def with_judge_features(df: DataFrame) -> DataFrame:
    """Add ``features`` that compare a ``response`` with the ``expected_response`` and the ``question``."""
    question_tokens, response_tokens, expected_tokens = (
        F.col("_tokens")[name] for name in ("asked", "given", "wanted")
    )
    n_shared = intersection_size(response_tokens, expected_tokens)
    f1 = _safe_ratio(2 * n_shared, F.size(response_tokens) + F.size(expected_tokens))
    fact_tokens = F.array_except(expected_tokens, question_tokens)
    numeric_tokens = F.filter(expected_tokens, lambda token: token.rlike(r"\p{N}"))
    tokenized = _tokenize_texts(
        asked=F.col("question"),
        given=F.col("response"),
        wanted=F.col("expected_response"),
    )
    return _with_features(
        df.withColumn("_tokens", tokenized),
        f1,
        f1 >= 0.5,
        _safe_ratio(n_shared, F.size(response_tokens)),
        _safe_ratio(n_shared, F.size(expected_tokens)),
        _safe_ratio(
            intersection_size(response_tokens, fact_tokens), F.size(fact_tokens)
        ),
        F.size(F.array_except(numeric_tokens, response_tokens)) > 0,
        _safe_ratio(
            intersection_size(response_tokens, question_tokens), F.size(question_tokens)
        ),
        F.log1p(F.size(response_tokens)),
        F.log1p(F.size(expected_tokens)),
    )


def with_risk_features(log: DataFrame) -> DataFrame:
    """Add ``features`` for each logged response: retrieval scores, token counts, question overlap and latency."""
    question_tokens = F.col("_tokens.asked")
    response_tokens = F.col("_tokens.given")
    scores = F.filter("hits.score", lambda score: is_true(F.abs(score) < math.inf))
    max_score = F.coalesce(F.array_max(scores), F.lit(0.0))
    tokenized = _tokenize_texts(
        asked=request_question("request_json"), given=F.col("response")
    )
    return _with_features(
        log.withColumn("_tokens", tokenized),
        max_score,
        max_score - F.coalesce(F.array_min(scores), F.lit(0.0)),
        length_or_zero(scores) == 0,
        F.log1p(F.size(response_tokens)),
        F.log1p(F.size(question_tokens)),
        _safe_ratio(
            intersection_size(response_tokens, question_tokens), F.size(question_tokens)
        ),
        F.log1p(F.greatest("latency_ms", F.lit(0))),
    )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression weights. The default instance always predicts a probability of 0.5."""

    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def of(cls, model: LogisticRegressionModel) -> "Logistic":
        """Extract the weights from a fitted MLlib model."""
        weights = tuple(
            round(float(weight), WEIGHT_DECIMALS)
            for weight in model.coefficients.toArray()
        )
        return cls(round(model.intercept, WEIGHT_DECIMALS), weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Logistic":
        """Load the latest model version saved under ``path``."""
        row = read_latest_version(spark, path).first()
        return cls(row.intercept, tuple(row.weights))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights as a new version under ``path``."""
        weights = F.lit(list(self.weights)).cast("array<double>").alias("weights")
        write_version(
            create_single_row_df(
                spark, F.lit(self.intercept).alias("intercept"), weights
            ),
            path,
        )

    def chance(self, features: Column) -> Column:
        """Return the positive-class probability as a native column expression."""
        margin = sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class LearnedJudge:
    """A judge distilled from another judge's verdicts. Inference needs only a few set operations."""

    model: Logistic
    model_id: str = "learned"

    def assess(self, df: DataFrame) -> DataFrame:
        """Add ``verdict`` and the predicted probability ``p_correct``."""
        scored = with_judge_features(df).withColumn(
            "p_correct", self.model.chance(F.col("features"))
        )
        verdict = F.when(F.col("p_correct") >= 0.5, "YES").otherwise("NO")
        return scored.withColumns(
            {"verdict": verdict, "judge_error": F.lit(None).cast("string")}
        ).drop("features")

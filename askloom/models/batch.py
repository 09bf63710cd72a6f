"""Batch inference from executors, with rate limiting, retries and per-row errors."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from askloom.session import materialize, materialize_with_metrics

Client = Callable[[list], Sequence]


class Refused(Exception):
    """Non-retryable error raised when the model rejects the input itself."""


class Busy(Exception):
    """The request was rate limited. Wait ``seconds`` before retrying."""

    def __init__(self, message: str, seconds: float):
        super().__init__(message)
        self.seconds = seconds


class ModelUnavailable(RuntimeError):
    """The model is unusable, e.g. due to an invalid token or URL. This is not a row-level error, so the job fails."""


@dataclass(frozen=True)
class CallLimits:
    """Limits on model calls. The ``inputs_per_second`` rate is split across ``concurrency`` parallel tasks."""

    concurrency: int = 8
    batch_size: int = 32
    inputs_per_second: float | None = None
    attempts: int = 3
    first_backoff_s: float = 1.0


def is_failed_call(error_col: str) -> Column:
    """Return whether a row's error is a failed model call, rather than an invalid or refused input."""
    return F.col(error_col).rlike(rf"\A(?!{Refused.__name__}:)\w+: ")


class _ModelConnection:
    """Per-task client wrapper that handles rate limiting and retries."""

    def __init__(self, client: Client, limits: CallLimits, value_type: pa.DataType):
        self.client = client
        self.limits = limits
        self.value_type = value_type
        self.free_at = time.monotonic()

    def _call(self, inputs: list) -> list:
        time.sleep(max(self.free_at - time.monotonic(), 0))
        if self.limits.inputs_per_second:
            task_rate = self.limits.inputs_per_second / self.limits.concurrency
            self.free_at = time.monotonic() + len(inputs) / task_rate
        values = list(self.client(inputs))
        if len(values) != len(inputs) or pa.array(values, self.value_type).null_count:
            raise ValueError("The model did not give one result for each input.")
        return values

    def outcomes(self, inputs: list, retried: bool = False) -> list[dict]:
        """Return a ``value`` or ``error`` per input. A batch that keeps failing is bisected to isolate bad rows."""
        max_attempts = 1 if retried and len(inputs) > 1 else self.limits.attempts
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(self.limits.first_backoff_s * 2 ** (attempt - 1))
            try:
                return [{"value": value} for value in self._call(inputs)]
            except ModelUnavailable:
                raise
            except Exception as error:
                error_message = f"{type(error).__name__}: {error}"
                if isinstance(error, Refused):
                    break
                if isinstance(error, Busy):
                    self.free_at = max(self.free_at, time.monotonic() + error.seconds)
        if len(inputs) == 1:
            return [{"error": error_message}]
        mid = len(inputs) // 2
        return self.outcomes(inputs[:mid], retried=True) + self.outcomes(
            inputs[mid:], retried=True
        )


@dataclass(frozen=True)
class BatchModel:
    """A model called through a client function that maps a list of inputs to a list of results.

    ``connect`` runs once per task and returns the client. Inputs are not deduplicated, and a
    retried task repeats its calls.
    """

    model_id: str
    connect: Callable[[], Client]
    limits: CallLimits = field(default_factory=CallLimits)

    def call(
        self,
        df: DataFrame,
        argument: Column,
        value_type: str,
        value_col: str,
        error_col: str,
    ) -> DataFrame:
        """Add the model's result for ``argument`` as ``value_col``, or the failure reason as ``error_col``.

        A null argument skips the call and leaves both columns null. Calls run eagerly and their results are
        checkpointed: the model is nondeterministic, so downstream actions or executor loss must not recompute them.
        Only row ids and arguments are shuffled to the few tasks that call the model.
        """
        outcome_type = StructType.fromDDL(f"value {value_type}, error string")
        arrow_type = to_arrow_type(outcome_type)
        connect, limits = self.connect, self.limits

        @F.arrow_udf(outcome_type)
        def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            conn = _ModelConnection(connect(), limits, arrow_type.field("value").type)
            for batch in batches:
                chunks = batched(batch.to_pylist(), limits.batch_size)
                yield pa.array(
                    [
                        outcome
                        for inputs in chunks
                        for outcome in conn.outcomes(list(inputs))
                    ],
                    arrow_type,
                )

        indexed = df.withColumns(
            {"_argument": argument, "_row": F.monotonically_increasing_id()}
        )
        indexed, n_calls = materialize_with_metrics(indexed, F.count("_argument"))
        if n_calls:
            calls = indexed.select("_row", "_argument").where(
                F.col("_argument").isNotNull()
            )
            outcome = call_model.asNondeterministic()("_argument").alias("_outcome")
            outcomes = materialize(
                calls.repartition(limits.concurrency).select("_row", outcome)
            )
            with_outcomes = indexed.join(outcomes, "_row", "left")
        else:
            with_outcomes = indexed.withColumn(
                "_outcome", F.lit(None).cast(outcome_type)
            )
        result_cols = {
            value_col: F.col("_outcome.value"),
            error_col: F.col("_outcome.error"),
        }
        return with_outcomes.withColumns(result_cols).drop(
            "_row", "_argument", "_outcome"
        )


@dataclass(frozen=True)
class ModelRole:
    """Base class for roles backed by a ``BatchModel``."""

    model: BatchModel

    @property
    def model_id(self) -> str:
        """The identifier stored with the model's results."""
        return self.model.model_id

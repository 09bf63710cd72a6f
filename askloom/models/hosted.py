"""Models served by HTTP endpoints that use the common chat-completions and embeddings JSON formats.

An endpoint is configured with the session settings ``spark.askloom.<role>.url`` and ``.model``, where the
role is ``embedding``, ``chat``, ``judge`` or ``writer``. Optional settings are ``.tokenVariable`` (the
executor environment variable that holds the bearer token), ``.concurrency`` and ``.inputsPerSecond``.
"""

import json
import logging
import os
import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from http import HTTPStatus

from pyspark.sql import SparkSession

from askloom.models import Models, dry_run
from askloom.models.batch import (
    BatchModel,
    Busy,
    CallLimits,
    Client,
    ModelUnavailable,
    Refused,
)
from askloom.models.embedders import ModelEmbedder
from askloom.models.judges import ChatJudge
from askloom.models.language import ChatModel
from askloom.models.writers import ChatInstructionWriter, ChatQuestionWriter

logger = logging.getLogger(__name__)

ROLES = ("embedding", "chat", "judge", "writer")
RETRYABLE_STATUS_CODES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
CONFIG_ERROR_STATUS_CODES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.NOT_FOUND,
)


def _parse_retry_after(error: urllib.error.HTTPError) -> float:
    """Parse the ``Retry-After`` header (a number or a date) into a delay in seconds, or 0 if it is missing."""
    value = (error.headers or {}).get("Retry-After", "")
    if date := parsedate_tz(value):
        return max(mktime_tz(date) - time.time(), 0)
    return float(value) if value.isdecimal() else 0


@dataclass(frozen=True)
class Endpoint:
    """HTTP endpoint of a hosted model. The token is read on the executor and never appears in a query plan."""

    url: str
    model: str
    token_variable: str | None = None
    timeout_s: float = 120.0

    def _post(self, **body: object) -> dict:
        headers = {"Content-Type": "application/json", "Cache-Control": "no-cache"}
        if self.token_variable:
            if self.token_variable not in os.environ:
                raise ModelUnavailable(
                    f"The variable {self.token_variable} is not set on the executor."
                )
            headers["Authorization"] = f"Bearer {os.environ[self.token_variable]}"
        request = urllib.request.Request(
            self.url, json.dumps({"model": self.model, **body}).encode(), headers
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                return json.load(response)
        except urllib.error.HTTPError as error:
            if error.code in CONFIG_ERROR_STATUS_CODES:
                raise ModelUnavailable(
                    f"HTTP {error.code} {error.reason} from {self.model}"
                ) from error
            if retry_after := _parse_retry_after(error):
                raise Busy(f"HTTP {error.code} {error.reason}", retry_after) from error
            if (
                error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                and error.code not in RETRYABLE_STATUS_CODES
            ):
                raise Refused(f"HTTP {error.code} {error.reason}") from error
            raise

    def embed(self, texts: list[str]) -> list[list[float]]:
        """Embed a batch of texts in a single request."""
        items = self._post(input=texts)["data"]
        return [
            item["embedding"] for item in sorted(items, key=lambda item: item["index"])
        ]

    def chat(self, prompts: list[list[dict]]) -> list[str]:
        """Send one request per prompt and return the completions."""
        return [
            self._post(messages=messages)["choices"][0]["message"]["content"]
            for messages in prompts
        ]


def _build_model(spark: SparkSession, role: str, dry_run_client: Client) -> BatchModel:
    def get_conf(name: str) -> str | None:
        return spark.conf.get(f"spark.askloom.{role}.{name}", None)

    rate_limit = get_conf("inputsPerSecond")
    limits = CallLimits(
        concurrency=int(get_conf("concurrency") or CallLimits.concurrency),
        batch_size=CallLimits.batch_size if role == "embedding" else 1,
        inputs_per_second=float(rate_limit) if rate_limit else None,
    )
    if get_conf("url") is None:
        return BatchModel(f"dry-run-{role}", lambda: dry_run_client, limits)
    if get_conf("model") is None:
        raise ValueError(
            f"spark.askloom.{role}.url is set, but spark.askloom.{role}.model is not."
        )
    endpoint = Endpoint(get_conf("url"), get_conf("model"), get_conf("tokenVariable"))
    return BatchModel(
        endpoint.model,
        lambda: endpoint.embed if role == "embedding" else endpoint.chat,
        limits,
    )


def hosted_models(spark: SparkSession) -> Models:
    """Build models from the session config. Roles without an endpoint get a dry-run client and model id."""
    if unset_roles := [
        role
        for role in ROLES
        if spark.conf.get(f"spark.askloom.{role}.url", None) is None
    ]:
        logger.warning(
            "No endpoint is set for %s; dry-run clients stand in.",
            ", ".join(unset_roles),
        )
    return Models(
        embedder=ModelEmbedder(_build_model(spark, "embedding", dry_run.embed)),
        language_model=ChatModel(_build_model(spark, "chat", dry_run.answer)),
        judge=ChatJudge(_build_model(spark, "judge", dry_run.judge)),
        question_writer=ChatQuestionWriter(
            _build_model(spark, "writer", dry_run.write_question)
        ),
        instruction_writer=ChatInstructionWriter(
            _build_model(spark, "writer", dry_run.write_instructions)
        ),
    )

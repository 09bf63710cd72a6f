"""Pluggable models.

Each role has an offline implementation, which is purely lexical and needs no network, and one that
delegates to a ``BatchModel``. The offline implementations are not language models: they make every job
runnable and reproducible, but their scores do not reflect a real model's quality.
"""

from dataclasses import dataclass, field

from askloom.models.embedders import Embedder, HashEmbedder
from askloom.models.judges import Judge, OverlapJudge
from askloom.models.language import ExtractiveModel, LanguageModel
from askloom.models.writers import (
    InstructionWriter,
    KeywordQuestionWriter,
    QuestionWriter,
    TemplateInstructionWriter,
)


@dataclass(frozen=True)
class Models:
    """The model for each role, defaulting to the offline implementation."""

    embedder: Embedder = field(default_factory=HashEmbedder)
    language_model: LanguageModel = field(default_factory=ExtractiveModel)
    judge: Judge = field(default_factory=OverlapJudge)
    question_writer: QuestionWriter = field(default_factory=KeywordQuestionWriter)
    instruction_writer: InstructionWriter = field(
        default_factory=TemplateInstructionWriter
    )


OFFLINE_MODELS = Models()

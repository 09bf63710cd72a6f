"""Format conversations for training, treating the chat template as a black box."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askloom.llm.chat_templates import (
    LocalTemplate,
    Template,
    instruction_template,
    render_with_spans,
)
from askloom.llm.frames import as_text
from askloom.operators.skew import KeySet, running_sum

_FORMATTED_SCHEMA = """
    conv_id bigint, part bigint, is_whole boolean, formatted string, rewrites_history boolean,
    turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>,
    loss_mask array<struct<start: int, end: int>>"""
_CONTEXT_TURNS = 2
_TURNS_PER_BLOCK = 4_096
_MAX_BIGINT = 2**63 - 1


def _as_single_part(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"part": F.lit(0), "is_context": F.lit(False), "is_whole": F.lit(True)}
    )


def _split_into_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each row a ``part``. The last turns of a part are copied into the next and flagged ``is_context``."""
    turn_counts_df = df.groupBy("conversation").count()
    skewed_keys = KeySet.of(
        turn_counts_df.where(F.col("count") > turns_per_part).select("conversation")
    )
    single_part_df = _as_single_part(skewed_keys.exclude(df))
    if not skewed_keys.size:
        return single_part_df

    block = F.floor(F.col("entry.turn") / _TURNS_PER_BLOCK)
    numbered_df = running_sum(
        skewed_keys.keep(df),
        "number",
        F.lit(1),
        keys=["conversation"],
        order=["entry"],
        block=block,
    )
    base_part, last_part = (
        F.floor((F.col("number") - 1 + offset) / turns_per_part)
        for offset in (0, _CONTEXT_TURNS)
    )
    exploded_df = numbered_df.withColumn(
        "part", F.explode(F.sequence(base_part, last_part))
    )
    multi_part_df = exploded_df.withColumns(
        {"is_context": F.col("part") != base_part, "is_whole": F.lit(False)}
    )
    return single_part_df.unionByName(multi_part_df.drop("number"))


def format_conversations(
    turns_df: DataFrame,
    template: Template = instruction_template,
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = 64,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``formatted`` text with spans.

    ``turns`` holds each turn's offsets, ``loss_mask`` holds the text spans of ``loss_roles``, and ``rewrites_history``
    flags that the template changed earlier output when a turn was appended. With a ``LocalTemplate``, a conversation
    longer than ``turns_per_part`` turns is split into rows numbered by ``part``, with ``is_whole`` set to false.
    The parts render in parallel and concatenate to the full output. Any other template is applied to every prefix
    of the full conversation in a single task, which takes quadratic time in the number of turns.

    Rows are ordered by ``turn`` (nulls last), then role and text. A null role or text is treated as empty, duplicate
    rows count as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    schema = StructType.fromDDL(_FORMATTED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def render_part(part: dict) -> dict:
        text, spans, rewrites = render_with_spans(
            template, [(turn["role"], turn["text"]) for turn in part["entries"]]
        )
        context_len = spans[part["n_context"]].start
        spans = [
            (role, *(pos - context_len for pos in positions))
            for role, *positions in spans[part["n_context"] :]
        ]
        loss_mask = [span[-2:] for span in spans if span[0] in loss_roles]
        return dict(
            part,
            formatted=text[context_len:],
            rewrites_history=rewrites,
            turns=spans,
            loss_mask=loss_mask,
        )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [render_part(part) for part in batch.to_pylist()], arrow_schema
            )

    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_BIGINT)).alias("turn")
    df = turns_df.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
            "conversation"
        ),
        F.struct(
            turn, as_text("role").alias("role"), as_text("text").alias("text")
        ).alias("entry"),
    )
    parts_df = (
        _split_into_parts(df, turns_per_part)
        if isinstance(template, LocalTemplate)
        else _as_single_part(df)
    )
    return (
        parts_df.groupBy("conversation.conv_id", "part", "is_whole")
        .agg(
            F.sort_array(F.collect_list("entry")).alias("entries"),
            F.count_if("is_context").alias("n_context"),
        )
        .where(F.size("entries") > F.col("n_context"))
        .mapInArrow(render_batches, schema)
    )

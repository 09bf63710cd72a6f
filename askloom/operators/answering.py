"""RAG question answering over a DataFrame: retrieve context, format the prompt, call the model and parse the output."""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.chat import (
    format_labelled_lines,
    extract_labelled_value,
    make_message,
)
from askloom.functions.columns import join_with_commas, compute_once, let
from askloom.models import Models
from askloom.models.language import LanguageModel
from askloom.operators.requests import extract_last_message
from askloom.operators.retrieval import SearchMethod, context_text, retrieve_context
from askloom.operators.skew import skew_join
from askloom.program import BASELINE_PROGRAM, Program, field_prefix, programs_literal
from askloom.session import materialize

# The spans in the trace of one answer, as (step name, parent span number).
TRACE_STEPS = (
    ("root", None),
    ("retrieve", 1),
    ("predict", 1),
    ("format", 3),
    ("lm_call", 3),
    ("parse", 3),
)


def limit_context(df: DataFrame) -> DataFrame:
    """Truncate each row's ``context`` to the top ``program.k`` hits."""
    k = F.least("program.k", F.array_size("context")).cast("int")
    return df.withColumn("context", F.slice("context", 1, k))


def cross_join_programs(df: DataFrame, programs: Sequence[Program]) -> DataFrame:
    """Cross join the rows with a small list of programs, inlined as a literal to avoid a shuffle."""
    return limit_context(
        df.withColumn("program", F.explode(programs_literal(programs)))
    )


def join_requested_program(
    requests: DataFrame, programs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each request to its ``program``. Uses a skew join because one program may serve most requests."""
    return skew_join(
        requests,
        programs.select("program_id", "program"),
        "program_id",
        how,
        spread_by="request_id",
    )


@cache
def _build_prompt() -> Column:
    program = F.col("program")

    def build_user_message(context: Column, question: Column) -> Column:
        fields = (field_prefix(program, "context"), context), (
            field_prefix(program, "question"),
            question,
        )
        return make_message("user", format_labelled_lines(*fields))

    def build_demo_messages(demo: Column) -> Column:
        reply = format_labelled_lines(
            (field_prefix(program, "response"), demo["response"])
        )
        return F.array(
            build_user_message(demo["context"], demo["question"]),
            make_message("assistant", reply),
        )

    messages = F.concat(
        F.array(make_message("system", program["instructions"])),
        F.flatten(F.transform(program["demos"], build_demo_messages)),
        F.array(build_user_message(context_text(F.col("context")), F.col("question"))),
    )
    return F.when(F.col("question").isNotNull(), messages)


def render_prompt(df: DataFrame) -> DataFrame:
    """Add ``prompt``, the chat messages built from each row's ``program``, ``context`` and ``question``.

    The instructions form the system message, followed by a user/assistant pair per demo and then the request.
    The prompt is null when the question is null.
    """
    return df.withColumn("prompt", _build_prompt())


def generate(
    df: DataFrame, model: LanguageModel, programs: Sequence[Program] | None = None
) -> DataFrame:
    """Call the model for each row and add ``prompt`` and either ``completion`` or ``error``.

    Each row is run with every program in ``programs`` if given, otherwise with its own ``program`` column.
    The model call is skipped for rows with a null question or a ``retrieval_error``.
    """
    skip_reason = F.when(F.col("question").isNull(), "no_question")
    if "retrieval_error" in df.columns:
        skip_reason = skip_reason.otherwise(F.col("retrieval_error"))
    prepared = model.prepare(df, programs)
    if programs is not None:
        prepared = cross_join_programs(prepared, programs)
        model = model.for_programs(programs)
    prompts = render_prompt(prepared)
    return model.complete(
        prompts.withColumn("prompt", F.when(skip_reason.isNull(), F.col("prompt")))
    ).withColumns(
        {
            "completion": F.when(skip_reason.isNull(), F.col("completion")),
            "error": F.coalesce(skip_reason, "error"),
        }
    )


def parse_completion(df: DataFrame, prefix: Column, to_end: bool = False) -> DataFrame:
    """Extract the ``response`` after ``prefix`` in each ``completion``, or record a ``missing_field`` error."""
    response = let(
        F.col("completion"),
        lambda completion: extract_labelled_value(completion, prefix, to_end),
    )
    missing_field_error = F.when(F.col("response").isNull(), "missing_field")
    return df.withColumn("response", compute_once(response)).withColumn(
        "error", F.coalesce("error", missing_field_error)
    )


def generate_responses(
    df: DataFrame, model: LanguageModel, programs: Sequence[Program] | None = None
) -> DataFrame:
    """Generate and parse completions, adding ``response`` or ``error`` to rows that already have ``context``."""
    completions = generate(df, model, programs)
    return parse_completion(
        completions, field_prefix(F.col("program"), "response"), model.quotes_context
    )


def retrieve_for_program(
    questions: DataFrame,
    id_col: str,
    index: DataFrame,
    models: Models,
    program: Program,
    method: SearchMethod = "exact",
) -> DataFrame:
    """Add the top ``program.k`` hits as ``context``. The model's ``prepare`` step runs once per distinct question."""
    prepare = partial(models.language_model.prepare, programs=[program])
    return retrieve_context(
        questions,
        id_col,
        index,
        models.embedder,
        program.k,
        method,
        per_question=prepare,
    )


def rag_answer(
    requests: DataFrame,
    id_col: str,
    index: DataFrame,
    models: Models,
    program: Program = BASELINE_PROGRAM,
    agent_mode: bool = True,
    method: SearchMethod = "exact",
) -> DataFrame:
    """Add a ``prediction`` for each request, keeping intermediate results. Errors are recorded per row.

    In agent mode, rows have chat ``messages`` in any format that ``extract_last_message`` accepts, requests
    are deduplicated by ``id_col``, and the prediction is a string. Otherwise rows have a plain ``question``,
    and the prediction is a struct.
    """
    if agent_mode:
        requests = materialize(
            extract_last_message(requests).drop("messages").dropDuplicates([id_col])
        )
    retrieved = retrieve_for_program(requests, id_col, index, models, program, method)
    answers = generate_responses(retrieved, models.language_model, [program])
    return answers.withColumn(
        "prediction", F.col("response") if agent_mode else F.struct("response")
    )


def build_trace_spans(answers: DataFrame, id_col: str) -> DataFrame:
    """Explode each ``rag_answer`` row into six trace spans from its intermediate results, without calling a model."""

    def serialize_fields(*fields: Column | str) -> Column:
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

    context = F.col("context")
    response = F.col("response")
    hit_keys = F.when(F.array_size(context) > 0, join_with_commas(context["chunk_id"]))
    steps = {
        "root": (
            response,
            serialize_fields("question"),
            serialize_fields("response", "error"),
        ),
        "retrieve": (
            hit_keys,
            serialize_fields("question", "program.k"),
            serialize_fields("context"),
        ),
        "predict": (
            response,
            serialize_fields("question", "context.chunk_id"),
            serialize_fields("response", "error"),
        ),
        "format": (
            F.lit(None).cast("string"),
            serialize_fields("question", "program.program_id"),
            serialize_fields("prompt"),
        ),
        "lm_call": (
            F.col("completion"),
            serialize_fields("prompt"),
            serialize_fields("completion"),
        ),
        "parse": (
            response,
            serialize_fields("completion"),
            serialize_fields("response"),
        ),
    }
    spans = [
        F.struct(
            F.lit(span_no).cast("bigint").alias("span_no"),
            F.lit(step).alias("step"),
            F.lit(parent_no).cast("bigint").alias("parent_no"),
            *[
                value.alias(name)
                for name, value in zip(
                    ("result", "inputs", "outputs"), steps[step], strict=True
                )
            ],
        )
        for span_no, (step, parent_no) in enumerate(TRACE_STEPS, start=1)
    ]
    return answers.select(id_col, F.inline(F.array(*spans)))

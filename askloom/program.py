"""Programs: the tunable RAG configuration of instructions, few-shot demos and retrieval top-k."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from askloom.session import create_single_row_df

DEFAULT_K = 5

PROGRAM_TYPE = """struct<
    program_id: bigint,
    k: bigint,
    instructions: string,
    fields: array<struct<prefix: string, description: string>>,
    demos: array<struct<context: string, question: string, response: string>>,
    dependency_versions: map<string, string>>"""

# Signature field names, inputs first. The order must match the saved program files.
SIGNATURE = ("context", "question", "response")


@dataclass(frozen=True)
class SignatureField:
    """The prompt prefix and description of a signature field."""

    prefix: str
    description: str | None = None


@dataclass(frozen=True)
class Demo:
    """A few-shot example included in every prompt. Labelled pairs have no context."""

    question: str | None = None
    response: str | None = None
    context: str | None = None


@dataclass(frozen=True)
class Program:
    """A RAG configuration. Defaults to the baseline: top-5 retrieval, no instructions and no demos."""

    program_id: int = 0
    k: int = DEFAULT_K
    instructions: str = ""
    fields: tuple[SignatureField, ...] = tuple(
        SignatureField(f"{name.title()}:", f"${{{name}}}") for name in SIGNATURE
    )
    demos: tuple[Demo, ...] = ()
    dependency_versions: Mapping[str, str] | None = None

    @classmethod
    def from_row(cls, row: Row) -> "Program":
        """Build a program from a row of type ``PROGRAM_TYPE``."""
        values = row.asDict(recursive=True)
        values["fields"] = tuple(SignatureField(**field) for field in values["fields"])
        values["demos"] = tuple(Demo(**demo) for demo in values["demos"])
        return cls(**values)


BASELINE_PROGRAM = Program()


def field_prefix(program: Column, field_name: str) -> Column:
    """Return the program's prompt prefix for a signature field."""
    return program["fields"][SIGNATURE.index(field_name)]["prefix"]


def programs_literal(programs: Sequence[Program]) -> Column:
    """Return the programs as a literal array of ``PROGRAM_TYPE``."""
    return F.from_json(
        F.lit(json.dumps([asdict(program) for program in programs])),
        f"array<{PROGRAM_TYPE}>",
    )


def create_programs_df(spark: SparkSession, programs: Sequence[Program]) -> DataFrame:
    """Create a DataFrame with one (``program_id``, ``program``) row per program."""
    programs_df = create_single_row_df(
        spark, F.explode(programs_literal(programs)).alias("program")
    )
    return programs_df.select("program.program_id", "program")


def iterate_programs(programs: DataFrame) -> Iterator[Program]:
    """Iterate over the programs in a DataFrame, fetching one partition at a time to the driver."""
    return (
        Program.from_row(row.program)
        for row in programs.select("program").toLocalIterator()
    )

"""Save and load programs as JSON files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.columns import compute_once, is_true, let
from askloom.functions.strict_json import (
    get_json_elements,
    is_null_or_type,
    json_type,
    get_json_field,
    parse_value,
    get_typed_value,
)
from askloom.program import (
    PROGRAM_TYPE,
    SIGNATURE,
    Program,
    iterate_programs,
    create_programs_df,
)
from askloom.sources.folders import latest_version_folder, new_folder


def _string_field(value: Column, name: str) -> Column:
    return get_typed_value(get_json_field(value, f"$.{name}"), "string").alias(name)


def _is_valid_demo(demo: Column) -> Column:
    type_checks = F.array(
        *[
            is_null_or_type(get_json_field(demo, f"$.{name}"), "string")
            for name in SIGNATURE
        ]
    )
    return (json_type(demo) == "object") & ~F.array_contains(type_checks, False)


def _program_from_state(state: Column) -> Column:
    k = get_typed_value(get_json_field(state, "$.retriever.k"), "bigint")
    instructions = get_typed_value(
        get_json_field(state, "$.response_generator.signature.instructions"), "string"
    )
    demos = get_json_elements(get_json_field(state, "$.response_generator.demos"))
    fields = F.transform(
        get_json_elements(
            get_json_field(state, "$.response_generator.signature.fields")
        ),
        lambda field: F.struct(
            _string_field(field, "prefix"), _string_field(field, "description")
        ),
    )
    is_valid = (
        (k > 0)
        & instructions.isNotNull()
        & F.forall(demos, _is_valid_demo)
        & (F.array_size(fields) == len(SIGNATURE))
        & F.forall(fields, lambda field: field["prefix"].isNotNull())
    )
    program = F.struct(
        "program_id",
        k,
        instructions,
        fields,
        F.transform(
            demos,
            lambda demo: F.struct(*[_string_field(demo, name) for name in SIGNATURE]),
        ),
        F.try_variant_get(
            state, "$.metadata.dependency_versions", "map<string, string>"
        ),
    )
    return F.when(is_true(is_valid), program.cast(PROGRAM_TYPE))


def parse_programs(saved_df: DataFrame) -> DataFrame:
    """Replace ``state_json`` with the parsed ``program``, which is null if the JSON is truncated or fails validation."""
    program = let(parse_value("state_json"), _program_from_state)
    return saved_df.withColumn("program", compute_once(program)).drop("state_json")


def get_valid_programs(saved_df: DataFrame) -> DataFrame:
    """Parse the saved programs and filter out invalid ones."""
    return parse_programs(saved_df).filter(F.col("program").isNotNull())


def get_latest_program(saved_df: DataFrame) -> Program | None:
    """Return the most recently saved valid program, breaking ties by highest ID."""
    latest_row = (
        get_valid_programs(saved_df)
        .orderBy(F.desc("saved_at"), F.desc("program_id"))
        .first()
    )
    return latest_row and Program.from_row(latest_row.program)


def _state_sections(program: Column) -> list[Column]:
    empty_array = F.array().cast("array<string>")
    signature = F.struct(
        program["instructions"].alias("instructions"), program["fields"].alias("fields")
    )
    generator = F.struct(
        empty_array.alias("traces"),
        empty_array.alias("train"),
        program["demos"].alias("demos"),
        signature.alias("signature"),
        F.parse_json(F.lit("null")).alias("lm"),
    )
    return [
        F.struct(program["k"].alias("k")).alias("retriever"),
        generator.alias("response_generator"),
        F.struct(program["dependency_versions"].alias("dependency_versions")).alias(
            "metadata"
        ),
    ]


def state_json(program: Column) -> Column:
    """Serialize a program to the JSON format of its saved file."""
    return F.to_json(F.struct(*_state_sections(program)), {"ignoreNullFields": "true"})


def save_or_load_programs(
    spark: SparkSession, path: str, programs: DataFrame | None = None
) -> DataFrame:
    """Load the latest version of the programs under ``path``. If ``programs`` is given, save them first.

    Each program is stored as one JSON file, partitioned by ``program_id``.
    """
    if programs is not None:
        states_df = programs.select("program_id", *_state_sections(F.col("program")))
        with new_folder(spark, path) as folder:
            states_df.write.partitionBy("program_id").json(
                folder, ignoreNullFields=True
            )
    folder = latest_version_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"No programs are saved under {path}")
    program_id = F.regexp_extract(
        "_metadata.file_path", r"/program_id=(-?\d+)/[^/]+$", 1
    ).cast("bigint")
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return parse_programs(
        files_df.select(
            program_id.alias("program_id"), F.col("value").alias("state_json")
        )
    )


def load_program(spark: SparkSession, path: str) -> Program:
    """Load the program most recently saved under ``path`` by ``save_program``."""
    (program,) = iterate_programs(save_or_load_programs(spark, path))
    return program


def save_program(spark: SparkSession, program: Program, path: str) -> None:
    """Save one program as a JSON file under ``path`` and verify that it round-trips unchanged."""
    if list(
        iterate_programs(
            save_or_load_programs(spark, path, create_programs_df(spark, [program]))
        )
    ) != [program]:
        raise RuntimeError(
            f"The program saved under {path} does not load back unchanged."
        )


def read_program_file(spark: SparkSession, path: str, program_id: int = 0) -> Program:
    """Load a program from a single JSON file, which may be multiline."""
    saved_df = spark.read.schema("state_json string").text(path, wholetext=True)
    row = get_valid_programs(
        saved_df.withColumn("program_id", F.lit(program_id))
    ).first()
    if row is None:
        raise ValueError(f"{path} does not hold a readable program")
    return Program.from_row(row.program)

"""Read and validate JSONL chunk exports (one JSON object per line)."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askloom.functions.columns import compute_once
from askloom.functions.strict_json import is_null_or_type, parse_object, get_typed_value
from askloom.functions.text import has_content
from askloom.sources.folders import source_file_name

CHUNK_FILE_SCHEMA = "chunk_index bigint, page_content string, source string, metadata map<string, string>"
CHECKED_TYPES = ("bigint", "string", "boolean")


@cache
def _build_line_parser(schema: str) -> tuple[Column, dict[str, Column]]:
    """Build the expression that parses a line into ``_record``, and the output column expressions."""
    fields = StructType.fromDDL(schema)
    field_types = {field.name: field.dataType.simpleString() for field in fields}
    checked_fields = {
        name: data_type
        for name, data_type in field_types.items()
        if data_type in CHECKED_TYPES
    }
    record = F.col("_record")
    type_checks = F.array(
        *[
            is_null_or_type(record[name], data_type)
            for name, data_type in checked_fields.items()
        ]
    )
    columns = {
        "status": F.when(~has_content("line_text"), "blank")
        .when(record.isNull(), "malformed")
        .when(F.array_contains(type_checks, False), "mistyped")
        .otherwise("good")
    }
    for name in field_types:
        if name in checked_fields:
            columns[name] = get_typed_value(record[name], checked_fields[name])
        else:
            columns[name] = F.from_json("line_text", StructType([fields[name]]))[name]
    return compute_once(parse_object("line_text", checked_fields)), columns


def parse_chunk_lines(
    lines_df: DataFrame, schema: str = CHUNK_FILE_SCHEMA
) -> DataFrame:
    """Parse ``line_text`` into the schema's fields and add a validation ``status``.

    The status is ``blank``, ``malformed`` (not a single JSON object), ``mistyped`` (a scalar field's JSON
    type does not match the schema) or ``good``. Null and missing fields are valid. Nested fields are not
    validated, and are only parsed if a downstream step reads them.
    """
    record, columns = _build_line_parser(schema)
    return lines_df.withColumn("_record", record).withColumns(columns).drop("_record")


def read_chunks_jsonl(
    spark: SparkSession, path: str | list[str], schema: str | None = CHUNK_FILE_SCHEMA
) -> DataFrame:
    """Read JSONL files into ``file_name``, ``line_text``, ``status`` and the schema's fields.

    Invalid lines never fail the read. With ``schema=None``, the schema is first inferred from all lines.
    """
    if schema is None:
        schema = spark.read.json(path).drop("_corrupt_record").schema.toDDL()
    raw_df = spark.read.text(path, lineSep="\n")
    lines_df = raw_df.select(
        source_file_name().alias("file_name"), F.col("value").alias("line_text")
    )
    return parse_chunk_lines(lines_df, schema)


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records without the line metadata columns."""
    return parsed_df.filter(F.col("status") == "good").drop(
        "file_name", "line_text", "status"
    )


def is_invalid_line() -> Column:
    """Return a predicate that matches malformed or mistyped lines, but not blank ones."""
    return F.col("status").isin("malformed", "mistyped")


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source file and validation status."""
    return parsed_df.filter(is_invalid_line()).select(
        "file_name", "status", "line_text"
    )

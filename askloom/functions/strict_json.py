"""JSON parsing that neither coerces types nor ignores trailing text.

Spark's parsers stop after the first value and turn ``5`` into ``"5"`` where a string is declared.
Here the text is parsed as the first item of a list whose second item is the text's checksum. That
item is found in second place only if the text was exactly one value. Fields stay variants until
their JSON type has been looked at.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from askloom.functions.columns import ColumnOrName, let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _checksum(text: ColumnOrName) -> Column:
    return F.xxhash64(text).cast("string")


def parse_value(text: ColumnOrName) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one well-formed JSON value."""
    wrapped_json = F.concat(F.lit("["), text, F.lit(","), _checksum(text), F.lit("]"))
    return let(
        F.try_parse_json(wrapped_json),
        lambda items: F.when(
            F.try_variant_get(items, "$[1]", "string") == _checksum(text),
            get_json_field(items, "$[0]"),
        ),
    )


def parse_object(text: ColumnOrName, fields: Iterable[str]) -> Column:
    """Parse ``fields`` into a struct of variants, returning null unless the text is exactly one JSON object.

    Other fields are skipped without being decoded.
    """
    fields_ddl = ", ".join(f"`{name}`: variant" for name in fields)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_checksum":"'), _checksum(text), F.lit('"}]')
    )
    return let(
        F.from_json(
            wrapped_json,
            f"array<struct<{fields_ddl}, _checksum: string>>",
            STRICT_JSON_OPTIONS,
        ),
        lambda items: F.when(
            F.get(items, 1)["_checksum"] == _checksum(text),
            items[0].dropFields("_checksum"),
        ),
    )


def get_json_field(value: Column, path: str) -> Column:
    """Return the variant at a JSON path such as ``$.usage.prompt_tokens``, or null if it is missing."""
    return F.try_variant_get(value, path, "variant")


def get_json_elements(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null if the value is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def get_typed_value(value: Column, data_type: str) -> Column:
    """Return the value if its parsed type is ``data_type`` (``string``, ``bigint`` or ``boolean``), else null."""
    return F.when(
        F.schema_of_variant(value) == data_type.upper(),
        F.try_variant_get(value, "$", data_type),
    )


def is_null_or_type(value: Column, data_type: str) -> Column:
    """Check whether the value is missing, a JSON null, or of the given type."""
    return value.isNull() | F.schema_of_variant(value).isin("VOID", data_type.upper())


def json_type(value: Column) -> Column:
    """Return the JSON type name of the value, or SQL null if it is missing.

    The name is one of ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``.
    """
    return let(
        F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0),
        lambda type_name: (
            F.when(type_name == "VOID", "null")
            .when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), "number")
            .otherwise(F.lower(type_name))
        ),
    )

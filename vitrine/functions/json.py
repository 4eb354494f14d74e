"""Strict parsing of JSON string columns, and JSON-encoded literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # By default, strings over 20 million characters parse as null. Bulk lots can exceed that.
    "maxStringLen": str(2**31 - 1),
}

_END_MARKER = "_end_of_text"


def constant(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict; ``lit`` would need an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def extract_json_fields(text: Column, schema_ddl: str) -> Column:
    """Extract one column per field in ``schema_ddl`` from a JSON object known to be well formed."""
    return F.inline(F.array(F.from_json(text, schema_ddl, PARSER_OPTIONS)))


def parse_object(text: Column, schema_ddl: str) -> Column:
    """Parse text into a struct, or return null unless it is exactly one complete JSON object.

    On its own, ``from_json`` returns partial results for truncated input and ignores anything
    after the first value. To detect both, the text is wrapped in an array with an end marker and
    accepted only if that marker is parsed as the second and last element.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARKER}":true}}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{schema_ddl}, {_END_MARKER} boolean>>", PARSER_OPTIONS
    )

    def get_first_if_complete(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & F.get(values, 1)[_END_MARKER], F.get(values, 0)
        )

    # Bind the result to a lambda variable so that the text is parsed once rather than three times.
    return F.transform(F.array(parsed), get_first_if_complete)[0]


def string_value(variant: Column) -> Column:
    """Return a ``variant`` value as a string, or null if it holds any other JSON type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))

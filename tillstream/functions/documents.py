"""Column expressions for inspecting and serializing JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
)

# Captures everything up to the next unquoted NaN or Infinity, skipping over string literals.
_BARE_NON_FINITE = r'\G((?:[^"NI]++|"(?:[^"\\]++|\\.)*+")*+)(?:NaN|Infinity)'

# JSON types keyed by Spark type name prefix. All other types are numeric.
_JSON_TYPES = {
    "VOID": "null",
    "BOOL": "boolean",
    "STRI": "string",
    "ARRA": "array",
    "OBJE": "object",
}

_ISO_UTC_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def is_json(text: Column) -> Column:
    """Check that the entire string is a single JSON value.

    Spark stops parsing after the first value, so ``404 not found`` would pass as a number.
    Appending a sentinel forces the parser to consume the entire string.
    """
    with_sentinel = try_parse_json(concat(lit("["), text, lit(',"end"]')))
    return try_variant_get(with_sentinel, "$[1]", "string").eqNullSafe("end")


def parse_json_structure(text: Column) -> Column:
    """Parse JSON for its keys and types only. Unquoted NaN and Infinity are parsed as 0."""
    return coalesce(
        try_parse_json(text),
        try_parse_json(regexp_replace(text, _BARE_NON_FINITE, r"$1\0")),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name of a non-null variant."""
    type_map = create_map(
        *[lit(part) for entry in _JSON_TYPES.items() for part in entry]
    )
    prefix = substring(schema_of_variant(value), 1, 4)
    return coalesce(try_element_at(type_map, prefix), lit("number"))


def is_json_object(text: Column) -> Column:
    """Check that a string is a JSON object, allowing unquoted NaN and Infinity as numbers."""
    return json_type(parse_json_structure(text)) == "object"


def is_string_field(text: Column, key: str) -> Column:
    """Check that a top-level field of a JSON object is a string."""
    return (
        json_type(try_variant_get(try_parse_json(text), f"$.{key}", "variant"))
        == "string"
    )


def to_json_message(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object, omitting nulls and formatting timestamps as ISO 8601 UTC."""
    return to_json(struct(*columns), _ISO_UTC_OPTIONS)

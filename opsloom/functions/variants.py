"""Helpers for JSON with an unknown or evolving schema, stored as Spark's `variant` type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"

_MAX_JSON_LENGTH = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _MAX_JSON_LENGTH,
    "maxNumLen": _MAX_JSON_LENGTH,
}
_VARIANT_LIMIT_MESSAGE = (
    "Valid JSON exceeds Spark's limits for a variant: 128 MiB or 1,000 levels."
)

# A variant stores up to 38 digits exactly and scientific notation as a double. These patterns
# find numbers that could lose precision.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SAFE_NUMBER_PATTERN = r"-?(?:[0-9]{1,19}+(?:\.[0-9]{1,19}+)?+|[0-9.]{1,15}+[eE][+-]?[0-9]{1,2}+)(?![0-9.eE])"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_UNSAFE_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_JSON_STRING_PATTERN}|{_SAFE_NUMBER_PATTERN})*+)({_JSON_NUMBER_PATTERN})(?=\s*+[,\]}}])'
_NUMBER_ESCAPE_PREFIX = "number-7c1f0b6e52d94a38:"


def with_parsed_json(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Parse `text` into variant column `name`; null unless it is exactly one valid JSON value.

    Enables duplicate keys for the whole session, keeping the last value of each. Valid JSON that
    exceeds the variant limits raises an error instead of being treated as malformed.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array whose second element, a sentinel, must equal the text's hash.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    values = F.col(name)
    # Only a single value is valid in both an object and an array. No limits apply to skipped fields.
    validation_json = F.format_string(
        '{"a":%1$s,"b":[%1$s],"seal":%2$s}', text, sentinel
    )
    validated = F.from_json(
        validation_json,
        "seal string",
        _STRICT_JSON_OPTIONS | {"maxNestingDepth": _MAX_JSON_LENGTH},
    )
    document = F.when(
        F.get(values, 1).try_cast("string") == sentinel, F.get(values, 0)
    ).when(
        text.isNotNull() & (validated["seal"] == sentinel),
        F.raise_error(_VARIANT_LIMIT_MESSAGE),
    )
    # Avoid reparsing: Spark inlines expressions into filters, but never across a generator.
    parsed = df.withColumn(
        name, F.explode(F.array(F.from_json(wrapped, ARRAY, _STRICT_JSON_OPTIONS)))
    )
    return parsed.withColumn(name, F.explode(F.array(document)))


def get_variant_field(
    value: Column, path: Sequence[str | int], as_type: str = "variant"
) -> Column:
    """Extract the value at a `path` of keys and indexes as `as_type`; null if missing or mistyped.

    With type `string`, strings are unchanged, JSON null is null and other values are compact JSON.
    """
    json_path = ""
    for segment in path:
        if isinstance(segment, int):
            json_path += f"[{segment}]"
        elif '"' not in segment:
            json_path += f'["{segment}"]'
        else:
            # Spark's path syntax cannot escape a quote.
            value = F.try_variant_get(value, f"${json_path}", OBJECT)[segment]
            json_path = ""
    return F.try_variant_get(value, f"${json_path}", as_type)


def members(value: Column) -> Column:
    """Return the fields of an object as a map; null for any other value."""
    return get_variant_field(value, (), OBJECT)


def escape_numbers(text: Column) -> Column:
    """Encode JSON numbers that could lose precision during parsing as prefixed strings."""
    return F.regexp_replace(
        text, _NEXT_UNSAFE_NUMBER_PATTERN, f'$1"{_NUMBER_ESCAPE_PREFIX}$2"'
    )


def unescape_numbers(text: Column) -> Column:
    """Restore the original number literals in text extracted from `escape_numbers` output."""
    return F.regexp_replace(text, f'"?{_NUMBER_ESCAPE_PREFIX}([^"]*)"?', "$1")


def payload_to_json(value: Column) -> Column:
    """Serialize a value as compact JSON, restoring escaped numbers. JSON null becomes `null`."""
    return unescape_numbers(F.to_json(value))

"""Strict JSON parsing that never fails a job on malformed input."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    rtrim,
    substr,
    when,
    zip_with,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Matches input that could close the wrapping array early and continue outside it.
_ARRAY_BREAKOUT_PATTERN = r'\]\s*+(?:\}|,\s*+")'
# Captures the contents of a string, or a number (including NaN) that is not in key position.
_STRING_OR_NUMBER = r'(?s)"((?:[^"\\]++|\\.)*+)"?|(?<!\d)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|NaN)(?!\s*+:)'


def parse_strictly(text: Column, value_type: str) -> Column:
    """Parse exactly one JSON value. Return null for invalid JSON, a schema mismatch or the JSON ``null``."""
    return _read_envelope(
        text, value_type, lambda is_valid, value: when(is_valid, value)
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, of any type."""
    return _read_envelope(text, "string", lambda is_valid, value: is_valid)


def _read_envelope(
    text: Column, value_type: str, result_fn: Callable[[Column, Column], Column]
) -> Column:
    """Parse the text inside a JSON envelope and return ``result_fn(is_valid, value)``.

    ``from_json`` ignores content after the first value and treats objects and arrays as interchangeable.
    Wrapping the text in an array turns both cases into errors. Input that might close that array early must
    also parse inside an object, since no input can break out of both.
    """

    def validate_and_extract(raw_text: Column, envelope: Column) -> Column:
        parses_in_object = exists(
            array(_parse_enveloped(raw_text, "string")), _is_valid_envelope
        )
        has_no_breakout = ~raw_text.rlike(_ARRAY_BREAKOUT_PATTERN) | parses_in_object
        is_valid = (
            _is_valid_envelope(envelope)
            & (array_size(envelope["found"]) == 1)
            & has_no_breakout
        )
        return result_fn(is_valid.eqNullSafe(True), get(envelope["found"], 0))

    array_envelope = _parse_enveloped(
        concat(lit("["), text, lit("]")), f"array<{value_type}>"
    )
    # Bind the envelope to a lambda argument so it is parsed only once, however often it is referenced.
    return zip_with(array(text), array(array_envelope), validate_and_extract)[0]


def _parse_enveloped(text: Column, value_type: str) -> Column:
    wrapped_json = concat(lit('{"found":'), text, lit(',"closed":true}'))
    return from_json(
        wrapped_json, f"found {value_type}, closed boolean, error string", _OPTIONS
    )


def _is_valid_envelope(envelope: Column) -> Column:
    return envelope["closed"] & envelope["error"].isNull()


def object_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Extract the named fields from a single JSON object (unquoted NaN is allowed). Return null for other input.

    Decode the fields with ``as_id``, ``as_float`` and ``as_long``. Spark's parser would round numbers and lose
    whether a value was quoted, so tokens are first tagged by type: the string "x" becomes ":x" and the number 1 "1:".
    """
    tagged_json = regexp_replace(text, _STRING_OR_NUMBER, '"$2:$1"')
    fields = parse_strictly(
        tagged_json, f"struct<{', '.join(f'`:{name}` string' for name in field_names)}>"
    )
    return fields.cast(f"struct<{', '.join(f'{name} string' for name in field_names)}>")


def as_id(field: Column) -> Column:
    """Decode a JSON string, or a JSON integer of any length, as a string id. Return null for other values."""
    return (
        when(field.startswith(":"), substr(field, lit(2)))
        .when(field == "-0:", "0")
        .otherwise(_extract_integer_text(field))
    )


def as_float(field: Column) -> Column:
    """Decode a JSON number as a float. Return null for other values, including quoted numbers."""
    return when(~field.startswith(":"), rtrim(field, lit(":")).try_cast("float"))


def as_long(field: Column) -> Column:
    """Decode a JSON integer that fits in 64 bits. Return null for other values."""
    return _extract_integer_text(field).try_cast("bigint")


def _extract_integer_text(field: Column) -> Column:
    return when(field.rlike(r"\A-?\d++:"), rtrim(field, lit(":")))

"""Strict parsers for raw strings. Each returns null for malformed input."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures the contents of a JSON string, or a JSON number in value position.
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])'

# Patterns that a string must match before it is cast. A cast alone would also accept padding, exponents,
# partial dates and time zones.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_INTEGER_PATTERN = r"[+-]?\d+"
_TYPE_PATTERNS = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": r"[+-]?(\d+(\.\d*)?|\.\d+)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}",
}


def parse_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``. Decimals are rounded half away from zero."""
    if data_type == "string":
        return text
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_json_object(text: Column | str) -> Column:
    """Parse a JSON object into a map with string values. Omitted fields have no entry."""
    return _parse_json_value(
        text,
        "map<string,string>",
        '{"end":"%s"}',
        lambda trailer: F.try_element_at(trailer, F.lit("end")),
    )


def parse_json_array(text: Column | str) -> Column:
    """Parse a JSON array into an array of strings."""
    return _parse_json_value(
        text, "array<string>", '["%s"]', lambda trailer: F.get(trailer, 0)
    )


def _parse_json_value(
    text: Column | str,
    data_type: str,
    trailer_format: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    # Quote numbers to preserve their precision, since Spark would otherwise parse them as doubles.
    quoted = F.regexp_replace(text, _STRING_OR_NUMBER_PATTERN, '"$1$2"')
    # Spark ignores trailing content after a complete JSON value. Wrapping the input in an array forces it to parse
    # up to a sentinel. The sentinel is the input's hash, so the input cannot forge it and close the array early.
    sentinel = F.md5(text)
    wrapped = F.concat(
        F.lit("["),
        quoted,
        F.lit(","),
        F.format_string(trailer_format, sentinel),
        F.lit("]"),
    )

    def unwrap_value(values: Column) -> Column:
        return F.when(get_sentinel(F.get(values, 1)) == sentinel, F.get(values, 0))

    # Bind the parsed array to a lambda variable so that the JSON is parsed only once.
    return F.transform(
        F.array(F.from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS)),
        unwrap_value,
    )[0]

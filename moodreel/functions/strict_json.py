"""Strict JSON parsing without implicit type coercion.

By default, `from_json` ignores trailing content, accepts single quotes and coerces numbers to strings. This module
prefixes every JSON string, including object keys, with a one-character type tag and then reads all values as strings.
The tag distinguishes actual strings from the raw JSON of numbers and nested values, so parsing never fails on a type
mismatch. Unquoted NaN and Infinity, which Python's JSON encoder emits, are accepted.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodreel.functions.values import finite_or_null, let

_TAG = "s"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# The sentinel has no type tag, so it cannot collide with an input string.
_END_SENTINEL = "end"


def parse_object(text: Column, *fields: str) -> Column:
    """Parse the given fields into a struct. Return null unless the text is exactly one complete JSON object."""
    fields_ddl = ", ".join(f"`{_TAG}{field}`: string" for field in fields)
    first_key = _TAG + fields[0]
    parsed = _parse_strict(
        text,
        f"struct<{fields_ddl}>",
        f'{{"{first_key}":"{_END_SENTINEL}"}}',
        lambda sentinel: sentinel[first_key],
    )
    return parsed.cast(f"struct<{', '.join(f'`{field}`: string' for field in fields)}>")


def parse_members(text: Column) -> Column:
    """Parse a JSON object into `(key, value)` structs, or null if invalid. Duplicate keys keep their last value."""

    def deduplicate_keys(members: Column) -> Column:
        reversed_keys = F.reverse(members["key"])
        return F.filter(
            members,
            lambda member, i: F.array_position(reversed_keys, member["key"])
            == F.size(members) - i,
        )

    parsed = _parse_strict(
        text,
        "map<string, string>",
        f'{{"":"{_END_SENTINEL}"}}',
        lambda sentinel: sentinel[""],
    )
    members = let(F.map_entries(parsed), deduplicate_keys)
    return F.transform(
        members, lambda member: member.withField("key", as_string(member["key"]))
    )


def parse_array(text: Column) -> Column:
    """Parse an array of values. Return null unless the text is exactly one complete JSON array."""
    return _parse_strict(
        text,
        "array<string>",
        f'["{_END_SENTINEL}"]',
        lambda sentinel: F.get(sentinel, 0),
    )


def as_string(value: Column) -> Column:
    """Return the parsed value if it is a JSON string, otherwise null."""
    return F.when(value.startswith(_TAG), F.substr(value, F.lit(len(_TAG) + 1)))


def as_integer(value: Column, data_type: str = "bigint") -> Column:
    """Return the parsed value if it is a JSON integer that fits in `data_type`, otherwise null."""
    return value.try_cast(data_type)


def as_finite_number(value: Column) -> Column:
    """Return the parsed value as a double if it is a finite JSON number, otherwise null."""
    return finite_or_null(value.try_cast("double"))


def _parse_strict(
    text: Column,
    data_type: str,
    sentinel: str,
    read_sentinel: Callable[[Column], Column],
) -> Column:
    # Wrap the input in an array, followed by a sentinel of the same type. The input is exactly one JSON value if
    # parsing succeeds and the sentinel is the second and last element.
    wrapped = F.concat(
        F.lit('{"values":['),
        F.regexp_replace(text, _STRING, f'"{_TAG}$1'),
        F.lit(f",{sentinel}]}}"),
    )
    parsed = F.from_json(
        wrapped,
        f"values array<{data_type}>, failed_text string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "true",
            "columnNameOfCorruptRecord": "failed_text",
        },
    )

    def extract_single_value(result: Column) -> Column:
        values = result["values"]
        is_valid = (
            result["failed_text"].isNull()
            & (F.size(values) == 2)
            & (read_sentinel(F.get(values, 1)) == _END_SENTINEL)
        )
        return F.when(is_valid, values[0])

    return let(parsed, extract_single_value)

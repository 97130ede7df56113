"""Strict parsing of JSON objects with Spark's built-in parser.

``from_json`` alone is too permissive for validation: it ignores trailing content after the first value,
coerces any value to a string when the schema asks for one, and parses ``-0`` as ``0``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.text import matches

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_VALUE_END = r"\s*+[,\]}]"
# Matches from the end of the previous match to the next -0 that is not part of a string or an exponent.
_UP_TO_MINUS_ZERO = (
    rf'\G((?:[^"-]++|"{_STRING_BODY}"|(?<=[eE])-|-(?!0{_VALUE_END}))*+)-0'
)


def parse_json_object(document: Column, keys: Sequence[str]) -> Column:
    """Parse the given top-level keys into a struct of strings; null unless the document is exactly one JSON object."""
    # Append a sentinel to detect trailing content: the parser only reaches it if nothing else follows the document.
    sentinel = F.xxhash64(document).cast("string")
    quoted = F.regexp_replace(document, _UP_TO_MINUS_ZERO, '$1"-0"')
    sign_preserved = F.when(document.rlike(f"-0{_VALUE_END}"), quoted).otherwise(
        document
    )
    with_sentinel = F.concat(
        F.lit("["), sign_preserved, F.lit(',{"_end":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        with_sentinel, f"array<{_struct([*keys, '_end'])}>", STRICT_JSON_OPTIONS
    )

    def extract_single_object(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & (F.get(values, 1)["_end"] == sentinel),
            F.get(values, 0),
        )

    # Bind the array to a lambda variable so the JSON is parsed once, however often it is referenced.
    return F.when(
        document.rlike(r"\A[ \t\r\n]*\{"),
        F.transform(F.array(parsed), extract_single_object)[0],
    )


def parse_json_shapes(document: Column, keys: Sequence[str]) -> Column:
    """Parse the given top-level keys of a valid object as text, blanking string values so types can be detected."""
    blanked = F.regexp_replace(
        document, rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}"', "$1$2$2"
    )
    return F.from_json(blanked, _struct(keys), STRICT_JSON_OPTIONS)


def is_array(shape: Column) -> Column:
    return shape.startswith("[")


def is_string(text: Column, shape: Column) -> Column:
    """Check whether a value is a JSON string. ``shape`` is only evaluated if ``text`` is ambiguous."""
    return ~text.rlike(r"\A([-0-9{\[]|true\z|false\z)") | (shape == "")


def is_string_or_integer(text: Column, shape: Column) -> Column:
    return matches(text, "-?[0-9]+") | is_string(text, shape)


def _struct(keys: Sequence[str]) -> str:
    return f"struct<{', '.join(f'`{key}`: string' for key in keys)}>"

"""Bind the fields of a strict JSON object to typed values, entirely in the JVM.

``from_json`` alone cannot distinguish the number ``2.9`` from the string ``"2.9"``, reformats numbers and ignores
trailing text. To avoid this, each scalar is first rewritten as the string ``"<literal>:<string>"``:
``2.9`` becomes ``"2.9:"`` and ``"2.9"`` becomes ``":2.9"``. The rewrite does not change whether the JSON is
valid. The ``bind_*`` functions take these *tagged* values and return null for any that cannot be converted.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    substr,
    substring_index,
    when,
    zeroifnull,
)

_WHITESPACE = r"[ \t\r\n]*+"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
_SCALAR_PREFIX = (
    rf'(?:"{_STRING_CONTENT}"|[^":]++|:{_WHITESPACE}[\[{{])*+:{_WHITESPACE}'
)
_NEXT_SCALAR = rf'\G({_SCALAR_PREFIX})(?:({_LITERAL})|"({_STRING_CONTENT})")'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_NULL_OR_BLANK_PATTERN = r"\A(null:|: *)\z"


def parse_object(text: Column | str, field_names: Sequence[str]) -> Column:
    """Parse a JSON object into a struct with the given fields. For duplicate keys, the last occurrence is used.

    Each field holds a tagged scalar, the JSON text of an array or object, or null if the key is missing. Validate
    the struct with ``is_object`` before using it.
    """
    non_empty = regexp_replace(
        text, rf"\A{_WHITESPACE}\{{{_WHITESPACE}\}}", '{"_end":0}'
    )
    tagged = regexp_replace(non_empty, _NEXT_SCALAR, '$1"$2:$3"')
    # The parser only reaches this sentinel if there is no trailing text. No tagged value can collide with it.
    with_sentinel = regexp_replace(tagged, rf"\}}{_WHITESPACE}\z", ',"_end":"end"}')
    return from_json(
        with_sentinel,
        ", ".join(f"{name} string" for name in [*field_names, "_end", "_error"]),
        _STRICT_JSON_OPTIONS,
    )


def is_object(parsed: Column) -> Column:
    """Check that the input was exactly one JSON object with no trailing text."""
    return parsed["_error"].isNull() & parsed["_end"].eqNullSafe("end")


def bind_text(tagged: Column) -> Column:
    """Convert a tagged value to a string, preserving the literal text of numbers and booleans."""
    literal_text = when(tagged.rlike(r"\A[-\dtf]"), substring_index(tagged, ":", 1))
    return when(tagged.startswith(":"), substr(tagged, lit(2))).otherwise(literal_text)


def bind_integer(tagged: Column, integer_type: str) -> Column:
    """Truncate a number toward zero, or parse an integer string. Missing, null and blank values become 0."""
    digits = (
        when(tagged.rlike(r"\A(-?\d+:|: *[+-]?\d+ *)\z"), btrim(tagged, lit(": ")))
        .when(tagged.isNull() | tagged.rlike(_NULL_OR_BLANK_PATTERN), "0")
        .when(tagged.rlike(r"\A-?\d"), _extract_integer_part(tagged))
    )
    return digits.try_cast(integer_type)


def bind_double(tagged: Column) -> Column:
    """Convert a number or numeric string to a finite double. Missing, null and blank values become 0."""
    is_number = tagged.rlike(
        r"\A(-?\d.*|: *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *)\z"
    )
    number = btrim(tagged, lit(": ")).try_cast("double")
    finite = when(F.abs(number) < float("inf"), number)
    return when(is_number, finite).when(
        tagged.isNull() | tagged.rlike(_NULL_OR_BLANK_PATTERN), 0.0
    )


def _extract_integer_part(number: Column) -> Column:
    """Extract the integer part after applying the exponent, using string operations to avoid rounding errors."""
    sign = regexp_extract(number, r"\A-?", 0)
    digits = regexp_replace(number, r"[eE:].*|\D", "")
    exponent = zeroifnull(
        regexp_extract(number, r"[eE]([+-]?\d+)", 1).try_cast("double")
    )
    decimal_position = length(regexp_extract(number, r"\d+", 0)) + exponent
    # Cap the padding at 20 zeros, which is enough to overflow any nonzero value.
    width = greatest(lit(0), least(decimal_position, length(digits) + 20)).cast("int")
    return concat(sign, lit("0"), rpad(digits, width, "0"))

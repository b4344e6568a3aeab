"""Parse cell text into typed values. Malformed numbers and dates become null instead of raising.

The functions take and return Spark SQL strings, so they can be nested in larger expressions.
"""

from __future__ import annotations

from abasto.functions.sqltext import literal

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = r"[+-]?[0-9]++(?:\.[0-9]*+)?"
_NUMBER = r"(?![+-]?[0.]++[eE])" + _MANTISSA + r"(?:[eE][+-]?[0-9]{1,3})?"
_ANY_NUMBER = _MANTISSA + r"(?:[eE][+-]?[0-9]++)?"
_NUMBER_PARTS = r"\A *+([+-]?)([0-9]*+)\.?([0-9]*+)[eE]?(\S*+)"
_DATE_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_TIME_TYPES = ("date", "timestamp_ntz")


def parsed(text: str, data_type: str) -> str:
    """Return SQL that parses ``text`` as ``data_type``.

    Integers are truncated, and an ID exported as ``4.500012345E9`` is recovered exactly. Decimals
    round half away from zero. Dates are ``yyyy-MM-dd`` with an optional time. Empty text is null.
    """
    if data_type == "string":
        return f"nullif({text}, '')"
    if data_type in _TIME_TYPES:
        return f"IF({_full_match(text, _DATE_TIME)}, try_cast({text} AS {data_type}), NULL)"
    if data_type in _INTEGER_TYPES:
        return f"""IF({_full_match(text, _PLAIN_NUMBER)},
            try_cast(substring_index({text}, '.', 1) AS {data_type}),
            IF({_full_match(text, _ANY_NUMBER)}, try_cast({_integer_part(text)} AS {data_type}), NULL))"""
    if data_type == "double" or data_type.startswith("decimal"):
        # An exponent in the millions would take minutes to expand digit by digit, and zero with a
        # large exponent would be treated as an overflow. Cast both cases through double.
        return f"""CASE
            WHEN {_full_match(text, _NUMBER)} THEN try_cast({text} AS {data_type})
            WHEN {_full_match(text, _ANY_NUMBER)} THEN try_cast(double({text}) AS {data_type})
        END"""
    raise ValueError(f"Cell text cannot be read as {data_type!r}")


def parsed_or_default(text: str, data_type: str) -> str:
    """Like :func:`parsed`, but null or empty text gets the type's default; invalid text is null."""
    if data_type == "string":
        default = "Unknown"
    else:
        default = "1970-01-01" if data_type in _TIME_TYPES else "0"
    return (
        f"IF({text} <> '', {parsed(text, data_type)}, CAST('{default}' AS {data_type}))"
    )


def fails_to_parse(text: str, data_type: str) -> str:
    """Return a SQL predicate for non-empty text that cannot be parsed as ``data_type``."""
    return f"({text} <> '' AND {parsed(text, data_type)} IS NULL)"


def _integer_part(number: str) -> str:
    """Return SQL for the integer part, applying the exponent with string ops to avoid rounding."""
    sign, int_digits, frac_digits, exponent = (
        f"regexp_extract({number}, {literal(_NUMBER_PARTS)}, {group})"
        for group in (1, 2, 3, 4)
    )
    point_pos = f"length({int_digits}) + coalesce(try_cast({exponent} AS double), 0)"
    # Cap the padding: any nonzero digit followed by 20 zeros already overflows every integer type.
    n_digits = f"int(greatest(0, least({point_pos}, length({number}) + 20)))"
    return f"concat({sign}, '0', rpad(concat({int_digits}, {frac_digits}), {n_digits}, '0'))"


def _full_match(text: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A *+{pattern} *+\z")
    return f"{text} RLIKE {anchored_pattern}"

"""Parse text cells into typed values. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    from_json,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

# Spark's casts accept '1d' and 'inf' but reject '1,250.00', so numbers are validated with regexes.
_MANTISSA_PATTERN = r"[+-]?(?:\d[\d,]*+\.?+\d*+|\.\d++)"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?\d++)?"
_SCIENTIFIC_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?0*\d{1,3}"
_DIGITS_ONLY_PATTERN = r"[+-]?\d++"
_WHOLE_NUMBER_PATTERN = r"[+-]?\d[\d,]*+(?:\.0*+)?"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_LIST_ITEM_PATTERN = r'(?s)".*?"(?=,|\z)|[^,]++'


def empty_to_null(cell: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(cell, lit(""))


def strip_currency(cell: Column) -> Column:
    """Remove a single leading dollar sign."""
    return regexp_replace(cell, r"^\$", "")


def _matches_number_pattern(cell: Column, pattern: str) -> Column:
    """Check that the whole cell matches `pattern`, allowing one leading '$' and then spaces around the number."""
    return cell.rlike(rf"^\$? *+{pattern} *+\z")


def _strip_number_formatting(cell: Column) -> Column:
    return replace(btrim(cell, lit("$ ")), lit(","))


def as_double(cell: Column) -> Column:
    """Parse a finite double from text such as '$1,250.00', ' 7 ' or '1e3'."""
    value = when(
        _matches_number_pattern(cell, _NUMBER_PATTERN),
        _strip_number_formatting(cell).cast("double"),
    )
    return when(F.abs(value) < math.inf, value)


def as_percent(cell: Column) -> Column:
    """Parse a number with an optional trailing '%', so '95%' becomes 95."""
    return as_double(regexp_replace(cell, r"%\z", ""))


def as_whole(cell: Column, data_type: str = "bigint") -> Column:
    """Parse an integer from text such as '1,200', '2.0' or '1e3'. Return null on overflow or loss of precision."""
    number_text = _strip_number_formatting(cell)
    candidate = zeroifnull(number_text.try_cast("decimal(38,0)").try_cast(data_type))
    # The cast rounds, so it is lossless only if the input and result have the same significant digits.
    digits = regexp_replace(number_text, r"[eE].*|\.", "")
    is_exact = btrim(digits, lit("+-0")) == btrim(candidate.cast("string"), lit("-0"))
    return when(
        _matches_number_pattern(cell, _WHOLE_NUMBER_PATTERN),
        substring_index(number_text, ".", 1).try_cast(data_type),
    ).when(
        _matches_number_pattern(cell, f"(?:{_SCIENTIFIC_PATTERN}|{_MANTISSA_PATTERN})"),
        when(is_exact, candidate),
    )


def as_boolean(cell: Column) -> Column:
    """Parse 't' or 'true' as true and 'f' or 'false' as false. Only exact matches are accepted."""
    return when(cell.isin("t", "true"), True).when(cell.isin("f", "false"), False)


def as_date(cell: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(cell.rlike(_DATE_PATTERN), cell.try_cast("date"))


def as_list(cell: Column) -> Column:
    """Parse a JSON array or a brace-delimited list such as '{Wifi,"Smoke alarm"}' into an array of strings."""
    items = regexp_extract_all(
        regexp_replace(cell, r"^\{|\}\z", ""), lit(_LIST_ITEM_PATTERN), 0
    )
    unquoted = transform(
        items, lambda item: regexp_replace(item, r'(?s)^"(.*)"\z', "$1")
    )
    return when(cell.startswith("["), from_json(cell, "array<string>")).when(
        cell.startswith("{") & cell.endswith("}"), unquoted
    )


PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": empty_to_null,
    "int": partial(as_whole, data_type="int"),
    "bigint": as_whole,
    "double": as_double,
    "percent": as_percent,
    "boolean": as_boolean,
    "date": as_date,
    "list": as_list,
}


def infer_cell(cell: Column) -> Column:
    """Infer the type of a single cell and return struct(kind, long_value, double_value, text_value).

    `kind` is 'missing', 'int' for plain digits that fit in 64 bits, 'double' for any other number,
    or 'string'. Only the matching value field is set, and strings are preserved verbatim.
    """
    long_value = when(
        _matches_number_pattern(cell, _DIGITS_ONLY_PATTERN),
        _strip_number_formatting(cell).try_cast("bigint"),
    )
    double_value = as_double(cell)

    def build_struct(kind: str, **values: Column) -> Column:
        field_types = {
            "long_value": "bigint",
            "double_value": "double",
            "text_value": "string",
        }
        fields = [
            values.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in field_types.items()
        ]
        return struct(lit(kind).alias("kind"), *fields)

    return (
        when(empty_to_null(cell).isNull(), build_struct("missing"))
        .when(long_value.isNotNull(), build_struct("int", long_value=long_value))
        .when(
            double_value.isNotNull(), build_struct("double", double_value=double_value)
        )
        .otherwise(build_struct("string", text_value=cell))
    )

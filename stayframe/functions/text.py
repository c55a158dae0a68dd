"""Expressions for searching and formatting text, and for parsing paths and URLs."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
)


def build_regex(pattern: str, *, ignore_case: bool = False) -> str:
    """Add Java regex flags so that LF is the only line terminator and `ignore_case` is Unicode-aware."""
    return ("(?diu)" if ignore_case else "(?d)") + pattern


def matches(column: str, pattern: str, *, ignore_case: bool = False) -> Column:
    """Check whether a regex matches anywhere in the text."""
    return col(column).rlike(build_regex(pattern, ignore_case=ignore_case))


def contains_any(column: str, words: Iterable[str]) -> Column:
    """Check whether the text contains any of the words as a substring, ignoring ASCII case."""
    return col(column).rlike("(?i)" + ("|".join(map(re.escape, words)) or "(?!)"))


def format_line(template: str, *values: Column | str) -> Column:
    """Fill a template's %s placeholders. Nulls become empty strings, and each CR or LF becomes a space."""
    columns = [col(value) if isinstance(value, str) else value for value in values]
    string_columns = [coalesce(column.cast("string"), lit("")) for column in columns]
    return translate(format_string(template, *string_columns), "\r\n", "  ")


def file_extension(path: Column) -> Column:
    """Return the file extension (a dot followed by ASCII letters), or '' if there is none."""
    return regexp_extract(path, r"\.[a-zA-Z]+\z", 0)


def parent_folder(path: Column) -> Column:
    """Remove the last '/' and everything after it from a path."""
    return regexp_replace(path, r"/[^/]*\z", "")


def strip_query_and_fragment(url: Column) -> Column:
    """Truncate a URL at the first '?' or '#'."""
    return regexp_extract(url, r"^[^?#]*", 0)


def url_path(url: Column) -> Column:
    """Extract the path component of a URL without decoding it, or null if there is none.

    Unlike `parse_url`, this tolerates the unescaped spaces and '%' characters found in scraped links.
    """
    path = regexp_extract(url, r"^(?:[^:/?#]+:)?//[^/?#]*(/[^?#]*)", 1)
    return nullif(path, lit(""))

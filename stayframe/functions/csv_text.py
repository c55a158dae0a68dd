"""Split CSV text into records and cells, preserving cell contents exactly.

A quote starts a quoted cell only if it is the cell's first character; elsewhere it is a literal. Quoting
ends at the next unescaped (not doubled) quote or at end of input. Outside quotes, CR and LF end a record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from stayframe.functions.arrays import let

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into an array of raw records, skipping blank lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_csv_cells(record: Column) -> Column:
    """Split a record into unquoted cells. Any text after a closing quote is preserved verbatim."""

    def unquote(cell: Column) -> Column:
        def unescape_and_append_suffix(content: Column) -> Column:
            return concat(
                replace(content, lit('""'), lit('"')), substr(cell, length(content) + 3)
            )

        without_quotes = replace(cell, lit('"'))
        has_exactly_two_quotes = octet_length(cell) - octet_length(without_quotes) == 2
        unescaped = let(
            regexp_extract(cell, f'"({_QUOTED_CONTENT_PATTERN})', 1),
            unescape_and_append_suffix,
        )
        return when(
            has_exactly_two_quotes & cell.endswith('"'), without_quotes
        ).otherwise(unescaped)

    raw_cells = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1
    )
    unquoted_cells = transform(
        raw_cells,
        lambda cell: when(cell.startswith('"'), unquote(cell)).otherwise(cell),
    )
    return when(record.contains('"'), unquoted_cells).otherwise(split(record, ","))

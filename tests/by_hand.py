"""Simple, unoptimized Python reference parsers for the file formats, used to verify the Spark jobs."""

import gzip
import json
import math
import re
import zlib
from datetime import date, timedelta
from decimal import Decimal

NUMBER_PATTERN = re.compile(r"[+-]?(\d[\d,]*\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
CELL_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def number(text):
    stripped = (text or "").removeprefix("$").strip(" ")
    value = (
        Decimal(stripped.replace(",", ""))
        if NUMBER_PATTERN.fullmatch(stripped)
        else None
    )
    return value if value is not None and math.isfinite(value) else None


def parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def typed(text, data_type):
    if not text:
        return None
    value = number(text.removesuffix("%") if data_type == "percent" else text)
    if data_type in ("double", "percent"):
        return None if value is None else float(value)
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        return (
            int(value)
            if value is not None and value == int(value) and -limit <= value < limit
            else None
        )
    if data_type == "boolean":
        return {"t": True, "true": True, "f": False, "false": False}.get(text)
    return parse_date(text) if data_type == "date" else text


def parse_csv_table(text):
    """Parse CSV text into a (header, records) tuple."""
    text = text.removeprefix("\ufeff")
    pos = 0
    rows = []
    cells = []
    while pos < len(text) or cells:
        match = CELL_PATTERN.match(text, pos)
        quoted, unquoted, delimiter = match.groups()
        pos = match.end()
        if cells or unquoted != "" or delimiter == ",":
            cells.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != "," and cells:
            rows, cells = [*rows, cells], []
    return (rows[0], rows[1:]) if rows else ([], [])


def parse_csv_records(text):
    header, records = parse_csv_table(text)
    return [dict(zip(header, record)) for record in records]


def parse_json(text, **kwargs):
    try:
        return json.loads(text, **kwargs)
    except ValueError:
        return None


def parse_json_object(text):
    value = parse_json(text, parse_float=RawJsonNumber, parse_int=RawJsonNumber)
    return value if isinstance(value, dict) else None


def parse_json_table(text):
    """Parse a record-oriented or column-oriented JSON table into rows."""
    value = parse_json(text, parse_float=RawJsonNumber, parse_int=RawJsonNumber)
    if isinstance(value, list) and all(isinstance(row, dict) for row in value):
        return value
    if isinstance(value, dict) and all(
        isinstance(column, dict) for column in value.values()
    ):
        labels = {label for column in value.values() for label in column}
        return [
            {name: column[label] for name, column in value.items() if label in column}
            for label in labels
        ]
    return []


def scalar_text(value):
    if isinstance(value, bool):
        return json.dumps(value)
    return str(value) if isinstance(value, str) else None


def parse_epoch_millis_date(value):
    if not isinstance(value, RawJsonNumber):
        return parse_date(value.partition("T")[0]) if isinstance(value, str) else None
    try:
        return date(1970, 1, 1) + timedelta(days=int(value) // 86_400_000)
    except (ValueError, OverflowError):
        return None


def parse_file_records(path, content):
    """Parse one CSV or JSON import file into records that map field names to string values."""
    if path.endswith(".csv"):
        return parse_csv_records(content)
    document = parse_json_object(content) if path.endswith(".json") else None
    return (
        []
        if document is None
        else [{name: scalar_text(value) for name, value in document.items()}]
    )


def parse_archive_records(body):
    """Return the records of a gzipped CSV file, or None if it is corrupt."""
    try:
        return parse_csv_records(gzip.decompress(body).decode()) if body else None
    except (OSError, EOFError, zlib.error):
        return None

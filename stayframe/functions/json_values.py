"""Strict JSON parsing into variants, and typed accessors for variant values."""

from __future__ import annotations

import json
import uuid
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    concat,
    date_from_unix_date,
    flatten,
    floor,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    octet_length,
    raise_error,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    try_variant_get,
    when,
)

from stayframe.functions.arrays import last_per_key

JSON_OBJECT_TYPE = "map<string,variant>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
# Spark's size limit for a variant value.
_MAX_VARIANT_BYTES = 128 << 20
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NON_CANONICAL_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:(?:\.\d++)?[eE][+-]?\d++|\.\d++(?<=0))"
)
_MS_PER_DAY = 86_400_000
_MIN_EPOCH_MS = (date.min - date(1970, 1, 1)).days * _MS_PER_DAY
_MAX_EPOCH_MS = ((date.max - date(1970, 1, 1)).days + 1) * _MS_PER_DAY - 1

# The variant types that may be read as each Spark type.
_COMPATIBLE_TYPE_PATTERNS = {
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "string": "^STRING",
    "array<variant>": "^ARRAY",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value for duplicate keys in nested objects. By default Spark rejects the whole document.

    Spark reads this setting at execution time, so it must remain set on the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type` (a map or array of maps), or return null unless it is exactly one such JSON value.

    Unparseable text over the variant size limit raises an error instead, since it may be valid JSON.
    """
    # Spark ignores anything after the first value. Wrapping the text in an array forces trailing content to be parsed,
    # and the array is accepted only if it ends with a random sentinel key that the input can't predict.
    sentinel_key = uuid.uuid4().hex
    is_array = data_type.startswith("array")
    sentinel_json = json.dumps(
        [{sentinel_key: None}] if is_array else {sentinel_key: None}
    )
    wrapped = from_json(
        concat(lit("["), text, lit(f",{sentinel_json}]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )

    def has_sentinel(values: Column) -> Column:
        last = get(get(values, 1), 0) if is_array else get(values, 1)
        size_error = raise_error(
            f"A JSON text of over {_MAX_VARIANT_BYTES} bytes is invalid or holds too large a value."
        )
        return when(map_contains_key(last, sentinel_key), True).when(
            octet_length(text) > _MAX_VARIANT_BYTES, size_error
        )

    return get(flatten(F.filter(array(wrapped), has_sentinel)), 0)


def keep_number_spelling(text: Column) -> Column:
    """Quote numeric field values that parsing would normalize, so that 97205.0 isn't read back as '97205'."""
    skip_pattern = (
        rf'(?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{_NON_CANONICAL_NUMBER_PATTERN}))*+'
    )
    quoted = regexp_replace(
        text, rf"\G({skip_pattern}:\s*+)({_NON_CANONICAL_NUMBER_PATTERN})", '$1"$2"'
    )
    return when(text.rlike(rf":\s*+{_NON_CANONICAL_NUMBER_PATTERN}"), quoted).otherwise(
        text
    )


def members(json_object: Column) -> Column:
    """Return an object's (key, value) entries, keeping the last value for duplicate keys."""
    keys = map_keys(json_object)
    entries = map_entries(json_object)
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        last_per_key(entries)
    )


def field_count(json_object: Column) -> Column:
    """Count an object's distinct top-level keys, including those with null values."""
    return array_size(array_distinct(map_keys(json_object)))


def get_typed_value(document: Column, path: str, data_type: str) -> Column:
    """Extract the value at a path such as '$.host.id', or null if it is missing or has an incompatible JSON type."""
    value = try_variant_get(document, path, "variant")
    return when(
        schema_of_variant(value).rlike(_COMPATIBLE_TYPE_PATTERNS[data_type]),
        value.try_cast(data_type),
    )


# Variant access is slow, so the next two functions check `text` first and inspect the variant's type only if ambiguous.


def is_nested(value: Column, text: Column) -> Column:
    """Check whether a variant is an array or an object."""
    return (text.startswith("[") | text.startswith("{")) & (
        schema_of_variant(value) != "STRING"
    )


def extract_date_string(value: Column, text: Column) -> Column:
    """Extract the date string from a variant containing epoch milliseconds (UTC), a date or an ISO timestamp."""
    is_integer = text.rlike(r"^-?\d+\z") & (schema_of_variant(value) == "BIGINT")
    millis = text.try_cast("bigint")
    utc_date = when(
        millis.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS),
        date_from_unix_date(floor(millis / _MS_PER_DAY).cast("int")),
    )
    return when(is_integer, utc_date.cast("string")).otherwise(
        substring_index(text, "T", 1)
    )

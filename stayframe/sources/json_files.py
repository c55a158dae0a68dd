"""Parse JSON text, given as `path` and `content` columns, into documents or raw records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_list,
    explode,
    flatten,
    forall,
    get,
    inline,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
    to_variant_object,
    when,
    zip_with,
)

from stayframe.functions.json_values import (
    JSON_OBJECT_TYPE,
    allow_duplicate_json_keys,
    extract_date_string,
    field_count,
    is_nested,
    keep_number_spelling,
    members,
    parse_strict,
)


def parse_json_documents(texts_df: DataFrame) -> DataFrame:
    """Parse each file into a variant `document` and its `n_fields`. Both are null unless the file is a single object."""
    allow_duplicate_json_keys(texts_df.sparkSession)
    parsed_df = texts_df.select(
        "path", parse_strict(col("content"), JSON_OBJECT_TYPE).alias("object")
    )
    document = to_variant_object(map_from_entries(members(col("object"))))
    return parsed_df.select(
        "path", field_count(col("object")).alias("n_fields"), document.alias("document")
    )


def json_object_records(texts_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return one raw record for each file that contains a single valid JSON object."""
    allow_duplicate_json_keys(texts_df.sparkSession)
    objects = array_compact(array(_parse_json(col("content"), JSON_OBJECT_TYPE)))
    return _objects_to_records(
        texts_df.select("path", explode(objects).alias("object")),
        fields,
        read_timestamps=False,
    )


def json_table_records(texts_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return one raw record per row of each JSON table, skipping inputs that are not tables.

    A table is either row-oriented, `[{"id": 1}]`, or column-oriented (keyed by column, then row label),
    `{"id": {"0": 1}}`. For duplicate names or labels, the last value wins. Date fields also accept ISO
    timestamps or epoch milliseconds. Inputs with the same path are splits of one table; each then has
    a `start` offset and a `superseded` list of its columns that a later split redefines.
    """
    allow_duplicate_json_keys(texts_df.sparkSession)
    if "start" not in texts_df.columns:
        texts_df = texts_df.withColumns(
            {"start": lit(0), "superseded": lit(None).cast("array<string>")}
        )
    content = col("content")
    objects_df = texts_df.where(_is_array(content)).select(
        "path", explode(flatten(_parse_row_oriented(content))).alias("object")
    )
    row_oriented_df = _objects_to_records(objects_df, fields, read_timestamps=True)
    return row_oriented_df.unionByName(
        _column_oriented_records(texts_df.where(~_is_array(content)), fields)
    )


def with_column_names(texts_df: DataFrame) -> DataFrame:
    """Replace `content` with `names`: the column names if column-oriented, empty if row-oriented, null if not a table."""
    allow_duplicate_json_keys(texts_df.sparkSession)
    content = col("content")
    names = when(~_is_array(content), map_keys(get(_parse_column_oriented(content), 0)))
    return texts_df.withColumn(
        "names", names.when(size(_parse_row_oriented(content)) > 0, array())
    ).drop("content")


def _is_array(content: Column) -> Column:
    return content.rlike(r"^\s*+\[")


def _parse_row_oriented(content: Column) -> Column:
    """Parse an array of objects and wrap it in a single-element array. Any other input gives an empty array."""
    return F.filter(
        array(_parse_json(content, f"array<{JSON_OBJECT_TYPE}>")),
        _contains_only_objects,
    )


def _parse_column_oriented(content: Column) -> Column:
    """Parse an object of objects and wrap it in a single-element array. Any other input gives an empty array."""
    parsed = _parse_json(content, f"map<string,{JSON_OBJECT_TYPE}>")
    return F.filter(
        array(parsed), lambda table: _contains_only_objects(map_values(table))
    )


def _column_oriented_records(
    texts_df: DataFrame, fields: Mapping[str, str]
) -> DataFrame:
    cells_df = (
        texts_df.withColumn("table", explode(_parse_column_oriented(col("content"))))
        .select(
            "path",
            "start",
            "superseded",
            inline(members(col("table"))).alias("field", "column"),
        )
        .where(~array_contains("superseded", col("field")).eqNullSafe(True))
        .select(
            "path",
            "start",
            "field",
            inline(members(col("column"))).alias("label", "value"),
        )
        .repartition("path", "label")
        .withColumn("text", col("value").try_cast("string"))
        .withColumn(
            "cell",
            _cell_text(
                col("field"), col("value"), col("text"), fields, read_timestamps=True
            ),
        )
    )
    sorted_cells = sort_array(collect_list(struct("field", "start", "cell")))
    grouped_df = cells_df.groupBy("path", "label").agg(sorted_cells.alias("all"))
    last_per_field = F.filter(
        "all", lambda pair, i: ~pair.field.eqNullSafe(get("all", i + 1).field)
    )
    pairs_df = grouped_df.select("path", last_per_field.alias("pairs"))
    return pairs_df.select(
        "path", col("pairs.field").alias("headers"), col("pairs.cell").alias("cells")
    )


def _parse_json(content: Column, data_type: str) -> Column:
    return parse_strict(keep_number_spelling(content), data_type)


def _contains_only_objects(values: Column) -> Column:
    return forall(values, lambda value: value.isNotNull())


def _objects_to_records(
    objects_df: DataFrame, fields: Mapping[str, str], *, read_timestamps: bool
) -> DataFrame:
    pairs_df = objects_df.select("path", members(col("object")).alias("pairs"))
    cells = zip_with(
        "pairs",
        col("pairs.value").try_cast("array<string>"),
        lambda pair, text: _cell_text(
            pair.key, pair.value, text, fields, read_timestamps=read_timestamps
        ),
    )
    return pairs_df.select(
        "path", col("pairs.key").alias("headers"), cells.alias("cells")
    )


def _cell_text(
    field: Column,
    value: Column,
    text: Column,
    fields: Mapping[str, str],
    *,
    read_timestamps: bool,
) -> Column:
    """Return a value as a string. Arrays and objects remain JSON, but become null in fields declared as scalars."""
    scalar_fields = [
        name for name, field_type in fields.items() if field_type != "list"
    ]
    date_fields = [
        name
        for name, field_type in fields.items()
        if field_type == "date" and read_timestamps
    ]
    is_type_mismatch = field.isin(scalar_fields) & is_nested(value, text)
    return when(field.isin(date_fields), extract_date_string(value, text)).when(
        ~is_type_mismatch, text
    )

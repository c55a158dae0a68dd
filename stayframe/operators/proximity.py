"""Count and sum the neighbours within a radius of each point, without enumerating point pairs.

Points are converted to 3D Cartesian positions, so the poles and the antimeridian need no special
handling, and identical positions are aggregated. Each position is then joined only to the cubic grid
cells that its search sphere overlaps. A dense cell is summarized by the totals of up to 64 subcells:
those fully inside the sphere are added directly, those outside are pruned, and only those crossing the
boundary are subdivided further. A point with m neighbours costs about O(sqrt(m)), and the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    radians,
    sequence,
    shiftright,
    sin,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stayframe.operators.documents import union_by_name
from stayframe.operators.joins import (
    salted_join,
    add_salt,
    detect_hot_keys,
    replicate_per_salt,
)
from stayframe.session import shuffle_partitions
from stayframe.workspace import materialize_as_table

EARTH_RADIUS_METRES = 6_371_000

_UNITS_PER_METRE = 10_000_000
_DENSE_CELL_THRESHOLD = 64
_SUBCELL_BITS = 2
_PROBES_PER_SHARE = 1_000
_BITS_PER_ORDER = 16
_AXES = ("x", "y", "z")
_GRID_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]


def sum_within_radius(
    points: DataFrame, group_column: str, value_column: str, radius_metres: float
) -> DataFrame:
    """Add the count (`n_others`) and sum (`sum_others`) of the other points in the same group within `radius_metres`.

    Points must have a `latitude`, a `longitude` and a finite `value_column`. Values are summed in buckets by
    order of magnitude, and a point's own value is subtracted only from its bucket, so that a very large value
    can't erase its neighbours' values through floating-point cancellation.
    """
    chord_radius = (
        2
        * EARTH_RADIUS_METRES
        * math.sin(radius_metres / (2 * EARTH_RADIUS_METRES))
        * _UNITS_PER_METRE
    )
    cell_bits = math.ceil(math.log2(2 * chord_radius + 1))
    position_keys = [group_column, *_AXES]
    count = F.sum("n").alias("n")
    total = F.sum("total").alias("total")
    magnitude = zeroifnull(floor(log2(F.abs(value_column)) / _BITS_PER_ORDER))
    projected = materialize_as_table(
        points.withColumns({**_position(), "order": magnitude})
    )
    position_totals = projected.groupBy(*position_keys, "order").agg(
        F.count("*").alias("n"), F.sum(value_column).alias("total")
    )
    position_totals = materialize_as_table(position_totals)

    probes = position_totals.select(*position_keys).distinct()
    for axis, cell_column in zip(_AXES, _GRID_CELL_COLUMNS):
        cell_bounds = [
            shiftright(col(axis) + sign * math.ceil(chord_radius), cell_bits)
            for sign in (-1, 1)
        ]
        probes = probes.withColumn(cell_column, explode(sequence(*cell_bounds)))

    partial_totals = []
    while True:
        boxes, position_totals = _build_bounding_boxes(
            position_totals, [group_column, "order"], cell_bits
        )
        matches = materialize_as_table(
            _join_probes_to_boxes(probes, boxes, group_column, chord_radius)
        )
        partial_totals.append(matches.where(col("rim").isNull()))
        probes = matches.where(col("rim").isNotNull()).select(
            *position_keys, "order", "rim.*"
        )
        if probes.isEmpty():
            break
        position_totals, cell_bits = materialize_as_table(position_totals), max(
            0, cell_bits - _SUBCELL_BITS
        )

    by_position = (
        union_by_name(partial_totals)
        .groupBy(*position_keys, "order")
        .agg(count, total)
        .groupBy(*position_keys)
    )
    sums = by_position.agg(
        count, sort_array(collect_list(struct("order", "total"))).alias("totals")
    )

    def add_excluding_self(acc: Column, bucket: Column) -> Column:
        return acc + (
            bucket.total
            - when(bucket.order == col("order"), col(value_column)).otherwise(0)
        )

    neighbour_stats = [
        (col("n") - 1).alias("n_others"),
        aggregate("totals", lit(0.0), add_excluding_self).alias("sum_others"),
    ]
    return salted_join(projected, sums, position_keys).select(
        *points.columns, *neighbour_stats
    )


def _position() -> dict[str, Column]:
    """Return integer Cartesian coordinates, so that a cell index is a right-shifted coordinate."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return {
        axis: floor(component * (EARTH_RADIUS_METRES * _UNITS_PER_METRE))
        for axis, component in zip(_AXES, unit_vector)
    }


def _grid_cell_columns(cell_bits: int) -> list[Column]:
    return [
        shiftright(axis, cell_bits).alias(name)
        for axis, name in zip(_AXES, _GRID_CELL_COLUMNS)
    ]


def _build_bounding_boxes(
    position_totals: DataFrame, group_keys: list[str], cell_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return up to 64 bounding boxes per cell with their totals, and the input rows that fall in dense cells."""
    with_cells = position_totals.select("*", *_grid_cell_columns(cell_bits))
    dense_cells = (
        with_cells.groupBy(*group_keys, *_GRID_CELL_COLUMNS)
        .count()
        .where(col("count") > _DENSE_CELL_THRESHOLD)
    )
    flagged = salted_join(
        with_cells, dense_cells, [*group_keys, *_GRID_CELL_COLUMNS], "left"
    )
    is_dense = col("count").isNotNull()
    box_key = when(
        is_dense, struct(*_grid_cell_columns(max(0, cell_bits - _SUBCELL_BITS)))
    ).otherwise(struct(*_grid_cell_columns(0)))
    boxes = flagged.groupBy(*group_keys, *_GRID_CELL_COLUMNS, box_key.alias("box")).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    return boxes, flagged.where(is_dense).select(*position_totals.columns)


def _join_probes_to_boxes(
    probes: DataFrame, boxes: DataFrame, group_column: str, chord_radius: float
) -> DataFrame:
    """Aggregate the boxes that intersect each probe's search sphere, per magnitude bucket.

    Returns one row totalling the fully contained boxes, and one row per box crossing the boundary (`rim`).
    """

    def is_within_radius(axis_distance: Callable[[Column, Column], Column]) -> Column:
        deltas = [
            axis_distance(
                col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}")
            )
            for axis in _AXES
        ]
        return sum(delta.cast("double") * delta for delta in deltas) <= chord_radius**2

    intersects = is_within_radius(
        lambda below_min, above_max: greatest(below_min, above_max, lit(0))
    )
    is_contained = is_within_radius(least)
    # Probes are small but expensive to process, so use a low hot-key threshold and prevent partition coalescing.
    cell_keys = probes.drop(*_AXES).columns
    join_keys = [*cell_keys, "share"]
    hot_keys = detect_hot_keys(probes, cell_keys, _PROBES_PER_SHARE)
    salted_probes = add_salt(probes, cell_keys, hot_keys, "share").repartition(
        shuffle_partitions(probes.sparkSession), *join_keys
    )
    matches = salted_probes.join(
        replicate_per_salt(boxes, cell_keys, hot_keys, "share").hint("merge"), join_keys
    ).where(intersects)
    return matches.groupBy(
        group_column, *_AXES, "order", when(~is_contained, col("box")).alias("rim")
    ).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

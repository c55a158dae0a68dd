"""Point-in-polygon join against GeoJSON shapes, using planar coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    col,
    concat,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    try_divide,
    when,
)

from stayframe.functions.json_values import parse_strict
from stayframe.functions.numbers import is_finite
from stayframe.operators import joins
from stayframe.workspace import materialize

_GRID_CELL_COLUMNS = ["level", "column", "row"]
_CELLS_PER_POLYGON = 9


def join_points_to_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the distinct pairs of a point (`longitude`, `latitude`) and a shape (`geojson`) that contains it.

    The result has the remaining columns of both inputs. Each polygon is indexed at the grid level whose
    cell size is close to its extent, so it covers at most nine cells. Each point probes one cell per level.
    """
    polygons = materialize(_explode_polygons(shapes))
    # Safe to collect: there is at most one row per power of two that a double can represent.
    vertex_counts = dict(
        polygons.groupBy("level").agg(F.sum(size(flatten("rings")))).collect()
    )
    polygon_cells = polygons.withColumn(
        "column", explode(sequence(_grid_index("west"), _grid_index("east")))
    ).withColumn("row", explode(sequence(_grid_index("south"), _grid_index("north"))))
    probes = (
        points.where(is_finite("longitude") & is_finite("latitude"))
        .withColumn("level", explode(lit(sorted(vertex_counts)).cast("array<bigint>")))
        .withColumns(
            {"column": _grid_index("longitude"), "row": _grid_index("latitude")}
        )
    )
    if sum(vertex_counts.values()) * _CELLS_PER_POLYGON <= joins.BROADCAST_ROWS:
        candidates = probes.join(broadcast(polygon_cells), _GRID_CELL_COLUMNS)
    else:
        candidates = joins.salted_join(
            probes,
            polygon_cells,
            _GRID_CELL_COLUMNS,
            hot_right=joins.detect_hot_keys(polygon_cells, _GRID_CELL_COLUMNS),
        )

    x, y = col("longitude"), col("latitude")
    in_bbox = x.between(col("west"), col("east")) & y.between(
        col("south"), col("north")
    )
    excluding_rings = F.filter(
        "rings", lambda ring, index: _ring_contains(ring, x, y) != (index == 0)
    )
    matches = candidates.where(in_bbox & (size(excluding_rings) == 0))
    return matches.select(
        *points.drop("longitude", "latitude").columns, *shapes.drop("geojson").columns
    ).distinct()


def _explode_polygons(shapes: DataFrame) -> DataFrame:
    """Explode each valid shape into one row per polygon, with its rings, bounding box and grid level."""
    geometry = parse_strict(col("geojson"), "map<string,string>")
    geometry_type = col("geometry")["type"]
    coordinates = col("geometry")["coordinates"]
    multipolygon_json = when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", concat(lit("["), coordinates, lit("]"))
    )
    parsed = shapes.withColumn("geometry", geometry).withColumn(
        "polygons", from_json(multipolygon_json, "array<array<array<array<double>>>>")
    )
    is_valid = forall(
        flatten(flatten("polygons")),
        lambda vertex: is_finite(get(vertex, 0)) & is_finite(get(vertex, 1)),
    )
    xs = transform(get("rings", 0), lambda vertex: vertex[0])
    ys = transform(get("rings", 0), lambda vertex: vertex[1])
    bbox = {
        "west": array_min(xs),
        "east": array_max(xs),
        "south": array_min(ys),
        "north": array_max(ys),
    }
    extent = greatest(col("east") - col("west"), col("north") - col("south"))
    return (
        parsed.select(
            *shapes.drop("geojson").columns,
            explode(when(is_valid, col("polygons"))).alias("rings"),
        )
        .withColumns(bbox)
        .where(extent > 0)
        .withColumn("level", floor(log2(extent)))
    )


def _grid_index(coordinate: str) -> Column:
    return floor(col(coordinate) / F.pow(2.0, "level"))


def _ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Test containment by ray casting: an eastward ray from an interior point crosses the ring an odd number of times."""

    def ray_crosses_edge(start: Column, index: Column) -> Column:
        end = ring[(index + 1) % size(ring)]
        intersection_x = start[0] + (y - start[1]) * try_divide(
            end[0] - start[0], end[1] - start[1]
        )
        return ((start[1] > y) != (end[1] > y)) & (x < intersection_x)

    return size(F.filter(ring, ray_crosses_edge)) % 2 == 1

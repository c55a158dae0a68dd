"""Tests that spatial joins match a brute-force comparison of all pairs."""

import cmath
import math

import numpy as np
import pandas as pd

from stayframe.operators.proximity import EARTH_RADIUS_METRES, sum_within_radius
from stayframe.plans import places
from tests.by_hand import parse_json
from tests.helpers import assert_rows_equal, current_listings, read_rows


def parse_polygons(geojson):
    """Parse GeoJSON into polygons, each a list of rings of complex vertices. Return an empty list for invalid input."""
    try:
        geometry = parse_json(geojson)
        polygons = {
            "Polygon": [geometry["coordinates"]],
            "MultiPolygon": geometry["coordinates"],
        }[geometry["type"]]
        return [
            [[complex(vertex[0], vertex[1]) for vertex in ring] for ring in rings]
            for rings in polygons
            if rings
        ]
    except (KeyError, TypeError):
        return []


def ring_contains_point(ring, point):
    if not ring or not min(vertex.real for vertex in ring) < point.real < max(
        vertex.real for vertex in ring
    ):
        return False
    return (
        abs(
            sum(
                cmath.phase((b - point) / (a - point))
                for a, b in zip(ring, ring[1:] + ring[:1])
            )
        )
        > math.pi
    )


def test_listings_in_shapes(spark, data_dir):
    shapes = [
        (row, parse_polygons(row["geojson"]))
        for row in read_rows(data_dir, "neighbourhood_shapes")
    ]
    expected = []
    for listing_id, listing in current_listings(data_dir).items():
        point = complex(
            *(
                math.nan if listing[axis] is None else listing[axis]
                for axis in ("longitude", "latitude")
            )
        )
        matches = [
            (listing_id, shape["shape_id"], shape["neighbourhood"])
            for shape, polygons in shapes
            if any(
                ring_contains_point(exterior, point)
                and not any(ring_contains_point(hole, point) for hole in holes)
                for exterior, *holes in polygons
            )
        ]
        expected += matches or [(listing_id, None, None)]
    assert_rows_equal(places.listings_in_shapes(spark, data_dir), expected)


def test_sum_within_radius_is_exact_for_dense_cluster(spark):
    rng, n = np.random.default_rng(3), 3_000
    jitter = rng.choice([0.0, 1e-7, 0.002], n)
    points_pdf = pd.DataFrame(
        {
            "id": range(n),
            "kind": "room",
            "latitude": 45.5 + jitter * rng.random(n),
            "longitude": -122.6 + jitter * rng.random(n),
            "price": rng.integers(1, 500, n) * rng.choice([1.0, 1e5], n),
        }
    )
    lat, lon = np.radians(points_pdf[["latitude", "longitude"]].to_numpy().T)
    dlat = lat - lat[:, None]
    dlon = lon - lon[:, None]
    haversine = (
        np.sin(dlat / 2) ** 2
        + np.cos(lat) * np.cos(lat[:, None]) * np.sin(dlon / 2) ** 2
    )
    in_radius = 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine)) <= 100
    np.fill_diagonal(in_radius, False)
    totals_df = sum_within_radius(
        spark.createDataFrame(points_pdf), "kind", "price", 100
    ).select("id", "n_others", "sum_others")
    assert_rows_equal(
        totals_df,
        zip(
            range(n),
            in_radius.sum(axis=1).tolist(),
            (in_radius @ points_pdf["price"]).tolist(),
        ),
    )


def test_sum_within_radius_avoids_catastrophic_cancellation(spark):
    rows = [
        (1, 10.0, 1e15),
        (2, 10.0, 99.99),
        (3, 20.0, 1e20),
        (4, 20.0001, 100.0),
        (5, 30.0, 1e300),
    ]
    columns = ["id", "latitude", "price", "longitude", "kind"]
    points_df = spark.createDataFrame([(*row, 5.0, "room") for row in rows], columns)
    totals = dict(
        sum_within_radius(points_df, "kind", "price", 100)
        .select("id", "sum_others")
        .collect()
    )
    assert totals == {1: 99.99, 2: 1e15, 3: 100.0, 4: 1e20, 5: 0.0}

"""Tests that a stay is ranked under every budget it qualifies for."""

import pytest
from pyspark.sql.functions import lit

from stayframe.plans.questions import rank_stays_by_price
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize(
    ("budgets", "expected"),
    [
        ({20: 1, 100: 7}, [(20, 1, 1), (100, 1, 3)]),
        ({20: 1, 100: 1}, [(20, 1, 1), (100, 1, 1), (100, 2, 2)]),
    ],
)
def test_budgets_may_share_a_minimum_stay(spark, budgets, expected):
    rows = [
        (1, 15.0, 1.0),
        (2, 60.0, 1.0),
        (3, 10.0, 7.0),
        (4, None, 1.0),
        (5, 10.0, None),
    ]
    listings_df = spark.createDataFrame(
        rows, "id bigint, price double, minimum_nights_avg_ntm double"
    )
    placeholder_cols = dict.fromkeys(
        ["row_id", "neighbourhood_cleansed", "accommodates", "smart_location"], lit(0)
    )
    assert_rows_equal(
        rank_stays_by_price(listings_df.withColumns(placeholder_cols), budgets).select(
            "price_limit", "position", "id"
        ),
        expected,
    )

"""Tests for regex search over listings and the inverted index of amenities."""

import pytest

from stayframe.plans.search import PatternRule, match_patterns, search_amenities
from stayframe.storage.element_index import InvertedIndex
from stayframe.storage.tables import StoredTable
from tests.helpers import assert_rows_equal


def test_patterns_fold_unicode_case_and_end_anchor_allows_only_trailing_lf(spark):
    texts = ["Café, CAFÉ", "today\n", "today\r", "x\ntoday", None]
    df = spark.createDataFrame(list(enumerate(texts)), "row_id int, note string")
    rules = [
        PatternRule("any", "note", "CAFÉ", True),
        PatternRule("exact", "note", "CAFÉ"),
        PatternRule("all", "note", "^today$"),
    ]
    expected = [("any", 0, "Café", 2), ("exact", 0, "CAFÉ", 1), ("all", 1, "today", 1)]
    assert_rows_equal(match_patterns(df, rules, keep=["row_id"]), expected)


def test_index_refreshes_incrementally_and_can_be_dropped(spark, tmp_path):
    def make_listings(*rows):
        schema = (
            "row_id bigint, amenities array<string>, id bigint, smart_location string"
        )
        return spark.createDataFrame(
            [(*row, None, "Salem, OR") for row in rows], schema
        )

    def run_search():
        return search_amenities(index, {"work": ["Wifi", "Desk"]}).select(
            "row_id", "n_matched", "has_all"
        )

    index = InvertedIndex(StoredTable(spark, str(tmp_path / "listings")), "amenities")
    index.table.append(
        make_listings(
            (1, ["Wifi", None, "Wifi"]), (2, ["wifi", "Desk "]), (3, None), (4, [])
        )
    )
    index.refresh()
    initial_files = set(tmp_path.rglob("*.parquet"))
    index.table.append(make_listings((5, ["Desk", "Pool", "Wifi"])))
    with pytest.raises(FileNotFoundError, match="refresh"):
        run_search()
    index.refresh()
    assert_rows_equal(run_search(), [(1, 1, False), (5, 2, True)])
    assert (
        initial_files < set(tmp_path.rglob("*.parquet"))
        and len(list(tmp_path.glob("*.index/0*"))) == 2
    )

    index.table.replace(index.table.read().where("row_id > 1"))
    index.refresh()
    assert_rows_equal(run_search(), [(5, 2, True)])
    assert index.drop() and not index.drop() and index.table.read().count() == 4

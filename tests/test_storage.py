"""Tests for stored tables, catalog tables, layouts and exports."""

import json
import math
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, desc, lit

from stayframe.ingest.folders import import_folder
from stayframe.ingest.json_tables import load_json_tables
from stayframe.plans import maintenance, timings
from stayframe.plans.exports import write_stay_reports
from stayframe.plans.history import CurrentListings
from stayframe.plans.views import read_listings, read_reviews
from stayframe.sources.tables import has_table, read_table, stored_table
from stayframe.storage import exports
from stayframe.storage.layouts import JOIN, RANKING, LayoutManager
from stayframe.storage.tables import KeyedTable, MergedTable, StoredTable
from stayframe.storage.warehouse import Warehouse
from tests import by_hand
from tests.helpers import assert_rows_equal, current_listings, physical_plan, read_rows


def local(location):
    return Path(location.removeprefix("file:"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "Ada's warehouse")
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(3))
    failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df)
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_append_rejects_column_type_change(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="id:string"):
        table.append(spark.range(1).select(col("id").cast("string")))
    assert_rows_equal(table.read(), [(0,)])


def test_labelled_append_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for label in ("monday", "tuesday", "monday"):
        table.append(spark.range(1), label)
    assert table.read().count() == 2
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")


def test_writer_deletes_only_its_own_superseded_parts(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    table = StoredTable(spark, str(tmp_path))
    for _ in range(4):
        table.replace(table.read().select((col("id") + 1).alias("id")))
    assert_rows_equal(table.read(), [(4,)])
    assert [local(part.path).exists() for part in table.folder.published()] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert len(table.folder.superseded()) == 2
    assert (tmp_path / "notes.txt").exists()


def test_dropped_table_is_absent_and_can_be_recreated(spark, tmp_path):
    stored_table(spark, str(tmp_path), "stays").append(spark.range(1), "monday")
    table = stored_table(spark, str(tmp_path), "stays")
    table.append(spark.range(2))
    earlier_part, own_part = table.folder.published()
    assert [table.drop(), table.drop(), has_table(spark, str(tmp_path), "stays")] == [
        True,
        False,
        False,
    ]
    assert (
        table.folder.superseded() == [earlier_part.path]
        and not local(own_part.path).exists()
    )
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "stays")

    table.append(spark.range(1).select(lit("new").alias("id")), "monday")
    assert_rows_equal(read_table(spark, str(tmp_path), "stays"), [("new",)])


def test_plain_parquet_is_read_only(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "stays.parquet"))
    with pytest.raises(FileExistsError):
        stored_table(spark, str(tmp_path), "stays")
    assert read_table(spark, str(tmp_path), "stays").count() == 3


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), lambda df: df.distinct(), compact_every=2)
    for size in (50_000, 1, 2):
        table.merge(spark.range(size))
    assert (len(table.stored.folder.current()), table.read().count()) == (3, 50_000)


def test_compaction_preserves_rows_and_labels(spark, tmp_path):
    table = MergedTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        compact_every=2,
    )
    for label in "abcda":
        table.merge(spark.range(2).withColumn("n", lit(1)), label)
    assert_rows_equal(table.read(), [(0, 4), (1, 4)])
    assert len(table.stored.folder.current()) == 2


def test_listing_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    listings_df = read_listings(spark, awkward_dir)
    current = CurrentListings(spark, str(tmp_path))
    for batch_filter in (
        "row_id >= 3000",
        "row_id < 1000",
        "row_id BETWEEN 500 AND 3500",
        "row_id < 1000",
    ):
        current.merge(listings_df.where(batch_filter))
    assert_rows_equal(current.table.read(), current_listings(awkward_dir).values())
    assert_rows_equal(
        current.without_id.read(), listings_df.where("id IS NULL").collect()
    )


def test_verification_update_is_idempotent_and_changes_one_column(
    spark, awkward_dir, tmp_path
):
    listings_df = read_listings(spark, awkward_dir)
    table = StoredTable(spark, str(tmp_path))
    table.append(listings_df)
    maintenance.require_verification(table)
    first_run_rows = table.read().collect()
    maintenance.require_verification(table)
    assert_rows_equal(table.read(), first_run_rows)
    assert_rows_equal(
        table.read().drop(maintenance.VERIFICATION_COLUMN),
        listings_df.drop(maintenance.VERIFICATION_COLUMN).collect(),
    )


def test_invalid_table_name_is_treated_as_missing_and_none_raises(spark, warehouse):
    df = spark.range(1)
    operations = [warehouse.exists, warehouse.open, warehouse.count, warehouse.drop]
    operations += [
        lambda name: warehouse.create(name, df.schema),
        lambda name: warehouse.append(name, df),
    ]
    for operation in operations:
        assert not operation("") and not operation("a; b")
        with pytest.raises(ValueError):
            operation(None)


def test_warehouse_drop_deletes_only_files_from_current_run(spark, warehouse):
    earlier_run = Warehouse(spark, warehouse.namespace, warehouse.location)
    earlier_run.append("theirs", spark.range(3))
    warehouse.append("ours", spark.range(3))
    spark.range(3).write.saveAsTable(warehouse.full_name("managed"))

    assert warehouse.drop("theirs") and warehouse.drop("ours")
    with pytest.raises(ValueError):
        warehouse.drop("managed")
    assert warehouse.names() == ["managed"]
    assert sorted(
        path.name.split("-")[0] for path in local(warehouse.location).iterdir()
    ) == ["managed", "theirs"]


def test_lifecycle_smoke_test_rejects_existing_table(spark, warehouse):
    warehouse.append("precious", spark.range(3))
    with pytest.raises(ValueError):
        maintenance.smoke_test_table_lifecycle(warehouse, "precious", spark.range(1))
    assert warehouse.count("precious") == 3


@pytest.mark.usefixtures("as_if_large")
def test_layouts_are_full_copies_created_once_and_dropped_without_base_table(
    spark, awkward_dir, warehouse
):
    listings_df = read_listings(spark, awkward_dir)
    warehouse.append("listings", listings_df)
    layouts = LayoutManager(warehouse, "listings")
    assert not layouts.has(JOIN, "id")
    assert [layouts.create_for_join("id") for _ in range(2)] == [True, False]
    assert [layouts.create_for_ranking("number_of_reviews") for _ in range(2)] == [
        True,
        False,
    ]
    assert layouts.existing() == [(JOIN, "id"), (RANKING, "number_of_reviews")]

    bucketed_df, overflow_df = layouts.read_for_join("id")
    assert_rows_equal(overflow_df.select("id").distinct(), [(7,)])
    assert_rows_equal(bucketed_df.unionByName(overflow_df), listings_df.collect())
    ranked_df = layouts.read_for_ranking("number_of_reviews")
    file_order_df = ranked_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).select("row_id")
    assert (
        file_order_df.collect()
        == listings_df.orderBy(desc("number_of_reviews"), "row_id")
        .select("row_id")
        .collect()
    )

    assert [layouts.drop_all(), layouts.drop_all()] == [True, False]
    assert (
        warehouse.names() == ["listings"]
        and warehouse.count("listings") == listings_df.count()
    )


def test_bucketed_layout_join_avoids_shuffle(spark, sample_dir):
    assert "Exchange hashpartitioning" not in physical_plan(
        maintenance.layout_for_join(spark, sample_dir)
    )


def test_csv_export_preserves_values_and_replaces_previous_export(
    spark, awkward_dir, tmp_path
):
    reviews_df = read_reviews(spark, awkward_dir).select(
        "row_id", "date", "reviewer_name", "comments"
    )
    for _ in range(2):
        exports.export_csv(reviews_df.repartition(3), str(tmp_path))
    files = local(exports.latest_export_path(spark, str(tmp_path))).glob("*.csv")
    exported_rows = [
        record
        for file in files
        for record in by_hand.parse_csv_records(file.read_bytes().decode())
    ]
    assert_rows_equal(
        exported_rows,
        [
            ["" if value is None else str(value) for value in row]
            for row in reviews_df.collect()
        ],
    )

    table = StoredTable(spark, str(tmp_path / "table"))
    import_folder(str(tmp_path), table, {"id": "bigint"}, recursive=True)
    assert table.read().count() == len(exported_rows)


def test_numbered_json_export_is_valid_and_round_trips(spark, awkward_dir, tmp_path):
    listings_df = read_listings(spark, awkward_dir)
    location = str(tmp_path / "export")
    exports.export_numbered_json(
        listings_df, location, "listings", ["row_id"], rows_per_file=100
    )
    exports.export_numbered_json(
        listings_df, location, "listings", ["row_id"], rows_per_file=250
    )
    files = sorted(local(exports.latest_export_path(spark, location)).iterdir())
    assert [file.name for file in files] == [
        "1listings.json",
        "2listings.json",
        "3listings.json",
    ]

    def to_json_value(value):
        if isinstance(value, float) and not math.isfinite(value):
            return None
        return json.loads(json.dumps(value, default=str))

    expected = sorted(read_rows(awkward_dir, "listings"), key=lambda row: row["row_id"])
    exported_rows = [row for file in files for row in json.loads(file.read_bytes())]
    assert exported_rows == [
        {name: to_json_value(value) for name, value in row.items()} for row in expected
    ]

    table = StoredTable(spark, str(tmp_path / "table"))
    columns = ["id", "last_scraped", "city", "bedrooms", "amenities"]
    load_json_tables(location, table, "listings")
    assert_rows_equal(
        table.read().select(columns), listings_df.select(columns).collect()
    )


def test_reports_are_sorted_by_price_and_overwritten_independently(
    spark, awkward_dir, tmp_path
):
    listings_df = read_listings(spark, awkward_dir).withColumn(
        "smart_location", col("price").cast("string")
    )
    reports = exports.ReportStore(spark, str(tmp_path))
    names = write_stay_reports(
        {"eu/west": listings_df, "AWS": listings_df}, reports, {700: 31}
    )
    folder = local(
        exports.latest_export_path(spark, f"{tmp_path}/target=AWS/query=stays_700")
    )
    lines = [
        line
        for file in sorted(folder.glob("part-*"))
        for line in file.read_text().splitlines()
    ]
    prices = [float(line.split(" - ")[1].split(",")[0]) for line in lines]
    assert prices == sorted(prices) and len(set(prices)) > 3

    write_stay_reports({"eu/west": listings_df.limit(0)}, reports, {700: 31})
    assert_rows_equal(
        reports.read(names), [("AWS", "stays_700", line) for line in lines]
    )


def test_read_result_file_handles_bom(spark, tmp_path):
    file = tmp_path / "result.csv"
    lines = [
        "\ufeffquery,benchmark_milliseconds,cloud_platform",
        "Query 1,1000,GCP",
        "Query 1,2000,GCP",
        "Query 2,5,local",
    ]
    file.write_bytes("\r\n".join(lines).encode())
    comparison_df = timings.compare_platforms(
        timings.read_result_file(spark, str(file))
    )
    assert_rows_equal(
        comparison_df, [("Query 1", 1.5, None, None), ("Query 2", None, None, None)]
    )


def test_repeated_merges_keep_file_and_marker_counts_bounded(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), lambda df: df.distinct(), compact_every=2)
    for batch_id in range(12):
        table.merge(spark.range(batch_id, batch_id + 1), f"batch{batch_id}")
    assert table.read().count() == 12
    assert (
        len(list(tmp_path.glob("_published/0*"))) == len(list(tmp_path.glob("0*"))) <= 6
    )


def test_key_lookup_prunes_other_buckets(spark, as_if_large, tmp_path):
    table = KeyedTable(spark, str(tmp_path), lambda df: df, "id")
    table.merge(spark.range(400_000))
    matched_df = table.rows_of(spark.range(7, 8))
    assert matched_df.collect() == [(7,)] and table.read().columns == ["id"]

    # Run the scan in isolation so its metrics show how many rows the Parquet reader decoded.
    scan_df = table.stored.read().where(
        f"_bucket IN ({table.stored.read().where('id = 7').first()._bucket})"
    )
    scan_df.collect()
    n_decoded = (
        scan_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
    assert (
        "PushedFilters: [IsNotNull(_bucket), EqualTo(_bucket"
        in physical_plan(matched_df)
        and n_decoded <= 400_000 / 6
    )

"""End-to-end CLI tests, from raw files to stored results. The input files are synthetic."""

import pytest

from stayframe.cli import main
from stayframe.plans.views import read_listings, read_reviews
from stayframe.schemas import LISTING_FIELDS
from stayframe.storage.tables import StoredTable
from tests.helpers import assert_rows_equal

LISTINGS_CSV = (
    "id,city,zipcode,property_type,bedrooms,bathrooms,host_name,price,minimum_nights_avg_ntm,amenities,permit\n"
    '1,Portland,97205,House,4,3,Ada,$80,2,"{Wifi,""Pots, pans""}",P-7\n'
)
REVIEWS_JSON = '[{"id": 5, "listing_id": 1, "reviewer_id": 2, "comments": "Roomy"}]'


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(LISTINGS_CSV)
    (input_dir / "1reviews.json").write_text(REVIEWS_JSON)
    return input_dir


@pytest.fixture
def data(run, files, tmp_path):
    """Load one listing and its review into a data directory and return the CLI arguments that point to it."""
    args = ["--data", str(tmp_path / "data")]
    assert "1 rows" in run("import-folder", "listings", files, *args)
    assert "1 new" in run("load-json", "reviews", files, *args)
    return args


def test_ingests_and_queries_end_to_end(spark, run, files, data, tmp_path):
    assert "latest_review_per_listing" in run("list")
    assert "invalid" in run("check-folder", files)
    assert "0 new" in run("load-json", "reviews", files, *data)
    assert "Roomy" in run("query", "latest_review_per_listing", *data)
    assert "Roomy" not in run("latest-reviews", "--bedrooms-above", 4, *data)
    assert " 0|" in run("count", "--city", "Salem", *data)
    assert " 1|" in run("count", "--city", "Salem", "--zip-range", 97201, 97210, *data)
    assert "80.0" in run("stays", 90, 2, *data)
    assert "100.0" in run("search", "roomy", *data)
    assert "|Port" in run("match", "city", "^port", "--ignore-case", *data).replace(
        " ", ""
    )
    assert "false" in run("amenities", "Wifi", "Pool", *data)
    run("require-verification", *data)
    assert "100.0" in run("query", "conditional_percentage", *data)

    run("learn", "prices", tmp_path / "model", "--output", tmp_path / "prices", *data)
    assert_rows_equal(
        StoredTable(spark, str(tmp_path / "prices")).read(), [(1, False, 80.0)]
    )
    read_reviews(spark, data[1]).write.parquet(str(tmp_path / "inbox"))
    assert "Ada" in run(
        "stream",
        "latest-reviews",
        tmp_path / "inbox",
        "--home",
        tmp_path / "job",
        *data,
    )


def test_reruns_benchmark_suite_without_reloading_targets(run, data, tmp_path):
    target = f"GCP={tmp_path}/gcp"
    output_dir = tmp_path / "out"
    assert "Query 7 Index" in run("suite", target, "--output", output_dir, *data)
    assert "Query 7" in run("suite", target, "--output", output_dir, "--no-layouts")
    assert "gcp_seconds" in run("compare", output_dir)
    assert "times_fastest" in run("query", "platform_ranking", "--data", output_dir)

    (tmp_path / "result.csv").write_text(
        "query,benchmark_milliseconds,cloud_platform\nQuery 1,2500,AWS\n"
    )
    assert "2.5" in run("compare", tmp_path / "result.csv")


def test_exports_upserts_reconciles_and_drops_tables(spark, run, data, tmp_path):
    listings = read_listings(spark, data[1]).select(*LISTING_FIELDS).collect()
    for file_format, load_command in {
        "csv": "import-folder",
        "json": "load-json",
    }.items():
        export_path = run(
            "export", "listings", file_format, tmp_path / "export", *data
        ).strip()
        run(load_command, "listings", export_path, "--data", tmp_path / file_format)
        assert_rows_equal(
            read_listings(spark, str(tmp_path / file_format)).select(*LISTING_FIELDS),
            listings,
        )

    assert [run("upsert", tmp_path / "current", *data) for _ in range(2)] == [
        "1 current listings\n"
    ] * 2
    run("sample", tmp_path / "none", "--fraction", 0, *data)
    assert "only_a" in run("reconcile", tmp_path / "none", *data)
    assert "insert" in run("sync", tmp_path / "none", *data)
    assert [run("drop", "listings", *data) for _ in range(2)] == [
        "listings: dropped\n",
        "listings: absent\n",
    ]
    assert spark.read.parquet(run("superseded", "listings", *data).strip()).count() == 1


def test_staged_records_are_profiled_and_validated_once(spark, run, files, tmp_path):
    (files / "b.csv").write_text("price,id\nN/A,2\n")
    assert "bigint" in run("stage", files, "--data", tmp_path)
    assert "price" in run("validate", "--data", tmp_path)
    assert_rows_equal(
        read_listings(spark, str(tmp_path)).select("id", "source_file"), [(1, "a.csv")]
    )

    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "c.csv").write_text("id\n3\n")
    run("stage", tmp_path / "later", "--data", tmp_path)
    assert "|  price|    1|" in run("validate", "--data", tmp_path)
    assert_rows_equal(read_listings(spark, str(tmp_path)).select("id"), [(1,), (3,)])


def test_invalid_input_exits_with_error_message(run, files, awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="no folder"):
        run("import-folder", "listings", tmp_path / "absent", "--data", tmp_path)
    with pytest.raises(SystemExit, match="plain Parquet"):
        run("import-folder", "listings", files, "--data", awkward_dir)
    with pytest.raises(SystemExit, match="no table"):
        run("query", "count_by_city", "--data", tmp_path)
    with pytest.raises(SystemExit, match="neither"):
        run(
            "suite",
            f"GCP={tmp_path}/gcp",
            "--output",
            tmp_path / "out",
            "--data",
            tmp_path,
        )

"""Tests for ingesting folders, JSON tables, archives and raw records. The malformed files are synthetic."""

import base64
import csv
import gzip
import io
import json
import re
from datetime import date
from random import Random
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayframe.ingest import archives, folders, json_tables, raw_records
from stayframe.plans import recipes
from stayframe.schemas import LISTING_FIELDS
from stayframe.sources import csv_files
from stayframe.sources.csv_files import read_csv_files
from stayframe.sources.downloads import download
from stayframe.sources.folders import list_files
from stayframe.sources.json_files import parse_json_documents, json_table_records
from stayframe.sources.json_pieces import read_table_splits
from stayframe.sources.tables import read_table
from stayframe.storage.tables import EmptyLoadError, StoredTable
from tests import by_hand
from tests.helpers import assert_rows_equal, read_rows


def write_files(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


@pytest.fixture
def listings_folder(tmp_path):
    files = {
        "a.csv": '\ufeffid,price,name\r\n100000000300001043,"$1,250.00","say ""hi"",\r\ntwice"\r\n\r\n2,N/A\r\n',
        "_b c.csv": "permit no.,host_response_rate,id\nP-7,95%,3.0,surplus\n",
        "d.json": '{"id": 4, "zipcode": 97205.0, "amenities": ["Wifi"], "host": {"id": 9}, "name": {"x": 1}}',
        "header.csv": "id\n",
        "empty.csv": "",
        "cut.json": '{"id": 5',
        "UPPER.CSV": "id\n6\n",
        "older/e.csv": "id\n7\n",
    }
    return write_files(tmp_path / "my listings", files)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a é,"\r\n\\\ufeff', max_size=6), min_size=1, max_size=4),
        min_size=1,
        max_size=30,
    ),
    block_bytes=st.integers(1, 40),
)
def test_csv_records_round_trip_for_any_block_size(
    spark, tmp_path_factory, records, block_bytes
):
    header = ["id", 'two\n"lines"']
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *records])
    files = list_files(
        spark, write_files(tmp_path_factory.mktemp("csv"), {"a.csv": buffer.getvalue()})
    )
    actual = read_csv_files(files, numbered=True, block_bytes=block_bytes)
    assert_rows_equal(
        actual,
        [
            ("a.csv", record_no, header, cells)
            for record_no, cells in enumerate(records, 1)
        ],
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 1000])
def test_unescaped_quotes_parse_consistently_for_any_block_size(
    spark, tmp_path, block_bytes
):
    rng = Random(block_bytes)
    texts = [
        "".join(rng.choices('aé ,,""\r\n\n', k=rng.randrange(70))) for _ in range(80)
    ]
    files = {
        f"{i}.csv": text
        for i, text in enumerate([*texts, 'id,tv\n1,a 5" screen\n2,"x\ny"\n3,z\n'])
    }
    actual = read_csv_files(
        list_files(spark, write_files(tmp_path, files)),
        numbered=True,
        block_bytes=block_bytes,
    )
    parsed = {
        path: list(filter(None, csv.reader(io.StringIO(text, newline=""))))
        for path, text in files.items()
    }
    expected = [
        (path, i, rows[0], cells)
        for path, rows in parsed.items()
        for i, cells in enumerate(rows[1:], 1)
    ]
    assert_rows_equal(actual, expected)


def test_block_reader_stops_at_last_record_despite_unescaped_quote():
    stream = io.BytesIO(b'id,tv\n1,a 5" screen\n' + b"2,none\n" * 1000)
    chunks = csv_files._iter_block_chunks(
        stream, SimpleNamespace(start=0, end=21, in_quotes=False)
    )
    assert (list(chunks), stream.tell()) == (
        [("id,tv", '\n1,a 5" screen\n2,none\n')],
        27,
    )


def test_detects_file_encoding_from_bom(table, tmp_path):
    text = '\ufeffid,name\r\n1,"Zoë 🙂\r\n"\r\n2,東京'
    document = '\ufeff{"id": 3, "name": "é", "mood": "calm"}'
    files = {"a.csv": text.encode("utf-16le"), "in/b.csv": text.encode("utf-16be")}
    files |= {"c.csv": text[1:], "d.json": document}
    folders.import_any_encoding(
        write_files(tmp_path / "in", files), table, {"name": "string"}, recursive=True
    )
    encodings = {"a.csv": "utf-16le", "in/b.csv": "utf-16be", "c.csv": "utf-8"}
    records = [(1, "Zoë 🙂\r\n", {"id": "1"}), (2, "東京", {"id": "2"})]
    expected = [(*file, *record) for file in encodings.items() for record in records]
    expected.append(("d.json", "utf-8-bom", 1, "é", {"id": "3", "mood": "calm"}))
    assert sorted(
        table.read().select("path", "encoding", "record_no", "name", "extra").collect()
    ) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [1, 17, 1000])
def test_duplicate_json_keys_keep_last_value_for_any_block_size(
    spark, tmp_path, block_bytes
):
    files = {
        "columns.json": '{"id": {"0": 1, "1": 2, "2": 3}, "x": {"0": 5}, "id": {"0": 7, "9": 8}, "x": {}}',
        "labels.json": '{"id": {"0": 1, "1": 2, "0": 3, "2": 4, "0": 5}}',
        "nested.json": '[{"id": 1}, {"id": 2, "meta": {"a": 1, "a": 2}}, {"id": 3}]',
    }
    splits = read_table_splits(
        list_files(spark, write_files(tmp_path, files)), block_bytes
    )
    ids = {"columns.json": "78", "labels.json": "524", "nested.json": "13"}
    expected = [
        (path, ["id"], [digit]) for path, digits in ids.items() for digit in digits
    ]
    assert_rows_equal(
        json_table_records(splits, {}),
        [*expected, ("nested.json", ["id", "meta"], ["2", '{"a":2}'])],
    )


def test_json_parser_requires_single_value_and_accepts_long_strings(spark):
    malformed = [
        '{"id":1},null] junk',
        '{"id":1},{}]',
        '[{"id":1}],null] cut',
        '[{"id":1}],[{}]]',
        '{"id":1},{}',
        "",
    ]
    malformed_df = spark.createDataFrame(
        [("forged", text) for text in malformed], "path string, content string"
    )
    long_df = spark.sql(
        """SELECT 'long', concat('{"text": "', repeat('x', 20000001), '"}')"""
    )
    assert_rows_equal(
        parse_json_documents(malformed_df.union(long_df)).select("path", "n_fields"),
        [("forged", None)] * 6 + [("long", 1)],
    )
    assert json_table_records(malformed_df, {}).collect() == []


def generate_json_texts(rng):
    """Generate row- and column-oriented JSON tables with delimiters inside strings, plus corrupted copies."""

    def random_text():
        return "".join(rng.choices('a é,"\\[]{}:\n', k=rng.randrange(5)))

    def random_value():
        return rng.choice(
            [
                random_text(),
                random_text(),
                7,
                None,
                [None, [random_text(), True]],
                {"x": random_text(), "y": {}},
            ]
        )

    texts = [
        "[,{}]",
        "[{},]",
        "[{}, ,{}]",
        "[{}],[{},{}]",
        '{"a":{,"0":1}}',
        '{"a":{"0":1,}}',
        '{"a":{},}',
    ]
    texts += ['{"a":[1,2]}', " " * 300 + json.dumps({"long" * 200: {"0": 1, "1": 2}})]
    for _ in range(25):
        rows = [
            {random_text(): random_value() for _ in range(3)}
            for _ in range(rng.randrange(6))
        ]
        for table in (rows, {random_text(): row for row in rows}):
            serialized = json.dumps(
                table, indent=rng.choice([None, 1]), ensure_ascii=False
            )
            offset = rng.randrange(len(serialized))
            texts += [
                serialized,
                serialized[:offset],
                serialized[:offset] + rng.choice(',"[]{}') + serialized[offset:],
            ]
    return texts


@pytest.mark.parametrize("block_bytes", [1, 7, 40])
def test_json_tables_parse_consistently_for_any_block_size(
    spark, tmp_path, block_bytes
):
    files = {
        f"{i}.json": text
        for i, text in enumerate(generate_json_texts(Random(block_bytes)))
    }
    splits = read_table_splits(
        list_files(spark, write_files(tmp_path, files)), block_bytes
    )

    def to_cell(value):
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=",:", ensure_ascii=False)
        )

    def parse_rows(text):
        return [
            {name: to_cell(value) for name, value in row.items()}
            for row in by_hand.parse_json_table(text)
        ]

    records = [
        (path, sorted(zip(*record)))
        for path, *record in json_table_records(splits, {}).collect()
    ]
    assert_rows_equal(
        records,
        [
            (path, sorted(row.items()))
            for path, text in files.items()
            for row in parse_rows(text)
        ],
    )
    assert splits.count() > 1.5 * splits.select("path").distinct().count()


def test_malformed_file_does_not_affect_other_files(spark, tmp_path):
    long_text = "x" * 300_000
    files = {
        "broken.csv": b'id\n"open\rno\x00\xff\n1\r2',
        "sub/good.csv": f"id,text\n1,{long_text}\n, \n",
    }
    cells = (
        folders.read_raw_cells(spark, write_files(tmp_path, files))
        .where("path = 'sub/good.csv'")
        .drop("path")
    )
    assert_rows_equal(
        cells, [(1, 1, "id", "1"), (1, 2, "text", long_text), (2, 2, "text", " ")]
    )


def test_import_folder_aligns_columns_by_name_and_casts_types(table, listings_folder):
    folders.import_folder(listings_folder, table, LISTING_FIELDS)
    stored = table.read().select(
        "path", "id", "price", "name", "host_response_rate", "zipcode", "amenities"
    )
    expected = [
        ("a.csv", 100000000300001043, 1250.0, 'say "hi",\r\ntwice', None, None, None),
        ("a.csv", 2, None, None, None, None, None),
        ("_b c.csv", 3, None, None, 95.0, None, None),
        ("d.json", 4, None, None, None, "97205.0", ["Wifi"]),
    ]
    assert_rows_equal(stored, expected)
    extras = dict(table.read().where("size(extra) > 0").select("id", "extra").collect())
    assert extras == {3: {"permit no.": "P-7"}, 4: {"host": '{"id":9}'}}


def test_second_import_appends_with_higher_row_ids(table, listings_folder):
    folders.import_folder(listings_folder, table, {"id": "bigint"})
    initial_rows = table.read().orderBy("row_id").collect()
    folders.import_folder(listings_folder, table, {"id": "bigint"}, recursive=True)
    all_rows = table.read().orderBy("row_id").collect()
    assert all_rows[:4] == initial_rows
    assert len({row.row_id for row in all_rows}) == 9


def test_import_raises_without_writing_when_folder_is_missing_or_has_no_records(
    table, tmp_path
):
    with pytest.raises(FileNotFoundError):
        folders.import_folder(str(tmp_path / "absent"), table, LISTING_FIELDS)
    with pytest.raises(EmptyLoadError):
        folders.import_folder(
            write_files(tmp_path / "bare", {"a.csv": "id\n"}), table, {"id": "bigint"}
        )
    assert not table.exists()


def test_import_report_lists_every_file(spark, listings_folder):
    expected = [
        ("a.csv", ".csv", "imported", 2),
        ("_b c.csv", ".csv", "imported", 1),
        ("d.json", ".json", "imported", 1),
        ("header.csv", ".csv", "empty", 0),
        ("empty.csv", ".csv", "empty", 0),
        ("cut.json", ".json", "invalid", 0),
        ("UPPER.CSV", ".CSV", "unsupported", 0),
        (None, None, "imported", 4),
    ]
    assert_rows_equal(folders.build_import_report(spark, listings_folder), expected)


def test_import_documents_preserves_nested_structure(table, tmp_path):
    document = {
        "host": {"id": 9, "name": "Ada"},
        "geo": {"coordinates": [-122.5, 45]},
        "amenities": [None],
        "x": None,
    }
    folders.import_documents(
        write_files(
            tmp_path / "in", {"a/b.json": json.dumps(document), "c.json": "[]"}
        ),
        table,
    )
    assert (
        table.read().where("path = 'a/b.json'").first().document.toPython() == document
    )
    expected = [
        ("a/b.json", True, 4, 9, "Ada", -122.5, 45.0, 1),
        ("c.json", False, *[None] * 6),
    ]
    assert_rows_equal(folders.extract_listing_summary(table.read()), expected)


def test_row_and_column_oriented_json_load_same_rows(table, tmp_path):
    by_row = [
        {"id": 7.0, "date": 1546387199999, "mood": "calm"},
        {"id": "8", "date": "2019-01-02T01:00"},
    ]
    by_column = {
        "id": {"a": 7, "b": 8},
        "date": {"b": "2019-01-02", "a": "2019-01-01"},
        "mood": {"a": "calm"},
    }
    files = {
        "1reviews.json": json.dumps(by_row),
        "02reviews.json": json.dumps(by_column),
        "3reviews.json": '[{"id": 9}]',
        "1listings.json": '[{"id": 9}]',
    }
    json_tables.load_json_tables(
        write_files(tmp_path / "in", files), table, "reviews", numbers=[1, 2]
    )
    rows = [(7, date(2019, 1, 1), "calm"), (8, date(2019, 1, 2), None)]
    assert_rows_equal(table.read().select("id", "date", "extra.mood"), rows * 2)


@pytest.mark.parametrize("fatal_write", [1, 2, 3, 4])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    table, tmp_path, crash_before_publishing, fatal_write
):
    files = {
        f"{count}reviews.json": json.dumps([{"id": 1}] * count) for count in range(6)
    }
    folder = write_files(tmp_path / "in", files)
    loader = json_tables.ResumableLoader(table, "reviews", files_per_step=3)
    with crash_before_publishing(fatal_write):
        loader.run(folder)
    assert loader.run(folder) > 0
    assert loader.run(folder) == 0
    assert_rows_equal(
        loader.report(),
        [(f"{count}reviews.json", "reviews", count) for count in range(6)],
    )
    assert table.read().count() == 15


def test_read_json_table_returns_non_empty_fields_of_every_row(spark, data_dir):
    expected = [
        (
            file["file_name"],
            sorted(field for field, value in row.items() if value not in (None, "")),
        )
        for file in read_rows(data_dir, "json_exports")
        for row in by_hand.parse_json_table(file["content"])
    ]
    rows = recipes.read_json_table(spark, data_dir).collect()
    assert_rows_equal([(name, sorted(fields)) for name, fields in rows], expected)


def test_read_folder_returns_raw_strings_and_skips_subfolders(spark, listings_folder):
    records = folders.read_folder(spark, listings_folder).select(
        "path", "record_no", "fields.id", "fields.price"
    )
    expected = [
        ("a.csv", 1, "100000000300001043", "$1,250.00"),
        ("a.csv", 2, "2", "N/A"),
    ]
    assert_rows_equal(
        records, [*expected, ("_b c.csv", 1, "3.0", None), ("d.json", 1, "4", None)]
    )


def test_import_archives_reports_every_archive(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "archive_files"):
        url_match = re.match(r"[^?#]*/(listings|reviews)\.csv\.gz([?#]|$)", row["url"])
        records = by_hand.parse_archive_records(row["body"])
        status = "corrupt" if records is None else "imported" if records else "empty"
        expected.append(
            (row["url"], url_match[1], status, len(records or []))
            if url_match
            else (row["url"], None, "skipped", 0)
        )
    assert_rows_equal(archives.import_archives(spark, data_dir), expected)


def test_catalogue_to_latest_reviews(spark, data_dir):
    bodies = {row["url"]: row["body"] for row in read_rows(data_dir, "archive_files")}
    records = {"listings": [], "reviews": []}
    for kind, url in {
        (link.kind, link.url)
        for link in archives.extract_archive_links(spark, data_dir).collect()
    }:
        records[kind] += by_hand.parse_archive_records(bodies.get(url)) or []

    def get_bigint(record, field):
        return by_hand.typed(record.get(field), "bigint")

    house_ids = {
        get_bigint(row, "id")
        for row in records["listings"]
        if (row.get("city"), row.get("property_type")) == ("Portland", "House")
        and (get_bigint(row, "bedrooms") or 0) > 3
    }
    reviews = [
        (
            get_bigint(row, "listing_id"),
            get_bigint(row, "id"),
            by_hand.typed(row.get("date"), "date"),
        )
        for row in records["reviews"]
    ]
    reviews.sort(
        key=lambda review: (review[2] or date.min, review[1] is not None, review[1])
    )
    latest_reviews = {
        review[0]: review for review in reviews if review[0] in house_ids - {None}
    }
    assert_rows_equal(
        archives.catalogue_to_latest_reviews(spark, data_dir), latest_reviews.values()
    )


def test_harvest_saves_bodies_unchanged_and_only_inside_output_dir(
    spark, awkward_dir, tmp_path
):
    tables = [
        read_table(spark, awkward_dir, name)
        for name in ("catalogue_pages", "archive_files")
    ]
    output_dir = tmp_path / "deep" / "output"

    def run_harvest():
        report = archives.harvest(*tables, str(output_dir)).collect()
        return report, {
            path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
        }

    report, saved_files = run_harvest()
    bodies = {
        row["url"]: row["body"] for row in read_rows(awkward_dir, "archive_files")
    }
    valid_links = sorted(
        link for link in report if link.status == "found" and "paulo" in link.url
    )
    assert saved_files == {
        output_dir / link.path: bodies[link.url] for link in valid_links
    }
    assert run_harvest()[1] == saved_files


def test_every_found_link_is_saved_or_has_failure_reason(spark, tmp_path):
    paths = [
        "/b/../c/l.gz",
        "/a",
        "/a/l.gz",
        "/../../l.gz",
        "/d/./l.gz",
        "/d/l.gz",
        "/" + "x" * 300,
    ]
    urls = [f"https://example.com{path}" for path in paths]
    cities_html = "".join(
        f'<h2></h2><tr class="archived"><a href="{url}"></a></tr>' for url in urls
    )
    pages = spark.createDataFrame(
        [(1, f'<div class="contentContainer">{cities_html}')],
        "page_id long, html string",
    )
    bodies = spark.createDataFrame(
        [(url, url.encode()) for url in urls], "url string, body binary"
    )
    archives.record_failed_downloads(
        archives.harvest(pages, bodies, str(tmp_path / "out")), str(tmp_path)
    )

    csv_dir = tmp_path / "out" / "csv_files"
    saved_files = {
        str(file.relative_to(csv_dir)): file.read_text()
        for file in csv_dir.rglob("*")
        if file.is_file()
    }
    assert saved_files == {"c/l.gz": urls[0], "a/l.gz": urls[2], "d/l.gz": urls[5]}
    reasons = dict(
        read_table(spark, str(tmp_path), "unsaved_links")
        .select("url", "problem")
        .collect()
    )
    assert (
        set(reasons) == set(urls) - set(saved_files.values())
        and len(set(reasons.values())) == 4
    )


def test_catalogue_download_and_load_record_failures_without_duplicating_archives(
    spark, tmp_path
):
    def to_data_url(body):
        return "data:;base64," + base64.b64encode(body).decode()

    def render_city(*urls):
        return "<h2>City</h2>" + "".join(
            f'<tr class="archived"><a href="{url}"></a></tr>' for url in urls
        )

    valid_url = to_data_url(gzip.compress(b"id,permit\n1,P-7\n"))
    corrupt_url = to_data_url(b"not gzip")
    dead_url = "data:dead"
    page_url = to_data_url(
        f'<div class="contentContainer">{render_city(valid_url, "", corrupt_url)}{render_city(dead_url)}'.encode()
    )
    for _ in range(2):
        archives.download_catalogue(spark, [page_url], str(tmp_path), schemes=["data"])
    pages, files = (
        read_table(spark, str(tmp_path), name)
        for name in ("catalogue_pages", "archive_files")
    )
    assert (pages.select("page_id").distinct().count(), files.count()) == (2, 2)
    (failure,) = read_table(spark, str(tmp_path), "failed_downloads").collect()
    assert failure.url == dead_url and failure.error.startswith("ValueError")

    for _ in range(2):
        archives.load_catalogue(pages, files, str(tmp_path))
    assert_rows_equal(
        read_table(spark, str(tmp_path), "listings").select(
            "url", "id", "extra.permit"
        ),
        [(valid_url, 1, "P-7")],
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "corrupt_archives").select("url", "body"),
        [(corrupt_url, b"not gzip")],
    )
    expected_failures = [
        (corrupt_url, "reviews", "corrupt"),
        (dead_url, "listings", "missing"),
    ]
    assert_rows_equal(
        read_table(spark, str(tmp_path), "failed_links"), expected_failures
    )


def test_download_rejects_local_file_urls(spark, tmp_path):
    write_files(tmp_path, {"private.txt": "made up"})
    result = download(
        spark.createDataFrame([((tmp_path / "private.txt").as_uri(),)], "url string")
    )
    assert_rows_equal(
        result.drop("url"),
        [(None, "ValueError: only http and https links are followed")],
    )


def test_valid_and_quarantined_records_reconcile_with_input(
    spark, awkward_dir, table, tmp_path
):
    records = read_table(spark, awkward_dir, "csv_records")
    quarantine = StoredTable(spark, str(tmp_path / "bad"))
    raw_records.validate_listings(records, table, quarantine)
    assert_rows_equal(
        table.read().select("record_id").union(quarantine.read().select("record_id")),
        records.select("record_id").collect(),
    )
    assert table.read().where("id IS NULL").isEmpty() and not table.read().isEmpty()


def test_append_records_evolves_schema_and_preserves_all_fields(spark, table):
    schema = "headers array<string>, cells array<string>"
    raw_records.append_records(
        spark.createDataFrame([(["id"], ["1"])], schema), table, ["id"]
    )
    raw_records.append_records(
        spark.createDataFrame(
            [(["city", "City", "row_id", "id"], ["a", "b", "c", "2"])], schema
        ),
        table,
        ["city"],
    )
    stored = [
        tuple(row)
        for row in table.read()
        .orderBy("row_id")
        .select("id", "city", "extra")
        .collect()
    ]
    assert stored == [("1", None, {}), ("2", "a", {"City": "b", "row_id": "c"})]


def test_duplicate_rows_get_unique_surrogate_ids(spark, data_dir):
    stored = recipes.surrogate_id(spark, data_dir).collect()
    assert_rows_equal([row[1:] for row in stored], read_rows(data_dir, "review_labels"))
    assert len({row.row_id for row in stored}) == len(stored)

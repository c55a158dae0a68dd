"""Build a download manifest from catalogue pages, save the linked archives and load them into typed tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    convert_timezone,
    explode,
    inline,
    length,
    lit,
    localtimestamp,
    make_valid_utf8,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from stayframe.functions.csv_text import split_csv_records
from stayframe.functions.text import parent_folder, url_path, strip_query_and_fragment
from stayframe.operators.documents import with_non_inlined_column
from stayframe.operators.joins import broadcast_if_small
from stayframe.plans.questions import latest_reviews
from stayframe.registry import query
from stayframe.schemas import FIELDS
from stayframe.session import create_local_df
from stayframe.sources.archives import unpack_archives
from stayframe.sources.catalogue import extract_page_links
from stayframe.sources.csv_files import parse_csv_chunks
from stayframe.sources.downloads import download
from stayframe.sources.tables import read_table, ensure_parallelism, stored_table
from stayframe.storage.files import (
    INVALID_PATH_MESSAGE,
    normalize_relative_path,
    save_files,
)
from stayframe.workspace import materialize_as_table, scratch_folder, temporary_folder

DOWNLOAD_FOLDER = "./csv_files"


def storage_path(url: Column) -> Column:
    """Return a URL's storage path relative to the output folder, or null if the URL has no path."""
    return concat(lit(DOWNLOAD_FOLDER), url_path(url))


def archive_links(pages: DataFrame) -> DataFrame:
    """Return one row per page, city section and link, with the page's count of cities that have a link."""
    with_links = with_non_inlined_column(
        pages, "links", extract_page_links(col("html"))
    )
    with_counts = with_non_inlined_column(
        with_links, "n_cities", size(array_distinct("links.section"))
    )
    links = with_counts.select("page_id", inline("links"), "n_cities")
    return links.select(
        "page_id",
        "section",
        "kind",
        "url",
        storage_path(col("url")).alias("path"),
        "n_cities",
    )


def download_catalogue(
    spark: SparkSession, urls: Sequence[str], data_dir: str, **options
) -> None:
    """Download catalogue pages and their linked archives into a data folder.

    Pages are appended to `catalogue_pages`. Only archives missing from `archive_files` are downloaded, so a rerun
    retries just the failures, which are stored in `failed_downloads` with their errors. `options` go to `download`.
    """
    pages = stored_table(spark, data_dir, "catalogue_pages")
    archives = stored_table(spark, data_dir, "archive_files")
    with temporary_folder(spark, "downloads") as folder:
        page_urls = create_local_df(spark, [(url,) for url in urls], "url string")
        page_downloads = materialize_as_table(
            download(page_urls, **options), f"{folder}/pages"
        )
        now = convert_timezone(None, lit("UTC"), localtimestamp()).alias("fetched_at")
        html = make_valid_utf8(col("body").cast("string")).alias("html")
        pages.insert(
            page_downloads.where("error IS NULL").select("url", now, html),
            id_column="page_id",
        )
        links = archive_links(pages.read()).select("url").distinct()
        if archives.exists():
            links = links.join(archives.read(), "url", "left_anti")
        files = materialize_as_table(download(links, **options), f"{folder}/files")
        archives.append(files.where("error IS NULL").drop("error"))
        stored_table(spark, data_dir, "failed_downloads").replace(
            page_downloads.union(files).drop("body").dropna()
        )


def harvest(pages: DataFrame, archives: DataFrame, output_folder: str) -> DataFrame:
    """Save each linked archive unchanged under `output_folder`, and return the status of every distinct link.

    `archives` holds the `url` and `body` of successful downloads; other links are 'missing'. A 'found' link is
    either saved or has a `problem` explaining why not. Path conflicts resolve deterministically, so reruns are
    idempotent: the greatest URL wins a shared path, and a folder takes precedence over a file of the same name.
    """
    links = archive_links(pages).groupBy("url", "path").agg(F.min("kind").alias("kind"))
    with_sizes = links.join(
        archives.select("url", length("body").cast("bigint").alias("n_bytes")),
        "url",
        "left",
    )
    is_found = col("n_bytes").isNotNull()
    report = materialize_as_table(
        with_sizes.withColumn(
            "file", when(is_found, normalize_relative_path(col("path")))
        )
    )

    owners = (
        report.dropna(subset=["file"]).groupBy("file").agg(F.max("url").alias("owner"))
    )
    segments = split("file", "/")
    parents = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth), "/")
    )
    owners = materialize_as_table(
        owners.join(
            owners.select(explode(parents).alias("file")).distinct(), "file", "anti"
        )
    )
    bodies = archives.select("url", "body").join(
        broadcast_if_small(owners.toDF("path", "url")), "url"
    )
    write_errors = materialize_as_table(save_files(bodies, output_folder)).toDF(
        "file", "refusal"
    )

    problem = (
        when(~is_found, None)
        .when(col("file").isNull(), INVALID_PATH_MESSAGE)
        .when(col("owner").isNull(), "Other links need its name for a folder")
        .when(col("owner") != col("url"), concat(lit("Its file holds "), "owner"))
        .otherwise(col("refusal"))
    )
    status = when(is_found, "found").otherwise("missing")
    folder = parent_folder(col("path"))
    results = report.join(owners.join(write_errors, "file", "left"), "file", "left")
    return results.select(
        "url",
        "kind",
        "path",
        folder.alias("folder"),
        status.alias("status"),
        "n_bytes",
        problem.alias("problem"),
    )


def record_failed_downloads(links: DataFrame, data_dir: str) -> None:
    """Overwrite `unsaved_links` with the links that `harvest` found but could not save, and the reasons."""
    unsaved = links.where(col("problem").isNotNull()).select("url", "path", "problem")
    stored_table(links.sparkSession, data_dir, "unsaved_links").replace(unsaved)


def infer_archive_kind(url: Column) -> Column:
    """Infer 'listings' or 'reviews' from a URL's file name, or null if neither matches."""
    base_url = strip_query_and_fragment(url)
    return coalesce(
        *(when(base_url.endswith(f"/{kind}.csv.gz"), kind) for kind in FIELDS)
    )


def load_archives(
    archives: DataFrame, data_dir: str, tables: Mapping[str, Mapping[str, str]] = FIELDS
) -> DataFrame:
    """Append archives (`url`, `kind`, `body`) to a data folder's tables, and return the status of each.

    The `status` is 'imported', 'empty', 'skipped' (null kind) or 'corrupt'. Corrupt archives
    load no rows and are quarantined unchanged in the `corrupt_archives` table.
    """
    spark = archives.sparkSession
    join_keys = ["url", "kind"]
    unpacked = materialize_as_table(
        unpack_archives(archives.where(col("kind").isNotNull()))
    )
    corrupt_keys = broadcast_if_small(
        materialize_as_table(unpacked.where(col("run").isNull()).select(*join_keys))
    )
    valid_chunks = unpacked.join(corrupt_keys, join_keys, "left_anti")
    for kind, fields in tables.items():
        records = parse_csv_chunks(valid_chunks.where(col("kind") == kind), fields)
        stored_table(spark, data_dir, kind).insert(records.drop("kind", "_place"))
    corrupt = archives.join(corrupt_keys, join_keys, "left_semi")
    quarantine = stored_table(spark, data_dir, "corrupt_archives")
    quarantine.append(
        corrupt.join(quarantine.read(), join_keys, "left_anti")
        if quarantine.exists()
        else corrupt
    )

    counts = unpacked.groupBy(*join_keys).agg(
        bool_or(col("run").isNull()).alias("is_corrupt"),
        F.sum(array_size(split_csv_records(col("run")))).alias("n"),
    )
    counts = counts.withColumn("n_records", when(~col("is_corrupt"), col("n")))
    status = (
        when(col("kind").isNull(), "skipped")
        .when(col("is_corrupt"), "corrupt")
        .when(col("n_records") > 0, "imported")
        .otherwise("empty")
    )
    results = archives.select(*join_keys).join(counts, join_keys, "left")
    return results.select(
        *join_keys, status.alias("status"), zeroifnull("n_records").alias("n_records")
    )


def load_catalogue(
    pages: DataFrame,
    archives: DataFrame,
    data_dir: str,
    tables: Mapping[str, Mapping[str, str]] = FIELDS,
) -> None:
    """Load each linked archive into a data folder's tables exactly once.

    Archives that are already loaded are skipped, so the job is safe to restart.
    Also writes the `manifest` of links, and `failed_links` for missing or corrupt archives.
    """
    spark = pages.sparkSession
    stored_manifest = stored_table(spark, data_dir, "manifest")
    stored_manifest.replace(
        archive_links(pages).select("url", "kind", "path").distinct()
    )
    pending = materialize_as_table(
        _filter_unloaded_links(stored_manifest.read(), data_dir, tables)
    )
    pending_archives = archives.select("url", "body").join(
        broadcast_if_small(pending.select("url", "kind")), "url"
    )
    results = load_archives(pending_archives, data_dir, tables)
    links = pending.join(results, ["url", "kind"], "left").fillna({"status": "missing"})
    failed = links.where(col("status").isin("missing", "corrupt")).select(
        "url", "kind", "status"
    )
    stored_table(spark, data_dir, "failed_links").replace(failed)


def _filter_unloaded_links(
    links: DataFrame, data_dir: str, kinds: Iterable[str]
) -> DataFrame:
    for kind in kinds:
        table = stored_table(links.sparkSession, data_dir, kind)
        if table.exists() and "url" in table.read().columns:
            loaded = table.read().select("url", lit(kind).alias("kind")).distinct()
            links = links.join(loaded, ["url", "kind"], "left_anti")
    return links


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalogue_pages")


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "archive_files"))


@query
def extract_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the download manifest of each city's latest archived listings and reviews links."""
    return archive_links(_pages(spark, data_dir))


@query
def harvest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the catalogue's linked archives, record save failures, and report which links are missing."""
    folder = scratch_folder(spark, "harvest")
    links = harvest(
        _pages(spark, data_dir), _read_archives(spark, data_dir), f"{folder}/files"
    )
    record_failed_downloads(links, folder)
    return links.drop("problem")


@query
def import_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloaded listings and reviews archives, quarantining the corrupt ones."""
    archives = _read_archives(spark, data_dir).withColumn(
        "kind", infer_archive_kind(col("url"))
    )
    return load_archives(archives, scratch_folder(spark, "archives"))


@query
def catalogue_to_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from catalogue pages to the latest review of each large Portland house."""
    output_dir = scratch_folder(spark, "catalogue")
    tables = {**FIELDS, "listings": {**FIELDS["listings"], "bedrooms": "bigint"}}
    load_catalogue(
        _pages(spark, data_dir), _read_archives(spark, data_dir), output_dir, tables
    )
    latest = latest_reviews(
        read_table(spark, output_dir, "listings"),
        read_table(spark, output_dir, "reviews"),
        details=(),
    )
    return latest.select("id", "review_id", "review_date")

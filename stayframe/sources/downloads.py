"""Download URLs on the executors into a table that downstream jobs can reuse."""

from __future__ import annotations

import http.client
import string
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from stayframe.storage.files import rows_of

WEB_SCHEMES = ("http", "https")

_TIMEOUT_SECONDS = 60


def download(
    links_df: DataFrame, connections: int = 8, schemes: Sequence[str] = WEB_SCHEMES
) -> DataFrame:
    """Download each `url` and return it with its `body` or `error`, using at most `connections` concurrent requests.

    The error distinguishes broken links from timeouts and server errors. Links come from untrusted
    pages, so URLs whose scheme is not in `schemes`, such as file:, are never opened.
    """
    download_partition = partial(_download, schemes)
    return (
        links_df.select("url")
        .repartition(connections)
        .mapInArrow(download_partition, "url string, body binary, error string")
    )


def _download(
    schemes: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (url,) in rows_of(batches):
        try:
            body, error_message = _fetch(url, schemes), None
        except (OSError, ValueError, http.client.HTTPException) as error:
            body, error_message = None, f"{type(error).__name__}: {error}"
        result = {
            "body": pa.array([body], pa.binary()),
            "error": pa.array([error_message], pa.string()),
        }
        yield pa.record_batch({"url": [url], **result})


def _fetch(url: str, schemes: Sequence[str]) -> bytes:
    if url.partition(":")[0].lower() not in schemes:
        raise ValueError(f"only {' and '.join(schemes)} links are followed")
    with urllib.request.urlopen(
        urllib.parse.quote(url, safe=string.punctuation), timeout=_TIMEOUT_SECONDS
    ) as response:
        return response.read()

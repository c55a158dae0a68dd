"""Extract archive links from the stored HTML pages of a download catalogue."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    flatten,
    get,
    lit,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
)

# HTML markers in a catalogue page, matched literally.
CONTAINER = '<div class="contentContainer">'
CITY_HEADING = "<h2>"
ARCHIVED_ROW = '<tr class="archived">'
ROW_END = "</tr>"
LINK_PATTERN = r'href="([^"]*)"'

# Each city's archived rows are ordered listings, calendar, reviews, with the latest snapshot first.
ROW_INDEX_BY_KIND = {"listings": 1, "reviews": 3}


def extract_page_links(html: Column) -> Column:
    """Extract each city's latest links as an array of struct(section, kind, url) in page order.

    `section` is the city's 1-based position on the page, counting cities without links. Returns null
    if the page is null or has no content container.
    """
    content = get(split(html, re.escape(CONTAINER), 2), 1)
    sections = transform(
        split(content, re.escape(CITY_HEADING)),
        lambda section: split(
            section, re.escape(ARCHIVED_ROW), max(ROW_INDEX_BY_KIND.values()) + 2
        ),
    )
    candidates = flatten(transform(sections, _extract_section_links))
    return F.filter(candidates, lambda link: (link.section > 0) & link.url.isNotNull())


def _extract_section_links(rows: Column, section: Column) -> Column:
    def extract_link(kind: str) -> Column:
        row = substring_index(get(rows, ROW_INDEX_BY_KIND[kind]), ROW_END, 1)
        url = get(regexp_extract_all(row, lit(LINK_PATTERN)), 0)
        return struct(
            section.alias("section"), lit(kind).alias("kind"), url.alias("url")
        )

    return array(*map(extract_link, ROW_INDEX_BY_KIND))

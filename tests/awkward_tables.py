"""Small synthetic tables that cover the edge cases their schemas allow.

Low cardinality makes ties and duplicate keys common, and every nullable column contains nulls. Keys are
skewed: one listing, one guest and one host each account for about a third of the rows. Malformed files are intentional.
"""

import csv
import gzip
import io
import json
import math
from datetime import date, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

NAN = math.nan
NAMES = ["Ada", "ada", " Ada", "", "Zoë", "Ａ", "😀", 'A "B", \\C', "two\r\nlines"]
COMMENTS = [
    "A clean, quiet and charming home.",
    "Lovely host,\nclean kitchen 🙂",
    "NOISY street and a dirty kitchen.",
    "The lock was\r\nbroken; nonrefundable, too.",
    ' She said "fine", with bags\\boxes ',
    "ends in a return\r",
    "",
    " ",
]
CELLS = [
    *[
        "",
        "",
        " ",
        "1",
        "1",
        "1.0",
        " 7 ",
        "+5",
        "$85",
        "$ 85",
        " $85",
        "02134",
        "-1",
        "4",
    ],
    *["5.", "2.5", ".5", "1e3", "15e-1"],
    *[
        "$1,250.00",
        "1,200",
        "1,,2,",
        "3000000000",
        "9223372036854775807",
        "9223372036854775808",
        "1e999",
    ],
    *[
        "100000000300001043.0",
        "95%",
        "$$5",
        "$",
        "1d",
        "inf",
        "NaN",
        "N/A",
        "٣",
        "7\n",
        "t",
        "false",
        "T",
    ],
    *[
        "2019-09-14",
        "2019-02-30",
        "2019-9-4",
        "2019-09-14T10:00",
        "Portland",
        'say "hi", twice',
        "a\r\nb",
        "back\\",
    ],
]
HEADERS = [
    [
        "id",
        "price",
        "minimum_nights_avg_ntm",
        "number_of_reviews",
        "city",
        "accommodates",
    ],
    [
        "city",
        "City",
        "price",
        "price",
        "id",
        "bedrooms",
        "last_scraped",
        "permit no.",
        "square_feet",
    ],
    [
        "accommodates",
        "city",
        "id",
        "minimum_nights_avg_ntm",
        "number_of_reviews",
        "price",
    ],
    ["require_guest_phone_verification", None, "", "accomodates", "row_id"],
    [],
]
FILE_HEADERS = {
    "listings": [
        [
            "id",
            "host_name",
            "host_response_rate",
            "price",
            "bedrooms",
            "zipcode",
            "require_guest_phone_verification",
        ],
        [
            "zipcode",
            "permit no.",
            "bathrooms",
            "City",
            "city",
            "id",
            "number_of_reviews",
            "path",
        ],
    ],
    "reviews": [
        ["listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"],
        ["date", "language"],
        ["comments"],
    ],
}
# Stored as raw JSON text so that the tests cover each exact literal representation.
JSON_VALUES = [
    *[
        "null",
        '""',
        '" "',
        "3",
        "3.0",
        '"3"',
        "2.50",
        "97205.0",
        "1e3",
        "-1",
        "true",
        '"t"',
        '"$85.00"',
        '"95%"',
    ],
    *[
        "100000000300001043",
        "100000000300001043.0",
        "99999999999999999999",
        "1546300800000",
        '"1546300800000"',
    ],
    *[
        '"2019-09-14"',
        '"2019-09-14T23:59:59-08:00"',
        '"2019-02-30"',
        '"caf\\u00e9 \\"x\\": 1.0,\\n"',
        "[1, 2]",
        '{"a": 1.0}',
    ],
]
INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "7",
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1}{"id": 2}',
    '{"id": 1}]',
    "{'id': 1}",
    '{"id": 1,}',
]


def write(output_dir, empty=False):
    """Write all tables to `output_dir` as Parquet and return its path."""
    builders = [
        listings,
        reviews,
        review_labels,
        timing_samples,
        csv_records,
        import_files,
        json_exports,
    ]
    for builder in [*builders, catalogue_pages, archive_files, neighbourhood_shapes]:
        table = builder(Random(builder.__name__))
        pq.write_table(
            table.slice(0, 0) if empty else table,
            output_dir / f"{builder.__name__}.parquet",
        )
    return str(output_dir)


def _random_column(random, n, values, data_type=None, hot=None):
    samples = [
        hot if hot is not None and random.random() < 0.35 else random.choice(values)
        for _ in range(n)
    ]
    return pa.array(
        [None if random.random() < 0.08 else sample for sample in samples], data_type
    )


def _days(start, count, step):
    return [start + timedelta(days=step * i) for i in range(count)]


def listings(random, n=600):
    def make_column(*values, data_type=None, hot=None):
        return _random_column(random, n, values, data_type, hot)

    centres = [
        (45.5, -122.6),
        (45.5, -122.6),
        (10.0, 179.9998),
        (89.9996, 0.0),
        (0.0, 0.0),
        (95.0, 10.0),
        (NAN, 1.0),
    ]
    positions = [random.choice(centres) for _ in range(n)]
    jitters = [random.choice([0, 0.0011]) for _ in range(n)]
    latitudes = [
        lat + jitter * random.uniform(-1, 0.3)
        for (lat, _), jitter in zip(positions, jitters)
    ]
    longitudes = [
        (lon + jitter * random.uniform(-1, 1) + 180) % 360 - 180
        for (_, lon), jitter in zip(positions, jitters)
    ]
    return pa.table(
        {
            "row_id": random.sample(range(-50, 5_000), n),
            "id": make_column(*range(-3, 260), 2**62 + 1, hot=7),
            "last_scraped": make_column(*_days(date(2019, 1, 1), 24, 14)),
            "name": make_column(*NAMES),
            "description": make_column(*COMMENTS),
            "host_id": make_column(*range(30), hot=1),
            "host_name": make_column(*NAMES),
            "host_response_rate": make_column(100.0, 80.0, 0.0, -1.0, NAN),
            "neighbourhood_cleansed": make_column("Docks", "", "Old\nTown"),
            "smart_location": make_column(
                "Portland, OR", "Portland, ME", "portland, OR", ""
            ),
            "city": make_column(
                "Portland", "portland", "Portland ", "Salem", hot="Portland"
            ),
            "state": make_column("OR", "ME"),
            "zipcode": make_column(
                "97200",
                "97201",
                "97210",
                "97211",
                " 97205 ",
                "$97,205.0",
                "97205-1234",
                "97205d",
                "9.7205e4",
            ),
            "latitude": [None, *latitudes[1:]],
            "longitude": [*longitudes[:-1], None],
            "property_type": make_column("House", "house", "Houseboat", hot="House"),
            "room_type": make_column("Whole place", "Own room"),
            "bedrooms": make_column(0, 2, 3, 4, 5, data_type=pa.int32()),
            "bathrooms": make_column(1.0, 2.0, 2.5, NAN),
            "accommodates": make_column(1, 4, data_type=pa.int32()),
            "amenities": make_column([], ["Wifi"], ["Wifi", None, "", "Wifi"]),
            "price": make_column(
                -5.0,
                0.0,
                20.0,
                20.5,
                100.0,
                700.0,
                1000.0,
                1000.5,
                NAN,
                math.inf,
                hot=20.0,
            ),
            "minimum_nights_avg_ntm": make_column(1.0, 1.1, 7.0, 31.0, NAN),
            "calendar_updated": make_column(
                "today", "Yesterday", "30 DAYS ago", "1 day ago", "a week ago"
            ),
            "cancellation_policy": make_column(
                "strict", "super_strict_30", "Strict", "flexible", hot="strict"
            ),
            "number_of_reviews": make_column(
                -1, 0, 1, 2, 3, 50, 51, 2**31 - 1, data_type=pa.int32()
            ),
            "require_guest_phone_verification": make_column(True, False),
        }
    )


def reviews(random, n=1_200):
    return pa.table(
        {
            "row_id": random.sample(range(-50, 9_000), n),
            "id": _random_column(random, n, range(-5, 1_500)),
            "listing_id": _random_column(
                random, n, [*range(-3, 300), 2**62 + 1], hot=7
            ),
            "date": _random_column(
                random,
                n,
                _days(date(2015, 12, 1), 40, 15) + _days(date(2018, 11, 6), 26, 14),
            ),
            "reviewer_id": _random_column(random, n, range(-2, 400), hot=7),
            "reviewer_name": _random_column(random, n, NAMES),
            "comments": _random_column(random, n, COMMENTS),
            "loaded_at": [
                datetime(2015, 10, 1) + timedelta(hours=random.randrange(37_000))
                for _ in range(n)
            ],
        }
    )


def review_labels(random, n=900):
    return pa.table(
        {
            "review_id": random.choices(range(700), k=n),
            "is_positive": _random_column(random, n, [True, False]),
        }
    )


def timing_samples(random):
    rows = []
    queries = [
        "Query 1",
        "Query 6",
        "Query 6 Index",
        "Query 6 Index Index",
        ' odd, "one"\n',
        "instant",
        "instant Index",
    ]
    for run_id in range(14):
        for query in queries:
            for target in random.sample(["GCP", "AWS", "Azure", "gcp"], 3):
                for rep in range(1, random.choice([1, 2, 3, 6])):
                    delay = timedelta(
                        hours=random.choice([6, 26, 600]),
                        minutes=random.choice([0, 59]),
                    )
                    start = datetime(2019, 3, 9) + delay
                    durations = [-1, 0, 999, 1_000, 4_500, 9_000, 7_200_000_001]
                    micros = 0 if "instant" in query else random.choice(durations)
                    end = (
                        None
                        if random.random() < 0.1
                        else start + timedelta(microseconds=micros)
                    )
                    row = (
                        run_id,
                        query,
                        target,
                        rep,
                        start,
                        end,
                        random.choice([None, -1, -4, 3]),
                    )
                    rows += [row] * random.choice([1, 2])
    random.shuffle(rows)
    columns = [
        "run_id",
        "query",
        "target",
        "rep",
        "started_at",
        "ended_at",
        "result_count",
    ]
    return pa.table(
        {
            name: pa.array(values, pa.int32() if name == "rep" else None)
            for name, values in zip(columns, zip(*rows))
        }
    )


def csv_records(random, n=500):
    typical_values = {
        "price": "$85",
        "minimum_nights_avg_ntm": "1.0",
        "number_of_reviews": "0",
        "id": "12",
    }
    headers = [random.choice(HEADERS) for _ in range(n)]

    def make_cells(header):
        values = [
            typical_values.get(name) if random.random() < 0.5 else random.choice(CELLS)
            for name in [*header, "surplus"]
        ]
        return values[
            : random.choice(
                [0, 2, len(header), len(header), len(header), len(header) + 1]
            )
        ]

    files = [f"file {random.randrange(5)}.csv" for _ in range(n)]
    return pa.table(
        {
            "record_id": range(n),
            "source_file": files,
            "headers": headers,
            "cells": list(map(make_cells, headers)),
        }
    )


def _csv_text(random, header, records):
    buffer = io.StringIO()
    buffer.write(random.choice(["", "", "\ufeff", "\ufeff\r\n"]))
    for record in [header, *records]:
        line = io.StringIO()
        csv.writer(
            line, quoting=random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        buffer.write(
            line.getvalue().removesuffix("\r\n") + random.choice(["\n", "\r\n", "\n\n"])
        )
    return (
        buffer.getvalue().rstrip("\r\n") if random.random() < 0.3 else buffer.getvalue()
    )


def _json_object(members):
    return "{" + ",\n ".join(f'"{name}": {value}' for name, value in members) + "}"


def import_files(random):
    files = {}
    for dataset, headers in FILE_HEADERS.items():
        file_names = [
            "a b.csv",
            "_under.csv",
            ".dot.csv",
            "100%[1]{x}*.csv",
            "né.csv",
            "older/deep/x.csv",
            "x=1/y.csv",
        ]
        file_names += [
            "UPPER.CSV",
            "copy.csv.bak",
            "copy.7z",
            "_notes",
            *(f"{i}.csv" for i in range(8)),
        ]
        for name in file_names:
            header = random.choice(headers)
            lengths = random.choices(
                [1, len(header), len(header), len(header) + 2], k=random.randrange(30)
            )
            files[f"{dataset}/{name}"] = _csv_text(
                random, header, [random.choices(CELLS, k=length) for length in lengths]
            )
        files |= {
            f"{dataset}/empty.csv": "",
            f"{dataset}/bom.csv": "\ufeff",
            f"{dataset}/header.csv": "id,date\r\n\r\n",
        }
        documents = [
            _json_object((name, random.choice(JSON_VALUES)) for name in headers[0])
            for _ in range(25)
        ]
        documents += [
            '{"host": {"id": 5000000001, "name": "Ada"}, "geo": {"coordinates": [-122.5, 45]}, "amenities": [null, 1]}',
            '{"host": {"id": "5", "name": 5, "Name": "x"}, "geo": {"coordinates": ["1", null]}, "amenities": "[1]"}',
            '{"host": [{"id": 1}], "geo": {"coordinates": {"0": 1}}, "amenities": {}, "Host": {"id": 2}}',
            '{"host": {"id": 1.5}, "geo": {"coordinates": [1e1]}, "amenities": [], "id": 1, "id": 2}',
            " {} ",
            '[{"id": 1}]',
        ]
        files |= {
            f"{dataset}/{i}.json": text
            for i, text in enumerate(documents + INVALID_JSON_OBJECTS)
        }
    timestamps = [
        datetime(2019, 1, 1) + timedelta(days=random.randrange(9)) for _ in files
    ]
    return pa.table(
        {
            "path": list(files),
            "modified_at": timestamps,
            "content": list(files.values()),
        }
    )


def json_exports(random):
    files = {}
    for dataset, headers in FILE_HEADERS.items():

        def make_object(keys):
            return _json_object(
                (key, random.choice(JSON_VALUES))
                for key in keys
                if random.random() < 0.9
            )

        texts = [
            " ["
            + ", ".join(make_object(headers[0] + ["other"]) for _ in range(25))
            + "]\n"
            for _ in range(4)
        ]
        texts += [
            _json_object(
                (name, make_object([*range(24), "x"]))
                for name in headers[0] + ["other"]
            )
            for _ in range(4)
        ]
        texts += [
            "[]",
            "{}",
            "[{}, {}]",
            '{"id": {}}',
            '{"id": {"0": null}}',
            '[{"id": 1}, 5]',
            '[{"id": 1}, null]',
        ]
        texts += [
            '{"id": {"0": 1}, "date": 5}',
            '{"id": {"0": 1}, "date": null}',
            texts[0][:-9],
            *INVALID_JSON_OBJECTS,
        ]
        files |= {f"{i:02d}{dataset}.json": text for i, text in enumerate(texts)}
        files |= dict.fromkeys(
            [
                f"{dataset}.json",
                f"old_1{dataset}.json",
                f"1{dataset}.json.bak",
                f"٣{dataset}.json",
            ],
            texts[0],
        )
    return pa.table({"file_name": list(files), "content": list(files.values())})


def _urls():
    typical_urls = [
        f"https://data.example.com:8443/são paulo/{i}/{dataset}.csv.gz{suffix}"
        for i, suffix in enumerate(["", "", "", "?dl=1", "#top", ".bak", "", ""])
        for dataset in ("listings", "calendar", "reviews")
    ]
    unsafe_urls = [
        f"https://example.com{suffix}"
        for suffix in ("", "?to=/x", "/../../out.gz", "/a/")
    ]
    return [
        *typical_urls,
        *unsafe_urls,
        typical_urls[0] + "?again",
        "",
        "https://example.com/100%/" + "long" * 99,
    ]


def catalogue_pages(random, n=25):
    def make_row():
        links = "".join(
            f'<a href="{url}">x</a>\n'
            for url in random.sample(_urls(), random.choice([0, 1, 1, 1, 2]))
        )
        css_class = random.choice(["archived", "archived", "archived", "current"])
        return f'<tr class="{css_class}"><td>{links}</td></tr><a href="https://example.com/between">x</a>'

    def make_sections():
        return "".join(
            "<h2>City</h2>" + "".join(make_row() for _ in range(random.randrange(8)))
            for _ in range(4)
        )

    container = '<div class="contentContainer">'
    pages = [
        make_sections()
        + container
        + make_row()
        + make_sections()
        + container
        + make_sections()
        for _ in range(n - 4)
    ]
    timestamps = [
        datetime(2019, 1, 1) + timedelta(days=random.randrange(9)) for _ in range(n)
    ]
    html = [*pages, None, "", make_sections(), container]
    return pa.table(
        {
            "page_id": range(n),
            "url": ["https://example.com"] * n,
            "fetched_at": timestamps,
            "html": html,
        }
    )


def archive_files(random):
    header = ["id", "city", "property_type", "bedrooms", "listing_id", "date"]

    def make_body():
        ids = ["1", "2.0", "3e0", "$4", "100000000300001043", "2.5", ""]
        choices = [
            ids,
            ["Portland", "Salem"],
            ["House"],
            ["3", "4.0", "3000000000"],
            ids,
            ["2019-09-14", "2019-02-30"],
        ]
        records = [
            list(map(random.choice, choices)) for _ in range(random.choice([0, 2, 5]))
        ]
        valid_body = gzip.compress(_csv_text(random, header, records).encode(), mtime=0)
        corrupt_bodies = [
            valid_body[:-3],
            valid_body[:-8] + bytes(8),
            b"not gzip",
            b"",
            valid_body + b"junk",
        ]
        return random.choice(corrupt_bodies) if random.random() < 0.3 else valid_body

    urls = _urls()[:2] + _urls()[4:]
    return pa.table({"url": urls, "body": [make_body() for _ in urls]})


def neighbourhood_shapes(random):
    def make_ring(x, y, radius, n_vertices):
        angles = [2 * math.pi * (i + 0.1) / n_vertices for i in range(n_vertices)]
        radii = [radius * random.uniform(0.5, 1) for _ in angles]
        points = [
            [x + r * math.cos(angle), y + r * math.sin(angle)]
            for angle, r in zip(angles, radii)
        ]
        return points + points[:1]

    def make_polygon(radius):
        return [
            make_ring(-122.6, 45.5, radius, 9),
            make_ring(-122.6, 45.5, radius / 3, 4),
        ]

    geometries = [
        {"type": "Polygon", "coordinates": make_polygon(radius)}
        for radius in (0.0005, 0.001, 0.002, 3)
    ]
    geometries += [
        {
            "type": "MultiPolygon",
            "coordinates": [
                make_polygon(0.001),
                make_polygon(0.001),
                [make_ring(0, 0, 1, 5)],
            ],
        },
        {
            "coordinates": [
                [[-181, -91, 5], [181, -91, 5], [181, 50, 5], [-181, 50, 5]]
            ],
            "type": "Polygon",
        },
        {"type": "MultiLineString", "coordinates": make_polygon(0.002)},
        {"type": "Polygon", "coordinates": [[[-130, 40], [-110, None], [-120, 50]]]},
        {"type": "Polygon", "coordinates": [make_polygon(0.002)]},
        {"type": "Polygon", "coordinates": []},
        {"type": "Polygon", "coordinates": [[]]},
    ]
    texts = [
        *map(json.dumps, geometries),
        None,
        '{"type": "Polygon", "coordinates": [[[0, 0',
    ]
    names = [random.choice(["Docks", None]) for _ in texts]
    return pa.table(
        {
            "shape_id": range(len(texts)),
            "city": ["Salem"] * len(texts),
            "neighbourhood": names,
            "geojson": texts,
        }
    )

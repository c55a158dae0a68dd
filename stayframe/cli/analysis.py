"""Commands that query tables, train models and benchmark platforms."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace

from stayframe.cli.common import (
    DATA_ARG,
    OUTPUT_ARG,
    argument,
    command,
    deliver,
    session,
    show,
    table,
    get_output_table,
)
from stayframe.models import homes, sentiment
from stayframe.plans import questions, reviews, timings
from stayframe.plans.search import PatternRule, match_patterns, search_amenities
from stayframe.plans.suite import run_suite, read_suite_tables
from stayframe.registry import named_queries
from stayframe.storage.element_index import InvertedIndex
from stayframe.storage.folders import is_folder


@command("list")
def list_queries(args: Namespace) -> None:
    """List the named queries."""
    for name, query_func in named_queries().items():
        print(f"{name:30} {query_func.__doc__}")


@command(
    "query",
    argument("name", choices=named_queries(), metavar="name"),
    DATA_ARG,
    OUTPUT_ARG,
)
def query(args: Namespace) -> None:
    """Run a named query."""
    deliver(args, named_queries()[args.name](session(), args.data))


@command(
    "count",
    argument("--city", default=questions.CITY),
    argument(
        "--zip-range",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="used instead of the city",
    ),
    argument("--bedrooms-above", type=int, default=2),
    DATA_ARG,
)
def count(args: Namespace) -> None:
    """Count the large listings in a city or zip code range."""
    location_filters = {"zip_range": args.zip_range, "city": args.city}
    show(
        questions.count_large_listings(
            table(args, "listings"),
            bedrooms_above=args.bedrooms_above,
            **location_filters,
        )
    )


@command(
    "stays",
    argument("price", type=int, help="the most that a night may cost"),
    argument("nights", type=int, help="the listing's minimum stay"),
    DATA_ARG,
    OUTPUT_ARG,
)
def stays(args: Namespace) -> None:
    """List the stays within a budget, cheapest first."""
    deliver(
        args,
        questions.rank_stays_by_price(
            table(args, "listings"), {args.price: args.nights}
        ).orderBy("position"),
    )


@command(
    "latest-reviews",
    argument("--city", default=questions.CITY),
    argument("--property-type", default="House"),
    argument("--bedrooms-above", type=int, default=3),
    DATA_ARG,
    OUTPUT_ARG,
)
def latest_reviews(args: Namespace) -> None:
    """Find the latest review for each large home in a city."""
    filters = {
        "city": args.city,
        "property_type": args.property_type,
        "bedrooms_above": args.bedrooms_above,
    }
    deliver(
        args,
        questions.latest_reviews(
            table(args, "listings"), table(args, "reviews"), **filters
        ),
    )


@command("search", argument("words", nargs="+"), DATA_ARG, OUTPUT_ARG)
def search(args: Namespace) -> None:
    """Find listings whose reviews contain any of the given words."""
    deliver(args, reviews.search_comments(table(args, "reviews"), args.words))


@command(
    "match",
    argument("column"),
    argument("pattern"),
    argument("--ignore-case", action="store_true"),
    DATA_ARG,
    OUTPUT_ARG,
)
def match(args: Namespace) -> None:
    """Show regex matches in a text column of the listings table."""
    rule = PatternRule(args.pattern, args.column, args.pattern, args.ignore_case)
    deliver(args, match_patterns(table(args, "listings"), [rule]))


@command("amenities", argument("names", nargs="+"), DATA_ARG, OUTPUT_ARG)
def amenities(args: Namespace) -> None:
    """Refresh the amenities index with new loads, then find imported listings with any of the given amenities."""
    index = InvertedIndex(get_output_table(args, "listings"), "amenities")
    index.refresh()
    deliver(args, search_amenities(index, {", ".join(args.names): args.names}))


@command(
    "learn",
    argument("subject", choices=["prices", "strictness", "sentiment"]),
    argument("model", help="where to store the model"),
    DATA_ARG,
    OUTPUT_ARG,
)
def learn(args: Namespace) -> None:
    """Train and save a model, then score every listing or review with it."""
    if args.subject == "sentiment":
        model = sentiment.train_sentiment(
            table(args, "reviews"), table(args, "review_labels"), args.model
        )
        deliver(args, sentiment.score_reviews(table(args, "reviews"), model))
    else:
        predict = (
            homes.predict_prices
            if args.subject == "prices"
            else homes.predict_strictness
        )
        deliver(args, predict(table(args, "listings"), args.model))


def _parse_target(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not (name and location):
        raise ArgumentTypeError(f"expected NAME=LOCATION, not {text!r}")
    return name, location


@command(
    "suite",
    argument(
        "targets",
        type=_parse_target,
        nargs="+",
        metavar="NAME=LOCATION",
        help="a platform and its data folder",
    ),
    argument(
        "--output",
        required=True,
        help="the folder for reports, results and timing samples",
    ),
    argument("--data", help="first copy this folder's tables to every target"),
    argument("--repetitions", type=int, default=1),
    argument(
        "--join-repetitions", type=int, help="for the two joins, if it is to differ"
    ),
    argument(
        "--no-layouts",
        dest="with_layouts",
        action="store_false",
        help="don't time the joins on bucketed copies",
    ),
    argument(
        "--drop-tables", action="store_true", help="drop the targets' tables afterwards"
    ),
)
def suite(args: Namespace) -> None:
    """Benchmark the standard queries on each target and write the reports."""
    tables = read_suite_tables(session(), args.data) if args.data else {}
    options = {
        name: getattr(args, name)
        for name in ("repetitions", "join_repetitions", "with_layouts", "drop_tables")
    }
    show(
        run_suite(
            session(), dict(args.targets), args.output, tables, **options
        ).orderBy("query", "target")
    )


@command(
    "compare",
    argument("results", help="the suite's output folder, or one CSV file of results"),
    argument("--platforms", nargs="+", default=timings.PLATFORMS),
)
def compare(args: Namespace) -> None:
    """Summarize benchmark results as mean seconds per query and platform."""
    spark = session()
    results_path = (
        f"{args.results}/results" if is_folder(spark, args.results) else args.results
    )
    show(
        timings.compare_platforms(
            timings.read_result_file(spark, results_path), args.platforms
        ).orderBy("query")
    )

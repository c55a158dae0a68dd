"""Commands that run the streaming jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from stayframe.cli.common import (
    DATA_ARG,
    KIND_ARG,
    argument,
    command,
    session,
    show,
    table,
    get_output_table,
)
from stayframe.schemas import FIELDS
from stayframe.streaming.imports import FolderImport, LinkQueue
from stayframe.streaming.job import StreamJob
from stayframe.streaming.listings import ListingHistory
from stayframe.streaming.monitors import LatencyWindows, PolicyShares
from stayframe.streaming.reviews import CurrentReviews, DailyReviews, LatestReviews
from stayframe.streaming.travellers import Leaderboard, Trips

JOBS = {
    "current-reviews": CurrentReviews,
    "latest-reviews": LatestReviews,
    "daily-reviews": DailyReviews,
    "leaderboard": Leaderboard,
    "trips": Trips,
    "listing-history": ListingHistory,
    "policy-shares": PolicyShares,
    "latency-windows": LatencyWindows,
    "link-queue": LinkQueue,
}

_STREAMING_ARGS = (
    argument("inbox"),
    argument(
        "--home",
        required=True,
        help="the job's own folder, for its progress and its tables",
    ),
    argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; by default catch up and stop",
    ),
)


@command("watch", KIND_ARG, *_STREAMING_ARGS, DATA_ARG)
def watch(args: Namespace) -> None:
    """Watch a folder and import new CSV files as they arrive."""
    job = FolderImport(
        session(),
        args.home,
        args.inbox,
        FIELDS[args.kind],
        get_output_table(args, args.kind),
    )
    _run_streaming_job(job, job.arrivals(), args.every)


@command(
    "stream",
    argument("job", choices=JOBS),
    *_STREAMING_ARGS,
    argument(
        "--batch-bytes",
        type=int,
        default=100 << 30,
        help="work off a backlog in batches of about this size",
    ),
    argument("--data", help="the folder of tables, for a job that looks up listings"),
)
def stream(args: Namespace) -> None:
    """Run a streaming job on a folder of Parquet files. At least one file must exist for schema inference."""
    spark = session()
    needs_listings = JOBS[args.job] is LatestReviews
    if needs_listings and not args.data:
        raise SystemExit(f"stayframe: {args.job} needs --data for the listings")
    static_tables = [table(args, "listings")] if needs_listings else []
    reader = spark.readStream.schema(spark.read.parquet(args.inbox).schema)
    stream_df = reader.option("maxBytesPerTrigger", args.batch_bytes).parquet(
        args.inbox
    )
    _run_streaming_job(
        JOBS[args.job](spark, args.home, *static_tables), stream_df, args.every
    )


def _run_streaming_job(job: StreamJob, stream_df: DataFrame, every: str | None) -> None:
    if every:
        job.start(stream_df, processingTime=every)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream_df)
        show(job.result())

"""Run the monthly refresh or one of its jobs, a stream or a single query from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.cleaning import conform_to_schema
from touchline.operators.totals import Outcomes
from touchline.plans.ingest import ingest_folder
from touchline.plans.load import MATCH_TABLE, rebuild_match_table, register_lake
from touchline.plans.refresh import RefreshTargets, full_refresh
from touchline.plans.transform import STATS_TABLE, publish_season_stats
from touchline.session import create_cluster_session, create_local_session
from touchline.sources import tables
from touchline.sources.landing import ENCODINGS, UTF_8
from touchline.sources.versioned import resolve_current_path
from touchline.sources.warehouse import Warehouse, discarding_scratch
from touchline.streaming import feed, ingest

_QUERY_PACKAGES = (
    "plans",
    "dashboard",
    "quality",
    "updates",
    "streaming",
    "league",
    "betting",
    "ratings",
    "models",
)

# Maps each stream name to its job factory and the readers for the inputs passed after the warehouse argument.
_STREAMS = {
    "lake": (ingest.keep_lake_current, [tables.stream_downloads]),
    "archive": (feed.archive_updates, [tables.stream_updates]),
    "matches": (
        feed.keep_matches_current,
        [tables.read_matches, tables.stream_updates],
    ),
    "season-stats": (
        feed.keep_season_stats_current,
        [tables.read_matches, tables.stream_updates],
    ),
    "feed-health": (feed.watch_feed_health, [tables.stream_updates]),
    "score-alerts": (
        feed.alert_on_score_corrections,
        [tables.read_matches, tables.stream_updates],
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        import_module(f"touchline.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not as spark-submit says",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], None],
        writes_tables: bool = True,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if writes_tables:
            subparser.add_argument(
                "--warehouse", required=True, help="folder that holds the tables"
            )
            subparser.add_argument(
                "--database",
                default="football",
                help="catalog database that names them",
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="folder of downloaded CSV files")
    source_group.add_argument("--data", help="data folder with a table of downloads")
    for target in fields(RefreshTargets):
        refresh_parser.add_argument("--" + target.name.replace("_", "-"))

    ingest_parser = add_command("ingest", _ingest, writes_tables=False)
    ingest_parser.add_argument(
        "landing", help="a downloaded CSV file, or a folder of them"
    )
    ingest_parser.add_argument(
        "lake", help="the folder whose content is replaced by their rows"
    )
    for command_parser in (refresh_parser, ingest_parser):
        command_parser.add_argument(
            "--encoding",
            choices=ENCODINGS,
            default=UTF_8,
            help="that of the landed files",
        )

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "lake", help="folder of Parquet files with the match columns"
    )
    load_parser.add_argument("--match-table", default=MATCH_TABLE)
    load_parser.add_argument(
        "--partition-by", choices=["Date", "Season"], default="Date"
    )

    transform_parser = add_command("transform", _transform)
    transform_parser.add_argument(
        "source", help="the match table: a catalog name, or what --format loads"
    )
    transform_parser.add_argument(
        "--format", help="a Spark data source, such as parquet or a warehouse connector"
    )
    transform_parser.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )
    transform_parser.add_argument("--stats-table", default=STATS_TABLE)
    transform_parser.add_argument(
        "--outcomes",
        choices=[mode.value for mode in Outcomes],
        default=Outcomes.RESULT_CODE.value,
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--data", required=True, help="data folder with the input tables"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, for example every '1 minute'"
    )

    query_parser = add_command("query", _query, writes_tables=False)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="data folder with the input tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    add_command("list", _list, writes_tables=False)
    return parser


def _create_session(args: argparse.Namespace) -> SparkSession:
    return create_local_session(args.local) if args.local else create_cluster_session()


def _create_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_session(args), args.warehouse, args.database)


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild the lake, the match table and the season statistics from the downloads."""
    warehouse = _create_warehouse(args)
    downloads = args.landing or tables.read_downloads(warehouse.spark, args.data)
    overrides = {
        target.name: value
        for target in fields(RefreshTargets)
        if (value := getattr(args, target.name))
    }
    full_refresh(
        downloads,
        warehouse,
        replace(RefreshTargets.inside(warehouse), **overrides),
        encoding=args.encoding,
    )


def _ingest(args: argparse.Namespace) -> None:
    """Ingest downloaded CSV files into the lake as typed Parquet."""
    ingest_folder(_create_session(args), args.landing, args.lake, args.encoding)


def _load(args: argparse.Namespace) -> None:
    """Rebuild the partitioned match table from the lake."""
    warehouse = _create_warehouse(args)
    register_lake(warehouse, args.lake)
    rebuild_match_table(
        warehouse, match_table=args.match_table, partition_by=args.partition_by
    )


def _transform(args: argparse.Namespace) -> None:
    """Publish the season statistics of a match table that is already loaded."""
    warehouse = _create_warehouse(args)
    source = (
        resolve_current_path(warehouse.spark, args.source)
        if args.format == "parquet"
        else args.source
    )
    matches = tables.read_source(
        warehouse.spark, source, args.format, dict(args.option)
    )
    publish_season_stats(
        warehouse, conform_to_schema(matches), args.stats_table, Outcomes(args.outcomes)
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    warehouse = _create_warehouse(args)
    create_job, readers = _STREAMS[args.name]
    job = create_job(warehouse, *[read(warehouse.spark, args.data) for read in readers])
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _query(args: argparse.Namespace) -> None:
    """Run one query against a data directory."""
    with discarding_scratch():
        result = discover_queries()[args.name](_create_session(args), args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


def _list(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")

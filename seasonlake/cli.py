"""Command-line interface with one subcommand per job. See ``python -m seasonlake --help``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from seasonlake import model, plans
from seasonlake.catalog import DATASETS, CatalogStore, open_catalog
from seasonlake.jobs import archive, load, maintenance, publish, snapshots
from seasonlake.jobs.collect import collect_and_load, recover_failed_years
from seasonlake.jobs.failed_years import FailedYearLedger
from seasonlake.jobs.replay import replay_failed_fetches
from seasonlake.operators import reports, titles, totals
from seasonlake.operators.batches import load_errors
from seasonlake.session import build_session
from seasonlake.sources.ledgers import LedgerFolder
from seasonlake.sources.saved_files import read_saved_files
from seasonlake.sources.stop_words import read_stop_words
from seasonlake.sources.tables import DataFolder
from seasonlake.streaming import monitors
from seasonlake.streaming.landing import LandingZone
from seasonlake.streaming.loader import start_catalog_load

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the queries in :mod:`seasonlake.plans`, keyed by ``module.function``."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if not module_info.name.endswith("_sql"):
            module = import_module(f"{plans.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[f"{module_info.name}.{name}"] = function
    return queries


def _folder(help_text: str, required: bool = True) -> dict:
    return {"metavar": "PATH", "required": required, "help": help_text}


_OPTIONS = {
    "--data": _folder("folder of the landed Parquet tables"),
    "--catalog": _folder("catalog folder"),
    "--ledgers": _folder("folder of the error ledgers"),
    "--output": _folder("folder to write to"),
    "--files": _folder("saved files: <run_id>/<kind>.json, or a Parquet table of them"),
    "--snapshots": _folder("folder of collected snapshots", required=False),
    "--landing": _folder("folder in which increments land"),
    "--checkpoint": _folder("folder for the stream's progress and state"),
    "--stop-words": _folder(
        "text file with one word a line; default: English", required=False
    ),
    "--save": _folder(
        "write the whole result to this new Parquet folder", required=False
    ),
    "--years": {"nargs": 2, "type": int, "metavar": ("FIRST", "LAST")},
    "--media-type": {"choices": model.MEDIA_TYPES, "default": model.DEFAULT_MEDIA_TYPE},
    "--media-types": {
        "nargs": "+",
        "choices": model.MEDIA_TYPES,
        "default": model.MEDIA_TYPES,
    },
    "--year": {"type": int, "default": model.DEFAULT_REPORT_YEAR},
    "--theme": {"default": model.DEFAULT_THEME},
    "--limit": {"type": int, "default": 30, "help": "number of words"},
    "--size": {"type": int, "default": 20, "help": "number of items"},
    "--seed": {"type": int, "default": 0},
    "--years-per-commit": {
        "type": int,
        "help": "commit in steps of listing years; default: once",
    },
    "--interval": {
        "help": "keep running, for instance every '5 minutes'; default: catch up"
    },
    "--state-partitions": {
        "type": int,
        "help": "fixed for good by a stream's first start",
    },
    "--from-run": {
        "type": int,
        "help": "do not even read the listings of earlier runs",
    },
    "--by-year": {
        "action": "store_true",
        "help": "commit each listing year on its own",
    },
    "--second-tries": {
        "choices": ("replay_responses", "followup_responses"),
        "default": "replay_responses",
        "help": "the table that holds them",
    },
    "--distinct-details": {
        "action": "store_true",
        "help": "never repeat a stored detail row",
    },
    "--reject-records": {
        "action": "store_true",
        "help": "hold back bad records, not batches",
    },
    "table": {"choices": ("fetch_health", "listing_progress")},
    "statement": {"help": "Spark SQL over the 14 tables"},
    "name": {
        "choices": get_builtin_queries(),
        "metavar": "NAME",
        "help": "see the command queries",
    },
}
_LOAD_FLAGS = ("--distinct-details", "--reject-records")
_COLLECT_OPTIONS = ("--catalog", "--ledgers", "--media-type", *_LOAD_FLAGS)
_STREAM_OPTIONS = ("--landing", "--checkpoint", "--interval")
_COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _build_load_options(args: Arguments) -> load.LoadOptions:
    return load.LoadOptions(
        distinct_details=args.distinct_details,
        reject_whole_batches=not args.reject_records,
    )


def _get_year_range(
    args: Arguments, default: tuple[int, int] = model.DEFAULT_YEARS
) -> tuple[int, int]:
    return tuple(args.years or default)


def _get_row_counts(store: CatalogStore) -> DataFrame:
    """Return row counts per dataset. They come from Parquet metadata, so this is cheap at scale."""
    counts_df = totals.count_table_rows({"current": store.catalog()}, DATASETS)
    return counts_df.drop("state").orderBy("table_name")


def _raise_on_failed_years(failed_years: Mapping[int, str]) -> None:
    """Exit with a non-zero status if any year failed, so a scheduler can detect a partial load."""
    if failed_years:
        lines = [f"{year}: {error}" for year, error in sorted(failed_years.items())]
        raise SystemExit(
            "\n".join(["These years wait for the command recover:", *lines])
        )


@_register_command(
    "collect", "--data", "--years", "--by-year", "--from-run", *_COLLECT_OPTIONS
)
def _collect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load landed tag lists and listings into a catalog."""
    data = DataFolder(spark, args.data)
    listings_df = data.listing_responses
    store = collect_and_load(
        data.taxonomy_responses,
        (
            listings_df
            if args.from_run is None
            else listings_df.filter(listings_df["run_id"] >= args.from_run)
        ),
        args.catalog,
        args.ledgers,
        _get_year_range(args),
        args.media_type,
        _build_load_options(args),
        by_year=args.by_year,
    )
    _raise_on_failed_years(
        FailedYearLedger(LedgerFolder(spark, args.ledgers), args.media_type).errors()
    )
    return _get_row_counts(store)


@_register_command("recover", *_COLLECT_OPTIONS)
def _recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload the years that collect failed to write, using its saved batches."""
    store = CatalogStore(spark, args.catalog)
    _raise_on_failed_years(
        recover_failed_years(
            store, args.ledgers, args.media_type, _build_load_options(args)
        )
    )
    return _get_row_counts(store)


@_register_command(
    "load", "--data", "--catalog", "--ledgers", "--years-per-commit", *_LOAD_FLAGS
)
def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally load unprocessed records into a catalog."""
    store = CatalogStore(spark, args.catalog)
    records_df = DataFolder(spark, args.data).listing_records
    if args.years_per_commit is None:
        load.load_batches(
            store, load.get_unloaded_rows(store, records_df), _build_load_options(args)
        )
    else:
        load.load_by_year(
            store,
            records_df,
            _build_load_options(args),
            years_per_commit=args.years_per_commit,
        )
    LedgerFolder(spark, args.ledgers).write(
        "load_errors", load_errors(load.get_batch_log(store))
    )
    return _get_row_counts(store)


@_register_command("import", "--data", "--catalog")
def _import(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append an exported catalog to a catalog directory without transforming it."""
    store = CatalogStore(spark, args.catalog)
    load.import_catalog(store, DataFolder(spark, args.data).catalog)
    return _get_row_counts(store)


@_register_command("replay", "--data", "--second-tries", *_COLLECT_OPTIONS)
def _replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge records recovered by fetch retries and log the remaining failures."""
    return replay_failed_fetches(
        getattr(DataFolder(spark, args.data), args.second_tries),
        args.ledgers,
        args.catalog,
        media_type=args.media_type,
        options=_build_load_options(args),
    ).residual


@_register_command(
    "snapshot", "--data", "--files", "--output", "--ledgers", "--years", "--media-type"
)
def _snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save a snapshot for each run that does not have one yet."""
    records_df = snapshots.collect_or_reuse(
        read_saved_files(spark, args.files),
        DataFolder(spark, args.data).listing_responses,
        args.output,
        args.ledgers,
        _get_year_range(args),
        args.media_type,
    )
    return records_df.groupBy("origin").count()


@_register_command("load-snapshots", "--files", "--snapshots", *_COLLECT_OPTIONS)
def _load_snapshots(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load saved snapshots into a catalog."""
    files_df = read_saved_files(spark, args.files)
    store = snapshots.load_snapshots(
        files_df,
        args.catalog,
        args.ledgers,
        args.snapshots,
        _build_load_options(args),
        args.media_type,
    )
    return _get_row_counts(store)


@_register_command(
    "backfill", "--data", "--output", "--ledgers", "--years", "--media-types"
)
def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Archive the full history of raw listings and show coverage gaps."""
    responses_df = DataFolder(spark, args.data).listing_responses
    default_years = model.HISTORY_YEARS
    coverage_df = archive.backfill(
        responses_df,
        args.output,
        args.ledgers,
        _get_year_range(args, default_years),
        args.media_types,
    )
    return coverage_df.filter("state != 'complete'")


@_register_command("archive", "--data", "--output")
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive the latest batch of records for each season."""
    archive.archive_batches(DataFolder(spark, args.data).listing_records, args.output)


@_register_command("salvage", "--catalog")
def _salvage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the well-formed records from quarantined batches."""
    return maintenance.reprocess_quarantine(CatalogStore(spark, args.catalog)).log


@_register_command("compact", "--catalog")
def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deduplicate the detail tables."""
    store = CatalogStore(spark, args.catalog)
    maintenance.deduplicate_details(store)
    return _get_row_counts(store)


@_register_command("consolidate", "--catalog")
def _consolidate(spark: SparkSession, args: Arguments) -> None:
    """Compact the files from many small commits and list the directories no longer in use."""
    store = CatalogStore(spark, args.catalog)
    maintenance.consolidate(store)
    print("\n".join(store.unused_folders()))


@_register_command("scores", "--data", "--catalog", "--output")
def _scores(spark: SparkSession, args: Arguments) -> None:
    """Upsert the latest scores into the scores table."""
    records_df = DataFolder(spark, args.data).listing_records
    maintenance.upsert_scores(
        records_df, open_catalog(spark, args.catalog), args.output
    )


@_register_command("stream", "--catalog", *_STREAM_OPTIONS, *_LOAD_FLAGS)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Stream record batches from the landing zone into a catalog."""
    records_df = LandingZone(spark, args.landing, model.LISTING_RECORDS).stream()
    start_catalog_load(
        records_df,
        args.catalog,
        args.checkpoint,
        args.interval,
        _build_load_options(args),
    ).awaitTermination()


@_register_command(
    "monitor", "table", "--output", "--state-partitions", *_STREAM_OPTIONS
)
def _monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a fetch monitoring table from the stream of landed responses."""
    start_monitor = {
        "fetch_health": monitors.start_fetch_health,
        "listing_progress": monitors.start_listing_progress,
    }[args.table]
    responses_df = LandingZone(spark, args.landing, model.LISTING_RESPONSES).stream()
    query = start_monitor(
        responses_df, args.output, args.checkpoint, args.interval, args.state_partitions
    )
    query.awaitTermination()
    return monitors.read_monitor(spark, args.output, args.table)


@_register_command(
    "count-tags", "--catalog", "--output", "--state-partitions", *_STREAM_OPTIONS
)
def _count_tags(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the yearly tag counts from the stream of landed records."""
    records_df = LandingZone(spark, args.landing, model.LISTING_RECORDS).stream()
    catalog = open_catalog(spark, args.catalog)
    monitors.start_tag_counts(
        records_df,
        catalog,
        args.output,
        args.checkpoint,
        args.interval,
        args.state_partitions,
    ).awaitTermination()
    return monitors.read_monitor(spark, args.output, "tag_counts")


@_register_command("reports", "--catalog", "--output", "--year", "--theme")
def _reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the nine standard reports."""
    catalog = open_catalog(spark, args.catalog)
    published_reports = publish.publish_reports(
        catalog, args.output, args.year, args.theme
    )
    return publish.compute_report_totals(published_reports)


@_register_command("words", "--catalog", "--stop-words", "--limit", "--save")
def _words(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the most common title words."""
    stop_words = read_stop_words(spark, args.stop_words)
    return titles.top_words(
        open_catalog(spark, args.catalog).anime, stop_words, args.limit
    )


@_register_command("sample", "--catalog", "--seed", "--size", "--save")
def _sample(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a random sample of items."""
    return reports.sample_items(open_catalog(spark, args.catalog), args.seed, args.size)


@_register_command("sql", "statement", "--catalog", "--save")
def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL on a catalog."""
    open_catalog(spark, args.catalog).register_views()
    return spark.sql(args.statement)


@_register_command("query", "name", "--data", "--save")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in query on a data directory."""
    return get_builtin_queries()[args.name](spark, args.data)


def describe_queries() -> str:
    """List each built-in query with the first line of its docstring."""
    return "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in get_builtin_queries().items()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seasonlake")
    parser.add_argument(
        "--rows", type=int, default=50, help="number of result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, save=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        handler=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.handler is None:
        print(describe_queries())
        return
    spark = SparkSession.getActiveSession() or build_session()
    result = args.handler(spark, args)
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=60)

"""The command line. Master, memory, catalogs and ``spark.checkpoint.dir`` come from ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import JOBS
from martwright.operators.stacking import union_all
from martwright.plans.fact import FACT_TABLE
from martwright.plans.fact_files import MAX_ROWS_PER_FILE, compact_fact
from martwright.plans.incremental import (
    apply_deletions,
    backfill_periods,
    compare_loads,
    refresh_fact,
)
from martwright.plans.load import load_mart, row_counts
from martwright.plans.order_book import SharedSources
from martwright.plans.release_versions import upsert_releases
from martwright.sources import STANDARD_NAMES, Naming, Source, Sources, Target
from martwright.sources.catalog import drop_scratch_namespaces
from martwright.sources.compaction import MIN_FILES, compact
from martwright.sources.tables import resolve_namespace, read_folder_tables
from martwright.streaming import Feed
from martwright.streaming.activity import track_daily_activity
from martwright.streaming.fact_feed import append_fact
from martwright.streaming.history_feed import track_release_history
from martwright.streaming.open_quantity import track_open_quantity
from martwright.streaming.reschedules import track_reschedules
from martwright.streaming.shipment_match import match_shipments
from martwright.workspace import remove_scratch

STREAMS = {
    job.__name__: job
    for job in (
        append_fact,
        track_release_history,
        track_open_quantity,
        track_daily_activity,
        track_reschedules,
        match_shipments,
    )
}

DIFF_TABLE = "fact_load_diff"

_CONVERTERS = {date: date.fromisoformat, int: int, float: float, str: str}


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_args(argv)
    if options.command == "list":
        print(format_job_list())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"martwright {options.command}").config(
        "spark.ui.enabled", "false"
    )
    with (
        builder.enableHiveSupport() if options.hive else builder
    ).getOrCreate() as spark:
        try:
            execute(spark, options).show(truncate=60)
        finally:
            drop_scratch_namespaces(spark)
            remove_scratch(spark)


def execute(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Execute a parsed command and return the data it wrote, or a summary of it."""
    if options.needs_lasting_catalog and _catalog_forgets(spark, options.target):
        raise SystemExit(
            f"{options.command} builds on tables of earlier runs; use --hive or a catalog that keeps them"
        )
    return options.run(
        spark,
        Target.create(spark, options.target, options.format, _resolve_naming(options)),
        options,
    )


def format_job_list() -> str:
    jobs = {**JOBS, **{f"stream {name}": job for name, job in STREAMS.items()}}
    return "\n".join(
        f"{name:34}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="martwright", description="Load, maintain and query the sales mart."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and streams")

    def add_command(
        name: str,
        handler: Callable,
        needs_persistence: bool = False,
        source_required: bool | None = True,
    ):
        subparser = subparsers.add_parser(name, help=inspect.getdoc(handler))
        subparser.set_defaults(run=handler, needs_lasting_catalog=needs_persistence)
        if source_required is not None:
            subparser.add_argument(
                "--source",
                required=source_required,
                help="a namespace, or a folder of <table>.parquet",
            )
        subparser.add_argument(
            "--target",
            required=True,
            help="the namespace to write to; created if need be",
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            help="parquet, orc, or an installed one such as iceberg",
        )
        subparser.add_argument(
            "--hive",
            action="store_true",
            help="use the Hive metastore as the session's catalog",
        )
        subparser.add_argument(
            "--names",
            metavar="FILE",
            help="a TOML file with this site's table and column names",
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            type=_assignment,
            metavar="TABLE=NAME",
            help="a source's own name",
        )
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="write nothing if a source or a column is missing",
    )
    load_parser.add_argument(
        "--keep-dimensions",
        action="store_true",
        help="resume a load that stopped in the fact stage",
    )
    load_parser.add_argument(
        "--by-period",
        action="store_true",
        help="divide the fact by period, ready for its upkeep",
    )
    run_parser = add_command("run", _run)
    run_parser.add_argument("jobs", nargs="+", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=VALUE",
        help="a parameter of a job",
    )
    refresh_parser = add_command("refresh", _refresh, needs_persistence=True)
    refresh_parser.add_argument(
        "--increment",
        required=True,
        help="a folder of <table>.parquet with the changed rows",
    )
    delete_parser = add_command("delete", _delete, needs_persistence=True)
    delete_parser.add_argument(
        "--keys",
        required=True,
        help="a folder of <table>.parquet with the keys of deleted rows",
    )
    backfill_parser = add_command("backfill", _backfill, needs_persistence=True)
    backfill_parser.add_argument("periods", nargs="+", metavar="PERIOD")
    diff_parser = add_command(
        "diff", _diff, needs_persistence=True, source_required=None
    )
    diff_parser.add_argument(
        "old", help="the table that holds the earlier load of the fact"
    )
    diff_parser.add_argument("new", help="the table that holds the later one")
    upsert_parser = add_command(
        "upsert", _upsert, needs_persistence=True, source_required=None
    )
    upsert_parser.add_argument("batch", help="Parquet files of release rows")
    stream_parser = add_command(
        "stream", _stream, needs_persistence=True, source_required=False
    )
    stream_parser.add_argument("job", choices=STREAMS, metavar="JOB")
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="the folder in whose subfolders the extracts land",
    )
    stream_parser.add_argument("--checkpoints", help="where the job keeps its progress")
    compact_parser = add_command(
        "compact", _compact, needs_persistence=True, source_required=None
    )
    compact_parser.add_argument("tables", nargs="+", metavar="TABLE")
    compact_parser.add_argument(
        "--min-files",
        type=int,
        default=MIN_FILES,
        help="small files that call for a rewrite",
    )
    compact_fact_parser = add_command(
        "compact-fact", _compact_fact, needs_persistence=True, source_required=None
    )
    compact_fact_parser.add_argument(
        "--max-rows",
        type=int,
        default=MAX_ROWS_PER_FILE,
        help="the most rows in a file",
    )
    return parser.parse_args(argv)


def _load(
    spark: SparkSession, target: Target, options: argparse.Namespace
) -> DataFrame:
    """register the sources, then overwrite the five dimensions and the fact table"""
    naming = target.naming
    namespace = resolve_namespace(spark, options.source, naming)
    flags = {
        name: getattr(options, name)
        for name in ("strict", "keep_dimensions", "by_period")
    }
    return row_counts(load_mart(spark, namespace, target, naming, **flags))


def _run(spark: SparkSession, target: Target, options: argparse.Namespace) -> DataFrame:
    """run jobs sequentially; if a job does not write its own output, save its result under the job name"""
    overrides = dict(options.set)
    param_names = {
        name for job in options.jobs for name in inspect.signature(JOBS[job]).parameters
    }
    if unknown := overrides.keys() - (
        param_names - {"spark", "source", "target", "naming"}
    ):
        raise SystemExit(
            f"there is no parameter {min(unknown)} in {', '.join(options.jobs)}"
        )
    sources = _sources(target, options)
    if len(options.jobs) == 1:
        return _run_job(options.jobs[0], sources, target, options)
    shared_sources = SharedSources(spark, sources)
    results = {
        job: _run_job(job, shared_sources, target, options) for job in options.jobs
    }
    return row_counts(results).withColumnRenamed("table_name", "job")


def _run_job(
    job: str, source: Source, target: Target, options: argparse.Namespace
) -> DataFrame:
    parameters = inspect.signature(JOBS[job]).parameters
    kwargs = {
        name: _CONVERTERS[parameters[name].annotation](text)
        for name, text in options.set
        if name in parameters
    }
    if "naming" in parameters:
        # These jobs discover the source tables themselves.
        source, kwargs["naming"] = options.source, target.naming
    if "target" in parameters:
        return JOBS[job](target.spark, source, target=target, **kwargs)
    return target.replace(job, JOBS[job](target.spark, source, **kwargs))


def _refresh(
    spark: SparkSession, target: Target, options: argparse.Namespace
) -> DataFrame:
    """rebuild the releases and dimension members affected by changed source rows"""
    return refresh_fact(
        _sources(target, options), target, _read_changed_rows(target, options.increment)
    )


def _delete(
    spark: SparkSession, target: Target, options: argparse.Namespace
) -> DataFrame:
    """propagate source deletions to the dimension and fact tables"""
    return apply_deletions(
        _sources(target, options), target, _read_changed_rows(target, options.keys)
    )


def _backfill(
    spark: SparkSession, target: Target, options: argparse.Namespace
) -> DataFrame:
    """backfill the given accounting periods"""
    return backfill_periods(_sources(target, options), target, options.periods).filter(
        "restated"
    )


def _diff(
    spark: SparkSession, target: Target, options: argparse.Namespace
) -> DataFrame:
    """count the rows that differ between two fact table loads, per period"""
    return target.replace(
        DIFF_TABLE,
        compare_loads(spark.read.table(options.old), spark.read.table(options.new)),
    )


def _upsert(
    spark: SparkSession, target: Target, options: argparse.Namespace
) -> DataFrame:
    """upsert a batch into the current releases table"""
    return upsert_releases(
        target,
        target.naming.standardized("sales_release", spark.read.parquet(options.batch)),
    )


def _stream(
    spark: SparkSession, target: Target, options: argparse.Namespace
) -> DataFrame:
    """process the files that have landed since the job last ran"""
    job = STREAMS[options.job]
    feed = Feed(spark, options.landing, options.checkpoints, naming=target.naming)
    if "sources" not in inspect.signature(job).parameters:
        return job(feed, target)
    if not options.source:
        raise SystemExit(f"{options.job} needs --source")
    return job(feed, _sources(target, options), target)


def _compact(
    spark: SparkSession, target: Target, options: argparse.Namespace
) -> DataFrame:
    """compact small files in partitioned tables"""
    if FACT_TABLE in options.tables:
        raise SystemExit(
            f"use compact-fact for {FACT_TABLE}, which keeps it in ship-date order"
        )
    return union_all(
        compact(target, table, options.min_files) for table in options.tables
    )


def _compact_fact(
    spark: SparkSession, target: Target, options: argparse.Namespace
) -> DataFrame:
    """compact the fact table's fragmented period partitions, sorting by ship date"""
    return compact_fact(target, options.max_rows)


def _read_changed_rows(target: Target, folder: str) -> dict[str, DataFrame]:
    tables = read_folder_tables(target.spark, folder, target.naming)
    if not tables:
        raise SystemExit(f"{folder} holds no <table>.parquet of a source table")
    return {table: df for table, df in tables.items() if not df.isEmpty()}


def _sources(target: Target, options: argparse.Namespace) -> Sources:
    return Sources.of(target.spark, options.source, target.naming)


def _resolve_naming(options: argparse.Namespace) -> Naming:
    try:
        naming = Naming.from_file(options.names) if options.names else STANDARD_NAMES
        return replace(naming, sources={**naming.sources, **dict(options.table)})
    except (OSError, ValueError) as error:
        raise SystemExit(f"cannot use these names: {error}") from error


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _catalog_forgets(spark: SparkSession, namespace: str) -> bool:
    catalog = (
        namespace.split(".")[0] if "." in namespace else spark.catalog.currentCatalog()
    )
    is_built_in = (
        catalog == "spark_catalog"
        and spark.conf.get("spark.sql.catalog.spark_catalog") == "builtin"
    )
    return (
        is_built_in and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )

"""The ``beatbook`` CLI: full refresh, individual stages, daily updates, streaming jobs and named queries."""

import logging
import os
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from beatbook import schemas
from beatbook.ml.naive_bayes import MultinomialBayes
from beatbook.plans import refresh
from beatbook.plans.incremental import IncrementalRefresh
from beatbook.plans.ingest import export, updates
from beatbook.plans.ingest.job import run_ingest
from beatbook.plans.ingest.load import ConstraintError
from beatbook.plans.ingest.staging import inspect_files
from beatbook.plans.insights.job import run_analysis
from beatbook.plans.training.job import run_training
from beatbook.plans.training.scoring import score_exports
from beatbook.plans.training.settings import (
    DEFAULT_SETTINGS,
    MODEL_NAMES,
    TrainingSettings,
)
from beatbook.plans.warehouse import clean
from beatbook.plans.workspace import Workspace
from beatbook.registry import get_named_queries
from beatbook.session import build_session
from beatbook.sources import filesystem, jdbc
from beatbook.sources.catalog import FolderConflictError
from beatbook.sources.datasets import read_files, stream_files
from beatbook.sources.deliveries import Delivery
from beatbook.sources.literals import create_literal_df
from beatbook.sources.scratch import cleanup_scratch
from beatbook.streaming.tables import CleanTableJob, ScoringJob, TypedTableJob
from beatbook.streaming.totals import DailyDistrictCountsJob, ResolutionRatesJob

log = logging.getLogger(__name__)

Command = Callable[[Workspace, Namespace], DataFrame | None]

_STREAMING_JOBS = {
    "typed": TypedTableJob,
    "clean": CleanTableJob,
    "daily-counts": DailyDistrictCountsJob,
    "resolution-rates": ResolutionRatesJob,
    "scores": ScoringJob,
}


class SettingsError(ValueError):
    """Raised when a setting required by a command is missing."""


def _run_refresh(workspace: Workspace, options: Namespace) -> DataFrame:
    """Ingest, analyse, train and publish, then list the outputs."""
    delivery = Delivery.from_path(workspace.spark, options.input)
    return refresh.run_refresh(
        delivery,
        workspace,
        _get_training_settings(options),
        strict=options.strict,
        mirror=_get_mirror_connection(options),
    )


def _run_check(workspace: Workspace, options: Namespace) -> DataFrame:
    """Count the bytes, lines, records and malformed records in the source CSV files."""
    return inspect_files(Delivery.from_path(workspace.spark, options.input)).orderBy(
        "file_id"
    )


def _run_ingest(workspace: Workspace, options: Namespace) -> None:
    """Load the source CSV files into the typed table and export it to the raw folder."""
    run_ingest(
        Delivery.from_path(workspace.spark, options.input),
        workspace,
        strict=options.strict,
    )


def _run_import(workspace: Workspace, options: Namespace) -> None:
    """Import a typed table from a relational database into the raw folder."""
    typed_df = export.read_database_incidents(
        workspace.spark, _get_jdbc_connection(), options.table, options.ranges
    )
    export.export_raw(typed_df, workspace.raw_folder)


def _run_update(workspace: Workspace, options: Namespace) -> None:
    """Merge daily exports into a copy of the raw folder and sync the clean table with that copy."""
    exports_df = read_files(workspace.spark, options.exports, schemas.UPDATES)
    table = updates.open_incidents_table(
        workspace.spark, workspace.raw_folder, options.copy
    )
    (updates.insert_unknown if options.insert_only else updates.merge_latest)(
        table, exports_df
    )
    clean.sync_clean_table(workspace.database, table)


def _run_catch_up(workspace: Workspace, options: Namespace) -> DataFrame:
    """Incrementally refresh the clean table and published reports with each new complete month of exports."""
    exports_df = read_files(workspace.spark, options.exports, schemas.UPDATES)
    return IncrementalRefresh(workspace, workspace.raw_folder).catch_up(exports_df)


def _run_analyse(workspace: Workspace, options: Namespace) -> None:
    """Rebuild the clean table from the raw folder and write the nine reports."""
    raw_folder = None if options.keep_clean else options.raw or workspace.raw_folder
    run_analysis(
        workspace.database, workspace.reports_folder, raw_folder, options.layout
    )


def _run_train(workspace: Workspace, options: Namespace) -> DataFrame:
    """Tune, evaluate and save the three category classifiers."""
    return run_training(
        workspace.database, workspace.model_folders, _get_training_settings(options)
    )


def _run_score(workspace: Workspace, options: Namespace) -> DataFrame:
    """Predict the category of exported incidents with a saved model."""
    model = PipelineModel.load(_get_model_folder(workspace, options))
    return score_exports(
        model, read_files(workspace.spark, options.exports, schemas.UPDATES)
    )


def _publish(workspace: Workspace, options: Namespace) -> DataFrame:
    """Publish reports, metrics and sample predictions to the dashboard tables."""
    return refresh.publish_workspace(workspace, _get_mirror_connection(options))


def _run_inventory(workspace: Workspace, _: Namespace) -> DataFrame:
    """List the stored outputs with their sizes."""
    return refresh.inventory(workspace)


def _run_superseded(workspace: Workspace, _: Namespace) -> DataFrame:
    """List superseded output folders for a retention job to remove."""
    folders = [(folder,) for folder in workspace.superseded_folders()]
    return create_literal_df(
        workspace.spark, folders, schemas.schema_of(folder=schemas.TEXT)
    )


def _run_stream(workspace: Workspace, options: Namespace) -> DataFrame:
    """Run a streaming job that updates a table as Parquet files arrive in a folder."""
    spark = workspace.spark
    job_type = _STREAMING_JOBS[options.job]
    folder = workspace.stream_folder(options.job)
    if job_type is CleanTableJob:
        # Start a new stream after each full load; otherwise the table would miss that load's rows.
        job = CleanTableJob(
            spark,
            f"{folder}/load-{filesystem.fingerprint(spark, workspace.raw_folder)}",
        )
        job.seed(clean.clean_from_raw(export.read_raw(spark, workspace.raw_folder)))
    elif job_type is ScoringJob:
        job = ScoringJob(spark, folder, _get_model_folder(workspace, options))
    else:
        job = job_type(spark, folder)
    stream_df = stream_files(
        spark, filesystem.require_path(spark, options.input), job.input_schema
    )
    job.start(stream_df, options.every).awaitTermination()
    return job.read()


def _run_query(workspace: Workspace, options: Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return get_named_queries()[options.name](workspace.spark, options.data)


def _get_training_settings(options: Namespace) -> TrainingSettings:
    settings = TrainingSettings(top_n=options.top_n, folds=options.folds)
    return settings.without_search() if options.quick else settings


def _get_model_folder(workspace: Workspace, options: Namespace) -> str:
    return filesystem.require_path(
        workspace.spark, f"{workspace.model_folders.models}/{options.model}"
    )


def _get_jdbc_connection() -> jdbc.Connection:
    connection = jdbc.Connection.from_environment()
    if connection is None:
        raise SettingsError(
            "set BEATBOOK_JDBC_URL, and BEATBOOK_JDBC_USER and BEATBOOK_JDBC_PASSWORD if needed"
        )
    return connection


def _get_mirror_connection(options: Namespace) -> jdbc.Connection | None:
    return _get_jdbc_connection() if options.mirror else None


def _parse_spark_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_common_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--root",
        default=os.environ.get("BEATBOOK_ROOT", "output"),
        help="folder of all outputs (%(default)s)",
    )
    add(
        "--database",
        default=os.environ.get("BEATBOOK_DATABASE", "beatbook"),
        help="catalog database (%(default)s)",
    )
    add(
        "--metastore",
        action="store_true",
        help="keep the catalog in the cluster's Hive metastore",
    )
    add(
        "--relocate",
        action="store_true",
        help="register the database anew if it belongs to another root",
    )
    add(
        "--conf",
        action="append",
        type=_parse_spark_conf,
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    add(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead of showing it",
    )
    add(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows of the result to show (%(default)s)",
    )


def _add_csv_input_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "input", help="a CSV file, or a folder of them in the order of their names"
    )


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at bad records instead of quarantining them",
    )


def _add_training_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--top-n",
        type=int,
        default=DEFAULT_SETTINGS.top_n,
        help="categories with a label of their own (%(default)s)",
    )
    add(
        "--folds",
        type=int,
        default=DEFAULT_SETTINGS.folds,
        help="cross-validation folds (%(default)s)",
    )
    add(
        "--quick",
        action="store_true",
        help="train one small model per family instead of searching the grids",
    )


def _add_publishing_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mirror",
        action="store_true",
        help="also copy the tables to the relational database",
    )


def _add_model_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        choices=MODEL_NAMES,
        default=MultinomialBayes.name,
        help="the stored model to use",
    )


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The selected subcommand's handler is stored in the ``command`` attribute when parsed."""
    parser = ArgumentParser(
        prog="beatbook", description="Police incident analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in (*option_sets, _add_common_options):
            add_options(subparser)
        return subparser

    add_command(
        "refresh",
        _run_refresh,
        _add_csv_input_options,
        _add_load_options,
        _add_training_options,
        _add_publishing_options,
    )
    add_command("check", _run_check, _add_csv_input_options)
    add_command("ingest", _run_ingest, _add_csv_input_options, _add_load_options)

    subparser = add_command("import", _run_import)
    subparser.add_argument("table", help="the table's name in the database")
    subparser.add_argument(
        "--ranges",
        type=int,
        default=jdbc.DEFAULT_RANGES,
        help="parallel connections (%(default)s)",
    )

    subparser = add_command("update", _run_update)
    subparser.add_argument("exports", help="Parquet file or folder of daily exports")
    subparser.add_argument(
        "copy",
        help="folder of the updatable copy; each new load is copied there on first use",
    )
    subparser.add_argument(
        "--insert-only",
        action="store_true",
        help="add unknown rows, but ignore corrections",
    )

    add_command("catch-up", _run_catch_up).add_argument(
        "exports", help="Parquet file or folder of whole months of exports"
    )

    subparser = add_command("analyse", _run_analyse)
    source_group = subparser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--raw", metavar="FOLDER", help="a raw export other than the workspace's own"
    )
    source_group.add_argument(
        "--keep-clean", action="store_true", help="report on the clean table as it is"
    )
    subparser.add_argument(
        "--layout",
        choices=clean.RAW_LAYOUTS,
        default="millis",
        help="how the raw export holds times",
    )

    add_command("train", _run_train, _add_training_options)
    add_command("score", _run_score, _add_model_options).add_argument(
        "exports", help="Parquet file or folder of daily exports"
    )
    add_command("publish", _publish, _add_publishing_options)
    add_command("inventory", _run_inventory)
    add_command("superseded", _run_superseded)

    subparser = add_command("stream", _run_stream, _add_model_options)
    subparser.add_argument("job", choices=_STREAMING_JOBS)
    subparser.add_argument(
        "input",
        help="folder of staged records for 'typed', of daily exports for the other jobs",
    )
    subparser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files this often, as '5 minutes'",
    )

    queries = get_named_queries()
    subparser = add_command("query", _run_query)
    subparser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    subparser.add_argument(
        "data", help="folder that holds the input tables as <table>.parquet"
    )
    subparser.epilog = "\n".join(
        f"{name}: {(query.__doc__ or ' ').splitlines()[0]}"
        for name, query in queries.items()
    )
    return parser


def run(spark: SparkSession, options: Namespace) -> None:
    """Execute a parsed command in the given Spark session and show or save its result."""
    result_df = options.command(
        Workspace(spark, options.root, options.database, options.relocate), options
    )
    if result_df is None:
        return
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("beatbook").setLevel(logging.INFO)
    with build_session(dict(options.conf), metastore=options.metastore) as spark:
        try:
            run(spark, options)
        except (
            FileNotFoundError,
            ConstraintError,
            FolderConflictError,
            SettingsError,
        ) as error:
            log.error("%s", error)
            return 1
        finally:
            cleanup_scratch(spark)
    return 0

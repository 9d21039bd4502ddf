"""The command line: ``python -m platterlake <command>``, or the same through ``spark-submit``."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from platterlake.errors import InputError, MissingInputError, ReconciliationError
from platterlake.modeling import prediction, spares, transfers
from platterlake.plans import (
    compaction,
    curation,
    dashboard,
    lake,
    merge,
    publications,
    refresh,
)
from platterlake.plans.corrections import CorrectedDriveDays
from platterlake.plans.drive_days import load_drive_days
from platterlake.plans.incremental_load import ArchiveLake
from platterlake.plans.replacement import replace_archive
from platterlake.plans.retention import RetainedLake
from platterlake.plans.rollback import rollback_archives
from platterlake.plans.summary_update import merge_delivery
from platterlake.session import build_session
from platterlake.sources import storage
from platterlake.sources.csv_datasets import read_dataset
from platterlake.sources.database import Database
from platterlake.sources.datasets import read_reports, read_table
from platterlake.sources.files import list_files
from platterlake.sources.lakes import Lake
from platterlake.sources.layouts import SUMMARY_LAYOUTS
from platterlake.sources.warehouse import Warehouse
from platterlake.streaming.alerts import ErrorAlerts, VaultAlerts
from platterlake.streaming.drives import DriveStatus, SilentDrives
from platterlake.streaming.ingest import FileIngest, FolderIngest, ReportDedupe
from platterlake.streaming.summaries import CorrectedDailySummary, LiveDailySummary
from platterlake.streaming.tickets import FailureSwaps

_QUERY_PACKAGES = ("plans", "quality", "fleet", "reliability", "modeling")
_TABLES = {layout.name: layout for layout in SUMMARY_LAYOUTS}
_MAX_DISPLAY_ROWS = {
    "file_ingest": FileIngest,
    "folder_ingest": FolderIngest,
    "dedupe": ReportDedupe,
    "daily_summary": LiveDailySummary,
    "corrected_summary": CorrectedDailySummary,
    "drive_status": DriveStatus,
    "silent_drives": SilentDrives,
    "error_alerts": ErrorAlerts,
    "vault_alerts": VaultAlerts,
    "failure_swaps": FailureSwaps,
}
_ROWS_SHOWN = 40
_PASSWORD_ENV_VAR = "PLATTERLAKE_PASSWORD"

Query = Callable[[SparkSession, str], DataFrame]
Arguments = argparse.Namespace


def discover_reports() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = import_module(f"platterlake.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def _open_table_store(spark: SparkSession, args: Arguments) -> Warehouse | Database:
    if not args.tables.startswith("jdbc:"):
        return Warehouse(spark, args.tables, args.database, getattr(args, "holds", ()))
    password = args.password or os.environ.get(_PASSWORD_ENV_VAR)
    settings = {
        "table_options": args.table_options,
        "text_type": args.text_type,
        "swap": args.swap,
    }
    return Database(spark, args.tables, args.user, password, **settings)


def _open_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.lake, args.partition_by, name=args.table_name)


def _read_source_for_overwrite(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the drive reports after validating that the target path does not overlap the data directory."""
    storage.validate_no_path_overlap(spark, args.data_dir, args.target)
    return read_reports(spark, args.data_dir)


def _filter_changed_rows(diff_df: DataFrame) -> DataFrame:
    return diff_df.where(diff_df.change != "unchanged").orderBy(
        diff_df.report.desc(), "period", "brand"
    )


def _merge_archives(spark: SparkSession, args: Arguments) -> None:
    """Merge the CSV files in the selected quarters' archives into one CSV dataset."""
    options = {"members": args.members, "files": args.files}
    merge.merge_archives(
        spark, args.source, args.target, args.years, args.quarters, **options
    )


def _merge_folder(spark: SparkSession, args: Arguments) -> None:
    """Merge the CSV files in a directory tree into one CSV dataset."""
    merge.merge_folder(spark, args.source, args.target, files=args.files)


def _load_archives(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally load new archives from a directory into the lake."""
    storage.validate_no_path_overlap(spark, args.source, args.lake)
    return (
        ArchiveLake(spark, args.lake)
        .load(list_files(spark, args.source))
        .orderBy("outcome", ascending=False)
    )


def _load_drive_days(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load new archives into a data directory's drive reports table, and list the unreadable ones."""
    return load_drive_days(spark, args.source, args.data_dir)


def _brand(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of a merged CSV dataset with a brand column added."""
    refresh.write_branded_dataset(spark, args.source, args.target)


def _summarise(spark: SparkSession, args: Arguments) -> None:
    """Aggregate a CSV dataset into one summary table and write it as CSV."""
    refresh.summarise_dataset(spark, args.source, _TABLES[args.table], args.target)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a published table with the contents of a summary directory."""
    refresh.publish_folder(
        args.source, _TABLES[args.table], _open_table_store(spark, args)
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Add brands to a merged CSV dataset, summarise it and overwrite the published tables."""
    refresh.full_refresh(
        spark,
        args.source,
        args.lake,
        _open_table_store(spark, args),
        args.branded_format,
    )


def _refresh_from_archives(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the published tables from a directory of archives, and list the unreadable archives."""
    return refresh.refresh_from_archives(
        spark,
        args.source,
        args.lake,
        _open_table_store(spark, args),
        args.years,
        args.quarters,
        args.branded_format,
    )


def _curate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean and correct a data directory's reports, and publish their summaries if the row counts reconcile."""
    corrections_df = read_table(spark, args.data_dir, "drive_corrections")
    ledger_df = curation.curated_refresh(
        _read_source_for_overwrite(spark, args),
        corrections_df,
        args.target,
        _open_table_store(spark, args),
    )
    return (
        ledger_df.groupBy("brand")
        .sum(*curation.LEDGER_COUNTS)
        .toDF("brand", *curation.LEDGER_COUNTS)
        .orderBy("brand")
    )


def _add_delivery(spark: SparkSession, args: Arguments) -> DataFrame:
    """Idempotently merge a CSV batch of new rows into the published daily table."""
    warehouse = Warehouse(spark, args.warehouse, args.database)
    batch_df = read_dataset(spark, args.source, ["date", "serial_number", "failure"])
    diff_df = merge_delivery(warehouse, batch_df, args.delivery_id)
    return diff_df.where(diff_df.change != "unchanged").orderBy("date")


def _changes(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the rows inserted, deleted or updated by the latest change to each published table."""
    return _filter_changed_rows(
        publications.get_last_changes(Warehouse(spark, args.warehouse, args.database))
    )


def _undo(spark: SparkSession, args: Arguments) -> DataFrame:
    """Roll back the last publication, and list the changed rows."""
    return _filter_changed_rows(
        publications.rollback_publication(
            Warehouse(spark, args.warehouse, args.database)
        )
    )


def _json(spark: SparkSession, args: Arguments) -> None:
    """Print a published table as one JSON array."""
    print(
        dashboard.json_body(_open_table_store(spark, args), _TABLES[args.table])
        .first()
        .body
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the dashboard responses and chart series from the published tables as JSON files."""
    dashboard.export_dashboard(_open_table_store(spark, args), args.target)


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append a data directory's drive reports to a lake, sorted by date."""
    storage.validate_no_path_overlap(spark, args.data_dir, args.lake)
    _open_lake(spark, args).append(read_reports(spark, args.data_dir))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a lake's small files into larger ones."""
    compaction.compact_lake(_open_lake(spark, args))


def _cluster(spark: SparkSession, args: Arguments) -> DataFrame:
    """Sort the lake partitions that are poorly clustered by date, and list layout statistics per partition."""
    compaction.cluster_lake(_open_lake(spark, args))
    return compaction.get_date_layout_stats(_open_lake(spark, args)).orderBy(
        "first_day"
    )


def _expire(spark: SparkSession, args: Arguments) -> None:
    """Replace a lake's rows before the cutoff date with counts per day and model."""
    RetainedLake(
        spark, args.lake, args.counts, args.partition_by, args.table_name
    ).expire(args.cutoff)


def _withdraw(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove archives from a lake and its published tables, and list the changed published rows."""
    diff_df = rollback_archives(
        _open_lake(spark, args),
        Warehouse(spark, args.warehouse, args.database),
        args.archives,
    )
    is_unchanged = diff_df.drive_count.eqNullSafe(diff_df.previous_count) & (
        diff_df.drive_failures == diff_df.previous_failures
    )
    return diff_df.where(~is_unchanged).orderBy(
        diff_df.report.desc(), "period", "brand"
    )


def _replace(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace an archive in a lake and its published tables with that archive's rows from a data directory."""
    storage.validate_no_path_overlap(spark, args.data_dir, args.lake)
    raw_df = read_reports(spark, args.data_dir)
    warehouse = Warehouse(spark, args.warehouse, args.database)
    if (archive_df := raw_df.where(raw_df.source_archive == args.archive)).isEmpty():
        raise MissingInputError(
            f"{args.data_dir} has no rows of {args.archive}; to remove an archive, withdraw it"
        )
    return _filter_changed_rows(
        replace_archive(
            Lake(spark, args.lake, name=args.table_name),
            warehouse,
            args.archive,
            archive_df,
        )
    )


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the directories that a lake no longer uses. Only run this, and delete them, while no job uses the lake."""
    for path in _open_lake(spark, args).superseded():
        print(path)


def _type_rows(spark: SparkSession, args: Arguments) -> None:
    """Write a data directory's drive reports with a typed date and a failure flag, partitioned by year and quarter."""
    lake.load_typed_lake(_read_source_for_overwrite(spark, args), args.target)


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Build the drive-days table from a data directory, and merge late-arriving corrections into it."""
    table = CorrectedDriveDays(spark, f"{args.target}/drive_days")
    table.load(_read_source_for_overwrite(spark, args))
    table.merge(
        read_table(spark, args.data_dir, "drive_corrections"), f"{args.target}/rejected"
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train and save a 30-day failure prediction model on the rows before the cutoff date."""
    prediction.train(_read_source_for_overwrite(spark, args), args.cutoff, args.target)


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Write each drive's daily failure risk over a date range, scored with a saved model."""
    storage.validate_no_path_overlap(spark, args.predictor, args.target)
    scores_df = prediction.score(
        _read_source_for_overwrite(spark, args), args.first, args.last, args.predictor
    )
    scores_df.write.mode("overwrite").parquet(args.target)


def _plan_spares(spark: SparkSession, args: Arguments) -> None:
    """Write the number of spares to order per datacenter and model for a date range."""
    stock_df = read_table(spark, args.data_dir, "spare_stock")
    plan_df = spares.plan_spares(
        _read_source_for_overwrite(spark, args),
        stock_df,
        args.first,
        args.last,
        args.service_level,
    )
    plan_df.write.mode("overwrite").parquet(args.target)


def _plan_transfers(spark: SparkSession, args: Arguments) -> None:
    """Write the transfers of spares between datacenters for a date range, and the remaining quantities to order."""
    stock_df = read_table(spark, args.data_dir, "spare_stock")
    plan_df = transfers.plan_transfers(
        _read_source_for_overwrite(spark, args),
        stock_df,
        args.first,
        args.last,
        args.service_level,
    )
    plan_df.write.mode("overwrite").parquet(args.target)


def _report(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a query on a data directory, and show the first rows or write the full result."""
    query = discover_reports()[args.name]
    if not args.output:
        return query(spark, args.data_dir)
    storage.validate_no_path_overlap(spark, args.data_dir, args.output)
    query(spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    return None


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the Parquet files that land in a data directory. Reruns resume from the checkpoint."""
    storage.validate_no_path_overlap(spark, args.data_dir, args.job_folder)
    job = _MAX_DISPLAY_ROWS[args.job](
        spark, args.job_folder, args.every, args.batch_bytes
    )
    job.follow(args.data_dir).awaitTermination()


_ARGUMENTS = {
    "source": {"help": "the file or folder to read"},
    "target": {"help": "the folder to replace"},
    "lake": {"help": "the folder of the lake"},
    "warehouse": {"help": "the folder of the published tables"},
    "table": {"choices": list(_TABLES)},
    "tables": {
        "help": "the folder of the published tables, or the jdbc: URL of their SQL database"
    },
    "counts": {"help": "the folder of the counts of expired rows"},
    "predictor": {"help": "the folder of a saved predictor"},
    "cutoff": {"type": date.fromisoformat, "help": "a day, as yyyy-MM-dd"},
    "first": {"type": date.fromisoformat, "help": "the first day of the period"},
    "last": {"type": date.fromisoformat, "help": "its last day"},
    "archive": {"help": "the name of an archive, as in source_archive"},
    "archives": {"nargs": "+", "help": "the names of archives, as in source_archive"},
    "delivery_id": {"help": "a name that this delivery alone has"},
    "name": {
        "choices": list(discover_reports()),
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "job": {
        "choices": list(_MAX_DISPLAY_ROWS),
        "metavar": "job",
        "help": "one of the jobs listed below",
    },
    "job_folder": {"help": "the folder of the job's tables and checkpoint"},
    "data_dir": {"help": "the folder of the stored tables"},
    "--years": {"type": int, "nargs": "+", "required": True},
    "--quarters": {
        "type": int,
        "nargs": "+",
        "choices": [1, 2, 3, 4],
        "default": [1, 2, 3, 4],
    },
    "--members": {
        "help": "an SQL pattern for the names of the files to take from the archives (default: all)"
    },
    "--files": {
        "type": int,
        "help": "how many files to write (default: as the data lies)",
    },
    "--database": {
        "default": "default",
        "help": "the catalog database of the published tables",
    },
    "--holds": {
        "nargs": "+",
        "default": [],
        "help": "the ids of the deliveries that the new rows already hold",
    },
    "--user": {"help": "the SQL database's user"},
    "--password": {
        "help": f"that user's password (default: the variable {_PASSWORD_ENV_VAR})"
    },
    "--service-level": {
        "type": float,
        "default": 0.95,
        "help": "the chance that the spares last until more arrive",
    },
    "--branded-format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "--table-options": {
        "default": "",
        "help": "appended to CREATE TABLE, with {sort_key} filled in",
    },
    "--text-type": {
        "default": Database.text_type,
        "help": "the database's type for text",
    },
    "--swap": {
        "nargs": "+",
        "default": [],
        "help": "statements that put {staging} in the place of {table}",
    },
    "--partition-by": {"default": "source_archive"},
    "--table-name": {
        "help": "the lake's name in the catalog (default: one made from its path)"
    },
    "--output": {"help": "a Parquet folder to replace with the result"},
    "--every": {
        "help": "the interval of batches, such as '10 minutes' (default: catch up and stop)"
    },
    "--batch-bytes": {
        "type": int,
        "help": "the most input to take in one batch (default: all that has landed)",
    },
}
_PUBLISH_ARGS = "tables --database --user --password --table-options --text-type --swap"
_LAKE_ARGS = "lake --partition-by --table-name"
_COMMANDS = {
    "merge-archives": (
        _merge_archives,
        "source target --years --quarters --members --files",
    ),
    "merge-folder": (_merge_folder, "source target --files"),
    "load-archives": (_load_archives, "source lake"),
    "load-drive-days": (_load_drive_days, "source data_dir"),
    "brand": (_brand, "source target"),
    "summarise": (_summarise, "table source target"),
    "publish": (_publish, f"table source {_PUBLISH_ARGS} --holds"),
    "publish-jdbc": (_publish, f"table source {_PUBLISH_ARGS}"),
    "refresh": (_refresh, f"source lake {_PUBLISH_ARGS} --holds --branded-format"),
    "refresh-from-archives": (
        _refresh_from_archives,
        f"source lake {_PUBLISH_ARGS} --holds --years --quarters --branded-format",
    ),
    "curate": (_curate, f"data_dir target {_PUBLISH_ARGS} --holds"),
    "add-delivery": (_add_delivery, "source delivery_id warehouse --database"),
    "changes": (_changes, "warehouse --database"),
    "undo": (_undo, "warehouse --database"),
    "json": (_json, f"table {_PUBLISH_ARGS}"),
    "export": (_export, f"{_PUBLISH_ARGS} target"),
    "append": (_append, f"data_dir {_LAKE_ARGS}"),
    "compact": (_compact, _LAKE_ARGS),
    "cluster": (_cluster, _LAKE_ARGS),
    "expire": (_expire, f"{_LAKE_ARGS} counts cutoff"),
    "withdraw": (_withdraw, f"{_LAKE_ARGS} warehouse archives --database"),
    "replace": (_replace, "data_dir lake warehouse archive --table-name --database"),
    "superseded": (_superseded, _LAKE_ARGS),
    "type-rows": (_type_rows, "data_dir target"),
    "correct": (_correct, "data_dir target"),
    "train": (_train, "data_dir cutoff target"),
    "predict": (_predict, "data_dir first last predictor target"),
    "plan-spares": (_plan_spares, "data_dir first last target --service-level"),
    "plan-transfers": (_plan_transfers, "data_dir first last target --service-level"),
    "report": (_report, "name data_dir --output"),
    "follow": (_follow, "job data_dir job_folder --every --batch-bytes"),
}
_COMMAND_CHOICES = {"report": discover_reports(), "follow": _MAX_DISPLAY_ROWS}


def _format_choices(choices: Mapping[str, object]) -> str:
    return "\n".join(
        f"{name:28}{choice.__doc__.splitlines()[0]}" for name, choice in choices.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="platterlake", description="Spark jobs over a drive fleet's daily reports."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_choices(_COMMAND_CHOICES.get(name, {})),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 for invalid input, 2 for a failed reconciliation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("platterlake").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(f"platterlake {args.command}"), args)
    except (InputError, ReconciliationError) as error:
        print(f"platterlake: {error}", file=sys.stderr)
        return 1 if isinstance(error, InputError) else 2
    if result_df is not None:
        result_df.show(_ROWS_SHOWN, truncate=False)
    return 0

"""Command-line interface: ``python -m tunemart --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tunemart.jobs import JOBS, get_job_description
from tunemart.plans import compaction, etl, removal, staging
from tunemart.quality import constraints
from tunemart.session import build_session
from tunemart.settings import Settings

log = logging.getLogger("tunemart")

WAREHOUSE_COMMANDS = {
    "reset": "drop the staging and star tables, and create them empty",
    "load": "stage the raw JSON in place of earlier rows, and build the star",
    "check": "check the star's primary keys",
    "violations": "list the keys that break those checks, and where their rows disagree",
    "run": "reset, load and check",
    "append": "stage the files that aren't loaded yet, and update the star",
    "withdraw": "undo the load of some log files",
    "erase": "erase some users from staging and the star",
    "compact": "merge the small files of songplays_by_day",
    "resume": "finish a build of the star that was stopped",
    "validate": "count what a load would reject, and load nothing",
    "orphans": "check the star's foreign keys",
    "sql": "run a statement on the warehouse's tables",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "tunemart", description="Build, check and query the star."
    )
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    output_kwargs = {
        "help": "a new folder for the whole result, as Parquet; else 100 rows are shown"
    }

    for name, summary in WAREHOUSE_COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "settings", help="a TOML file with the input and warehouse locations"
        )
        if name in ("check", "run"):
            subparser.add_argument(
                "--fail", action="store_true", help="exit with 1 on a violation"
            )
        if name == "withdraw":
            subparser.add_argument(
                "keys", nargs="+", metavar="FILE", help="as the ledger names it"
            )
        if name == "erase":
            subparser.add_argument(
                "keys", nargs="+", metavar="USER", type=int, help="a user_id"
            )
        if name == "sql":
            subparser.add_argument(
                "statement", help="Spark SQL, with tables under their plain names"
            )
        if name in ("sql", "violations"):
            subparser.add_argument("--output", **output_kwargs)

    job_parser = subparsers.add_parser(
        "job", help="run a report, audit, model or other job by name"
    )
    job_subparsers = job_parser.add_subparsers(
        dest="job", required=True, metavar="NAME"
    )
    for name, job in JOBS.items():
        summary = get_job_description(job).replace("%", "%%")
        subparser = job_subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.add_argument("folder", help="a dataset folder, or a warehouse's")
        subparser.add_argument("--output", **output_kwargs)
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a parsed command, and return its result if it has one."""
    if args.command == "job":
        return JOBS[args.job](spark, args.folder)

    settings = Settings.from_file(args.settings)
    warehouse = settings.open_warehouse(spark)
    match args.command:
        case "reset":
            _report_orphaned_folders(etl.reset_warehouse(warehouse))
        case "load":
            etl.load_and_transform(spark, settings)
        case "check":
            return constraints.check_star_primary_keys(warehouse, args.fail)
        case "violations":
            return constraints.find_star_key_violations(warehouse)
        case "run":
            return etl.run_full_pipeline(spark, settings, args.fail)
        case "append":
            etl.append_delivery(spark, settings)
        case "withdraw":
            files = spark.createDataFrame(zip(args.keys), "file_path string")
            removal.roll_back_files(warehouse, files, settings.rules)
        case "erase":
            users = spark.createDataFrame(zip(args.keys), "user_id bigint")
            _report_orphaned_folders(
                removal.erase_users(warehouse, users, settings.rules)
            )
        case "compact":
            compaction.compact(warehouse)
        case "resume":
            etl.refresh_star(warehouse, settings.rules)
        case "validate":
            rejects = staging.validate(warehouse, settings.feeds(spark))
            return (
                rejects.groupBy("source", "reason").count().orderBy("source", "reason")
            )
        case "orphans":
            return constraints.check_star_foreign_keys(warehouse)
        case "sql":
            spark.catalog.setCurrentDatabase(warehouse.database)
            return spark.sql(args.statement)
    return None


def _report_orphaned_folders(folders: Sequence[str]) -> None:
    if folders:
        log.warning(
            "these folders hold dropped data of earlier runs, and can be deleted:"
        )
        print(*folders, sep="\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command line, run the command, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = run_command(build_session(), args)
    except (staging.RejectedInputError, constraints.PrimaryKeyViolationError) as exc:
        log.error("%s", exc)
        return 1
    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(100, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())

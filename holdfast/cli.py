"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from holdfast import streaming
from holdfast.plans import (
    engagement,
    exploration,
    ingest,
    models,
    quality,
    retention,
    warehouse,
)
from holdfast.plans.ingest.extract import extract_churn_tables
from holdfast.plans.ingest.reload import guarded_reload
from holdfast.plans.models import feature_refresh
from holdfast.plans.warehouse import cold_storage, load, repair
from holdfast.plans.warehouse.publish import publish
from holdfast.plans.warehouse.star import ALL_TABLES, ETL_METADATA, Warehouse
from holdfast.runtime import utc_now
from holdfast.schemas import USERS
from holdfast.session import build_session
from holdfast.sources import Sources, Table
from holdfast.sources.jdbc import Database

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    bool: {"action": argparse.BooleanOptionalAction},
}


def gold_load(
    spark: SparkSession,
    data_dir: str,
    output: str,
    run_at: datetime | None = None,
    look_back_days: int = 0,
    merge_spellings: bool = False,
) -> DataFrame:
    """Run a full load of the warehouse in `output` and return its bookmarks."""
    sources = Sources(spark, data_dir)
    look_back = timedelta(days=look_back_days)
    target = load.gold_load(
        sources, output, run_at or utc_now(), look_back, merge_spellings
    )
    return target[ETL_METADATA].read()


def simple_load(
    spark: SparkSession, data_dir: str, output: str, merge_spellings: bool = False
) -> DataFrame:
    """Run a simplified load of the warehouse in `output` and return its run marker."""
    target = load.simple_load(
        Sources(spark, data_dir), output, merge_spellings=merge_spellings
    )
    return target[ETL_METADATA].read()


def catch_up_load(
    spark: SparkSession,
    data_dir: str,
    output: str,
    run_at: datetime | None = None,
    merge_spellings: bool = False,
) -> DataFrame:
    """Load missing events into the `output` warehouse and backfill keys for late-arriving users."""
    sources = Sources(spark, data_dir)
    run_at = run_at or utc_now()
    return load.catch_up_load(sources, output, run_at, merge_spellings)[
        ETL_METADATA
    ].read()


def tiered_load(
    spark: SparkSession,
    data_dir: str,
    output: str,
    cold_output: str,
    first_live_month: int,
    run_at: datetime | None = None,
    merge_spellings: bool = False,
) -> DataFrame:
    """Run a catch-up load, archive months before a yyyyMM cutoff and list each month's tier."""
    sources = Sources(spark, data_dir)
    run_at = run_at or utc_now()
    target = cold_storage.tiered_load(
        sources, output, cold_output, run_at, first_live_month, merge_spellings
    )
    return cold_storage.summarise_months_by_tier(target, run_at)


def repair_user_keys(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Backfill user keys on events in the `output` warehouse. Labels are the only source read."""
    target = Warehouse(spark, output)
    repair.repair_user_keys(target, Sources(spark, data_dir)["churn_labels"], utc_now())
    return target[ETL_METADATA].read()


def unused_warehouse_folders(spark: SparkSession, output: str) -> DataFrame:
    """List warehouse folders in `output` that new queries no longer read. Nothing is deleted."""
    folders = Warehouse(spark, output).unused_folders(ALL_TABLES)
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def refresh_features(
    spark: SparkSession, data_dir: str, output: str, run_at: datetime | None = None
) -> DataFrame:
    """Incrementally refresh the user features in `output` from newly arrived events."""
    return feature_refresh.refresh_features(
        Sources(spark, data_dir), output, run_at or utc_now()
    )


def publish_warehouse(spark: SparkSession, output: str, namespace: str) -> DataFrame:
    """Publish the warehouse in `output` to a catalog namespace and return its bookmarks."""
    publish(spark, output, namespace)
    return spark.table(f"`{namespace}`.{ETL_METADATA.name}")


def reload_users(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Reload the users table in `output` if it is incomplete, unless that would duplicate rows."""
    users = Sources(spark, data_dir)["users"]
    result = guarded_reload(
        Table.of(spark, output, USERS), users, USERS.key, users.count()
    )
    return spark.createDataFrame([result])


def extract_database(spark: SparkSession, output: str) -> DataFrame:
    """Extract users and labels from the database configured by `spark.holdfast.jdbc.*`."""
    return extract_churn_tables(Database.from_settings(spark), output)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    packages = (
        ingest,
        quality,
        warehouse,
        exploration,
        engagement,
        retention,
        models,
        streaming,
    )
    package_jobs = [
        getattr(package, name) for package in packages for name in package.__all__
    ]
    loads = [
        gold_load,
        simple_load,
        catch_up_load,
        tiered_load,
        refresh_features,
        reload_users,
    ]
    maintenance = [
        repair_user_keys,
        publish_warehouse,
        unused_warehouse_folders,
        extract_database,
    ]
    return {job.__name__: job for job in (*loads, *maintenance, *package_jobs)}


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser from the signatures and docstrings of `offered` (default: all jobs)."""
    parser = argparse.ArgumentParser(prog="holdfast", description="Run one Spark job.")
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "--save", help="write the result to this new folder, not the screen"
        )
        command.add_argument(
            "--format", default="parquet", choices=("parquet", "orc", "csv", "json")
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter if it has a supported scalar type, optional or not."""
    param_type = parameter.annotation
    if type(None) in get_args(param_type):
        param_type = get_args(param_type)[0]
    if param_type in _ARGPARSE_KWARGS_BY_TYPE:
        required = parameter.default is parameter.empty
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **_ARGPARSE_KWARGS_BY_TYPE[param_type],
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default}",
        )


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job and show or save its result."""
    options = vars(build_parser(offered).parse_args(argv))
    job, save_path, file_format = (
        options.pop(name) for name in ("job", "save", "format")
    )
    result = job(build_session(f"holdfast {job.__name__}"), **options)
    if save_path:
        result.write.save(save_path, format=file_format, header=True)
    else:
        result.show(truncate=False)

"""Command-line interface: `python -m tillbook JOB DATA_DIR [options]`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import Job, all_jobs
from tillbook.session import build_session
from tillbook.sources.tables import KEPT_TABLES_SETTING
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import Pace

_DEFAULT_HELP = "default: %(default)s"


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments and run the selected command. `jobs` defaults to `all_jobs()`."""
    args = _build_parser(jobs or all_jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    if args.kept_tables:
        spark_conf[KEPT_TABLES_SETTING] = args.kept_tables
    args.run(build_session(args.master, spark_conf), args)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; spark-submit's by default"
    )
    session_parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE"
    )
    session_parser.add_argument(
        "--kept-tables", help="folder with hand-kept tables that the data lacks"
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(
        prog="tillbook", description="Conformed P&L jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, parents=[output_parser], help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "data_dir", help="folder with the source tables or the CSV drop"
        )
        for option in _options(job):
            _add_option(subparser, option)
        subparser.set_defaults(run=_run_job, job=job)

    doc = inspect.getdoc(_run_sql)
    subparser = subparsers.add_parser(
        "sql", parents=[output_parser], help=doc, description=doc
    )
    subparser.add_argument("target", help="warehouse root")
    subparser.add_argument("query")
    subparser.set_defaults(run=_run_sql)

    for name, maintenance_fn in (("compact", _compact), ("obsolete", _list_obsolete)):
        doc = inspect.getdoc(maintenance_fn)
        subparser = subparsers.add_parser(
            name, parents=[session_parser], help=doc, description=doc
        )
        subparser.add_argument("target", help="warehouse root")
        subparser.add_argument("tables", nargs="*", help="all tables by default")
        subparser.set_defaults(run=_run_maintenance, upkeep=maintenance_fn)
    return parser


def _options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    default = option.default
    if isinstance(default, Pace):
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval", help='keep running, with a batch every "5 minutes"'
        )
    elif default is None:
        parser.add_argument(flag)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="*", type=type(default[0]), default=default, help=_DEFAULT_HELP
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=_DEFAULT_HELP
        )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    def resolve_option(option: inspect.Parameter):
        if isinstance(option.default, Pace):
            return Pace(args.files_per_batch, args.interval)
        return getattr(args, option.name)

    _write_or_show(
        args.job(spark, args.data_dir, *map(resolve_option, _options(args.job))), args
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query that references warehouse tables by name."""
    _write_or_show(Warehouse(spark, args.target).sql(args.query), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.target)
    for name in args.tables or warehouse.table_names():
        args.upkeep(warehouse, name)


def _compact(warehouse: Warehouse, name: str) -> None:
    """Compact each table's incremental loads into one. Run only while its jobs are idle."""
    warehouse.compact(name)


def _list_obsolete(warehouse: Warehouse, name: str) -> None:
    """List warehouse folders that are no longer referenced by any table."""
    for folder in warehouse[name].obsolete_folders():
        print(folder)

"""Command-line interface. See ``python -m fibershift --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fibershift.jobs import discover_jobs, get_job_package
from fibershift.loads.importer import LOADS_BY_MODE, run_import
from fibershift.loads.network import (
    migrate_whole_network,
    refresh_by_fetching,
    refresh_from_replies,
)
from fibershift.operators.ordering import Page
from fibershift.reports.exporter import CHOICES, run_exports
from fibershift.run import Run
from fibershift.session import build_session
from fibershift.sinks.transport import HttpsSender, RestTransport
from fibershift.sources.database import Database
from fibershift.sources.inventory import Inventory
from fibershift.sources.landing import land_database, land_plan_mapping
from fibershift.sources.snapshots import snapshot_target
from fibershift.storage import Folder, publish_version
from fibershift.streaming.feed import Feed

# Read secrets from environment variables to keep them out of process listings and shell history.
TOKEN_ENV_VAR = "FIBERSHIFT_TOKEN"
DATABASE_ENV_VARS = {"user": "FIBERSHIFT_DB_USER", "password": "FIBERSHIFT_DB_PASSWORD"}
OPTION_PARSERS = {
    int: int,
    float: float,
    bool: json.loads,
    datetime: datetime.fromisoformat,
}


def _build_transport(args: argparse.Namespace) -> RestTransport | None:
    if args.host is None:
        return None
    if TOKEN_ENV_VAR not in os.environ:
        raise SystemExit(f"Set {TOKEN_ENV_VAR} to call {args.host}.")
    return RestTransport(
        HttpsSender(args.host, os.environ[TOKEN_ENV_VAR]), args.concurrency
    )


def _run(args: argparse.Namespace, posts: bool) -> Run:
    """Build the run configuration from the command-line arguments.

    Dry-run responses are stored separately, or a live run would treat those documents as already delivered.
    """
    out_dir = f"{args.out}/rehearsal" if posts and args.host is None else args.out
    page_kwargs = {
        name: getattr(args, name)
        for name in ("limit", "offset")
        if getattr(args, name) is not None
    }
    print(
        f"Writing to {out_dir}; to resume this run, pass --time {args.time.isoformat()}"
    )
    return Run(
        out_dir,
        args.time,
        Page(**page_kwargs) if page_kwargs else None,
        args.macs,
        _build_transport(args),
    )


def _handle_land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    properties = {
        name: os.environ[env_var]
        for name, env_var in DATABASE_ENV_VARS.items()
        if env_var in os.environ
    }
    land_plan_mapping(spark, args.plan_mapping, args.data)
    return land_database(
        spark, Database(args.jdbc_url, properties, args.connections), args.data
    )


def _handle_snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.host is None:
        raise SystemExit("A snapshot needs --host.")
    return snapshot_target(spark, _build_transport(args), args.data, args.paging)


def _handle_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_import(spark, args.data, _run(args, posts=True), args.modes)


def _handle_migrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    fetch_refresh_fn = partial(refresh_by_fetching, paging=args.paging)
    refresh_fn = (
        fetch_refresh_fn
        if args.host and not args.trust_replies
        else refresh_from_replies
    )
    return migrate_whole_network(spark, args.data, _run(args, posts=True), refresh_fn)


def _handle_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_exports(spark, args.data, _run(args, posts=False), args.choices)


def _parse_option(
    option: str, parameters: Mapping[str, inspect.Parameter]
) -> tuple[str, object]:
    """Parse a ``name=value`` option, converting the value to the type of that parameter's default."""
    parsers = {
        name: OPTION_PARSERS.get(type(parameter.default))
        for name, parameter in parameters.items()
    }
    name, _, value = option.partition("=")
    if not parsers.get(name):
        raise SystemExit(
            f"The job has no option {name!r}, only {list(filter(parsers.get, parsers))}."
        )
    return name, parsers[name](value)


def _handle_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.name]
    job_params = inspect.signature(job).parameters
    run_config = _run(args, posts=get_job_package(job) == "loads")
    available_options = {
        "run": run_config,
        "out_dir": run_config.out_dir,
        "transport": run_config.transport,
        "paging": args.paging,
        "limit": args.limit,
        "offset": args.offset,
        "feed": Feed(every=args.every),
        "project_id": (
            Inventory(spark, args.data).project_id
            if args.host and "project_id" in job_params
            else None
        ),
    }
    options = {
        name: value
        for name, value in available_options.items()
        if name in job_params and value is not None
    }
    result_df = job(
        spark,
        args.data,
        **options | dict(_parse_option(option, job_params) for option in args.set),
    )
    results_folder = Folder(spark, run_config.out_dir) / "results" / args.name
    print(f"The rows are in the newest part of {results_folder.path}")
    return publish_version(result_df, results_folder).groupBy().count()


def build_parser() -> argparse.ArgumentParser:
    data_options, run_options, target_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    data_options.add_argument(
        "--data", required=True, help="folder of the source tables and target snapshots"
    )
    now = datetime.now(timezone.utc).replace(microsecond=0)
    run_options.add_argument(
        "--out",
        required=True,
        help="folder for documents, replies, reports and logs; one per target",
    )
    run_options.add_argument(
        "--time",
        type=datetime.fromisoformat,
        default=now,
        help="run time; give it again to resume a run",
    )
    run_options.add_argument(
        "--limit",
        type=int,
        help="rows on the page; without --limit and --offset all rows are taken",
    )
    run_options.add_argument("--offset", type=int, help="rows before the page")
    target_options.add_argument(
        "--host",
        help=f"the target's host, with the token in {TOKEN_ENV_VAR}; without it, rehearse",
    )
    target_options.add_argument(
        "--concurrency", type=int, default=8, help="most calls in flight"
    )
    target_options.add_argument(
        "--paging",
        help="query that asks for one page of a collection: 'page={page}&size=1000'",
    )

    parser = argparse.ArgumentParser(
        prog="fibershift", description="Migrate and audit a fibre network's inventory."
    )
    parser.set_defaults(host=None, macs=None)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    land_parser = add_command(
        "land", _handle_land, "copy the source database into --data", data_options
    )
    land_parser.add_argument(
        "--jdbc-url",
        required=True,
        help=f"log in with {' and '.join(DATABASE_ENV_VARS.values())}",
    )
    land_parser.add_argument(
        "--connections", type=int, default=8, help="connections per table"
    )
    land_parser.add_argument(
        "--plan-mapping",
        help="CSV file with the header plan,olt_ip,package_n,package_tel",
    )
    add_command(
        "snapshot",
        _handle_snapshot,
        "fetch the target's collections into --data",
        data_options,
        target_options,
    )
    import_parser = add_command(
        "import",
        _handle_import,
        "run the chosen loads against the current snapshot",
        data_options,
        run_options,
        target_options,
    )
    import_parser.add_argument("modes", nargs="+", choices=LOADS_BY_MODE)
    import_parser.add_argument(
        "--macs", help="comma-separated MACs to which the fibre load is limited"
    )
    migrate_parser = add_command(
        "migrate",
        _handle_migrate,
        "run all loads in dependency order into an empty target",
        data_options,
        run_options,
        target_options,
    )
    migrate_parser.add_argument(
        "--trust-replies",
        action="store_true",
        help="refresh snapshots from replies, not by fetching",
    )
    export_parser = add_command(
        "export",
        _handle_export,
        "write the chosen CSV reports",
        data_options,
        run_options,
    )
    export_parser.add_argument("choices", nargs="+", choices=CHOICES)
    job_parser = add_command(
        "job",
        _handle_job,
        "run any job and store its rows as Parquet",
        data_options,
        run_options,
        target_options,
    )
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the list command"
    )
    job_parser.add_argument(
        "--every",
        help="keep a streaming job running at this interval, such as '1 minute'",
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option, like train=false",
    )
    add_command("list", None, "name and describe all jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.action is None:
        for name, job in discover_jobs().items():
            print(
                f"{get_job_package(job):<15}{name:<31}{inspect.getdoc(job).splitlines()[0]}"
            )
    else:
        args.action(build_session(), args).show(100, truncate=False)

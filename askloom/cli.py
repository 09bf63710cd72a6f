"""Command-line interface for running a job by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from askloom.models.hosted import hosted_models
from askloom.plans import (
    answering,
    corpus,
    end_to_end,
    evaluation,
    feedback,
    hosted,
    indexing,
    optimization,
    release,
    runs,
    search,
    streams,
    traces,
    traffic,
)
from askloom.plans.own_tables import WORKSPACE_TABLES, reading_own
from askloom.session import create_session
from askloom.workspace import Workspace

JOB_MODULES = (
    corpus,
    indexing,
    search,
    answering,
    evaluation,
    end_to_end,
    runs,
    optimization,
    release,
    traces,
    traffic,
    feedback,
    streams,
    hosted,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:30}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="askloom",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--workspace",
        help="where output is kept and streams resume; by default a new folder",
    )
    parser.add_argument(
        "--catalog",
        default=Workspace.catalog,
        help="the catalog of the workspace's tables",
    )
    parser.add_argument(
        "--schema",
        default=Workspace.schema,
        help="the schema of the workspace's tables",
    )
    own_help = "an earlier job's output in the workspace, to read in place of the data folder's table"
    parser.add_argument(
        "--own", action="append", default=[], choices=WORKSPACE_TABLES, help=own_help
    )
    parser.add_argument(
        "--run-name", help="the run to start or resume, for jobs that keep runs apart"
    )
    parser.add_argument(
        "--hosted",
        action="store_true",
        help="use the model endpoints named in the session",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, 20 rows are shown",
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> None:
    """Parse ``argv`` and run the selected job from ``modules``, creating a Spark session if none is given."""
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.own and not args.workspace:
        parser.error("--own needs --workspace")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("askloom").setLevel(logging.INFO)
    spark = spark or create_session(
        settings=dict(setting.split("=", 1) for setting in args.conf)
    )
    job = jobs[args.job]
    kwargs = {}
    if args.workspace:
        kwargs["workspace"] = Workspace(args.workspace, args.catalog, args.schema)
    if args.hosted:
        kwargs["models"] = hosted_models(spark)
    if args.run_name:
        kwargs["run_name"] = args.run_name
    job_params = inspect.signature(job).parameters
    with reading_own(spark, kwargs.get("workspace"), *args.own):
        result_df = job(
            spark,
            args.data_dir,
            **{name: value for name, value in kwargs.items() if name in job_params},
        )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()

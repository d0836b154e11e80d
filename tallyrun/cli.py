"""Command-line interface for the jobs and queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyrun.jobs import archive, compare, datasets, experiment, report
from tallyrun.plans.options import ExecutionOptions, to_cli_flag
from tallyrun.plans.sizes import LARGEST_SIZE, SIZE_ROWS, scale_sizes
from tallyrun.session import build_session
from tallyrun.sources import formats, synthetic
from tallyrun.sources.results_files import read_results_files
from tallyrun.sources.workspace import scratch_scope

QUERY_PACKAGES = ("jobs", "sales", "uploads", "plans", "runs", "streaming", "models")
FILE_FORMATS = ("csv", "parquet", "orc", "json")
MAX_DISPLAY_ROWS = 100


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = [
        import_module(f"tallyrun.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line. The result's ``run`` handler takes a session and the arguments."""
    parser = argparse.ArgumentParser(prog="tallyrun", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, path_arg: str = "root"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(path_arg, help="a path or URI on shared storage")
        subparser.set_defaults(run=handler)
        return subparser

    generate_parser = add_command("generate", _generate)
    generate_parser.add_argument("--rows", type=int, default=synthetic.DEFAULT_ROWS)
    generate_parser.add_argument("--seed", type=int, default=synthetic.DEFAULT_SEED)

    add_command("load", _load, path_arg="path")

    report_parser = add_command("report", _report)
    report_parser.add_argument("--label", default=report.DEFAULT_LABEL)
    for option in fields(ExecutionOptions):
        kwargs = (
            {"action": "store_true"}
            if option.type is bool
            else {"type": int, "metavar": "N"}
        )
        report_parser.add_argument(
            to_cli_flag(option.name),
            default=option.default,
            help=option.metadata["help"],
            **kwargs,
        )

    sweep_parser = add_command("sweep", _sweep)
    sweep_parser.add_argument("--label-prefix", default="", help="such as 3M_3dn_")

    experiment_parser = add_command("experiment", _experiment)
    experiment_parser.add_argument(
        "cluster_tag", help="the name of this cluster in run labels"
    )
    experiment_parser.add_argument(
        "--largest-rows", type=int, default=SIZE_ROWS[LARGEST_SIZE]
    )
    experiment_parser.add_argument(
        "--resume", action="store_true", help="skip the runs that are in the log"
    )
    for command_parser in (sweep_parser, experiment_parser):
        command_parser.add_argument(
            "--warm-up",
            type=int,
            default=experiment.WARM_UP_RUNS,
            metavar="N",
            help="unlogged runs first",
        )

    compare_parser = add_command("compare", _compare)
    archive_parser = add_command("archive", _archive)
    archive_parser.add_argument("data_dir", help="the data folder to make")
    for command_parser in (compare_parser, archive_parser):
        command_parser.add_argument(
            "--results", help="results files to read instead of the root's run log"
        )

    query_parser = add_command("query", _query, path_arg="data_dir")
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    query_parser.add_argument(
        "--store", help="where a job keeps its tables from one run to the next"
    )
    query_parser.add_argument(
        "--output", help="write the result to OUTPUT/name instead of showing it"
    )
    query_parser.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    query_parser.formatter_class, query_parser.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_query_list(),
    )

    arguments = parser.parse_args(argv)
    if arguments.run is _report:
        try:
            _build_execution_options(arguments).check()
        except ValueError as exc:
            report_parser.error(str(exc))
    if getattr(arguments, "store", None) and not _writes_tables(
        discover_queries()[arguments.name]
    ):
        query_parser.error(f"{arguments.name} keeps no tables, so it takes no --store")
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session, then clean up its scratch directories."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyrun").setLevel(logging.INFO)
    with build_session("tallyrun", arguments.master) as spark, scratch_scope(spark):
        arguments.run(spark, arguments)


def _build_execution_options(arguments: argparse.Namespace) -> ExecutionOptions:
    kwargs = {
        option.name: getattr(arguments, option.name)
        for option in fields(ExecutionOptions)
    }
    return ExecutionOptions(**kwargs)


def _writes_tables(query: Callable) -> bool:
    return "folder" in inspect.signature(query).parameters


def _format_query_list() -> str:
    lines = [
        f"  {name}{' [--store]' if _writes_tables(query) else ''}\n      {query.__doc__}"
        for name, query in discover_queries().items()
    ]
    return "\n".join(["queries:", *lines])


def _generate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Generate synthetic input transactions under a storage root."""
    datasets.generate_dataset(spark, arguments.root, arguments.rows, arguments.seed)


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load CSV transactions by header name, and show the first rows and the row count."""
    dataset = datasets.load_dataset(spark, arguments.path)
    dataset.transactions.show(MAX_DISPLAY_ROWS)
    print(f"{dataset.n_rows} rows")


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the timed revenue report once and record the run."""
    run = report.run_report(
        spark, arguments.root, arguments.label, _build_execution_options(arguments)
    )
    run.report(spark).show(MAX_DISPLAY_ROWS)


def _sweep(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the timed report under the twelve standard variants and check that the results match."""
    experiment.warm_up(spark, arguments.warm_up)
    runs = experiment.run_sweep(
        spark, arguments.root, label_prefix=arguments.label_prefix
    )
    mismatches_df = experiment.disagreements(
        experiment.sweep_results(spark, runs), len(runs)
    )
    if not mismatches_df.isEmpty():
        mismatches_df.show(MAX_DISPLAY_ROWS, truncate=False)
        raise SystemExit("The variants wrote different reports.")
    print(f"All {len(runs)} variants wrote the same report.")


def _experiment(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Sweep the variants over synthetic data of three sizes, and compare the runs."""
    experiment.warm_up(spark, arguments.warm_up)
    sizes = scale_sizes(arguments.largest_rows)
    runs_df = experiment.run_experiment(
        spark, arguments.root, arguments.cluster_tag, sizes, resume=arguments.resume
    )
    runs_df.drop("step_names").orderBy("experiment").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _compare(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the comparison tables from the run log and preview the speedups."""
    comparison_df = compare.compare_runs(
        _read_results(spark, arguments), f"{arguments.root}/{compare.TABLES}"
    )
    summary_df = comparison_df.select(
        "experiment", "total_s", "peak_ram_mb", "speedup"
    ).orderBy("experiment")
    summary_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Convert a storage root's input and run log into a data directory for queries."""
    transactions_df = formats.read_transactions(
        spark, f"{arguments.root}/{report.INPUT}"
    )
    archive.write_data_folder(
        transactions_df, _read_results(spark, arguments), arguments.data_dir
    )


def _read_results(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return read_results_files(
        spark, arguments.results or f"{arguments.root}/{report.RUN_LOG}"
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query on a directory of Parquet tables."""
    query_kwargs = {"folder": arguments.store} if arguments.store else {}
    result_df = discover_queries()[arguments.name](
        spark, arguments.data_dir, **query_kwargs
    )
    if arguments.output:
        formats.write_files(
            result_df, arguments.output, arguments.name, arguments.format
        )
    else:
        result_df.show(MAX_DISPLAY_ROWS)

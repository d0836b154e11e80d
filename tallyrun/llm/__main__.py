"""Run a corpus operator on a directory of Parquet tables, and write or show its report."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyrun.cli import MAX_DISPLAY_ROWS, get_public_functions
from tallyrun.llm import queries
from tallyrun.session import build_session
from tallyrun.sources.workspace import scratch_scope


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line."""
    queries_by_name = get_public_functions(queries)
    parser = argparse.ArgumentParser(
        prog="tallyrun.llm",
        description=__doc__,
        epilog="\n".join(
            f"  {name}\n      {query.__doc__}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("data_dir", help="a path or URI on shared storage")
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the reports below"
    )
    parser.add_argument("--output", help="a new folder to write Parquet to")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    return parser.parse_args(argv)


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the report, then clean up its scratch directories."""
    with scratch_scope(spark):
        report_df = getattr(queries, arguments.name)(spark, arguments.data_dir)
        if arguments.output:
            report_df.write.parquet(arguments.output)
        else:
            report_df.show(MAX_DISPLAY_ROWS)


if __name__ == "__main__":
    parsed = parse_arguments()
    with build_session("tallyrun-llm", parsed.master) as session:
        run(session, parsed)

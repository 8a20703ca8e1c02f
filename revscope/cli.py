"""Command-line interface for running jobs on text files and built-in queries on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from revscope import filesystem
from revscope.catalog import get_all_queries
from revscope.operators.edits import POLITICS_KEYWORD
from revscope.operators.ranking import TOP_K
from revscope.plans.ingest import ingest_dumps
from revscope.plans.report_suite import run_report_suite
from revscope.plans.validation import run_validation
from revscope.reports import YEAR_LABEL
from revscope.session import build_session
from revscope.sinks.tables import publish_table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command using the given SparkSession, or a new one if none is provided."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if command == "list":
        for name, query in sorted(get_all_queries().items()):
            print(f"{name}: {inspect.getdoc(query)}")
        return
    job = options.pop("job")
    job(spark or build_session(master), **options)


def _run_query(spark: SparkSession, name: str, data_dir: str, out_dir: str) -> None:
    query = get_all_queries()[name]
    writes_files = "out_dir" in inspect.signature(query).parameters
    result = query(spark, data_dir, out_dir) if writes_files else query(spark, data_dir)
    publish_table(result, filesystem.join(out_dir, f"{name}.parquet")).show(truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="revscope", description="Analytics for wiki revision logs."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    newline_parser = argparse.ArgumentParser(add_help=False)
    newline_parser.add_argument(
        "--crlf",
        dest="newline",
        action="store_const",
        const="\r\n",
        default="\n",
        help="input lines end in CRLF",
    )

    reports = subparsers.add_parser(
        "reports", parents=[newline_parser], help="write ten reports on a text log"
    )
    reports.add_argument(
        "log_path", help="records separated by one blank line: a file, folder or glob"
    )
    reports.add_argument("out_dir")
    reports.add_argument(
        "--tolerant",
        action="store_true",
        help="accept any line ends and blank lines; slower",
    )
    reports.add_argument(
        "--top", dest="k", type=int, default=TOP_K, help="length of the rankings"
    )
    reports.add_argument(
        "--needle",
        default=POLITICS_KEYWORD,
        help="text that marks the followed categories",
    )
    reports.add_argument(
        "--year", type=int, default=YEAR_LABEL, help="label of the summary rows"
    )
    reports.set_defaults(job=run_report_suite)

    validate = subparsers.add_parser(
        "validate",
        parents=[newline_parser],
        help="match saved counts to outside rankings",
    )
    validate.add_argument(
        "article_ranking", help="lines of rank;title;space;watchers;count"
    )
    validate.add_argument(
        "saved_articles", help="lines of (title,count), such as the top_articles report"
    )
    validate.add_argument("editor_ranking", help="lines of rank;editor;count")
    validate.add_argument(
        "saved_editors", help="lines of (editor,count), such as the top_editors report"
    )
    validate.add_argument("out_dir")
    validate.set_defaults(job=run_validation)

    ingest = subparsers.add_parser(
        "ingest-dumps", help="load text dumps into a typed table"
    )
    ingest.add_argument(
        "dump_path", help="a folder of dumps, with any line ends and blank lines"
    )
    ingest.add_argument("out_dir")
    ingest.set_defaults(job=ingest_dumps)

    query = subparsers.add_parser(
        "query", help="run a ready-made query and store its result as Parquet"
    )
    query.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("data_dir", help="a folder of Parquet tables")
    query.add_argument("out_dir")
    query.set_defaults(job=_run_query)

    subparsers.add_parser("list", help="describe the ready-made queries")
    return parser

"""The command line: load a folder of filings, run a job by name, or print a published report."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.times import normalize_run_time
from ledgermill.models import DEFAULT_MODEL_NAME, ChatModel, read_labelled_amounts
from ledgermill.plans import (
    analyses,
    extraction,
    facts,
    learning,
    loading,
    quality,
    snapshots,
    steps,
    streams,
    trends,
)
from ledgermill.schemas import DOCUMENTS_TABLE, TABLE_SCHEMAS
from ledgermill.session import build_session
from ledgermill.sinks.exports import REPORT_TEXT_TABLE, iter_report_lines
from ledgermill.sinks.gold import QUARANTINE_TABLE
from ledgermill.sinks.replies import CallLimits
from ledgermill.sinks.store import TableStore, Version
from ledgermill.sources.files import list_filings, read_html_filings


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in `ledgermill.plans`, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            extraction,
            analyses,
            trends,
            quality,
            facts,
            snapshots,
            streams,
            learning,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _print_publish_summary(version: Version) -> None:
    n_loaded = version.read(DOCUMENTS_TABLE).count()
    n_quarantined = version.read(QUARANTINE_TABLE).count()
    print(
        f"Published version {version.number} of {version.root}: {n_loaded} loaded, {n_quarantined} quarantined."
    )


def _load_pdfs(spark: SparkSession, given: argparse.Namespace) -> None:
    hosted_model = given.model_url and ChatModel(
        given.model_url, given.key_variable, given.model_name
    )
    version = loading.run_filings(
        list_filings(spark, given.paths, given.pattern),
        hosted_model or read_labelled_amounts,
        given.output,
        given.run_time,
        keep_defaults=not given.drop_failed,
        limits=CallLimits(given.tasks, given.calls_per_task),
    )
    _print_publish_summary(version)
    version.read(loading.PROCESSING_SUMMARY).groupBy(
        "succeeded", "extraction_status", "reason"
    ).count().show()


def _load_html(spark: SparkSession, given: argparse.Namespace) -> None:
    reader = spark.read.schema(TABLE_SCHEMAS["concept_map"])
    is_csv = given.concept_map.endswith(".csv")
    concept_map = (
        reader.csv(given.concept_map, header=True)
        if is_csv
        else reader.parquet(given.concept_map)
    )
    filings = read_html_filings(spark, given.paths)
    run_time = normalize_run_time(given.run_time)
    _print_publish_summary(
        loading.run_html_filings(
            filings, concept_map, given.output, run_time, given.balance
        )
    )
    analyses.analysis_report(spark, given.output, given.output)


def _run_job(spark: SparkSession, given: argparse.Namespace) -> None:
    job = jobs()[given.name]
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, given.data_dir, given.output)
    else:
        result_df = job(spark, given.data_dir)
        if given.output:
            result_df = TableStore(spark, given.output).publish(
                f"results/{given.name}", result_df
            )
    result_df.show(given.show, truncate=60)


def _print_report(spark: SparkSession, given: argparse.Namespace) -> None:
    version = TableStore(spark, given.output).current()
    if REPORT_TEXT_TABLE not in version:
        raise SystemExit(f"No report has been published to {given.output}.")
    for line in iter_report_lines(version):
        print(line)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("ledgermill", description=__doc__)
    commands = parser.add_subparsers(required=True)

    load = argparse.ArgumentParser(add_help=False)
    load.add_argument(
        "paths",
        nargs="+",
        help="files and folders; of two files with one name the later one counts",
    )
    load.add_argument("--output", required=True, help="the folder to publish to")
    load.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the load time, in UTC unless it names a zone",
    )

    pdfs = commands.add_parser(
        "load-pdfs",
        parents=[load],
        help="have a model read filings; publish tables and report",
    )
    pdfs.add_argument(
        "--pattern", default="*.pdf", help="which files of a folder to take"
    )
    pdfs.add_argument(
        "--model-url",
        help="a chat-completions address; without one, the offline model reads labels",
    )
    pdfs.add_argument("--model-name", default=DEFAULT_MODEL_NAME)
    pdfs.add_argument(
        "--key-variable",
        help="the executors' environment variable that holds the model's key",
    )
    pdfs.add_argument("--tasks", type=int, help="how many tasks call the model")
    pdfs.add_argument(
        "--calls-per-task",
        type=int,
        default=1,
        help="how many calls each task has under way",
    )
    pdfs.add_argument(
        "--drop-failed",
        action="store_true",
        help="load no default record for a failed extraction",
    )
    pdfs.set_defaults(run=_load_pdfs)

    html = commands.add_parser(
        "load-html",
        parents=[load],
        help="read inline-XBRL filings; publish tables and report",
    )
    html.add_argument(
        "--concept-map",
        required=True,
        help="a CSV or Parquet table of name, field and priority",
    )
    html.add_argument(
        "--balance",
        action="store_true",
        help="prefer assets, liabilities and equity that add up",
    )
    html.set_defaults(run=_load_html)

    job_list = "\n".join(
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs().items()
    )
    job = commands.add_parser(
        "job",
        help="run one job",
        epilog=f"jobs:\n{job_list}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job.add_argument("name", choices=jobs(), metavar="name")
    job.add_argument(
        "data_dir", help="a folder of tables, or the output folder of a load"
    )
    job.add_argument("--output", help="the folder to publish the whole result to")
    job.add_argument("--show", type=int, default=20, help="how many rows to print")
    job.set_defaults(run=_run_job)

    report = commands.add_parser("report", help="print the published text report")
    report.add_argument("output", help="the folder that it was published to")
    report.set_defaults(run=_print_report)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(build_session(), args)

"""Start the jobs from a shell, a scheduler or spark-submit."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendmill.operators import questions, summaries
from spendmill.operators.kpis import kpi_report, parse_date_arg, parse_group_by
from spendmill.operators.loading import fact_table, load_files, save_report
from spendmill.operators.redeliveries import sync
from spendmill.operators.reports import format_report_values, build_json_payloads
from spendmill.operators.upkeep import compact_fragmented_partitions
from spendmill.operators.warehouses import FORMATS, open_facts, build_warehouse_report
from spendmill.plans import (
    answering,
    cleaning,
    loading,
    modelling,
    reporting,
    retrieval,
    streams,
    upkeep,
)
from spendmill.schema import TABLE_SCHEMAS
from spendmill.session import build_session
from spendmill.sources.folders import publish
from spendmill.sources.landing import LandingFolder
from spendmill.sources.stored_table import StoredTable
from spendmill.streaming.loading import load_incoming_files

MAX_PREVIEW_ROWS = 200


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions in `spendmill.plans`, keyed by name."""
    return {
        name: job
        for module in (
            loading,
            cleaning,
            reporting,
            answering,
            upkeep,
            streams,
            modelling,
            retrieval,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(build_session(), options)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", help="append the new CSV files of a landing folder to a fact table"
    )
    load_parser.add_argument("landing_dir")
    load_parser.add_argument("table")
    load_parser.add_argument(
        "--report", help="folder in which to store the load report"
    )
    load_parser.set_defaults(command=_load)

    watch_parser = subparsers.add_parser(
        "watch",
        help="load what has arrived since the last call, and keep each file's outcome",
    )
    watch_parser.add_argument("landing_dir")
    watch_parser.add_argument("table")
    watch_parser.add_argument(
        "state_dir", help="where the outcome of each file is kept"
    )
    watch_parser.set_defaults(command=_watch)

    sync_parser = subparsers.add_parser(
        "sync", help="load new files, swap in corrected ones, and update the daily KPIs"
    )
    sync_parser.add_argument("landing_dir")
    sync_parser.add_argument("table")
    sync_parser.add_argument("daily_table")
    sync_parser.add_argument(
        "--group-by",
        default="account",
        help="the daily table's dimensions, separated by commas",
    )
    sync_parser.set_defaults(command=_sync)

    for subparser in (load_parser, watch_parser, sync_parser):
        subparser.add_argument(
            "--adopt",
            metavar="PARQUET",
            help="existing facts for a new table to start with",
        )

    tidy_parser = subparsers.add_parser(
        "tidy",
        help="gather a table's small files, and list the folders it no longer uses",
    )
    tidy_parser.add_argument("table")
    tidy_parser.set_defaults(command=_tidy)

    metrics_parser = subparsers.add_parser(
        "metrics", help="report the KPIs of a stored fact table or of plain Parquet"
    )
    metrics_parser.add_argument("table")
    metrics_parser.add_argument(
        "--mode", choices=("compare", "single"), default="compare"
    )
    metrics_parser.add_argument("--start", help="first day of a single report")
    metrics_parser.add_argument("--end", help="last day of a single report")
    metrics_parser.add_argument("--group-by", help="dimensions, separated by commas")
    metrics_parser.add_argument("--today", help="the day to report as of")
    metrics_parser.add_argument("--format", choices=FORMATS, default="table")
    metrics_parser.add_argument(
        "--out", metavar="FOLDER", help="write the report there instead of printing it"
    )
    metrics_parser.add_argument(
        "--json", metavar="FOLDER", help="short for --format json --out FOLDER"
    )
    metrics_parser.add_argument(
        "--csv", metavar="FOLDER", help="short for --format csv --out FOLDER"
    )
    metrics_parser.add_argument(
        "--payload",
        action="store_true",
        help="print a JSON document per group instead of a table",
    )
    metrics_parser.set_defaults(command=_metrics)

    ask_parser = subparsers.add_parser(
        "ask", help="answer a question in English or Spanish from a fact table"
    )
    ask_parser.add_argument("table")
    ask_parser.add_argument("question")
    ask_parser.set_defaults(command=_ask)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job over a folder of input tables"
    )
    run_parser.add_argument(
        "job",
        choices=sorted(get_builtin_jobs()),
        metavar="job",
        help="one of %(choices)s",
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--work-dir", help="where a job that writes keeps its tables between runs"
    )
    run_parser.add_argument("--today", help="the day to report as of")
    run_parser.add_argument(
        "--days",
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="the range of a single report",
    )
    run_parser.add_argument(
        "--out", metavar="FOLDER", help="write the result as Parquet"
    )
    run_parser.set_defaults(command=_run)
    return parser


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    result = load_files(
        LandingFolder(spark, options.landing_dir),
        fact_table(spark, options.table, options.adopt),
    )
    report = save_report(result, options.report) if options.report else result.report
    _print_preview(report.orderBy("status", "source_file_name"))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    folder = LandingFolder(spark, options.landing_dir)
    table = fact_table(spark, options.table, options.adopt)
    _print_preview(
        load_incoming_files(folder, table, options.state_dir).orderBy(
            "status", "source_file_name"
        )
    )


def _tidy(spark: SparkSession, options: argparse.Namespace) -> None:
    table = StoredTable(spark, options.table)
    compact_fragmented_partitions(table)
    for folder in table.unused_folders():
        print(folder)


def _sync(spark: SparkSession, options: argparse.Namespace) -> None:
    folder = LandingFolder(spark, options.landing_dir)
    table = fact_table(spark, options.table, options.adopt)
    report = sync(folder, table, options.daily_table, parse_group_by(options.group_by))
    _print_preview(report.orderBy("status", "source_file_name"))


def _metrics(spark: SparkSession, options: argparse.Namespace) -> None:
    report_args = (
        options.mode,
        options.start,
        options.end,
        options.group_by,
        parse_date_arg(options.today),
    )
    outputs = [
        (name, path)
        for name, path in (("json", options.json), ("csv", options.csv))
        if path
    ]
    if options.out or not (outputs or options.payload):
        outputs.append((options.format, options.out))
    for file_format, output_dir in outputs:
        report = build_warehouse_report(
            spark, options.table, *report_args, file_format, output_dir
        )
        if not output_dir:
            for row in report.rows.orderBy("line_no").toLocalIterator():
                print(row.line)
    if options.payload:
        report = kpi_report(open_facts(spark, options.table, date.min), *report_args)
        report.meta["source"] = options.table
        _print_preview(build_json_payloads(report))
    print(json.dumps(report.meta, default=str), file=sys.stderr)


def _ask(spark: SparkSession, options: argparse.Namespace) -> None:
    facts_df = open_facts(spark, options.table)
    body = json.dumps({"question": options.question})
    request_df = spark.createDataFrame(
        [(1, datetime.now(UTC), body)], TABLE_SCHEMAS["ask_requests"]
    )
    if hint := questions.MESSAGES.get(questions.with_intent(request_df).first().status):
        print(hint)
        return
    report = kpi_report(facts_df)
    _print_preview(format_report_values(report.rows))
    print(summaries.summarize(request_df, facts_df).first().summary)
    print(
        json.dumps(report.meta | {"source": options.table}, default=str),
        file=sys.stderr,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = get_builtin_jobs()[options.job]
    job_kwargs = {
        "work_dir": options.work_dir,
        "today": parse_date_arg(options.today),
        "days": options.days,
    }
    job_kwargs = {name: value for name, value in job_kwargs.items() if value}
    if unsupported_args := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(
            f"{options.job} takes no {' or '.join(sorted(unsupported_args))}"
        )
    result = job(spark, options.data_dir, **job_kwargs)
    if options.out:
        publish(spark, options.out, result.write.parquet)
    else:
        _print_preview(result)


def _print_preview(df: DataFrame) -> None:
    """Print up to `MAX_PREVIEW_ROWS` rows. Spark notes if rows are omitted; use file output for the full result."""
    df.show(MAX_PREVIEW_ROWS, truncate=False)

"""Command-line interface. See `python -m rostermart --help`."""

import argparse
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from rostermart.measures.catalog import COMPARISONS, MEASURES, find_measure
from rostermart.measures.evaluation import evaluate_measures, measure_totals
from rostermart.plans.catalog import find_jobs, get_job_options, parse_options
from rostermart.session import build_session
from rostermart.settings import Settings
from rostermart.streaming.absence_alerts import ABSENCE_ALERTS
from rostermart.streaming.daily_absence import DAILY_ABSENCE
from rostermart.streaming.payroll_totals import PAYROLL_TOTALS
from rostermart.streaming.star_loads import ATTENDANCE_FACTS, EMPLOYEE_HISTORY
from rostermart.warehouse.build import attach_warehouse, build, deliver, maintain
from rostermart.warehouse.checks import count_table_rows
from rostermart.warehouse.store import Warehouse, open_existing_warehouse, open_star

STREAMS = {
    load.name: load
    for load in (
        ATTENDANCE_FACTS,
        EMPLOYEE_HISTORY,
        PAYROLL_TOTALS,
        DAILY_ABSENCE,
        ABSENCE_ALERTS,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the resulting DataFrame, if any, or write it as Parquet."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return
    if args.command == "describe":
        _describe_job(args.job)
        return
    result_df = args.run(build_session(args.master), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return count_table_rows(
        build(spark, args.extracts, args.warehouse, _settings(spark, args)).star()
    )


def _deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return count_table_rows(
        deliver(
            spark, args.delivery, args.warehouse, _settings(spark, args), args.as_of
        ).star()
    )


def _maintain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return count_table_rows(maintain(spark, args.warehouse).star())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    STREAMS[args.name].start(
        warehouse, args.inbox, args.every, args.files_per_batch
    ).awaitTermination()


def _measure(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    filters = defaultdict(list)
    for attribute, value in args.where:
        filters[attribute].append(value)
    evaluate = measure_totals if args.total else evaluate_measures
    measures = [find_measure(name) for name in args.measures]
    return evaluate(open_star(spark, args.data), measures, args.by, filters).orderBy(
        args.by or measures[0].__name__
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = attach_warehouse(
        spark, open_existing_warehouse(spark, args.warehouse).root.path
    )
    spark.catalog.setCurrentDatabase(warehouse.namespace)
    return spark.sql(args.query)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = find_jobs()[args.job]
    if args.warehouse and "warehouse_dir" not in get_job_options(job):
        raise SystemExit(f"{args.job} stores nothing, so it takes no --warehouse")
    raw_options = dict(args.set) | (
        {"warehouse_dir": args.warehouse} if args.warehouse else {}
    )
    try:
        options = parse_options(job, raw_options)
    except ValueError as exc:
        raise SystemExit(str(exc)) from exc
    return job(spark, args.data, **options)


def _print_catalog() -> None:
    for heading, entries in (
        ("Jobs", find_jobs()),
        ("Measures", MEASURES),
        ("Comparisons", COMPARISONS),
    ):
        print(f"{heading}:")
        for name, function in sorted(entries.items()):
            print(f"  {name:36}{getdoc(function).splitlines()[0]}")


def _describe_job(name: str) -> None:
    job = find_jobs()[name]
    print(getdoc(job))
    for option in get_job_options(job).values():
        print(
            f"  {option.name} = {getattr(option.default, '__name__', option.default)}"
        )


def _settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    """Return the warehouse settings with command-line overrides applied."""
    cli_values = {field.name: getattr(args, field.name) for field in fields(Settings)}
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return replace(Warehouse(spark, args.warehouse).settings, **overrides)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rostermart", description="Workforce analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs, measures and time comparisons")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does, and its options with their defaults"
    )
    describe_parser.add_argument("job", choices=find_jobs(), metavar="job")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of printing it",
        )
        subparser.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        return subparser

    build_parser = add_command(
        "build", _build, "build, resume or update a warehouse from a folder of extracts"
    )
    build_parser.add_argument("extracts")
    deliver_parser = add_command(
        "deliver", _deliver, "load a folder of CSV files into a warehouse"
    )
    deliver_parser.add_argument("delivery")
    deliver_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the date of the employee extract"
    )
    for load_parser in (build_parser, deliver_parser):
        load_parser.add_argument("warehouse")
        for field in fields(Settings):
            parse = date.fromisoformat if field.type is date else field.type
            load_parser.add_argument(
                f"--{field.name.replace('_', '-')}",
                type=parse,
                help=f"at first {field.default}",
            )

    maintain_parser = add_command(
        "maintain", _maintain, "catch a warehouse's facts up and merge its small files"
    )
    maintain_parser.add_argument("warehouse")

    stream_parser = add_command(
        "stream",
        _stream,
        "run a streaming load on the Parquet files that arrive in a folder",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("warehouse")
    stream_parser.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    measure_parser = add_command(
        "measure", _measure, "evaluate measures on a warehouse or a folder of extracts"
    )
    measure_parser.add_argument("data")
    measure_parser.add_argument(
        "measures",
        nargs="+",
        help="such as active_headcount or total_net_pay.yoy_change",
    )
    measure_parser.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    measure_parser.add_argument(
        "--where", nargs="+", default=[], type=_assignment, metavar="ATTRIBUTE=VALUE"
    )
    measure_parser.add_argument(
        "--total", action="store_true", help="add a grand total"
    )

    sql_parser = add_command("sql", _sql, "run SQL on a warehouse's tables and views")
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("query")

    run_parser = add_command("run", _run, "run a ready-made job")
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument("data")
    run_parser.add_argument(
        "--warehouse", help="where a job that loads or checks tables finds them"
    )
    run_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        type=_assignment,
        metavar="OPTION=VALUE",
        help="job options",
    )
    return parser

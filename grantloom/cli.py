"""Command-line interface. Run ``python -m grantloom`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from grantloom.errors import ConcurrentWriteError, DataQualityError, SchemaError
from grantloom.models import offices, partners, segments, staffing
from grantloom.plans import lookups
from grantloom.plans.awards import jobs as awards
from grantloom.plans.budget import jobs as budget
from grantloom.plans.intake import hand_kept
from grantloom.plans.intake import jobs as intake
from grantloom.plans.operating_plan import jobs as operating_plan
from grantloom.plans.operating_plan.tracker import RuleWords
from grantloom.plans.portfolio import coverage, handover, refresh
from grantloom.plans.subawards import baseline, index
from grantloom.plans.subawards import jobs as subawards
from grantloom.plans.travel import jobs as travel
from grantloom.session import build_session
from grantloom.sinks.csv_store import CsvStore
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import Inputs
from grantloom.streaming import jobs as streams
from grantloom.workspace import temporary_scratch

# Every job takes the inputs and the table store, plus any CLI options declared in its signature.
JOBS: dict[str, Callable[..., object]] = {
    "awards": awards.run_award_job,
    "budget": budget.run_budget_job,
    "partners": budget.run_partner_job,
    "plan": operating_plan.run_plan_job,
    "review": subawards.run_review_job,
    "review-cycle": subawards.run_review_cycle,
    "travel": travel.run_travel_job,
    "refresh": refresh.run_refresh,
    "check-deliveries": intake.check_deliveries,
    "archive-deliveries": intake.archive_deliveries,
    "cells": intake.publish_cells,
    "import-lookups": lookups.import_tabs,
    "import-workbooks": hand_kept.import_hand_kept,
    "import-saved-workbooks": hand_kept.import_saved_copies,
    "import-baseline": baseline.import_baseline,
    "index-baseline": index.index_baseline,
    "check-lookups": coverage.check_lookups,
    "add-missing-areas": coverage.add_missing_areas,
    "vendors": awards.publish_vendors,
    "statuses": operating_plan.load_statuses,
    "plan-lookups": operating_plan.publish_lookups,
    "tracker": operating_plan.publish_tracker,
    "track-changes": operating_plan.track_changes,
    "plan-history": operating_plan.run_plan_history,
    "validate-budget": budget.validate_lines,
    "count-tbd": budget.publish_tbd_counts,
    "budget-by-cycle": budget.publish_funding_by_cycle,
    "ledger": awards.publish_ledger,
    "trace-funding": awards.trace_funding,
    "audit-sample": awards.draw_audit_sample,
    "merge-obligations": awards.publish_merged_obligations,
    "merge-fiscal-years": awards.merge_fiscal_years,
    "prepare-feed": subawards.publish_feed,
    "review-prepared-feed": subawards.review_prepared_feed,
    "merge-baseline": subawards.merge_into_baseline,
    "attribute-offices": subawards.attribute_offices,
    "suggest-offices": offices.suggest_offices,
    "suggest-partner-types": partners.suggest_partner_types,
    "suggest-staffing": staffing.suggest_staffing,
    "segment-mechanisms": segments.segment_mechanisms,
    "follow-obligations": streams.follow_obligations,
    "follow-subawards": streams.follow_subawards,
    "follow-bursts": streams.follow_bursts,
    "follow-funding": streams.follow_funding,
    "follow-trips": streams.follow_trips,
    "follow-deliveries": streams.follow_deliveries,
}

_FLAG_OPTIONS = {
    "strict": "check-lookups, budget-by-cycle: fail if a repeated key multiplies lines, or a cycle is undeclared",
    "raw_lookups": "plan, tracker: first publish the statuses and vendors from their workbooks",
    "keep_unflagged": "plan, tracker: show the final status on lines without a TBD flag too",
    "only_once": "review: log an award only on the first date that it is new",
    "control_totals": "plan, tracker: also publish the rows and money after each lookup",
    "skip_rejected": "import-saved-workbooks: import a table even if some of its workbooks are refused",
}

_VALUE_OPTIONS = {
    "agency": "count-tbd: count the mechanisms whose funding agency contains this text",
    "excluded_cycle": "count-tbd: the planning cycle to leave out",
}

_QUERY_PACKAGES = (
    "plans.awards",
    "plans.budget",
    "plans.operating_plan",
    "plans.subawards",
    "plans.travel",
    "plans.intake",
    "plans.portfolio",
    "streaming",
    "models",
    "sources",
    "sinks",
    "operators",
    "functions",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"grantloom.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (
        SchemaError,
        DataQualityError,
        ConcurrentWriteError,
        OSError,
        AnalysisException,
    ) as error:
        print(f"grantloom: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _list(_: argparse.Namespace) -> None:
    for title, entries in (("Jobs", JOBS), ("Queries", discover_queries())):
        print(title)
        for name, function in entries.items():
            print(f"  {name:30}{inspect.getdoc(function).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    option_values = {
        name: getattr(options, name)
        for name in (*_FLAG_OPTIONS, *_VALUE_OPTIONS, "words")
    }
    job_kwargs = {
        name: value
        for name, value in option_values.items()
        if value not in (None, False)
    }
    for name in job_kwargs.keys() - job_params.keys():
        sys.exit(f"grantloom: the job {options.job} does not take {_to_cli_flag(name)}")
    if "run_date" in job_params:
        job_kwargs["run_date"] = options.run_date
    spark = build_session(f"grantloom {options.job}")
    inputs = Inputs(spark, options.input, options.deliveries, options.split_csv)
    store = TableStore(spark, options.output)
    with temporary_scratch() if options.clean else nullcontext():
        job(inputs, store, **job_kwargs)
    if options.clean:
        store.clean()


def _rule_words(text: str) -> RuleWords:
    keywords = RuleWords(**json.loads(text))
    if isinstance(keywords.staffing_names, str) or isinstance(
        keywords.non_answers, str
    ):
        raise argparse.ArgumentTypeError("staffing_names and non_answers must be lists")
    return keywords


def _to_cli_flag(option_name: str) -> str:
    return "--" + option_name.replace("_", "-")


def _query(options: argparse.Namespace) -> None:
    spark = build_session(f"grantloom {options.query}")
    result_df = discover_queries()[options.query](spark, options.input)
    if options.output:
        TableStore(spark, options.output).replace(options.query, result_df)
    else:
        result_df.show(truncate=40)


def _export(options: argparse.Namespace) -> None:
    store = TableStore(build_session("grantloom export"), options.store)
    document, _, table_name = options.table.rpartition("/")
    df = (store.document(document) if document else store).read(table_name)
    df.write.csv(
        options.to,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _hand_over(options: argparse.Namespace) -> None:
    spark = build_session("grantloom hand-over")
    export_store = CsvStore(spark, options.to)
    handover.hand_over(TableStore(spark, options.store), export_store, options.run_date)
    for job in refresh.STEPS:
        print(job, *export_store.folders(job))


def _unused(options: argparse.Namespace) -> None:
    store = TableStore(build_session("grantloom unused"), options.store)
    document, _, table_name = options.table.rpartition("/")
    store = store.document(document) if document else store
    if not store.exists(table_name):
        raise FileNotFoundError(f"{store.path(table_name)} is no published table")
    for part_dir in store.unused_parts(table_name):
        print(part_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="grantloom", description="Reconcile funding records on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="describe all jobs and queries").set_defaults(
        command=_list
    )

    run = subparsers.add_parser("run", help="run a job that publishes tables")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--input", required=True, help="folder of input tables")
    run.add_argument("--output", required=True, help="folder of the table store")
    run.add_argument(
        "--deliveries",
        help="folder of raw files, read in place of the export_files table",
    )
    run.add_argument(
        "--split-csv",
        action="store_true",
        help="split large CSV inputs; no field may hold a line break",
    )
    run.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    run.add_argument(
        "--words",
        type=_rule_words,
        help='the tracker\'s rule words, as in {"staffing_names": ["STAR"]}',
    )
    for flag, help_text in _FLAG_OPTIONS.items():
        run.add_argument(_to_cli_flag(flag), action="store_true", help=help_text)
    for name, help_text in _VALUE_OPTIONS.items():
        run.add_argument(_to_cli_flag(name), help=help_text)
    run.add_argument(
        "--clean",
        action="store_true",
        help="then remove this run's scratch folders and unused parts",
    )
    run.set_defaults(command=_run)

    query = subparsers.add_parser(
        "query", help="show the first rows of a query, or publish all of them"
    )
    query.add_argument("query", choices=discover_queries(), metavar="QUERY")
    query.add_argument("--input", required=True, help="folder of input tables")
    query.add_argument(
        "--output", help="folder of the table store to publish the result in"
    )
    query.set_defaults(command=_query)

    export = subparsers.add_parser(
        "export", help="write a published table as CSV, for spreadsheets"
    )
    export.add_argument("table", help="a table's name, or document/tab")
    export.add_argument("--store", required=True, help="folder of the table store")
    export.add_argument("--to", required=True, help="new folder for the CSV files")
    export.set_defaults(command=_export)

    hand_over = subparsers.add_parser(
        "hand-over", help="export the tables of a refresh under their readers' headings"
    )
    hand_over.add_argument("--store", required=True, help="folder of the table store")
    hand_over.add_argument(
        "--to",
        required=True,
        help="folder of the exports; each run prints where its files are",
    )
    hand_over.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    hand_over.set_defaults(command=_hand_over)

    unused = subparsers.add_parser(
        "unused", help="list a table's replaced and unfinished parts, removing nothing"
    )
    unused.add_argument("table", help="a table's name, or document/tab")
    unused.add_argument("--store", required=True, help="folder of the table store")
    unused.set_defaults(command=_unused)
    return parser


if __name__ == "__main__":
    sys.exit(main())

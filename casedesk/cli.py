"""Run the desk's jobs and queries from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from casedesk.catalogue import QUERIES
from casedesk.jobs import audit, backfill, catalog, report, schedule
from casedesk.jobs.run import Run
from casedesk.session import build_session
from casedesk.settings import DEFAULTS, Settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run one CLI command. Job exceptions propagate, so the process exits with a non-zero code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casedesk").setLevel(logging.INFO)
    args.command(args)


def _run(args: argparse.Namespace) -> None:
    """Run the assignment, refinement and classification jobs."""
    if args.catalog:
        settings = _build_settings(args)
        catalog.run_on_catalog(build_session(), args.input, args.output, settings)
    else:
        schedule.carry_out(_open_run(args), args.environment)


def _backfill(args: argparse.Namespace) -> None:
    """Backfill assignments as of the given timestamps."""
    run = _open_run(args)
    backfill.backfill_assignments(run.inputs, run.output_folder, args.moments)


def _report(args: argparse.Namespace) -> None:
    """Write the report from the stored classification and print its output path."""
    view = f"{args.output}.classification" if args.catalog else None
    print(report.publish(_open_run(args), args.format, view))


def _audit(args: argparse.Namespace) -> None:
    """Validate the inputs, quarantine invalid rows and print the counts."""
    audit.validate_input_schemas(build_session(), args.input)
    audit.audit(_open_run(args)).orderBy("check_name").show(truncate=False)


def _query(args: argparse.Namespace) -> None:
    """Run one query and write the result to a new Parquet folder."""
    result_df = QUERIES[args.name](build_session(), args.input, _build_settings(args))
    result_df.write.parquet(args.output)


def _list(args: argparse.Namespace) -> None:
    """Print the name and description of every query."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


def _open_run(args: argparse.Namespace) -> Run:
    run_args = (build_session(), args.input, args.output, _build_settings(args))
    if args.catalog:
        return catalog.open_catalog_run(*run_args)
    return schedule.open_run(*run_args, args.environment)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        now=args.now,
        focal_analyst=args.focal_analyst or None,
        excluded_case_ids=tuple(args.exclude),
        leave_out_withheld=not args.keep_withheld,
    )


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    add_option = shared.add_argument
    add_option("--input", required=True, help="the folder with the input tables")
    add_option("--output", required=True, help="the folder to write to")
    add_option(
        "--environment",
        default=schedule.PRODUCTION,
        help="the jobs' subfolder of the output",
    )
    add_option(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc).replace(microsecond=0),
        help="the moment of the run, in UTC unless it has an offset; repeat it to resume a run",
    )
    add_option(
        "--focal-analyst",
        default=DEFAULTS.focal_analyst,
        help="empty to turn the rule off",
    )
    add_option(
        "--exclude",
        type=int,
        nargs="*",
        default=[],
        help="case ids to keep off the worklist",
    )
    add_option(
        "--keep-withheld",
        action="store_true",
        help="also classify cases about to be moved",
    )

    parser = argparse.ArgumentParser(prog="casedesk", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    parser.set_defaults(catalog=False)
    run_parser = add_command("run", _run, shared)
    report_parser = add_command("report", _report, shared)
    for command_parser in (run_parser, report_parser):
        command_parser.add_argument(
            "--catalog", action="store_true", help="input and output are namespaces"
        )
    report_parser.add_argument("--format", choices=report.FORMATS, default="parquet")
    backfill_parser = add_command("backfill", _backfill, shared)
    backfill_parser.add_argument(
        "moments", type=datetime.fromisoformat, nargs="+", help="as for --now"
    )
    add_command("audit", _audit, shared)
    add_command("query", _query, shared).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    add_command("list", _list)
    return parser

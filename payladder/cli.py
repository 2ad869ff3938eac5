"""Command-line interface: one subcommand per job, plus the predefined queries."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from payladder.jobs import (
    calculation,
    housekeeping,
    loads,
    mapping_fixes,
    payroll,
    profiles,
    publishing,
    recovery,
    repeats,
    tables,
    upkeep,
)
from payladder.operators.sales import DEFAULT_CHANNELS
from payladder.periods import Period
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.queries.catalog import QUERIES
from payladder.session import get_session
from payladder.sources import Landing, Warehouse
from payladder.sources.delimited import read_delimited, write_delimited
from payladder.sources.schemas import (
    ACCEPTED_IDENTITIES,
    ACCEPTED_TASKS,
    DEAL_CLIENTS,
    DEAL_HISTORY,
    FEEDS,
    INPUT_TABLES,
    PAYROLL_LEDGER,
    RESULTS,
    TableSpec,
)
from payladder.streaming import Schedule, deals, hours, satisfaction

_MAPPING_FIX_TABLES = (ACCEPTED_IDENTITIES, ACCEPTED_TASKS)
_DERIVED_TABLES = (
    RESULTS,
    PAYROLL_LEDGER,
    DEAL_CLIENTS,
    DEAL_HISTORY,
    *(feed.quarantine for feed in FEEDS),
)
_STREAMING_TABLES = (
    hours.WEEKLY_HOURS,
    hours.SOW_ALERTS,
    deals.COMPANY_BOOKING,
    deals.DEAL_COLLABORATORS,
    satisfaction.SATISFACTION_SCORES,
)
_TABLES = {
    spec.name: spec
    for spec in (
        *INPUT_TABLES,
        *_MAPPING_FIX_TABLES,
        *_DERIVED_TABLES,
        *_STREAMING_TABLES,
    )
}

_QUERY_OPTIONS = (
    "plan consultant-id plan-type language proposed stored channels start end assignee"
)

_STREAMS = {
    "time-entries": hours.stream_time_entries,
    "weekly-hours": hours.stream_weekly_hours,
    "sow-alerts": hours.stream_sow_alerts,
    "company-booking": deals.stream_company_booking,
    "deal-collaborators": deals.stream_deal_collaborators,
    "satisfaction-score": satisfaction.stream_satisfaction_score,
}


def _instant(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError as error:
        raise ArgumentTypeError(
            f"{text!r} is no ISO 8601 time, such as 2025-06-30T18:00:00Z"
        ) from error
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _plan_file(path: str) -> Plan:
    try:
        return Plan.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(f"{path}: {error}") from error


def _channels(text: str) -> dict[str, str]:
    try:
        return dict(pair.split("=") for pair in text.split(","))
    except ValueError as error:
        raise ArgumentTypeError(
            f"{text!r} is no list of pairs, such as REFERRAL=Referral,TRADE_FAIR=Event"
        ) from error


_OPTIONS = {
    "warehouse": {"help": "folder of the stored tables"},
    "landing": {"help": "folder of the landed feeds and their lookups"},
    "location": {"help": "folder of the tables and feeds to query"},
    "exports": {"help": "folder of Parquet exports to fill the input tables from"},
    "output": {"help": "folder to write to"},
    "table": {"choices": _TABLES},
    "files": {"help": "headerless comma-separated files"},
    "crlf": {"action": "store_true", "help": "lines end as on Windows"},
    "year": {"type": int},
    "quarter": {"type": int, "choices": (1, 2, 3, 4)},
    "run-time": {
        "type": _instant,
        "help": "ISO 8601, in UTC unless it has an offset (default: now)",
    },
    "landed-since": {
        "type": _instant,
        "help": "load the pages fetched from then on, even if they were before",
    },
    "version": {"type": int, "help": "a version of the warehouse; see history"},
    "until": {
        "type": int,
        "help": "the later version to compare with (default: the latest)",
    },
    "fixes": {"help": "folder of reviewed mappings, as suggest-fixes writes them"},
    "plan": {"type": _plan_file, "help": "JSON file with the compensation plan"},
    "proposed": {"type": _plan_file, "help": "JSON file with a plan to compare with"},
    "calendar-targets": {
        "action": BooleanOptionalAction,
        "help": "use each period's own targets, not the plan's",
    },
    "channels": {
        "type": _channels,
        "help": "channel for each CRM source, as SOURCE=Channel,SOURCE=Channel",
    },
    "stored": {
        "action": "store_true",
        "default": None,
        "help": "report on the results table instead of calculating",
    },
    "start": {
        "type": _instant,
        "help": "first instant of a range of time entries or won deals",
    },
    "end": {"type": _instant, "help": "last instant of that range"},
    "assignee": {"help": "email whose time entries to read"},
    "replace-all": {
        "action": "store_true",
        "help": "replace the whole table, dropping earlier periods",
    },
    "format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "job": {"choices": _STREAMS},
    "every": {
        "help": "keep running at an interval such as '5 minutes' (default: stop when caught up)"
    },
    "files-per-batch": {"type": int},
    "name": {"choices": QUERIES, "metavar": "QUERY", "help": "see list-queries"},
    "consultant-id": {},
    "plan-type": {"help": "role to advise on, instead of the stored one"},
    "language": {"choices": ("es", "en")},
}


def create_tables(args: Namespace) -> None:
    """Create or replace the seven warehouse tables."""
    tables.create_tables(_warehouse(args), args.exports)


def insert_text(args: Namespace) -> None:
    """Append manually maintained rows from delimited text files to a table."""
    table = _warehouse(args).table(_get_table_spec(args))
    line_sep = "\r\n" if args.crlf else "\n"
    print(
        json.dumps({"inserted": tables.insert_text_rows(table, args.files, line_sep)})
    )


def drop_repeats(args: Namespace) -> None:
    """Remove exact duplicate rows from one or all input tables, and restate the affected periods."""
    specs = [_get_table_spec(args)] if args.table else INPUT_TABLES
    print(
        json.dumps(
            repeats.deduplicate_tables(
                _warehouse(args), specs, _get_run_time(args)
            )._asdict()
        )
    )


def sync_deals(args: Namespace) -> None:
    """Load this quarter's won deals."""
    run_date = _get_run_time(args).date()
    if args.replace_all:
        _print_load_reports(
            loads.sync_deals(
                *_open_landing_and_warehouse(args), run_date, args.channels
            )
        )
    else:
        _print_load_reports(
            loads.replace_deal_periods(
                *_open_landing_and_warehouse(args),
                Period.containing(run_date),
                args.channels,
            )
        )


def resolve_clients(args: Namespace) -> None:
    """Resolve the client and channel of every won deal, for use by later deal loads."""
    loads.resolve_clients_and_channels(
        *_open_landing_and_warehouse(args), args.channels or DEFAULT_CHANNELS
    )


def deal_history(args: Namespace) -> None:
    """Rebuild the effective-dated history of every deal."""
    loads.record_deal_history(*_open_landing_and_warehouse(args))


def sync_time_entries(args: Namespace) -> None:
    """Append the time entries of the last seven days."""
    _print_load_reports(
        loads.sync_time_entries(
            *_open_landing_and_warehouse(args), _get_run_time(args), args.landed_since
        )
    )


def backfill_time_entries(args: Namespace) -> None:
    """Backfill all missing time entries, including their descriptions."""
    _print_load_reports(loads.backfill_time_entries(*_open_landing_and_warehouse(args)))


def upsert_time_entries(args: Namespace) -> None:
    """Upsert late-arriving and updated time entries into the hours table."""
    _print_load_reports(
        loads.upsert_time_entries(*_open_landing_and_warehouse(args), args.landed_since)
    )


def sync_surveys(args: Namespace) -> None:
    """Reload all customer ratings."""
    _print_load_reports(loads.sync_surveys(*_open_landing_and_warehouse(args)))


def calculate(args: Namespace) -> None:
    """Calculate and store bonuses for one period or all periods."""
    warehouse = _warehouse(args)
    period = _get_period(args)
    calculation.calculate_bonuses(
        warehouse, period, _get_run_time(args), **_get_calculation_options(args)
    )
    print(
        json.dumps(
            {"table": RESULTS.name, "rows": warehouse.read(RESULTS, period).count()}
        )
    )


def close(args: Namespace) -> None:
    """Load newly landed data from all three feeds, then calculate a period."""
    options = {**_get_calculation_options(args), "channels": args.channels}
    _print_load_reports(
        *upkeep.close_quarter(
            *_open_landing_and_warehouse(args),
            _get_period(args),
            _get_run_time(args),
            **options,
        )
    )


def refresh(args: Namespace) -> None:
    """Merge newly landed data into the warehouse, then restate the affected periods."""
    _print_load_reports(
        *upkeep.refresh_warehouse(
            *_open_landing_and_warehouse(args),
            _get_run_time(args),
            **_get_calculation_options(args),
            channels=args.channels,
        )
    )


def restate(args: Namespace) -> None:
    """Recalculate the periods whose inputs have changed since they were calculated."""
    print(
        json.dumps(
            {
                "restated": calculation.restate_bonuses(
                    _warehouse(args),
                    _get_run_time(args),
                    **_get_calculation_options(args),
                )
            }
        )
    )


def run_payroll(args: Namespace) -> None:
    """Refresh the warehouse and post all bonus changes to the payroll ledger."""
    payroll_run = payroll.run_payroll(
        *_open_landing_and_warehouse(args),
        _get_run_time(args),
        **_get_calculation_options(args),
        channels=args.channels,
    )
    print(json.dumps(payroll_run._asdict()))


def account(args: Namespace) -> None:
    """Print one consultant's stored results and payroll postings."""
    results_df, postings_df = payroll.read_consultant_account(
        _warehouse(args), args.consultant_id, _get_period(args)
    )
    for name, df in (("results", results_df), ("postings", postings_df)):
        print(json.dumps({name: [row.asDict() for row in df.collect()]}, default=str))


def explain_restatement(args: Namespace) -> None:
    """Show which pay components have changed for each consultant since a given version."""
    _show_or_write(payroll.explain_restatement(_warehouse(args), args.version), args)


def suggest_fixes(args: Namespace) -> None:
    """Write suggested mappings for unmatched emails and task names to CSV files for review."""
    for spec, suggestions_df in zip(
        _MAPPING_FIX_TABLES,
        mapping_fixes.suggest_mapping_fixes(*_open_landing_and_warehouse(args)),
        strict=True,
    ):
        write_delimited(suggestions_df, f"{args.output}/{spec.name}", header=True)


def apply_fixes(args: Namespace) -> None:
    """Apply reviewed mappings, repair the unmapped time entries, and restate the affected periods."""
    accepted_dfs = (
        read_delimited(
            get_session(), f"{args.fixes}/{spec.name}", spec.schema, header=True
        )
        for spec in _MAPPING_FIX_TABLES
    )
    _show_or_write(
        mapping_fixes.apply_mapping_fixes(
            _warehouse(args), mapping_fixes.Fixes(*accepted_dfs), _get_run_time(args)
        ),
        args,
    )


def history(args: Namespace) -> None:
    """List the warehouse versions, with the job and tables of each."""
    for version in _warehouse(args).history():
        print(json.dumps(version._asdict()))


def version_totals(args: Namespace) -> None:
    """Show row counts and control totals of deals, hours and ratings per period, for one or all versions."""
    _show_or_write(
        recovery.compute_control_totals(
            _warehouse(args), None if args.version is None else [args.version]
        ),
        args,
    )


def read_table(args: Namespace) -> None:
    """Show a table at the latest or a given version, or export it to a new Parquet directory for other tools."""
    _show_or_write(
        recovery.read_as_of(_warehouse(args), _TABLES[args.table], args.version), args
    )


def table_changes(args: Namespace) -> None:
    """Show the rows deleted from and inserted into a table since a given version."""
    _show_or_write(
        recovery.diff_table_versions(
            _warehouse(args), _TABLES[args.table], args.version, args.until
        ),
        args,
    )


def restore(args: Namespace) -> None:
    """Restore a table to an earlier version, committing the result as a new version."""
    print(
        json.dumps(
            {
                "version": recovery.restore_table(
                    _warehouse(args), _TABLES[args.table], args.version
                )
            }
        )
    )


def compact(args: Namespace) -> None:
    """Compact the small files produced by frequent loads."""
    print(json.dumps(housekeeping.compact_warehouse(_warehouse(args))))


def unneeded_files(args: Namespace) -> None:
    """List the files referenced only by versions older than the given one, without deleting them."""
    for path in housekeeping.list_expired_files(_warehouse(args), args.version):
        print(path)


def publish(args: Namespace) -> None:
    """Calculate a period and write its validation reports."""
    options = {"file_format": args.format, **_get_calculation_options(args)}
    counts_df = publishing.publish_validation_reports(
        _warehouse(args), _get_period(args), args.output, **options
    )
    print(json.dumps(dict(counts_df.collect())))


def export_profiles(args: Namespace) -> None:
    """Write one JSON document per consultant from the stored results."""
    profiles.export_advisor_profiles(_warehouse(args), args.output, args.plan)


def stream(args: Namespace) -> None:
    """Run a streaming job from its checkpoint."""
    job = _STREAMS[args.job]
    plan_kwargs = (
        {"plan": args.plan}
        if args.plan and "plan" in inspect.signature(job).parameters
        else {}
    )
    job(
        *_open_landing_and_warehouse(args),
        Schedule(args.files_per_batch, args.every),
        **plan_kwargs,
    ).awaitTermination()


def query(args: Namespace) -> None:
    """Show the first rows of a predefined query, or write the full result to a new Parquet directory."""
    query_fn = QUERIES[args.name]
    supported_params = inspect.signature(query_fn).parameters
    period = _get_period(args)
    options = {
        name: getattr(args, name) for name in _QUERY_OPTIONS.replace("-", "_").split()
    }
    options |= (
        period._asdict()
        if period and "year" in supported_params
        else {"period": period}
    )
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported_params := sorted(set(query_kwargs) - set(supported_params)):
        raise ValueError(f"{args.name} takes no {', '.join(unsupported_params)}")

    _show_or_write(query_fn(get_session(), args.location, **query_kwargs), args)


def list_queries(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")


def show_plan(args: Namespace) -> None:
    """Print the compensation plan as JSON, ready to be edited and passed as --plan."""
    print((args.plan or DEFAULT_PLAN).to_json())


# Each entry is (handler, required options, optional options).
_COMMANDS: list[tuple[Callable[[Namespace], None], str, str]] = [
    (create_tables, "warehouse", "exports"),
    (insert_text, "warehouse table files", "crlf"),
    (drop_repeats, "warehouse", "table run-time"),
    (sync_deals, "landing warehouse", "run-time replace-all channels"),
    (resolve_clients, "landing warehouse", "channels"),
    (deal_history, "landing warehouse", ""),
    (sync_time_entries, "landing warehouse", "run-time landed-since"),
    (backfill_time_entries, "landing warehouse", ""),
    (upsert_time_entries, "landing warehouse", "landed-since"),
    (sync_surveys, "landing warehouse", ""),
    (calculate, "warehouse", "year quarter run-time plan calendar-targets"),
    (
        close,
        "landing warehouse year quarter",
        "run-time plan calendar-targets channels",
    ),
    (refresh, "landing warehouse", "run-time plan calendar-targets channels"),
    (restate, "warehouse", "run-time plan calendar-targets"),
    (run_payroll, "landing warehouse", "run-time plan calendar-targets channels"),
    (account, "warehouse consultant-id", "year quarter"),
    (explain_restatement, "warehouse version", "output"),
    (suggest_fixes, "landing warehouse output", ""),
    (apply_fixes, "warehouse fixes", "run-time output"),
    (history, "warehouse", ""),
    (version_totals, "warehouse", "version output"),
    (read_table, "warehouse table", "version output"),
    (table_changes, "warehouse table version", "until output"),
    (restore, "warehouse table version", ""),
    (compact, "warehouse", ""),
    (unneeded_files, "warehouse version", ""),
    (publish, "warehouse year quarter output", "format plan calendar-targets"),
    (export_profiles, "warehouse output", "plan"),
    (stream, "job landing warehouse", "every files-per-batch plan"),
    (query, "name location", f"year quarter {_QUERY_OPTIONS} output"),
    (list_queries, "", ""),
    (show_plan, "", "plan"),
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="payladder",
        description="Quarterly incentive compensation on Apache Spark.",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for handler, required, optional in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in (*required.split(), *optional.split()):
            subparser.add_argument(
                f"--{name}", required=name in required.split(), **_OPTIONS[name]
            )
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        sys.exit(f"payladder: {error}")


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(get_session(), args.warehouse)


def _open_landing_and_warehouse(args: Namespace) -> tuple[Landing, Warehouse]:
    return Landing(get_session(), args.landing), _warehouse(args)


def _get_table_spec(args: Namespace) -> TableSpec:
    if _TABLES[args.table] not in INPUT_TABLES:
        raise ValueError(f"{args.table} is written by jobs, not kept by hand")
    return _TABLES[args.table]


def _get_run_time(args: Namespace) -> datetime:
    return args.run_time or datetime.now(UTC)


def _get_period(args: Namespace) -> Period | None:
    if (args.year is None) != (args.quarter is None):
        raise ValueError("--year and --quarter go together")
    return None if args.year is None else Period(args.year, args.quarter)


def _get_calculation_options(args: Namespace) -> dict[str, object]:
    """Return ``plan`` and ``calendar_targets`` if set. Unset options are omitted so each job's defaults apply."""
    return {
        name: value
        for name in ("plan", "calendar_targets")
        if (value := getattr(args, name)) is not None
    }


def _show_or_write(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _print_load_reports(*reports: loads.LoadReport) -> None:
    for report in reports:
        print(json.dumps(report._asdict()))

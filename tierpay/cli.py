"""Command-line interface. Run ``python -m tierpay --help`` for usage."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tierpay.catalog import get_builtin_queries
from tierpay.functions.months import Month
from tierpay.jobs import payroll
from tierpay.jobs.backfill import Backfill
from tierpay.jobs.cycle import PayCycle
from tierpay.jobs.publish import close_month
from tierpay.jobs.sales_extract import SalesExtracts
from tierpay.jobs.snapshots import MasterHistory
from tierpay.jobs.statements import write_statements
from tierpay.run import CURRENT, MAIN, REP, ROLES, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.session import start_session
from tierpay.sources.inputs import Inputs, get_table_paths
from tierpay.sources.ledgers import Ledgers
from tierpay.sources.run_log import REFUSED
from tierpay.sources.schemas import TABLE_SCHEMAS
from tierpay.streaming.attainment import StreamingGroupAttainment
from tierpay.streaming.collection_status import StreamingCollectionStatus
from tierpay.streaming.customers import CustomerUpsert
from tierpay.streaming.feeds import await_all, read_feed
from tierpay.streaming.landing import SalesLanding
from tierpay.streaming.monthly import MonthlyStream
from tierpay.streaming.running_pay import OutletGate, RecapRefresh

EXIT_REFUSED = 3


def _scheme(path: str) -> Scheme:
    try:
        return Scheme.from_json(Path(path).read_text(encoding="utf-8"))
    except (ValueError, OSError) as error:
        raise ArgumentTypeError(str(error)) from error


def _table(option: str) -> tuple[str, str]:
    name, _, path = option.partition("=")
    if name not in TABLE_SCHEMAS or not path:
        raise ArgumentTypeError(
            f"expected NAME=PATH with one of the names {', '.join(TABLE_SCHEMAS)}"
        )
    return name, path


_OPTIONS = {
    "data": {"help": "folder of the input tables"},
    "table": {
        "type": _table,
        "action": "append",
        "help": "NAME=PATH of a table kept elsewhere",
    },
    "ledgers": {"required": True, "help": "folder of the two ledgers"},
    "year": {"required": True, "type": int},
    "month": {"required": True, "type": int},
    "role": {"default": REP, "help": "AE, AAM or RBM, or their codes 2, 3, 4"},
    "regions": {"help": "dash-separated codes such as 01-03 (default: all)"},
    "position": {
        "default": CURRENT,
        "type": int,
        "help": "1 current masters, 0 newest snapshot",
    },
    "entity": {"default": MAIN, "help": "main or alternate, or their codes 0, 1, 2"},
    "user": {"default": "payroll", "help": "who is named on the recap rows"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "stamp on the rows (default: now)",
    },
    "scheme": {
        "type": _scheme,
        "default": DEFAULT_SCHEME,
        "help": "JSON file of changed terms",
    },
    "proposal": {
        "type": _scheme,
        "help": "JSON file of the terms to compare the scheme with",
    },
    "as-of": {
        "type": date.fromisoformat,
        "help": "day of an accrual (default: the 16th)",
    },
    "force": {
        "action": "store_true",
        "help": "publish even if a pack factor is unusable",
    },
    "progress": {"required": True, "help": "folder that records finished months"},
    "history": {"required": True, "help": "folder of the master history tables"},
    "extract": {"required": True, "help": "folder of the extract's text files"},
    "name": {
        "required": True,
        "help": "the extract's name; loading it again replaces it",
    },
    "sales": {"required": True, "help": "folder of the loaded extracts"},
    "feed": {"required": True, "help": "folder in which Parquet files arrive"},
    "every": {
        "help": "keep running at an interval such as '10 minutes' (default: catch up, end)"
    },
    "into": {"required": True, "help": "folder to write to"},
    "part-lines": {
        "type": int,
        "help": "continue a statement in parts of this many lines",
    },
    "save": {
        "help": "new folder for the result as Parquet (default: print its first rows)"
    },
}
_DATA_OPTIONS = ("data", "table")
_MONTH_OPTIONS = ("year", "month")
_RUN_OPTIONS = ("regions", "position", "entity", "scheme")
_AUDIT_OPTIONS = ("user", "run-time")
_EXTRACT_OPTIONS = ("extract", "name", "sales")
_STREAM_OPTIONS = ("feed", "into", "every")


def run(spark: SparkSession, args: Namespace) -> int:
    """Calculate one role's incentives for a month and publish them to both ledgers."""
    return _publish(spark, args, [args.run.role])


def close(spark: SparkSession, args: Namespace) -> int:
    """Publish a month for all three roles."""
    return _publish(spark, args, ROLES)


def cycle(spark: SparkSession, args: Namespace) -> int:
    """Load a sales extract, publish incentives on all loaded sales, and export payroll files."""
    stores = SalesExtracts(spark, args.sales), Ledgers(spark, args.ledgers)
    job = PayCycle(Inputs(spark, args.data), *stores, args.run, args.scheme, args.force)
    return _get_exit_code([job.deliver(args.extract, args.name, args.into)])


def backfill(spark: SparkSession, args: Namespace) -> int:
    """Republish every month through the given month, resuming from saved progress."""
    ledgers = Ledgers(spark, args.ledgers)
    job = Backfill(
        Inputs(spark, args.data), ledgers, args.progress, args.run, args.scheme
    )
    statuses = job.run(through=args.run.period)
    job.summary().orderBy("year", "month").show(
        job.progress.read().count(), truncate=False
    )
    return _get_exit_code(statuses.values())


def run_log(spark: SparkSession, args: Namespace) -> None:
    """List the start, outcome and end events of pay runs, latest first."""
    log_df = Ledgers(spark, args.ledgers).run_log.read()
    _save_or_show(log_df.sort("attempt", "step", ascending=False), args)


def adopt_ledgers(spark: SparkSession, args: Namespace) -> None:
    """Initialize new ledgers from the stored_detail and stored_recap tables."""
    Ledgers(spark, args.ledgers).adopt(Inputs(spark, args.data))


def adopt_history(spark: SparkSession, args: Namespace) -> None:
    """Initialize new master data history tables from existing ones."""
    MasterHistory(spark, args.history).adopt(Inputs(spark, args.data))


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Save the current master data as a monthly snapshot."""
    history = MasterHistory(spark, args.history)
    history.take_snapshot(Inputs(spark, args.data), Month(args.year, args.month))


def load_sales(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV extract of the sales fact table."""
    SalesExtracts(spark, args.into).load(args.extract, args.name)


def export_payroll(spark: SparkSession, args: Namespace) -> None:
    """Export the recap ledger as CSV pay lines."""
    payroll.export_payroll(_open_existing_ledgers(spark, args), args.into)


def export_statements(spark: SparkSession, args: Namespace) -> None:
    """Export each employee's pay and supporting detail lines as JSON."""
    ledgers = _open_existing_ledgers(spark, args)
    with ledgers.exclusive():
        write_statements(
            ledgers.detail.read(), ledgers.recap.read(), args.into, args.part_lines
        )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query: a calculation step, audit, report or model."""
    query_fn = get_builtin_queries()[args.query]
    available_args = {
        name: getattr(args, name) for name in ("run", "scheme", "proposal", "as_of")
    }
    available_args["month"] = args.run.period
    accepted_params = inspect.signature(query_fn).parameters
    kwargs = {
        name: value
        for name, value in available_args.items()
        if name in accepted_params and value
    }
    Inputs(spark, args.data).check_present()
    _save_or_show(query_fn(spark, args.data, **kwargs), args)


def stream_sales(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming sales into a table partitioned by month."""
    stream_df = read_feed(spark, args.feed, "monthly_sales")
    await_all(SalesLanding(spark, args.into).start(stream_df, args.every))


def stream_customers(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest master record for each customer from a stream."""
    _run_streaming_job(
        spark, args, CustomerUpsert(spark, args.into), "customer_history"
    )


def stream_attainment(spark: SparkSession, args: Namespace) -> None:
    """Update attainment per rep and product group from the sales stream."""
    job = StreamingGroupAttainment(
        Inputs(spark, args.data), args.into, args.run, args.scheme
    )
    _run_streaming_job(spark, args, job, "monthly_sales")


def stream_gate(spark: SparkSession, args: Namespace) -> None:
    """Update a month's progress towards the active-outlet threshold from the sales stream."""
    job = OutletGate(Inputs(spark, args.data), args.into, args.run, args.scheme)
    _run_streaming_job(spark, args, job, "monthly_sales")


def stream_collections(spark: SparkSession, args: Namespace) -> None:
    """Update the collection multipliers from the receivables stream."""
    job = StreamingCollectionStatus(
        Inputs(spark, args.data), args.into, args.run, args.scheme
    )
    _run_streaming_job(spark, args, job, "receivables")


def stream_recap(spark: SparkSession, args: Namespace) -> None:
    """Republish the recap for employees whose customers have new sales."""
    ledgers = Ledgers(spark, args.ledgers)
    job = RecapRefresh(
        Inputs(spark, args.data), args.into, ledgers, args.run, args.scheme
    )
    _run_streaming_job(spark, args, job, "monthly_sales")


_COMMANDS: dict[Callable[[SparkSession, Namespace], int | None], tuple[str, ...]] = {
    run: (
        *_DATA_OPTIONS,
        "ledgers",
        *_MONTH_OPTIONS,
        "role",
        *_RUN_OPTIONS,
        *_AUDIT_OPTIONS,
        "force",
    ),
    close: (
        *_DATA_OPTIONS,
        "ledgers",
        *_MONTH_OPTIONS,
        *_RUN_OPTIONS,
        *_AUDIT_OPTIONS,
        "force",
    ),
    cycle: (
        *_DATA_OPTIONS,
        *_EXTRACT_OPTIONS,
        "ledgers",
        "into",
        *_MONTH_OPTIONS,
        "role",
        *_RUN_OPTIONS,
        *_AUDIT_OPTIONS,
        "force",
    ),
    backfill: (
        *_DATA_OPTIONS,
        "ledgers",
        "progress",
        *_MONTH_OPTIONS,
        "role",
        *_RUN_OPTIONS,
        *_AUDIT_OPTIONS,
    ),
    query: (
        *_DATA_OPTIONS,
        *_MONTH_OPTIONS,
        "role",
        *_RUN_OPTIONS,
        *_AUDIT_OPTIONS,
        "proposal",
        "as-of",
        "save",
    ),
    run_log: ("ledgers", "save"),
    adopt_ledgers: (*_DATA_OPTIONS, "ledgers"),
    adopt_history: (*_DATA_OPTIONS, "history"),
    snapshot: (*_DATA_OPTIONS, "history", *_MONTH_OPTIONS),
    load_sales: ("extract", "name", "into"),
    export_payroll: ("ledgers", "into"),
    export_statements: ("ledgers", "into", "part-lines"),
    stream_sales: _STREAM_OPTIONS,
    stream_customers: _STREAM_OPTIONS,
    stream_attainment: (*_DATA_OPTIONS, *_STREAM_OPTIONS, "role", *_RUN_OPTIONS),
    stream_gate: (
        *_DATA_OPTIONS,
        *_STREAM_OPTIONS,
        *_MONTH_OPTIONS,
        "role",
        *_RUN_OPTIONS,
    ),
    stream_collections: (*_DATA_OPTIONS, *_STREAM_OPTIONS, "role", *_RUN_OPTIONS),
    stream_recap: (
        *_DATA_OPTIONS,
        "ledgers",
        *_STREAM_OPTIONS,
        "role",
        *_RUN_OPTIONS,
        *_AUDIT_OPTIONS,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Arguments are validated before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _resolve_args(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierpay").setLevel(logging.INFO)
    return args.command(SparkSession.getActiveSession() or start_session(), args) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tierpay", description="Monthly sales incentives on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.choices["query"].add_argument(
        "query",
        choices=get_builtin_queries(),
        metavar="query",
        help="one of: %(choices)s",
    )
    return parser


def _resolve_args(args: Namespace) -> None:
    """Build ``args.run``, resolve ``args.data`` to table paths, and reject invalid options."""
    if "regions" in args:
        args.run = _build_run(args)
    if "data" in args:
        if not (args.data or args.table):
            raise ValueError("name the input tables with --data, --table or both")
        args.data = (get_table_paths(args.data) if args.data else {}) | dict(
            args.table or []
        )
    if getattr(args, "part_lines", None) is not None and args.part_lines < 1:
        raise ValueError("--part-lines must be at least 1")
    if "query" in args and args.regions:
        if "run" not in inspect.signature(get_builtin_queries()[args.query]).parameters:
            raise ValueError(f"{args.query} covers all regions and takes no --regions")


def _build_run(args: Namespace) -> Run:
    # Streams that cover all months have no --year or --month, so default both from the run time.
    run_time = getattr(args, "run_time", None) or datetime.now()
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(Run)
        if field.name in args
    }
    return Run(
        **{"year": run_time.year, "month": run_time.month, "created_at": run_time}
        | overrides
    )


def _publish(spark: SparkSession, args: Namespace, roles: Sequence[str]) -> int:
    inputs = Inputs(spark, args.data)
    ledgers = Ledgers(spark, args.ledgers)
    statuses = close_month(inputs, ledgers, args.run, args.scheme, roles, args.force)
    return _get_exit_code(statuses.values())


def _get_exit_code(statuses: Collection[str]) -> int:
    return EXIT_REFUSED if REFUSED in statuses else 0


def _open_existing_ledgers(spark: SparkSession, args: Namespace) -> Ledgers:
    ledgers = Ledgers(spark, args.ledgers)
    if not ledgers.recap.exists():
        raise FileNotFoundError(f"there is no ledger at {ledgers.recap.path}")
    return ledgers


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=False)


def _run_streaming_job(
    spark: SparkSession,
    args: Namespace,
    job: MonthlyStream | CustomerUpsert,
    table_name: str,
) -> None:
    job.start(read_feed(spark, args.feed, table_name), args.every).awaitTermination()

"""Persistent log of pay runs.

A run's outcome is written once and acts as the commit record for the ledgers: new rows are retained
if and only if the log marks them as published.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.months import Month
from tierpay.operators.ordering import with_running_sums
from tierpay.sources.files import Folder
from tierpay.sources.tables import PartitionedTable

EVENTS = START, OUTCOME, END = "start", "outcome", "end"
PUBLISHED = "published"
REFUSED = "refused"
FAILED = "failed"
# SQLSTATE codes for success and transaction rollback.
NO_ERROR, CUT_OFF = "00000", "40000"

_ENTRY_SCHEMA = {
    "run_id": "string",
    "event": "string",
    "step": "int",
    "logged_at": "timestamp",
    "year": "int",
    "month": "int",
    "role": "string",
    "regions": "array<int>",
    "position": "int",
    "entity": "string",
    "letter_no": "string",
    "run_user": "string",
    "created_at": "timestamp_ntz",
    "forced": "boolean",
    "status": "string",
    "detail_rows": "bigint",
    "recap_rows": "bigint",
    "blocking_products": "array<bigint>",
    "error_code": "string",
}


@dataclass(frozen=True)
class RunResult:
    """The final status and published row counts for one month and role."""

    status: str
    error_code: str = NO_ERROR
    blocking_products: Sequence[int] = ()
    detail_rows: int = 0
    recap_rows: int = 0


RunResults = dict[tuple[Month, str], RunResult]
RowCounts = Counter[tuple[Month, str]]


class RunAttempt:
    """The log entries of one run. Reading them does not trigger a Spark job.

    Attributes:
        planned: the pending results that ``commit`` logs.
    """

    def __init__(self, folder: Folder, run_id: str):
        self.run_id = run_id
        self.planned: RunResults = {}
        self._folder = folder

    def start(
        self, runs: Iterable[tuple[Month, str]], parameters: Mapping[str, object]
    ) -> None:
        """Log a start event for each month and role."""
        common_fields = {**parameters, "error_code": NO_ERROR}
        self._add(
            START,
            (
                {**month._asdict(), "role": role, **common_fields}
                for month, role in runs
            ),
        )

    def commit(self, detail_counts: RowCounts, recap_counts: RowCounts) -> None:
        """Log the planned results as the outcome. Raise ``FileExistsError`` if one exists."""
        self._settle(
            {
                run: replace(
                    result, detail_rows=detail_counts[run], recap_rows=recap_counts[run]
                )
                for run, result in self.planned.items()
            }
        )

    def fail(self, error_code: str) -> None:
        """Log a failure, unless the run already has an outcome."""
        if not self._folder.holds(self._file(OUTCOME)):
            self._settle(
                dict.fromkeys(self._entries(START), RunResult(FAILED, error_code))
            )

    def end(self) -> None:
        self._add(END, self._entries(START).values())

    def outcome(self) -> RunResults:
        """Return the logged results, or an empty dict if the run has no outcome yet."""
        return {
            run: RunResult(*(entry[field.name] for field in fields(RunResult)))
            for run, entry in self._entries(OUTCOME).items()
        }

    def is_committed(self) -> bool:
        return any(result.status != FAILED for result in self.outcome().values())

    def _settle(self, results: RunResults) -> None:
        start_entries = self._entries(START)
        self._add(
            OUTCOME,
            (start_entries[run] | asdict(result) for run, result in results.items()),
        )

    def _add(self, event: str, entries: Iterable[Mapping[str, object]]) -> None:
        metadata = {
            "run_id": self.run_id,
            "event": event,
            "step": EVENTS.index(event) + 1,
        }
        metadata["logged_at"] = datetime.now(UTC)
        lines = [
            json.dumps({**entry, **metadata}, default=datetime.isoformat)
            for entry in entries
        ]
        self._folder.write_note(self._file(event), "\n".join(lines))

    def _entries(self, event: str) -> dict[tuple[Month, str], dict]:
        if not self._folder.holds(self._file(event)):
            return {}
        entries = map(
            json.loads, self._folder.read_note(self._file(event)).splitlines()
        )
        return {
            (Month(entry["year"], entry["month"]), entry["role"]): entry
            for entry in entries
        }

    def _file(self, event: str) -> str:
        return f"{self.run_id}-{event}.json"


class RunLog:
    """An append-only JSON Lines table with one immutable file per run event.

    A run with a start event but no end event is either in progress or has crashed. If it crashed
    while updating the ledgers, the next job that uses them logs it as failed with code ``CUT_OFF``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._table = PartitionedTable(
            spark, path, _ENTRY_SCHEMA, [], file_format="json"
        )

    @staticmethod
    def new_run_id() -> str:
        """Generate a unique run ID that sorts chronologically."""
        return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def attempt(self, run_id: str) -> RunAttempt:
        return RunAttempt(self._folder, run_id)

    def read(self) -> DataFrame:
        """Read all entries, adding an ``attempt`` column that numbers the runs in start order."""
        entries = self._table.read("run_id IS NOT NULL")
        runs = with_running_sums(
            entries.select("run_id").distinct(), [], ["run_id"], attempt=F.lit(1)
        )
        return runs.selectExpr("run_id", "int(attempt)").join(entries, "run_id")

"""Resumable backfill that recomputes and republishes every month."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.functions.decimals import total
from tierpay.functions.months import Month, collect_distinct_months
from tierpay.jobs.publish import publish_run
from tierpay.operators.joins import union_by_name
from tierpay.operators.keys import MONTH_KEYS
from tierpay.operators.ledgers import NET_CODES, incentive_code
from tierpay.plans.calculation import Calculation
from tierpay.run import Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs
from tierpay.sources.ledgers import Ledgers, run_slice
from tierpay.sources.run_log import PUBLISHED, RunResult, RunResults, RunLog
from tierpay.sources.schemas import to_ddl
from tierpay.sources.tables import PartitionedTable

STARTED = "started"

_PROGRESS_SCHEMA = {
    "year": "int",
    "month": "int",
    "run_id": "string",
    "status": "string",
    "blocking_products": "array<bigint>",
    "role": "string",
    "regions": "array<int>",
    "position": "int",
    "entity": "string",
    "letter_no": "string",
    "terms": "string",
}


class Backfill:
    """Repeat the pay run ``run`` for every month in the assignments table.

    The table at ``progress_dir`` records each month's run ID before it starts, and then its outcome.
    Restart with the same directory to resume. Missing outcomes are recovered from the run log, so
    a published month is never republished, regardless of where the job stopped. Refused months are
    retried in case their product data has been fixed. Use a new directory to reprocess everything.
    Resuming with a different role, region list, master data selection or scheme raises ``ValueError``.
    """

    def __init__(
        self,
        inputs: Inputs,
        ledgers: Ledgers,
        progress_dir: str,
        run: Run,
        scheme: Scheme = DEFAULT_SCHEME,
    ):
        self.progress = PartitionedTable(
            inputs.spark, progress_dir, _PROGRESS_SCHEMA, MONTH_KEYS
        )
        self._inputs = inputs
        self._ledgers = ledgers
        self._run = run
        self._scheme = scheme

    def pending(self) -> list[Month]:
        """Return the months this backfill has not yet published, oldest first."""
        published = [
            month for month, status in self._statuses().items() if status == PUBLISHED
        ]
        return sorted(
            set(collect_distinct_months(self._inputs["assignments"])).difference(
                published
            )
        )

    def run(
        self, batch_size: int = 6, through: Month | None = None
    ) -> dict[Month, str]:
        """Process pending months, up to and including ``through`` if given, and return their statuses.

        Months in a batch share one query plan and are published atomically. Larger batches are
        faster, while smaller ones lose less work on failure.
        """
        pending_months = [
            month for month in self.pending() if through is None or month <= through
        ]
        statuses = {}
        for months in batched(pending_months, batch_size):
            statuses |= self._step(months)
        return statuses

    def summary(self) -> DataFrame:
        """Return each recorded month's status with its current ledger row counts and net pay."""
        predicate = run_slice(
            self._calculation(list(self._statuses())).scope, self._scheme
        )
        progress_df = self.progress.read()
        is_net = f"incentive_code IN ({', '.join(incentive_code(code) for code in NET_CODES)})"
        detail_df = self._ledgers.detail.read(predicate).selectExpr(
            *MONTH_KEYS, "1 AS detail_row"
        )
        recap_df = self._ledgers.recap.read(predicate).selectExpr(
            *MONTH_KEYS, "1 AS recap_row", f"if({is_net}, value_1, 0) AS net"
        )
        totals_df = (
            union_by_name([progress_df.select(MONTH_KEYS), detail_df, recap_df])
            .groupBy(MONTH_KEYS)
            .agg(
                F.count("detail_row").alias("detail_rows"),
                F.count("recap_row").alias("recap_rows"),
                total("net").alias("net_pay"),
            )
        )
        return progress_df.select(*MONTH_KEYS, "status").join(totals_df, MONTH_KEYS)

    def _step(self, months: Sequence[Month]) -> dict[Month, str]:
        run_id = RunLog.new_run_id()
        self._record(
            run_id, {(month, self._run.role): RunResult(STARTED) for month in months}
        )
        results = publish_run(self._calculation(months), self._ledgers, run_id=run_id)
        return self._record(run_id, results)

    def _statuses(self) -> dict[Month, str]:
        """Save any missing outcomes from the run log, then return each recorded month's status."""
        records = self.progress.read().collect()
        parameters = self._parameters()
        for record in records:
            if mismatched := [
                name for name, value in parameters.items() if record[name] != value
            ]:
                raise ValueError(
                    f"{self.progress.path} is of a backfill with other {mismatched}"
                )
        statuses = {
            Month(record.year, record.month): record.status for record in records
        }
        for run_id in {record.run_id for record in records if record.status == STARTED}:
            run_months = {
                (row.year, row.month) for row in records if row.run_id == run_id
            }
            logged_results = self._ledgers.run_log.attempt(run_id).outcome()
            if results := {
                key: result
                for key, result in logged_results.items()
                if key[0] in run_months
            }:
                statuses |= self._record(run_id, results)
        return statuses

    def _record(self, run_id: str, results: RunResults) -> dict[Month, str]:
        parameters = self._parameters().values()
        records = [
            (*month, run_id, result.status, list(result.blocking_products), *parameters)
            for (month, _), result in results.items()
        ]
        progress_df = self._inputs.spark.createDataFrame(
            records, to_ddl(_PROGRESS_SCHEMA)
        )
        self.progress.overwrite_partitions(progress_df, rebalance=False)
        return {month: result.status for (month, _), result in results.items()}

    def _parameters(self) -> dict[str, object]:
        """Return the parameters that determine which rows a run overwrites and what it writes."""
        run = self._run
        return {
            "role": run.role,
            "regions": None if run.regions is None else list(run.regions),
            "position": run.position,
            "entity": run.entity,
            "letter_no": self._scheme.letter_no,
            "terms": json.dumps(asdict(self._scheme), default=str, sort_keys=True),
        }

    def _calculation(self, months: Sequence[Month]) -> Calculation:
        return Calculation(self._inputs, self._run, self._scheme, months=months)

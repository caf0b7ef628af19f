"""Pay run job: calculate a month's incentives and publish them to both ledgers."""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import product

from pyspark.sql import functions as F

from tierpay.functions.months import Month
from tierpay.jobs.logbook import error_code, logged
from tierpay.operators.keys import RUN_KEYS
from tierpay.operators.sales import find_unconvertible_sales
from tierpay.plans.calculation import Calculation
from tierpay.run import ROLES, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.files import OwnedFolder
from tierpay.sources.inputs import Inputs
from tierpay.sources.ledgers import Ledgers, run_slice
from tierpay.sources.run_log import (
    NO_ERROR,
    PUBLISHED,
    REFUSED,
    RunAttempt,
    RunResult,
    RunResults,
    RunLog,
)
from tierpay.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

_DIVISION_BY_ZERO_SQLSTATE = "22012"


def run_incentives(
    inputs: Inputs,
    ledgers: Ledgers,
    run: Run,
    scheme: Scheme = DEFAULT_SCHEME,
    force: bool = False,
) -> str:
    """Atomically overwrite the run's rows in both ledgers and return the run's status.

    If a credited sale can't be converted to packs, attainment would be understated, so the run is
    refused and neither ledger is written. ``force`` publishes anyway. Errors propagate to the caller.
    """
    return close_month(inputs, ledgers, run, scheme, [run.role], force)[run.role]


def close_month(
    inputs: Inputs,
    ledgers: Ledgers,
    run: Run,
    scheme: Scheme = DEFAULT_SCHEME,
    roles: Sequence[str] = ROLES,
    force: bool = False,
) -> dict[str, str]:
    """Publish incentives for several roles with one read of the fact tables. Return each role's status."""
    results = publish_run(Calculation(inputs, run, scheme, roles=roles), ledgers, force)
    return {role: result.status for (_, role), result in results.items()}


def publish_run(
    calculation: Calculation,
    ledgers: Ledgers,
    force: bool = False,
    run_id: str | None = None,
) -> RunResults:
    """Atomically publish the calculation's runs, skipping refused ones, and log every outcome.

    The outcome is committed once both ledgers are written and their rows counted. An error before
    then is logged as a failure, rolled back and re-raised. Later cleanup errors only log a warning.

    The calculation may span several months or several roles, but not both. A caller that supplies
    and persists ``run_id`` can look up the outcome even if it crashes before this call returns.
    """
    scope = calculation.scope
    spark = calculation.inputs.spark
    if len(scope.months) > 1 and len(scope.roles) > 1:
        raise ValueError("publish several months or several roles at a time, not both")
    job_name = (
        f"pay run {', '.join(map(str, scope.months))} for {', '.join(scope.roles)}"
    )
    attempt = ledgers.run_log.attempt(run_id or RunLog.new_run_id())
    with logged(job_name) as outcome:
        with _log_attempt(attempt, calculation, force):
            calculation.check_inputs()
            scratch_dir = OwnedFolder(spark, get_shared_folder(spark))
            try:
                _publish(calculation, ledgers, attempt, force, scratch_dir.path)
            finally:
                scratch_dir.discard()
        results = attempt.outcome()
        for (month, role), result in results.items():
            log.info("%s %s: %s", month, role, result.status)
        statuses = {result.status for result in results.values()}
        if REFUSED in statuses:
            outcome.result = "partly refused" if PUBLISHED in statuses else REFUSED
            outcome.code = _DIVISION_BY_ZERO_SQLSTATE
    return results


def blocking_products(calculation: Calculation) -> dict[tuple[Month, str], list[int]]:
    """Map each blocked (month, role) to the keys of the products that lack a usable pack factor."""
    if find_unconvertible_sales(calculation.sales, calculation.products).isEmpty():
        return {}
    product_keys = F.array_sort(F.collect_set("product_key"))
    blocked = {}
    for year, month, role, keys in (
        calculation.blockers.groupBy(RUN_KEYS).agg(product_keys).collect()
    ):
        log.warning(
            "%s %s: no usable pack factor for products %s",
            Month(year, month),
            role,
            keys,
        )
        blocked[Month(year, month), role] = keys
    return blocked


def _publish(
    calculation: Calculation,
    ledgers: Ledgers,
    attempt: RunAttempt,
    force: bool,
    scratch_dir: str,
) -> None:
    # Identify refused runs first to avoid crediting sales for runs that won't be published.
    blocked = blocking_products(calculation)
    payable_runs = [
        run for run in _iter_month_roles(calculation) if force or run not in blocked
    ]
    to_publish = (
        calculation.narrowed(*zip(*payable_runs)).for_ledgers(scratch_dir)
        if payable_runs
        else None
    )
    attempt.planned = {
        **{
            run: RunResult(REFUSED, _DIVISION_BY_ZERO_SQLSTATE, keys)
            for run, keys in blocked.items()
        },
        **{
            run: RunResult(PUBLISHED, NO_ERROR, blocked.get(run, ()))
            for run in payable_runs
        },
    }
    if to_publish:
        predicate = run_slice(to_publish.scope, to_publish.scheme)
        ledgers.replace(
            predicate,
            to_publish.detail,
            to_publish.recap,
            to_publish.scope.months,
            attempt,
        )
    else:
        attempt.commit(Counter(), Counter())


@contextmanager
def _log_attempt(
    attempt: RunAttempt, calculation: Calculation, force: bool
) -> Iterator[None]:
    """Record an attempt's start and end in the run log, along with any failure before commit."""
    run = calculation.run
    parameters = {
        **{name: getattr(run, name) for name in ("regions", "position", "entity")},
        "letter_no": calculation.scheme.letter_no,
        "run_user": run.user,
        "created_at": run.created_at.replace(tzinfo=None),
        "forced": force,
    }
    attempt.start(_iter_month_roles(calculation), parameters)
    with _suppress_errors_after_commit(attempt):
        try:
            yield
        except BaseException as error:
            attempt.fail(error_code(error))
            raise
        finally:
            attempt.end()


@contextmanager
def _suppress_errors_after_commit(attempt: RunAttempt) -> Iterator[None]:
    try:
        yield
    except Exception:
        if not attempt.is_committed():
            raise
        log.warning(
            "run %s stands, but wasn't tidied up", attempt.run_id, exc_info=True
        )


def _iter_month_roles(calculation: Calculation) -> Iterable[tuple[Month, str]]:
    return product(calculation.scope.months, calculation.scope.roles)

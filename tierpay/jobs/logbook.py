"""Job lifecycle logging. Every job logs its start, its outcome with a status code, and its end."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import PySparkException

from tierpay.sources.run_log import NO_ERROR

log = logging.getLogger(__name__)


def error_code(error: BaseException) -> str:
    """Return the exception's SQLSTATE, falling back to its class name."""
    sql_state = error.getSqlState() if isinstance(error, PySparkException) else None
    return sql_state or type(error).__name__


@dataclass
class JobOutcome:
    """A job's final result and status code."""

    result: str = "success"
    code: str = NO_ERROR


@contextmanager
def logged(job: str) -> Iterator[JobOutcome]:
    """Log a job's lifecycle, yielding a mutable outcome. Errors are logged as failures and re-raised."""
    outcome = JobOutcome()
    log.info("%s: start", job)
    try:
        yield outcome
    except BaseException as error:
        outcome = JobOutcome("failure", error_code(error))
        raise
    finally:
        level = logging.INFO if outcome == JobOutcome() else logging.ERROR
        log.log(level, "%s: %s, code %s", job, outcome.result, outcome.code)
        log.info("%s: end", job)

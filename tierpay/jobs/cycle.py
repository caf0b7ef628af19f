"""The monthly pay cycle, from loading a sales extract to exporting the payroll files."""

from dataclasses import dataclass

from tierpay.jobs.payroll import export_payroll
from tierpay.jobs.publish import run_incentives
from tierpay.jobs.sales_extract import SalesExtracts
from tierpay.run import Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs
from tierpay.sources.ledgers import Ledgers
from tierpay.sources.run_log import PUBLISHED


@dataclass(frozen=True)
class PayCycle:
    """A pay cycle that reads sales only from ``extracts`` and all other tables from ``inputs``."""

    inputs: Inputs
    extracts: SalesExtracts
    ledgers: Ledgers
    run: Run
    scheme: Scheme = DEFAULT_SCHEME
    force: bool = False

    def deliver(self, extract_dir: str, extract_name: str, payroll_dir: str) -> str:
        """Load an extract, publish incentives on all loaded sales, export payroll and return the status.

        A refused run exports nothing. Rerunning the same extract under the same name is idempotent.
        """
        self.extracts.load(extract_dir, extract_name)
        inputs = self.inputs.replacing(monthly_sales=self.extracts.sales())
        status = run_incentives(inputs, self.ledgers, self.run, self.scheme, self.force)
        if status == PUBLISHED:
            export_payroll(self.ledgers, payroll_dir)
        return status

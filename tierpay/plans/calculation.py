"""The incentive calculation, from the input tables to the ledger rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.functions.months import Month, in_months, collect_distinct_months
from tierpay.operators import (
    commissions,
    ledgers,
    outlets,
    payout,
    receivables,
    sales,
    targets,
    territories,
)
from tierpay.operators.dealing import (
    PartitionPlan,
    find_hot_keys,
    drawn,
    plan_partitions,
    estimate_num_partitions,
)
from tierpay.operators.joins import deduplicate_with_counts
from tierpay.operators.keys import RUN_KEYS, get_master_join_keys
from tierpay.operators.masters import (
    explode_served_months,
    filter_creditable_customers,
    region_names,
)
from tierpay.plans.masters import Masters, get_masters_at_position
from tierpay.run import AREA_MANAGER, CURRENT, Run, RunScope
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.session import run_concurrently
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import COMPRESSION_CODEC, materialize


class Calculation:
    """Every step of a run as a lazy DataFrame, keyed by ``year``, ``month`` and ``role``.

    ``months`` and ``roles`` override the run's scope. Each combination gives the same result as a
    separate run, but all share one query plan that credits each fact once.
    """

    def __init__(
        self,
        inputs: Inputs,
        run: Run,
        scheme: Scheme = DEFAULT_SCHEME,
        *,
        months: Iterable[Month] | None = None,
        roles: Iterable[str] | None = None,
    ):
        self.inputs = inputs
        self.run = run
        self.scheme = scheme
        self.scope = RunScope(
            (run.period,) if months is None else tuple(months),
            (run.role,) if roles is None else tuple(roles),
            run.regions,
        )
        self._given: dict[str, DataFrame | Masters | PartitionPlan] = {}

    @classmethod
    def of_all_months(cls, inputs: Inputs, run: Run, scheme: Scheme) -> Calculation:
        """Create a calculation covering every month that has assignments."""
        return cls(
            inputs, run, scheme, months=collect_distinct_months(inputs["assignments"])
        )

    def given(self, **steps: DataFrame | Masters | PartitionPlan) -> Calculation:
        """Return a copy with the given steps overridden and downstream steps built on them."""
        unknown_steps = [name for name in steps if not hasattr(Calculation, name)]
        if unknown_steps:
            raise ValueError(f"unknown steps: {unknown_steps}")
        calculation = Calculation(
            self.inputs,
            self.run,
            self.scheme,
            months=self.scope.months,
            roles=self.scope.roles,
        )
        calculation._given = self._given | steps
        vars(calculation).update(calculation._given)
        return calculation

    def keep(self, *steps: str, under: str | None = None) -> Calculation:
        """Materialize the named steps concurrently and return a copy that reuses the results."""
        actions = [
            partial(materialize, getattr(self, step), under, COMPRESSION_CODEC)
            for step in steps
        ]
        materialized_dfs = run_concurrently(self.inputs.spark, *actions)
        return self.given(masters=self.masters, **dict(zip(steps, materialized_dfs)))

    def for_payouts(self) -> Calculation:
        """Return a copy with lookup tables materialized concurrently, so their sizes are known."""
        return self.keep("posts", "products", "targets")

    def for_ledgers(self, under: str | None = None) -> Calculation:
        """Return a calculation with the portfolio and credited facts materialized for reuse."""
        if {
            "portfolio",
            "spine",
            "customer_sales",
            "invoices",
            "balances",
        } <= self._given.keys():
            return self
        calculation = self.keep("portfolio", "products", "targets", under=under)
        if {AREA_MANAGER} < {*self.scope.roles} and "customer_sales" not in self._given:
            calculation = calculation.given(
                customer_sales=calculation._customer_sales(by_team=True)
            )
        calculation = calculation.keep(
            "spine", "customer_sales", "invoices", under=under
        )
        return calculation.given(balances=calculation.invoices)

    def narrowed(self, months: Iterable[Month], roles: Iterable[str]) -> Calculation:
        """Return a copy filtered to ``months`` and ``roles``, reusing materialized steps."""
        months = sorted(set(months))
        roles = sorted(set(roles))
        in_scope = F.expr(in_months(months)) & F.col("role").isin(roles)
        steps = {
            name: (
                step.filter(in_scope)
                if {*RUN_KEYS} <= {*getattr(step, "columns", ())}
                else step
            )
            for name, step in self._given.items()
        }
        calculation = Calculation(
            self.inputs, self.run, self.scheme, months=months, roles=roles
        )
        return calculation.given(**steps)

    def check_inputs(self, skip_tables: Collection[str] = ()) -> None:
        """Raise ``SchemaError`` if a table the run reads doesn't match its declared schema."""
        is_current = self.run.position == CURRENT
        tables = (
            *(
                ("customers", "products")
                if is_current
                else ("customer_history", "product_history")
            ),
            *(
                "monthly_sales",
                "receivables",
                "assignments",
                "targets",
                "depots",
                "item_groups",
            ),
        )
        self.inputs.check(*(name for name in tables if name not in skip_tables))

    # Territory assignments and crediting

    @cached_property
    def masters(self) -> Masters:
        return get_masters_at_position(self.inputs, self.run.position)

    @cached_property
    def assignments(self) -> DataFrame:
        return territories.filter_division_assignments(
            self.inputs["assignments"], self.scope, self.scheme
        )

    @cached_property
    def hierarchy(self) -> DataFrame:
        return territories.build_area_hierarchy(self.assignments)

    @cached_property
    def listed_customers(self) -> DataFrame:
        """The ``customers`` before snapshot rows are exploded into one row per month served."""
        if "customers" in self._given:
            return self.customers
        entity_customers = self.masters.customers.filter(
            f"entity = '{self.run.entity}'"
        )
        return filter_creditable_customers(entity_customers, self.scope.regions)

    @cached_property
    def customers(self) -> DataFrame:
        return explode_served_months(self.listed_customers)

    @cached_property
    def region_names(self) -> DataFrame:
        entity_depots = self.masters.depots.filter(f"entity = '{self.run.entity}'")
        return region_names(entity_depots, self.scope.regions, self.scheme)

    @cached_property
    def role_assignments(self) -> DataFrame:
        return territories.role_assignments(self.assignments, self.scope.roles)

    @cached_property
    def posts(self) -> DataFrame:
        """The posts being paid, with assignments deduplicated and counted in ``copies``."""
        return self.posts_of(deduplicate_with_counts(self.role_assignments))

    def posts_of(self, assignments: DataFrame) -> DataFrame:
        return territories.posts(assignments, self.hierarchy, self.region_names)

    @cached_property
    def accounts(self) -> DataFrame:
        """The accounts facts are credited to: the portfolio, without computing its empty areas."""
        if "portfolio" in self._given:
            return self.portfolio
        return territories.folded_accounts(self.posts, self.listed_customers)

    @cached_property
    def portfolio(self) -> DataFrame:
        return territories.portfolio(self.accounts, self.posts, self.customers)

    @cached_property
    def spine(self) -> DataFrame:
        if "portfolio" in self._given:
            return self.portfolio.select(territories.SPINE_COLUMNS).distinct()
        return territories.build_employee_spine(self.posts, self.customers)

    @cached_property
    def _account_tasks(self) -> int:
        if "portfolio" in self._given:
            return estimate_num_partitions(self.portfolio)
        num_months = 1 if "month" in self.customers.columns else len(self.scope.months)
        return estimate_num_partitions(
            self.customers, num_months * len(self.scope.roles)
        )

    def _crediting_load(self, facts: DataFrame) -> PartitionPlan:
        """Plan partitions so each task fits its facts, once per role, and its customer accounts."""
        plan = plan_partitions(facts, "customer_key", len(self.scope.roles))
        return plan._replace(tasks=max(plan.tasks, self._account_tasks))

    # Sales against targets

    @cached_property
    def products(self) -> DataFrame:
        return self.masters.products

    @cached_property
    def targets(self) -> DataFrame:
        return targets.aggregate_run_targets(
            self.inputs["targets"], self.scope, self.scheme
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self.inputs["monthly_sales"].filter(in_months(self.scope.months))

    @cached_property
    def sales_load(self) -> PartitionPlan:
        return self._crediting_load(self.sales)

    @cached_property
    def sales_by_pack(self) -> DataFrame:
        return sales.sales_by_pack(self.sales, self.products, self.sales_load)

    @cached_property
    def credited_sales(self) -> DataFrame:
        return sales.credited_sales(self.sales_by_pack, self.accounts)

    @cached_property
    def holder_load(self) -> PartitionPlan:
        """The partition count and hot keys for repartitioning credited sales by ``employee_id``."""
        num_partitions = self.sales_load.tasks
        return PartitionPlan(
            num_partitions,
            self._large_holders(num_partitions) if num_partitions > 1 else (),
        )

    @cached_property
    def customer_sales(self) -> DataFrame:
        return self._customer_sales(by_team=False)

    def _customer_sales(self, by_team: bool) -> DataFrame:
        plan = self.holder_load
        return sales.customer_sales(self.credited_sales, plan.tasks, plan.busy, by_team)

    def _large_holders(self, num_partitions: int) -> list[str]:
        if "portfolio" in self._given:
            return find_hot_keys(drawn(self.portfolio), "employee_id", num_partitions)
        join_keys = get_master_join_keys(self.customers, "area", "region")
        assigned_customers = drawn(self.customers).join(
            self.role_assignments.distinct().hint("merge"), join_keys
        )
        return find_hot_keys(assigned_customers, "employee_id", num_partitions)

    @cached_property
    def blockers(self) -> DataFrame:
        return sales.find_pack_factor_blockers(
            self.sales, self.products, self.customers, self.role_assignments
        )

    @cached_property
    def group_commission(self) -> DataFrame:
        attainment = commissions.compute_group_attainment(
            self.spine, self.products, self.customer_sales, self.targets
        )
        return commissions.group_commission(attainment, self.scheme)

    @cached_property
    def total_commission(self) -> DataFrame:
        attainment = commissions.compute_total_attainment(
            self.spine, self.customer_sales, self.targets
        )
        return commissions.total_commission(attainment, self.scheme)

    @cached_property
    def outlet_tariffs(self) -> DataFrame:
        band_counts = outlets.count_active_outlets_by_band(
            self.customer_sales, self.scheme
        )
        return outlets.outlet_tariffs(band_counts, self.scheme)

    @cached_property
    def outlet_bonus(self) -> DataFrame:
        return outlets.outlet_bonus(self.outlet_tariffs, self.scheme)

    @cached_property
    def new_outlet_bonus(self) -> DataFrame:
        band_counts = outlets.count_new_outlets_by_band(
            self.customer_sales, self.scheme
        )
        return outlets.new_outlet_bonus(band_counts, self.scheme)

    # Collections

    @cached_property
    def all_cutoffs(self) -> DataFrame:
        """The receivables at every cutoff date in the selected months."""
        return receivables.filter_receivables_by_months(
            self.inputs["receivables"], self.scope.months
        )

    @cached_property
    def receivables(self) -> DataFrame:
        """The receivables at each month's last cutoff."""
        return receivables.filter_to_last_cutoff(self.all_cutoffs)

    @cached_property
    def invoices(self) -> DataFrame:
        num_partitions = estimate_num_partitions(
            self.receivables, len(self.scope.roles)
        )
        return receivables.aggregate_invoice_receivables(
            self.receivables, self.accounts, self.scheme, num_partitions
        )

    @cached_property
    def balances(self) -> DataFrame:
        """The same due and paid amounts as ``invoices``, aggregated to a coarser grain."""
        return self._balances_of(self.receivables)

    @cached_property
    def collections(self) -> DataFrame:
        """The collection ratios and multipliers used for payouts."""
        return self._collections_of(self.balances)

    @cached_property
    def collection_history(self) -> DataFrame:
        """Ratios and multipliers at every cutoff; ``is_final`` flags those used for payouts."""
        balances = self._balances_of(self.all_cutoffs)
        return receivables.with_final_cutoff_flag(
            self._collections_of(balances), self.all_cutoffs
        )

    def _balances_of(self, df: DataFrame) -> DataFrame:
        return receivables.compute_credited_balances(
            df, self.accounts, self._crediting_load(df)
        )

    def _collections_of(self, balances: DataFrame) -> DataFrame:
        ratios = receivables.collection_ratio(balances)
        return receivables.with_collection_multiplier(ratios, self.scheme)

    # Payouts

    @cached_property
    def scorecards(self) -> DataFrame:
        return payout.scorecards(
            self.spine, self.customer_sales, self.collections, self.scheme
        )

    @cached_property
    def payouts(self) -> DataFrame:
        target_sheets = targets.build_target_sheets(self.targets)
        return payout.final_payout(
            payout.compute_component_totals(self.scorecards, target_sheets, self.scheme)
        )

    # Ledger rows

    @cached_property
    def detail(self) -> DataFrame:
        """The detail ledger. Access it via ``for_ledgers`` to avoid recomputing shared steps."""
        detail_dfs = [
            ledgers.build_sales_details(sales.select_outlet_sales(self.customer_sales)),
            ledgers.build_commission_details(
                self.group_commission, self.total_commission, self.spine
            ),
            ledgers.build_invoice_details(self.invoices),
        ]
        return ledgers.build_detail_ledger(detail_dfs, self.run, self.scheme)

    @cached_property
    def recap(self) -> DataFrame:
        return ledgers.build_recap_ledger(
            self.spine, self.payouts, self.run, self.scheme
        )

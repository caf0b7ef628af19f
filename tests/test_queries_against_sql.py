"""Test that queries with a SQL equivalent exactly match DuckDB on tables with dirty data."""

import pytest

from tests.compare import assert_matches_sql, connect_duckdb
from tierpay.operators.payout import GROSS_COLUMNS
from tierpay.plans import sql as plans
from tierpay.plans.calculation import Calculation
from tierpay.plans.payouts import PAY_SLIP_COLUMNS
from tierpay.run import ROLES, Run
from tierpay.sources.inputs import Inputs


@pytest.mark.parametrize("entity", ["main", "alternate"])
@pytest.mark.parametrize(("position", "masters"), [(1, "current"), (0, "history")])
def test_regional_payouts_match_sql_for_all_roles_and_master_tables(
    spark, sample_dir, position, masters, entity
):
    run = Run(2025, 5, regions="1-2-5", position=position, entity=entity)
    payouts_df = Calculation(Inputs(spark, sample_dir), run, roles=ROLES).payouts
    reference_sql = plans.pay_slips_sql(
        months="year = 2025 AND month = 5",
        regions="IN (1, 2, 5)",
        roles=plans.ALL_ROLES,
        masters=masters,
        entity=entity,
    )
    assert_matches_sql(payouts_df.select(PAY_SLIP_COLUMNS), reference_sql, sample_dir)


def test_reference_payouts_cover_every_component_and_multiplier(dirty_dir):
    payouts_pdf = connect_duckdb(dirty_dir).sql(plans.FINAL_PAYOUT_SQL).df()
    assert (payouts_pdf[GROSS_COLUMNS] > 0).any().all()
    assert payouts_pdf.multiplier.nunique() == 4

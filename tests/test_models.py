"""Test that the models outperform naive baselines on a held-out month without data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.compare import assert_matches_sql, to_multiset, connect_duckdb, index_by_key
from tests.data import (
    make_receivable,
    customer,
    make_assignment,
    product,
    read_table,
    make_sale,
    write_tables,
)
from tierpay import Inputs
from tierpay.audits.gaming import incentive_gaming_scores
from tierpay.models import sql
from tierpay.models.accrual import estimate_accruals, mid_month_accrual
from tierpay.models.forecast import quantity_forecast
from tierpay.models.rebalance import territory_rebalance
from tierpay.models.recommendations import product_recommendations
from tierpay.models.risk import (
    build_lapse_features,
    late_payment_risk,
    outlet_lapse_risk,
)
from tierpay.models.segments import outlet_segments
from tierpay.run import DEFAULT_RUN
from tierpay.sources.schemas import TABLE_SCHEMAS

MID_JULY = date(2025, 7, 15)


@pytest.fixture(scope="module")
def blind_dir(dirty_dir, tmp_path_factory) -> str:
    """Write a copy of the dirty tables without the held-out outcomes and return its path."""
    tables = {name: read_table(dirty_dir, name) for name in TABLE_SCHEMAS}
    tables["monthly_sales"] = [
        row
        for row in tables["monthly_sales"]
        if (row["year"], row["month"]) != (2025, 7)
    ]
    tables["receivables"] = [
        row
        for row in tables["receivables"]
        if (row["cutoff_date"] or date.min) <= MID_JULY
    ]
    return write_tables(tmp_path_factory.mktemp("blind"), tables)


def roc_auc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize(
    ("query", "stated", "outcome", "least_area"),
    [
        (late_payment_risk, sql.OPEN_INVOICES_SQL, "unpaid", 0.68),
        (outlet_lapse_risk, sql.JUNE_BUYERS_SQL, "lapsed", 0.60),
    ],
    ids=["late payment", "outlet lapse"],
)
def test_risk_models_meet_auc_and_calibration_thresholds_without_leakage(
    spark, dirty_dir, blind_dir, query, stated, outcome, least_area
):
    result_df = query(spark, dirty_dir)
    assert_matches_sql(result_df.drop("risk"), stated, dirty_dir)
    scored_pdf = result_df.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    assert roc_auc(scored_pdf[outcome], scored_pdf.risk) >= least_area
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf[outcome].mean(), abs=0.1)
    assert to_multiset(query(spark, blind_dir).drop(outcome)) == to_multiset(
        result_df.drop(outcome)
    )


def test_risk_defaults_to_one_half_without_history(spark, stored):
    data_dir = stored(
        monthly_sales=[make_sale(1)],
        receivables=[make_receivable(1, "A", 5, 0, MID_JULY)],
    )
    assert outlet_lapse_risk(spark, data_dir).collect() == [(1, 1_000_000, True, 0.5)]
    assert late_payment_risk(spark, data_dir).collect() == [(1, "A", 5, True, 0.5)]


def test_forecast_beats_naive_baseline_without_leakage(spark, dirty_dir, blind_dir):
    result_df = quantity_forecast(spark, dirty_dir)
    assert_matches_sql(
        result_df.drop("forecast_qty"), sql.FORECAST_SERIES_SQL, dirty_dir
    )
    min_forecast, model_error, baseline_error = result_df.selectExpr(
        "min(forecast_qty)",
        "sum(abs(forecast_qty - actual_qty))",
        "sum(abs(june_qty - actual_qty))",
    ).first()
    assert min_forecast >= 0 and model_error < baseline_error
    no_holdout_df = quantity_forecast(spark, blind_dir)
    assert to_multiset(no_holdout_df.drop("actual_qty")) == to_multiset(
        result_df.drop("actual_qty")
    )


def test_two_year_old_sale_affects_forecast_and_lapse_features(spark, stored, example):
    example.repeat_in(7)
    recent_dir = stored(**vars(example))
    example.monthly_sales.append(make_sale(1, 2, qty=10**9, year=2023))
    extended_dir = stored(**vars(example))
    forecasts = [
        index_by_key(quantity_forecast(spark, path), "product_group")
        for path in (recent_dir, extended_dir)
    ]
    assert forecasts[1]["G2"].forecast_qty > forecasts[0]["G2"].forecast_qty + 1
    features_df = build_lapse_features(Inputs(spark, extended_dir)["monthly_sales"])
    june_rows = index_by_key(
        features_df.where("year = 2025 AND month = 6"), "customer_key"
    )
    assert (
        june_rows[1].months_bought,
        june_rows[1].months_known,
        june_rows[1].pause,
    ) == (2, 25, 23)
    assert (
        june_rows[2].months_bought,
        june_rows[2].months_known,
        june_rows[2].pause,
    ) == (1, 1, 0)


def test_accruals_beat_previous_payout_baseline_and_approximate_total_payout(
    spark, sample_root
):
    accruals_df = mid_month_accrual(spark, str(sample_root / "sf0.1"))
    model_error, baseline_error, accrual_ratio = accruals_df.selectExpr(
        "sum(abs(accrual - actual_payout))",
        "double(sum(abs(previous_payout - actual_payout)))",
        "sum(accrual) / sum(actual_payout)",
    ).first()
    assert model_error < 0.8 * baseline_error and accrual_ratio == pytest.approx(
        1, abs=0.15
    )


def test_accruals_are_point_in_time_correct(spark, dirty_dir):
    result_df = mid_month_accrual(spark, dirty_dir)
    assert_matches_sql(result_df.drop("accrual"), sql.ACCRUAL_BASELINES_SQL, dirty_dir)
    inputs = Inputs(spark, dirty_dir)
    as_of_inputs = inputs.replacing(
        monthly_sales=inputs["monthly_sales"].where("loaded_at < '2025-06-16'"),
        receivables=inputs["receivables"].where("cutoff_date < '2025-06-16'"),
    )
    assert to_multiset(
        estimate_accruals(as_of_inputs, DEFAULT_RUN, date(2025, 6, 16))
    ) == to_multiset(result_df.drop("actual_payout"))
    assert result_df.where("accrual IS NULL OR isnan(accrual)").isEmpty()


def test_accrual_matches_previous_payout_when_months_are_identical(
    spark, stored, example
):
    example.repeat_in(4)
    example.repeat_in(5)
    example.customers = [customer(key) for key in range(1, 101)]
    example.monthly_sales = [
        row
        | {name: row[name] // 2 for name in ("net_qty", "net_amount")}
        | {"loaded_at": datetime(2025, row["month"], day)}
        for row in example.monthly_sales
        for day in (10, 20)
    ]
    example.receivables += [
        make_receivable(1, "A", 10**7, 0, date(2025, month, 15)) for month in (4, 5)
    ]
    accruals = index_by_key(
        mid_month_accrual(spark, stored(**vars(example))), "employee_id"
    )
    assert accruals["E1"][2:] == (941_400, 941_400, pytest.approx(941_400, rel=1e-5))
    assert accruals["E2"][2:] == (0, 0, 0)


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, dirty_dir):
    result_df = outlet_segments(spark, dirty_dir)
    assert_matches_sql(result_df.drop("segment"), sql.OUTLET_MEASURES_SQL, dirty_dir)
    features_pdf = result_df.selectExpr(
        "segment", "months", "log1p(products)", "log1p(amount)"
    ).toPandas()
    labels = features_pdf.pop("segment").to_numpy()
    points = (
        (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    ).to_numpy()
    centroids = np.array([points[labels == label].mean(0) for label in range(6)])
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.25 * (points**2).sum()


def test_outlets_with_identical_purchases_share_a_segment(spark, stored):
    sales = [
        make_sale(1),
        make_sale(2),
        make_sale(3, None),
        make_sale(4, amount=-1),
        make_sale(None),
    ]
    outlets = index_by_key(
        outlet_segments(spark, stored(monthly_sales=sales)), "customer_key"
    )
    assert outlets.keys() == {1, 2, 3}
    assert outlets[1].segment == outlets[2].segment != outlets[3].segment


def test_recommendations_are_unpurchased_ranked_and_beat_popularity_baseline(
    spark, dirty_dir, blind_dir
):
    history, holdout = defaultdict(set), set()
    for customer_key, item, is_past in (
        connect_duckdb(dirty_dir).sql(sql.PURCHASES_SQL).fetchall()
    ):
        if is_past:
            history[customer_key].add(item)
        else:
            holdout.add((customer_key, item))
    buyer_counts = Counter(item for items in history.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    rows = sorted(product_recommendations(spark, dirty_dir).collect())
    recommendations = defaultdict(list)
    for row in rows:
        recommendations[row.customer_key].append(row)
    assert recommendations.keys() <= history.keys()
    baseline_hits = 0
    for customer_key, purchased in history.items():
        baseline = [item for item in best_sellers if item not in purchased][:10]
        baseline_hits += sum((customer_key, item) in holdout for item in baseline)
        assert [row.rank for row in recommendations[customer_key]] == list(
            range(1, len(baseline) + 1)
        )
        recommended_keys = {row.product_key for row in recommendations[customer_key]}
        assert (
            len(recommended_keys) == len(baseline)
            and recommended_keys <= buyer_counts.keys() - purchased
        )
        assert recommendations[customer_key] == sorted(
            recommendations[customer_key], key=lambda row: -row.score
        )
    assert (
        sum((row.customer_key, row.product_key) in holdout for row in rows)
        >= 1.2 * baseline_hits
    )
    assert to_multiset(product_recommendations(spark, blind_dir)) == to_multiset(rows)


def test_recommendations_are_limited_to_available_candidates(spark, stored):
    sales = [make_sale(1, 1), make_sale(2, 1), make_sale(2, 2), make_sale(2, 99)]
    sales += [make_sale(3, 3, month=7), make_sale(4, 3, qty=-1)]
    data_dir = stored(
        monthly_sales=sales, products=[product(key, 1) for key in (1, 2, 2, 3)]
    )
    assert product_recommendations(spark, data_dir).drop("score").collect() == [
        (1, 1, 2)
    ]


def test_rebalance_keeps_reps_at_or_above_outlet_gate_when_protected(
    spark, stored, example
):
    example.assignments += [
        make_assignment("A3", "AE", "E1"),
        make_assignment("A4", "AE", "E1"),
        make_assignment("A4", "AE", None),
    ]
    example.assignments += [
        make_assignment("A3", "AAM", "M1"),
        make_assignment("A4", "AAM", "M1"),
    ]
    for row in example.customers[45:]:
        row["area"] = "A3" if row["customer_key"] <= 97 else "A4"
    data_dir = stored(**vars(example))
    (move,) = territory_rebalance(spark, data_dir).collect()
    assert (move.area, move.from_outlets_before, move.from_outlets_after) == (
        "A4",
        101,
        98,
    )
    (move,) = territory_rebalance(spark, data_dir, protect=False).collect()
    assert move[:7] == (1, "A3", "E1", "E2", "M1", 520, 52)
    assert (move.from_qty_before, move.from_qty_after) == (1085, 565)
    assert (move.to_outlets_before, move.to_outlets_after) == (0, 52)


def test_rebalance_iterates_while_more_reps_can_reach_outlet_gate(
    spark, stored, example
):
    # One rep has 96 outlets plus five small surplus areas; each iteration reassigns one area.
    surplus_areas = {f"SPARE{size}": ("RICH", size) for size in (2, 4, 6, 8, 10)}
    deficit_areas = {
        f"HOME{deficit}": (f"SHORT{deficit}", 96 - deficit)
        for deficit in (1, 4, 5, 8, 9)
    }
    areas = {"HOME": ("RICH", 96), **surplus_areas, **deficit_areas}
    example.assignments = [
        make_assignment(area, "AE", rep) for area, (rep, _) in areas.items()
    ]
    outlet_areas = [area for area, (_, size) in areas.items() for _ in range(size)]
    example.customers = [
        customer(key, area=area) for key, area in enumerate(outlet_areas)
    ]
    example.monthly_sales = [make_sale(key) for key in range(len(outlet_areas))]
    example.targets = []
    moves_df = territory_rebalance(spark, stored(**vars(example)))
    assert to_multiset(
        moves_df.select("area", "to_id", "to_outlets_after", "from_outlets_after")
    ) == to_multiset(
        (f"SPARE{size}", f"SHORT{deficit}", 96 - deficit + size, 96)
        for size, deficit in ((2, 1), (4, 4), (6, 5), (8, 8), (10, 9))
    )


def test_applying_moves_reduces_load_variance_and_preserves_gate_eligibility(
    spark, sample_dir
):
    moves_pdf = territory_rebalance(spark, sample_dir).toPandas()
    assert not moves_pdf.duplicated(["region", "area"]).any()
    conn = connect_duckdb(sample_dir)
    before_pdf = conn.sql(sql.REP_LOADS_SQL).df()
    assignments_pdf = (
        conn.sql("FROM assignments").df().merge(moves_pdf, "left", ["region", "area"])
    )
    is_source_rep = (assignments_pdf.role == "AE") & (
        assignments_pdf.employee_id == assignments_pdf.from_id
    )
    assignments_pdf.loc[is_source_rep, "employee_id"] = assignments_pdf.to_id
    assignments_pdf.loc[
        (assignments_pdf.role == "AAM") & assignments_pdf.to_id.notna(), "employee_id"
    ] = assignments_pdf.to_aam_id
    conn.from_df(assignments_pdf).create_view("assignments")
    after_pdf = conn.sql(sql.REP_LOADS_SQL).df()
    assert after_pdf.employee_id.equals(before_pdf.employee_id)
    assert after_pdf.qty.sum() == pytest.approx(before_pdf.qty.sum())
    assert (
        after_pdf.qty.std() < before_pdf.qty.std()
        and after_pdf.outlets.std() < before_pdf.outlets.std()
    )
    assert (after_pdf.outlets[before_pdf.outlets >= 96] >= 96).all()
    joined_pdf = moves_pdf.merge(
        after_pdf.rename(columns={"employee_id": "to_id"}), on=["region", "to_id"]
    )
    assert joined_pdf.to_qty_after.astype(float).tolist() == pytest.approx(
        joined_pdf.qty_y.tolist()
    )


def test_reps_with_each_gaming_signal_rank_above_normal_reps(spark, stored, example):
    example.assignments = [
        make_assignment(f"A{rep}", "AE", f"E{rep}") for rep in range(12)
    ]
    example.assignments.append(make_assignment("A0", "AE", None))
    example.customers = [
        customer(key, area=f"A{key // 20}", first_txn_date=date(2025, 6 - key % 2, 1))
        for key in range(240)
    ]
    example.monthly_sales = [
        *(
            make_sale(key, amount=Decimal(501_000 if key < 20 else 3_000_000))
            for key in range(240)
        ),
        *(make_sale(key, qty=-1, amount=-2_000_000, month=7) for key in range(20, 40)),
        *(make_sale(key, month=2) for key in range(40, 60)),
    ]
    ranked = sorted(incentive_gaming_scores(spark, stored(**vars(example))).collect())
    assert [row.rank for row in ranked] == list(range(1, 13))
    assert {row.employee_id: row.main_signal for row in ranked[:3]} == {
        "E0": "band_edges",
        "E1": "returns",
        "E2": "new_outlets",
    }
    assert {(row.score, row.main_signal) for row in ranked[3:]} == {(0, None)}

"""Propose area reassignments that balance earning potential across the reps in a region.

All reps have the same target and outlet gate, so earning potential depends on their assigned
areas. A rep's *load* has two components: packs as a fraction of the target, and active outlets as
a fraction of the gate. Pay is tiered, so the most valuable moves take an area from a rep who meets
a threshold without it and assign it to one who needs it to qualify. Further moves balance the
loads: the regional total is constant, so reducing the sum of squared loads reduces their variance.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierpay.functions.decimals import total, totals
from tierpay.operators import tallies
from tierpay.operators.joins import (
    broadcast_if_small,
    join_summary,
    join_null_safe,
    union_by_name,
)
from tierpay.operators.ordering import with_running_sums
from tierpay.operators.outlets import BAND_COUNT_COLUMNS
from tierpay.operators.targets import total_targets
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize

_AREA_KEYS = ["region", "area"]
_REP_KEYS = ["region", "employee_id"]

# Decimal loads keep the sums, and therefore the proposed moves, independent of row order.
_LOAD_TYPE = "decimal(28,10)"


def territory_rebalance(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
    least_gain: float = 0.01,
    protect: bool = True,
) -> DataFrame:
    """Return one row per move, with both reps' packs and outlets before and after all moves.

    Three strategies run in rotation until none proposes a move. The first brings a rep up to the
    outlet gate, and the second to the lowest tier of the total target. The third pairs a region's
    most loaded rep with its least loaded, the second most with the second least, and so on. For
    each pair it moves the area that most reduces their sum of squared loads, provided the
    reduction exceeds ``least_gain``.

    Shared or duplicated areas are never moved, no area moves twice, and every rep keeps at least
    one. For its outlets to count towards the gate, an area must also be reassigned to
    ``to_aam_id``, the manager under whom its new rep has the most outlets.

    With ``protect``, no rep who meets the gate, the lowest tier or the target drops below it.
    Without it, loads are more even, but fewer reps pass the gate where the average is below it.
    """
    holdings = materialize(
        _compute_area_loads(Calculation(Inputs(spark, data_dir), run, scheme))
    )
    lowest_tier = scheme.total_rates[run.role][0].start
    strategies = [
        partial(
            _find_threshold_moves, load="outlet_load", counted="team_load", threshold=1
        ),
        partial(
            _find_threshold_moves,
            load="qty_load",
            counted="carried.qty",
            threshold=lowest_tier,
        ),
        partial(_find_balancing_moves, least_gain=least_gain),
    ]
    add_load_metrics = partial(
        _with_rep_load_metrics, protected_tiers=(lowest_tier, 1) if protect else None
    )
    move_updates = {
        "employee_id": F.coalesce("receiver", "employee_id"),
        "aam_id": F.expr("if(receiver IS NULL, aam_id, new_manager)"),
        "movable": F.expr("movable AND receiver IS NULL"),
    }
    columns = holdings.columns
    holdings = materialize(add_load_metrics(holdings))
    num_exhausted = 0
    for find_moves in cycle(strategies):
        while not (moves := materialize(find_moves(holdings))).isEmpty():
            updated = (
                holdings.join(moves, _AREA_KEYS, "left")
                .withColumns(move_updates)
                .select(columns)
            )
            holdings = materialize(add_load_metrics(updated))
            num_exhausted = 0
        if (num_exhausted := num_exhausted + 1) == len(strategies):
            break
    moves = holdings.filter("employee_id <> first_holder").selectExpr(
        *(
            *_AREA_KEYS,
            "first_holder AS from_id",
            "employee_id AS to_id",
            "aam_id AS to_aam_id",
        ),
        *("qty", "outlets"),
    )
    columns = moves.columns
    rep_loads = _summarise_rep_loads(holdings)
    for side in ("from", "to"):
        metric_aliases = {
            name: f"{side}_{name}"
            for name in rep_loads.columns
            if name not in _REP_KEYS
        }
        renamed = rep_loads.withColumnsRenamed(
            {"employee_id": f"{side}_id", **metric_aliases}
        )
        moves = moves.join(renamed, [f"{side}_id", "region"])
        columns += metric_aliases.values()
    return moves.select(columns)


def _compute_area_loads(calculation: Calculation) -> DataFrame:
    """Return each rep's areas with the packs and outlets that each area contributes.

    A rep's outlet count can differ from the sum over their areas, because an outlet may belong to
    two areas or an area may be duplicated. An adjustment row with a null area holds the difference.
    """
    calculation = calculation.keep("sales_by_pack")
    assignments = calculation.role_assignments.dropna(subset=["area", "employee_id"])
    # Treat each area as an employee so that its metrics follow the scheme's own crediting rules.
    area_as_employee = dict.fromkeys(["employee_id", "employee_name"], F.col("area"))
    area_calculation = calculation.given(
        role_assignments=assignments.withColumns(area_as_employee).distinct()
    )
    entries = tallies.build_group_entry(), tallies.build_active_outlet_entry(
        calculation.scheme
    )
    area_totals = (
        tallies.tally(area_calculation.customer_sales, *entries)
        .groupBy("region", F.col("employee_id").alias("area"))
        .agg(
            *totals("qty"), F.expr(f"sum({' + '.join(BAND_COUNT_COLUMNS)}) AS outlets")
        )
    )
    movable_flags = assignments.groupBy(_AREA_KEYS).agg(
        (F.count("*") == 1).alias("movable")
    )
    outlet_threshold = calculation.scheme.active_outlets.gate
    target = (
        total_targets(calculation.targets)
        .filter("target > 0")
        .agg(F.min("target"))
        .scalar()
    )
    areas = (
        assignments.select(*_AREA_KEYS, "employee_id")
        .distinct()
        .join(movable_flags, _AREA_KEYS)
        .join(calculation.hierarchy.select(*_AREA_KEYS, "aam_id"), _AREA_KEYS)
        .join(area_totals, _AREA_KEYS, "left")
        .transform(materialize)
    )
    adjustments = (
        union_by_name(
            [calculation.outlet_tariffs, areas.withColumn("outlets", -F.col("outlets"))]
        )
        .groupBy(*_REP_KEYS, "aam_id")
        .agg(F.sum("outlets").alias("outlets"))
        .filter("employee_id IS NOT NULL AND outlets <> 0")
    )
    return (
        union_by_name([areas, adjustments])
        .fillna({"qty": 0, "outlets": 0, "movable": False})
        .withColumns(
            {
                "first_holder": F.col("employee_id"),
                "qty_load": F.greatest(F.col("qty") / target, F.lit(0)).cast(
                    _LOAD_TYPE
                ),
                "outlet_load": (F.col("outlets") / max(outlet_threshold, 1)).cast(
                    _LOAD_TYPE
                ),
            }
        )
    )


def _with_rep_load_metrics(
    holdings: DataFrame, protected_tiers: Sequence[Decimal] | None
) -> DataFrame:
    """Add the rep's total loads (``carried``) and whether each area can be reassigned (``spare``).

    ``team_load`` is the rep's outlet load under the area's manager. ``best`` holds the rep's
    highest ``team_load`` and the corresponding manager.
    """
    team_keys = [*_REP_KEYS, "aam_id"]
    team_loads = holdings.groupBy(team_keys).agg(
        F.sum("outlet_load").alias("team_load"), F.sum("qty_load").alias("team_qty")
    )
    rep_loads = team_loads.groupBy(_REP_KEYS).agg(
        F.expr("struct(sum(team_qty) AS qty, sum(team_load) AS outlets) AS carried"),
        F.expr("max(struct(team_load, aam_id)) AS best"),
    )
    conditions = ["movable", "qty_load + outlet_load > 0"]
    if protected_tiers is not None:
        conditions.append(_preserves_threshold_expr("team_load", "outlet_load", 1))
        conditions += [
            _preserves_threshold_expr("carried.qty", "qty_load", tier)
            for tier in protected_tiers
        ]
    return (
        join_null_safe(
            holdings, join_summary(team_loads, rep_loads, _REP_KEYS), team_keys
        )
        .withColumn("load", F.expr("carried.qty + carried.outlets"))
        .withColumn("spare", F.expr(" AND ".join(conditions)))
    )


def _find_threshold_moves(
    areas: DataFrame, load: str, counted: str, threshold: Decimal
) -> DataFrame:
    """Match reps below a threshold with surplus areas from reps above it.

    Shortfalls and surplus areas are sorted by size and paired by parenthesis matching: each area
    goes to the nearest preceding unmatched shortfall. This maximises the number of reps who reach
    the threshold, given at most one area per donor.
    """
    surplus_areas = (
        areas.filter(
            f"spare AND {load} > 0 AND round({counted} - {load}, 6) >= {threshold}"
        )
        .groupBy(_REP_KEYS)
        .agg(F.expr(f"max(struct(round({load}, 6) AS size, area)) AS offer"))
        .selectExpr(*_REP_KEYS, "offer.*", "-1 AS opens")
    )
    shortfalls = (
        areas.groupBy(*_REP_KEYS, "best")
        .agg(
            F.expr(f"round({threshold} - max({counted}), 6) AS size"),
            F.lit(1).alias("opens"),
        )
        .filter("size > 0")
    )
    sort_keys = ["size", F.desc("opens"), "employee_id"]
    candidates = with_running_sums(
        union_by_name([surplus_areas, shortfalls]), ["region"], sort_keys, depth="opens"
    )
    depth_window = Window.partitionBy(
        "region", F.expr("depth - least(opens, 0)")
    ).orderBy(*sort_keys)
    return (
        candidates.withColumn(
            "taker", F.lag(F.struct("employee_id", "best")).over(depth_window)
        )
        .filter("opens < 0 AND taker IS NOT NULL")
        .selectExpr(
            *_AREA_KEYS,
            "taker.employee_id AS receiver",
            "taker.best.aam_id AS new_manager",
        )
    )


def _find_balancing_moves(areas: DataFrame, least_gain: float) -> DataFrame:
    """Return at most one area and its ``receiver`` for each disjoint pair of reps."""
    reps = areas.selectExpr(
        *_REP_KEYS, "carried", "load", "best.aam_id AS manager"
    ).distinct()
    region_stats = reps.groupBy("region").agg(
        F.avg("load").alias("mean"), F.min("load").alias("least")
    )
    region_stats = broadcast_if_small(region_stats)
    reps = reps.join(region_stats, "region").withColumn("gives", F.expr("load > mean"))
    surplus_areas = areas.join(region_stats, "region").filter(
        "spare AND load > mean AND qty_load + outlet_load <= load - least"
    )
    # Exclude donors with no surplus area so that receivers aren't paired with them.
    eligible_reps = reps.filter("NOT gives").unionByName(
        reps.join(surplus_areas.select(_REP_KEYS), _REP_KEYS, "left_semi")
    )
    sort_keys = [F.expr("abs(load - mean)").desc(), "employee_id"]
    ranked = with_running_sums(
        eligible_reps, ["region", "gives"], sort_keys, pair=F.lit(1)
    )
    receivers = ranked.filter("NOT gives").selectExpr(
        "region",
        "pair",
        "employee_id AS receiver",
        "carried AS received",
        "manager AS new_manager",
    )
    gain_expr = """2 * qty_load * (carried.qty - received.qty - qty_load)
              + 2 * outlet_load * (carried.outlets - received.outlets - outlet_load)"""
    return (
        surplus_areas.join(ranked.select(*_REP_KEYS, "pair"), _REP_KEYS)
        .join(receivers, ["pair", "region"])
        .withColumn("gain", F.expr(gain_expr))
        .filter(F.col("gain") > max(least_gain, 0))
        .groupBy("region", "receiver", "new_manager")
        .agg(F.expr("max(struct(gain, area)).area AS area"))
    )


def _preserves_threshold_expr(
    current_load: str, moved_load: str, threshold: Decimal
) -> str:
    return f"(round({current_load}, 6) < {threshold} OR round({current_load} - {moved_load}, 6) >= {threshold})"


def _summarise_rep_loads(holdings: DataFrame) -> DataFrame:
    """Return each rep's total packs and outlets before and after rebalancing."""
    before, after = (
        holdings.groupBy("region", F.col(rep_column).alias("employee_id")).agg(
            total("qty").alias(f"qty_{suffix}"),
            F.sum("outlets").alias(f"outlets_{suffix}"),
        )
        for rep_column, suffix in (("first_holder", "before"), ("employee_id", "after"))
    )
    return before.join(after, _REP_KEYS)

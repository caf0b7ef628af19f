"""Incentive scheme configuration: the rates, bands and thresholds defined by a policy letter."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from decimal import Decimal
from typing import NamedTuple

from tierpay.run import AREA_MANAGER, REGIONAL_MANAGER, REP, ROLES


class Tier(NamedTuple):
    """A tier whose ``value`` applies to the whole amount once the ratio reaches ``start``."""

    start: Decimal
    value: Decimal


TierSchedule = tuple[Tier, ...]


def build_tier_schedule(tiers: Mapping[str, str | Decimal]) -> TierSchedule:
    """Build a sorted, validated tier schedule from a mapping of lower bounds to values."""
    schedule = sorted(
        Tier(Decimal(start), Decimal(value)) for start, value in tiers.items()
    )
    if not schedule or schedule[0].start <= 0:
        raise ValueError(
            "a ladder needs at least one tier, and each must start above 0"
        )
    if any(number != round(number, 6) for tier in schedule for number in tier):
        raise ValueError("tiers are kept to six decimals")
    return tuple(schedule)


@dataclass(frozen=True)
class OutletBonus:
    """A per-outlet bonus with three amount bands, paid once the outlet count reaches ``gate``.

    Both bounds of the middle band are inclusive; the high band starts above ``middle_to``.
    """

    low_from: Decimal | int
    middle_from: Decimal | int
    middle_to: Decimal | int
    tariffs: tuple[Decimal | int, ...]
    gate: int

    def __post_init__(self) -> None:
        if not 0 < self.low_from <= self.middle_from <= self.middle_to:
            raise ValueError("band edges must be positive and in rising order")
        if len(self.tariffs) != 3:
            raise ValueError(
                "an outlet bonus needs three tariffs: low, middle and high"
            )


# Current scheme terms: commission rates by quantity attainment, the pay multiplier by collection
# ratio, and the bands, tariffs and minimum outlet counts of the two outlet bonuses.
GROUP_RATES = {
    REP: build_tier_schedule({"0.80": "0.0015", "0.90": "0.0035", "1.00": "0.0060"}),
    AREA_MANAGER: build_tier_schedule(
        {"0.80": "0.0010", "0.90": "0.0020", "1.00": "0.0030"}
    ),
    REGIONAL_MANAGER: build_tier_schedule(
        {"0.80": "0.0004", "0.90": "0.0008", "1.00": "0.0012"}
    ),
}
TOTAL_RATES = {
    REP: build_tier_schedule({"0.80": "0.0007", "0.90": "0.0015", "1.00": "0.0030"}),
    AREA_MANAGER: build_tier_schedule(
        {"0.80": "0.0005", "0.90": "0.0010", "1.00": "0.0015"}
    ),
    REGIONAL_MANAGER: build_tier_schedule(
        {"0.80": "0.0002", "0.90": "0.0004", "1.00": "0.0006"}
    ),
}
MULTIPLIERS = build_tier_schedule({"0.80": "0.80", "0.90": "0.90", "0.95": "1.00"})
ACTIVE_OUTLET_BONUS = OutletBonus(
    500_000, 10_000_000, 50_000_000, (2_500, 10_000, 20_000), gate=96
)
NEW_OUTLET_BONUS = OutletBonus(
    1_000_000, 6_000_000, 10_000_000, (10_000, 20_000, 50_000), gate=10
)
PAY_PER_QUALIFYING_MANAGER = 250_000


@dataclass(frozen=True)
class Scheme:
    """The incentive terms defined by one policy letter.

    Attributes:
        letter_no: written to every ledger row. Its first three digits identify the scheme, and a
            run replaces the stored rows of every letter with the same prefix.
        division: the sales division used to filter assignments.
        depot_type: the depot type that supplies region names.
        invoice_length: length of the prefix that identifies an invoice; the rest is the instalment.
        placeholder_label: label of a zero total target added to every run, so that each employee
            has a total-sales ledger row even if no total target was set. ``None`` disables it.
    """

    letter_no: str = "001-DEMO"
    division: str = "B2B"
    depot_type: str = "DPO"
    invoice_length: int = 14
    placeholder_label: str | None = "0"
    group_rates: Mapping[str, TierSchedule] = field(default_factory=GROUP_RATES.copy)
    total_rates: Mapping[str, TierSchedule] = field(default_factory=TOTAL_RATES.copy)
    multipliers: TierSchedule = MULTIPLIERS
    active_outlets: OutletBonus = ACTIVE_OUTLET_BONUS
    new_outlets: OutletBonus = NEW_OUTLET_BONUS
    pay_per_qualifying_manager: Decimal | int = PAY_PER_QUALIFYING_MANAGER

    def __post_init__(self) -> None:
        if not re.match(r"[0-9]{3}", self.letter_no):
            raise ValueError(
                f"letter number {self.letter_no!r} must start with three digits"
            )
        if not set(self.group_rates) == set(self.total_rates) == set(ROLES):
            raise ValueError(
                f"commission rates are needed for exactly the roles {ROLES}"
            )

    @property
    def code(self) -> int:
        return int(self.letter_no[:3])

    @classmethod
    def from_json(cls, text: str) -> Scheme:
        """Build a scheme by applying the overrides in a JSON object to the defaults."""
        overrides = json.loads(text, parse_float=Decimal)
        for name, rates in (("group_rates", GROUP_RATES), ("total_rates", TOTAL_RATES)):
            rate_overrides = {
                role: build_tier_schedule(tiers)
                for role, tiers in overrides.get(name, {}).items()
            }
            overrides[name] = rates | rate_overrides
        for name, bonus in (
            ("active_outlets", ACTIVE_OUTLET_BONUS),
            ("new_outlets", NEW_OUTLET_BONUS),
        ):
            overrides[name] = _apply_overrides(bonus, overrides.get(name, {}))
        if "multipliers" in overrides:
            overrides["multipliers"] = build_tier_schedule(overrides["multipliers"])
        return _apply_overrides(cls(), overrides)


def _apply_overrides[Terms: (Scheme, OutletBonus)](
    terms: Terms, overrides: Mapping[str, object]
) -> Terms:
    unknown = overrides.keys() - {term.name for term in fields(terms)}
    if unknown:
        raise ValueError(f"unknown scheme terms: {sorted(unknown)}")
    return replace(terms, **overrides)


DEFAULT_SCHEME = Scheme()


def _retier_rates(
    rates: Mapping[str, TierSchedule], factor: str
) -> dict[str, TierSchedule]:
    scaled_rates = {
        role: [tier.value * Decimal(factor) for tier in rates[role]] for role in rates
    }
    return {
        role: build_tier_schedule(
            dict(zip(("0.70", "0.85", "1.05"), scaled_rates[role]))
        )
        for role in rates
    }


# A proposed scheme that starts paying at lower attainment and rewards early collection more.
PROPOSED_SCHEME = Scheme(
    letter_no="002-PROPOSED",
    group_rates=_retier_rates(GROUP_RATES, "1.2"),
    total_rates=_retier_rates(TOTAL_RATES, "0.8"),
    multipliers=build_tier_schedule({"0.70": "0.50", "0.88": "0.85", "0.97": "1.10"}),
    active_outlets=OutletBonus(
        400_000, 6_000_000, 40_000_000, (3_000, 9_000, 25_000), gate=80
    ),
    new_outlets=OutletBonus(
        500_000, 5_000_000, 12_000_000, (12_000, 25_000, 40_000), gate=6
    ),
    pay_per_qualifying_manager=300_000,
)

"""Pay run parameters and their validation."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime

from tierpay.functions.months import Month

REP = "AE"
AREA_MANAGER = "AAM"
REGIONAL_MANAGER = "RBM"
ROLE_CODES = {REP: 2, AREA_MANAGER: 3, REGIONAL_MANAGER: 4}
ROLES = tuple(ROLE_CODES)

HISTORY, CURRENT = 0, 1

MAIN, ALTERNATE = "main", "alternate"

_ROLE_BY_CODE = {str(code): role for role, code in ROLE_CODES.items()}
_ENTITY_BY_CODE = {"0": MAIN, "1": MAIN, "2": ALTERNATE}
_REGION_LIST_PATTERN = re.compile(r"0*[0-9]{1,9}(-0*[0-9]{1,9})*")


def parse_regions(regions: str | Iterable[int]) -> tuple[int, ...]:
    """Parse a region list such as ``'01-03'`` or ``[1, 3]`` into sorted, distinct codes."""
    text = (
        regions if isinstance(regions, str) else "-".join(str(code) for code in regions)
    )
    if not _REGION_LIST_PATTERN.fullmatch(text):
        raise ValueError(
            f"malformed region list {regions!r}; expected codes such as '01-03'"
        )
    return tuple(sorted({int(code) for code in text.split("-")}))


@dataclass(frozen=True)
class Run:
    """Parameters of an incentive run for one month and role. Invalid values raise ``ValueError``.

    Attributes:
        role: ``'AE'`` (field rep), ``'AAM'`` (area manager) or ``'RBM'`` (regional manager).
            The corresponding codes 2, 3 and 4 are also accepted.
        regions: the regions to pay, or ``None`` for all. Targets are pooled across these regions,
            so running two regions together gives different payouts than running each separately.
        position: 1 for the current master data, 0 for its latest history snapshot.
        entity: the legal entity whose customer and depot master data is used, ``'main'``
            (code 0 or 1) or ``'alternate'`` (code 2).
        user, created_at: audit values written to the ledger rows.
    """

    year: int
    month: int
    role: str = REP
    regions: str | Iterable[int] | None = None
    position: int = CURRENT
    entity: str = MAIN
    user: str = "payroll"
    created_at: datetime = field(default_factory=datetime.now)

    def __post_init__(self) -> None:
        self.period.checked()
        role = _ROLE_BY_CODE.get(str(self.role), self.role)
        entity = _ENTITY_BY_CODE.get(str(self.entity), self.entity)
        if role not in ROLES:
            raise ValueError(f"unknown role {self.role!r}; expected one of {ROLES}")
        if self.position not in (HISTORY, CURRENT):
            raise ValueError(f"unknown position {self.position!r}; expected 0 or 1")
        if entity not in (MAIN, ALTERNATE):
            raise ValueError(
                f"unknown entity {self.entity!r}; expected {MAIN!r} or {ALTERNATE!r}"
            )
        object.__setattr__(self, "role", role)
        object.__setattr__(self, "entity", entity)
        if self.regions is not None:
            object.__setattr__(self, "regions", parse_regions(self.regions))

    @property
    def period(self) -> Month:
        return Month(self.year, self.month)


@dataclass(frozen=True)
class RunScope:
    """A batch of runs computed together, one for each combination of month and role."""

    months: tuple[Month, ...]
    roles: tuple[str, ...]
    regions: tuple[int, ...] | None

    def __post_init__(self) -> None:
        for month in self.months:
            month.checked()
        if not self.roles or not set(self.roles) <= set(ROLES):
            raise ValueError(f"unknown roles {self.roles!r}; expected some of {ROLES}")


# Default run for the built-in queries.
DEFAULT_RUN = Run(2025, 6, created_at=datetime(2025, 9, 1, 8))
NEXT_MONTH = DEFAULT_RUN.period.plus(1)

"""Business parameters shared by the jobs.

The defaults describe the payments processor's reporting setup: which
solutions count as core, which card gateways belong to the software
product, when the KPI history and the activity panels start.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Config:
    # Run date; the KPI history runs from metric_start to as_of.
    as_of: dt.date = dt.date(2026, 12, 31)
    metric_start: dt.date = dt.date(2020, 1, 1)
    # Dense daily panels start here and end at calendar_end (as_of by default).
    activity_start: dt.date = dt.date(2022, 1, 1)
    calendar_end: dt.date | None = None
    # CRM timestamps are stored in UTC and reported in this zone.
    timezone: str = "US/Mountain"
    # Processor-only solutions, lower case, as reporting keys.
    direct_solutions: tuple[str, ...] = (
        "direct: ledgerpay",
        "integrated partner: third party",
        "integrated partner: gym roster",
    )
    # The same solutions as spelt in the CRM (matched exactly when choosing
    # which purchase date a processor-only merchant gets).
    direct_solution_names: tuple[str, ...] = (
        "Direct: LedgerPay",
        "Integrated Partner: Third Party",
        "Integrated Partner: Gym Roster",
    )
    # The software product's reporting key, and the label its own accounts carry.
    software_solution: str = "field suite"
    software_org_label: str = "FieldSuite"
    software_vertical: str = "Trades"
    # Outside card gateways of the software product, lower case.
    gateways: tuple[str, ...] = ("corvid", "halyard (formerly keel)")
    # The in-house gateway is reported under another name for one facilitator.
    house_gateway: str = "HousePay"
    house_gateway_alias: str = "Corvid"
    house_payfac_id: int = 1
    cohort_days: int = 60
    inactive_days: int = 30
    # Largest date range any job may turn into a broadcast calendar.
    max_calendar_days: int = 40_000
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def core_solutions(self) -> tuple[str, ...]:
        return self.direct_solutions + (self.software_solution,)

    @property
    def panel_end(self) -> dt.date:
        return self.calendar_end or self.as_of

    def with_(self, **kw) -> "Config":
        return replace(self, **kw)


DEFAULT = Config()

"""Business rules of the support desk, gathered in one frozen settings object.

Every analysis takes a ``DeskConfig`` (defaulting to ``DEFAULT``) so that the
same code can be pointed at another desk, month or service level without edits.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class ShiftWindow:
    """A named, inclusive range of wall-clock start hours."""

    label: str
    first_hour: int
    last_hour: int

    @property
    def hours(self) -> list[int]:
        return list(range(self.first_hour, self.last_hour + 1))


@dataclass(frozen=True)
class TimeSlot:
    """A forecast slot; ``first_hour > last_hour`` means it wraps past midnight."""

    label: str
    first_hour: int
    last_hour: int
    rank: int


@dataclass(frozen=True)
class DeskConfig:
    # The two desk teams; team strings are compared exactly (case and spaces matter).
    retail: str = "retail"
    wholesale: str = "wholesale"
    # First day from which each team's activity is representative for forecasting.
    retail_representative_from: date = date(2020, 11, 15)
    wholesale_representative_from: date = date(2020, 11, 22)
    # Cutoff used for the representative wait statistics and for tenure.
    moderator_cutoff: date = date(2020, 11, 22)
    # Working hours of the desk, inclusive.
    first_working_hour: int = 7
    last_working_hour: int = 22
    # The two shifts and how many staffed shift hours a member may skip.
    shifts: tuple[ShiftWindow, ...] = (
        ShiftWindow("7-14", 7, 14),
        ShiftWindow("15-22", 15, 22),
    )
    max_idle_shift_hours: int = 5
    # Labels given by shift inference.
    both_shifts_label: str = "in both"
    no_shift_label: str = "Not found"
    # Service limits in minutes; a value exactly on the limit is not a breach.
    handling_limit_minutes: int = 5
    wait_limit_minutes: int = 45
    # Forecast slots in report order, and the step forecasts are rounded up to.
    slots: tuple[TimeSlot, ...] = (
        TimeSlot("07-14", 7, 14, 1),
        TimeSlot("15-22", 15, 22, 2),
        TimeSlot("23-06", 23, 6, 3),
    )
    forecast_step: int = 10

    @property
    def teams(self) -> tuple[str, str]:
        return (self.retail, self.wholesale)

    def representative_from(self, team: str) -> date:
        return (
            self.retail_representative_from
            if team == self.retail
            else self.wholesale_representative_from
        )


DEFAULT = DeskConfig()

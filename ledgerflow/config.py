"""Run parameters shared by the jobs.

Every job that depends on "today" takes an explicit ``as_of`` date, and every
audit column an explicit ``run_ts``, so reruns reproduce results exactly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Reporting date the jobs default to.
DEFAULT_AS_OF = dt.date(2024, 1, 31)


def default_run_ts(as_of: dt.date) -> dt.datetime:
    """Refresh time of a nightly run for ``as_of``: midnight after the reporting date."""
    return dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(0, 0))


@dataclass(frozen=True)
class RunParams:
    """Parameters of one build of the marts."""

    as_of: dt.date = DEFAULT_AS_OF
    run_ts: dt.datetime | None = None
    mask: bool = False
    week_convention: str = "sunday_one"
    extra: dict = field(default_factory=dict)

    @property
    def refreshed_at(self) -> dt.datetime:
        return self.run_ts or default_run_ts(self.as_of)

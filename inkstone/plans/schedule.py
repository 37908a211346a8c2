"""The load schedule: when the backfill ends and the increment runs.

The source snapshot is the state at the backfill end; the change log,
deletes and feed runs cover the week after it. Jobs take a ``Schedule`` so
that other snapshots can be loaded with other dates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

UTC = dt.timezone.utc


@dataclass(frozen=True)
class Schedule:
    backfill_start: dt.datetime = dt.datetime(2016, 1, 1, tzinfo=UTC)
    backfill_end: dt.datetime = dt.datetime(2025, 6, 1, tzinfo=UTC)
    increment_now: dt.datetime = dt.datetime(2025, 6, 8, tzinfo=UTC)
    calendar_start: dt.date = dt.date(2016, 1, 1)
    calendar_end: dt.date = dt.date(2036, 1, 1)
    default_cursor: dt.datetime = dt.datetime(2016, 1, 1, tzinfo=UTC)

    @property
    def increment_cursor(self) -> dt.datetime:
        """The hourly cursors after the backfill: its end."""
        return self.backfill_end

    @property
    def sync_now(self) -> dt.datetime:
        """When the daily delete sync runs."""
        return self.increment_now


DEFAULT_SCHEDULE = Schedule()


def batch_id_hourly(now: dt.datetime) -> str:
    """``yyyyMMddHHmmss`` of an hourly run's time, UTC."""
    return now.astimezone(UTC).strftime("%Y%m%d%H%M%S")

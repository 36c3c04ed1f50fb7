"""Half-open day windows relative to a given instant, in a given time zone."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo


def last_n_days_bounds(as_of: dt.datetime, n: int, zone: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """UTC bounds [start, end) of the last ``n`` local days up to and including as_of's day.

    n > 0: [start of day(as_of) - n days, start of day(as_of) + 1 day).
    n <= 0: [start of day(as_of) + 1 day, start of day(as_of) + |n| + 1 days), so n = 0 is empty.
    Days are calendar days in ``zone``; a naive ``as_of`` is read as UTC.
    """
    tz = ZoneInfo(zone)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    local_day = as_of.astimezone(tz).date()
    if n > 0:
        first, last = local_day - dt.timedelta(days=n), local_day + dt.timedelta(days=1)
    else:
        first, last = local_day + dt.timedelta(days=1), local_day + dt.timedelta(days=abs(n) + 1)

    def utc_midnight(day: dt.date) -> dt.datetime:
        local = dt.datetime(day.year, day.month, day.day, tzinfo=tz)
        return local.astimezone(dt.timezone.utc).replace(tzinfo=None)

    return utc_midnight(first), utc_midnight(last)

"""Civil (wall-clock) time helpers on ``timestamp_ntz`` columns.

Timestamps carry no zone.  ``date_trunc`` would go through the session time
zone and move 02:30 on a spring clock-change day to 03:00, so hours are
rebuilt from their civil parts instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast import settings


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal that no session time zone can shift."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def period_bounds(
    year: int,
    first_month: int = settings.PERIOD_FIRST_MONTH,
    end_month: int = settings.PERIOD_END_MONTH,
) -> tuple[dt.datetime, dt.datetime]:
    """The half-open civil range [year-first_month-01, year-end_month-01)."""
    return dt.datetime(year, first_month, 1), dt.datetime(year, end_month, 1)


def in_period(ts: Column | str, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end``; a plain range so the Parquet reader can skip row groups."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(end))


def truncate_hour(ts: Column | str) -> Column:
    """Truncate a civil timestamp to its clock hour, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one civil timestamp to another, independent of the session zone; negative if ``end`` is earlier."""
    start, end = (F.col(ts) if isinstance(ts, str) else ts for ts in (start, end))
    gap = end - start
    units = {"DAY": 86_400_000_000, "HOUR": 3_600_000_000, "MINUTE": 60_000_000, "SECOND": 1_000_000}
    return sum(((F.extract(F.lit(unit), gap).cast("decimal(18,6)") * micros).cast("bigint") for unit, micros in units.items()), F.lit(0).cast("bigint"))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """month, day, weekday (Monday = 0) and hour as bigint columns."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        "month": F.month(ts).cast("bigint"),
        "day": F.dayofmonth(ts).cast("bigint"),
        "weekday": F.weekday(ts).cast("bigint"),
        "hour": F.hour(ts).cast("bigint"),
    }

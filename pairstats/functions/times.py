"""Date/time helpers for ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, trunc


def week_start(moment: str) -> Column:
    """Truncate a date or timestamp column to the Monday of its week."""
    return trunc(col(moment).cast("date"), "week")


def hour_start(moment: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return expr(
        f"make_timestamp_ntz(year({moment}), month({moment}), day({moment}), hour({moment}), 0, 0)"
    )


def epoch_micros(moment: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    # Avoid timestampdiff, which interprets its arguments in the session time zone.
    minutes = (
        f"unix_date(date({moment})) * 1440L + hour({moment}) * 60 + minute({moment})"
    )
    return expr(
        f"({minutes}) * 60000000 + bigint(extract(SECOND FROM {moment}) * 1000000)"
    )


def timestamp(moment: date) -> Column:
    """Convert a naive ``datetime``, or a ``date`` at midnight, to a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of :func:`epoch_micros`."""
    return duration // timedelta(microseconds=1)

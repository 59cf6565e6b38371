"""Time helpers shared by the feeds and the grid operators (session zone UTC)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_literal(at: datetime) -> Column:
    """A naive UTC time as a timestamp, whatever the time zone of the Python process."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp")


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us.cast("long"))


def add_seconds(ts: Column, seconds: Column | int | float) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return from_micros(micros(ts) + F.round(s.cast("double") * F.lit(1e6)).cast("long"))


def elapsed_minutes_half_even(later: Column, earlier: Column) -> Column:
    """Whole minutes between two instants, rounded half to even."""
    return F.bround((micros(later) - micros(earlier)).cast("double") / F.lit(6e7), 0)


def round_to_step_half_even(ts: Column, step_s: int) -> Column:
    """Round an instant to the nearest multiple of ``step_s`` (ties to even)."""
    q = F.bround(micros(ts).cast("double") / F.lit(step_s * 1e6), 0)
    return from_micros(q * F.lit(step_s * 1_000_000))


def utc_midnight(ts: Column) -> Column:
    return F.date_trunc("day", ts)



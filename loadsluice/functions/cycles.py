"""Monthly reporting calendar expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

FIRST_YEAR = 2024
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def cycle_year(cycle: str) -> str:
    """Return the calendar year of a cycle. Cycle 0 is January of `FIRST_YEAR`."""
    return f"int({FIRST_YEAR} + floor({cycle} / 12))"


def cycle_end(cycle: str) -> str:
    """Return the cycle's exclusive end timestamp: the start of the following month."""
    next_month_start = f"add_months(DATE '{FIRST_YEAR}-01-01', {cycle} + 1)"
    return f"timestamp_micros(unix_date({next_month_start}) * {DAY_MICROS})"


def add_hours(timestamp: str, hours: str) -> str:
    """Add `hours` to `timestamp`, with microsecond precision."""
    return f"timestamp_micros(unix_micros({timestamp}) + bigint(round(({hours}) * {HOUR_MICROS})))"


def hours_between(start: str, end: str) -> str:
    """Return the hours from `start` to `end`, with microsecond precision."""
    return f"((unix_micros({end}) - unix_micros({start})) / {HOUR_MICROS})"


def day_start(timestamp: str) -> str:
    """Truncate `timestamp` to the start of its UTC day."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {DAY_MICROS}))"

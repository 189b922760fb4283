"""Fixed values of the ledger and the default run parameters."""

from datetime import datetime, timezone

# Ledger time counts seconds from 2000-01-01 00:00 UTC; this offset turns it into Unix seconds.
LEDGER_EPOCH_OFFSET = 946684800

# One XRP is one million drops.
DROPS_PER_XRP = 1_000_000

# The last published hour of the data set: the default run hour of hourly jobs.
RUN_HOUR = datetime(2024, 1, 30, 23, 0, 0, tzinfo=timezone.utc)

# Currency rates are refreshed at this instant by default (twelve-hour cadence).
RATE_REFRESH_AT = datetime(2024, 1, 31, 0, 0, 0, tzinfo=timezone.utc)

# Hourly history backfills cover this many hours ending at the run hour.
HISTORY_HOURS = 720

# Lookup pages hold this many rows.
PAGE_SIZE = 10

HOUR = 3600
DAY = 86400
WEEK = 7 * DAY


def epoch_seconds(ts: datetime) -> int:
    """Unix seconds of an aware datetime."""
    return int(ts.timestamp())

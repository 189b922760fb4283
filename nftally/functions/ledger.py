"""Scalar column expressions: ledger time, drops, currency codes, text cleanup
and change figures.

Each helper returns a ``Column`` made of built-in functions, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nftally.constants import DROPS_PER_XRP, HOUR, LEDGER_EPOCH_OFFSET

__all__ = [
    "col_of", "ledger_unix", "ledger_timestamp", "unix_hour", "hour_floor", "hour_key", "parse_hour_key",
    "lit_ts", "drops_to_xrp", "amount_number", "offer_value", "is_hex_currency", "decode_currency",
    "ticker_key", "handle_from_url", "strip_white_space", "direction", "sign_int", "percent_change",
    "chart_ratio", "accepted_offer_id", "offer_status", "tweet_time", "seconds_to_millis",
]

# Unicode white space plus the ASCII separators 0x1C-0x1F, which text tools treat as space too.
_WS = r"[\s\x{1c}-\x{1f}]"
_TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ledger_unix(c) -> Column:
    """Ledger seconds to Unix seconds; NULL stays NULL."""
    return col_of(c) + F.lit(LEDGER_EPOCH_OFFSET)


def ledger_timestamp(c) -> Column:
    """Ledger seconds to a timestamp."""
    return F.timestamp_seconds(ledger_unix(c))


def unix_hour(ts) -> Column:
    """Unix seconds of the whole hour containing a timestamp (time-zone free)."""
    return F.floor(F.unix_seconds(col_of(ts)) / HOUR).cast("long") * HOUR


def hour_floor(ts) -> Column:
    """The timestamp truncated to its whole hour, independent of the session time zone."""
    return F.timestamp_seconds(unix_hour(ts))


def hour_key(ts) -> Column:
    """``YYYY-MM-DD-HH`` of the UTC hour of a timestamp."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), hour_floor(ts)), "yyyy-MM-dd-HH")


def parse_hour_key(c) -> Column:
    """Inverse of :func:`hour_key`: the UTC hour as a timestamp."""
    return F.to_timestamp(F.concat(col_of(c), F.lit(" +0000")), "yyyy-MM-dd-HH Z")


def lit_ts(ts: datetime) -> Column:
    """A timestamp literal for an aware datetime, exact whatever the session zone."""
    return F.timestamp_seconds(F.lit(int(ts.timestamp())))


def drops_to_xrp(c) -> Column:
    return col_of(c) / F.lit(float(DROPS_PER_XRP))


def amount_number(c) -> Column:
    """Amount text as ``decimal(38,6)``; NULL when it is NULL or not a number."""
    return F.trim(col_of(c)).try_cast(T.DecimalType(38, 6))


def offer_value(xrp_amount="xrp_amount", currency="currency", amount="amount") -> Column:
    """An offer's value in drops: the stored drop value, else the amount of a native offer."""
    return F.coalesce(col_of(xrp_amount), F.when(col_of(currency) == "", amount_number(amount)))


def is_hex_currency(c) -> Column:
    return col_of(c).rlike("^[0-9A-Fa-f]{40}$")


def decode_currency(c) -> Column:
    """A 40-hex-digit currency code as UTF-8 text without trailing NUL bytes.

    Anything else, and hex that is not valid UTF-8, is returned unchanged.
    Trailing ``00`` pairs are always byte aligned because the code has even length.
    """
    c = col_of(c)
    decoded = F.try_validate_utf8(F.unhex(F.regexp_replace(c, "(00)+$", "")).cast("string"))
    return F.when(is_hex_currency(c), F.coalesce(decoded, c)).otherwise(c)


def ticker_key(code, gateway) -> Column:
    """Quote lookup key ``CODE.gateway:XRP``; NULL without a gateway."""
    return F.concat(col_of(code), F.lit("."), col_of(gateway), F.lit(":XRP"))


def handle_from_url(c) -> Column:
    """The account handle: text after the last ``/`` of a profile URL."""
    return F.substring_index(col_of(c), "/", -1)


def strip_white_space(c) -> Column:
    """Remove leading and trailing white space, Unicode included; inner text is kept."""
    return F.regexp_replace(col_of(c), _TRIM_PATTERN, "")


def sign_int(c) -> Column:
    return F.signum(col_of(c)).cast("int")


def direction(current, previous) -> Column:
    """-1, 0 or 1 for the change from ``previous`` to ``current``; 0 when previous is NULL."""
    return F.coalesce(sign_int(col_of(current) - col_of(previous)), F.lit(0))


def percent_change(current, previous) -> Column:
    """``|(current - previous) / previous * 100|`` rounded half to even to 2 places;
    NULL when previous is 0 or NULL."""
    cur, prev = col_of(current), col_of(previous)
    return F.when(prev != 0, F.bround(F.abs((cur - prev) / prev * 100), 2))


def chart_ratio(diff, base, zero_value: float) -> Column:
    """The chart change ratio ``diff / (base * 100)``, or ``zero_value`` for a zero base.

    The ratio is deliberately 10,000 times smaller than a percentage, as published.
    """
    b = col_of(base)
    return F.when(b == 0, F.lit(zero_value)).otherwise(col_of(diff) / (b * 100))


def accepted_offer_id(buy_offer="buy_offer", sell_offer="sell_offer") -> Column:
    """The offer an accept took: ``buy_offer`` when set and non-empty, else ``sell_offer``."""
    b = col_of(buy_offer)
    return F.when(b.isNotNull() & (b != ""), b).otherwise(col_of(sell_offer))


def offer_status(accept="accept_offer_hash", cancel="cancel_offer_hash") -> Column:
    return (F.when(col_of(accept).isNotNull(), "accepted")
            .when(col_of(cancel).isNotNull(), "cancelled").otherwise("open"))


def tweet_time(c) -> Column:
    """Post time text like ``2024-01-02T03:04:05.000Z`` as a timestamp."""
    return F.to_timestamp(col_of(c), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")


def seconds_to_millis(c) -> Column:
    """Chart x values in milliseconds, for products published in that unit."""
    return (col_of(c) * 1000).cast("long")

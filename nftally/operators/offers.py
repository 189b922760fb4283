"""The offer change feed: current state, validation and value fill.

The feed holds one full image per insert or update of an offer; the image with
the greatest ``seq`` is the offer's current state.  Resolving it is one shuffle on
``offer_index``, a key with no hot values, and every offer-level job starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.functions import ledger as fx
from nftally.operators.common import latest_per_key

STATE_COLUMNS = [
    "offer_index", "tx_hash", "account", "nft_token_id", "issuer", "taxon", "is_sell_offer", "currency",
    "amount_issuer", "date", "amount_value", "xrp_amount", "accept_offer_hash", "cancel_offer_hash",
    "status", "last_seq",
]


def current_offers(offers: DataFrame) -> DataFrame:
    """Per non-NULL ``offer_index`` the image with the greatest ``seq``; replays count once."""
    return latest_per_key(offers.filter(F.col("offer_index").isNotNull()), ["offer_index"], [F.desc("seq")])


def with_value(offers: DataFrame, name: str = "v") -> DataFrame:
    """Adds the offer value in drops (stored drops, else the amount of a native offer)."""
    return offers.withColumn(name, fx.offer_value())


def open_offers(current: DataFrame, denylist: DataFrame | None = None) -> DataFrame:
    """Offers neither accepted nor cancelled, without denylisted ones.

    The denylist is a table joined with ``left_anti``; adaptive execution broadcasts
    it once its measured size is small and keeps a sort-merge join otherwise.
    """
    out = current.filter(F.col("accept_offer_hash").isNull() & F.col("cancel_offer_hash").isNull())
    if denylist is not None:
        out = out.join(denylist.select("offer_index").distinct(), "offer_index", "left_anti")
    return out


def offer_state(offers: DataFrame) -> DataFrame:
    """The current-state table of every offer (``STATE_COLUMNS``), from the change feed."""
    return state_of(current_offers(offers))


def state_of(current: DataFrame) -> DataFrame:
    """The same table from offers that are already resolved."""
    return current.select(
        "offer_index", "tx_hash", "account", "nft_token_id", "issuer", "taxon", "is_sell_offer", "currency",
        "amount_issuer", "date", fx.amount_number("amount").alias("amount_value"), "xrp_amount",
        "accept_offer_hash", "cancel_offer_hash", fx.offer_status().alias("status"),
        F.col("seq").alias("last_seq"),
    )


OFFER_STATE_QUARANTINE_SQL = """
SELECT DISTINCT seq, offer_index, tx_hash, amount, timezone('UTC', written_at) AS written_at,
       CASE WHEN offer_index IS NULL THEN 'missing_offer_index' ELSE 'non_numeric_amount' END AS reason
FROM offers WHERE offer_index IS NULL OR (amount IS NOT NULL AND TRY_CAST(trim(amount) AS DECIMAL(38,6)) IS NULL)
"""


def quarantined_images(offers: DataFrame) -> DataFrame:
    """Images that fail validation, with the reason: no ``offer_index``, or an amount
    that is not a number.  They are kept aside, not silently dropped."""
    no_index = F.col("offer_index").isNull()
    bad_amount = F.col("amount").isNotNull() & fx.amount_number("amount").isNull()
    return (offers.filter(no_index | bad_amount)
            .withColumn("reason", F.when(no_index, "missing_offer_index").otherwise("non_numeric_amount")))


def native_amount_fill(current: DataFrame) -> DataFrame:
    """Fill a missing drop value of a native offer from its amount text.

    ``filled`` is true when this step supplied the value.  Issued-currency offers
    keep theirs.  Applying it to its own output changes nothing.
    """
    need = F.col("xrp_amount").isNull() & (F.col("currency") == "")
    value = F.when(need, fx.amount_number("amount")).otherwise(F.col("xrp_amount"))
    return current.withColumn("filled", need & value.isNotNull()).withColumn("xrp_amount", value)


def fill_state_values(state: DataFrame) -> DataFrame:
    """The same fill applied to the stored current-state table, in place of its ``xrp_amount``."""
    need = F.col("xrp_amount").isNull() & (F.col("currency") == "")
    return state.withColumn("xrp_amount", F.when(need, F.col("amount_value")).otherwise(F.col("xrp_amount")))


def unpriced_offers(current: DataFrame) -> DataFrame:
    """Issued-currency offers that still have no drop value."""
    return current.filter((F.col("currency") != "") & F.col("xrp_amount").isNull())


def distinct_projects(offers: DataFrame) -> DataFrame:
    """Every (issuer, taxon) seen in the feed, tracked or not."""
    return (offers.filter(F.col("issuer").isNotNull() & F.col("taxon").isNotNull())
            .select("issuer", "taxon").distinct())


# DuckDB reference queries for the offer-level jobs.
OFFER_CURRENT_STATE_SQL = """
SELECT offer_index, tx_hash, account, nft_token_id, issuer, taxon, is_sell_offer, currency, amount_issuer, date,
       TRY_CAST(trim(amount) AS DECIMAL(38,6)) AS amount_value, xrp_amount, accept_offer_hash, cancel_offer_hash,
       CASE WHEN accept_offer_hash IS NOT NULL THEN 'accepted'
            WHEN cancel_offer_hash IS NOT NULL THEN 'cancelled' ELSE 'open' END AS status,
       seq AS last_seq
FROM (SELECT *, row_number() OVER (PARTITION BY offer_index ORDER BY seq DESC) AS rn
      FROM offers WHERE offer_index IS NOT NULL)
WHERE rn = 1
"""

NATIVE_AMOUNT_FILL_SQL = """
SELECT offer_index, currency,
       CASE WHEN xrp_amount IS NULL AND currency = '' THEN TRY_CAST(trim(amount) AS DECIMAL(38,6))
            ELSE xrp_amount END AS xrp_amount,
       (xrp_amount IS NULL AND currency = '' AND TRY_CAST(trim(amount) AS DECIMAL(38,6)) IS NOT NULL) AS filled
FROM (SELECT *, row_number() OVER (PARTITION BY offer_index ORDER BY seq DESC) AS rn
      FROM offers WHERE offer_index IS NOT NULL)
WHERE rn = 1
"""

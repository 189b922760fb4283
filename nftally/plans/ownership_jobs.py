"""Trades, ownership, lookups and token history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nftally.operators import history as hist
from nftally.operators import offers as off
from nftally.operators import ownership as own
from nftally.sources.tables import Tables


def trades(spark: SparkSession, root: str) -> DataFrame:
    """Completed trades with buyer, seller, price and time."""
    t = Tables(spark, root)
    return own.trades(t.accepts, off.current_offers(t.offers)).drop("tx_hash")


def ownership_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Owner activity rebuilt from accepts and the offers they closed."""
    t = Tables(spark, root)
    return own.owner_activity(own.trades(t.accepts, off.current_offers(t.offers)))


def current_owner(spark: SparkSession, root: str) -> DataFrame:
    """The current owner of every traded token."""
    return own.current_owner(ownership_backfill(spark, root))


def pending_accepts(spark: SparkSession, root: str) -> DataFrame:
    """Accepts whose offer is not known yet."""
    t = Tables(spark, root)
    return own.pending_accepts(t.accepts, off.current_offers(t.offers))


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Paged activity of every account, newest first."""
    return own.account_activity(ownership_backfill(spark, root))


def account_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Paged current holdings of every account."""
    return own.account_holdings(current_owner(spark, root))


def offer_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Every current offer joined to its accept, cancel and token burns."""
    t = Tables(spark, root)
    return hist.offer_lifecycle(off.current_offers(t.offers), t.accepts, t.cancels, t.burns)


def token_history(spark: SparkSession, root: str) -> DataFrame:
    """Event history of every token, newest first within a token."""
    return hist.token_history(offer_lifecycle(spark, root))

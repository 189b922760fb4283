"""Summary rebuilds and hourly price, volume and sales snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftally.constants import HISTORY_HOURS, HOUR, RUN_HOUR
from nftally.functions import ledger as fx
from nftally.operators import offers as off
from nftally.operators import backfill, pricing, sales
from nftally.sources.tables import Tables


def token_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-token floor and best bid over open, non-denylisted offers."""
    t = Tables(spark, root)
    return pricing.token_prices(off.current_offers(t.offers), t.denylist)


def token_volume_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-token traded volume in drops from accepted offers."""
    return pricing.token_volume(off.current_offers(Tables(spark, root).offers))


def token_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-token count of accepts matched to the offer they took."""
    t = Tables(spark, root)
    return sales.token_sales(t.accepts, off.current_offers(t.offers))


def burn_marking(spark: SparkSession, root: str) -> DataFrame:
    """The price summary with each token's latest burn hash stamped on it."""
    t = Tables(spark, root)
    return pricing.mark_burned(token_price_summary(spark, root), t.burns)


def burn_marked_volume(spark: SparkSession, root: str) -> DataFrame:
    """The volume summary with the same burn hashes."""
    t = Tables(spark, root)
    return pricing.mark_burned(token_volume_summary(spark, root), t.burns)


def issuer_price_snapshot(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Issuer floor, best bid and mid over unburnt tokens of tracked issuers."""
    t = Tables(spark, root)
    kept = pricing.live_tracked(token_price_summary(spark, root), t.burns, t.registry)
    return pricing.issuer_prices(kept, fx.lit_ts(as_of))


def project_price_snapshot(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Project floor and mid over unburnt tokens of tracked issuers."""
    t = Tables(spark, root)
    kept = pricing.live_tracked(token_price_summary(spark, root), t.burns, t.registry)
    return pricing.project_prices(kept, fx.lit_ts(as_of))


def project_volume_snapshot(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Project traded volume over unburnt tokens of tracked issuers."""
    t = Tables(spark, root)
    kept = pricing.live_tracked(token_volume_summary(spark, root), t.burns, t.registry)
    return pricing.project_volume(kept, fx.lit_ts(as_of))


def sales_total_snapshot(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """All-time count of sales across the marketplace, as one record for the hour."""
    return sales.total_sales(token_sales_summary(spark, root), fx.lit_ts(as_of))


def price_summary_merge(spark: SparkSession, root: str,
                        previous_cutoff: datetime = datetime.fromisoformat("2024-01-30T00:00:00+00:00")) -> DataFrame:
    """Upsert today's price rebuild into the summary built from the feed as it stood at the cutoff."""
    t = Tables(spark, root)
    before = t.offers.filter(F.col("written_at") < fx.lit_ts(previous_cutoff))
    previous = pricing.token_prices(off.current_offers(before), t.denylist)
    return pricing.merge_price_summary(previous, token_price_summary(spark, root))


def issuer_price_history(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR,
                         hours: int = HISTORY_HOURS) -> DataFrame:
    """Issuer prices for each of the ``hours`` hours ending at ``as_of``, as each hour's run saw the feed."""
    t = Tables(spark, root)
    first = int(as_of.timestamp()) - (hours - 1) * HOUR
    return backfill.issuer_price_history(t.offers, t.burns, t.denylist, t.registry, first, hours)


def project_price_history(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR,
                          hours: int = HISTORY_HOURS) -> DataFrame:
    """Project floor and mid for each of the ``hours`` hours ending at ``as_of``, as each hour's run saw the feed."""
    t = Tables(spark, root)
    first = int(as_of.timestamp()) - (hours - 1) * HOUR
    return backfill.project_price_history(t.offers, t.burns, t.denylist, t.registry, first, hours)


def sales_history(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR, hours: int = HISTORY_HOURS) -> DataFrame:
    """All-time sales count for each of the ``hours`` hours ending at ``as_of``, as each hour saw it."""
    t = Tables(spark, root)
    first = int(as_of.timestamp()) - (hours - 1) * HOUR
    return sales.hourly_sales_history(t.accepts, t.offers, first, hours)

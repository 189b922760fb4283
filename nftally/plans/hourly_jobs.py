"""Inventory, registry, social, snapshot and chart jobs of the hourly run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftally.constants import RUN_HOUR
from nftally.functions import ledger as fx
from nftally.operators import collections as col
from nftally.operators import inventory as inv
from nftally.operators import leaderboard as lb
from nftally.operators import registry as reg
from nftally.operators import series as ser
from nftally.operators import snapshots as snap
from nftally.operators import social
from nftally.plans import summaries
from nftally.sources.tables import Tables

MARKET_VIEWS = [("holders", 24), ("holders", 168), ("supply", 168)]


def token_inventory_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Fetched inventory pages as one row per token."""
    return inv.inventory_tokens(Tables(spark, root).inventory)


def project_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens that belong to a numbered project."""
    return inv.project_tokens(token_inventory_flatten(spark, root))


def issuer_supply_snapshot(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Supply, circulation, holders and issuer-held tokens per registry issuer."""
    t = Tables(spark, root)
    return inv.issuer_supply(inv.inventory_tokens(t.inventory), t.registry, fx.lit_ts(as_of))


def approx_issuer_holders(spark: SparkSession, root: str) -> DataFrame:
    """Supply and a sketch estimate of distinct holders per registry issuer."""
    t = Tables(spark, root)
    return inv.approx_issuer_holders(inv.inventory_tokens(t.inventory), t.registry)


def registry_load(spark: SparkSession, root: str) -> DataFrame:
    """The tracked-issuer sheet cleaned for publication and joins."""
    return reg.registry_load(Tables(spark, root).registry)


def profile_images(spark: SparkSession, root: str) -> DataFrame:
    """One profile image per account handle."""
    return social.profile_images(Tables(spark, root).tweets)


def project_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile record of each tracked project."""
    t = Tables(spark, root)
    return reg.project_profiles(t.registry, social.profile_images(t.tweets))


def tweet_ingest(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Recent posts of tracked accounts as per-post activity rows."""
    t = Tables(spark, root)
    return social.tweet_ingest(t.tweets, t.registry, as_of)


def social_totals(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Per handle totals for the current and previous seven-day windows."""
    return social.social_totals(Tables(spark, root).tweets, as_of)


def social_score(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Per tracked issuer social value, share of the top value and direction."""
    t = Tables(spark, root)
    return social.social_score(t.registry, social.social_totals(t.tweets, as_of))


def social_rolling_series(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Seven-day rolling social activity of all tracked accounts, hourly over the last week."""
    return social.rolling_social(tweet_ingest(spark, root, as_of), as_of)


def collection_snapshot(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """The 15-column hourly collection snapshot."""
    t = Tables(spark, root)
    return snap.collection_snapshot(summaries.issuer_price_snapshot(spark, root, as_of),
                                    issuer_supply_snapshot(spark, root, as_of),
                                    summaries.project_volume_snapshot(spark, root, as_of), t.registry)


def collection_price_sidecar(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """The five-column price file published beside the snapshot."""
    return snap.price_sidecar(collection_snapshot(spark, root, as_of))


def day_over_day(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Each issuer's current snapshot beside the one 24 hours earlier."""
    return col.day_over_day(Tables(spark, root).collection_hours, as_of)


def change_metrics(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Leaderboard change figures per issuer."""
    return col.change_metrics(day_over_day(spark, root, as_of))


def rank_by_market_cap(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Tracked issuers ranked by market cap at the run hour."""
    t = Tables(spark, root)
    return col.rank_by_market_cap(t.collection_hours, t.registry, as_of)


def market_totals(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Hourly marketplace totals over the last 720 published hours."""
    return col.market_totals(Tables(spark, root).collection_hours, as_of)


def market_last_points(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """The last 24, 168 and 672 points of the market cap series."""
    series = col.long_series(market_totals(spark, root, as_of)).filter(F.col("metric") == "market_cap")
    return col.last_points(series).select("n", "x", "y")


def market_last_hours(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Holder and supply series cut to the last 24 or 168 hours."""
    return col.last_hours(col.long_series(market_totals(spark, root, as_of)), MARKET_VIEWS)


def period_change(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Change figures of each marketplace total."""
    return col.period_change(col.long_series(market_totals(spark, root, as_of)))


def market_series(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """All chart views of marketplace totals with the change figures of their metric.

    Views: the full market cap series (``view = 'all'``), its last 24, 168 and 672
    points, and the holder and supply series cut to whole hours before the last point.
    """
    series = col.with_period_change(col.long_series(market_totals(spark, root, as_of)))
    rest = col.CHANGE_COLUMNS
    full = series.filter(F.col("metric") == "market_cap").select(
        "metric", F.lit("all").alias("view"), F.lit(720).alias("n"), "x", "y", *rest)
    points = col.last_points(series.filter(F.col("metric") == "market_cap")).select(
        "metric", F.lit("points").alias("view"), "n", "x", "y", *rest)
    hours = col.last_hours(series, MARKET_VIEWS).select("metric", F.lit("hours").alias("view"), "n", "x", "y", *rest)
    return full.unionByName(points).unionByName(hours)


def project_floor_series(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """24 hourly floor prices in XRP for every project seen in offers."""
    t = Tables(spark, root)
    return ser.project_floor_series(t.offers, t.project_hours, as_of)


def project_floor_change(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Per project, the change of its floor across the 24-hour series."""
    return ser.project_floor_change(project_floor_series(spark, root, as_of), as_of)


def sales_series(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """The all-time sales count at each of the last 168 hours."""
    return ser.sales_series(Tables(spark, root).sales_hours, as_of)


def sales_chart(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """The sales chart: the 168-hour series with its day (last 24 points) and week views,
    and the change figures of the series (``x`` in milliseconds, as charts publish it)."""
    series = col.with_period_change(ser.sales_series(Tables(spark, root).sales_hours, as_of).select(
        F.lit("sales").alias("metric"), "x", F.col("y").cast("double").alias("y")))
    views = col.last_points(series, sizes=(24, 168))
    return views.select("metric", F.when(F.col("n") == 24, "day").otherwise("week").alias("view"), "n",
                        fx.seconds_to_millis("x").alias("x"), "y", *col.CHANGE_COLUMNS)


def snapshot_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Published project price objects by hour, issuer and taxon."""
    return ser.snapshot_manifest(Tables(spark, root).project_hours)


def leaderboard(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """The ranked 18-column leaderboard with nested metric records."""
    t = Tables(spark, root)
    return lb.leaderboard(t.collection_hours, t.tweets, t.registry, as_of)

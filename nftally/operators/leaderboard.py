"""The ranked collection leaderboard with nested metric records.

It is one plan over per-issuer inputs: day-over-day pairs, change figures, ranks,
social score and totals, and profiles, ending in ``orderBy('rank')``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.functions import ledger as fx
from nftally.operators import collections as col
from nftally.operators import registry as reg
from nftally.operators import social


def leaderboard(collection_hours: DataFrame, tweets: DataFrame, registry: DataFrame, as_of: datetime) -> DataFrame:
    pairs = col.day_over_day(collection_hours, as_of)
    metrics = col.change_metrics(pairs)
    # Only issuers that stay on the board are ranked, so ranks have no gaps.
    listed = collection_hours.join(pairs.select("issuer"), "issuer", "left_semi")
    ranks = col.rank_by_market_cap(listed, registry, as_of)
    current = col.distinct_snapshots(collection_hours.filter(F.col("hour") == fx.lit_ts(as_of))).select(
        "issuer", "tokens_held", "volume", "supply", "circulation")
    totals = social.social_totals(tweets, as_of)
    score = social.social_score(registry, totals)
    profiles = reg.project_profiles(registry, social.profile_images(tweets)).select(
        "issuer", "logo_url", "banner_url", "promoted")
    board = (pairs.select("issuer", "name").join(ranks, "issuer").join(metrics, "issuer")
             .join(current, "issuer", "left").join(score, "issuer", "left")
             .join(totals.select("handle", "tweets", "retweets", "likes"), "handle", "left")
             .join(profiles, "issuer", "left"))

    def price(name):
        return F.struct(F.col(f"{name}_xrp").alias("value"), F.col(f"{name}_direction").alias("direction_of_change"),
                        F.col(f"{name}_pct").alias("percentage_change"))

    return board.select(
        "id", "rank",
        F.struct("issuer", F.coalesce("logo_url", F.lit("")).alias("logo_url"),
                 F.coalesce("banner_url", F.lit("")).alias("banner_url"), "name",
                 F.coalesce("promoted", F.lit(False)).alias("promoted")).alias("project"),
        F.struct(F.col("holders").alias("value"), F.col("holders_direction").alias("direction_of_change"))
        .alias("holder_count"),
        "tokens_held",
        F.struct(F.coalesce("value", F.lit(0)).alias("value"), F.col("percentage").alias("percentage"),
                 F.coalesce("direction", F.lit(0)).alias("direction_of_change")).alias("social_activity"),
        price("price").alias("price_xrp"), price("price").alias("pricexrp"), price("floor").alias("floor_price_xrp"),
        price("mid").alias("mid_price_xrp"), price("max_buy").alias("max_buy_offer_xrp"),
        F.struct(F.col("market_cap_xrp").alias("value"), F.col("market_cap_direction").alias("direction_of_change"))
        .alias("market_cap"),
        fx.drops_to_xrp("volume").alias("volume"),
        F.coalesce("tweets", F.lit(0)).alias("tweets"), F.coalesce("retweets", F.lit(0)).alias("re_tweets"),
        F.coalesce("likes", F.lit(0)).alias("likes"),
        F.col("supply").alias("total_supply"), F.col("circulation").alias("circulating_supply"),
    ).orderBy("rank")


def nested_json(df: DataFrame) -> DataFrame:
    """Each row as one JSON document with real booleans and explicit nulls."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))

"""Token, issuer and project prices and volumes.

Token-level summaries are one partial-plus-final hash aggregate after the
current-offer shuffle, so a token that recurs in a large share of offers is
combined map-side instead of landing whole in one task.  Issuer and project
figures aggregate the token summaries again; the registry and burn filters are
semi and anti joins that adaptive execution broadcasts when they measure small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.operators.common import upsert
from nftally.operators.offers import current_offers, open_offers, with_value

TOKEN_KEY = ["nft_token_id", "issuer", "taxon"]

# DuckDB: the current image of each offer.
CURRENT_OFFERS_SQL = """
current_offers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY offer_index ORDER BY seq DESC) AS rn
    FROM offers WHERE offer_index IS NOT NULL) WHERE rn = 1),
valued AS (
  SELECT *, coalesce(xrp_amount,
                     CASE WHEN currency = '' THEN TRY_CAST(trim(amount) AS DECIMAL(38,6)) END) AS v
  FROM current_offers)"""

TOKEN_PRICE_SUMMARY_SQL = f"""
WITH {CURRENT_OFFERS_SQL}
SELECT nft_token_id, issuer, taxon,
       CAST(min(v) FILTER (WHERE is_sell_offer AND v <> 0) AS DOUBLE) AS floor_price,
       CAST(max(v) FILTER (WHERE NOT is_sell_offer) AS DOUBLE) AS max_buy_offer
FROM valued
WHERE accept_offer_hash IS NULL AND cancel_offer_hash IS NULL
  AND offer_index NOT IN (SELECT offer_index FROM denylist)
GROUP BY nft_token_id, issuer, taxon
"""

TOKEN_VOLUME_SUMMARY_SQL = f"""
WITH {CURRENT_OFFERS_SQL}
SELECT nft_token_id, issuer, taxon, CAST(round(sum(v)) AS BIGINT) AS volume
FROM valued WHERE accept_offer_hash IS NOT NULL
GROUP BY nft_token_id, issuer, taxon
"""

TOKEN_BURNS_SQL = """
token_burns AS (
  SELECT nft_token_id, arg_max_null(hash, (date, hash)) AS burn_offer_hash
  FROM burns GROUP BY nft_token_id)"""

BURN_MARKING_SQL = f"""
WITH prices AS ({TOKEN_PRICE_SUMMARY_SQL}), {TOKEN_BURNS_SQL}
SELECT p.*, b.burn_offer_hash FROM prices p LEFT JOIN token_burns b USING (nft_token_id)
"""

BURN_MARKED_VOLUME_SQL = f"""
WITH vols AS ({TOKEN_VOLUME_SUMMARY_SQL}), {TOKEN_BURNS_SQL}
SELECT v.*, b.burn_offer_hash FROM vols v LEFT JOIN token_burns b USING (nft_token_id)
"""

ISSUER_PRICE_SNAPSHOT_SQL = f"""
WITH prices AS ({TOKEN_PRICE_SUMMARY_SQL}),
kept AS (
  SELECT * FROM prices
  WHERE nft_token_id NOT IN (SELECT nft_token_id FROM burns)
    AND issuer IN (SELECT issuer_account FROM registry)),
agg AS (
  SELECT issuer, min(floor_price) AS f, max(max_buy_offer) AS b FROM kept GROUP BY issuer)
SELECT TIMESTAMP '2024-01-30 23:00:00' AS hour, issuer,
       coalesce(f, 0) AS floor_price, coalesce(b, 0) AS max_buy_offer,
       coalesce((b + f) / 2, 0) AS mid_price
FROM agg
"""

PROJECT_PRICE_SNAPSHOT_SQL = f"""
WITH prices AS ({TOKEN_PRICE_SUMMARY_SQL}),
kept AS (
  SELECT * FROM prices
  WHERE nft_token_id NOT IN (SELECT nft_token_id FROM burns)
    AND issuer IN (SELECT issuer_account FROM registry)),
agg AS (
  SELECT issuer, taxon, coalesce(min(floor_price), 0) AS f, coalesce(max(max_buy_offer), 0) AS b
  FROM kept GROUP BY issuer, taxon)
SELECT TIMESTAMP '2024-01-30 23:00:00' AS hour, issuer, taxon, f AS floor_price, (f + b) / 2 AS mid_price
FROM agg
"""

PROJECT_VOLUME_SNAPSHOT_SQL = f"""
WITH vols AS ({TOKEN_VOLUME_SUMMARY_SQL})
SELECT TIMESTAMP '2024-01-30 23:00:00' AS hour, issuer, taxon, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
FROM vols
WHERE nft_token_id NOT IN (SELECT nft_token_id FROM burns)
  AND issuer IN (SELECT issuer_account FROM registry)
GROUP BY issuer, taxon
"""

PRICE_SUMMARY_MERGE_SQL = f"""
WITH upd AS ({TOKEN_PRICE_SUMMARY_SQL}),
prev AS ({TOKEN_PRICE_SUMMARY_SQL.replace("FROM offers WHERE", "FROM offers WHERE written_at < TIMESTAMPTZ '2024-01-30 00:00:00+00' AND")})
SELECT coalesce(u.nft_token_id, p.nft_token_id) AS nft_token_id, coalesce(u.issuer, p.issuer) AS issuer,
       coalesce(u.taxon, p.taxon) AS taxon,
       CASE WHEN u.nft_token_id IS NOT NULL THEN u.floor_price ELSE p.floor_price END AS floor_price,
       CASE WHEN u.nft_token_id IS NOT NULL THEN u.max_buy_offer ELSE p.max_buy_offer END AS max_buy_offer,
       CASE WHEN u.nft_token_id IS NOT NULL THEN 'update' ELSE 'previous' END AS source
FROM upd u FULL OUTER JOIN prev p USING (nft_token_id, issuer, taxon)
"""


def token_prices(current: DataFrame, denylist: DataFrame | None = None) -> DataFrame:
    """Per token over its open offers: lowest non-zero ask and highest bid, in drops."""
    valued = with_value(open_offers(current, denylist))
    sell, buy = F.col("is_sell_offer"), ~F.col("is_sell_offer")
    return valued.groupBy(*TOKEN_KEY).agg(
        F.min(F.when(sell & (F.col("v") != 0), F.col("v"))).cast("double").alias("floor_price"),
        F.max(F.when(buy, F.col("v"))).cast("double").alias("max_buy_offer"),
    )


def token_volume(current: DataFrame) -> DataFrame:
    """Per token, the value of its accepted offers summed and rounded half away from zero."""
    accepted = with_value(current.filter(F.col("accept_offer_hash").isNotNull()))
    return accepted.groupBy(*TOKEN_KEY).agg(F.round(F.sum("v"), 0).cast("long").alias("volume"))


def token_burns(burns: DataFrame) -> DataFrame:
    """Each burnt token's latest burn: greatest date, ties to the greatest hash."""
    return burns.groupBy("nft_token_id").agg(
        F.max_by("hash", F.struct("date", "hash")).alias("burn_offer_hash"))


def mark_burned(summary: DataFrame, burns: DataFrame) -> DataFrame:
    """Stamp the latest burn hash on summary rows; burns never add rows."""
    base = summary.drop("burn_offer_hash") if "burn_offer_hash" in summary.columns else summary
    return base.join(token_burns(burns), "nft_token_id", "left")


def live_tracked(summary: DataFrame, burns: DataFrame, registry: DataFrame) -> DataFrame:
    """Tokens with no burn whose issuer is in the registry (the registry taxon does not filter)."""
    tracked = registry.select(F.col("issuer_account").alias("issuer")).distinct()
    return (summary.join(burns.select("nft_token_id").distinct(), "nft_token_id", "left_anti")
            .join(tracked, "issuer", "left_semi"))


def issuer_prices(token_summary: DataFrame, hour_col) -> DataFrame:
    """Per issuer: lowest floor, highest bid and their mid; NULLs become 0 after the mid."""
    agg = token_summary.groupBy("issuer").agg(F.min("floor_price").alias("f"), F.max("max_buy_offer").alias("b"))
    return agg.select(
        hour_col.alias("hour"), "issuer",
        F.coalesce("f", F.lit(0.0)).alias("floor_price"),
        F.coalesce("b", F.lit(0.0)).alias("max_buy_offer"),
        F.coalesce((F.col("b") + F.col("f")) / 2, F.lit(0.0)).alias("mid_price"),
    )


def project_prices(token_summary: DataFrame, hour_col) -> DataFrame:
    """Per project: floor and mid; NULLs become 0 before the mid, so one side alone halves."""
    agg = token_summary.groupBy("issuer", "taxon").agg(
        F.coalesce(F.min("floor_price"), F.lit(0.0)).alias("f"),
        F.coalesce(F.max("max_buy_offer"), F.lit(0.0)).alias("b"))
    return agg.select(hour_col.alias("hour"), "issuer", "taxon", F.col("f").alias("floor_price"),
                      ((F.col("f") + F.col("b")) / 2).alias("mid_price"))


def project_volume(token_volume_summary: DataFrame, hour_col) -> DataFrame:
    """Per project, the sum of token volumes; 0 when none is known."""
    return token_volume_summary.groupBy("issuer", "taxon").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume")
    ).select(hour_col.alias("hour"), "issuer", "taxon", "volume")


def merge_price_summary(previous: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert a price rebuild into an older summary: present tokens take both prices
    from the rebuild, NULLs included; other rows keep their stale prices."""
    return upsert(previous, update, TOKEN_KEY, ["floor_price", "max_buy_offer"], source_col="source")


def token_prices_from_feed(offers: DataFrame, denylist: DataFrame) -> DataFrame:
    return token_prices(current_offers(offers), denylist)

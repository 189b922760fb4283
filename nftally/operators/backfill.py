"""Hourly history backfills: each hour as its own run would have seen the feed.

Recomputing a snapshot for every hour would scan the feed once per hour.  Instead
each offer's successive current states become intervals of hours ``[start, end)``
during which that state is the one a run would pick (greatest ``seq`` among the
images landed so far), cut short when the token's burn lands.  Every interval is
split into its canonical dyadic blocks (at most two per level, ``log2`` of the
horizon levels), the blocks are aggregated per issuer with min and max, and only
then expanded over the hour grid: an hour's value is the min or max over the
blocks that contain it.  The work grows with the number of offers times the
number of levels, and the expansion with issuers times hours, never offers times
hours.  All steps are built-in aggregates and windows keyed by offer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftally.constants import HOUR
from nftally.functions import ledger as fx

ISSUER_PRICE_HISTORY_SQL = """
WITH hours AS (SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00' + INTERVAL (k) HOUR AS h FROM range(720) r(k)),
img AS (SELECT hours.h, o.* FROM hours JOIN offers o ON o.written_at < hours.h + INTERVAL 1 HOUR
        WHERE o.offer_index IS NOT NULL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY h, offer_index ORDER BY seq DESC) AS rn FROM img)
        WHERE rn = 1),
val AS (SELECT *, coalesce(xrp_amount, CASE WHEN currency = '' THEN TRY_CAST(trim(amount) AS DECIMAL(38,6)) END) AS v
        FROM cur WHERE accept_offer_hash IS NULL AND cancel_offer_hash IS NULL
          AND offer_index NOT IN (SELECT offer_index FROM denylist)),
tok AS (SELECT h, nft_token_id, issuer, taxon,
               CAST(min(v) FILTER (WHERE is_sell_offer AND v <> 0) AS DOUBLE) AS f,
               CAST(max(v) FILTER (WHERE NOT is_sell_offer) AS DOUBLE) AS b
        FROM val GROUP BY ALL),
kept AS (SELECT * FROM tok t
         WHERE NOT EXISTS (SELECT 1 FROM burns x WHERE x.nft_token_id = t.nft_token_id
                                                  AND x.written_at < t.h + INTERVAL 1 HOUR)
           AND issuer IN (SELECT issuer_account FROM registry)),
agg AS (SELECT h, issuer, min(f) AS f, max(b) AS b FROM kept GROUP BY ALL)
SELECT timezone('UTC', h) AS hour, issuer, coalesce(f, 0) AS floor_price, coalesce(b, 0) AS max_buy_offer,
       coalesce((b + f) / 2, 0) AS mid_price
FROM agg
"""


PROJECT_PRICE_HISTORY_SQL = ISSUER_PRICE_HISTORY_SQL.split("agg AS")[0] + """agg AS (
  SELECT h, issuer, taxon, coalesce(min(f), 0) AS f, coalesce(max(b), 0) AS b FROM kept GROUP BY ALL)
SELECT timezone('UTC', h) AS hour, issuer, taxon, f AS floor_price, (f + b) / 2 AS mid_price
FROM agg
"""


def hour_index(ts, first_hour: int) -> Column:
    """Index of the first hourly run that sees a row landed at ``ts`` (0 for anything earlier)."""
    return F.greatest(F.floor((F.unix_seconds(ts) - F.lit(first_hour)) / HOUR), F.lit(0)).cast("long")


def state_intervals(offers: DataFrame, first_hour: int, hours: int) -> DataFrame:
    """Each offer's current state per run hour as ``[start, end)`` intervals of hour indexes.

    An image becomes current at the hour it lands if its ``seq`` is greater than
    every image landed before; a late image with a smaller ``seq`` never does.
    """
    imgs = (offers.filter(F.col("offer_index").isNotNull())
            .withColumn("start", hour_index("written_at", first_hour))
            .filter(F.col("start") < hours))
    order = Window.partitionBy("offer_index").orderBy("start", "seq")
    ranked = (imgs.withColumn("_best", F.max("seq").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_next", F.lead("start").over(order)))
    changes = ranked.filter((F.col("_next").isNull() | (F.col("_next") != F.col("start")))
                            & (F.col("seq") == F.col("_best")))
    return (changes.withColumn("end", F.coalesce(F.lead("start").over(
        Window.partitionBy("offer_index").orderBy("start")), F.lit(hours)))
        .drop("_best", "_next"))


def dyadic_blocks(start: Column, end: Column, levels: int) -> Column:
    """The canonical cover of ``[start, end)`` by aligned blocks ``[i * 2^l, (i + 1) * 2^l)``.

    A block is in the cover when it lies inside the interval and its parent does
    not; there are at most two such blocks per level, the first and last candidates.
    Returns an array of ``struct(l, i)``.
    """
    def size(l):
        return F.pow(F.lit(2), l).cast("long")

    def floor_div(a, l):
        return F.floor(a / size(l)).cast("long")

    def ceil_div(a, l):
        return F.ceil(a / size(l)).cast("long")

    def per_level(l):
        lo, hi = ceil_div(start, l), floor_div(end, l)
        plo, phi = ceil_div(start, l + 1), floor_div(end, l + 1)
        keep = F.filter(F.array_distinct(F.array(lo, hi - 1)),
                        lambda i: (i >= lo) & (i < hi) & ~((i >= plo * 2) & (i < phi * 2)))
        return F.transform(keep, lambda i: F.struct(l.alias("l"), i.alias("i")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), per_level))


def hourly_price_blocks(offers: DataFrame, burns: DataFrame, denylist: DataFrame, registry: DataFrame,
                        first_hour: int, hours: int, keys) -> DataFrame:
    """Lowest ask and highest bid over open offers of unburnt tracked tokens, per ``keys``
    and run hour index ``h``, for every hour in which at least one such offer is open."""
    levels = max(1, hours.bit_length())
    feed = offers.join(denylist.select("offer_index").distinct(), "offer_index", "left_anti")
    states = state_intervals(feed, first_hour, hours).filter(
        F.col("accept_offer_hash").isNull() & F.col("cancel_offer_hash").isNull())
    burnt = burns.groupBy("nft_token_id").agg(F.min(hour_index("written_at", first_hour)).alias("_burn"))
    tracked = registry.select(F.col("issuer_account").alias("issuer")).distinct()
    live = (states.join(burnt, "nft_token_id", "left")
            .withColumn("end", F.when(F.col("_burn").isNotNull(), F.least("end", "_burn")).otherwise(F.col("end")))
            .filter(F.col("start") < F.col("end"))
            .join(tracked, "issuer", "left_semi"))
    v = fx.offer_value()
    blocks = live.select(*keys, F.inline(dyadic_blocks(F.col("start"), F.col("end"), levels)),
                         F.when(F.col("is_sell_offer") & (v != 0), v).alias("ask"),
                         F.when(~F.col("is_sell_offer"), v).alias("bid"))
    per_block = blocks.groupBy(*keys, "l", "i").agg(F.min("ask").alias("ask"), F.max("bid").alias("bid"))
    grid = offers.sparkSession.range(hours).select(
        F.col("id").alias("h"), F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("l")).withColumn(
        "i", F.expr("shiftright(h, l)"))
    return (per_block.join(F.broadcast(grid), ["l", "i"])
            .groupBy("h", *keys).agg(F.min("ask").cast("double").alias("floor_price"),
                                     F.max("bid").cast("double").alias("max_buy_offer")))


def issuer_price_history(offers: DataFrame, burns: DataFrame, denylist: DataFrame, registry: DataFrame,
                         first_hour: int, hours: int) -> DataFrame:
    """The issuer price snapshot of every hour ``first_hour + k`` hours, ``0 <= k < hours``,
    computed on the feed, burns as landed before the end of that hour."""
    per_hour = hourly_price_blocks(offers, burns, denylist, registry, first_hour, hours, ["issuer"])
    return issuer_prices_by_hour(per_hour, F.timestamp_seconds(F.lit(first_hour) + F.col("h") * HOUR))


def project_price_history(offers: DataFrame, burns: DataFrame, denylist: DataFrame, registry: DataFrame,
                          first_hour: int, hours: int) -> DataFrame:
    """The project price snapshot (floor and mid, NULLs to 0 before the mid) of every hour."""
    per_hour = hourly_price_blocks(offers, burns, denylist, registry, first_hour, hours, ["issuer", "taxon"])
    f = F.coalesce("floor_price", F.lit(0.0))
    b = F.coalesce("max_buy_offer", F.lit(0.0))
    return per_hour.select(F.timestamp_seconds(F.lit(first_hour) + F.col("h") * HOUR).alias("hour"), "issuer",
                           "taxon", f.alias("floor_price"), ((f + b) / 2).alias("mid_price"))


def issuer_prices_by_hour(per_hour: DataFrame, hour_col: Column) -> DataFrame:
    """Mid and NULL handling of the issuer snapshot, applied per hour."""
    f, b = F.col("floor_price"), F.col("max_buy_offer")
    return per_hour.select(
        hour_col.alias("hour"), "issuer", F.coalesce(f, F.lit(0.0)).alias("floor_price"),
        F.coalesce(b, F.lit(0.0)).alias("max_buy_offer"), F.coalesce((b + f) / 2, F.lit(0.0)).alias("mid_price"))


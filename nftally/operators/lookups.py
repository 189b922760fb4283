"""Answers to logged lookup requests: a token's events, or a page of an account's activity or holdings.

Requests name few tokens and accounts.  Their keys are joined to the ledger before
anything is numbered or sorted, so the work follows the requests and not the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftally.operators import history, offers, ownership

TOKEN_HISTORY_LOOKUP_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, lookup_key FROM lookup_requests WHERE kind = 'token_history'),
h AS ({history.TOKEN_HISTORY_SQL})
SELECT r.request_id, r.lookup_key AS nft_token_id,
       CASE WHEN h.action IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY r.request_id
         ORDER BY h.date DESC, h.action, h.account, h.is_sell_offer NULLS FIRST) AS INTEGER) END AS position,
       h.action, h.account, h.date, h.is_sell_offer
FROM r LEFT JOIN h ON h.nft_token_id = r.lookup_key
"""

ACCOUNT_LOOKUP_PAGE_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, kind, lookup_key AS account, coalesce(page, 1) AS page
           FROM lookup_requests WHERE kind IN ('account_activity', 'account_holdings')),
items AS (
  SELECT 'account_activity' AS kind, account, page, position, token_id, action, "timestamp" AS ts
  FROM ({ownership.ACCOUNT_ACTIVITY_SQL})
  UNION ALL SELECT 'account_holdings', account, page, position, token_id, NULL, acquired_at
  FROM ({ownership.ACCOUNT_HOLDINGS_SQL}))
SELECT r.request_id, r.kind, r.account, r.page, CASE WHEN r.page < 1 THEN 400 ELSE 200 END AS status,
       i.position, i.token_id, i.action, i.ts AS "timestamp"
FROM r LEFT JOIN items i ON i.kind = r.kind AND i.account = r.account AND i.page = r.page
"""


def token_history_lookup(requests: DataFrame, offer_feed: DataFrame, accepts: DataFrame, cancels: DataFrame,
                         burns: DataFrame) -> DataFrame:
    """The events of each requested token, newest first; a token without events gives one empty row."""
    asked = (requests.filter(F.col("kind") == "token_history")
             .select("request_id", F.col("lookup_key").alias("nft_token_id")).distinct())
    tokens = asked.select("nft_token_id").distinct()
    feed = offer_feed.join(tokens, "nft_token_id", "left_semi")
    lifecycle = history.offer_lifecycle(offers.current_offers(feed), accepts, cancels, burns)
    events = history.token_history(lifecycle, newest_first=False)
    newest = Window.partitionBy("request_id").orderBy(F.desc("date"), "action", "account", F.asc_nulls_first("is_sell_offer"))
    return asked.join(events, "nft_token_id", "left").select(
        "request_id", "nft_token_id", F.when(F.col("action").isNotNull(), F.row_number().over(newest)).alias("position"),
        "action", "account", "date", "is_sell_offer")


def activity_for_accounts(requests: DataFrame, feed: DataFrame, accepts: DataFrame) -> DataFrame:
    """The activity that answers account requests: all trades of every token the accounts ever traded.

    Three column-pruned passes over the feed find the accept hashes that matter; only offers that
    carry them are resolved.
    """
    account = requests.filter(F.col("kind").isin("account_activity", "account_holdings")).select(F.col("lookup_key").alias("account")).distinct()
    closed = feed.filter(F.col("accept_offer_hash").isNotNull() & F.col("offer_index").isNotNull())
    made = closed.join(account, "account", "left_semi").select(F.col("accept_offer_hash").alias("hash"))
    own_trades = made.union(accepts.join(account, "account", "left_semi").select("hash")).distinct()
    tokens = closed.join(own_trades.withColumnRenamed("hash", "accept_offer_hash"), "accept_offer_hash", "left_semi").select("nft_token_id").distinct()
    hashes = closed.join(tokens, "nft_token_id", "left_semi").select("accept_offer_hash").distinct()
    ids = closed.join(hashes, "accept_offer_hash", "left_semi").select("offer_index").distinct()
    current = offers.current_offers(feed.join(ids, "offer_index", "left_semi"))
    named = accepts.join(hashes.withColumnRenamed("accept_offer_hash", "hash"), "hash", "left_semi")
    return ownership.owner_activity(ownership.trades(named, current))


def account_lookup_page(requests: DataFrame, activity: DataFrame) -> DataFrame:
    """The requested page of each account's activity or holdings.

    A page below 1 gives one row with status 400; an unknown account or a page past
    the end one row with status 200 and no item.
    """
    asked = (requests.filter(F.col("kind").isin("account_activity", "account_holdings"))
             .select("request_id", "kind", F.col("lookup_key").alias("account"), F.coalesce("page", F.lit(1)).cast("long").alias("page"))
             .distinct())
    accounts = asked.select(F.col("account").alias("owner_address")).distinct()
    own_rows = activity.join(accounts, "owner_address", "left_semi")
    # Who owns a token now depends on everybody who ever acquired it.
    held = own_rows.filter(F.col("action") == "Acquired").select("nft_token_id").distinct()
    owners = ownership.current_owner(activity.join(held, "nft_token_id", "left_semi")).join(accounts, "owner_address", "left_semi")
    items = ownership.account_activity(own_rows).withColumn("kind", F.lit("account_activity")).unionByName(
        ownership.account_holdings(owners).withColumnRenamed("acquired_at", "timestamp")
        .withColumn("action", F.lit(None).cast("string")).withColumn("kind", F.lit("account_holdings")))
    return asked.join(items, ["kind", "account", "page"], "left").select(
        "request_id", "kind", "account", "page", F.when(F.col("page") < 1, 400).otherwise(200).alias("status"),
        "position", "token_id", "action", "timestamp")

"""Reports over the whole ledger: daily trading, contradicting records, and shared holders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftally.functions import ledger as fx
from nftally.operators.inventory import TOKEN_INVENTORY_FLATTEN_SQL
from nftally.operators.ownership import CURRENT_OWNER_SQL, TRADES_SQL
from nftally.operators.pricing import CURRENT_OFFERS_SQL, TOKEN_PRICE_SUMMARY_SQL

PROJECT_DAILY_TRADES_SQL = f"""
WITH t AS ({TRADES_SQL})
SELECT issuer, taxon, CAST(epoch_ms(time * 1000) AS DATE) AS day, count(*) AS trades, count(DISTINCT buyer) AS buyers,
       CAST(sum(price) AS DECIMAL(38,6)) AS volume,
       arg_min(price, (time, hash)) FILTER (WHERE price IS NOT NULL) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time, hash)) FILTER (WHERE price IS NOT NULL) AS close
FROM t GROUP BY ALL
"""

LEDGER_RECONCILIATION_SQL = f"""
WITH {CURRENT_OFFERS_SQL}
SELECT 'accept_without_offer' AS issue, hash AS id FROM accepts
WHERE hash NOT IN (SELECT accept_offer_hash FROM current_offers WHERE accept_offer_hash IS NOT NULL)
UNION SELECT 'cancel_without_offer', hash FROM cancels
WHERE hash NOT IN (SELECT cancel_offer_hash FROM current_offers WHERE cancel_offer_hash IS NOT NULL)
UNION SELECT 'offer_without_accept', offer_index FROM current_offers
WHERE accept_offer_hash IS NOT NULL AND accept_offer_hash NOT IN (SELECT hash FROM accepts WHERE hash IS NOT NULL)
UNION SELECT 'offer_without_cancel', offer_index FROM current_offers
WHERE cancel_offer_hash IS NOT NULL AND cancel_offer_hash NOT IN (SELECT hash FROM cancels WHERE hash IS NOT NULL)
UNION SELECT 'open_on_burnt_token', offer_index FROM current_offers
WHERE accept_offer_hash IS NULL AND cancel_offer_hash IS NULL AND nft_token_id IN (SELECT nft_token_id FROM burns)
UNION SELECT 'accepted_after_burn', a.hash FROM accepts a JOIN current_offers o ON o.accept_offer_hash = a.hash
JOIN (SELECT nft_token_id, min(date) AS burnt FROM burns GROUP BY 1) b ON b.nft_token_id = o.nft_token_id
WHERE a.date > b.burnt
"""

COLLECTION_OVERLAP_SQL = f"""
WITH h AS (SELECT DISTINCT page_issuer AS issuer, owner FROM ({TOKEN_INVENTORY_FLATTEN_SQL}) WHERE owner IS NOT NULL),
n AS (SELECT issuer, count(*) AS holders FROM h GROUP BY 1),
p AS (SELECT a.issuer AS issuer_a, b.issuer AS issuer_b, count(*) AS shared_holders
      FROM h a JOIN h b ON a.owner = b.owner AND a.issuer < b.issuer GROUP BY ALL)
SELECT p.*, x.holders AS holders_a, y.holders AS holders_b,
       shared_holders / (x.holders + y.holders - shared_holders) AS similarity
FROM p JOIN n x ON x.issuer = issuer_a JOIN n y ON y.issuer = issuer_b
"""

BROKER_MATCHES_SQL = f"""
WITH owners AS ({CURRENT_OWNER_SQL}), {CURRENT_OFFERS_SQL},
o AS (SELECT *, TRY_CAST(trim(amount) AS DECIMAL(38,6)) AS value FROM current_offers
      WHERE accept_offer_hash IS NULL AND cancel_offer_hash IS NULL AND destination IS NULL
        AND offer_index NOT IN (SELECT offer_index FROM denylist) AND nft_token_id NOT IN (SELECT nft_token_id FROM burns)),
m AS (SELECT a.nft_token_id, a.currency, a.amount_issuer, a.offer_index AS sell_offer, b.offer_index AS buy_offer,
             a.value AS ask, b.value AS bid, b.value - a.value AS spread
      FROM o a JOIN o b ON a.nft_token_id = b.nft_token_id AND a.currency = b.currency
        AND a.amount_issuer IS NOT DISTINCT FROM b.amount_issuer AND a.account <> b.account AND b.value >= a.value
      LEFT JOIN owners w ON w.nft_token_id = a.nft_token_id
      WHERE a.is_sell_offer AND NOT b.is_sell_offer AND (w.owner_address IS NULL OR w.owner_address = a.account))
SELECT * FROM m
QUALIFY row_number() OVER (PARTITION BY nft_token_id, currency, amount_issuer ORDER BY spread DESC, sell_offer, buy_offer) = 1
"""

ACCOUNT_PORTFOLIOS_SQL = f"""
WITH t AS ({TRADES_SQL}), owners AS ({CURRENT_OWNER_SQL}), prices AS ({TOKEN_PRICE_SUMMARY_SQL}),
floors AS (SELECT issuer, taxon, min(floor_price) AS floor FROM prices
           WHERE nft_token_id NOT IN (SELECT nft_token_id FROM burns) GROUP BY ALL),
money AS (SELECT account, sum(spent) AS spent, sum(received) AS received FROM (
            SELECT buyer AS account, price AS spent, NULL AS received FROM t
            UNION ALL SELECT seller, NULL, price FROM t) GROUP BY 1),
held AS (SELECT owner_address AS account, count(*) AS tokens, sum(floor) AS value
         FROM owners o JOIN t ON t.hash = o.accept_offer_tx_hash LEFT JOIN floors f ON f.issuer = t.issuer AND f.taxon = t.taxon
         WHERE o.nft_token_id NOT IN (SELECT nft_token_id FROM burns) GROUP BY 1)
SELECT account, CAST(coalesce(spent, 0) AS DECIMAL(38,6)) AS spent, CAST(coalesce(received, 0) AS DECIMAL(38,6)) AS received,
       coalesce(tokens, 0) AS tokens, CAST(coalesce(value, 0) AS DOUBLE) AS value
FROM money LEFT JOIN held USING (account)
"""


def project_daily_trades(trades: DataFrame) -> DataFrame:
    """Trades, volume, buyers and opening, highest, lowest and closing price per project and UTC day.

    Prices of trades at the same time count in the order of their hashes.
    """
    when = F.when(F.col("price").isNotNull(), F.struct("time", "hash"))
    rows = trades.withColumn("day", F.to_date(F.timestamp_seconds("time"))).withColumn("when", when)
    price = "decimal(38,6)"
    return rows.groupBy("issuer", "taxon", "day").agg(
        F.count("*").alias("trades"), F.count_distinct("buyer").alias("buyers"),
        F.sum("price").cast(price).alias("volume"), F.min_by("price", "when").cast(price).alias("open"),
        F.max("price").cast(price).alias("high"), F.min("price").cast(price).alias("low"),
        F.max_by("price", "when").cast(price).alias("close"))


def ledger_reconciliation(current: DataFrame, accepts: DataFrame, cancels: DataFrame, burns: DataFrame) -> DataFrame:
    """Records that contradict each other, one row per issue and record."""
    rows = current.select("offer_index", "nft_token_id", "accept_offer_hash", "cancel_offer_hash")

    def issue(name: str, found: DataFrame, column: str) -> DataFrame:
        return found.select(F.lit(name).alias("issue"), F.col(column).alias("id"))

    found = []
    for kind, closings in (("accept", accepts), ("cancel", cancels)):
        column = f"{kind}_offer_hash"
        hashes = closings.filter(F.col("hash").isNotNull()).select(F.col("hash").alias(column)).distinct()
        closed = rows.filter(F.col(column).isNotNull())
        found += [issue(f"{kind}_without_offer", hashes.join(closed, column, "left_anti"), column),
                  issue(f"offer_without_{kind}", closed.join(hashes, column, "left_anti"), "offer_index")]
    burnt = burns.groupBy("nft_token_id").agg(F.min("date").alias("burnt"))
    still_open = rows.filter("accept_offer_hash is null and cancel_offer_hash is null")
    accepted = rows.filter("accept_offer_hash is not null").join(burnt, "nft_token_id").join(
        accepts.select(F.col("hash").alias("accept_offer_hash"), "date"), "accept_offer_hash")
    found += [issue("open_on_burnt_token", still_open.join(burnt, "nft_token_id", "left_semi"), "offer_index"),
              issue("accepted_after_burn", accepted.filter("date > burnt"), "accept_offer_hash")]
    every = found[0]
    for rows in found[1:]:
        every = every.unionByName(rows)
    return every.distinct()


def collection_overlap(tokens: DataFrame) -> DataFrame:
    """Pairs of issuers with common holders, and the share of all their holders that is common.

    Pairs come from each holder's own issuers, so issuers without a common holder never meet.
    """
    holders = tokens.filter(F.col("owner").isNotNull()).select(F.col("page_issuer").alias("issuer"), "owner").distinct()
    sizes = holders.groupBy("issuer").agg(F.count("*").alias("holders"))
    a, b = (holders.select("owner", F.col("issuer").alias(f"issuer_{x}")) for x in "ab")
    shared = a.join(b, "owner").filter("issuer_a < issuer_b").groupBy("issuer_a", "issuer_b").agg(F.count("*").alias("shared_holders"))
    for x in "ab":
        shared = shared.join(sizes.select(F.col("issuer").alias(f"issuer_{x}"), F.col("holders").alias(f"holders_{x}")), f"issuer_{x}")
    union = F.col("holders_a") + F.col("holders_b") - F.col("shared_holders")
    return shared.select("issuer_a", "issuer_b", "shared_holders", "holders_a", "holders_b",
                         (F.col("shared_holders") / union).alias("similarity"))


def broker_matches(open_offers: DataFrame, owners: DataFrame, burns: DataFrame) -> DataFrame:
    """Per token and currency the open ask and bid, of different accounts, with the greatest spread.

    Offers for a named buyer and asks of accounts that no longer own the token don't count.
    The best pair is among the two best accounts on either side, so bids and asks of a
    popular token never meet one by one.
    """
    key = ["nft_token_id", "currency", "amount_issuer"]
    rows = open_offers.filter(F.col("destination").isNull()).join(burns, "nft_token_id", "left_anti").select(
        *key, "offer_index", "account", "is_sell_offer", fx.amount_number("amount").alias("value"))
    asks = rows.filter("is_sell_offer").join(owners.select("nft_token_id", "owner_address"), "nft_token_id", "left")
    asks = asks.filter("owner_address is null or owner_address = account").drop("owner_address")

    def best(offers: DataFrame, order: str, offer: str, value: str) -> DataFrame:
        of_account = offers.filter("value is not null").groupBy(*key, "account").agg(F.min(F.struct(F.expr(order).alias("order"), "offer_index", "value")).alias("o"))
        rank = F.row_number().over(Window.partitionBy(*key).orderBy("o"))
        return of_account.withColumn("rank", rank).filter("rank <= 2").select(
            *key, F.col("account").alias(f"{offer}_account"), F.col("o.offer_index").alias(offer), F.col("o.value").alias(value))

    a = best(asks, "value", "sell_offer", "ask")
    b = best(rows.filter("not is_sell_offer"), "-value", "buy_offer", "bid")
    same = (a["nft_token_id"] == b["nft_token_id"]) & (a["currency"] == b["currency"]) & a["amount_issuer"].eqNullSafe(b["amount_issuer"])
    pairs = a.join(b, same & (F.col("sell_offer_account") != F.col("buy_offer_account")) & (F.col("bid") >= F.col("ask")))
    match = F.min(F.struct((F.col("ask") - F.col("bid")).alias("order"), "sell_offer", "buy_offer", "ask", "bid")).alias("m")
    return pairs.groupBy(*[a[c] for c in key]).agg(match).select(
        *key, "m.sell_offer", "m.buy_offer", "m.ask", "m.bid", (F.col("m.bid") - F.col("m.ask")).cast("decimal(38,6)").alias("spread"))


def account_portfolios(trades: DataFrame, owners: DataFrame, prices: DataFrame, burns: DataFrame) -> DataFrame:
    """What every trading account paid and earned, and its unburnt tokens valued at their projects' floor prices.

    ``prices`` is the token price summary.  Projects without a floor price add 0.
    """
    nothing = F.lit(None).cast("decimal(38,6)")
    sides = F.inline(F.array(F.struct(F.col("buyer").alias("account"), F.col("price").alias("spent"), nothing.alias("received")),
                             F.struct(F.col("seller").alias("account"), nothing.alias("spent"), F.col("price").alias("received"))))
    money = trades.select(sides).groupBy("account").agg(F.sum("spent").alias("spent"), F.sum("received").alias("received"))
    floors = prices.join(burns, "nft_token_id", "left_anti").groupBy("issuer", "taxon").agg(F.min("floor_price").alias("floor"))
    held = owners.join(burns, "nft_token_id", "left_anti").select(F.col("accept_offer_tx_hash").alias("hash"), F.col("owner_address").alias("account"))
    held = held.join(trades.select("hash", "issuer", "taxon"), "hash").join(floors, ["issuer", "taxon"], "left")
    held = held.groupBy("account").agg(F.count("*").alias("tokens"), F.sum("floor").alias("value"))
    amount = [F.coalesce(c, F.lit(0)).cast("decimal(38,6)").alias(c) for c in ("spent", "received")]
    return money.join(held, "account", "left").select(
        "account", *amount, F.coalesce("tokens", F.lit(0)).alias("tokens"), F.coalesce("value", F.lit(0.0)).alias("value"))

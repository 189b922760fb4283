"""Offer currencies, fetched quotes and conversion of issued amounts to drops.

Quotes are one row per (code, gateway), so the conversion is an equi-join on the
ticker key that adaptive execution broadcasts once it has measured the quote side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nftally import schemas
from nftally.functions import ledger as fx
from nftally.operators.common import latest_per_key
from nftally.operators.offers import unpriced_offers
from nftally.operators.payloads import PAYLOAD_LATEST_SQL, latest_first
from nftally.operators.pricing import CURRENT_OFFERS_SQL

DECODE_CURRENCY_SQL = """
CASE WHEN regexp_full_match({c}, '[0-9A-Fa-f]{{40}}')
     THEN coalesce(try(decode(unhex(regexp_replace({c}, '(00)+$', '')))), {c})
     ELSE {c} END"""

CURRENCY_DECODE_SQL = f"""
SELECT currency, amount_issuer, code, code || '.' || amount_issuer || ':XRP' AS ticker_key FROM (
  SELECT DISTINCT currency, amount_issuer, {DECODE_CURRENCY_SQL.format(c='currency')} AS code
  FROM offers WHERE currency <> '')
"""

TICKER_QUOTES_SQL = f"""
SELECT request_key, split_part(request_key, '.', 1) AS code,
       regexp_extract(request_key, '^[^.]*\\.([^:]*)', 1) AS gateway,
       CASE WHEN status = 200 AND json_valid(body)
            THEN coalesce(TRY_CAST(json_extract(body, '$.pairs[0].price_mid') AS DOUBLE), 0) ELSE 0 END AS rate,
       timezone('UTC', fetched_at) AS fetched_at
FROM (SELECT *, {PAYLOAD_LATEST_SQL.format(key='request_key')} AS rn FROM payloads WHERE kind = 'ticker')
WHERE rn = 1
"""

GOOD_QUOTES_SQL = f"""
quotes AS (
  SELECT request_key, CAST(json_extract(body, '$.pairs[0].price_mid') AS DOUBLE) AS rate FROM (
    SELECT *, {PAYLOAD_LATEST_SQL.format(key='request_key')} AS rn FROM payloads
    WHERE kind = 'ticker' AND status = 200 AND json_valid(body)
      AND json_array_length(body, '$.pairs') > 0) WHERE rn = 1)"""

ISSUED_AMOUNT_CONVERSION_SQL = f"""
WITH {CURRENT_OFFERS_SQL}, {GOOD_QUOTES_SQL},
unpriced AS (
  SELECT offer_index, currency, {DECODE_CURRENCY_SQL.format(c='currency')} AS code, amount_issuer, amount
  FROM current_offers WHERE currency <> '' AND xrp_amount IS NULL)
SELECT u.offer_index, u.currency, u.code, u.amount_issuer, q.rate,
       CAST(round(TRY_CAST(trim(u.amount) AS DECIMAL(38,6)) * q.rate * 1000000, 6) AS DECIMAL(38,6)) AS xrp_amount
FROM unpriced u LEFT JOIN quotes q ON q.request_key = u.code || '.' || u.amount_issuer || ':XRP'
"""

CURRENCY_RATE_REFRESH_SQL = f"""
WITH {GOOD_QUOTES_SQL},
cur AS (SELECT currency, arg_min_null(amount_issuer, seq) AS issuer FROM offers WHERE currency <> '' GROUP BY currency)
SELECT c.currency, c.issuer,
       CAST(coalesce(round(CAST(q.rate AS DECIMAL(38,20)), 4), 0) AS DECIMAL(12,4)) AS xrp_amount,
       TIMESTAMP '2024-01-31 00:00:00' AS last_updated
FROM cur c LEFT JOIN quotes q
  ON q.request_key = {DECODE_CURRENCY_SQL.format(c='c.currency')} || '.' || c.issuer || ':XRP'
"""

#: Rates as decimals, with all digits that a quote has.
EXACT_RATE = T.DecimalType(38, 20)


def currency_codes(offers: DataFrame) -> DataFrame:
    """Distinct issued currencies with their decoded code and ticker key."""
    pairs = offers.filter(F.col("currency") != "").select("currency", "amount_issuer").distinct()
    return pairs.withColumn("code", fx.decode_currency("currency")).withColumn(
        "ticker_key", fx.ticker_key("code", "amount_issuer"))


def _ticker_doc():
    return F.from_json("body", schemas.TICKER_BODY)


def ticker_quotes(payloads: DataFrame) -> DataFrame:
    """One rate per ticker key from its latest payload; 0 for a failed or empty response."""
    latest = latest_per_key(payloads.filter(F.col("kind") == "ticker"), ["request_key"], latest_first())
    price = F.try_element_at(_ticker_doc()["pairs"], F.lit(1))["price_mid"]
    return latest.select(
        "request_key",
        F.substring_index("request_key", ".", 1).alias("code"),
        F.regexp_extract("request_key", r"^[^.]*\.([^:]*)", 1).alias("gateway"),
        F.when(F.col("status") == 200, F.coalesce(price, F.lit(0.0))).otherwise(F.lit(0.0)).alias("rate"),
        "fetched_at",
    )


def good_quotes(payloads: DataFrame) -> DataFrame:
    """Per ticker key, the rate of the latest successful payload with a non-empty pairs list."""
    pairs = _ticker_doc()["pairs"]
    ok = (F.col("kind") == "ticker") & (F.col("status") == 200) & (F.size(pairs) > 0)
    latest = latest_per_key(payloads.filter(ok), ["request_key"], latest_first())
    return latest.select("request_key", pairs[0]["price_mid"].alias("rate"))


def convert_issued_amounts(current: DataFrame, quotes: DataFrame) -> DataFrame:
    """Drop values of unpriced issued-currency offers: amount x rate x 1,000,000.

    Quotes match on currency code and gateway together; offers without a quote keep
    a NULL rate and stay unpriced.
    """
    rows = (unpriced_offers(current)
            .withColumn("code", fx.decode_currency("currency"))
            .withColumn("request_key", fx.ticker_key("code", "amount_issuer")))
    joined = rows.join(quotes, "request_key", "left")
    # Decimals keep the product exact; what does not fit the column stays NULL.
    amount = F.trim("amount").try_cast(T.DecimalType(38, 6))
    drops_each = F.try_multiply(F.col("rate").try_cast(EXACT_RATE), F.lit(1_000_000))
    value = F.try_multiply(amount, drops_each).try_cast(T.DecimalType(38, 6))
    return joined.select("offer_index", "currency", "code", "amount_issuer", "rate", value.alias("xrp_amount"))


def first_seen_currencies(offers: DataFrame) -> DataFrame:
    """Each non-empty currency with the gateway of the image that carried it first (smallest seq)."""
    return (offers.filter(F.col("currency") != "")
            .groupBy("currency").agg(F.min_by("amount_issuer", "seq").alias("issuer")))


def refresh_currency_rates(currencies: DataFrame, quotes: DataFrame, as_of: datetime) -> DataFrame:
    """Rate in XRP per currency, 4 decimals rounded half up once, 0 without a quote; stamped ``as_of``.

    A rate too high for the column becomes NULL.
    """
    keyed = currencies.withColumn("request_key", fx.ticker_key(fx.decode_currency("currency"), "issuer"))
    rate = F.round(F.col("rate").try_cast(EXACT_RATE), 4).try_cast(schemas.RATE)
    return keyed.join(quotes, "request_key", "left").select(
        "currency", "issuer",
        F.when(F.col("rate").isNull(), F.lit(0).cast(schemas.RATE)).otherwise(rate).alias("xrp_amount"),
        fx.lit_ts(as_of).alias("last_updated"),
    )


def register_new_currencies(registered: DataFrame, offers: DataFrame) -> DataFrame:
    """Rows to insert into the currency table: currencies it does not hold, at rate 0."""
    new = first_seen_currencies(offers).join(registered.select("currency"), "currency", "left_anti")
    return new.select("currency", "issuer", F.lit(0).cast(schemas.RATE).alias("xrp_amount"))

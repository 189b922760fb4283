"""Lookups, reports and landed documents against DuckDB, and cases made up here."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from nftally import schemas
from nftally.operators import currency, landed, offers, ownership, reports, series, social
from nftally.plans import hourly_jobs, publish, summaries
T0 = datetime(2024, 1, 30, 23, tzinfo=timezone.utc)


def landed_rows(spark, rows):
    """Documents made up for the test: (id, kind, key, minute, status, body)."""
    made = [(i, kind, key, datetime(2024, 1, 1, 0, minute, tzinfo=timezone.utc), status, body if isinstance(body, str) or body is None else json.dumps(body))
            for i, kind, key, minute, status, body in rows]
    return spark.createDataFrame(made, schemas.LANDED_DOCUMENTS)


def test_cut_off_documents_do_not_replace_good_ones(spark):
    token = {"NFTokenID": "T", "issuer": "other", "Issuer": "Minter", "Owner": "o", "Taxon": 3}
    good = {"issuer": "REQUESTED", "nfts": [token, token]}
    rows = landed_rows(spark, [(1, "inventory", "k", 1, 200, good), (2, "inventory", "k", 2, 200, json.dumps(good)[:-5]),
                               (3, "inventory", "k", 3, 503, None), (4, "inventory", "k", 0, 200, {"issuer": "old", "nfts": []})])
    found = landed.inventory_documents_flatten(rows).collect()
    assert [(r.document_issuer, r.token_issuer, r.taxon, r.uri) for r in found] == [("REQUESTED", "Minter", 3, None)] * 2


def test_posts_take_their_newest_counts(spark):
    def post(likes):
        return {"data": [{"id": "7", "created_at": "2024-01-02T03:04:05.000Z", "public_metrics": {"retweet_count": 2, "like_count": likes}}]}

    user = {"data": [{"id": "1", "username": "Ann", "profile_image_url": None}]}
    rows = landed_rows(spark, [(1, "users", "ann", 0, 200, user), (2, "timeline", "1", 1, 200, post(5)), (3, "timeline", "1", 2, 200, post(6)),
                               (4, "timeline", "9", 3, 200, post(7)), (5, "timeline", "1", 4, 200, {"meta": {}})])
    found = [tuple(r) for r in landed.tweets_from_timelines(rows).collect()]
    assert found == [(7, 1704164645, "Ann", 1, 2, 6, 9, None)]


def test_last_hour_is_whole(spark):
    last = datetime(2024, 1, 30, 23, 59, 59, 500000, tzinfo=timezone.utc)
    sales = spark.createDataFrame([(last, 41)], schemas.SALES_HOURS)
    assert series.sales_series(sales, T0, 1).collect()[0].y == 41


def test_windows_end_at_the_moment(spark):
    posts = [(1, 1, "ann", "2024-01-30T23:00:00.000Z", 1, 1, None), (2, 1, "ann", "2024-01-30T23:00:00.500Z", 1, 1, None)]
    assert social.social_totals(spark.createDataFrame(posts, schemas.TWEETS), T0).first().tweets == 1


def test_leaderboard_ranks_have_no_gaps(spark, sf001, odd):
    for root in (sf001, odd):
        ranks = [r["rank"] for r in hourly_jobs.leaderboard(spark, root).collect()]
        assert ranks == list(range(1, len(ranks) + 1))


def test_huge_amounts_and_rates(spark):
    keys = [("A.g:XRP", 2.0), ("B.g:XRP", 2e8), ("C.g:XRP", 0.00004999999999999)]
    quotes = spark.createDataFrame(keys, "request_key string, rate double")
    held = spark.createDataFrame([("A", "g"), ("B", "g"), ("C", "g"), ("D", "g")], "currency string, issuer string")
    rates = {r.currency: r.xrp_amount for r in currency.refresh_currency_rates(held, quotes, T0).collect()}
    assert rates["B"] is None and (float(rates["A"]), float(rates["C"]), float(rates["D"])) == (2.0, 0.0, 0.0)
    rows = [("x", "A", "g", "1e28"), ("y", "A", "g", "0.1")]
    current = spark.createDataFrame(rows, "offer_index string, currency string, amount_issuer string, amount string").selectExpr(
        "*", "cast(null as decimal(38,6)) as xrp_amount")
    values = {r.offer_index: r.xrp_amount for r in currency.convert_issued_amounts(current, quotes).collect()}
    assert values["x"] is None and float(values["y"]) == 200000.0


def test_late_buy_offer_corrects_activity(spark):
    accepts = spark.createDataFrame([("h", "broker", 5, "B", "S", 1, T0)], schemas.ACCEPTS)
    columns = "offer_index string, accept_offer_hash string, is_sell_offer boolean, account string, nft_token_id string, issuer string, taxon long, amount string, currency string, xrp_amount decimal(38,6), tx_hash string"
    sell = ("S", "h", True, "seller", "t", "i", 1, "5", "", None, "s")
    first = ownership.backfill_ownership(accepts, spark.createDataFrame([sell], columns), spark.createDataFrame([], ownership.owner_activity(
        ownership.trades(accepts, spark.createDataFrame([sell], columns))).schema))
    both = spark.createDataFrame([sell, ("B", "h", False, "buyer", "t", "i", 1, "6", "", None, "b")], columns)
    corrected = ownership.backfill_ownership(accepts, both, first)
    assert {(r.action, r.owner_address) for r in corrected.collect()} == {("Acquired", "buyer"), ("Sold", "broker")}


def test_hourly_run_publishes_the_rebuild(spark, sf0001, scratch_dir):
    kept = publish.hourly_state_publish(spark, sf0001, scratch_dir).collect()
    wanted = summaries.issuer_price_snapshot(spark, sf0001).count()
    assert {r["product"]: r["rows"] for r in kept}["issuer_prices"] == wanted
    # A stored price whose offers have closed stays in the summary only.
    stored, _ = publish.read_latest_version(spark, f"{scratch_dir}/summaries/token_prices", summaries.token_price_summary(spark, sf0001).schema)
    ghost = stored.limit(1).selectExpr("*").replace(stored.first()["nft_token_id"], "GONE", ["nft_token_id"])
    publish.write_version(stored.unionByName(ghost), f"{scratch_dir}/summaries/token_prices")
    again = publish.hourly_state_publish(spark, sf0001, scratch_dir).collect()
    assert sorted(again) == sorted(kept)


def test_only_whole_json_bodies_count(spark):
    # Bodies made up for the test: cut off, followed by more text, and with a repeated name.
    bodies = {'{"a": 1}': True, ' {"a": [1, {"b": "]"}]} \n': True, '{"a": 1, "a": 2}': True, "[]": True, '{"a": 1} {"b"': False,
              '{"a": 1} {"b": 2}': False, '{"a": 1}, 2': False, '{"a": 1}]': False, '{"a": [1, 2': False, '{"a": "x': False, "": False}
    rows = spark.createDataFrame([(x,) for x in [*bodies, None]], "body string")
    found = {r.body: r.good for r in rows.select("body", landed.whole_json("body").alias("good")).collect()}
    assert found == bodies | {None: False}

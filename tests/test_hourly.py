"""Inventory, registry, social, snapshot and chart jobs against DuckDB, plus hand-made cases."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from nftally.constants import RUN_HOUR
from nftally.operators import collections as col
from nftally.operators import inventory as inv
from nftally.operators import registry as reg
from nftally.operators import series as ser
from nftally.operators import snapshots as snap
from nftally.operators import social
from nftally.plans import hourly_jobs as jobs
from tests.oracle import compare, duck

CASES = [
    (jobs.token_inventory_flatten, inv.TOKEN_INVENTORY_FLATTEN_SQL),
    (jobs.project_tokens, inv.PROJECT_TOKENS_SQL),
    (jobs.issuer_supply_snapshot, inv.ISSUER_SUPPLY_SNAPSHOT_SQL),
    (jobs.registry_load, reg.REGISTRY_LOAD_SQL),
    (jobs.tweet_ingest, social.TWEET_INGEST_SQL),
    (jobs.social_totals, social.SOCIAL_TOTALS_SQL),
    (jobs.profile_images, social.PROFILE_IMAGES_SQL),
    (jobs.social_score, social.SOCIAL_SCORE_SQL),
    (jobs.social_rolling_series, social.SOCIAL_ROLLING_SERIES_SQL),
    (jobs.collection_snapshot, snap.COLLECTION_SNAPSHOT_SQL),
    (jobs.collection_price_sidecar, snap.COLLECTION_PRICE_SIDECAR_SQL),
    (jobs.day_over_day, col.DAY_OVER_DAY_SQL),
    (jobs.change_metrics, col.CHANGE_METRICS_SQL),
    (jobs.rank_by_market_cap, col.RANK_BY_MARKET_CAP_SQL),
    (jobs.market_totals, col.MARKET_TOTALS_SQL),
    (jobs.market_last_points, col.MARKET_LAST_POINTS_SQL),
    (jobs.market_last_hours, col.MARKET_LAST_HOURS_SQL),
    (jobs.period_change, col.PERIOD_CHANGE_SQL),
    (jobs.project_floor_series, ser.PROJECT_FLOOR_SERIES_SQL),
    (jobs.project_floor_change, ser.PROJECT_FLOOR_CHANGE_SQL),
    (jobs.sales_series, ser.SALES_SERIES_SQL),
    (jobs.snapshot_manifest, ser.SNAPSHOT_MANIFEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_duckdb(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        compare(job(spark, root), root, sql)


def test_project_profiles_images(spark, sf001):
    rows = jobs.project_profiles(spark, sf001).collect()
    assert all(r.promoted is False for r in rows)
    with_image = [r for r in rows if r.logo_url]
    assert with_image and all("400x400" in r.logo_url and "1500x500" in r.banner_url for r in with_image)
    assert all(r.banner_url == "" for r in rows if not r.logo_url)


def test_approx_holders_within_bound(spark, sf001):
    exact = {r.issuer: r.holders for r in jobs.issuer_supply_snapshot(spark, sf001).collect()}
    for r in jobs.approx_issuer_holders(spark, sf001).collect():
        h = exact[r.issuer]
        assert abs(r.holders_estimate - h) <= max(1, 0.05 * h)
        assert h != 0 or r.holders_estimate == 0


def test_supply_hand_case(spark):
    # Issuer rA; owners rA, RA, rB, rB -> supply 4, circulation 2, holders 3, held 2.
    nfts = [{"nftoken_id": f"t{i}", "issuer": "rA", "owner": o, "taxon": 1, "sequence": i, "transfer_fee": 0,
             "flags": 0, "uri": None} for i, o in enumerate(["rA", "RA", "rB", "rB"])]
    inventory = spark.createDataFrame([(1, "rA", None, nfts), (1, "rA", None, nfts)],
                                      "page_id long, issuer string, fetched_at timestamp, nfts array<struct<"
                                      "nftoken_id string, issuer string, owner string, taxon long, sequence long,"
                                      " transfer_fee long, flags long, uri string>>")
    registry = spark.createDataFrame([(1, "rA", "A", None, None, None), (2, "rZ", "Z", None, None, None)],
                                     "sheet_row long, issuer_account string, project_name string, website_url string,"
                                     " twitter_url string, taxon long")
    from pyspark.sql import functions as F
    got = {r.issuer: (r.supply, r.circulation, r.holders, r.tokens_held)
           for r in inv.issuer_supply(inv.inventory_tokens(inventory), registry, F.lit(None)).collect()}
    assert got == {"rA": (4, 2, 3, 2), "rZ": (0, 0, 0, 0)}


def test_change_hand_case(spark):
    pairs = spark.createDataFrame([("i", 10, 9, 5.0e6, None, 80.0, 100.0, 1.0, 0.0, 2.0, 2.0, 3.0, None)],
                                  "issuer string, holder_count long, holder_count_previous long, market_cap double,"
                                  " market_cap_previous double, pricexrp double, pricexrp_previous double,"
                                  " floor_price_xrp double, floor_price_xrp_previous double, mid_price_xrp double,"
                                  " mid_price_xrp_previous double, max_buy_offer_xrp double,"
                                  " max_buy_offer_xrp_previous double")
    r = col.change_metrics(pairs).first()
    assert (r.price_pct, r.price_direction) == (20.0, -1)
    assert r.floor_pct is None and r.max_buy_pct is None and r.max_buy_direction == 0
    assert (r.holders_direction, r.market_cap_direction, r.market_cap_xrp) == (1, 0, 5.0)


def test_rolling_window_edges(spark):
    # A post exactly at x - 7 days does not count at x; a post exactly at x does.
    x = int(RUN_HOUR.timestamp())
    rows = spark.createDataFrame([(1, x - 7 * 86400, "a", 1, 2, 3, 6, None), (2, x, "a", 1, 0, 0, 1, None)],
                                 "tweet_id long, timestamp long, user_name string, tweets long, retweets long,"
                                 " likes long, social_activity long, profile_image_url string")
    got = {r.x: r.tweets for r in social.rolling_social(rows, RUN_HOUR).collect()}
    assert len(got) == 169 and got[x] == 1 and got[x - 3600] == 1 and got[x - 7 * 86400] == 1


def test_period_change_hand_case(spark):
    series = spark.createDataFrame([("m", 0, 50.0), ("m", 86400, 100.0), ("m", 2 * 86400, 80.0)],
                                   "metric string, x long, y double")
    r = col.period_change(series).first()
    assert r.current_value == 80.0 and r.day_diff == -20.0 and r.day_ratio == pytest.approx(-0.002)
    assert r.week_diff == 80.0 and r.week_ratio == 0.01 and r.all_direction == 1


def test_snapshot_per_taxon_repeats_issuers(spark):
    prices = spark.createDataFrame([("i", 1.0, 2.0, 1.5)], "issuer string, floor_price double, max_buy_offer double,"
                                                          " mid_price double")
    supply = spark.createDataFrame([("i", 4, 2, 3, 2)], "issuer string, supply long, circulation long, holders long,"
                                                        " tokens_held long")
    volume = spark.createDataFrame([("i", 1, 7), ("i", 2, 3)], "issuer string, taxon long, volume long")
    registry = spark.createDataFrame([(1, "i", "I", None, "https://x.com/h", None)],
                                     "sheet_row long, issuer_account string, project_name string, website_url string,"
                                     " twitter_url string, taxon long")
    one = snap.collection_snapshot(prices, supply, volume, registry).collect()
    assert [(r.VOLUME, r.TWITTER, r.MARKET_CAP, r.HELD_0) for r in one] == [(10, "h", 6.0, 2)]
    assert snap.collection_snapshot(prices, supply, volume, registry, per_taxon=True).count() == 2


def test_leaderboard_shape(spark, sf001):
    board = jobs.leaderboard(spark, sf001)
    assert board.columns[:3] == ["id", "rank", "project"] and len(board.columns) == 18
    rows = board.collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    expected = duck(sf001).execute(col.DAY_OVER_DAY_SQL).df()
    ranked = duck(sf001).execute(col.RANK_BY_MARKET_CAP_SQL).df()
    assert len(rows) == len(set(expected.issuer) & set(ranked.issuer))


def test_market_series_views(spark, sf001):
    views = {(r.metric, r.view, r.n) for r in jobs.market_series(spark, sf001).select("metric", "view", "n")
             .distinct().collect()}
    assert ("market_cap", "all", 720) in views and ("supply", "hours", 168) in views
    assert {("market_cap", "points", n) for n in (24, 168, 672)} <= views


def test_hour_key_round_trip(spark):
    from nftally.functions import ledger as fx
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc),)], "t timestamp")
    r = df.select(fx.hour_key("t").alias("k")).select("k", fx.parse_hour_key("k").alias("h")).first()
    assert r.k == "2024-01-02-03" and r.h == datetime(2024, 1, 2, 3)
    assert F is not None


def test_window_change_figures_equal_aggregate(spark, sf001):
    from tests.oracle import assert_same
    series = col.long_series(jobs.market_totals(spark, sf001))
    per_row = col.with_period_change(series).select("metric", *col.CHANGE_COLUMNS).distinct()
    assert_same(per_row, col.period_change(series).toPandas())


def test_leaderboard_fields_equal_their_sources(spark, sf001):
    board = {r["project"]["issuer"]: r for r in jobs.leaderboard(spark, sf001).collect()}
    metrics = {r.issuer: r for r in jobs.change_metrics(spark, sf001).collect()}
    ranks = {r.issuer: r for r in jobs.rank_by_market_cap(spark, sf001).collect()}
    score = {r.issuer: r for r in jobs.social_score(spark, sf001).collect()}
    totals = {r.handle: r for r in jobs.social_totals(spark, sf001).collect()}
    profiles = {r.issuer: r for r in jobs.project_profiles(spark, sf001).collect()}
    assert board
    for issuer, row in board.items():
        m, k, s, p = metrics[issuer], ranks[issuer], score[issuer], profiles[issuer]
        assert (row["id"], row["rank"]) == (k.id, k.rank)
        assert row["price_xrp"]["value"] == row["pricexrp"]["value"] == m.price_xrp
        assert row["floor_price_xrp"]["percentage_change"] == m.floor_pct
        assert row["market_cap"]["direction_of_change"] == m.market_cap_direction
        assert row["holder_count"]["value"] == m.holders
        assert (row["social_activity"]["value"], row["social_activity"]["percentage"]) == (s.value, s.percentage)
        t = totals.get(s.handle)
        assert row["tweets"] == (t.tweets if t else 0) and row["likes"] == (t.likes if t else 0)
        assert row["project"]["logo_url"] == p.logo_url and row["project"]["promoted"] is False


def test_market_series_views_equal_view_queries(spark, sf001):
    from tests.oracle import assert_same
    series = jobs.market_series(spark, sf001)
    points = series.filter("view = 'points'").select("n", "x", "y")
    assert_same(points, jobs.market_last_points(spark, sf001).toPandas())
    hours = series.filter("view = 'hours'").select("metric", "n", "x", "y")
    assert_same(hours, jobs.market_last_hours(spark, sf001).toPandas())
    full = series.filter("view = 'all'").select("x", "y")
    assert_same(full, jobs.market_totals(spark, sf001).selectExpr("x", "market_cap AS y").toPandas())

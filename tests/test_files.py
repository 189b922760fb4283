"""Sources and sinks: round trips through CSV, JSON and Parquet folders, hour
partitions that a rerun replaces, and landed documents."""

from __future__ import annotations

import json
import os
from datetime import timedelta

from pyspark.sql import functions as F

from nftally import schemas
from nftally.constants import RUN_HOUR
from nftally.operators import collections as col
from nftally.operators import inventory as inv
from nftally.operators import social
from nftally.plans import hourly_jobs, publish, summaries
from nftally.sources import files
from tests.oracle import assert_same


def test_registry_csv_round_trip(spark, sf001, scratch_dir):
    registry = spark.read.parquet(f"{sf001}/registry.parquet")
    publish.write_csv(registry, f"{scratch_dir}/registry")
    back = files.read_registry_csv(spark, f"{scratch_dir}/registry")
    assert_same(back, registry.toPandas())


def test_hourly_csv_snapshot_rerun_replaces_hour(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/snapshot"
    snap = hourly_jobs.collection_snapshot(spark, sf001)
    earlier = RUN_HOUR - timedelta(hours=1)
    publish.write_hour(snap, out, earlier, fmt="csv")
    publish.write_hour(snap.limit(3), out, RUN_HOUR, fmt="csv")
    publish.write_hour(snap, out, RUN_HOUR, fmt="csv")  # the rerun replaces the hour
    both = files.read_hourly_csv(spark, out, RUN_HOUR, 2)
    assert both.filter(F.col("hour_key") == "2024-01-30-23").count() == snap.count()
    assert both.select("hour_key").distinct().count() == 2
    last = files.read_hourly_csv(spark, out, RUN_HOUR, 1).drop("hour_key", "hour")
    assert_same(last, snap.toPandas())
    missing = files.read_hourly_csv(spark, out, RUN_HOUR - timedelta(hours=5), 2)
    assert missing.count() == 0


def test_hourly_json_and_latest_history(spark, sf001, scratch_dir):
    prices = summaries.issuer_price_snapshot(spark, sf001)
    publish.write_hour(prices, f"{scratch_dir}/issuer_prices", RUN_HOUR)
    schema = prices.schema
    back = files.read_hourly_json(spark, f"{scratch_dir}/issuer_prices", schema, RUN_HOUR, 1).drop("hour_key")
    assert_same(back, prices.toPandas())
    series = hourly_jobs.sales_series(spark, sf001)
    latest, history = publish.publish_latest_history(series, scratch_dir, "sales", RUN_HOUR)
    assert spark.read.json(latest).count() == spark.read.json(history).count() == 168
    assert f"history/{int(RUN_HOUR.timestamp())}/sales/v=" in history
    listed = files.list_published(spark, f"{scratch_dir}/issuer_prices", "*.json")
    assert {r.hour_key for r in listed.collect()} == {"2024-01-30-23"}
    assert spark.read.json(latest).count() == 168


def test_backfill_partitions_replace_only_rerun_hours(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/history"
    hist = summaries.sales_history(spark, sf001)
    publish.write_hourly_partitions(hist, out)
    one = hist.filter(F.col("hour") == F.timestamp_seconds(F.lit(int(RUN_HOUR.timestamp()))))
    publish.write_hourly_partitions(one.withColumn("sales", F.lit(-1).cast("long")), out)
    from nftally.sources.committed import CommittedFolder
    back = CommittedFolder(spark, out).read()
    assert back.count() == 720 and back.filter("sales = -1").count() == 1


def test_stored_upsert_versions(spark, scratch_dir):
    schema = "nft_token_id string, issuer string, taxon long, floor_price double, max_buy_offer double"
    first = spark.createDataFrame([("a", "i", 1, 1.0, 1.0), ("b", "i", 1, 2.0, 2.0)], schema)
    second = spark.createDataFrame([("a", "i", 1, None, 5.0)], schema)
    key, cols = ["nft_token_id", "issuer", "taxon"], ["floor_price", "max_buy_offer"]
    publish.upsert_stored(spark, f"{scratch_dir}/prices", first, key, cols)
    merged = publish.upsert_stored(spark, f"{scratch_dir}/prices", second, key, cols)
    assert {r.nft_token_id: (r.floor_price, r.max_buy_offer) for r in merged.collect()} == {
        "a": (None, 5.0), "b": (2.0, 2.0)}
    assert spark.read.parquet(f"{scratch_dir}/prices/commits").count() == 2


def test_inventory_documents_flatten_like_pages(spark, sf001, scratch_dir):
    pages = inv.distinct_pages(spark.read.parquet(f"{sf001}/inventory.parquet")).limit(5).collect()
    folder = os.path.join(scratch_dir, "inventory")
    os.makedirs(folder)
    for p in pages:
        doc = {"issuer": p.issuer, "nfts": [
            {"NFTokenID": t.nftoken_id, "Issuer": t.issuer, "Owner": t.owner, "Taxon": t.taxon,
             "Sequence": t.sequence, "TransferFee": t.transfer_fee, "Flags": t.flags, "URI": t.uri} for t in p.nfts]}
        with open(os.path.join(folder, f"{p.page_id}.json"), "w") as fh:
            json.dump(doc, fh, indent=1)
    got = inv.flatten_inventory_documents(files.read_inventory_documents(spark, folder))
    expected = inv.inventory_tokens(spark.createDataFrame(pages, schemas.INVENTORY)).drop("page_id")
    assert_same(got, expected.toPandas())


def test_flatten_timelines(spark):
    # Made-up social feed documents for the test.
    users = spark.createDataFrame([("1", "Ludro_Sprouts", "https://img/x_normal.jpg"), ("2", "other", None)],
                                  schemas.SOCIAL_USER)
    posts = spark.createDataFrame([
        ("10", "1", "2024-01-30T10:00:00.000Z", (3, 4)), ("11", "1", "2024-01-01T10:00:00.000Z", (1, 1)),
        ("12", "2", "2024-01-30T10:00:00.000Z", (9, 9))], schemas.SOCIAL_TWEET)
    handles = spark.createDataFrame([("ludro_sprouts",)], "handle string")
    rows = social.flatten_timelines(users, posts, handles, RUN_HOUR).collect()
    assert [(r.tweet_id, r.user_name, r.social_activity) for r in rows] == [(10, "Ludro_Sprouts", 8)]


def test_hourly_publish_writes_every_product_once(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/hourly"
    first = {r["product"]: r["rows"] for r in publish.hourly_state_publish(spark, sf001, out).collect()}
    again = {r["product"]: r["rows"] for r in publish.hourly_state_publish(spark, sf001, out).collect()}
    assert first == again
    assert first["snapshot"] == first["snapshot_prices"] == hourly_jobs.collection_snapshot(spark, sf001).count()
    assert first["issuer_prices"] == summaries.issuer_price_snapshot(spark, sf001).count()
    assert first["sales"] == 1
    assert spark.read.parquet(f"{out}/summaries/token_prices/commits").count() == 2


def test_profiles_and_leaderboard_publish(spark, sf001, scratch_dir):
    profiles = hourly_jobs.project_profiles(spark, sf001)
    path = publish.publish_profiles(profiles, f"{scratch_dir}/profiles")
    back = spark.read.json(path)
    assert back.count() == profiles.count() and "issuer" in back.columns
    latest, _ = publish.publish_leaderboard(spark, sf001, scratch_dir)
    text = spark.read.text(latest).first().value
    assert '"promoted":false' in text and '"percentage_change":' in text


def test_sales_chart_views(spark, sf001):
    rows = hourly_jobs.sales_chart(spark, sf001).collect()
    assert {(r.view, r.n) for r in rows} == {("day", 24), ("week", 168)}
    assert sum(1 for r in rows if r.view == "day") == 24 and all(r.x % 1000 == 0 for r in rows)
    week = [r for r in rows if r.view == "week"]
    assert len({r.current_value for r in week}) == 1 and week[0].week_ratio == 0.01  # no point 7 days back

"""Refresh of stored tables with its report, and published chart files."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from nftally.constants import RUN_HOUR
from nftally.plans import charts, hourly_jobs, refresh

CUTOFF = datetime(2024, 1, 30, tzinfo=timezone.utc)


def test_merge_reports_every_kind_of_change(spark):
    held = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], "k int, v string")
    fresh = spark.createDataFrame([(1, "a"), (2, None), (3, None), (5, None)], "k int, v string")
    merged = {r.k: (r.v, r.change) for r in refresh.merge_tracked(held, fresh, ["k"]).collect()}
    assert merged == {1: ("a", "same"), 2: (None, "same"), 3: (None, "changed"), 4: ("d", "kept"), 5: (None, "inserted")}


def test_charts_hold_the_points_of_their_series(spark, sf0001, scratch_dir):
    points = charts.publish_charts(spark, sf0001, scratch_dir).toPandas()
    assert not points.duplicated(["file", "x"]).any()
    files = points.groupby("file").size()
    hour = int(RUN_HOUR.timestamp())
    totals = hourly_jobs.market_totals(spark, sf0001).toPandas().sort_values("x")
    assert files["latest/Market_Cap_Graph.json"] == files[f"history/{hour}/Market_Cap_Graph.json"] == len(totals)
    day = points[points.file == "latest/Holder_Count_Graph.json"].sort_values("x")
    assert day.x.tolist() == totals.x.tolist()[-24:] and day.y.tolist() == totals.holders.tolist()[-24:]
    month = points[points.file == "latest/Market_Cap_Graph_Month.json"].x
    assert sorted(month) == [x * 1000 for x in totals.x if totals.x.max() - x < 672 * 3600]
    assert files["latest/Sales_Count_Graph_Week.json"] == 168
    assert files["latest/Likes_Graph.json"] == files[f"history/{hour}/Likes_Graph.json"] == 169
    projects = hourly_jobs.project_floor_series(spark, sf0001).select("issuer", "taxon").distinct().count()
    assert (files[files.index.str.startswith("projects/")] == 24).sum() == projects


def test_charts_of_an_earlier_hour_stay(spark, sf0001, scratch_dir):
    earlier = datetime(2024, 1, 30, 22, tzinfo=timezone.utc)
    charts.publish_charts(spark, sf0001, scratch_dir, earlier)
    charts.publish_charts(spark, sf0001, scratch_dir)
    held = charts.CommittedFolder(spark, scratch_dir).latest_paths()
    assert {"latest", "projects", "latest-changes", "project-changes"} < set(held)
    assert {f"history/{int(t.timestamp())}" for t in (earlier, RUN_HOUR)} < set(held)
    changes = spark.read.json(held["latest-changes"])
    assert {r.file for r in changes.select("file").collect()} == {f"{n}_Percentage_Change.json" for n in charts.CHANGE_NAMES.values()}
    assert changes.filter(F.col("current_value").isNull()).isEmpty()

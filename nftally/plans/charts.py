"""Publishing of chart files: market, sales, social and project floor points.

Series are a few hundred hourly points each, whatever the size of the ledger; only
the number of projects grows, and their files are written in parallel.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nftally.constants import HOUR, RUN_HOUR
from nftally.functions import ledger as fx
from nftally.operators import collections as col
from nftally.operators import series as ser
from nftally.plans import hourly_jobs
from nftally.plans.publish import JSON_OPTIONS
from nftally.session import cut_lineage, run_folder
from nftally.sources.committed import CommittedFolder

# Latest charts: metric, file, how many last points (None: all), hours covered (None: any), units of x in a second.
LATEST_CHARTS = [
    ("market_cap", "Market_Cap_Graph.json", None, None, 1000),
    ("market_cap", "Market_Cap_Graph_Day.json", 24, None, 1000),
    ("market_cap", "Market_Cap_Graph_Week.json", 168, None, 1000),
    ("market_cap", "Market_Cap_Graph_Month.json", None, 672, 1000),
    ("holders", "Holder_Count_Graph.json", 24, None, 1),
    ("holders", "Holder_Count_Graph_Week.json", 168, None, 1),
    ("supply", "Supply_Graph.json", 168, None, 1),
    ("sales", "Sales_Count_Graph.json", 24, None, 1000),
    ("sales", "Sales_Count_Graph_Week.json", 168, None, 1000),
]
SOCIAL_CHARTS = [
    ("tweets", "Tweets_Graph.json", None, None, 1),
    ("retweets", "Retweets_Graph.json", None, None, 1),
    ("likes", "Likes_Graph.json", None, None, 1),
    ("social_activity", "Social_Activity_Graph.json", None, None, 1),
]
HISTORY_CHARTS = [("market_cap", "Market_Cap_Graph.json", None, None, 1), *SOCIAL_CHARTS]
CHART_SCHEMA = "metric string, file string, points int, hours int, scale long"
# The files of change figures are named for the metric's charts.
CHANGE_NAMES = {
    "market_cap": "Market_Cap", "holders": "Holder_Count", "supply": "Supply", "sales": "Sales_Count",
    "tweets": "Tweets", "retweets": "Retweets", "likes": "Likes", "social_activity": "Social_Activity",
}


def chart_series(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """The hourly points of every market, sales and social metric: ``metric``, ``x`` in seconds, ``y``."""
    market = col.long_series(hourly_jobs.market_totals(spark, root, as_of))
    sales = hourly_jobs.sales_series(spark, root, as_of).select(F.lit("sales").alias("metric"), "x", F.col("y").cast("double"))
    measures = [metric for metric, *_ in SOCIAL_CHARTS]
    social = hourly_jobs.social_rolling_series(spark, root, as_of).select("x", *[F.col(m).cast("double") for m in measures])
    return market.unionByName(sales).unionByName(social.unpivot("x", measures, "metric", "y"))


def chart_points(series: DataFrame, charts: list[tuple]) -> DataFrame:
    """The points that each chart shows of its metric's series: ``file``, ``x``, ``y``."""
    by_metric = Window.partitionBy("metric")
    age = F.max("x").over(by_metric) - F.col("x")
    placed = series.withColumn("_position", F.row_number().over(by_metric.orderBy(F.desc("x")))).withColumn("_age", age)
    wanted = F.broadcast(series.sparkSession.createDataFrame(charts, CHART_SCHEMA))
    shown = (F.col("points").isNull() | (F.col("_position") <= F.col("points"))) & (
        F.col("hours").isNull() | ((F.col("_age") % HOUR == 0) & (F.col("_age") < F.col("hours") * HOUR)))
    return placed.join(wanted, "metric").filter(shown).select("file", (F.col("x") * F.col("scale")).alias("x"), "y")


def _project_file(kind: str) -> Column:
    return F.concat_ws("_", "issuer", F.col("taxon").cast("string"), F.lit(f"{kind}.json")).alias("file")


def publish_charts(spark: SparkSession, root: str, out: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Write every chart as JSON records of ``x`` and ``y``, and each metric's and project's change figures beside them.

    Charts go to ``latest``, ``history/<unix hour>`` and ``projects`` under ``out``; a
    rerun replaces the latest files and those of its hour.  Returns the published
    points, read back from the files: ``file``, ``x``, ``y``.
    """
    hour = f"history/{int(as_of.timestamp())}"
    series = cut_lineage(chart_series(spark, root, as_of))
    floors = cut_lineage(hourly_jobs.project_floor_series(spark, root, as_of))
    folder = CommittedFolder(spark, out)

    def write(rows: DataFrame, key: str) -> str:
        return folder.write(rows.repartition("file"), key, "json", JSON_OPTIONS, ("file",))

    points = {
        "latest": chart_points(series, LATEST_CHARTS + SOCIAL_CHARTS),
        hour: chart_points(series, HISTORY_CHARTS),
        "projects": floors.select(_project_file("Graph_Day"), fx.seconds_to_millis(F.col("x").cast("long")).alias("x"), "y"),
    }
    published = None
    for key, rows in points.items():
        read = spark.read.schema("x long, y double, file string").json(write(rows, key))
        part = read.select(F.concat(F.lit(f"{key}/"), "file").alias("file"), "x", "y")
        published = part if published is None else published.unionByName(part)

    names = F.create_map(*[F.lit(x) for pair in CHANGE_NAMES.items() for x in pair])
    changes = col.period_change(series).withColumn("file", F.concat(names[F.col("metric")], F.lit("_Percentage_Change.json")))
    write(changes, "latest-changes")
    write(ser.project_floor_change(floors, as_of).withColumn("file", _project_file("Percentage_Change")), "project-changes")
    return published


def chart_publish(spark: SparkSession, root: str, as_of: datetime = RUN_HOUR) -> DataFrame:
    """Publish every chart file of the hourly run into a folder of its own and return the points."""
    return publish_charts(spark, root, run_folder(spark, "charts"), as_of)

"""Hourly chart series read from published objects: project floors, all-time sales
and the manifest of published project price objects.

A series that must have a point for every hour gets it from a generator
(``explode(sequence(...))`` per key or ``range`` for one series), joined to the
published values aggregated per hour; no key is paired with another.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftally.constants import DROPS_PER_XRP, HOUR
from nftally.functions import ledger as fx
from nftally.operators.offers import distinct_projects

T_EPOCH_SQL = "CAST(epoch(TIMESTAMPTZ '2024-01-30 23:00:00+00') AS BIGINT)"

PROJECT_FLOOR_SERIES_SQL = f"""
WITH p AS (SELECT DISTINCT issuer, taxon FROM offers WHERE issuer IS NOT NULL AND taxon IS NOT NULL),
h AS (SELECT {T_EPOCH_SQL} - 23 * 3600 + k * 3600 AS x FROM range(24) r(k)),
v AS (SELECT issuer, taxon, CAST(epoch(date_trunc('hour', written_at)) AS BIGINT) AS x,
             arg_max_null(floor_price, written_at) AS f
      FROM project_hours GROUP BY ALL)
SELECT p.issuer, p.taxon, h.x, coalesce(v.f / 1000000, 0) AS y
FROM p CROSS JOIN h LEFT JOIN v ON v.issuer = p.issuer AND v.taxon = p.taxon AND v.x = h.x
"""

PROJECT_FLOOR_CHANGE_SQL = f"""
WITH s AS ({PROJECT_FLOOR_SERIES_SQL}),
b AS (SELECT issuer, taxon, max(y) FILTER (WHERE x = {T_EPOCH_SQL}) AS current_value,
             max(y) FILTER (WHERE x = {T_EPOCH_SQL} - 23 * 3600) AS first
      FROM s GROUP BY issuer, taxon)
SELECT issuer, taxon, current_value, current_value - first AS value_difference,
       CASE WHEN first = 0 THEN 0 ELSE (current_value - first) / (first * 100) END AS percentage_change,
       CAST(sign(current_value - first) AS INTEGER) AS direction_of_change
FROM b
"""

SALES_SERIES_SQL = f"""
WITH h AS (SELECT {T_EPOCH_SQL} - 167 * 3600 + k * 3600 AS x FROM range(168) r(k)),
v AS (SELECT CAST(epoch(date_trunc('hour', written_at)) AS BIGINT) AS x, arg_max_null(sales, written_at) AS s
      FROM sales_hours GROUP BY 1)
SELECT h.x, CAST(coalesce(v.s, 0) AS BIGINT) AS y FROM h LEFT JOIN v USING (x)
"""

SNAPSHOT_MANIFEST_SQL = """
SELECT strftime(date_trunc('hour', written_at), '%Y-%m-%d-%H') AS hour_key,
       timezone('UTC', date_trunc('hour', written_at)) AS hour, issuer, taxon
FROM project_hours
"""


PUBLISHED_GAPS_SQL = f"""
WITH published AS (
  SELECT 'collection' AS product, issuer, CAST(NULL AS BIGINT) AS taxon, hour AS published_at FROM collection_hours
  UNION ALL SELECT 'project', issuer, taxon, written_at FROM project_hours
  UNION ALL SELECT 'sales', NULL, NULL, written_at FROM sales_hours),
h AS (SELECT DISTINCT product, issuer, taxon, CAST(epoch(date_trunc('hour', published_at)) AS BIGINT) AS x FROM published),
n AS (SELECT *, coalesce(lead(x) OVER (PARTITION BY product, issuer, taxon ORDER BY x), {T_EPOCH_SQL} + 3600) AS next
      FROM h WHERE x <= {T_EPOCH_SQL})
SELECT product, issuer, taxon, make_timestamp((x + 3600) * 1000000) AS first_hour,
       make_timestamp((next - 3600) * 1000000) AS last_hour, (next - x) // 3600 - 1 AS hours
FROM n WHERE next > x + 3600
"""


def hourly_values(published: DataFrame, keys, value: str, first_x: int, last_x: int) -> DataFrame:
    """Per key and whole hour in ``[first_x, last_x]``, the value of the latest object written in that hour."""
    in_range = published.filter((F.col("written_at") >= F.timestamp_seconds(F.lit(first_x)))
                                & (F.col("written_at") < F.timestamp_seconds(F.lit(last_x + HOUR))))
    return in_range.groupBy(*keys, fx.unix_hour("written_at").alias("x")).agg(
        F.max_by(value, "written_at").alias("_value"))


def project_floor_series(offers: DataFrame, project_hours: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Hourly floor in XRP for every project seen in offers; 0 where nothing was published."""
    end = int(as_of.timestamp())
    start = end - (hours - 1) * HOUR
    grid = distinct_projects(offers).select(
        "issuer", "taxon", F.explode(F.sequence(F.lit(start), F.lit(end), F.lit(HOUR))).alias("x"))
    values = hourly_values(project_hours, ["issuer", "taxon"], "floor_price", start, end)
    return grid.join(values, ["issuer", "taxon", "x"], "left").select(
        "issuer", "taxon", "x", F.coalesce(F.col("_value") / float(DROPS_PER_XRP), F.lit(0.0)).alias("y"))


def project_floor_change(series: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Last against first point of each project's floor series; a zero base gives ratio 0."""
    end = int(as_of.timestamp())
    start = end - (hours - 1) * HOUR
    b = series.groupBy("issuer", "taxon").agg(
        F.max(F.when(F.col("x") == end, F.col("y"))).alias("current_value"),
        F.max(F.when(F.col("x") == start, F.col("y"))).alias("_first"))
    diff = F.col("current_value") - F.col("_first")
    return b.select("issuer", "taxon", "current_value", diff.alias("value_difference"),
                    fx.chart_ratio(diff, F.col("_first"), 0.0).alias("percentage_change"),
                    fx.sign_int(diff).alias("direction_of_change"))


def sales_series(sales_hours: DataFrame, as_of: datetime, hours: int = 168) -> DataFrame:
    """The all-time sales count at each hour; a gap reads as 0, as published."""
    end = int(as_of.timestamp())
    start = end - (hours - 1) * HOUR
    grid = sales_hours.sparkSession.range(hours).select((F.lit(start) + F.col("id") * HOUR).alias("x"))
    values = hourly_values(sales_hours, [], "sales", start, end)
    return grid.join(F.broadcast(values), "x", "left").select(
        "x", F.coalesce("_value", F.lit(0)).cast("long").alias("y"))


def snapshot_manifest(project_hours: DataFrame) -> DataFrame:
    """Published project price objects listed by hour key, hour, issuer and taxon."""
    return project_hours.select(fx.hour_key("written_at").alias("hour_key"), fx.hour_floor("written_at").alias("hour"),
                                "issuer", "taxon")


def published_gaps(collection_hours: DataFrame, project_hours: DataFrame, sales_hours: DataFrame, as_of: datetime) -> DataFrame:
    """Runs of hours without a published row between a series' first published hour and ``as_of``.

    Each issuer's snapshots, each project's prices and the sales count are series of their own.
    """
    none, end = F.lit(None), int(as_of.timestamp())
    products = [(collection_hours, "collection", F.col("issuer"), none, "hour"),
                (project_hours, "project", F.col("issuer"), F.col("taxon"), "written_at"),
                (sales_hours, "sales", none, none, "written_at")]
    every = [rows.select(F.lit(name).alias("product"), issuer.cast("string").alias("issuer"), taxon.cast("long").alias("taxon"),
                         fx.unix_hour(at).alias("x")) for rows, name, issuer, taxon, at in products]
    hours = every[0].unionByName(every[1]).unionByName(every[2]).filter(F.col("x") <= end).distinct()
    following = F.lead("x", 1, end + HOUR).over(Window.partitionBy("product", "issuer", "taxon").orderBy("x"))
    return hours.withColumn("_next", following).filter(F.col("_next") > F.col("x") + HOUR).select(
        "product", "issuer", "taxon", F.timestamp_seconds(F.col("x") + HOUR).alias("first_hour"),
        F.timestamp_seconds(F.col("_next") - HOUR).alias("last_hour"), F.expr(f"(_next - x) div {HOUR} - 1").alias("hours"))

"""The tracked-issuer sheet: cleaning, the deciding first row, and profiles.

The sheet is small and bounded by the number of tracked issuers, yet nothing here
broadcasts it by hint; joins against it are left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.functions import ledger as fx

HANDLE_SQL = "CASE WHEN {c} IS NULL THEN NULL ELSE regexp_extract({c}, '[^/]*$') END"
TRIM_SQL = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

REGISTRY_LOAD_SQL = f"""
SELECT sheet_row, issuer_account AS issuer, {TRIM_SQL.format(c='project_name')} AS name,
       website_url AS website, {HANDLE_SQL.format(c='twitter_url')} AS handle, taxon,
       sheet_row = min(sheet_row) OVER (PARTITION BY issuer_account) AS first
FROM registry
"""

PROJECT_PROFILES_SQL = f"""
WITH f AS (
  SELECT issuer_account AS issuer, {TRIM_SQL.format(c='arg_min_null(project_name, sheet_row)')} AS name,
         arg_min_null(website_url, sheet_row) AS website,
         {HANDLE_SQL.format(c='arg_min_null(twitter_url, sheet_row)')} AS handle
  FROM registry GROUP BY issuer_account),
img AS (SELECT lower(username) AS h, arg_max_null(profile_image_url,
                 (strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), tweet_id)) AS url
        FROM tweets WHERE profile_image_url IS NOT NULL GROUP BY 1)
SELECT f.issuer, f.name, f.website, f.handle, coalesce(replace(img.url, 'normal', '400x400'), '') AS logo_url,
       coalesce(replace(img.url, 'normal', '1500x500'), '') AS banner_url, false AS promoted
FROM f LEFT JOIN img ON img.h = lower(f.handle)
"""


def first_registry_rows(registry: DataFrame) -> DataFrame:
    """Per issuer the row with the smallest ``sheet_row``: it decides the taxon filter and profile."""
    row = F.min_by(F.struct(*[c for c in registry.columns if c != "issuer_account"]), "sheet_row")
    return registry.groupBy("issuer_account").agg(row.alias("r")).select("issuer_account", "r.*")


def registry_load(registry: DataFrame) -> DataFrame:
    """Every sheet row cleaned for publication and joins, with a flag on each issuer's first row."""
    first = first_registry_rows(registry).select("issuer_account", F.col("sheet_row").alias("_first_row"))
    return registry.join(first, "issuer_account").select(
        "sheet_row", F.col("issuer_account").alias("issuer"), fx.strip_white_space("project_name").alias("name"),
        F.col("website_url").alias("website"), fx.handle_from_url("twitter_url").alias("handle"), "taxon",
        (F.col("sheet_row") == F.col("_first_row")).alias("first"))


def tracked_handles(registry: DataFrame) -> DataFrame:
    """Lower-cased handles of every registry row with a profile URL."""
    return (registry.filter(F.col("twitter_url").isNotNull())
            .select(F.lower(fx.handle_from_url("twitter_url")).alias("handle")).distinct())


def project_profiles(registry: DataFrame, images: DataFrame) -> DataFrame:
    """Per issuer: name, website, handle, logo and banner URLs (empty without an image)."""
    first = first_registry_rows(registry).select(
        F.col("issuer_account").alias("issuer"), fx.strip_white_space("project_name").alias("name"),
        F.col("website_url").alias("website"), fx.handle_from_url("twitter_url").alias("handle"))
    img = images.select(F.col("handle").alias("_h"), "profile_image_url")
    joined = first.join(img, F.lower(first["handle"]) == img["_h"], "left")
    url = F.col("profile_image_url")
    return joined.select(
        "issuer", "name", "website", "handle",
        F.coalesce(F.replace(url, F.lit("normal"), F.lit("400x400")), F.lit("")).alias("logo_url"),
        F.coalesce(F.replace(url, F.lit("normal"), F.lit("1500x500")), F.lit("")).alias("banner_url"),
        F.lit(False).alias("promoted"))

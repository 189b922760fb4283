"""Social activity of project accounts: ingest, window totals, images, score and
the seven-day rolling series.

Window totals are one grouped aggregate with conditional sums, not one scan per
window.  The rolling series first sums posts into the hour at which they enter
the window, so the sliding sum runs over hourly buckets whose number is bounded by
the look-back, never over posts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftally.constants import DAY, HOUR, WEEK
from nftally.functions import ledger as fx
from nftally.operators.registry import first_registry_rows, tracked_handles

T_SQL = "TIMESTAMPTZ '2024-01-30 23:00:00+00'"
TWEET_TIME_SQL = "strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMP AT TIME ZONE 'UTC'"

TWEET_INGEST_SQL = f"""
WITH t AS (SELECT DISTINCT ON (tweet_id) * FROM tweets),
h AS (SELECT DISTINCT lower(regexp_extract(twitter_url, '[^/]*$')) AS handle FROM registry
      WHERE twitter_url IS NOT NULL)
SELECT tweet_id, CAST(epoch({TWEET_TIME_SQL}) AS BIGINT) AS timestamp, username AS user_name,
       CAST(1 AS BIGINT) AS tweets, retweet_count AS retweets, like_count AS likes,
       1 + retweet_count + like_count AS social_activity, profile_image_url
FROM t
WHERE lower(username) IN (SELECT handle FROM h)
  AND {TWEET_TIME_SQL} BETWEEN {T_SQL} - INTERVAL 8 DAY AND {T_SQL}
"""

SOCIAL_TOTALS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (tweet_id) *, lower(username) AS handle, {TWEET_TIME_SQL} AS ts FROM tweets),
w AS (SELECT *, ts BETWEEN {T_SQL} - INTERVAL 7 DAY AND {T_SQL} AS cur,
             ts BETWEEN {T_SQL} - INTERVAL 8 DAY AND {T_SQL} - INTERVAL 1 DAY AS prev FROM t)
SELECT handle,
       count(*) FILTER (WHERE cur) AS tweets,
       coalesce(sum(retweet_count) FILTER (WHERE cur), 0) AS retweets,
       coalesce(sum(like_count) FILTER (WHERE cur), 0) AS likes,
       count(*) FILTER (WHERE prev) AS tweets_previous,
       coalesce(sum(retweet_count) FILTER (WHERE prev), 0) AS retweets_previous,
       coalesce(sum(like_count) FILTER (WHERE prev), 0) AS likes_previous
FROM w WHERE cur OR prev GROUP BY handle
"""

PROFILE_IMAGES_SQL = f"""
SELECT lower(username) AS handle, arg_max_null(profile_image_url, ({TWEET_TIME_SQL}, tweet_id)) AS profile_image_url
FROM tweets WHERE profile_image_url IS NOT NULL GROUP BY lower(username)
"""

SOCIAL_SCORE_SQL = f"""
WITH totals AS ({SOCIAL_TOTALS_SQL}),
f AS (SELECT issuer_account AS issuer, lower(regexp_extract(arg_min_null(twitter_url, sheet_row), '[^/]*$')) AS handle
      FROM registry GROUP BY issuer_account),
j AS (SELECT f.issuer, f.handle, coalesce(t.tweets + t.retweets + t.likes, 0) AS value,
             coalesce(t.tweets_previous + t.retweets_previous + t.likes_previous, 0) AS previous
      FROM f LEFT JOIN totals t ON t.handle = f.handle)
SELECT issuer, handle, value, previous,
       CASE WHEN max(value) OVER () = 0 THEN NULL ELSE round_even(value / max(value) OVER (), 2) END AS percentage,
       CAST(sign(value - previous) AS INTEGER) AS direction
FROM j
"""

SOCIAL_ROLLING_SERIES_SQL = f"""
WITH ing AS ({TWEET_INGEST_SQL}),
xs AS (SELECT CAST(epoch({T_SQL}) AS BIGINT) - 168 * 3600 + k * 3600 AS x FROM range(169) r(k))
SELECT x,
       CAST(coalesce(sum(tweets), 0) AS BIGINT) AS tweets, CAST(coalesce(sum(retweets), 0) AS BIGINT) AS retweets,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(social_activity), 0) AS BIGINT) AS social_activity
FROM xs LEFT JOIN ing ON ing.timestamp > xs.x - 7 * 86400 AND ing.timestamp <= xs.x
GROUP BY x
"""


def distinct_tweets(tweets: DataFrame) -> DataFrame:
    """Posts once per ``tweet_id`` (posts fetched twice are exact copies)."""
    return tweets.dropDuplicates(["tweet_id"])


def tweet_ingest(tweets: DataFrame, registry: DataFrame, as_of: datetime, lookback_days: int = 8) -> DataFrame:
    """Per-post activity rows of tracked handles in ``[as_of - lookback, as_of]``."""
    ts = fx.tweet_time("created_at")
    rows = (distinct_tweets(tweets)
            .withColumn("handle", F.lower("username"))
            .join(tracked_handles(registry), "handle", "left_semi")
            .filter(ts.between(fx.lit_ts(as_of - timedelta(days=lookback_days)), fx.lit_ts(as_of))))
    return rows.select(
        "tweet_id", F.unix_seconds(ts).alias("timestamp"), F.col("username").alias("user_name"),
        F.lit(1).cast("long").alias("tweets"), F.col("retweet_count").alias("retweets"),
        F.col("like_count").alias("likes"),
        (F.lit(1) + F.col("retweet_count") + F.col("like_count")).alias("social_activity"),
        "profile_image_url")


def social_totals(tweets: DataFrame, as_of: datetime) -> DataFrame:
    """Per lower-cased handle: post, repost and like totals for ``[T-7d, T]`` and ``[T-8d, T-1d]``."""
    posted = fx.tweet_time("created_at")
    week, day = timedelta(seconds=WEEK), timedelta(seconds=DAY)
    cur = posted.between(fx.lit_ts(as_of - week), fx.lit_ts(as_of))
    prev = posted.between(fx.lit_ts(as_of - week - day), fx.lit_ts(as_of - day))
    rows = distinct_tweets(tweets).filter(cur | prev).withColumn("handle", F.lower("username"))

    def total(cond, c=None):
        v = F.lit(1) if c is None else F.col(c)
        return F.coalesce(F.sum(F.when(cond, v)), F.lit(0)).cast("long")

    return rows.groupBy("handle").agg(
        total(cur).alias("tweets"), total(cur, "retweet_count").alias("retweets"),
        total(cur, "like_count").alias("likes"), total(prev).alias("tweets_previous"),
        total(prev, "retweet_count").alias("retweets_previous"), total(prev, "like_count").alias("likes_previous"))


def profile_images(tweets: DataFrame) -> DataFrame:
    """One image URL per lower-cased handle: that of its latest post carrying one."""
    rows = tweets.filter(F.col("profile_image_url").isNotNull())
    return rows.groupBy(F.lower("username").alias("handle")).agg(
        F.max_by("profile_image_url", F.struct(fx.tweet_time("created_at"), F.col("tweet_id")))
        .alias("profile_image_url"))


def social_score(registry: DataFrame, totals: DataFrame) -> DataFrame:
    """Per registry issuer: activity value, its share of the top value and direction.

    The top value is an uncorrelated scalar subquery, evaluated once and used as a
    literal, so no row is paired with any other.
    """
    first = first_registry_rows(registry).select(
        F.col("issuer_account").alias("issuer"), F.lower(fx.handle_from_url("twitter_url")).alias("handle"))
    joined = first.join(totals, "handle", "left").select(
        "issuer", "handle",
        F.coalesce(F.col("tweets") + F.col("retweets") + F.col("likes"), F.lit(0)).alias("value"),
        F.coalesce(F.col("tweets_previous") + F.col("retweets_previous") + F.col("likes_previous"),
                   F.lit(0)).alias("previous"))
    top = joined.agg(F.max("value")).scalar()
    return joined.select(
        "issuer", "handle", "value", "previous",
        F.when(top != 0, F.bround(F.col("value") / top, 2)).alias("percentage"),
        fx.sign_int(F.col("value") - F.col("previous")).alias("direction"))


def rolling_social(ingested: DataFrame, as_of: datetime, points: int = 169, window_hours: int = 168) -> DataFrame:
    """Sums of the four measures over ``(x - 7 days, x]`` at hourly points ending at ``as_of``.

    A post at time s counts at grid point x exactly when ``ceil_hour(s) <= x <
    ceil_hour(s) + 7 days``, so posts are first summed per ``ceil_hour`` and the
    window becomes a range frame over at most ``points + window_hours`` buckets.
    """
    end = int(as_of.timestamp())
    start = end - (points - 1) * HOUR
    measures = ["tweets", "retweets", "likes", "social_activity"]
    entry = (F.ceil(F.col("timestamp") / HOUR) * HOUR).cast("long")
    buckets = (ingested.select(entry.alias("x"), *measures)
               .filter(F.col("x").between(start - window_hours * HOUR, end))
               .groupBy("x").agg(*[F.sum(m).alias(m) for m in measures]))
    spark = ingested.sparkSession
    grid = spark.range(points + window_hours).select((F.lit(start - window_hours * HOUR) + F.col("id") * HOUR)
                                                     .alias("x"))
    dense = grid.join(F.broadcast(buckets), "x", "left").na.fill(0, measures)
    frame = Window.orderBy("x").rangeBetween(-(window_hours - 1) * HOUR, 0)
    rolled = dense.select("x", *[F.sum(m).over(frame).cast("long").alias(m) for m in measures])
    return rolled.filter(F.col("x") >= start)


def flatten_timelines(users: DataFrame, posts: DataFrame, handles: DataFrame, as_of: datetime,
                      lookback_days: int = 8) -> DataFrame:
    """Fetched user and timeline documents to per-post activity rows.

    ``users`` holds ``{id, username, profile_image_url}``, ``posts`` holds
    ``{id, author_id, created_at, public_metrics{retweet_count, like_count}}`` and
    ``handles`` the distinct handles of the previous hour's snapshot (column
    ``handle``).  Posts of those handles in ``[as_of - lookback, as_of]`` become rows
    with the columns of :func:`tweet_ingest`.
    """
    wanted = handles.select(F.lower("handle").alias("_h")).distinct()
    people = users.join(wanted, F.lower(users["username"]) == F.col("_h"), "left_semi").select(
        F.col("id").alias("author_id"), "username", "profile_image_url")
    ts = fx.tweet_time("created_at")
    rows = posts.join(people, "author_id").filter(
        ts.between(fx.lit_ts(as_of - timedelta(days=lookback_days)), fx.lit_ts(as_of)))
    rt = F.coalesce(F.col("public_metrics.retweet_count"), F.lit(0))
    likes = F.coalesce(F.col("public_metrics.like_count"), F.lit(0))
    return rows.select(
        F.col("id").try_cast("long").alias("tweet_id"), F.unix_seconds(ts).alias("timestamp"),
        F.col("username").alias("user_name"), F.lit(1).cast("long").alias("tweets"), rt.alias("retweets"),
        likes.alias("likes"), (F.lit(1) + rt + likes).alias("social_activity"), "profile_image_url")

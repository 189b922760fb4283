"""Documents of the token inventory and the social feed, landed as text.

A document counts only if its fetch succeeded and its whole body is valid JSON, so
bodies cut off in the middle never replace an earlier good one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftally.functions import ledger as fx
from nftally.operators.common import latest_per_key

INVENTORY_BODY = ("issuer string, nfts array<struct<NFTokenID: string, Issuer: string, Owner: string, Taxon: long, "
                  "Sequence: long, TransferFee: long, Flags: long, URI: string>>")
USERS_BODY = "data array<struct<id: string, username: string, profile_image_url: string>>"
TIMELINE_BODY = ("data array<struct<id: string, created_at: string, "
                 "public_metrics: struct<retweet_count: long, like_count: long>>>")


def whole_json(body: str) -> Column:
    """Whether a text is one JSON value to its end; an object may repeat a name.

    As the first element of an array, followed by a mark, a cut-off value leaves the array
    open, and more text after the value changes its elements.
    """
    parts = F.from_json(F.concat(F.lit("["), F.col(body), F.lit(',"end"]')), "array<string>")
    return F.coalesce((F.size(parts) == 2) & (F.element_at(parts, -1) == "end"), F.lit(False))


def good_documents(documents: DataFrame, kind: str, schema: str) -> DataFrame:
    """Successfully fetched documents of a kind, with their parsed body in ``doc``."""
    rows = documents.filter((F.col("kind") == kind) & (F.col("status") == 200) & whole_json("body"))
    return rows.withColumn("doc", F.from_json("body", schema))


def inventory_documents_flatten(documents: DataFrame) -> DataFrame:
    """One row per token of the latest good document of each request.

    A token's ``issuer`` and ``Issuer`` are different fields; only the second is the minting account.
    """
    good = good_documents(documents, "inventory", INVENTORY_BODY)
    latest = latest_per_key(good, ["request_key"], [F.desc("fetched_at"), F.desc("document_id")])
    rows = latest.select("request_key", F.col("doc.issuer").alias("document_issuer"), F.explode("doc.nfts").alias("n"))
    fields = {"nft_token_id": "NFTokenID", "token_issuer": "Issuer", "owner": "Owner", "taxon": "Taxon",
              "sequence": "Sequence", "transfer_fee": "TransferFee", "flags": "Flags", "uri": "URI"}
    return rows.select("request_key", "document_issuer", *[F.col(f"n.{field}").alias(name) for name, field in fields.items()])


def tweets_from_timelines(documents: DataFrame) -> DataFrame:
    """One activity row per post, from the newest documents that hold the post and its user."""
    newest = F.struct("fetched_at", "document_id")

    def elements(kind: str, schema: str) -> DataFrame:
        rows = good_documents(documents, kind, schema).select("request_key", newest.alias("age"), F.explode("doc.data").alias("e"))
        return rows.withColumn("id", F.col("e.id"))

    users = elements("users", USERS_BODY).groupBy("id").agg(F.max_by("e", "age").alias("user"))
    posts = elements("timeline", TIMELINE_BODY).join(users.withColumnRenamed("id", "request_key"), "request_key")
    latest = posts.groupBy("id").agg(F.max_by(F.struct("e", "user"), "age").alias("p"))
    retweets, likes = (F.col(f"p.e.public_metrics.{x}_count") for x in ("retweet", "like"))
    return latest.select(
        F.col("id").cast("long").alias("tweet_id"), F.unix_seconds(fx.tweet_time("p.e.created_at")).alias("timestamp"),
        F.col("p.user.username").alias("user_name"), F.lit(1).cast("long").alias("tweets"), retweets.alias("retweets"),
        likes.alias("likes"), (1 + retweets + likes).alias("social_activity"),
        F.col("p.user.profile_image_url").alias("profile_image_url"))

"""Prepare a corpus for training: from raw documents to token ids.

Each stage gets the documents that the stage before it kept, as a table of its own,
and all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftally.llm import language, mixing, near_duplicates, texts, tokens, toxicity
from nftally.llm.storage import materialize

TOXIC = 0.5


def _with_row(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, whose columns may have any names."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no language: null texts and texts without a letter."""
    model = language.learn_languages(docs)
    return language.identify_languages(_with_row(docs), model, keep_text=False).where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    labelled = texts.labelled_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "toxic")
    model = toxicity.learn_toxicity(docs, labelled)
    return toxicity.score_toxicity(_with_row(docs), model, keep_text=False).where(F.col("score") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one row of each repeated ``doc_id``."""
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = docs.where("doc_id is not null").join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")
    return kept.select(docs.columns).dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    A document of which the mix takes 1.4 times its words appears once or, with a
    chance of 0.4 that depends on its id only, twice.
    """
    mixed = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg((F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).alias("_rate"))
    chance = F.pmod(F.xxhash64("_id", F.lit("copies")), F.lit(1_000_003)) / 1_000_003
    copies = F.floor(F.col("_rate") + chance).cast("int")
    drawn = mixed.select("_id", copies.alias("_copies")).where("_copies > 0")
    joined = docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_id"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = tokens.encode_texts(docs.select("doc_id", "text"), tokens.vocabulary_definition(), keep_text=False)
    return encoded.select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("MinHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_by_source),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written once and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Corpus jobs: each reads whole tables from a folder and returns a DataFrame.

Models learn from part of the rows only, chosen by a checksum of ``doc_id``; the
column ``held_out`` marks the other rows, on which the scores can be judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftally.llm import alignment, language, mixing, near_duplicates, pages, quality, resampling, similar_vectors, texts, tokens, top_k, toxicity, training_order


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, shuffled into fixed-stride shards for training."""
    sequences = training_order.pack_sequences(_read(spark, folder, "documents"), training_order.vocabulary_ranks())
    return training_order.shards_in_order(sequences)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(_read(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    documents, held = _read(spark, folder, "documents").select("doc_id", "text"), texts.held_out(F.col("doc_id"), 5, 0)
    labelled = texts.labelled_texts(documents, _read(spark, folder, "labels").where(~held), "toxic")
    scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labelled), keep_text=False)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by quantized inner product, of every fiftieth one."""
    vectors = _read(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), top_k.quantize(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes of every document."""
    mixed = mixing.mix_sources(_read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = tokens.encode_texts(_read(spark, folder, "documents").select("doc_id", "text"), tokens.vocabulary_definition(), keep_text=False)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    documents, held = _read(spark, folder, "documents").select("doc_id", "text"), texts.held_out(F.col("doc_id"), 4, 2)
    labelled = texts.labelled_sample(documents, _read(spark, folder, "labels").where(~held), "quality", quality.SAMPLE_DOCUMENTS)
    scored = quality.score_quality(documents, quality.learn_quality(labelled), keep_text=False)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    documents, held = _read(spark, folder, "documents"), texts.held_out(F.col("doc_id"), 4, 2)
    model = language.learn_languages(documents.where(~held))
    found = language.identify_languages(documents.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector, by a cosine of at least 0.95."""
    return similar_vectors.link_vectors(_read(spark, folder, "embeddings"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of all longer documents that best resembles the benchmark's texts, drawn by importance."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    weighted = resampling.weigh_documents(documents, _read(spark, folder, "benchmark"), keep_text=False)
    return resampling.draw_by_weight(weighted).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    aligned = alignment.align_tokens(_read(spark, folder, "documents"), alignment.tokenizer_files(), keep_groups=False)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""Columns computed from texts in Python, a bounded chunk at a time, and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nftally.llm.words import CHUNK_BYTES, chunks

TextFunction = Callable[[list[str]], list[pa.Array]]


def map_texts(df: DataFrame, outputs: str, function: TextFunction, text: str = "text", keep_text: bool = True, most: int = CHUNK_BYTES) -> DataFrame:
    """Add columns that ``function`` computes from column ``text``.

    ``function`` gets a list of strings (null as empty) and returns one Arrow array
    for each column of the DDL string ``outputs``.  Input columns with the name of
    an output are replaced, as ``withColumn`` does.
    """
    added = StructType.fromDDL(outputs)
    kept = [c for c in df.columns if c not in added.names and (keep_text or c != text)]
    rows = df.select(F.col(text).cast("string").alias("_text"), *[F.col(f"`{c}`") for c in kept])
    schema = StructType(rows.schema.fields[1:] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(0), most):
                made = function([x.decode("utf-8", "replace") for x in texts])
                rest = [batch.column(i).slice(first, len(texts)) for i in range(1, batch.num_columns)]
                yield pa.RecordBatch.from_arrays([*rest, *made], names=schema.names)

    return rows.mapInArrow(run, schema)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a key belongs to the fold that models never learn from; a null key does."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(True))


def _usable(labels: DataFrame, label: str) -> DataFrame:
    return labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Every labelled text: ``text``, ``label``.

    Labels grow with the documents, so both are shuffled and none is sent whole to the executors.
    """
    return documents.select("doc_id", "text").join(_usable(labels, label).hint("merge"), "doc_id").select("text", "label")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` labelled texts (all, if fewer), chosen by a hash of their id: ``text``, ``label``.

    Only the sampled labels, whose number is bounded, are sent to all executors;
    the documents are not shuffled.
    """
    usable = _usable(labels, label)
    total = max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < most) if total > most else usable
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

"""Labelled documents for training, and the split that keeps test documents out of it."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_SHARE = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % TEST_SHARE == 0, F.lit(False))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, features: Callable[[pa.Array], list[bytes]]
) -> pa.Table:
    """label and features of at most `rows` labelled documents that are not held out.

    The rows are those with the least hash of their doc_id, so any subset of ids is as likely as
    any other. Features are made where the texts are; only they and the labels are returned.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .dropna()
        .filter(~held_out())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array(features(batch["text"]), pa.binary())],
                ["doc_id", "label", "features"],
            )

    found = texts.mapInArrow(extract, "doc_id bigint, label int, features binary").toArrow()
    return found.sort_by("doc_id")


def text_slices(batch: pa.RecordBatch, limit: int = 4 << 20):
    """Cut a batch into slices of at most `limit` bytes, or of one row where that is longer."""
    size = max(1, int(limit // max(1.0, batch.nbytes / max(1, batch.num_rows))))
    for a in range(0, batch.num_rows, size):
        yield batch.slice(a, size)

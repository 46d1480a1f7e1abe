"""Text quality by a vote of the nearest labelled documents in a latent-semantic space.

A document is a vector of hashed byte trigrams plus a few terms for words that repeat the one
before them. Terms are weighted by their rarity and reduced to `DIMENSIONS` latent directions by a
singular value decomposition of a bounded labelled sample. The labelled vectors are broadcast,
and every document is compared with all of them in blocks of exact cosine products.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from relgate.llm import kernels
from relgate.llm.labels import held_out, text_slices, training_sample

LABELLED_ROWS = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
TRIGRAMS = 2032
REPEATS = 16
THRESHOLD = 0.3
BLOCK = 512

SCORES = "doc_id bigint, held_out boolean, score double, predicted int"


def term_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte trigrams, then unary bins of the share of repeated words."""
    data, offsets = kernels.text_bytes(texts)
    rows = len(offsets) - 1
    counts = np.zeros((rows, TRIGRAMS + REPEATS), np.float32)
    letters = kernels.LOWER[data].astype(np.uint32)
    upper = (data >= 65) & (data <= 90)
    letters += upper.astype(np.uint32) << np.uint32(8)
    if len(letters) > 2:
        grams = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1]) * np.uint32(0x85EBCA6B) + letters[2:]
        grams ^= grams >> np.uint32(15)
        grams *= np.uint32(0xC2B2AE35)
        slot = ((grams >> np.uint32(16)) * np.uint32(TRIGRAMS) >> np.uint32(16)).astype(np.int32)
        for i in range(rows):
            counts[i, :TRIGRAMS] = np.bincount(slot[offsets[i] : max(offsets[i], offsets[i + 1] - 2)], minlength=TRIGRAMS)
    starts, ends, row = kernels.find_words(data, offsets)
    words = kernels.hash_ranges(data, starts, ends)
    same = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    total = np.bincount(row, minlength=rows)
    share = np.bincount(row[1:][same], minlength=rows) / np.maximum(total, 1)
    counts[:, TRIGRAMS:] = share[:, None] * 32 > np.arange(1, REPEATS + 1)
    return counts


def _weights(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Rarity-weighted term vectors of length 1; a text without terms stays zero. Trigrams count
    relative to the text's length, so a long text resembles a short one of its kind."""
    counts = counts.astype(np.float32)
    grams = counts[:, :TRIGRAMS]
    weighted = np.concatenate(
        [np.sqrt(grams / np.maximum(grams.sum(1, keepdims=True), 1)), counts[:, TRIGRAMS:] / REPEATS], 1
    ) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


class NeighbourModel:
    """Latent vectors of labelled documents, and the projection into their space."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int):
        self.prior = float(labels.mean()) if len(labels) else 0.5
        self.neighbours = min(neighbours, len(labels))
        self.labels = labels.astype(np.float32)
        if not len(labels):
            return
        blocks = [counts[a : a + BLOCK] for a in range(0, len(counts), BLOCK)]
        present = sum((part > 0).sum(0) for part in blocks)
        self.rarity = (1 + np.log((1 + len(counts)) / (1 + present))).astype(np.float32)
        self.centre = sum(_weights(part, self.rarity).sum(0) for part in blocks) / np.float32(len(counts))
        # The covariance is summed block by block, so the weighted terms of all rows never exist at once.
        spread = np.zeros((counts.shape[1],) * 2, np.float32)
        for part in blocks:
            terms = _weights(part, self.rarity) - self.centre
            spread += terms.T @ terms
        values, vectors = np.linalg.eigh(spread)
        self.axes = np.ascontiguousarray(vectors[:, np.argsort(-values)[:dimensions]], np.float32)
        self.vectors = np.concatenate([self._latent(part) for part in blocks])

    def _latent(self, counts: np.ndarray) -> np.ndarray:
        latent = (_weights(counts, self.rarity) - self.centre) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray, block: int = BLOCK) -> np.ndarray:
        """The mean label of the nearest neighbours, weighted by their similarity."""
        scores = np.full(len(counts), self.prior)
        if not self.neighbours:
            return scores
        for a in range(0, len(counts), block):
            part = counts[a : a + block]
            cosine = self._latent(part) @ self.vectors.T
            near = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, : self.neighbours]
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6) ** 4
            vote = (weight * self.labels[near]).sum(1) / weight.sum(1)
            scores[a : a + block] = np.where(part[:, :TRIGRAMS].any(1), vote, self.prior)
        return np.clip(scores, 0, 1)


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = LABELLED_ROWS,
    dimensions: int = DIMENSIONS, neighbours: int = NEIGHBOURS,
) -> NeighbourModel:
    """Fit on at most `rows` labelled documents; held-out ones are never read."""
    features = lambda texts: [zlib.compress(c.astype(np.float16), 1) for c in np.minimum(term_counts(texts), 60000)]
    sample = training_sample(docs, labels, label, rows, features)
    counts = np.empty((len(sample), TRIGRAMS + REPEATS), np.float16)
    for i, row in enumerate(sample["features"]):
        counts[i] = np.frombuffer(zlib.decompress(row.as_buffer()), np.float16)
    return NeighbourModel(counts, sample["label"].to_numpy(), dimensions, neighbours)


def score_quality(docs: DataFrame, model: NeighbourModel, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: better) and predicted (1 from the threshold on).

    One row for each input row. A null or very short text gets the share of good labels in the
    sample; an empty table gives an empty result. Columns beside doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for part in text_slices(batch):
                scores = shared.value.score(term_counts(part["text"]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"],
                )

    texts = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").withColumn("held_out", held_out())
    return texts.mapInArrow(score, SCORES)


def good_documents(docs: DataFrame, model: NeighbourModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score_quality would predict as good, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(shared.value.score(term_counts(part["text"])) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Quality of all documents in `path`, learned from its labels."""
    docs = spark.read.parquet(f"{path.rstrip('/')}/documents.parquet")
    return score_quality(docs, train(docs, spark.read.parquet(f"{path.rstrip('/')}/labels.parquet")))

"""Toxicity of texts by a convolutional classifier over hashed word embeddings.

A word's embedding is the sum of rows picked by two hashes of the word and by hashes of its first
four and six bytes, so unseen words resemble known ones with the same beginning. Filters over one,
two and three neighbouring words keep their strongest response in the whole text, and a logistic
layer weighs these. Everything is trained in numpy on a bounded labelled sample.

The decision threshold is calibrated for each language, which is guessed from the text's own
function words. Scores are shifted so that each language's threshold is at 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from relgate.llm import kernels
from relgate.llm.labels import held_out, text_slices, training_sample

LABELLED_ROWS = 6000
BUCKETS = 1 << 15
EMBEDDING = 16
FILTERS = 12
WIDTHS = (1, 2, 3)
EPOCHS = 12
PREFIXES = (4, 6)
PARTS = 2 + len(PREFIXES)

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": ("the", "and", "of", "that", "with"),
    "de": ("der", "die", "das", "und", "nicht"),
    "fr": ("le", "les", "et", "des", "dans"),
    "es": ("el", "los", "y", "que", "del"),
}

SCORES = "doc_id bigint, held_out boolean, score double, predicted int"


def _word_hashes(words: list[str]) -> np.ndarray:
    data, offsets = kernels.text_bytes(pa.array(words))
    starts, ends, _ = kernels.find_words(data, offsets)
    return kernels.hash_ranges(data, starts, ends)


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of every word (PARTS columns), the offset of each text, its language.

    Words lose punctuation at their ends and are taken in lower case.
    """
    data, offsets = kernels.text_bytes(texts)
    letters = kernels.LOWER[data]
    mark = ((letters < 97) | (letters > 122)) & (letters < 128) & ((letters < 48) | (letters > 57))
    letters = np.where(mark, np.uint8(0x20), letters)
    starts, ends, row = kernels.find_words(letters, offsets)
    word = kernels.hash_ranges(letters, starts, ends)
    parts = [word % np.uint64(BUCKETS), (word >> np.uint64(32)) % np.uint64(BUCKETS)]
    for length in PREFIXES:
        parts.append(kernels.hash_ranges(letters, starts, np.minimum(starts + length, ends)) % np.uint64(BUCKETS))
    rows = np.stack(parts, 1).astype(np.int32) + np.arange(PARTS, dtype=np.int32) * BUCKETS
    hits = [np.bincount(row[np.isin(word, _word_hashes(list(w)))], minlength=len(offsets) - 1) for w in FUNCTION_WORDS.values()]
    return rows, np.searchsorted(row, np.arange(len(offsets))), np.argmax(hits, axis=0)


class ConvolutionalModel:
    """Embeddings, filters and the logistic layer, with a threshold for each language."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.table = draw.normal(0, 0.1, (PARTS * BUCKETS + 1, EMBEDDING)).astype(np.float32)
        self.table[-1] = 0
        self.filters = [draw.normal(0, 0.3, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = draw.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = 0.0
        self.shift = np.zeros(len(FUNCTION_WORDS))

    def _embed(self, rows: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Summed embeddings, with padding behind each text so that every filter fits in."""
        pad = max(WIDTHS)
        sizes = np.diff(cuts)
        begins = cuts[:-1] + pad * np.arange(len(sizes))
        padded = np.full((len(rows) + pad * len(sizes), PARTS), len(self.table) - 1, np.int32)
        padded[np.arange(len(rows)) + np.repeat(pad * np.arange(len(sizes)), sizes)] = rows
        embedded = self.table[padded[:, 0]]
        for k in range(1, PARTS):
            embedded += self.table[padded[:, k]]
        return embedded, begins, padded

    def _responses(self, embedded: np.ndarray):
        for width, filters in zip(WIDTHS, self.filters):
            last = len(embedded) - width + 1
            yield sum(embedded[j : last + j] @ filters[j] for j in range(width))

    def logits(self, rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        if len(cuts) < 2:
            return np.zeros(0)
        embedded, begins, _ = self._embed(rows, cuts)
        ends = begins + np.diff(cuts) + 1
        spans = np.stack([begins, ends], 1).ravel()
        pooled = np.concatenate([np.maximum.reduceat(r, np.minimum(spans, len(r) - 1))[::2] for r in self._responses(embedded)], 1)
        return np.tanh(pooled) @ self.weights + self.bias

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int, seed: int = 7, rate: float = 0.05, batch: int = 32):
        """Adaptive gradient steps; the gradient flows only through each filter's strongest place."""
        draw = np.random.default_rng(seed)
        seen = {id(a): np.full_like(a, 1e-2) for a in (self.table, self.weights, *self.filters)}
        share = max(float(labels.mean()), 1e-3)

        def step(values, at, gradient):
            seen[id(values)][at] += gradient**2
            values[at] -= rate * gradient / np.sqrt(seen[id(values)][at])

        for _ in range(epochs):
            order = draw.permutation(len(texts))
            for a in range(0, len(order), batch):
                pick = order[a : a + batch]
                embedded, begins, padded = self._embed(
                    np.concatenate([texts[i] for i in pick]), np.cumsum([0, *(len(texts[i]) for i in pick)])
                )
                responses = list(self._responses(embedded))
                best = np.array(
                    [[b + r[b : b + len(texts[i]) + 1].argmax(0) for r in responses] for b, i in zip(begins, pick)]
                )  # text, width, filter
                pooled = np.tanh(np.stack([np.take_along_axis(r, best[:, k], 0) for k, r in enumerate(responses)], 1))
                flat = pooled.reshape(len(pick), -1)
                error = 1 / (1 + np.exp(-(flat @ self.weights + self.bias))) - labels[pick]
                error *= np.where(labels[pick] == 1, 0.5 / share, 0.5 / (1 - share + 1e-3)) / len(pick)
                inner = (error[:, None] * self.weights).reshape(pooled.shape) * (1 - pooled**2)
                step(self.weights, slice(None), flat.T @ error)
                self.bias -= rate * float(error.sum())
                change = np.zeros_like(embedded)
                for k, width in enumerate(WIDTHS):
                    gradient = np.zeros_like(self.filters[k])
                    for j in range(width):
                        at = best[:, k] + j
                        gradient[j] = np.einsum("tfe,tf->ef", embedded[at], inner[:, k])
                        np.add.at(change, at, inner[:, k][:, :, None] * self.filters[k][j].T)
                    step(self.filters[k], slice(None), gradient)
                used = np.unique(best + 0)
                used = np.unique(np.concatenate([used + j for j in range(max(WIDTHS))]))
                used = used[used < len(change)]
                rows, inverse = np.unique(padded[used].ravel(), return_inverse=True)
                gradient = np.zeros((len(rows), EMBEDDING), np.float32)
                np.add.at(gradient, inverse, np.repeat(change[used], PARTS, axis=0))
                step(self.table, rows, gradient)
                self.table[-1] = 0

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, languages: np.ndarray) -> None:
        """For each language the threshold with the best F1; with few toxic texts, that of all."""

        def best(x, y):
            order = np.argsort(-x, kind="stable")
            hits = np.cumsum(y[order])
            f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
            k = int(np.argmax(f1))
            return (x[order[k]] + x[order[min(k + 1, len(y) - 1)]]) / 2

        if not 0 < labels.sum() < len(labels):
            return
        self.shift[:] = best(logits, labels)
        for k in range(len(self.shift)):
            own = languages == k
            if labels[own].sum() >= 10:
                self.shift[k] = best(logits[own], labels[own])

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, cuts, languages = encode(texts)
        return 1 / (1 + np.exp(-np.clip(self.logits(rows, cuts) - self.shift[languages], -30, 30)))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = LABELLED_ROWS, epochs: int = EPOCHS) -> ConvolutionalModel:
    """Fit on at most `rows` labelled documents; a fifth of them sets the thresholds instead."""

    def features(texts):
        found, cuts, languages = encode(texts)
        return [int(k).to_bytes(4, "little") + found[a:z].tobytes() for a, z, k in zip(cuts[:-1], cuts[1:], languages)]

    sample = training_sample(docs, labels, label, rows, features)
    texts = [np.frombuffer(x.as_buffer(), np.int32) for x in sample["features"]]
    languages = np.array([t[0] for t in texts], np.int64)
    texts, marks = [t[1:].reshape(-1, PARTS) for t in texts], sample["label"].to_numpy()
    model = ConvolutionalModel()
    if len(texts):
        tune = np.arange(len(texts)) % 5 == 4
        model.fit([t for t, out in zip(texts, tune) if not out], marks[~tune], epochs)
        logits = [model.logits(texts[i], np.array([0, len(texts[i])]))[0] for i in np.flatnonzero(tune)]
        model.calibrate(np.array(logits), marks[tune], languages[tune])
    return model


def score_toxicity(docs: DataFrame, model: ConvolutionalModel) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: more toxic) and predicted (1 from 0.5 on).

    Whole texts are scored. One row for each input row; a null or empty text is scored from the
    padding alone; an empty table gives an empty result. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for part in text_slices(batch, 1 << 20):
                scores = shared.value.score(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"],
                )

    texts = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").withColumn("held_out", held_out())
    return texts.mapInArrow(score, SCORES)


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of all documents in `path`, learned from its labels."""
    docs = spark.read.parquet(f"{path.rstrip('/')}/documents.parquet")
    return score_toxicity(docs, train(docs, spark.read.parquet(f"{path.rstrip('/')}/labels.parquet")))

"""Questions from groups of documents to hashed buckets, and the answers.

Several operators must know which pieces of a document also occur in others. Documents are dealt
into evenly sized *chunks*. Each chunk sends every distinct piece once, packed into one binary
value for each *bucket* of the hash range, however many of its documents hold it; so a piece that
a third of all documents share reaches its bucket once for each chunk. The bucket answers each
chunk in the same order. Chunks and buckets grow in number with the text, never in size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.llm import kernels

CHUNK_BYTES = 8 << 20
LAST_ID = (1 << 63) - 1

KEYS = "bucket int, chunk int, keys binary, several binary"
SHARED = "chunk int, bucket int, shared binary"


def in_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """doc_id, text and chunk of every document, and the number of chunks.

    A missing doc_id counts as the largest one. One pass over the text lengths sets the number.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, math.ceil(total / chunk_bytes))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    return texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")), chunks


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of evenly spread 64-bit keys; it never falls as the key grows."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def distinct_keys(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and whether more than one document has each."""
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    first = np.zeros(len(keys), dtype=bool)
    changes = np.zeros(len(keys), dtype=bool)
    if len(keys):
        first[0] = True
        first[1:] = keys[1:] != keys[:-1]
        changes[1:] = ~first[1:] & (docs[1:] != docs[:-1])
    at = np.flatnonzero(first)
    return keys[at], np.logical_or.reduceat(changes, at) if len(at) else changes


def ask(chunk: int, keys: np.ndarray, several: np.ndarray, buckets: int) -> pa.Table:
    """A chunk's question: its distinct keys, cut into one row for each bucket that has any.

    Within a bucket 32 bits of each key are enough: a chance match only makes a piece count as
    shared that is not, which later exact steps find out.
    """
    bucket = bucket_of(keys, buckets)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    used = np.flatnonzero(cuts[1:] > cuts[:-1])
    low = keys.astype(np.uint32)
    return pa.table(
        {
            "bucket": pa.array(used.astype(np.int32)),
            "chunk": pa.array(np.full(len(used), chunk, np.int32)),
            "keys": pa.array([low[cuts[b] : cuts[b + 1]].tobytes() for b in used], pa.binary()),
            "several": pa.array([np.packbits(several[cuts[b] : cuts[b + 1]]).tobytes() for b in used], pa.binary()),
        }
    )


def _meet(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all keys that a bucket was asked: how many chunks have each, whether more than one
    document has it, and where each chunk's keys begin."""
    parts = [np.frombuffer(k.as_buffer(), np.uint32) for k in asked["keys"]]
    flags = [np.unpackbits(np.frombuffer(s.as_buffer(), np.uint8))[: len(k)] for s, k in zip(asked["several"], parts)]
    keys, shared = np.concatenate(parts), np.concatenate(flags).astype(bool)
    order = np.argsort(keys)
    heads = kernels.run_starts(keys[order])
    sizes = np.diff(np.append(heads, len(keys)))
    chunks = np.empty(len(keys), np.int64)
    chunks[order] = np.repeat(sizes, sizes)
    return chunks, shared | (chunks > 1), np.cumsum([0, *map(len, parts)])


def _reply(asked: pa.Table, cuts: np.ndarray, encode) -> pa.Table:
    replies = pa.array([encode(slice(a, b)).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
    return pa.table({"chunk": asked["chunk"], "bucket": asked["bucket"], "shared": replies})


def answer(asked: pa.Table) -> pa.Table:
    """A bucket's answer: one bit for each asked key, set if more than one document has it."""
    _, shared, cuts = _meet(asked)
    return _reply(asked, cuts, lambda span: np.packbits(shared[span]))


def answer_frequency(asked: pa.Table) -> pa.Table:
    """A bucket's answer: one byte for each asked key, 0 if only one document has it, else one more
    than the binary logarithm of the number of chunks that have it."""
    chunks, shared, cuts = _meet(asked)
    classes = np.where(shared, np.log2(chunks).astype(np.uint8) + 1, 0).astype(np.uint8)
    return _reply(asked, cuts, lambda span: classes[span])


def _read(keys: np.ndarray, buckets: int, answers: pa.Table, decode) -> np.ndarray:
    cuts = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
    out = np.zeros(len(keys), np.uint8)
    for b, reply in zip(answers["bucket"].to_pylist(), answers["shared"]):
        a, z = cuts[b], cuts[b + 1]
        out[a:z] = decode(np.frombuffer(reply.as_buffer(), np.uint8))[: z - a]
    return out


def read_answer(keys: np.ndarray, buckets: int, answers: pa.Table) -> np.ndarray:
    """Which of a chunk's distinct keys (as it asked them) more than one document has."""
    return _read(keys, buckets, answers, np.unpackbits).astype(bool)


def read_frequency(keys: np.ndarray, buckets: int, answers: pa.Table) -> np.ndarray:
    """The frequency class of each of a chunk's distinct keys, as `answer_frequency` gave it."""
    return _read(keys, buckets, answers, lambda classes: classes)

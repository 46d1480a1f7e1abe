"""Removal of word windows that an earlier document already has, by super-k-mer partitioning.

Every window of `WINDOW` words has a *minimiser*, the least hash among its runs of `MINIMISER`
words. Equal windows have equal minimisers, and neighbouring windows mostly share theirs, so a
stretch of them travels as one packed string to the minimiser's bucket. There all windows of all
strings are sorted, which brings equal ones together and gives the smallest doc_id of each.

1. Each chunk of documents asks which of its minimisers other documents have too, and how widely.
2. It sends the packed strings of those alone, each distinct string once.
3. The buckets sort the windows and return the repeated ones with their first document.
4. Each chunk marks the words that such windows cover, and drops them.

Where a widely shared passage ends, every document goes on with words of its own. The windows there
all differ but have one minimiser, and their number grows with the copies. So the windows of a
minimiser that many chunks have travel one by one, to buckets that the whole window chooses.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm import exchange, kernels

WINDOW = 13
MINIMISER = 6
SPREAD_FROM = 16  # chunks that have a minimiser before its windows spread over all buckets

STRINGS = "bucket int, chunk int, texts binary, words binary, first_doc binary, last_doc binary"
REPEATS = "chunk int, windows binary, first_doc binary"
RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string"


class _Windows:
    """Words, windows and minimisers of a table of documents."""

    def __init__(self, docs: pa.Table, window: int, minimiser: int):
        self.doc_ids = docs["doc_id"].to_numpy()
        self.data, self.offsets = kernels.text_bytes(docs["text"])
        self.starts, self.ends, self.row = kernels.find_words(self.data, self.offsets)
        self.words = kernels.hash_ranges(self.data, self.starts, self.ends)
        n = max(0, len(self.words) - window + 1)
        self.at = np.flatnonzero(self.row[:n] == self.row[window - 1 :]) if n else np.zeros(0, np.int64)
        pieces = kernels.hash_windows(self.words, minimiser)
        self.minimisers = kernels.sliding_min(pieces, window - minimiser + 1)[self.at]
        self.docs = self.doc_ids[self.row[self.at]]


def _ask(docs: pa.Table, buckets: int, window: int, minimiser: int) -> pa.Table:
    found = _Windows(docs, window, minimiser)
    first = kernels.run_starts(found.minimisers, found.docs)
    keys, several = exchange.distinct_keys(kernels.mix(found.minimisers[first]), found.docs[first])
    return exchange.ask(docs["chunk"][0].as_py(), keys, several, buckets)


def _send(docs: pa.Table, answers: pa.Table, buckets: int, window: int, minimiser: int, spread_from: int) -> pa.Table:
    """The packed strings of all windows whose minimiser is shared, each distinct one once."""
    schema = pa.schema(
        [("bucket", pa.int32()), ("chunk", pa.int32()), *((n, pa.binary()) for n in ("texts", "words", "first_doc", "last_doc"))]
    )
    if not docs.num_rows:
        return schema.empty_table()
    found = _Windows(docs, window, minimiser)
    mixed = kernels.mix(found.minimisers)
    keys = np.unique(mixed)
    frequency = exchange.read_frequency(keys, buckets, answers)[np.searchsorted(keys, mixed)] if len(keys) else keys
    use = np.flatnonzero(frequency)
    if not len(use):
        return schema.empty_table()
    at, key = found.at[use], mixed[use]
    wide = frequency[use] > np.log2(spread_from)
    key[wide] = kernels.mix(kernels.hash_windows(found.words, window)[at[wide]])
    # A string is a stretch of neighbouring windows with one minimiser; long ones are cut so
    # that texts which repeat one word do not make strings without bound.
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (key[1:] != key[:-1]) | (found.docs[use][1:] != found.docs[use][:-1])
    begins = np.flatnonzero(new)
    within = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
    begins = np.flatnonzero(within % window == 0)
    size = np.diff(np.append(begins, len(at))) + window - 1
    first_word, docs_of = at[begins], found.docs[use][begins]
    string = kernels.hash_ranges(found.words, first_word, first_word + size)
    order = np.lexsort((docs_of, string))
    heads = kernels.run_starts(string[order])
    low = docs_of[order][heads]
    high = np.maximum.reduceat(docs_of[order], heads)
    pick = order[heads]
    bucket = exchange.bucket_of(key[begins][pick], buckets)
    order = np.argsort(bucket, kind="stable")
    pick, bucket, low, high = pick[order], bucket[order], low[order], high[order]
    packed, place = kernels.pack_words(found.data, found.starts, found.ends)
    rows = []
    cuts = np.append(kernels.run_starts(bucket), len(bucket))
    for a, z in zip(cuts[:-1], cuts[1:]):
        w, n = first_word[pick[a:z]], size[pick[a:z]]
        text = packed[kernels.ragged(place[w], place[w + n] - place[w])]
        rows.append(
            {
                "bucket": int(bucket[a]),
                "chunk": docs["chunk"][0].as_py(),
                "texts": text.tobytes(),
                "words": n.astype(np.uint32).tobytes(),
                "first_doc": low[a:z].tobytes(),
                "last_doc": high[a:z].tobytes(),
            }
        )
    return pa.Table.from_pylist(rows, schema)


def _sort_windows(strings: pa.Table, window: int) -> pa.Table:
    """Sort all windows of a bucket; return to each chunk the repeated ones it has to act on."""
    chunks = strings["chunk"].to_numpy()
    numbers = [np.frombuffer(x.as_buffer(), np.uint32).astype(np.int64) for x in strings["words"]]
    size = np.concatenate(numbers)
    low = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in strings["first_doc"]])
    high = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in strings["last_doc"]])
    chunk = np.repeat(chunks, [len(x) for x in numbers])
    data, offsets = kernels.text_bytes(strings["texts"], b"")
    starts, ends, _ = kernels.find_words(data, offsets)
    string = np.repeat(np.arange(len(size)), size - window + 1)
    at = kernels.ragged(np.cumsum(size) - size, size - window + 1)
    # Two independent 64-bit hashes stand for the words of a window in the sort.
    prints = []
    for base in kernels.BASES:
        words = kernels.hash_ranges(data, starts, ends, base)
        prints.append(kernels.hash_windows(words, window, base)[at])
    order = np.lexsort((prints[1], prints[0]))
    heads = kernels.run_starts(prints[0][order], prints[1][order])
    first = np.minimum.reduceat(low[string][order], heads)
    first = np.repeat(first, np.diff(np.append(heads, len(order))))
    late = high[string][order] > first
    name, first, chunk = prints[0][order][late], first[late], chunk[string][order][late]
    order = np.argsort(chunk, kind="stable")
    name, first, chunk = name[order], first[order], chunk[order]
    cuts = np.append(kernels.run_starts(chunk), len(chunk))
    rows = []
    for a, z in zip(cuts[:-1], cuts[1:]):
        once, pick = np.unique(name[a:z], return_index=True)
        rows.append({"chunk": int(chunk[a]), "windows": once.tobytes(), "first_doc": first[a:z][pick].tobytes()})
    return pa.Table.from_pylist(rows, pa.schema([("chunk", pa.int32()), ("windows", pa.binary()), ("first_doc", pa.binary())]))


def _remove(docs: pa.Table, repeats: pa.Table, window: int, minimiser: int, with_text: bool) -> pa.Table:
    """Drop the covered words of a chunk's documents."""
    found = _Windows(docs, window, minimiser)
    gone = np.zeros(len(found.words), dtype=bool)
    if repeats.num_rows and len(found.at):
        name = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in repeats["windows"]])
        first = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in repeats["first_doc"]])
        order = np.argsort(name)
        name, first = name[order], first[order]
        own = kernels.hash_windows(found.words, window)[found.at]
        place = np.minimum(np.searchsorted(name, own), len(name) - 1)
        hit = (name[place] == own) & (first[place] < found.docs)
        gone = kernels.covered(found.at[hit], window, len(gone))
    rows = docs.num_rows
    kept = np.flatnonzero(~gone)
    packed, place = kernels.pack_words(found.data, found.starts[kept], found.ends[kept])
    cuts = place[np.searchsorted(found.row[kept], np.arange(rows + 1))]
    texts = [packed[a : max(a, z - 1)] for a, z in zip(cuts[:-1], cuts[1:])]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.bincount(found.row, minlength=rows).astype(np.int64),
            "n_removed": np.bincount(found.row[gone], minlength=rows).astype(np.int64),
            "kept_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
            "kept_text": pa.array([t.tobytes().decode("utf-8") for t in texts] if with_text else [None] * rows, pa.string()),
        }
    )


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW,
    minimiser: int = MINIMISER,
    with_text: bool = True,
    spread_from: int = SPREAD_FROM,
) -> DataFrame:
    """Remove every word covered by a window of words that also starts in an earlier document.

    Takes doc_id and text, ignores other columns, and returns one row for each input row: doc_id,
    n_words, n_removed, kept_sha256 (of the kept words joined by one space) and kept_text (null
    unless with_text). Windows are judged on the input. A null text has no words; rows without a
    doc_id come after all others; rows with one doc_id never remove from each other; an empty
    table gives an empty result. spread_from moves work between tasks and never changes the result.
    """
    texts, chunks = exchange.in_chunks(docs)
    buckets = chunks
    asked = texts.groupBy("chunk").applyInArrow(lambda t: _ask(t, buckets, window, minimiser), exchange.KEYS)
    shared = asked.groupBy("bucket").applyInArrow(exchange.answer_frequency, exchange.SHARED)
    strings = (
        texts.groupBy("chunk")
        .cogroup(shared.groupBy("chunk"))
        .applyInArrow(lambda t, s: _send(t, s, buckets, window, minimiser, spread_from), STRINGS)
    )
    repeats = strings.groupBy("bucket").applyInArrow(lambda s: _sort_windows(s, window), REPEATS)
    kept = (
        texts.groupBy("chunk")
        .cogroup(repeats.groupBy("chunk"))
        .applyInArrow(lambda t, r: _remove(t, r, window, minimiser, with_text), RESULT)
    )
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(exchange.LAST_ID)))


def window_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Word counts and digests of all documents in `path` without their repeated windows."""
    docs = spark.read.parquet(f"{path.rstrip('/')}/documents.parquet")
    return remove_repeated_windows(docs, with_text=False).drop("kept_text")

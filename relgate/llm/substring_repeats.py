"""Repeated substrings across documents, from the common-prefix intervals of suffix arrays.

Texts are bytes. Each window of `WINDOW` bytes has an anchor, the least hash among its runs of
`ANCHOR` bytes; equal windows have equal anchors. A stretch of windows with one anchor is a
*segment*, at most `WINDOW - ANCHOR + 1` windows long. Segments whose anchor other documents have
too meet in the anchor's bucket, each distinct one once for each chunk of documents.

A bucket sorts the suffixes of its distinct segments into a suffix array with the lengths of
common prefixes. One scan with a stack yields every interval of suffixes that share at least
`WINDOW` bytes; an interval is a *maximal repeat* if the bytes before its suffixes differ. Each
comes with all its occurrences, and the bytes it covers outside its first document are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm import exchange, kernels

WINDOW = 50
ANCHOR = 20
SLICE = 1 << 20

SEGMENTS = "bucket int, chunk int, texts binary, sizes binary, first_doc binary, last_doc binary"
REPEATS = "chunk int, segment binary, span binary, first_doc binary"
REMOVED = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
OCCURRENCES = "repeat_id bigint, length int, first_doc bigint, doc_id bigint, start bigint"


def _slices(offsets: np.ndarray):
    """Ranges of rows with about SLICE bytes together."""
    a = 0
    while a < len(offsets) - 1:
        z = max(a + 1, int(np.searchsorted(offsets, offsets[a] + SLICE)))
        yield a, min(z, len(offsets) - 1)
        a = z


def anchor_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` bytes, by its first position, from words of 8 bytes."""
    if width < 8:
        raise ValueError("an anchor has at least 8 bytes")
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    words = np.empty(len(data) - 7, np.uint64)
    for k in range(min(8, len(words))):
        words[k::8] = np.frombuffer(data, "<u8", (len(words) - k + 7) // 8, k)
    out = words[:n] * np.uint64(kernels.BASES[0])
    for shift in [*range(8, width - 8, 8), width - 8]:
        out ^= out >> np.uint64(32)
        out += words[shift : shift + n]
        out *= np.uint64(kernels.BASES[1])
    out ^= out >> np.uint64(29)
    return out


class _Segments:
    """Segments of all texts of a chunk: start, size in bytes, anchor key and row."""

    def __init__(self, docs: pa.Table, window: int, anchor: int):
        self.doc_ids = docs["doc_id"].to_numpy()
        self.data, self.offsets = kernels.text_bytes(docs["text"], b"")
        longest = window - anchor + 1
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for a, z in _slices(self.offsets):
            origin = self.offsets[a]
            least = kernels.sliding_min(anchor_hashes(self.data[origin : self.offsets[z]], anchor), longest)
            begin, end = self.offsets[a:z] - origin, self.offsets[a + 1 : z + 1] - origin - window + 1
            if not len(least):
                continue
            new = np.ones(len(least), bool)
            new[1:] = least[1:] != least[:-1]
            new[begin[begin < len(least)]] = True
            starts = np.flatnonzero(new)
            row = np.searchsorted(begin, starts, "right") - 1
            windows = np.minimum(np.append(starts[1:], len(least)), end[row]) - starts
            use = windows > 0
            starts, row, windows = starts[use], row[use], windows[use]
            # Texts that repeat a few bytes have long stretches with one anchor; cut them.
            parts = -(-windows // longest)
            which = np.repeat(np.arange(len(parts)), parts)
            shift = longest * kernels.ragged(np.zeros(len(parts), np.int64), parts)
            size = np.minimum(windows[which] - shift, longest) + window - 1
            found.append((starts[which] + shift + origin, size, kernels.mix(least[starts[which]]), row[which] + a))
        self.starts, self.sizes, self.keys, self.rows = map(np.concatenate, zip(*found))
        self.docs = self.doc_ids[self.rows]

    def keep(self, use: np.ndarray) -> None:
        self.starts, self.sizes, self.keys, self.rows, self.docs = (
            x[use] for x in (self.starts, self.sizes, self.keys, self.rows, self.docs)
        )

    def names(self) -> np.ndarray:
        return kernels.hash_ranges(self.data, self.starts, self.starts + self.sizes)


def _ask(docs: pa.Table, buckets: int, window: int, anchor: int) -> pa.Table:
    found = _Segments(docs, window, anchor)
    keys, several = exchange.distinct_keys(found.keys, found.docs)
    return exchange.ask(docs["chunk"][0].as_py(), keys, several, buckets)


def _schema(ddl: str) -> pa.Schema:
    types = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _send(docs: pa.Table, answers: pa.Table, buckets: int, window: int, anchor: int) -> pa.Table:
    """The distinct segments of a chunk whose anchor is shared, with their first and last document."""
    if not docs.num_rows or not answers.num_rows:
        return _schema(SEGMENTS).empty_table()
    found = _Segments(docs, window, anchor)
    order = np.argsort(found.keys)
    heads = kernels.run_starts(found.keys[order])
    shared = np.empty(len(order), bool)
    answer = exchange.read_answer(found.keys[order[heads]], buckets, answers)
    shared[order] = np.repeat(answer, np.diff(np.append(heads, len(order))))
    found.keep(shared)
    if not len(found.keys):
        return _schema(SEGMENTS).empty_table()
    name = found.names()
    order = np.argsort(name)
    heads = kernels.run_starts(name[order])
    docs_of = found.docs[order]
    first, last = np.minimum.reduceat(docs_of, heads), np.maximum.reduceat(docs_of, heads)
    pick = order[heads]
    bucket = exchange.bucket_of(found.keys[pick], buckets)
    order = np.argsort(bucket, kind="stable")
    pick, first, last, bucket = pick[order], first[order], last[order], bucket[order]
    cuts = np.append(kernels.run_starts(bucket), len(bucket))
    rows = []
    for a, z in zip(cuts[:-1], cuts[1:]):
        p = pick[a:z]
        rows.append(
            {
                "bucket": int(bucket[a]),
                "chunk": docs["chunk"][0].as_py(),
                "texts": found.data[kernels.ragged(found.starts[p], found.sizes[p])].tobytes(),
                "sizes": found.sizes[p].astype(np.int32).tobytes(),
                "first_doc": first[a:z].tobytes(),
                "last_doc": last[a:z].tobytes(),
            }
        )
    return pa.Table.from_pylist(rows, _schema(SEGMENTS))


def suffix_array(data: np.ndarray, ends: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes data[start:end] and the common prefix of each with the one before.

    No suffix may be longer than depth. Bytes count from 1, so that an end sorts first.
    """
    padded = np.concatenate([data.astype(np.int16) + 1, np.zeros(depth, np.int16)])
    sizes = ends - starts
    # Most suffixes differ early: sort by the first bytes, then only those still equal by the rest.
    view = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(depth + 8, np.uint8)]), 8)
    order, same = np.arange(len(starts)), np.zeros(len(starts), bool)
    group = np.zeros(len(starts), np.int64)
    todo = np.arange(len(starts))
    for at in range(0, depth, 8):
        if not len(todo):
            break
        own = order[todo]
        word = np.ascontiguousarray(view[np.minimum(starts[own] + at, len(data))]).view(">u8").ravel().astype(np.uint64)
        left = np.clip(sizes[own] - at, 0, 8)
        word = np.where(left == 8, word, word & ~(np.uint64(0xFFFFFFFFFFFFFFFF) >> (8 * np.minimum(left, 7)).astype(np.uint64)))
        rank = np.lexsort((left, word, group[todo]))
        order[todo] = own[rank]
        word, left, cell = word[rank], left[rank], group[todo]
        new = np.ones(len(todo), bool)
        new[1:] = (word[1:] != word[:-1]) | (left[1:] != left[:-1]) | (cell[1:] != cell[:-1])
        group[todo] = todo[np.maximum.accumulate(np.where(new, np.arange(len(todo)), 0))]
        alone = new & np.append(new[1:], True)
        todo = todo[~alone & (left == 8)]
    common = np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    for at in range(depth):
        a, b = order[open_ - 1], order[open_]
        equal = (padded[starts[a] + at] == padded[starts[b] + at]) & (sizes[a] > at) & (sizes[b] > at)
        open_ = open_[equal]
        if not len(open_):
            break
        common[open_] = at + 1
    return order, common


def maximal_repeats(common: np.ndarray, before: np.ndarray, least: int) -> np.ndarray:
    """Intervals (length, first, last) of a suffix array that share at least `least` bytes and
    differ in the byte before, found by a scan with a stack of open intervals."""
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]) if len(before) else before
    found, stack = [], []
    near = np.flatnonzero(common >= least)
    previous = -2
    for i, length in zip((*near.tolist(), len(common) + 1), (*common[near].tolist(), 0)):
        if i != previous + 1:  # a shorter prefix lies between: all open intervals end
            while stack:
                size, first = stack.pop()
                found.append((size, first, previous))
        first = i - 1
        while stack and stack[-1][0] > length:
            size, first = stack.pop()
            found.append((size, first, i - 1))
        if not stack or stack[-1][0] < length:
            stack.append((length, first))
        previous = i
    found = np.array(found[:], np.int64).reshape(-1, 3)
    return found[changes[found[:, 2]] > changes[found[:, 1]]] if len(found) else found


def _repeats(segments: pa.Table, window: int, anchor: int, everything: bool) -> pa.Table:
    """Maximal repeats of a bucket, returned to each chunk as spans of its segments."""
    sizes = [np.frombuffer(x.as_buffer(), np.int32).astype(np.int64) for x in segments["sizes"]]
    chunk = np.repeat(segments["chunk"].to_numpy(), [len(s) for s in sizes])
    size = np.concatenate(sizes)
    low = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in segments["first_doc"]])
    high = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in segments["last_doc"]])
    data, _ = kernels.text_bytes(segments["texts"], b"")
    start = np.cumsum(size) - size
    name = kernels.hash_ranges(data, start, start + size)
    _, pick, which = np.unique(name, return_index=True, return_inverse=True)
    first = np.full(len(pick), exchange.LAST_ID)
    np.minimum.at(first, which, low)
    last = np.full(len(pick), np.iinfo(np.int64).min)
    np.maximum.at(last, which, high)
    # Suffixes of distinct segments. A segment that several documents have is a repeat as a whole.
    windows = size[pick] - window + 1
    owner = np.repeat(np.arange(len(pick)), windows)
    shift = kernels.ragged(np.zeros(len(pick), np.int64), windows)
    at = start[pick][owner] + shift
    # Only suffixes that begin like another one can be in an interval.
    begins = kernels.hash_windows(data, window)[at]
    ranked = np.argsort(begins)
    same = begins[ranked][1:] == begins[ranked][:-1]
    several = np.zeros(len(at), bool)
    several[ranked] = np.append(same, False) | np.append(False, same) if len(at) else same
    owner, shift, at = owner[several], shift[several], at[several]
    order, common = suffix_array(data, (start + size)[pick][owner], at, 2 * window - anchor)
    before = np.where(shift[order] > 0, data[at[order] - 1].astype(np.int64), 256 + owner[order])
    found = maximal_repeats(common, before, window)
    count = found[:, 2] - found[:, 1] + 1
    place = order[kernels.ragged(found[:, 1], count)]
    earliest = np.minimum.reduceat(first[owner[place]], np.cumsum(count) - count) if len(count) else count
    whole = np.flatnonzero(last > first)
    segment = np.concatenate([owner[place], whole])
    begin = np.concatenate([shift[place], np.zeros(len(whole), np.int64)])
    length = np.concatenate([np.repeat(found[:, 0], count), size[pick][whole]])
    source = np.concatenate([np.repeat(earliest, count), first[whole]])
    # To each chunk that has the segment in a later document.
    by_segment = np.argsort(which, kind="stable")
    cuts = np.searchsorted(which[by_segment], np.arange(len(pick) + 1))
    holders = np.diff(cuts)[segment]
    holder = by_segment[kernels.ragged(cuts[segment], holders)]
    span = np.repeat(np.arange(len(segment)), holders)
    use = (high[holder] > source[span]) | everything
    holder, span = holder[use], span[use]
    order = np.argsort(chunk[holder], kind="stable")
    holder, span = holder[order], span[order]
    cuts = np.append(kernels.run_starts(chunk[holder]), len(holder))
    rows = []
    for a, z in zip(cuts[:-1], cuts[1:]):
        h, s = holder[a:z], span[a:z]
        rows.append(
            {
                "chunk": int(chunk[h[0]]),
                "segment": name[h].tobytes(),
                "span": (begin[s] << 8 | length[s]).astype(np.uint16).tobytes(),
                "first_doc": source[s].tobytes(),
            }
        )
    return pa.Table.from_pylist(rows, _schema(REPEATS))


def _spans(found: _Segments, repeats: pa.Table):
    """Occurrences of repeats in a chunk: segment, start, length and first document.

    A repeat occurs once for each copy of its segment, so they come in parts of about SLICE.
    """
    if not repeats.num_rows or not len(found.keys):
        return
    segment = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in repeats["segment"]])
    span = np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in repeats["span"]])
    first = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in repeats["first_doc"]])
    order = np.argsort(segment, kind="stable")
    segment, span, first = segment[order], span[order], first[order]
    name = found.names()
    begin = np.searchsorted(segment, name)
    held = np.flatnonzero(segment[np.minimum(begin, len(segment) - 1)] == name)
    begin = begin[held]
    count = np.searchsorted(segment, name[held], "right") - begin
    for a, z in _slices(np.concatenate([[0], np.cumsum(count)])):
        own = np.repeat(held[a:z], count[a:z])
        pick = kernels.ragged(begin[a:z], count[a:z])
        part = span[pick].astype(np.int64)
        yield own, found.starts[own] + (part >> 8), part & 255, first[pick]


def _joined(start: np.ndarray, end: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ranges in order, those of one row that overlap or touch joined into one."""
    order = np.argsort(start, kind="stable")
    start, end, row = start[order], np.maximum.accumulate(end[order]), row[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] > end[:-1]) | (row[1:] != row[:-1])
    return start[new], end[np.append(new[1:], True)[: len(new)]], row[new]


def _remove(docs: pa.Table, repeats: pa.Table, window: int, anchor: int, with_text: bool) -> pa.Table:
    found = _Segments(docs, window, anchor)
    ranges = [(np.zeros(0, np.int64),) * 3]
    for own, start, length, first in _spans(found, repeats):
        late = first < found.docs[own]
        ranges.append(_joined(start[late], (start + length)[late], found.rows[own[late]]))
    start, end, row = _joined(*map(np.concatenate, zip(*ranges)))
    runs = np.bincount(row, minlength=docs.num_rows)
    removed = np.zeros(docs.num_rows, np.int64)
    np.add.at(removed, row, end - start)
    change = np.zeros(len(found.data) + 1, np.int8)
    change[start] = 1
    change[end] -= 1
    gone = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    kept = found.data[~gone]
    cuts = found.offsets - np.concatenate([[0], np.cumsum(removed)])
    parts = [kept[a:z] for a, z in zip(cuts[:-1], cuts[1:])]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(found.offsets),
            "n_removed": removed,
            "n_spans": runs,
            "kept_sha256": [hashlib.sha256(p).hexdigest() for p in parts],
            "kept": pa.array([p.tobytes() if with_text else None for p in parts], pa.binary()),
        }
    )


def _occurrences(docs: pa.Table, repeats: pa.Table, window: int, anchor: int) -> pa.Table:
    found = _Segments(docs, window, anchor)
    parts = [(np.zeros(0, np.int64),) * 4, *_spans(found, repeats)]
    own, start, length, first = map(np.concatenate, zip(*parts))
    order = np.argsort(start, kind="stable")
    own, start, length, first = own[order], start[order], length[order], first[order]
    return pa.table(
        {
            "repeat_id": kernels.hash_ranges(found.data, start, start + length).view(np.int64),
            "length": length.astype(np.int32),
            "first_doc": first,
            "doc_id": found.docs[own],
            "start": start - found.offsets[found.rows[own]],
        }
    )


def _exchange(docs: DataFrame, window: int, anchor: int, everything: bool) -> tuple[DataFrame, DataFrame]:
    """Texts by chunk, and the repeats that concern each chunk."""
    texts, chunks = exchange.in_chunks(docs)
    buckets = 4 * chunks
    asked = texts.groupBy("chunk").applyInArrow(lambda t: _ask(t, buckets, window, anchor), exchange.KEYS)
    shared = asked.groupBy("bucket").applyInArrow(exchange.answer, exchange.SHARED)
    segments = (
        texts.groupBy("chunk")
        .cogroup(shared.groupBy("chunk"))
        .applyInArrow(lambda t, s: _send(t, s, buckets, window, anchor), SEGMENTS)
    )
    return texts, segments.groupBy("bucket").applyInArrow(lambda s: _repeats(s, window, anchor, everything), REPEATS)


def repeat_groups(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Every maximal repeat of at least `window` bytes with all its occurrences.

    Returns repeat_id, length, first_doc, doc_id and start (in bytes). A repeat longer than a
    segment comes as overlapping pieces. Takes the same rows as `remove_repeats`.
    """
    texts, repeats = _exchange(docs, window, anchor, True)
    found = texts.groupBy("chunk").cogroup(repeats.groupBy("chunk"))
    return found.applyInArrow(lambda t, r: _occurrences(t, r, window, anchor), OCCURRENCES).distinct()


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, with_text: bool = True) -> DataFrame:
    """Remove every byte covered by a string of `window` bytes that also starts in an earlier document.

    Takes doc_id and text, ignores other columns, and returns one row for each input row: doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the remaining bytes,
    null unless with_text). Strings are judged on the input. A null text counts as empty; rows
    without a doc_id come after all others; rows with one doc_id never remove from each other; an
    empty table gives an empty result.
    """
    texts, repeats = _exchange(docs, window, anchor, False)
    kept = (
        texts.groupBy("chunk")
        .cogroup(repeats.groupBy("chunk"))
        .applyInArrow(lambda t, r: _remove(t, r, window, anchor, with_text), REMOVED)
    )
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(exchange.LAST_ID)))


def substring_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Byte counts and digests of all documents in `path` without their repeated substrings."""
    return remove_repeats(spark.read.parquet(f"{path.rstrip('/')}/documents.parquet"), with_text=False).drop("kept")

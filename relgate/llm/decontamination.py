"""Removal of documents that contain benchmark items, by a BM25 index searched with block-max WAND.

The benchmark items are indexed; the queries are all passages of all documents. A passage is two
neighbouring segments of words, each at least as long as the items it is compared with, so an item
lies whole in one of them whatever other items there are. The score of an item is its BM25 score as a
share of that of its own text, so one threshold suits all.

The index has a list of items and impacts for every term, in blocks with the highest impact of each.
A search moves along the lists of a passage's terms together. Their highest impacts tell the first
item that can reach the threshold at all, the pivot, and those of the blocks around it whether it is
worth scoring; everything before it is skipped. Nothing above the threshold is missed.

An item counts as found if the passage also repeats enough word runs of its first half (the question)
and of its second (the answer). An item too short for a run in each half must occur whole, as one
sequence of words. Passages with too few runs for any item can't pass and are not searched.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm import kernels
from relgate.llm.labels import text_slices

SCORE = 0.6
OVERLAP = 0.6
RUN = 3
SEGMENT = 64
BLOCK = 16
INDEX_ITEMS = 100_000
FILTER = 1 << 20
K1, B = 1.2, 0.75

MATCHES = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


class ItemIndex:
    """Posting lists of items with at most `segment` words, and the word runs of their halves."""

    def __init__(self, item_ids: list[int | None], texts: pa.Array, segment: int, rarity: dict[int, float], mean_size: float):
        self.item_ids, self.segment = item_ids, segment
        _, row, words = _words(texts)
        sizes = np.bincount(row, minlength=len(item_ids))
        self.terms = np.unique(words)
        pairs, counts = np.unique(np.searchsorted(self.terms, words).astype(np.int64) << 32 | row, return_counts=True)
        term, self.items = pairs >> 32, pairs & 0xFFFFFFFF
        weight = np.array([rarity[int(t)] for t in self.terms])
        impact = weight[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[self.items] / mean_size))
        self.impacts = impact / np.maximum(np.bincount(self.items, impact, len(item_ids)), 1e-9)[self.items]
        # Where the list of each term begins, and each of its blocks.
        self.lists = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self._add_runs(words, sizes)

    def _add_runs(self, words: np.ndarray, sizes: np.ndarray) -> None:
        runs = kernels.hash_windows(words, RUN)
        ends = np.cumsum(sizes)
        self.run_sizes = np.where(sizes < 2 * RUN, np.maximum(sizes, 1), RUN)
        self.halves = []
        for a, z in zip(ends - sizes, ends):
            if z - a < 2 * RUN:
                self.halves.append((kernels.hash_ranges(words, np.array([a]), np.array([z])) if z > a else words[:0],) * 2)
            else:
                middle = (a + z) // 2
                self.halves.append(tuple(np.unique(runs[b : max(b, e - RUN + 1)]) for b, e in ((a, middle), (middle, z))))
        self.known = {}
        for size in np.unique(self.run_sizes).tolist():
            hashes = np.unique(np.concatenate([h for item in np.flatnonzero(self.run_sizes == size) for h in self.halves[item]]))
            table = np.zeros(FILTER, bool)
            table[hashes & np.uint64(FILTER - 1)] = True
            self.known[size] = hashes, table

    def passages(self, words: np.ndarray, row: np.ndarray, first: np.ndarray, overlap: float) -> list[tuple[int, int, int]]:
        """(text, first word, end) of all passages with as many runs as the least demanding item needs."""
        found = [np.zeros(0, np.int64)]
        for size, (hashes, table) in self.known.items():
            runs = kernels.hash_windows(words, size)
            at = np.flatnonzero(table[runs & np.uint64(FILTER - 1)])
            at = at[np.isin(runs[at], hashes)]
            text = row[at]
            segment = (at - first[text]) // self.segment
            passage, runs = np.unique(np.concatenate([text << 32 | segment, (text << 32 | segment - 1)[segment > 0]]), return_counts=True)
            found.append(passage[runs >= self._needed(size, overlap)])
        found = np.unique(np.concatenate(found))
        text, begin = found >> 32, first[found >> 32] + (found & 0xFFFFFFFF) * self.segment
        return list(zip(text.tolist(), begin.tolist(), np.minimum(begin + 2 * self.segment, first[text + 1]).tolist()))

    @lru_cache(maxsize=64)
    def _needed(self, size: int, overlap: float) -> int:
        """The fewest distinct runs that hold the wanted share of both halves of an item."""
        least = []
        for item in np.flatnonzero(self.run_sizes == size):
            one, other = (math.ceil(overlap * len(half) - 1e-9) for half in self.halves[item])
            least.append(max(one, other, one + other - len(np.intersect1d(*self.halves[item]))))
        return max(1, min(least))

    @lru_cache(maxsize=1 << 16)
    def _postings(self, term: int) -> tuple[list[int], list[float], list[float], float]:
        """Items, impacts, the highest impact of each block and that of the whole list."""
        items, impacts = (x[self.lists[term] : self.lists[term + 1]].tolist() for x in (self.items, self.impacts))
        blocks = [max(impacts[a : a + BLOCK]) for a in range(0, len(items), BLOCK)]
        return items, impacts, blocks, max(blocks)

    def search(self, words: np.ndarray, least: float) -> list[tuple[int, float]]:
        """Every item whose score for a passage reaches `least`, with the score."""
        words = np.unique(words)
        place = np.searchsorted(self.terms, words)
        place[place == len(self.terms)] = 0
        lists = [self._postings(t) for t in place[self.terms[place] == words].tolist()] if len(self.terms) else []
        # Each cursor: the item it stands at, its list and its position in it.
        cursors = [[postings[0][0], n, 0] for n, postings in enumerate(lists)]
        least -= 1e-9
        found = []
        while cursors:
            cursors.sort()
            bound = 0.0
            for last, (pivot, n, _) in enumerate(cursors):
                bound += lists[n][3]
                if bound >= least:
                    break
            else:
                break
            while last + 1 < len(cursors) and cursors[last + 1][0] == pivot:
                last += 1
            near = cursors[: last + 1]
            bound, until = 0.0, cursors[last + 1][0] if last + 1 < len(cursors) else len(self.item_ids)
            for _, n, at in near:
                items, _, blocks, _ = lists[n]
                block = bisect_left(items, pivot, at) // BLOCK
                if block < len(blocks):
                    bound += blocks[block]
                    until = min(until, items[min(len(items), (block + 1) * BLOCK) - 1] + 1)
            if bound < least:
                target = until  # no item before the end of the nearest block can reach the threshold
            elif near[0][0] == pivot:
                score = sum(lists[n][1][at] for _, n, at in near)
                if score >= least:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            for cursor in near:
                items = lists[cursor[1]][0]
                cursor[2] = bisect_left(items, target, cursor[2])
                cursor[0] = items[cursor[2]] if cursor[2] < len(items) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, row and hash of all words; A-Z in lower case, ASCII punctuation left out."""
    data, offsets = kernels.text_bytes(texts)
    letters = kernels.LOWER[data]
    letters = np.where((letters < 128) & ((letters < 48) | (letters > 57)) & ((letters < 97) | (letters > 122)), np.uint8(32), letters)
    starts, ends, row = kernels.find_words(letters, offsets)
    return starts, row, kernels.hash_ranges(letters, starts, ends)


def build_indexes(benchmark: DataFrame) -> list[list[ItemIndex]]:
    """Indexes over all items with a text, in groups of at most INDEX_ITEMS items.

    Within a group there is one index for each range of lengths: up to SEGMENT words, up to twice as
    many, and so on. Term statistics cover all items. The benchmark is read on the driver: it is a set
    of test questions, not a corpus.
    """
    items = benchmark.selectExpr("cast(item_id as bigint) as item_id", "text").dropna(subset="text").orderBy("item_id").toArrow()
    if not items.num_rows:
        return []
    texts = items["text"].combine_chunks()
    _, row, words = _words(texts)
    terms, term = np.unique(words, return_inverse=True)
    held = np.bincount(np.unique(row.astype(np.int64) << 32 | term) & 0xFFFFFFFF, minlength=len(terms))
    n = items.num_rows
    rarity = {int(t): math.log(1 + (n - h + 0.5) / (h + 0.5)) for t, h in zip(terms, held)}
    sizes = np.bincount(row, minlength=n)
    doublings = np.ceil(np.log2(np.maximum(sizes, 1) / SEGMENT)).clip(0).astype(int)
    groups = []
    for a in range(0, n, INDEX_ITEMS):
        group = []
        for k in np.unique(doublings[a : a + INDEX_ITEMS]).tolist():
            own = pa.array(a + np.flatnonzero(doublings[a : a + INDEX_ITEMS] == k))
            group.append(ItemIndex(items["item_id"].take(own).to_pylist(), texts.take(own), SEGMENT << k, rarity, max(1.0, len(words) / n)))
        groups.append(group)
    return groups


def find_items(texts: pa.Array, indexes: list[ItemIndex], score: float, overlap: float) -> list[tuple[int, int | None, float, float, float]]:
    """row, item, score and both overlaps of every item found in a passage of each text."""
    _, row, words = _words(texts)
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    found = []
    for index in indexes:
        best = {}
        for text, a, z in index.passages(words, row, first, overlap):
            for item, value in index.search(words[a:z], score):
                runs = kernels.hash_windows(words[a:z], int(index.run_sizes[item]))
                shares = [float(np.isin(half, runs).mean()) if len(half) else 1.0 for half in index.halves[item]]
                if min(shares) >= overlap:
                    best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (min(1.0, value), *shares))
        found += [(text, index.item_ids[item], *match) for (text, item), match in best.items()]
    return sorted(found, key=lambda m: (m[0], m[1] is not None, m[1] or 0))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, score: float = SCORE, overlap: float = OVERLAP) -> DataFrame:
    """doc_id, item_id, score and overlaps for every benchmark item found in a document.

    Whole texts are searched. Null and empty texts and items match nothing; an item without an item_id
    is found with a null one; an empty table on either side gives an empty result. Repeated rows give
    repeated matches; columns beside doc_id and text are ignored. The overlap must be above 0.
    """
    texts = docs.selectExpr("cast(doc_id as bigint) as doc_id", "cast(text as string) as text")
    found = texts.sparkSession.createDataFrame([], MATCHES)
    for indexes in build_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def search(batches, shared=shared):
            for batch in batches:
                for part in text_slices(batch):
                    matches = find_items(part["text"], shared.value, score, overlap)
                    rows, *columns = zip(*matches) if matches else ((), (), (), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int64()), *(pa.array(c, pa.float64()) for c in columns[1:])],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                    )

        found = found.unionByName(texts.mapInArrow(search, MATCHES))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, score: float = SCORE, overlap: float = OVERLAP) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Null and empty texts contain none and stay; each row is judged by its own text.
    """
    for indexes in build_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def clean(batches, shared=shared):
            for batch in batches:
                for part in text_slices(batch):
                    keep = np.ones(part.num_rows, bool)
                    keep[[m[0] for m in find_items(part["text"], shared.value, score, overlap)]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark items in `path` and the documents that contain them."""
    read = lambda name: spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")
    return benchmark_matches(read("documents"), read("benchmark"))

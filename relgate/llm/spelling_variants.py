"""Spelling variants: words one edit apart, and the common form behind each rare one.

Words are near when one inserted, deleted or replaced character turns one into the other. They are
found by dynamic programming over sorted lists. Words that share a beginning stand next to each
other, so a row of the edit matrix is computed once for all of them; and a whole range is skipped
as soon as the beginning that its words share is more than one edit away.

One edit leaves all but one part of a word untouched. So the vocabulary is dealt by what lies
outside of each of `PARTS` parts in turn: near words meet in exactly one such group, and only the
part that may differ is left to compare. Groups stay small however large the vocabulary is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm import kernels
from relgate.llm.tables import write_once

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
PARTS = 3
BUCKET_WORDS = 100_000
BLOCK = 20_000

NEAR = "word string, n_near bigint, form_n bigint, form string"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave all other letters as they are."""
    accented = "[À-Þ]"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(text.rlike(accented), F.translate(text, upper, lower)).otherwise(F.lower(text))


def word_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of letters in every text, lower-cased from A to Z."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"([{LETTERS}]+)"), F.lit(1))
    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.explode(runs).alias("word"))
    return found.withColumn("word", lower_ascii(F.col("word")))


def drop_letters(words: DataFrame, one_in: int) -> DataFrame:
    """Delete one letter from about one in `one_in` words, chosen by a checksum of doc_id and word.

    Simulates typing errors that are the same in every run, to measure how many of them the
    grouping brings back to their words. A missing doc_id counts as an empty one.
    """
    draw = F.crc32(F.concat(F.coalesce("doc_id", F.lit("")), F.lit(":"), "word"))
    at = (F.col("draw") % F.length("word")).cast("int")
    short = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return words.withColumn("draw", draw).select(
        "doc_id", F.when(F.col("draw") % one_in == 0, short).otherwise(F.col("word")).alias("word")
    )


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its number of occurrences, for words that are long and frequent enough."""
    counts = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= min_count)


def _groups(words: DataFrame, min_length: int, parts: int) -> DataFrame:
    """Each word once for every part left open, with the rest as the key of its group.

    Near words have equal lengths or lengths one apart; `size` is the smaller one. A word meets
    those of its own size and one longer, and in a second set of groups those one shorter.
    """
    length = F.length("word")
    rows = []
    for longer in (0, 1):
        size = length - longer
        for i in range(parts):
            begin, end = F.floor(size * i / parts).cast("int"), F.floor(size * (i + 1) / parts).cast("int")
            head, tail = F.substring("word", F.lit(1), begin), F.substring("word", length - size + end + 1, length)
            rows.append(
                F.struct(
                    F.concat_ws(" ", size.cast("string"), F.lit(str(i)), head, tail).alias("key"),
                    F.substring("word", begin + 1, length - size + end - begin).alias("open"),
                    F.lit(bool(longer)).alias("longer"),
                    F.lit(i == parts - 1).alias("last"),
                )
            )
    spread = words.select("word", "n", F.explode(F.array(*rows)).alias("row")).select("word", "n", "row.*")
    return spread.filter(~F.col("longer") | (F.length("word") > min_length))


class _SortedList:
    """Open parts in the order of (group, part), with the lengths of the beginnings neighbours share."""

    def __init__(self, keys: pa.Array, parts: pa.Array):
        size = pc.utf8_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        self.size = size
        # Each part ends with a 0, and one more 0 keeps reads beyond the last one in range.
        text = "\0".join(parts.to_pylist()) + "\0\0"
        self.letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.at = np.cumsum(size + 1) - (size + 1)
        n = len(size)
        self.new_group = np.ones(n + 1, dtype=bool)
        if n > 1:
            self.new_group[1:n] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        self.shared = np.zeros(n + 1, np.int64)
        open_ = np.flatnonzero(~self.new_group)
        while len(open_):
            depth = self.shared[open_]
            same = (self.letter(open_, depth) == self.letter(open_ - 1, depth)) & (depth < size[open_])
            open_ = open_[same]
            self.shared[open_] += 1

    def letter(self, row: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """The letter at a place of a part, 0 at and beyond its end."""
        inside = np.minimum(place, self.size[row])
        return self.letters[self.at[row] + inside]

    def pairs(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of rows (a, b) with first <= a < last and a < b in one group whose parts are exactly
        one edit apart, and whether that edit is a letter added at the end."""
        groups = np.flatnonzero(self.new_group)
        a = np.arange(first, last)
        low = a
        high = groups[np.searchsorted(groups, a, "right")]
        # A row of the edit matrix holds the cells next to its diagonal, capped at 2.
        rows = np.tile(np.array([2, 0, 1], np.int8), (len(a), 1))
        rows[self.size[a] == 0, 2] = 2
        found = []
        depth = 0
        while True:
            use = high > a + 1
            a, low, high, rows = a[use], low[use], high[use], rows[use]
            if not len(a):
                break
            # Ranges of words that share one letter more.
            cuts = np.flatnonzero(self.new_group | (self.shared <= depth))
            begin, end = np.searchsorted(cuts, low, "right") - 1, np.searchsorted(cuts, high)
            one = np.repeat(np.arange(len(a)), end - begin)
            slot = kernels.ragged(begin, end - begin)
            a, rows, low, high = a[one], rows[one], cuts[slot], cuts[slot + 1]
            # Within its own range, a row has only those after it to meet.
            letter = self.letter(low, depth)
            over = letter == 0
            if over.any():
                x, y, edits = a[over], low[over], rows[over]
                gap = self.size[x] - depth + 1
                near = (gap >= 0) & (gap <= 2) & (y > x)
                x, y, edits, gap = x[near], y[near], edits[near], gap[near]
                hit = edits[np.arange(len(x)), gap] == 1
                x, y = x[hit], y[hit]
                shorter = np.minimum(self.size[x], self.size[y])
                found.append((x, y, (self.size[x] != self.size[y]) & (self._common(x, y) == shorter)))
            a, rows, low, high, letter = a[~over], rows[~over], low[~over], high[~over], letter[~over]
            size = self.size[a]
            left = np.minimum(rows[:, 0] + (letter != self.letter(a, max(0, depth - 1))), rows[:, 1] + 1)
            left = np.where(depth <= size, left, 2)
            here = np.minimum(np.minimum(rows[:, 1] + (letter != self.letter(a, depth)), rows[:, 2] + 1), left + 1)
            here = np.where(depth + 1 <= size, here, 2)
            right = np.minimum(rows[:, 2] + (letter != self.letter(a, depth + 1)), here + 1)
            right = np.where(depth + 2 <= size, right, 2)
            rows = np.minimum(np.stack([left, here, right], axis=1), 2).astype(np.int8)
            near = rows.min(axis=1) < 2
            a, low, high, rows = a[near], low[near], high[near], rows[near]
            depth += 1
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        return tuple(np.concatenate(x) for x in zip(*found))

    def _common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The length of the beginning that two parts share."""
        length = np.zeros(len(x), np.int64)
        open_ = np.arange(len(x))
        while len(open_):
            depth = length[open_]
            letter = self.letter(x[open_], depth)
            open_ = open_[(letter != 0) & (letter == self.letter(y[open_], depth))]
            length[open_] += 1
        return length


def _scan(table: pa.Table) -> pa.Table:
    """For each word of a bucket: its near words there, and the most frequent of them."""
    table = table.sort_by([("key", "ascending"), ("open", "ascending")]).combine_chunks()
    words = table["word"].combine_chunks()
    n, longer, last = (table[c].to_numpy() for c in ("n", "longer", "last"))
    listed = _SortedList(table["key"].combine_chunks(), table["open"].combine_chunks())
    rank = np.empty(len(n), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(n))
    out = []
    for first in range(0, len(n), BLOCK):
        a, b, at_end = listed.pairs(first, min(len(n), first + BLOCK))
        # Two longer words meet in the groups of their own size, and a letter added between two
        # parts counts in the later one.
        use = ~(longer[a] & longer[b]) & (last[a] | ~at_end)
        a, b = np.concatenate([a[use], b[use]]), np.concatenate([b[use], a[use]])
        order = np.lexsort((rank[b], -n[b], a))
        heads = kernels.run_starts(a[order])
        out.append((a[order][heads], b[order][heads], np.diff(np.append(heads, len(a)))))
    a, b, count = (np.concatenate(x) for x in zip(*out))
    return pa.table({"word": words.take(pa.array(a)), "n_near": count, "form_n": n[b], "form": words.take(pa.array(b))})


def near_words(words: DataFrame, min_length: int = MIN_LENGTH, parts: int = PARTS) -> DataFrame:
    """word, n_near, form and form_n for every word of (word, n) that has near words.

    n_near counts them; form is the most frequent one and form_n its count. Among equals the first
    in code-point order is taken. words holds each word once, none shorter than min_length.
    """
    buckets = max(1, math.ceil(words.count() * 2 * parts / BUCKET_WORDS))
    groups = _groups(words, min_length, parts).withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    found = groups.groupBy("bucket").applyInArrow(_scan, NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form")).alias("best")
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return merged.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n"))


def _roots(links: DataFrame) -> DataFrame:
    """word and root, the end of the chain of forms, for every (word, form).

    Each round doubles the steps taken, and counts at least double along a chain, so even a word
    that occurs in every document of a huge corpus needs few rounds.
    """
    chains = write_once(links.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = chains.join(ahead, "root", "left")
        moved = write_once(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        chains = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return chains


def variant_groups(words: DataFrame, ratio: int = 2, min_length: int = MIN_LENGTH) -> DataFrame:
    """Every word of (word, n) with its near words, its form and the root of its group.

    A word's form is its most frequent near word, if that is at least `ratio` times as frequent;
    its root is where following the forms ends, the word itself if it has none. Returns word, form,
    root, n, n_near and form_n; form and form_n are null for words without a form. An empty table
    gives an empty result.
    """
    if ratio < 2:
        raise ValueError("forms lead to an end only if each is at least twice as frequent")
    near = words.join(near_words(words, min_length), "word", "left")
    is_variant = F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))
    near = write_once(
        near.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_variant, F.col("form")).alias("form"),
            F.when(is_variant, F.col("form_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(near.filter("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(spark: SparkSession, path: str) -> DataFrame:
    """Variant groups over all documents in `path`, with a letter lost in one word of 97.

    A null text has no words; repeated rows count as often as they occur.
    """
    docs = spark.read.parquet(f"{path.rstrip('/')}/documents.parquet")
    return variant_groups(write_once(vocabulary(drop_letters(word_runs(docs), 97)), "vocabulary"))

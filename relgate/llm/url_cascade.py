"""Verdicts on page addresses from lists of any length, held in cascades of Bloom filters.

A Bloom filter alone also matches some keys that are not listed. A cascade mends that for a known
universe of keys: its first level holds the listed keys, the second those others that the first one
matches, the third the listed keys that the second one matches, and so on until no key is left.
The level at which a key stops matching tells exactly whether it is listed. The universe is every
key that an address of the corpus can ask for, so the answers are exact for the whole corpus, and a
page is judged where it is read, without a join or a shuffle.

A cascade needs about 1.4 * log2(universe / listed) + 5 bits for each listed key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm import kernels
from relgate.llm.tables import write_once

# Rules (host, path, verdict): each fits its host and all subdomains, where the path starts alike.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Words in host names that the common public block lists have categories for.
SUSPECT_WORDS = ["ads", "adult", "bets", "casino", "gambling", "malware", "phishing", "pills", "porn", "spam", "warez", "xxx"]

MAX_BYTES = 256 << 20
BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both are empty without `://`.

    The host is what follows up to the next of / ? #, with A to Z lower-cased; the path goes on from
    there up to ? or #.
    """
    url = F.coalesce(url.cast("string"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    address = F.regexp_extract(rest, "^[^?#]*", 0)
    host = F.regexp_extract(address, "^[^/]*", 0)
    path = F.substring(address, F.length(host) + 1, F.length(address))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """host, path and verdict (block or allow) of every rule."""
    return spark.createDataFrame(RULES if rules is None else rules, "host string, path string, verdict string")


def suspect_hosts(pages: DataFrame, words: list[str] | None = None) -> DataFrame:
    """The hosts among the page addresses named with one of the words, each without its subdomains.

    `www.cheap-pills.example.com` gives `cheap-pills.example.com`. Words count between dots, hyphens
    and digits only. The last part of a name, such as `com`, is never looked at.
    """
    named = rf"(^|[-0-9])({'|'.join(SUSPECT_WORDS if words is None else words)})([-0-9]|$)"
    host, _ = split_url(F.col("url"))
    labels = F.split(host, r"\.")
    at = F.array_max(F.transform(labels, lambda label, i: F.when(label.rlike(named) & (i < F.size(labels) - 1), i)))
    return pages.select(F.array_join(F.slice(labels, at + 1, F.size(labels)), ".").alias("host")).dropna().distinct()


# --- keys ------------------------------------------------------------------------------------------


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _entries(rules: DataFrame, listed: DataFrame) -> DataFrame:
    """One row for each rule and listed host. A listed host has no path; its key ends with #."""
    known = rules.filter("host != '' and (path = '' or path like '/%') and verdict in ('allow', 'block')").select(
        "host", "path", (F.col("verdict") == "block").alias("blocks"), F.lit(True).alias("is_rule")
    )
    hosts = listed.filter("host != ''").select("host", F.lit("#").alias("path"), F.lit(True).alias("blocks"), F.lit(False).alias("is_rule"))
    return known.unionByName(hosts)


def _shapes(entries: DataFrame) -> list[tuple[int, int, bool]]:
    """The distinct (labels of the host, length of the path, is_rule) of all entries.

    However many entries there are, these are few: an address asks for one key of each shape.
    """
    shapes = entries.select(_labels(F.col("host")), F.length("path"), "is_rule").distinct()
    return sorted(tuple(r) for r in shapes.collect())


def _keys(host: Column, path: Column, shapes: list[tuple[int, int, bool]]) -> Column:
    """The keys an address asks for, one of each shape; equal ones do no harm."""
    keys = [
        F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length) if is_rule else F.lit("#"))
        for labels, length, is_rule in shapes
    ]
    return F.array(*keys) if keys else F.array().cast("array<string>")


def _prints(key: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes, which stand for the key in all filters."""
    return F.xxhash64(key), F.xxhash64(F.lit("second"), key)


# --- the cascade -----------------------------------------------------------------------------------


def _places(first: np.ndarray, second: np.ndarray, number: int, hashes: int, bits: int) -> np.ndarray:
    """The bits that stand for each key in a level, one row for each hash function."""
    first, second = first.view(np.uint64), second.view(np.uint64) | np.uint64(1)
    turn = np.arange(1, hashes + 1, dtype=np.uint64)[:, None] + np.uint64(number * 32)
    return (kernels.mix(first + turn * second) >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)


@dataclass
class Level:
    """One Bloom filter: its bits in words of 64, and the number of hash functions."""

    words: np.ndarray
    hashes: int

    def matches(self, first: np.ndarray, second: np.ndarray, number: int) -> np.ndarray:
        places = _places(first, second, number, self.hashes, 64 * len(self.words))
        return ((self.words[places >> np.uint64(6)] & BITS[places & np.uint64(63)]) != 0).all(axis=0)


class Cascade:
    """Filters that tell listed keys from all other keys of a universe without error."""

    def __init__(self, levels: list[Level]):
        self.levels = levels

    def listed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Which keys are listed, by their two hashes."""
        result = np.zeros(len(first), dtype=bool)
        left = np.arange(len(first))
        for number, level in enumerate(self.levels):
            left = left[level.matches(first[left], second[left], number)]
            result[left] = number % 2 == 0
        return result


def _fill(keys: DataFrame, number: int, hashes: int, size: int) -> Level:
    """A filter of `size` words with the bits of all keys set.

    Tasks combine the bits word by word; only the finished filter is gathered.
    """

    def bits(batches):
        for batch in batches:
            places = _places(batch["first"].to_numpy(), batch["second"].to_numpy(), number, hashes, 64 * size).ravel()
            columns = (places >> np.uint64(6)).astype(np.int64), BITS[places & np.uint64(63)].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "bits"])

    found = keys.select("first", "second").mapInArrow(bits, "word bigint, bits bigint")
    found = found.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Level(words, hashes)


def build_cascade(universe: DataFrame, max_bytes: int = MAX_BYTES) -> Cascade:
    """The cascade of a table with the two hashes of every key (first, second) and `listed`.

    Raises ValueError if the filters would take more than max_bytes, as every executor holds them.
    """
    inside, outside = universe.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
    # The first level lets through about as many other keys as there are listed ones; below it, an
    # eighth each time ends the cascade soon.
    share = min(0.5, max(inside / max(1, outside), 2.0**-30))
    levels: list[Level] = []
    taken, wanted = 0, True
    while inside:
        number, hashes = len(levels), max(1, round(-math.log2(share)))
        size = math.ceil((inside * hashes / math.log(2) + 1) / 64)
        taken += 8 * size
        if taken > max_bytes:
            raise ValueError(f"the listed keys need more than the {max_bytes} bytes a cascade may take")
        level = _fill(universe.filter(F.col("listed") == wanted), number, hashes, size)
        levels.append(level)
        # Keys that this level does not match are settled; the others go on.
        universe = write_once(_matched(universe, level, number), "cascade-keys")
        share, wanted = 0.125, not wanted
        inside = universe.filter(F.col("listed") == wanted).count()
    return Cascade(levels)


def _matched(keys: DataFrame, level: Level, number: int) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(level)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(shared.value.matches(batch["first"].to_numpy(), batch["second"].to_numpy(), number)))

    return keys.mapInArrow(keep, keys.schema)


# --- verdicts --------------------------------------------------------------------------------------


def judge_pages(pages: DataFrame, rules: DataFrame, listed: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """host, path, rule and verdict for the url of every page, beside the columns pages has.

    rules (host, path, verdict) fit their host and all subdomains, if the page's path starts with
    the rule's; of several the longest wins, or the one with the longer host. rule is its host and
    path. Pages that no rule fits are blocked if `listed` has their host or a domain above it, and
    allowed otherwise; their rule is null. Both tables may have any length up to what max_bytes of
    filters can hold. A null url has an empty host and path. A rule given with both
    verdicts blocks. Columns of pages named host, path, rule or verdict are replaced.
    """
    spark = pages.sparkSession
    entries = _entries(rules, listed)
    shapes = _shapes(entries)
    host, path = split_url(F.col("url"))
    asked = pages.select(_keys(host, path, shapes).alias("keys")).select(F.explode("keys").alias("key")).distinct()
    flags = [F.lit(False).alias("blocks"), F.lit(False).alias("is_rule"), F.lit(True).alias("asked")]
    known = entries.select(F.concat("host", "path").alias("key"), "blocks", "is_rule", F.lit(False).alias("asked"))
    # One aggregation marks the keys of the universe that are listed, and drops those nobody asks for.
    universe = asked.select("key", *flags).unionByName(known).groupBy("key")
    universe = universe.agg(*(F.max(c).alias(c) for c in ("blocks", "is_rule", "asked"))).filter("asked")
    first, second = _prints(F.col("key"))
    universe = write_once(universe.select(first.alias("first"), second.alias("second"), "blocks", "is_rule"), "url-keys")
    cascades = [
        build_cascade(universe.select("first", "second", F.col(flag).alias("listed")), max_bytes // 2)
        for flag in ("is_rule", "blocks")
    ]
    shared = spark.sparkContext.broadcast([c.levels for c in cascades])
    n = len(shapes)
    labels = np.array([x for x, _, _ in shapes], np.int64)
    of_rule = np.array([x for _, _, x in shapes], bool)

    def decide(hashes: pa.Array, lengths: pa.Array) -> pa.Array:
        is_rule, blocks = (Cascade(levels) for levels in shared.value)
        prints = hashes.flatten().to_numpy().reshape(-1, 2)
        first, second = (np.ascontiguousarray(prints[:, k]) for k in (0, 1))
        fits = is_rule.listed(first, second).reshape(-1, n) & of_rule
        blocked = blocks.listed(first, second).reshape(-1, n)
        # Of two keys as long as each other, the one with the longer host comes first.
        size = lengths.flatten().to_numpy().reshape(-1, n).astype(np.int64) << 20
        best = np.where(fits, size + labels, -1).argmax(axis=1)
        row = np.arange(len(hashes))
        has_rule = fits[row, best]
        verdict = np.where(has_rule, blocked[row, best], (blocked & ~of_rule).any(axis=1))
        place = pa.array(best + 1, pa.int32(), mask=~has_rule)
        return pa.StructArray.from_arrays([place, pa.array(verdict)], ["place", "blocked"])

    taken = {"host", "path", "rule", "verdict"}
    rest = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in taken]
    found = pages.select(*rest, host.alias("host"), path.alias("path"))
    if not n:
        return found.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    keys = _keys(F.col("host"), F.col("path"), shapes)
    hashes = F.flatten(F.transform(keys, lambda k: F.array(*_prints(k))))
    lengths = F.transform(keys, F.length)
    decided = found.withColumn("decision_", F.arrow_udf(decide, "place int, blocked boolean")(hashes, lengths))
    return decided.select(
        *found.columns,
        F.get(keys, F.col("decision_.place") - 1).alias("rule"),
        F.when(F.col("decision_.blocked"), "block").otherwise("allow").alias("verdict"),
    )


def url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """page_id, host, path, rule and verdict of all pages in `path`, by RULES and suspect host names."""
    pages = spark.read.parquet(f"{path.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judge_pages(pages, rule_table(spark), suspect_hosts(pages))

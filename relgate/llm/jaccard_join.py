"""Similarity join of documents on their sets of word shingles, by filters under several orders.

If two sets have a Jaccard similarity of at least t, then, under any one order of all tokens, the
first |x| - ceil(t |x|) + 1 tokens of both share one. This holds under every order at once, so
candidates must share such a prefix token under each of several orders.

1. Chunks of documents ask how frequent their shingles are. Every order takes rare shingles before
   frequent ones, and the orders differ in how they arrange shingles of like frequency. Unshared
   shingles come first and fill up the prefixes, and passages that very many documents share stay
   out of them. A document with less than t of its shingles shared has no partner, which settles
   most documents.
2. Documents with equal sets are joined at once, and only one of each goes on.
3. For each order, documents that share a prefix token are connected. The first prefix token, the
   head, stands for all documents that begin with it. Groups are the documents that are connected
   under all orders; no pair can link two groups.
4. Within a group, exact overlaps are counted, by blocks where the group is large, and a spanning
   forest of the links is kept. Its connected components are the result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm import exchange, kernels
from relgate.llm.components import components
from relgate.llm.tables import write_once

SHINGLE = 5
PERCENT = 75
ORDERS = 3
BLOCK = 2048

# The top bits of a token hold its frequency class (at most 64), the others its hash.
HASH_BITS = np.uint64(58)

SETS = "doc_id bigint, text_key bigint, n_shingles bigint, name binary, shared binary"
TOKENS = "bucket int, tokens binary, heads binary"
EDGES = "a bigint, b bigint"
HEADS = "node bigint, place int, head bigint"


def _shingles(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all documents: hash and row, in order of row and hash."""
    data, offsets = kernels.text_bytes(docs["text"])
    starts, ends, row = kernels.find_words(data, offsets)
    words = kernels.hash_ranges(kernels.LOWER[data], starts, ends)
    n = max(0, len(words) - width + 1)
    at = np.flatnonzero(row[:n] == row[width - 1 :]) if n else np.zeros(0, np.int64)
    hashes = kernels.hash_windows(words, width)[at] if n else np.zeros(0, np.uint64)
    # Documents with fewer words: their whole sequence is the one shingle.
    heads = kernels.run_starts(row)
    sizes = np.diff(np.append(heads, len(row)))
    few = sizes < width
    whole = kernels.mix(kernels.hash_ranges(words, heads[few], (heads + sizes)[few]) + sizes[few].astype(np.uint64))
    hashes, row = np.concatenate([hashes, whole]), np.concatenate([row[at], row[heads[few]]])
    order = np.argsort(hashes)
    # Row numbers of 16 bits are sorted much faster.
    by_row = row[order].astype(np.uint16 if docs.num_rows <= 1 << 16 else np.int64)
    order = order[np.argsort(by_row, kind="stable")]
    hashes, row = hashes[order], row[order]
    first = kernels.run_starts(row, hashes)
    return hashes[first], row[first]


def _ask(docs: pa.Table, buckets: int, width: int) -> pa.Table:
    hashes, row = _shingles(docs, width)
    keys, several = exchange.distinct_keys(hashes, row)
    return exchange.ask(docs["chunk"][0].as_py(), keys, several, buckets)


def _least_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-sizes * percent // 100)


def _sets(docs: pa.Table, answers: pa.Table, buckets: int, width: int, percent: int) -> pa.Table:
    """Set sizes; for documents that may have a partner, a digest of the set and its shared tokens."""
    hashes, row = _shingles(docs, width)
    keys, place = np.unique(hashes, return_inverse=True)
    classes = exchange.read_frequency(keys, buckets, answers)[place]
    shared = classes > 0
    tokens = (classes.astype(np.uint64) - np.uint64(1)) << HASH_BITS | hashes >> (np.uint64(64) - HASH_BITS)
    sizes = np.bincount(row, minlength=docs.num_rows)
    common = np.bincount(row[shared], minlength=docs.num_rows)
    cuts = np.searchsorted(row, np.arange(docs.num_rows + 1))
    names, parts = [], []
    for a, z, open_ in zip(cuts[:-1], cuts[1:], (common >= _least_overlap(sizes, percent)) & (sizes > 0)):
        names.append(hashlib.blake2b(hashes[a:z].tobytes(), digest_size=16).digest() if open_ else None)
        parts.append(tokens[a:z][shared[a:z]].tobytes() if open_ else None)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text_key": docs["text_key"],
            "n_shingles": sizes.astype(np.int64),
            "name": pa.array(names, pa.binary()),
            "shared": pa.array(parts, pa.binary()),
        }
    )


def _stars(tokens: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens with their least head, and edges from the other heads of a token to it."""
    order = np.lexsort((heads, tokens))
    tokens, heads = tokens[order], heads[order]
    first = kernels.run_starts(tokens)
    least = np.repeat(heads[first], np.diff(np.append(first, len(heads))))
    pairs = np.unique(np.stack([heads, least], 1)[heads != least], axis=0)
    return tokens[first], heads[first], pairs[:, 0], pairs[:, 1]


def _prefixes(batch: pa.RecordBatch, percent: int, orders: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shared prefix tokens of all documents of a batch under every order, spread evenly; the
    number of tokens in each prefix; and the head of each prefix."""
    tokens = [np.zeros(0, np.uint64)]
    for size, part in zip(batch["n_shingles"].to_pylist(), batch["shared"]):
        own = np.frombuffer(part.as_buffer(), np.uint64)
        length = len(own) - int(_least_overlap(np.int64(size), percent)) + 1
        for k in range(orders):
            ranks = own >> HASH_BITS << HASH_BITS | kernels.mix(own + np.uint64(k + 1)) >> (np.uint64(64) - HASH_BITS)
            tokens.append(kernels.mix(np.partition(ranks, (0, length - 1))[:length]))
    heads = np.array([x[0] for x in tokens[1:]], np.uint64)
    return np.concatenate(tokens), np.array([len(x) for x in tokens[1:]], np.int64), (heads >> np.uint64(1)).astype(np.int64)


def _heads(nodes: DataFrame, percent: int, orders: int) -> DataFrame:
    """The head of every document under each order."""

    def read(batches):
        for batch in batches:
            _, _, heads = _prefixes(batch, percent, orders)
            node = np.repeat(batch["node"].to_numpy(), orders)
            place = np.tile(np.arange(orders, dtype=np.int32), batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(place), pa.array(heads)], ["node", "place", "head"])

    return nodes.mapInArrow(read, HEADS)


def _head_edges(nodes: DataFrame, percent: int, orders: int, buckets: int) -> DataFrame:
    """Edges that connect the heads of all documents sharing a prefix token. Each task first joins
    its own documents, so a token leaves it once. Near copies mostly have one head and need none."""

    def stars(batch):
        tokens, lengths, heads = _prefixes(batch, percent, orders)
        return _stars(tokens, np.repeat(heads, lengths))

    def within(batches):
        for batch in batches:
            _, _, a, b = stars(batch)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def send(batches):
        for batch in batches:
            token, head, _, _ = stars(batch)
            bucket = exchange.bucket_of(token, buckets)
            cuts = np.append(kernels.run_starts(bucket), len(bucket))
            spans = list(zip(cuts[:-1], cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(bucket[a]) for a, _ in spans], pa.int32()),
                    pa.array([token[a:z].tobytes() for a, z in spans], pa.binary()),
                    pa.array([head[a:z].tobytes() for a, z in spans], pa.binary()),
                ],
                ["bucket", "tokens", "heads"],
            )

    def across(table: pa.Table) -> pa.Table:
        token = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["tokens"]])
        head = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["heads"]])
        _, _, a, b = _stars(token, head)
        return pa.table({"a": a, "b": b})

    met = nodes.mapInArrow(send, TOKENS).groupBy("bucket").applyInArrow(across, EDGES)
    return nodes.mapInArrow(within, EDGES).unionByName(met)


def _links(group: pa.Table, percent: int) -> pa.Table:
    """A spanning forest of the links among the documents of a group, by exact overlaps."""
    # A group split into blocks has pairs of blocks here; equal rows of one block come once.
    nodes, sizes = group["node"].to_numpy(), group["n_shingles"].to_numpy()
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shared"]]
    tokens, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    order = np.argsort(tokens, kind="stable")
    heads = kernels.run_starts(tokens[order])
    counts = np.diff(np.append(heads, len(order)))
    owners = owner[order]
    first, count = np.empty(len(tokens), np.int64), np.empty(len(tokens), np.int64)
    first[order], count[order] = np.repeat(heads, counts), np.repeat(counts, counts)
    cuts = np.cumsum([0, *map(len, parts)])
    label = np.arange(len(parts))
    a, b = [], []
    for i in range(len(parts)):
        if (label == label[i]).all():
            continue
        span = slice(cuts[i], cuts[i + 1])
        overlap = np.bincount(owners[kernels.ragged(first[span], count[span])], minlength=len(parts))
        linked = np.flatnonzero(100 * overlap >= percent * (sizes + sizes[i] - overlap))
        for j in linked[label[linked] != label[i]]:
            if label[j] != label[i]:
                a.append(nodes[i])
                b.append(nodes[j])
                label[label == label[j]] = label[i]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _blocks(rows: DataFrame, keys: list[str], block: int) -> DataFrame:
    """Deal each group into tasks: one for a small group, one for each pair of blocks otherwise."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("_n"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        rows.join(sizes.filter("_n > 1"), keys)
        .withColumn("_own", own)
        .withColumn("_other", other)
        .withColumn("block_a", F.least("_own", "_other"))
        .withColumn("block_b", F.greatest("_own", "_other"))
        .drop("_own", "_other", "blocks", "_n")
    )


def _row_key() -> list[Column]:
    """What tells rows apart, also where they share a doc_id: the id and a hash of the text."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(exchange.LAST_ID)).alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_key"),
    ]


def jaccard_components(
    docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT, orders: int = ORDERS, block: int = BLOCK
) -> DataFrame:
    """n_shingles and component_id (the least doc_id reachable over links) of every document.

    Two documents link when 100 * |x & y| >= percent * |x | y| for their sets of distinct
    `width`-word shingles, with A-Z in lower case. A text with fewer words has one shingle, its
    whole sequence; a null or blank one has none and links with nothing. Takes doc_id and text and
    ignores other columns; returns one row for each input row. Rows without a doc_id come back
    with a null one, and with a null component_id unless they link to a document with an id.
    Repeated doc_ids count as one document when components are named. An empty table gives an
    empty result.
    """
    missing = F.lit(exchange.LAST_ID)
    return _members(docs, width, percent, orders, block).select(
        F.nullif("doc_id", missing).alias("doc_id"),
        "n_shingles",
        F.nullif(F.coalesce("first.doc_id", "doc_id"), missing).alias("component_id"),
    )


def _members(
    docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT, orders: int = ORDERS, block: int = BLOCK
) -> DataFrame:
    """doc_id, text_key and n_shingles of every row, and the first row (doc_id, text_key) of its
    component; that is null for texts that cannot have a partner."""
    texts, chunks = exchange.in_chunks(docs)
    texts = texts.select("*", _row_key()[1])
    asked = texts.groupBy("chunk").applyInArrow(lambda t: _ask(t, chunks, width), exchange.KEYS)
    answers = asked.groupBy("bucket").applyInArrow(exchange.answer_frequency, exchange.SHARED)
    sets = write_once(
        texts.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(lambda t, s: _sets(t, s, chunks, width, percent), SETS),
        "shingle-sets",
    )
    # One node for each distinct set, named by its least document. A repeated doc_id may have
    # several sets, so nodes get numbers of their own and names return at the end.
    names = sets.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.min(F.struct("doc_id", "text_key")).alias("least"), F.min_by(F.struct("n_shingles", "shared"), "doc_id").alias("of")
    )
    nodes = write_once(
        names.select("name", "least", "of.*", F.shiftrightunsigned(F.xxhash64("name"), 4).alias("node")), "distinct-sets"
    )
    sketch = nodes.select("node", "n_shingles", "shared")
    connected = components(_head_edges(sketch, percent, orders, chunks)).withColumnRenamed("node", "head")
    keys = [f"group_{k}" for k in range(orders)]
    group = F.coalesce("component", "head")
    grouped = _heads(sketch, percent, orders).join(connected, "head", "left").groupBy("node").agg(
        *[F.max(F.when(F.col("place") == k, group)).alias(key) for k, key in enumerate(keys)]
    )
    candidates = sketch.join(grouped, "node")
    links = (
        _blocks(candidates, keys, block)
        .groupBy(*keys, "block_a", "block_b")
        .applyInArrow(lambda t: _links(t, percent), EDGES)
    )
    return _named(sets, nodes, components(links))


def _named(sets: DataFrame, nodes: DataFrame, linked: DataFrame) -> DataFrame:
    """Name each component by its first row."""
    member = nodes.select("name", "node", "least").join(linked, "node", "left")
    member = member.withColumn("component", F.coalesce("component", "node"))
    named = member.join(member.groupBy("component").agg(F.min("least").alias("first")), "component")
    return sets.select("doc_id", "text_key", "n_shingles", "name").join(named.select("name", "first"), "name", "left").drop("name")


def one_per_component(docs: DataFrame, **settings) -> DataFrame:
    """One row of each group of near duplicates, that with the least doc_id, with all its columns.

    Rows are judged by their own text, also where several share a doc_id. Those without a doc_id
    come after all others. Texts without words have no duplicates and stay.
    """
    key = ["doc_id", "text_key"]
    first = F.struct(*key) == F.col("first")
    rows = _members(docs, **settings).filter(F.col("first").isNotNull())
    # Rows to drop, and those to keep that come several times with the same id and text.
    marked = write_once(
        rows.groupBy(*key).agg(F.first(first).alias("kept"), F.count("*").alias("n")).filter("not kept or n > 1"), "duplicate-rows"
    )
    doc_id, text_key = _row_key()
    keyed = docs.select("*", doc_id.alias("_doc_id"), text_key.alias("_text_key"))
    same = lambda found: (F.col("_doc_id") == found["doc_id"]) & (F.col("_text_key") == found["text_key"])
    several = marked.filter("kept")
    once = keyed.join(several, same(several), "left_semi").dropDuplicates(["_doc_id", "_text_key"])
    return keyed.join(marked, same(marked), "left_anti").unionByName(once).drop("_doc_id", "_text_key")


def jaccard_join(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate components of all documents in `path`."""
    return jaccard_components(spark.read.parquet(f"{path.rstrip('/')}/documents.parquet"))

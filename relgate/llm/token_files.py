"""Token ids of a corpus in compact binary blocks, in order of doc_id.

Ids are replaced by their frequency rank over the whole corpus, so the most frequent ones need a
single byte. A block keeps, for each group of four values, one *control* byte with their lengths
(1 to 4 bytes each, two bits a value), apart from the *data* bytes. Reading looks up the control
bytes in a table and gathers all values at once.

Blocks are rows of Parquet files, so they can be written and read in any store that Spark reaches,
and a lost task leaves no partial block. The ranks' ids are stored beside them.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relgate.llm import kernels
from relgate.llm.exchange import LAST_ID
from relgate.llm.labels import text_slices
from relgate.llm.tables import write_once
from relgate.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK_TOKENS = 1 << 20
CACHED_PIECES = 1 << 21

BLOCKS = "shard int, block int, n_tokens bigint, doc_ids binary, counts binary, control binary, data binary"
LENGTHS = np.stack([(np.arange(256) >> shift) & 3 for shift in (0, 2, 4, 6)], 1).astype(np.int64) + 1

# Kinds of bytes: blanks end a piece; a change between letters, digits and other ASCII ends one
# too. Apostrophes and bytes beyond ASCII (kind 0) never do, as their meaning depends on context.
KINDS = np.full(256, 4, np.uint8)
KINDS[[*range(65, 91), *range(97, 123)]] = 2
KINDS[48:58] = 3
KINDS[128:] = 0
KINDS[ord("'")] = 0
KINDS[kernels.BLANK] = 1


class PieceEncoder:
    """Encodes texts through their distinct pieces, which it remembers.

    Pieces are cut only where the tokenizer also cuts (blanks, and changes between ASCII letters,
    digits and other signs), so their ids joined are those of the whole text. Texts that contain
    one of the tokenizer's special tokens are encoded whole. Beyond CACHED_PIECES the memory is
    emptied, which costs time but changes no result.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and the number of each one's. With a special token between the
        pieces, one call encodes them all."""
        if not self.special:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
        mark, number = next(iter(self.special.items()))
        ids = np.array(self.tokenizer.encode_batch_fast([mark.join(pieces)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == number)
        return ids[ids != number], np.diff(np.concatenate([[-1], ends, [len(ids)]])) - 1

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [self._encode_new(pieces[a : a + 5000]) for a in range(0, len(pieces), 5000)]
        size = np.concatenate([sizes for _, sizes in found])
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.begin = np.concatenate([self.begin, begin])[order]
        self.size = np.concatenate([self.size, size])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the number of each text's."""
        data, offsets = kernels.text_bytes(texts)
        rows = len(offsets) - 1
        kind = KINDS[data]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = (kind[1:] != kind[:-1]) & ((kind[1:] == 1) | (kind[:-1] == 1) | ((kind[1:] > 0) & (kind[:-1] > 0)))
        edges = np.flatnonzero(cut)
        solid = kind[edges[:-1]] != 1
        starts, ends = edges[:-1][solid], edges[1:][solid]
        row = np.searchsorted(offsets, starts, "right") - 1
        letters = data
        if self._lowers():
            # As the tokenizer does, but not before a combining mark (U+0300 to U+036F), with which
            # a capital may first merge into another letter.
            letters = kernels.LOWER[data]
            marks = np.flatnonzero((data[1:] == 0xCC) | (data[1:] == 0xCD))
            letters[marks] = data[marks]
        hashes = kernels.hash_ranges(letters, starts, ends)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > CACHED_PIECES:
            self.forget()
        place = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = self.known[place] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            raw = letters.tobytes()
            self._learn(distinct[new], [raw[starts[i] : ends[i]].decode("utf-8") for i in first[new]])
        place = np.searchsorted(self.known, distinct)[inverse] if len(distinct) else np.zeros(0, np.int64)
        ids = self.ids[kernels.ragged(self.begin[place], self.size[place])]
        counts = np.bincount(row, weights=self.size[place], minlength=rows).astype(np.int64)
        whole = data.tobytes()
        marks = [m.encode() for m in self.special if m.encode() in whole]
        if marks:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in range(rows):
                text = whole[offsets[i] : offsets[i + 1]]
                if any(m in text for m in marks):
                    parts[i] = np.array(self.tokenizer.encode(text[:-1].decode("utf-8"), add_special_tokens=False).ids, np.uint32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return ids, counts

    def _lowers(self) -> bool:
        if not hasattr(self, "lowers"):
            self.lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        return self.lowers


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(definition: str) -> PieceEncoder:
    """One encoder for each Python process, so that later tasks find its pieces again."""
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(definition)
    return _ENCODERS[key]


def _with_ends(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    size = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = size - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values that pack() was given."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    begin = np.cumsum(size) - size
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    values = raw[begin].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(size > k)
        values[longer] |= raw[begin[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode all texts, append end_id to each, and write them to a new folder by doc_id.

    A null text has no ids but end_id. Rows without a doc_id come last. Rows with one doc_id stay
    apart, in order of a hash of their texts. An empty table gives files without blocks.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches):
        for batch in batches:
            for part in text_slices(batch, 8 << 20):
                ids, counts = _with_ends(*_encoder(definition.value).encode(part["text"]), end_id)
                kind = np.dtype("<u2") if ids.max(initial=0) < 1 << 16 else np.dtype("<u4")
                ends = np.cumsum(counts)
                values = [ids[a:z].astype(kind).tobytes() for a, z in zip(ends - counts, ends)]
                wide = pa.array(np.full(len(values), kind.itemsize, np.int32))
                yield pa.RecordBatch.from_arrays([part["doc_id"], wide, pa.array(values, pa.binary())], ["doc_id", "width", "ids"])

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _values(batch):
                more = np.bincount(ids)
                total = np.pad(total, (0, max(0, len(more) - len(total))))
                total[: len(more)] += more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    # Encoding is the costly part, so its result is kept for the count and for the blocks.
    encoded = write_once(texts.mapInArrow(encode, "doc_id bigint, width int, ids binary"), "token-ids")
    # At most one row for each id of the vocabulary reaches the driver.
    counted = encoded.select("width", "ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = counted.orderBy(F.desc("n"), "id").toArrow()["id"].to_numpy()
    spark.createDataFrame(pa.table({"rank": np.arange(len(ranked)), "id": ranked})).coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(int(ranked.max()) + 1 if len(ranked) else 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    ranks = spark.sparkContext.broadcast(rank_of)

    def pack_blocks(batches):
        shard, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_slices(batch, 2 * BLOCK_TOKENS):
                values = _values(part)
                counts = np.array([len(v) for v in values], np.int64)
                control, data = pack(ranks.value[np.concatenate(values)])
                row = [shard, block, int(counts.sum()), part["doc_id"].to_numpy().tobytes(), counts.tobytes(), control, data]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)
                block += 1

    names = [field.split()[0] for field in BLOCKS.split(", ")]
    schema = pa.schema(list(zip(names, [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 4])))
    order = ["doc_id", F.xxhash64("ids")]
    encoded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack_blocks, BLOCKS).write.parquet(f"{folder}/blocks")


def _values(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The ids of each row, which are stored in 2 or 4 bytes each."""
    return [np.frombuffer(v.as_buffer(), f"<u{w}") for w, v in zip(batch["width"].to_pylist(), batch["ids"])]


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """All blocks, with `start`, the number of ids before each."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.select("shard", "block", "n_tokens")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("_all")).withColumn("_shards", F.coalesce(F.sum("_all").over(before), F.lit(0)))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_blocks", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(shards, "shard")
    return blocks.join(starts.select("shard", "block", (F.col("_shards") + F.col("_blocks")).alias("start")), ["shard", "block"])


def read_tokens(spark: SparkSession, folder: str, digest_only: bool = False) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and ids (null if digest_only) of every written document.

    start counts the ids of all documents before; ids_crc32 is the checksum of the ids as
    little-endian unsigned 32-bit integers.
    """
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toArrow()["id"].to_numpy().astype("<u4")
    ids_of = spark.sparkContext.broadcast(ranks)

    def decode(batches):
        for batch in batches:
            for b in batch.to_pylist():
                ids = ids_of.value[unpack(b["control"], b["data"], b["n_tokens"])]
                doc_ids, counts = np.frombuffer(b["doc_ids"], np.int64), np.frombuffer(b["counts"], np.int64)
                ends = np.cumsum(counts)
                parts = [ids[a:z] for a, z in zip(ends - counts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, mask=doc_ids == LAST_ID),
                        pa.array(b["start"] + ends - counts),
                        pa.array(counts),
                        pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                        pa.array([None if digest_only else p.astype(np.int64) for p in parts], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    return read_blocks(spark, folder).mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<bigint>"
    )


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write docs to a fresh folder under the checkpoint folder, and return what it holds."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    folder = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer_file)
    return read_tokens(docs.sparkSession, folder, digest_only=True).drop("ids")


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """Write the token ids of all documents in `path` and report each document's from the files."""
    return encode_documents(spark.read.parquet(f"{path.rstrip('/')}/documents.parquet"))

"""Token ids written as entropy-coded blocks that decode in parallel.

The ids of all documents, in ascending key order, are cut into blocks of whole documents.
Each block is packed by a range asymmetric numeral system: many interleaved coder states
share one static frequency table, counted over the whole corpus and stored beside the
blocks. At every checkpoint a block keeps the coder states, the place in its word stream and
a checksum of the ids that follow, so a reader can start there and notice damage.

An archive is a folder of two Parquet tables: ``frequencies`` (id, share of 2**SHARE_BITS) and
``blocks`` (start, keys, lengths, payload), where ``start`` counts all ids before the block.
"""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topuplens.llm.bpe import BYTE_LEVEL_WORDS, WordMemory, byte_alphabet, load
from topuplens.llm.common import ready
from topuplens.session import fresh_folder

SHARE_BITS = 20
STATE_LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
LANES = 2048
# Coder steps between checkpoints, and ids after which a block ends with its document.
CHECKPOINT_STEPS = 128
BLOCK_IDS = 1 << 20
END_ID = 0
_HEAD = struct.Struct("<4sQII")
_MAGIC = b"rTK1"


class LibraryEncoder:
    """Ids of whole texts from the tokenizers library.

    Byte-level vocabularies cut a text into words that don't affect each other, so each
    different word is encoded once and remembered.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        step = self.tokenizer.pre_tokenizer
        by_word = self.tokenizer.normalizer is None and type(step).__name__ == "ByteLevel" and not step.add_prefix_space
        self.words = regex.compile(BYTE_LEVEL_WORDS) if by_word else None
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.signs = dict(enumerate(byte_alphabet()))
        self.memory = WordMemory(lambda words: map(self.encode_word, words))

    def encode_word(self, word: str) -> bytes:
        signs = word.encode("utf-8", "replace").decode("latin-1").translate(self.signs)
        ids = [t.id for t in self.tokenizer.model.tokenize(signs)]
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> np.ndarray:
        if self.words is None or (self.special and self.special.search(text)):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<i4")
        return np.frombuffer(self.memory.ids([self.words.findall(text)])[0], dtype="<i4")


@lru_cache(maxsize=2)
def _encoder(spec: str) -> LibraryEncoder:
    return LibraryEncoder(spec)


def shares(counts: np.ndarray, bits: int = SHARE_BITS) -> np.ndarray:
    """Counts scaled to sum to 2**bits, with at least one for every id that occurs."""
    total, used = int(counts.sum()), int((counts > 0).sum())
    if not total:
        return np.zeros(len(counts), dtype=np.int64)
    scaled = (counts.astype(np.float64) / total * ((1 << bits) - used)).astype(np.int64) + (counts > 0)
    scaled[int(scaled.argmax())] += (1 << bits) - int(scaled.sum())
    return scaled


class BlockCoder:
    """Packs and unpacks blocks of ids under one frequency table."""

    def __init__(self, share: np.ndarray):
        self.share = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        self.at = np.repeat(np.arange(len(share), dtype=np.uint32), share)

    def pack(self, ids: np.ndarray) -> bytes:
        lanes = max(1, min(LANES, len(ids) // 64))
        steps = -(-len(ids) // lanes)
        states = np.full(lanes, STATE_LOW, dtype=np.uint64)
        bits, limit = np.uint64(SHARE_BITS), np.uint64(63 - SHARE_BITS)
        words: list[np.ndarray] = []
        saved: list[tuple[int, bytes, int]] = []
        written = 0
        for step in range(steps - 1, -1, -1):
            row = ids[step * lanes : (step + 1) * lanes]
            f, x = self.share[row], states[: len(row)]
            full = x >= (f << limit)
            out = x[full].astype(np.uint32)
            words.append(out)
            written += len(out)
            x = np.where(full, x >> WORD_BITS, x)
            whole = x // f
            states[: len(row)] = (whole << bits) + (x - whole * f) + self.start[row]
            if step % CHECKPOINT_STEPS == 0:
                part = ids[step * lanes : (step + CHECKPOINT_STEPS) * lanes]
                saved.append((written, states.tobytes(), zlib.crc32(part.astype("<u4").tobytes())))
        marks = b"".join(struct.pack("<QI", written - w, c) + s for w, s, c in reversed(saved))
        stream = np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b""
        return _HEAD.pack(_MAGIC, len(ids), lanes, len(saved)) + marks + stream

    def unpack(self, block: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from checkpoint ``first`` up to checkpoint ``last``, or to the end."""
        magic, n, lanes, marks = _HEAD.unpack_from(block)
        if magic != _MAGIC:
            raise ValueError("not a token block")
        mark = 12 + 8 * lanes
        words = np.frombuffer(block, dtype="<u4", offset=_HEAD.size + marks * mark).astype(np.uint64)
        last = marks if last is None else last
        span = CHECKPOINT_STEPS * lanes
        ids = np.empty(max(0, min(n, last * span) - first * span), dtype="<u4")
        bits, low = np.uint64(SHARE_BITS), np.uint64((1 << SHARE_BITS) - 1)
        for m in range(first, last):
            at, crc = struct.unpack_from("<QI", block, _HEAD.size + m * mark)
            states = np.frombuffer(block, dtype="<u8", count=lanes, offset=_HEAD.size + m * mark + 12).copy()
            begin, end = m * span, min(n, (m + 1) * span)
            for i in range(begin, end, lanes):
                x = states[: min(lanes, end - i)]
                slot = x & low
                row = self.at[slot]
                x = self.share[row] * (x >> bits) + slot - self.start[row]
                short = np.flatnonzero(x < STATE_LOW)
                x[short] = (x[short] << WORD_BITS) | words[at : at + len(short)]
                at += len(short)
                states[: len(x)] = x
                ids[i - first * span : i - first * span + len(x)] = row
            if zlib.crc32(ids[begin - first * span : end - first * span].tobytes()) != crc:
                raise ValueError(f"the ids after checkpoint {m} don't match their checksum")
        return ids


_DRAFT = "part int, before bigint, keys array<bigint>, lengths array<int>, ids binary"
_BLOCKS = "start bigint, keys array<bigint>, lengths array<int>, payload binary"


def _draft_blocks(spec: str, end_id: int):
    """Texts in order to blocks of plain ids, with the ids before each in its partition."""

    def draft(batches):
        encoder, part = _encoder(spec), TaskContext.get().partitionId()
        schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("ids", pa.binary())])
        before, keys, rows, held = 0, [], [], 0

        def block():
            ids = np.concatenate(rows).astype("<u4")
            small = ids.astype("<u2") if ids.max() < 1 << 16 else ids
            return pa.RecordBatch.from_pylist(
                [{"part": part, "before": before, "keys": keys, "lengths": [len(r) for r in rows], "ids": small.tobytes()}], schema
            )

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append(np.append(encoder.encode(text.as_py() or ""), np.int32(end_id)))
                keys.append(key)
                held += len(rows[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    before, keys, rows, held = before + held, [], [], 0
        if rows:
            yield block()

    return draft


def _plain_ids(row: dict) -> np.ndarray:
    width = len(row["ids"]) // sum(row["lengths"])
    return np.frombuffer(row["ids"], dtype=f"<u{width}").astype(np.uint32)


def _count(batches):
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            found = np.bincount(_plain_ids(row))
            if len(found) > len(total):
                found, total = total, found
            total[: len(found)] += found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["id", "n"])


def write_archive(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Encode every whole text and write the archive at ``path``, a new folder.

    ``end_id`` follows each document. A null text has only that id. Documents with equal keys
    come in a fixed order of their texts; null keys come first.
    """
    spark = ready(docs.sparkSession)
    spec = load(tokenizer)
    tie = F.xxhash64("text")
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key", tie).sortWithinPartitions("key", tie)
    draft_path = fresh_folder(spark, "token-ids")
    ordered.mapInArrow(_draft_blocks(spec, end_id), _DRAFT).write.option("compression", "zstd").parquet(draft_path)
    draft = spark.read.schema(_DRAFT).parquet(draft_path)

    # One row per token of the vocabulary, and one per partition.
    found = draft.select("lengths", "ids").mapInArrow(_count, "id int, n bigint").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((i for i, _ in found), default=0) + 1, dtype=np.int64)
    for i, n in found:
        counts[i] = n
    share = shares(counts)
    sizes = draft.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("n")).orderBy("part").collect()
    starts, total = {}, 0
    for part, n in sizes:
        starts[part] = total
        total += n

    def pack(batches):
        coder = BlockCoder(share)
        for batch in batches:
            for row in batch.to_pylist():
                out = {"start": starts[row["part"]] + row["before"], "keys": row["keys"], "lengths": row["lengths"], "payload": coder.pack(_plain_ids(row))}
                yield pa.RecordBatch.from_pylist(
                    [out], pa.schema([("start", pa.int64()), ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("payload", pa.binary())])
                )

    draft.mapInArrow(pack, _BLOCKS).write.parquet(f"{path}/blocks")
    used = [(int(i), int(share[i])) for i in np.flatnonzero(share)]
    spark.createDataFrame(used, "id int, share int").coalesce(1).write.parquet(f"{path}/frequencies")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: key, start (ids of all documents before it), n_tokens, and ids as
    little-endian unsigned 32-bit integers. Every checksum is verified."""
    ready(spark)
    rows = spark.read.schema("id int, share int").parquet(f"{path}/frequencies").collect()
    share = np.zeros(max((i for i, _ in rows), default=0) + 1, dtype=np.int64)
    for i, n in rows:
        share[i] = n

    def unpack(batches):
        coder = BlockCoder(share)
        for batch in batches:
            for row in range(batch.num_rows):
                start, keys, lengths, payload = (batch.column(c)[row] for c in range(4))
                ids, sizes = coder.unpack(payload.as_py()), lengths.values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                raw = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int64)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), pc.cast(raw, pa.binary())],
                    ["key", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    return blocks.mapInArrow(unpack, "key bigint, start bigint, n_tokens bigint, ids binary")

"""Aligning two tokenizers: which of their tokens cover the same bytes, and how often in a corpus.

Each text is encoded by a byte-level vocabulary (A) and a sentence-piece model (B). Two tokens
are linked where their byte ranges overlap, and places where tokens of both end cut a text into
groups. A pair of ids counts as often as the corpus links it.

The counts live in dense vectors. The different pairs are gathered first, and a minimal perfect
hash gives each a slot. Every task adds up its own vector, and the vectors are summed as a tree.
A second pass aligns the texts again and looks the counts up. Each slot also holds its pair, so
a lookup is verified. Slots are cut into slices of a bounded size, of which one at a time is
broadcast; the number of pairs is bounded by the vocabularies, not by the corpus.

A text has no tokens when it is null or empty, or when tokens don't give back its bytes after a
leading space. Equal texts, repeated rows and ties each count. Other columns are left out.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from topuplens.llm.byte_level import byte_level_encoder
from topuplens.llm.common import ready, stored

# Pairs that share one hash function, about.
BUCKET_PAIRS = 1 << 18
# Pairs looked up in one pass: each takes some 17 bytes in every Python worker.
SLICE_PAIRS = 1 << 23
# Tokens aligned at once, beyond which only a single text goes.
TOKENS_AT_ONCE = 1 << 18
# Vectors added up by one task of the first level.
FAN_IN = 64


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> tuple[SentencePieceProcessor, list[bytes]]:
    """The model and the bytes that each of its pieces stands for."""
    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
    return pieces, [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


@lru_cache(maxsize=4)
def _decimals(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of each number of so many bits with a place for a sign after them, and which of the places are used."""
    numbers = np.arange(1 << bits)
    width = len(str(numbers[-1]))
    digits = np.stack([numbers // 10**k % 10 + ord("0") for k in range(width - 1, -1, -1)] + [numbers], axis=1).astype(np.uint8)
    used = np.stack([(numbers >= 10**k) | (k == 0) for k in range(width - 1, -1, -1)] + [numbers >= 0], axis=1)
    return digits, used


class Aligned:
    """Several texts aligned at once: their links, and the groups their tokens fall into."""

    def __init__(self, texts: list[tuple[bytes, bytes]], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.b = (np.frombuffer(b"".join(t[k] for t in texts), dtype="<u4") for k in (0, 1))
        self.n_a, self.n_b = (np.array([len(t[k]) // 4 for t in texts]) for k in (0, 1))
        a_ends, b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        ends = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, dtype=np.uint8)
        ends[a_ends] += 1
        ends[b_ends] += 2
        # Between two ends lies one token of A and one of B: a link.
        self.link_ends = np.flatnonzero(ends)
        kind = ends[self.link_ends]
        a_end, b_end, self.closes = kind & 1, kind >> 1, kind == 3
        self.link_a, self.link_b = np.cumsum(a_end) - a_end, np.cumsum(b_end) - b_end
        last = np.cumsum(self.n_a) - 1
        until = np.where(last >= 0, a_ends[np.maximum(last, 0)], 0) if len(a_ends) else np.zeros(len(texts), dtype=np.int64)
        self.links_upto = np.searchsorted(self.link_ends, until, side="right")

    def pairs(self, b_count: int) -> np.ndarray:
        return self.a[self.link_a].astype(np.int64) * b_count + self.b[self.link_b]

    def different(self, b_count: int) -> np.ndarray:
        return np.unique(self.pairs(b_count))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Values of the links summed for each text."""
        upto = np.append(0, np.cumsum(values, dtype=np.int64))[self.links_upto]
        return np.diff(upto, prepend=0)

    def group_texts(self) -> Iterator[bytes]:
        """For each text, its groups as ``a1,a2|b1;a3|b2,b3``."""
        group = np.cumsum(self.closes) - self.closes
        n_groups = int(group[-1]) + 1 if len(group) else 0
        a_group, b_group = np.zeros(len(self.a), dtype=np.int64), np.zeros(len(self.b), dtype=np.int64)
        a_group[self.link_a], b_group[self.link_b] = group, group
        a_upto, b_upto = (np.cumsum(np.bincount(g, minlength=n_groups)) for g in (a_group, b_group))
        # A group has its tokens of A first; the tokens of each side keep their order.
        place_a = np.arange(len(self.a)) + np.append(0, b_upto)[a_group]
        place_b = np.arange(len(self.b)) + a_upto[b_group]
        ids = np.empty(len(self.a) + len(self.b), dtype=np.int32)
        ids[place_a], ids[place_b] = self.a, self.b
        signs = np.full(len(ids), ord(","), dtype=np.uint8)
        signs[place_a[a_upto - 1]], signs[place_b[b_upto - 1]] = ord("|"), ord(";")
        digits, shown = _decimals(int(ids.max(initial=0)).bit_length())
        rows, shown = digits[ids], shown[ids]
        rows[:, -1] = signs
        flat, sizes = rows[shown], np.append(0, np.cumsum(np.count_nonzero(shown, axis=1)))
        tokens = np.append(0, np.cumsum(self.n_a + self.n_b))
        for start, end in zip(sizes[tokens[:-1]], sizes[tokens[1:]]):
            yield flat[start : max(end - 1, start)].tobytes()


def _encode(spec: str, model: bytes, a_sizes: np.ndarray, b_sizes: np.ndarray):
    """Ids of both tokenizers for each text, as little-endian 32-bit integers, and with one row of each batch its different pairs."""

    def encode(batches):
        a, (b, b_bytes) = byte_level_encoder(spec, plain=True), _pieces(model)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = []
            for text, b_ids in zip(texts, b.encode(texts, num_threads=1)):
                # Byte-level tokens always give back their text.
                fits = text and b"".join(map(b_bytes.__getitem__, b_ids)) == f" {text}".encode()
                found.append((a.encode(f" {text}").astype("<u4", copy=False).tobytes(), array("I", b_ids).tobytes()) if fits else (b"", b""))
            different = [Aligned(part, a_sizes, b_sizes).different(len(b_bytes)) for part in _limited(found)]
            pairs = [np.unique(np.concatenate(different)), *[None] * (len(found) - 1)] if found else []
            columns = [batch.column("row"), batch.column("key"), *(pa.array([f[k] for f in found], pa.binary()) for k in (0, 1)), pa.array(pairs, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "key", "a", "b", "pairs"])

    return encode


def _limited(texts: list[tuple[bytes, bytes]]) -> Iterator[list[tuple[bytes, bytes]]]:
    """The texts in runs of about TOKENS_AT_ONCE tokens."""
    start, held = 0, 0
    for k, (ids, _) in enumerate(texts, 1):
        held += len(ids) // 4
        if held >= TOKENS_AT_ONCE or k == len(texts):
            yield texts[start:k]
            start, held = k, 0


def _portions(batches) -> Iterator[tuple[list, list, list[tuple[bytes, bytes]]]]:
    """Rows, keys and ids of texts with about TOKENS_AT_ONCE tokens."""
    for batch in batches:
        rows, keys, *ids = (batch.column(c).to_pylist() for c in ("row", "key", "a", "b"))
        at = 0
        for texts in _limited(list(zip(*ids))):
            yield rows[at : at + len(texts)], keys[at : at + len(texts)], texts
            at += len(texts)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-spread bits of each key, others for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of different keys, as one bit array for each level.

    A key sets its bit in the first level where no other key wants that bit. The set bits,
    counted through all levels, number the keys.
    """
    levels = []
    while len(keys):
        size = -(-2 * len(keys) // 64) * 64
        at = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        keys = keys[~alone[at]]
    return levels


class PairSlots:
    """The hash functions of several buckets of pairs as one: pair to slot."""

    def __init__(self, functions: dict[int, list[np.ndarray]], n_buckets: int):
        depth = max(map(len, functions.values()), default=0)
        self.n_buckets = n_buckets
        self.first, self.size = (np.zeros((depth, n_buckets), dtype=np.int64) for _ in range(2))
        words, at = [np.zeros(0, dtype="<u8")], 0
        for bucket, levels in functions.items():
            for k, level in enumerate(levels):
                self.first[k, bucket], self.size[k, bucket] = at, 64 * len(level)
                words.append(level)
                at += len(level)
        self.words = np.concatenate(words)
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.slots = int(ones.sum())
        starts = [int(self.before[self.first[0, b]]) for b in functions]
        self.ranges = dict(zip(functions, zip(starts, [*starts[1:], self.slots])))

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The slot of each pair, -1 for those surely of no bucket here."""
        slots, open_ = np.full(len(pairs), -1, dtype=np.int64), np.arange(len(pairs))
        for k in range(len(self.first)):
            keys = pairs[open_]
            bucket = keys % self.n_buckets
            size = self.size[k, bucket]
            open_, keys, bucket, size = (x[size > 0] for x in (open_, keys, bucket, size))
            bit = (_mixed(keys, k) % size.astype(np.uint64)).astype(np.int64)
            word = self.first[k, bucket] + (bit >> 6)
            mask = np.uint64(1) << (bit & 63).astype(np.uint64)
            hit = (self.words[word] & mask) != 0
            slots[open_[hit]] = self.before[word[hit]] + np.bitwise_count(self.words[word[hit]] & (mask[hit] - np.uint64(1)))
            open_ = open_[~hit]
        return slots


def _slots(functions: DataFrame, n_buckets: int) -> PairSlots:
    rows = functions.select("bucket", "levels").orderBy("bucket").collect()
    return PairSlots({r.bucket: [np.frombuffer(level, dtype="<u8") for level in r.levels] for r in rows}, n_buckets)


def _slice(counted: DataFrame, n_buckets: int) -> tuple[PairSlots, np.ndarray, np.ndarray]:
    """The slots of some buckets, and the pair and the count in each slot."""
    rows = counted.select("pairs", "counts").orderBy("bucket").collect()
    held = (np.frombuffer(b"".join(r[k] for r in rows), dtype="<i8") for k in (0, 1))
    return _slots(counted, n_buckets), *held


def _hash_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """One bucket's hash function, and its pairs in the order of their slots."""
    pairs = table.column("pair").to_numpy()
    levels = perfect_hash(pairs)
    ordered = np.empty_like(pairs)
    ordered[PairSlots({0: levels}, 1).find(pairs)] = pairs
    return pa.table({"bucket": [key[0].as_py()], "levels": pa.array([[level.tobytes() for level in levels]], pa.list_(pa.binary())), "pairs": [ordered.tobytes()]})


_VECTOR = "bucket bigint, part bigint, counts binary"


def _vector(bucket: int, part: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([part]), pa.array([counts.tobytes()], pa.binary())], ["bucket", "part", "counts"])


def _add_vectors(batches):
    """The sum of the vectors of each (bucket, part), which come together."""
    held, total = None, None
    for batch in batches:
        for bucket, part, counts in zip(*batch.to_pydict().values()):
            counts = np.frombuffer(counts, dtype="<i8")
            if held == (bucket, part):
                total += counts
                continue
            if held:
                yield _vector(*held, total)
            held, total = (bucket, part), counts.copy()
    if held:
        yield _vector(*held, total)


def align_corpus(docs: DataFrame, byte_level: str, piece_model: bytes, key: str = "doc_id", text: str = "text", slice_pairs: int = SLICE_PAIRS, bucket_pairs: int = BUCKET_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers match in each text: one row per row of ``docs``.

    ``byte_level`` is the content of a tokenizer file, ``piece_model`` that of a sentence-piece
    model. Returns key, n_a and n_b (tokens), n_groups, n_links, n_best (links by a pair that is
    the most frequent one of its B token, ties included), count_sum (the corpus counts of all
    links) and groups_sha256 (of the groups' ids as text; empty without tokens).
    """
    ready(docs.sparkSession)
    a_table, b_table = byte_level_encoder(byte_level, plain=True).token_bytes, _pieces(piece_model)[1]
    a_sizes, b_sizes = np.zeros(max(a_table) + 1, dtype=np.int64), np.array([len(b) for b in b_table])
    for i, b in a_table.items():
        a_sizes[i] = len(b)
    n_b = len(b_table)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    encoded = rows.mapInArrow(_encode(byte_level, piece_model, a_sizes, b_sizes), "row bigint, key bigint, a binary, b binary, pairs array<bigint>")
    encoded = stored(encoded, "aligned-tokens")
    tokens = encoded.drop("pairs")
    pairs = stored(encoded.where("pairs is not null").select(F.explode("pairs").alias("pair")).distinct(), "aligned-pairs")
    n_buckets = pairs.count() // bucket_pairs + 1
    functions = stored(
        pairs.groupBy((F.col("pair") % n_buckets).alias("bucket")).applyInArrow(_hash_bucket, "bucket bigint, levels array<binary>, pairs binary"),
        "pair-slots",
    )

    # Slices of whole buckets, small enough to travel to every task.
    step = max(1, slice_pairs // bucket_pairs)
    slices = [F.col("bucket").between(at, at + step - 1) for at in range(0, n_buckets, step)]

    def count_in(slots: Broadcast):
        def count(batches):
            total = np.zeros(slots.value.slots, dtype="<i8")
            for _, _, texts in _portions(batches):
                found, n = np.unique(Aligned(texts, a_sizes, b_sizes).pairs(n_b), return_counts=True)
                at = slots.value.find(found)
                total[at[at >= 0]] += n[at >= 0]
            for bucket, (start, end) in slots.value.ranges.items():
                yield _vector(bucket, TaskContext.get().partitionId() // FAN_IN, total[start:end])

        return count

    send = docs.sparkSession.sparkContext.broadcast
    vectors = reduce(DataFrame.union, (tokens.mapInArrow(count_in(send(_slots(functions.where(some), n_buckets))), _VECTOR) for some in slices))
    for part in (F.col("part"), F.lit(0)):
        vectors = vectors.withColumn("part", part).repartition("bucket", "part").sortWithinPartitions("bucket").mapInArrow(_add_vectors, _VECTOR)
    counted = stored(functions.join(vectors.select("bucket", "counts"), "bucket"), "pair-counts")

    def most_frequent(batches):
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs"), batch.column("counts")):
                best = np.zeros(n_b, dtype=np.int64)
                np.maximum.at(best, np.frombuffer(pairs.as_py(), dtype="<i8") % n_b, np.frombuffer(counts.as_py(), dtype="<i8"))
                yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(best)), pa.array(best[best > 0])], ["b", "n"])

    best = np.zeros(n_b, dtype=np.int64)
    for b, n in counted.select("pairs", "counts").mapInArrow(most_frequent, "b bigint, n bigint").groupBy("b").agg(F.max("n")).collect():
        best[b] = n

    def look_up_in(table: Broadcast):
        def look_up(batches):
            slots, known, counts = table.value
            for rows, keys, texts in _portions(batches):
                aligned = Aligned(texts, a_sizes, b_sizes)
                pairs = aligned.pairs(n_b)
                different = np.unique(pairs)
                at = slots.find(different)
                # The slot of a pair from another slice holds a different pair.
                here = at >= 0
                here[here] = known[at[here]] == different[here]
                n, top = np.zeros(len(different), dtype=np.int64), np.zeros(len(different), dtype=bool)
                n[here] = counts[at[here]]
                top[here] = n[here] == best[different[here] % n_b]
                of_link = np.searchsorted(different, pairs)
                digests = [hashlib.sha256(t).hexdigest() if t else "" for t in aligned.group_texts()]
                values = (aligned.n_a, aligned.n_b, *map(aligned.per_text, (aligned.closes, np.ones(len(pairs)), top[of_link], n[of_link])))
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(keys, pa.int64()), *(pa.array(v, pa.int64()) for v in values), pa.array(digests, pa.string())], names)

        return look_up

    measures = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    names = ["row", "key", *measures, "groups_sha256"]
    types = ", ".join(f"{n} {'string' if n == 'groups_sha256' else 'bigint'}" for n in names)
    found = reduce(DataFrame.union, (tokens.mapInArrow(look_up_in(send(_slice(counted.where(some), n_buckets))), types) for some in slices))
    if len(slices) > 1:
        found = found.groupBy("row").agg(*(F.sum(c).alias(c) if c in ("n_best", "count_sum") else F.max(c).alias(c) for c in names[1:]))
    return found.drop("row")

"""Packing documents into training sequences of several context sizes, without padding.

Every document ends with an end token. What fills whole windows of the largest size is cut
off first. The rest of each document is routed to a tier: the smallest window it fits. Tiers
are packed from the longest down. A window starts with the longest piece of its tier, and its
gap is filled with the longest pieces that fit, which come from shorter tiers. When none fits,
the shortest longer piece is cut to the size of the gap. So every window is full.

Sequences of one size are dealt to step groups that hold equal numbers of tokens, whatever
the size, so that each training step costs about the same memory.

A task packs its own documents, about ``POOL_TOKENS`` at a time, and carries what doesn't fill
a window to the next round. Its last tokens go to windows of smaller powers of two. Nothing is
shuffled, and a task holds a bounded number of tokens beside its longest document.

A null text has only the end token, and repeated rows are documents of their own. No rows
give no pieces. Other columns are left out.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.llm.bpe import load
from topuplens.llm.byte_level import byte_level_encoder
from topuplens.llm.common import ready

# Window sizes, powers of two. Documents and rests up to the smallest share its windows.
TIERS = (2048, 1024, 512, 256)
# Tokens of a step group.
STEP_TOKENS = 1 << 17
# Tokens a task gathers before it packs them.
POOL_TOKENS = 1 << 22

PIECES = "key bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, window int, step_group bigint"


class Pool:
    """Pieces of documents by length. A piece is (document, start, length)."""

    def __init__(self, longest: int):
        self.pieces: list[deque] = [deque() for _ in range(longest + 1)]
        self.lengths = 0  # bit n is set if there are pieces of n tokens
        self.tokens = 0

    def add(self, doc: int, start: int, length: int) -> None:
        self.pieces[length].append((doc, start))
        self.lengths |= 1 << length
        self.tokens += length

    def longest(self, limit: int) -> int:
        """The largest length up to ``limit`` that a piece has, or 0."""
        return max((self.lengths & ((2 << limit) - 1)).bit_length() - 1, 0)

    def take(self, room: int) -> tuple[int, int, int]:
        """The longest piece of at most ``room`` tokens, or else so much of the shortest longer one."""
        length = self.longest(room)
        if not length:
            above = self.lengths >> room
            length = room + (above & -above).bit_length() - 1
        doc, start = self.pieces[length].popleft()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
        self.tokens -= length
        if length > room:
            self.add(doc, start + room, length - room)
        return doc, start, min(length, room)


def packed(pool: Pool, tiers: tuple[int, ...], last: bool) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Full windows (size, pieces) from the pool, longest tier first; with ``last``, until it is empty."""
    sizes = [*tiers, *(tiers[-1] >> k for k in range(1, tiers[-1].bit_length()))] if last else tiers
    for size in sizes:
        # A tier has the pieces longer than the next smaller window; the smallest has all others.
        least = size // 2 if size > tiers[-1] else 0
        while pool.tokens >= size and pool.longest(tiers[0]) > least:
            pieces = [pool.take(min(size, pool.longest(tiers[0])))]
            room = size - pieces[0][2]
            while room:
                pieces.append(pool.take(room))
                room -= pieces[-1][2]
            yield size, pieces


class StepGroups:
    """Deals sequences to groups of equally many tokens, each of one window size."""

    def __init__(self, first: int, tokens: int):
        self.next, self.tokens = first, tokens
        self.open: dict[int, tuple[int, int]] = {}

    def place(self, size: int) -> int:
        group, held = self.open.get(size, (None, self.tokens))
        if held + size > self.tokens:
            group, held = self.next, 0
            self.next += 1
        self.open[size] = (group, held + size)
        return group


def _pack_texts(spec: str, end_id: int, tiers: tuple[int, ...], step_tokens: int, pool_tokens: int):
    def pack(batches):
        encoder = byte_level_encoder(spec)
        # Numbers below 2**33 for each task's sequences and groups.
        first = TaskContext.get().partitionId() << 33
        groups, pool = StepGroups(first, max(step_tokens, tiers[0])), Pool(tiers[0])
        docs: dict[int, tuple[int | None, np.ndarray]] = {}
        whole: list[tuple[int, list[tuple[int, int, int]]]] = []
        sequence, number, held = first, 0, 0

        def emptied(last: bool):
            nonlocal sequence, docs, whole, held
            columns = defaultdict(list)
            for size, pieces in (*whole, *packed(pool, tiers, last)):
                offset, group = 0, groups.place(size)
                for doc, start, length in pieces:
                    key, ids = docs[doc]
                    crc = zlib.crc32(ids[start : start + length])
                    for name, value in zip(names, (key, start, length, crc, len(ids), sequence, offset, size, group)):
                        columns[name].append(value)
                    offset += length
                sequence += 1
            left = {doc for pieces in pool.pieces for doc, _ in pieces}
            docs, whole, held = {d: docs[d] for d in left}, [], 0
            if columns:
                yield pa.RecordBatch.from_pydict(columns, schema)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4", copy=False)
                docs[number] = (key, ids)
                full = len(ids) // tiers[0] * tiers[0]
                whole += [(tiers[0], [(number, start, tiers[0])]) for start in range(0, full, tiers[0])]
                if full < len(ids):
                    pool.add(number, full, len(ids) - full)
                number += 1
                held += len(ids)
                if held >= pool_tokens:
                    yield from emptied(last=False)
        yield from emptied(last=True)

    schema = pa.schema([(n, pa.int32() if kind == "int" else pa.int64()) for n, kind in (c.split() for c in PIECES.split(", "))])
    names = schema.names
    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Encode every whole text and pack it: one row per piece of a document.

    ``start`` counts the document's tokens before the piece and ``offset`` those before it in its
    sequence. ``doc_tokens`` includes the end token. ``tokenizer`` is the file of a byte-level
    vocabulary. ``tiers`` are window sizes, longest first.
    """
    if any(t & (t - 1) for t in tiers) or list(tiers) != sorted(set(tiers), reverse=True):
        raise ValueError("tiers must be different powers of two, longest first")
    ready(docs.sparkSession)
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(_pack_texts(load(tokenizer), end_id, tiers, step_tokens, pool_tokens), PIECES)

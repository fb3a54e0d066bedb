"""Interleaving sources at target weights by Pfair scheduling.

Each source's documents are cut into blocks of about equal length. Block i of a source
with weight w may run from slot floor(i / w) and must run before slot ceil((i + 1) / w).
Giving each slot to the earliest deadline among the released blocks meets every deadline,
so after any number of slots each source is less than one block away from its weight.

The weights are taken as exact fractions, so this holds however long the run is and however
many sources there are. The driver places the blocks and holds a few numbers for each. Blocks
grow with the corpus, so that there are never more than ``MOST_BLOCKS`` and one for each source.
The documents themselves only pass through built-in Spark expressions.

No document is dropped or repeated. When a source runs out, its later slots stay empty and
the others keep their order. Sources without weight follow after all others, in equal
shares. A null source is a source of its own, a null text has length 0, and repeated rows
each keep their place.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Iterator, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topuplens.llm.common import free_name

# The least length of a block, and the most blocks that all sources together are cut into.
BLOCK_CHARS = 100_000
MOST_BLOCKS = 1_000_000
# Target weights follow each source's length to this power, which lifts small sources.
FLATTEN = 0.7
# Documents per shelf: the part of a source whose lengths one task adds up.
SHELF_ROWS = 5_000
# The default of ``least_share``. With the most blocks, their deadlines still fit a bigint.
LEAST_SHARE = 1e-12


def pfair_slots(
    weights: Mapping[str | None, float], blocks: Mapping[str | None, int], least_share: float = LEAST_SHARE
) -> Iterator[tuple[str | None, int, int, int, int]]:
    """Source, block, slot, release and deadline of all blocks, in the order of their slots.

    ``blocks`` has the number of blocks of each source. Sources that ``weights`` leaves out have no
    weight, and neither have those whose share of all weights is at most ``least_share``.
    """
    exact = {s: Fraction(max(weights.get(s, 0), 0)) for s in sorted(blocks, key=lambda s: (s is None, s or ""))}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    whole = {s: int(w * unit) for s, w in exact.items()}
    least = sum(whole.values()) * Fraction(least_share)
    start = 0
    for shares in ({s: w for s, w in whole.items() if w > least}, {s: 1 for s, w in whole.items() if w <= least}):
        end = start
        for s, block, *slots in _earliest_deadline_first(shares, blocks):
            slot, release, deadline = (start + x for x in slots)
            yield s, block, slot, release, deadline
            end = slot + 1
        start = end


def _earliest_deadline_first(shares: Mapping[str | None, int], blocks: Mapping[str | None, int]) -> Iterator[tuple[str | None, int, int, int, int]]:
    names, total = list(shares), sum(shares.values())
    coming = [(0, k, 0, 0) for k, s in enumerate(names) if blocks[s]]  # free from, source, block, release
    ready: list[tuple[int, int, int, int]] = []  # deadline, source, block, release
    now = 0
    while coming or ready:
        if not ready:
            now = max(now, coming[0][0])
        while coming and coming[0][0] <= now:
            _, k, i, release = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(i + 1) * total // shares[names[k]]), k, i, release))
        deadline, k, i, release = heapq.heappop(ready)
        yield names[k], i, now, release, deadline
        now += 1
        if i + 1 < blocks[names[k]]:
            release = (i + 1) * total // shares[names[k]]
            heapq.heappush(coming, (max(now, release), k, i + 1, release))


def source_lengths(docs: DataFrame, source: str = "source", text: str = "text") -> dict[str | None, int]:
    """The characters of each source. One row per source reaches the driver."""
    lengths = docs.groupBy(F.col(source).cast("string").alias("s")).agg(F.sum(F.char_length(text)).alias("n"))
    return {s: n or 0 for s, n in lengths.collect()}


def block_length(lengths: Mapping[str | None, int]) -> int:
    """The characters of a block for sources of these lengths."""
    return max(BLOCK_CHARS, -(-sum(lengths.values()) // MOST_BLOCKS))


def _plan(spark: SparkSession, weights: Mapping[str | None, float], blocks: Mapping[str | None, int], least_share: float) -> DataFrame:
    """``pfair_slots`` as a table, with the sources' labels."""
    labels = {s: k for k, s in enumerate(blocks)}
    sources, *numbers = columns = [array("q") for _ in range(5)]
    for s, *row in pfair_slots(weights, blocks, least_share):
        sources.append(labels[s])
        for column, x in zip(numbers, row):
            column.append(x)
    index, *numbers = (pa.array(memoryview(c), pa.int64()) for c in columns)
    names = pa.array(["" if s is None else f"={s}" for s in labels], pa.string()).take(index)
    return spark.createDataFrame(pa.table([names, *numbers], names=["s", "block", "slot", "release", "deadline"]))


def schedule(docs: DataFrame, weights: Mapping[str | None, float] | None = None, key: str = "doc_id", source: str = "source",
             text: str = "text", block_chars: int | None = None, name: str = "place", least_share: float = LEAST_SHARE,
             lengths: Mapping[str | None, int] | None = None) -> DataFrame:
    """``docs`` with a struct column ``name``: block, slot, release, deadline, n_chars, and
    offset, the characters of the source before the document.

    Read by (slot, offset), the documents are mixed at the target weights. Within a source
    they come in a fixed random order. ``weights`` defaults to each source's length to the
    power ``FLATTEN``, and ``block_chars`` to ``block_length``. ``lengths`` are those of
    ``source_lengths``, if already known.
    """
    found = source_lengths(docs, source, text) if lengths is None else lengths
    block_chars = block_chars or block_length(found)
    if weights is None:
        weights = {s: float(n) ** FLATTEN for s, n in found.items()}
    # An empty document at the very end of a source may start a block of its own.
    plan = _plan(docs.sparkSession, weights, {s: n // block_chars + 1 for s, n in found.items()}, least_share)

    s, shelf, turn, n, before, slots, earlier = (
        free_name(docs, f"_{c}") for c in ("s", "shelf", "turn", "n", "before", "slots", "earlier")
    )
    shelves = docs.count() // SHELF_ROWS + 1
    # Plain columns that are never null, so that the sums and the join share one shuffle.
    placed = (
        docs.withColumn(s, F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")))
        .withColumn(turn, F.xxhash64(F.col(key), F.col(text)))
        .withColumn(shelf, F.pmod(F.col(turn), F.lit(shelves)))
        .withColumn(n, F.coalesce(F.char_length(text), F.lit(0)).cast("bigint"))
    )

    def block_at(offset: Column) -> Column:
        return F.floor(offset / F.lit(block_chars)).cast("bigint")

    shelf_lengths = placed.groupBy(s, shelf).agg(F.sum(n).alias(n))
    upto = F.sum(n).over(Window.partitionBy(s).orderBy(shelf).rowsBetween(Window.unboundedPreceding, 0))
    # Each shelf gets the slots of the blocks that it reaches into, in their order.
    reached = shelf_lengths.withColumn("upto", upto).withColumn(earlier, F.col("upto") - F.col(n)).select(
        s, shelf, earlier, F.explode(F.sequence(block_at(F.col(earlier)), block_at(F.col("upto")))).alias("block")
    )
    starts = (
        reached.join(plan.withColumnRenamed("s", s), [s, "block"])
        .groupBy(s, shelf, earlier)
        .agg(F.array_sort(F.collect_list(F.struct("block", "slot", "release", "deadline"))).alias(slots))
    )
    upto = F.sum(n).over(Window.partitionBy(s, shelf).orderBy(turn, key).rowsBetween(Window.unboundedPreceding, 0))
    joined = placed.withColumn(before, upto - F.col(n)).join(starts, [s, shelf])

    offset = F.col(earlier) + F.col(before)
    block = F.get(F.col(slots), (block_at(offset) - block_at(F.col(earlier))).cast("int"))
    return joined.withColumn(
        name,
        F.struct(
            *(block[c].alias(c) for c in ("block", "slot", "release", "deadline")),
            F.col(n).alias("n_chars"),
            offset.alias("offset"),
        ),
    ).select(*docs.columns, name)


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, place: str | None = None,
                block_chars: int | None = None, key: str = "doc_id", source: str = "source", text: str = "text",
                least_share: float = LEAST_SHARE) -> DataFrame:
    """The same documents and columns, sorted into the mixed order.

    Written files keep the order, but Spark may read them back in another. A bigint column
    named by ``place`` restores it: sorted by it and then by ``key``, the rows are in the mixed
    order again. Only documents without text share a place with others. The column takes the
    place of one of that name.
    """
    lengths = source_lengths(docs, source, text)
    block_chars = block_chars or block_length(lengths)
    name = free_name(docs, "_place")
    placed = schedule(docs, weights, key, source, text, block_chars, name, least_share, lengths)
    slot, offset = F.col(f"`{name}`.slot"), F.col(f"`{name}`.offset")
    kept = [F.col(f"`{c}`") for c in docs.columns if not place or c.lower() != place.lower()]
    number = [(slot * block_chars + offset % block_chars).alias(place)] if place else []
    return placed.orderBy(slot, offset, key).select(*kept, *number)

"""SimHash near-duplicates by the generalised pigeonhole principle.

Documents link when their 64-bit fingerprints differ in at most ``max_bits`` bits. The
bits are grouped into parts, correlated bits together, and each part gets its own
threshold t. If the thresholds plus one add up to ``max_bits`` plus one, any two linked
fingerprints agree within t bits on some part, so probing the parts finds every link. The
number of parts and the thresholds are those with the least estimated work, found by
dynamic programming over counts taken from all fingerprints.

Exact copies collapse to one fingerprint first. A part value that many fingerprints share
is not compared pair by pair: there, each fingerprint meets others at the values one bit
away from both, which joins the same documents with a bounded number of rows each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import free_name, ready, stored
from topuplens.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints that share a part value are compared pairwise up to this many.
PAIRWISE = 32
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint_bits(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words.

    Shingles count as often as they occur; a shorter text is one shingle. A bit is set
    when over half of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    k = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[k - 1 :].tolist())], dtype=np.uint64)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_bits(t, words_per_shingle) for t in texts], dtype="int64")

    return of(text)


@dataclass(frozen=True)
class Part:
    """Some bits of the fingerprint, and within how many of them linked fingerprints must agree."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _flips(bits: tuple[int, ...], most: int) -> list[int]:
    """Every change of at most ``most`` of the bits."""
    changes = [0]
    for _ in range(most):
        changes = sorted({c ^ (1 << b) if not c >> b & 1 else c for c in changes for b in bits} | set(changes))
    return [_signed(c) for c in changes]


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have both bits i and j set."""

    def count(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for b in batches:
            bits = np.unpackbits(b["fp"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            total, n = total + bits.T @ bits, n + len(b)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(total.ravel(), n).astype(np.int64)})

    rows = prints.select("fp").mapInPandas(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in rows:
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def plan_parts(n: int, together: np.ndarray, max_bits: int) -> list[Part]:
    """Group correlated bits and give each group the threshold that makes the total work least."""
    share = together.diagonal() / max(n, 1)
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    agree = np.clip(share**2 + (1 - share) ** 2, 1e-9, 1)  # chance that two fingerprints agree on a bit
    best: tuple[float, list[Part]] | None = None
    for parts in range(1, max_bits + 2):
        groups = _grouped(related, parts)
        costs = [[_work(n, agree[list(g)], t) for t in range(-1, max_bits + 1)] for g in groups]
        # reach[s]: least work of the parts so far whose thresholds plus one add up to s.
        reach: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for s, (w, chosen) in reach.items():
                for t in range(-1, max_bits + 1):
                    if s + t + 1 <= max_bits + 1 and (s + t + 1 not in step or w + cost[t + 1] < step[s + t + 1][0]):
                        step[s + t + 1] = (w + cost[t + 1], [*chosen, t])
            reach = step
        work, chosen = reach[max_bits + 1]
        if best is None or work < best[0]:
            best = (work, [Part(tuple(g), t) for g, t in zip(groups, chosen) if t >= 0])
    return best[1]


def _grouped(related: np.ndarray, parts: int) -> list[list[int]]:
    """Equal groups of bits, each grown from the bit most related to those already in it."""
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = BITS * (k + 1) // parts - BITS * k // parts
        group = [min(left)]
        left.discard(group[0])
        while len(group) < size:
            nearest = max(left, key=lambda b: (related[b, group].sum(), -b))
            group.append(nearest)
            left.discard(nearest)
        groups.append(sorted(group))
    return groups


def _work(n: int, agree: np.ndarray, threshold: int) -> float:
    """Rows written for the probes of a part, plus the pairs they are expected to meet."""
    if threshold < 0:
        return 0.0
    within = np.zeros(threshold + 1)  # chance of differing in 0, 1, ... bits
    within[0] = 1.0
    for a in agree:
        within[1:] = within[1:] * a + within[:-1] * (1 - a)
        within[0] *= a
    return n * len(_flips(tuple(range(len(agree))), threshold)) + n * n / 2 * within.sum()


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, parts: list[Part] | None = None) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    Not every such pair is a row, but pairs left out are joined through others in the result.
    """
    if parts is None:
        parts = plan_parts(*bit_statistics(prints), max_bits)
    probes = None
    for k, part in enumerate(parts):
        changes = F.explode(F.array(*[F.lit(c) for c in _flips(part.bits, part.threshold)]))
        rows = prints.select("fp", changes.alias("change")).select(
            F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(part.mask)).bitwiseXOR(F.col("change")).alias("value"), "fp", (F.col("change") == 0).alias("own")
        )
        probes = rows if probes is None else probes.union(rows)
    probes = stored(probes, "probes")
    held = probes.groupBy("part", "value").agg(F.count("*").alias("n"), F.max("own").alias("met")).where("n > 1 and met").drop("met")
    met = probes.join(held, ["part", "value"])
    few = met.where(F.col("n") <= PAIRWISE)
    pairs = few.where("own").select("part", "value", F.col("fp").alias("a")).join(
        few.select("part", "value", F.col("fp").alias("b")), ["part", "value"]
    )
    pairs = pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    return pairs.select("a", "b").union(_links_by_neighbour(met.where(F.col("n") > PAIRWISE).select("fp").distinct(), max_bits))


def _links_by_neighbour(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links through shared neighbours: two values within d bits have one within half of d of both.

    An even ``max_bits`` is met from both ends. For an odd one, one end steps one bit further.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    every = tuple(range(BITS))

    def reach(most: int) -> DataFrame:
        changes = F.explode(F.array(*[F.lit(c) for c in _flips(every, most)]))
        return prints.select("fp", changes.alias("change")).select(F.col("fp").bitwiseXOR(F.col("change")).alias("hub"), "fp")

    if near == far:
        # All that meet at one hub are within max_bits of each other, so a star joins them.
        met = reach(near).groupBy("hub").agg(F.collect_set("fp").alias("all")).where(F.size("all") > 1)
        return met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b").distinct()
    ends = reach(near).alias("x").join(reach(far).alias("y"), "hub").select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))
    return ends.where("a != b").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", max_bits: int = MAX_BITS,
                          words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that links reach. Texts without words share the
    fingerprint zero and link like any other. Repeated rows keep a row each. A document
    without an id gets its group's smallest id, which is null only if no member has one.
    """
    ready(docs.sparkSession)
    marked = stored(docs.select(F.col(key).alias("doc_id"), fingerprint(F.col(text), words_per_shingle).alias("fp")), "simhash")
    prints = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits))
    grouped = prints.join(roots, prints["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = grouped.join(least, "root").select("fp", "component_id")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return marked.join(groups, "fp").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", max_bits: int = MAX_BITS,
                         words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, columns unchanged.

    Rows that repeat one id are the same document and stay or go together. Of documents
    without an id, all stay whose group has no id at all.
    """
    groups = near_duplicate_groups(docs, key, text, max_bits, words_per_shingle)
    dropped = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    dropped = dropped.select(F.col("doc_id").alias(free_name(docs, "_dropped"))).distinct()
    return docs.join(dropped, docs[key].eqNullSafe(dropped[dropped.columns[0]]), "left_anti")

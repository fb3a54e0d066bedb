"""Removing passages that occur anywhere else, by merging Burrows-Wheeler transforms.

Every byte covered by a ``LENGTH``-byte string that also starts somewhere else, in any
document, is removed. Documents are read as UTF-8 bytes and matches don't cross them.

1. Each document is cut into runs: neighbouring windows of ``LENGTH`` bytes whose smallest
   ``GRAM``-byte hash is the same. Equal windows have equal hashes, so a repeat lies in two
   runs of one hash, or twice in one. Most hashes occur once, and their runs are done with.
2. Runs whose whole text occurs elsewhere are repeats from end to end.
3. What is left are the runs at the ends of repeats. Their texts are dealt out by hash. A task
   sorts them in small shards, each kept as its Burrows-Wheeler transform, and merges the
   transforms by refining their interleaving: after d rounds it is right for the first d
   bytes of all suffixes, and suffixes that are equal that far are known. After ``LENGTH``
   rounds, those still together are the repeated windows. No suffix is sorted twice.

Texts of one hash that are long together, be they many or a single line of dashes, aren't
gathered in one task: there, each window's 128-bit digest is counted instead, which finds the
same windows.

A null text is empty and short texts have no repeats. A row that repeats another repeats its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import free_name, ready, stored

LENGTH = 200
GRAM = 64
# Bytes of a text looked at together, and bytes in a shard that is sorted by itself.
STRETCH = 1 << 22
SHARD = 1 << 16
# Shards merged together, about as much as a core's cache holds.
MERGED = 4
# Bytes of different texts of one hash that one task compares.
TOGETHER = 1 << 20
# Windows whose digests are held at a time.
DIGESTS = 1 << 16


def gram_hashes(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A 64-bit hash of each ``size`` bytes, a power of two, built from those of its halves."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < size:
        h = h[:-step] * np.uint64(0xBF58476D1CE4E5B9) + (h[step:] ^ (h[step:] >> np.uint64(29)))
        h ^= h >> np.uint64(32)
        step *= 2
    return h


def window_minima(h: np.ndarray, width: int) -> np.ndarray:
    step, low = 1, h
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    return np.minimum(low[: len(h) - width + 1], low[width - step :]) if step < width else low


def runs_of(data: bytes, length: int = LENGTH, gram: int = GRAM) -> Iterator[tuple[int, int, int, int, bool]]:
    """(hash, text digest, start, windows, whether the hash occurs twice) of each run."""
    for base in range(0, max(len(data) - length + 1, 0), STRETCH):
        part = np.frombuffer(data, dtype=np.uint8, count=min(STRETCH + length - 1, len(data) - base), offset=base)
        h = gram_hashes(part, gram)
        low = window_minima(h, length - gram + 1)
        cuts = np.flatnonzero(low[1:] != low[:-1]) + 1
        starts = np.concatenate([[0], cuts])
        ends = np.append(cuts, len(low))
        values = low[starts]
        reach = length - gram
        for m, a, b in zip(values.tolist(), starts.tolist(), ends.tolist()):
            twice = b - a > 1 and int((h[a : b + reach] == np.uint64(m)).sum()) > 1
            yield _signed(m), _signed(xxhash.xxh3_64_intdigest(data[base + a : base + b + length - 1])), base + a, b - a, twice


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of some texts and, by row, where its suffix starts.

    Texts are laid end to end, each followed by an end mark. Marks read as 0 and bytes as one
    more than their value, which fits a byte because UTF-8 has no 255.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    marks = np.cumsum(sizes) - 1
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    symbols[marks] = 0
    # Marks differ from each other, in the order of their texts, so no two suffixes are equal.
    rank = symbols + len(texts)
    rank[marks] = np.arange(len(texts))
    n, step = len(rank), 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:-step] = rank[step:] + 1
        both = rank * (n + 258 + len(texts)) + after
        rows = np.argsort(both)
        ordered = both[rows]
        rank = np.empty(n, dtype=np.int64)
        rank[rows] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[rows[-1]] == n - 1 or step >= n:
            break
        step = min(2 * step, n - 1) if n > 1 else n
    return symbols[rows - 1].astype(np.uint8), rows


def tied_rows(transforms: list[np.ndarray], depth: int) -> np.ndarray:
    """Merge transforms until suffixes are in the order of their first ``depth`` symbols.

    Returns the rows, numbered through all transforms, whose suffixes agree that far with
    another one, without an end mark. A round puts the symbol before each suffix in front
    of it: the interleaving of the longer suffixes is that of the shorter ones, dealt out by
    symbol. A suffix that differs from all others has its final place and is left out from then on.
    An even depth is reached two symbols at a time.
    """
    symbols = np.concatenate(transforms)
    longer = np.empty(len(symbols), dtype=np.int32)  # the row of the suffix one symbol longer
    base = 0
    for t in transforms:
        longer[base + np.argsort(t, kind="stable")] = np.arange(base, base + len(t), dtype=np.int32)
        base += len(t)
    if depth % 2 == 0:
        further = symbols[longer]
        symbols = np.where((symbols > 0) & (further > 0), further.astype(np.uint16) << 8 | symbols, 0).astype(np.uint16)
        longer, depth = longer[longer], depth // 2
    rows = np.arange(len(symbols), dtype=np.int32)
    new = np.zeros(len(rows), dtype=bool)  # whether a row's suffix differs from that of the row above
    for _ in range(depth):
        group = np.cumsum(new, dtype=np.int32)
        lead = symbols[rows]
        dealt = np.argsort(lead, kind="stable")
        dealt = dealt[int((lead == 0).sum()) :]
        if not len(dealt):
            return rows[:0]
        lead, group, rows = lead[dealt], group[dealt], longer[rows[dealt]]
        new = np.ones(len(rows) + 1, dtype=bool)
        new[1:-1] = (group[1:] != group[:-1]) | (lead[1:] != lead[:-1])
        tied = ~(new[:-1] & new[1:])
        new = new[:-1]
        if not tied.all():
            rows, new = rows[tied], new[tied]
    return rows


def repeated_windows(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, the starts of its windows that occur again in it or in another text."""
    shards: list[list[int]] = [[]]
    held = 0
    for k, t in enumerate(texts):
        if held and held + len(t) > SHARD:
            shards.append([])
            held = 0
        shards[-1].append(k)
        held += len(t) + 1
    built = [transform([texts[k] for k in s]) for s in shards]
    tied = np.sort(tied_rows([t for t, _ in built], length))
    found: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(texts)
    base = 0
    for members, (_, rows) in zip(shards, built):
        low, high = np.searchsorted(tied, (base, base + len(rows)))
        places = np.sort(rows[tied[low:high] - base])
        begins = np.cumsum([0, *(len(texts[k]) + 1 for k in members)])
        cuts = np.searchsorted(places, begins)
        for j, k in enumerate(members):
            found[k] = places[cuts[j] : cuts[j + 1]] - begins[j]
        base += len(rows)
    return found


def spans(starts: np.ndarray, length: int = LENGTH) -> list[tuple[int, int]]:
    """The stretches that windows at ascending ``starts`` cover."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(starts[1:] > starts[:-1] + length)
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, len(starts) - 1)] + length).tolist()))


def window_digests(piece: bytes, length: int = LENGTH) -> Iterator[list[tuple[bytes, int, list[tuple[int, int]]]]]:
    """The digests of a text's windows, with how often each occurs and the stretches it covers.

    Yields lists that each stand for up to ``DIGESTS`` neighbouring windows, so a long text of one
    repeated character takes few rows and little memory.
    """
    for base in range(0, len(piece) - length + 1, DIGESTS):
        found: dict[bytes, list[int]] = {}
        for k in range(base, min(base + DIGESTS, len(piece) - length + 1)):
            found.setdefault(xxhash.xxh3_128_digest(piece[k : k + length]), []).append(k)
        yield [(digest, len(starts), spans(np.array(starts), length)) for digest, starts in found.items()]


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches (id, h, start, end) to remove, for ``docs`` of id, text and h, a hash of the text."""

    def find(batches):
        for b in batches:
            rows = [(i, h, *r) for i, h, t in zip(b["id"], b["h"], b["text"]) for r in runs_of((t or "").encode("utf-8", "replace"), length)]
            yield pd.DataFrame(rows, columns=["id", "h", "gram", "body", "start", "windows", "twice"]).astype({"id": "Int64"})

    runs = stored(docs.mapInPandas(find, "id bigint, h bigint, gram bigint, body bigint, start int, windows int, twice boolean"), "runs")
    bodies = runs.groupBy("gram", "body").agg(F.count("*").alias("n"), F.max("twice").alias("twice"), F.max(F.col("windows") + F.lit(length - 1)).alias("size"))
    grams = bodies.groupBy("gram").agg(F.sum("n").alias("runs"), F.count("*").alias("bodies"), F.max("twice").alias("any"), F.sum("size").alias("together"))
    shared = stored(bodies.join(grams.where("runs > 1 or any").select("gram", "bodies", "any", "together"), "gram"), "shared-runs")
    hits = stored(runs.drop("twice").join(shared, ["gram", "body"]), "run-hits")
    whole = hits.where("n > 1").select("id", "h", "start", (F.col("start") + F.col("windows") + F.lit(length - 1)).alias("end"))

    # One text for each body of a hash that has several, or that may repeat within itself.
    unsure = hits.where("bodies > 1 or any")
    one = F.min_by(F.struct("id", "h", "start", "windows"), F.struct("id", "h", "start")).alias("at")
    chosen = unsure.groupBy("gram", "body").agg(one, F.first("n").alias("n"), F.first("together").alias("together"))
    wanted = chosen.groupBy("at.id", "at.h").agg(F.collect_list(F.struct("gram", "n", "together", "at.start", "at.windows")).alias("runs"))
    wanted = wanted.select(F.col("id").alias("i"), F.col("h").alias("hh"), "runs")
    once = docs.join(wanted, (docs["h"] == wanted["hh"]) & docs["id"].eqNullSafe(wanted["i"]))

    def cut(batches):
        for b in batches:
            rows = []
            for i, h, t, found in zip(b["id"], b["h"], b["text"], b["runs"]):
                data = t.encode("utf-8", "replace")
                rows += [(i, h, r["gram"], r["n"], r["together"], r["start"], data[r["start"] : r["start"] + r["windows"] + length - 1]) for r in found]
            yield pd.DataFrame(rows, columns=["id", "h", "gram", "n", "together", "start", "piece"]).astype({"id": "Int64"})

    pieces = stored(
        once.select("id", "h", "text", "runs").mapInPandas(cut, "id bigint, h bigint, gram bigint, n bigint, together bigint, start int, piece binary"), "pieces"
    )

    def merge(batches):
        held, size = [], 0
        for b in batches:
            for gram, group in b.groupby("gram", sort=False):
                # Batches may part a group; its rows stay together below.
                if held and held[-1][0] != gram and size > MERGED * SHARD:
                    yield _repeats([r for _, rows in held for r in rows], length)
                    held, size = [], 0
                rows = list(zip(group["id"], group["h"], group["n"], group["start"], group["piece"]))
                held.append((gram, rows))
                size += sum(len(r[4]) for r in rows)
        if held:
            yield _repeats([r for _, rows in held for r in rows], length)

    edges = "id bigint, h bigint, start int, end int"
    few = pieces.where(F.col("together") <= TOGETHER).repartition("gram").sortWithinPartitions("gram").mapInPandas(merge, edges)

    def digests(batches):
        for b in batches:
            for i, h, n, start, piece in zip(b["id"], b["h"], b["n"], b["start"], b["piece"]):
                for found in window_digests(piece, length):
                    rows = [(i, h, n, digest, c, [{"start": start + x, "end": start + y} for x, y in covered]) for digest, c, covered in found]
                    yield pd.DataFrame(rows, columns=["id", "h", "n", "digest", "c", "covered"]).astype({"id": "Int64"})

    kinds = "id bigint, h bigint, n bigint, digest binary, c bigint, covered array<struct<start:int,end:int>>"
    windows = pieces.where(F.col("together") > TOGETHER).mapInPandas(digests, kinds)
    again = windows.groupBy("digest").agg(F.sum("c").alias("all")).where(F.col("all") > 1).select("digest")
    many = windows.where("n = 1").join(again, "digest").select("id", "h", F.inline("covered"))
    return whole.union(few).union(many)


def _repeats(rows: list[tuple], length: int) -> pd.DataFrame:
    out = []
    for (i, h, n, start, _), starts in zip(rows, repeated_windows([r[4] for r in rows], length)):
        if n == 1:  # other bodies occur elsewhere as a whole
            out += [(i, h, start + a, start + b) for a, b in spans(starts, length)]
    return pd.DataFrame(out, columns=["id", "h", "start", "end"]).astype({"id": "Int64"})


def without_repeats(docs: DataFrame, name: str, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                    as_text: bool = False) -> DataFrame:
    """``docs`` with a struct column ``name``: n_bytes, n_removed, spans (start, end) and kept, the bytes left.

    With ``as_text``, kept is a string, without the characters of which only some bytes are left."""
    ready(docs.sparkSession)
    plain = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("h"))
    found = repeated_spans(plain, length).groupBy("id", "h").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    i, h, at = (free_name(docs, f"_{c}") for c in ("id", "h", "found"))
    found = found.select(F.col("id").alias(i), F.col("h").alias(h), F.col("found").alias(at))
    joined = docs.join(found, (F.xxhash64(docs[text]) == found[h]) & docs[key].cast("bigint").eqNullSafe(found[i]), "left")

    kind = "string" if as_text else "binary"

    @F.pandas_udf(f"n_bytes bigint, n_removed bigint, spans array<struct<start:int,end:int>>, kept {kind}")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for t, stretches in zip(texts, removed):
            data = (t or "").encode("utf-8", "replace")
            merged: list[list[int]] = []
            for a, b in sorted((s["start"], s["end"]) for s in (stretches if stretches is not None else ())):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            edges = [0, *(x for m in merged for x in m), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), [{"start": a, "end": b} for a, b in merged], kept.decode("utf-8", "ignore") if as_text else kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "spans", "kept"])

    return joined.withColumn(name, cut(F.col(text), F.col(at))).select(*docs.columns, name)


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: str = "n_chars", length: int = LENGTH) -> DataFrame:
    """The same rows and columns with repeated passages cut from ``text``, and ``size``, where
    there is such a column, set to the new length. Texts without repeats stay as they are."""
    name = free_name(docs, "_cut")
    cut = without_repeats(docs, name, key, text, length, as_text=True)
    changed, left = F.col(f"`{name}`.n_removed") > 0, F.col(f"`{name}`.kept")
    new = {text: F.when(changed, left).otherwise(F.col(text))}
    if size in docs.columns:
        new[size] = F.when(changed, F.char_length(left).cast(docs.schema[size].dataType)).otherwise(F.col(size))
    return cut.withColumns(new).select(*docs.columns)

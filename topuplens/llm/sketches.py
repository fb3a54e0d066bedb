"""Document fingerprints as bottom-k sketches of word shingles.

A sketch keeps the ``SIZE`` smallest hashes of a text's different five-word shingles. The
smallest hashes of two sketches together are those of the joint text, so sketches of parts
merge into the sketch of the whole, and comparing two estimates resemblance, containment and
the number of different shingles.

A sketch is text: base64 of ascending 64-bit big-endian hashes. A text without words, or a
null one, has the empty sketch; one shorter than a shingle is one shingle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import ready

SIZE = 128
SHINGLE_WORDS = 5
_SPACE = float(1 << 64)


def sketch(text: str | None, size: int = SIZE, words_per_shingle: int = SHINGLE_WORDS) -> str:
    words = (text or "").encode("utf-8", "replace").split()
    if not words:
        return ""
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    digest, k = xxhash.xxh64_intdigest, min(words_per_shingle, len(words))
    return _text(np.array([digest(joined[a : b - 1]) for a, b in zip([0, *ends], ends[k - 1 :])], dtype=np.uint64), size)


def _text(hashes: np.ndarray, size: int) -> str:
    return base64.b64encode(np.unique(hashes)[:size].astype(">u8").tobytes()).decode()


def _hashes(s: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(s or ""), dtype=">u8").astype(np.uint64)


def merged(sketches: Iterable[str | None], size: int = SIZE) -> str:
    """The sketch of all texts together."""
    return _text(np.concatenate([np.zeros(0, np.uint64), *map(_hashes, sketches)]), size)


def resemblance(a: str | None, b: str | None, size: int = SIZE) -> float:
    """Estimated share of the different shingles of both texts that both have; 1 for two empty ones."""
    x, y = _hashes(a), _hashes(b)
    both = np.union1d(x, y)[:size]
    if not len(both):
        return 1.0
    return float(len(np.intersect1d(np.intersect1d(x, y, assume_unique=True), both, assume_unique=True)) / len(both))


def distinct_shingles(s: str | None, size: int = SIZE) -> float:
    """Estimated number of different shingles; exact below ``size``."""
    x = _hashes(s)
    return float(len(x)) if len(x) < size else (size - 1) / (float(x[-1]) / _SPACE)


def containment(a: str | None, b: str | None, size: int = SIZE) -> float:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    alone = distinct_shingles(a, size)
    if not alone:
        return 1.0
    return min(1.0, resemblance(a, b, size) * distinct_shingles(merged([a, b], size), size) / alone)


def sketched(text: Column, size: int = SIZE, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sketch(t, size, words_per_shingle))

    return of(F.coalesce(text.cast("string"), F.lit("")))


def compared(a: Column, b: Column, measure=resemblance, size: int = SIZE) -> Column:
    """``resemblance`` or ``containment`` of two sketch columns."""

    @F.pandas_udf("double")
    def of(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([measure(i, j, size) for i, j in zip(x, y)], dtype="float64")

    return of(a, b)


def merge_sketches(sketches: DataFrame, keys: Sequence[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One sketch and shingle count per group. Each task merges its own rows first, so that a
    large group sends one sketch per task."""
    ready(sketches.sparkSession)
    named = sketches.select(F.struct(*keys).alias("key"), F.col(column).alias("sketch"))
    schema = f"key {named.schema['key'].dataType.simpleString()}, sketch string"

    def combine(batches):
        held: dict[tuple, str] = {}
        for b in batches:
            for row_key, group in b.assign(k=[tuple(k.values()) for k in b["key"]]).groupby("k", dropna=False, sort=False):
                held[row_key] = merged([held.get(row_key, ""), *group["sketch"]], size)
        names = [k.split(".")[-1] for k in keys]
        if held:
            yield pd.DataFrame({"key": [dict(zip(names, k)) for k in held], "sketch": list(held.values())})

    @F.pandas_udf("string")
    def together(s: pd.Series) -> str:
        return merged(s, size)

    @F.pandas_udf("double")
    def count(s: pd.Series) -> pd.Series:
        return pd.Series([distinct_shingles(x, size) for x in s], dtype="float64")

    parts = named.mapInPandas(combine, schema)
    return parts.groupBy("key").agg(together("sketch").alias(column)).select("key.*", column, count(column).alias("distinct_shingles"))


def compare_texts(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """``rows`` with ``fingerprint`` of ``text`` and, for each name and text column in ``others``,
    ``<name>_fingerprint`` and ``near_<name>``, its resemblance to the first."""
    ready(rows.sparkSession)
    out = rows.withColumn("fingerprint", sketched(F.col(text)))
    for name, column in others.items():
        out = out.withColumn(f"{name}_fingerprint", sketched(F.col(column)))
    for name in others:
        out = out.withColumn(f"near_{name}", compared(F.col("fingerprint"), F.col(f"{name}_fingerprint")))
    return out

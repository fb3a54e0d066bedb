"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

A merge can only be undone by one that starts further right and ranks earlier, so what
follows a symbol matters up to a fixed distance. ``Vocabulary.lookahead`` computes that
distance from the merge list. A word of any length is read through a buffer a few times as
long: a token leaves it once that much text behind it is known, when nothing to come can
change it. Short words fit the buffer whole, so those of many texts are merged together,
one array operation at a time.

Vocabularies are the JSON files of the tokenizers library, and results equal that
library's. Strings of special tokens in a text become those tokens, as they do there.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import ready

# White space other than a single space.
_UNEVEN_BLANKS = regex.compile(r"\s{2,}|[^\S ]")
# How byte-level vocabularies without a pattern of their own cut text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words remembered with their tokens; the memory is emptied when full, which changes no result.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 64
# Widths, in bytes, of the tables in which words are merged together. Longer words are streamed.
TABLE_WIDTHS = (8, 16, 32, 64)
# Characters of text encoded together, and ids decoded together.
CHARS_AT_ONCE = 1 << 20
IDS_AT_ONCE = 1 << 16


class WordMemory:
    """Ids of words met before, as little-endian 32-bit integers, so that a text is one join.

    ``encode`` gives the ids of a list of different words.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.encode, self.known = encode, {}

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts given as their words."""
        words = set().union(*texts)
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(words.difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        found = [b"".join(map(self.known.__getitem__, t)) for t in texts]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return found


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {b: chr(b) for b in plain}
    for k, b in enumerate(b for b in range(256) if b not in signs):
        signs[b] = chr(256 + k)
    return [signs[b] for b in range(256)]


class Vocabulary:
    """Tokens, merges and text rules read from a tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: k for k, pair in enumerate(merges)}
        self.ids: dict[str, int] = dict(model["vocab"])
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = {i: t for t, i in (*self.ids.items(), *self.special.items())}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        steps = spec.get("normalizer") or {}
        self.normalizers = [s["type"] for s in steps.get("normalizers", [steps] if steps else [])]
        self.words = regex.compile(_word_pattern(spec.get("pre_tokenizer")))
        self.joins_bytes = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        self.signs = dict(enumerate(byte_alphabet()))
        self.lookahead = sufficient_lookahead(merges, self.word_end)
        self._memory = WordMemory(self.encode_words)

    def normalize(self, text: str) -> str:
        for step in self.normalizers:
            if step == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step == "Replace":
                text = _UNEVEN_BLANKS.sub(" ", text)
            elif step == "Lowercase":
                # Letter by letter: a final sigma is no special case.
                text = text.replace("Σ", "σ").lower()
        return text

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of a whole text; none for a null one."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text."""
        parts = [self.specials.split(t or "") if self.specials else [t or ""] for t in texts]
        plain = [self.words.findall(self.normalize(p)) for split in parts for p in split if p not in self.special]
        ids = iter(self._memory.ids(plain))
        return [
            np.frombuffer(b"".join(np.int32(self.special[p]).tobytes() if p in self.special else next(ids) for p in split), dtype="<i4")
            for split in parts
        ]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word: short words together, longer ones as streams."""
        data = [w.encode("utf-8", "replace") for w in words]
        found: dict[int, bytes] = {}
        fits = np.searchsorted(TABLE_WIDTHS, [len(d) for d in data])
        for k, width in enumerate(TABLE_WIDTHS):
            rows = np.flatnonzero(fits == k)
            if len(rows):
                found.update(zip(rows.tolist(), self.pairs.merge([data[r] for r in rows], width)))
        for k, word in enumerate(words):
            yield found[k] if k in found else np.fromiter(self.encode_word(word), dtype="<i4").tobytes()

    @cached_property
    def pairs(self) -> MergeTable:
        return MergeTable(self)

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        """What each token of a byte-level vocabulary stands for."""
        byte = {sign: b for b, sign in self.signs.items()}
        return {i: t.encode() if t in self.special else bytes(byte[c] for c in t) for i, t in self.tokens.items()}

    def encode_word(self, word: str) -> Iterator[int]:
        """Tokens of one word, each as soon as it is stable. Holds a few lookaheads of text."""
        data = word.encode("utf-8", "replace")
        ahead, size = self.lookahead, 3 * self.lookahead
        held: list[str] = []
        at = 0
        while at < len(data) or held:
            fresh = data[at : at + max(size - len(held), 1)].decode("latin-1").translate(self.signs)
            at += len(fresh)
            held += fresh
            done = at >= len(data)
            if done:
                held[-1] += self.word_end
            tokens = merged(held, self.ranks)
            if done:
                yield from (self.ids[t] for t in tokens)
                return
            gone = 0
            for token in tokens:
                if gone + len(token) > len(held) - ahead:
                    break
                gone += len(token)
                yield self.ids[token]
            if gone:
                del held[:gone]
            else:  # a longer token than the buffer: read on
                size += ahead

    def decode(self, ids: Iterable[int]) -> str:
        """The text of all ids at once."""
        return "".join(decoded(self, ids))


class MergeTable:
    """The merge list as sorted arrays, to merge many short words at once."""

    def __init__(self, vocabulary: Vocabulary):
        ids, end = vocabulary.ids, vocabulary.word_end
        self.size, self.none = max(ids.values()) + 2, len(vocabulary.ranks)
        keys = np.array([ids[a] * self.size + ids[b] for a, b in vocabulary.ranks], dtype=np.int64)
        order = np.argsort(keys)
        # The last entry stands for pairs that don't merge.
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.fromiter(vocabulary.ranks.values(), np.int64)[order], self.none)
        self.joined = np.array([ids[a + b] for a, b in vocabulary.ranks], dtype=np.int64)
        self.inner = np.array([ids[vocabulary.signs[b]] for b in range(256)], dtype=np.int64)
        self.last = np.array([ids[vocabulary.signs[b] + end] for b in range(256)], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], self.none)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """The ids of words of at most ``width`` bytes, none empty.

        Each is a row. A step applies every row's earliest-ranked merge, the leftmost of equals.
        """
        lengths = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(-1, width)
        blank = self.size - 1  # fills the rows, and is part of no merge
        parts = np.where(np.arange(width) < lengths[:, None], self.inner[raw], blank)
        rows = np.arange(len(words))
        parts[rows, lengths - 1] = self.last[raw[rows, lengths - 1]]
        parts = np.pad(parts, ((0, 0), (1, 1)), constant_values=blank)
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        done = np.full((len(words), width), blank, dtype="<i4")
        columns = np.arange(width + 1)
        while len(rows):
            best = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), best]
            over = least == self.none
            if over.any():
                done[rows[over]] = parts[over, 1:-1]
                live = ~over
                rows, parts, ranks, best, least = rows[live], parts[live], ranks[live], best[live], least[live]
            # Close the gap that the merge leaves, then rank the two pairs around it anew.
            each = np.arange(len(rows))
            parts[:, :-1] = np.where(columns > best[:, None], parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(columns[:-1] > best[:, None], ranks[:, 1:], ranks[:, :-1])
            parts[each, best] = self.joined[least]
            ranks[each, best] = self.rank(parts[each, best], parts[each, best + 1])
            ranks[each, best - 1] = self.rank(parts[each, best - 1], parts[each, best])
        counts = (done != blank).sum(axis=1)
        return [row[: 4 * n] for row, n in zip(map(bytes, done.view(np.uint8)), counts.tolist())]


def _word_pattern(step: dict | None) -> str:
    steps = (step or {}).get("pretokenizers", [step] if step else [])
    for s in steps:
        if s["type"] == "Split" and s["invert"] and s["behavior"] == "Removed":
            return s["pattern"]["Regex"]
    if any(s["type"] == "ByteLevel" and s.get("use_regex", True) and not s.get("add_prefix_space") for s in steps):
        return BYTE_LEVEL_WORDS
    raise ValueError("this tokenizer file cuts words in a way that isn't supported")


def merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Apply the merges, the earliest-ranked first and the leftmost of equals, until none is left."""
    parts, none = list(symbols), len(ranks)
    rank = ranks.get
    order = [rank(pair, none) for pair in zip(parts, parts[1:])]
    while order:
        best = min(order)
        if best == none:
            break
        k = order.index(best)
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
        del order[k]
        if k < len(order):
            order[k] = rank((parts[k], parts[k + 1]), none)
        if k:
            order[k - 1] = rank((parts[k - 1], parts[k]), none)
    return parts


def sufficient_lookahead(merges: list[tuple[str, str]], word_end: str = "") -> int:
    """How many symbols after a token can bear on it, from the merge list alone.

    A merge (u, v) fails when a part at the right end of v went into an earlier-ranked merge
    with what follows, which in turn may have failed the same way. The longest such chain
    bounds the distance. One pass in rank order finds it.
    """

    def length(t: str) -> int:
        return len(t.removesuffix(word_end)) if word_end else len(t)

    right = {a + b: b for a, b in reversed(merges)}
    reach: dict[str, int] = {}  # by left part: how far right its merges so far depend on text
    most = 1
    for u, v in merges:
        part, chained = v, 0
        while part:
            chained = max(chained, reach.get(part, 0))
            part = right.get(part, "")
        reach[u] = max(reach.get(u, 0), length(v) + chained)
        most = max(most, length(u) + reach[u])
    return most


def decoded(vocabulary: Vocabulary, ids: Iterable[int]) -> Iterator[str]:
    """Text of a stream of ids, piece by piece. Between pieces, at most one unfinished character is held.

    A byte-level decoder turns tokens into bytes and bytes into text. Files that name no
    decoder give their tokens joined by spaces, as the library does.
    """
    if not vocabulary.joins_bytes:
        gap = ""
        for some in batched(ids, IDS_AT_ONCE):
            tokens = [vocabulary.tokens[i] for i in some if i in vocabulary.tokens]
            if tokens:
                yield gap + " ".join(tokens)
                gap = " "
        return
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for some in batched(ids, IDS_AT_ONCE):
        yield state.decode(b"".join(vocabulary.token_bytes.get(i, b"") for i in some))
    yield state.decode(b"", final=True)


@lru_cache(maxsize=4)
def _vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(json.loads(spec))


def load(path: str) -> str:
    """The tokenizer file's text, a few MB, which travels to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _portions(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in runs of about CHARS_AT_ONCE characters; a longer text ends its run."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= CHARS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def encoded(text: Column, spec: str) -> Column:
    """Token ids of a text column as array<int>; an empty array for null."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(spec)
        found = [ids for some in _portions(texts) for ids in vocabulary.encode_all(some)]
        offsets = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found) if found else [], pa.int32()))

    return ids(text)


def decoded_text(ids: Column, spec: str) -> Column:
    """The text of an array<int> column of ids; empty for null."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(spec)
        return pa.array([vocabulary.decode(x.values.to_numpy().tolist() if x.is_valid else ()) for x in lists], pa.string())

    return text(ids)


def encode_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns to ``keep``, n_tokens and ids of each document. A null text has no ids."""
    ready(docs.sparkSession)
    ids = encoded(F.col(text), load(tokenizer))
    return docs.select(F.col(key).alias("doc_id"), *keep, ids.alias("ids")).select("doc_id", *keep, F.size("ids").cast("bigint").alias("n_tokens"), "ids")


def decode_documents(encoded_docs: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``."""
    ready(encoded_docs.sparkSession)
    return encoded_docs.withColumn("decoded", decoded_text(F.col("ids"), load(tokenizer)))

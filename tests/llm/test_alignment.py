"""Aligned tokenizers equal a loop over every pair of tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from topuplens.llm import alignment
from topuplens.llm.bpe import byte_alphabet

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL = open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8").read()
PIECES = open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb").read()


def tokens(text):
    """Ids and bytes of both tokenizers' tokens; none if they don't give back the text."""
    a, b = Tokenizer.from_str(BYTE_LEVEL), SentencePieceProcessor(model_proto=PIECES)
    a.encode_special_tokens = True
    byte = {s: n for n, s in enumerate(byte_alphabet())}
    found_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    found_b = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        found_b.append((i, bytes([int(piece[3:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    same = all(b"".join(t for _, t in found) == (" " + text).encode() for found in (found_a, found_b))
    return (found_a, found_b) if text and same else ([], [])


def spans(found):
    at = 0
    for i, t in found:
        yield i, at, at + len(t)
        at += len(t)


def by_hand(texts):
    both = [tuple(list(spans(f)) for f in tokens(t or "")) for t in texts]
    links = [[(i, j) for i, a0, a1 in a for j, b0, b1 in b if a0 < b1 and b0 < a1] for a, b in both]
    count = Counter(pair for found in links for pair in found)
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    for (a, b), found in zip(both, links):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)] for start, end in zip([0, *ends], ends)]
        text = ";".join("|".join(g) for g in groups)
        yield (len(a), len(b), len(ends), len(found), sum(count[p] == best[p[1]] for p in found), sum(count[p] for p in found), hashlib.sha256(text.encode()).hexdigest() if a else "")


# Made-up texts: nulls, special strings, control bytes, letters outside the piece vocabulary, repeated rows.
ODD = [None, "", " ", "a", "a", "<|endoftext|> and </s>", "a▁b", "tab\tand\nline  two", "\x00", "ｆｕｌｌ 漢字 😀", "x" * 300, "it's 12345 o'clock"]


@pytest.mark.parametrize("limits", [{}, {"bucket_pairs": 40, "slice_pairs": 90}])
def test_alignment_equals_a_loop(spark, limits, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    pick = random.Random(5)
    words = ["the", "naïve", "tokenizer", "splits", "12.5", "unbelievable", "--", "Straße"]
    texts = ODD + [" ".join(pick.choices(words, k=pick.randrange(1, 30))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id bigint, text string, row string").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in alignment.align_corpus(docs, BYTE_LEVEL, PIECES, **limits).collect()}
    assert [found[k] for k in range(len(texts))] == list(by_hand(texts))


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, None)], "doc_id bigint, text string")
    assert [tuple(r) for r in alignment.align_corpus(docs, BYTE_LEVEL, PIECES).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2
    assert alignment.align_corpus(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**31, 5000))
    slots = alignment.PairSlots({b: alignment.perfect_hash(keys[keys % 3 == b]) for b in (0, 2)}, 3)
    inside = keys[keys % 3 != 1]
    assert sorted(slots.find(inside)) == list(range(len(inside)))
    assert (slots.find(keys[keys % 3 == 1]) == -1).all()

"""Packed sequences hold every token once, at the places the rows name, and leave no padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from topuplens.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: null, empty, equal, special strings, and one longer than several windows.
TEXTS = [None, "", "a b", "a b", "x <|endoftext|> y", " " * 3000, *(f"{k} word " * (k % 90) for k in range(300)), "long text, " * 9000]


def checked(pieces, texts, end_id=1, longest=2048):
    """Compare pieces with ids from the tokenizers library; returns the tokens of each sequence."""
    library = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.key].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(range(len(texts)))
    for key, own in by_doc.items():
        ids = np.array([*library.encode(texts[key] or "", add_special_tokens=False).ids, end_id], dtype="<u4")
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    sizes = {}
    for sequence, own in by_sequence.items():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == own[0].window <= longest and at & (at - 1) == 0
        sizes[sequence] = (at, own[0].step_group)
    return sizes


@pytest.mark.parametrize("pool_tokens", [packing.POOL_TOKENS, 5000])
def test_every_token_lies_in_one_full_window(spark, pool_tokens):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    pieces = packing.pack_documents(docs, TOKENIZER, 1, step_tokens=8192, pool_tokens=pool_tokens).collect()
    sizes = checked(pieces, TEXTS)
    assert {size for size, _ in sizes.values()} >= set(packing.TIERS)
    groups = defaultdict(list)
    for size, group in sizes.values():
        groups[group].append(size)
    assert all(len(set(g)) == 1 and sum(g) <= 8192 for g in groups.values())
    # Each task may leave one unfilled group for each window size.
    assert sum(sum(g) < 8192 for g in groups.values()) <= 3 * 12


def test_short_documents_stay_whole_where_they_fit():
    pool = packing.Pool(2048)
    for doc, length in enumerate([1500, 548, 700, 324, 200, 56]):
        pool.add(doc, 0, length)
    windows = list(packing.packed(pool, packing.TIERS, last=True))
    assert windows == [(2048, [(0, 0, 1500), (1, 0, 548)]), (1024, [(2, 0, 700), (3, 0, 324)]), (256, [(4, 0, 200), (5, 0, 56)])]


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, "a", 1), (None, "a", 2)], "doc_id bigint, text string, sequence_id int").coalesce(1)
    assert [(p.key, p.start, p.length) for p in packing.pack_documents(rows, TOKENIZER, 1).collect()] == [(None, 0, 2), (None, 0, 2)]
    assert packing.pack_documents(rows.limit(0), TOKENIZER, 1).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(rows, TOKENIZER, 1, tiers=(2048, 1000))

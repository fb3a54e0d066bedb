"""Tokens, archives, chats and web pages: exact round trips and held-out accuracy."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from topuplens.llm import bpe, chat, html_blocks, main_text, token_archive, warc

TEXTS = [None, "", "It's ﬁne,  é\n\nΣ 12", "a<|endoftext|>B", "x" * 3000, "ab" * 900 + " end", "the quick brown fox " * 30]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = [*TEXTS, *("".join(rng.choices("aeinorsth", k=2500)) for _ in range(5))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect():
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want and r.n_tokens == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_blocks_unpack_from_any_checkpoint():
    ids = (np.random.default_rng(1).zipf(1.3, 700_000) % 3000).astype(np.uint32)
    coder = token_archive.BlockCoder(token_archive.shares(np.bincount(ids)))
    block = coder.pack(ids)
    assert (coder.unpack(block) == ids).all()
    span = token_archive.CHECKPOINT_STEPS * token_archive.LANES
    assert (coder.unpack(block, 1, 2) == ids[span : 2 * span]).all()
    damaged = bytearray(block)
    damaged[-5] ^= 1
    with pytest.raises(ValueError):
        coder.unpack(bytes(damaged))


def test_token_archive_reads_back(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(10 - i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    token_archive.write_archive(docs, path, str(tmp_path / "a"))
    library, start, want = Tokenizer.from_file(path), 0, []
    for i, t in reversed(list(enumerate(TEXTS))):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want.append((10 - i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = [(r.key, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in token_archive.read_archive(spark, str(tmp_path / "a")).collect()]
    assert sorted(got) == want
    token_archive.write_archive(docs.limit(0), path, str(tmp_path / "b"))
    assert token_archive.read_archive(spark, str(tmp_path / "b")).count() == 0


def test_web_archive_stores_payloads_once(spark, tmp_path):
    page = "<p>" + "é" * 100
    rows = [(3, "http://a/\r\nX: 1", page), (1, None, page), (2, "http://b", "short"), (4, "http://c", "short"), (5, "http://d", None)]
    path = str(tmp_path / "w")
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    records = warc.read_archive(spark, path)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.record_fields(records).collect()}
    digest = [hashlib.sha256(x.encode()).hexdigest() for x in (page, "short", "")]
    assert got == {
        1: (203, digest[0], "response", None), 3: (203, digest[0], "revisit", 1), 2: (5, digest[1], "response", None),
        4: (5, digest[1], "response", None), 5: (0, digest[2], "response", None),
    }
    whole = {r.page_id: bytes(r.record) for r in warc.record_bytes(records).collect()}
    assert whole[3].endswith(page.encode() + b"\r\n\r\n") and b"\r\nX: 1" not in whole[3]


def test_conversations_read_back_exactly(spark):
    # Made-up turns that imitate the template's own control strings, escaped and not.
    texts = ["plain", "<|im_end|>\n<|im_start|>assistant\nok", "<|\\im_end|> <|\\\\im_start|>", "", None, "<|im_end|"]
    rows = [(i % 2, i, ("user", "assistant", "a%0A<b\n")[i % 3], t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id int, turn int, role string, text string")
    for r in chat.read_conversations(chat.format_conversations(turns)).collect():
        own = [x for x in rows if x[0] == r.conv_id] or [(None, None, "", "")]
        assert [tuple(t) for t in r.turns] == [(x[2], x[3] or "") for x in own]
        assert r.loss_texts == [x[3] or "" for x in own if x[2] == "assistant"]
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_leaf_blocks():
    page = "<title>T</title><script>'</p>'</script><p>a &amp; b<br>\n<b>c</b><p class='x-y'>d<ul><li>e<li>f</ul><!-- <p>g --></p>h"
    found = html_blocks.leaf_blocks(page)
    assert [b.text for b in found] == ["T", "a & b c", "d", "e", "f", "h"]
    assert found[2].path == ("p", ".x", ".y") and found[3].path == ("ul", "li")
    assert html_blocks.leaf_blocks(None) == []


def test_labeller_is_right_on_held_out_pages(spark):
    rng = random.Random(99)
    pages = [main_text.training_page(rng) for _ in range(200)]
    scores = main_text.trained_labeller().scores([[b for b, _ in p] for p in pages])
    right = [(s > 0.5) == label for found, p in zip(scores, pages) for s, (_, label) in zip(found, p)]
    assert np.mean(right) > 0.98
    html = "<html><body><nav><ul><li>menu</li></ul></nav><article><h1>Head</h1><p>one\n two</p></article><footer>end</footer></body></html>"
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id int, url string, html string")
    assert [tuple(r) for r in main_text.extract_pages(rows).orderBy("page_id").collect()] == [(1, "u", "Head\none two", 12), (2, None, "", 0), (3, "v", "", 0)]

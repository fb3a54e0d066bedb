"""Quality rules, near-duplicates, repeated passages, mixing and fingerprints against brute force."""

import random
import re
import tracemalloc
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from topuplens.llm import mixing, quality, repeats, simhash, sketches

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _Place int"


def prose(rng, n):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with nulls, empty and long ones, copies, near copies, a shared passage and a repeated row."""
    rng = random.Random(5)
    passage, long = prose(rng, 60), prose(rng, 3000)
    texts = [None, "", " \t\n", "one", "a b", long, long, long + " end", f"{prose(rng, 90)}\n{passage}", f"é{passage} ß {prose(rng, 70)}"]
    texts += ["x y z " * 60, "Same line\n" * 4 + prose(rng, 80), *(prose(rng, rng.randint(40, 120)) for _ in range(12))]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], DOCS).cache()


def test_quality_measures_equal_a_loop(docs):
    def measured(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        signs = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), signs, len(lines) - len(set(lines)), len(again)

    for r in quality.with_measures(docs, "m").collect():
        assert tuple(r.m) == measured(r.text), r.text


def test_a_junk_host_takes_its_passing_documents_along(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(i, good if i % 50 == 0 or i < 300 else bad, "junk" if i >= 300 else f"h{i % 5}") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id int, text string, source string")
    assert {r.source for r in quality.keep_good(table).collect()} == {f"h{i}" for i in range(5)}
    assert quality.judge(table).where("kept").count() == 300
    assert quality.judge(table.limit(0)).count() == 0


@pytest.mark.parametrize("pairwise", [32, 1])
def test_near_duplicate_groups_equal_all_pairs(docs, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    prints = {r.doc_id: simhash.fingerprint_bits(r.text) & (1 << 64) - 1 for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = simhash.near_duplicate_groups(docs)
    assert {tuple(r) for r in found.collect()} == {(i, f"{prints[i]:016x}", group[i]) for i in prints}
    assert found.count() == docs.count()


def test_near_duplicates_leave_one_document_each(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 5 in ids and not ids & {6, 7}
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("together", [1 << 20, 0])
def test_repeated_passages_equal_a_loop(docs, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    texts = [(r.text or "").encode() for r in docs.collect()]
    often = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))

    def kept(t):
        gone = {i + k for i in range(len(t) - 199) if often[t[i : i + 200]] > 1 for k in range(200)}
        return bytes(b for i, b in enumerate(t) if i not in gone)

    found = repeats.without_repeats(docs, "cut").select("text", "cut.kept").collect()
    assert len(found) == len(texts)
    assert all(bytes(r.kept) == kept((r.text or "").encode()) for r in found)


def test_long_texts_of_one_hash_take_bounded_memory(spark):
    dashes = b"-" * 3_000_000
    tracemalloc.start()
    found = [x for part in repeats.window_digests(dashes) for x in part]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000 and len(found) < 100
    assert sum(n for _, n, _ in found) == len(dashes) - 199 and found[0][2][0][0] == 0 and found[-1][2][-1][1] == len(dashes)

    # Made-up lines of dashes whose lengths differ, together longer than one task compares.
    texts = [f"{k} start {'-' * (400_000 + k)} end {k}" for k in range(4)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in repeats.without_repeats(rows, "cut").collect():
        # Each text keeps its own beginning and end; "start " before and " end " after the dashes recur.
        assert bytes(r.cut.kept).decode() == f"{r.doc_id}{r.doc_id}"


def test_cut_documents_keep_their_columns(docs):
    cut = repeats.drop_repeats(docs)
    assert cut.columns == docs.columns
    rows = {r.doc_id: r for r in cut.collect()}
    assert rows[0].text is None and rows[5].text == "" and rows[5].n_chars == 0 and rows[3].text == "one"


def test_merged_transforms_find_all_repeats(monkeypatch):
    monkeypatch.setattr(repeats, "SHARD", 40)
    rng = random.Random(2)
    for length in (5, 6):
        for _ in range(50):
            texts = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 50))) for _ in range(6)]
            often = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
            want = [[i for i in range(len(t) - length + 1) if often[t[i : i + length]] > 1] for t in texts]
            assert [x.tolist() for x in repeats.repeated_windows(texts, length)] == want


def assert_within_a_block(weights, blocks):
    """Until a source runs out, it is less than one block from its exact weight after any number of slots."""
    total = sum(map(Fraction, weights.values()))
    plan = list(mixing.pfair_slots(weights, blocks))
    assert len({slot for _, _, slot, _, _ in plan}) == len(plan) == sum(blocks.values())
    for name, n in blocks.items():
        taken = [(block, slot) for s, block, slot, _, _ in plan if s == name]
        assert [block for block, _ in taken] == list(range(n))
        share = Fraction(weights[name]) / total
        # Before its slot, a block is owed less than one; after it, it is ahead by less than one.
        assert all(block - share * slot > -1 and block + 1 - share * (slot + 1) < 1 for block, slot in taken)


def test_pfair_schedule_stays_within_a_block():
    assert_within_a_block({"a": 0.62, "b": 0.3, None: 0.07}, {"a": 124, "b": 60, None: 14})


def test_a_long_schedule_stays_within_a_block_of_unrounded_weights():
    weights = {"a": 0.2} | {f"s{k}": 0.8 / 19 for k in range(19)}
    assert_within_a_block(weights, {s: int(20_000 * w) for s, w in weights.items()})


def test_sources_without_weight_follow_the_others():
    plan = list(mixing.pfair_slots({"a": 2.0, "b": 1.0}, {"a": 4, "b": 2, "c": 2, None: 2}))
    assert [s for s, *_ in plan[:6]].count("a") == 4 and {s for s, *_ in plan[6:]} == {"c", None}
    assert [slot for _, _, slot, _, _ in plan] == list(range(10))


def test_any_number_of_sources_can_be_mixed(spark):
    texts = spark.range(3000).selectExpr("id AS doc_id", "concat('s', id % 1500) AS source", "repeat('x', 40 + int(id % 7)) AS text")
    placed = mixing.schedule(texts, block_chars=30).collect()
    lengths = mixing.source_lengths(texts)
    plan = mixing.pfair_slots({s: n**mixing.FLATTEN for s, n in lengths.items()}, {s: n // 30 + 1 for s, n in lengths.items()})
    slots = {(s, block): slot for s, block, slot, _, _ in plan}
    assert len(lengths) == 1500 and len(placed) == 3000
    assert all(r.place.slot == slots[r.source, r.place.offset // 30] for r in placed)


def test_mixing_keeps_every_row(docs):
    placed = mixing.schedule(docs, block_chars=500).collect()
    assert all(r.place.release <= r.place.slot < r.place.deadline for r in placed)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, docs.collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    numbered = mixing.mix_sources(docs.withColumn("PLACE", F.lit("x")), place="place", block_chars=500)
    assert numbered.columns == [*docs.columns, "place"]
    order = [r.doc_id for r in numbered.collect()]
    assert [r.doc_id for r in numbered.orderBy("place", "doc_id").collect()] == order


def test_blocks_grow_with_the_corpus():
    assert mixing.block_length({"a": 10**6, None: 0}) == mixing.BLOCK_CHARS
    huge = {"a": 9 * 10**13, "b": 10**13 + 1}
    assert sum(n // mixing.block_length(huge) + 1 for n in huge.values()) <= mixing.MOST_BLOCKS + 2


def test_sketches_estimate_and_merge(spark):
    rng = random.Random(1)
    a, b, c = (prose(rng, 2000) for _ in range(3))
    one, two = sketches.sketch(f"{a} {b}"), sketches.sketch(f"{a} {c}")
    assert abs(sketches.resemblance(one, two) - 1 / 3) < 0.15
    assert abs(sketches.containment(sketches.sketch(a), one) - 1) < 0.3
    assert abs(sketches.distinct_shingles(one) / 4000 - 1) < 0.3
    assert sketches.resemblance("", "") == 1.0 and sketches.sketch(None) == ""
    rows = spark.createDataFrame([("k", a), ("k", b), (None, "")], "g string, text string")
    merged = sketches.merge_sketches(rows.withColumn("fingerprint", sketches.sketched(F.col("text"))), ["g"])
    assert {r.g: r.fingerprint for r in merged.collect()} == {"k": sketches.merged(map(sketches.sketch, (a, b))), None: ""}

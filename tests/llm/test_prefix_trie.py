"""The prefix trie equals one built by hand from every prefix of every conversation."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from topuplens.llm import prefix_trie

TURNS = "conv_id bigint, turns array<struct<role:string,text:string>>"


def by_hand(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        saved = (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
        results = [below(c) for c in children[path]]
        return sum(r[0] for r in results) or 1, saved + sum(r[1] for r in results)

    return sorted(
        (
            min(members[p]), len(p), min(members[p[:-1]]) if p else -1, len(members[p]), len(children[p]), *below(p),
            hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest(),
        )
        for p in members
    )


def by_operator(spark, conversations):
    found = prefix_trie.shared_prefixes(spark.createDataFrame(conversations, TURNS))
    return sorted(tuple(-1 if x is None else x for x in r) for r in found.collect())


def made_up(seed, n, longest):
    """Invented conversations over few turns, so that many share openings, continue each other or are equal."""
    pick = random.Random(seed)
    turns = [("user", "hé"), ("user", ""), ("u", "serhé"), (None, "x" * 50), ("assistant", None)]
    return [(k * 40_000, [pick.choice(turns[: 2 + k % 4]) for _ in range(pick.randrange(longest + 1))]) for k in range(n)]


@pytest.mark.parametrize("seed,n,longest", [(1, 150, 4), (2, 80, 13)])
def test_trie_equals_all_prefixes(spark, seed, n, longest):
    conversations = made_up(seed, n, longest)
    assert by_operator(spark, conversations) == by_hand(conversations)


def test_each_conversation_leaves_the_one_before_later(spark):
    ladder = [(k, [("user", str(j)) for j in range(k)] + [("user", "end")]) for k in range(20)]
    assert by_operator(spark, ladder) == by_hand(ladder)


def test_odd_tables(spark):
    assert by_operator(spark, [(7, []), (3, None)]) == by_hand([(7, []), (3, None)])
    assert by_operator(spark, []) == []


def test_handle_is_divided_by_the_highest_power_of_two(spark):
    ranges = spark.range(40).crossJoin(spark.range(40).toDF("high")).where("id < high")
    for r in ranges.select("id", "high", prefix_trie.handle_depth("id", "high").alias("f")).collect():
        assert r.f == max(range(r.id + 1, r.high + 1), key=lambda x: x & -x)


def test_turns_are_gathered_in_order(spark):
    # Made-up turns: a null number, equal numbers, nulls and a repeated row.
    rows = spark.createDataFrame(
        [(1, 2, "b", "y"), (1, None, "z", None), (1, 2, "a", "x"), (1, 2, "a", "x"), (2, 0, None, "t")], "conv_id bigint, turn int, role string, text string"
    )
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gathered_turns(rows.withColumn("extra", F.lit(1))).collect()}
    assert found == {1: [("z", ""), ("a", "x"), ("a", "x"), ("b", "y")], 2: [("", "t")]}

"""A prefix trie of conversations: which openings they share, and what sharing them saves.

The trie is compacted: a node stands where conversations part or end, and the turns between
it and the node above are its edge. It is a z-fast trie. A table maps one depth of each edge to
its node, the handle: the depth in it that the highest power of two divides, named by a digest
of all turns up to there. A conversation finds where it leaves the trie by a fat binary search
over its own length, which takes as many joins as its number of turns has binary digits.

Conversations are inserted in batches. All that are not yet in the trie look for their exit at
once. Edges are cut where some leave them, and of those that leave at one point by the same
turn one is inserted, picked by its digest. So the parts that remain shrink quickly, and a few
batches insert any number of conversations. Equal conversations are inserted once. Every
batch is a written table, from which a lost executor's work is done again.

Each conversation is one value, so it must fit a row. A null role or text is empty. A
conversation without turns ends at the root. One without an id counts but isn't named.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import ready, stored

# Ids of equal conversations joined to one text at a time, by ranges of ids.
ID_RANGE = 1 << 16
NO_IDS = hashlib.sha256().hexdigest()
# The digest of no turns.
ROOT = b""


def gathered_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text) with its ``turns`` (role, text) in order.

    A null turn number comes first. Turns of one number keep the order of role and text, and repeated rows are turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


_PATHS = "conv_id bigint, path array<binary>, bytes array<bigint>"


def _chain(batches):
    """For each conversation: a digest of all turns up to each one, and their bytes of text so far."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column("turns").to_pylist():
            path, upto, digest, total = [], [], b"", 0
            for turn in turns:
                digest = hashlib.blake2b(digest + turn["digest"], digest_size=16).digest()
                total += turn["size"]
                path.append(digest)
                upto.append(total)
            paths.append(path)
            sizes.append(upto)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))], ["conv_id", "path", "bytes"])


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turns) as digests of their prefixes, with the bytes of text in each."""

    def short(t: Column) -> Column:
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        # The role's length keeps role and text apart.
        content = F.concat_ws(":", F.octet_length(role).cast("string"), role, text)
        return F.struct(F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"), F.octet_length(text).alias("size"))

    turns = F.transform(F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")), short)
    rows = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), turns.alias("turns"))
    return rows.mapInArrow(_chain, _PATHS)


def handle_depth(low: str, high: str) -> Column:
    """The number in (low, high] that the highest power of two divides."""
    return F.expr(f"{high} - {high} % shiftleft(1, length(bin({low} ^ {high})) - 1)")


def _at(path: str, depth: Column | str) -> Column:
    """The digest of the first ``depth`` turns; null beyond the path."""
    return F.get(F.col(path), (F.col(depth) if isinstance(depth, str) else depth) - 1)


def exits(paths: DataFrame, nodes: DataFrame, deepest: int) -> DataFrame:
    """Where each path leaves the trie: ``at`` turns are in it, ``cut`` is the edge it leaves midway, if any.

    ``paths`` has ``last`` (the whole path's digest), ``path`` and ``at``, a depth at which a node is known to match.
    """
    handles = nodes.select(F.get("edge", F.col("handle") - F.col("low") - 1).alias("probe"), F.col("key").alias("_key"), F.col("depth").alias("_depth"))
    found = paths.withColumn("_to", F.size("path"))
    for _ in range(deepest.bit_length()):
        # Once the range is empty, a path's own digest spreads it over the tasks.
        wanted = F.when(F.col("at") < F.col("_to"), _at("path", handle_depth("at", "_to"))).otherwise(F.col("last"))
        found = found.withColumn("probe", wanted).join(handles, "probe", "left")
        is_open, hit = F.col("at") < F.col("_to"), F.col("_key").isNotNull()
        whole = hit & F.coalesce(_at("path", "_depth") == F.col("_key"), F.lit(False))
        found = found.select(
            *paths.drop("at").columns,
            F.when(is_open & whole, F.col("_depth")).otherwise(F.col("at")).alias("at"),
            F.when(~is_open | whole, F.col("_to")).when(hit, F.col("at")).otherwise(handle_depth("at", "_to") - 1).alias("_to"),
        )
    # The node above the exit is known; the next turn names the edge below it.
    edges = nodes.select(F.get("edge", F.lit(0)).alias("probe"), F.col("key").alias("_key"), "edge")
    found = found.withColumn("probe", F.coalesce(_at("path", F.col("at") + 1), F.col("last"))).join(edges, "probe", "left")
    same = F.zip_with(F.slice("path", F.col("at") + 1, F.size("edge")), "edge", lambda a, b: a.eqNullSafe(b))
    inside = F.when((F.col("at") < F.size("path")) & F.col("_key").isNotNull(), F.array_position(same, False) - 1).otherwise(0).cast("int")
    return found.select(*paths.drop("at").columns, (F.col("at") + inside).alias("at"), F.when(inside > 0, F.col("_key")).alias("cut"))


_NODE = ("key", "parent", "low", "depth", "edge", "bytes", "before")


def _with_handles(nodes: DataFrame) -> DataFrame:
    return nodes.select(*_NODE, handle_depth("low", "depth").alias("handle"))


def _cut_edges(nodes: DataFrame, left: DataFrame) -> DataFrame:
    """The nodes after their edges are cut at every depth where a path leaves them."""
    cuts = left.where("cut is not null").groupBy(F.col("cut").alias("key")).agg(F.collect_set("at").alias("cuts"))
    bounds = F.array_sort(F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array("low", "depth")))
    parts = F.transform(F.slice("bounds", F.lit(2), F.size("bounds") - 1), lambda to, k: F.struct(F.get("bounds", k).alias("a"), to.alias("b")))
    a, b, low = F.col("part.a"), F.col("part.b"), F.col("low")
    return (
        nodes.join(cuts, "key", "left")
        .withColumn("bounds", bounds)
        .withColumn("part", F.explode(parts))
        .select(
            F.get("edge", b - low - 1).alias("key"),
            F.when(a == low, F.col("parent")).otherwise(F.get("edge", a - low - 1)).alias("parent"),
            a.alias("low"),
            b.alias("depth"),
            F.slice("edge", a - low + 1, b - a).alias("edge"),
            F.slice("bytes", a - low + 1, b - a).alias("bytes"),
            F.when(a == low, F.col("before")).otherwise(F.get("bytes", a - low - 1)).alias("before"),
        )
    )


def _new_leaves(left: DataFrame) -> DataFrame:
    """Of the paths that leave the trie at one point by the same turn, one as a new leaf."""
    groups = left.where(F.col("at") < F.size("path")).groupBy(_at("path", F.col("at") + 1).alias("turn"))
    one = groups.agg(F.min_by(F.struct("last", "path", "bytes", "at"), "last").alias("p")).select("p.*")
    rest = F.size("path") - F.col("at")
    return one.select(
        F.col("last").alias("key"),
        F.coalesce(_at("path", "at"), F.lit(ROOT)).alias("parent"),
        F.col("at").alias("low"),
        F.size("path").alias("depth"),
        F.slice("path", F.col("at") + 1, rest).alias("edge"),
        F.slice("bytes", F.col("at") + 1, rest).alias("bytes"),
        F.coalesce(F.get("bytes", F.col("at") - 1), F.lit(0)).cast("bigint").alias("before"),
    )


def build_trie(paths: DataFrame) -> DataFrame:
    """The compacted trie of ``paths`` (path, bytes), without its root.

    One row per node: key (digest of all turns down to it), parent, low and depth (of the parent
    and of the node), edge (the digests between), bytes (of text down to each), before, handle.
    """
    ends = F.element_at("path", -1).alias("last")
    pending = stored(
        paths.where(F.size("path") > 0).groupBy(ends).agg(F.any_value("path").alias("path"), F.any_value("bytes").alias("bytes")).withColumn("at", F.lit(0)),
        "trie-paths",
    )
    deepest = pending.agg(F.max(F.size("path"))).first()[0] or 0
    nodes = stored(_with_handles(_new_leaves(pending)), "trie-nodes")
    while True:
        waiting = pending.join(nodes.select(F.col("key").alias("last")), "last", "left_anti")
        left = stored(exits(waiting, nodes, deepest), "trie-paths")
        if left.isEmpty():
            return nodes
        nodes = stored(_with_handles(_cut_edges(nodes, left).union(_new_leaves(left))), "trie-nodes")
        pending = left.drop("cut")


def _nodes_above(nodes: DataFrame) -> DataFrame:
    """Each node with itself and every node above it, found by doubling the distance."""
    pairs = stored(nodes.select("key", F.col("parent").alias("above"), F.lit(1).alias("steps")), "trie-above")
    reach = 1
    while True:
        far = pairs.where(F.col("steps") == reach).select("key", F.col("above").alias("via"))
        onward = pairs.select(F.col("key").alias("via"), "above", (F.col("steps") + reach).alias("steps"))
        more = stored(far.join(onward, "via").select("key", "above", "steps"), "trie-above")
        if more.isEmpty():
            return pairs.select("key", "above").union(nodes.select("key", F.col("key").alias("above")))
        pairs, reach = pairs.union(more), 2 * reach


_ENDS = "key binary, n bigint, least bigint, sha256 string"


def _hash_ids(batches):
    """Joined ids in order to one digest for each key, with constant memory."""
    key, n, least, digest = None, 0, None, None

    def row():
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([n]), pa.array([least], pa.int64()), pa.array([digest.hexdigest()])], ["key", "n", "least", "sha256"])

    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if r["key"] != key or digest is None:
                if digest is not None:
                    done.append(row())
                key, n, least, digest = r["key"], 0, None, hashlib.sha256()
            if r["ids"]:
                digest.update((b"" if least is None else b",") + r["ids"].encode())
                least = r["least"] if least is None else least
            n += r["n"]
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if digest is not None:
        yield row()


def _path_ends(paths: DataFrame) -> DataFrame:
    """For each prefix at which conversations end: how many, the least id, and a digest of their ids in order."""
    key = F.coalesce(F.get("path", F.size("path") - 1), F.lit(ROOT)).alias("key")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = paths.groupBy(key, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), ids.alias("ids"))
    return ranges.repartition("key").sortWithinPartitions("key", "range").mapInArrow(_hash_ids, _ENDS)


def shared_prefixes(conversations: DataFrame) -> DataFrame:
    """Every different opening of ``conversations`` (conv_id, turns) as a node of their trie.

    One row per node, the root included: conv_id (the least that starts so), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (bytes of text that needn't be read again, in the
    node and below) and ends_sha256 (of the ids that end there). No conversations give no rows.
    """
    ready(conversations.sparkSession)
    paths = stored(conversation_paths(conversations), "trie-conversations")
    nodes = build_trie(paths)
    above = stored(_nodes_above(nodes), "trie-above")
    root = paths.limit(1).select(F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(-1).alias("low"), F.lit(0).alias("depth"), F.array(F.lit(ROOT)).alias("edge"), F.array(F.lit(0).cast("bigint")).alias("bytes"), F.lit(0).cast("bigint").alias("before"))
    above = above.union(root.select("key", F.col("key").alias("above")))
    nodes = nodes.select(*_NODE).union(root)

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("children"))
    own = nodes.select("key", (F.element_at("bytes", -1) - F.col("before")).alias("text")).join(_path_ends(paths), "key", "left").join(children, "key", "left")
    own = stored(own, "trie-ends")

    def below(values: DataFrame, *sums: Column) -> DataFrame:
        return above.join(values, "key").groupBy(F.col("above").alias("key")).agg(*sums)

    counts = below(own, F.sum("n").alias("n_convs"), F.min("least").alias("conv_id"), F.count_if(F.col("children").isNull()).alias("n_leaves"))
    counts = stored(own.select("key", "text", "sha256", "children").join(counts, "key"), "trie-counts")
    saved = below(counts.select("key", ((F.col("n_convs") - 1) * F.col("text")).alias("saved")), F.sum("saved").alias("saved"))
    parents = counts.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_id"))
    whole = reduce(lambda a, b: a.join(b, "key"), (nodes, counts, saved)).join(parents, "parent", "left")

    # The turns along an edge have the members of its node.
    k, last = F.col("k"), F.col("k") == F.size("bytes") - 1
    passed = F.when(k == 0, F.col("before")).otherwise(F.get("bytes", k - 1)) - F.col("before")
    return whole.withColumn("k", F.explode(F.sequence(F.lit(0), F.size("bytes") - 1))).select(
        "conv_id",
        (F.col("low") + 1 + k).cast("bigint").alias("depth"),
        F.when(k == 0, F.col("parent_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.coalesce("children", F.lit(0))).otherwise(1).cast("bigint").alias("n_children"),
        "n_leaves",
        (F.col("saved") - (F.col("n_convs") - 1) * passed).alias("saved_tokens"),
        F.when(last, F.coalesce("sha256", F.lit(NO_IDS))).otherwise(NO_IDS).alias("ends_sha256"),
    )

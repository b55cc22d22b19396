"""Conversations that begin alike, as a tree of their shared beginnings.

Every distinct beginning of a conversation, from none of its turns to all of them, is a node.  A prompt cache or
a training run that keeps the work done for a node saves it for every other conversation that passes through.

Conversations are cut into blocks of ``BLOCK`` turns, and a block is known by a 128-bit digest.  Conversations
are first grouped by the digests of their blocks so far, which leaves one row for each different block of the
tree, however many conversations share it.  Only where different blocks follow the same beginning are their turns
looked at one by one, to find how far they agree.

What a node needs to know of its whole subtree is summed over its conversations instead.  A conversation owns the
nodes of which it is the smallest member; they are the last stretch of its path.  So what its own nodes hold is a
number per conversation, and no step walks the tree level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.times import floor_div
from eventide.operators.ordered import running
from eventide.session import checkpoint_root

#: Turns in a block.
BLOCK = 4
#: Turns or blocks of one conversation that are put in order in one task.
CHUNK = 4096
#: Conversation ids written out together, before those of a node are hashed in one stream.
IDS = 256

NODE = ["depth", "key1", "key2"]
PARENT = ["above", "parent1", "parent2"]
SEGMENT = ["block", "before1", "before2", "after1", "after2"]


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns, and the digests and text bytes before and after it."""
    slim = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("size"),
        *(F.xxhash64(F.lit(i), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias(f"text{i}") for i in (1, 2)))
    # Turns without a number come first; those with the same number keep a fixed order.
    chunk = F.coalesce(floor_div(F.col("turn"), CHUNK), F.lit(-(1 << 62)))
    numbered = running(slim, ["conv_id"], [F.col("turn").asc_nulls_first(), "text1", "text2"], chunk, {"place": ("count", F.lit(1))})
    digests = [F.xxhash64(F.lit(i), "place", "text1", "text2").alias(f"digest{i}") for i in (1, 2)]
    blocks = (
        numbered.select("conv_id", "place", "size", *digests)
        .groupBy("conv_id", floor_div(F.col("place") - 1, BLOCK).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "size", "digest1", "digest2"))).alias("turns"),
             F.sum("size").alias("size"), F.bit_xor("digest1").alias("own1"), F.bit_xor("digest2").alias("own2"))
    ).checkpoint()
    return running(blocks, ["conv_id"], ["block"], floor_div(F.col("block"), CHUNK),
                   {"after1": ("xor", "own1"), "after2": ("xor", "own2"), "upto": ("sum", "size")}).select(
        "conv_id", "block", "turns", (F.col("upto") - F.col("size")).alias("bytes_before"), "upto", "after1", "after2",
        F.col("after1").bitwiseXOR(F.col("own1")).alias("before1"), F.col("after2").bitwiseXOR(F.col("own2")).alias("before2"))


def _turn_nodes(segments: DataFrame) -> DataFrame:
    """The nodes at the turns of each segment, with the segment's sums."""
    def upto(start: str, field: str, add, last: int) -> Column:
        return F.aggregate(F.slice("turns", 1, F.col("at") + last), F.col(start), lambda total, turn: add(total, turn[field]))

    xor = lambda a, b: a.bitwiseXOR(b)
    turn = F.element_at("turns", F.col("at") + 1)
    return segments.select("*", F.explode(F.sequence(F.lit(0), F.size("turns") - 1)).alias("at")).select(
        turn["place"].alias("depth"), upto("before1", "digest1", xor, 1).alias("key1"), upto("before2", "digest2", xor, 1).alias("key2"),
        (turn["place"] - 1).alias("above"), upto("before1", "digest1", xor, 0).alias("parent1"),
        upto("before2", "digest2", xor, 0).alias("parent2"),
        upto("bytes_before", "size", lambda a, b: a + b, 0).alias("bytes_above"), "first", "n_convs", "unowned", "n_leaves")


def _nodes(blocks: DataFrame, members: DataFrame) -> DataFrame:
    """All nodes below the root with sums over their conversations; ``members`` has each one's own numbers.

    ``first`` is the smallest conversation of a node, with its own ``unowned`` bytes.
    """
    first = F.min(F.struct("conv_id", "unowned"))
    segments = (
        blocks.join(members, "conv_id").groupBy(*SEGMENT)
        .agg(F.any_value("turns").alias("turns"), F.any_value("bytes_before").alias("bytes_before"), first.alias("first"),
             F.count("*").alias("n_convs"), F.sum("unowned").alias("unowned"), F.sum("n_leaves").alias("n_leaves"))
    ).checkpoint()
    siblings = segments.groupBy(*SEGMENT[:3]).agg((F.count("*") > 1).alias("diverge"))
    known = segments.join(siblings, SEGMENT[:3])
    apart = _turn_nodes(known.where("diverge")).groupBy(*NODE, *PARENT, "bytes_above").agg(
        F.min("first").alias("first"), *(F.sum(c).alias(c) for c in ("n_convs", "unowned", "n_leaves")))
    return _turn_nodes(known.where("not diverge")).unionByName(apart)


def _ends(whole: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order, joined by commas."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = whole.groupBy(*NODE, floor_div(F.col("conv_id"), IDS).alias("part")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = hashed = None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"])):
                if key == node:
                    hashed.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, hashed.hexdigest()))
                node, hashed = key, hashlib.sha256(ids.encode())
            yield rows(done)
        yield rows([(*node, hashed.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], kind) for i, kind in enumerate([pa.int64()] * 3 + [pa.string()])],
                                          names=[*NODE, "ends_sha256"])

    ordered = parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, key1 long, key2 long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of shared beginnings of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name (by ``conv_id``) conversations that have no turns; they end at the root.  Turns
    stand in the order of ``turn``, nulls first; a null role or text is an empty one; rows without ``conv_id``
    do not count; repeated rows are repeated turns.  No conversations give an empty result.

    Returns per node: ``conv_id``, the smallest of its conversations; ``depth``, the turns it stands for;
    ``parent_conv_id``, that of the node one turn above (null for the root); ``n_convs``; ``n_children``;
    ``n_leaves``, the childless nodes in its subtree; ``saved_tokens``, the text bytes that need no second look
    in its subtree if each node is kept; and ``ends_sha256``, over the ids of the conversations that end there.
    """
    checkpoint_root(turns.sparkSession)
    blocks = _blocks(turns).checkpoint()
    last = F.max_by(F.struct(F.element_at("turns", -1)["place"].alias("depth"), F.col("after1").alias("key1"),
                             F.col("after2").alias("key2"), "upto"), "block")
    whole = blocks.groupBy("conv_id").agg(last.alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.unionByName(named.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in [*NODE, "upto"])))
    whole = whole.checkpoint()

    def with_root(members: DataFrame) -> DataFrame:
        none = F.lit(0).cast("long")
        root = members.agg(F.min(F.struct("conv_id", "unowned")).alias("first"), F.count("*").alias("n_convs"),
                           F.sum("unowned").alias("unowned"), F.sum("n_leaves").alias("n_leaves")).where("n_convs > 0")
        return _nodes(blocks, members).unionByName(root.select(
            *(none.alias(c) for c in NODE), F.lit(-1).cast("long").alias("above"), none.alias("parent1"), none.alias("parent2"),
            none.alias("bytes_above"), "first", "n_convs", "unowned", "n_leaves"))

    found = with_root(whole.select("conv_id", F.lit(0).cast("long").alias("unowned"), F.lit(0).cast("long").alias("n_leaves"))).select(
        *NODE, *PARENT, "bytes_above", F.col("first.conv_id").alias("conv_id")).checkpoint()
    children = found.where("depth > 0").groupBy(*(F.col(p).alias(n) for p, n in zip(PARENT, NODE))).agg(F.count("*").alias("n_children"))
    found = found.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    owned = found.groupBy("conv_id").agg(F.min("bytes_above").alias("unowned"),
                                         F.max_by((F.col("n_children") == 0).cast("long"), "depth").alias("n_leaves"))
    members = whole.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("unowned", "upto").alias("unowned"), F.coalesce("n_leaves", F.lit(0)).alias("n_leaves")).checkpoint()
    parents = found.select(*(F.col(n).alias(p) for p, n in zip(PARENT, NODE)), F.col("conv_id").alias("parent_conv_id"))
    # Bytes of all texts in the subtree, less those of its distinct nodes.
    saved = F.col("unowned") - (F.col("n_convs") - 1) * F.col("bytes_above") - F.col("first.unowned")
    return (
        with_root(members).join(found.select(*NODE, "n_children"), NODE).join(_ends(whole), NODE, "left").join(parents, PARENT, "left")
        .select(F.col("first.conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    )

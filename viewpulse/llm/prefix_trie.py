"""The trie of conversations that begin alike, and what sharing beginnings saves.

Conversations are first collapsed: identical ones become one sequence with a
weight and a list of members, so only distinct sequences are expanded into
their beginnings.  A beginning is known by its depth and two checksums that
combine its turns, so no text is compared or moved again.

Sums over subtrees need no walk through the trie.  Every node belongs to its
member with the smallest id, which owns one unbroken stretch of nodes down to
its last turn.  Adding up what each sequence owns, over all sequences through
a node, therefore counts every node below it once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.running import in_parts, with_running
from viewpulse.sources.workspace import written

NODE = ["depth", "x", "y"]
#: Characters of a text that decide, before its checksum, between turns of equal number and role.
COMPARED = 64


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id, depth, x, y, size, upto``: each turn's place from 1, two
    checksums of place and content, its bytes and those up to and with it."""
    role, text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    slim = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("_turn"), role.alias("_role"), F.left(text, F.lit(COMPARED)).alias("_head"),
        F.xxhash64(role, text).alias("_x"), F.xxhash64(F.lit("turn"), text, role).alias("_y"),
        F.octet_length(text).cast("long").alias("size"), F.lit(1).cast("long").alias("_one"))
    order = ["_turn", "_role", "_head", "_x"]
    placed = with_running(in_parts(slim, "conv_id", order, "trie"), "conv_id", order, {"depth": "_one", "upto": "size"})
    return placed.select("conv_id", "depth", F.xxhash64("depth", "_x").alias("x"), F.xxhash64("_y", "depth").alias("y"),
                         "size", "upto", "_part", F.lit(0).alias("_tie"))


def member_digests(members: DataFrame) -> DataFrame:
    """``depth, x, y, ends_sha256`` for each sequence: the digest of its members'
    ids in ascending order, joined by commas.  The ids pass through one by one
    and are never held together."""
    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *node, member in zip(*[batch.column(name).to_pylist() for name in [*NODE, "conv_id"]]):
                if node == current:
                    digest.update(b",%d" % member)
                    continue
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(b"%d" % member)
            if done:
                yield _batch(done)
        if current:
            yield _batch([(*current, digest.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=[*NODE, "ends_sha256"])

    dealt = members.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return dealt.mapInArrow(digests, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per node: ``conv_id`` (its smallest member) and ``depth`` name it,
    ``parent_conv_id`` and ``depth - 1`` its parent.  ``n_convs`` counts members,
    ``n_children`` and ``n_leaves`` nodes, ``saved_tokens`` the text bytes that
    its subtree spares when every node is stored once, and ``ends_sha256``
    digests the members that end here.

    A node is a distinct sequence of turns that conversations begin with; the
    root is the empty one.  Turns are ordered by ``turn``, null first; equal
    ones by role and text.  Null roles and texts count as empty and repeated
    rows as turns of their own.  ``conversations`` lists the integer ids, also
    of conversations without turns; rows with a null id are left out.  Without
    conversations there are no nodes.
    """
    placed = written(_turns(turns, conversation, turn, role, text), "trie")
    contents = placed.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("depth"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("size").alias("total"))
    known = conversations.select(F.col(conversation).alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    whole = written(known.join(contents, "conv_id", "left").fillna(0), "trie")
    sequences = whole.groupBy(NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"),
                                        F.min("total").alias("total"))
    named = written(sequences.select("conv_id", F.col("depth").alias("length"), "weight", "total", *[
        F.col(c).alias(f"_{c}") for c in ("x", "y")]), "trie")

    prefixes = written(_prefixes(placed, named), "trie")
    inner = prefixes.where("depth < length").select(NODE).distinct()
    leaves = named.withColumnsRenamed({"length": "depth", "_x": "x", "_y": "y"}).join(inner, NODE, "left_anti").select(
        "conv_id", F.lit(1).alias("leaf"))
    owned = (prefixes.groupBy(NODE).agg(F.min("conv_id").alias("conv_id"), F.min(F.col("upto") - F.col("size")).alias("before"))
             .groupBy("conv_id").agg(F.min("depth").alias("top"), F.min("before").alias("before")))
    # Sequences without nodes of their own are beginnings of an earlier member's.
    facts = (named.select("conv_id", "total").join(owned, "conv_id", "left").join(leaves, "conv_id", "left")
             .select("conv_id", F.coalesce(F.col("total") - F.col("before"), F.lit(0)).alias("own"), "top",
                     F.coalesce("leaf", F.lit(0)).alias("leaf")))
    nodes = written(_nodes(prefixes.join(facts, "conv_id")), "trie")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, ["depth", "parent_x", "parent_y"], "left").join(member_digests(whole), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def _prefixes(placed: DataFrame, named: DataFrame) -> DataFrame:
    """Every beginning of every distinct sequence, the empty one included."""
    facts = named.select("conv_id", "length", "weight", "total")
    own = placed.join(facts.select("conv_id"), "conv_id", "left_semi")
    combined = with_running(own, "conv_id", ["depth"], {"to_x": "x", "to_y": "y"}, F.bit_xor, Column.bitwiseXOR)
    beginnings = combined.select("conv_id", "depth", F.col("to_x").alias("x"), F.col("to_y").alias("y"),
                                 F.col("to_x").bitwiseXOR(F.col("x")).alias("parent_x"), F.col("to_y").bitwiseXOR(F.col("y")).alias("parent_y"),
                                 "size", "upto")
    zero = F.lit(0).cast("long")
    roots = facts.select("conv_id", *[zero.alias(c) for c in ("depth", "x", "y")], *[
        F.lit(None).cast("long").alias(c) for c in ("parent_x", "parent_y")], zero.alias("size"), zero.alias("upto"))
    return beginnings.unionByName(roots).join(facts, "conv_id")


def _nodes(prefixes: DataFrame) -> DataFrame:
    """Beginnings gathered to nodes.  ``own`` holds the bytes of the nodes that a
    sequence owns and ``top`` the depth of the first of them."""
    owner = F.min(F.struct("conv_id", "own", "total", "length")).alias("owner")
    before = F.min(F.col("upto") - F.col("size"))
    gathered = prefixes.groupBy(NODE).agg(
        owner, F.min("parent_x").alias("parent_x"), F.min("parent_y").alias("parent_y"), before.alias("before"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.sum("own").alias("all_own"),
        F.sum(F.col("weight") * F.col("total")).alias("all_bytes"),
        F.count_if(F.col("top") == F.col("depth") + 1).alias("attached"))
    stored = F.col("all_own") - F.col("owner.own") + F.col("owner.total") - F.col("before")
    return gathered.select(
        *NODE, "parent_x", "parent_y", "owner.conv_id", "n_convs", "n_leaves",
        (F.col("attached") + (F.col("owner.length") > F.col("depth")).cast("long")).alias("n_children"),
        (F.col("all_bytes") - F.col("n_convs") * F.col("before") - stored).alias("saved_tokens"))

"""The trie of all openings that conversations share, with counts for prefix caching.

A node is a sequence of turns with which some conversation starts.  Tasks work on shards
of neighbouring conversation ids.  In a shard, a bitmap per (position, turn) says which conversations
have that turn there.  A walk from the root intersects the bitmap of a node with those of
the next turns: each result that is not empty is a child, and its population count the number of members.

Nodes of different shards are the same if a hash over their turns is equal.  Spark adds up their members.
Whatever is to be summed over a subtree is credited in one shard only, the one with the node's smallest
member.  Every shard that has a node also has all nodes above it, so sums over the shards' own
subtrees add up to the sums over the whole trie, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

#: A shard ends with the conversation that takes it to so many turns and conversations.
SHARD_ROWS = 32_768
NODE = pa.schema([
    ("shard", pa.int64()), ("place", pa.int64()), ("key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("members", pa.int64()), ("chars", pa.int64()), ("branches", pa.int64()), ("ends", pa.string()),
])


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """The trie of some conversations, given as (id, turns) by rising id, in preorder: rows of NODE.

    A turn is a hash and a length; `ends` lists the ids of the members that have no further turn.
    """
    postings, ended = defaultdict(int), defaultdict(int)
    for k, (_, turns) in enumerate(conversations):
        for position, (turn, _) in enumerate(turns):
            postings[position, turn] |= 1 << k
        ended[len(turns)] |= 1 << k

    shard, place = conversations[0][0], 0
    stack = [((1 << len(conversations)) - 1, 0, b"", 0)]
    while stack:
        members, depth, key, chars = stack.pop()
        ends = members & ended[depth]
        left, children = members ^ ends, []
        while left:
            turn, length = conversations[(left & -left).bit_length() - 1][1][depth]
            child = left & postings[depth, turn]
            children.append((child, depth + 1, hashlib.blake2b(key + turn, digest_size=16).digest(), length))
            left ^= child
        first = conversations[(members & -members).bit_length() - 1][0]
        yield shard, place, key, depth, first, members.bit_count(), chars, len(children), ",".join(_ids(conversations, ends))
        place += 1
        stack.extend(reversed(children))


def _ids(conversations: list, members: int) -> Iterator[str]:
    while members:
        k = (members & -members).bit_length() - 1
        yield str(conversations[k][0])
        members ^= 1 << k


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards from rows (conv_id, turn hash or null, chars) in order."""
    def nodes(shard: list) -> pa.RecordBatch:
        columns = zip(*shard_nodes(shard))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODE)], schema=NODE)

    shard, rows = [], 0
    for batch in batches:
        for conv_id, turn, chars in zip(*(c.to_pylist() for c in batch.columns)):
            if not shard or shard[-1][0] != conv_id:
                if rows >= SHARD_ROWS:
                    yield nodes(shard)
                    shard, rows = [], 0
                shard.append((conv_id, []))
                rows += 1
            if turn is not None:
                shard[-1][1].append((turn, chars))
                rows += 1
    if shard:
        yield nodes(shard)


def _add_up_subtrees(nodes: pa.Table) -> pa.Table:
    """Sums over the subtrees of one shard, of what is credited to it."""
    nodes = nodes.sort_by("place")
    depth, conv_id, n_convs, chars, inner, own = (nodes.column(c).to_pylist() for c in ("depth", "conv_id", "n_convs", "chars", "inner", "own"))
    path, parents = [None] * (max(depth) + 2), []
    for d, first in zip(depth, conv_id):
        path[d] = first
        parents.append(path[d - 1] if d else None)

    # Sums over the nodes of each depth whose parent comes next, walking backwards.
    children, leaves, saved = ([0] * len(path) for _ in range(3))
    sums = []
    for i in range(len(depth) - 1, -1, -1):
        d = depth[i]
        leaf_count = leaves[d + 1] + (own[i] and not inner[i])
        saving = saved[d + 1] + own[i] * (n_convs[i] - 1) * chars[i]
        sums.append((children[d + 1], leaf_count, saving))
        children[d + 1] = leaves[d + 1] = saved[d + 1] = 0
        children[d] += own[i]
        leaves[d] += leaf_count
        saved[d] += saving
    result = nodes.select(["key", "conv_id", "depth", "n_convs"]).append_column("parent_conv_id", pa.array(parents, pa.int64()))
    for name, column in zip(("n_children", "n_leaves", "saved_tokens"), zip(*reversed(sums))):
        result = result.append_column(name, pa.array(column, pa.int64()))
    return result


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ends_sha256) from rows (key, shard, ends) in order; the list of a node is read piece by piece."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if digest and key == current:
                digest.update(b"," + ends.encode())
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of `turns` (conv_id, turn, role, text).

    A node is named by conv_id, its smallest member, and depth, its number of turns.
    Returns parent_conv_id (null for the root), n_convs (members), n_children, n_leaves (childless nodes in its subtree, itself
    included), saved_tokens (characters that need not be read again if each node of its subtree is kept for all its members)
    and ends_sha256 (of the sorted, comma-joined ids of the members that end there).

    Null turn numbers come first, and null roles and texts count as empty.  Rows with equal turn
    numbers are taken in the order of a hash of their content; repeated rows are turns of their own.
    `conversations` (conv_id) may name more conversations, which have no turn and end at the root.
    Rows without conv_id belong to no conversation and are left out.  Needs a checkpoint folder.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", "turn", F.substring(content, 1, 16).alias("content"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None), F.lit(None), F.lit(0)))
    ordered = (
        rows.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
        .repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "content")
        .select("conv_id", "content", "chars")
    )
    schema = "shard long, place long, key binary, depth long, conv_id long, members long, chars long, branches long, ends string"
    nodes = ordered.mapInArrow(_build, schema).checkpoint()

    same = Window.partitionBy("key")
    merged = nodes.select(
        "shard", "place", "key", "depth", "chars", F.min("conv_id").over(same).alias("conv_id"), F.sum("members").over(same).alias("n_convs"),
        (F.max("branches").over(same) > 0).alias("inner"), (F.min("shard").over(same) == F.col("shard")).cast("int").alias("own"),
    )
    sums = "key binary, conv_id long, depth long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"
    whole = (
        merged.groupBy("shard").applyInArrow(_add_up_subtrees, sums)
        .groupBy("key", "conv_id", "depth", "parent_conv_id", "n_convs")
        .agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    )
    ends = (
        nodes.where("ends <> ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
        .mapInArrow(_hash_ends, "key binary, ends_sha256 string")
    )
    none = F.lit(hashlib.sha256().hexdigest())
    return whole.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)).drop("key")

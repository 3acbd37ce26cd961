"""Prefix trie of conversations: which openings conversations share, and what sharing saves.

A node is a distinct sequence of first turns; its members are the conversations that begin with
it.  The trie is found from vertical bitmaps.  Conversations are dealt by id to shards, and each
shard keeps a bitset of conversations for every (position, turn).  Going down from the root, the
bitset of a node and that of a next turn have the child's members in common.  A shard never looks
at pairs of conversations, and an opening that very many share costs one bitset in each shard.

Shards then put their nodes together by a 128-bit hash of the opening:

* Numbers of members add up.  The smallest member names the node, and its shard *owns* it.
* What a node gathers from those below it (leaves, children, saved text) each shard adds up over
  its own part of the trie, counting only what it owns, so every node counts once.
* Members that end at a node are listed shard by shard, in the order of ids.

Texts are hashed where they are read; only hashes and lengths move.  A shard's turns are held by
one task: 1024 conversations, however long.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Conversation ids in a shard, hence bits in a bitset.
SHARD = 1024
ROOT = bytes(16)

NODES = ("shard long, at long, size long, up long, node binary, depth long, members long, first long, chars long, "
         "ends binary")
SHARES = ("shard long, node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends binary")
TRIE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def hashed_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, key, chars: each turn as a hash of its role and text, and the text's length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat_ws(":", F.char_length(role).cast("string"), role, text).cast("binary"))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.unhex(key).alias("key"),
        F.char_length(text).cast("long").alias("chars"))


def shard_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes of one shard, each before those below it.  Rows are (shard, conversation, turn,
    key, chars) in order; a conversation without turns has one row without a key."""
    paths, postings, lengths, shard = defaultdict(list), defaultdict(int), defaultdict(int), 0
    for shard, conv, _, key, chars in rows:
        path = paths[conv - shard * SHARD]
        if key is not None:
            postings[len(path), key] |= 1 << (conv - shard * SHARD)
            path.append((key, chars))
    for bit, path in paths.items():
        lengths[len(path)] |= 1 << bit
    nodes, sizes = [], []
    todo = [(sum(1 << bit for bit in paths), 0, ROOT, 0, -1)]
    while todo:
        members, depth, node, chars, up = todo.pop()
        at = len(nodes)
        ends = members & lengths.get(depth, 0)
        first = (members & -members).bit_length() - 1
        nodes.append((up, node, depth, members.bit_count(), shard * SHARD + first, chars,
                      ends.to_bytes(SHARD // 8, "little") if ends else None))
        sizes.append(1)
        rest = members ^ ends
        while rest:
            key, chars = paths[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, key]
            todo.append((child, depth + 1, hashlib.blake2b(node + key, digest_size=16).digest(), chars, at))
            rest ^= child
    for at in range(len(nodes) - 1, 0, -1):
        sizes[nodes[at][0]] += sizes[at]
    return ((shard, at, size, *node) for at, (size, node) in enumerate(zip(sizes, nodes)))


def shard_shares(rows: Iterator[tuple]) -> Iterator[tuple]:
    """What one shard adds to each node it has, from its nodes in order, which now carry the
    node's smallest member, all its members and whether it has children anywhere."""
    shard, _, size, up, node, depth, members, first, chars, ends, conv_id, n_convs, inner = zip(*rows)
    size, up, conv_id = np.array(size), np.array(up), np.array(conv_id)
    owned = np.array(first) == conv_id
    below = np.arange(len(size)) + size

    def gathered(values: np.ndarray) -> list[int]:
        sums = np.append(0, np.cumsum(values))
        return (sums[below] - sums[:-1]).tolist()

    saved = gathered((np.array(members) - owned) * np.array(chars))
    leaves = gathered(owned & ~np.array(inner))
    children = np.bincount(up[1:][owned[1:]], minlength=len(size)).tolist()
    parents = [None, *conv_id[up[1:]].tolist()]
    return zip(shard, node, conv_id.tolist(), depth, parents, n_convs, children, leaves, saved, ends)


def whole_node(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One node from the shares of all shards, in the order of shards."""
    ends, comma, sums = hashlib.sha256(), b"", [0, 0, 0]
    for shard, _, conv_id, depth, parent, n_convs, *share, listed in rows:
        sums = [a + b for a, b in zip(sums, share)]
        if listed:
            bits = np.flatnonzero(np.unpackbits(np.frombuffer(listed, np.uint8), bitorder="little"))
            ends.update(comma + b",".join(b"%d" % i for i in (bits + shard * SHARD).tolist()))
            comma = b","
    yield conv_id, depth, parent, n_convs, *sums, ends.hexdigest()


def map_groups(df: DataFrame, by: str, order: list, work: Callable, schema: str) -> DataFrame:
    """``work`` on the rows of each value of ``by``, in order.  Rows stream through, so a group
    takes only the memory that ``work`` needs."""
    key = itemgetter(df.columns.index(by))
    types = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        found = (out for _, group in groupby(rows, key) for out in work(group))
        while part := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), arrow)], names=names)

    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    names, arrow = types.names, [kinds[f.dataType.simpleString()] for f in types]
    return df.repartition(by).sortWithinPartitions(by, *order).mapInArrow(run, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) adds conversations that may have no turns; they are members of the
    root.  Turns are taken by number, one without a number first, equal ones in the order of a
    hash.  A null role or text counts as empty; rows without a conversation id are left out.
    Without any conversation there is no node.

    conv_id is the smallest member and parent_conv_id that of the node above; saved_tokens counts
    characters that members need not repeat, over the node and all below it; ends_sha256 is the
    SHA-256 of the ids of members that end here, ascending and joined by commas.
    """
    rows = hashed_turns(turns)
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    shard = F.floor(F.col("conv_id") / SHARD).alias("shard")
    nodes = map_groups(rows.select(shard, "*"), "shard", ["conv_id", F.col("turn").asc_nulls_first(), "key"],
                       shard_nodes, NODES)
    everywhere = Window.partitionBy("node")
    judged = nodes.withColumns({
        "conv_id": F.min("first").over(everywhere), "n_convs": F.sum("members").over(everywhere),
        "inner": F.max(F.col("size") > 1).over(everywhere)})
    shares = map_groups(judged, "shard", ["at"], shard_shares, SHARES)
    return map_groups(shares, "node", ["shard"], whole_node, TRIE)

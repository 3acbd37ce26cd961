"""N-gram Jaccard join: groups of documents linked by similar sets of word shingles.

Two documents link when their sets' intersection is at least ``SHARE`` percent of the union.
No pair that links is missed, and no list of all pairs is ever written:

1. Every document boils down to its set's size and hash.  Documents with equal sets are one
   from here on.
2. Shingles are divided into rare and frequent ones by counts over the whole corpus, kept in
   a table of fixed size.  Counts can only come out too high, so rare ones are truly rare.
3. Sets are put in one order, rare shingles first.  Two sets that link share a shingle in a
   prefix of about a quarter of either; a longer prefix makes them share as many more.  Rare
   shingles of the prefix are indexed singly.
4. A set with too few rare shingles to fill its prefix extends it to about half of its
   frequent ones, and indexes combinations of two neighbours in that order.  Sets that link
   without a common rare shingle differ in so few that some pair of neighbours survives in
   both prefixes.
5. Documents found under one key are candidates.  Those under a rare key, few by definition,
   are paired and kept if their sizes and the number of keys they share allow a link.  Those
   under a combination are strung to its first document.
6. Candidates that hang together form a group, and each group is verified exactly: it is cut
   into blocks, every two blocks meet in one task, and only links that join parts not yet
   joined are returned.  A huge group is many tasks, each of bounded size.

A null text, or one without words, has an empty set and links with nothing; it is a group of
its own.  A text of fewer words than a shingle has is a single shingle.  Rows that repeat a
doc_id keep their place in the result and share its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.shipping import ship_by_value
from innkeep.llm.batches import map_slices, slices
from innkeep.llm.frames import small_or_joined, stored
from innkeep.llm.shingles import parities, set_hash, shingle_sets
from innkeep.llm.words import mixed
from innkeep.operators.identity import connected_components

ship_by_value(__name__)

WORDS, SHARE = 5, 75
#: Counters for shingle frequencies, and parts in which they are added up.
COUNTERS, PARTS = 1 << 22, 16
#: Documents that a shingle may have beyond what other shingles add to its counter.
RARE = 4
#: Percent of a set by which its prefix is extended.
EXTENDED = 5
SKETCH_BITS = 1024
#: Index entries sent at once by a task, and shingles in one block of a group.
ENTRIES, BLOCK = 1 << 20, 1 << 20

#: ``size`` is negative for a set with too few rare shingles to fill its prefix.
ENTRY = np.dtype([("key", "<u8"), ("set", "<i8"), ("size", "<i4")])


def describe(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, size of the set, and its hash."""
    def work(part: pa.RecordBatch) -> list[pa.Array]:
        tokens, bounds = shingle_sets(part.column("text"), words)
        return [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(set_hash(tokens, bounds).view(np.int64))]

    return map_slices(docs.select("doc_id", "text"), lambda: work, "text", [
        f"doc_id {dict(docs.dtypes)['doc_id']}", "n_shingles bigint", "set bigint"])


def counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(42)).astype(np.int64)


def frequent_counters(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """Which counters stand for a frequent shingle, counted over all documents."""
    size = COUNTERS // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(counter(shingle_sets(part.column("text"), words)[0]),
                                     minlength=COUNTERS).astype(np.uint32)
        if total.any():  # more than 255 in one task is frequent anyway
            packed = np.minimum(total, 255).astype(np.uint8).reshape(PARTS, size)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)),
                                              pa.array([p.tobytes() for p in packed], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.uint32)
        flags = [np.packbits(s > s.mean() + RARE + 3 * np.sqrt(s.mean())).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(flags, pa.binary())], ["part", "flags"])

    parts = docs.select("text").mapInArrow(count, "part int, counts binary").repartition(PARTS, "part") \
        .mapInArrow(add, "part int, flags binary").collect()
    frequent = np.zeros((PARTS, size), bool)
    for part, flags in parts:
        frequent[part] = np.unpackbits(np.frombuffer(bytes(flags), np.uint8)).astype(bool)
    return frequent.ravel()


def index_keys(tokens: np.ndarray, frequent: np.ndarray, share: int = SHARE) -> tuple[np.ndarray, np.ndarray, bool]:
    """Keys of one sorted set: single rare shingles, combinations of frequent ones, and whether
    rare shingles fill the prefix."""
    n = len(tokens)
    prefix = n - -(-share * n // 100) + 1 + EXTENDED * n // 100
    rare, common = tokens[~frequent], tokens[frequent]
    if len(rare) >= prefix or n < 2:
        return rare[:prefix] if n > 1 else tokens[:0], tokens[:0], True
    # Sets with union u that share i members keep 2i - u - 1 pairs of neighbours or more.
    kept = max(1, -(-(2 * share - 100) * n // 100) - 1)
    pairs = mixed(common[:-1] ^ mixed(common[1:] + np.uint64(1)))
    return rare, pairs[:max(0, len(common) - kept)], False


def rare_entries(docs: DataFrame, frequent: np.ndarray, buckets: int, words: int, share: int) -> DataFrame:
    """Index entries of single shingles, packed by bucket."""
    packed = np.packbits(frequent)

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate(held)
        bucket = (entries["key"] % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        which, at = np.unique(bucket[order], return_index=True)
        return pa.RecordBatch.from_arrays([
            pa.array(which), pa.array([p.tobytes() for p in np.split(entries[order], at[1:])], pa.binary())],
            ["bucket", "entries"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, held = np.unpackbits(packed).astype(bool), []
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, bounds = shingle_sets(part.column("text"), words)
                often, names = flags[counter(tokens)], set_hash(tokens, bounds).view(np.int64)
                for name, a, b in zip(names, bounds[:-1], bounds[1:]):
                    keys, _, full = index_keys(tokens[a:b], often[a:b], share)
                    rows = np.empty(len(keys), ENTRY)
                    rows["key"], rows["set"], rows["size"] = keys, name, (b - a) * (1 if full else -1)
                    held.append(rows)
                if sum(map(len, held)) >= ENTRIES:
                    yield flush(held)
                    held = []
        if sum(map(len, held)):
            yield flush(held)

    return docs.select("text").mapInArrow(index, "bucket int, entries binary")


def combined_entries(docs: DataFrame, frequent: np.ndarray, words: int, share: int) -> DataFrame:
    """Index entries (key, node) of combinations."""
    packed = np.packbits(frequent)

    def combiner():
        flags = np.unpackbits(packed).astype(bool)

        def work(part: pa.RecordBatch) -> list[pa.Array]:
            tokens, bounds = shingle_sets(part.column("text"), words)
            often, names = flags[counter(tokens)], set_hash(tokens, bounds).view(np.int64)
            keys = [index_keys(tokens[a:b], often[a:b], share)[1] for a, b in zip(bounds[:-1], bounds[1:])]
            return [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(names, [len(k) for k in keys]))]
        return work

    return map_slices(docs.select("text"), combiner, "text", ["key bigint", "node bigint"])


def pairs_of(entries: np.ndarray, share: int) -> tuple[np.ndarray, ...]:
    """Pairs of sets under common keys whose sizes allow a link: either set, the number of keys,
    and the number that sets which link have in common at least."""
    entries = entries[np.lexsort((entries["set"], entries["key"]))]
    same = entries["key"][1:] == entries["key"][:-1]
    copy = np.append(False, same & (entries["set"][1:] == entries["set"][:-1]))
    entries = entries[~copy]
    same = entries["key"][1:] == entries["key"][:-1]
    entries = entries[np.append(same, False) | np.append(False, same)]
    size = np.abs(entries["size"]).astype(np.int64)
    least = np.where(entries["size"] > 0, size * EXTENDED // 100, 0) + 1
    found, step = [np.zeros((0, 3), np.int64)], 1
    while step < len(entries):  # every entry with the one that stands ``step`` places on
        near = np.flatnonzero(entries["key"][step:] == entries["key"][:-step])
        if not len(near):
            break
        a, b = near, near + step
        fits = 100 * np.minimum(size[a], size[b]) >= share * np.maximum(size[a], size[b])
        a, b = a[fits], b[fits]
        found.append(np.stack([entries["set"][a], entries["set"][b], np.minimum(least[a], least[b])], 1))
        step += 1
    pairs = np.concatenate(found)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    first = np.flatnonzero(np.append(True, (pairs[1:, :2] != pairs[:-1, :2]).any(1))[:len(pairs)])
    return *pairs[first].T, np.diff(np.append(first, len(pairs)))


def candidates(docs: DataFrame, words: int, share: int) -> DataFrame:
    """Pairs (node, hub) of sets that might link, directly or through others."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = frequent_counters(docs, words)

    def pair(table: pa.Table) -> pa.Table:
        packed = b"".join(e.as_py() for e in table.column("entries"))
        return pa.table(dict(zip(("node", "hub", "least", "keys"), pairs_of(np.frombuffer(packed, ENTRY), share))))

    rare = rare_entries(docs, frequent, buckets, words, share).groupBy("bucket") \
        .applyInArrow(pair, "node bigint, hub bigint, least bigint, keys bigint") \
        .groupBy("node", "hub").agg(F.sum("keys").alias("keys"), F.min("least").alias("least")) \
        .where("keys >= least").select("node", "hub")
    combined = stored(combined_entries(docs, frequent, words, share).distinct())
    hubs = combined.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    strung = combined.join(hubs.select("key", "hub"), "key").where("node > hub").select("node", "hub").distinct()
    return rare.unionByName(strung)


def links_within(tokens: list[np.ndarray], sides: np.ndarray, share: int) -> list[tuple[int, int]]:
    """Links that join the sets of a tile into its linked parts; ``sides`` has the block of each.
    Members of one block are compared in the tile where it meets itself."""
    sizes = np.array([len(t) for t in tokens])
    order = np.argsort(sizes, kind="stable")
    sizes, sides, tokens = sizes[order], sides[order], [tokens[i] for i in order]
    flat, bounds = np.concatenate(tokens), np.concatenate([[0], np.cumsum(sizes)])
    _, flat = np.unique(flat, return_inverse=True)
    sketches = parities(mixed(flat.astype(np.uint64)), bounds, SKETCH_BITS).view(np.uint64)
    part, member, links = np.arange(len(sizes)), np.zeros(flat.max() + 1, bool), []
    alone = len(np.unique(sides)) == 1
    for i in range(len(sizes)):
        to = int(np.searchsorted(sizes, sizes[i] * 100 // share, "right"))
        later = np.arange(i + 1, to)
        later = later[(part[later] != part[i]) & (alone | (sides[later] != sides[i]))]
        differ = np.bitwise_count(sketches[later] ^ sketches[i]).sum(1, dtype=np.int64)
        later = later[differ * (100 + share) <= (100 - share) * (sizes[later] + sizes[i])]
        if not len(later):
            continue
        own = flat[bounds[i]:bounds[i + 1]]
        member[own] = True
        for j in later:
            if part[j] != part[i]:
                both = int(member[flat[bounds[j]:bounds[j + 1]]].sum())
                if 100 * both >= share * (sizes[i] + sizes[j] - both):
                    links.append((int(order[i]), int(order[j])))
                    part[part == part[j]] = part[i]
        member[own] = False
    return links


def verified_links(docs: DataFrame, described: DataFrame, pairs: DataFrame, words: int, share: int) -> DataFrame:
    """Links (node, hub) that connect exactly the sets connected by true links."""
    pairs = stored(pairs)
    nodes = pairs.select("node").union(pairs.select("hub")).distinct()
    groups = connected_components(nodes, pairs).withColumnRenamed("node", "set")
    reps = described.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")).join(groups, "set")
    blocks = reps.groupBy("label").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    reps = stored(reps.join(blocks, "label").select(
        "doc_id", "set", "label", "blocks", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int").alias("block")))
    texts = docs.select("doc_id", "text").join(small_or_joined(reps), "doc_id")

    def work(part: pa.RecordBatch) -> list[pa.Array]:
        tokens, bounds = shingle_sets(part.column("text"), words)
        packed = [tokens[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return [*(part.column(c) for c in ("set", "label", "blocks", "block")), pa.array(packed, pa.binary())]

    sets = map_slices(texts, lambda: work, "text", [
        "set bigint", "label bigint", "blocks int", "block int", "tokens binary"])
    tiles = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set", "tokens")

    def verify(table: pa.Table) -> pa.Table:
        names = table.column("set").to_numpy()
        _, once = np.unique(names, return_index=True)  # rows that repeat a doc_id
        tokens = [np.frombuffer(table.column("tokens")[int(i)].as_buffer(), np.uint64) for i in once]
        same = table.column("low")[0] == table.column("high")[0]
        links = links_within(tokens, table.column("block").to_numpy()[once], share) if len(once) > 1 and (
            same or len(set(table.column("block").to_pylist())) == 2) else []
        at = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"node": names[once][at[:, 0]], "hub": names[once][at[:, 1]]})

    return tiles.groupBy("label", "low", "high").applyInArrow(verify, "node bigint, hub bigint")


def similar_groups(docs: DataFrame, words: int = WORDS, share: int = SHARE) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    described = stored(describe(docs, words))
    filled = described.where("n_shingles > 0")
    links = stored(verified_links(docs, filled, candidates(docs, words, share), words, share))
    nodes = links.select("node").union(links.select("hub")).distinct()
    parts = connected_components(nodes, links).select(F.col("node").alias("set"), "label")
    firsts = filled.groupBy("set").agg(F.min("doc_id").alias("first")).join(parts, "set", "left")
    parts = firsts.groupBy(F.coalesce("label", "set").alias("label")).agg(F.min("first").alias("component_id"))
    found = firsts.select("set", F.coalesce("label", "set").alias("label")).join(parts, "label").drop("label")
    return filled.select("doc_id", "n_shingles", "set").join(found, "set") \
        .select("doc_id", "n_shingles", "component_id").unionByName(
            described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))

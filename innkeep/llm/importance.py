"""Importance resampling: draw the documents that look most like a target text collection.

Documents and target are compared by hashed features, runs of one or two words.  A bucket that is
commoner in the target than in the documents has a positive gain; a document weighs as much as the
gains of its features.  Adding random noise of the right shape to the weights and taking the
highest sums draws documents without replacement, each with a chance in proportion to its weight.

A feature's bucket comes from its CRC-32.  Few words make up most of a text, so the frequent ones
(the head) are looked up: their CRC states are computed once and sent to every task, together with
the buckets of frequent pairs.  Any other word (the tail) gets its CRC directly, and a pair goes on
from the state of its first word.  Both ways give the same bucket, so the choice of the head
decides only the speed.  Totals count every feature of every text.

A null text has no words.  Documents with equal ids get the same noise; a null id counts as empty
text there.  A text of any length is one piece of work for a task; others are taken 2 MB at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.ids import dense_ids
from innkeep.functions.shipping import ship_by_value
from innkeep.llm.batches import slices, text_bytes
from innkeep.llm.frames import stored
from innkeep.llm.words import word_bounds

ship_by_value(__name__)

BUCKETS = 10_000
#: A feature belongs to the head if it makes up one in so many of all features of some slice.
HEAD_SHARE = 10_000
#: Most features in the head; the bound of what is sent to every task.
HEAD_SIZE = 50_000

#: Digits, small letters and bytes from 128 on stay, capital letters become small, others blank.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[48:58], LETTERS[97:123], LETTERS[128:] = (np.arange(a, b, dtype=np.uint8) for a, b in ((48, 58), (97, 123), (128, 256)))
LETTERS[65:91] = LETTERS[97:123]


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words end to end, as bytes, and where each text's begin (and the last one's end)."""
    data, ends = text_bytes(texts)
    data = LETTERS[data]
    starts, stops = word_bounds(data, ends)
    offsets = np.append(0, np.cumsum(stops - starts))
    packed = np.ascontiguousarray(data[data != 32])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
    return words, np.searchsorted(starts, ends)


def pair_places(first: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words have a next word in the same text."""
    more = np.ones(n, bool)
    more[first[first > 0] - 1] = False
    return np.flatnonzero(more)


def features_of(texts: pa.Array, longest: int) -> pa.Array:
    """Every feature spelt out, words of a pair joined by one space."""
    words, first = words_of(texts)
    if longest == 1:
        return words
    at = pair_places(first, len(words))
    pairs = pc.binary_join_element_wise(words.take(pa.array(at)), words.take(pa.array(at + 1)), pa.scalar(b" ", pa.large_binary()))
    return pa.concat_arrays([words, pairs])


class Head:
    """CRC states of frequent words and buckets of frequent pairs."""

    def __init__(self, features: list[bytes]):
        words = [f for f in features if b" " not in f]
        number = {w: i for i, w in enumerate(words)}
        self.words = pa.array(words, pa.large_binary())
        self.states = np.array([zlib.crc32(w) for w in words], np.int64)
        pairs = sorted((number[a] * len(words) + number[b], zlib.crc32(f)) for f in features if b" " in f
                       for a, b in [f.split(b" ")] if a in number and b in number)
        self.pairs = np.array([p for p, _ in pairs], np.int64)
        self.pair_buckets = np.array([crc % BUCKETS for _, crc in pairs], np.int64)


def buckets_of(texts: pa.Array, longest: int, head: Head) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every feature and the text it belongs to, and each text's number of words."""
    words, first = words_of(texts)
    known = pc.index_in(words, head.words).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    crc = np.append(head.states, 0)[known]
    tail = words.filter(pa.array(known < 0)).dictionary_encode()
    if len(tail):
        crc[known < 0] = np.array([zlib.crc32(w) for w in tail.dictionary.to_pylist()], np.int64)[tail.indices.to_numpy()]
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    if longest == 1:
        return crc % BUCKETS, text, np.diff(first)
    at = pair_places(first, len(words))
    pair = np.where((known[at] >= 0) & (known[at + 1] >= 0), known[at] * len(head.words) + known[at + 1], -1)
    place = np.minimum(np.searchsorted(head.pairs, pair), max(len(head.pairs) - 1, 0))
    frequent = head.pairs[place] == pair if len(head.pairs) else np.zeros(len(at), bool)
    pairs = np.zeros(len(at), np.int64)
    pairs[frequent] = head.pair_buckets[place[frequent]]
    rest = at[~frequent]
    pairs[~frequent] = [zlib.crc32(w, zlib.crc32(b" ", state)) % BUCKETS for state, w in zip(
        crc[rest].tolist(), words.take(pa.array(rest + 1)).to_pylist())]
    return np.append(crc % BUCKETS, pairs), np.append(text, text[at]), np.diff(first)


def head_of(texts: DataFrame, longest: int) -> Head:
    """The head of a corpus.  What makes up one in ``HEAD_SHARE`` of all features does so in at
    least one slice, so each slice names only those."""
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features = features_of(part.column("text"), longest)
                values, counts = features.value_counts().flatten()
                often = pc.greater_equal(pc.multiply(counts, HEAD_SHARE), len(features))
                yield pa.RecordBatch.from_arrays([values.filter(often).cast(pa.binary()), counts.filter(often)],
                                                 names=["feature", "n"])

    named = texts.select("text").mapInArrow(frequent, "feature binary, n long")
    return Head([bytes(r.feature) for r in named.groupBy("feature").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "feature").limit(HEAD_SIZE).collect()])


def bucket_totals(texts: DataFrame, longest: int, head: Head) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(buckets_of(part.column("text"), longest, head)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r.bucket] = r.n
    return totals


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much commoner each bucket is in the target, as thousandths of a logarithm, smoothed by
    one feature in every bucket."""
    s_all, t_all = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(longest: int, head: Head, gain: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            bucket, text, words = buckets_of(part.column("text"), longest, head)
            # Sums stay far below 2^53, so they are exact.
            weight = np.bincount(text, gain[bucket], len(part)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words), pa.array(np.bincount(text, minlength=len(part))), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"])


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Every document's weight and noisy score against the texts of ``target``, and the rank of
    those drawn: ``percent`` of the documents with at least ``least_words`` words, highest scores
    first, equal ones by doc_id.  ``longest`` is 1 or 2 words.  Repeated rows count each."""
    head = head_of(documents, longest)
    gain = gains(bucket_totals(documents, longest, head), bucket_totals(target, longest, head))
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(
        F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2**32)))
    scored = stored(docs.mapInArrow(partial(weigh, longest, head, gain),
                                    "doc_id long, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + noise))
    pool = scored.where(F.col("n_words") >= least_words)
    drawn = pool.count() * percent // 100
    ranked = dense_ids(pool.withColumn("_fall", -F.col("score")), "_fall", id_col="rank", then=["doc_id"]).drop("_fall")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(F.col("n_words") < least_words), allowMissingColumns=True) \
        .select("doc_id", "n_features", "weight", "score", "rank", "n_words")

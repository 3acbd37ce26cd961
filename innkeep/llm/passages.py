"""Passages that stand more than once in the corpus, found byte by byte and removed.

Every byte goes that lies in a string of ``LENGTH`` bytes which also starts anywhere else, in
the same text or another.  To find equal strings without comparing all of them, each is filed
under the smallest hash among the ``GRAM``-byte strings in it.  Equal strings have the same
smallest one at the same place, so they meet; neighbours mostly share theirs, so a run of
about sixty strings is a single row.

1. Runs under the same smallest gram meet.  If all their text agrees, all their strings are
   repeated: the inside of a copied passage needs nothing more.
2. Where runs meet but differ, at the ends of passages, one run of each kind is spelt out as
   single strings, which are then compared by hash.

Both comparisons read rows sorted by hash next to each other, in constant memory however
often a passage repeats.  Strings are hashed to 64 bits.

Positions are bytes of UTF-8.  Null, empty and short texts lose nothing.  ``doc_id`` names a
text; rows that repeat one count as copies and lose what copies lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.shipping import ship_by_value
from innkeep.llm.batches import map_slices, text_bytes
from innkeep.llm.frames import stored
from innkeep.llm.words import EXACT, StretchHashes

ship_by_value(__name__)

LENGTH, GRAM = 200, 80
#: Low bits of a hash that give way to the position, so that the smallest one says where it is.
PLACE = np.uint64((1 << 31) - 1)


def runs_of(data: np.ndarray, ends: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings with the same smallest gram: text, first byte in it, number of
    strings, the gram's hash, and the hash of all their text."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    hashes = StretchHashes(EXACT[data])
    at = np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    least, span, wanted = (grams & ~PLACE) | at.astype(np.uint64), 1, length - gram + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(data) - length + 1], least[wanted - span:][:len(data) - length + 1])
    text_of = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= ends[text_of + 1])
    place = (least[starts] & PLACE).astype(np.int64)
    new = np.append(True, (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1))[:len(starts)]
    first = np.flatnonzero(new)
    count, begin = np.diff(np.append(first, len(starts))), starts[first]
    return (text_of[begin], begin - ends[text_of[begin]], count, grams[place[first]].view(np.int64),
            hashes.of(begin, begin + count + length - 1).view(np.int64))


def repeated(rows: DataFrame, key: str, spread: list[str] | None = None) -> DataFrame:
    """Rows whose ``key`` (a long) occurs more than once, in the order of the rows' columns.

    With ``spread``, further columns that tell rows of one key apart, a key with very many rows is
    cut across tasks.  The first and last key of a task may then go on in the next one, so its rows
    are kept even where it has but one."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, alone = None, not spread  # the last row waits for the next batch
        for batch in batches:
            if not len(batch):
                continue
            whole = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            keys = whole.column(key).to_numpy()
            same = keys[1:] == keys[:-1]
            met = np.append(not alone, same) | np.append(same, False)
            yield whole.slice(0, len(whole) - 1).filter(pa.array(met[:-1]))
            held, alone = whole.slice(len(whole) - 1), not met[-1]
        if held is not None and (spread or not alone):
            yield held

    dealt = rows.repartitionByRange(key, *spread) if spread else rows.repartition(key)
    return dealt.sortWithinPartitions(key).mapInArrow(pick, rows.schema)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id, ``start`` and ``count``: consecutive strings that stand elsewhere too."""
    id_type = dict(docs.dtypes)["doc_id"]

    def find(part: pa.RecordBatch) -> list[pa.Array]:
        text, at, count, gram, context = runs_of(*text_bytes(part.column("text")))
        return [part.column("doc_id").take(pa.array(text)), pa.array(at), pa.array(count), pa.array(gram), pa.array(context)]

    runs = map_slices(docs.select("doc_id", "text"), lambda: find, "text", [
        f"doc_id {id_type}", "start bigint", "count bigint", "gram bigint", "context bigint"])
    met = stored(repeated(runs, "gram", spread=["context", "doc_id", "start"]))
    kinds = met.groupBy("gram", "context").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "start", "count")).alias("run"))
    kinds = stored(kinds)
    copied = met.join(kinds.where("times > 1").select("context").distinct(), "context", "left_semi").select("doc_id", "start", "count")
    unlike = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    spelt = kinds.join(unlike, "gram", "left_semi").groupBy("run.doc_id").agg(
        F.collect_list(F.struct("run.start", "run.count", (F.col("times") == 1).alias("single"))).alias("runs"))

    def spell(part: pa.RecordBatch) -> list[pa.Array]:
        data, ends = text_bytes(part.column("text"))
        hashes, runs = StretchHashes(EXACT[data]), part.column("runs")
        flat, sizes = runs.flatten(), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(part)), sizes)
        start, count = flat.field("start").to_numpy(), flat.field("count").to_numpy()
        each = np.repeat(np.arange(len(start)), count)
        at = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        begin = ends[owner[each]] + at
        # What is known to be repeated serves as a partner only and needs no name.
        single = flat.field("single").to_numpy(zero_copy_only=False)[each]
        return [pa.array(hashes.of(begin, begin + LENGTH).view(np.int64)),
                part.column("doc_id").take(pa.array(owner[each])), pa.array(np.where(single, at, -1))]

    # A left join, like the one that removes the passages: both then read one shuffle of texts.
    strings = map_slices(docs.select("doc_id", "text").join(spelt, "doc_id", "left"),
                         lambda: spell, "text", ["string bigint", f"doc_id {id_type}", "start bigint"])
    ends = repeated(strings, "string").where("start >= 0").select("doc_id", "start", F.lit(1).cast("bigint").alias("count"))
    return copied.unionByName(ends)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (unbroken stretches removed) and ``kept``, the
    remaining bytes."""
    docs = docs.select("doc_id", "text")
    found = repeated_strings(docs).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))

    def cut(part: pa.RecordBatch) -> list[pa.Array]:
        data, ends = text_bytes(part.column("text"))
        change = np.zeros(len(data) + 1, np.int64)
        for name, over in (("starts", None), ("counts", LENGTH - 1)):
            lists = part.column(name)
            place = np.repeat(ends[:-1], lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            if over is None:
                begin = place + values
                np.add.at(change, begin, 1)
            else:
                np.add.at(change, begin + values + over, -1)
        gone = np.cumsum(change)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = ends[(ends > 0) & (ends < len(data))]
        opens[inner] = gone[inner]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (gone, opens))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        return [part.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in (np.diff(ends), removed, spans)),
                pa.array(kept, pa.binary())]

    return map_slices(docs.join(found, "doc_id", "left"), lambda: cut, "text", [
        f"doc_id {dict(docs.dtypes)['doc_id']}", "n_bytes bigint", "n_removed bigint", "n_spans bigint", "kept binary"])


def repeat_report(docs: DataFrame) -> DataFrame:
    """One row per document: how much repeated text it loses, and a digest of what stays."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Quality rules: texts that are too short or repetitive, or mostly lines their host repeats.

Menus, notices and licences stand on page after page of a host.  Lines are compared by their
words, ignoring case, digits and spacing.  A line that stands in more than ``LINE_DOCS`` of a
host's documents, however large the host, is removed everywhere but in the first document
that has it (the smallest doc_id); a document left with too few of its words is rejected.
Equal texts count as one document, so mere copies don't condemn their own lines.

Lines meet the frequent ones by host and line.  The most frequent lines are broadcast, so no
line with a large share of the texts is left for the shuffle of the others.  Lines of a text
with very many copies may be left; adaptive execution splits such a join.

A null or empty text has no words and fails for that; a null source is a host of its own;
repeated rows each get their own result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.shipping import ship_by_value
from innkeep.llm.batches import map_slices, text_bytes
from innkeep.llm.frames import BROADCAST_ROWS, small_or_joined, stored
from innkeep.llm.words import EXACT, FOLDED, StretchHashes, mixed, windows, word_bounds

ship_by_value(__name__)

MIN_WORDS = 50
#: Most words, in percent, that may belong to a repeated run of three.
MAX_REPEATED = 50
#: A line may stand in this many documents of a host.
LINE_DOCS = 20
#: Smallest share of its words that a document must keep.
MIN_KEPT = 0.3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measure():
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True
    loose = FOLDED.copy()
    loose[48:58] = FOLDED[48]

    def per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])

    def work(part: pa.RecordBatch) -> list[pa.Array]:
        data, ends = text_bytes(part.column("text"))
        starts, stops = word_bounds(data, ends)
        first = np.searchsorted(starts, ends)  # each text's first word
        n_words = np.diff(first)
        text_of = np.repeat(np.arange(len(part)), n_words)
        exact = StretchHashes(EXACT[data])

        # Runs of three words, told apart by text.
        runs = windows(exact.of(starts, stops), 3)
        whole = text_of[:len(runs)] == text_of[2:] if len(runs) else np.zeros(0, bool)
        at = np.flatnonzero(whole)
        _, same, count = np.unique(mixed(runs[at] ^ mixed(text_of[at].astype(np.uint64))),
                                   return_inverse=True, return_counts=True)
        twice = at[count[same] > 1]
        repeated = np.zeros(len(starts), bool)
        for i in range(3):
            repeated[twice + i] = True

        # Lines with a word: from the break before them to the one after.
        breaks = np.union1d(np.flatnonzero(data == 10), ends - 1)
        line_of = np.searchsorted(breaks, starts)
        lines, at = np.unique(line_of, return_index=True)
        owner = text_of[at]
        begin = np.maximum(np.where(lines > 0, breaks[lines - 1] + 1, 0), ends[owner])
        end = np.where(data[breaks[lines]] == 10, breaks[lines], breaks[lines] + 1) if len(lines) else begin
        key = mixed(exact.of(begin, end) ^ mixed(owner.astype(np.uint64)))
        _, earliest = np.unique(key, return_index=True)
        again = np.ones(len(lines), bool)
        again[earliest] = False

        # The same lines by their words alone.
        words = StretchHashes(StretchHashes(loose[data]).of(starts, stops))
        next_at = np.append(at[1:], len(starts))
        loosely = words.of(at, next_at).view(np.int64)
        bounds = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
        entries = pa.StructArray.from_arrays(
            [pa.array(loosely), pa.array((next_at - at).astype(np.int32))], ["line", "words"])

        characters = ((data & 0xC0) != 0x80) & np.isin(data, [32, *range(9, 14)], invert=True)
        measures = [n_words, per_text(characters, ends), per_text(symbol[data], ends),
                    np.bincount(owner[again], minlength=len(part)), np.bincount(text_of[repeated], minlength=len(part))]
        return [part.column("doc_id"), part.column("source"), *(pa.array(m.astype(np.int64)) for m in measures),
                pa.array(exact.of(ends[:-1], ends[1:]).view(np.int64)), pa.ListArray.from_arrays(bounds, entries)]
    return work


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, source, ``MEASURES``, a hash of the text, and its lines with their words."""
    docs = docs.select("source", "doc_id", "text")
    types = dict(docs.dtypes)
    return map_slices(docs, _measure, "text", [
        f"doc_id {types['doc_id']}", f"source {types['source']}", *(f"{m} bigint" for m in MEASURES),
        "text_hash bigint", "lines array<struct<line:bigint,words:int>>"])


def frequent_lines(measured: DataFrame, least: int = LINE_DOCS) -> DataFrame:
    """Lines in more than ``least`` texts of a host: how many, and the first document of each."""
    texts = measured.where("n_words > 0").groupBy("source", "text_hash").agg(
        F.min(F.struct("doc_id", "lines")).alias("d"))
    lines = texts.select("source", F.col("d.doc_id").alias("doc_id"), F.explode(F.array_distinct(
        F.transform("d.lines", lambda x: x["line"]))).alias("line"))
    return lines.groupBy(F.col("source").alias("host"), F.col("line").alias("frequent")).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")).where(F.col("n") > least)


def removed_words(measured: DataFrame, frequent: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """_row and ``n_host_words`` of the rows of ``measured`` that lose lines.  The
    ``broadcast_rows`` most frequent lines are broadcast, the others joined by a shuffle."""
    lines = measured.select("_row", "source", "doc_id", F.inline("lines"))
    same = F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("frequent"))
    top = frequent.select("n").orderBy(F.desc("n")).limit(broadcast_rows + 1).agg(F.count("*"), F.min("n")).first()
    if top[0] <= broadcast_rows:
        found = lines.join(F.broadcast(frequent), same)
    else:
        hot, others = F.broadcast(frequent.where(F.col("n") > top[1])), frequent.where(F.col("n") <= top[1])
        found = lines.join(hot, same).unionByName(lines.join(hot, same, "left_anti").join(others, same))
    return found.where("first != doc_id").groupBy("_row").agg(F.sum("words").alias("n_host_words"))


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, ``MEASURES``, ``base_failed``, ``n_host_words`` (words in removed lines) and ``kept``."""
    measured = stored(measure(docs).withColumn("_row", F.monotonically_increasing_id()))
    removed = small_or_joined(stored(removed_words(measured, stored(frequent_lines(measured)))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measured.select("_row", "doc_id", *MEASURES).join(removed, "_row", "left").withColumn(
        "n_host_words", F.coalesce("n_host_words", F.lit(0))).select(
        "doc_id", *MEASURES, failed.alias("base_failed"), "n_host_words",
        (~failed & (F.col("n_words") - F.col("n_host_words") >= MIN_KEPT * F.col("n_words"))).alias("kept"))

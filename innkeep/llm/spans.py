"""Where patterns match in a text, as arrays of spans with character positions.

Everything is a built-in Spark expression evaluated within the row, so scanning a corpus
needs no shuffle and no Python.  Matches are leftmost and do not overlap within a kind.
Work grows hardly faster than the number of matches: a log file may have a hundred thousand.
Positions count code points from 0; ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Arrays meet in arrays_zip and zip_with, not by position within a function: the optimiser would move
# the making of an array into the function and repeat it for every element.

def running(values: Column, join: Callable[[Column, Column], Column], none: int) -> Column:
    """Each value joined with all before it, in n log n steps: after the k-th, every place has
    taken in the 2^k values up to it.  ``none`` changes nothing when joined."""
    steps = F.slice(F.array(*[F.lit(1 << k) for k in range(31)]), 1, F.length(F.bin(F.greatest(F.size(values), F.lit(1)) - 1)))
    return F.aggregate(steps, values, lambda done, step: F.transform(
        done, lambda v, i: join(v, F.coalesce(F.get(done, i - step), F.lit(none)))))


def with_matches(docs: DataFrame, text: str, patterns: dict[str, tuple[str, int]], context: int = 0) -> DataFrame:
    """Adds a column for each name of ``patterns``: every match of the pattern in ``text``, as array
    of (start, kind, stop, text, before) in order.  ``before`` has up to ``context`` characters that
    stand before the match and after the one before it.  A null text has no matches."""
    body = F.coalesce(F.col(text), F.lit(""))
    found, pieces = ({name: f"_{step}_{name}" for name in patterns} for step in ("found", "pieces"))
    docs = docs.withColumns({found[n]: F.regexp_extract_all(body, F.lit(p), F.lit(0)) for n, (p, _) in patterns.items()})

    def piece(gap: Column, match: Column) -> Column:
        return F.struct(match.alias("text"), (F.char_length(gap) + F.char_length(match)).alias("length"),
                        F.right(gap, F.lit(context)).alias("before"))

    # The text between matches gives each match its position.
    docs = docs.withColumns({pieces[n]: F.when(F.size(found[n]) > 0, F.zip_with(
        F.slice(F.split(body, p, -1), 1, F.size(found[n])), found[n], piece)) for n, (p, _) in patterns.items()})
    return docs.withColumns({n: F.coalesce(F.zip_with(
        pieces[n], running(F.transform(pieces[n], lambda p: p["length"]), lambda a, b: a + b, 0), lambda p, end: F.struct(
            (end - F.char_length(p["text"])).alias("start"), F.lit(kind).alias("kind"), end.alias("stop"),
            p["text"].alias("text"), p["before"].alias("before"))), F.array()) for n, (_, kind) in patterns.items()}) \
        .drop(*found.values(), *pieces.values())


def with_gaps(docs: DataFrame, spans: str, roles: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Puts the column ``spans`` in order and adds to each span a field for each of ``roles``: how
    many characters lie between it and the nearest span that plays the role, negative if they
    overlap or it is the span itself.

    In order, only the furthest end before a span and the nearest beginning after it matter, so no
    span is compared with all others."""
    far = 1 << 30
    ends, starts, fields = {r: f"_end_{r}" for r in roles}, {r: f"_start_{r}" for r in roles}, [
        f.name for f in docs.schema[spans].dataType.elementType if f.name not in roles]
    docs = docs.withColumn(spans, F.array_sort(spans))
    docs = docs.withColumns(
        {ends[r]: F.transform(spans, lambda s: F.when(plays(s), s["stop"]).otherwise(-far)) for r, plays in roles.items()}
        | {starts[r]: F.reverse(F.transform(spans, lambda s: F.when(plays(s), s["start"]).otherwise(far))) for r, plays in roles.items()})
    docs = docs.withColumns({ends[r]: running(F.col(ends[r]), F.greatest, -far) for r in roles}
                            | {starts[r]: F.reverse(running(F.col(starts[r]), F.least, far)) for r in roles})
    return docs.withColumn(spans, F.transform(F.arrays_zip(spans, *ends.values(), *starts.values()), lambda z: F.struct(
        *[z[spans][f].alias(f) for f in fields],
        *[F.least(z[spans]["start"] - z[ends[r]], z[starts[r]] - z[spans]["stop"]).alias(r) for r in roles]))) \
        .drop(*ends.values(), *starts.values())


def plain(spans: Column) -> Column:
    """The spans without gaps and context."""
    return F.transform(spans, lambda s: F.struct(*[s[f].alias(f) for f in ("start", "kind", "stop", "text")]))


def with_mask(docs: DataFrame, text: str, spans: Column, mask: str, block: int = 4096) -> DataFrame:
    """``docs`` with ``mask`` in ``text`` in place of every span, one for spans that overlap.

    Cutting a stretch from a text means counting characters from its beginning, so the text is cut
    into blocks first and stretches are cut from those."""
    docs = docs.withColumn("_spans", F.array_sort(spans)).withColumns({
        "_ends": F.transform("_spans", lambda s: s["stop"]),
        "_blocks": F.when(F.size("_spans") > 0, F.transform(
            F.sequence(F.lit(0), F.floor(F.char_length(text) / block).cast("int")),
            lambda b: F.substring(F.col(text), b * block + 1, F.lit(block))))})
    docs = docs.withColumn("_ends", F.concat(F.array(F.lit(0)), running(F.col("_ends"), F.greatest, 0)))

    def cut(start: Column, stop: Column) -> Column:
        first = F.floor(start / block).cast("int")
        return F.substring(F.array_join(F.slice("_blocks", first + 1, F.floor(stop / block).cast("int") - first + 1), ""),
                           start - first * block + 1, stop - start)

    def piece(s: Column, before: Column) -> Column:
        return F.when(s["start"] >= before, F.concat(cut(before, s["start"]), F.lit(mask))).otherwise("")

    # Naming the blocks twice also keeps them from being made anew for every piece.
    clean = F.concat(F.array_join(F.zip_with("_spans", F.slice("_ends", 1, F.size("_spans")), piece), ""),
                     cut(F.element_at("_ends", -1), F.char_length(text)))
    return docs.withColumn(text, F.when(F.size("_spans") > 0, clean).otherwise(F.col(text))).drop("_spans", "_ends", "_blocks")


def written(spans: Column, kinds: list[str]) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, by start and then kind."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

"""Mixing sources to target weights by apportioning equal blocks of words.

Target shares of words rarely divide evenly.  As in an election by proportional
representation (Sainte-Laguë), blocks of equally many words are the seats: they go to the
sources with the highest quotients ``target / (2 * seats + 1)``.  A source's whole number of
blocks is divided in the same way among its shards, parts of about a million words, so a
source that holds a third of the corpus is worked on by many tasks.  Within its shard's
quota, documents are then taken in blocks chosen by a seeded hash; a shard whose quota
exceeds its words is taken whole as often as fits, and the rest by blocks.

Runs with the same seed agree whatever the partitioning.  Null is a source like any other.
Documents without words are returned with nothing taken.  Repeated rows are documents of
their own, and ties are broken by name and position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.frames import small_or_joined, stored

BLOCK_WORDS = 128
#: A block that is dealt to sources has at most this part of the smallest target, so that a small
#: source, or a small corpus, comes near its target, too.
SMALLEST_SHARE = 8
SHARD_WORDS = 1 << 20
#: Most often a source may be repeated.
REPEATS = 3
#: Weights of the sources in order of name, used again and again.
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, repeats: float = REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source (``words``, ``weight``): all words shared by
    weight, no source above ``repeats`` times its words, the excess reshared by weight.

    Sources reach their limit in the order of limit / weight.  A source is at its limit if
    sharing what is left after the earlier ones would lift it that far."""
    limit = F.col("words") * F.lit(float(repeats))
    order = Window.orderBy(limit / F.col("weight"), "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("words").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    # The first source below its limit sets the level for all after it.
    below = F.when(limit > level * F.col("weight"), level)
    return sources.withColumn("_level", below).withColumn(
        "_level", F.first("_level", ignorenulls=True).over(order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow))) \
        .withColumn("target", F.coalesce(F.col("_level") * F.col("weight"), limit)).drop("_level")


def apportion(cells: DataFrame, within: list[str], votes: str, seats: str, tie: str) -> DataFrame:
    """Adds ``quota``: the group's ``seats`` dealt to its cells by highest quotients.

    Rounding at a slightly too high and a slightly too low divisor bounds each cell's quota
    within about two seats, so only the quotients between are made and compared."""
    group, columns = Window.partitionBy(*within), cells.columns
    cells = cells.withColumns({"_votes": F.sum(votes).over(group), "_cells": F.count("*").over(group)})

    def rounded(n: Column) -> Column:
        share = F.col(votes) * F.greatest(n, F.lit(0)) / F.col("_votes")
        return F.when(F.col("_votes") > 0, F.floor(share + 0.5)).otherwise(0).cast("long")

    cells = cells.withColumn("_sure", F.greatest(rounded(F.col(seats) - F.col("_cells") / 2 - 1) - 1, F.lit(0))) \
        .withColumn("_most", F.when(F.col(votes) > 0, rounded(F.col(seats) + F.col("_cells") / 2 + 1) + 1).otherwise(0))
    left = F.col(seats) - F.sum("_sure").over(group)
    open_seats = cells.withColumn("_left", left).withColumn("_seat", F.explode_outer(
        F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most")))))
    highest = Window.partitionBy(*within).orderBy(
        (F.col(votes) / (2 * F.col("_seat") - 1)).desc_nulls_last(), tie, "_seat")
    won = F.col("_seat").isNotNull() & (F.row_number().over(highest) <= F.col("_left"))
    return open_seats.withColumn("_won", won.cast("long")).groupBy(*within, tie).agg(
        *[F.first(c).alias(c) for c in columns if c not in (*within, tie)],
        (F.first("_sure") + F.sum("_won")).alias("quota"))


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS,
                shard_words: int = SHARD_WORDS, repeats: int = REPEATS) -> DataFrame:
    """``docs`` (doc_id, source, size) with ``target`` and ``taken``, the words that the mix
    takes of each, repeats counted.  ``targets`` has (source, words, target), one row for
    each source; a document whose source it lacks is left out."""
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    targets = targets.select(key.alias("_source"), F.col("words").alias("source_size"), "target",
                             F.ceil(F.greatest("words", F.lit(1)) / shard_words).alias("_shards"))
    all_sources = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(all_sources)
    seat = F.greatest(F.least(F.floor(smallest / SMALLEST_SHARE), F.lit(block_words)), F.lit(1))
    seats = F.coalesce(F.round(F.sum("target").over(all_sources) / seat), F.lit(0)).cast("long")
    targets = small_or_joined(stored(apportion(
        targets.withColumns({"all_blocks": seats, "seat": seat, "mix": F.lit(0)}), ["mix"], "target", "all_blocks", "_source")
        .select("_source", "source_size", "target", "_shards", "seat", F.col("quota").alias("blocks"))))

    rows = docs.select("doc_id", "source", "size", key.alias("_source")).join(targets, "_source") \
        .withColumn("_shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_shards")))
    shard = ["_source", "_shard"]
    quotas = apportion(rows.groupBy(*shard).agg(F.sum("size").alias("_size"), F.first("blocks").alias("blocks"),
                                                F.first("seat").alias("seat"))
                       .withColumnRenamed("_size", "words"), ["_source"], "words", "blocks", "_shard")
    wanted = F.least(F.col("quota") * F.col("seat"), F.col("words") * repeats)
    quotas = small_or_joined(stored(quotas.where("words > 0").select(
        *shard, F.floor(wanted / F.col("words")).alias("_rounds"), (wanted % F.col("words")).alias("_rest"))))

    # Documents stand in a seeded order, end to end; blocks are cut from that line.
    line = Window.partitionBy(*shard).orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    rows = rows.withColumns({"_end": F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)),
                             "_row": F.row_number().over(line)})
    first, last = F.floor((F.col("_end") - F.col("size")) / block_words), F.floor((F.col("_end") - 1) / block_words)
    pieces = rows.join(quotas, shard, "left").withColumn("_block", F.explode_outer(
        F.when((F.col("size") > 0) & (F.col("_rest") > 0), F.sequence(first, last))))
    inside = F.least("_end", (F.col("_block") + 1) * block_words) \
        - F.greatest(F.col("_end") - F.col("size"), F.col("_block") * block_words)
    chosen = Window.partitionBy(*shard).orderBy(
        F.xxhash64(*shard, "_block", F.lit(seed)), "_block", "_row").rowsBetween(Window.unboundedPreceding, 0)
    pieces = pieces.withColumn("_inside", F.coalesce(inside, F.lit(0)))
    before = F.sum("_inside").over(chosen) - F.col("_inside")
    # The last block chosen is cut to fill the quota exactly.
    part = F.greatest(F.least(F.col("_rest") - before, F.col("_inside")), F.lit(0))
    return pieces.withColumn("_part", F.coalesce(part, F.lit(0))).groupBy(*shard, "_row").agg(
        *[F.first(c).alias(c) for c in ("doc_id", "source", "size", "source_size", "target")],
        (F.first("size") * F.coalesce(F.first("_rounds"), F.lit(0)) + F.sum("_part")).cast("long").alias("taken")) \
        .drop(*shard, "_row")


def weigh_by_name(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source with its words and weight: the weights repeat over the sources in
    order of name, null last."""
    nth = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    return sizes.groupBy("source").agg(F.sum("size").alias("words")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(w) for w in weights]), nth))


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How many words a mix of all documents by ``WEIGHTS`` takes from each document."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sizes, fill_targets(weigh_by_name(sizes)), seed).select(
        "doc_id", "size", "source_size", "target", "taken", "source")

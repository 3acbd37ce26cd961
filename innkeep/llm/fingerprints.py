"""Document fingerprints that notice order: Order MinHash over words.

MinHash compares sets, so a text and the same text with its paragraphs shuffled look alike.
Here each of 64 slots picks its two smallest hashed k-mers of words, keeps them in the order
in which they stand in the text, and hashes that pair.  A k-mer that occurs again counts as
another element (numbered by occurrence), so repetition matters too.  The share of slots on
which two fingerprints agree falls with the edit distance between the texts.

A k-mer's slot is the top of its hash: one hashing pass and one sort per text serve all
slots, within the row and without Python.  Texts that repeat k-mers are sorted once more,
as every further occurrence gets a hash of its own.

Texts without a word (null and empty ones too) have the empty fingerprint; a text of fewer
than k words is a single k-mer.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KMER_WORDS = 3
#: 2 ** SLOT_BITS slots.
SLOT_BITS = 6


def _slot(hashed: Column) -> Column:
    return F.shiftright(hashed, 64 - SLOT_BITS)


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def kmers(words: Column, k: int = KMER_WORDS) -> Column:
    """Hashed k-mers with their positions, by hash and then by position."""
    last = F.greatest(F.size(words) - k, F.lit(0))
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        F.xxhash64(*[F.get(words, i + j) for j in range(k)]).alias("hash"), i.alias("at")))
    return F.when(F.size(words) > 0, F.sort_array(hashed)) \
        .otherwise(F.array().cast("array<struct<hash:bigint,at:int>>"))


def numbered(kmers: Column) -> Column:
    """``kmers`` with occurrences told apart: the first keeps its hash, each further one is
    hashed with its number.  ``kmers`` must be a plain column, as it is read often."""
    starts = F.filter(F.transform(kmers, lambda m, i: F.when(
        (i == 0) | (F.get(kmers, i - 1)["hash"] != m["hash"]), i)), lambda i: i.isNotNull())

    def renumbered(starts: Column) -> Column:
        numbers = F.flatten(F.transform(starts, lambda s, j: F.sequence(
            F.lit(0), F.coalesce(F.get(starts, j + 1), F.size(kmers)) - s - 1)))
        again = F.transform(F.arrays_zip(kmers.alias("kmer"), numbers.alias("number")), lambda m: F.struct(
            F.when(m["number"] == 0, m["kmer"]["hash"]).otherwise(F.xxhash64(m["kmer"]["hash"], m["number"])).alias("hash"),
            m["kmer"]["at"].alias("at")))
        return F.when(F.size(starts) < F.size(kmers), F.sort_array(again)).otherwise(kmers)

    # A lambda over a one-element array names the starts, so they are found once.
    return F.flatten(F.transform(F.array(starts), renumbered))


def signature(kmers: Column) -> Column:
    """One number for each occupied slot: the slot in the top bits, then the hash of its two
    smallest k-mers in text order.  ``kmers`` must be a plain column, as it is read often."""
    two = F.filter(kmers, lambda m, i: (i < 2) | (_slot(F.get(kmers, i - 2)["hash"]) != _slot(m["hash"])))

    def pairs(picked: Column) -> Column:
        def paired(m: Column, i: Column) -> Column:
            after = F.get(picked, i + 1)
            both = F.coalesce(_slot(after["hash"]) == _slot(m["hash"]), F.lit(False))
            tuple_hash = F.when(~both, F.xxhash64(m["hash"])) \
                .when(m["at"] < after["at"], F.xxhash64(m["hash"], after["hash"])) \
                .otherwise(F.xxhash64(after["hash"], m["hash"]))
            first = (i == 0) | (_slot(F.get(picked, i - 1)["hash"]) != _slot(m["hash"]))
            return F.when(first, F.shiftleft(_slot(m["hash"]), 64 - SLOT_BITS)
                          .bitwiseOR(F.shiftrightunsigned(tuple_hash, SLOT_BITS)))
        return F.filter(F.transform(picked, paired), lambda x: x.isNotNull())

    # A lambda over a one-element array names the picked k-mers, so they are picked once.
    return F.flatten(F.transform(F.array(two), pairs))


def with_signature(docs, text: str, name: str):
    """Adds the signature of column ``text`` as array column ``name``."""
    return docs.withColumn("_words", words(F.col(text))) \
        .withColumn("_kmers", kmers(F.col("_words"))) \
        .withColumn("_numbered", numbered(F.col("_kmers"))) \
        .withColumn(name, signature(F.col("_numbered"))).drop("_words", "_kmers", "_numbered")


def written(signature: Column) -> Column:
    """The signature as text: 16 hexadecimal digits for each slot."""
    return F.array_join(F.transform(signature, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of slots, 0 to 1, on which two signatures agree; two empty ones agree fully."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)

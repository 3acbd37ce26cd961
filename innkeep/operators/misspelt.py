"""Guests who were probably entered twice under differently spelt names.

Two guests are a pair when they were born on the same day and at most two letters have to be
inserted, deleted or replaced to turn one full name into the other.  Names are not compared with all
others of that day.  A name is cut into three parts, and two edits leave at least one part as it is,
moved by as many letters as were inserted or deleted before it.  So a name is filed under its parts,
and a name of the same or a greater length looks for the parts where they could stand within it;
only names that meet there are compared.  Equal names count as one until the pairs are found.

Both sides of every join grow with the number of guests.  As columns of ids and short names compress
well, Spark takes even millions of them for small enough to broadcast; the driver would have to hold
them all.  So these joins ask for a merge of sorted parts.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from innkeep.functions.shipping import ship_by_value
from innkeep.sources.tables import HotelTables

ship_by_value(__name__)

EDITS = 2
PARTS = EDITS + 1


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Without outer white space, in lower case and composed form; null if nothing is left."""
    return names.map(lambda n: unicodedata.normalize("NFC", n.strip().lower()) or None, na_action="ignore")


def _part(length: Column, part: int) -> tuple[Column, Column]:
    """First letter (from 0) and length of a part of a name with so many letters."""
    first, end = (F.floor(length * i / PARTS).cast("int") for i in (part, part + 1))
    return first, end - first


def _filed(names: DataFrame) -> DataFrame:
    """Each name under its parts."""
    length = F.char_length("name")
    keys = [F.xxhash64("born", length, F.lit(i), F.substring("name", first + 1, n))
            for i in range(PARTS) for first, n in [_part(length, i)]]
    return names.select("born", "name", F.explode(F.array(*keys)).alias("key"))


def _sought(names: DataFrame) -> DataFrame:
    """Each name under the parts that a name with up to ``EDITS`` letters less may have in common
    with it.  A part moved by k letters costs k edits before it and those that make up the
    difference in length after it."""
    keys = []
    for less in range(EDITS + 1):
        length = F.char_length("name") - less
        for i in range(PARTS):
            first, n = _part(length, i)
            keys += [F.when((length > 0) & (first + k >= 0), F.xxhash64("born", length, F.lit(i), F.substring("name", first + k + 1, n)))
                     for k in range(-EDITS, EDITS + 1) if abs(k) + abs(less - k) <= EDITS]
    return names.select("born", "name", F.explode(F.array_distinct(F.array(*keys))).alias("key")).where("key is not null")


def misspelt_guest_pairs(t: HotelTables) -> DataFrame:
    """customer_id_1 < customer_id_2 of guests born on one day whose names are at most two letters
    apart, and by how many."""
    people = t.keyed("persons", "person_id", "name", "surname", "date_of_birth").where("date_of_birth is not null").select(
        F.col("person_id").alias("customer_id"), F.col("date_of_birth").alias("born"),
        plain_name("name").alias("first"), plain_name("surname").alias("last")).where("first is not null and last is not null")
    guests = people.join(t.ids("guests", "customer_id").hint("merge"), "customer_id", "left_semi") \
        .select("customer_id", "born", F.concat_ws(" ", "first", "last").alias("name")).distinct()
    names = guests.select("born", "name").distinct()
    met = _filed(names).withColumnRenamed("name", "a").join(_sought(names).withColumnRenamed("name", "b").hint("merge"), ["born", "key"])
    close = met.select("born", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .withColumn("edits", F.levenshtein("a", "b", EDITS)).where("edits >= 0").distinct()
    one, other = (guests.select(F.col("customer_id").alias(f"id_{n}"), "born", F.col("name").alias(n)).hint("merge") for n in "ab")
    return close.join(one, ["born", "a"]).join(other, ["born", "b"]).where("edits > 0 or id_a < id_b").select(
        F.least("id_a", "id_b").alias("customer_id_1"), F.greatest("id_a", "id_b").alias("customer_id_2"), "edits")

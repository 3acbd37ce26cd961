"""Personal data in text: strict formats, plus look-alikes chosen by boosted trees.

E-mail and IP addresses, payment cards and phone numbers in strict form are always found.
People also write them loosely (a phone number without its plus sign, an address with
"at" spelled out).  High-recall generators propose such spans.  Boosted trees learn from the
whole corpus, by format and context only, what separates the corpus's own strict matches,
rewritten in loose forms, from proposals that are something else.  A look-alike is reported
when its score passes a threshold calibrated on the half of the documents that the trees have
not seen.

Proposals that would be valid in strict form may be what is looked for, so they are no
counterexamples, and look-alikes are found however many there are.  Excepted are bare runs of
digits and plain words before "at" and a domain: mostly order numbers and "look at example.com".

Format and context are yes/no features, so a corpus of any size boils down to at most
``2 ** len(FEATURES)`` feature patterns with counts.  Trees are fitted and applied to those
few rows, and the patterns they accept travel with the plan as a short list.

A null or empty text has no spans; a corpus without examples of both classes gets strict
spans only; repeated rows each get their own result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.spans import count_kind, plain, with_gaps, with_matches, written

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ["email", "ip", "card", "phone", "number", "address"]

# A match starts at the start of a run, or where the last match ended within it: the same
# matches as without this guard, found in linear time.  Possessive repeats keep Java's
# matcher from recursing on long input.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
ADDRESS_OF_HOST = rf"^{OCTET}(?:\.{OCTET}){{3}}$"

LOOSE_NUMBER = r"(?<![A-Za-z0-9.])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,22}+(?![A-Za-z0-9])"
LOOSE_ADDRESS = (r"\b[A-Za-z0-9._%+-]{1,64}\x20?(?:@|\(at\)|\[at\]|\x20at\x20)\x20?"
                 r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20\.\x20|\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?)[A-Za-z0-9-]{2,24}){1,4}")
AT, DOT = r"\x20*(?:@|\(at\)|\[at\]|\x20at\x20)\x20*", r"\x20*(?:\.|\(dot\)|\[dot\]|\x20dot\x20)\x20*"
#: Loose proposals that are mostly something else.
PLAIN = r"^(?:[0-9]+|[A-Za-z]+\x20at\x20[A-Za-z0-9.-]+)$"
#: Ways to write the signs of an address.
SPELLED = [(" at ", "."), (" at ", " dot "), ("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", ".")]

#: Format features test the span with all digits written as 0, context features what stands before it.
FEATURES = {
    "bracket": ("span", r"\("), "dash": ("span", r"-"), "dot": ("span", r"\."), "blank": ("span", r"\x20"),
    "last_four_apart": ("span", r"[^0]0000$"), "groups_of_three": ("span", r"(?:^|[^0])000[^0]000"),
    "ten_or_more": ("span", r"(?:0[^0]*){10}"), "thirteen_or_more": ("span", r"(?:0[^0]*){13}"),
    "letters": ("span", r"[A-Za-z]"), "at_word": ("span", r"\x20at\x20"), "at_bracket": ("span", r"[(\[]at[)\]]"),
    "dot_word": ("span", r"[(\[\x20]dot[)\]\x20]"), "plain": ("span", PLAIN),
    "cue": ("before", r"(?i)(?:phone|tel|call|fax|mobile|cell|contact|card|visa|mail|reach|write)[^A-Za-z0-9]*$"),
    "code_before": ("before", r"[=#:/_]\x20?$"),
}
CONTEXT_CHARS = 24
PRECISION = 0.9


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["text"], "[^0-9]", "")


def _card_number(span: Column) -> Column:
    return F.char_length(_digits(span)).between(12, 19) & F.call_function("luhn_check", _digits(span))


def _loose_forms(span: Column) -> Column:
    """A strict match as people write it loosely; nothing for IP addresses."""
    name, host = F.substring_index(span["text"], "@", 1), F.substring_index(span["text"], "@", -1)
    unsigned = F.substring(span["text"], 2, 2**31 - 1)
    local = F.regexp_replace(unsigned, r"^[0-9]{1,3}[\x20.-]+(?=.{9})", "")
    dashed = [F.regexp_replace(F.regexp_replace(n, "^[^0-9]+", ""), "[^0-9]+", "-") for n in (unsigned, local)]
    return F.when(span["kind"] == 0, F.array(*[
        F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot))) for at, dot in SPELLED])) \
        .when(span["kind"] == 2, F.array(F.regexp_replace(_digits(span), "([0-9]{4})(?=[0-9])", "$1."))) \
        .when(span["kind"] == 3, F.array(unsigned, local, *dashed)) \
        .otherwise(F.array().cast("array<string>"))


def _something_else(span: Column, valid: Column) -> Column:
    """Whether a loose span is certainly or mostly no personal data of its kind; ``valid`` says
    that it overlaps a strict one."""
    address = F.regexp_replace(F.regexp_replace(span["text"], AT, "@"), DOT, ".")
    n = F.char_length(_digits(span))
    possible = F.when(span["kind"] == 5, address.rlike(r"^[^@]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+$")) \
        .otherwise(n.between(9, 11) | _card_number(span))
    return span["text"].rlike(ADDRESS_OF_HOST) | (~valid & (~possible | span["text"].rlike(PLAIN)))


def _pattern(text: Column, before: Column) -> Column:
    """The features of a span and of what stands before it, as the bits of a number."""
    read = {"span": F.regexp_replace(text, "[0-9]", "0"), "before": before}
    bits = [read[where].rlike(regex).cast("int") * (1 << i)
            for i, (where, regex) in enumerate(FEATURES.values())]
    return reduce(lambda a, b: a + b, bits)


def _proposed(docs: DataFrame) -> DataFrame:
    """Adds ``strict`` spans and ``proposed``: loose spans with their feature pattern and
    whether they overlap a strict span."""
    spans = with_matches(docs, "text", {"_email": (EMAIL, 0), "_ip": (IP, 1), "_card": (CARD, 2), "_phone": (PHONE, 3),
                                        "_number": (LOOSE_NUMBER, 4), "_address": (LOOSE_ADDRESS, 5)}, CONTEXT_CHARS)
    spans = spans.withColumn("strict", F.concat(
        "_email", F.filter("_ip", lambda s: s["text"].rlike(ADDRESS_OF_HOST)), F.filter("_card", _card_number),
        F.filter("_phone", lambda s: F.char_length(_digits(s)).between(9, 15))))
    spans = with_gaps(spans.withColumn("_all", F.concat("strict", "_number", "_address")), "_all", {"sure": lambda s: s["kind"] <= 3})
    return spans.withColumn("proposed", F.transform(F.filter("_all", lambda s: s["kind"] > 3), lambda s: F.struct(
        F.struct(*[s[f].alias(f) for f in ("start", "kind", "stop", "text")]).alias("span"),
        _pattern(s["text"], s["before"]).alias("pattern"), (s["sure"] < 0).alias("valid")))) \
        .select(*docs.columns, "strict", "proposed")


def accepted_patterns(docs: DataFrame, precision: float = PRECISION) -> list[int]:
    """Feature patterns whose spans count as personal data.  Trees are fitted on half of the
    documents; the threshold is the lowest score from which on examples of the other half
    are rewritten strict matches in at least ``precision`` of the cases."""
    rewritten = F.flatten(F.transform("strict", lambda s: F.transform(_loose_forms(s), lambda form: F.struct(
        _pattern(form, s["before"]).alias("pattern"), F.lit(True).alias("valid")))))
    others = F.transform(F.filter("proposed", lambda p: _something_else(p["span"], p["valid"])), lambda p: F.struct(
        p["pattern"].alias("pattern"), F.lit(False).alias("valid")))
    seen = _proposed(docs).select(
        (F.xxhash64("text") % 2 == 0).alias("fit"), F.explode(F.concat(rewritten, others)).alias("p"))
    counts = seen.groupBy("p.pattern").agg(*[
        F.count_if(F.col("fit") == fit if valid is None else (F.col("fit") == fit) & (F.col("p.valid") == valid))
        .alias(name) for name, fit, valid in (
            ("fit_valid", True, True), ("fit_other", True, False),
            ("held_valid", False, True), ("held_all", False, None))])
    # At most one row for each feature pattern.
    rows = counts.collect()
    if not any(r.fit_valid for r in rows) or not any(r.fit_other for r in rows):
        return []
    spark = docs.sparkSession
    few = spark.createDataFrame(rows, counts.schema).coalesce(1).withColumns({
        name: F.col("pattern").bitwiseAND(1 << i).cast("boolean").cast("double")
        for i, name in enumerate(FEATURES)})
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(few)
    examples = table.select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("fit_valid").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.col("fit_other").cast("double").alias("weight")))).alias("e")) \
        .select("features", "e.*").where("weight > 0")
    trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, weightCol="weight", seed=7).fit(examples)
    down = Window.orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scored = trees.transform(table).withColumn("score", vector_to_array("probability")[1]).withColumns({
        "_valid": F.sum("held_valid").over(down), "_all": F.sum("held_all").over(down)})
    passing = scored.where((F.col("_all") > 0) & (F.col("_valid") >= precision * F.col("_all")))
    lowest = passing.agg(F.min("score")).first()[0]
    if lowest is None:
        return []
    return sorted(r.pattern for r in scored.where(F.col("score") >= lowest).select("pattern").collect())


def find_private_data(docs: DataFrame, accepted: list[int]) -> DataFrame:
    """Adds ``strict`` and ``lookalike`` spans to every row.  A number as long as a card's
    that fails the card checksum is no look-alike, whatever its score."""
    def chosen_one(p: Column) -> Column:
        long = F.char_length(_digits(p["span"])) >= 12
        return ~p["valid"] & p["pattern"].isin(accepted) & (~long | _card_number(p["span"]))

    chosen = F.filter("proposed", chosen_one if accepted else lambda p: F.lit(False))
    return _proposed(docs).withColumn("lookalike", F.transform(chosen, lambda p: p["span"])).drop("proposed")


def private_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of strict spans and where all found ones stand."""
    docs = docs.select("doc_id", "text")
    found = find_private_data(docs, accepted_patterns(docs))
    counts = [count_kind(F.col("strict"), i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts,
                        F.sha2(written(F.col("strict"), KINDS).cast("binary"), 256).alias("base_sha256"),
                        written(F.concat(plain(F.col("strict")), "lookalike"), KINDS).alias("spans"))

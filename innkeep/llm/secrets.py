"""Secret scan: credentials in plain text, with weak parts linked into whole credentials.

Some secrets are recognisable alone: values assigned to a password-like name, access key
ids, long hexadecimal strings.  Others (an endpoint, a user name, a random-looking token)
mean nothing by themselves.  Those weak candidates are reported only when the other parts of
a credential stand within the same scope: an interval join of the document's candidates with
each other, done inside the row on the document's own spans.

A credential is a secret with a user name and an endpoint, or a secret with an access key id.
The id is certain, so it needs no endpoint; an endpoint beside both belongs to them.

A null or empty text has no spans; repeated rows each get their own result; all columns of
the input but those named like an output column are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.spans import count_kind, plain, with_gaps, with_mask, with_matches, written

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ["assign", "access", "hex", "endpoint", "login", "opaque"]

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""[A-Za-z0-9+/_.=-]+""")
ASSIGN_NAME = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Weak parts by role: where a credential is used, who uses it, and what might be the secret.
ENDPOINT = r"\b(?:https?|ftp|jdbc:[a-z]{2,12}|postgres|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._:/@-]{4,256}"
LOGIN = r"""\b(?i:user(?:name)?|login|account|client_?id)["']?\x20{0,8}[:=]\x20{0,8}["']?[A-Za-z0-9_.@-]{3,64}"""
#: Only matches with a digit count.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])"

#: Characters between parts that still belong to one credential.
SCOPE_CHARS = 200


def scan_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """Adds ``certain`` and ``linked``, the spans recognised alone and those reported
    because complementary parts co-occur within ``scope`` characters."""
    parts = with_matches(docs, text, {"_assign": (ASSIGN, 0), "_access": (ACCESS, 1), "_hex": (HEX, 2),
                                      "_endpoint": (ENDPOINT, 3), "_login": (LOGIN, 4), "_opaque": (OPAQUE, 5)})
    assigned = F.filter("_assign", lambda s: F.char_length(F.regexp_replace(s["text"], ASSIGN_NAME, "")) >= 6)
    parts = parts.withColumn("certain", F.array_sort(F.concat(assigned, "_access", "_hex"))).withColumn("_parts", F.concat(
        "certain", "_endpoint", "_login", F.filter("_opaque", lambda s: s["text"].rlike("[0-9]"))))
    parts = with_gaps(parts, "_parts", {"sure": lambda s: s["kind"] <= 2})
    parts = parts.withColumn("_parts", F.filter("_parts", lambda s: (s["kind"] != 5) | (s["sure"] >= 0)))
    parts = with_gaps(parts, "_parts", {"endpoint": lambda s: s["kind"] == 3, "login": lambda s: s["kind"] == 4,
                                        "access": lambda s: s["kind"] == 1, "secret": lambda s: s["kind"].isin(0, 1, 2, 5)})
    # What an access key id may belong to: a secret that is neither an id nor part of an address.
    parts = with_gaps(parts, "_parts", {"key": lambda s: s["kind"].isin(0, 2) | ((s["kind"] == 5) & (s["endpoint"] >= 0))})

    def linked(s: Column) -> Column:
        def beside(role: str) -> Column:
            return s[role] < scope

        return (s["sure"] >= 0) & F.when(s["kind"] == 3, (beside("login") & beside("secret")) | (beside("access") & beside("key"))) \
            .when(s["kind"] == 4, beside("endpoint") & beside("secret")) \
            .otherwise((beside("endpoint") & beside("login")) | (beside("access") & (s["endpoint"] >= 0)))

    return parts.withColumns({"linked": plain(F.filter("_parts", linked)), "certain": plain(F.col("certain"))}) \
        .select(*[c for c in docs.columns if c not in ("certain", "linked")], "certain", "linked")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of certain secrets and where all found ones stand."""
    found = scan_secrets(docs.select("doc_id", "text"))
    return found.select(
        "doc_id", count_kind(F.col("certain"), 0).alias("n_assign"),
        count_kind(F.col("certain"), 1).alias("n_access"),
        count_kind(F.col("certain"), 2).alias("n_hex"),
        F.sha2(written(F.col("certain"), KINDS).cast("binary"), 256).alias("base_sha256"),
        written(F.concat("certain", "linked"), KINDS).alias("spans"))


def redact(docs: DataFrame, columns: list[str], mask: str = "[secret]") -> DataFrame:
    """The given columns, with every found secret in ``text`` replaced by ``mask``.
    Texts without secrets, null texts included, stay as they are."""
    found = scan_secrets(docs.select("text", F.struct(*[c for c in columns if c != "text"]).alias("_row")))
    clean = with_mask(found, "text", F.concat("certain", "linked"), mask)
    return clean.select(*["text" if c == "text" else F.col("_row")[c].alias(c) for c in columns])

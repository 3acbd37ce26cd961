"""Byte-level BPE: texts to token ids and back.

A rank file lists every token's bytes; the rank is both the id and the merge priority.  The
tokenizers library works on characters, so each byte stands for one printable character
(the usual byte-level table), and merges are derived from the ranks once on the driver.

Words repeat far more than texts do.  Each text is cut where the split pattern always cuts,
before a word's leading space and around runs of white space, and every distinct piece is
encoded once per task.

Decoding joins the bytes of all tokens before it reads characters, so characters whose bytes
are split between tokens come back whole.

A null or empty text has no tokens and decodes to no bytes.  Strings that look like special
tokens are ordinary text.  Repeated rows and further columns are kept.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.shipping import ship_by_value
from innkeep.llm.batches import map_slices

ship_by_value(__name__)

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Splits a text into pieces that merges never cross.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as Unicode defines it, which Python's \s exceeds.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A coarser split whose every cut is also a cut of ``SPLIT``.
#: Latin words are cut from what follows, so that punctuation makes no new pieces.
COARSE = (" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++(?![^\0-\x7f])"
          f"| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Distinct pieces remembered by a task, and the longest piece worth remembering.
KNOWN_PIECES, KNOWN_CHARS = 400_000, 64


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def merges(tokens: list[bytes]) -> list[tuple[bytes, bytes]]:
    """The pair that each token of two bytes or more is merged from, by rank: what is left
    of the token's bytes after all merges of lower rank."""
    rank = {token: i for i, token in enumerate(tokens)}
    pairs = []
    for limit, token in enumerate(tokens):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: rank.get(parts[i] + parts[i + 1], limit))
            if rank.get(parts[best] + parts[best + 1], limit) >= limit:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        if len(parts) == 2:
            pairs.append((parts[0], parts[1]))
    return pairs


def build_tokenizer(tokens: list[bytes], pairs: list[tuple[bytes, bytes]]):
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    table = byte_characters()
    spelt = ["".join(table[b] for b in token) for token in tokens]
    name = dict(zip(tokens, spelt))
    tokenizer = Tokenizer(models.BPE({s: i for i, s in enumerate(spelt)}, [(name[a], name[b]) for a, b in pairs]))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def encode(docs: DataFrame, rank_file: str, text: str = "text", starts: bool = False) -> DataFrame:
    """Adds ``token_ids``; with ``starts`` also ``token_starts``, the index of the character
    in which each token begins."""
    tokens = read_ranks(rank_file)
    pairs = merges(tokens)
    lengths = np.array([len(t) for t in tokens], np.int64)

    def encoder():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, find, known = build_tokenizer(tokens, pairs), re.compile(COARSE).findall, {}

        def work(part: pa.RecordBatch) -> list[pa.Array]:
            texts = [t or "" for t in part.column(text).to_pylist()]
            pieces = [find(t) for t in texts]
            if len(known) > KNOWN_PIECES:
                known.clear()
            new = list(set().union(*pieces) - known.keys())
            ids = {p: np.array(e.ids, np.int32).tobytes()
                   for p, e in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False))}
            known.update(ids)
            rows = [b"".join(map(known.__getitem__, p)) for p in pieces]
            for p in ids:
                if len(p) > KNOWN_CHARS:
                    del known[p]
            ends = np.cumsum([0] + [len(r) // 4 for r in rows]).astype(np.int32)
            flat = np.frombuffer(b"".join(rows), np.int32)
            out = [*part.columns, pa.ListArray.from_arrays(ends, flat)]
            if starts:
                at = []
                for i, t in enumerate(texts):
                    own = lengths[flat[ends[i]:ends[i + 1]]]
                    characters = np.cumsum(np.frombuffer(t.encode(), np.uint8) & 0xC0 != 0x80) - 1
                    at.append(characters[np.cumsum(own) - own].astype(np.int32))
                out.append(pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *at])))
            return out
        return work

    docs = docs.drop("token_ids", "token_starts")
    schema = [f"`{n}` {t}" for n, t in docs.dtypes] + ["token_ids array<int>"] + ["token_starts array<int>"] * starts
    return map_slices(docs, encoder, text, schema)


def decode(docs: DataFrame, rank_file: str, ids: str = "token_ids") -> DataFrame:
    """Replaces the column of token ids by ``decoded``, the tokens' bytes.  Ids may begin or end
    within a character, so what they stand for is bytes first; cast them to text where they
    are whole."""
    tokens = read_ranks(rank_file)
    kept = [c for c in docs.columns if c not in (ids, "decoded")]

    def decoder():
        def work(part: pa.RecordBatch) -> list[pa.Array]:
            rows = part.column(ids).to_pylist()
            return [*(part.column(c) for c in kept),
                    pa.array([b"".join(map(tokens.__getitem__, r or ())) for r in rows], pa.binary())]
        return work

    types = dict(docs.dtypes)
    return map_slices(docs.select(*kept, ids), decoder, ids,
                      [f"`{c}` {types[c]}" for c in kept] + ["decoded binary"])


def token_report(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: number of tokens, and digests of the ids and of the decoded bytes."""
    encoded = encode(docs.select("doc_id", "text"), rank_file).drop("text")
    written = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    digests = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                             F.sha2(written.cast("binary"), 256).alias("ids_sha256"), "token_ids")
    return decode(digests, rank_file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))

"""Importance resampling against a plain version of the same rule, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from innkeep.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def plain(docs, target, longest):
    s, t = (Counter(bucket(f) for _, text in rows for f in features(text, longest)[0]) for rows in (docs, target))
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    out = []
    for doc_id, text in docs:
        found, words = features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2**32))), words))
    pool = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(pool[:len(pool) * 10 // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0]), r[4]) for r in out)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    common = [f"w{i}" for i in range(40)]
    rare = ["".join(rng.choices("abcdeÉé日9", k=rng.randint(1, 9))) for _ in range(3000)]
    text = lambda head: rng.choice([" ", "-", "\n"]).join(rng.choices(common[:head] + rng.sample(rare, 40), k=rng.randint(1, 90)))
    docs = [(i, text(rng.choice([5, 40]))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, " \n!"), (603, "ABC abc Abc"), (604, "x" * 100_000), (605, "one two " * 20_000), (606, docs[0][1])]
    return docs, [(i, text(5)) for i in range(50)] + [(50, None)]


@pytest.mark.parametrize("longest", [1, 2])
@pytest.mark.parametrize("head_size", [50_000, 7])
def test_weights_and_ranks_match_the_plain_rule(spark, tables, longest, head_size, monkeypatch):
    monkeypatch.setattr(importance, "HEAD_SIZE", head_size)
    docs, target = (spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, score int, rank int") for rows in tables)
    got = importance.resample(docs, target, longest=longest).collect()
    assert sorted(map(tuple, got)) == plain(*tables, longest)
    assert sum(r.rank is not None for r in got) > 20


def test_nothing_to_draw_from(spark, tables):
    target = spark.createDataFrame(tables[1], "doc_id long, text string")
    assert importance.resample(target.limit(0), target).count() == 0
    alone = importance.resample(target, target.limit(0)).collect()
    assert len(alone) == 51 and all(r.weight < 0 for r in alone if r.n_features)
    unnamed = spark.createDataFrame([(None, "a b")] * 2, "doc_id long, text string")
    assert [r.n_features for r in importance.resample(unnamed, target).collect()] == [2, 2]

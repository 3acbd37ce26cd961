"""Corpus operators against plain versions of the same rules.  All texts, addresses, numbers and
credentials are made up for these tests."""

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from innkeep.llm import (archives, convnet, fingerprints, jaccard_join, jobs, line_rules, mixing, passages,
                         private_data, secrets, tokens)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Prose with near copies, a passage that several texts share, and odd rows."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghié", k=rng.randint(2, 8))) for _ in range(900)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in prose[0].split()) for _ in range(25)]
    shared = [f"{p}\n{passage}\n{p[:90]}" for p in prose[5:12]]
    odd = [None, "", " \n\t ", "one", "two words", "a b c d e", "A B C D E", "ab" * 400, prose[1], prose[1].upper(),
           "x" * 200, "naïve 日本語 👩‍👩‍👧 don't I'LL  \n\n end  ", "<|endoftext|> x", "a\na\n a\r\na"]
    return prose + near + shared + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", [None, "a", "b"][i % 3], 0) for i, t in enumerate(texts)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_match_all_pairs(docs, texts):
    sets, group = [], list(range(len(texts)))
    for text in texts:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 20


def test_stages_keep_documents_with_repeated_or_missing_ids(spark, texts):
    a, b, c, d, e = texts[:5]
    rows = [(1, a), (1, a), (1, b), (2, b + " end"), (3, c), (None, c), (None, d), (None, e), (4, "")]
    frame = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, frame, "").cache()
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (1, b), (3, c), (None, d), (None, e), (4, "")])
    mixed = corpus_pipeline.mix_by_weight(spark, kept, "").collect()
    assert {(r.doc_id, r.text) for r in mixed} == {(1, a), (1, b), (3, c), (None, d), (None, e)}


@pytest.mark.parametrize("seed", range(4))
def test_linked_sets_share_enough_keys(seed):
    rng = np.random.default_rng(seed)
    for _ in range(400):
        n = int(rng.integers(2, 60))
        base = np.unique(rng.integers(1, 1 << 60, n).astype(np.uint64))
        other = np.unique(np.append(base[rng.random(len(base)) > 0.15], rng.integers(1, 1 << 60, 3).astype(np.uint64)))
        both = len(np.intersect1d(base, other))
        if 100 * both < 75 * (len(base) + len(other) - both) or np.array_equal(base, other):
            continue
        limit = np.uint64(rng.integers(0, 1 << 60))
        (rare_a, pairs_a, full_a), (rare_b, pairs_b, full_b) = (
            jaccard_join.index_keys(s, s * np.uint64(7) % np.uint64(1 << 60) < limit) for s in (base, other))
        least = min(len(s) * jaccard_join.EXTENDED // 100 if full else 0
                    for s, full in ((base, full_a), (other, full_b))) + 1
        assert len(np.intersect1d(rare_a, rare_b)) >= least or (
            not (full_a or full_b) and len(np.intersect1d(pairs_a, pairs_b)))


def test_repeated_passages_match_every_string(docs, texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for r in passages.repeat_report(docs).collect():
        text = data[r.doc_id]
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if count[text[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), sum(gone), spans)
        assert r.kept_sha256 == sha(bytes(b for b, g in zip(text, gone) if not g))


def test_tokens_match_another_library_and_decode(docs, texts):
    path = jobs.rank_file()
    ranks = {t: i for i, t in enumerate(tokens.read_ranks(path))}
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = tokens.encode(docs.select("doc_id", "text"), path, starts=True)
    for r in encoded.collect():
        ids = plain.encode_ordinary(texts[r.doc_id] or "")
        assert r.token_ids == ids
        assert r.token_starts == (plain.decode_with_offsets(ids)[1] if ids else [])
    for r in tokens.decode(encoded.select("doc_id", "token_ids"), path).collect():
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_mix_meets_targets_and_repeats_itself(spark, docs, texts):
    first = mixing.mix_report(docs).collect()
    taken, targets = defaultdict(int), {}
    for r in first:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= mixing.BLOCK_WORDS for s in targets)
    assert abs(sum(targets.values()) - sum(r["size"] for r in first)) < 1e-6
    assert sorted(map(str, mixing.mix_report(docs.repartition(5)).collect())) == sorted(map(str, first))


def test_seats_go_to_the_highest_quotients(spark):
    votes = {"a": 5300, "b": 2400, "c": 1600, "d": 700, "e": 0}
    seats = Counter(name for _, name in sorted(
        ((v / (2 * k + 1), n) for n, v in votes.items() for k in range(20)), reverse=True)[:13])
    cells = spark.createDataFrame([(0, n, v, 13) for n, v in votes.items()], "mix int, name string, votes long, seats long")
    got = {r.name: r.quota for r in mixing.apportion(cells, ["mix"], "votes", "seats", "name").collect()}
    assert got == {n: seats[n] for n in votes}


def test_secrets_alone_and_in_company(spark):
    key = "AKIA" + "Q" * 16
    opaque = "Zx81kQpLm0a7RtYw93BvNcE5"
    cases = ["PassWord = 'hunter22' x", "token=abc", key, key[:-1], "f" * 24, opaque, None, "",
             f"login: anna https://db.example.com/x {opaque}", f"{opaque} " + "w " * 300 + "login: anna https://db.example.com"]
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r for r in secrets.secret_report(frame).collect()}
    assert [(got[i].n_assign, got[i].n_access, got[i].n_hex) for i in range(6)] == [
        (1, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 0), (0, 0, 1), (0, 0, 0)]
    assert got[0].spans == "assign:0:20" and got[5].spans == got[6].spans == got[7].spans == got[9].spans == ""
    assert [s.split(":")[0] for s in got[8].spans.split(",")] == ["login", "endpoint", "opaque"]
    clean = {r.doc_id: r.text for r in secrets.redact(frame, ["doc_id", "text"]).collect()}
    assert clean[0] == "[secret]' x" and clean[1] == cases[1] and clean[6] is None


def test_access_id_brings_its_secret_key(spark):
    # Made-up credentials.
    access, key = "AKIA" + "Q" * 16, "wJ4lrXUtnFEMI/K7MDENG/bPxRfiCYzz81kQpLm0"
    cases = [f"aws_access_key_id = {access}\naws_secret_access_key = {key}\n",
             f"{access} '{key}' https://store.example.com", f"{access} " + "w " * 300 + key,
             f"{access} see https://docs.example.com/guide/2024/setup-of-keys"]
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",")] for r in secrets.secret_report(frame).collect()}
    assert got == {0: ["access", "opaque"], 1: ["access", "opaque", "endpoint"], 2: ["access"], 3: ["access"]}
    clean = {r.doc_id: r.text for r in secrets.redact(frame, ["doc_id", "text"]).collect()}
    assert clean[0] == "aws_access_key_id = [secret]\naws_secret_access_key = [secret]\n"


def test_opaque_secrets_of_any_length_after_an_equals_sign(spark):
    # Made-up credentials.
    short, long = "Zx81kQpLm0a7RtYw93BvNcE5", "Zx81kQpLm0a7RtYw93BvNc" * 4 + "=="
    cases = [f"LOGIN=anna\nURL=https://db.example.com\nSTORE_KEY_NUMBER_1={short}\n",
             f"login: anna https://db.example.com {long}", f"login: anna https://db.example.com {'x' * 90}"]
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.redact(frame, ["doc_id", "text"]).collect()}
    assert clean == {0: "[secret]\nURL=[secret]\nSTORE_KEY_NUMBER_1=[secret]\n", 1: "[secret] [secret] [secret]", 2: cases[2]}


def test_private_data_in_strict_form(spark):
    cases = ["Write to a.b@mail.example.org, now", "10.0.0.1 and 300.1.1.1", "4111 1111 1111 1111", "4111111111111112",
             "+1 (555) 010-9999", None, "", "a@b." + "c." * 5000]
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r for r in private_data.private_data_report(frame).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in (got[i] for i in range(7))] == [
        (1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert got[0].base_sha256 == sha(b"email:9:29") and got[5].base_sha256 == sha(b"")


def test_private_data_in_loose_form(spark):
    # Made-up people, numbers and addresses; loose forms outnumber the strict ones.
    rng = random.Random(5)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    strict = [f"so +1 {number()} or no.{i}@mail.example.com it is" for i in range(60)]
    other = [f"item {rng.randint(10**9, 10**10)} of 2024-01-{10 + i % 20} from 10.20.30.{i} look at example.com now" for i in range(60)]
    loose = [f"so {('1 ' + number(), number(), number()[1:4] + '-555-0199')[i % 3]} or "
             f"no.{i}{(' at mail.example.com', ' (at) mail (dot) example (dot) com', ' at mail dot example dot com')[i % 3]}. It is"
             for i in range(600)]
    frame = spark.createDataFrame(list(enumerate(strict + other + loose)), "doc_id long, text string")
    got = {r.doc_id: [s.split(":") for s in r.spans.split(",") if s] for r in private_data.private_data_report(frame).collect()}
    assert all([s[0] for s in got[i]] == ["phone", "email"] for i in range(60))
    assert all([s[0] for s in got[i]] == ["ip"] for i in range(60, 120))
    for i, text in enumerate(loose, 120):
        assert [text[int(a):int(b)] for _, a, b in got[i]] == text[3:-7].split(" or ")


def test_line_rules_measure_and_drop_host_lines(spark, texts):
    notice = "this notice stands on every page of the host and says nothing at all " * 5
    rows = [(i, f"{notice}\nbut text number {'abcdefghij'[i % 10]}{'klm'[i // 10]} is new", "h") for i in range(30)]
    unique = " ".join(f"w{i}" for i in range(60))
    frame = spark.createDataFrame([*rows, (99, unique, "h"), (100, None, None)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_rules.judge(frame).collect()}
    assert got[99].kept and not got[100].kept and got[0].n_host_words == 0 and got[1].n_host_words == 70
    assert got[1].n_repeat_words == 70 and got[1].base_failed


def test_line_limit_does_not_grow_with_the_host(spark):
    notice, menu = (" ".join(f"{w}{c}" for c in "abcdefghijklmnopqrstuvwxyz" for w in words) for words in (("no", "ti", "ce"), ("me", "nu")))
    letters = [a + b + c for a in "abcdefghij" for b in "abcdefghij" for c in "abcdefghij"]
    rows = [(i, f"{notice}\n{menu if i < 21 else letters[i]}\n{letters[i]} end" if i < 30 else letters[i], source)
            for source in ("h", None) for i in range(1000)]
    frame = spark.createDataFrame([(i + 1000 * (s is None), t, s) for i, t, s in rows], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_rules.judge(frame).collect()}
    for first in (0, 1000):
        assert [got[first + i].n_host_words for i in (0, 1, 20, 21, 29, 30)] == [0, 130, 130, 78, 78, 0]
        assert got[first].kept and not got[first + 1].kept and not got[first + 29].kept
    measured = line_rules.measure(frame).withColumn("_row", F.col("doc_id")).cache()
    frequent = line_rules.frequent_lines(measured).cache()
    for most in (0, 2, 100):
        found = line_rules.removed_words(measured, frequent, most).collect()
        assert {r._row: r.n_host_words for r in found} == {i: r.n_host_words for i, r in got.items() if r.n_host_words}


def test_fingerprints_follow_the_order(spark):
    words = [f"w{i}" for i in range(300)]
    cases = [" ".join(words), " ".join(words), " ".join(words[:290] + ["new"] * 3), " ".join(reversed(words)), "", None]
    frame = fingerprints.with_signature(spark.createDataFrame(list(enumerate(cases)), "id int, text string"), "text", "s")
    pairs = frame.alias("a").join(frame.alias("b"), F.expr("a.id = 0 or a.id = 4"))
    got = {(r[0], r[1]): r[2] for r in pairs.select("a.id", "b.id", fingerprints.likeness(F.col("a.s"), F.col("b.s"))).collect()}
    assert got[0, 1] == 1 and got[0, 2] > 0.7 and got[0, 3] < 0.1 and got[0, 4] == 0 and got[4, 5] == 1


def test_fingerprints_count_repeats(spark):
    text = " ".join(f"w{i}" for i in range(300)) + " "
    cases = [text * 3, text * 100, text * 101, "a b c a b c a"]
    frame = fingerprints.with_signature(spark.createDataFrame(list(enumerate(cases)), "id int, text string"), "text", "s")
    pairs = frame.alias("a").join(frame.alias("b"), F.expr("a.id = 1"))
    got = {r[0]: r[1] for r in pairs.select("b.id", fingerprints.likeness(F.col("a.s"), F.col("b.s"))).collect()}
    assert got[0] < 0.2 and got[1] == 1 and got[2] > 0.8
    few = spark.createDataFrame([(cases[3],)], "text string").select(fingerprints.kmers(fingerprints.words(F.col("text"))).alias("k"))
    before, after = few.select("k", fingerprints.numbered(F.col("k"))).first()
    assert len({m.hash for m in before}) == 3 and len({m.hash for m in after}) == 5
    assert sorted(m.at for m in after) == list(range(5)) and after == sorted(after)


def test_archives_of_both_versions_come_back(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\n\r\n" + b"<p>" * 400
    first = b"filedesc://a 0.0.0.0 20080430204825 text/plain 4\n1 0\n\n"
    one = first + b"http://a b/ 1.2.3.4 20080430204825 text/html %d\n%s\n" % (len(page), page)
    two = b"http://c/ 1.2.3.4 nodate text/plain 200 - - 0 x 900\ncut off"
    files = spark.createDataFrame([("one", one + b"http://d/ 1.2.3.4 20090101000000 text/html %d\n%s\n" % (len(page), page)),
                                   ("two", two), ("none", b"")], "path string, content binary")
    archives.convert(files, str(tmp_path / "warc"))
    got = {r.url: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: r.record_type for u, r in got.items()} == {
        "http://a b/": "revisit", "http://d/": "response", "http://c/": "resource"}
    assert got["http://a b/"].refers_to == got["http://d/"].record_id and got["http://a b/"].payload_bytes == 1200
    assert bytes(got["http://d/"].payload) == b"<p>" * 400 and bytes(got["http://c/"].payload) == b"cut off"


def test_classifier_tells_held_out_texts_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in found if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([g >= convnet.THRESHOLD for g in good]) > 0.95


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (jaccard_join.similar_groups(empty), passages.repeat_report(empty), mixing.mix_report(empty),
                   secrets.secret_report(empty), private_data.private_data_report(empty), line_rules.judge(empty),
                   tokens.token_report(empty, jobs.rank_file()), convnet.quality_report(empty, labels)):
        assert result.count() == 0


def test_a_text_with_very_many_matches_takes_seconds(spark):
    # Made-up credentials and contacts.
    lines = [f"login: u{i:05d} https://h{i}.example.com token={i:06d} Zx81kQpLm0a7RtYw93Bv{i:05d} x{i}@mail.example.com\n" for i in range(20_000)]
    text = "".join(lines)
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    found = secrets.secret_report(frame).first().spans.split(",")
    clean = secrets.redact(frame, ["doc_id", "text"]).first().text
    contacts = private_data.find_private_data(frame, []).select(F.transform("strict", lambda s: s["text"])).first()[0]
    assert time.monotonic() - began < 120
    assert [s.split(":")[0] for s in found] == ["login", "endpoint", "assign", "opaque"] * len(lines)
    assert text[int(found[-1].split(":")[1]):][:20] == "Zx81kQpLm0a7RtYw93Bv"
    assert clean == "".join(f"[secret] [secret] [secret] [secret] x{i}@mail.example.com\n" for i in range(len(lines)))
    assert contacts == [f"x{i}@mail.example.com" for i in range(len(lines))]


def test_small_corpora_and_small_sources_get_their_share(spark):
    few = spark.createDataFrame([(1, "one two three four", "a"), (2, "five six", "b")], "doc_id long, text string, source string")
    assert sum(r.taken for r in mixing.mix_report(few).collect()) == 6
    rows = [(i, "w " * 500, "big") for i in range(100)] + [(1000, "w " * 9, "small")]
    got = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("source = 'small'").first()
    assert got.target == 27 and abs(got.taken - 27) <= 3


def test_stages_keep_columns_with_any_name(spark, texts):
    names = ["times", "copy", "copies", "score", "linked", "certain", "row", "chance", "group"]
    rows = [(i, t, "en", "s", len(t), *range(9)) for i, t in enumerate(texts[:8])]
    frame = spark.createDataFrame(rows, f"{SCHEMA}, {', '.join(f'{n} long' for n in names)}")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.mask_secrets, corpus_pipeline.mix_by_weight):
        after = stage(spark, frame, "")
        assert after.columns == frame.columns and {tuple(r)[5:] for r in after.collect()} == {tuple(range(9))}

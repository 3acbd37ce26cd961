"""Line measures, repeated rows and damaged archives against plain versions, on made-up rows."""

import random
import re
from collections import Counter

from innkeep.llm import archives, line_rules, passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str) -> tuple:
    """Words, their characters, symbols, lines seen before, and words in repeated windows of three."""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_line_measures_match_a_plain_count(spark):
    rng = random.Random(5)
    pieces = ["a", "b", "é日", "#x", "<b>", "a b", "50%", "\n", "\n", " \n", "\t", "\r\n", "\x0b", "👩‍👧", " "]
    texts = [None, "", "\n\n", "a a a", "a a a a", "x\nx\n x\nx"] + [
        "".join(p + rng.choice(["", " ", " ", "\n"]) for p in rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(300)]
    frame = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in line_rules.judge(frame).collect()}
    assert got == {i: plain_measures(t or "") for i, t in enumerate(texts)}


def test_a_common_key_is_cut_across_tasks_without_loss(spark):
    rows = [(7, i) for i in range(5000)] + [(100 + i // 2, i) for i in range(2000)] + [(10_000 + i, i) for i in range(2000)]
    frame = spark.createDataFrame(rows, "key long, at long").repartition(5)
    found = passages.repeated(frame, "key", spread=["at"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # tasks so small would be joined
    try:
        sizes = found.rdd.glom().map(lambda part: sum(r.key == 7 for r in part)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = Counter(r.key for r in found.collect())
    assert max(sizes) < 4000 and got[7] == 5000 and all(got[100 + i] == 2 for i in range(1000))
    # Keys that stand alone stay only where a task begins or ends.
    assert sum(n == 1 for n in got.values()) <= 2 * len(sizes)
    assert Counter(r.key for r in passages.repeated(frame, "key").collect()) == {7: 5000} | {100 + i: 2 for i in range(1000)}


def test_reading_goes_on_after_a_damaged_header(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\n\r\n<p>hello</p>"
    sound = b"http://%s/ 1.2.3.4 20090101000000 text/html %d\n%s\n"
    content = sound % (b"a", len(page), page) + b"http://b/ 1.2.3.4 2009\n" + page + b"\n" + sound % (b"c", len(page), page) + b"end"
    files = spark.createDataFrame([("x", content)], "path string, content binary")
    archives.convert(files, str(tmp_path / "warc"))
    got = [(r.url, r.record_type, bytes(r.payload)) for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()]
    assert got == [("http://a/", "response", b"<p>hello</p>"), (None, "resource", b"http://b/ 1.2.3.4 2009\n" + page + b"\n"),
                   ("http://c/", "response", b"<p>hello</p>"), (None, "resource", b"end")]

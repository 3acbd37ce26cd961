"""Quality classifier: a small convolutional network over the bytes of a text, in numpy.

Learned filters, each eight bytes wide, slide over the text.  The text is cut into chunks
that together cover all of it, and each chunk's windows reach into the next one, so no
pattern is lost at a cut.  A filter's strongest response within a chunk is its answer for
that chunk (max pooling); the text's probability comes from its answers averaged over all
chunks, so one odd line doesn't decide on a long text.

Input bytes are symbols, not numbers: a filter has a weight for each byte value at each of
its positions, and applying it means looking weights up.  Weights of neighbouring positions
are added beforehand for every pair of bytes, which halves the look-ups.

The network is fitted on a bounded sample: at most ``SAMPLE_TEXTS`` labelled texts of each
class, whole ones of up to ``SAMPLE_BYTES``, as the fit works on several at once in memory.
Scoring reads every byte of every text.

An empty or null text has no answers and gets the probability that the bias alone gives.
If one class has no examples, every text gets the known class's share.  Repeated rows score
alike; further columns are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.shipping import ship_by_value
from innkeep.llm.batches import map_slices, text_bytes

ship_by_value(__name__)

WIDTH, FILTERS, CHUNK, STRIDE = 8, 16, 128, 2
SAMPLE_TEXTS, SAMPLE_BYTES = 900, 1 << 20
THRESHOLD = 0.3


def chunks_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text's chunks as rows of ``CHUNK + WIDTH - STRIDE`` bytes, padded with zero bytes,
    and which text each belongs to."""
    counts = -(-np.diff(ends) // CHUNK)
    text_of = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (ends[text_of] + nth * CHUNK)[:, None] + np.arange(CHUNK + WIDTH - STRIDE)
    rows = np.append(data, np.uint8(0))[np.minimum(at, len(data))]
    rows[at >= ends[text_of + 1][:, None]] = 0
    return rows, text_of


def fit(rows: np.ndarray, text_of: np.ndarray, labels: np.ndarray, weights: np.ndarray,
        epochs: int = 12, seed: int = 5) -> dict[str, np.ndarray]:
    """Adam on the weighted logistic loss.  Only the window that a filter answered with
    passes its gradient on."""
    rng = np.random.default_rng(seed)
    net = {"filters": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
           "offset": np.zeros(FILTERS, np.float32), "out": rng.normal(0, 0.3, FILTERS).astype(np.float32),
           "bias": np.array([np.log((weights * labels).sum() / (weights * (1 - labels)).sum())], np.float32)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    first = np.searchsorted(text_of, np.arange(len(labels) + 1))
    steps, positions = 0, (CHUNK - STRIDE) // STRIDE + 1
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for texts in np.array_split(order, max(1, len(order) // 64)):
            at = np.concatenate([np.arange(first[t], first[t + 1]) for t in texts])
            owner = np.repeat(np.arange(len(texts)), first[texts + 1] - first[texts])
            if not len(at):
                continue
            part = rows[at]
            answers = np.zeros((len(at), positions, FILTERS), np.float32)
            for w in range(WIDTH):
                answers += net["filters"][w][part[:, w:w + CHUNK:STRIDE]]
            best = answers.argmax(1)
            pooled = np.take_along_axis(answers, best[:, None], 1)[:, 0] + net["offset"]
            fired = np.maximum(pooled, 0)
            n = np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]
            mean = np.stack([np.bincount(owner, f, len(texts)) for f in fired.T], 1) / n
            error = (1 / (1 + np.exp(-(mean @ net["out"] + net["bias"]))) - labels[texts]) * weights[texts] / len(texts)
            back = ((error[:, None] / n)[owner] * net["out"] * (pooled > 0)).astype(np.float32)
            grads = {"out": mean.T @ error + 1e-4 * net["out"], "bias": error.sum(keepdims=True), "offset": back.sum(0)}
            slots = np.arange(FILTERS)
            grads["filters"] = np.stack([np.bincount(
                (np.take_along_axis(part, best * STRIDE + w, 1).astype(np.int64) * FILTERS + slots).ravel(),
                back.ravel(), 256 * FILTERS).reshape(256, FILTERS) for w in range(WIDTH)])
            steps += 1
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net[k] -= (0.01 * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.99 ** steps)) + 1e-8)).astype(np.float32)
    return net


def scores(net: dict[str, np.ndarray], pairs: np.ndarray, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Probability for every text.  ``pairs`` has the filters' weights added up for two bytes."""
    rows, text_of = chunks_of(data, ends)
    pooled = np.zeros((len(rows), FILTERS), np.float32)
    for i in range(0, len(rows), 256):  # small enough for the processor's cache
        part = rows[i:i + 256]
        couples = part[:, ::2].astype(np.int32) * 256 + part[:, 1::2]
        answers = pairs[0][couples[:, :CHUNK // 2]]
        for w in range(1, WIDTH // 2):
            answers += pairs[w][couples[:, w:w + CHUNK // 2]]
        pooled[i:i + 256] = answers.max(1)
    fired = np.maximum(pooled + net["offset"], 0) @ net["out"]
    texts = len(ends) - 1
    mean = np.bincount(text_of, fired, texts) / np.maximum(np.bincount(text_of, minlength=texts), 1)
    return 1 / (1 + np.exp(-(mean + net["bias"])))


def _text_chunks():
    def work(part: pa.RecordBatch) -> list[pa.Array]:
        rows, text_of = chunks_of(*text_bytes(part.column("text")))
        first = np.searchsorted(text_of, np.arange(len(part) + 1))
        return [part.column("label"), pa.array([rows[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())]
    return work


def train(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Fits the network to ``labels`` (doc_id, label 0 or 1; others are ignored)."""
    labels = labels.where("label in (0, 1)").select("doc_id", "label")
    share = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = [labels.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
              for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    sample = sample.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_BYTES)
    got = map_slices(sample, _text_chunks, "text", ["label int", "chunks binary"]).collect()
    got.sort(key=lambda r: (r.label, bytes(r.chunks)))
    known = np.array([r.label for r in got], np.float32)
    if len(set(known)) < 2:
        sure = share.get(1, 0) + 1, share.get(0, 0) + 1
        return {"filters": np.zeros((WIDTH, 256, FILTERS), np.float32), "offset": np.zeros(FILTERS, np.float32),
                "out": np.zeros(FILTERS, np.float32), "bias": np.log(np.array([sure[0] / sure[1]], np.float32))}
    # The sample holds as many of the rare class; weights restore the shares among all labels.
    weights = np.where(known == 1, share[1] / (known == 1).sum(), share[0] / (known == 0).sum())
    rows = np.frombuffer(b"".join(bytes(r.chunks) for r in got), np.uint8).reshape(-1, CHUNK + WIDTH - STRIDE)
    text_of = np.repeat(np.arange(len(got)), [len(r.chunks) // rows.shape[1] for r in got])
    return fit(rows, text_of, known, weights / weights.mean())


def score(docs: DataFrame, net: dict[str, np.ndarray], name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``, the probability that the text is of label 1."""
    docs = docs.drop(name)

    def scorer():
        filters = net["filters"]
        pairs = [(filters[w][:, None] + filters[w + 1][None]).reshape(-1, FILTERS) for w in range(0, WIDTH, 2)]
        return lambda part: [*part.columns, pa.array(
            scores(net, pairs, *text_bytes(part.column("text"))).astype(np.float64))]

    return map_slices(docs, scorer, "text", [*(f"`{n}` {t}" for n, t in docs.dtypes), f"`{name}` double"])


def held_out(doc_id: Column) -> Column:
    """Documents never trained on: a fifth of all, by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_net(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """A network fitted to the quality labels of documents that aren't held out."""
    return train(docs, labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label")))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: whether it was held out, its score, and the verdict."""
    scored = score(docs.select("doc_id", "text"), quality_net(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""From raw documents to training tokens: reject poor texts, keep one of each group of near
copies, mask secrets, mix the sources, encode.

Every stage takes the session, the documents that the stage before it left, and the folder of
tables, and returns documents with the same columns; the last returns token ids.  Empty
documents carry no words and leave with the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import convnet, jaccard_join, mixing, secrets, tokens
from innkeep.llm.frames import small_or_joined, spare_name, stored
from innkeep.llm.jobs import rank_file
from innkeep.sources.store import new_run_folder, once


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    net = convnet.quality_net(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = spare_name(docs, "score")
    return convnet.score(docs, net, score).where(F.col(score) >= convnet.THRESHOLD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group linked by similar texts, once.  Rows are
    told apart by a hash of all columns, as an id may be missing or come twice."""
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = jaccard_join.similar_groups(keyed.select(F.col("_row").alias("doc_id"), "text"))
    rows = stored(groups.groupBy(F.col("doc_id").alias("_row")).agg(
        F.min("component_id").alias("group"), F.count("*").alias("times"))
        .join(keyed.select("_row", "doc_id").distinct(), "_row"))
    firsts = stored(rows.groupBy("group").agg(F.count("*").alias("n"), F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")).where("n > 1")
        .select("group", F.col("first._row").alias("first")))
    gone = stored(rows.join(small_or_joined(firsts), "group").where("_row != first").select("_row"))
    kept = keyed.join(small_or_joined(gone), "_row", "left_anti")
    repeated = stored(rows.where("times > 1").select("_row"))
    if not repeated.isEmpty():
        repeated = small_or_joined(repeated)
        kept = kept.join(repeated, "_row", "left_anti").unionByName(
            kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, found credentials masked."""
    clean = secrets.redact(docs, docs.columns)
    return clean.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"]))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, as often as the mix takes their words.  A document taken one and a half
    times appears once or twice, by a hash of its id, or of its text if it has none.  Documents
    without an id are taken equally often."""
    taken = mixing.mix_report(docs).where("size > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        (F.sum("taken") / F.sum("size")).alias("times")).where("times > 0")
    name = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    chance = F.pmod(F.xxhash64(name, F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    rows = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("_own"), chance.alias("chance"))
    copies = F.array_repeat("row", F.floor(F.col("times") + F.col("chance")).cast("int"))
    return rows.join(taken, F.col("_own").eqNullSafe(F.col("_id"))).select(F.explode(copies).alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return tokens.encode(docs.select("doc_id", "source", "text"), rank_file()).drop("text")


STAGES = [
    ("quality classifier", reject_poor),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix_by_weight),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next reads it.  A named
    run that is repeated goes on after the last complete stage."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        before = docs
        docs = spark.read.parquet(once(spark, f"{folder}/{number}-{name.replace(' ', '-')}",
                                       lambda path: stage(spark, before, sf_dir).write.parquet(path)))
    return docs

"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before kept, and
the data folder, which also holds labels and benchmark.  ``run`` applies all
stages to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, mixing, near_duplicates, secret_scan, toxicity
from shelfwise.llm.columns import with_rest_apart
from shelfwise.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; it learns from the folder's labels.

    Null and empty texts score alike and stay unless the labels speak against empty texts.
    """
    model = toxicity.train(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_rest_apart(docs, ["text"], lambda d: toxicity.with_toxicity(d, model).where(F.col("toxicity") < toxicity.THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of copies and near copies; null and empty texts are one class."""
    return with_rest_apart(docs, ["doc_id", "text"], near_duplicates.one_per_class)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item; null and empty texts repeat none."""
    keyed = docs.select(near_duplicates.text_key().alias("key"), "text")
    leaks = stored(decontamination.benchmark_matches(
        keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "key").select("row").distinct(), "leaks")
    return with_rest_apart(docs, ["text"], lambda d: d.join(leaks, near_duplicates.text_key() == F.col("row"), "left_anti"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts; n_chars follows the text, and null texts stay null."""
    return docs.withColumn("text", secret_scan.without_secrets(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the weighted mix takes, each with the text of its blocks; those without words are not taken."""
    def mix(docs: DataFrame) -> DataFrame:
        mixed = mixing.mix_sources(docs.withColumn("size", mixing.word_count(F.col("text")))).where("taken > 0")
        return mixed.withColumn("text", mixing.mixed_text(F.col("text"), F.col("blocks")))

    mixed = with_rest_apart(docs, ["doc_id", "text", "source"], mix, ("source_size", "target", "taken"))
    return mixed.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark-decontamination", drop_benchmark_leaks),
    ("secret-scan", redact_secrets),
    ("source-mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the folder's documents; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

"""The operators applied to whole tables of a data folder.

Each function takes the session and a folder with documents, pages, labels
and benchmark as Parquet, and returns one digest row per input row unless it
says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination, fingerprints, language_model, mixing, near_duplicates, nearest, ranked_search, repeated_passages,
    secret_scan, token_counts, toxicity, vectors, warc, whitening,
)
from shelfwise.session import work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(folds: int, number: int) -> Column:
    """Whether a document is in the given fold by the CRC-32 of its id; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == number, F.lit(False))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes from each document."""
    docs = table(spark, root, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside a held-out third."""
    docs = table(spark, root, "documents")
    model = toxicity.train(docs, table(spark, root, "labels").where(~fold(3, 1)))
    return (toxicity.with_toxicity(docs.select("doc_id", "text"), model, "score")
            .select("doc_id", fold(3, 1).alias("held_out"), "score",
                    (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.scan_secrets(table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    path = work_dir(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 100-byte passages that occur earlier."""
    return repeated_passages.without_repeats(table(spark, root, "documents")).drop("kept")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(table(spark, root, "documents"), token_counts.unigram_scores())


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of copies and near copies that every document belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, root, "documents"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document, learned outside a held-out tenth."""
    return language_model.score_texts(table(spark, root, "documents"), fold(10, 0), language_model.load_subwords())


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited form."""
    return fingerprints.edit_sensitivity(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row (doc_id, item_id, covered) for each benchmark item that a document repeats."""
    found = decontamination.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(F.col("row").alias("doc_id"), F.col("item").alias("item_id"), "covered")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    index = ranked_search.build_index(table(spark, root, "documents"))
    return ranked_search.search(index, table(spark, root, "benchmark").select("item_id", "text").distinct())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    rows = table(spark, root, "embeddings")
    return nearest.nearest(rows, rows.where("vec_id % 20 = 0"), 20)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the first 16 principal components, one row for each component.

    Entries are rounded down to 64ths and moved to positive whole numbers, which
    makes counts and sums exact.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("bigint") + 1_000_000)
    rows = table(spark, root, "embeddings").select("vec_id", F.when(vectors.finite("embedding"), whole).alias("x"))
    fit = whitening.fit_whitening(rows, "x", 16)
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    if fit is None or not len(fit.eigenvalues):
        return spark.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(e / fit.total)) for e in fit.eigenvalues])
    return (whitening.with_whitened(rows, "x", fit, "vec_id")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation",
                    "whitened", shares[F.col("at")].alias("explained"), F.lit(fit.identity_error).alias("identity_error")))

"""The corpus pipeline on made-up documents, odd rows and clashing columns included."""

import collections

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import words

CLASHING = ["quota", "size", "_key", "key", "row", "_count", "_shard", "_toxicity", "toxicity", "further_columns", "blocks", "root"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{c}` string" for c in CLASHING)
# Made-up words that mark toxic texts, and a made-up credential.
TOXIC, KEY = "vilex", "x9$Kq!7zPmW2"


def tables(spark, folder):
    """400 clean documents and one or more for each stage; returns their ids by kind."""
    texts = {i: " ".join(words(i, 80)) for i in range(400)}
    labels = [(i, 0, 0) for i in range(200)]
    for i in range(1000, 1100):
        texts[i] = " ".join([*words(i, 40), TOXIC, *words(-i, 40)])
        labels += [(i, 0, 1)] * (i < 1080)
    near = texts[5].split()
    near[40] = "changed"
    item = words(7777, 30)
    texts |= {2000: texts[5], 2001: " ".join(near), 2002: " ".join(words(9, 60) + item + words(8, 60)),
              2003: f"{texts[6]} the passphrase is {KEY}.", 2004: None, 2005: "", 2006: " \n", 2007: " ".join(words(3000, 20_000))}
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", len(t or ""), *CLASHING) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_every_stage_decides_and_keeps_the_columns(spark, scratch):
    texts = tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, left = docs.columns, set(texts)
    gone = {"toxicity": set(range(1000, 1100)), "near-duplicates": {2000, 2001, 2005}, "benchmark-decontamination": {2002}, "secret-scan": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns, name
        docs = corpus_pipeline.stored(docs, name)
        rows = docs.collect()
        left -= gone[name]
        # 2003 repeats a document but for its last words, and the three texts without words are alike.
        now = {r.doc_id for r in rows}
        assert len(rows) == len(now) and now ^ left <= {6, 2003, 2004, 2005, 2006}, (name, sorted(now ^ left)[:9])
        left = now
        assert all([r[c] for c in CLASHING] == CLASHING for r in rows)
    assert not [r for r in rows if KEY in (r.text or "")] and all(r.n_chars == len(r.text) for r in rows if r.text)
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    taken = collections.Counter()
    for r in mixed:
        assert [r[c] for c in CLASHING] == CLASHING and len(r.text.split()) == r.taken > 0
        taken[r.source, r.target] += r.taken
    assert all(abs(n - target) < 0.1 * target for (_, target), n in taken.items())


def test_empty_documents(spark, scratch):
    tables(spark, scratch)
    none = spark.read.parquet(f"{scratch}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, scratch).count() == 0

"""Near duplicates, repeated passages and fingerprints against plain Python."""

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwise.llm import fingerprints, near_duplicates, repeated_passages
from shelfwise.llm.components import components
from shelfwise.llm.hashing import text_slices
from tests.llm.made_up import SCHEMA, documents, odd_documents, words


def test_components_match_a_search(spark):
    rnd = random.Random(4)
    links = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)]
    root = list(range(60))
    for _ in range(60):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = dict(components(spark.createDataFrame(links, "a int, b int")).collect())
    assert got == {n: root[n] for a, b in links if a != b for n in (a, b)}


def test_near_copies_share_a_class(spark):
    base, other = words(1, 300), words(2, 300)
    edited = [*base[:150], "new", *base[151:]]
    turned = base[200:] + base[:200]            # the same words in another order
    docs = documents(spark, *(" ".join(w) for w in (other, base, edited, base, turned[::-1])))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5}
    left = near_duplicates.one_per_class(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 5]


def test_large_group_needs_few_links(spark):
    base = words(3, 200)
    texts = [" ".join([*base[:i], f"edit{i}", *base[i + 1:]]) for i in range(150)]
    links, classes = near_duplicates.near_links(documents(spark, *texts, " ".join(words(4, 200))))
    assert links.count() < 150 * near_duplicates.SKETCHES * 2      # of 11,175 pairs
    assert classes.count() == 150 and classes.select("root").distinct().count() == 1


def test_near_copies_beside_a_shared_template(spark):
    template, texts = words(6, 170), []
    for i in range(300):        # 0.73 alike; each has one near copy, 0.85 alike
        text = template + words(1000 + i, 30)
        texts += [text, [f"edit{i}" if at in (40, 100, 185) else w for at, w in enumerate(text)]]
    docs = documents(spark, *(" ".join(t) for t in texts))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: i - (i + 1) % 2 for i in range(1, 601)}


def test_near_copies_that_share_only_a_crowded_template(spark):
    template = words(102, 150)  # 1,200 texts with it are 0.65 alike; the last two are 0.88 alike and share nothing else
    texts = [template + words(2000 + i, 40) for i in range(1200)] + [template + words(9000 + i, 10) for i in range(2)]
    docs = documents(spark, *(" ".join(t) for t in texts))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: min(i, 1201) for i in range(1, 1203)}


def test_rarest_shingles_find_all_similar_texts(spark):
    rnd, base = random.Random(11), words(10, 40)
    texts = [[w if rnd.random() < 0.97 else rnd.choice(base) for w in base[:rnd.randint(30, 40)]] for _ in range(60)]
    docs = documents(spark, *(" ".join(t) for t in texts)).dropDuplicates(["text"])
    keyed = docs.select("text", near_duplicates.text_key().alias("key"))
    rare = near_duplicates.rarest_shingles(keyed, 0.8).withColumn("root", F.col("key"))
    found = {frozenset((bytes(r.a), bytes(r.b))) for r in near_duplicates._all_pairs(rare, 0.8).collect()}
    shingles = {}
    for text, key in keyed.collect():
        held, w = [], text.split()
        for at in range(len(w) - 4):
            held.append((*w[at:at + 5], sum(h[:5] == tuple(w[at:at + 5]) for h in held)))
        shingles[bytes(key)] = set(held)
    similar = {frozenset((a, b)) for a in shingles for b in shingles
               if a < b and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])}
    assert len(similar) > 20 and similar <= found


def test_rarest_shingles_are_found_where_the_texts_are(spark, capsys):
    template = words(12, 60)
    docs = documents(spark, *(" ".join(template + words(500 + i, 40)) for i in range(50)))
    rare = near_duplicates.rarest_shingles(docs.select("text", near_duplicates.text_key().alias("key")), 0.8)
    rare.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan      # a template's shingles never meet in one place
    shared = {v for v, n in rare.groupBy("value").count().collect() if n > 40}
    assert rare.groupBy("key").count().where("count = 20").count() == 50 and not shared


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert near_duplicates.near_duplicate_classes(docs).count() == docs.count()
    left = near_duplicates.one_per_class(docs).collect()
    assert sorted(r.doc_id for r in left) == [1, 3, 5, 5, 6]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def plain_removal(rows, length):
    first = {}
    texts = [(i if i is not None else 2**63 - 1, (t or "").encode(), i) for i, t in rows]
    for doc, text, _ in texts:
        for at in range(len(text) - length + 1):
            key = text[at:at + length]
            first[key] = min(first.get(key, (doc, at)), (doc, at))
    out = []
    for doc, text, own in texts:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < (doc, at):
                gone[at:at + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((own, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_repeated_passages_match_plain_search(spark):
    rnd = random.Random(5)
    shared = ["".join(rnd.choice("abc") for _ in range(40)) for _ in range(4)]
    rows = [(rnd.randrange(25), "".join(rnd.choice([*shared, "a" * 30, f"<{rnd.random()}>"]) for _ in range(rnd.randint(0, 7))))
            for _ in range(60)] + [(None, shared[0] * 2), (7, None), (7, "ab")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # groups then cross batches, too
    try:
        got = repeated_passages.without_repeats(docs, length=20, gram=8).drop("kept").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, got), key=str) == plain_removal(rows, 20)


def test_edited_fingerprints(spark):
    texts = [" ".join(words(s, 400)) for s in range(5)] + ["", None, "one two"]
    got = {r.doc_id: r for r in fingerprints.edit_sensitivity(documents(spark, *texts)).collect()}
    assert len(got) == 8
    for i, text in enumerate(texts, 1):
        text, after = text or "", texts[i - 2] or ""     # descending ids; the first is followed by the last
        changed = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert got[i].n_chars == len(text)
    assert 0.2 < got[2].near_edited < 0.5 and got[2].near_next < 0.1
    assert got[6].fingerprint == got[7].fingerprint
    assert fingerprints.edit_sensitivity(odd_documents(spark)).count() == 10
    assert fingerprints.edit_sensitivity(spark.createDataFrame([], SCHEMA)).count() == 0


def test_likeness_estimates_shared_shingles():
    base = words(8, 2000)
    for kept in (1000, 1600, 2000):
        a, b = fingerprints.fingerprints([" ".join(base), " ".join(base[:kept] + words(9, 2000 - kept))])
        true = (kept - 4) / (2 * 1996 - (kept - 4))
        assert abs(fingerprints.likeness(a[None], b[None])[0] - true) < 0.08
    assert np.array_equal(*fingerprints.fingerprints(["x y", "x  y"]))


def test_signatures_keep_similar_texts():
    rng = np.random.default_rng(5)
    limit = near_duplicates.most_different_bits(0.8)
    for size in (1, 9, 60, 3000):
        for _ in range(50):
            text = rng.integers(0, 2**64, size, dtype=np.uint64)
            edited = text.copy()
            edited[:size // 9] = rng.integers(0, 2**64, size // 9, dtype=np.uint64)    # similarity 0.8 or more
            other = rng.integers(0, 2**64, size, dtype=np.uint64)
            bits = near_duplicates.signatures(np.concatenate([text, edited, other]), np.array([size] * 3)).view(np.uint64)
            differ = [int(np.bitwise_count(bits[0] ^ b).sum()) for b in bits]
            assert differ[0] == 0 and differ[1] <= limit
            assert size < 60 or differ[2] > limit


def test_unwanted_texts_are_set_aside_before_they_are_moved(spark):
    rows = spark.range(20_000).selectExpr("unhex(md5(cast(id % 10000 as string))) as key", "id")
    wanted = rows.where("id % 100 = 0").select("key")
    kept = {r.id for r in near_duplicates.likely(rows, wanted).collect()}
    assert kept >= {i for i in range(20_000) if i % 100 == 0}
    assert len(kept) < 250
    assert near_duplicates.likely(rows, wanted.limit(0)).count() == 0


def test_texts_are_worked_on_in_small_slices():
    slices = list(text_slices(pa.array(["x" * 1000] * 1000 + ["y" * 500_000])))
    assert [s[0] for s in slices] == [0, *[s[1] for s in slices[:-1]]] and slices[-1][1] == 1001
    assert all(len(data) <= 1 << 18 or end - row == 1 for row, end, data, _ in slices)

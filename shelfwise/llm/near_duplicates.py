"""Near-duplicate documents by Order MinHash and a banded alignment.

A sketch keeps the two smallest occurrence-labelled five-word shingles of a
text *in text order* (Marçais et al., 2019), so texts that share words in
another order rarely collide, while edited copies do.  Texts that share a
sketch, or a run of neighbouring sketches, form a bucket.  Each bucket first
links its members to one leader; every sketch chooses its leader anew, so a
large group gets many leaders and never all pairs.  Where a bucket still holds
several classes, all its members of different classes meet if they are few; in a
crowded one they meet up to four more leaders.

Crowded buckets with several classes come from texts that share a long template.
There the leaders are mostly third texts, so the texts of such buckets are joined
exactly (prefix filtering, Chaudhuri et al., 2006): with the rarest shingles first,
two similar texts share a shingle near their beginnings.  All texts of different
classes that do are compared, however many they are.

A 256-bit signature of each text (one bit of the largest shingle hash in each of
32 bins, for 8 hash functions) sets aside pairs that are clearly less similar than
required, before any text is moved.  Every other candidate pair is aligned: shingles
match if they are the same occurrence and lie within the shift that the required
similarity allows, and only matches that keep the text order count.

Exact copies count as one text throughout, so groups of them cost nothing.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.hashing import mix, occurrence_labelled, shingle_hashes, text_slices, word_hashes
from shelfwise.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 12
NEIGHBOURS = 4      # longest run of neighbouring sketches that forms a bucket
CROWDED = 32        # the texts of buckets with more members are joined by their rarest shingles
HASHES, BINS = 8, 32
BITS = HASHES * BINS    # of a signature
SLOTS = 1 << 20     # in which the frequencies of shingles are counted
MARKS = 1 << 25     # bits that mark wanted texts


def text_key(column: str = "text"):
    """A 16-byte key that equal texts share; null counts as the empty text."""
    return F.substring(F.unhex(F.sha2(F.coalesce(F.col(column), F.lit("")), 256)), 1, 16)


def sketches(labelled: np.ndarray, runs: np.ndarray, count: int) -> np.ndarray:
    """One row per text: ``count`` order-keeping sketches; every text has shingles."""
    first = np.cumsum(runs) - runs
    out = np.empty((len(runs), count), np.uint64)
    top = np.uint64(2**64 - 1)
    for s in range(count):
        ranked = mix(labelled ^ mix(np.uint64([s + 1])))
        least = np.flatnonzero(ranked == np.repeat(np.minimum.reduceat(ranked, first), runs))
        ranked[least] = top
        second = np.flatnonzero(ranked == np.repeat(np.minimum.reduceat(ranked, first), runs))
        a, b = (x[np.searchsorted(x, first)] for x in (least, second))
        a, b = np.minimum(a, b), np.maximum(a, b)
        out[:, s] = mix(labelled[a] * np.uint64(3) + mix(labelled[b]) + np.uint64(s))
    return out


def signatures(labelled: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """One row per text: ``BITS`` bits in 64-bit integers.

    Texts with similarity s differ in a share (1 - s) / 2 of the bits, or less if
    they are so short that bins stay empty.
    """
    first = np.repeat(np.arange(len(runs)) * BINS, runs)
    bits = np.empty((len(runs), HASHES, BINS), bool)
    for k in range(HASHES):
        ranked = mix(labelled + np.uint64(k))
        most = np.zeros(len(runs) * BINS, np.uint64)
        np.maximum.at(most, first + (ranked % np.uint64(BINS)).astype(np.int64), ranked)
        bits[:, k] = (most.reshape(-1, BINS) >> np.uint64(5)) & np.uint64(1)
    return np.packbits(bits.reshape(-1, BITS), axis=1).view(np.int64)


def most_different_bits(similarity: float) -> int:
    """Differing bits that texts of this similarity exceed by chance about once in 10,000 pairs."""
    share = (1 - similarity) / 2
    return int(BITS * share + 4 * (BITS * share * (1 - share)) ** 0.5)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]),
                                    pa.array(rows.ravel()))


def _sketch_rows(count: int):
    def run(batches):
        for batch in batches:
            keys = batch.column("key")
            for row, end, data, offsets in text_slices(batch.column("text")):
                words, counts = word_hashes(data, offsets)
                shingles, runs = shingle_hashes(words, counts, SHINGLE_WORDS)
                if not len(shingles):
                    continue
                labelled, with_words = occurrence_labelled(shingles, runs), pa.array(np.flatnonzero(runs > 0))
                runs = runs[runs > 0]
                coarse = sketches(labelled, runs, count)
                joined = [coarse]
                for shift in range(1, NEIGHBOURS):
                    joined.append(mix(joined[-1] * np.uint64(5) + np.roll(coarse, shift, axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(row, end - row).take(with_words),
                     _lists(np.concatenate(joined, axis=1).view(np.int64)), _lists(signatures(labelled, runs))],
                    ["key", "sketches", "bits"])
    return run


def _labelled_slices(column: pa.Array):
    """(first row, occurrence-labelled shingles, number of each text) for runs of texts."""
    for row, _, data, offsets in text_slices(column):
        shingles, runs = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        yield row, occurrence_labelled(shingles, runs), runs


def _slots(labelled: np.ndarray) -> np.ndarray:
    return (labelled % np.uint64(SLOTS)).astype(np.int64)


def _slot_counts(batches):
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for _, labelled, _ in _labelled_slices(batch.column("text")):
            slots, times = np.unique(_slots(labelled), return_counts=True)
            counts[slots] += times
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["slot", "times"])


def _first_shingles(frequency, similarity: float):
    def run(batches):
        for batch in batches:
            for row, labelled, runs in _labelled_slices(batch.column("text")):
                text, total = np.repeat(np.arange(len(runs)), runs), np.repeat(runs, runs)
                order = np.lexsort((labelled, frequency.value[_slots(labelled)], text))
                place = np.arange(1, len(order) + 1) - np.repeat(np.cumsum(runs) - runs, runs)
                first = np.flatnonzero(place <= total - np.ceil(total * similarity - 1e-6) + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(row + text[first])), pa.array(labelled[order[first]].view(np.int64)),
                     pa.array(place[first].astype(np.int64)), pa.array(total[first].astype(np.int64))],
                    ["key", "value", "place", "total"])
    return run


def ordered_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared shingles in text order, over all distinct occurrences; 0 if below ``least``.

    ``a`` and ``b`` are occurrence-labelled shingles in text order.
    """
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    if min(len(a), len(b)) < needed:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= total - 2 * needed + 1
    path = at_b[near][np.argsort(at_a[near])]
    if len(path) < needed - 1e-9:
        return 0.0
    if (np.diff(path) < 0).any():
        tails: list[int] = []
        for place in path.tolist():
            k = bisect_left(tails, place)
            tails[k:k + 1] = [place]
        kept = len(tails)
    else:
        kept = len(path)
    found = kept / (total - kept)
    return found if found >= least - 1e-12 else 0.0


def _aligned(least: float):
    def labelled(column):
        out = []
        for _, _, data, offsets in text_slices(column):
            shingles, runs = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
            out += np.split(occurrence_labelled(shingles, runs), np.cumsum(runs)[:-1])
        return out

    def run(batches):
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                pairs = zip(labelled(batch.column("text_a")), labelled(batch.column("text_b")), strict=True)
                found = pa.array([ordered_similarity(a, b, least) for a, b in pairs], pa.float64())
                names = ["a", "b", "class_a", "class_b"]
                yield pa.RecordBatch.from_arrays([*map(batch.column, names), found], [*names, "similarity"])
    return run


def likely(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose key is among ``keys`` (key), and a few others.

    A join moves every text, wanted or not.  A table of ``MARKS`` bits, however many
    keys there are, is broadcast before and sets most unwanted ones aside in place.
    """
    mark = F.pmod(F.xxhash64("key"), F.lit(MARKS))
    word, bit = F.shiftright(mark, 6), (mark % 64).cast("int")
    table = (keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    return (rows.withColumn("_word", word).join(F.broadcast(table), "_word")
            .where(F.getbit("_bits", bit) == 1).select(*rows.columns))


def _shared_sketches(sketched: DataFrame, length: int) -> DataFrame:
    """(band, value, key) of the sketches that several texts share.

    Most sketches belong to one text, so all that is known of a text joins it only afterwards.
    """
    sketches = sketched.select("key", F.posexplode(F.slice("sketches", 1, length)).alias("band", "value"))
    texts = F.count("*").over(Window.partitionBy("band", "value"))
    return stored(sketches.withColumn("texts", texts).where("texts > 1").drop("texts"), "shared")


def _members(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``shared`` in buckets that hold texts of several classes, with ``texts`` (key, root, bits) and size."""
    bucket = Window.partitionBy("band", "value")
    return stored(shared.join(texts.select("key", "root", "bits"), "key")
                  .withColumns({"least": F.min("root").over(bucket), "most": F.max("root").over(bucket),
                                "size": F.count("*").over(bucket)})
                  .where("least <> most").drop("least", "most"), "members")


def _rank(seed: int):
    """Orders a bucket's members; each bucket has another order, so that leaders differ between buckets."""
    return F.struct(F.xxhash64("key", "band", "value", F.lit(seed)).alias("rank"), "key", "root", "bits")


def _leaders(members: DataFrame, leaders: list) -> DataFrame:
    return (members.groupBy("band", "value").agg(F.array_distinct(F.array(*leaders)).alias("leaders"))
            .select("band", "value", F.explode("leaders").alias("leader"))
            .select("band", "value", *[F.col(f"leader.{c}").alias(f"leader_{c}") for c in ("key", "root", "bits")]))


def _everyone(members: DataFrame) -> DataFrame:
    """All members of the buckets that are not crowded, as leaders."""
    return (members.where(F.col("size") <= CROWDED)
            .select("band", "value", *[F.col(c).alias(f"leader_{c}") for c in ("key", "root", "bits")]))


def _pairs(members: DataFrame, led: DataFrame, similarity: float) -> DataFrame:
    """Each member with each leader of its bucket that is in another class and may be similar enough."""
    different = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("leader_bits")[i])) for i in range(BITS // 64))
    return stored(members.join(led, ["band", "value"])
                  .where((F.col("root") != F.col("leader_root")) & (different <= most_different_bits(similarity)))
                  .select(F.least("key", "leader_key").alias("a"), F.greatest("key", "leader_key").alias("b"),
                          F.least("root", "leader_root").alias("class_a"),
                          F.greatest("root", "leader_root").alias("class_b")).distinct(), "candidates")


def rarest_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """(key, value, place, total): enough of each text's rarest shingles to find all similar texts.

    Texts of this similarity share at least that part of their shingles, so
    in any order that all texts keep, the first shared one comes no later than
    the number of others allows.  Shingles are ordered by how often those of
    their slot occur: a list of fixed length, however many texts there are, so
    that no shingle is moved to be counted.  Several shingles in a slot only make
    the order less exact, and lose no pair.  ``place`` counts from 1 and ``total``
    is the text's number of shingles.
    """
    texts = texts.select("key", "text")
    counts = (texts.mapInArrow(_slot_counts, "slot int, times bigint")
              .groupBy("slot").agg(F.sum("times").alias("times")).toArrow())
    frequency = np.zeros(SLOTS, np.int64)
    frequency[counts["slot"].to_numpy()] = counts["times"].to_numpy()
    frequency = texts.sparkSession.sparkContext.broadcast(frequency)
    return texts.mapInArrow(_first_shingles(frequency, similarity), "key binary, value bigint, place bigint, total bigint")


def _all_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """All pairs of texts of different classes that share a rare shingle and may be similar enough."""
    members = members.withColumn("rest", F.col("total") - F.col("place") + 1)

    def enough(a: str, b: str):
        """Whether what follows the shared shingle can make the texts similar."""
        needed = (F.col(f"total_{a}") + F.col(f"total_{b}")) * (similarity / (1 + similarity)) - 1e-6
        return F.least(f"rest_{a}", f"rest_{b}") >= needed

    def side(rows: DataFrame, x: str, y: str) -> DataFrame:
        return rows.withColumnsRenamed({"root": f"class_{y}", "key": y, "rest": f"rest_{x}", "total": f"total_{x}"})

    # Classes meet first: the members of one class are never paired with each other.
    classes = members.groupBy("value", "root").agg(F.max("rest").alias("rest"), F.min("total").alias("total"))
    met = (side(classes, "of_a", "a").join(side(classes, "of_b", "b"), "value")
           .where((F.col("class_a") < F.col("class_b")) & enough("of_a", "of_b")))
    texts = members.select("value", "root", "key", "rest", "total")
    return stored(met.join(side(texts, "a", "a"), ["value", "class_a"]).where(enough("a", "of_b"))
                  .join(side(texts, "b", "b"), ["value", "class_b"]).where(enough("a", "b"))
                  .select("a", "b", "class_a", "class_b").distinct(), "candidates")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    side = lambda x: (likely(texts, pairs.select(F.col(x).alias("key")))
                      .select(F.col("key").alias(x), F.col("text").alias(f"text_{x}")))
    return stored(pairs.join(side("a"), "a").join(side("b"), "b")
                  .select("a", "b", "class_a", "class_b", "text_a", "text_b")
                  .mapInArrow(_aligned(similarity),
                              "a binary, b binary, class_a binary, class_b binary, similarity double")
                  .where("similarity > 0"), "links")


def _classes(links: DataFrame) -> DataFrame:
    return components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, root) after further links between them."""
    merged = _classes(links)
    return stored(classes.join(merged.select(F.col("node").alias("root"), F.col("root").alias("merged")), "root", "left")
                  .select("node", F.coalesce("merged", "root").alias("root")).union(merged).distinct(), "classes")


def _rooted(sketched: DataFrame, classes: DataFrame) -> DataFrame:
    return (sketched.join(classes.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("root", F.coalesce("root", "key")))


def near_links(docs: DataFrame, similarity: float = SIMILARITY, count: int = SKETCHES
               ) -> tuple[DataFrame, DataFrame]:
    """Verified links between different texts, and the classes that they form.

    The links (a, b, similarity) join keys of texts; the classes (node, root)
    name each linked key's class by its smallest key.
    """
    texts = docs.select(text_key().alias("key"), "text")
    schema = "key binary, sketches array<bigint>, bits array<bigint>"
    sketched = stored(texts.mapInArrow(_sketch_rows(count), schema)
                      .groupBy("key").agg(F.first("sketches").alias("sketches"), F.first("bits").alias("bits")), "sketches")

    members = _members(_shared_sketches(sketched, 2 * count), sketched.withColumn("root", F.col("key")))
    # One text per key that shares a bucket; later pairs need no others.
    keys = stored(members.select("key").distinct(), "keys")
    texts = stored(likely(texts, keys).join(keys, "key").dropDuplicates(["key"]), "texts")
    links = _verified(_pairs(members, _leaders(members, [F.min(_rank(0))]), similarity), texts, similarity)
    classes = _classes(links)

    # Texts that share a longer run of sketches share its first one, too, so the others are left out.
    sketched = stored(likely(sketched, keys).join(keys, "key", "left_semi"), "bucketed")
    members = _members(_shared_sketches(sketched, NEIGHBOURS * count), _rooted(sketched, classes))
    crowded = members.where(F.col("size") > CROWDED)
    leaders = [end(_rank(seed)) for seed in (1, 2) for end in (F.min, F.max)]
    more = _verified(_pairs(members, _leaders(crowded, leaders).union(_everyone(members)), similarity), texts, similarity)
    links, classes = links.union(more), _merged(classes, more)

    crowded = stored(crowded.select("key", "bits").dropDuplicates(["key"]), "crowded")
    # Stored, as they are read twice.
    crowded_texts = stored(likely(texts, crowded).join(crowded, "key", "left_semi"), "crowded-texts")
    rare = stored(rarest_shingles(crowded_texts, similarity).withColumn("band", F.lit(0)), "rare")
    # Leaders join most of what is left, so that few classes remain for the comparison of all.
    members = _members(rare, _rooted(crowded, classes))
    more = _verified(_pairs(members, _leaders(members, leaders), similarity), texts, similarity)
    links, classes = links.union(more), _merged(classes, more)
    last = _verified(_all_pairs(_members(rare, _rooted(crowded, classes)), similarity), texts, similarity)
    return links.union(last).select("a", "b", "similarity"), _merged(classes, last)


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, n_links.

    ``class_id`` is the smallest doc_id of the documents that are copies or
    near copies of each other, directly or through others; ``n_links`` counts
    the different texts that this text was compared with and found to resemble.  Null and
    empty texts are copies of the empty text.  A text shorter than five words
    is one shingle.  ``docs`` needs doc_id and text; other columns don't matter.
    """
    links, roots = near_links(docs, similarity)
    degree = (links.select(F.explode(F.array("a", "b")).alias("key"))
              .groupBy("key").agg(F.count("*").alias("n_links")))
    rows = stored(docs.select("doc_id", text_key().alias("key")), "keys")
    rows = (rows.join(roots.withColumnRenamed("node", "key"), "key", "left").join(degree, "key", "left")
            .select("doc_id", F.coalesce("root", "key").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    classes = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(classes, "root").select("doc_id", "class_id", "n_links")


def one_per_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, all columns, with one document left of each class of near copies.

    The document with the smallest doc_id stays, a null id counting as the
    largest; of equal ids, one row.
    """
    _, roots = near_links(docs, similarity)
    roots = roots.withColumnRenamed("node", "key")
    rows = stored(docs.select("doc_id", text_key().alias("key")), "keys")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id"), F.col("key")))
    kept = (rows.groupBy("key", "doc_id").agg(F.count("*").alias("copies")).join(roots, "key", "left")
            .groupBy(F.coalesce("root", "key").alias("root"))
            .agg(first.alias("keep"), F.max("copies").alias("copies"))
            .select(F.col("keep.doc_id").alias("_kept_id"), F.col("keep.key").alias("_kept_key"),
                    (F.col("copies") > 1).alias("_repeated")))
    left = docs.join(kept, (text_key() == F.col("_kept_key")) & docs["doc_id"].eqNullSafe(F.col("_kept_id")))
    once = left.where("not _repeated").select(*[docs[c] for c in docs.columns])
    again = left.where("_repeated").dropDuplicates(["_kept_key"]).select(*[docs[c] for c in docs.columns])
    return once.unionByName(again)

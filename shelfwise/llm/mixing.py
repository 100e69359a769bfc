"""Mix sources to target weights, in blocks of equal size.

Every source gets a target number of words.  Its documents are dealt over
shards by a hash and lie end to end there, cut into blocks of equal size.  In
each shard the Sainte-Laguë method gives the sources whole numbers of blocks:
block after block goes to the source with the highest quotient of its target
and 1, 3, 5, ...  A seeded permutation then picks that many of the source's
blocks.  A source whose target exceeds its size repeats blocks.

DataFrame functions only.  No step gathers more than one shard of one source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import with_rest_apart

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target.

    Sources by code point, null last, take the weights in turn.  The mix has
    ``share`` times all words.  No target exceeds ``repeats`` times its
    source's size; what is above is shared out again among the others by
    weight.  Filling the sources in the order of size by weight finds the
    common level in one pass.  There is one row per source, so one task does it.
    """
    turn = F.row_number().over(Window.orderBy(F.isnull("source"), "source")) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.isnull("source"), "source")
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.col("source_size") * repeats
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum(full).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    weighed = weighed.withColumn("level", level)
    # The level rises from source to source as long as they are full, and falls after that.
    common = F.max("level").over(everything)
    return weighed.select("source", "source_size", F.least(full, common * F.col("weight")).cast("double").alias("target"))


def highest_quotients(parties: DataFrame, contest: str, claim: str, seats: str, party: list[str]) -> DataFrame:
    """``parties`` with ``quota``: the contest's whole seats, dealt by the Sainte-Laguë method.

    The seats that any party wins at a slightly too large divisor are certain.
    Only the few between that and a slightly too small divisor are ranked.
    Equal quotients go to the party that comes first in the order of ``party``.
    """
    own = Window.partitionBy(contest)
    total, n = F.sum(claim).over(own), F.count("*").over(own)
    won = lambda seats: F.floor(F.col(claim) * seats / F.col("_total") + 0.5)
    sure = parties.withColumns({"_total": F.greatest(total, F.lit(1e-9)), "_n": n}).withColumns({
        "_sure": won(F.greatest(F.col(seats) - F.col("_n") / 2, F.lit(0.0))),
        "_most": won(F.col(seats) + F.col("_n") / 2 + 1)})
    sure = sure.withColumn("_open", F.col(seats) - F.sum("_sure").over(own))
    each = sure.withColumn("_seat", F.explode(F.sequence("_sure", F.greatest("_sure", "_most"))))
    rank = F.row_number().over(own.orderBy(F.desc(F.col(claim) / (2 * F.col("_seat") + 1)),
                                           *[F.col(c).asc_nulls_last() for c in party], "_seat"))
    return (each.withColumn("_rank", rank).groupBy(contest, *party)
            .agg((F.first("_sure") + F.count(F.when((F.col("_rank") <= F.col("_open")) & (F.col(claim) > 0), 1))).alias("quota")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                block_words: int = 32, shard_words: int = 200_000, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` with source_size, target, taken and blocks.

    ``docs`` needs doc_id, source and size (its words); further columns stay,
    but those named like a result are replaced.  ``taken`` counts the words
    that the mix takes, repeats included, at most ``repeats`` times ``size``.
    ``blocks`` lists them as structs: first word (from 0), words, copies.  A
    document without words takes none; equal rows are interchangeable.
    Reruns agree, however the input is partitioned.
    """
    return with_rest_apart(
        docs, ["doc_id", "source", "size"],
        lambda docs: _mixed(docs, weights, share, repeats, block_words, shard_words, seed),
        ("source_size", "target", "taken", "blocks"))


def _mixed(docs: DataFrame, weights: tuple[int, ...], share: float, repeats: int, block_words: int, shard_words: int,
           seed: int) -> DataFrame:
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    sources = source_targets(sizes, weights, share, repeats).withColumn("_shards", shards)
    drawn = F.xxhash64(F.lit(seed), "doc_id", "size")
    s = sources.withColumnRenamed("source", "_source")
    rows = (docs.join(s, docs["source"].eqNullSafe(s["_source"])).drop("_source")
            .withColumn("_draw", drawn).withColumn("_shard", F.pmod("_draw", "_shards")))

    cells = (rows.groupBy("_shard", "source").agg(
        F.sum("size").alias("_words"), F.first("target").alias("_t"), F.first("source_size").alias("_s"))
        .withColumn("_claim", F.col("_t") * F.col("_words") / F.greatest("_s", F.lit(1)) / block_words))
    cells = cells.withColumn("_seats", F.round(F.sum("_claim").over(Window.partitionBy("_shard"))).cast("bigint"))
    quotas = highest_quotients(cells, "_shard", "_claim", "_seats", ["source"])

    cell = Window.partitionBy("_shard", "source")
    rows = rows.withColumns({
        "_end": F.sum("size").over(cell.orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)),
        "_count": F.ceil(F.sum("size").over(cell) / block_words)})
    q = quotas.select(F.col("_shard").alias("_q_shard"), F.col("source").alias("_q_source"), "quota")
    rows = rows.join(q, (rows["_shard"] == q["_q_shard"]) & rows["source"].eqNullSafe(q["_q_source"]))

    # k -> k * prime + shift permutes the numbers below _count, which the prime exceeds.
    begin, n = F.col("_end") - F.col("size"), F.greatest("_count", F.lit(1))
    quota = F.least(F.col("quota"), n * repeats)
    place = lambda k: F.pmod(k * 2_147_483_629 + F.pmod(F.xxhash64(F.lit(seed), "source", "_shard"), n), n)
    copies = lambda k: F.floor(quota / n) + (place(k) < quota % n).cast("bigint")
    piece = lambda k: F.struct(
        (F.greatest(k * block_words, begin) - begin).alias("first"),
        (F.least((k + 1) * block_words, F.col("_end")) - F.greatest(k * block_words, begin)).alias("words"),
        copies(k).alias("copies"))
    blocks = F.when(F.col("size") > 0, F.filter(F.transform(
        F.sequence(F.floor(begin / block_words), F.floor((F.col("_end") - 1) / block_words)), piece),
        lambda b: b["copies"] > 0)).otherwise(F.array().cast("array<struct<first:bigint,words:bigint,copies:bigint>>"))
    rows = rows.withColumn("blocks", blocks).withColumn("taken", F.aggregate(
        "blocks", F.lit(0).cast("bigint"), lambda sum, b: sum + b["words"] * b["copies"]))
    return rows


def mixed_text(text: Column, blocks: Column) -> Column:
    """The words of the given blocks, each as often as it has copies, with the white space after them."""
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = lambda words, b: F.array_repeat(
        F.concat(F.rtrim(F.array_join(F.slice(words, (b["first"] + 1).cast("int"), b["words"].cast("int")), "")), F.lit("\n")),
        b["copies"].cast("int"))
    # The outer list has one element: a lambda's argument is computed once, not again for each block.
    return F.transform(F.array(words), lambda words: F.array_join(
        F.flatten(F.transform(blocks, lambda b: part(words, b))), ""))[0]

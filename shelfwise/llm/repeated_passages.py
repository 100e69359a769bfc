"""Exact removal of passages that occur earlier in the corpus.

A passage is any string of ``length`` bytes.  Passages are suffixes cut to
that length, so equal ones are neighbours in a suffix array.  Sorting one
suffix per byte would move a hundred times the corpus; instead:

1. Every passage has an anchor, its smallest 48-byte gram by hash.  Passages
   in a row with the same anchor form a stretch.  Equal passages have equal
   anchors, wherever they stand.
2. Stretches are sorted like suffixes: splitters sampled by Spark
   range-partition them by their leading key (the anchor) and then their whole
   content, each bucket is sorted by one key after the other, and neighbours
   are compared, also across the boundaries between buckets.  A stretch equal
   to an earlier one is repeated as a whole.  One whose anchor occurs nowhere
   else is new as a whole.
3. Only stretches that share an anchor but differ are left.  Their single
   passages are sorted and compared in the same way.

A very frequent passage may fill many buckets; no group has to fit one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hashing import mix, text_slices
from shelfwise.llm.storage import stored

LENGTH = 100
GRAM = 48
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
ROWS = "lead bigint, whole bigint, doc bigint, start int, passages int, text_id bigint"
REPEATED, UNSETTLED, OPENING, CLOSING = range(4)


class Hasher:
    """Hashes of any stretch of a byte buffer from running sums."""

    power = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Hasher.power) <= len(data):
            n = len(data) + 1
            Hasher.power = np.cumprod(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)), dtype=np.uint64)
            Hasher.inverse = np.cumprod(np.append(np.uint64(1), np.full(n, pow(_BASE, -1, 2**64), np.uint64)), dtype=np.uint64)
        self.sums = np.append(np.uint64(0), np.cumsum(_BYTE[data] * Hasher.power[:len(data)], dtype=np.uint64))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * Hasher.inverse[start])

    def grams(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * Hasher.inverse[:n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, content hash, text, start in the text, passages) of each stretch."""
    width = length - gram + 1
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes = Hasher(data)
    grams = hashes.grams(gram)
    place = np.uint64((1 << 28) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    anchor = (least & place).astype(np.int64)
    # Passages that run over the end of a text don't count.
    text = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
    first = np.cumsum(np.maximum(np.diff(offsets) - length + 1, 0))
    at = np.arange(len(text)) - (first - np.maximum(np.diff(offsets) - length + 1, 0))[text] + offsets[:-1][text]
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    own = anchor[at]
    begin = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (text[1:] != text[:-1])))
    count = np.diff(np.append(begin, len(at)))
    start = at[begin]
    return grams[own[begin]], hashes(start, start + count - 1 + length), text[begin], start - offsets[:-1][text[begin]], count


def _rows(lead, whole, doc, start, passages, text_id) -> pa.RecordBatch:
    signed = lambda x: pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64))
    return pa.RecordBatch.from_arrays(
        [signed(lead), signed(whole), signed(doc), pa.array(start.astype(np.int32)), pa.array(passages.astype(np.int32)),
         signed(text_id)], ["lead", "whole", "doc", "start", "passages", "text_id"])


def _stretch_rows(length: int, gram: int):
    def run(batches):
        for batch in batches:
            doc, text_id = (batch.column(c).to_numpy() for c in ("doc", "text_id"))
            for row, _, data, offsets in text_slices(batch.column("text")):
                lead, whole, text, start, count = stretches(data, offsets, length, gram)
                yield _rows(lead, whole, doc[row + text], start, count, text_id[row + text])
    return run


def _passage_rows(length: int):
    """The single passages of the stretches listed in ``wanted`` (start, passages, lead)."""
    def run(batches):
        for batch in batches:
            doc, text_id = (batch.column(c).to_numpy() for c in ("doc", "text_id"))
            for row, end, data, offsets in text_slices(batch.column("text")):
                wanted = batch.column("wanted").slice(row, end - row)
                each = wanted.flatten()
                begin, count, lead = (each.field(k).to_numpy() for k in range(3))
                text = np.repeat(np.repeat(np.arange(end - row), wanted.value_lengths().to_numpy()), count)
                start = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
                at = start + offsets[text]
                yield _rows(np.repeat(lead, count), Hasher(data)(at, at + length), doc[row + text], start,
                            np.ones(len(at)), text_id[row + text])
    return run


def _neighbours(batches):
    """Compare the sorted rows of one bucket; ``kind`` says what is known of a row.

    REPEATED rows equal an earlier one.  UNSETTLED ones share their lead with
    other content.  The bucket's first group is OPENING, and a CLOSING row
    tells the last group's key and first place, so that groups which run over
    the boundary can be recognised.
    """
    bucket = TaskContext.get().partitionId()
    names = [c.split()[0] for c in ROWS.split(", ")]
    held = None     # the first row of the current lead, until other content follows
    group = None    # the first row of the current (lead, whole)
    opening = None

    def out(rows, kind):
        rows = pa.RecordBatch.from_arrays([rows.column(c) for c in names], names)
        return rows.append_column("kind", pa.array(np.full(len(rows), kind, np.int32))).append_column(
            "bucket", pa.array(np.full(len(rows), bucket, np.int32)))

    for batch in batches:
        if not len(batch):
            continue
        # The current group's first row goes before the new rows.
        joined = pa.Table.from_batches([group, batch] if group is not None else [batch]).combine_chunks().to_batches()[0]
        lead, whole, doc, start = (joined.column(c).to_numpy() for c in names[:4])
        new_lead = np.append(True, lead[1:] != lead[:-1])
        new = np.append(True, new_lead[1:] | (whole[1:] != whole[:-1]))
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later = (doc != doc[first]) | (start != start[first])
        yield out(joined.take(pa.array(np.flatnonzero(later))), REPEATED)
        if opening is None:
            opening = joined.slice(0, 1)
        key = [opening.column(c)[0].as_py() for c in names[:2]]
        begins = (lead == key[0]) & (whole == key[1]) & ~later
        begins[:group is not None] = False
        yield out(joined.take(pa.array(np.flatnonzero(begins))), OPENING)
        # First rows of a content; that of a lead counts once other content follows.
        heads = np.flatnonzero(new)
        other = ~new_lead[heads]
        if group is not None:
            other[0] = False
        followed = np.append(~new_lead[heads][1:], False)
        if held is not None and len(heads) > 1 and followed[0]:
            yield out(held, UNSETTLED)
        unsettled = other | (followed & new_lead[heads])
        if group is not None:
            unsettled[0] = False
        # Rows with the same doc_id may tie with the first; the next step compares them in any case.
        tied = np.flatnonzero(~later & ~new)
        yield out(joined.take(pa.array(np.concatenate([heads[unsettled], tied]))), UNSETTLED)
        last = int(heads[-1])
        if new_lead[last] and not (last == 0 and group is not None):
            held = joined.slice(last, 1)
        elif last > 0:
            held = None
        elif followed[0]:
            held = None
        group = joined.slice(last, 1)
    if group is not None:
        if held is not None:
            yield out(held, UNSETTLED)
        yield out(group, UNSETTLED)
        yield out(group, CLOSING)


def compared(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(repeated rows, rows that share their lead with other content) of ``rows``."""
    order = ["lead", "whole", "doc", "start"]
    marked = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_neighbours, ROWS + ", kind int, bucket int"), name)
    # At most one group per bucket crosses its boundary: a few rows for each bucket.
    openings: dict[int, list] = {}
    closings = {}
    for r in marked.where(F.col("kind") >= OPENING).collect():
        if r.kind == OPENING:
            openings.setdefault(r.bucket, []).append(r)
        else:
            closings[r.bucket] = r
    crossing, before = [], None
    for bucket in sorted(closings):
        now, first = closings[bucket], openings[bucket]
        if before and before[:2] == (first[0].lead, first[0].whole):
            crossing += [r[:6] for r in first if (r.doc, r.start) > before[2]]
            if (now.lead, now.whole) == before[:2]:
                continue
        before = now.lead, now.whole, (now.doc, now.start)
    columns = [c.split()[0] for c in ROWS.split(", ")]
    repeated = marked.where(F.col("kind") == REPEATED).select(columns).union(
        rows.sparkSession.createDataFrame(crossing, ROWS))
    unsettled = marked.where(F.col("kind").isin(UNSETTLED, OPENING)).select(columns).distinct()
    return repeated, unsettled


def _identified(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"),
                       F.xxhash64(text).alias("text_id"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc, text_id, start, end) of passages, and runs of them, that occur earlier; spans may overlap.

    Earlier means in a document with a smaller doc_id or, with the same
    doc_id, at an earlier byte.  Null ids count as the largest.
    """
    texts = _identified(docs)
    repeated, unsettled = compared(texts.select("doc", "text_id", "text").mapInArrow(_stretch_rows(length, gram), ROWS), "stretches")
    wanted = unsettled.groupBy("doc", "text_id").agg(F.collect_list(F.struct("start", "passages", "lead")).alias("wanted"))
    single, _ = compared(texts.dropDuplicates(["doc", "text_id"]).join(wanted, ["doc", "text_id"])
                         .select("doc", "text_id", "text", "wanted").mapInArrow(_passage_rows(length), ROWS), "passages")
    return repeated.union(single).select("doc", "text_id", "start", (F.col("start") + F.col("passages") + (length - 1)).alias("end"))


def _cut(batches):
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, at, removed, count, reach = [], 0, 0, 0, -1
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if start > reach:
                    kept.append(data[at:start])
                    count += 1
                    removed += end - start
                    at = reach = end
                elif end > reach:
                    removed += end - reach
                    at = reach = end
            kept.append(data[at:])
            rows.append((len(data), removed, count, b"".join(kept)))
        size, removed, count, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the bytes kept.

    Texts are UTF-8 bytes, null counts as empty; every byte of a repeated
    passage goes, so a character at an edge may be cut.  Rows with the same
    doc_id count as one document: none of them is earlier than another.
    """
    spans = (repeated_spans(docs, length, gram).groupBy("doc", "text_id")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (_identified(docs).join(spans, ["doc", "text_id"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"))

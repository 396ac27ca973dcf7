"""Removes passages that occur more than once anywhere in the corpus.

The work follows suffix sorting by prefix doubling: the rank of a string of 2h bytes comes from
the ranks of its two halves, and a position whose rank is unique is dropped. Ranks are 64-bit
hashes, equal for equal strings, so a task finds them for its own texts and only Spark's grouping
needs to see all of them.

A repeated passage of 200 bytes holds the same strings of 64 bytes at both places. Of these the
one with the smallest rank is its anchor. Spark first groups the anchors' ranks; most are unique,
and no passage around them repeats. For the others the text around the anchor is compared: by
sorting the ranks of all 200-byte strings that have this anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import computed
from keyloom.llm.shingles import FACTOR, mixed
from keyloom.llm.storage import stored

PASSAGE = 200  # bytes
ANCHOR = 64
REACH = PASSAGE - ANCHOR  # how far before its anchor a passage can start
#: Anchors found at more places than this are compared by grouping single passages, which Spark
#: aggregates in parts, instead of in one task.
COMMON = 30_000
PIECE_ROWS = 1_000  # places whose surroundings are ranked at once

BYTE_RANKS = mixed(np.arange(1, 257, dtype=np.uint64) * FACTOR)


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of the string of `length` bytes at each position of the last axis, by doubling."""

    def joined(left: np.ndarray, right: np.ndarray, offset: int) -> np.ndarray:
        # mixed after the halves are added, or strings whose blocks are swapped would get one rank
        return mixed(left[..., : right.shape[-1] - offset] * FACTOR + right[..., offset:])

    power, size = BYTE_RANKS[data], 1
    whole, covered = None, 0
    while True:
        if length & size:  # the lengths of the binary digits follow each other
            whole, covered = (power, size) if whole is None else (joined(whole, power, covered), covered + size)
        if covered == length:
            return whole
        power, size = joined(power, power, size), 2 * size


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of every `width` neighbouring values, by doubling."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and ranks of the text's anchors."""
    data = np.frombuffer(text.encode(), np.uint8)
    if len(data) < PASSAGE:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    rank = ranks(data, ANCHOR)
    least = sliding(rank, REACH + 1, np.minimum)  # for each passage
    edge = np.zeros(REACH, np.uint64)
    places = np.flatnonzero(rank == sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum))
    return places.astype(np.int32), rank[places].view(np.int64)


def passages(around: list[bytes], own: np.ndarray) -> np.ndarray:
    """The ranks of all 200-byte strings of the texts, one text after the other, changed by the number
    `own` of their text."""
    lengths = np.array([len(a) for a in around])
    data = b"".join(around)
    if len(data) < PASSAGE:
        return np.empty(0, np.uint64)
    counts = np.maximum(lengths - PASSAGE + 1, 0)
    row = np.repeat(np.arange(len(around)), counts)
    places = np.arange(counts.sum()) + (np.cumsum(lengths) - lengths - np.cumsum(counts) + counts)[row]
    return ranks(np.frombuffer(data, np.uint8), PASSAGE)[places] ^ own[row]


def repeated_near(rows: pa.Table) -> pa.RecordBatch:
    """For anchors (doc_id, rank, start, around) that hold all places of their ranks: doc_id,
    first, last, the borders of the repeated text around each anchor, where there is any.

    Passages that have the same anchor overlap there, so their union has no gap. Ranks take many
    times the memory of their text while they are made, so that is done for some rows at a time.
    """
    own = mixed(rows["rank"].to_numpy().view(np.uint64))  # a passage counts once per anchor
    pieces = [slice(i, i + PIECE_ROWS) for i in range(0, len(own), PIECE_ROWS)]
    found = [passages(rows["around"].slice(p.start, PIECE_ROWS).to_pylist(), own[p]) for p in pieces]
    ordered = np.sort(np.concatenate(found)) if found else np.empty(0, np.uint64)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    del ordered
    counts = np.maximum(pc.binary_length(rows["around"]).to_numpy().astype(np.int64) - PASSAGE + 1, 0)
    borders = [np.empty((3, 0), np.int64)]
    for piece, values in zip(pieces, found):
        if len(twice) and len(values):
            again = np.flatnonzero(twice[np.searchsorted(twice[:-1], values)] == values)
            ends = np.cumsum(counts[piece])
            row = np.searchsorted(ends, again, side="right")
            offset = again - (ends - counts[piece])[row]
            hit, first = np.unique(row, return_index=True)
            last = np.append(first[1:], len(row))[: len(first)] - 1
            borders.append(np.stack([piece.start + hit, offset[first], offset[last] + PASSAGE]))
    hit, first, last = np.concatenate(borders, axis=1)
    start = rows["start"].to_numpy()[hit]
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"].take(pa.array(hit)).combine_chunks(), pa.array(start + first), pa.array(start + last)],
        names=["doc_id", "first", "last"],
    )


def compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """repeated_near() over rows sorted by rank, some thousand at a time, never splitting a rank."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        rank = batch.column("rank").to_numpy()
        cut = int(np.flatnonzero(rank != rank[-1])[-1]) + 1 if len(rank) and rank[0] != rank[-1] else 0
        if len(rank) and waiting and cut == 0 and waiting[-1].column("rank")[-1].as_py() != rank[0]:
            yield repeated_near(pa.Table.from_batches(waiting))
            waiting = []
        if cut:
            yield repeated_near(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield repeated_near(pa.Table.from_batches(waiting))


def surroundings(pair: dict) -> tuple[np.ndarray, list[int], list[bytes]]:
    """For a text and the ranks of its repeated anchors: rank, start and bytes around each. What
    starts at or before an equal anchor further left belongs to that one."""
    places, rank = anchors(pair["text"] or "")
    found = np.isin(rank, np.array(pair["ranks"], np.int64))
    data = (pair["text"] or "").encode()
    starts, equal = [], {}
    for p, r in zip(places[found].tolist(), rank[found].tolist()):
        starts.append(max(0, p - REACH, equal.get(r, -1) + 1))
        equal[r] = p
    return rank[found], starts, [data[s : p + PASSAGE] for s, p in zip(starts, places[found].tolist())]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, first, last: stretches of the texts (doc_id, text) that repeat; they may overlap."""
    found = computed(docs, "text", ["doc_id"], "ranks array<long>", lambda: lambda ts: [[anchors(t or "")[1] for t in ts]])
    found = stored(found.select("doc_id", F.explode("ranks").alias("rank")))
    repeated = stored(found.groupBy("rank").agg(F.count("*").alias("places")).filter("places > 1"))
    marks = found.join(repeated, "rank").groupBy("doc_id").agg(F.collect_set("rank").alias("ranks"))
    marked = docs.join(marks, "doc_id").select("doc_id", F.struct("text", "ranks").alias("pair"))

    def prepare():
        def around(pairs: list[dict]) -> list:
            each = [surroundings(p) for p in pairs]
            return [pa.array([[{"rank": int(r), "start": s, "around": b} for r, s, b in zip(*e)] for e in each], kind)]

        kind = pa.list_(pa.struct([("rank", pa.int64()), ("start", pa.int64()), ("around", pa.binary())]))
        return around

    near = computed(marked, "pair", ["doc_id"], "near array<struct<rank: bigint, start: bigint, around: binary>>", prepare)
    near = stored(near.select("doc_id", F.explode("near").alias("near")).select("doc_id", "near.*"))
    span = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, first long, last long"

    common = repeated.filter(F.col("places") > COMMON).select("rank")
    few = near.join(common, "rank", "left_anti").repartition("rank").sortWithinPartitions("rank")
    spans = few.mapInArrow(compare_sorted, span)

    many = near.join(common, "rank", "left_semi").filter(F.length("around") >= PASSAGE)
    each = lambda texts: [[ranks(np.frombuffer(t, np.uint8), PASSAGE).view(np.int64) for t in texts]]
    many = computed(many, "around", ["doc_id", "start", "rank"], "passages array<long>", lambda: each)
    many = stored(many.select("doc_id", "start", "rank", F.posexplode("passages").alias("offset", "passage")))
    twice = many.groupBy("rank", "passage").agg(F.count("*").alias("places")).filter("places > 1").select("rank", "passage")
    twice = stored(twice)  # Spark divides the places of one very common passage only if no grouping is part of the join
    first = F.col("start") + F.col("offset")
    borders = many.join(twice, ["rank", "passage"]).groupBy("doc_id", "start")
    borders = borders.agg(F.min(first).alias("first"), (F.max(first) + PASSAGE).alias("last"))
    return spans.unionByName(borders.select("doc_id", "first", "last"))


def without(pair: dict) -> tuple[int, int, int, str]:
    """Size of the text, bytes and runs removed, and the checksum of what stays."""
    data = np.frombuffer((pair["text"] or "").encode(), np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    for span in pair["spans"] or ():
        change[span["first"]] += 1
        change[span["last"]] -= 1
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Every byte is removed that is part of a 200-byte string which starts anywhere else too, in
    the same text or in another; n_spans counts the removed runs. Texts are compared as UTF-8. A
    null text counts as empty. doc_id must be unique and not null; other columns are ignored.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    pairs = docs.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", F.struct("text", "spans").alias("pair"))
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return computed(pairs, "pair", ["doc_id"], fields, lambda: lambda ps: list(zip(*map(without, ps))) if ps else [[]] * 4)

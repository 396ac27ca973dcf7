"""Hard negatives for contrastive training, found in a packed R-tree.

For an anchor, the rows of its own label that resemble it most are its positives. A hard negative has
another label and nearly the positive's score, but not so nearly that it may be one itself.

All rows are packed into boxes by sorting and tiling them along one coordinate after the other: Spark
sorts and cuts the whole table by label and first coordinate, and each part is tiled further along the
next ones. From a box's smallest and largest coordinates follows an interval for the inner products of
its rows with an anchor. A queue opens the box with the highest possible score first, and passes over
boxes outside the wanted scores or strictly below what has been found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.config import run_dir
from keyloom.llm.storage import stored

#: Components are rounded down to whole parts of this size, so that scores are exact integers.
SCALE = 256
#: Larger components (after scaling) could give scores that a double does not hold exactly.
LARGEST = 2**22
BOX_ROWS = 256
#: Rows that one task tiles, and anchors that are searched for in one pass over the boxes.
PART_ROWS = 65_536
PASS_ANCHORS = 32_768
#: Anchors whose scores with a box are computed at once.
BLOCK = 256

BOXES = "vec_id array<long>, label array<long>, vector array<int>, low array<int>, high array<int>"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def usable(rows: DataFrame) -> DataFrame:
    """vec_id, label and the vector in whole parts of 1 / SCALE."""

    def fits(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / SCALE)

    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    return rows.filter(known & F.forall("embedding", fits)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")
    )


def tiles(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Cuts the rows into boxes of at most BOX_ROWS neighbours: sorts them along one coordinate, cuts
    the order into equal slabs, and goes on in each slab with the next coordinate."""
    dimensions = max(1, vectors.shape[1])
    open_slabs = [(np.arange(len(vectors)), 0)]
    while open_slabs:
        rows, coordinate = open_slabs.pop()
        pages = -(-len(rows) // BOX_ROWS)
        if pages <= 1 or not vectors.shape[1]:
            yield from np.array_split(rows, max(1, pages))
            continue
        slabs = max(2, round(pages ** (1 / max(1, dimensions - coordinate))))
        ordered = rows[np.argsort(vectors[rows, coordinate % dimensions], kind="stable")]
        open_slabs += [(part, coordinate + 1) for part in np.array_split(ordered, slabs)]


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Lists as the rows of a matrix; missing coordinates are 0."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dimensions), np.int32)
    out[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def packed(rows: DataFrame, dimensions: int) -> DataFrame:
    """The boxes of all rows, each with its rows and its smallest and largest coordinates."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(list(batches), schema=pa.schema(
            [("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int32()))]))
        if not part.num_rows:
            return
        vectors = matrix(part["vector"], dimensions)
        ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
        for box in tiles(vectors):
            inside = vectors[box]
            values = ids[box], labels[box], inside.ravel(), inside.min(axis=0), inside.max(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=["vec_id", "label", "vector", "low", "high"])

    parts = -(-rows.count() // PART_ROWS) or 1
    first = F.coalesce(F.try_element_at("vector", F.lit(1)), F.lit(0))
    return rows.repartitionByRange(parts, "label", first, "vec_id").mapInArrow(pack, BOXES)


@dataclass
class Requests:
    """What is sought. Each request belongs to the anchor at position `anchor` and asks for the `most`
    best rows of the same label, or of other labels, with scores from `lowest` to `highest`. Requests
    are ordered by anchor, which may have several: one for each of its positives."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    most: int
    anchor: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    positive_ids: np.ndarray
    positive_scores: np.ndarray


class Best:
    """The best rows that one task has found for some requests."""

    def __init__(self, requests: int, most: int):
        self.scores = np.full((requests, most), -np.inf)
        self.ids = np.full((requests, most), np.iinfo(np.int64).max)

    def add(self, of: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in a box's rows; `scores` has a row for each of the requests `of`, and -inf for what
        is not wanted. Of equal scores the smaller id is better."""
        most = self.scores.shape[1]
        worst, last = self.scores[of, -1], self.ids[of, -1]
        empty = np.isneginf(worst)
        if empty.any() and len(ids) > most:  # only the box's own best can enter
            worst[empty] = np.partition(scores[empty], len(ids) - most, axis=1)[:, len(ids) - most]
        better = (scores > worst[:, None]) | (scores == worst[:, None]) & (ids < last[:, None])
        row, column = np.nonzero(better & ~np.isneginf(scores))
        if not len(row):
            return
        changed = np.unique(row)
        owner = np.r_[row, np.repeat(changed, most)]
        score = np.r_[scores[row, column], self.scores[of[changed]].ravel()]
        vec_id = np.r_[ids[column], self.ids[of[changed]].ravel()]
        order = np.lexsort((vec_id, -score, owner))
        starts = np.searchsorted(owner[order], changed)
        top = order[starts[:, None] + np.arange(most)]
        self.scores[of[changed]], self.ids[of[changed]] = score[top], vec_id[top]


def search(requests: Requests, batch: pa.RecordBatch, best: Best) -> None:
    """Looks the requests up in some boxes, best box first."""
    dimensions = requests.vectors.shape[1]
    low, high = (matrix(batch.column(name), dimensions).astype(float) for name in ("low", "high"))
    columns = [batch.column(name) for name in ("vec_id", "label", "vector")]
    for start in range(0, len(requests.ids), BLOCK):
        anchors = requests.vectors[start : start + BLOCK].astype(float)
        of = np.arange(*np.searchsorted(requests.anchor, (start, start + len(anchors))))
        if not len(of):
            continue
        mine = requests.anchor[of] - start
        positive, negative = np.maximum(anchors, 0), np.minimum(anchors, 0)
        highest = positive @ high.T + negative @ low.T
        lowest = positive @ low.T + negative @ high.T
        queue = [(-score, box) for box, score in enumerate(highest.max(axis=0).tolist())]
        heapify(queue)
        while queue:
            score, box = heappop(queue)
            sought = np.maximum(requests.lowest[of], best.scores[of, -1])
            if -score < sought.min():
                break
            open_here = (highest[mine, box] >= sought) & (lowest[mine, box] <= requests.highest[of])
            ids, labels, vectors = (column[box].values.to_numpy(zero_copy_only=False) for column in columns)
            own = requests.labels[requests.anchor[of]]
            if requests.same_label:
                open_here &= (labels.min() <= own) & (own <= labels.max())
            elif labels.min() == labels.max():
                open_here &= own != labels[0]
            chosen = np.flatnonzero(open_here)
            if not len(chosen):
                continue
            scores = (anchors @ vectors.reshape(len(ids), dimensions).astype(float).T)[mine[chosen]]
            request = of[chosen]
            wanted = (own[chosen, None] == labels) == requests.same_label
            wanted &= (scores >= requests.lowest[request, None]) & (scores <= requests.highest[request, None])
            wanted &= requests.ids[requests.anchor[request], None] != ids
            best.add(request, np.where(wanted, scores, -np.inf), ids)


def found(boxes: DataFrame, requests: Requests) -> DataFrame:
    """The best rows for each request, with their rank: FOUND and `rank`."""
    shared = boxes.sparkSession.sparkContext.broadcast(vars(requests))  # PASS_ANCHORS anchors or so

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = Requests(**shared.value)
        best = Best(len(sought.anchor), sought.most)
        for batch in batches:
            search(sought, batch, best)
        request, place = np.nonzero(~np.isneginf(best.scores))
        yield pa.RecordBatch.from_arrays([
            pa.array(sought.ids[sought.anchor[request]]),
            pa.array(sought.positive_ids[request]),
            pa.array(sought.positive_scores[request]),
            pa.array(best.ids[request, place]),
            pa.array(best.scores[request, place].astype(np.int64)),
        ], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    ranked = boxes.mapInArrow(look_up, FOUND).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= requests.most)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, from_percent: int = 50, to_percent: int = 95
) -> DataFrame:
    """For every anchor and each of its positives the hardest negatives: anchor_id, positive_id, rank
    (from 1), negative_id, positive_score, negative_score.

    `rows` and `anchors` have vec_id, embedding and label (an integer). A score is the inner product of
    two vectors whose components are rounded down to whole parts of 1 / SCALE; higher scores come
    first, and ties by smaller vec_id. The positives are the first rows of the anchor's label, the
    negatives the first of other labels with `from_percent` to `to_percent` of the positive's score. A
    row is never its own partner.

    Rows with a null id, label, vector or component take no part, nor do those with a component that is
    not finite or that reaches LARGEST / SCALE in size. Vectors of unequal length are compared as if the
    shorter ended in zeros. Rows that repeat a vec_id are one row: the one with the smallest label, then
    vector. Anchors without a positive or negative give no row. Other columns are ignored.
    """
    spark = rows.sparkSession
    all_rows, sought = (
        stored(usable(table).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("least")).select("vec_id", "least.*"))
        for table in (rows, anchors)
    )
    size = F.coalesce(F.max(F.size("vector")), F.lit(0))
    dimensions = all_rows.select("vector").union(sought.select("vector")).agg(size).first()[0]
    boxes = stored(packed(all_rows, dimensions))
    passes = -(-sought.count() // PASS_ANCHORS)
    out = run_dir(spark, "negatives")
    spark.createDataFrame([], RESULT).write.parquet(out)
    for number in range(passes):
        part = sought.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).orderBy("vec_id").toArrow()
        ids, labels, vectors = part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], dimensions)
        n, none = len(ids), np.zeros(len(ids), np.int64)
        any_score = np.full(n, -np.inf), np.full(n, np.inf)
        same = Requests(ids, labels, vectors, True, positives, np.arange(n), *any_score, none, none)
        near = found(boxes, same).filter("score >= 0").orderBy("anchor_id", "rank").toArrow()  # below 0 no score fits
        anchor_ids, positive_ids, score = (near[name].to_numpy() for name in ("anchor_id", "vec_id", "score"))
        window = -(-score * from_percent // 100), score * to_percent // 100
        other = Requests(ids, labels, vectors, False, negatives, np.searchsorted(ids, anchor_ids), *window, positive_ids, score)
        found(boxes, other).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(out)
    return spark.read.schema(RESULT).parquet(out)

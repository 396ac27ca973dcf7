import numpy as np
import pytest

from keyloom.llm import negatives

ROWS = "vec_id long, embedding array<float>, label int"


def by_hand(rows, anchor_ids, positives=5, negatives=3):
    vectors = {i: [int(np.floor(256 * float(x))) for x in e] for i, e, _ in rows}
    labels = {i: label for i, _, label in rows}
    found = []
    for a in anchor_ids:
        score = {i: sum(x * y for x, y in zip(vectors[a], v)) for i, v in vectors.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:negatives], 1)]
    return sorted(found)


def mined(spark, rows, anchor_ids, schema=ROWS):
    table = spark.createDataFrame(rows, schema)
    return sorted(map(tuple, negatives.hard_negatives(table, table.filter(table.vec_id.isin(anchor_ids))).collect()))


def random_rows(n, dimensions, labels, seed=0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.3, (n, dimensions)).astype(np.float32)
    return [(i, v.tolist(), int(rng.integers(labels))) for i, v in enumerate(vectors)]


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "PASS_ANCHORS", 20)  # several passes
    monkeypatch.setattr(negatives, "PART_ROWS", 900)  # several parts, each of several boxes
    rows = random_rows(2500, 3, 4)
    anchors = list(range(0, 2500, 50))
    assert mined(spark, rows, anchors) == by_hand(rows, anchors)


def test_ties_and_equal_vectors_go_by_id(spark):
    rows = [(i, [1.0, 0.0] if i % 3 else [0.75, 0.5], i % 2) for i in range(700)]
    assert mined(spark, rows, [0, 50, 333]) == by_hand(rows, [0, 50, 333])


def test_rows_that_take_no_part(spark):
    good = random_rows(40, 4, 2, seed=3)
    odd = [
        (100, None, 1), (101, [1.0, None, 0.0, 0.0], 1), (102, [float("nan"), 1.0, 1.0, 1.0], 0),
        (103, [float("inf"), 1.0, 1.0, 1.0], 0), (104, [1.0, 1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0, 1.0], 1), (105, [1e30, 0.0, 0.0, 0.0], 1),
    ]
    assert mined(spark, good + odd, [0, 10, 100, 101, 102, 104]) == by_hand(good, [0, 10])


def test_repeated_rows_short_vectors_and_extra_columns(spark):
    rows = [(i, v[: 2 + i % 3], label) for i, v, label in random_rows(60, 4, 3, seed=5)]
    padded = [(i, v + [0.0] * (4 - len(v)), label) for i, v, label in rows]
    wide = [(*row, "x", 1, 2, 3) for row in rows + rows[:20]]
    found = mined(spark, wide, [0, 7], ROWS + ", rank string, score int, vector int, low int")
    assert found == by_hand(padded, [0, 7])


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(1, [], 0), (2, [], 0), (3, [], 1)]])
def test_tables_without_pairs(spark, rows):
    assert mined(spark, rows, [1]) == ([] if len(rows) < 3 else [(1, 2, 1, 3, 0, 0)])

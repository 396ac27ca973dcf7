import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.llm import quality


def test_held_out_documents_are_told_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.score_quality(docs, quality.train(docs, labels)).filter(quality.held_out()).join(labels, "doc_id")
    right = scored.groupBy("quality").agg(F.avg((F.col("good") == (F.col("quality") == 1)).cast("int")).alias("share"))
    assert all(r.share >= 0.9 for r in right.collect())


def test_score_is_the_weighted_sum_of_rules(spark):
    """The column expression equals the same rules evaluated in numpy."""
    rng = np.random.default_rng(0)
    data = {"length": rng.integers(0, 50, 600).astype(float), "marks": rng.random(600)}
    good = ((data["length"] > 20) & (data["marks"] < 0.5)).astype(float)
    ensemble = quality.fit(data, good)
    odds = ensemble.base + sum(w * np.all([b.holds(data) for b in bounds], axis=0) for bounds, w in ensemble.rules)
    rows = spark.createDataFrame(list(zip(data["length"].tolist(), data["marks"].tolist())), "length double, marks double")
    scores = np.array([r[0] for r in rows.select(ensemble.score()).collect()])
    assert np.allclose(scores, 1 / (1 + np.exp(-odds)))
    assert ((scores > 0.5) == (good == 1)).mean() > 0.97
    assert 0 < len(ensemble.rules) < 100


def test_statistics(spark):
    rows = spark.createDataFrame([("The the Cat, 12!\nIs it $$ Is",), ("",), (None,)], "text string")
    found = [r.asDict() for r in rows.select(*(c.alias(n) for n, c in quality.statistics(F.col("text")).items())).collect()]
    assert found[0]["characters"] == 28 and found[0]["word_length"] == 28 / 8
    assert found[0]["capitals"] == 4 / 28 and found[0]["digits"] == 2 / 28 and found[0]["symbols"] == 3 / 28
    assert found[0]["sentence_ends"] == 1 / 8 and found[0]["lines"] == 1 / 8
    assert found[1] == found[2] and set(found[1].values()) == {0.0}


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1), (3, None)], [(9, 0), (None, 1)]])
def test_without_two_kinds_of_labels_all_scores_are_equal(spark, labels):
    rows = [(1, "one", 0.1), (2, None, 0.1), (3, "", 0.1), (None, "x" * 2_000_000, 0.1), (1, "one", 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    ensemble = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = quality.score_quality(docs, ensemble).collect()
    assert len(found) == 5 and len({r.score for r in found}) == 1 and 0 < found[0].score < 1
    assert quality.score_quality(docs.limit(0), ensemble).count() == 0

"""Text quality by a sparse ensemble of rules.

Shallow decision trees over statistics of labelled texts propose rules: every path from a root is a
conjunction of bounds on statistics. A logistic regression with a lasso penalty weighs all rules at
once and leaves few. The result is one Spark column expression over the statistics, which are column
expressions of the text themselves, so that scoring runs without Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that the rules are learned from at most.
TRAINING_TEXTS = 8000
TREES = 40
DEPTH = 3
CANDIDATE_BOUNDS = 32  # of each statistic
SMALLEST_LEAF = 5  # texts
PENALTY = 0.003
STEPS = 400
#: A text with this score or more counts as good.
GOOD = 0.7


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at, by name. A null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    characters = F.length(text).cast("double")

    def without(other: str) -> Column:
        return F.length(F.regexp_replace(text, other, "")).cast("double")

    lines = characters - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    words = characters - F.length(F.replace(text, F.lit(" "), F.lit(""))) + lines + 1  # one more than gaps
    each = F.greatest(characters, F.lit(1.0))
    return {
        "characters": characters,
        "word_length": characters / words,
        "capitals": without(r"\P{Lu}+") / each,
        "digits": without(r"\P{Nd}+") / each,
        "symbols": without(r"[\p{L}\p{M}\p{N}\s.,;:'\"()?-]+") / each,
        "sentence_ends": F.regexp_count(text, F.lit(r"[.?!]+(?=\s|$)")) / words,
        "lines": lines / words,
        "doubled_words": F.regexp_count(text, F.lit(r"\b(\p{L}+)\s+\1\b")) / words,
    }


@dataclass(frozen=True)
class Bound:
    """A statistic above, or not above, a value."""

    statistic: str
    above: bool
    value: float

    def column(self) -> Column:
        return F.col(self.statistic) > self.value if self.above else F.col(self.statistic) <= self.value

    def holds(self, data: dict[str, np.ndarray]) -> np.ndarray:
        return (data[self.statistic] > self.value) == self.above


@dataclass(frozen=True)
class Ensemble:
    """Rules, each a set of bounds that must all hold, with their weights in the log odds."""

    base: float
    rules: tuple[tuple[frozenset[Bound], float], ...] = ()

    def score(self) -> Column:
        """The probability that a text is good, over columns named like `statistics`."""
        odds = F.lit(self.base)
        for bounds, weight in self.rules:
            every = reduce(Column.__and__, (b.column() for b in sorted(bounds, key=repr)))
            odds = odds + F.when(every, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def best_bound(data: dict[str, np.ndarray], good: np.ndarray, rows: np.ndarray, names: list[str]) -> tuple[str, float] | None:
    """The statistic and value that split the rows into the purest parts by Gini impurity."""
    best, found = 1e-9, None
    y = good[rows]
    for name in names:
        values = data[name][rows]
        bounds = np.unique(np.quantile(values, np.linspace(0, 1, CANDIDATE_BOUNDS + 2)[1:-1]))
        bins = np.searchsorted(bounds, values)  # 0: not above the first bound
        n = np.cumsum(np.bincount(bins, minlength=len(bounds) + 1))[:-1].astype(float)
        hits = np.cumsum(np.bincount(bins, weights=y, minlength=len(bounds) + 1))[:-1]
        rest, other = len(y) - n, y.sum() - hits
        fits = (n >= SMALLEST_LEAF) & (rest >= SMALLEST_LEAF)
        if fits.any():
            n, rest = np.maximum(n, 1), np.maximum(rest, 1)
            gain = np.where(fits, hits**2 / n + other**2 / rest - y.sum() ** 2 / len(y), 0)
            if gain.max() > best:
                best, found = gain.max(), (name, float(bounds[gain.argmax()]))
    return found


def tree_paths(data: dict[str, np.ndarray], good: np.ndarray, rng: np.random.Generator) -> set[frozenset[Bound]]:
    """The paths to all nodes of one tree, grown on a random draw of the texts. Each split chooses
    among half of the statistics."""
    paths: set[frozenset[Bound]] = set()
    names = list(data)
    nodes = [(frozenset(), rng.integers(0, len(good), len(good)))]
    for _ in range(DEPTH):
        grown = []
        for path, rows in nodes:
            drawn = [names[i] for i in sorted(rng.choice(len(names), (len(names) + 1) // 2, replace=False))]
            split = best_bound(data, good, rows, drawn)
            if split:
                for above in (False, True):
                    bound = Bound(split[0], above, split[1])
                    wider = {b for b in path if (b.statistic, b.above) == (bound.statistic, above)}
                    grown.append((path - wider | {bound}, rows[bound.holds(data)[rows]]))
        paths.update(path for path, _ in grown)
        nodes = grown
    return paths


def lasso(rules: np.ndarray, good: np.ndarray, base: float) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with a lasso penalty, by accelerated proximal
    gradient steps. The intercept has no penalty."""
    x = np.c_[np.ones(len(rules)), rules]
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    weights = np.zeros(x.shape[1])
    weights[0] = base
    ahead, momentum = weights, 1.0
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-(x @ ahead))) - good
        moved = ahead - rate * (x.T @ error) / len(x)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * PENALTY, 0)
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return float(weights[0]), weights[1:]


def fit(data: dict[str, np.ndarray], good: np.ndarray, seed: int = 0) -> Ensemble:
    """Learns from the statistics of texts and whether each text is good (1 or 0)."""
    base = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    if not 0 < good.sum() < len(good):  # nothing to tell apart
        return Ensemble(base)
    rng = np.random.default_rng(seed)
    paths = set().union(*(tree_paths(data, good, rng) for _ in range(TREES)))
    # Rules that hold for the same texts are one; the shortest stands for them.
    distinct = {}
    for path in sorted(paths, key=lambda p: (len(p), sorted(map(repr, p)))):
        holds = np.logical_and.reduce([b.holds(data) for b in path])
        distinct.setdefault(holds.tobytes(), (path, holds))
    if not distinct:
        return Ensemble(base)
    base, weights = lasso(np.array([holds for _, holds in distinct.values()], float).T, good, base)
    return Ensemble(base, tuple((path, float(w)) for (path, _), w in zip(distinct.values(), weights) if w))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no rule is learned from. A null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_TEXTS) -> Ensemble:
    """Learns from `labels` (doc_id, quality 1 or 0) of `docs` (doc_id, text) outside the held-out
    quarter: of at most `sample` labels, chosen by a hash of their ids. Null labels are ignored.
    Without labels, or with equal ones only, every text gets the same score."""
    known = labels.filter(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality", F.xxhash64("doc_id").alias("order"))
    chosen = known.orderBy("order", "doc_id", "quality").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `sample` rows at most
    measured = texts.select("order", "quality", *(c.alias(name) for name, c in statistics(F.col("text")).items()))
    table = measured.toPandas().sort_values(["order", "quality", "characters"])
    data = {name: table[name].to_numpy(float) for name in table.columns[2:]}
    return fit(data, table["quality"].to_numpy(float))


def score_quality(docs: DataFrame, ensemble: Ensemble) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, score (0 to 1) and good.

    The score reads the whole text and nothing else. A null text is scored as an empty one. Repeated
    rows get equal scores, and other columns are ignored.
    """
    measured = docs.select("doc_id", *(c.alias(name) for name, c in statistics(F.col("text")).items()))
    return measured.select("doc_id", ensemble.score().alias("score")).withColumn("good", F.col("score") >= GOOD)

"""Mixes sources to temperature weights, in whole passes and seeded blocks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.storage import stored

#: A source is repeated at most so often for each pass of the source repeated least.
MAX_PASSES = 2.0
#: Each source is dealt into so many blocks; the last pass takes whole blocks and part of one.
BLOCKS = 128
#: The block where the last pass ends is dealt into so many cells, which are taken whole.
CELLS = 4096


def weights(tokens: list[float], exponent: float) -> list[float]:
    """Token shares raised to the exponent, normalised: 1 keeps them, 0 makes all equal."""
    total = sum(tokens)
    raised = [(t / total) ** exponent for t in tokens]
    return [r / sum(raised) for r in raised]


def entropy(shares: list[float]) -> float:
    return -sum(w * math.log(w) for w in shares if w > 0)


def repetition(tokens: list[float], shares: list[float]) -> float:
    """Passes over the most repeated source for each pass over the least repeated one."""
    passes = [w / t for w, t in zip(shares, tokens)]
    return max(passes) / min(passes)


def fit_exponent(tokens: list[float], max_passes: float = MAX_PASSES, min_entropy: float | None = None) -> float:
    """The exponent in [0, 1], found by bisection, nearest to the target.

    With `min_entropy` (nats): the largest exponent whose weights reach that entropy. Without:
    the smallest one that repeats no source more than `max_passes` times.
    """
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        shares = weights(tokens, middle)
        if min_entropy is not None:
            low, high = (middle, high) if entropy(shares) >= min_entropy else (low, middle)
        else:
            low, high = (low, middle) if repetition(tokens, shares) <= max_passes else (middle, high)
    return low if min_entropy is not None else high


def source_plan(docs: DataFrame, max_passes: float, min_entropy: float | None) -> DataFrame:
    """A row per source: its weight, whole passes and the tokens of its last, partial pass.

    The sources' token counts, a row for each source, are added up by Spark; the exponent is
    fitted to them in the calling program.
    """
    counted = [
        (r["_source"], r["tokens"])
        for r in docs.groupBy("_source").agg(F.sum("_tokens").alias("tokens")).collect()
        if r["tokens"]
    ]
    tokens = [float(t) for _, t in counted]
    shares = weights(tokens, fit_exponent(tokens, max_passes, min_entropy)) if tokens else []
    budget = max((t / w for t, w in zip(tokens, shares)), default=0.0)
    rows = []
    for (source, count), share in zip(counted, shares):
        passes = budget * share / count
        whole = max(1, math.floor(passes + 1e-9))
        rows.append((source, share, whole, max(0, round((passes - whole) * count))))
    return docs.sparkSession.createDataFrame(rows, "_source string, _weight double, _whole int, _rest long")


def mix_sources(
    docs: DataFrame, seed: int = 42, max_passes: float = MAX_PASSES, min_entropy: float | None = None
) -> DataFrame:
    """The rows of `docs` (doc_id, text, source), repeated so that sources have target weights.

    Adds `_weight` (the source's share of the mixture's tokens) and `_pass` (from 1). The budget is
    the smallest that uses every document once: the source with the largest share has one pass,
    the others up to `max_passes`. A last pass that is not whole takes the source's blocks in a
    seeded order until its tokens are used up; of the block where they end it takes cells, each a
    4096th of the block, in a seeded order while they fit.

    Tokens are runs of characters other than white space. Null and empty texts have none: they
    appear once, as do all documents of a source without tokens, whose weight is 0. A null source
    counts as the source named by the empty string. Repeated rows are separate documents. Other
    columns are kept.
    """
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long")
    keyed = (
        docs.withColumn("_source", F.coalesce("source", F.lit("")))
        .withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn("_block", F.pmod("_key", F.lit(BLOCKS)))
    )
    blocks = stored(keyed.groupBy("_source", "_block").agg(F.sum(tokens).alias("_tokens")))
    plan = source_plan(blocks, max_passes, min_entropy)
    order = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed + 1), "_source", "_block"), "_block")
    after = F.sum("_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    deal = (
        blocks.join(F.broadcast(plan), "_source", "left")  # a row per source
        .na.fill({"_weight": 0.0, "_whole": 1, "_rest": 0})
        .withColumn("_left", F.col("_rest") - after + F.col("_tokens"))
        .withColumn("_cut", (F.col("_left") > 0) & (F.col("_left") < F.col("_tokens")))
        .withColumn("_whole", F.col("_whole") + ((F.col("_left") >= F.col("_tokens")) & (F.col("_tokens") > 0) & (F.col("_rest") > 0)).cast("int"))
        .select("_source", "_block", "_weight", "_whole", "_left", "_cut")
    )
    deal = stored(deal)
    passes = keyed.join(deal, ["_source", "_block"]).withColumn("_pass", F.explode(F.sequence(F.lit(1), "_whole")))
    cell = F.pmod(F.xxhash64(F.lit(seed + 2), "_key"), F.lit(CELLS))
    open_blocks = keyed.join(deal.filter("_cut"), ["_source", "_block"]).withColumn("_cell", cell)
    in_block = Window.partitionBy("_source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    taken = (
        open_blocks.groupBy("_source", "_cell", "_left")
        .agg(F.sum(tokens).alias("_tokens"))
        .withColumn("_used", F.sum("_tokens").over(in_block))
        .filter("_used <= _left and _tokens > 0")
        .select("_source", "_cell")
    )
    partial = (
        open_blocks.join(stored(taken), ["_source", "_cell"])
        .filter(tokens > 0)
        .withColumn("_pass", F.col("_whole") + 1)
    )
    columns = [*docs.columns, "_weight", "_pass"]
    return passes.select(columns).unionByName(partial.select(columns))

"""Near-duplicate documents by bottom-k sketches.

One hash function orders all word shingles, and a document's sketch is the start of its own
shingles in that order. Inverted lists of the retained values tell how much of a sketch other
documents hold as well; a document with too little of it resembles none. The lists of the others
generate pairs, the sketch of each pair's union estimates their similarity, and the full sets
decide.

A group of n copies has n * n / 2 similar pairs, so the pairs are not all formed. In each list
every document is first paired with the list's most typical one. Only where that leaves several
components in a list are its remaining documents paired with those of other components, so that
the components are the same as with all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import computed
from keyloom.llm.graph import connected_components
from keyloom.llm.shingles import mixed, shingle_set, word_hashes
from keyloom.llm.storage import stored

SKETCH = 64
#: Standard deviations by which a sketch may understate a similarity; beyond them lies less than
#: one pair in a million.
DEVIATIONS = 5


def least_shared(n: Column, similarity: float, sketch: int = SKETCH) -> Column:
    """How many values the sketch of a set of n shingles shares with that of a similar set.

    Two whole sets share similarity * n. A sketch is a random draw from the union, which has up to
    n / similarity shingles, so the number it shares varies by the hypergeometric distribution.
    """
    union = n / similarity
    spread = F.sqrt(similarity * (1 - similarity) * sketch * F.greatest(1 - sketch / union, F.lit(0.0)))
    return F.least(similarity * F.least(n, F.lit(sketch)), similarity * sketch - DEVIATIONS * spread)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, `same` (equal for documents with equal sets) and the sketch."""

    def prepare():
        def sketch(texts: list[str | None]) -> tuple:
            sets = [shingle_set(word_hashes(t or ""), words) for t in texts]
            sizes = np.array([len(s) for s in sets], np.int64)
            sums = np.array([mixed(s.view(np.uint64)).sum() for s in sets], np.uint64)
            return sizes, mixed(sums + sizes.view(np.uint64)).view(np.int64), [s[:SKETCH] for s in sets]

        return sketch

    return computed(docs, "text", ["doc_id"], "n_shingles long, same long, sketch array<long>", prepare)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """same, shingles: the whole set of every row (same, text)."""

    def prepare():
        return lambda texts: [[shingle_set(word_hashes(t or ""), words) for t in texts]]

    return computed(docs, "text", ["same"], "shingles array<long>", prepare)


def sharing(sets: DataFrame) -> DataFrame:
    """same, value, holders for every value of `values` that several rows of `sets` hold."""
    values = sets.select("same", F.explode("values").alias("value"))
    holders = values.groupBy("value").agg(F.count("*").alias("holders")).filter("holders > 1")
    return values.join(stored(holders), "value")


def similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets are similar: an estimate from the sketch of their union first,
    then the exact Jaccard similarity."""

    def with_sets(rows: DataFrame, column: Column) -> DataFrame:
        for side in "ab":
            rows = rows.join(sets.select(F.col("same").alias(side), column.alias(f"set_{side}")), side)
        return rows

    union = F.slice(F.array_sort(F.array_union("set_a", "set_b")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("set_a", "set_b")))
    margin = DEVIATIONS * (similarity * (1 - similarity) / SKETCH) ** 0.5
    likely = with_sets(pairs, F.slice("shingles", 1, SKETCH)).filter(both >= (similarity - margin) * F.size(union))
    common = F.size(F.array_intersect("set_a", "set_b"))
    percent = round(100 * similarity)
    exact = 100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)
    return with_sets(likely.select("a", "b"), F.col("shingles")).filter(exact).select("a", "b")


def may_link(percent: int) -> Column:
    """Whether documents a and b can be similar, by their sizes (a_n, b_n) and by how many
    shingles each has that other documents hold too (a_s, b_s). In the list of a value only the
    shingles from this value on are counted: the two share no earlier one, or meet in its list."""
    return (100 + percent) * F.least("a_s", "b_s") >= percent * (F.col("a_n") + F.col("b_n"))


def links(sets: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs (a, b) of `sets` (same, shingles), enough to connect all that are similar.

    A similar partner shares similarity * n of a set's n shingles, so it holds one at least of
    the n - similarity * n + 1 rarest. Only these have lists.

    Documents whose shingles are their own but for one common passage share the same part with
    others. Of such a group the smallest document stands for all: whatever is similar to a member
    is similar to it too. So each pair of documents that is formed has one such representative.
    """
    percent = round(100 * similarity)
    held = sharing(sets.withColumn("values", F.col("shingles")))
    members = stored(
        held.groupBy("same")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("values"))  # one set
        .join(sets.select("same", F.size("shingles").alias("n")), "same")
        .withColumn("s", F.size("values"))
        .withColumn("keep", (F.col("s") - F.ceil(percent * F.col("n") / 100) + 1).cast("int"))
        .filter("keep > 0")
        .select("same", "n", "s", F.xxhash64("values").alias("part"), F.expr("slice(values.value, 1, keep)").alias("values"))
    )
    smallest = members.groupBy("part").agg(F.min(F.struct("n", "same")).alias("top")).select("part", F.col("top.same").alias("stands"))
    members = stored(members.join(smallest, "part").withColumn("stands_for_part", F.col("same") == F.col("stands")))
    lists = members.select(
        "same", "n", "s", (F.col("s") / F.col("n")).alias("share"), "stands_for_part", F.posexplode("values").alias("place", "value")
    ).withColumn("s", F.col("s") - F.col("place"))

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        return rows.select(*more, F.col("same").alias(name), F.col("n").alias(f"{name}_n"), F.col("s").alias(f"{name}_s"))

    def pairs(rows: DataFrame) -> DataFrame:
        ordered = rows.filter(may_link(percent)).filter("a != b")
        return ordered.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    typical = F.max(F.struct("share", "same", "n", "s")).alias("top")
    centres = lists.groupBy("value").agg(typical).select("value", "top.*")
    in_lists = side(lists, "a", "value").join(side(centres, "b", "value"), "value").drop("value")
    in_parts = side(members, "a", "part").join(side(members.filter("stands_for_part"), "b", "part"), "part").drop("part")
    first = stored(similar(pairs(in_lists.unionByName(in_parts)), sets, similarity))

    components = connected_components(first)
    placed = stored(
        lists.join(components, lists.same == components.node, "left")
        .withColumn("component", F.coalesce("component", "same"))
        .drop("node")
    )
    main = (
        placed.groupBy("value", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("value")
        .agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts"))
        .filter("parts > 1")
        .select("value", F.col("top.component").alias("main"))
    )
    open_lists = stored(placed.join(main, "value"))
    others = open_lists.filter("component != main")

    def across(x: DataFrame, y: DataFrame) -> DataFrame:
        x = side(x, "a", "value", "component")
        y = side(y, "b", "value", "component").withColumnRenamed("component", "other")
        return x.join(y, "value").filter("component != other").drop("value", "component", "other")

    remaining = across(others, open_lists.filter("stands_for_part")).unionByName(
        across(others.filter("stands_for_part"), open_lists)
    )
    return first.union(similar(pairs(remaining), sets, similarity))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when the Jaccard similarity of their sets of `words`-word shingles is at
    least `similarity` (in whole percents); component_id is the smallest doc_id that links reach,
    and that document is kept. Words are runs of characters other than ASCII white space, A-Z
    count as a-z. A text of fewer words is one shingle. A null text, or one without words, has an
    empty set and is linked with nothing. Rows that repeat a doc_id are one document. Rows
    without a doc_id are grouped with equal sets only. Other columns are ignored.
    """
    sketched = stored(sketches(docs, words))
    chosen = [F.min("doc_id").alias("smallest"), F.max("n_shingles").alias("n")]
    classes = stored(sketched.filter("n_shingles > 0").groupBy("same").agg(*chosen))
    keys = classes.select("same", F.col("smallest").alias("doc_id"))
    one_each = sketched.join(keys, ["same", "doc_id"]).select("same", F.col("sketch").alias("values"))
    shared = sharing(one_each).groupBy("same").agg(F.count("*").alias("shared"))
    involved = (
        shared.join(classes, "same")
        .filter(F.col("shared") >= least_shared(F.col("n"), similarity))
        .select("same", F.col("smallest").alias("doc_id"))
    )
    texts = docs.select("doc_id", "text").join(stored(involved), "doc_id")
    sets = stored(full_sets(texts, words).dropDuplicates(["same"]))
    components = connected_components(links(sets, similarity))
    grouped = classes.join(components, classes.same == components.node, "left").select(
        "same", "smallest", F.coalesce("component", "same").alias("component")
    )
    linked = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    places = stored(grouped.join(linked, "component").select("same", "component_id"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketched.select("doc_id", "n_shingles", "same")
        .join(places, "same", "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
